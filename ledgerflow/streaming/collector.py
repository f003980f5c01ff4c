"""Collection cycles: recorded replies in, landed and validated tables out.

Each chain's replies are a stream (files arriving in request order); each
micro-batch is one collection cycle. A cycle keeps only heights or slots that
are not landed yet, appends their blocks and (capped) transactions, appends
validation findings and rejected replies, and writes one metrics row, even
for an idle or failed cycle. All writes are keyed by the batch id, so a
replayed batch rewrites its own output and a restart resumes from the
checkpoint without gaps or duplicates.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.operators import quality as Q
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import store

REJECTS = "rejected_replies"
REJECT_SCHEMA = "log string, item_id string, requested_at timestamp, reason string"
store.TIME_COLUMN.setdefault(REJECTS, "requested_at")
store.SORT_KEYS.setdefault(REJECTS, ["requested_at", "log"])

POLLS = "position_polls"
POLL_SCHEMA = "chain string, position long, requested_at timestamp, replies long, usable boolean, skipped boolean"
store.TIME_COLUMN.setdefault(POLLS, "requested_at")
store.SORT_KEYS.setdefault(POLLS, ["requested_at", "position"])


def position_outcomes(spark: SparkSession, store_path: str) -> DataFrame:
    """One row per chain and position asked for: outcome, failed_replies, landed_at.

    ``landed`` since its first usable reply, else ``skipped`` by the chain, else ``pending``. Replies before
    the usable one failed, or all without one. Cycles note their polls when ``keeps_polls`` is set.
    """
    polls = store.read_or_empty(spark, store_path, POLLS, POLL_SCHEMA)
    found = polls.groupBy("chain", "position").agg(
        F.min(F.when(F.col("usable"), F.col("requested_at"))).alias("landed_at"), F.bool_or("skipped").alias("skipped"),
        F.sum("replies").alias("replies"))
    landed = found.where("landed_at is not null")
    # Only landed positions need a second look, for what failed before.
    early = (polls.join(landed.select("chain", "position", "landed_at"), ["chain", "position"]).where("requested_at < landed_at")
             .groupBy("chain", "position").agg(F.sum("replies").alias("early")))
    outcome = F.when(F.col("landed_at").isNotNull(), "landed").when(F.col("skipped"), "skipped").otherwise("pending")
    failed = F.when(F.col("landed_at").isNull(), F.col("replies")).otherwise(F.coalesce("early", F.lit(0)))
    return found.join(early, ["chain", "position"], "left").select(
        "chain", "position", outcome.alias("outcome"), failed.alias("failed_replies"), "landed_at")


def rejected(spark: SparkSession, store_path: str) -> DataFrame:
    """The replies and transactions the cycles of a store could not use, with their reasons."""
    return store.read_or_empty(spark, store_path, REJECTS, REJECT_SCHEMA).select(
        "log", "item_id", "requested_at", "reason")


def utc_now() -> dt.datetime:
    """The current UTC time in whole seconds (the default clock)."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


class ChainCycle:
    """A ``foreachBatch`` handler running one collection cycle per micro-batch.

    ``before_cycle`` may raise to stop the stream before any write (the batch is
    then replayed on restart); ``after_cycle`` receives (records, bytes) written.
    """

    source = "chain"
    written_tables: list[str] = []
    keeps_polls = False
    #: Marks the batches of this cycle in the store; the source's name unless other jobs number batches of it too.
    batch_owner: str | None = None

    def __init__(self, store_path: str, clock: Callable[[], dt.datetime] = utc_now):
        self.store = store_path
        self.clock = clock
        self.started_cycles = 0
        self.before_cycle: Callable[[], None] | None = None
        self.after_cycle: Callable[[int, int], None] | None = None

    def process(self, batch: DataFrame, key: str) -> int:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.before_cycle is not None:
            self.before_cycle()
        self.started_cycles += 1
        spark = batch.sparkSession
        started = time.monotonic()
        key = store.batch_key(batch_id, self.batch_owner or self.source)
        batch = batch.persist()
        start_time = batch.agg(F.min("requested_at")).first()[0] or self.clock()
        records, error = 0, None
        try:
            records = self.process(batch, key)
        except Exception as exc:  # the cycle still logs its metrics row, then fails the batch
            error = exc
        duration_ms = int((time.monotonic() - started) * 1000)
        message = "" if error is None else f"{type(error).__name__}: {error}"
        # A failed cycle's row has a key of its own, so that the retry does not replace it.
        self.log_metrics(spark, key if error is None else f"{key}-failed-{time.time_ns()}", start_time, records,
                         duration_ms, message)
        batch.unpersist()
        if error is not None:
            raise error
        if self.after_cycle is not None:
            written = store.bytes_of_batch(spark, self.store, key, self.written_tables)
            self.after_cycle(records, written)

    def log_metrics(self, spark: SparkSession, key: str, start_time: dt.datetime, records: int = 0,
                    duration_ms: int = 0, message: str = "") -> None:
        """Write one cycle's metrics row; a message marks an error."""
        metrics = spark.createDataFrame(
            [(start_time, self.source, records, duration_ms, int(message != ""), message, self.clock())],
            T.SCHEMAS[T.COLLECTION_METRICS])
        store.write_batch(metrics, self.store, T.COLLECTION_METRICS, key, partitions=1)

    def log_idle(self, spark: SparkSession) -> None:
        """Log a cycle that found nothing to collect."""
        self.log_metrics(spark, f"{self.source}-idle-{time.time_ns()}", self.clock())

    def log_failure(self, spark: SparkSession, error: Exception) -> None:
        """Log a cycle that failed before it began to land anything."""
        self.log_metrics(spark, f"{self.source}-failed-{time.time_ns()}", self.clock(), message=f"{type(error).__name__}: {error}")

    def note_polls(self, parsed: DataFrame, key: str) -> None:
        """Note what came of each position asked for, if ``keeps_polls`` (see :func:`position_outcomes`)."""
        if self.keeps_polls:
            polls = parsed.groupBy(F.lit(self.source).alias("chain"), "position", "requested_at").agg(
                F.count("*").alias("replies"), F.bool_or("usable").alias("usable"),
                F.bool_or(F.coalesce(F.col("reason") == "rpc_error_-32007", F.lit(False))).alias("skipped"))
            self._write(polls, POLLS, key, count=False)

    def _landed(self, base: DataFrame, table: str, key: str, candidates: DataFrame,
                batch: str | None = None) -> DataFrame:
        """Landed keys within the key range of this batch's candidates.

        The range is two scalars; as literal filters they reach the Parquet
        readers, so row groups of the (sorted) landed tables outside the batch's
        heights or slots are skipped instead of re-read every cycle.
        """
        spark = base.sparkSession
        lo, hi = candidates.agg(F.min(key), F.max(key)).first()
        done = store.read_or_empty(spark, self.store, table, T.SCHEMAS[table], except_batch=batch).select(key)
        landed = base.select(key).unionByName(done)
        if lo is None:
            return landed.limit(0)
        return landed.where(F.col(key).between(lo, hi))

    def _new_only(self, candidates: DataFrame, landed: DataFrame, key: str) -> DataFrame:
        """Candidates whose key is not landed, cut from their lineage.

        Writing this batch's rows to the landed table makes Spark re-read that
        path in every plan that depends on it; the checkpoint (in the shared
        checkpoint folder) fixes the new rows before any write, so later writes
        of the same batch still see them as new.
        """
        checkpoint_root(candidates.sparkSession)
        return candidates.join(landed, key, "left_anti").checkpoint()

    def _write(self, df: DataFrame, table: str, key: str, count: bool = True) -> int:
        """Write one table's rows of this batch; count them first when the metrics need it."""
        if not count:
            store.write_batch(df, self.store, table, key)
            return 0
        df = df.persist()
        n = df.count()
        store.write_batch(df, self.store, table, key)
        df.unpersist()
        return n


class BitcoinCycle(ChainCycle):
    """Blocks by height from block replies; their first 25 transactions from the tx reply log."""

    source = "bitcoin"
    written_tables = [T.BITCOIN_BLOCKS, T.BITCOIN_TRANSACTIONS, T.DATA_QUALITY, REJECTS]

    def __init__(self, store_path: str, tx_replies: DataFrame, landed_blocks: DataFrame,
                 cap: int = N.BITCOIN_TX_CAP, clock=utc_now):
        super().__init__(store_path, clock)
        self.tx_replies, self.landed_blocks, self.cap = tx_replies, landed_blocks, cap

    def process(self, batch: DataFrame, key: str) -> int:
        parsed = N.parse_bitcoin_block_replies(batch)
        if self.keeps_polls:
            # A block without its list of transactions is asked for again, so that both land together.
            parsed = parsed.withColumn("usable", F.col("usable") & F.json_array_length("txids_json").isNotNull())
        parsed = parsed.persist()
        candidates = N.choose_bitcoin_blocks(parsed).persist()
        landed = self._landed(self.landed_blocks, T.BITCOIN_BLOCKS, "block_height", candidates, key)
        chosen = self._new_only(candidates, landed, "block_height")
        blocks = chosen.drop("txids_json")
        txs = N.bitcoin_transactions_for_blocks(chosen, self.tx_replies, self.cap).drop("tx_index")
        findings = Q.quality_log(Q.validated_bitcoin_blocks(blocks), with_collected_at=True)
        listed = chosen.select(F.explode(F.slice(F.from_json("txids_json", "array<string>"), 1, self.cap))
                               .alias("txid")).distinct()
        rejects = N.bitcoin_block_rejects(parsed, parsed=True).unionByName(
            N.bitcoin_tx_rejects(self.tx_replies.join(listed, "txid", "left_semi")))
        n = self._write(blocks, T.BITCOIN_BLOCKS, key)
        n += self._write(txs, T.BITCOIN_TRANSACTIONS, key)
        self._write(findings, T.DATA_QUALITY, key, count=False)
        self._write(rejects, REJECTS, key, count=False)
        self.note_polls(parsed, key)
        for df in (chosen, candidates, parsed):
            df.unpersist()
        return n


class SolanaCycle(ChainCycle):
    """Blocks by slot from getBlock replies with their first 50 transactions."""

    source = "solana"
    written_tables = [T.SOLANA_BLOCKS, T.SOLANA_TRANSACTIONS, T.DATA_QUALITY, REJECTS]

    def __init__(self, store_path: str, landed_blocks: DataFrame, cap: int = N.SOLANA_TX_CAP, clock=utc_now):
        super().__init__(store_path, clock)
        self.landed_blocks, self.cap = landed_blocks, cap

    def process(self, batch: DataFrame, key: str) -> int:
        parsed = N.parse_solana_replies(batch).persist()
        candidates = N.choose_solana_blocks(parsed, self.cap).persist()
        landed = self._landed(self.landed_blocks, T.SOLANA_BLOCKS, "slot", candidates, key)
        chosen = self._new_only(candidates, landed, "slot")
        blocks = chosen.drop("capped")
        elements = N.capped_solana_elements(chosen).persist()
        txs = N.solana_transaction_rows(elements).drop("tx_index")
        findings = Q.quality_log(Q.validated_solana_blocks(blocks), with_collected_at=True).unionByName(
            Q.quality_log(Q.validated_solana_transactions(txs), with_collected_at=True))
        rejects = N.solana_block_rejects(parsed, parsed=True).unionByName(N.solana_element_rejects(elements))
        n = self._write(blocks, T.SOLANA_BLOCKS, key)
        n += self._write(txs, T.SOLANA_TRANSACTIONS, key)
        self._write(findings, T.DATA_QUALITY, key, count=False)
        self._write(rejects, REJECTS, key, count=False)
        self.note_polls(parsed, key)
        for df in (elements, chosen, candidates, parsed):
            df.unpersist()
        return n


class EthereumCycle(ChainCycle):
    """Blocks by number with every transaction (no cap)."""

    source = "ethereum"
    written_tables = [T.ETHEREUM_BLOCKS, T.ETHEREUM_TRANSACTIONS, REJECTS]

    def __init__(self, store_path: str, landed_transactions: DataFrame, clock=utc_now):
        super().__init__(store_path, clock)
        self.landed_transactions = landed_transactions

    def process(self, batch: DataFrame, key: str) -> int:
        parsed = N.parse_ethereum_replies(batch).persist()
        candidates = N.choose_ethereum_blocks(parsed).persist()
        done = store.read_or_empty(batch.sparkSession, self.store, T.ETHEREUM_BLOCKS,
                                   T.SCHEMAS[T.ETHEREUM_BLOCKS], except_batch=key).select("block_number")
        landed = self._landed(self.landed_transactions, T.ETHEREUM_TRANSACTIONS, "block_number", candidates, key)
        landed = landed.unionByName(done)
        chosen = self._new_only(candidates, landed, "block_number")
        blocks = chosen.select(*T.columns_of(T.ETHEREUM_BLOCKS))
        txs = N.ethereum_transactions_for_blocks(chosen)
        n = self._write(blocks, T.ETHEREUM_BLOCKS, key)
        n += self._write(txs, T.ETHEREUM_TRANSACTIONS, key)
        self._write(N.ethereum_block_rejects(parsed, parsed=True), REJECTS, key, count=False)
        self.note_polls(parsed, key)
        for df in (chosen, candidates, parsed):
            df.unpersist()
        return n


def start_cycles(spark: SparkSession, cycle: ChainCycle, replies_path: str, schema: str,
                 checkpoint: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None, name: str | None = None):
    """Start the streaming query that runs ``cycle`` for each micro-batch of replies."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(store.stream_path(replies_path)).writeStream
              .foreachBatch(cycle).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
