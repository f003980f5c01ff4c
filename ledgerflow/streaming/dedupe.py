"""Drop re-delivered rows from a stream of landed Ethereum transactions.

Each batch keeps the earliest copy of every tx_hash it holds (a combinable ``min`` over a struct
led by collected_at) and drops the hashes that earlier batches have emitted. A copy can come at any age, so
the stream keeps no state of its own; what it has emitted stands in two tables. An index holds eight bytes for each
emitted hash and a Bloom filter for each of its row groups: a small batch skips the row groups that
hold none of its hashes, a large one is joined with the index. What the index finds is then
confirmed by the emitted rows themselves, of which only the months named by the index are read.
Both tables are written by batch, so a replayed batch rewrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import store

DEDUPED = "ethereum_transactions_deduped"
INDEX = "ethereum_transactions_index"
INDEX_SCHEMA = "print long, collected_at timestamp, ym int, batch string"
store.SORT_KEYS.setdefault(DEDUPED, ["collected_at", "tx_hash"])
store.SORT_KEYS.setdefault(INDEX, ["print"])
# Partitioned by the month of collection, so a confirmation reads only the months of the first copies.
store.TIME_COLUMN.setdefault(DEDUPED, "collected_at")
store.TIME_COLUMN.setdefault(INDEX, "collected_at")
BLOOM_FILTER = {"parquet.bloom.filter.enabled#print": "true"}
#: Hashes up to which a batch is looked up by value, so that Bloom filters apply.
FEW_HASHES = 300


class FirstCopies:
    """``foreachBatch`` handler that appends the first copy of each new tx_hash."""

    def __init__(self, out: str):
        self.out = out

    def emitted_before(self, rows: DataFrame, key: str) -> DataFrame:
        """The hashes among ``rows`` (tx_hash, print) that other batches than ``key`` have emitted."""
        spark = rows.sparkSession
        index = store.read_partitioned(spark, self.out, INDEX, INDEX_SCHEMA).where(F.col("batch") != key)
        prints = rows.select("print").limit(FEW_HASHES + 1).collect()
        if len(prints) <= FEW_HASHES:
            # This session belongs to the stream alone. Longer lists would be pushed down as a range.
            spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", FEW_HASHES)
            index = index.where(F.col("print").isin([p[0] for p in prints]))
        found = rows.join(index.select("print", "ym"), "print").select("tx_hash", "ym")
        emitted = store.read_partitioned(spark, self.out, DEDUPED, f"{T.SCHEMAS[T.ETHEREUM_TRANSACTIONS]}, ym int, batch string")
        return emitted.where(F.col("batch") != key).join(found, ["ym", "tx_hash"], "left_semi").select("tx_hash")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        cols = T.columns_of(T.ETHEREUM_TRANSACTIONS)
        rest = [c for c in cols if c not in ("collected_at", "tx_hash")]
        first = (batch.groupBy("tx_hash").agg(F.min(F.struct("collected_at", *rest)).alias("_r"))
                 .select("tx_hash", *[F.col("_r")[c].alias(c) for c in ["collected_at", *rest]], F.xxhash64("tx_hash").alias("print"))
                 .persist())
        key = store.batch_key(batch_id)
        new = first.join(self.emitted_before(first.select("tx_hash", "print"), key), "tx_hash", "left_anti").checkpoint()
        if not new.isEmpty():
            store.write_batch(new.select(*cols), self.out, DEDUPED, key)
            store.write_batch(new.select("print", "collected_at"), self.out, INDEX, key, options=BLOOM_FILTER)
        first.unpersist()


def start_dedupe(spark: SparkSession, source_path: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None):
    """Start the dedupe stream over a folder (or file) of landed Ethereum transactions."""
    reader = spark.readStream.schema(T.SCHEMAS[T.ETHEREUM_TRANSACTIONS])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(store.stream_path(source_path))
    return (stream.writeStream.foreachBatch(FirstCopies(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def deduped(spark: SparkSession, out: str) -> DataFrame:
    """The first copies emitted so far, in the landed column order."""
    return store.read_or_empty(spark, out, DEDUPED, T.SCHEMAS[T.ETHEREUM_TRANSACTIONS]).select(
        *T.columns_of(T.ETHEREUM_TRANSACTIONS))
