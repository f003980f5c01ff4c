"""Collection jobs over the recorded reply logs and landed tables of a table root.

Each job runs as Structured Streaming with an ``availableNow`` trigger over the
reply log, writes into a fresh store (with its checkpoints) under the session's
checkpoint folder, and returns the resulting table. Running a job twice, or
stopping and restarting it from its checkpoint, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.session import scratch_path
from ledgerflow.sources import store
from ledgerflow.streaming import backfill as B
from ledgerflow.streaming import collector as C
from ledgerflow.streaming import session as S

#: Cycles that a replay of the live loop takes at most; more would only repeat fixed costs.
LIVE_CYCLES = 3


def _await(q) -> None:
    q.awaitTermination()
    q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def bitcoin_cycle(spark: SparkSession, root: str, out: str) -> C.BitcoinCycle:
    return C.BitcoinCycle(out, T.read_table(spark, root, T.BTC_TX_REPLIES),
                          T.read_table(spark, root, T.BITCOIN_BLOCKS))


def solana_cycle(spark: SparkSession, root: str, out: str) -> C.SolanaCycle:
    return C.SolanaCycle(out, T.read_table(spark, root, T.SOLANA_BLOCKS))


def ethereum_cycle(spark: SparkSession, root: str, out: str) -> C.EthereumCycle:
    return C.EthereumCycle(out, T.read_table(spark, root, T.ETHEREUM_TRANSACTIONS))


def _landed_after(spark: SparkSession, root: str, out: str, table: str) -> DataFrame:
    cols = T.columns_of(table)
    added = store.read_or_empty(spark, out, table, T.SCHEMAS[table]).select(*cols)
    return T.read_table(spark, root, table).select(*cols).unionByName(added)


def run_chain(spark: SparkSession, root: str, chain: str, out: str | None = None,
              max_files_per_trigger: int | None = None) -> str:
    """Replay one chain's reply log into a store; returns the store path."""
    out = out or scratch_path(spark, f"{chain}-collection")
    cycle, replies = {
        "bitcoin": (bitcoin_cycle, T.BTC_BLOCK_REPLIES),
        "solana": (solana_cycle, T.SOL_BLOCK_REPLIES),
        "ethereum": (ethereum_cycle, T.ETH_BLOCK_REPLIES),
    }[chain]
    q = C.start_cycles(spark, cycle(spark, root, out), T.table_path(root, replies), T.SCHEMAS[replies],
                       f"{out}/_checkpoints/{chain}", max_files_per_trigger=max_files_per_trigger)
    _await(q)
    return out


def bitcoin_collection(spark, root) -> DataFrame:
    """bitcoin_blocks after replaying the Bitcoin replies: landed rows plus new heights."""
    out = run_chain(spark, root, "bitcoin")
    return _landed_after(spark, root, out, T.BITCOIN_BLOCKS)


def solana_collection(spark, root) -> DataFrame:
    """solana_transactions after replaying the getBlock replies: landed rows plus new slots' rows."""
    out = run_chain(spark, root, "solana")
    return _landed_after(spark, root, out, T.SOLANA_TRANSACTIONS)


def ethereum_collection(spark, root) -> DataFrame:
    """ethereum_transactions after replaying the Ethereum replies: landed rows plus new blocks' rows."""
    out = run_chain(spark, root, "ethereum")
    return _landed_after(spark, root, out, T.ETHEREUM_TRANSACTIONS)


def cycle_metrics(spark, root) -> DataFrame:
    """The collection_metrics rows of replaying all three chains: one per source and cycle."""
    out = scratch_path(spark, "cycles")
    for chain in ("bitcoin", "solana", "ethereum"):
        run_chain(spark, root, chain, out)
    return store.read_or_empty(spark, out, T.COLLECTION_METRICS, T.SCHEMAS[T.COLLECTION_METRICS])


def _session(spark, root, chains, out, **limits) -> S.SessionTracker:
    landed = {n: T.read_table(spark, root, n) for n in T.CHAIN_TABLES}
    records, size = S.landed_totals(spark, landed, [T.table_path(root, n) for n in T.CHAIN_TABLES])
    tracker = S.SessionTracker(spark, out, records, size, **limits)
    makers = {"bitcoin": (bitcoin_cycle, T.BTC_BLOCK_REPLIES), "solana": (solana_cycle, T.SOL_BLOCK_REPLIES),
              "ethereum": (ethereum_cycle, T.ETH_BLOCK_REPLIES)}
    cycles = {c: (makers[c][0](spark, root, out), T.table_path(root, makers[c][1]), T.SCHEMAS[makers[c][1]])
              for c in chains}
    S.run_session(spark, cycles, out, tracker)
    return tracker


def collection_session(spark, root) -> DataFrame:
    """Run the enabled chains (Bitcoin and Solana) in one bounded session; return its state versions."""
    out = scratch_path(spark, "session")
    _session(spark, root, ("bitcoin", "solana"), out)
    return S.state_log(spark, out)


def state_tracking(spark, root) -> DataFrame:
    """collection_state after a session: the recorded versions plus the session's start,
    per-cycle (all-time totals) and stop versions."""
    out = scratch_path(spark, "state")
    _session(spark, root, ("bitcoin", "solana"), out)
    recorded = T.read_table(spark, root, T.COLLECTION_STATE).select(*T.columns_of(T.COLLECTION_STATE))
    return recorded.unionByName(S.state_log(spark, out).select(*T.columns_of(T.COLLECTION_STATE)))


def arrivals(replies: DataFrame, parts: int) -> list[DataFrame]:
    """A reply log in about equal ``parts``, in the order of the requests; each keeps the log's many tasks."""
    asked = F.unix_micros("requested_at")
    starts = replies.agg(F.percentile_approx(asked, [k / parts for k in range(1, parts)])).first()[0] or []
    part = F.coalesce(sum(((asked > start).cast("int") for start in starts), F.lit(0)), F.lit(0))
    return [replies.where(part == k) for k in range(parts)]


def live_collection(spark, root) -> DataFrame:
    """Run the live loop's cycles over the recorded replies; the outcome of every height and slot asked for.

    The logs stand in for the endpoints: they arrive in the order of their requests, a part in each cycle, and
    cycles land what is new, log their metrics and note what is still to be asked for.
    """
    out, logs = scratch_path(spark, "live"), scratch_path(spark, "live-replies")
    empty = {table: spark.createDataFrame([], T.SCHEMAS[table]) for table in (T.BITCOIN_BLOCKS, T.SOLANA_BLOCKS)}
    cycles = {T.BTC_BLOCK_REPLIES: C.BitcoinCycle(out, T.read_table(spark, root, T.BTC_TX_REPLIES), empty[T.BITCOIN_BLOCKS]),
              T.SOL_BLOCK_REPLIES: C.SolanaCycle(out, empty[T.SOLANA_BLOCKS])}
    for log, cycle in cycles.items():
        cycle.keeps_polls = True
        for arrived in arrivals(T.read_table(spark, root, log), LIVE_CYCLES):
            arrived.write.mode("append").parquet(f"{logs}/{log}")
            _await(C.start_cycles(spark, cycle, f"{logs}/{log}", T.SCHEMAS[log], f"{out}/_checkpoints/{cycle.source}"))
    return C.position_outcomes(spark, out)


def range_backfill(spark, root) -> DataFrame:
    """Fetch every height, slot and block number of the logs that the tables lack; the outcome of each.

    The logs stand in for the endpoints and answer each request with their next reply.
    """
    out, work = scratch_path(spark, "backfilled"), scratch_path(spark, "backfill")
    bitcoin, solana, ethereum = (T.read_table(spark, root, t) for t in (T.BITCOIN_BLOCKS, T.SOLANA_BLOCKS, T.ETHEREUM_BLOCKS))
    chains = {"bitcoin": (T.BTC_BLOCK_REPLIES, bitcoin, "block_height", lambda txs: C.BitcoinCycle(out, txs, bitcoin)),
              "solana": (T.SOL_BLOCK_REPLIES, solana, "slot", lambda txs: C.SolanaCycle(out, solana)),
              "ethereum": (T.ETH_BLOCK_REPLIES, ethereum, "block_number", lambda txs: C.EthereumCycle(out, ethereum))}
    parts = []
    for chain, (log, blocks, key, make_cycle) in chains.items():
        replies = T.read_table(spark, root, log)
        source = B.Replay(chain, replies, T.read_table(spark, root, T.BTC_TX_REPLIES) if chain == "bitcoin" else None)
        parts.append(B.Backfill(spark, chain, source, f"{work}/{chain}", make_cycle).run(
            replies, blocks.select(F.col(key).alias("position"))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
