"""Polling chain endpoints into reply logs that the collection streams consume.

One poll fetches the next heights or slots up to the chain tip, at most ``max_blocks``, and again as many
earlier ones that got no answer yet. The open positions are noted before they are fetched and again once
replies are logged, so neither a failed request nor a crash loses one. Each note holds open positions
only, so what a poll reads does not grow with past polls. A slot that the chain skipped counts as
answered and holds nothing back.
Bitcoin transaction replies are appended before the block replies that list
them, so a collection cycle never sees a block whose transactions are not yet
logged. The streams in ``collector`` pick the new files up as they land.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.session import scratch_path
from ledgerflow.sources import fetch, store
from ledgerflow.streaming.collector import ChainCycle, start_cycles

LOGS = {"bitcoin": T.BTC_BLOCK_REPLIES, "solana": T.SOL_BLOCK_REPLIES, "ethereum": T.ETH_BLOCK_REPLIES}
PARSERS = {"bitcoin": N.parse_bitcoin_block_replies, "solana": N.parse_solana_replies,
           "ethereum": N.parse_ethereum_replies}
#: Open positions and how often each was asked for; the row without a count is the next position to begin with.
OPEN = "position long, asked long"
#: The error of a slot that the chain skipped. All others are asked for again.
SKIPPED = "rpc_error_-32007"


class OpenPositions:
    """Notes of the positions that wait for an answer, each a small table of its own in a folder by hour.

    The newest finished note counts. Notes are never changed, so a crash leaves the one before.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> list[tuple[int, int | None]]:
        """The rows of the newest note; few, as only unanswered positions stay in it."""
        for hour in reversed(store.names_in(self.spark, self.path)):
            for name in reversed(store.names_in(self.spark, f"{self.path}/{hour}")):
                if store.exists(self.spark, f"{self.path}/{hour}/{name}/_SUCCESS"):
                    return [tuple(r) for r in self.spark.read.schema(OPEN).parquet(f"{self.path}/{hour}/{name}").collect()]
        return []

    def write(self, waiting: dict[int, int], following: int) -> None:
        now = time.time_ns()
        rows = [(following, None), *waiting.items()]
        self.spark.createDataFrame(rows, OPEN).coalesce(1).write.parquet(f"{self.path}/{now // 3_600_000_000_000:08d}/{now:020d}")


def next_in_log(spark: SparkSession, path: str, schema: str) -> int | None:
    """One past the greatest position of a reply log, for logs that no poll has begun."""
    if not store.exists(spark, path):
        return None
    last = spark.read.schema(schema).parquet(path).agg(F.max("position")).first()[0]
    return None if last is None else int(last) + 1


def answered(chain: str, replies: DataFrame) -> DataFrame:
    """Positions with a usable reply, or that the chain skipped."""
    return (PARSERS[chain](replies).where(F.col("usable") | (F.col("reason") == SKIPPED))
            .select("position").distinct())


def poll_once(spark: SparkSession, chain: str, transport_factory, log_root: str, start: int | None = None,
              max_blocks: int = 10, policy: fetch.RetryPolicy | None = None, partitions: int = 8) -> int:
    """Fetch new and unanswered positions of a chain into its reply log; returns how many were asked for."""
    table, root = LOGS[chain], log_root.rstrip("/")
    log_path, notes = f"{root}/{table}", OpenPositions(spark, f"{root}/{table}_open")
    noted = notes.read()
    waiting = {position: asked for position, asked in noted if asked is not None}
    tip = fetch.chain_tip(chain, transport_factory(), policy)
    begin = next((position for position, asked in noted if asked is None), None)
    if begin is None:
        begin = next_in_log(spark, log_path, T.SCHEMAS[table])
    if begin is None:
        begin = start if start is not None else tip
    if begin is None:
        return 0
    # Without an answer for the tip, earlier positions are still asked for again.
    end = begin if tip is None else max(begin, min(tip + 1, begin + max_blocks))
    again = sorted(waiting, key=lambda p: (waiting[p], p))[:max_blocks]
    asked = [*range(begin, end), *again]
    if not asked:
        return 0
    waiting |= {p: waiting.get(p, 0) + 1 for p in asked}
    notes.write(waiting, end)
    positions = spark.createDataFrame([(p,) for p in asked], "position long").repartition(partitions)
    # Written once: replies lost with an executor would be fetched anew and could differ.
    fetched = scratch_path(spark, "poll")
    fetch.read_positions(positions, chain, transport_factory, policy).write.parquet(fetched)
    replies = spark.read.schema(T.SCHEMAS[table]).parquet(fetched)
    if chain == "bitcoin":
        listed = (N.chosen_bitcoin_blocks(replies)
                  .select(F.explode(F.slice(F.from_json("txids_json", "array<string>"), 1, N.BITCOIN_TX_CAP))
                          .alias("txid")).distinct())
        txs = fetch.read_bitcoin_transactions(listed, transport_factory, policy, partitions)
        txs.write.mode("append").options(**store.WRITE_OPTIONS).parquet(f"{root}/{T.BTC_TX_REPLIES}")
    replies.write.mode("append").options(**store.WRITE_OPTIONS).parquet(log_path)
    for row in answered(chain, replies).collect():
        waiting.pop(row.position, None)
    notes.write(waiting, end)
    return len(asked)


def collect_live(spark: SparkSession, chain: str, transport_factory, log_root: str, checkpoint: str,
                 make_cycle: Callable[[], ChainCycle], keep_going: Callable[[], bool] = lambda: True,
                 interval: float = 5.0, **poll_options) -> None:
    """Poll a chain and land what arrived, every ``interval`` seconds while ``keep_going()``.

    ``make_cycle`` is called after each poll, so a cycle sees the transaction replies that
    the poll logged. A poll or cycle that fails is logged in the metrics and the loop goes on; replies that a
    failed cycle left behind are landed by the next one. If there is nothing to land, an idle cycle is logged.
    """
    log_path = f"{log_root.rstrip('/')}/{LOGS[chain]}"
    while keep_going():
        began = time.monotonic()
        error = None
        try:
            poll_once(spark, chain, transport_factory, log_root, **poll_options)
        except Exception as failure:  # what is logged already can still land
            error = failure
        cycle = make_cycle()
        try:
            if store.exists(spark, log_path):
                start_cycles(spark, cycle, log_path, T.SCHEMAS[LOGS[chain]], checkpoint).awaitTermination()
        except Exception as failure:
            # A cycle that began has logged its own failure.
            error = None if cycle.started_cycles else failure
        if error is not None:
            cycle.log_failure(spark, error)
        elif not cycle.started_cycles:
            cycle.log_idle(spark)
        time.sleep(max(0.0, interval - (time.monotonic() - began)))
