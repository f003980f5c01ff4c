"""Fetching a whole range of past blocks, with requests that share one rate and progress that survives a stop.

The wanted positions are dealt into slices. A slice is asked for in rounds: each request goes to every position that
has no answer yet, so one Spark job sends it and the next round waits longer. What came back is written before
anything is decided from it; the slice then lands as one collection cycle, and its outcomes are noted last.
A backfill that was stopped finds the finished steps in its folder and goes on behind them.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators.normalize import BITCOIN_TX_CAP
from ledgerflow.session import scratch_path
from ledgerflow.sources import fetch, store
from ledgerflow.streaming.collector import ChainCycle
from ledgerflow.streaming.poll import LOGS, PARSERS, SKIPPED

#: Requests for a position that gets no answer.
REQUESTS = 3
#: Positions that are fetched and landed together; a stop repeats at most one unfinished step of as many.
SLICE_POSITIONS = 20_000


def judged(chain: str, replies: DataFrame) -> DataFrame:
    """Parsed replies with ``usable`` and ``skipped``; a Bitcoin block needs its list of transactions too."""
    parsed = PARSERS[chain](replies)
    if chain == "bitcoin":
        parsed = parsed.withColumn("usable", F.col("usable") & F.json_array_length("txids_json").isNotNull())
    skipped = F.coalesce(F.col("reason") == SKIPPED, F.lit(False)) if chain == "solana" else F.lit(False)
    return parsed.withColumn("skipped", skipped)


class Endpoint:
    """A chain's API, asked by ``at_once`` tasks that together send at most ``per_second`` requests."""

    def __init__(self, chain: str, transport_factory, per_second: float, at_once: int = 8,
                 policy: fetch.RetryPolicy | None = None):
        policy = policy or fetch.RetryPolicy()
        rate = fetch.SharedRate(per_second, at_once)
        self.chain, self.transport_factory, self.at_once = chain, transport_factory, at_once
        self.policy = policy.replaced(rate=rate)
        self.once = policy.replaced(rate=rate, max_retries=1)

    def blocks(self, positions: DataFrame, request: int) -> DataFrame:
        """One reply for each position; repeated requests wait first, twice as long each time."""
        if request > 1:
            self.policy.sleep(min(self.policy.max_delay, self.policy.first_delay * 2 ** (request - 1)))
        return fetch.read_positions(positions.repartition(self.at_once, "position"), self.chain, self.transport_factory, self.once)

    def transactions(self, txids: DataFrame) -> DataFrame:
        return fetch.read_bitcoin_transactions(txids, self.transport_factory, self.policy, self.at_once)


class Replay:
    """Recorded logs in place of an API: the n-th request for a position gets its n-th logged reply, if there is one.

    Of replies logged at the same moment usable ones come first, then skips.
    """

    def __init__(self, chain: str, log: DataFrame, tx_log: DataFrame | None = None):
        path, columns = scratch_path(log.sparkSession, "numbered-replies"), T.columns_of(LOGS[chain])
        kind = F.when(F.col("usable"), 0).when(F.col("skipped"), 1).otherwise(2)
        text = "block_json" if chain == "bitcoin" else "reply_json"
        turn = F.row_number().over(Window.partitionBy("position").orderBy("requested_at", kind, text))
        judged(chain, log).select(*columns, turn.alias("request")).filter(F.col("request") <= REQUESTS).write.parquet(path)
        self.log, self.columns, self.tx_log = log.sparkSession.read.parquet(path), columns, tx_log

    def blocks(self, positions: DataFrame, request: int) -> DataFrame:
        return self.log.filter(F.col("request") == request).join(positions, "position", "left_semi").select(*self.columns)

    def transactions(self, txids: DataFrame) -> DataFrame:
        return self.tx_log.join(txids, "txid", "left_semi")


class Backfill:
    """One backfill of a chain; ``folder`` keeps its progress and its name marks what it lands.

    ``make_cycle`` takes the replies for a slice's transactions (None but for Bitcoin) and returns the
    cycle that lands the slice.
    """

    def __init__(self, spark: SparkSession, chain: str, source: Endpoint | Replay, folder: str,
                 make_cycle: Callable[[DataFrame | None], ChainCycle], slice_positions: int = SLICE_POSITIONS):
        self.spark, self.chain, self.source, self.folder = spark, chain, source, folder.rstrip("/")
        self.make_cycle, self.slice_positions = make_cycle, slice_positions

    def _step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows of a step: those written by its first finished try, else made and written now."""
        folder = f"{self.folder}/{name}"
        tries = [f"{folder}/{t}" for t in store.names_in(self.spark, folder)]
        done = next((t for t in tries if store.exists(self.spark, f"{t}/_SUCCESS")), None)
        if done is None:
            done = f"{folder}/{time.time_ns():020d}"
            make().write.parquet(done)
        return self.spark.read.parquet(done)

    def _dealt(self, wanted: DataFrame, landed: DataFrame) -> DataFrame:
        missing = wanted.select("position").dropna().distinct().join(landed.select("position"), "position", "left_anti").persist()
        slices = max(1, math.ceil(missing.count() / self.slice_positions))
        return missing.repartitionByRange(slices, "position").withColumn("slice", F.spark_partition_id())

    def _fetch(self, number: int, positions: DataFrame) -> DataFrame:
        """All replies for a slice: up to ``REQUESTS`` for each position, none after an answer."""
        waiting, replies = positions, []
        for request in range(1, REQUESTS + 1):
            got = self._step(f"replies/{number}/{request}", lambda: self.source.blocks(waiting, request))
            replies.append(got)
            waiting = judged(self.chain, got).filter(~F.col("usable") & ~F.col("skipped")).select("position").distinct()
            if waiting.isEmpty():
                break
        every = replies[0]
        for more in replies[1:]:
            every = every.unionByName(more)
        return every

    def _land(self, number: int, replies: DataFrame) -> None:
        transactions = None
        if self.chain == "bitcoin":
            listed = judged(self.chain, replies).filter("usable").select(
                F.explode(F.slice(F.from_json("txids_json", "array<string>"), 1, BITCOIN_TX_CAP)).alias("txid")).distinct()
            transactions = self._step(f"transactions/{number}", lambda: self.source.transactions(listed))
        cycle = self.make_cycle(transactions)
        cycle.keeps_polls = True
        cycle.batch_owner = f"{self.chain}-{self.folder.rsplit('/', 1)[-1]}"
        cycle(replies, number)

    def _outcomes(self, number: int, positions: DataFrame) -> DataFrame:
        replies = self._fetch(number, positions)
        self._land(number, replies)
        asked = judged(self.chain, replies).groupBy("position").agg(
            F.count("*").alias("requests"), F.bool_or("usable").alias("usable"), F.bool_or("skipped").alias("skipped"))
        outcome = F.when(F.col("usable"), "landed").when(F.col("skipped"), "skipped").otherwise("failed")
        return positions.join(asked, "position", "left").select(
            F.lit(self.chain).alias("chain"), "position", outcome.alias("outcome"), F.coalesce("requests", F.lit(0)).cast("long").alias("requests"))

    def run(self, wanted: DataFrame, landed: DataFrame) -> DataFrame:
        """Fetch and land the ``wanted`` positions that are not ``landed`` (both: position).

        Returns chain, position, outcome and requests for each position asked for: ``landed``, ``skipped`` by the
        chain, or ``failed``. Run again with the same folder, it finishes the positions that were dealt first.
        """
        dealt = self._step("positions", lambda: self._dealt(wanted, landed))
        numbers = sorted(r.slice for r in dealt.select("slice").distinct().collect())
        found = self.spark.createDataFrame([], "chain string, position long, outcome string, requests long")
        parts = [self._step(f"outcomes/{n}", lambda n=n: self._outcomes(n, dealt.filter(F.col("slice") == n).select("position")))
                 for n in numbers]
        for part in parts:
            found = found.unionByName(part)
        return found
