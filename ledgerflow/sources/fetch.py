"""Fetch chain data from node and explorer APIs as Spark sources.

Requests are a DataFrame of heights, slots or txids; ``mapInPandas`` tasks
fetch them, so the number of partitions bounds the concurrency against an
endpoint. Every attempt becomes one row in the same schema as the recorded
reply logs (status, attempt, body, request time), so fetched data flows
through the same normalisation, validation and rejection as recorded data.

Retries follow the collector's policy: a 429 waits ``Retry-After`` or a delay
that doubles up to 300 s (and halves again after a success); a 404 means "not
yet" and is not retried; other errors wait 2^attempt s. The transport is a
picklable factory, so tests replay recorded payloads without a network.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerflow import tables as T


@dataclass
class Response:
    """One HTTP or JSON-RPC reply: status, body text and any Retry-After seconds."""
    status: int
    body: str | None
    retry_after: float | None = None


class HttpTransport:
    """GET and JSON-RPC POST over HTTP with a timeout (10 s by default)."""

    def __init__(self, base_url: str, timeout: float = 10.0):
        self.base_url, self.timeout = base_url.rstrip("/"), timeout

    def _send(self, req: urllib.request.Request) -> Response:
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return Response(resp.status, resp.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as err:
            retry = err.headers.get("Retry-After") if err.headers else None
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return Response(err.code, body, float(retry) if retry and retry.isdigit() else None)

    def get(self, path: str) -> Response:
        return self._send(urllib.request.Request(f"{self.base_url}{path}"))

    def rpc(self, method: str, params: list) -> Response:
        payload = json.dumps({"jsonrpc": "2.0", "id": 1, "method": method, "params": params}).encode()
        req = urllib.request.Request(self.base_url, data=payload, headers={"Content-Type": "application/json"})
        return self._send(req)


@dataclass(frozen=True)
class SharedRate:
    """One limit of requests a second for all ``tasks`` that ask an endpoint at the same time.

    Time is cut into turns of 1 / per_second seconds, which go round the tasks. A task sends one request in a turn of
    its own, so tasks need only the clock, not each other, and one that restarts elsewhere keeps to the same turns.
    Speculative copies of a task would share its turns: leave speculation off for jobs that fetch.
    """
    per_second: float
    tasks: int

    def next_turn(self, task: int, now: float, last: int) -> tuple[int, float]:
        """The task's next turn after ``last``, and the seconds until it begins."""
        turn = max(last, math.floor((now * self.per_second - task) / self.tasks)) + 1
        return turn, max(0.0, (turn * self.tasks + task) / self.per_second - now)


@dataclass
class RetryPolicy:
    """Retry limits and delays, with injectable sleep and clock, and the rate that all tasks share, if any."""
    max_retries: int = 3
    first_delay: float = 1.0
    max_delay: float = 300.0
    sleep: Callable[[float], None] = field(default=time.sleep)
    clock: Callable[[], dt.datetime] = field(default=lambda: dt.datetime.now(dt.timezone.utc))
    rate: SharedRate | None = None

    def replaced(self, **changes) -> RetryPolicy:
        return replace(self, **changes)


class Fetcher:
    """Runs one request with retries and records every attempt."""

    def __init__(self, policy: RetryPolicy):
        self.policy = policy
        self.delay = policy.first_delay
        self.turn = -1

    def _wait_for_turn(self) -> None:
        if self.policy.rate is not None:
            context = TaskContext.get()
            task = context.partitionId() % self.policy.rate.tasks if context else 0
            self.turn, pause = self.policy.rate.next_turn(task, self.policy.clock().timestamp(), self.turn)
            self.policy.sleep(pause)

    def attempts(self, call: Callable[[], Response]) -> list[tuple[int, dt.datetime, Response]]:
        out = []
        for attempt in range(1, self.policy.max_retries + 1):
            self._wait_for_turn()
            at = self.policy.clock()
            try:
                resp = call()
            except OSError as err:  # timeouts and connection errors are recorded as status 0
                resp = Response(0, f"{type(err).__name__}: {err}")
            out.append((attempt, at, resp))
            if resp.status == 429:
                self.policy.sleep(resp.retry_after if resp.retry_after is not None else self.delay)
                self.delay = min(self.delay * 2, self.policy.max_delay)
                continue
            if resp.status == 404 or 200 <= resp.status < 300:
                if 200 <= resp.status < 300:
                    self.delay = max(self.policy.first_delay, self.delay / 2)
                return out
            if attempt < self.policy.max_retries:
                self.policy.sleep(2 ** (attempt - 1))
        return out


def _ts(value: dt.datetime) -> pd.Timestamp:
    ts = pd.Timestamp(value)
    return ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")


def _bitcoin_blocks(transport_factory, policy):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        fetcher = Fetcher(policy)

        def fetch_block(height: int) -> list[tuple]:
            """One row per failed attempt, and the block itself once its list of transactions is there too."""
            rows = []

            def get(path: str):
                *failed, last = fetcher.attempts(lambda: transport.get(path))
                if last[2].status != 200:
                    failed, last = [*failed, last], None
                rows.extend((height, _ts(at), r.status, attempt, r.body, None) for attempt, at, r in failed)
                return last

            if found := get(f"/block-height/{height}"):
                path = f"/block/{(found[2].body or '').strip()}"
                if (block := get(path)) and (txids := get(f"{path}/txids")):
                    attempt, at, reply = block
                    rows.append((height, _ts(at), reply.status, attempt, reply.body, txids[2].body))
            return rows

        for pdf in batches:
            yield pd.DataFrame([row for height in pdf["position"] for row in fetch_block(int(height))],
                               columns=T.columns_of(T.BTC_BLOCK_REPLIES))
    return run


def read_positions(positions: DataFrame, chain: str, transport_factory, policy: RetryPolicy | None = None) -> DataFrame:
    """Block replies for a DataFrame of heights, slots or block numbers (position), in the chain's log schema."""
    policy = policy or RetryPolicy()
    if chain == "bitcoin":
        return positions.mapInPandas(_bitcoin_blocks(transport_factory, policy), T.SCHEMAS[T.BTC_BLOCK_REPLIES])
    method, params, table = {
        "solana": ("getBlock", lambda s: [s, SOLANA_GET_BLOCK_OPTIONS], T.SOL_BLOCK_REPLIES),
        "ethereum": ("eth_getBlockByNumber", lambda n: [hex(n), True], T.ETH_BLOCK_REPLIES)}[chain]
    return positions.mapInPandas(_rpc_blocks(transport_factory, policy, method, params), T.SCHEMAS[table])


def read_bitcoin(spark: SparkSession, start: int, end: int, transport_factory,
                 policy: RetryPolicy | None = None, partitions: int = 8) -> DataFrame:
    """Block replies for heights [start, end): one row per attempt, as in btc_block_replies."""
    heights = spark.range(start, end, numPartitions=partitions).withColumnRenamed("id", "position")
    return read_positions(heights, "bitcoin", transport_factory, policy)


def _bitcoin_txs(transport_factory, policy):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        fetcher = Fetcher(policy)
        for pdf in batches:
            rows = []
            for txid in pdf["txid"]:
                for a, t, r in fetcher.attempts(lambda x=txid: transport.get(f"/tx/{x}")):
                    rows.append((txid, _ts(t), r.status, r.body))
            yield pd.DataFrame(rows, columns=T.columns_of(T.BTC_TX_REPLIES))
    return run


def read_bitcoin_transactions(txids: DataFrame, transport_factory, policy: RetryPolicy | None = None,
                              partitions: int = 8) -> DataFrame:
    """Transaction replies for a DataFrame of txids, as in btc_tx_replies."""
    return (txids.select("txid").repartition(partitions)
            .mapInPandas(_bitcoin_txs(transport_factory, policy or RetryPolicy()), T.SCHEMAS[T.BTC_TX_REPLIES]))


# getBlock options the collector uses: JSON encoding, full transactions, no rewards.
SOLANA_GET_BLOCK_OPTIONS = {"encoding": "json", "transactionDetails": "full", "rewards": False,
                            "maxSupportedTransactionVersion": 0}


def _reply_text(reply: Response) -> str:
    """The reply as logged; an HTTP failure becomes a JSON-RPC error whose code is the status."""
    if 200 <= reply.status < 300:
        return reply.body or ""
    return json.dumps({"jsonrpc": "2.0", "error": {"code": reply.status, "message": reply.body or ""}, "id": 1})


def _rpc_blocks(transport_factory, policy, method: str, params: Callable[[int], list]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        fetcher = Fetcher(policy)
        for pdf in batches:
            rows = []
            for position in pdf["position"]:
                tries = fetcher.attempts(lambda p=int(position): transport.rpc(method, params(p)))
                rows.extend((int(position), _ts(at), _reply_text(resp)) for _, at, resp in tries)
            yield pd.DataFrame(rows, columns=["position", "requested_at", "reply_json"])
    return run


def read_solana(spark: SparkSession, start: int, end: int, transport_factory,
                policy: RetryPolicy | None = None, partitions: int = 8) -> DataFrame:
    """getBlock replies for slots [start, end), as in sol_block_replies (errors kept in the reply)."""
    slots = spark.range(start, end, numPartitions=partitions).withColumnRenamed("id", "position")
    return read_positions(slots, "solana", transport_factory, policy)


def read_ethereum(spark: SparkSession, start: int, end: int, transport_factory,
                  policy: RetryPolicy | None = None, partitions: int = 8) -> DataFrame:
    """eth_getBlockByNumber(n, true) replies for [start, end), as in eth_block_replies."""
    numbers = spark.range(start, end, numPartitions=partitions).withColumnRenamed("id", "position")
    return read_positions(numbers, "ethereum", transport_factory, policy)


def chain_tip(chain: str, transport, policy: RetryPolicy | None = None) -> int | None:
    """The chain's newest height or slot (asked for on the driver), or None if no request is answered."""
    method = {"solana": "getSlot", "ethereum": "eth_blockNumber"}.get(chain)
    ask = (lambda: transport.rpc(method, [])) if method else (lambda: transport.get("/blocks/tip/height"))
    reply = Fetcher(policy or RetryPolicy()).attempts(ask)[-1][2]
    try:
        if reply.status != 200 or not reply.body:
            return None
        result = json.loads(reply.body)
        result = result.get("result") if method else result
        return int(result, 16) if isinstance(result, str) else int(result)
    except (ValueError, TypeError, AttributeError):
        return None
