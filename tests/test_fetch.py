"""Fetch sources against a replay transport: retries, rate limits and the same landed rows
as the recorded reply logs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.sources import fetch
from tests.conftest import data_dir

FIXED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


class ReplayTransport:
    """Serves recorded payloads; the first request of each path in ``limited`` gets a 429."""

    def __init__(self, paths: dict, rpc: dict, limited: frozenset = frozenset()):
        self.paths, self.rpc_replies, self.limited, self.seen = paths, rpc, limited, set()

    def get(self, path):
        if path in self.limited and path not in self.seen:
            self.seen.add(path)
            return fetch.Response(429, None, retry_after=7)
        status, body = self.paths.get(path, (404, "Not found"))
        return fetch.Response(status, body)

    def rpc(self, method, params):
        body = self.rpc_replies.get((method, params[0]))
        if body is None:
            body = json.dumps({"jsonrpc": "2.0", "error": {"code": -32007, "message": "skipped"}, "id": 1})
        return fetch.Response(200, body)


def _policy():
    waits = []
    return fetch.RetryPolicy(sleep=waits.append, clock=lambda: FIXED), waits


def test_bitcoin_fetch_matches_recorded_blocks_and_transactions(spark):
    root = os.path.join(data_dir(), "sf0.01")
    recorded = T.read_table(spark, root, T.BTC_BLOCK_REPLIES)
    blocks = N.bitcoin_blocks_from_replies(recorded).collect()
    chosen = {r.block_height: r for r in N.chosen_bitcoin_blocks(recorded).collect()}
    raw = {r.position: r for r in recorded.where("http_status = 200").collect()}
    paths = {}
    for h, b in chosen.items():
        paths[f"/block-height/{h}"] = (200, b.block_hash)
        paths[f"/block/{b.block_hash}"] = (200, raw[h].block_json)
        paths[f"/block/{b.block_hash}/txids"] = (200, b.txids_json)
    for r in T.read_table(spark, root, T.BTC_TX_REPLIES).where("http_status = 200").collect():
        paths.setdefault(f"/tx/{r.txid}", (200, r.tx_json))
    first = min(chosen)
    transport = ReplayTransport(paths, {}, frozenset({f"/block-height/{first}"}))
    policy, _ = _policy()
    lo, hi = min(chosen), max(chosen) + 3
    fetched = fetch.read_bitcoin(spark, lo, hi, lambda: transport, policy, partitions=2)
    rows = fetched.collect()
    assert {r.http_status for r in rows if r.position == first} == {429, 200}
    assert all(r.http_status == 404 for r in rows if r.position > max(chosen))
    got = N.bitcoin_blocks_from_replies(fetched).drop("collected_at").collect()
    want = [tuple(r)[:-2] + (r.source,) for r in blocks]
    assert sorted(tuple(r) for r in got) == sorted(want)
    listed = N.chosen_bitcoin_blocks(fetched).select(
        F.explode(F.slice(F.from_json("txids_json", "array<string>"), 1, 25)).alias("txid"))
    tx_replies = fetch.read_bitcoin_transactions(listed, lambda: transport, policy, partitions=2)
    txs = N.bitcoin_transactions_from_replies(fetched, tx_replies).drop("collected_at")
    expected = N.bitcoin_transactions_from_replies(recorded, T.read_table(spark, root, T.BTC_TX_REPLIES)) \
        .drop("collected_at")
    assert sorted(tuple(r) for r in txs.collect()) == sorted(tuple(r) for r in expected.collect())


def test_solana_fetch_keeps_errors_and_matches_transactions(spark):
    root = os.path.join(data_dir(), "sf0.01")
    recorded = T.read_table(spark, root, T.SOL_BLOCK_REPLIES)
    replies = {}
    for r in recorded.orderBy("requested_at", "reply_json").collect():
        replies.setdefault(("getBlock", r.position), r.reply_json)
    transport = ReplayTransport({}, replies)
    policy, waits = _policy()
    positions = sorted(p for _, p in replies)
    fetched = fetch.read_solana(spark, positions[0], positions[0] + 3, lambda: transport, policy, partitions=2)
    assert fetched.count() == 3 and waits == []
    keep = ["slot", "tx_index", "signature", "fee", "status"]
    for p in positions:
        one = fetch.read_solana(spark, p, p + 1, lambda: transport, policy, partitions=1)
        got = N.solana_transactions_from_replies(one).select(*keep).collect()
        want = (N.solana_transactions_from_replies(recorded).where(F.col("slot") == p).select(*keep).collect())
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_retry_policy_backs_off_and_stops():
    waits = []
    policy = fetch.RetryPolicy(max_retries=3, sleep=waits.append, clock=lambda: FIXED)
    fetcher = fetch.Fetcher(policy)
    calls = iter([fetch.Response(429, None), fetch.Response(429, None), fetch.Response(502, "<html>")])
    tries = fetcher.attempts(lambda: next(calls))
    assert [r.status for _, _, r in tries] == [429, 429, 502]
    assert waits == [1.0, 2.0] and fetcher.delay == 4.0
    server_errors = iter([fetch.Response(502, "x"), fetch.Response(502, "x"), fetch.Response(200, "ok")])
    tries = fetcher.attempts(lambda: next(server_errors))
    assert [r.status for _, _, r in tries] == [502, 502, 200]
    assert waits[2:] == [1, 2] and fetcher.delay == 2.0
    assert [r.status for _, _, r in fetcher.attempts(lambda: fetch.Response(404, "none"))] == [404]


def test_chain_tip():
    transport = ReplayTransport({"/blocks/tip/height": (200, "827000")},
                                {("getSlot", None): json.dumps({"result": 245500000})})
    assert fetch.chain_tip("bitcoin", transport) == 827000

    class Rpc(ReplayTransport):
        def rpc(self, method, params):
            return fetch.Response(200, json.dumps({"result": "0x10" if method == "eth_blockNumber" else 5}))

    assert fetch.chain_tip("ethereum", Rpc({}, {})) == 16
    assert fetch.chain_tip("solana", Rpc({}, {})) == 5


def test_poll_advances_from_its_log_and_feeds_collection(spark, tmp_path):
    from ledgerflow.operators import normalize as NO
    from ledgerflow.streaming import collector as C
    from ledgerflow.streaming.poll import poll_once

    root = os.path.join(data_dir(), "sf0.01")
    recorded = T.read_table(spark, root, T.SOL_BLOCK_REPLIES)
    replies = {}
    for r in recorded.orderBy("requested_at", "reply_json").collect():
        replies.setdefault(("getBlock", r.position), r.reply_json)
    first = min(p for _, p in replies)
    tip = first + 5

    class Tip(ReplayTransport):
        def rpc(self, method, params):
            if method == "getSlot":
                return fetch.Response(200, json.dumps({"result": tip}))
            return super().rpc(method, params)

    transport = Tip({}, replies)
    policy, _ = _policy()
    logs = str(tmp_path / "logs")
    assert poll_once(spark, "solana", lambda: transport, logs, start=first, max_blocks=4, policy=policy) == 4
    assert poll_once(spark, "solana", lambda: transport, logs, start=first, max_blocks=4, policy=policy) == 2
    assert poll_once(spark, "solana", lambda: transport, logs, start=first, max_blocks=4, policy=policy) == 0
    log = spark.read.parquet(os.path.join(logs, T.SOL_BLOCK_REPLIES))
    assert sorted(r.position for r in log.select("position").collect()) == list(range(first, tip + 1))
    out = str(tmp_path / "store")
    empty = spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS])
    q = C.start_cycles(spark, C.SolanaCycle(out, empty), os.path.join(logs, T.SOL_BLOCK_REPLIES),
                       T.SCHEMAS[T.SOL_BLOCK_REPLIES], os.path.join(out, "_ck"))
    q.awaitTermination()
    q.stop()
    landed = {r.slot for r in spark.read.parquet(os.path.join(out, T.SOLANA_BLOCKS)).collect()}
    assert landed == {r.slot for r in NO.solana_blocks_from_replies(log).collect()}


def test_bitcoin_poll_logs_transactions_with_blocks(spark, tmp_path):
    from ledgerflow.streaming.poll import poll_once

    root = os.path.join(data_dir(), "sf0.01")
    recorded = T.read_table(spark, root, T.BTC_BLOCK_REPLIES)
    chosen = {r.block_height: r for r in N.chosen_bitcoin_blocks(recorded).collect()}
    raw = {r.position: r for r in recorded.where("http_status = 200").collect()}
    height = min(chosen)
    b = chosen[height]
    paths = {f"/block-height/{height}": (200, b.block_hash), f"/block/{b.block_hash}": (200, raw[height].block_json),
             f"/block/{b.block_hash}/txids": (200, b.txids_json), "/blocks/tip/height": (200, str(height))}
    for r in T.read_table(spark, root, T.BTC_TX_REPLIES).where("http_status = 200").collect():
        paths.setdefault(f"/tx/{r.txid}", (200, r.tx_json))
    transport = ReplayTransport(paths, {})
    policy, _ = _policy()
    logs = str(tmp_path / "logs")
    assert poll_once(spark, "bitcoin", lambda: transport, logs, start=height, policy=policy) == 1
    blocks = spark.read.parquet(os.path.join(logs, T.BTC_BLOCK_REPLIES))
    txs = spark.read.parquet(os.path.join(logs, T.BTC_TX_REPLIES))
    got = N.bitcoin_transactions_from_replies(blocks, txs).select("tx_index", "tx_hash", "fee").collect()
    want = (N.bitcoin_transactions_from_replies(recorded, T.read_table(spark, root, T.BTC_TX_REPLIES))
            .where(F.col("block_height") == height).select("tx_index", "tx_hash", "fee").collect())
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(got) > 0
