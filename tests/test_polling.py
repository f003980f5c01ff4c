"""Polling loses no position: failed requests are asked again, and every cycle is logged."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.plans.collection import arrivals, live_collection
from ledgerflow.sources import fetch, store
from ledgerflow.streaming.collector import SolanaCycle, position_outcomes
from ledgerflow.streaming.poll import collect_live, poll_once
from tests.conftest import data_dir

POLICY = fetch.RetryPolicy(max_retries=2, sleep=lambda seconds: None)
# Made-up replies for the tests.
SOLANA_BLOCK = {"blockhash": "h", "blockHeight": 1, "blockTime": 1_700_000_000, "parentSlot": 1,
                "previousBlockhash": "g", "transactions": []}
BITCOIN_BLOCK = {"id": "abc", "height": 7, "version": 1, "timestamp": 1_700_000_000, "tx_count": 1, "size": 9,
                 "weight": 9, "merkle_root": "m", "previousblockhash": "p", "mediantime": 1, "nonce": 1, "bits": 1,
                 "difficulty": 1}


class Solana:
    """Slots 10 to 12: the first is there, the second limited while ``busy``, the third skipped by the chain."""

    def __init__(self, busy: bool):
        self.busy = busy

    def rpc(self, method, params):
        if method == "getSlot":
            return fetch.Response(200, json.dumps({"result": 12}))
        if params[0] == 11 and self.busy:
            return fetch.Response(429, "slow down")
        if params[0] == 12:
            return fetch.Response(200, json.dumps({"error": {"code": -32007, "message": "skipped"}}))
        return fetch.Response(200, json.dumps({"result": SOLANA_BLOCK}))


class Bitcoin:
    """Height 7, whose list of transactions fails while ``busy``."""

    def __init__(self, busy: bool):
        self.busy = busy

    def get(self, path):
        if path.endswith("/txids") and self.busy:
            raise TimeoutError("no answer")
        return fetch.Response(200, {"/blocks/tip/height": "7", "/block-height/7": "abc", "/block/abc/txids": '["t"]',
                                    "/block/abc": json.dumps(BITCOIN_BLOCK)}.get(path, "{}"))


def test_limited_slot_is_fetched_again(spark, tmp_path):
    logs = str(tmp_path)
    assert poll_once(spark, "solana", lambda: Solana(True), logs, start=10, policy=POLICY) == 3
    log = spark.read.parquet(os.path.join(logs, T.SOL_BLOCK_REPLIES))
    reasons = [(r.position, r.reason) for r in N.parse_solana_replies(log).collect()]
    assert sorted(reasons, key=str) == [(10, None), (11, "rpc_error_429"), (11, "rpc_error_429"), (12, "rpc_error_-32007")]
    assert poll_once(spark, "solana", lambda: Solana(False), logs, policy=POLICY) == 1
    assert poll_once(spark, "solana", lambda: Solana(False), logs, policy=POLICY) == 0
    log = spark.read.parquet(os.path.join(logs, T.SOL_BLOCK_REPLIES))
    assert {r.slot for r in N.solana_blocks_from_replies(log).collect()} == {10, 11}


def test_block_without_its_transaction_list_is_fetched_again(spark, tmp_path):
    logs = str(tmp_path)
    for busy, blocks in ((True, []), (False, [(7, '["t"]')])):
        assert poll_once(spark, "bitcoin", lambda busy=busy: Bitcoin(busy), logs, start=7, policy=POLICY) == 1
        log = spark.read.parquet(os.path.join(logs, T.BTC_BLOCK_REPLIES))
        assert [(r.block_height, r.txids_json) for r in N.chosen_bitcoin_blocks(log).collect()] == blocks
    assert sorted(r.http_status for r in log.collect()) == [0, 0, 200]


def test_live_collection_logs_failed_and_idle_cycles(spark, tmp_path):
    logs, out = str(tmp_path / "logs"), str(tmp_path / "store")
    none_landed = spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS])

    class Failing(SolanaCycle):
        def process(self, batch, key):
            raise ValueError("made to fail")

    def run(cycle, rounds):
        turns = iter([True] * rounds + [False])
        collect_live(spark, "solana", lambda: Solana(False), logs, str(tmp_path / "checkpoint"),
                     lambda: cycle(out, none_landed), lambda: next(turns), interval=0, start=10, policy=POLICY)

    run(Failing, 1)
    run(SolanaCycle, 2)
    cycles = store.read(spark, out, T.COLLECTION_METRICS).collect()
    assert sorted((r.error_count, r.records_collected) for r in cycles) == [(0, 0), (0, 2), (1, 0)]


def test_live_collection_survives_a_silent_endpoint(spark, tmp_path):
    """The tip fails first, then a request breaks; later rounds, with a new loop, land every slot once."""
    logs, out = str(tmp_path / "logs"), str(tmp_path / "store")
    none_landed = spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS])

    class Silent(Solana):
        def rpc(self, method, params):
            raise TimeoutError("no answer")

    class Garbled(Solana):
        def rpc(self, method, params):
            return fetch.Response(200, "<html>") if method != "getSlot" else super().rpc(method, params)

    def cycle():
        made = SolanaCycle(out, none_landed)
        made.keeps_polls = True
        return made

    def broken():
        raise RuntimeError("no transport")

    for transport in (lambda: Silent(False), broken, lambda: Garbled(False), lambda: Solana(True), lambda: Solana(False), lambda: Solana(False)):
        turns = iter([True, False])
        collect_live(spark, "solana", transport, logs, str(tmp_path / "checkpoint"), cycle, lambda: next(turns), interval=0,
                     start=10, policy=POLICY)
    assert sorted(r.slot for r in store.read(spark, out, T.SOLANA_BLOCKS).collect()) == [10, 11]
    found = {r.position: (r.outcome, r.failed_replies) for r in position_outcomes(spark, out).collect()}
    # Two garbled or limited requests count twice where the policy repeats them.
    assert found == {10: ("landed", 1), 11: ("landed", 3), 12: ("skipped", 2)}
    assert store.read(spark, out, T.COLLECTION_METRICS).count() == 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replayed_live_loop(spark, scale):
    """Outcomes of the recorded replies against a recount in plain Python."""
    root = os.path.join(data_dir(), scale)
    want = {}
    for chain, parse, log in (("bitcoin", N.parse_bitcoin_block_replies, T.BTC_BLOCK_REPLIES), ("solana", N.parse_solana_replies, T.SOL_BLOCK_REPLIES)):
        replies = {}
        for r in parse(T.read_table(spark, root, log)).collect():
            listed = True
            if chain == "bitcoin":
                try:
                    listed = isinstance(json.loads(r.txids_json or ""), list)
                except ValueError:
                    listed = False
            replies.setdefault(r.position, []).append((r.requested_at, r.usable and listed, r.reason == "rpc_error_-32007"))
        for position, found in replies.items():
            at = min((t for t, usable, _ in found if usable), default=None)
            outcome = "landed" if at else "skipped" if any(skipped for *_, skipped in found) else "pending"
            want[chain, position] = (outcome, sum(at is None or t < at for t, *_ in found), at)
    assert {(r.chain, r.position): (r.outcome, r.failed_replies, r.landed_at) for r in live_collection(spark, root).collect()} == want


def test_replayed_replies_arrive_in_order_from_many_tasks(spark):
    log = spark.range(0, 900, 1, 6).select(F.timestamp_seconds((F.col("id") * 7) % 900).alias("requested_at"))
    parts = arrivals(log, 3)
    assert [part.rdd.getNumPartitions() for part in parts] == [6, 6, 6]
    spans = [part.agg(F.min("requested_at"), F.max("requested_at"), F.count("*")).first() for part in parts]
    assert spans[0][1] < spans[1][0] and spans[1][1] < spans[2][0]
    assert sum(s[2] for s in spans) == 900 and all(290 < s[2] < 310 for s in spans)
