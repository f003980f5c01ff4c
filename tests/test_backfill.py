"""Backfills ask for what the tables lack, keep to one rate and go on after a stop."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from ledgerflow import tables as T
from ledgerflow.plans.collection import range_backfill
from ledgerflow.sources import fetch, store
from ledgerflow.streaming import backfill as B
from ledgerflow.streaming.collector import BitcoinCycle, SolanaCycle
from tests.conftest import data_dir

POLICY = fetch.RetryPolicy(sleep=lambda seconds: None)
BUSY, SKIP = {"error": {"code": 429}}, {"error": {"code": -32007}}


def block(slot):
    """A made-up getBlock reply with one transaction."""
    transaction = {"meta": {"err": None, "fee": 5000}, "transaction": {"signatures": [f"s{slot}"]}}
    return {"result": {"blockhash": f"h{slot}", "blockHeight": slot, "blockTime": 1_700_000_000 + slot, "parentSlot": slot - 1,
                       "previousBlockhash": f"h{slot - 1}", "transactions": [transaction]}}


def solana_log(spark, replies):
    """A log with the given (slot, second, reply) rows."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(slot, start + dt.timedelta(seconds=s), json.dumps(r)) for slot, s, r in replies],
                                 T.SCHEMAS[T.SOL_BLOCK_REPLIES])


def positions(spark, numbers):
    return spark.createDataFrame([(n,) for n in numbers], "position long")


def rows(found):
    return {r.position: (r.outcome, r.requests) for r in found.collect()}


def test_outcomes_and_landed_rows(spark, tmp_path):
    log = solana_log(spark, [
        (1, 0, block(1)),                                                 # landed before
        (2, 0, BUSY), (2, 1, block(2)), (2, 2, block(2)),                 # no request after the answer
        (3, 5, BUSY), (3, 5, SKIP), (3, 6, block(3)),                     # a skip comes before a failure of the same time
        (4, 0, BUSY), (4, 1, BUSY), (4, 2, BUSY), (4, 3, block(4)),       # the fourth reply is never asked for
        (5, 0, BUSY), (5, 0, BUSY)])                                      # repeated rows are replies of their own
    out, none = str(tmp_path / "store"), spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS])
    job = B.Backfill(spark, "solana", B.Replay("solana", log), str(tmp_path / "work"), lambda _: SolanaCycle(out, none), slice_positions=2)
    want = {2: ("landed", 2), 3: ("skipped", 1), 4: ("failed", 3), 5: ("failed", 2), 9: ("failed", 0)}
    asked = positions(spark, [1, 2, 2, 3, 4, 5, 9, None])
    for _ in range(2):  # run again, nothing changes
        assert rows(job.run(asked, positions(spark, [1]))) == want
        assert [r.slot for r in store.read(spark, out, T.SOLANA_BLOCKS).collect()] == [2]
        assert [r.signature for r in store.read(spark, out, T.SOLANA_TRANSACTIONS).collect()] == ["s2"]


@pytest.mark.parametrize("broken_at", ["second request", "landing", "after landing"])
def test_stopped_backfill_goes_on(spark, tmp_path, broken_at):
    log = solana_log(spark, [(n, s, block(n) if s == n % 3 else BUSY) for n in range(1, 9) for s in range(3)])
    out, none, sent = str(tmp_path / "store"), spark.createDataFrame([], T.SCHEMAS[T.SOLANA_BLOCKS]), Counter()
    broken = [True]

    def fail(where):
        if where == broken_at and broken:
            broken.clear()
            raise RuntimeError("stopped by the test")

    class Source(B.Replay):
        def blocks(self, wanted, request):
            if request == 2:
                fail("second request")
            sent.update((r.position, request) for r in wanted.collect())
            return super().blocks(wanted, request)

    class Cycle(SolanaCycle):
        def __call__(self, batch, batch_id):
            fail("landing")
            super().__call__(batch, batch_id)
            fail("after landing")

    def run():
        return B.Backfill(spark, "solana", Source("solana", log), str(tmp_path / "work"), lambda _: Cycle(out, none), 4).run(
            positions(spark, range(1, 9)), positions(spark, []))

    with pytest.raises(RuntimeError, match="stopped by the test"):
        run()
    assert rows(run()) == {n: ("landed", n % 3 + 1) for n in range(1, 9)}
    assert set(sent.values()) == {1}
    assert sorted(r.slot for r in store.read(spark, out, T.SOLANA_BLOCKS).collect()) == list(range(1, 9))
    assert store.read(spark, out, T.SOLANA_TRANSACTIONS).count() == 8


class Bitcoin:
    """Heights 7 and 8, made up; the second is never found."""

    def get(self, path):
        found = {"/block-height/7": "abc", "/block/abc/txids": '["t"]',
                 "/block/abc": json.dumps({"id": "abc", "timestamp": 1_700_000_000, "tx_count": 1, "size": 9, "weight": 9,
                                           "merkle_root": "m", "previousblockhash": "p", "nonce": 1, "difficulty": 1}),
                 "/tx/t": json.dumps({"txid": "t", "size": 1, "weight": 4, "fee": 2, "vin": [{}], "vout": [{}]})}.get(path)
        return fetch.Response(200, found) if found else fetch.Response(404, None)


def test_bitcoin_endpoint(spark, tmp_path):
    out, none, pauses = str(tmp_path / "store"), spark.createDataFrame([], T.SCHEMAS[T.BITCOIN_BLOCKS]), []
    source = B.Endpoint("bitcoin", Bitcoin, per_second=1000, at_once=2, policy=POLICY)
    source.policy = source.policy.replaced(sleep=pauses.append)
    found = B.Backfill(spark, "bitcoin", source, str(tmp_path / "work"), lambda txs: BitcoinCycle(out, txs, none))
    source.transactions = lambda txids: fetch.read_bitcoin_transactions(txids, Bitcoin, POLICY, 2)
    assert rows(found.run(positions(spark, [7, 8]), positions(spark, []))) == {7: ("landed", 1), 8: ("failed", 3)}
    assert pauses == [2, 4]  # repeated requests wait longer each time
    assert [(r.tx_hash, r.block_height) for r in store.read(spark, out, T.BITCOIN_TRANSACTIONS).collect()] == [("t", 7)]


def test_tasks_share_one_rate():
    """Four tasks of different speed, one restarted at every request, together send one request in each turn at most."""
    rate, turns = fetch.SharedRate(per_second=5, tasks=4), []
    for task, busy in enumerate([0.0, 0.01, 0.9, 2.3]):
        now, last = 1_700_000_000.03 + task / 7, -1
        for _ in range(50):
            turn, pause = rate.next_turn(task, now, -1 if task == 2 else last)
            now, last = now + pause + 1e-4 + busy, turn
            turns.append(turn * rate.tasks + task)
            assert turns[-1] / rate.per_second == pytest.approx(now - busy, abs=1e-3)
    assert len(set(turns)) == len(turns)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_recorded_logs(spark, scale):
    """Outcomes of the recorded replies against a recount in plain Python."""
    root, want = os.path.join(data_dir(), scale), {}
    for chain, log, table, key in (("bitcoin", T.BTC_BLOCK_REPLIES, T.BITCOIN_BLOCKS, "block_height"),
                                   ("solana", T.SOL_BLOCK_REPLIES, T.SOLANA_BLOCKS, "slot"),
                                   ("ethereum", T.ETH_BLOCK_REPLIES, T.ETHEREUM_BLOCKS, "block_number")):
        landed = {r[0] for r in T.read_table(spark, root, table).select(key).collect()}
        replies = {}
        for r in B.judged(chain, T.read_table(spark, root, log)).collect():
            if r.position not in landed:
                replies.setdefault(r.position, []).append((r.requested_at, 0 if r.usable else 1 if r.skipped else 2))
        for position, found in replies.items():
            kinds = [kind for _, kind in sorted(found)][:3]
            end = next((i for i, kind in enumerate(kinds) if kind < 2), len(kinds) - 1)
            want[chain, position] = (("landed", "skipped", "failed")[kinds[end]], end + 1)
    found = range_backfill(spark, root)
    assert {(r.chain, r.position): (r.outcome, r.requests) for r in found.collect()} == want
    assert found.count() == len(want)
