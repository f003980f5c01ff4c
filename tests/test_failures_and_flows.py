"""Incidents, error types, endpoint health, gas, the landed audit, address flows and wallets."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from ledgerflow import tables as T
from ledgerflow.operators import addresses, audit, incidents
from ledgerflow.plans import history, queries
from tests.conftest import data_dir


def test_incidents_span_days_and_repeated_rows(spark):
    """Random cycles (made up) several hours apart, so many runs cross midnight, some over days; half the rows are repeated."""
    rng, start = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cycles = [(source, start + dt.timedelta(hours=7 * i), rng.random() < 0.7) for source in ("a", "b") for i in range(120)]
    rows = [(t, s, 0, 1, int(bad), f"error {i}" if bad else "", t) for i, (s, t, bad) in enumerate(cycles) for _ in range(1 + i % 2)]
    want = []
    for source in ("a", "b"):
        run = []
        for i, (_, time, bad) in enumerate([c for c in cycles if c[0] == source]):
            at = i + (120 if source == "b" else 0)
            if bad:
                run.append((time, f"error {at}"))
            elif run:
                want.append((source, run[0][0], run[-1][0], len(run), time, run[-1][1]))
                run = []
        if run:
            want.append((source, run[0][0], run[-1][0], len(run), None, run[-1][1]))
    got = incidents.failure_incidents(spark.createDataFrame(rows, T.SCHEMAS[T.COLLECTION_METRICS])).collect()

    def utc(value):
        return value.astimezone(dt.timezone.utc) if isinstance(value, dt.datetime) else value

    assert sorted((tuple(map(utc, r)) for r in got), key=str) == sorted(want, key=str)


def test_error_type(spark):
    messages = {"RPC error -32004: Block not available": "RPC error -32004", "Trace\n  line\nKeyError: 'fee'\n \n": "KeyError",
                " \n\t": "", "": "", "Timeout (10 s)": "Timeout", "plain": "plain", ": x": ""}
    df = spark.createDataFrame([(m,) for m in messages], "m string")
    assert {r.m: r.t for r in df.select("m", incidents.error_type(df.m).alias("t")).collect()} == messages


def test_address_flows_are_exact(spark):
    """Made-up transfers with the largest amounts, repeated rows, mixed case, contract creations and bad amounts."""
    rng = random.Random(9)
    amounts = [str(2**256 - 1), "0", "", "12x", None, "000123", "-5", "1\n", *[str(rng.randrange(10**rng.randrange(1, 78))) for _ in range(60)]]
    rows = []
    for i in range(400):
        rows.append((f"h{i}", rng.choice(["0xA", "0xa", "0xB", "0xc"]), rng.choice(["", "0xb", "0xC", "0xD"]), rng.choice(amounts)))
    sent, received = defaultdict(list), defaultdict(list)
    for _, sender, receiver, value in rows:
        amount = int(value) if value and value.isascii() and value.isdigit() else 0
        sent[sender.lower()].append(amount)
        if receiver:
            received[receiver.lower()].append(amount)
    want = {(a, len(sent[a]), len(received[a]), str(sum(sent[a])), str(sum(received[a]))) for a in {*sent, *received}}
    df = spark.createDataFrame(rows + rows[:100], "tx_hash string, from_address string, to_address string, value string")
    assert {tuple(r) for r in addresses.address_flows(df).collect()} == want


def wallets_of(replies) -> set[tuple]:
    """Wallets by plain Python over (txid, requested_at, http_status, tx_json)."""
    chosen = {}
    for txid, at, status, text in replies:
        try:
            tx = json.loads(text or "")
        except ValueError:
            continue
        if status == 200 and isinstance(tx, dict) and isinstance(tx.get("vin"), list) and isinstance(tx.get("vout"), list):
            chosen[txid] = min(chosen.get(txid, (at, text)), (at, text))
    owner = {}

    def find(a):
        while owner.setdefault(a, a) != a:
            a = owner[a]
        return a

    spent, outputs = set(), []
    for txid, (_, text) in chosen.items():
        tx = json.loads(text)
        inputs = [(i.get("prevout") or {}).get("scriptpubkey_address") for i in tx["vin"]]
        inputs = [find(a) for a in inputs if a]
        for a in inputs:
            owner[find(a)] = find(inputs[0])
        spent |= {(i.get("txid"), i.get("vout")) for i in tx["vin"]}
        outputs += [(o["scriptpubkey_address"], o.get("value") or 0, (txid, place)) for place, o in enumerate(tx["vout"])
                    if o.get("scriptpubkey_address")]
    for address, _, _ in outputs:
        find(address)
    groups, received, left = defaultdict(list), Counter(), Counter()
    for a in list(owner):
        groups[find(a)].append(a)
    for address, value, place in outputs:
        received[find(address)] += value
        left[find(address)] += value * (place not in spent)
    return {(min(members), len(members), received[root], left[root]) for root, members in groups.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_wallets_of_recorded_transactions(spark, scale):
    root = os.path.join(data_dir(), scale)
    replies = [(r.txid, r.requested_at, r.http_status, r.tx_json) for r in T.read_table(spark, root, T.BTC_TX_REPLIES).collect()]
    assert {tuple(r) for r in queries.bitcoin_wallets(spark, root).collect()} == wallets_of(replies)


def test_chained_wallets(spark):
    """Made-up transactions: a chain of shared inputs, an output spent by a repeated reply, and addresses without inputs."""
    def tx(inputs, outputs):
        return json.dumps({"vin": [{"txid": t, "vout": n, "prevout": {"scriptpubkey_address": a}} for t, n, a in inputs] + [{"prevout": None}],
                           "vout": [{"scriptpubkey_address": a, "value": v} for a, v in outputs] + [{"value": 5}]})
    when = dt.datetime(2024, 1, 1)
    rows = [("t1", when, 200, tx([], [("a", 10), ("z", None), ("d", 7)])), ("t2", when, 200, tx([("t1", 0, "a"), ("x", 0, "b")], [("c", 3)])),
            ("t3", when, 200, tx([("x", 1, "b"), ("x", 2, "c")], [("A", 4)])), ("t4", when, 200, "{\"vin\": 1}"), ("t5", when, 404, None),
            ("t1", when + dt.timedelta(1), 200, tx([], [("a", 99)]))]
    got = addresses.bitcoin_wallets(spark.createDataFrame(rows, T.SCHEMAS[T.BTC_TX_REPLIES]))
    assert {tuple(r) for r in got.collect()} == wallets_of(rows) == {("a", 3, 13, 3), ("z", 1, 0, 0), ("d", 1, 7, 7), ("A", 1, 4, 4)}


def test_landed_audit_states(spark):
    """Each state by hand: rows of the replies are landed unchanged, changed, twice, or left out, and one is unknown."""
    root = os.path.join(data_dir(), "sf0.1")
    replies = T.read_table(spark, root, T.SOL_BLOCK_REPLIES)
    rows = [r.asDict() for r in audit.expected_blocks("solana", replies).orderBy("slot").limit(8).collect()]
    want, landed = {}, []
    for i, row in enumerate(rows):
        timed = row.pop("timed")
        late = row | {"collected_at": row["collected_at"] + dt.timedelta(1)}
        moved = late | {"timestamp": row["timestamp"] + dt.timedelta(1)}
        landed += [[late], [late, row], [row | {"block_hash": row["block_hash"].swapcase() + "x"}, row], [], [moved], [late], [row], [row]][i]
        want[row["slot"]] = [(1, "match"), (2, "match"), (2, "differs"), (0, "missing"), (1, "differs" if timed else "match"),
                             (1, "match"), (1, "match"), (1, "match")][i]
    landed.append(rows[0] | {"slot": -1})
    want[-1] = (1, "unlogged")
    table = spark.createDataFrame([[r[c] for c in T.columns_of(T.SOLANA_BLOCKS)] for r in landed], T.SCHEMAS[T.SOLANA_BLOCKS])
    expected = audit.expected_blocks("solana", replies).where(f"slot <= {rows[-1]['slot']}")
    assert {r.position: (r.landed_rows, r.status) for r in audit.audit_chain("solana", expected, table).collect()} == want


def test_landed_audit_of_recorded_tables(spark):
    root = os.path.join(data_dir(), "sf0.01")
    counts = Counter((r.chain, r.status) for r in history.landed_audit(spark, root).collect())
    assert {chain for chain, _ in counts} == {"bitcoin", "solana", "ethereum"}
