"""Planted anomalies are found and ordinary blocks left alone."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from ledgerflow import tables as T
from ledgerflow.operators.anomalies import anomalies
from ledgerflow.plans.history import anomaly_detection
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark, solana_blocks=(), solana_transactions=()):
    """The four tables; rows are (slot, time, transactions) and (slot, time, fee, status)."""
    blocks = [(slot, slot, "h", at, slot, "g", count, at, "solana") for slot, at, count in solana_blocks]
    transactions = [("s", slot, "h", fee, status, at, at, "solana") for slot, at, fee, status in solana_transactions]
    return [spark.createDataFrame(rows, T.SCHEMAS[name]) for name, rows in (
        (T.BITCOIN_BLOCKS, []), (T.BITCOIN_TRANSACTIONS, []), (T.SOLANA_BLOCKS, blocks), (T.SOLANA_TRANSACTIONS, transactions))]


def test_planted_outliers_and_shift(spark):
    """Made-up blocks, four an hour for 100 days (over 50 for each hour of the week), busier by day; counts triple from day 50 on."""
    rng, blocks, planted = random.Random(3), [], {}
    for slot in range(100 * 96):
        at = START + dt.timedelta(minutes=15 * slot)
        usual = (300 if 8 <= at.hour < 20 else 100) * (3 if slot >= 50 * 96 else 1)
        count = round(usual * rng.lognormvariate(0, 0.1))
        if slot % 400 == 7:
            planted[slot] = 1 if slot % 800 == 7 else -1
            count = usual * 100 if planted[slot] > 0 else 0
        blocks += [(slot, at, count)] * (1 + slot % 2)
    found = anomalies(*tables(spark, blocks)).collect()
    assert {r.position: (1 if r.score > 0 else -1) for r in found if r.kind == "outlier"} == planted
    [shift] = [r for r in found if r.kind == "shift"]
    assert shift.at.astimezone(dt.timezone.utc) == START + dt.timedelta(days=50)
    assert shift.value / shift.usual == pytest.approx(3, rel=0.2)


def test_failed_transactions_and_missing_values(spark):
    """Made-up slots where a tenth of the transactions fails, but all of them in slot 70; rows without slot or time are left out."""
    rows = [(slot, START + dt.timedelta(hours=slot), 5000, "failed" if i == slot % 10 or slot == 70 else "success")
            for slot in range(100) for i in range(10)]
    found = anomalies(*tables(spark, [], [*rows, (None, START, 10**12, "failed"), (5, None, 10**12, "success")])).collect()
    assert [(r.metric, r.kind, r.position, r.value, r.usual) for r in found] == [("failed_share", "outlier", 70, 1.0, 0.1)]


def test_constant_short_and_empty_tables(spark):
    constant = [(slot, START + dt.timedelta(hours=slot), 7) for slot in range(500)]
    for blocks in ([], constant, [(1, START, 1), (2, START, 10**6)]):
        assert anomalies(*tables(spark, blocks)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, scale):
    """Few blocks of ordinary tables are unusual."""
    root = os.path.join(data_dir(), scale)
    found = anomaly_detection(spark, root).filter("kind = 'outlier'").select("chain", "position").distinct().count()
    blocks = T.read_table(spark, root, T.SOLANA_BLOCKS).count() + T.read_table(spark, root, T.BITCOIN_BLOCKS).count()
    assert found <= 0.05 * blocks
