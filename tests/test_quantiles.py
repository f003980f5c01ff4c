"""The bucketed exact median equals the sorted-list median, including hot values and ties."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.operators.quantiles import exact_median


def _median(values):
    v = sorted(values)
    n = len(v)
    return (v[(n + 1) // 2 - 1] + v[n // 2]) / 2.0


def test_hot_value_and_heavy_tail(spark):
    rng = random.Random(7)
    # Made-up fees: a third are 0 (the hot value), the rest heavy-tailed.
    values = [0] * 3000 + [int(rng.paretovariate(1.2) * 1000) for _ in range(6001)]
    df = spark.createDataFrame([(v,) for v in values], "fee long")
    assert exact_median(df, "fee", buckets=64) == _median(values)
    # Force the bucket refinement: tasks may order at most 500 rows.
    assert exact_median(df, "fee", buckets=8, max_task_rows=500) == _median(values)


def test_dominant_value_refines_without_looping(spark):
    # Made-up column: one value holds almost every row, a few others around it.
    values = [5] * 5000 + [7, 7, 3, 9, 1]
    df = spark.createDataFrame([(v,) for v in values], "fee long")
    assert exact_median(df, "fee", buckets=4, max_task_rows=10) == _median(values)
    values = [1, 2] + [100] * 3000 + [200] * 3001
    df = spark.createDataFrame([(v,) for v in values], "fee long")
    assert exact_median(df, "fee", buckets=4, max_task_rows=10) == _median(values)


def test_null_only_and_single(spark):
    assert exact_median(spark.createDataFrame([(None,)], "fee long"), "fee") is None
    assert exact_median(spark.createDataFrame([(5,)], "fee long"), "fee") == 5.0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=300))
def test_matches_sorted_median(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "fee long")
    assert exact_median(df, "fee", buckets=16) == _median(values)
    assert exact_median(df, "fee", buckets=4, max_task_rows=20) == _median(values)
