"""Bucketed previous-row lookups equal a global lag, whatever the bucket width."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.operators.sequence import previous_in_order


def _expected(keys):
    ordered = sorted(keys)
    return {k: (ordered[i - 1] if i else None) for i, k in enumerate(ordered)}


@settings(max_examples=6, deadline=None)
@given(st.sets(st.integers(min_value=-10**9, max_value=10**9), min_size=1, max_size=200),
       st.sampled_from([1, 7, 1000, 10**9]))
def test_matches_global_lag(spark, keys, width):
    df = spark.createDataFrame([(k, k * 3) for k in keys], "k long, v long")
    got = {r.k: (r.prev_k, r.prev_v) for r in previous_in_order(df, "k", ["v"], rows_per_bucket=width).collect()}
    want = _expected(keys)
    assert {k: p for k, (p, _) in got.items()} == want
    assert all(v == (None if p is None else p * 3) for p, v in got.values())


def test_sparse_range_uses_quantile_buckets(spark):
    keys = [0, 5, 10**15, 10**15 + 1, 2 * 10**15]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.prev_k for r in previous_in_order(df, "k", [], rows_per_bucket=10, max_buckets=4).collect()}
    assert got == _expected(keys)


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long").where(F.col("k") > 0)
    assert previous_in_order(df, "k", []).count() == 0
