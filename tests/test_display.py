"""Display formatting: hashes, grouped digits, half-up decimals, sizes, clocks and pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow import tables as T


def test_generic_paging_and_grains(spark):
    from ledgerflow.operators import selection as S
    from ledgerflow.operators import sequence as Q
    # Made-up rows: ten keys, two per minute.
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=30 * k)) for k in range(10)], "k long, timestamp timestamp")
    assert [r.k for r in S.page(df, [F.col("k").desc()], 2, 3).collect()] == [6, 5, 4]
    assert [r.k for r in S.page_after(df, "k", 4, 3).collect()] == [3, 2, 1]
    per_minute = Q.activity({"x": df}, "minute", 2).orderBy("minute").collect()
    assert [r.tx_count for r in per_minute] == [2, 2, 2, 2, 2] and per_minute[0].moving_avg == 1.0
    assert per_minute[1].moving_avg == 2.0
    [top] = Q.peak_periods({"x": df}, k=1, grain="day").collect()
    assert top.tx_count == 10


def test_offset_pages_partition_their_input(spark):
    from ledgerflow.operators import selection as S
    # Made-up rows with repeated timestamps, so ordering ties must be broken by the key.
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(minutes=k // 3)) for k in range(47)]
    df = spark.createDataFrame(rows, "k long, timestamp timestamp")
    order = [F.col("timestamp").desc(), F.col("k").desc()]
    pages = [[r.k for r in S.page(df, order, n, 10).collect()] for n in range(1, 7)]
    assert [len(p) for p in pages] == [10, 10, 10, 10, 7, 0]
    flat = [k for p in pages for k in p]
    assert flat == sorted(range(47), key=lambda k: (-(k // 3), -k))
