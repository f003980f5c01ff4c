"""Exact order statistics without gathering a column's values in one task.

A global ``median`` merges one value-to-count map of every distinct value into
a single task. Here, when the values are too many for one task, approximate
quantiles give equal-depth bucket bounds (a bounded list); every bound also
gets a bucket of its own, so a value held by a large share of the rows sits
alone in a single-value bucket. ``Bucketizer`` assigns each row with a binary
search, and counting rows per bucket gives, on the driver, one row per bucket:
enough to locate the bucket and offset of each wanted rank. A located bucket is
split again until it holds at most ``max_task_rows`` rows or a single value;
only then are its (value, count) pairs ordered, in one bounded task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024
MAX_TASK_ROWS = 1_000_000


def _split(values: DataFrame, buckets: int) -> tuple[DataFrame, list[tuple[int, int, float, float]]]:
    """Bucket ``_v``; return the rows and (bucket, rows, min, max) in bucket order."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = {float(b) for b in values.approxQuantile("_v", probs, 1.0 / (4 * buckets))}
    inner = sorted(bounds | {math.nextafter(b, math.inf) for b in bounds}) or [0.0]
    splits = [-math.inf] + inner + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(values)
    stats = sorted((int(r["_b"]), int(r["n"]), float(r["lo"]), float(r["hi"])) for r in
                   bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"),
                                              F.max("_v").alias("hi")).collect())
    return bucketed, stats


def _ordered_pick(values: DataFrame, offsets: list[int]) -> dict[int, float]:
    """Values at 1-based offsets of a bounded set, by a running count over its distinct values."""
    pairs = (values.groupBy("_v").agg(F.count(F.lit(1)).alias("c"))
             .withColumn("_upto", F.sum("c").over(Window.orderBy("_v").rowsBetween(
                 Window.unboundedPreceding, Window.currentRow))))
    picks = pairs.agg(*[F.min(F.when(F.col("_upto") >= off, F.struct("_upto", "_v"))).alias(f"r{i}")
                        for i, off in enumerate(offsets)]).first()
    return {off: float(picks[f"r{i}"]["_v"]) for i, off in enumerate(offsets)}


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], size: int,
                    buckets: int = DEFAULT_BUCKETS, max_task_rows: int = MAX_TASK_ROWS) -> dict[int, float]:
    """Exact values at 1-based ranks among the ``size`` non-null values of a numeric column."""
    values = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    out: dict[int, float] = {}
    pending = [(values, size, [(r, r) for r in sorted(set(ranks))])]
    while pending:
        subset, n_subset, wanted = pending.pop()
        if n_subset <= max_task_rows:
            picked = _ordered_pick(subset, [local for _, local in wanted])
            out.update({rank: picked[local] for rank, local in wanted})
            continue
        bucketed, stats = _split(subset, buckets)
        seen = 0
        for bucket, n, lo, hi in stats:
            inside = [(rank, local - seen) for rank, local in wanted if seen < local <= seen + n]
            if inside and lo == hi:
                out.update({rank: lo for rank, _ in inside})
            elif inside:
                pending.append((bucketed.where(F.col("_b") == float(bucket)).select("_v"), n, inside))
            seen += n
    return {r: out[r] for r in ranks}


def exact_median(df: DataFrame, col: str, buckets: int = DEFAULT_BUCKETS,
                 max_task_rows: int = MAX_TASK_ROWS) -> float | None:
    """The middle value, or the mean of the two middle values, of a numeric column.

    Values must be exactly representable as doubles (integers below 2^53).
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None
    lo, hi = (n + 1) // 2, n // 2 + 1
    values = values_at_ranks(df, col, [lo, hi], n, buckets, max_task_rows)
    return (values[lo] + values[hi]) / 2.0
