"""One total order over all partitions, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

# monotonically_increasing_id() keeps the partition above this bit and the row below it.
ROW_BITS = 33


def sorted_runs(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` sorted by ``keys`` over range partitions, plus ``run`` and ``at``.

    ``run`` numbers the ranges in key order and ``at`` the rows of a run. The rows
    are written to the shared scratch folder, so every later read, retries
    included, sees the same order, ties too.
    """
    path = scratch_path(df.sparkSession, name)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .withColumn("at", F.monotonically_increasing_id())
       .write.option("compression", "zstd").parquet(path))
    return (df.sparkSession.read.parquet(path)
            .withColumn("run", F.shiftright("at", ROW_BITS))
            .withColumn("at", F.col("at").bitwiseAND((1 << ROW_BITS) - 1)))


def run_offsets(runs: DataFrame, size: Column) -> DataFrame:
    """Per run: the summed ``size`` of all earlier runs (``before``) and of all runs (``total``).

    One row per run, so the window and a broadcast of the result hold no more
    rows than the sort had partitions.
    """
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (runs.groupBy("run").agg(F.sum(size).alias("size"))
            .select("run", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                    F.sum("size").over(whole).alias("total")))


def ranked(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with its ``position`` (from 0) in the order of ``keys`` and the ``total`` row count."""
    runs = sorted_runs(df, keys, name)
    offsets = run_offsets(runs, F.lit(1))
    return (runs.join(F.broadcast(offsets), "run")
            .withColumn("position", F.col("before") + F.col("at")).drop("run", "at", "before"))
