"""Unusual blocks, and days on which a chain's usual level changed.

Every block gives one observation for each metric: its size and number of transactions, the highest fee in it and the
share of failed transactions. Sizes, counts and fees are compared on a logarithmic scale, as they vary by factors.
All baselines are medians with the deviation from them, so the anomalies themselves hardly move what is usual.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

#: Blocks that an hour of the week needs for a baseline of its own; hours with fewer share one.
BASELINE_BLOCKS = 50
#: Blocks without which nothing can be called usual.
LEAST_BLOCKS = 10
#: Days before and after a day whose median is its level.
LEVEL_DAYS = 7
#: Deviations from the median that make an outlier.
OUTLIER = 6.0
#: Days that are compared before and after a change, how many there must be at least, and the deviations that make a change.
SHIFT_DAYS, LEAST_DAYS, SHIFT = 14, 7, 3.0
#: Least deviation: one percent, so that tiny differences in a constant series are not unusual.
LEAST_DEVIATION = 0.01
ACCURACY = 10_000
SHARES = ["failed_share"]


def observations(chain: str, rows: DataFrame, position: str, metrics: dict[str, Column]) -> DataFrame:
    """One row per block and metric: chain, metric, position, at and value, on the scale that is compared.

    ``metrics`` are aggregates over the rows of a block. Rows without a position or time take no part.
    """
    blocks = rows.filter(F.col(position).isNotNull() & F.col("timestamp").isNotNull()).groupBy(F.col(position).alias("position")).agg(
        F.min("timestamp").alias("at"), *[value.cast("double").alias(name) for name, value in metrics.items()])
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), (F.col(m) if m in SHARES else F.log1p(F.greatest(m, F.lit(0.0)))).alias("value"))
                      for m in metrics])
    return blocks.select(F.lit(chain).alias("chain"), "position", "at", F.inline(pairs)).filter("value is not null")


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


def _deviation(median_distance: Column, mean_distance: Column) -> Column:
    """The standard deviation of a normal series with these distances from its median; the larger estimate counts."""
    return F.greatest(1.4826 * median_distance, 1.2533 * mean_distance, F.lit(LEAST_DEVIATION))


def _middle(values: Column) -> Column:
    return F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / F.size(values)


def daily_levels(seen: DataFrame) -> DataFrame:
    """The median of each metric on each day: one row per chain, metric and day."""
    return seen.groupBy("chain", "metric", F.date_trunc("day", "at").alias("day")).agg(_median("value").alias("value"))


def outliers(seen: DataFrame, days: DataFrame) -> DataFrame:
    """Blocks far from what is usual at their hour of the week, measured from the level of the days around them.

    The level is a running median of days, which follows a change at once. Baselines are few (168 hours a metric),
    and so are days, whatever the number of blocks.
    """
    around = Window.partitionBy("chain", "metric").orderBy("day").rowsBetween(-LEVEL_DAYS, LEVEL_DAYS)
    levels = days.select("chain", "metric", "day", _middle(F.collect_list("value").over(around)).alias("level"))
    timed = seen.withColumns({"day": F.date_trunc("day", "at"), "hour": F.weekday("at") * 24 + F.hour("at")})
    hours = timed.groupBy("chain", "metric", "hour").agg(F.count("*").alias("blocks"))
    named = hours.select("chain", "metric", "hour", F.when(F.col("blocks") >= BASELINE_BLOCKS, F.col("hour")).otherwise(-1).alias("baseline"))
    timed = timed.join(F.broadcast(levels), ["chain", "metric", "day"]).join(F.broadcast(named), ["chain", "metric", "hour"])
    group = ["chain", "metric", "baseline"]
    medians = timed.groupBy(*group).agg(_median(F.col("value") - F.col("level")).alias("offset"), F.count("*").alias("blocks"))
    timed = timed.join(F.broadcast(medians.filter(F.col("blocks") >= LEAST_BLOCKS)), group).withColumn("usual", F.col("level") + F.col("offset"))
    distance = F.abs(F.col("value") - F.col("usual"))
    spread = timed.groupBy(*group).agg(_deviation(_median(distance), F.avg(distance)).alias("deviation"))
    score = (F.col("value") - F.col("usual")) / F.col("deviation")
    return timed.join(F.broadcast(spread), group).withColumn("score", score).filter(F.abs("score") > OUTLIER).select(
        "chain", "metric", F.lit("outlier").alias("kind"), "position", "at", "value", "usual", "score")


def shifts(days: DataFrame) -> DataFrame:
    """Days since which a metric's daily median stays at another level; of neighbouring days the clearest one.

    ``days`` has one row per chain, metric and day (see :func:`daily_levels`).
    """
    series = Window.partitionBy("chain", "metric").orderBy("day")
    sides = days.select("chain", "metric", "day", F.collect_list("value").over(series.rowsBetween(-SHIFT_DAYS, -1)).alias("before"),
                        F.collect_list("value").over(series.rowsBetween(0, SHIFT_DAYS - 1)).alias("after"))
    sides = sides.filter((F.size("before") >= LEAST_DAYS) & (F.size("after") >= LEAST_DAYS)).withColumns(
        {"usual": _middle(F.col("before")), "value": _middle(F.col("after"))})
    distances = F.concat(F.transform("before", lambda x: F.abs(x - F.col("usual"))), F.transform("after", lambda x: F.abs(x - F.col("value"))))
    scored = sides.withColumn("distances", distances).withColumn(
        "score", (F.col("value") - F.col("usual")) / _deviation(_middle(F.col("distances")), _mean(F.col("distances"))))
    clearness = F.struct(F.abs("score"), -F.unix_timestamp("day"))
    clearest = F.max(clearness).over(series.rowsBetween(-SHIFT_DAYS, SHIFT_DAYS))
    return scored.withColumn("clearest", clearness == clearest).filter(F.col("clearest") & (F.abs("score") > SHIFT)).select(
        "chain", "metric", F.lit("shift").alias("kind"), F.lit(None).cast("long").alias("position"), F.col("day").alias("at"), "value", "usual", "score")


def anomalies(bitcoin_blocks: DataFrame, bitcoin_transactions: DataFrame, solana_blocks: DataFrame,
              solana_transactions: DataFrame) -> DataFrame:
    """Outliers and shifts of both chains: chain, metric, kind, position, at, value, usual and score.

    ``value`` and ``usual`` are in the metric's own unit; ``score`` counts deviations, negative below what is usual.
    A shift has no position; its value is the new level and ``at`` the first day of it. A block stored repeatedly counts once.
    """
    count = F.max("transaction_count")
    parts = [observations("bitcoin", bitcoin_blocks, "block_height", {"transaction_count": count, "block_size": F.max("size")}),
             observations("bitcoin", bitcoin_transactions, "block_height", {"highest_fee": F.max("fee")}),
             observations("solana", solana_blocks, "slot", {"transaction_count": count}),
             observations("solana", solana_transactions, "slot", {
                 "highest_fee": F.max("fee"), "failed_share": F.avg((F.col("status") == "failed").cast("int"))})]
    # Both searches pass over the blocks several times, so transactions are reduced to them once.
    spark = bitcoin_blocks.sparkSession
    path = scratch_path(spark, "block-observations")
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    seen = spark.read.parquet(path)
    own_unit = {c: F.when(F.col("metric").isin(SHARES), F.col(c)).otherwise(F.expm1(c)) for c in ("value", "usual")}
    days = daily_levels(seen)
    return outliers(seen, days).unionByName(shifts(days)).withColumns(own_unit)
