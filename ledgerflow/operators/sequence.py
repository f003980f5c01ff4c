"""Ordered-sequence operators: intervals, gaps, moving averages, peaks.

A window ordered over a whole table runs in a single task. The previous row
of an ordered key is therefore found in buckets of the key: heights and slots
are unique integers, so equal-width buckets of ``rows_per_bucket`` keys hold at
most that many rows each (no skew is possible); when the key range is too
sparse for that, equal-depth buckets from approximate quantiles are used.
``lag`` runs within each bucket, and each bucket's first row takes the last row
of the previous non-empty bucket from a table with one row per bucket, which
is broadcast because its size is bounded by the bucket count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import div, epoch_seconds

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65_536


def _bucket_of(df: DataFrame, key: str, rows_per_bucket: int, max_buckets: int) -> DataFrame:
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    if (hi - lo) // rows_per_bucket + 1 <= max_buckets:
        return df.withColumn("_bucket", F.floor((F.col(key) - F.lit(lo)) / F.lit(rows_per_bucket)).cast("long"))
    probs = [i / max_buckets for i in range(1, max_buckets)]
    bounds = sorted({float(b) for b in df.approxQuantile(key, probs, 1.0 / (4 * max_buckets))})
    splits = [-math.inf] + (bounds or [0.0]) + [math.inf]
    keyed = df.withColumn("_k", F.col(key).cast("double"))
    return (Bucketizer(splits=splits, inputCol="_k", outputCol="_b").transform(keyed)
            .withColumn("_bucket", F.col("_b").cast("long")).drop("_k", "_b"))


def previous_in_order(df: DataFrame, key: str, values: list[str], rows_per_bucket: int = ROWS_PER_BUCKET,
                      max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``prev_<key>`` and ``prev_<v>`` for each value: the row with the next lower key.

    ``key`` must be a non-null, unique integer column of ``df``. The result is
    exact; buckets only bound the rows one task orders.
    """
    bucketed = _bucket_of(df, key, rows_per_bucket, max_buckets)
    cols = [key] + values
    w = Window.partitionBy("_bucket").orderBy(key)
    local = bucketed.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    last = (bucketed.groupBy("_bucket")
            .agg(F.max_by(F.struct(*cols), F.col(key)).alias("_last")))
    carry = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_bucket", "left")
    first = F.col(f"_lag_{key}").isNull()
    return joined.select(*df.columns, *[
        F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in cols])


def first_time_per_key(df: DataFrame, key: str) -> DataFrame:
    """Each distinct non-null key with the least timestamp among its rows."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min("timestamp").alias("timestamp")))


def slot_intervals(sb: DataFrame, n: int = 100) -> DataFrame:
    """Seconds since the previous stored slot, for the n highest slots.

    The previous stored slot of any of the n highest is among the n + 1 highest,
    so only a top-(n + 1) of distinct slots is kept and lagged.
    """
    top = first_time_per_key(sb, "slot").orderBy(F.col("slot").desc()).limit(n + 1)
    w = Window.orderBy("slot")
    lagged = top.select("slot", "timestamp",
                        (epoch_seconds("timestamp") - F.lag(epoch_seconds("timestamp")).over(w))
                        .cast("long").alias("seconds_since_previous"),
                        F.row_number().over(Window.orderBy(F.col("slot").desc())).alias("_r"))
    return lagged.where(F.col("_r") <= n).drop("_r")


SLOT_INTERVALS_SQL = """
WITH s AS (SELECT slot, min(timestamp) AS timestamp FROM solana_blocks WHERE slot IS NOT NULL GROUP BY slot),
l AS (SELECT slot, timestamp,
             CAST(epoch(timestamp) - epoch(lag(timestamp) OVER (ORDER BY slot)) AS BIGINT) AS seconds_since_previous
      FROM s)
SELECT * FROM l ORDER BY slot DESC LIMIT 100
"""


def block_intervals(blocks: DataFrame, key: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Seconds between each distinct stored height and the previous stored height."""
    firsts = first_time_per_key(blocks, key).withColumn("_ts", epoch_seconds("timestamp"))
    prev = previous_in_order(firsts, key, ["_ts"], rows_per_bucket)
    return prev.where(F.col(f"prev_{key}").isNotNull()).select(
        key, (F.col("_ts") - F.col("prev__ts")).alias("interval"))


def block_time_consistency(chains: dict[str, tuple[DataFrame, str]],
                           rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per chain: interval count, mean, sample standard deviation and their ratio."""
    parts = []
    for chain, (df, key) in chains.items():
        iv = block_intervals(df, key, rows_per_bucket)
        agg = iv.agg(F.count(F.lit(1)).alias("intervals"),
                     div(F.sum("interval"), F.count("interval")).alias("mean_interval"),
                     F.stddev_samp(F.col("interval").cast("double")).alias("stddev_interval"))
        parts.append(agg.select(F.lit(chain).alias("chain"), "intervals", "mean_interval",
                                "stddev_interval",
                                F.try_divide("stddev_interval", "mean_interval").alias("cv")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BLOCK_TIME_CONSISTENCY_SQL = """
WITH b AS (SELECT block_height AS h, min(timestamp) AS ts FROM bitcoin_blocks GROUP BY 1),
s AS (SELECT slot AS h, min(timestamp) AS ts FROM solana_blocks GROUP BY 1),
bi AS (SELECT epoch(ts) - epoch(lag(ts) OVER (ORDER BY h)) AS iv FROM b),
si AS (SELECT epoch(ts) - epoch(lag(ts) OVER (ORDER BY h)) AS iv FROM s),
a AS (SELECT 'bitcoin' AS chain, count(iv) AS intervals, avg(iv) AS mean_interval, stddev_samp(iv) AS stddev_interval FROM bi
      UNION ALL SELECT 'solana', count(iv), avg(iv), stddev_samp(iv) FROM si)
SELECT chain, intervals, mean_interval, stddev_interval, stddev_interval / nullif(mean_interval, 0) AS cv FROM a
"""


def chain_breaks(bb: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Missing height ranges and parent links that match no stored hash one height below."""
    heights = bb.where(F.col("block_height").isNotNull()).select("block_height").distinct()
    prev = previous_in_order(heights, "block_height", [], rows_per_bucket)
    gaps = (prev.where(F.col("block_height") - F.col("prev_block_height") > 1)
            .select(F.lit("gap").alias("kind"), (F.col("prev_block_height") + 1).alias("from_height"),
                    (F.col("block_height") - 1).alias("to_height"),
                    (F.col("block_height") - F.col("prev_block_height") - 1).alias("missing")))
    links = bb.select("block_height", "previous_block_hash").distinct()
    below = bb.select((F.col("block_height") + 1).alias("block_height"),
                      F.col("block_hash").alias("previous_block_hash")).distinct()
    below_heights = below.select("block_height").distinct()
    unmatched = (links.join(below_heights, "block_height", "left_semi")
                 .join(below, ["block_height", "previous_block_hash"], "left_anti")
                 .select("block_height").distinct())
    mismatches = unmatched.select(F.lit("hash_mismatch").alias("kind"),
                                  (F.col("block_height") - 1).alias("from_height"),
                                  F.col("block_height").alias("to_height"),
                                  F.lit(0).cast("long").alias("missing"))
    return gaps.unionByName(mismatches)


CHAIN_BREAKS_SQL = """
WITH h AS (SELECT DISTINCT block_height AS h FROM bitcoin_blocks WHERE block_height IS NOT NULL),
p AS (SELECT h, lag(h) OVER (ORDER BY h) AS p FROM h)
SELECT 'gap' AS kind, p + 1 AS from_height, h - 1 AS to_height, h - p - 1 AS missing FROM p WHERE h - p > 1
UNION ALL
SELECT DISTINCT 'hash_mismatch', b.block_height - 1, b.block_height, 0
FROM bitcoin_blocks b
WHERE EXISTS (SELECT 1 FROM bitcoin_blocks q WHERE q.block_height = b.block_height - 1)
  AND NOT EXISTS (SELECT 1 FROM bitcoin_blocks q WHERE q.block_height = b.block_height - 1
                  AND q.block_hash = b.previous_block_hash)
"""


# Length in seconds of each period grain.
GRAIN_SECONDS = {"minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}


def period_counts(txs: dict[str, DataFrame], grain: str = "hour", column: str = "hour") -> DataFrame:
    """Transactions per chain and UTC period (minute, hour, day or week), one small row each."""
    parts = [df.groupBy(F.date_trunc(grain, "timestamp").alias(column))
             .agg(F.count(F.lit(1)).alias("tx_count"))
             .select(F.lit(chain).alias("chain"), column, "tx_count")
             for chain, df in txs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_counts(txs: dict[str, DataFrame]) -> DataFrame:
    """Transactions per chain and UTC hour."""
    return period_counts(txs, "hour", "hour")


def activity(txs: dict[str, DataFrame], grain: str = "hour", window: int = 24) -> DataFrame:
    """Counts per chain and period with a trailing moving average over ``window`` periods.

    Periods without rows count 0. The window runs over the per-period aggregate,
    whose size is bounded by the time span, not by the rows. Weeks start on Monday.
    """
    column = grain
    counts = period_counts(txs, grain, column)
    step = GRAIN_SECONDS[grain]
    w = (Window.partitionBy("chain").orderBy(epoch_seconds(column))
         .rangeBetween(-(window - 1) * step, 0))
    return counts.withColumn("moving_avg", F.sum("tx_count").over(w) / F.lit(float(window)))


def activity_moving_average(txs: dict[str, DataFrame], window_hours: int = 24) -> DataFrame:
    """Hourly counts per chain with a trailing 24-hour moving average."""
    return activity(txs, "hour", window_hours)


ACTIVITY_MOVING_AVERAGE_SQL = """
WITH h AS (
  SELECT 'bitcoin' AS chain, date_trunc('hour', timestamp) AS hour, count(*) AS tx_count FROM bitcoin_transactions GROUP BY 2
  UNION ALL SELECT 'solana', date_trunc('hour', timestamp), count(*) FROM solana_transactions GROUP BY 2)
SELECT chain, hour, tx_count,
       sum(tx_count) OVER (PARTITION BY chain ORDER BY hour RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW) / 24.0 AS moving_avg
FROM h
"""


def peak_periods(txs: dict[str, DataFrame], k: int = 5, grain: str = "hour") -> DataFrame:
    """The k busiest periods per chain; ties go to the earlier period."""
    counts = period_counts(txs, grain, grain)
    w = Window.partitionBy("chain").orderBy(F.col("tx_count").desc(), F.col(grain).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("chain", "rank", grain, "tx_count"))


PEAK_PERIODS_SQL = """
WITH h AS (
  SELECT 'bitcoin' AS chain, date_trunc('hour', timestamp) AS hour, count(*) AS tx_count FROM bitcoin_transactions GROUP BY 2
  UNION ALL SELECT 'solana', date_trunc('hour', timestamp), count(*) FROM solana_transactions GROUP BY 2),
r AS (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY tx_count DESC, hour ASC) AS rank FROM h)
SELECT chain, rank::INTEGER AS rank, hour, tx_count FROM r WHERE rank <= 5
"""
