"""Filters, top-k listings, paging and stacked views.

Every listing ends its ordering with enough columns that ties are only
between identical rows, and takes its rows with ``orderBy().limit()``, which
Spark runs as a per-partition top-k (TakeOrderedAndProject): no full sort and
no single-task window over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import boundary_diff


def recent(df: DataFrame, col: str, now, window_seconds: int, inclusive: bool = False) -> DataFrame:
    """Rows with ``col`` after now minus the window (strict unless inclusive); no upper bound."""
    lo = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(window_seconds))
    return df.where(F.col(col) >= lo if inclusive else F.col(col) > lo)


RECENT_BLOCKS_SQL = """
SELECT * FROM solana_blocks
WHERE timestamp > (SELECT max(timestamp) FROM solana_blocks) + INTERVAL 60 SECOND - INTERVAL 1 HOUR
"""


def collection_errors(cm: DataFrame, n: int = 10) -> DataFrame:
    """The n newest cycles with an error and their messages."""
    return (cm.where(F.col("error_count") > 0)
            .orderBy(F.col("metric_time").desc(), F.col("source").asc(),
                     F.col("error_message").asc(), F.col("collected_at").desc())
            .limit(n).select("metric_time", "source", "error_message"))


COLLECTION_ERRORS_SQL = """
SELECT metric_time, source, error_message FROM collection_metrics WHERE error_count > 0
ORDER BY metric_time DESC, source ASC, error_message ASC, collected_at DESC LIMIT 10
"""


def slow_cycles(cm: DataFrame, ms: int = 1000, n: int = 10) -> DataFrame:
    """The n slowest cycles longer than ``ms`` milliseconds."""
    return (cm.where(F.col("collection_duration_ms") > ms)
            .orderBy(F.col("collection_duration_ms").desc(), F.col("metric_time").desc(),
                     F.col("source").asc(), F.col("records_collected").desc())
            .limit(n).select("metric_time", "source", "collection_duration_ms",
                             "records_collected", "error_count"))


SLOW_CYCLES_SQL = """
SELECT metric_time, source, collection_duration_ms, records_collected, error_count
FROM collection_metrics WHERE collection_duration_ms > 1000
ORDER BY collection_duration_ms DESC, metric_time DESC, source ASC, records_collected DESC LIMIT 10
"""


def quality_issues(dq: DataFrame, n: int = 20) -> DataFrame:
    """The n newest logged findings with at least one issue."""
    return (dq.where(F.col("issue_count") > 0)
            .orderBy(F.col("detected_at").desc(), "source", "record_type", "record_id", "issues",
                     F.col("collected_at").desc())
            .limit(n)
            .select("detected_at", "source", "record_type", "record_id", "quality_level",
                    F.col("quality_score").cast("double").alias("quality_score"),
                    "issue_count", "issues"))


QUALITY_ISSUES_SQL = """
SELECT detected_at, source, record_type, record_id, quality_level, quality_score::DOUBLE AS quality_score,
       issue_count, issues
FROM data_quality WHERE issue_count > 0
ORDER BY detected_at DESC, source, record_type, record_id, issues, collected_at DESC LIMIT 20
"""


def skipped_slots(sb: DataFrame, gap: int = 5, n: int = 10) -> DataFrame:
    """Solana blocks preceded by the most skipped slots."""
    return (sb.where(F.col("slot") - F.col("parent_slot") > gap)
            .withColumn("skipped", F.col("slot") - F.col("parent_slot") - 1)
            .orderBy(F.col("skipped").desc(), F.col("slot").desc(), F.col("collected_at").desc())
            .limit(n).select("slot", "parent_slot", "skipped", "timestamp"))


SKIPPED_SLOTS_SQL = """
SELECT slot, parent_slot, slot - parent_slot - 1 AS skipped, timestamp FROM solana_blocks
WHERE slot - parent_slot > 5 ORDER BY skipped DESC, slot DESC, collected_at DESC LIMIT 10
"""


def timestamp_status(bb: DataFrame, now, n: int = 10) -> DataFrame:
    """Label the highest blocks FUTURE - INVALID, VERY OLD (over 24 hour boundaries) or OK."""
    top = (bb.orderBy(F.col("block_height").desc(), F.col("collected_at").desc()).limit(n))
    now_c = F.lit(now).cast("timestamp")
    return top.select(
        "block_height", "timestamp",
        boundary_diff("minute", "timestamp", now_c).alias("minutes_ago"),
        F.when(F.col("timestamp") > now_c, F.lit("FUTURE - INVALID"))
        .when(boundary_diff("hour", "timestamp", now_c) > 24, F.lit("VERY OLD"))
        .otherwise(F.lit("OK")).alias("status"))


TIMESTAMP_STATUS_SQL = """
SELECT block_height, timestamp,
       CAST(floor(epoch(TIMESTAMPTZ '2024-02-01 00:00:00+00') / 60) - floor(epoch(timestamp) / 60) AS BIGINT) AS minutes_ago,
       CASE WHEN timestamp > TIMESTAMPTZ '2024-02-01 00:00:00+00' THEN 'FUTURE - INVALID'
            WHEN floor(epoch(TIMESTAMPTZ '2024-02-01 00:00:00+00') / 3600) - floor(epoch(timestamp) / 3600) > 24 THEN 'VERY OLD'
            ELSE 'OK' END AS status
FROM bitcoin_blocks ORDER BY block_height DESC, collected_at DESC LIMIT 10
"""


def filter_blocks(bb: DataFrame, min_height: int = 800000, min_tx: int = 100) -> DataFrame:
    """Blocks above a height with more than ``min_tx`` transactions (both pushed to the scan)."""
    return bb.where((F.col("block_height") > min_height) & (F.col("transaction_count") > min_tx))


FILTER_BLOCKS_SQL = """
SELECT * FROM bitcoin_blocks WHERE block_height > 800000 AND transaction_count > 100
"""


def latest_blocks(bb: DataFrame, n: int = 10) -> DataFrame:
    """The n highest stored Bitcoin blocks (a height stored twice may fill two places)."""
    return (bb.orderBy(F.col("block_height").desc(), F.col("collected_at").desc()).limit(n)
            .select("block_height", "block_hash", "timestamp", "transaction_count", "size", "weight"))


LATEST_BLOCKS_SQL = """
SELECT block_height, block_hash, timestamp, transaction_count, size, weight FROM bitcoin_blocks
ORDER BY block_height DESC, collected_at DESC LIMIT 10
"""


def page(df: DataFrame, order: list, number: int = 1, size: int = 10) -> DataFrame:
    """Page ``number`` (from 1) of ``size`` rows in ``order``: offset (number - 1) * size.

    Spark plans offset + limit as one per-partition top-k of number * size rows.
    """
    return df.orderBy(*order).offset((number - 1) * size).limit(size)


def offset_page(bb: DataFrame, number: int = 2, size: int = 10) -> DataFrame:
    """Page ``number`` (from 1) of blocks, newest first by block time."""
    return (page(bb, [F.col("timestamp").desc(), F.col("block_height").desc(), F.col("collected_at").desc()],
                 number, size)
            .select("block_height", "block_hash", "timestamp", "transaction_count"))


OFFSET_PAGE_SQL = """
SELECT block_height, block_hash, timestamp, transaction_count FROM bitcoin_blocks
ORDER BY timestamp DESC, block_height DESC, collected_at DESC LIMIT 10 OFFSET 10
"""


def page_after(df: DataFrame, key: str, last, size: int = 10, then: list | None = None) -> DataFrame:
    """The next ``size`` rows below the last key seen, newest key first, without offsets.

    The bound is a literal filter, so it reaches the Parquet reader.
    """
    return (df.where(F.col(key) < last)
            .orderBy(F.col(key).desc(), *(then or [])).limit(size))


def keyset_page(bb: DataFrame, last: int = 825000, size: int = 10) -> DataFrame:
    """The next ``size`` blocks below the last height seen."""
    return page_after(bb, "block_height", last, size, [F.col("collected_at").desc()])


KEYSET_PAGE_SQL = """
SELECT * FROM bitcoin_blocks WHERE block_height < 825000
ORDER BY block_height DESC, collected_at DESC LIMIT 10
"""


def chain_table_previews(tables: dict[str, tuple[DataFrame, str]], limit: int = 100) -> DataFrame:
    """The ``limit`` newest rows of each table, ranked within the table.

    ``tables`` maps a table name to (DataFrame, record id column). Each table is
    cut to its top-k first, so the ranking window sees at most ``limit`` rows.
    """
    parts = []
    for name, (df, id_col) in tables.items():
        rid = F.col(id_col).cast("string")
        order = [F.col("timestamp").desc(), F.col("record_id").desc(), F.col("collected_at").desc()]
        top = (df.select(rid.alias("record_id"), "timestamp", "collected_at")
               .orderBy(*order).limit(limit))
        parts.append(top.select(F.lit(name).alias("table_name"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                "record_id", "timestamp", "collected_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHAIN_TABLE_PREVIEWS_SQL = """
WITH u AS (
  SELECT 'bitcoin_blocks' AS table_name, CAST(block_height AS VARCHAR) AS record_id, timestamp, collected_at FROM bitcoin_blocks
  UNION ALL SELECT 'bitcoin_transactions', tx_hash, timestamp, collected_at FROM bitcoin_transactions
  UNION ALL SELECT 'solana_blocks', CAST(slot AS VARCHAR), timestamp, collected_at FROM solana_blocks
  UNION ALL SELECT 'solana_transactions', signature, timestamp, collected_at FROM solana_transactions),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY timestamp DESC, record_id DESC, collected_at DESC) AS rn FROM u)
SELECT table_name, rn::INTEGER AS rank, record_id, timestamp, collected_at FROM r WHERE rn <= 100
"""


def all_blocks(bb: DataFrame, sb: DataFrame) -> DataFrame:
    """Blocks of both chains stacked with a chain label; the height is height or slot."""
    return (bb.select(F.lit("bitcoin").alias("chain"), F.col("block_height").alias("height"),
                      "transaction_count", "timestamp")
            .unionByName(sb.select(F.lit("solana").alias("chain"), F.col("slot").alias("height"),
                                   "transaction_count", "timestamp")))


ALL_BLOCKS_SQL = """
SELECT 'bitcoin' AS chain, block_height AS height, transaction_count, timestamp FROM bitcoin_blocks
UNION ALL SELECT 'solana', slot, transaction_count, timestamp FROM solana_blocks
"""


def all_transactions(bt: DataFrame, st: DataFrame) -> DataFrame:
    """Transactions of both chains stacked with a chain label, id and native fee."""
    return (bt.select(F.lit("bitcoin").alias("chain"), F.col("tx_hash").alias("tx_id"), "fee",
                      "timestamp")
            .unionByName(st.select(F.lit("solana").alias("chain"), F.col("signature").alias("tx_id"),
                                   "fee", "timestamp")))


ALL_TRANSACTIONS_SQL = """
SELECT 'bitcoin' AS chain, tx_hash AS tx_id, fee, timestamp FROM bitcoin_transactions
UNION ALL SELECT 'solana', signature, fee, timestamp FROM solana_transactions
"""
