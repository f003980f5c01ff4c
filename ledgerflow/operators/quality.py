"""Reports and logs built on validated records of the four chain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import div, round_even
from ledgerflow.operators import validation as V


_LABELLED = ["source", "record_type", "record_id", "timestamp", "collected_at", "is_valid",
             "quality_level", "quality_score", "issues", "warnings"]


def validated_bitcoin_blocks(bb: DataFrame, now=None) -> DataFrame:
    """Bitcoin blocks as labelled, graded records."""
    return V.bitcoin_block_checks(bb, now).select(
        F.lit("bitcoin").alias("source"), F.lit("block").alias("record_type"),
        F.col("block_height").cast("string").alias("record_id"), *_LABELLED[3:])


def validated_bitcoin_transactions(bt: DataFrame) -> DataFrame:
    """Bitcoin transactions as labelled, graded records."""
    return V.bitcoin_transaction_checks(bt).select(
        F.lit("bitcoin").alias("source"), F.lit("transaction").alias("record_type"),
        F.col("tx_hash").alias("record_id"), *_LABELLED[3:])


def validated_solana_blocks(sb: DataFrame, now=None) -> DataFrame:
    """Solana blocks as labelled, graded records."""
    return V.solana_block_checks(sb, now).select(
        F.lit("solana").alias("source"), F.lit("block").alias("record_type"),
        F.col("slot").cast("string").alias("record_id"), *_LABELLED[3:])


def validated_solana_transactions(st: DataFrame) -> DataFrame:
    """Solana transactions as labelled, graded records."""
    return V.solana_transaction_checks(st).select(
        F.lit("solana").alias("source"), F.lit("transaction").alias("record_type"),
        F.col("signature").alias("record_id"), *_LABELLED[3:])


def validated_records(bb: DataFrame, bt: DataFrame, sb: DataFrame, st: DataFrame,
                      now=None) -> DataFrame:
    """One row per record of the four tables with its chain, type, id, times and grade.

    ``now`` defaults to each row's collected_at (validation as at ingest).
    """
    return (validated_bitcoin_blocks(bb, now).unionByName(validated_bitcoin_transactions(bt))
            .unionByName(validated_solana_blocks(sb, now)).unionByName(validated_solana_transactions(st)))


def validation_summary(validated: DataFrame) -> DataFrame:
    """Per chain and record type: totals, passed, failed, warning-only, and rates."""
    ni, nw = F.size("issues"), F.size("warnings")
    return (validated.groupBy("source", "record_type")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if((ni == 0) & (nw == 0)).alias("passed"),
                 F.count_if(ni > 0).alias("failed"),
                 F.count_if((ni == 0) & (nw > 0)).alias("with_warnings"))
            .withColumn("pass_rate", round_even(div(F.col("passed") * 100, "total"), 2))
            .withColumn("fail_rate", round_even(div(F.col("failed") * 100, "total"), 2)))


def quality_log(validated: DataFrame, with_collected_at: bool = False) -> DataFrame:
    """data_quality rows for every record with at least one issue or warning.

    ``detected_at`` is the record's own time; the stored table also keeps the
    record's collection time.
    """
    cols = [F.col("timestamp").alias("detected_at"), "source", "record_type", "record_id",
            "quality_level", "quality_score",
            F.size("issues").cast("int").alias("issue_count"),
            F.size("warnings").cast("int").alias("warning_count"),
            F.array_join("issues", "; ").alias("issues"),
            F.array_join("warnings", "; ").alias("warnings")]
    if with_collected_at:
        cols.append("collected_at")
    return validated.where((F.size("issues") > 0) | (F.size("warnings") > 0)).select(*cols)


def issue_frequency(validated: DataFrame) -> DataFrame:
    """How often each rule fires per chain: a rule is a message's text before ':' or '('."""
    # One pass: messages and their kinds side by side, zipped and exploded.
    kinds = F.concat(F.array_repeat(F.lit("issue"), F.size("issues")),
                     F.array_repeat(F.lit("warning"), F.size("warnings")))
    msgs = validated.select("source", F.explode(F.arrays_zip(
        F.concat("issues", "warnings").alias("m"), kinds.alias("kind"))).alias("x")).select("source", "x.m", "x.kind")
    rule = F.trim(F.regexp_extract(F.col("m"), r"^([^:(]*)", 1))
    return (msgs.groupBy("source", rule.alias("rule"), "kind")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy(F.col("occurrences").desc(), "source", "rule"))


def daily_pass_rate(validated: DataFrame) -> DataFrame:
    """Per UTC day of the record's time and chain: passed, failed and pass percentage."""
    return (validated.groupBy(F.to_date("timestamp").alias("day"), "source")
            .agg(F.count_if("is_valid").alias("passed"), F.count_if(~F.col("is_valid")).alias("failed"))
            .withColumn("pass_rate",
                        round_even(div(F.col("passed") * 100, F.col("passed") + F.col("failed")), 2)))


def quarantine_split(bb: DataFrame, now=None) -> DataFrame:
    """Every Bitcoin block with ``quarantined`` (level invalid) and the reason."""
    checked = V.bitcoin_block_checks(bb, now)
    q = F.col("quality_level") == "invalid"
    return checked.withColumn("quarantined", q).withColumn(
        "reason", F.when(q, F.array_join("issues", "; ")))


# ---------------------------------------------------------------- DuckDB statements

VALIDATED_RECORDS_SQL = f"""
SELECT 'bitcoin' AS source, 'block' AS record_type, CAST(block_height AS VARCHAR) AS record_id, timestamp,
       is_valid, quality_level, quality_score, issues, warnings FROM ({V.BITCOIN_BLOCK_CHECKS_SQL})
UNION ALL
SELECT 'bitcoin', 'transaction', tx_hash, timestamp, is_valid, quality_level, quality_score, issues, warnings
FROM ({V.BITCOIN_TRANSACTION_CHECKS_SQL})
UNION ALL
SELECT 'solana', 'block', CAST(slot AS VARCHAR), timestamp, is_valid, quality_level, quality_score, issues, warnings
FROM ({V.SOLANA_BLOCK_CHECKS_SQL})
UNION ALL
SELECT 'solana', 'transaction', signature, timestamp, is_valid, quality_level, quality_score, issues, warnings
FROM ({V.SOLANA_TRANSACTION_CHECKS_SQL})
"""

VALIDATION_SUMMARY_SQL = f"""
SELECT source, record_type, count(*) AS total,
       count(*) FILTER (WHERE len(issues) = 0 AND len(warnings) = 0) AS passed,
       count(*) FILTER (WHERE len(issues) > 0) AS failed,
       count(*) FILTER (WHERE len(issues) = 0 AND len(warnings) > 0) AS with_warnings,
       round_even((100 * count(*) FILTER (WHERE len(issues) = 0 AND len(warnings) = 0))::DOUBLE / count(*) * 100, 0) / 100 AS pass_rate,
       round_even((100 * count(*) FILTER (WHERE len(issues) > 0))::DOUBLE / count(*) * 100, 0) / 100 AS fail_rate
FROM ({VALIDATED_RECORDS_SQL}) GROUP BY 1, 2
"""

QUALITY_LOG_SQL = f"""
SELECT timestamp AS detected_at, source, record_type, record_id, quality_level, quality_score,
       len(issues)::INTEGER AS issue_count, len(warnings)::INTEGER AS warning_count,
       array_to_string(issues, '; ') AS issues, array_to_string(warnings, '; ') AS warnings
FROM ({VALIDATED_RECORDS_SQL}) WHERE len(issues) > 0 OR len(warnings) > 0
"""

ISSUE_FREQUENCY_SQL = f"""
WITH m AS (
  SELECT source, unnest(issues) AS msg, 'issue' AS kind FROM ({VALIDATED_RECORDS_SQL})
  UNION ALL
  SELECT source, unnest(warnings), 'warning' FROM ({VALIDATED_RECORDS_SQL}))
SELECT source, trim(regexp_extract(msg, '^([^:(]*)', 1)) AS rule, kind, count(*) AS occurrences
FROM m GROUP BY 1, 2, 3 ORDER BY occurrences DESC, source, rule
"""

DAILY_PASS_RATE_SQL = f"""
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, source,
       count(*) FILTER (WHERE is_valid) AS passed, count(*) FILTER (WHERE NOT is_valid) AS failed,
       round_even((100 * count(*) FILTER (WHERE is_valid))::DOUBLE / count(*) * 100, 0) / 100 AS pass_rate
FROM ({VALIDATED_RECORDS_SQL}) GROUP BY 1, 2
"""

QUARANTINE_INVALID_SQL = f"""
SELECT block_height, block_hash, collected_at, quality_level = 'invalid' AS quarantined,
       CASE WHEN quality_level = 'invalid' THEN array_to_string(issues, '; ') END AS reason
FROM ({V.BITCOIN_BLOCK_CHECKS_SQL})
"""
