"""Validation jobs over the landed chain tables of a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import quality as Q
from ledgerflow.operators import validation as V
from ledgerflow.plans.queries import REPORT_NOW
from ledgerflow.session import scratch_path
from ledgerflow.sources import store


def _validated(spark, root) -> DataFrame:
    return Q.validated_records(*(T.read_table(spark, root, n) for n in T.CHAIN_TABLES))


def validate_bitcoin_blocks(spark, root):
    return V.validate_bitcoin_blocks(T.read_table(spark, root, T.BITCOIN_BLOCKS))


def validate_bitcoin_transactions(spark, root):
    return V.validate_bitcoin_transactions(T.read_table(spark, root, T.BITCOIN_TRANSACTIONS))


def validate_solana_blocks(spark, root):
    return V.validate_solana_blocks(T.read_table(spark, root, T.SOLANA_BLOCKS))


def validate_solana_transactions(spark, root):
    return V.validate_solana_transactions(T.read_table(spark, root, T.SOLANA_TRANSACTIONS))


def validation_summary(spark, root):
    return Q.validation_summary(_validated(spark, root))


def issue_frequency(spark, root):
    return Q.issue_frequency(_validated(spark, root))


def daily_pass_rate(spark, root):
    return Q.daily_pass_rate(_validated(spark, root))


def quality_log(spark, root):
    """Append the findings to a data_quality table partitioned by month of detected_at,
    and return the appended rows as read back from it."""
    rows = Q.quality_log(_validated(spark, root), with_collected_at=True)
    path = scratch_path(spark, "quality")
    store.append(rows, path, T.DATA_QUALITY)
    return store.read(spark, path, T.DATA_QUALITY).drop("ym", "collected_at")


def quarantine_invalid(spark, root):
    """Write kept blocks to the landed table and invalid ones to a quarantine table;
    return every input row with its decision."""
    split = Q.quarantine_split(T.read_table(spark, root, T.BITCOIN_BLOCKS)).cache()
    path = scratch_path(spark, "quarantine")
    landed = T.columns_of(T.BITCOIN_BLOCKS)
    store.append(split.where(~F.col("quarantined")).select(*landed), path, T.BITCOIN_BLOCKS)
    (split.where("quarantined").select(*landed, "reason")
     .write.mode("append").options(**store.WRITE_OPTIONS)
     .parquet(store.table_location(path, "bitcoin_blocks_quarantine")))
    kept = store.read(spark, path, T.BITCOIN_BLOCKS).select(
        "block_height", "block_hash", "collected_at", F.lit(False).alias("quarantined"),
        F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(store.table_location(path, "bitcoin_blocks_quarantine")).select(
        "block_height", "block_hash", "collected_at", F.lit(True).alias("quarantined"), "reason")
    split.unpersist()
    return kept.unionByName(held)


def freshness_check(spark, root):
    sb = T.read_table(spark, root, T.SOLANA_BLOCKS)
    return sb.select("slot", "timestamp", "collected_at",
                     V.check_freshness(sb, REPORT_NOW, 24).alias("fresh"))
