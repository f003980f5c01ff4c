"""Storage reports over the per-file and per-column footer listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import div, round_even

GIB = float(1024 ** 3)


def table_compression(parts: DataFrame) -> DataFrame:
    """Per table: rows, raw and compressed bytes, percent saved and ratio, largest first."""
    return (parts.groupBy("table_name")
            .agg(F.sum("rows").alias("rows"), F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
                 F.sum("compressed_bytes").alias("compressed_bytes"),
                 F.sum("bytes_on_disk").alias("bytes_on_disk"))
            .withColumn("saved_pct",
                        round_even((F.lit(1.0) - div("compressed_bytes", "uncompressed_bytes")) * 100, 2))
            .withColumn("ratio", round_even(div("uncompressed_bytes", "compressed_bytes"), 2))
            .orderBy(F.col("compressed_bytes").desc(), "table_name"))


def partition_sizes(parts: DataFrame) -> DataFrame:
    """Per table and month: files, rows and bytes on disk."""
    return (parts.groupBy("table_name", "ym")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                 F.sum("bytes_on_disk").alias("bytes")))


def column_compression(columns: DataFrame) -> DataFrame:
    """Per table and column: raw and compressed bytes, largest raw size first."""
    return (columns.groupBy("table_name", "column_name")
            .agg(F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
                 F.sum("compressed_bytes").alias("compressed_bytes"))
            .orderBy(F.col("uncompressed_bytes").desc(), "table_name", "column_name"))


def storage_savings(parts: DataFrame, usd_per_gb: float = 0.023) -> DataFrame:
    """Per table: bytes saved by compression and dollars saved per month at a price per GiB."""
    agg = (parts.groupBy("table_name")
           .agg(F.sum("uncompressed_bytes").alias("uncompressed_bytes"),
                F.sum("compressed_bytes").alias("compressed_bytes")))
    saved = F.col("uncompressed_bytes") - F.col("compressed_bytes")
    return (agg.withColumn("bytes_saved", saved)
            .withColumn("usd_saved_per_month", round_even(saved / F.lit(GIB) * F.lit(usd_per_gb), 4)))


def storage_total(parts: DataFrame, tables: list[str]) -> DataFrame:
    """Rows and bytes on disk per table (0 when a table has no files) plus a 'total' row."""
    spark = parts.sparkSession
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    per = (parts.groupBy("table_name")
           .agg(F.sum("rows").alias("rows"), F.sum("bytes_on_disk").alias("bytes")))
    # The names side is the fixed list of tables, so broadcasting it is bounded.
    rows = (F.broadcast(names).join(per, "table_name", "left")
            .select("table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))
    total = rows.agg(F.lit("total").alias("table_name"),
                     F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                     F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"))
    return rows.unionByName(total)
