"""Store jobs: month-partitioned writes, pruned scans, footers and storage reports.

Each job writes the chain tables of a table root into a fresh store under the
session's checkpoint folder, then reports on what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import storage as G
from ledgerflow.plans.queries import max_time_plus
from ledgerflow.session import scratch_path
from ledgerflow.sources import compaction, footers, store
from ledgerflow.sources.export import export_json_lines as _export


def write_chain_store(spark, root: str, tables=T.CHAIN_TABLES) -> str:
    """Write the given tables of a root to a new month-partitioned store; returns its path."""
    path = scratch_path(spark, "store")
    for name in tables:
        store.append(T.read_table(spark, root, name), path, name)
    return path


def _locations(path: str) -> dict[str, str]:
    return {name: store.table_location(path, name) for name in T.CHAIN_TABLES}


def month_partitioned_write(spark, root) -> DataFrame:
    """Write the chain tables by month; report rows and time range per table and month, read back."""
    path = write_chain_store(spark, root)
    parts = []
    for name in T.CHAIN_TABLES:
        parts.append(store.read(spark, path, name).groupBy("ym")
                     .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("min_timestamp"),
                          F.max("timestamp").alias("max_timestamp"))
                     .select(F.lit(name).alias("table_name"), F.col("ym").cast("int"), "rows",
                             "min_timestamp", "max_timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def time_range_scan(spark, root) -> DataFrame:
    """Solana transactions of the last hour before the data-derived now, pruned by month."""
    path = write_chain_store(spark, root, [T.SOLANA_TRANSACTIONS])
    st = store.read(spark, path, T.SOLANA_TRANSACTIONS)
    now = max_time_plus(st, "timestamp", 60)
    if now is None:
        return st.select("signature", "slot", "fee", "status", "timestamp").limit(0)
    import datetime as dt
    return store.scan(spark, path, T.SOLANA_TRANSACTIONS,
                      ["signature", "slot", "fee", "status", "timestamp"],
                      since=now - dt.timedelta(hours=1), inclusive=True)


def storage_parts(spark, root) -> DataFrame:
    return footers.storage_parts(spark, _locations(write_chain_store(spark, root)))


def storage_columns(spark, root) -> DataFrame:
    return footers.storage_columns(spark, _locations(write_chain_store(spark, root)))


def table_compression(spark, root) -> DataFrame:
    return G.table_compression(storage_parts(spark, root))


def partition_sizes(spark, root) -> DataFrame:
    return G.partition_sizes(storage_parts(spark, root)).select(
        "table_name", F.col("ym").cast("int"), "files", "rows", "bytes")


def column_compression(spark, root) -> DataFrame:
    return G.column_compression(storage_columns(spark, root))


def storage_savings(spark, root) -> DataFrame:
    return G.storage_savings(storage_parts(spark, root))


def storage_total(spark, root) -> DataFrame:
    return G.storage_total(storage_parts(spark, root), list(T.CHAIN_TABLES))


def export_json_lines(spark, root) -> DataFrame:
    """Export solana_blocks as JSON lines to a new folder and return the written lines."""
    out = scratch_path(spark, "export")
    _export(T.read_table(spark, root, T.SOLANA_BLOCKS), out)
    return spark.read.text(out).withColumnRenamed("value", "json")


def land_in_batches(spark, root: str, name: str, path: str) -> None:
    """Land a table as collection does over time: one batch for each week of collection, a file or more a month.

    Rows are dealt out by ranges of week and sort key, so several tasks share a busy week.
    """
    week = F.concat(F.lit("batch-"), F.lpad(F.floor(F.unix_date(F.to_date("collected_at")) / 7).cast("string"), 12, "0"))
    store.prepare_writes(spark)
    (store.with_month(T.read_table(spark, root, name)).withColumn("batch", week)
     .repartitionByRange("batch", "ym", *store.SORT_KEYS[name])
     .sortWithinPartitions("ym", "batch", *store.SORT_KEYS[name]).write.options(**store.WRITE_OPTIONS)
     .partitionBy("ym", "batch").parquet(store.table_location(path, name)))


def compact_tables(spark, root) -> DataFrame:
    """Merge the files of weekly batches of all chain tables; report rows and files per table and month, read back."""
    path = scratch_path(spark, "compaction")
    reports = []
    for name in (*T.CHAIN_TABLES, T.ETHEREUM_BLOCKS, T.ETHEREUM_TRANSACTIONS):
        land_in_batches(spark, root, name, path)
        # One row per month; read now, as the files it counts are removed below.
        landed = [(int(r.ym), r.files) for r in compaction.month_files(store.read(spark, path, name)).collect()]
        before = spark.createDataFrame(landed, "ym int, files_before long")
        compaction.remove_replaced(spark, path, name, own=compaction.merge_months(spark, path, name))
        after = compaction.month_files(store.read(spark, path, name))
        reports.append(after.join(F.broadcast(before), "ym").select(
            F.lit(name).alias("table_name"), F.col("ym").cast("int").alias("ym"), "rows", "files_before", F.col("files").alias("files_after")))
    return reduce(DataFrame.unionByName, reports)
