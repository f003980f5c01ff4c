"""The month-partitioned Parquet store of landed tables.

A table lives at ``<store>/<table>/ym=YYYYMM/part-*.parquet``. Appends are
range-partitioned on (ym, time, height) so that a busy month is spread over
many tasks and files while each file holds a sorted, contiguous key range
(tight min/max statistics for row-group skipping). Earlier partitions are
never rewritten. Scans add a filter on ``ym`` so only the months a time range
spans are listed and read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import year_month
from ledgerflow.tables import SCHEMAS

# Sort key within each table's month partitions: time first, then height/slot/index.
SORT_KEYS = {
    "bitcoin_blocks": ["timestamp", "block_height"],
    "bitcoin_transactions": ["timestamp", "block_height"],
    "solana_blocks": ["timestamp", "slot"],
    "solana_transactions": ["timestamp", "slot"],
    "ethereum_blocks": ["timestamp", "block_number"],
    "ethereum_transactions": ["timestamp", "block_number", "transaction_index"],
    "data_quality": ["detected_at", "source", "record_type"],
    "collection_metrics": ["metric_time", "source"],
}
TIME_COLUMN = {"data_quality": "detected_at", "collection_metrics": "metric_time"}

WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "3",
    "parquet.writer.version": "v2",
}


def prepare_writes(spark: SparkSession) -> None:
    """Store timestamps as INT64 microseconds (delta-encodable), not legacy INT96."""
    if spark.conf.get("spark.sql.parquet.outputTimestampType", None) != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def table_location(store: str, table: str) -> str:
    """Folder of a table in a store."""
    return f"{store.rstrip('/')}/{table}"


def with_month(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Add the ``ym`` month partition of a UTC time column."""
    return df.withColumn("ym", year_month(time_col))


def append(df: DataFrame, store: str, table: str, partitions: int | None = None) -> None:
    """Append rows to a table of the store, month-partitioned, sorted and compressed."""
    time_col = TIME_COLUMN.get(table, "timestamp")
    keys = SORT_KEYS.get(table, [time_col])
    out = with_month(df, time_col)
    prepare_writes(df.sparkSession)
    ranged = out.repartitionByRange(partitions, "ym", *keys) if partitions else \
        out.repartitionByRange("ym", *keys)
    (ranged.sortWithinPartitions("ym", *keys)
     .write.mode("append").options(**WRITE_OPTIONS)
     .partitionBy("ym").parquet(table_location(store, table)))


def live(df: DataFrame, location: str) -> DataFrame:
    """The rows of a table's files that count; merging leaves replaced ones behind (see ``compaction``)."""
    from ledgerflow.sources.compaction import live_rows
    return live_rows(df, location) if "batch" in df.columns else df


def read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A store table with its partition columns; no rows if nothing but empty tables was written."""
    try:
        return live(spark.read.parquet(table_location(store, table)), table_location(store, table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or table not in SCHEMAS:
            raise
        return spark.createDataFrame([], SCHEMAS[table] + ", ym int")


def _ym(ts: dt.datetime) -> int:
    """Month partition of a UTC datetime (naive values are local times, as collected)."""
    return ts.year * 100 + ts.month


def scan(spark: SparkSession, store: str, table: str, columns: list[str] | None = None,
         since: dt.datetime | None = None, until: dt.datetime | None = None,
         inclusive: bool = True) -> DataFrame:
    """Chosen columns over a time range, reading only the months it spans.

    The bound on the time column is pushed into the Parquet reader; the bound on
    ``ym`` prunes whole month folders before any file is opened.
    """
    time_col = TIME_COLUMN.get(table, "timestamp")
    df = read(spark, store, table)
    if since is not None:
        df = df.where((F.col(time_col) >= F.lit(since)) if inclusive else (F.col(time_col) > F.lit(since)))
        df = df.where(F.col("ym") >= _ym(since.astimezone(dt.timezone.utc)))
    if until is not None:
        df = df.where(F.col(time_col) < F.lit(until))
        df = df.where(F.col("ym") <= _ym(until.astimezone(dt.timezone.utc)))
    return df.select(*columns) if columns else df.drop("ym")


def batch_key(batch_id: int, owner: str | None = None) -> str:
    """Partition value of one micro-batch; the owner (a chain) keeps shared tables apart.

    Zero-padded, so keys of one owner sort in batch order; never all digits, so
    the partition value always reads back as text.
    """
    return f"{owner or 'batch'}-{batch_id:012d}"


def write_batch(df: DataFrame, store: str, table: str, batch: str,
                partitions: int | None = None, options: dict[str, str] | None = None) -> None:
    """Write one micro-batch's rows for a table, replacing only that batch's partitions.

    Tables written by jobs are partitioned by (ym, batch). With dynamic partition
    overwrite a replayed batch rewrites exactly its own folders, so a restart
    after a failure neither loses nor repeats rows. Tables several chains write
    to carry the chain in the batch key (see ``batch_key``). Rows are
    dealt out by ranges of month and sort key, so several tasks share a large month.
    """
    time_col = TIME_COLUMN.get(table, "timestamp")
    keys = [k for k in SORT_KEYS.get(table, [time_col]) if k in df.columns]
    out = with_month(df, time_col).withColumn("batch", F.lit(batch))
    prepare_writes(df.sparkSession)
    ranged = out.repartitionByRange(partitions, "ym", *keys) if partitions else \
        out.repartitionByRange("ym", *keys)
    (ranged.sortWithinPartitions("ym", *keys)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**WRITE_OPTIONS, **(options or {}))
     .partitionBy("ym", "batch").parquet(table_location(store, table)))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of the cluster's file system, in order; none where it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def read_partitioned(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """A job-written table by its full ``schema``, partition columns included; empty before the first write."""
    location = table_location(store, table)
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    return live(spark.read.schema(schema).parquet(location), location)


def read_or_empty(spark: SparkSession, store: str, table: str, schema: str,
                  except_batch: str | None = None) -> DataFrame:
    """A job-written table without its partition columns; empty with ``schema`` before the first write.

    ``except_batch`` leaves out one batch's own rows, so a replayed batch decides
    what is new exactly as its first attempt did.
    """
    loc = table_location(store, table)
    if not exists(spark, loc):
        return spark.createDataFrame([], schema)
    try:
        df = live(spark.read.parquet(loc), loc)
        if except_batch is not None:
            df = df.where(F.col("batch").cast("string") != F.lit(except_batch))
        return df.drop("ym", "batch")
    except AnalysisException:
        # A created table that holds no file yet.
        return spark.createDataFrame([], schema)


def bytes_of_batch(spark: SparkSession, store: str, batch: str, tables: list[str]) -> int:
    """Bytes on disk of the files one batch wrote (driver-side metadata listing)."""
    jvm = spark._jvm
    total = 0
    for table in tables:
        pattern = jvm.org.apache.hadoop.fs.Path(f"{table_location(store, table)}/ym=*/batch={batch}/*.parquet")
        fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
        statuses = fs.globStatus(pattern)
        if statuses is not None:
            total += sum(s.getLen() for s in statuses)
    return total


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file
    as a glob pattern that matches only it (the last character as a class)."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _chain_of(table: str) -> str | None:
    for chain in ("bitcoin", "solana", "ethereum"):
        if table.startswith(chain):
            return chain
    return None


def conform(df: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Columns of ``df`` in the table's order and types, with the table's defaults filled.

    ``collected_at`` and ``updated_at`` default to ``now``, ``source`` to the
    table's chain, a state ``id`` to 1; other missing columns are NULL.
    """
    from pyspark.sql.types import StructType
    from ledgerflow.tables import SCHEMAS
    schema = StructType.fromDDL(SCHEMAS[table])
    defaults = {"collected_at": F.lit(now).cast("timestamp"), "updated_at": F.lit(now).cast("timestamp"),
                "source": F.lit(_chain_of(table)), "id": F.lit(1)}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.coalesce(F.col(field.name), defaults[field.name]) if field.name in defaults \
                else F.col(field.name)
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def create_tables(spark: SparkSession, store: str, tables: list[str], now: dt.datetime) -> None:
    """Create absent tables of the store (empty, with their schema) and seed the state log.

    The state log starts with one version: id 1, not running, zero totals.
    """
    from ledgerflow.tables import COLLECTION_STATE, SCHEMAS
    for table in tables:
        loc = table_location(store, table)
        if exists(spark, loc):
            continue
        if table == COLLECTION_STATE:
            seed = spark.createDataFrame([(1, False, None, None, 0, 0, now)], SCHEMAS[table])
            seed.coalesce(1).write.options(**WRITE_OPTIONS).parquet(loc)
        else:
            empty = with_month(spark.createDataFrame([], SCHEMAS[table]), TIME_COLUMN.get(table, "timestamp"))
            empty.write.options(**WRITE_OPTIONS).partitionBy("ym").parquet(loc)
