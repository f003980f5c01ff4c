"""Merging the small files that batch-wise landing leaves in each month of a store table.

Merged rows are written beside the batches they replace, as one more batch named ``merged-...``. A numbered list
in ``<table>/_live`` says which merged batches count and which batches they replace. Writing the next list, one small
file, switches all readers at once: until then a merge is invisible, whether it is running or
broke off, and from then on the replaced batches are. Replaced files are removed afterwards.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import store

MERGED = "merged-"
#: Bytes of a merged file, about.
FILE_BYTES = 128 << 20


def _files(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def live_list(spark: SparkSession, location: str) -> dict:
    """The newest list of a table: its ``version``, the ``merged`` batches that count, and ``replaced`` ones by month."""
    fs, folder = _files(spark, f"{location}/_live")
    versions = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(name[:-5]) for name in versions if name.endswith(".json")]
    if not numbers:
        return {"version": 0, "merged": {}, "replaced": {}}
    stream = fs.open(_files(spark, f"{location}/_live/{max(numbers):08d}.json")[1])
    try:
        return json.loads(bytes(b & 0xFF for b in stream.readAllBytes()))
    finally:
        stream.close()


def switch(spark: SparkSession, location: str, live: dict) -> None:
    """Make ``live`` the newest list; a list appears whole or not at all, and never replaces another."""
    name = f"{location}/_live/{live['version']:08d}"
    fs, draft = _files(spark, f"{name}.draft")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(json.dumps(live).encode()))
    finally:
        out.close()
    if not fs.rename(draft, _files(spark, f"{name}.json")[1]):
        raise RuntimeError(f"another merge has written {name}.json")


def live_rows(df: DataFrame, location: str) -> DataFrame:
    """``df``, all files of a table with ``ym`` and ``batch``, without replaced batches and unfinished merges.

    Both conditions are on partition columns, so hidden files are not opened.
    """
    live = live_list(df.sparkSession, location)
    batch, key = F.col("batch").cast("string"), F.concat_ws("/", "ym", "batch")
    counted = [f"{ym}/{name}" for ym, name in live["merged"].items()]
    hidden = [f"{ym}/{name}" for ym, names in live["replaced"].items() for name in names]
    shown = ~batch.startswith(MERGED) | key.isin(counted)
    return df.where(shown & ~key.isin(hidden)) if hidden else df.where(shown)


def month_files(rows: DataFrame) -> DataFrame:
    """Per month of a table: its rows, data files and bytes, as the executors that read them see them."""
    one = rows.groupBy("ym", F.col("_metadata.file_path").alias("path")).agg(
        F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
    return one.groupBy("ym").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def file_cuts(rows: DataFrame, time: Column, months: dict[int, int]) -> tuple[DataFrame, int]:
    """Where each month is cut into its number of files, and the number of all files.

    Per month (ym): the number of its ``first`` file and the times at which further ones start (``starts``). Files of a
    month get about equally many rows, however these are spread over the month.
    """
    steps = 4 * max(months.values())
    marks = {r.ym: r.marks for r in rows.groupBy("ym").agg(
        F.percentile_approx(time, [k / steps for k in range(steps)]).alias("marks")).collect()}
    found, first = [], 0
    for ym, count in months.items():
        found.append((ym, first, [marks[ym][k * steps // count] for k in range(1, count)] if ym in marks else []))
        first += count
    return rows.sparkSession.createDataFrame(found, "ym int, first int, starts array<long>"), first


def merge_months(spark: SparkSession, store_path: str, table: str, file_bytes: int = FILE_BYTES) -> dict[str, list[str]]:
    """Merge each month's files into as few sorted ones as its bytes need; returns the replaced batches by month.

    Months that already have so few files are left alone. A month of several files is cut by time, each file
    by one task. Only one merge of a table may run at a time; a second one fails when it switches.
    """
    location = store.table_location(store_path, table)
    time, keys = store.TIME_COLUMN.get(table, "timestamp"), store.SORT_KEYS[table]
    rows = live_rows(spark.read.parquet(location), location)
    # One row per month, however many files and batches there are.
    months = {r.ym: min(r.files, math.ceil(r.bytes / file_bytes)) for r in month_files(rows).collect()
              if r.files > math.ceil(r.bytes / file_bytes)}
    if not months:
        return {}
    live = live_list(spark, location)
    live["version"] += 1
    # A name of its own, so that files of a merge that broke off are never taken for this one's.
    name = f"{MERGED}{live['version']:08d}-{uuid.uuid4().hex[:8]}"
    part = rows.where(F.col("ym").isin(list(months)))
    batches = {r.ym: sorted(r.batches) for r in part.groupBy("ym").agg(F.collect_set(F.col("batch").cast("string")).alias("batches")).collect()}
    cuts, total = file_cuts(part, F.unix_micros(time), months)
    place = F.col("first") + F.size(F.filter("starts", lambda start: start <= F.unix_micros(time)))
    columns = [c for c in part.columns if c not in ("ym", "batch")]
    cut = part.join(F.broadcast(cuts), "ym").select(*columns, "ym", F.lit(name).alias("batch"), place.alias("_file"))
    store.prepare_writes(spark)
    (cut.repartitionById(total, "_file").sortWithinPartitions("ym", *keys).drop("_file")
     .write.mode("append").options(**store.WRITE_OPTIONS).partitionBy("ym", "batch").parquet(location))
    live["merged"] |= {str(ym): name for ym in months}
    live["replaced"] = {**live["replaced"], **{str(ym): live["replaced"].get(str(ym), []) + names for ym, names in batches.items()}}
    switch(spark, location, live)
    return {str(ym): names for ym, names in batches.items()}


def remove_replaced(spark: SparkSession, store_path: str, table: str, own: dict[str, list[str]]) -> None:
    """Remove the files of replaced batches that this run itself has landed (``own``: batches by month).

    Readers that began before the merge need them until they are done. Batches of other runs stay hidden.
    """
    location = store.table_location(store_path, table)
    live = live_list(spark, location)
    left = {}
    for ym, names in live["replaced"].items():
        for batch in names:
            if batch in own.get(ym, ()):
                fs, folder = _files(spark, f"{location}/ym={ym}/batch={batch}")
                fs.delete(folder, True)
            else:
                left.setdefault(ym, []).append(batch)
    switch(spark, location, live | {"version": live["version"] + 1, "replaced": left})
