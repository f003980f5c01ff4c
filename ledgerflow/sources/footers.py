"""Storage metadata of written Parquet files, read from their footers on executors.

The file list comes from Spark's own file index (``inputFiles``); footers are
read in parallel by ``mapInPandas`` tasks with pyarrow, so no data page is read
and the driver only handles the path list.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PART_SCHEMA = ("table_name string, ym int, path string, rows long, bytes_on_disk long, "
               "compressed_bytes long, uncompressed_bytes long")
COLUMN_SCHEMA = ("table_name string, ym int, path string, column_name string, "
                 "compressed_bytes long, uncompressed_bytes long")


def _open(path: str):
    import pyarrow.fs as pafs
    fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs, inner


def _ym_of(path: str):
    m = re.search(r"/ym=(\d+)/", path)
    return int(m.group(1)) if m else None


def _parts(batches):
    import pyarrow.parquet as pq
    for pdf in batches:
        rows = []
        for table, path in zip(pdf["table_name"], pdf["path"]):
            fs, inner = _open(path)
            size = fs.get_file_info(inner).size
            with fs.open_input_file(inner) as fh:
                md = pq.ParquetFile(fh).metadata
            comp = unc = 0
            for g in range(md.num_row_groups):
                rg = md.row_group(g)
                for c in range(rg.num_columns):
                    cc = rg.column(c)
                    comp += cc.total_compressed_size
                    unc += cc.total_uncompressed_size
            rows.append((table, _ym_of(path), path, md.num_rows, size, comp, unc))
        yield pd.DataFrame(rows, columns=["table_name", "ym", "path", "rows", "bytes_on_disk",
                                          "compressed_bytes", "uncompressed_bytes"])


def _columns(batches):
    import pyarrow.parquet as pq
    for pdf in batches:
        rows = []
        for table, path in zip(pdf["table_name"], pdf["path"]):
            fs, inner = _open(path)
            with fs.open_input_file(inner) as fh:
                md = pq.ParquetFile(fh).metadata
            sizes: dict[str, list[int]] = {}
            for g in range(md.num_row_groups):
                rg = md.row_group(g)
                for c in range(rg.num_columns):
                    cc = rg.column(c)
                    acc = sizes.setdefault(cc.path_in_schema, [0, 0])
                    acc[0] += cc.total_compressed_size
                    acc[1] += cc.total_uncompressed_size
            for name, (comp, unc) in sizes.items():
                rows.append((table, _ym_of(path), path, name, comp, unc))
        yield pd.DataFrame(rows, columns=["table_name", "ym", "path", "column_name",
                                          "compressed_bytes", "uncompressed_bytes"])


def _files(spark: SparkSession, location: str) -> list[str]:
    """Data files of a table; none if only empty tables were written to it."""
    try:
        return spark.read.parquet(location).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def _file_list(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    files = [(table, path) for table, location in locations.items() for path in _files(spark, location)]
    n = max(1, min(len(files), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spark.createDataFrame(files, "table_name string, path string").repartition(n)


def storage_parts(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """One row per data file: table, month, rows, bytes on disk, compressed and raw bytes."""
    return _file_list(spark, locations).mapInPandas(_parts, PART_SCHEMA)


def storage_columns(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """One row per data file and column: compressed and raw bytes."""
    return _file_list(spark, locations).mapInPandas(_columns, COLUMN_SCHEMA)

