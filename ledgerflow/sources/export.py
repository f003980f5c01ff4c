"""JSON-lines export: one JSON object per row, the format the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}


def to_json_lines(df: DataFrame) -> DataFrame:
    """A ``json`` column holding each row as one object, columns in table order."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("json"))


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write the rows as text files of JSON lines (one task per input partition)."""
    to_json_lines(df).write.mode("errorifexists").text(path)
