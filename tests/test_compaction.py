"""Merging store files changes no row, whenever it stops, and readers see every row once."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.plans import storage
from ledgerflow.sources import compaction, store
from tests.conftest import data_dir

TABLE = T.SOLANA_TRANSACTIONS


@pytest.fixture
def landed(spark, tmp_path):
    storage.land_in_batches(spark, os.path.join(data_dir(), "odd"), TABLE, str(tmp_path))
    return str(tmp_path)


def contents(spark, path) -> Counter:
    return Counter(store.read(spark, path, TABLE).select(*T.columns_of(TABLE)).collect())


def files(spark, path) -> int:
    return sum(r.files for r in compaction.month_files(store.read(spark, path, TABLE)).collect())


def test_merging_keeps_every_row(spark, landed):
    rows, before = contents(spark, landed), files(spark, landed)
    replaced = compaction.merge_months(spark, landed, TABLE)
    assert contents(spark, landed) == rows
    months = {r.ym: r.files for r in compaction.month_files(store.read(spark, landed, TABLE)).collect()}
    assert set(months.values()) == {1} and before > len(months)
    compaction.remove_replaced(spark, landed, TABLE, replaced)
    assert contents(spark, landed) == rows
    assert compaction.merge_months(spark, landed, TABLE) == {} and contents(spark, landed) == rows
    # New batches are read beside merged ones, and merged with them next time.
    store.write_batch(store.read(spark, landed, TABLE).drop("ym", "batch").limit(10), landed, TABLE, store.batch_key(9_999_999))
    assert contents(spark, landed).total() == rows.total() + 10
    compaction.merge_months(spark, landed, TABLE)
    assert contents(spark, landed).total() == rows.total() + 10 and files(spark, landed) == len(months)


@pytest.mark.parametrize("step", ["before the switch", "before the removal", "during the removal"])
def test_broken_merge_is_harmless(spark, landed, monkeypatch, step):
    rows = contents(spark, landed)

    def stop(*args):
        raise KeyboardInterrupt(step)

    with monkeypatch.context() as broken:
        if step == "before the switch":
            broken.setattr(compaction, "switch", stop)
            with pytest.raises(KeyboardInterrupt):
                compaction.merge_months(spark, landed, TABLE)
        else:
            replaced = compaction.merge_months(spark, landed, TABLE)
            if step == "during the removal":
                broken.setattr(compaction, "switch", stop)
                with pytest.raises(KeyboardInterrupt):
                    compaction.remove_replaced(spark, landed, TABLE, replaced)
    assert contents(spark, landed) == rows
    compaction.merge_months(spark, landed, TABLE)
    assert contents(spark, landed) == rows


def test_large_months_keep_several_files(spark, landed):
    rows = contents(spark, landed)
    sizes = {r.ym: r.bytes for r in compaction.month_files(store.read(spark, landed, TABLE)).collect()}
    compaction.merge_months(spark, landed, TABLE, file_bytes=max(sizes.values()) // 3)
    months = compaction.month_files(store.read(spark, landed, TABLE)).collect()
    assert contents(spark, landed) == rows and 1 < max(r.files for r in months) <= 4


def test_every_table_is_reported(spark):
    root = os.path.join(data_dir(), "sf0.01")
    report = storage.compact_tables(spark, root).collect()
    for name in (*T.CHAIN_TABLES, T.ETHEREUM_BLOCKS, T.ETHEREUM_TRANSACTIONS):
        assert sum(r.rows for r in report if r.table_name == name) == T.read_table(spark, root, name).count()
    assert all(1 <= r.files_after <= r.files_before for r in report)


def uneven_month(spark):
    """Made-up transactions of one week, nine tenths of them within its first hour."""
    second = F.when(F.col("id") % 10 == 0, F.col("id") * 60).otherwise(F.col("id") % 3600)
    time = F.timestamp_seconds(second + 1_704_153_600)
    return spark.range(6000).select(*[
        (time if c in ("timestamp", "collected_at") else F.col("id")).cast(t).alias(c)
        for c, t in ((f.name, f.dataType) for f in spark.createDataFrame([], T.SCHEMAS[TABLE]).schema)])


def test_busy_times_are_shared_by_tasks(spark, tmp_path):
    root, path = str(tmp_path / "tables"), str(tmp_path / "store")
    uneven_month(spark).write.parquet(f"{root}/{TABLE}.parquet")

    def sizes():
        rows = store.read(spark, path, TABLE)
        return [r["count"] for r in rows.groupBy(F.col("_metadata.file_path")).count().collect()]

    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        storage.land_in_batches(spark, root, TABLE, path)
    finally:
        spark.conf.set(merging, before)
    assert max(sizes()) < 6000 / 4
    months = compaction.month_files(store.read(spark, path, TABLE)).collect()
    compaction.merge_months(spark, path, TABLE, file_bytes=max(r.bytes for r in months) // 3)
    assert 3 <= len(sizes()) <= 4 and sum(sizes()) == 6000 and max(sizes()) < 6000 / 2
