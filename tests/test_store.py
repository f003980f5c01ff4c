"""The month-partitioned store: exact round trip, month pruning, footer reports, JSON export."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.plans import storage as P
from ledgerflow.session import scratch_path
from ledgerflow.sources import store
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def _multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_month_partitioned_write_round_trips(spark):
    root = os.path.join(data_dir(), "odd")
    report = P.month_partitioned_write(spark, root)
    path = P.write_chain_store(spark, root)
    for name in T.CHAIN_TABLES:
        original = T.read_table(spark, root, name)
        back = store.read(spark, path, name).select(*original.columns)
        assert _multiset(back) == _multiset(original), name
    _, expected = duckdb_rows(root, """
        SELECT 'bitcoin_blocks', year(timezone('UTC', timestamp)) * 100 + month(timezone('UTC', timestamp)), count(*) FROM bitcoin_blocks GROUP BY 2
        UNION ALL SELECT 'bitcoin_transactions', year(timezone('UTC', timestamp)) * 100 + month(timezone('UTC', timestamp)), count(*) FROM bitcoin_transactions GROUP BY 2
        UNION ALL SELECT 'solana_blocks', year(timezone('UTC', timestamp)) * 100 + month(timezone('UTC', timestamp)), count(*) FROM solana_blocks GROUP BY 2
        UNION ALL SELECT 'solana_transactions', year(timezone('UTC', timestamp)) * 100 + month(timezone('UTC', timestamp)), count(*) FROM solana_transactions GROUP BY 2""")
    got = sorted((r.table_name, r.ym, r.rows) for r in report.collect())
    assert got == sorted((a, int(b), c) for a, b, c in expected)


def test_second_append_adds_files_without_rewriting(spark):
    root = os.path.join(data_dir(), "sf0.001")
    path = scratch_path(spark, "append")
    df = T.read_table(spark, root, T.SOLANA_BLOCKS)
    store.append(df, path, T.SOLANA_BLOCKS)
    first = set(spark.read.parquet(store.table_location(path, T.SOLANA_BLOCKS)).inputFiles())
    store.append(df, path, T.SOLANA_BLOCKS)
    second = set(spark.read.parquet(store.table_location(path, T.SOLANA_BLOCKS)).inputFiles())
    assert first < second
    assert store.read(spark, path, T.SOLANA_BLOCKS).count() == 2 * df.count()


def test_time_range_scan_prunes_months(spark):
    root = os.path.join(data_dir(), "sf0.01")
    result = P.time_range_scan(spark, root)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan and "ym#" in plan
    _, expected = duckdb_rows(root, """
        SELECT signature, slot, fee, status, timestamp FROM solana_transactions
        WHERE timestamp >= (SELECT max(timestamp) FROM solana_transactions) + INTERVAL 60 SECOND - INTERVAL 1 HOUR""")
    assert result.count() == len(expected)


def test_storage_reports_count_rows(spark):
    root = os.path.join(data_dir(), "sf0.01")
    parts = P.storage_parts(spark, root)
    per_table = {r.table_name: r.rows for r in parts.groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()}
    for name in T.CHAIN_TABLES:
        assert per_table[name] == T.read_table(spark, root, name).count()
    total = {r.table_name: r for r in P.storage_total(spark, root).collect()}
    assert total["total"].rows == sum(per_table.values())
    assert all(total[n].bytes > 0 for n in T.CHAIN_TABLES)
    comp = P.table_compression(spark, root).collect()
    assert {r.table_name for r in comp} == set(T.CHAIN_TABLES)
    assert all(r.uncompressed_bytes > 0 and r.compressed_bytes > 0 for r in comp)
    cols = P.column_compression(spark, root).collect()
    assert {r.column_name for r in cols if r.table_name == "solana_blocks"} >= {"slot", "block_hash"}
    sizes = P.partition_sizes(spark, root).collect()
    assert sum(r.rows for r in sizes) == sum(per_table.values()) and all(r.files >= 1 for r in sizes)
    savings = P.storage_savings(spark, root).collect()
    assert all(r.bytes_saved == r.uncompressed_bytes - r.compressed_bytes for r in savings)


def test_export_json_lines_round_trips(spark):
    root = os.path.join(data_dir(), "odd")
    lines = [r.json for r in P.export_json_lines(spark, root).collect()]
    original = T.read_table(spark, root, T.SOLANA_BLOCKS)
    assert len(lines) == original.count()
    parsed = [json.loads(x) for x in lines]
    assert all(list(p.keys()) == original.columns for p in parsed)
    want = sorted((r.slot, r.block_hash, r.timestamp.strftime("%Y-%m-%d %H:%M:%S")) for r in original.collect())
    got = sorted((p["slot"], p["block_hash"], p["timestamp"]) for p in parsed)
    assert got == want
    assert dt.datetime.strptime(parsed[0]["timestamp"], "%Y-%m-%d %H:%M:%S")


def test_conform_orders_types_and_fills_defaults(spark):
    # Made-up partial rows in a different column order.
    df = spark.createDataFrame([(5, "00ff", 3), (6, "00aa", None)], "transaction_count int, block_hash string, block_height int")
    now = dt.datetime(2024, 2, 1, 12, 0, 0)
    out = store.conform(df, T.BITCOIN_BLOCKS, now)
    assert out.columns == T.columns_of(T.BITCOIN_BLOCKS)
    assert dict(out.dtypes)["block_height"] == "bigint"
    rows = out.orderBy("transaction_count").collect()
    assert [r.source for r in rows] == ["bitcoin", "bitcoin"]
    assert all(r.collected_at == now for r in rows)
    assert rows[1].block_height is None and rows[0].merkle_root is None


def test_create_tables_makes_empty_tables_and_seeds_state(spark):
    path = scratch_path(spark, "created")
    now = dt.datetime(2024, 2, 1, 0, 0, 0)
    store.create_tables(spark, path, [T.BITCOIN_BLOCKS, T.COLLECTION_STATE], now)
    store.create_tables(spark, path, [T.BITCOIN_BLOCKS, T.COLLECTION_STATE], now)
    assert store.read_or_empty(spark, path, T.BITCOIN_BLOCKS, T.SCHEMAS[T.BITCOIN_BLOCKS]).count() == 0
    state = spark.read.parquet(store.table_location(path, T.COLLECTION_STATE)).collect()
    assert len(state) == 1 and state[0].id == 1 and not state[0].is_running and state[0].total_records == 0
