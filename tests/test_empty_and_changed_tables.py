"""Jobs on tables without rows, and on tables that change between two calls."""

from __future__ import annotations

import json

import pytest

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N
from ledgerflow.plans import quality, queries, storage


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in T.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(T.table_path(root, name))
    return root


@pytest.mark.parametrize("job", [
    storage.month_partitioned_write, storage.time_range_scan, storage.storage_parts, storage.partition_sizes,
    quality.quality_log, quality.quarantine_invalid, queries.transaction_velocity, queries.collector_throughput,
    queries.recent_blocks])
def test_empty_tables_give_no_rows(spark, empty_root, job):
    assert job(spark, empty_root).collect() == []


def test_empty_tables_in_reports_with_fixed_rows(spark, empty_root):
    assert {r["blocks"] for r in queries.recent_block_rate(spark, empty_root).collect()} == {0}
    assert storage.storage_total(spark, empty_root).count() >= 1


def test_store_jobs_see_new_rows(spark, sf_small, tmp_path):
    root = str(tmp_path)
    for name in T.CHAIN_TABLES:
        T.read_table(spark, sf_small, name).write.parquet(T.table_path(root, name))

    def rows() -> int:
        return sum(r["rows"] for r in storage.month_partitioned_write(spark, root).collect())

    before = rows()
    T.read_table(spark, sf_small, T.BITCOIN_BLOCKS).limit(2).write.mode("append").parquet(
        T.table_path(root, T.BITCOIN_BLOCKS))
    assert rows() == before + 2


@pytest.mark.parametrize("cap, kept", [(3, 3), (70, 70), (None, 80)])
def test_solana_transaction_cap(spark, cap, kept):
    transaction = {"meta": {"err": None, "fee": 5000}, "transaction": {"signatures": ["s"]}}
    reply = json.dumps({"result": {"blockHeight": 1, "blockTime": 1_700_000_000, "blockhash": "b", "parentSlot": 0,
                                   "previousBlockhash": "a", "transactions": [transaction] * 80}})
    replies = spark.sql("select 1L as position, timestamp'2024-01-01 00:00:00' as requested_at").selectExpr(
        "*", f"'{reply}' as reply_json")
    assert N.solana_transactions_from_replies(replies, cap).count() == kept
