"""Approximate reports against brute force: ranks within the promised error, counts exact."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.plans import queries as Q
from tests.conftest import data_dir


def _rank_ok(sorted_values, value, q, tolerance):
    n = len(sorted_values)
    target = math.ceil(q * n)
    lo = sum(1 for v in sorted_values if v < value) + 1
    hi = sum(1 for v in sorted_values if v <= value)
    return value in sorted_values and lo - tolerance <= target <= hi + tolerance


def test_approx_fee_quantiles_within_one_percent(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = {r.chain: r for r in Q.approx_fee_quantiles(spark, root).collect()}
    sources = {"bitcoin": (T.BITCOIN_TRANSACTIONS, F.col("fee")), "solana": (T.SOLANA_TRANSACTIONS, F.col("fee")),
               "ethereum": (T.ETHEREUM_TRANSACTIONS, F.col("gas_price").cast("double"))}
    for chain, (table, col) in sources.items():
        values = sorted(float(r[0]) for r in T.read_table(spark, root, table).select(col).collect())
        r = got[chain]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, 0.01 * len(values)), (chain, q, v)


def test_cardinality_profile_approx_within_five_percent(spark):
    root = os.path.join(data_dir(), "sf0.1")
    got = {r.table_name: r for r in Q.cardinality_profile_approx(spark, root).collect()}
    for table, id_col in ((T.SOLANA_TRANSACTIONS, "signature"), (T.ETHEREUM_TRANSACTIONS, "to_address")):
        df = T.read_table(spark, root, table)
        exact = df.agg(F.count(F.lit(1)), F.count_distinct("block_hash"), F.count_distinct(id_col)).first()
        r = got[table]
        assert r.total_rows == exact[0]
        assert abs(r.approx_unique_hashes - exact[1]) <= 0.05 * exact[1]
        assert abs(r.approx_unique_ids - exact[2]) <= 0.05 * exact[2]


def test_fee_rate_percentiles_groups_and_ranks(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = Q.fee_rate_percentiles(spark, root).collect()
    bt = T.read_table(spark, root, T.BITCOIN_TRANSACTIONS).where("weight > 0")
    rates = (bt.select(F.to_date("timestamp").alias("day"), (F.col("fee") * 4.0 / F.col("weight")).alias("r"))
             .collect())
    by_day: dict = {}
    for r in rates:
        by_day.setdefault(r.day, []).append(r.r)
    btc = [g for g in got if g.chain == "bitcoin"]
    assert len(btc) == len(by_day)
    for g in btc:
        values = sorted(by_day[g.day])
        assert g.transactions == len(values)
        assert _rank_ok(values, g.p90, 0.9, max(1.0, 0.01 * len(values)))
