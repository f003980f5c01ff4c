"""Ready-to-run reports: each takes (spark, root) and returns a DataFrame.

``root`` is a table root (one ``<name>.parquet`` per table). These functions
only read tables, pick default parameters and call the operators, so the
same operators serve other sources, such as the month-partitioned store or a
stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import addresses as AD
from ledgerflow.operators import aggregates as A
from ledgerflow.operators import selection as S

# The fixed instant the reports use when "now" is not derived from data.
REPORT_NOW = dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return T.read_table(spark, root, name)


def max_time_plus(df: DataFrame, col: str, seconds: int):
    """A data-derived "now": the greatest value of ``col`` plus some seconds.

    One scalar aggregate; the value comes back as a literal, so the filters that
    use it are pushed into the Parquet scan.
    """
    value = df.agg(F.max(col)).first()[0]
    if value is None:
        return None
    return value + dt.timedelta(seconds=seconds)


# ---------------------------------------------------------------- aggregates

def status_share(spark, root):
    return A.status_share(_t(spark, root, T.SOLANA_TRANSACTIONS))


def fee_statistics(spark, root):
    return A.fee_statistics(_t(spark, root, T.BITCOIN_TRANSACTIONS))


def avg_tx_per_block(spark, root):
    return A.avg_tx_per_block(_t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.SOLANA_BLOCKS))


def daily_volume(spark, root):
    return A.daily_volume(_t(spark, root, T.BITCOIN_TRANSACTIONS))


def hourly_success_rate(spark, root):
    return A.hourly_success_rate(_t(spark, root, T.SOLANA_TRANSACTIONS))


def block_production_rate(spark, root):
    return A.block_production_rate(_t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.SOLANA_BLOCKS))


def transaction_throughput(spark, root):
    return A.transaction_throughput(_t(spark, root, T.BITCOIN_TRANSACTIONS),
                                    _t(spark, root, T.SOLANA_TRANSACTIONS))


def daily_block_size(spark, root):
    return A.daily_block_size(_t(spark, root, T.BITCOIN_BLOCKS))


def bitcoin_block_profile(spark, root):
    return A.bitcoin_block_profile(_t(spark, root, T.BITCOIN_BLOCKS))


def solana_slot_profile(spark, root):
    return A.solana_slot_profile(_t(spark, root, T.SOLANA_BLOCKS))


def bitcoin_tx_profile(spark, root):
    return A.bitcoin_tx_profile(_t(spark, root, T.BITCOIN_TRANSACTIONS))


def solana_tx_profile(spark, root):
    return A.solana_tx_profile(_t(spark, root, T.SOLANA_TRANSACTIONS))


def cardinality_profile(spark, root):
    return A.cardinality_profile(_t(spark, root, T.SOLANA_TRANSACTIONS))


def cardinality_profile_approx(spark, root):
    return A.cardinality_profile_approx({
        T.SOLANA_TRANSACTIONS: (_t(spark, root, T.SOLANA_TRANSACTIONS), "signature"),
        T.ETHEREUM_TRANSACTIONS: (_t(spark, root, T.ETHEREUM_TRANSACTIONS), "to_address"),
    })


def page_counts(spark, root):
    return A.page_counts(_t(spark, root, T.SOLANA_TRANSACTIONS))


def fee_density(spark, root):
    return A.fee_density(_t(spark, root, T.BITCOIN_TRANSACTIONS))


def hourly_blocks(spark, root):
    return A.hourly_blocks(_t(spark, root, T.BITCOIN_BLOCKS))


def chain_throughput(spark, root):
    return A.chain_throughput(_t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.SOLANA_BLOCKS))


def fee_comparison(spark, root):
    return A.fee_comparison(_t(spark, root, T.BITCOIN_TRANSACTIONS),
                            _t(spark, root, T.SOLANA_TRANSACTIONS))


def approx_fee_quantiles(spark, root):
    return A.approx_fee_quantiles(_t(spark, root, T.BITCOIN_TRANSACTIONS),
                                  _t(spark, root, T.SOLANA_TRANSACTIONS),
                                  _t(spark, root, T.ETHEREUM_TRANSACTIONS))


# Hash and signature text columns per chain table, first the record id.
STRING_COLUMNS = {
    T.BITCOIN_BLOCKS: ["block_hash", "merkle_root", "previous_block_hash"],
    T.BITCOIN_TRANSACTIONS: ["tx_hash", "block_hash"],
    T.SOLANA_BLOCKS: ["block_hash", "previous_block_hash"],
    T.SOLANA_TRANSACTIONS: ["signature", "block_hash"],
}


def string_volume(spark, root):
    return A.string_volume({name: (_t(spark, root, name), cols)
                            for name, cols in STRING_COLUMNS.items()})


def optimal_page_size(spark, root):
    return A.optimal_page_size({
        T.BITCOIN_BLOCKS: (_t(spark, root, T.BITCOIN_BLOCKS), "block_hash"),
        T.BITCOIN_TRANSACTIONS: (_t(spark, root, T.BITCOIN_TRANSACTIONS), "tx_hash"),
        T.SOLANA_TRANSACTIONS: (_t(spark, root, T.SOLANA_TRANSACTIONS), "signature"),
    })


def _chain_tables(spark, root) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in T.CHAIN_TABLES}


def total_records(spark, root):
    return A.total_records(_chain_tables(spark, root))


def table_counts(spark, root):
    return A.table_counts(_chain_tables(spark, root))


def records_by_source(spark, root):
    return A.records_by_source({
        ("bitcoin", "block"): _t(spark, root, T.BITCOIN_BLOCKS),
        ("bitcoin", "transaction"): _t(spark, root, T.BITCOIN_TRANSACTIONS),
        ("solana", "block"): _t(spark, root, T.SOLANA_BLOCKS),
        ("solana", "transaction"): _t(spark, root, T.SOLANA_TRANSACTIONS),
        ("ethereum", "transaction"): _t(spark, root, T.ETHEREUM_TRANSACTIONS),
    })


def recent_block_rate(spark, root):
    bb, sb = _t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.SOLANA_BLOCKS)
    return A.recent_block_rate({"bitcoin": (bb, max_time_plus(bb, "timestamp", 60)),
                                "solana": (sb, max_time_plus(sb, "timestamp", 60))})


def transaction_velocity(spark, root):
    bt, st = _t(spark, root, T.BITCOIN_TRANSACTIONS), _t(spark, root, T.SOLANA_TRANSACTIONS)
    return A.transaction_velocity({"bitcoin": (bt, max_time_plus(bt, "timestamp", 1)),
                                   "solana": (st, max_time_plus(st, "timestamp", 1))})


def collection_performance(spark, root):
    return A.collection_performance(_t(spark, root, T.COLLECTION_METRICS))


def collection_summary(spark, root):
    return A.collection_summary(_t(spark, root, T.COLLECTION_METRICS))


def overall_event_rate(spark, root):
    return A.overall_event_rate(_t(spark, root, T.COLLECTION_METRICS))


def collector_throughput(spark, root):
    cm = _t(spark, root, T.COLLECTION_METRICS)
    return A.collector_throughput(cm, max_time_plus(cm, "metric_time", 30))


def quality_overview(spark, root):
    return A.quality_overview(_t(spark, root, T.DATA_QUALITY))


def quality_trend(spark, root):
    return A.quality_trend(_t(spark, root, T.DATA_QUALITY))


# ---------------------------------------------------------------- listings

def recent_blocks(spark, root):
    sb = _t(spark, root, T.SOLANA_BLOCKS)
    return S.recent(sb, "timestamp", max_time_plus(sb, "timestamp", 60), 3600)


def collection_errors(spark, root):
    return S.collection_errors(_t(spark, root, T.COLLECTION_METRICS))


def slow_cycles(spark, root):
    return S.slow_cycles(_t(spark, root, T.COLLECTION_METRICS))


def quality_issues(spark, root):
    return S.quality_issues(_t(spark, root, T.DATA_QUALITY))


def skipped_slots(spark, root):
    return S.skipped_slots(_t(spark, root, T.SOLANA_BLOCKS))


def timestamp_status(spark, root):
    return S.timestamp_status(_t(spark, root, T.BITCOIN_BLOCKS), REPORT_NOW)


def filter_blocks(spark, root):
    return S.filter_blocks(_t(spark, root, T.BITCOIN_BLOCKS))


def latest_blocks(spark, root):
    return S.latest_blocks(_t(spark, root, T.BITCOIN_BLOCKS))


def offset_page(spark, root):
    return S.offset_page(_t(spark, root, T.BITCOIN_BLOCKS))


def keyset_page(spark, root):
    return S.keyset_page(_t(spark, root, T.BITCOIN_BLOCKS))


def chain_table_previews(spark, root):
    return S.chain_table_previews({
        T.BITCOIN_BLOCKS: (_t(spark, root, T.BITCOIN_BLOCKS), "block_height"),
        T.BITCOIN_TRANSACTIONS: (_t(spark, root, T.BITCOIN_TRANSACTIONS), "tx_hash"),
        T.SOLANA_BLOCKS: (_t(spark, root, T.SOLANA_BLOCKS), "slot"),
        T.SOLANA_TRANSACTIONS: (_t(spark, root, T.SOLANA_TRANSACTIONS), "signature"),
    })


def all_blocks(spark, root):
    return S.all_blocks(_t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.SOLANA_BLOCKS))


def all_transactions(spark, root):
    return S.all_transactions(_t(spark, root, T.BITCOIN_TRANSACTIONS),
                              _t(spark, root, T.SOLANA_TRANSACTIONS))


def records_matrix(spark, root):
    return A.records_matrix({
        ("bitcoin", "block"): _t(spark, root, T.BITCOIN_BLOCKS),
        ("bitcoin", "transaction"): _t(spark, root, T.BITCOIN_TRANSACTIONS),
        ("solana", "block"): _t(spark, root, T.SOLANA_BLOCKS),
        ("solana", "transaction"): _t(spark, root, T.SOLANA_TRANSACTIONS),
        ("ethereum", "transaction"): _t(spark, root, T.ETHEREUM_TRANSACTIONS),
    })


def fee_rate_percentiles(spark, root):
    return A.fee_rate_percentiles(_t(spark, root, T.BITCOIN_TRANSACTIONS), _t(spark, root, T.SOLANA_TRANSACTIONS))


def gas_utilisation(spark, root):
    return A.gas_utilisation(_t(spark, root, T.ETHEREUM_BLOCKS))


def address_flows(spark, root):
    return AD.address_flows(_t(spark, root, T.ETHEREUM_TRANSACTIONS))


def bitcoin_wallets(spark, root):
    return AD.bitcoin_wallets(_t(spark, root, T.BTC_TX_REPLIES))
