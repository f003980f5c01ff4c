"""Names and schemas of the tables the library reads and writes, and a reader.

A table root is a folder holding one ``<name>.parquet`` file or folder per
table. Landed tables written by the library are folders partitioned by ``ym``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import use_utc

BITCOIN_BLOCKS = "bitcoin_blocks"
BITCOIN_TRANSACTIONS = "bitcoin_transactions"
SOLANA_BLOCKS = "solana_blocks"
SOLANA_TRANSACTIONS = "solana_transactions"
ETHEREUM_BLOCKS = "ethereum_blocks"
ETHEREUM_TRANSACTIONS = "ethereum_transactions"
COLLECTION_METRICS = "collection_metrics"
COLLECTION_STATE = "collection_state"
DATA_QUALITY = "data_quality"
BTC_BLOCK_REPLIES = "btc_block_replies"
BTC_TX_REPLIES = "btc_tx_replies"
SOL_BLOCK_REPLIES = "sol_block_replies"
ETH_BLOCK_REPLIES = "eth_block_replies"

# Column lists of the landed tables, in table order.
SCHEMAS = {
    BITCOIN_BLOCKS: (
        "block_height long, block_hash string, timestamp timestamp, previous_block_hash string, "
        "merkle_root string, difficulty long, nonce long, size long, weight long, "
        "transaction_count long, collected_at timestamp, source string"),
    BITCOIN_TRANSACTIONS: (
        "tx_hash string, block_height long, block_hash string, size long, weight long, fee long, "
        "input_count long, output_count long, timestamp timestamp, collected_at timestamp, "
        "source string"),
    SOLANA_BLOCKS: (
        "slot long, block_height long, block_hash string, timestamp timestamp, parent_slot long, "
        "previous_block_hash string, transaction_count long, collected_at timestamp, source string"),
    SOLANA_TRANSACTIONS: (
        "signature string, slot long, block_hash string, fee long, status string, "
        "timestamp timestamp, collected_at timestamp, source string"),
    ETHEREUM_BLOCKS: (
        "block_number long, block_hash string, timestamp timestamp, parent_hash string, "
        "miner string, difficulty long, total_difficulty string, size long, gas_limit long, "
        "gas_used long, transaction_count long, collected_at timestamp, source string"),
    ETHEREUM_TRANSACTIONS: (
        "tx_hash string, block_number long, block_hash string, from_address string, "
        "to_address string, value string, gas long, gas_price string, nonce long, "
        "transaction_index long, timestamp timestamp, collected_at timestamp, source string"),
    COLLECTION_METRICS: (
        "metric_time timestamp, source string, records_collected long, "
        "collection_duration_ms long, error_count long, error_message string, "
        "collected_at timestamp"),
    COLLECTION_STATE: (
        "id int, is_running boolean, started_at timestamp, stopped_at timestamp, "
        "total_records long, total_size_bytes long, updated_at timestamp"),
    DATA_QUALITY: (
        "detected_at timestamp, source string, record_type string, record_id string, "
        "quality_level string, quality_score double, issue_count int, warning_count int, "
        "issues string, warnings string, collected_at timestamp"),
    BTC_BLOCK_REPLIES: (
        "position long, requested_at timestamp, http_status int, attempt int, "
        "block_json string, txids_json string"),
    BTC_TX_REPLIES: "txid string, requested_at timestamp, http_status int, tx_json string",
    SOL_BLOCK_REPLIES: "position long, requested_at timestamp, reply_json string",
    ETH_BLOCK_REPLIES: "position long, requested_at timestamp, reply_json string",
}

# The four chain tables the dashboard and the state totals count.
CHAIN_TABLES = (BITCOIN_BLOCKS, BITCOIN_TRANSACTIONS, SOLANA_BLOCKS, SOLANA_TRANSACTIONS)


def columns_of(name: str) -> list[str]:
    """Column names of a known table, in table order."""
    return [part.strip().split(" ")[0] for part in SCHEMAS[name].split(",")]


def table_path(root: str, name: str) -> str:
    """Path of a table in a table root: ``<root>/<name>.parquet`` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table root; columns are pruned later by Catalyst."""
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))
