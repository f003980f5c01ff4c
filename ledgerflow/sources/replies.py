"""Fixed payload schemas of the recorded chain replies.

Payloads are parsed with ``from_json`` and these narrow schemas, never by
inference: unneeded keys (long scripts, witnesses, inputs) are skipped by the
parser, and arrays whose elements are only counted are read as arrays of
empty structs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_COUNTED = T.ArrayType(T.StructType([]))

# Bitcoin block object of /block/{hash}; keys the collector requires, in order.
BTC_BLOCK_KEYS = ["id", "timestamp", "previousblockhash", "merkle_root", "difficulty", "nonce",
                  "size", "weight", "tx_count"]
BTC_BLOCK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("height", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("previousblockhash", T.StringType()),
    T.StructField("merkle_root", T.StringType()),
    T.StructField("difficulty", T.DoubleType()),
    T.StructField("nonce", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("tx_count", T.LongType()),
])
BTC_TXIDS = T.ArrayType(T.StringType())

# Bitcoin transaction object of /tx/{txid}; required keys in order.
BTC_TX_KEYS = ["txid", "size", "weight", "vin", "vout"]
BTC_TX = T.StructType([
    T.StructField("txid", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("fee", T.LongType()),
    T.StructField("vin", _COUNTED),
    T.StructField("vout", _COUNTED),
])

# Solana getBlock reply; transactions stay raw text so only the capped ones are parsed.
SOL_REPLY = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("blockHeight", T.LongType()),
        T.StructField("blockTime", T.LongType()),
        T.StructField("blockhash", T.StringType()),
        T.StructField("parentSlot", T.LongType()),
        T.StructField("previousBlockhash", T.StringType()),
        T.StructField("transactions", T.ArrayType(T.StringType())),
    ])),
    T.StructField("error", T.StructType([T.StructField("code", T.LongType())])),
])
# One Solana transaction element; err keeps its JSON text whatever its shape.
SOL_TX = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("err", T.StringType()),
        T.StructField("fee", T.LongType()),
    ])),
    T.StructField("transaction", T.StructType([
        T.StructField("signatures", T.ArrayType(T.StringType())),
    ])),
])

# Ethereum eth_getBlockByNumber(n, true) reply; quantities stay hex text.
ETH_TX = T.StructType([T.StructField(k, T.StringType()) for k in (
    "hash", "blockNumber", "blockHash", "from", "to", "value", "gas", "gasPrice", "nonce",
    "transactionIndex")])
ETH_REPLY = T.StructType([
    T.StructField("result", T.StructType(
        [T.StructField(k, T.StringType()) for k in (
            "number", "hash", "parentHash", "miner", "difficulty", "totalDifficulty", "size",
            "gasLimit", "gasUsed", "timestamp")]
        + [T.StructField("transactions", T.ArrayType(ETH_TX))])),
    T.StructField("error", T.StructType([T.StructField("code", T.LongType())])),
])
# Block and transaction quantities that are decoded (totalDifficulty may be absent).
ETH_BLOCK_QUANTITIES = ["number", "timestamp", "difficulty", "size", "gasLimit", "gasUsed"]
ETH_TX_QUANTITIES = ["blockNumber", "gas", "nonce", "transactionIndex", "value", "gasPrice"]
