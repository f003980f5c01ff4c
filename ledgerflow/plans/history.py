"""Sequence and integrity jobs over the landed chain tables of a table root."""

from __future__ import annotations

from ledgerflow import tables as T
from ledgerflow.operators import anomalies as AN
from ledgerflow.operators import audit as AU
from ledgerflow.operators import integrity as I
from ledgerflow.operators import sequence as S


def _t(spark, root, name):
    return T.read_table(spark, root, name)


def slot_intervals(spark, root):
    return S.slot_intervals(_t(spark, root, T.SOLANA_BLOCKS))


def block_time_consistency(spark, root):
    return S.block_time_consistency({
        "bitcoin": (_t(spark, root, T.BITCOIN_BLOCKS), "block_height"),
        "solana": (_t(spark, root, T.SOLANA_BLOCKS), "slot")})


def chain_breaks(spark, root):
    return S.chain_breaks(_t(spark, root, T.BITCOIN_BLOCKS))


def activity_moving_average(spark, root):
    return S.activity_moving_average({"bitcoin": _t(spark, root, T.BITCOIN_TRANSACTIONS),
                                      "solana": _t(spark, root, T.SOLANA_TRANSACTIONS)})


def peak_periods(spark, root):
    return S.peak_periods({"bitcoin": _t(spark, root, T.BITCOIN_TRANSACTIONS),
                           "solana": _t(spark, root, T.SOLANA_TRANSACTIONS)})


# Record key of each landed table, as the duplicate check uses it.
RECORD_KEYS = {
    T.BITCOIN_BLOCKS: "block_height",
    T.BITCOIN_TRANSACTIONS: "tx_hash",
    T.SOLANA_BLOCKS: "slot",
    T.SOLANA_TRANSACTIONS: "signature",
    T.ETHEREUM_TRANSACTIONS: "tx_hash",
}


def find_duplicates(spark, root):
    return I.find_duplicates({name: (_t(spark, root, name), key) for name, key in RECORD_KEYS.items()})


def deduplicate_latest(spark, root):
    return I.deduplicate_latest(_t(spark, root, T.BITCOIN_BLOCKS))


def reconcile_counts(spark, root):
    return I.reconcile_counts(_t(spark, root, T.BITCOIN_BLOCKS), _t(spark, root, T.BITCOIN_TRANSACTIONS))


def blocks_behind(spark, root):
    return I.blocks_behind({"bitcoin": (_t(spark, root, T.BITCOIN_BLOCKS), "block_height"),
                            "solana": (_t(spark, root, T.SOLANA_BLOCKS), "slot")})


def reorg_candidates(spark, root):
    return I.reorg_candidates({"bitcoin": (_t(spark, root, T.BITCOIN_BLOCKS), "block_height"),
                               "solana": (_t(spark, root, T.SOLANA_BLOCKS), "slot")})


def landed_audit(spark, root):
    logs = {"bitcoin": T.BTC_BLOCK_REPLIES, "solana": T.SOL_BLOCK_REPLIES, "ethereum": T.ETH_BLOCK_REPLIES}
    return AU.landed_audit({chain: _t(spark, root, log) for chain, log in logs.items()},
                           {chain: _t(spark, root, table) for chain, (table, _) in AU.BLOCKS.items()})


def anomaly_detection(spark, root):
    return AN.anomalies(*[_t(spark, root, name) for name in (T.BITCOIN_BLOCKS, T.BITCOIN_TRANSACTIONS, T.SOLANA_BLOCKS, T.SOLANA_TRANSACTIONS)])
