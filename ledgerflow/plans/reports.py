"""Composite reports over the landed chain tables of a table root."""

from __future__ import annotations

from ledgerflow import tables as T
from ledgerflow.operators import reports as R


def cross_chain_report(spark, root):
    t = {n: T.read_table(spark, root, n) for n in T.CHAIN_TABLES}
    return R.cross_chain_report(t[T.BITCOIN_BLOCKS], t[T.SOLANA_BLOCKS],
                                t[T.BITCOIN_TRANSACTIONS], t[T.SOLANA_TRANSACTIONS])


def daily_chain_report(spark, root):
    t = {n: T.read_table(spark, root, n) for n in T.CHAIN_TABLES}
    return R.daily_chain_report(t[T.BITCOIN_BLOCKS], t[T.BITCOIN_TRANSACTIONS],
                                t[T.SOLANA_BLOCKS], t[T.SOLANA_TRANSACTIONS])
