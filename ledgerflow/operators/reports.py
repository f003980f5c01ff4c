"""Composite reports that combine the per-chain figures of other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import div, round_even
from ledgerflow.operators import aggregates as A
from ledgerflow.operators import validation as V


def cross_chain_report(bb: DataFrame, sb: DataFrame, bt: DataFrame, st: DataFrame) -> DataFrame:
    """One row per chain: blocks, transactions per block, block rate, stored tx rate, fee in USD.

    Each input is already one row per chain, so the joins are between tiny tables.
    """
    per_block = A.avg_tx_per_block(bb, sb)
    rate = A.block_production_rate(bb, sb).select("chain", "blocks_per_hour")
    tput = A.transaction_throughput(bt, st).select("chain", "tx_per_second")
    fee = A.fee_comparison(bt, st).select("chain", "avg_fee_usd")
    return (per_block.join(rate, "chain", "left").join(tput, "chain", "left").join(fee, "chain", "left")
            .select("chain", "blocks", "avg_transactions", "blocks_per_hour", "tx_per_second", "avg_fee_usd"))


def daily_chain_report(bb: DataFrame, bt: DataFrame, sb: DataFrame, st: DataFrame, now=None) -> DataFrame:
    """Per UTC day and chain: blocks, stored transactions, fees, failed share and pass rate.

    All four tables are validated and stacked with their kind, fee and status,
    then reduced in a single aggregation by (day, chain).
    """
    def rows(checked: DataFrame, chain: str, kind: str, fee: bool, status: bool) -> DataFrame:
        return checked.select(
            F.to_date("timestamp").alias("day"), F.lit(chain).alias("chain"), F.lit(kind).alias("kind"),
            (F.col("fee") if fee else F.lit(None).cast("long")).alias("fee"),
            (F.col("status") if status else F.lit(None).cast("string")).alias("status"),
            "is_valid")

    stacked = (rows(V.bitcoin_block_checks(bb, now), "bitcoin", "block", False, False)
               .unionByName(rows(V.bitcoin_transaction_checks(bt), "bitcoin", "tx", True, False))
               .unionByName(rows(V.solana_block_checks(sb, now), "solana", "block", False, False))
               .unionByName(rows(V.solana_transaction_checks(st), "solana", "tx", True, True)))
    agg = (stacked.groupBy("day", "chain")
           .agg(F.count_if(F.col("kind") == "block").alias("blocks"),
                F.count_if(F.col("kind") == "tx").alias("transactions"),
                F.coalesce(F.sum("fee"), F.lit(0)).cast("long").alias("total_fee"),
                F.count_if((F.col("kind") == "tx") & (F.col("status") == "failed")).alias("_failed"),
                F.count_if("is_valid").alias("_passed"), F.count(F.lit(1)).alias("_all")))
    failed_pct = F.when(F.col("chain") == "solana",
                        round_even(div(F.col("_failed") * 100, "transactions"), 2))
    return agg.select("day", "chain", "blocks", "transactions", "total_fee", failed_pct.alias("failed_pct"),
                      round_even(div(F.col("_passed") * 100, "_all"), 2).alias("pass_rate"))


CROSS_CHAIN_REPORT_SQL = f"""
WITH p AS ({A.AVG_TX_PER_BLOCK_SQL}), r AS ({A.BLOCK_PRODUCTION_RATE_SQL}),
t AS ({A.TRANSACTION_THROUGHPUT_SQL}), f AS ({A.FEE_COMPARISON_SQL})
SELECT p.chain, p.blocks, p.avg_transactions, r.blocks_per_hour, t.tx_per_second, f.avg_fee_usd
FROM p LEFT JOIN r USING (chain) LEFT JOIN t USING (chain) LEFT JOIN f USING (chain)
"""


def _daily_chain_report_sql() -> str:
    from ledgerflow.operators.quality import DAILY_PASS_RATE_SQL
    return f"""
WITH u AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, 'bitcoin' AS chain, 1 AS b, 0 AS t, 0 AS fee, 0 AS failed FROM bitcoin_blocks
  UNION ALL SELECT CAST(timezone('UTC', timestamp) AS DATE), 'bitcoin', 0, 1, fee, 0 FROM bitcoin_transactions
  UNION ALL SELECT CAST(timezone('UTC', timestamp) AS DATE), 'solana', 1, 0, 0, 0 FROM solana_blocks
  UNION ALL SELECT CAST(timezone('UTC', timestamp) AS DATE), 'solana', 0, 1, fee, CASE WHEN status = 'failed' THEN 1 ELSE 0 END FROM solana_transactions),
a AS (SELECT day, chain, sum(b)::BIGINT AS blocks, sum(t)::BIGINT AS transactions, sum(fee)::BIGINT AS total_fee,
             sum(failed) AS failed FROM u GROUP BY 1, 2),
p AS ({DAILY_PASS_RATE_SQL})
SELECT a.day, a.chain, a.blocks, a.transactions, a.total_fee,
       CASE WHEN a.chain = 'solana' AND a.transactions > 0
            THEN round_even((100 * a.failed)::DOUBLE / a.transactions * 100, 0) / 100 END AS failed_pct,
       p.pass_rate
FROM a LEFT JOIN p ON p.day = a.day AND p.source = a.chain
"""


DAILY_CHAIN_REPORT_SQL = _daily_chain_report_sql()
