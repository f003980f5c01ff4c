"""Audit of landed blocks against the recorded replies they should stem from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow import tables as T
from ledgerflow.operators import normalize as N

#: The table of landed blocks and its position column, per chain.
BLOCKS = {"bitcoin": (T.BITCOIN_BLOCKS, "block_height"), "solana": (T.SOLANA_BLOCKS, "slot"),
          "ethereum": (T.ETHEREUM_BLOCKS, "block_number")}


def expected_blocks(chain: str, replies: DataFrame) -> DataFrame:
    """The block rows that a chain's replies give, and whether their ``timestamp`` is the block's own (``timed``)."""
    if chain == "solana":
        return N.choose_solana_blocks(N.parse_solana_replies(replies), cap=0, with_timed=True).drop("capped")
    rows = N.bitcoin_blocks_from_replies(replies) if chain == "bitcoin" else N.ethereum_blocks_from_replies(replies)
    return rows.withColumn("timed", F.lit(True))


def audit_chain(chain: str, expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare the ``expected`` block rows of a chain with the ``landed`` ones: chain, position, landed_rows, status.

    ``missing``: expected but not landed; ``unlogged``: the reverse; ``match``: every landed row equals the expected
    one, null-safely, but for ``collected_at`` (and the timestamp where the reply had none); else ``differs``. The
    rows of a position are equal exactly if their least and greatest are, so they are reduced before the shuffle.
    """
    table, position = BLOCKS[chain]
    columns = [c for c in T.columns_of(table) if c not in (position, "timestamp", "collected_at")]
    types = dict(expected.dtypes)
    # The timestamp comes last: where it is not compared, the order of the other columns still decides.
    row = F.struct(F.struct(*[F.col(c).cast(types[c]).alias(c) for c in columns]).alias("row"), F.col("timestamp").alias("time"))
    found = landed.groupBy(F.col(position).alias("position")).agg(
        F.count("*").alias("landed_rows"), F.min(row).alias("least"), F.max(row).alias("greatest"))
    wanted = expected.groupBy(F.col(position).alias("position")).agg(
        F.min(row).alias("expected"), F.max(row).alias("last_expected"), F.bool_and("timed").alias("timed"))

    def same(end: str, other: str):
        return F.col(f"{end}.row").eqNullSafe(F.col(f"{other}.row")) & (~F.col("timed") | F.col(f"{end}.time").eqNullSafe(F.col(f"{other}.time")))

    status = (F.when(F.col("least").isNull(), "missing").when(F.col("expected").isNull(), "unlogged")
              .when(same("least", "expected") & same("greatest", "last_expected"), "match").otherwise("differs"))
    return wanted.join(found, "position", "full_outer").select(
        F.lit(chain).alias("chain"), "position", F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"), status.alias("status"))


def landed_audit(replies: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """:func:`audit_chain` for every chain of ``replies``, the recorded replies by chain."""
    return reduce(DataFrame.unionByName, [audit_chain(chain, expected_blocks(chain, log), landed[chain]) for chain, log in replies.items()])
