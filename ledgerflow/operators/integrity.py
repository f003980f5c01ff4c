"""Integrity checks over append-only tables: repeats, latest copies, counts, lag to tip.

All are keyed aggregations whose partial (map-side) step collapses repeated
keys before the shuffle, so a key held by a large share of the rows costs one
row per partition, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(df: DataFrame) -> Column:
    """A 96-bit fingerprint of a whole row: xxhash64 and murmur3 over every column
    plus a null mask, so rows that differ only in which column is NULL differ too."""
    mask = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    cols = [F.col(c) for c in df.columns] + [mask]
    return F.struct(F.xxhash64(*cols).alias("h64"), F.hash(*cols).alias("h32"))


def find_duplicates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys held by more than one row: copies, distinct whole rows, first and last collection.

    ``tables`` maps a table name to (DataFrame, key column). Rows are reduced to
    (key, row fingerprint) with their multiplicity and collection times, so the
    shuffle carries a key and 12 bytes per distinct row instead of whole rows;
    then to keys. Both steps combine map-side, so a hot key costs one row per
    partition.
    """
    parts = []
    for name, (df, key) in tables.items():
        src = df.where(F.col(key).isNotNull())
        if name == "solana_transactions":
            src = src.where(F.col(key) != "")
        rows = (src.groupBy(key, row_fingerprint(df).alias("_fp"))
                .agg(F.count(F.lit(1)).alias("_n"), F.min("collected_at").alias("collected_at"),
                     F.max("collected_at").alias("_last")))
        per_key = (rows.groupBy(key)
                   .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
                        F.min("collected_at").alias("first_collected"),
                        F.max("_last").alias("last_collected"))
                   .where(F.col("copies") > 1))
        parts.append(per_key.select(F.lit(name).alias("table_name"),
                                    F.col(key).cast("string").alias("record_id"),
                                    F.col("copies").cast("long"), "distinct_rows",
                                    "first_collected", "last_collected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(table: str, key: str, extra: str = "") -> str:
    return f"""
  SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS record_id, count(*) AS copies,
         count(DISTINCT t) AS distinct_rows, min(collected_at) AS first_collected, max(collected_at) AS last_collected
  FROM (SELECT *, {table} AS t FROM {table}) WHERE {key} IS NOT NULL {extra}
  GROUP BY {key} HAVING count(*) > 1"""


FIND_DUPLICATES_SQL = " UNION ALL ".join([
    _dup_sql("bitcoin_blocks", "block_height"),
    _dup_sql("bitcoin_transactions", "tx_hash"),
    _dup_sql("solana_blocks", "slot"),
    _dup_sql("solana_transactions", "signature", "AND signature <> ''"),
    _dup_sql("ethereum_transactions", "tx_hash"),
])


def deduplicate_latest(bb: DataFrame) -> DataFrame:
    """One block per height: the latest collected copy (then greater hash, then later time).

    A ``max`` over a struct ordered by those fields keeps the whole winning row
    and combines map-side. Idempotent: running it on its output changes nothing.
    """
    cols = [c for c in bb.columns if c not in ("block_height", "collected_at", "block_hash", "timestamp")]
    packed = F.struct("collected_at", "block_hash", "timestamp", *cols)
    best = bb.groupBy("block_height").agg(F.max(packed).alias("_r"))
    return best.select("block_height", *[F.col("_r")[c].alias(c) for c in bb.columns if c != "block_height"]) \
        .select(*bb.columns)


DEDUPLICATE_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY block_height ORDER BY collected_at DESC, block_hash DESC, timestamp DESC) AS rn
  FROM bitcoin_blocks) WHERE rn = 1
"""


def reconcile_counts(bb: DataFrame, bt: DataFrame, cap: int = 25) -> DataFrame:
    """Stored distinct transactions per height against least(block's count, cap); orphans too.

    Both sides are aggregated per height first; the full outer join then meets
    two inputs already hash-partitioned on the height.
    """
    expected = (bb.groupBy("block_height")
                .agg(F.least(F.max("transaction_count"), F.lit(cap)).cast("long").alias("expected"),
                     F.lit(True).alias("_has_block")))
    stored = bt.groupBy("block_height").agg(F.count_distinct("tx_hash").alias("stored"))
    j = expected.join(stored, "block_height", "full_outer")
    s = F.coalesce(F.col("stored"), F.lit(0))
    return j.select(
        "block_height", "expected", s.cast("long").alias("stored"),
        F.when(F.col("_has_block").isNull(), F.lit("orphan"))
        .when(s == F.col("expected"), F.lit("ok"))
        .when(s < F.col("expected"), F.lit("short")).otherwise(F.lit("over")).alias("status"))


RECONCILE_COUNTS_SQL = """
WITH e AS (SELECT block_height, least(max(transaction_count), 25) AS expected FROM bitcoin_blocks GROUP BY 1),
s AS (SELECT block_height, count(DISTINCT tx_hash) AS stored FROM bitcoin_transactions GROUP BY 1)
SELECT coalesce(e.block_height, s.block_height) AS block_height, e.expected, coalesce(s.stored, 0) AS stored,
       CASE WHEN e.block_height IS NULL THEN 'orphan' WHEN coalesce(s.stored, 0) = e.expected THEN 'ok'
            WHEN coalesce(s.stored, 0) < e.expected THEN 'short' ELSE 'over' END AS status
FROM e FULL OUTER JOIN s ON e.block_height = s.block_height
"""

# Chain tips used when none are given.
DEFAULT_TIPS = {"bitcoin": 827000, "solana": 245500000}


def blocks_behind(chains: dict[str, tuple[DataFrame, str]], tips: dict[str, int] = DEFAULT_TIPS) -> DataFrame:
    """Latest stored height or slot per chain, its distance from the tip, and its time."""
    parts = []
    for chain, (df, key) in chains.items():
        best = df.where(F.col(key).isNotNull()).agg(
            F.min(F.struct((-F.col(key)).alias("neg"), F.col("timestamp").alias("ts"))).alias("_b"))
        tip = F.lit(tips[chain]).cast("long")
        parts.append(best.select(F.lit(chain).alias("chain"), (-F.col("_b.neg")).alias("latest"),
                                 tip.alias("tip"), (tip + F.col("_b.neg")).alias("behind"),
                                 F.col("_b.ts").alias("latest_timestamp")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BLOCKS_BEHIND_SQL = """
WITH b AS (SELECT max(block_height) AS latest FROM bitcoin_blocks),
s AS (SELECT max(slot) AS latest FROM solana_blocks)
SELECT 'bitcoin' AS chain, b.latest, 827000::BIGINT AS tip, 827000 - b.latest AS behind,
       (SELECT min(timestamp) FROM bitcoin_blocks WHERE block_height = b.latest) AS latest_timestamp FROM b
UNION ALL
SELECT 'solana', s.latest, 245500000::BIGINT, 245500000 - s.latest,
       (SELECT min(timestamp) FROM solana_blocks WHERE slot = s.latest) FROM s
"""


def reorg_candidates(chains: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every stored hash of heights or slots that hold more than one distinct non-empty block hash.

    Such heights point at chain reorganisations (or bad fetches). One row per
    (chain, height, hash) with its copies and collection times, plus how many
    hashes compete at that height. Rows are reduced to (height, hash) pairs first;
    the per-height hash count joins back on the height (AQE splits a skewed
    height), so no height's hashes are gathered into one group.
    """
    parts = []
    for chain, (df, key) in chains.items():
        rows = df.where(F.col(key).isNotNull() & (F.col("block_hash") != ""))
        per_hash = (rows.groupBy(key, "block_hash")
                    .agg(F.count(F.lit(1)).alias("copies"), F.min("collected_at").alias("first_collected"),
                         F.max("collected_at").alias("last_collected")))
        competing = (per_hash.groupBy(key).agg(F.count(F.lit(1)).alias("hashes"))
                     .where(F.col("hashes") > 1))
        parts.append(per_hash.join(competing, key, "inner")
                     .select(F.lit(chain).alias("chain"), F.col(key).alias("height"), "block_hash", "hashes",
                             "copies", "first_collected", "last_collected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REORG_CANDIDATES_SQL = """
WITH b AS (SELECT 'bitcoin' AS chain, block_height AS height, block_hash, collected_at FROM bitcoin_blocks
           WHERE block_height IS NOT NULL AND block_hash <> ''
           UNION ALL SELECT 'solana', slot, block_hash, collected_at FROM solana_blocks
           WHERE slot IS NOT NULL AND block_hash <> ''),
h AS (SELECT chain, height, block_hash, count(*) AS copies, min(collected_at) AS first_collected,
             max(collected_at) AS last_collected FROM b GROUP BY 1, 2, 3),
c AS (SELECT chain, height, count(*) AS hashes FROM h GROUP BY 1, 2 HAVING count(*) > 1)
SELECT h.chain, h.height, h.block_hash, c.hashes, h.copies, h.first_collected, h.last_collected
FROM h JOIN c USING (chain, height)
"""
