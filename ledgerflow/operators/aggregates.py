"""Aggregate reports over the landed chain tables and the collector logs.

Every report is a partial + final aggregate, so map-side combining keeps the
shuffle proportional to the number of groups, not rows. Means of integer
columns sum exactly and divide once; means of floating values sum decimals,
so the result does not depend on partition order. Each report has a DuckDB
statement beside it that states the same result over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import boundary_diff, div, epoch_seconds, mean_exact, round_even


def _span_seconds(ts: str = "timestamp"):
    return (F.max(epoch_seconds(ts)) - F.min(epoch_seconds(ts))).cast("long")


def _mean_decimal(c, scale: int = 18):
    """Mean of a floating column via an exact decimal sum."""
    col = F.col(c) if isinstance(c, str) else c
    return div(F.sum(col.cast(f"decimal(38,{scale})")), F.count(col))


# ---------------------------------------------------------------- solana status

def status_share(st: DataFrame) -> DataFrame:
    """Count per status and its share of all transactions.

    The window runs over the grouped rows (one per distinct status), not the table.
    """
    counts = st.groupBy("status").agg(F.count(F.lit(1)).alias("tx_count"))
    total = F.sum("tx_count").over(Window.partitionBy())
    return counts.select(
        "status", "tx_count",
        round_even(div(F.col("tx_count") * 100, total), 2).alias("percentage"))


STATUS_SHARE_SQL = """
SELECT status, count(*) AS tx_count,
       round_even((100 * count(*))::DOUBLE / (sum(count(*)) OVER ())::DOUBLE * 100, 0) / 100 AS percentage
FROM solana_transactions GROUP BY status
"""


def hourly_success_rate(st: DataFrame) -> DataFrame:
    """Per UTC hour: successful, failed and the success percentage of all rows."""
    return (st.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count_if(F.col("status") == "success").alias("successful"),
                 F.count_if(F.col("status") == "failed").alias("failed"),
                 F.count(F.lit(1)).alias("n"))
            .select("hour", "successful", "failed",
                    round_even(div(F.col("successful") * 100, "n"), 2).alias("success_rate")))


HOURLY_SUCCESS_RATE_SQL = """
SELECT date_trunc('hour', timestamp) AS hour,
       count(*) FILTER (WHERE status = 'success') AS successful,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       round_even((100 * count(*) FILTER (WHERE status = 'success'))::DOUBLE / count(*) * 100, 0) / 100 AS success_rate
FROM solana_transactions GROUP BY 1
"""


def solana_tx_profile(st: DataFrame) -> DataFrame:
    """Successful and failed Solana transactions and their mean fee (2 places)."""
    return st.agg(F.count_if(F.col("status") == "success").alias("successful"),
                  F.count_if(F.col("status") == "failed").alias("failed"),
                  round_even(mean_exact("fee"), 2).alias("avg_fee"))


SOLANA_TX_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE status = 'success') AS successful,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       round_even(avg(fee) * 100, 0) / 100 AS avg_fee
FROM solana_transactions
"""


def cardinality_profile(st: DataFrame) -> DataFrame:
    """Exact distinct block hashes, slots and statuses among Solana transactions."""
    return (st.agg(F.count_distinct("block_hash").alias("unique_hashes"),
                   F.count_distinct("slot").alias("unique_slots"),
                   F.count(F.lit(1)).alias("total_rows"),
                   F.count_distinct("status").alias("statuses"))
            .select("unique_hashes", "unique_slots", "total_rows",
                    round_even(div(F.col("statuses") * 100, "total_rows"), 2)
                    .alias("status_cardinality_pct")))


CARDINALITY_PROFILE_SQL = """
SELECT count(DISTINCT block_hash) AS unique_hashes, count(DISTINCT slot) AS unique_slots,
       count(*) AS total_rows,
       round_even((100 * count(DISTINCT status))::DOUBLE / nullif(count(*), 0) * 100, 0) / 100
         AS status_cardinality_pct
FROM solana_transactions
"""


def cardinality_profile_approx(tables: dict[str, tuple[DataFrame, str]],
                               rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts for tables too large to count exactly.

    ``tables`` maps a table name to (DataFrame, id column). With a relative
    standard deviation of 2% the estimate is within 5% of the exact count with
    probability above 0.95 (2.5 standard deviations), it is deterministic for the
    same input, and each partition keeps a fixed-size sketch.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.approx_count_distinct("block_hash", rsd).cast("double")
                    .alias("approx_unique_hashes"),
                    F.approx_count_distinct(id_col, rsd).cast("double").alias("approx_unique_ids"))
             .select(F.lit(name).alias("table_name"), "*")
             for name, (df, id_col) in tables.items()]
    return _union_all(parts)


def page_counts(df: DataFrame, sizes=(10, 25, 50)) -> DataFrame:
    """How many pages of each size the table fills."""
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    return (total.select(F.explode(F.array(*[F.lit(s) for s in sizes])).alias("page_size"),
                         "total_rows")
            .select(F.col("page_size").cast("int"), "total_rows",
                    F.ceil(F.col("total_rows") / F.col("page_size")).cast("long").alias("pages")))


PAGE_COUNTS_SQL = """
SELECT s.page_size::INTEGER AS page_size, c.total_rows,
       CAST(ceil(c.total_rows / s.page_size) AS BIGINT) AS pages
FROM (SELECT count(*) AS total_rows FROM solana_transactions) c,
     (VALUES (10), (25), (50)) s(page_size)
"""


# ---------------------------------------------------------------- bitcoin

def fee_statistics(bt: DataFrame) -> DataFrame:
    """Min, max, mean, exact median and total fee over every transaction row.

    The median is found by ``exact_median`` in equal-depth buckets (no task ever
    holds every distinct fee) and joins the one-row aggregate as a literal.
    """
    from ledgerflow.operators.quantiles import exact_median
    median = exact_median(bt, "fee")
    return bt.agg(F.min("fee").alias("min_fee"), F.max("fee").alias("max_fee"),
                  mean_exact("fee").alias("avg_fee"),
                  F.lit(median).cast("double").alias("median_fee"),
                  F.sum("fee").alias("total_fee"))


FEE_STATISTICS_SQL = """
SELECT min(fee) AS min_fee, max(fee) AS max_fee, avg(fee) AS avg_fee,
       median(fee)::DOUBLE AS median_fee, sum(fee)::BIGINT AS total_fee
FROM bitcoin_transactions
"""


def daily_volume(bt: DataFrame) -> DataFrame:
    """Per UTC day: stored Bitcoin transactions, total fee and mean fee."""
    return (bt.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("fee").alias("total_fee"))
            .withColumn("avg_fee", div("total_fee", "tx_count")))


DAILY_VOLUME_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS tx_count,
       sum(fee)::BIGINT AS total_fee, sum(fee)::DOUBLE / count(*) AS avg_fee
FROM bitcoin_transactions GROUP BY 1
"""


def daily_block_size(bb: DataFrame) -> DataFrame:
    """Per UTC day: blocks, mean size and weight, largest size, mean transaction count."""
    return (bb.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("blocks"), mean_exact("size").alias("avg_size"),
                 mean_exact("weight").alias("avg_weight"), F.max("size").alias("max_size"),
                 mean_exact("transaction_count").alias("avg_transactions")))


DAILY_BLOCK_SIZE_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, count(*) AS blocks,
       avg(size) AS avg_size, avg(weight) AS avg_weight, max(size) AS max_size,
       avg(transaction_count) AS avg_transactions
FROM bitcoin_blocks GROUP BY 1
"""


def bitcoin_block_profile(bb: DataFrame) -> DataFrame:
    """Mean difficulty (summed as a wide decimal), largest nonce, distinct Merkle roots."""
    return bb.agg(div(F.sum(F.col("difficulty").cast("decimal(38,0)")), F.count("difficulty"))
                  .alias("avg_difficulty"),
                  F.max("nonce").alias("max_nonce"),
                  F.count_distinct("merkle_root").alias("distinct_merkle_roots"))


BITCOIN_BLOCK_PROFILE_SQL = """
SELECT avg(difficulty) AS avg_difficulty, max(nonce) AS max_nonce,
       count(DISTINCT merkle_root) AS distinct_merkle_roots
FROM bitcoin_blocks
"""


def bitcoin_tx_profile(bt: DataFrame) -> DataFrame:
    """Mean inputs, outputs and fee of Bitcoin transactions (2 places each)."""
    return bt.agg(round_even(mean_exact("input_count"), 2).alias("avg_inputs"),
                  round_even(mean_exact("output_count"), 2).alias("avg_outputs"),
                  round_even(mean_exact("fee"), 2).alias("avg_fee"))


BITCOIN_TX_PROFILE_SQL = """
SELECT round_even(avg(input_count) * 100, 0) / 100 AS avg_inputs,
       round_even(avg(output_count) * 100, 0) / 100 AS avg_outputs,
       round_even(avg(fee) * 100, 0) / 100 AS avg_fee
FROM bitcoin_transactions
"""


def fee_density(bt: DataFrame) -> DataFrame:
    """Mean of per-transaction fee/size and fee/weight over rows with both positive."""
    ok = bt.where((F.col("size") > 0) & (F.col("weight") > 0))
    return ok.agg(
        round_even(_mean_decimal(F.col("fee") / F.col("size")), 4).alias("avg_fee_per_byte"),
        round_even(_mean_decimal(F.col("fee") / F.col("weight")), 4).alias("avg_fee_per_weight"))


FEE_DENSITY_SQL = """
SELECT round_even(avg(fee::DOUBLE / size) * 10000, 0) / 10000 AS avg_fee_per_byte,
       round_even(avg(fee::DOUBLE / weight) * 10000, 0) / 10000 AS avg_fee_per_weight
FROM bitcoin_transactions WHERE size > 0 AND weight > 0
"""


def hourly_blocks(bb: DataFrame, n: int = 24) -> DataFrame:
    """The n latest UTC hours that have blocks: blocks and summed transactions."""
    return (bb.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("blocks"),
                 F.sum("transaction_count").alias("transactions"))
            .orderBy(F.col("hour").desc()).limit(n))


HOURLY_BLOCKS_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS blocks,
       sum(transaction_count)::BIGINT AS transactions
FROM bitcoin_blocks GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""


# ---------------------------------------------------------------- solana blocks

def solana_slot_profile(sb: DataFrame) -> DataFrame:
    """Mean skipped slots before each block, largest slot-to-height gap, block count."""
    return sb.agg(mean_exact(F.col("slot") - F.col("parent_slot") - 1).alias("avg_skipped"),
                  F.max(F.col("slot") - F.col("block_height")).alias("max_slot_height_gap"),
                  F.count(F.lit(1)).alias("blocks"))


SOLANA_SLOT_PROFILE_SQL = """
SELECT avg(slot - parent_slot - 1) AS avg_skipped, max(slot - block_height) AS max_slot_height_gap,
       count(*) AS blocks
FROM solana_blocks
"""


# ---------------------------------------------------------------- per chain

def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def avg_tx_per_block(bb: DataFrame, sb: DataFrame) -> DataFrame:
    """Blocks and mean uncapped transaction count per chain (one row per chain)."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("blocks"),
               mean_exact("transaction_count").alias("avg_transactions"))
        .select(F.lit(chain).alias("chain"), "blocks", "avg_transactions")
        for chain, df in (("bitcoin", bb), ("solana", sb))])


AVG_TX_PER_BLOCK_SQL = """
SELECT 'bitcoin' AS chain, count(*) AS blocks, avg(transaction_count) AS avg_transactions FROM bitcoin_blocks
UNION ALL
SELECT 'solana', count(*), avg(transaction_count) FROM solana_blocks
"""


def block_production_rate(bb: DataFrame, sb: DataFrame) -> DataFrame:
    """Blocks per hour over each chain's stored span: n blocks, not n - 1 intervals."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("blocks"), _span_seconds().alias("span_seconds"))
        .select(F.lit(chain).alias("chain"), "blocks", "span_seconds",
                (div("blocks", "span_seconds") * 3600).alias("blocks_per_hour"))
        for chain, df in (("bitcoin", bb), ("solana", sb))])


BLOCK_PRODUCTION_RATE_SQL = """
WITH s AS (
  SELECT 'bitcoin' AS chain, count(*) AS blocks,
         CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span_seconds FROM bitcoin_blocks
  UNION ALL
  SELECT 'solana', count(*), CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) FROM solana_blocks)
SELECT chain, blocks, span_seconds, blocks::DOUBLE / nullif(span_seconds, 0) * 3600 AS blocks_per_hour FROM s
"""


def transaction_throughput(bt: DataFrame, st: DataFrame) -> DataFrame:
    """Stored (capped) transactions per second over each chain's span."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("tx_count"), _span_seconds().alias("span_seconds"))
        .select(F.lit(chain).alias("chain"), "tx_count", "span_seconds",
                div("tx_count", "span_seconds").alias("tx_per_second"))
        for chain, df in (("bitcoin", bt), ("solana", st))])


TRANSACTION_THROUGHPUT_SQL = """
WITH s AS (
  SELECT 'bitcoin' AS chain, count(*) AS tx_count,
         CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span_seconds FROM bitcoin_transactions
  UNION ALL
  SELECT 'solana', count(*), CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) FROM solana_transactions)
SELECT chain, tx_count, span_seconds, tx_count::DOUBLE / nullif(span_seconds, 0) AS tx_per_second FROM s
"""


def chain_throughput(bb: DataFrame, sb: DataFrame) -> DataFrame:
    """Per chain from the uncapped block counts: transactions, blocks, per block, per second."""
    return _union_all([
        df.agg(F.sum("transaction_count").alias("total_transactions"),
               F.count(F.lit(1)).alias("blocks"), _span_seconds().alias("span"))
        .select(F.lit(chain).alias("chain"), "total_transactions", "blocks",
                round_even(div("total_transactions", "blocks"), 2).alias("tx_per_block"),
                round_even(div("total_transactions", "span"), 2).alias("tx_per_second"))
        for chain, df in (("bitcoin", bb), ("solana", sb))])


CHAIN_THROUGHPUT_SQL = """
WITH s AS (
  SELECT 'bitcoin' AS chain, sum(transaction_count)::BIGINT AS total_transactions, count(*) AS blocks,
         CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) AS span FROM bitcoin_blocks
  UNION ALL
  SELECT 'solana', sum(transaction_count)::BIGINT, count(*),
         CAST(epoch(max(timestamp)) - epoch(min(timestamp)) AS BIGINT) FROM solana_blocks)
SELECT chain, total_transactions, blocks,
       round_even(total_transactions::DOUBLE / nullif(blocks, 0) * 100, 0) / 100 AS tx_per_block,
       round_even(total_transactions::DOUBLE / nullif(span, 0) * 100, 0) / 100 AS tx_per_second
FROM s
"""

# Fixed prices (USD per coin) and base units per coin used by the fee comparison.
BTC_PRICE_USD = 45000
SOL_PRICE_USD = 100
SATOSHI_PER_BTC = 1e-8
LAMPORTS_PER_SOL = 1e-9


def fee_comparison(bt: DataFrame, st: DataFrame, btc_price: float = BTC_PRICE_USD,
                   sol_price: float = SOL_PRICE_USD) -> DataFrame:
    """Mean fee per chain in its native unit and in dollars at fixed prices."""
    btc = bt.agg(mean_exact("fee").alias("m")).select(
        F.lit("bitcoin").alias("chain"), F.lit("satoshi").alias("unit"),
        round_even("m", 2).alias("avg_fee"),
        round_even(F.col("m") * SATOSHI_PER_BTC * btc_price, 4).alias("avg_fee_usd"))
    sol = st.agg(mean_exact("fee").alias("m")).select(
        F.lit("solana").alias("chain"), F.lit("lamports").alias("unit"),
        round_even("m", 2).alias("avg_fee"),
        round_even(F.col("m") * LAMPORTS_PER_SOL * sol_price, 6).alias("avg_fee_usd"))
    return btc.unionByName(sol)


FEE_COMPARISON_SQL = """
SELECT 'bitcoin' AS chain, 'satoshi' AS unit, round_even(avg(fee) * 100, 0) / 100 AS avg_fee,
       round_even(avg(fee) * 1e-8 * 45000 * 10000, 0) / 10000 AS avg_fee_usd FROM bitcoin_transactions
UNION ALL
SELECT 'solana', 'lamports', round_even(avg(fee) * 100, 0) / 100,
       round_even(avg(fee) * 1e-9 * 100 * 1000000, 0) / 1000000 FROM solana_transactions
"""


def approx_fee_quantiles(bt: DataFrame, st: DataFrame, et: DataFrame,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 fee per chain with an exact row count.

    ``percentile_approx`` keeps a bounded sketch per partition; with accuracy
    10000 the rank error is at most 0.01% of the rows. Ethereum uses gas price.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    parts = []
    for chain, df, value in (("bitcoin", bt, F.col("fee")), ("solana", st, F.col("fee")),
                             ("ethereum", et, F.col("gas_price").try_cast("double"))):
        q = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.percentile_approx(value.cast("double"), probs, accuracy).alias("q"))
        parts.append(q.select(F.lit(chain).alias("chain"), "rows",
                              F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                              F.col("q")[2].alias("p99")))
    return _union_all(parts)


def string_volume(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows and the UTF-8 bytes of its hash and signature columns."""
    parts = []
    for name, (df, cols) in tables.items():
        total = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in cols[1:]),
                    F.coalesce(F.octet_length(cols[0]), F.lit(0)))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.coalesce(F.sum(total.cast("long")), F.lit(0)).alias("string_bytes"))
                     .select(F.lit(name).alias("table_name"), "row_count", "string_bytes"))
    from ledgerflow.operators.display import readable_size_iec
    return _union_all(parts).withColumn("readable", readable_size_iec("string_bytes"))


# Page-listing constants: bytes of fixed-width columns per listed row.
PAGE_ROW_OVERHEAD = {"bitcoin_blocks": 28, "bitcoin_transactions": 20, "solana_transactions": 12}


def optimal_page_size(tables: dict[str, tuple[DataFrame, str]], target: int = 4096) -> DataFrame:
    """Mean listed-row bytes (id + timestamp text + fixed part) and rows per target page."""
    parts = []
    for name, (df, id_col) in tables.items():
        size = (F.octet_length(id_col) + F.length(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
                + F.lit(PAGE_ROW_OVERHEAD[name]))
        parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"),
                            mean_exact(size).alias("avg_row_bytes"))
                     .select(F.lit(name).alias("table_name"), "total_rows", "avg_row_bytes",
                             F.ceil(F.try_divide(F.lit(float(target)), F.col("avg_row_bytes")))
                             .cast("long").alias("rows_per_page")))
    return _union_all(parts)


OPTIMAL_PAGE_SIZE_SQL = """
WITH s AS (
  SELECT 'bitcoin_blocks' AS table_name, count(*) AS total_rows,
         avg(octet_length(block_hash::BLOB) + 19 + 28) AS avg_row_bytes FROM bitcoin_blocks
  UNION ALL
  SELECT 'bitcoin_transactions', count(*), avg(octet_length(tx_hash::BLOB) + 19 + 20) FROM bitcoin_transactions
  UNION ALL
  SELECT 'solana_transactions', count(*), avg(octet_length(signature::BLOB) + 19 + 12) FROM solana_transactions)
SELECT table_name, total_rows, avg_row_bytes, CAST(ceil(4096 / avg_row_bytes) AS BIGINT) AS rows_per_page FROM s
"""


# ---------------------------------------------------------------- counts

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, records) row per table; each is a metadata-light count."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("records"))
                       .select(F.lit(name).alias("table_name"), "records")
                       for name, df in tables.items()])


def total_records(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of all given tables together, 0 when all are empty."""
    return (table_row_counts(tables)
            .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("total_records")))


TOTAL_RECORDS_SQL = """
SELECT ((SELECT count(*) FROM bitcoin_blocks) + (SELECT count(*) FROM bitcoin_transactions)
      + (SELECT count(*) FROM solana_blocks) + (SELECT count(*) FROM solana_transactions))::BIGINT AS total_records
"""


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: a count column per table and their sum; pivots the per-table counts."""
    names = list(tables)
    wide = (table_row_counts(tables).groupBy()
            .pivot("table_name", names).agg(F.first("records")))
    return wide.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names],
                       sum((F.coalesce(F.col(n), F.lit(0)) for n in names[1:]),
                           F.coalesce(F.col(names[0]), F.lit(0))).cast("long").alias("total_records"))


TABLE_COUNTS_SQL = """
SELECT b.n AS bitcoin_blocks, bt.n AS bitcoin_transactions, s.n AS solana_blocks, st.n AS solana_transactions,
       b.n + bt.n + s.n + st.n AS total_records
FROM (SELECT count(*) AS n FROM bitcoin_blocks) b, (SELECT count(*) AS n FROM bitcoin_transactions) bt,
     (SELECT count(*) AS n FROM solana_blocks) s, (SELECT count(*) AS n FROM solana_transactions) st
"""


def records_by_source(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Counts per (chain, record type) plus a ('total', 'all') row with the sum."""
    labelled = _union_all([df.agg(F.count(F.lit(1)).alias("records"))
                           .select(F.lit(chain).alias("chain"), F.lit(kind).alias("record_type"),
                                   "records")
                           for (chain, kind), df in tables.items()])
    grouped = (labelled.groupingSets([["chain", "record_type"], []], "chain", "record_type")
               .agg(F.sum("records").alias("records"),
                    F.grouping_id().alias("gid")))
    return grouped.select(F.when(F.col("gid") == 0, F.col("chain")).otherwise(F.lit("total")).alias("chain"),
                          F.when(F.col("gid") == 0, F.col("record_type")).otherwise(F.lit("all"))
                          .alias("record_type"),
                          F.col("records").cast("long").alias("records"))


RECORDS_BY_SOURCE_SQL = """
WITH c AS (
  SELECT 'bitcoin' AS chain, 'block' AS record_type, count(*) AS records FROM bitcoin_blocks
  UNION ALL SELECT 'bitcoin', 'transaction', count(*) FROM bitcoin_transactions
  UNION ALL SELECT 'solana', 'block', count(*) FROM solana_blocks
  UNION ALL SELECT 'solana', 'transaction', count(*) FROM solana_transactions
  UNION ALL SELECT 'ethereum', 'transaction', count(*) FROM ethereum_transactions)
SELECT chain, record_type, records FROM c
UNION ALL SELECT 'total', 'all', sum(records)::BIGINT FROM c
"""


# ---------------------------------------------------------------- trailing windows

def recent_block_rate(chains: dict[str, tuple[DataFrame, object]],
                      window_seconds: int = 3600) -> DataFrame:
    """Per chain over the trailing window ending at its ``now``: blocks and rate.

    ``chains`` maps a chain to (blocks DataFrame, now). One row per chain, also
    when its window is empty.
    """
    parts = []
    for chain, (df, now) in chains.items():
        lo = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(window_seconds))
        agg = (df.where(F.col("timestamp") > lo)
               .agg(F.count(F.lit(1)).alias("blocks"), F.min("timestamp").alias("first_block"),
                    F.max("timestamp").alias("last_block")))
        parts.append(agg.select(
            F.lit(chain).alias("chain"), "blocks", "first_block", "last_block",
            boundary_diff("minute", "first_block", "last_block").alias("minutes_spanned"))
            .withColumn("blocks_per_hour",
                        round_even(div(F.col("blocks") * 60, "minutes_spanned"), 2)))
    return _union_all(parts)


def transaction_velocity(chains: dict[str, tuple[DataFrame, object]],
                         window_seconds: int = 60) -> DataFrame:
    """Per stored source value over the trailing minute: count and per-second rate."""
    parts = []
    for _chain, (df, now) in chains.items():
        lo = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(window_seconds))
        parts.append(df.where(F.col("timestamp") > lo).select("source"))
    return (_union_all(parts).groupBy("source")
            .agg(F.count(F.lit(1)).alias("tx_count"))
            .withColumn("tx_per_second", round_even(div("tx_count", F.lit(60)), 2)))


TRANSACTION_VELOCITY_SQL = """
WITH b AS (SELECT source FROM bitcoin_transactions
           WHERE timestamp > (SELECT max(timestamp) FROM bitcoin_transactions) + INTERVAL 1 SECOND - INTERVAL 1 MINUTE),
     s AS (SELECT source FROM solana_transactions
           WHERE timestamp > (SELECT max(timestamp) FROM solana_transactions) + INTERVAL 1 SECOND - INTERVAL 1 MINUTE),
     u AS (SELECT * FROM b UNION ALL SELECT * FROM s)
SELECT source, count(*) AS tx_count, round_even(count(*)::DOUBLE / 60 * 100, 0) / 100 AS tx_per_second
FROM u GROUP BY source
"""

RECENT_BLOCK_RATE_SQL = """
WITH b AS (SELECT timestamp FROM bitcoin_blocks
           WHERE timestamp > (SELECT max(timestamp) FROM bitcoin_blocks) + INTERVAL 60 SECOND - INTERVAL 1 HOUR),
     s AS (SELECT timestamp FROM solana_blocks
           WHERE timestamp > (SELECT max(timestamp) FROM solana_blocks) + INTERVAL 60 SECOND - INTERVAL 1 HOUR),
     a AS (SELECT 'bitcoin' AS chain, count(*) AS blocks, min(timestamp) AS first_block, max(timestamp) AS last_block FROM b
           UNION ALL SELECT 'solana', count(*), min(timestamp), max(timestamp) FROM s),
     m AS (SELECT *, CAST(floor(epoch(last_block) / 60) - floor(epoch(first_block) / 60) AS BIGINT) AS minutes_spanned FROM a)
SELECT chain, blocks, first_block, last_block, minutes_spanned,
       round_even((blocks * 60)::DOUBLE / nullif(minutes_spanned, 0) * 100, 0) / 100 AS blocks_per_hour
FROM m
"""


# ---------------------------------------------------------------- collector logs

def collection_performance(cm: DataFrame) -> DataFrame:
    """Per source: cycles, records, mean records and duration, errors, error rate."""
    return (cm.groupBy("source")
            .agg(F.count(F.lit(1)).alias("cycles"),
                 F.sum("records_collected").alias("total_records"),
                 round_even(mean_exact("records_collected"), 2).alias("avg_records"),
                 round_even(mean_exact("collection_duration_ms"), 2).alias("avg_duration_ms"),
                 F.sum("error_count").alias("errors"))
            .withColumn("error_rate", round_even(div(F.col("errors") * 100, "cycles"), 2)))


COLLECTION_PERFORMANCE_SQL = """
SELECT source, count(*) AS cycles, sum(records_collected)::BIGINT AS total_records,
       round_even(avg(records_collected) * 100, 0) / 100 AS avg_records,
       round_even(avg(collection_duration_ms) * 100, 0) / 100 AS avg_duration_ms,
       sum(error_count)::BIGINT AS errors,
       round_even((100 * sum(error_count))::DOUBLE / count(*) * 100, 0) / 100 AS error_rate
FROM collection_metrics GROUP BY source
"""


def collection_summary(cm: DataFrame, since=None) -> DataFrame:
    """Per source: first and last cycle, records, mean duration, errors (after ``since``)."""
    if since is not None:
        cm = cm.where(F.col("metric_time") > F.lit(since))
    return (cm.groupBy("source")
            .agg(F.min("metric_time").alias("first_cycle"), F.max("metric_time").alias("last_cycle"),
                 F.sum("records_collected").alias("total_records"),
                 mean_exact("collection_duration_ms").alias("avg_duration_ms"),
                 F.sum("error_count").alias("errors")))


COLLECTION_SUMMARY_SQL = """
SELECT source, min(metric_time) AS first_cycle, max(metric_time) AS last_cycle,
       sum(records_collected)::BIGINT AS total_records, avg(collection_duration_ms) AS avg_duration_ms,
       sum(error_count)::BIGINT AS errors
FROM collection_metrics GROUP BY source
"""


def overall_event_rate(cm: DataFrame) -> DataFrame:
    """All records collected, the seconds the metrics span, and records per second."""
    return (cm.agg(F.sum("records_collected").alias("total_records"),
                   _span_seconds("metric_time").alias("duration_seconds"))
            .withColumn("records_per_second",
                        round_even(div("total_records", "duration_seconds"), 2)))


OVERALL_EVENT_RATE_SQL = """
WITH a AS (SELECT sum(records_collected)::BIGINT AS total_records,
                  CAST(epoch(max(metric_time)) - epoch(min(metric_time)) AS BIGINT) AS duration_seconds
           FROM collection_metrics)
SELECT total_records, duration_seconds,
       round_even(total_records::DOUBLE / nullif(duration_seconds, 0) * 100, 0) / 100 AS records_per_second
FROM a
"""


def collector_throughput(cm: DataFrame, now, window_seconds: int = 600) -> DataFrame:
    """Per source over the trailing ten minutes: mean duration, mean records, records/s."""
    lo = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(window_seconds))
    agg = (cm.where(F.col("metric_time") > lo).groupBy("source")
           .agg(mean_exact("collection_duration_ms").alias("d"),
                mean_exact("records_collected").alias("r")))
    return agg.select("source", round_even("d", 2).alias("avg_duration_ms"),
                      round_even("r", 2).alias("avg_records"),
                      round_even(div(F.col("r") * 1000, "d"), 2).alias("records_per_second"))


COLLECTOR_THROUGHPUT_SQL = """
WITH w AS (SELECT * FROM collection_metrics
           WHERE metric_time > (SELECT max(metric_time) FROM collection_metrics) + INTERVAL 30 SECOND - INTERVAL 10 MINUTE),
     a AS (SELECT source, avg(collection_duration_ms) AS d, avg(records_collected) AS r FROM w GROUP BY source)
SELECT source, round_even(d * 100, 0) / 100 AS avg_duration_ms, round_even(r * 100, 0) / 100 AS avg_records,
       round_even(r * 1000 / nullif(d, 0) * 100, 0) / 100 AS records_per_second
FROM a
"""


def quality_overview(dq: DataFrame) -> DataFrame:
    """Findings per source, record type and level with the mean stored score."""
    return (dq.groupBy("source", "record_type", "quality_level")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 round_even(_mean_decimal(F.col("quality_score").cast("double"), 18), 3)
                 .alias("avg_quality_score"))
            .orderBy("source", "record_type", "quality_level"))


QUALITY_OVERVIEW_SQL = """
SELECT source, record_type, quality_level, count(*) AS occurrences,
       round_even(avg(quality_score::DOUBLE) * 1000, 0) / 1000 AS avg_quality_score
FROM data_quality GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def quality_trend(dq: DataFrame, n: int = 30) -> DataFrame:
    """The n most recent (minute, source) groups of findings."""
    return (dq.groupBy(F.date_trunc("minute", "detected_at").alias("minute"), "source")
            .agg(F.count(F.lit(1)).alias("quality_events"),
                 F.sum("issue_count").cast("long").alias("total_issues"),
                 F.sum("warning_count").cast("long").alias("total_warnings"),
                 round_even(_mean_decimal(F.col("quality_score").cast("double"), 18), 3)
                 .alias("avg_score"))
            .orderBy(F.col("minute").desc(), F.col("source").asc()).limit(n))


QUALITY_TREND_SQL = """
SELECT date_trunc('minute', detected_at) AS minute, source, count(*) AS quality_events,
       sum(issue_count)::BIGINT AS total_issues, sum(warning_count)::BIGINT AS total_warnings,
       round_even(avg(quality_score::DOUBLE) * 1000, 0) / 1000 AS avg_score
FROM data_quality GROUP BY 1, 2 ORDER BY 1 DESC, 2 ASC LIMIT 30
"""


def records_matrix(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Record counts laid out one row per chain with a column per record type (the chart view).

    A chain without a table of a type gets NULL there; an empty table counts 0.
    """
    counts = _union_all([df.agg(F.count(F.lit(1)).alias("records"))
                         .select(F.lit(chain).alias("chain"), F.lit(kind).alias("record_type"), "records")
                         for (chain, kind), df in tables.items()])
    wide = counts.groupBy("chain").pivot("record_type", ["block", "transaction"]).agg(F.first("records"))
    return wide.select("chain", F.col("block").alias("blocks"), F.col("transaction").alias("transactions"))


RECORDS_MATRIX_SQL = """
SELECT 'bitcoin' AS chain, (SELECT count(*) FROM bitcoin_blocks) AS blocks,
       (SELECT count(*) FROM bitcoin_transactions) AS transactions
UNION ALL SELECT 'solana', (SELECT count(*) FROM solana_blocks), (SELECT count(*) FROM solana_transactions)
UNION ALL SELECT 'ethereum', NULL, (SELECT count(*) FROM ethereum_transactions)
"""


def fee_rate_percentiles(bt: DataFrame, st: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per chain and UTC day: transactions and approximate p50, p90 and p99 fee rates.

    Bitcoin rates are satoshi per virtual byte (fee / (weight / 4), rows with a
    positive weight); Solana rates are lamports per transaction. Each (chain, day)
    group keeps a bounded quantile sketch that merges across partitions.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    btc = bt.where(F.col("weight") > 0).select(
        F.lit("bitcoin").alias("chain"), F.to_date("timestamp").alias("day"),
        (F.col("fee") * 4.0 / F.col("weight")).alias("rate"))
    sol = st.select(F.lit("solana").alias("chain"), F.to_date("timestamp").alias("day"),
                    F.col("fee").cast("double").alias("rate"))
    agg = (btc.unionByName(sol).groupBy("chain", "day")
           .agg(F.count(F.lit(1)).alias("transactions"),
                F.percentile_approx("rate", probs, accuracy).alias("q")))
    return agg.select("chain", "day", "transactions", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def _readable_iec_sql(col: str) -> str:
    """DuckDB text of bytes in IEC units with two decimals rounded half up."""
    units = [(4, "TiB"), (3, "GiB"), (2, "MiB"), (1, "KiB")]
    parts = []
    for i, unit in units:
        h = f"CAST(floor({col} / {float(1024 ** i)} * 100 + 0.5) AS BIGINT)"
        parts.append(f"WHEN {col} >= {1024 ** i} THEN CAST({h} // 100 AS VARCHAR) || '.' || "
                     f"lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || ' {unit}'")
    return "CASE " + " ".join(parts) + f" ELSE CAST({col} AS VARCHAR) || ' B' END"


STRING_VOLUME_SQL = f"""
WITH s AS (
  SELECT 'bitcoin_blocks' AS table_name, count(*) AS row_count,
         coalesce(sum(coalesce(octet_length(block_hash::BLOB), 0) + coalesce(octet_length(merkle_root::BLOB), 0)
                      + coalesce(octet_length(previous_block_hash::BLOB), 0)), 0)::BIGINT AS string_bytes FROM bitcoin_blocks
  UNION ALL SELECT 'bitcoin_transactions', count(*),
         coalesce(sum(coalesce(octet_length(tx_hash::BLOB), 0) + coalesce(octet_length(block_hash::BLOB), 0)), 0)::BIGINT
         FROM bitcoin_transactions
  UNION ALL SELECT 'solana_blocks', count(*),
         coalesce(sum(coalesce(octet_length(block_hash::BLOB), 0) + coalesce(octet_length(previous_block_hash::BLOB), 0)), 0)::BIGINT
         FROM solana_blocks
  UNION ALL SELECT 'solana_transactions', count(*),
         coalesce(sum(coalesce(octet_length(signature::BLOB), 0) + coalesce(octet_length(block_hash::BLOB), 0)), 0)::BIGINT
         FROM solana_transactions)
SELECT table_name, row_count, string_bytes, {_readable_iec_sql('string_bytes')} AS readable FROM s
"""


def gas_utilisation(blocks: DataFrame) -> DataFrame:
    """Per UTC day: how full Ethereum blocks are, by gas used against the gas limit.

    Stored copies of a block count once; competing blocks of one number all count. ``used_pct`` is a ratio
    of sums, the other two are the emptiest and the fullest block with a gas limit above 0.
    """
    unique = blocks.select("block_hash", "timestamp", "transaction_count", "gas_used", "gas_limit").distinct()
    share = F.when(F.col("gas_limit") > 0, 100 * div("gas_used", "gas_limit"))
    days = unique.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("transactions"), F.sum("gas_used").alias("gas_used"),
        F.sum("gas_limit").alias("gas_limit"), F.min(share).alias("least"), F.max(share).alias("greatest"))
    return days.select(
        "day", "blocks", "transactions", "gas_used", "gas_limit",
        F.when(F.col("least").isNotNull(), round_even(100 * div("gas_used", "gas_limit"), 2)).alias("used_pct"),
        round_even("least", 2).alias("min_block_pct"), round_even("greatest", 2).alias("max_block_pct"))


GAS_UTILISATION_SQL = """
WITH unique_blocks AS (SELECT DISTINCT block_hash, timestamp, transaction_count, gas_used, gas_limit FROM ethereum_blocks),
shares AS (SELECT *, CASE WHEN gas_limit > 0 THEN 100 * (gas_used::DOUBLE / gas_limit) END AS pct FROM unique_blocks)
SELECT CAST(timestamp AS DATE) AS day, count(*) AS blocks, sum(transaction_count)::BIGINT AS transactions,
       sum(gas_used)::BIGINT AS gas_used, sum(gas_limit)::BIGINT AS gas_limit,
       CASE WHEN max(pct) IS NOT NULL THEN round_even(100 * (sum(gas_used)::DOUBLE / sum(gas_limit)), 2) END AS used_pct,
       round_even(min(pct), 2) AS min_block_pct, round_even(max(pct), 2) AS max_block_pct
FROM shares GROUP BY 1
"""
