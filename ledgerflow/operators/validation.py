"""Record validation as column expressions over whole tables.

Each rule is a ``when(condition, message)``; a record's issues and warnings are
the fired rules in rule order, so validation stays inside whole-stage code
generation with no Python per row. A NULL field counts as
absent: it is listed as missing and then takes the rule's default.

Messages, thresholds and defaults are those of the collector's validator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import epoch_seconds, python_list_text, ts_text

# A 64-character hexadecimal hash in either case and nothing else.
HASH64 = r"\A[0-9a-fA-F]{64}\z"


@dataclass(frozen=True)
class Thresholds:
    """Validator thresholds; the defaults are the collector's."""
    bitcoin_block_size_max: int = 4_000_000
    bitcoin_tx_per_block_max: int = 10_000
    bitcoin_difficulty_min: int = 1
    bitcoin_future_tolerance_hours: int = 2
    bitcoin_very_old_hours: int = 24 * 365
    solana_tx_per_block_max: int = 50_000
    solana_fee_min_lamports: int = 5000
    solana_future_tolerance_seconds: int = 60
    solana_many_skipped_slots: int = 10
    signature_length_min: int = 80
    signature_length_max: int = 90


DEFAULT = Thresholds()

BITCOIN_BLOCK_REQUIRED = ["block_height", "block_hash", "timestamp", "previous_block_hash",
                          "merkle_root", "difficulty", "nonce", "size", "weight", "transaction_count"]
BITCOIN_TX_REQUIRED = ["tx_hash", "block_height", "fee", "input_count", "output_count"]
SOLANA_BLOCK_REQUIRED = ["slot", "block_height", "block_hash", "timestamp", "parent_slot",
                         "transaction_count"]
SOLANA_TX_REQUIRED = ["signature", "slot", "fee", "status"]


def _s(c: Column) -> Column:
    return c.cast("string")


def _msgs(*rules: Column) -> Column:
    """The messages of the rules that fired, in rule order.

    ``array_except`` with a NULL-only array drops the rules that did not fire; it
    is generated code (unlike lambda functions such as ``array_compact``), and
    its set semantics change nothing because every rule's text is distinct.
    """
    return F.array_except(F.array(*rules), F.array(F.lit(None).cast("string")))


def _missing(required: list[str]) -> Column:
    return _msgs(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def check_completeness(df: DataFrame, required: list[str]) -> DataFrame:
    """Add ``missing_fields`` (required columns that are NULL, in order) and ``completeness``
    (present / required)."""
    missing = _missing(required)
    return df.withColumns({
        "missing_fields": missing,
        "completeness": (F.lit(len(required)) - F.size(missing)) / F.lit(float(len(required)))})


def _now(now) -> Column:
    if now is None:
        return F.col("collected_at")
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def grade(issues: Column, warnings: Column) -> dict[str, Column]:
    """is_valid, quality_level and quality_score from the message arrays."""
    ni, nw = F.size(issues), F.size(warnings)
    level = (F.when(ni > 2, F.lit("invalid")).when(ni > 0, F.lit("low"))
             .when(nw > 0, F.lit("medium")).otherwise(F.lit("high")))
    score = F.greatest(F.lit(0), F.lit(100) - ni * 20 - nw * 5) / F.lit(100.0)
    return {"is_valid": ni == 0, "quality_level": level, "quality_score": score}


def check_hash(c: Column, length: int = 64) -> Column:
    """Non-empty, exactly ``length`` hexadecimal characters of either case."""
    return F.coalesce(c, F.lit("")).rlike(r"\A[0-9a-fA-F]{%d}\z" % length)


def _with_grade(df: DataFrame, issues: Column, warnings: Column, extra: dict[str, Column]) -> DataFrame:
    out = df.withColumns({"issues": issues, "warnings": warnings})
    g = grade(F.col("issues"), F.col("warnings"))
    return out.withColumns({**g, **extra})


def bitcoin_block_checks(df: DataFrame, now=None, t: Thresholds = DEFAULT) -> DataFrame:
    """All input columns plus issues, warnings, grade and completeness."""
    n = _now(now)
    missing = _missing(BITCOIN_BLOCK_REQUIRED)
    height = F.col("block_height")
    size = F.coalesce(F.col("size"), F.lit(0))
    weight = F.coalesce(F.col("weight"), F.lit(0))
    difficulty = F.coalesce(F.col("difficulty"), F.lit(0))
    txc = F.coalesce(F.col("transaction_count"), F.lit(0))
    ts = F.col("timestamp")
    age = epoch_seconds(n) - epoch_seconds(ts)
    future = ts > n + F.make_dt_interval(hours=F.lit(t.bitcoin_future_tolerance_hours))
    block_hash = F.coalesce(F.col("block_hash"), F.lit(""))
    issues = _msgs(
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing required fields: "), python_list_text(missing))),
        F.when(F.coalesce(height, F.lit(-1)) < 0,
               F.concat(F.lit("Invalid block_height: "), F.coalesce(_s(height), F.lit("None")))),
        F.when(size <= 0, F.concat(F.lit("Invalid block size: "), _s(size))),
        F.when(weight <= 0, F.concat(F.lit("Invalid block weight: "), _s(weight))),
        F.when(difficulty < t.bitcoin_difficulty_min, F.concat(F.lit("Invalid difficulty: "), _s(difficulty))),
        F.when(ts.isNull(), F.lit("Missing timestamp"))
        .when(future, F.concat(F.lit("Block timestamp is in the future: "), ts_text(ts))),
        F.when(~check_hash(block_hash),
               F.concat(F.lit("Invalid block_hash format: "), F.substring(block_hash, 1, 20), F.lit("..."))))
    warnings = _msgs(
        F.when((size > 0) & (size > t.bitcoin_block_size_max),
               F.concat(F.lit("Unusually large block size: "), _s(size), F.lit(" bytes"))),
        F.when((weight > 0) & (weight > t.bitcoin_block_size_max),
               F.concat(F.lit("Block weight exceeds expected max: "), _s(weight))),
        F.when(txc < 1, F.concat(F.lit("Block has no transactions (coinbase missing?): "), _s(txc)))
        .when(txc > t.bitcoin_tx_per_block_max,
              F.concat(F.lit("Unusually high transaction count: "), _s(txc))),
        F.when(ts.isNotNull() & ~future & (F.abs(age) > t.bitcoin_very_old_hours * 3600),
               F.concat(F.lit("Block is very old: "), ts_text(ts))),
        F.when(~check_hash(F.col("merkle_root")), F.lit("Invalid merkle_root format")))
    completeness = (F.lit(len(BITCOIN_BLOCK_REQUIRED)) - F.size(missing)) / F.lit(float(len(BITCOIN_BLOCK_REQUIRED)))
    return _with_grade(df, issues, warnings, {
        "completeness": completeness,
        "timestamp_age_hours": F.abs(age) / F.lit(3600.0)})


def bitcoin_transaction_checks(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """All input columns plus issues, warnings, grade and completeness."""
    missing = _missing(BITCOIN_TX_REQUIRED)
    fee = F.coalesce(F.col("fee"), F.lit(-1))
    n_in = F.coalesce(F.col("input_count"), F.lit(0))
    n_out = F.coalesce(F.col("output_count"), F.lit(0))
    coinbase_like = (n_in == 0) & (n_out > 0)
    issues = _msgs(
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing fields: "), python_list_text(missing))),
        F.when(fee < 0, F.concat(F.lit("Negative fee: "), _s(fee))),
        F.when(~coinbase_like & ((n_in < 0) | (n_out < 0)),
               F.concat(F.lit("Invalid input/output counts: "), _s(n_in), F.lit("/"), _s(n_out))),
        F.when(n_out == 0, F.lit("Transaction has no outputs")),
        F.when(~check_hash(F.col("tx_hash")), F.lit("Invalid tx_hash format")))
    warnings = _msgs(
        F.when(fee == 0, F.lit("Zero fee (coinbase transaction?)")),
        F.when(coinbase_like, F.lit("No inputs (coinbase transaction)")))
    completeness = (F.lit(len(BITCOIN_TX_REQUIRED)) - F.size(missing)) / F.lit(float(len(BITCOIN_TX_REQUIRED)))
    return _with_grade(df, issues, warnings, {"completeness": completeness})


def solana_block_checks(df: DataFrame, now=None, t: Thresholds = DEFAULT) -> DataFrame:
    """All input columns plus issues, warnings, grade, skipped slots and timestamp age."""
    n = _now(now)
    missing = _missing(SOLANA_BLOCK_REQUIRED)
    slot = F.coalesce(F.col("slot"), F.lit(0))
    height = F.coalesce(F.col("block_height"), F.lit(0))
    parent = F.coalesce(F.col("parent_slot"), F.lit(0))
    skipped = slot - parent - 1
    ts = F.col("timestamp")
    txc = F.coalesce(F.col("transaction_count"), F.lit(0))
    issues = _msgs(
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing fields: "), python_list_text(missing))),
        F.when(height > slot, F.concat(F.lit("block_height ("), _s(height), F.lit(") > slot ("), _s(slot), F.lit(")"))),
        F.when(parent >= slot, F.concat(F.lit("parent_slot ("), _s(parent), F.lit(") >= slot ("), _s(slot), F.lit(")"))),
        F.when(ts > n + F.make_dt_interval(secs=F.lit(t.solana_future_tolerance_seconds)),
               F.concat(F.lit("Timestamp in future: "), ts_text(ts))),
        F.when(txc < 0, F.concat(F.lit("Negative transaction count: "), _s(txc))))
    warnings = _msgs(
        F.when(skipped > t.solana_many_skipped_slots, F.concat(F.lit("Many skipped slots: "), _s(skipped))),
        F.when((txc >= 0) & (txc > t.solana_tx_per_block_max),
               F.concat(F.lit("Very high transaction count: "), _s(txc))))
    completeness = (F.lit(len(SOLANA_BLOCK_REQUIRED)) - F.size(missing)) / F.lit(float(len(SOLANA_BLOCK_REQUIRED)))
    return _with_grade(df, issues, warnings, {
        "completeness": completeness, "skipped_slots": skipped.cast("long"),
        "timestamp_age_seconds": (epoch_seconds(n) - epoch_seconds(ts)).cast("long")})


def solana_transaction_checks(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """All input columns plus issues, warnings, grade and the failed flag."""
    missing = _missing(SOLANA_TX_REQUIRED)
    fee = F.coalesce(F.col("fee"), F.lit(-1))
    status = F.coalesce(F.col("status"), F.lit(""))
    sig_len = F.length(F.coalesce(F.col("signature"), F.lit("")))
    issues = _msgs(
        F.when(F.size(missing) > 0, F.concat(F.lit("Missing fields: "), python_list_text(missing))),
        F.when(fee < 0, F.concat(F.lit("Negative fee: "), _s(fee))),
        F.when(~status.isin("success", "failed"), F.concat(F.lit("Invalid status: "), status)))
    warnings = _msgs(
        F.when((fee > 0) & (fee < t.solana_fee_min_lamports),
               F.concat(F.lit("Fee below expected minimum: "), _s(fee), F.lit(" lamports"))),
        F.when((sig_len < t.signature_length_min) | (sig_len > t.signature_length_max),
               F.concat(F.lit("Unusual signature length: "), _s(sig_len))))
    completeness = (F.lit(len(SOLANA_TX_REQUIRED)) - F.size(missing)) / F.lit(float(len(SOLANA_TX_REQUIRED)))
    return _with_grade(df, issues, warnings, {
        "completeness": completeness,
        "is_failed": F.when(status == "failed", F.lit(1.0)).otherwise(F.lit(0.0))})


_GRADE = ["is_valid", "quality_level", "quality_score"]


def validate_bitcoin_blocks(df: DataFrame, now=None, t: Thresholds = DEFAULT) -> DataFrame:
    """One graded row per Bitcoin block (``now`` defaults to each row's collection time)."""
    return bitcoin_block_checks(df, now, t).select(
        "block_height", "block_hash", "collected_at", *_GRADE, "completeness", "issues", "warnings")


def validate_bitcoin_transactions(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One graded row per Bitcoin transaction."""
    return bitcoin_transaction_checks(df, t).select(
        "tx_hash", "block_height", "collected_at", *_GRADE, "completeness", "issues", "warnings")


def validate_solana_blocks(df: DataFrame, now=None, t: Thresholds = DEFAULT) -> DataFrame:
    """One graded row per Solana block (``now`` defaults to each row's collection time)."""
    return solana_block_checks(df, now, t).select(
        "slot", "collected_at", *_GRADE, "skipped_slots", "timestamp_age_seconds", "issues", "warnings")


def validate_solana_transactions(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One graded row per Solana transaction."""
    return solana_transaction_checks(df, t).select(
        "signature", "slot", "collected_at", *_GRADE, "is_failed", "issues", "warnings")


def check_freshness(df: DataFrame, now, max_age_hours: int = 24, col: str = "timestamp") -> Column:
    """True when ``col`` is set, not after now, and at most ``max_age_hours`` old."""
    n = _now(now)
    ts = F.col(col)
    return (F.coalesce(ts.isNotNull() & (ts <= n)
                       & (epoch_seconds(n) - epoch_seconds(ts) <= max_age_hours * 3600), F.lit(False)))


# ---------------------------------------------------------------- DuckDB statements

_PYLIST = "'[''' || array_to_string({0}, ''', ''') || ''']'"
_HEX64 = "regexp_full_match(coalesce({0}, ''), '[0-9a-fA-F]{{64}}')"
_TS = "strftime(timezone('UTC', {0}), '%Y-%m-%d %H:%M:%S')"
_GRADE_SQL = """
  len(issues) = 0 AS is_valid,
  CASE WHEN len(issues) > 2 THEN 'invalid' WHEN len(issues) > 0 THEN 'low'
       WHEN len(warnings) > 0 THEN 'medium' ELSE 'high' END AS quality_level,
  greatest(0, 100 - 20 * len(issues) - 5 * len(warnings)) / 100.0 AS quality_score"""


def _missing_sql(cols):
    return "list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in cols) + "], lambda x: x IS NOT NULL)"


BITCOIN_BLOCK_CHECKS_SQL = f"""
WITH b AS (
  SELECT *, {_missing_sql(BITCOIN_BLOCK_REQUIRED)} AS missing,
         coalesce(size, 0) AS sz, coalesce(weight, 0) AS wt, coalesce(difficulty, 0) AS df,
         coalesce(transaction_count, 0) AS txc, collected_at AS now_ts,
         epoch(collected_at) - epoch(timestamp) AS age,
         timestamp > collected_at + INTERVAL 2 HOUR AS future, coalesce(block_hash, '') AS bh
  FROM bitcoin_blocks),
c AS (
  SELECT *,
    list_filter([
      CASE WHEN len(missing) > 0 THEN 'Missing required fields: ' || {_PYLIST.format('missing')} END,
      CASE WHEN coalesce(block_height, -1) < 0 THEN 'Invalid block_height: ' || coalesce(CAST(block_height AS VARCHAR), 'None') END,
      CASE WHEN sz <= 0 THEN 'Invalid block size: ' || sz END,
      CASE WHEN wt <= 0 THEN 'Invalid block weight: ' || wt END,
      CASE WHEN df < 1 THEN 'Invalid difficulty: ' || df END,
      CASE WHEN timestamp IS NULL THEN 'Missing timestamp'
           WHEN future THEN 'Block timestamp is in the future: ' || {_TS.format('timestamp')} END,
      CASE WHEN NOT {_HEX64.format('bh')} THEN 'Invalid block_hash format: ' || substr(bh, 1, 20) || '...' END
    ], lambda x: x IS NOT NULL) AS issues,
    list_filter([
      CASE WHEN sz > 4000000 THEN 'Unusually large block size: ' || sz || ' bytes' END,
      CASE WHEN wt > 4000000 THEN 'Block weight exceeds expected max: ' || wt END,
      CASE WHEN txc < 1 THEN 'Block has no transactions (coinbase missing?): ' || txc
           WHEN txc > 10000 THEN 'Unusually high transaction count: ' || txc END,
      CASE WHEN timestamp IS NOT NULL AND NOT future AND abs(age) > 8760 * 3600 THEN 'Block is very old: ' || {_TS.format('timestamp')} END,
      CASE WHEN NOT {_HEX64.format('merkle_root')} THEN 'Invalid merkle_root format' END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM b)
SELECT *, {_GRADE_SQL}, (10 - len(missing)) / 10.0 AS completeness FROM c
"""

VALIDATE_BITCOIN_BLOCKS_SQL = f"""
SELECT block_height, block_hash, collected_at, is_valid, quality_level, quality_score, completeness, issues, warnings
FROM ({BITCOIN_BLOCK_CHECKS_SQL})
"""

BITCOIN_TRANSACTION_CHECKS_SQL = f"""
WITH b AS (
  SELECT *, {_missing_sql(BITCOIN_TX_REQUIRED)} AS missing, coalesce(fee, -1) AS f,
         coalesce(input_count, 0) AS n_in, coalesce(output_count, 0) AS n_out
  FROM bitcoin_transactions),
c AS (
  SELECT *,
    list_filter([
      CASE WHEN len(missing) > 0 THEN 'Missing fields: ' || {_PYLIST.format('missing')} END,
      CASE WHEN f < 0 THEN 'Negative fee: ' || f END,
      CASE WHEN NOT (n_in = 0 AND n_out > 0) AND (n_in < 0 OR n_out < 0) THEN 'Invalid input/output counts: ' || n_in || '/' || n_out END,
      CASE WHEN n_out = 0 THEN 'Transaction has no outputs' END,
      CASE WHEN NOT {_HEX64.format('tx_hash')} THEN 'Invalid tx_hash format' END
    ], lambda x: x IS NOT NULL) AS issues,
    list_filter([
      CASE WHEN f = 0 THEN 'Zero fee (coinbase transaction?)' END,
      CASE WHEN n_in = 0 AND n_out > 0 THEN 'No inputs (coinbase transaction)' END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM b)
SELECT *, {_GRADE_SQL}, (5 - len(missing)) / 5.0 AS completeness FROM c
"""

VALIDATE_BITCOIN_TRANSACTIONS_SQL = f"""
SELECT tx_hash, block_height, collected_at, is_valid, quality_level, quality_score, completeness, issues, warnings
FROM ({BITCOIN_TRANSACTION_CHECKS_SQL})
"""

SOLANA_BLOCK_CHECKS_SQL = f"""
WITH b AS (
  SELECT *, {_missing_sql(SOLANA_BLOCK_REQUIRED)} AS missing, coalesce(slot, 0) AS s,
         coalesce(block_height, 0) AS h, coalesce(parent_slot, 0) AS p,
         coalesce(transaction_count, 0) AS txc
  FROM solana_blocks),
c AS (
  SELECT *, s - p - 1 AS skipped_slots,
    CAST(epoch(collected_at) - epoch(timestamp) AS BIGINT) AS timestamp_age_seconds,
    list_filter([
      CASE WHEN len(missing) > 0 THEN 'Missing fields: ' || {_PYLIST.format('missing')} END,
      CASE WHEN h > s THEN 'block_height (' || h || ') > slot (' || s || ')' END,
      CASE WHEN p >= s THEN 'parent_slot (' || p || ') >= slot (' || s || ')' END,
      CASE WHEN timestamp > collected_at + INTERVAL 60 SECOND THEN 'Timestamp in future: ' || {_TS.format('timestamp')} END,
      CASE WHEN txc < 0 THEN 'Negative transaction count: ' || txc END
    ], lambda x: x IS NOT NULL) AS issues,
    list_filter([
      CASE WHEN s - p - 1 > 10 THEN 'Many skipped slots: ' || (s - p - 1) END,
      CASE WHEN txc > 50000 THEN 'Very high transaction count: ' || txc END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM b)
SELECT *, {_GRADE_SQL} FROM c
"""

VALIDATE_SOLANA_BLOCKS_SQL = f"""
SELECT slot, collected_at, is_valid, quality_level, quality_score, skipped_slots, timestamp_age_seconds, issues, warnings
FROM ({SOLANA_BLOCK_CHECKS_SQL})
"""

SOLANA_TRANSACTION_CHECKS_SQL = f"""
WITH b AS (
  SELECT *, {_missing_sql(SOLANA_TX_REQUIRED)} AS missing, coalesce(fee, -1) AS f,
         coalesce(status, '') AS st, length(coalesce(signature, '')) AS sl
  FROM solana_transactions),
c AS (
  SELECT *, CASE WHEN st = 'failed' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_failed,
    list_filter([
      CASE WHEN len(missing) > 0 THEN 'Missing fields: ' || {_PYLIST.format('missing')} END,
      CASE WHEN f < 0 THEN 'Negative fee: ' || f END,
      CASE WHEN st NOT IN ('success', 'failed') THEN 'Invalid status: ' || st END
    ], lambda x: x IS NOT NULL) AS issues,
    list_filter([
      CASE WHEN f > 0 AND f < 5000 THEN 'Fee below expected minimum: ' || f || ' lamports' END,
      CASE WHEN sl < 80 OR sl > 90 THEN 'Unusual signature length: ' || sl END
    ], lambda x: x IS NOT NULL) AS warnings
  FROM b)
SELECT *, {_GRADE_SQL} FROM c
"""

VALIDATE_SOLANA_TRANSACTIONS_SQL = f"""
SELECT signature, slot, collected_at, is_valid, quality_level, quality_score, is_failed, issues, warnings
FROM ({SOLANA_TRANSACTION_CHECKS_SQL})
"""

FRESHNESS_CHECK_SQL = """
SELECT slot, timestamp, collected_at,
       coalesce(timestamp IS NOT NULL AND timestamp <= TIMESTAMPTZ '2024-02-01 00:00:00+00'
                AND epoch(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch(timestamp) <= 24 * 3600, false) AS fresh
FROM solana_blocks
"""
