"""Normalise recorded chain replies into landed block and transaction rows.

Each reply log is parsed once with a fixed schema. A reply is either usable or
rejected with a reason; usable replies are reduced to one per requested
height or slot (the earliest, ties broken by the payload text) with a
``min`` over a struct, which combines map-side, so a height fetched very often
costs no more shuffle than one fetched once. Transactions are capped before
they are parsed or exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexcodec import hex_to_decimal_text, hex_to_long, is_hex_quantity
from ledgerflow.sources import replies as R

BITCOIN_TX_CAP = 25
SOLANA_TX_CAP = 50


def _parse_once(df: DataFrame, text: str, schema, alias: str) -> DataFrame:
    """Add ``alias`` = from_json(text, schema), parsed exactly once per row.

    A filter on fields of a projected ``from_json`` is pushed below the
    projection with the parse inlined, so the text would be parsed twice. The
    parse is produced by a one-row ``inline`` generator instead, which filters
    on its output cannot cross.
    """
    return df.select("*", F.inline(F.array(F.struct(F.from_json(text, schema).alias(alias)))))


def _first_missing(parsed: Column, keys: list[str]) -> Column:
    """Name of the first absent-or-null key, in the listed order; NULL if none."""
    out = F.lit(None).cast("string")
    for k in reversed(keys):
        out = F.when(parsed[k].isNull(), F.lit(k)).otherwise(out)
    return out


def _is_object(text: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.json_object_keys(text).isNotNull()


def _earliest(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the least (order..., ) row, reduced with a combinable ``min``."""
    packed = F.struct(*[F.col(c) for c in order + [c for c in keep if c not in order]])
    return (df.groupBy(key).agg(F.min(packed).alias("_r"))
            .select(key, *[F.col("_r")[c].alias(c) for c in order + [c for c in keep if c not in order]]))


# ---------------------------------------------------------------- bitcoin

def parse_bitcoin_block_replies(replies: DataFrame) -> DataFrame:
    """Every block reply with its parse, usability and rejection reason."""
    df = _parse_once(replies, "block_json", R.BTC_BLOCK, "_b")
    missing = _first_missing(F.col("_b"), R.BTC_BLOCK_KEYS)
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .when(missing.isNull(), F.lit(None).cast("string"))
              .when(F.col("block_json").isNull() | ~_is_object(F.col("block_json")), F.lit("malformed"))
              .otherwise(F.concat(F.lit("missing_"), missing)))
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def bitcoin_blocks_from_replies(replies: DataFrame) -> DataFrame:
    """Landed block rows: one per height, from its earliest usable reply."""
    chosen = chosen_bitcoin_blocks(replies)
    return chosen.drop("txids_json")


def chosen_bitcoin_blocks(replies: DataFrame) -> DataFrame:
    """One block row (with its txids list) per height: the earliest usable reply."""
    return choose_bitcoin_blocks(parse_bitcoin_block_replies(replies))


def choose_bitcoin_blocks(parsed: DataFrame) -> DataFrame:
    """One block row (with its txids list) per height from already parsed replies."""
    usable = parsed.where("usable")
    rows = usable.select(
        "position", "requested_at", "block_json", "txids_json",
        F.col("_b.id").alias("block_hash"),
        F.timestamp_seconds(F.col("_b.timestamp")).alias("timestamp"),
        F.col("_b.previousblockhash").alias("previous_block_hash"),
        F.col("_b.merkle_root").alias("merkle_root"),
        F.col("_b.difficulty").try_cast("long").alias("difficulty"),
        F.col("_b.nonce").alias("nonce"), F.col("_b.size").alias("size"),
        F.col("_b.weight").alias("weight"), F.col("_b.tx_count").alias("transaction_count"))
    keep = ["block_hash", "timestamp", "previous_block_hash", "merkle_root", "difficulty", "nonce",
            "size", "weight", "transaction_count", "txids_json"]
    best = _earliest(rows, "position", ["requested_at", "block_json"], keep)
    return best.select(
        F.col("position").alias("block_height"), "block_hash", "timestamp", "previous_block_hash",
        "merkle_root", "difficulty", "nonce", "size", "weight", "transaction_count",
        F.col("requested_at").alias("collected_at"), F.lit("bitcoin").alias("source"), "txids_json")


def parse_bitcoin_tx_replies(tx_replies: DataFrame) -> DataFrame:
    """Every transaction reply with its parse, usability and rejection reason."""
    df = _parse_once(tx_replies, "tx_json", R.BTC_TX, "_t")
    missing = _first_missing(F.col("_t"), R.BTC_TX_KEYS)
    reason = (F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .when(missing.isNull(), F.lit(None).cast("string"))
              .when(F.col("tx_json").isNull() | ~_is_object(F.col("tx_json")), F.lit("malformed"))
              .otherwise(F.concat(F.lit("missing_"), missing)))
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def bitcoin_transactions_from_replies(replies: DataFrame, tx_replies: DataFrame,
                                      cap: int = BITCOIN_TX_CAP) -> DataFrame:
    """The first ``cap`` listed transactions of each chosen block, joined to their replies.

    A listed txid without a usable reply is dropped and the cap is not refilled.
    Both join sides are reduced first: one row per listed (height, index) and one
    chosen reply per txid, so the equi-join on txid shuffles each side once.
    """
    return bitcoin_transactions_for_blocks(chosen_bitcoin_blocks(replies), tx_replies, cap)


def bitcoin_transactions_for_blocks(blocks: DataFrame, tx_replies: DataFrame,
                                    cap: int = BITCOIN_TX_CAP) -> DataFrame:
    """Transaction rows for chosen blocks that still carry their ``txids_json`` list.

    The reply log is first semi-joined to the listed txids, so only replies of
    transactions these blocks list are parsed and reduced.
    """
    listed = blocks.select(
        "block_height", "block_hash", "timestamp",
        F.posexplode(F.slice(F.from_json("txids_json", R.BTC_TXIDS), 1, cap)).alias("tx_index", "txid"))
    wanted = tx_replies.join(listed.select("txid").distinct(), "txid", "left_semi")
    usable = parse_bitcoin_tx_replies(wanted).where("usable").select(
        "txid", "requested_at", "tx_json",
        F.col("_t.txid").alias("tx_hash"), F.col("_t.size").alias("size"),
        F.col("_t.weight").alias("weight"), F.coalesce(F.col("_t.fee"), F.lit(0)).alias("fee"),
        F.size("_t.vin").cast("long").alias("input_count"),
        F.size("_t.vout").cast("long").alias("output_count"))
    chosen = _earliest(usable, "txid", ["requested_at", "tx_json"],
                       ["tx_hash", "size", "weight", "fee", "input_count", "output_count"])
    return (listed.join(chosen, "txid", "inner")
            .select("block_height", F.col("tx_index").cast("int"), "tx_hash", "block_hash", "size",
                    "weight", "fee", "input_count", "output_count", "timestamp",
                    F.col("requested_at").alias("collected_at"), F.lit("bitcoin").alias("source")))


def fetch_outcomes(replies: DataFrame) -> DataFrame:
    """Per requested height: attempts, rate limiting, first/last request, final status.

    One aggregation: the final status is a ``max_by`` over (requested_at, attempt,
    http_status) and ``got_block`` is whether any reply was usable.
    """
    parsed = parse_bitcoin_block_replies(replies)
    return (parsed.groupBy("position")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("http_status") == 429).alias("rate_limited"),
                 F.min("requested_at").alias("first_requested_at"),
                 F.max("requested_at").alias("last_requested_at"),
                 F.max_by("http_status", F.struct("requested_at", "attempt", "http_status"))
                 .alias("final_status"),
                 F.bool_or("usable").alias("got_block")))


# ---------------------------------------------------------------- solana

def parse_solana_replies(replies: DataFrame) -> DataFrame:
    """Every getBlock reply with its parse, usability and rejection reason."""
    df = _parse_once(replies, "reply_json", R.SOL_REPLY, "_s")
    # A typed field that parsed proves the text is an object; only failed parses are re-checked.
    reason = (F.when(F.col("_s.error").isNotNull(),
                     F.concat(F.lit("rpc_error_"), F.col("_s.error.code").cast("string")))
              .when(F.col("_s.result").isNotNull(), F.lit(None).cast("string"))
              .when(~_is_object(F.col("reply_json")), F.lit("malformed"))
              .otherwise(F.lit("null_result")))
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def chosen_solana_blocks(replies: DataFrame, cap: int | None = SOLANA_TX_CAP) -> DataFrame:
    """One block row (with its first ``cap`` transactions) per slot: the earliest usable reply."""
    return choose_solana_blocks(parse_solana_replies(replies), cap)


def choose_solana_blocks(parsed: DataFrame, cap: int | None = SOLANA_TX_CAP, with_timed: bool = False) -> DataFrame:
    """One block row per slot from already parsed replies, with its first ``cap`` transactions (None: all).

    ``with_timed`` adds whether the reply had a block time; without one, the time of the request stands in.
    """
    listed = F.col("_s.result.transactions")
    usable = parsed.where("usable")
    rows = usable.select(
        "position", "requested_at", "reply_json",
        F.coalesce(F.col("_s.result.blockHeight"), F.lit(0)).alias("block_height"),
        F.coalesce(F.col("_s.result.blockhash"), F.lit("")).alias("block_hash"),
        F.when(F.col("_s.result.blockTime") > 0, F.timestamp_seconds(F.col("_s.result.blockTime")))
        .otherwise(F.col("requested_at")).alias("timestamp"),
        F.coalesce(F.col("_s.result.blockTime") > 0, F.lit(False)).alias("timed"),
        F.coalesce(F.col("_s.result.parentSlot"), F.lit(0)).alias("parent_slot"),
        F.coalesce(F.col("_s.result.previousBlockhash"), F.lit("")).alias("previous_block_hash"),
        F.coalesce(F.size("_s.result.transactions"), F.lit(0)).cast("long").alias("transaction_count"),
        (listed if cap is None else F.slice(listed, 1, cap)).alias("capped"))
    extra = ["timed"] if with_timed else []
    keep = ["block_height", "block_hash", "timestamp", "parent_slot", "previous_block_hash",
            "transaction_count", "capped", *extra]
    best = _earliest(rows, "position", ["requested_at", "reply_json"], keep)
    return best.select(
        F.col("position").alias("slot"), "block_height", "block_hash", "timestamp", "parent_slot",
        "previous_block_hash", "transaction_count", F.col("requested_at").alias("collected_at"),
        F.lit("solana").alias("source"), "capped", *extra)


def solana_blocks_from_replies(replies: DataFrame) -> DataFrame:
    """Landed Solana block rows with the collector's defaults for absent fields."""
    return chosen_solana_blocks(replies, cap=0).drop("capped")


def _capped_solana_elements(replies: DataFrame, cap: int | None) -> DataFrame:
    return capped_solana_elements(chosen_solana_blocks(replies, cap))


def capped_solana_elements(blocks: DataFrame) -> DataFrame:
    """The transaction elements that chosen blocks carry, parsed, with null-meta flags."""
    el = blocks.select("slot", "block_hash", "timestamp", "collected_at",
                       F.posexplode("capped").alias("tx_index", "tx_text"))
    return (_parse_once(el, "tx_text", R.SOL_TX, "_x")
            .withColumn("meta_present", F.when(F.col("_x.meta").isNotNull(), F.lit(True))
                        .otherwise(F.array_contains(F.json_object_keys("tx_text"), "meta")))
            .withColumn("null_meta", F.col("meta_present") & F.col("_x.meta").isNull()))


def solana_transactions_from_replies(replies: DataFrame, cap: int | None = SOLANA_TX_CAP) -> DataFrame:
    """The first ``cap`` (None: all) transactions of each chosen block; a JSON-null meta is dropped, not replaced."""
    return solana_transaction_rows(_capped_solana_elements(replies, cap))


def solana_transaction_rows(elements: DataFrame) -> DataFrame:
    """Transaction rows from capped elements; a JSON-null meta is dropped, not replaced."""
    el = elements.where(~F.col("null_meta"))
    return el.select(
        "slot", F.col("tx_index").cast("int"),
        F.coalesce(F.try_element_at(F.col("_x.transaction.signatures"), F.lit(1)), F.lit(""))
        .alias("signature"),
        "block_hash", F.coalesce(F.col("_x.meta.fee"), F.lit(0)).cast("long").alias("fee"),
        F.when(F.col("_x.meta").isNull() | F.col("_x.meta.err").isNull(), F.lit("success"))
        .otherwise(F.lit("failed")).alias("status"),
        "timestamp", "collected_at", F.lit("solana").alias("source"))


# ---------------------------------------------------------------- ethereum

def parse_ethereum_replies(replies: DataFrame) -> DataFrame:
    """Every block reply with its parse, usability (all quantities valid hex) and reason."""
    df = _parse_once(replies, "reply_json", R.ETH_REPLY, "_e")
    res = F.col("_e.result")
    block_ok = F.lit(True)
    for q in R.ETH_BLOCK_QUANTITIES:
        block_ok = block_ok & F.coalesce(is_hex_quantity(res[q]), F.lit(False))
    block_ok = block_ok & (res["totalDifficulty"].isNull() | is_hex_quantity(res["totalDifficulty"]))

    def tx_ok(t):
        ok = F.lit(True)
        for q in R.ETH_TX_QUANTITIES:
            ok = ok & F.coalesce(is_hex_quantity(t[q]), F.lit(False))
        return ok

    txs_ok = F.coalesce(F.forall(res["transactions"], tx_ok), F.lit(True))
    reason = (F.when(F.col("_e.error").isNotNull(),
                     F.concat(F.lit("rpc_error_"), F.col("_e.error.code").cast("string")))
              .when(res.isNotNull(), F.when(~(block_ok & txs_ok), F.lit("bad_quantity")))
              .when(~_is_object(F.col("reply_json")), F.lit("malformed"))
              .otherwise(F.lit("null_result")))
    return df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())


def chosen_ethereum_blocks(replies: DataFrame) -> DataFrame:
    """One block row (with its transactions) per requested number: the earliest usable reply."""
    return choose_ethereum_blocks(parse_ethereum_replies(replies))


def choose_ethereum_blocks(parsed: DataFrame) -> DataFrame:
    """One block row (with its transactions) per number from already parsed replies."""
    usable = parsed.where("usable")
    r = F.col("_e.result")
    rows = usable.select(
        "position", "requested_at", "reply_json",
        hex_to_long(r["number"]).alias("block_number"), r["hash"].alias("block_hash"),
        F.timestamp_seconds(hex_to_long(r["timestamp"])).alias("timestamp"),
        r["parentHash"].alias("parent_hash"), r["miner"].alias("miner"),
        hex_to_long(r["difficulty"]).alias("difficulty"),
        F.coalesce(hex_to_decimal_text(r["totalDifficulty"]), F.lit("0")).alias("total_difficulty"),
        hex_to_long(r["size"]).alias("size"), hex_to_long(r["gasLimit"]).alias("gas_limit"),
        hex_to_long(r["gasUsed"]).alias("gas_used"),
        F.coalesce(F.size(r["transactions"]), F.lit(0)).cast("long").alias("transaction_count"),
        r["transactions"].alias("transactions"))
    keep = ["block_number", "block_hash", "timestamp", "parent_hash", "miner", "difficulty",
            "total_difficulty", "size", "gas_limit", "gas_used", "transaction_count", "transactions"]
    best = _earliest(rows, "position", ["requested_at", "reply_json"], keep)
    return best.withColumn("collected_at", F.col("requested_at")).withColumn("source", F.lit("ethereum"))


def ethereum_blocks_from_replies(replies: DataFrame) -> DataFrame:
    """Landed Ethereum block rows; hex quantities decoded exactly."""
    return chosen_ethereum_blocks(replies).select(
        "block_number", "block_hash", "timestamp", "parent_hash", "miner", "difficulty",
        "total_difficulty", "size", "gas_limit", "gas_used", "transaction_count", "collected_at",
        "source")


def ethereum_transactions_from_replies(replies: DataFrame) -> DataFrame:
    """Every transaction of each chosen block (uncapped); 256-bit amounts as exact decimal text."""
    return ethereum_transactions_for_blocks(chosen_ethereum_blocks(replies))


def ethereum_transactions_for_blocks(blocks: DataFrame) -> DataFrame:
    """Transaction rows of chosen blocks that still carry their ``transactions`` array."""
    t = F.col("t")
    return (blocks.select("timestamp", "collected_at", "source", F.explode("transactions").alias("t"))
            .select(t["hash"].alias("tx_hash"), hex_to_long(t["blockNumber"]).alias("block_number"),
                    t["blockHash"].alias("block_hash"), t["from"].alias("from_address"),
                    F.coalesce(t["to"], F.lit("")).alias("to_address"),
                    hex_to_decimal_text(t["value"]).alias("value"),
                    hex_to_long(t["gas"]).alias("gas"),
                    hex_to_decimal_text(t["gasPrice"]).alias("gas_price"),
                    hex_to_long(t["nonce"]).alias("nonce"),
                    hex_to_long(t["transactionIndex"]).alias("transaction_index"),
                    "timestamp", "collected_at", "source"))


# ---------------------------------------------------------------- rejects

def bitcoin_block_rejects(replies: DataFrame, parsed: bool = False) -> DataFrame:
    """Unusable block replies with their reason (``parsed``: the input is already parsed)."""
    rows = replies if parsed else parse_bitcoin_block_replies(replies)
    return (rows.where(~F.col("usable"))
            .select(F.lit("bitcoin_block").alias("log"), F.col("position").cast("string").alias("item_id"),
                    "requested_at", "reason"))


def bitcoin_tx_rejects(tx_replies: DataFrame) -> DataFrame:
    """Unusable transaction replies with their reason."""
    return (parse_bitcoin_tx_replies(tx_replies).where(~F.col("usable"))
            .select(F.lit("bitcoin_transaction").alias("log"), F.col("txid").alias("item_id"),
                    "requested_at", "reason"))


def solana_block_rejects(replies: DataFrame, parsed: bool = False) -> DataFrame:
    """Unusable getBlock replies (malformed, RPC errors, null results) with their reason."""
    rows = replies if parsed else parse_solana_replies(replies)
    return (rows.where(~F.col("usable"))
            .select(F.lit("solana_block").alias("log"), F.col("position").cast("string").alias("item_id"),
                    "requested_at", "reason"))


def solana_element_rejects(elements: DataFrame) -> DataFrame:
    """Capped transaction elements whose meta is JSON null, as slot:index rejects."""
    return (elements.where("null_meta")
            .select(F.lit("solana_transaction").alias("log"),
                    F.concat_ws(":", F.col("slot").cast("string"), F.col("tx_index").cast("string"))
                    .alias("item_id"),
                    F.col("collected_at").alias("requested_at"), F.lit("null_meta").alias("reason")))


def ethereum_block_rejects(replies: DataFrame, parsed: bool = False) -> DataFrame:
    """Unusable Ethereum block replies with their reason."""
    rows = replies if parsed else parse_ethereum_replies(replies)
    return (rows.where(~F.col("usable"))
            .select(F.lit("ethereum_block").alias("log"), F.col("position").cast("string").alias("item_id"),
                    "requested_at", "reason"))


def rejected_replies(btc_blocks: DataFrame, btc_txs: DataFrame, sol_blocks: DataFrame) -> DataFrame:
    """Every reply (or capped Solana transaction) ingestion could not use, with its reason."""
    return (bitcoin_block_rejects(btc_blocks).unionByName(bitcoin_tx_rejects(btc_txs))
            .unionByName(solana_block_rejects(sol_blocks))
            .unionByName(solana_element_rejects(_capped_solana_elements(sol_blocks, SOLANA_TX_CAP))))


# ---------------------------------------------------------------- DuckDB statements

def _present(j: str, keys: list[str]) -> str:
    return " AND ".join(f"coalesce(json_type({j}, '$.{k}') <> 'NULL', false)" for k in keys)


_BTC_BLOCK_PARSED = """
  SELECT *, CASE WHEN json_valid(block_json) AND json_type(block_json) = 'OBJECT' THEN json(block_json) END AS j
  FROM btc_block_replies"""

_BTC_BLOCK_USABLE = f"""
  SELECT * FROM ({_BTC_BLOCK_PARSED}) WHERE http_status = 200 AND j IS NOT NULL AND {_present('j', R.BTC_BLOCK_KEYS)}"""

_BTC_BLOCK_CHOSEN = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY requested_at, block_json) AS rn
    FROM ({_BTC_BLOCK_USABLE})) WHERE rn = 1"""

BITCOIN_BLOCKS_FROM_REPLIES_SQL = f"""
SELECT position AS block_height, j->>'id' AS block_hash, to_timestamp((j->>'timestamp')::BIGINT) AS timestamp,
       j->>'previousblockhash' AS previous_block_hash, j->>'merkle_root' AS merkle_root,
       trunc((j->>'difficulty')::DOUBLE)::BIGINT AS difficulty, (j->>'nonce')::BIGINT AS nonce,
       (j->>'size')::BIGINT AS size, (j->>'weight')::BIGINT AS weight, (j->>'tx_count')::BIGINT AS transaction_count,
       requested_at AS collected_at, 'bitcoin' AS source
FROM ({_BTC_BLOCK_CHOSEN})
"""

_BTC_TX_PARSED = """
  SELECT *, CASE WHEN json_valid(tx_json) AND json_type(tx_json) = 'OBJECT' THEN json(tx_json) END AS j
  FROM btc_tx_replies"""

BITCOIN_TRANSACTIONS_FROM_REPLIES_SQL = f"""
WITH b AS ({_BTC_BLOCK_CHOSEN}),
l AS (SELECT position AS block_height, j->>'id' AS block_hash, to_timestamp((j->>'timestamp')::BIGINT) AS timestamp,
             unnest(CASE WHEN json_valid(txids_json) AND json_type(txids_json) = 'ARRAY'
                         THEN (txids_json::JSON->>'$[*]')[1:25] END) AS txid,
             generate_subscripts(CASE WHEN json_valid(txids_json) AND json_type(txids_json) = 'ARRAY'
                         THEN (txids_json::JSON->>'$[*]')[1:25] END, 1) - 1 AS tx_index
      FROM b),
u AS (SELECT * FROM ({_BTC_TX_PARSED}) WHERE http_status = 200 AND j IS NOT NULL AND {_present('j', R.BTC_TX_KEYS)}),
c AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY txid ORDER BY requested_at, tx_json) AS rn FROM u) WHERE rn = 1)
SELECT l.block_height, l.tx_index::INTEGER AS tx_index, c.j->>'txid' AS tx_hash, l.block_hash,
       (c.j->>'size')::BIGINT AS size, (c.j->>'weight')::BIGINT AS weight,
       coalesce((c.j->>'fee')::BIGINT, 0) AS fee, json_array_length(c.j, '$.vin')::BIGINT AS input_count,
       json_array_length(c.j, '$.vout')::BIGINT AS output_count, l.timestamp, c.requested_at AS collected_at,
       'bitcoin' AS source
FROM l JOIN c ON l.txid = c.txid
"""

_SOL_PARSED = """
  SELECT *, CASE WHEN json_valid(reply_json) AND json_type(reply_json) = 'OBJECT' THEN json(reply_json) END AS j
  FROM sol_block_replies"""

_SOL_CHOSEN = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY requested_at, reply_json) AS rn
    FROM ({_SOL_PARSED}) WHERE j IS NOT NULL AND json_type(j, '$.error') IS NULL
      AND json_type(j, '$.result') = 'OBJECT') WHERE rn = 1"""

SOLANA_BLOCKS_FROM_REPLIES_SQL = f"""
SELECT position AS slot, coalesce((j->>'$.result.blockHeight')::BIGINT, 0) AS block_height,
       coalesce(j->>'$.result.blockhash', '') AS block_hash,
       CASE WHEN (j->>'$.result.blockTime')::BIGINT > 0 THEN to_timestamp((j->>'$.result.blockTime')::BIGINT)
            ELSE requested_at END AS timestamp,
       coalesce((j->>'$.result.parentSlot')::BIGINT, 0) AS parent_slot,
       coalesce(j->>'$.result.previousBlockhash', '') AS previous_block_hash,
       coalesce(json_array_length(j, '$.result.transactions'), 0)::BIGINT AS transaction_count,
       requested_at AS collected_at, 'solana' AS source
FROM ({_SOL_CHOSEN})
"""

_SOL_ELEMENTS = f"""
  SELECT position AS slot, coalesce(j->>'$.result.blockhash', '') AS block_hash,
         CASE WHEN (j->>'$.result.blockTime')::BIGINT > 0 THEN to_timestamp((j->>'$.result.blockTime')::BIGINT)
              ELSE requested_at END AS timestamp,
         requested_at AS collected_at,
         unnest((j->'$.result.transactions[*]')[1:50]) AS e,
         generate_subscripts((j->'$.result.transactions[*]')[1:50], 1) - 1 AS tx_index
  FROM ({_SOL_CHOSEN})"""

SOLANA_TRANSACTIONS_FROM_REPLIES_SQL = f"""
SELECT slot, tx_index::INTEGER AS tx_index, coalesce(e->>'$.transaction.signatures[0]', '') AS signature, block_hash,
       coalesce((e->>'$.meta.fee')::BIGINT, 0) AS fee,
       CASE WHEN json_type(e, '$.meta') IS NULL OR coalesce(json_type(e, '$.meta.err'), 'NULL') = 'NULL'
            THEN 'success' ELSE 'failed' END AS status,
       timestamp, collected_at, 'solana' AS source
FROM ({_SOL_ELEMENTS}) WHERE coalesce(json_type(e, '$.meta'), '') <> 'NULL'
"""

FETCH_OUTCOMES_SQL = f"""
WITH g AS (SELECT DISTINCT position FROM ({_BTC_BLOCK_USABLE}))
SELECT r.position, count(*) AS attempts, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
       arg_max(http_status, (requested_at, attempt, http_status)) AS final_status,
       bool_or(g.position IS NOT NULL) AS got_block
FROM btc_block_replies r LEFT JOIN g ON g.position = r.position GROUP BY r.position
"""


def _first_missing_sql(j: str, keys: list[str]) -> str:
    whens = " ".join(f"WHEN NOT coalesce(json_type({j}, '$.{k}') <> 'NULL', false) THEN 'missing_{k}'" for k in keys)
    return f"CASE {whens} END"


REJECTED_REPLIES_SQL = f"""
SELECT 'bitcoin_block' AS log, CAST(position AS VARCHAR) AS item_id, requested_at,
       CASE WHEN http_status <> 200 THEN 'http_' || http_status WHEN j IS NULL THEN 'malformed'
            ELSE {_first_missing_sql('j', R.BTC_BLOCK_KEYS)} END AS reason
FROM ({_BTC_BLOCK_PARSED})
WHERE http_status <> 200 OR j IS NULL OR NOT ({_present('j', R.BTC_BLOCK_KEYS)})
UNION ALL
SELECT 'bitcoin_transaction', txid, requested_at,
       CASE WHEN http_status <> 200 THEN 'http_' || http_status WHEN j IS NULL THEN 'malformed'
            ELSE {_first_missing_sql('j', R.BTC_TX_KEYS)} END
FROM ({_BTC_TX_PARSED})
WHERE http_status <> 200 OR j IS NULL OR NOT ({_present('j', R.BTC_TX_KEYS)})
UNION ALL
SELECT 'solana_block', CAST(position AS VARCHAR), requested_at,
       CASE WHEN j IS NULL THEN 'malformed' WHEN json_type(j, '$.error') IS NOT NULL THEN 'rpc_error_' || (j->>'$.error.code')
            ELSE 'null_result' END
FROM ({_SOL_PARSED})
WHERE j IS NULL OR json_type(j, '$.error') IS NOT NULL OR coalesce(json_type(j, '$.result'), 'NULL') <> 'OBJECT'
UNION ALL
SELECT 'solana_transaction', slot || ':' || tx_index, collected_at, 'null_meta'
FROM ({_SOL_ELEMENTS}) WHERE json_type(e, '$.meta') = 'NULL'
"""
