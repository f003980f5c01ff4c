"""Who sent, received and holds what: flows of Ethereum addresses and wallets of Bitcoin addresses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import connected_components

# Amounts of up to 80 digits are summed in parts of 8 digits; a part's sum fits a long for 90 billion rows.
PART_DIGITS, PARTS = 8, 10

BTC_FLOWS = ("vin array<struct<txid: string, vout: long, prevout: struct<scriptpubkey_address: string>>>, "
             "vout array<struct<scriptpubkey_address: string, value: long>>")


def amount_parts(text: Column) -> list[Column]:
    """The parts of a decimal text as longs, the least first; all 0 for anything but 1 to 80 digits."""
    digits = F.when(text.rlike(r"^0*[0-9]{1,80}\z"), F.lpad(F.ltrim(text, F.lit("0")), PART_DIGITS * PARTS, "0"))
    return [F.coalesce(F.substring(digits, PART_DIGITS * (PARTS - 1 - i) + 1, PART_DIGITS).cast("long"), F.lit(0).cast("long"))
            for i in range(PARTS)]


def text_of_parts(sums: list[Column]) -> Column:
    """Summed parts as one decimal text without leading zeros; what exceeds a part is carried into the next."""
    base = 10 ** PART_DIGITS
    start = F.struct(F.lit(0).cast("long").alias("over"), F.lit("").alias("text"))
    done = F.aggregate(
        F.array(*sums), start,
        lambda acc, part: F.struct(
            F.call_function("div", acc["over"] + part, F.lit(base).cast("long")).alias("over"),
            F.concat(F.lpad(((acc["over"] + part) % base).cast("string"), PART_DIGITS, "0"), acc["text"]).alias("text")))
    text = F.ltrim(F.concat(done["over"].cast("string"), done["text"]), F.lit("0"))
    return F.when(text == "", F.lit("0")).otherwise(text)


def address_flows(transactions: DataFrame) -> DataFrame:
    """Per Ethereum address: transactions sent and received, and their exact sums in wei as decimal text.

    Addresses are lower-cased. Rows alike in tx_hash, addresses and value are one transaction. The empty
    address of contract creations gives no row. A value that is no number of up to 80 digits adds 0. Each side of a
    transaction becomes a row, which sums combine before the shuffle, so a contract that receives
    a large share of all transactions is no bottleneck.
    """
    unique = transactions.select("tx_hash", F.lower("from_address").alias("sender"), F.lower("to_address").alias("receiver"),
                                 "value").distinct()
    sides = unique.select("value", F.explode(F.array(
        F.struct(F.col("sender").alias("address"), F.lit(True).alias("sends")),
        F.struct(F.col("receiver").alias("address"), F.lit(False).alias("sends")))).alias("side")).select(
            "side.*", F.array(*amount_parts(F.col("value"))).alias("parts")).filter("address != ''")
    sums = {f"{name}_{i}": F.sum(F.when(F.col("sends") == sends, F.col("parts")[i]).otherwise(0))
            for name, sends in (("sent", True), ("received", False)) for i in range(PARTS)}
    totals = sides.groupBy("address").agg(F.count_if("sends").alias("sent"), F.count_if(~F.col("sends")).alias("received"),
                                          *[c.alias(name) for name, c in sums.items()])
    return totals.select("address", "sent", "received", *[
        text_of_parts([F.col(f"{name}_{i}") for i in range(PARTS)]).alias(f"{name}_wei") for name in ("sent", "received")])


def bitcoin_flows(tx_replies: DataFrame) -> DataFrame:
    """One row per txid with its inputs and outputs (txid, vin, vout), from its earliest usable reply."""
    parsed = (tx_replies.filter("http_status = 200").select("txid", "requested_at", "tx_json", F.inline(F.array(F.struct(
        F.from_json("tx_json", BTC_FLOWS).alias("tx"))))).filter("tx.vin is not null and tx.vout is not null"))
    chosen = parsed.groupBy("txid").agg(F.min(F.struct("requested_at", "tx_json", "tx")).alias("least"))
    return chosen.select("txid", "least.tx.*")


def bitcoin_wallets(tx_replies: DataFrame) -> DataFrame:
    """Wallets: Bitcoin addresses that spend together, with what they received and still hold, in satoshi.

    Addresses among the inputs of one transaction belong to one owner, as do those linked through a chain of such
    transactions. Every other address is a wallet of its own. ``wallet`` is its least address. Outputs are summed by
    address before they are joined with the wallets, so a busy address costs one row.
    """
    transactions = bitcoin_flows(tx_replies)
    spent = transactions.select(F.explode("vin").alias("i")).select(F.col("i.txid").alias("txid"), F.col("i.vout").alias("place")).distinct()
    outputs = transactions.select("txid", F.posexplode("vout").alias("place", "o")).select(
        "txid", F.col("place").cast("long").alias("place"), F.col("o.scriptpubkey_address").alias("address"),
        F.coalesce("o.value", F.lit(0)).alias("value")).filter("address != ''")
    inputs = F.array_distinct(F.filter(F.transform("vin", lambda i: i["prevout"]["scriptpubkey_address"]), lambda a: a != ""))
    together = transactions.select(inputs.alias("addresses")).filter(F.size("addresses") > 0)
    held = outputs.join(spent.withColumn("is_spent", F.lit(True)), ["txid", "place"], "left")
    seen = [held.select("address", F.col("value").alias("received"), F.when(F.col("is_spent"), 0).otherwise(F.col("value")).alias("unspent")),
            together.select(F.explode("addresses").alias("address"), F.lit(0).alias("received"), F.lit(0).alias("unspent"))]
    totals = reduce(DataFrame.unionByName, seen).groupBy("address").agg(F.sum("received").alias("received"), F.sum("unspent").alias("unspent"))
    links = together.select(F.array_min("addresses").alias("a"), F.explode("addresses").alias("b"))
    owners = connected_components(links).select(F.col("node").alias("address"), "root")
    return (totals.join(owners, "address", "left").groupBy(F.coalesce("root", "address").alias("wallet"))
            .agg(F.count("*").alias("addresses"), F.sum("received").alias("received"), F.sum("unspent").alias("unspent")))
