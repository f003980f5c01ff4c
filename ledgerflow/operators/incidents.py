"""Failures of collection: incidents, types of errors, and the health of the endpoints asked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import round_even

WHITE_SPACE = " \t\n\r\f\v"


def failure_incidents(metrics: DataFrame) -> DataFrame:
    """Runs of consecutive failed cycles of a source, with their recovery.

    A cycle is a distinct metric_time of a source; it failed if any of its rows counts an error. Runs are
    found day by day and joined at midnight through one row per source and day, so no task holds a source's whole history.
    """
    failed = F.col("error_count") > 0
    cycles = metrics.groupBy("source", "metric_time").agg(
        F.bool_or(failed).alias("failed"), F.max(F.when(failed, F.col("error_message"))).alias("message")).withColumn(
            "day", F.to_date("metric_time"))
    in_day = Window.partitionBy("source", "day").orderBy("metric_time")
    days = Window.partitionBy("source").orderBy("day")
    borders = cycles.groupBy("source", "day").agg(F.max_by("failed", "metric_time").alias("last"), F.min("metric_time").alias("first")).select(
        "source", "day", F.lag("last").over(days).alias("before"), F.lead("first").over(days).alias("after"))
    told = cycles.select("*", F.lag("failed").over(in_day).alias("previous"), F.lead("metric_time").over(in_day).alias("next")).filter("failed")
    told = told.join(borders, ["source", "day"]).select(
        "source", "day", "metric_time", "message", F.coalesce("next", "after").alias("next"),
        F.when(~F.coalesce("previous", "before", F.lit(False)), F.col("metric_time")).alias("start"))
    # The latest start so far names the incident; on days that begin with one it lies on an earlier day.
    earlier = told.groupBy("source", "day").agg(F.max("start").alias("start")).select(
        "source", "day", F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("running"))
    named = told.withColumn("start", F.max("start").over(in_day)).join(earlier, ["source", "day"])
    return named.groupBy("source", F.coalesce("start", "running").alias("first_failed")).agg(
        F.max("metric_time").alias("last_failed"), F.count("*").alias("cycles"), F.max_by("next", "metric_time").alias("recovered_at"),
        F.max_by("message", "metric_time").alias("last_message"))


FAILURE_INCIDENTS_SQL = """
WITH cycles AS (
  SELECT source, metric_time, bool_or(error_count > 0) AS failed,
         max(CASE WHEN error_count > 0 THEN error_message END) AS message
  FROM collection_metrics GROUP BY ALL),
numbered AS (
  SELECT *, lead(metric_time) OVER w AS next,
         row_number() OVER w - row_number() OVER (PARTITION BY source, failed ORDER BY metric_time) AS run
  FROM cycles WINDOW w AS (PARTITION BY source ORDER BY metric_time))
SELECT source, min(metric_time) AS first_failed, max(metric_time) AS last_failed, count(*) AS cycles,
       arg_max_null(next, metric_time) AS recovered_at, arg_max(message, metric_time) AS last_message
FROM numbered WHERE failed GROUP BY source, run
"""


def error_type(message: Column) -> Column:
    """What the last line that isn't blank says before its first ``:`` or ``(``; '' for a blank message."""
    line = F.substring_index(F.rtrim(message, F.lit(WHITE_SPACE)), "\n", -1)
    return F.trim(F.substring_index(F.substring_index(line, ":", 1), "(", 1), F.lit(WHITE_SPACE))


def error_types(metrics: DataFrame) -> DataFrame:
    """Per source and day: in how many cycles each type of error occurred, and their share of all cycles in percent."""
    seen = metrics.select("source", "metric_time", F.to_date("metric_time").alias("day"),
                          F.when(F.col("error_count") > 0, error_type(F.col("error_message"))).alias("error_type")).distinct()
    cycles = seen.select("source", "day", "metric_time").distinct().groupBy("source", "day").agg(F.count("*").alias("all_cycles"))
    return (seen.filter("error_type is not null").groupBy("source", "day", "error_type").agg(F.count("*").alias("cycles"))
            .join(cycles, ["source", "day"]).select("source", "day", "error_type", "cycles",
                                                    round_even(100 * F.col("cycles") / F.col("all_cycles"), 2).alias("error_pct")))


ERROR_TYPES_SQL = r"""
WITH seen AS (
  SELECT DISTINCT source, metric_time, CAST(metric_time AS DATE) AS day,
         CASE WHEN error_count > 0 THEN
           trim(regexp_extract(split_part(rtrim(error_message, E' \t\n\r\f\v'), E'\n', -1), '^[^:(]*'), E' \t\n\r\f\v') END AS error_type
  FROM collection_metrics),
cycles AS (SELECT source, day, count(DISTINCT metric_time) AS n FROM seen GROUP BY ALL)
SELECT source, day, error_type, count(*) AS cycles, round_even(100 * count(*) / any_value(n), 2) AS error_pct
FROM seen JOIN cycles USING (source, day) WHERE error_type IS NOT NULL GROUP BY source, day, error_type
"""

#: Errors of JSON-RPC endpoints that say a block is not there: not available (yet), and skipped.
NOT_THERE = (-32004, -32007)


def endpoint_health(btc_blocks: DataFrame, btc_transactions: DataFrame, sol_blocks: DataFrame, eth_blocks: DataFrame) -> DataFrame:
    """Per endpoint and UTC day: requests, and how many were answered, rate limited, not available or failed.

    Every logged request counts in the first class that fits, in the order limited, not available, answered.
    """
    def http(log: DataFrame, name: str, body: str) -> DataFrame:
        status = F.col("http_status")
        return log.select(F.lit(name).alias("endpoint"), "requested_at", (status == 429).alias("limited"), (status == 404).alias("absent"),
                          ((status == 200) & F.json_object_keys(body).isNotNull()).alias("answered"))

    def rpc(log: DataFrame, name: str) -> DataFrame:
        reply = log.select("requested_at", F.inline(F.array(F.struct(F.try_parse_json("reply_json").alias("r")))))
        code = F.try_variant_get("r", "$.error.code", "long")
        error, result = (F.try_variant_get("r", f"$.{key}", "variant") for key in ("error", "result"))
        no_error = error.isNull() | F.is_variant_null(error)
        return reply.select(F.lit(name).alias("endpoint"), "requested_at", (code == 429).alias("limited"),
                            (F.coalesce(code.isin(*NOT_THERE), F.lit(False)) | (F.is_variant_null(result) & no_error)).alias("absent"),
                            F.try_variant_get("r", "$.result", "map<string, variant>").isNotNull().alias("answered"))

    logs = reduce(DataFrame.unionByName, [
        http(btc_blocks, "bitcoin_block", "block_json"), http(btc_transactions, "bitcoin_transaction", "tx_json"),
        rpc(sol_blocks, "solana_block"), rpc(eth_blocks, "ethereum_block")])
    kind = F.when(F.col("limited"), "limited").when(F.col("absent"), "absent").when(F.col("answered"), "answered").otherwise("failed")
    counts = logs.select("endpoint", F.to_date("requested_at").alias("day"), kind.alias("kind")).groupBy("endpoint", "day").agg(
        F.count("*").alias("requests"), *[F.count_if(F.col("kind") == k).alias(name) for k, name in (
            ("answered", "answered"), ("limited", "rate_limited"), ("absent", "not_available"), ("failed", "failed"))])
    return counts.withColumn("failed_pct", round_even(100 * (F.col("rate_limited") + F.col("failed")) / F.col("requests"), 2))


ENDPOINT_HEALTH_SQL = """
WITH logs AS (
  SELECT 'bitcoin_block' AS endpoint, requested_at, http_status AS status, block_json AS body FROM btc_block_replies
  UNION ALL SELECT 'bitcoin_transaction', requested_at, http_status, tx_json FROM btc_tx_replies
  UNION ALL SELECT 'solana_block', requested_at, NULL, reply_json FROM sol_block_replies
  UNION ALL SELECT 'ethereum_block', requested_at, NULL, reply_json FROM eth_block_replies),
parsed AS (SELECT endpoint, requested_at, status, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM logs),
told AS (SELECT *, TRY_CAST(j->>'$.error.code' AS BIGINT) AS code, coalesce(json_type(j, '$.error'), 'NULL') = 'NULL' AS fine FROM parsed),
kinds AS (
  SELECT endpoint, CAST(requested_at AS DATE) AS day, CASE
    WHEN coalesce(status, code) = 429 THEN 'limited'
    WHEN status = 404 OR (status IS NULL AND (code IN (-32004, -32007) OR (json_type(j, '$.result') = 'NULL' AND fine))) THEN 'absent'
    WHEN (status = 200 AND json_type(j) = 'OBJECT') OR (status IS NULL AND json_type(j, '$.result') = 'OBJECT') THEN 'answered'
    ELSE 'failed' END AS kind
  FROM told)
SELECT endpoint, day, count(*) AS requests, count_if(kind = 'answered') AS answered, count_if(kind = 'limited') AS rate_limited,
       count_if(kind = 'absent') AS not_available, count_if(kind = 'failed') AS failed,
       round_even(100 * count_if(kind IN ('limited', 'failed')) / count(*), 2) AS failed_pct
FROM kinds GROUP BY endpoint, day
"""
