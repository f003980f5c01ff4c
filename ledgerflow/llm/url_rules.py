"""Allow and block rules for URLs, matched by one sorted sweep.

A rule names a host and a path prefix; it fits the host, all its subdomains and
every path that starts with the prefix. Written with reversed labels
(``en.example.net`` becomes ``net.example.en.``), a rule host is a prefix of
every host it covers, so in sort order it opens an interval that holds exactly
those hosts, and intervals nest. The sweep walks hosts and rule hosts together
in sort order and keeps a stack of the rule hosts seen last, one per label
depth; those that are a prefix of the current host are still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.ordering import sorted_runs

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse, each followed by a dot; '' for the empty host, which covers all."""
    labels = F.reverse(F.split(host, r"\."))
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(labels, "."), F.lit(".")))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``urls`` (any columns, ``url`` among them) with host, path, rule and verdict.

    ``rules`` has host, path and verdict. The rule with the longest text
    (host and path together, then the longer host) wins; without one, ``rule`` is
    null and ``verdict`` is ``default``. A null URL or one without ``://`` has an
    empty host and path. Repeated rows are all judged; input columns named
    host, path, rule or verdict are replaced. Rules with a null field are skipped.

    Hosts are made distinct before the sweep, so a host with a third of all URLs
    is one row there; the path rules of one host travel as one array.
    """
    kept = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict", "host_key", "covering")]
    pages = (urls.select(*[F.col(f"`{c}`") for c in kept], url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
             .withColumn("host_key", host_key(F.col("host"))))
    rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                    "path", F.concat("host", "path").alias("rule"), "verdict")
    by_host = (rules.dropna(subset=["host", "path", "verdict"])
               .groupBy(host_key(F.translate("host", UPPER, LOWER)).alias("rule_key"))
               .agg(F.collect_set(rule).alias("rules")))
    covering = (open_rule_hosts(pages.select("host_key"), by_host.select("rule_key"))
                .join(by_host, "rule_key")
                .groupBy("host_key").agg(F.flatten(F.collect_list("rules")).alias("covering")))
    best = F.array_max(F.filter("covering", lambda r: F.startswith(F.col("path"), r["path"])))
    return (pages.join(covering, "host_key", "left").withColumn("best", best)
            .select(*[F.col(f"`{c}`") for c in kept], "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def open_rule_hosts(hosts: DataFrame, rule_hosts: DataFrame) -> DataFrame:
    """Per distinct ``host_key``, a row for every ``rule_key`` that is open there.

    The number of label depths is at most 127, as host names are short.
    """
    depth = F.size(F.split("rule_key", r"\.")) - 1
    depths = sorted(r[0] for r in rule_hosts.select(depth).distinct().collect())
    spark = hosts.sparkSession
    if not depths:
        return spark.createDataFrame([], "host_key string, rule_key string")
    events = (hosts.distinct().select(F.col("host_key").alias("key"), F.lit(None).cast("int").alias("depth"))
              .unionByName(rule_hosts.distinct().select(F.col("rule_key").alias("key"), depth.alias("depth")))
              .withColumn("is_host", F.col("depth").isNull()))
    runs = sorted_runs(events, ["key", "is_host"], "url-rule-sweep")

    def top(d: int) -> Column:
        """The rule host of depth ``d`` seen last: in sort order, the greatest so far."""
        return F.max(F.when(F.col("depth") == d, F.col("key")))

    stack = {d: f"open_{d}" for d in depths}
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = (runs.groupBy("run").agg(*[top(d).alias(c) for d, c in stack.items()])
               .select("run", *[F.max(c).over(earlier).alias(c) for c in stack.values()]))
    so_far = Window.partitionBy("run").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per run of the sort: small enough to broadcast at any input size.
    swept = runs.join(F.broadcast(carried), "run").select(
        "key", "is_host", F.array(*[F.coalesce(top(d).over(so_far), F.col(c)) for d, c in stack.items()]).alias("open"))
    return (swept.filter("is_host").select(F.col("key").alias("host_key"), F.explode("open").alias("rule_key"))
            .filter(F.startswith("host_key", "rule_key")))
