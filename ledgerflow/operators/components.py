"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a``, ``b``: of one ordered type) its ``root``, the smallest node it is connected with.

    Alternates two steps until nothing changes: every node passes the smallest
    node next to it on to its larger neighbours, then to its smaller ones. A
    path of n nodes needs about log n rounds. Neighbourhoods are reduced to their minimum
    before the shuffle, so a node with very many links is no bottleneck, and each
    round is a checkpoint in the shared folder. Nodes without links are left out.
    """
    checkpoint_root(links.sparkSession)

    def hang(edges: DataFrame, upper: bool) -> DataFrame:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upper else edges
        least = ends.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("at"), F.least("at", "m").alias("m"))
        moved = ends.join(least, ends["a"] == least["at"])
        if upper:
            moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                   F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                 .alias("e")).select("e.*")
        return moved.filter("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state, now = None, ()
    while state != now:
        edges = hang(hang(edges, upper=True), upper=False).checkpoint()
        # Two sums tell whether the set of edges has changed.
        state, now = now, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
