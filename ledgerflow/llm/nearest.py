"""Approximate nearest neighbours by cross-polytope hashing.

A hash turns a unit vector by a pseudo-rotation (three rounds of random signs and
a fast Hadamard transform) and names the signed axis nearest to it. A query looks
into the buckets of several of its nearest axes in every table; all vectors found
there are ranked again by their exact distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 16
#: Share of the signed axes that a query looks up in each table.
PROBED = 0.05
#: Different candidates for each neighbour asked for that are ranked at least, so small tables are searched whole.
RANKED = 10
#: Vectors, and queries, that one task holds at once.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 8_192


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors, padded to a power of two, after the pseudo-rotation of one table."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out = out * sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= math.sqrt(size)
    return out


class PolytopeIndex:
    """Hash tables over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.tables = []
        for t in range(TABLES):
            turned = rotate(unit, t)
            axis = np.abs(turned).argmax(axis=1)
            code = 2 * axis + (turned[np.arange(len(turned)), axis] < 0)
            self.tables.append((np.argsort(code, kind="stable"),
                                np.searchsorted(np.sort(code), np.arange(2 * turned.shape[1] + 1))))

    def candidates(self, queries: np.ndarray, enough):
        """For each query the rows found in the probed buckets of all tables, ascending.

        Where ``enough(place of the query, rows)`` does not hold, the next nearest axes are probed too, twice as
        many each time, until it holds or every bucket has been read.
        """
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        turned = [rotate(unit, t) for t in range(TABLES)]
        codes = 2 * turned[0].shape[1]
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            count = math.ceil(PROBED * codes)
            while True:
                for (order, starts), axes in zip(self.tables, turned):
                    values = np.stack([axes[q], -axes[q]], axis=1).ravel()
                    for code in np.argpartition(-values, count - 1)[:count]:
                        found[order[starts[code]:starts[code + 1]]] = True
                rows = np.flatnonzero(found)
                if count == codes or enough(q, rows):
                    break
                count = min(2 * count, codes)
            yield rows


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Per query of a block its ``k`` nearest rows found there, all if there are fewer: query id, row id and distance."""
    def enough(q: int, rows: np.ndarray) -> bool:
        return len(rows) > RANKED * k and len(np.unique(ids[rows][ids[rows] != query_ids[q]])) >= RANKED * k

    index = PolytopeIndex(vectors)
    for query_id, query, rows in zip(query_ids, queries, index.candidates(queries, enough)):
        rows = rows[ids[rows] != query_id]
        distance = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
        order = np.lexsort((ids[rows], distance))
        _, first = np.unique(ids[rows][order], return_index=True)
        best = order[np.sort(first)[:k]]
        yield np.full(len(best), query_id), ids[rows][best], distance[best]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that has a direction: not null or zero, all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
                          & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of the ``queries`` (both: vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance of the
    original vectors in double precision; ties go to the smaller vec_id. A query never
    finds its own id, an id that occurs repeatedly is returned once (asked for repeatedly: once, by its least vector), and vectors are compared with those of
    equal length only. Vectors that are null, zero or not finite take no part.

    Vectors and queries are dealt into blocks of bounded size and every block of queries
    meets every block of vectors in a task of its own. A task returns ``k`` rows per
    query, however many vectors look alike.
    """
    rows = usable(vectors.select("vec_id", "embedding"))
    asked = usable(queries.select("vec_id", "embedding")).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, math.ceil(rows.count() / BLOCK_VECTORS))
    query_blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int, asks: bool) -> DataFrame:
        return df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                         F.size("embedding").alias("length"), F.lit(asks).alias("asks"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        matrix = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asks.any() and not asks.all():
            found += search_block(ids[~asks], matrix[~asks], ids[asks], matrix[asks], k)
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    cells = (dealt(rows, "block", blocks, "query_block", query_blocks, False)
             .unionByName(dealt(asked, "query_block", query_blocks, "block", blocks, True)))
    found = cells.groupBy("length", "block", "query_block").applyInArrow(
        search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
