"""Sharding along a Hilbert curve over several metadata columns.

Rows that are close in all dimensions at once get close curve positions, so a
shard covers a small box of the metadata space and readers that filter on any of
the dimensions can skip most files by their min/max statistics.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.ordering import ranked

#: Characters of a text column that take part in its order.
STRING_HEAD = 256


def curve_steps(dimensions: int) -> list[int]:
    """One step of the curve: for each state and corner of a cell, the next state and the corner's rank.

    A state is the corner where the curve enters a cell and the axis along which it
    leaves; entry ``state << n | corner`` holds ``next_state << n | rank``.
    """
    n, mask = dimensions, (1 << dimensions) - 1

    def turn(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & mask

    def gray(x: int) -> int:
        return x ^ (x >> 1)

    rank_of = {gray(i): i for i in range(1 << n)}
    steps = [0] * (n << (2 * n))
    for entry in range(1 << n):
        for axis in range(n):
            for corner in range(1 << n):
                rank = rank_of[turn(corner ^ entry, n - axis - 1)]
                first = gray(2 * ((rank - 1) // 2)) if rank else 0
                odd = rank if rank % 2 else rank - 1
                along = ((odd ^ (odd + 1)).bit_length() - 1) % n if rank else 0
                state = (entry ^ turn(first, axis + 1)) * n + (axis + along + 1) % n
                steps[((entry * n + axis) << n) | corner] = state << n | rank
    return steps


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the curve of a cell given by ``bits``-bit coordinates."""
    n = len(cells)
    table = F.array(*[F.lit(v) for v in curve_steps(n)])

    def corner(level: int) -> Column:
        parts = [F.shiftleft(F.shiftright(c, level).bitwiseAND(1), d) for d, c in enumerate(cells)]
        return sum(parts[1:], parts[0])

    def step(acc: Column, at: Column) -> Column:
        found = F.element_at(table, F.shiftleft(acc["state"], n) + at + 1)
        return F.struct(F.shiftright(found, n).alias("state"),
                        (F.shiftleft(acc["index"], n) + found.bitwiseAND((1 << n) - 1)).alias("index"))

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*[corner(b) for b in reversed(range(bits))]), start, step)["index"]


def with_cells(df: DataFrame, numbers: list[str], bits: int) -> DataFrame:
    """``df`` with each of the ``numbers`` replaced by its cell of ``bits`` bits, cut at its quantiles over all rows.

    Nulls fall in cell 0. Only the quantiles (``2 ** bits - 1`` a column) reach the driver.
    """
    parts = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(c, parts, 1 << (bits + 6)).alias(c) for c in numbers]).first()

    def cell(c: str) -> Column:
        if not cuts[c]:
            return F.lit(0)
        below = F.filter(F.array(*[F.lit(v) for v in cuts[c]]), lambda cut: cut < F.col(c))
        return F.when(F.col(c).isNull(), 0).otherwise(F.size(below))

    return df.withColumns({c: cell(c) for c in numbers})


def as_numbers(df: DataFrame, dimensions: list[str]) -> dict[str, Column]:
    """Each dimension as a number in the dimension's own order.

    Text is ordered by the six bytes that follow the prefix all its values share.
    """
    texts = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    shared = {}
    if texts:
        ends = df.agg(*[f(F.left(F.col(f"`{d}`"), F.lit(STRING_HEAD))).alias(f"{k}_{i}")
                        for i, d in enumerate(texts) for k, f in (("low", F.min), ("high", F.max))]).first()
        for i, d in enumerate(texts):
            shared[d] = len(os.path.commonprefix([(ends[f"{k}_{i}"] or "").encode() for k in ("low", "high")]))

    def number(d: str) -> Column:
        if d in shared:
            tail = F.hex(F.substring(F.col(f"`{d}`").cast("binary"), shared[d] + 1, 6))
            return F.conv(F.rpad(tail, 12, "0"), 16, 10).cast("double")
        if isinstance(df.schema[d].dataType, T.DateType):
            return F.unix_date(f"`{d}`").cast("double")
        return F.col(f"`{d}`").cast("double")

    return {f"dimension_{i}": number(d) for i, d in enumerate(dimensions)}


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """All ``rows`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    Rows are sorted by their Hilbert index over ``dimensions`` (then by ``ties``)
    and the sorted sequence is cut into ``shards`` runs whose row counts differ by
    at most one. Every row gets a place: nulls fall in the first cell, repeated rows
    count each, an empty table gives an empty result, and with fewer rows than
    shards some shards stay empty. Input columns named shard or slot are replaced.

    Whole rows are shuffled once and stored sorted in the shared scratch folder;
    ``ties`` (for instance an id) let the sort split any number of equal metadata rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    numbers = as_numbers(rows, dimensions)
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         F.struct(*[F.col(f"`{c}`") for c in ties]).alias("tie"),
                         *[n.alias(c) for c, n in numbers.items()])
    curve = hilbert_index([F.col(c) for c in numbers], bits)
    keyed = with_cells(packed, list(numbers), bits).withColumn("curve", curve).drop(*numbers)
    placed = ranked(keyed, ["curve", "tie"], "hilbert-shards")
    shard = F.expr(f"position * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("position") - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``hilbert_shards`` as one folder per shard, in slot order.

    The rows are stored in curve order already, so no shuffle is needed.
    """
    sharded.write.partitionBy("shard").parquet(path)
