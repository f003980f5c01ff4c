"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within the radius are found without a miss: every bit position gets
a non-zero binary vector of ``radius + 1`` digits, and each non-zero vector ``v``
makes one table, keyed by the bits whose vectors have odd overlap with ``v``.
Whichever ``radius`` positions two fingerprints differ in, some ``v`` overlaps all of
their vectors evenly, so the two agree on that table's key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.operators.components import connected_components
from ledgerflow.session import bound_batches, scratch_path

HASH_SEED = 42
#: Members of one table key that are compared at once; larger groups are compared block by block.
BLOCK = 512
#: Hashes whose bits are counted at once.
CHUNK = 1 << 16


def fingerprint(text: bytes, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed number; 0 without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a bit is set if
    it is set in over half of the shingles' hashes, repeats included.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(words_per_shingle, len(words))))))
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        octets = hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(words_per_shingle: int):
    """A column function: text to its fingerprint; null counts as empty."""
    @arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words_per_shingle) for t in texts.cast(pa.binary())], pa.int64())

    return run


def covering_masks(radius: int) -> list[int]:
    """One mask per table, as signed 64-bit numbers."""
    vectors = range(1, 2 << radius)
    masks = [sum(1 << i for i in range(64) if (vectors[i % len(vectors)] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_groups(prints: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each print the first member of its group that it is connected with, over steps of ``radius`` bits.

    ``groups`` is sorted. Prints are compared with those 1, 2, 3, ... places further in
    the same group, whole columns at a time.
    """
    root = np.arange(len(prints))
    at = np.arange(len(prints))
    for step in range(1, len(prints)):
        at = at[at + step < len(prints)]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= radius]
        low, high = root[near], root[near + step]
        while (apart := low != high).any():
            near, low, high = near[apart], low[apart], high[apart]
            np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
            while (root[root] != root).any():
                root = root[root]
            low, high = root[near], root[near + step]
    return root


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values within ``radius`` bits of each other.

    Within a table key only a tree of links per connected group is returned, not all
    its pairs. A key with more than ``BLOCK`` members is split into blocks, and every two
    blocks are compared in a group of their own, so no task holds more than two blocks.
    """
    keys = F.array(*[F.struct(F.lit(k).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for k, m in enumerate(covering_masks(radius))])
    members = prints.select("print", F.explode(keys).alias("k")).select("print", "k.*")
    shared = members.groupBy("table", "key").count().filter("count > 1")
    cells = (members.join(shared, ["table", "key"])
             .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
             .withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "print"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain_end(batches):
            rows = None if batch is None else np.stack([c.to_numpy() for c in batch.columns], axis=1)
            if held is not None and rows is not None:
                rows = np.concatenate([held, rows])
            ready = held if rows is None else rows
            if ready is None or not len(ready):
                continue
            new = np.any(ready[1:, :4] != ready[:-1, :4], axis=1)
            groups = np.concatenate([[0], np.cumsum(new)])
            # The last group may go on in the next batch.
            cut = len(ready) if rows is None else int(np.searchsorted(groups, groups[-1]))
            held = ready[cut:]
            root = link_groups(ready[:cut, 4], groups[:cut], radius)
            linked = np.flatnonzero(root != np.arange(cut))
            yield pa.RecordBatch.from_arrays([pa.array(ready[linked, 4]), pa.array(ready[root[linked], 4])], ["a", "b"])

    where = ["table", "key", "low", "high"]
    return (cells.repartition(*where).sortWithinPartitions(*where)
            .select(*[F.col(c).cast("long") for c in where], "print")
            .mapInArrow(link, "a long, b long").distinct())


def chain_end(batches: Iterator) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, print and component_id.

    Texts are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable over links, the own one included.
    Null and empty texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are one node from the start, so exact copies cost nothing further.
    Repeated doc_ids are kept; null ids never name a component unless all its ids are null.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    path = scratch_path(spark, "fingerprints")
    docs.select("doc_id", fingerprints(words_per_shingle)("text").alias("print")).write.parquet(path)
    printed = spark.read.parquet(path)
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes.select("print"), radius))
    rooted = (nodes.join(roots, nodes["print"] == roots["node"], "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (printed.join(rooted.join(named, "root").select("print", "component_id"), "print")
            .select("doc_id", "print", "component_id"))
