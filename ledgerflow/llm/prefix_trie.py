"""The trie of all conversation beginnings, with totals for every subtree.

A node stands for one sequence of first turns; every conversation that starts with it
is a member. The totals are found by time-forward processing: nodes are sorted by
reverse level order (deepest first), and each one sends its totals to its parent through a
priority queue that spills to disk. Subtrees with few members form shards, each handled by one
task; the few nodes above them follow in a last pass over what the roots of the shards send.
"""

from __future__ import annotations

import heapq
import math
import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

#: A beginning is known by a polynomial over its turns' digests, modulo a prime of 127 bits.
PRIME = (1 << 127) - 1
BASE = 0x5851F42D4C957F2D14057B7EF767814F % PRIME
ROOT = bytes(16)
#: Messages that a queue keeps in memory; beyond that it spills sorted runs.
QUEUE_ROWS = 500_000
#: Bytes of joined ids that one row holds on the way to a digest.
CHUNK_CHARS = 1 << 16


class PrefixTrie(NamedTuple):
    """``nodes`` (one row per node, see :func:`prefix_trie`) and ``ends`` (key, conv_id): where each conversation ends."""
    nodes: DataFrame
    ends: DataFrame


def number(value: int) -> bytes:
    return value.to_bytes(16, "big")


def turn_steps(turns: DataFrame) -> DataFrame:
    """Every turn as a step to a node: conv_id, depth, key of the node, key of its parent, chars.

    Conversations are sorted in ranges of rows, so one conversation may span many tasks. Each
    range is hashed from zero; then what earlier ranges hold of its first conversation is added.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary")))
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "said"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, now, depth, state = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            depths, nodes, parents = [], [], []
            for conv, digest in zip(batch["conv_id"].to_pylist(), batch["said"].to_pylist()):
                if conv != now:
                    now, depth, state = conv, 0, 0
                parents.append(number(state))
                state = (state * BASE + int.from_bytes(digest, "big") + 1) % PRIME
                depth += 1
                depths.append(depth)
                nodes.append(number(state))
            yield pa.RecordBatch.from_arrays(
                [pa.array([run] * len(depths), pa.int32()), batch["conv_id"], pa.array(depths, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), batch["chars"]],
                ["run", "conv_id", "depth", "key", "parent", "chars"])

    path = scratch_path(spark, "conversation-steps")
    (turns.filter("conv_id is not null")
     .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), F.length(text).cast("long").alias("chars"))
     .repartitionByRange(*keys).sortWithinPartitions(*keys)
     .mapInArrow(scan, "run int, conv_id long, depth long, key binary, parent binary, chars long").write.parquet(path))
    steps = spark.read.parquet(path)

    # One row per range: its last conversation, and how far that one has come.
    ranges = steps.groupBy("run").agg(F.max(F.struct("conv_id", "depth", "key")).alias("last")).orderBy("run")
    before, conv, depth, state = {}, None, 0, 0
    for row in ranges.toLocalIterator():
        before[row.run] = (conv, depth, state)
        begun = (depth, state) if row.last.conv_id == conv else (0, 0)
        conv, depth = row.last.conv_id, begun[0] + row.last.depth
        state = (begun[1] * pow(BASE, row.last.depth, PRIME) + int.from_bytes(row.last.key, "big")) % PRIME

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name] for name in ("conv_id", "depth", "key", "parent", "chars")}
            convs, runs = batch["conv_id"].to_numpy(), batch["run"].to_numpy()
            split = [i for i, (run, conv) in enumerate(zip(runs.tolist(), convs.tolist())) if before[run][0] == conv]
            if split:
                values = {name: batch[name].to_pylist() for name in ("depth", "key", "parent")}
                for i in split:
                    _, depth, state = before[int(runs[i])]
                    local = values["depth"][i]
                    for name, turns_since in (("key", local), ("parent", local - 1)):
                        own = int.from_bytes(values[name][i], "big")
                        values[name][i] = number((state * pow(BASE, turns_since, PRIME) + own) % PRIME)
                    values["depth"][i] = depth + local
                columns |= {name: pa.array(v, batch[name].type) for name, v in values.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return steps.mapInArrow(carry, "conv_id long, depth long, key binary, parent binary, chars long")


class SpillingQueue:
    """A priority queue of tuples; beyond ``limit`` they move to sorted runs in unnamed files of the task."""

    def __init__(self, limit: int = QUEUE_ROWS):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for kept in sorted(self.heap):
                pickle.dump(kept, file)
            file.seek(0)
            self.heap = []
            self.advance(file)

    def advance(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def pop_up_to(self, order: tuple) -> Iterator[tuple]:
        """Remove and return all tuples that start with ``order`` or less."""
        while True:
            spilled = self.runs and (not self.heap or self.runs[0][0] < self.heap[0])
            first = self.runs[0][0] if spilled else self.heap[0] if self.heap else None
            if first is None or first[:len(order)] > order:
                return
            if spilled:
                file = heapq.heappop(self.runs)[2]
                self.advance(file)
            else:
                heapq.heappop(self.heap)
            yield first


TOTALS = "key binary, parent binary, shard binary, leaves long, saved long"


def send_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of nodes that come deepest first, each depth in order of the keys."""
    queue = SpillingQueue()
    for batch in batches:
        rows = {name: batch[name].to_pylist() for name in ("depth", "key", "parent", "leaves", "saved")}
        for i, (depth, key, parent) in enumerate(zip(rows["depth"], rows["key"], rows["parent"])):
            for *order, leaves, saved in queue.pop_up_to((-depth, key)):
                if order == [-depth, key]:
                    rows["leaves"][i] += leaves
                    rows["saved"][i] += saved
            if parent is not None:
                queue.push((1 - depth, parent, rows["leaves"][i], rows["saved"][i]))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["parent"], batch["shard"], pa.array(rows["leaves"], pa.int64()),
             pa.array(rows["saved"], pa.int64())], ["key", "parent", "shard", "leaves", "saved"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> PrefixTrie:
    """The trie over ``turns`` (conv_id, turn, role, text) of the ``conversations`` (conv_id).

    Turns are ordered by ``turn``, null first, and ties by a digest of role and text; null roles and texts
    count as empty, and repeated rows as further turns. Rows without a conv_id are left
    out. Conversations without turns are members of the root alone. Without conversations there is no node.

    A node has its ``key``, ``depth`` and ``conv_id`` (its smallest member: the node is the first ``depth``
    turns of that conversation), ``parent_conv_id``, ``n_convs`` members, ``n_children``, and for its subtree
    ``n_leaves`` (nodes without children) and ``saved_chars``: what storing every shared turn once saves.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "prefix-trie")
    turn_steps(turns).write.parquet(f"{path}/steps")
    steps = spark.read.parquet(f"{path}/steps")
    everyone = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("key"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("chars"), "conv_id", "n_convs")
    (steps.groupBy("key").agg(F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("chars").alias("chars"),
                              F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
     .unionByName(root).write.parquet(f"{path}/nodes"))
    nodes = spark.read.parquet(f"{path}/nodes")

    # With most = sqrt(steps), fewer than sqrt(steps) nodes have more members, whatever the conversations look like.
    most = math.isqrt(steps.count()) + 1
    top = nodes.filter((F.col("n_convs") > most) | (F.col("depth") == 0))
    top_keys = F.broadcast(top.select("key"))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    counted = nodes.join(children, "key", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        # A child with one member has one leaf below it and saves nothing; the others send their totals.
        "leaves": F.when(F.col("n_children").isNull(), 1).otherwise(F.col("alone")).cast("long"),
        "saved": (F.col("n_convs") - 1) * F.col("chars")})
    counted.write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")

    # The first node of each conversation below the top names the shard of all its further nodes.
    shards = (steps.join(top_keys.withColumnRenamed("key", "parent"), "parent", "left_semi")
              .join(top_keys, "key", "left_anti").select("conv_id", F.col("key").alias("shard")))
    columns = ["key", "parent", "shard", "depth", "leaves", "saved"]
    order = [F.desc("depth"), "key"]
    shared = counted.filter((F.col("n_convs") > 1) & (F.col("n_convs") <= most) & (F.col("depth") > 0))
    (shared.join(shards, "conv_id").select(*columns).repartition("shard").sortWithinPartitions(*order)
     .mapInArrow(send_totals, TOTALS).write.parquet(f"{path}/totals"))
    below = spark.read.parquet(f"{path}/totals")
    sent = below.filter("key = shard").groupBy(F.col("parent").alias("key")).agg(
        F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    above = (counted.join(top_keys, "key", "left_semi").join(sent, "key", "left")
             .withColumns({"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)),
                           "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0)), "shard": F.lit(ROOT)})
             .select(*columns).repartition(1).sortWithinPartitions(*order).mapInArrow(send_totals, TOTALS))
    totals = below.unionByName(above).select("key", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"))

    # A node of the top may have very many children, the others have at most ``most``.
    named = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named_top = F.broadcast(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    deeper = counted.join(top_keys.withColumnRenamed("key", "parent"), "parent", "left_anti")
    with_parent = (counted.join(named_top, "parent").unionByName(deeper.filter("depth > 0").join(named, "parent"))
                   .unionByName(counted.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))))
    finished = with_parent.join(totals, "key", "left").select(
        "key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_chars", F.lit(0)).cast("long").alias("saved_chars"))
    last = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    ends = everyone.join(last, "conv_id", "left").select(F.coalesce("key", F.lit(ROOT)).alias("key"), "conv_id")
    return PrefixTrie(finished, ends)


def digest_of_ids(rows: DataFrame, key: str, id_: str) -> DataFrame:
    """Per ``key`` the SHA-256 (``digest``, lower-case hex) of its ids in ascending order, joined by commas.

    Ids are joined in ranges first, so a key with very many ids costs its last task a few long rows.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.RecordBatch.from_pydict({"key": pa.array([now], pa.binary()), "first": pa.array([ids[0]], pa.int64()),
                                               "ids": [",".join(map(str, ids))]})
        now, ids, chunks = None, [], []
        for batch in batches:
            for k, i in zip(batch["key"].to_pylist(), batch["id"].to_pylist()):
                if ids and (k != now or len(ids) * 20 > CHUNK_CHARS):
                    chunks.append(row())
                    ids = []
                now = k
                ids.append(i)
            if chunks:
                yield pa.Table.from_batches(chunks).combine_chunks().to_batches()[0]
                chunks = []
        if ids:
            yield row()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        now, state, done = None, None, {"key": [], "digest": []}
        for batch in batches:
            for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if k == now:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done["key"].append(now)
                    done["digest"].append(state.hexdigest())
                now, state = k, sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array(done["key"], pa.binary()), "digest": pa.array(done["digest"], pa.string())})
            done = {"key": [], "digest": []}
        if state:
            yield pa.RecordBatch.from_pydict({"key": pa.array([now], pa.binary()), "digest": [state.hexdigest()]})

    ranges = rows.select(F.col(key).alias("key"), F.col(id_).cast("long").alias("id"))
    joined = ranges.repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInArrow(
        join, "key binary, first long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, f"{key} binary, digest string")


def described_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations)
    nobody: Column = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(digest_of_ids(trie.ends, "key", "conv_id"), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("digest", nobody).alias("ends_sha256"))
