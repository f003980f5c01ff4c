"""Groups of spelling variants among the words of a collection.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
They are found exactly with a trie-node pair dictionary: the nodes of the trie of all words
and of the trie of all reversed words are numbered, so the pair (node of the letters before a
place, node of the letters after it) names a word that skips the letter there. Words that meet
at a pair differ in that letter alone, or one of them lacks it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root, scratch_path

#: Letters of words: Latin ones of the first two Unicode blocks.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Different words that a task counts before it passes them on.
MOST_WORDS = 500_000
#: The partition of a node number lies above this bit.
RUN_BITS = 40


def count_words(docs: DataFrame, at_least: int, letters: int) -> DataFrame:
    """Words of ``docs`` (text) with ``letters`` letters or more that occur ``at_least`` times: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()

        def rows() -> pa.RecordBatch:
            kept = {w: n for w, n in words.items() if len(w) >= letters}
            words.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in batch["text"]:
                words.update(RUN.findall(text.as_py() or ""))
                if len(words) > MOST_WORDS:
                    yield rows()
        yield rows()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= at_least))


def common_start(a: str, b: str) -> int:
    """How many first letters two words share."""
    if a == b:
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def numbered_nodes(words: DataFrame, name: str) -> tuple[DataFrame, dict[int, int]]:
    """Number the nodes of the trie of ``words`` (word: distinct strings).

    Returns the words with ``nodes``, the numbers of their 0, 1, 2, ... first letters. The words are sorted in
    ranges and each range numbers its nodes in order, so a word's last number grows with the word's place.
    Nodes that span a border between ranges get several numbers; the dictionary gives the valid one. It holds
    no more than the letters that the last word of each range shares with the first word of the next.
    """
    spark = words.sparkSession

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId()
        node, before, path = run << RUN_BITS, "", [0]
        for batch in batches:
            found = []
            for word in batch["word"].to_pylist():
                shared = common_start(before, word)
                new = len(word) - shared
                path = path[:shared + 1] + list(range(node + 1, node + new + 1))
                before, node = word, node + new
                found.append(path)
            yield pa.RecordBatch.from_arrays([pa.array([run] * len(found), pa.int32()), batch["word"],
                                              pa.array(found, pa.list_(pa.int64()))], ["run", "word", "nodes"])

    path = scratch_path(spark, name)
    (words.select("word").repartitionByRange("word").sortWithinPartitions("word")
     .mapInArrow(scan, "run int, word string, nodes array<long>").write.parquet(path))
    numbered = spark.read.parquet(path)
    ends = numbered.groupBy("run").agg(F.min(F.struct("word", "nodes")).alias("first"), F.max(F.struct("word", "nodes")).alias("last"))
    valid, last = {}, None
    for row in ends.orderBy("run").toLocalIterator():
        if last:
            for i in range(1, common_start(last.word, row.first.word) + 1):
                valid[row.first.nodes[i]] = valid.get(last.nodes[i], last.nodes[i])
        last = row.last
    return numbered.select("word", "nodes"), valid


#: A word at a pair of nodes: whole, or without a letter; ``shortened`` marks the first of equal letters.
PAIRS = "before long, after long, id long, n long, whole boolean, shortened boolean"


def node_pairs(words: DataFrame, ahead: dict[int, int], back: dict[int, int]) -> DataFrame:
    """All pairs of nodes of ``words`` (word, n, nodes, back_nodes), one row for each place of each word."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n, nodes, behind in zip(*(batch[c].to_pylist() for c in ("word", "n", "nodes", "back_nodes"))):
                own, size = nodes[-1], len(word)
                starts = [ahead.get(x, x) for x in nodes]
                ends = [back.get(x, x) for x in reversed(behind)]
                rows += [(starts[i], ends[i], own, n, True, False) for i in range(size + 1)]
                rows += [(starts[i], ends[i + 1], own, n, False, not i or word[i] != word[i - 1]) for i in range(size)]
                if len(rows) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = [part.split()[0] for part in PAIRS.split(", ")]
    return words.mapInArrow(split, PAIRS)


def near_words(pairs: DataFrame) -> DataFrame:
    """For every word with a near one: id, how many there are (``n_near``), and the most frequent (``near_id``, ``near_n``).

    A pair holds one whole word and one word a letter of the alphabet at most, so its list stays short.
    """
    met = pairs.groupBy("before", "after").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rare"), "id", "whole", "shortened"))).alias("words")).filter(
        F.size("words") > 1).select("words", F.explode("words").alias("w"))
    near = F.filter("words", lambda o: (o["id"] != F.col("w.id")) & (
        (~o["whole"] & ~F.col("w.whole")) | (o["whole"] & F.col("w.shortened")) | (F.col("w.whole") & o["shortened"])))
    return (met.select("w.id", near.alias("near")).filter(F.size("near") > 0).groupBy("id")
            .agg(F.sum(F.size("near")).alias("n_near"), F.min(F.col("near")[0]).alias("best"))
            .select("id", "n_near", F.col("best.id").alias("near_id"), (-F.col("best.rare")).alias("near_n")))


def follow(links: DataFrame) -> DataFrame:
    """The last node (``root``) that the ``links`` (id, form) lead to from each ``id``; they must not form a ring.

    Every round doubles the steps taken and is a checkpoint in the shared folder.
    """
    checkpoint_root(links.sparkSession)
    reached = links.select("id", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.drop("moved")
        if further.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, letters: int = 6, at_least: int = 5, factor: int = 5) -> DataFrame:
    """Group the words of ``docs`` (text) with their spelling variants.

    Words are runs of Latin letters, with A-Z in lower case, of at least ``letters`` letters and ``at_least``
    occurrences. A word's ``form`` is its most frequent near word (of equals the first in code-point
    order) if that occurs ``factor`` times as often or more, else null. ``root`` is where following
    the forms ends, the word itself without one.

    Returns one row per word: word, form, root, n, n_near (near words), form_n. Null texts count as empty; no words give no rows.
    """
    if at_least < 1 or factor < 2:
        raise ValueError("at_least must be 1 or more and factor 2 or more, so that no two words are each other's form")
    spark = docs.sparkSession
    path = scratch_path(spark, "words")
    count_words(docs, at_least, letters).write.parquet(f"{path}/counts")
    words = spark.read.parquet(f"{path}/counts")
    ahead, valid_ahead = numbered_nodes(words, "word-starts")
    back, valid_back = numbered_nodes(words.select(F.reverse("word").alias("word")), "word-ends")
    back = back.select(F.reverse("word").alias("word"), F.col("nodes").alias("back_nodes"))
    near = near_words(node_pairs(words.join(ahead, "word").join(back, "word"), valid_ahead, valid_back))
    (words.join(ahead.select("word", F.element_at("nodes", -1).alias("id")), "word").join(near, "id", "left")
     .withColumn("form_id", F.when(F.col("near_n") >= factor * F.col("n"), F.col("near_id"))).write.parquet(f"{path}/near"))
    found = spark.read.parquet(f"{path}/near")
    # Only variants have a form; the names of forms and roots are looked up for them alone.
    variants = found.filter("form_id is not null")
    named = found.select(F.col("id").alias("named"), F.col("word").alias("name"), F.col("n").alias("form_n"))
    forms = variants.select("id", F.col("form_id").alias("named")).join(named, "named").select("id", F.col("name").alias("form"), "form_n")
    roots = (follow(variants.select("id", F.col("form_id").alias("form"))).withColumnRenamed("root", "named")
             .join(named, "named").select("id", F.col("name").alias("root")))
    return found.join(forms, "id", "left").join(roots, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
