"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is fitted to toxic texts, one to ordinary texts. Both predict the next
letter of a word from the letters before it, so inflected and compound forms of an
expression are recognised too. What a class has rarely seen falls back to
continuation counts of all documents, so that rarity alone says nothing.
A text is as toxic as its worst passage: the highest difference of the two
log-likelihoods per word over all passages of a few words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType

from ledgerflow.llm.memo import Memo
from ledgerflow.session import bound_batches, scratch_path

WORD = re.compile(r"\w+")
START, STOP = "\x02", "\x03"
#: Letters of an n-gram, its last one included.
ORDER = 4
DISCOUNT = 0.75
#: Words of a passage.
PASSAGE = 4
#: At most about so many labelled texts of each class, a quarter at most, calibrate the score.
CALIBRATE_PER_CLASS = 2_000
#: N-grams that a task counts before it passes them on.
MOST_GRAMS = 300_000
#: Different words that a task holds before it counts their n-grams.
MOST_WORDS = 400_000


def word_grams(word: str) -> list[str]:
    """Each letter of a word (and its end) with up to ``ORDER - 1`` letters before it."""
    padded = START + word + STOP
    return [padded[max(0, i + 1 - ORDER):i + 1] for i in range(1, len(padded))]


class WordEvidence:
    """Log-likelihood ratio, toxic to ordinary, of words and passages."""

    def __init__(self, grams: dict[str, float], contexts: dict[str, float]):
        self.grams, self.contexts = grams, contexts
        self.words = Memo(self.word)

    @classmethod
    def fit(cls, counts: dict[str, tuple[int, int]], shared: dict[str, int],
            followed: dict[str, tuple[int, int]]) -> WordEvidence:
        """From the counts of every n-gram in ordinary and in toxic texts, and the :func:`continuations`."""
        seen = [defaultdict(int), defaultdict(int)]
        kinds = [defaultdict(int), defaultdict(int)]
        for gram, pair in counts.items():
            for label, n in enumerate(pair):
                seen[label][gram[:-1]] += n
                kinds[label][gram[:-1]] += n > 0

        @cache
        def backoff(gram: str) -> float:
            if not gram:
                return 1 / followed[""][1]
            total, followers = followed[gram[:-1]]
            return (max(shared[gram] - DISCOUNT, 0) + DISCOUNT * followers * backoff(gram[1:])) / total

        def kept_back(label: int, context: str) -> float:
            n = seen[label].get(context, 0)
            return DISCOUNT * kinds[label][context] / n if n else 1.0

        contexts = {c: math.log(kept_back(1, c) / kept_back(0, c)) for c in {*seen[0], *seen[1]}}
        grams = {}
        for gram, pair in counts.items():
            context, rest = gram[:-1], backoff(gram[1:])
            odds = [max(n - DISCOUNT, 0) / max(seen[label][context], 1) + kept_back(label, context) * rest
                    for label, n in enumerate(pair)]
            grams[gram] = math.log(odds[1] / odds[0])
        return cls(grams, contexts)

    def word(self, word: str) -> float:
        return sum(self.grams[g] if g in self.grams else self.contexts.get(g[:-1], 0.0) for g in word_grams(word))

    def worst_passage(self, text: str) -> float:
        """The highest log-likelihood ratio per word over all passages; 0 for a text without words."""
        ratios = np.fromiter(map(self.words.__getitem__, WORD.findall(text.lower())), float)
        if len(ratios) <= PASSAGE:
            return float(ratios.sum()) / PASSAGE
        sums = np.cumsum(np.concatenate([[0.0], ratios]))
        return float((sums[PASSAGE:] - sums[:-PASSAGE]).max()) / PASSAGE


def known_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """Usable labels, one a document: doc_id, toxic, whether the text calibrates the score, and its weight then.

    A document with both labels counts as toxic.
    About ``per_class`` texts of each class calibrate, a quarter at most. They are chosen by a hash of
    their id, so the choice is repeatable. ``weight`` is the number of labelled documents that one stands for.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    parts = [min(0.25, per_class / max(sizes.get(label, 0), 1)) for label in (0, 1)]
    part = F.when(F.col("toxic") == 1, parts[1]).otherwise(parts[0])
    return known.withColumn("calibrates", place < part).withColumn("weight", 1 / part)


#: Kinds of text whose n-grams are counted apart: without a label, and labelled ones that calibrate or do not.
KINDS = ("unlabelled", "ordinary", "toxic", "ordinary_calibrating", "toxic_calibrating")


@arrow_udf(StructType().add("words", "string").add("times", ArrayType(IntegerType())))
def word_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The different words of each text, joined by spaces, and how often each occurs."""
    for texts in batches:
        words, times = [], []
        for text in texts:
            bag = Counter(WORD.findall((text.as_py() or "").lower()))
            words.append(" ".join(bag))
            times.append(np.fromiter(bag.values(), np.int32, len(bag)))
        ends = np.cumsum([0, *map(len, times)], dtype=np.int32)
        yield pa.StructArray.from_arrays(
            [pa.array(words, pa.string()), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *times]))], ["words", "times"])


def count_grams(bags: DataFrame) -> DataFrame:
    """How often every n-gram occurs in the ``bags`` (words, times, kind) of each kind; ``kind`` is a place in ``KINDS``."""
    def rows(grams: list[Counter]) -> Iterator[pa.RecordBatch]:
        for kind, found in enumerate(grams):
            if found:
                yield pa.RecordBatch.from_pydict({"gram": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64()),
                                                  "kind": pa.array([kind] * len(found), pa.int32())})
                found.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words = [Counter() for _ in KINDS], [defaultdict(int) for _ in KINDS]

        def count_words() -> Iterator[pa.RecordBatch]:
            for kind, found in enumerate(words):
                counted = grams[kind]
                for word, n in found.items():
                    for gram in word_grams(word):
                        counted[gram] += n
                    if len(counted) > MOST_GRAMS:
                        yield from rows(grams)
                found.clear()

        for batch in batches:
            for kind, bag, times in zip(batch["kind"].to_pylist(), batch["words"], batch["times"]):
                found = words[kind]
                for word, n in zip(bag.as_py().split(), times.values.to_numpy().tolist()):
                    found[word] += n
                if len(found) > MOST_WORDS:
                    yield from count_words()
        yield from count_words()
        yield from rows(grams)

    return bags.select("words", "times", "kind").mapInArrow(count, "gram string, n long, kind int").groupBy("gram").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(name) for k, name in enumerate(KINDS)])


def continuations(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lower orders of the models, from every n-gram of the documents (gram, labelled).

    First, in how many different longer n-grams each one ends (gram, n); second, the sum of these and the
    number of different next letters for each context (gram, n, followers). Only what n-grams
    of labelled texts fall back to is returned.
    """
    level, levels = grams, []
    for _ in range(ORDER - 1):
        level = (level.filter(F.length("gram") > 1).groupBy(F.expr("substring(gram, 2)").alias("gram"))
                 .agg(F.count("*").alias("n"), F.max("labelled").alias("labelled")))
        levels.append(level)
    shared = reduce(DataFrame.union, levels).groupBy("gram").agg(F.sum("n").alias("n"), F.max("labelled").alias("labelled"))
    followed = shared.groupBy(F.expr("substring(gram, 1, length(gram) - 1)").alias("gram")).agg(
        F.sum("n").alias("n"), F.count("*").alias("followers"), F.max("labelled").alias("labelled"))
    return shared.filter("labelled").drop("labelled"), followed.filter("labelled").drop("labelled")


def calibrate(ratios: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic score, fitted by Newton's method."""
    x, w = np.stack([ratios, np.ones_like(ratios)], axis=1), np.zeros(2)
    weights, pull = weights / weights.sum(), np.array([1e-4, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (toxic - p)) - pull * w
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ x + np.diag(pull)
        w = w + np.linalg.solve(curve, slope)
    return float(w[0]), float(w[1])


class ToxicityModel:
    """A fitted model; ``score(column)`` gives the chance that a text is toxic, from 0 to 1."""

    def __init__(self, spark: SparkSession, evidence: WordEvidence, slope: float, offset: float):
        self.tables = spark.sparkContext.broadcast((evidence.grams, evidence.contexts))
        self.slope, self.offset = slope, offset

    def ratio(self, text: Column | str) -> Column:
        tables = self.tables

        @arrow_udf("double")
        def worst(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            evidence = WordEvidence(*tables.value)
            for texts in batches:
                yield pa.array([evidence.worst_passage(t.as_py() or "") for t in texts], pa.float64())

        return worst(text)

    def score(self, text: Column | str) -> Column:
        """Null texts count as empty."""
        return 1 / (1 + F.exp(-(self.ratio(text) * self.slope + self.offset)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = CALIBRATE_PER_CLASS) -> ToxicityModel:
    """Learn from all texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    At most about ``per_class`` texts of each class calibrate the score, with a model that has not seen them;
    the final model has learned from them too. The n-grams of labelled texts are
    all that reaches the driver. If either class has no text, every score is 0.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = known_labels(labels, per_class)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = F.col("toxic").cast("int") + F.when(F.col("calibrates"), 3).otherwise(1)
    path = scratch_path(spark, "letter-counts")
    # Word counts are joined instead of texts, and by one plan at every size.
    bags = docs.select("doc_id", word_counts("text").alias("bag")).join(known.hint("merge"), "doc_id", "left")
    count_grams(bags.select("bag.*", F.coalesce(kind, F.lit(0)).alias("kind"))).write.parquet(path)
    grams = spark.read.parquet(path).withColumn("labelled", F.expr(" + ".join(KINDS[1:]) + " > 0"))
    shared, followed = (part.toArrow().to_pydict() for part in continuations(grams.select("gram", "labelled")))
    lower = (dict(zip(shared["gram"], shared["n"])),
             dict(zip(followed["gram"], zip(followed["n"], followed["followers"]))))
    rows = grams.filter("labelled").select("gram", *KINDS[1:]).toArrow().to_pydict()
    counts = list(zip(*(rows[name] for name in KINDS[1:])))
    first = WordEvidence.fit({g: c[:2] for g, c in zip(rows["gram"], counts) if c[0] or c[1]}, *lower)
    # Three numbers for each of at most about 2 * per_class rows.
    chosen = texts.join(F.broadcast(known.filter("calibrates")), "doc_id")
    checked = chosen.select(ToxicityModel(spark, first, 0.0, -math.inf).ratio("text").alias("ratio"), "toxic",
                            "weight").toPandas()
    slope, offset = 0.0, -math.inf
    if checked["toxic"].nunique() == 2:
        slope, offset = calibrate(*(checked[c].to_numpy() for c in ("ratio", "toxic", "weight")))
    whole = WordEvidence.fit({g: (c[0] + c[2], c[1] + c[3]) for g, c in zip(rows["gram"], counts)}, *lower)
    return ToxicityModel(spark, whole, slope, offset)
