"""Language identification that weighs a page's text against what its source suggests.

Bayes' rule joins four kinds of evidence: the likelihood of the text under letter
models of each language, the language that the markup declares, the suffix of the
address, and how often pages of the same host are in each language. The last
three are learned from all pages by grouped sums of the text's own verdicts. A
host with few pages leans on its domain, and a domain on all pages. One more
alternative, a flat letter model, stands for all languages that were not learned.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.memo import Memo
from ledgerflow.session import bound_batches, scratch_path

WORD = re.compile(r"[^\W\d_]+")
#: Letters of an n-gram.
LETTERS = 3
#: At most about so many texts of each language are learned from.
SAMPLE_PER_LANGUAGE = 2_000
#: Words do not occur independently: a longer text counts as this many words.
WORDS_OF_EVIDENCE = 12
#: Words whose weights a task remembers; each takes some hundred bytes.
WORDS_HELD = 100_000
#: Pages that the prior of the next wider group counts for.
PRIOR_PAGES = 5.0
#: Share of texts taken to be in no learned language before they are read.
UNKNOWN = 0.01
#: Share of declarations and suffixes that say nothing about the language.
NOISE = 0.02


def letter_grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + LETTERS] for i in range(max(1, len(padded) - LETTERS + 1))]


class LanguageModel:
    """Letter models of several languages; ``evidence(column)`` gives a text's log-likelihood under each.

    The last weight of every n-gram, and of a text, belongs to the unknown languages.
    """

    def __init__(self, spark: SparkSession, languages: list[str], grams: dict[str, tuple], unseen: tuple):
        self.languages = languages
        self.tables = spark.sparkContext.broadcast((grams, unseen))

    def evidence(self, text: Column | str) -> Column:
        """One log-likelihood per language and one for unknown ones; null for a text without any letters."""
        tables = self.tables

        @arrow_udf("array<double>")
        def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            grams, unseen = tables.value

            def weights_of(word: str) -> tuple[float, ...]:
                *known, flat = map(sum, zip(*(grams.get(g, unseen) for g in letter_grams(word))))
                # What speaks for any learned language speaks as much against an unknown one, so
                # that a text in several learned languages is not taken for unknown.
                return *known, min(flat, 2 * flat - max(known))

            words = Memo(weights_of, limit=WORDS_HELD)
            for texts in batches:
                weights = []
                for text in texts:
                    found = WORD.findall((text.as_py() or "").lower())
                    if found and unseen:
                        total = np.array(list(map(words.__getitem__, found))).mean(axis=0)
                        total *= min(len(found), WORDS_OF_EVIDENCE)
                        total[-1] += math.log(UNKNOWN)
                        weights.append(total)
                    else:
                        weights.append(None)
                yield pa.array(weights, pa.list_(pa.float64()))

        return weigh(text)


def fit_languages(texts: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from texts of known language (text, lang), at most about ``per_language`` of each.

    Texts are chosen by their hash. Rows with a null or empty field are left out.
    """
    bound_batches(texts.sparkSession)
    known = texts.filter("lang != '' and text != ''").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, per_language / sizes[k]))]) \
        if languages else F.lit(None).cast("map<string,double>")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = known.filter(place < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                words[lang.as_py()].update(WORD.findall(text.as_py().lower()))
        for lang, found in words.items():
            grams = Counter()
            for word, n in found.items():
                for gram in letter_grams(word):
                    grams[gram] += n
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": list(grams),
                                              "n": list(grams.values())})

    rows = (sample.mapInArrow(count, "lang string, gram string, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pydict())
    counts = defaultdict(lambda: np.zeros(len(languages)))
    for lang, gram, n in zip(rows["lang"], rows["gram"], rows["n"]):
        counts[gram][languages.index(lang)] = n
    totals = sum(counts.values(), np.zeros(len(languages))) + 0.5 * (len(counts) + 1)
    # In an unknown language every n-gram is as likely as any other.
    flat = -math.log(len(counts) + 1)
    tables = {gram: (*np.log((n + 0.5) / totals).tolist(), flat) for gram, n in counts.items()}
    return LanguageModel(texts.sparkSession, languages, tables, (*np.log(0.5 / totals).tolist(), flat))


def host_parts(host: Column) -> tuple[Column, Column]:
    """The last two labels of a host, and its last one; null where there is no dot."""
    domain = F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -2))
    return domain, F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -1))


def identify_languages(pages: DataFrame, model: LanguageModel, keys: list[str]) -> DataFrame:
    """The language of every row of ``pages`` (the ``keys``, text, declared and host).

    Returns the keys, language, confidence (its probability) and text_language (by
    text alone). Any of text, declared and host may be null or empty: that evidence then
    says nothing. A row without letters in its text has no language (null), whatever
    its source suggests, and neither has one that is likeliest in a language not learned. Each
    page's own verdict is left out of its host's sums.

    Texts are read once. Later steps shuffle only short rows, and sums are
    taken before the shuffle, so a host with a third of all pages is no bottleneck.
    """
    spark, languages = pages.sparkSession, model.languages
    if not languages:
        return pages.select(*keys, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("confidence", "double"), ("text_language", "string"))])
    kinds = len(languages) + 1
    path = scratch_path(spark, "language-evidence")
    declared = F.regexp_extract(F.lower("declared"), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    host = F.when(F.col("host") != "", F.col("host"))
    domain, suffix = host_parts(host)
    (pages.select(F.struct(*keys).alias("id"), declared.alias("declared"), host.alias("host"), domain.alias("domain"),
                  suffix.alias("suffix"), model.evidence("text").alias("weights"))
     .write.parquet(path))
    rows = with_shares(spark.read.parquet(path), "weights", "own", kinds)
    sums = [F.sum(F.col("own")[i]).alias(f"s{i}") for i in range(kinds)]

    def grouped(by: str) -> DataFrame:
        """Per value of a column: how much of each language its pages' texts hold."""
        return rows.filter(F.col(by).isNotNull()).groupBy(by).agg(F.array(*sums).alias(f"{by}_sums"))

    whole = rows.agg(F.array(*sums)).first()[0]
    total = [(s or 0.0) + 1.0 for s in whole]
    base = [s / sum(total) for s in total]

    def blend(sums_: str, wider: Column, own: Column | None = None) -> Column:
        """Shares by a group's sums, smoothed by those of the wider group."""
        sums_ = F.coalesce(sums_, F.array(*[F.lit(0.0)] * kinds))
        if own is not None:
            sums_ = F.zip_with(sums_, own, lambda s, o: F.greatest(s - F.coalesce(o, F.lit(0.0)), F.lit(0.0)))
        n = F.aggregate(sums_, F.lit(0.0), lambda a, s: a + s)
        return F.zip_with(sums_, wider, lambda s, w: (s + PRIOR_PAGES * w) / (n + PRIOR_PAGES))

    def told(by: str) -> Column:
        """How likely each language's pages have this page's declaration or suffix."""
        seen = F.coalesce(f"{by}_sums", F.array(*[F.lit(1.0)] * kinds))
        rates = F.zip_with(seen, F.array(*[F.lit(t) for t in total]), lambda s, t: s / t)
        most = F.array_max(rates)
        return F.when(F.col(f"{by}_sums").isNull(), F.transform(seen, lambda _: F.lit(0.0))).otherwise(
            F.transform(rates, lambda r: F.log((r + NOISE * most + 1e-9) / (most + 1e-9))))

    joined = rows
    for by in ("host", "domain", "suffix", "declared"):
        joined = joined.join(grouped(by), by, "left")
    own = F.coalesce("own", F.array(*[F.lit(0.0)] * kinds))
    joined = (joined.withColumn("domain_share", blend("domain_sums", F.array(*[F.lit(b) for b in base]), own))
              .withColumn("host_share", blend("host_sums", F.col("domain_share"), own))
              .withColumn("source", F.zip_with(told("suffix"), told("declared"), lambda a, b: a + b)))
    prior = F.zip_with(F.transform("host_share", lambda p: F.log(p)), F.col("source"), lambda a, b: a + b)
    fused = with_shares(joined.withColumn("fused", F.zip_with("weights", prior, lambda w, p: w + p)),
                        "fused", "chance", kinds)
    names = F.array(*[F.lit(name) for name in languages], F.lit(None).cast("string"))

    def likeliest(shares: str) -> Column:
        best = F.array_position(shares, F.array_max(shares)).cast("int")
        return F.when(F.col(shares).isNotNull(), F.element_at(names, best))

    language = likeliest("chance")
    return fused.select("id.*", language.alias("language"),
                        F.when(language.isNotNull(), F.array_max("chance")).alias("confidence"),
                        likeliest("own").alias("text_language"))


def with_shares(df: DataFrame, weights: str, name: str, count: int) -> DataFrame:
    """Adds the probabilities that belong to log-weights; null stays null."""
    raised = df.withColumn("raised", F.transform(weights, lambda w: F.exp(w - F.array_max(weights))))
    total = sum((F.col("raised")[i] for i in range(1, count)), F.col("raised")[0])
    return raised.withColumn(name, F.transform("raised", lambda w: w / total)).drop("raised")


def page_text(html: Column) -> Column:
    """The visible text of a page: without scripts, styles, comments, tags and entities."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of the html element; '' if there is none."""
    return F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([^"'\s>]+)""", 1)
