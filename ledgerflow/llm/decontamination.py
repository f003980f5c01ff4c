"""Benchmark passages inside documents, found in spite of edits.

Items and documents are sequences of words. An item that may have ``k`` edits is cut
into ``k + 1`` phrases. Each edit spoils at most one of them, so every copy still holds
one phrase unchanged, at about its place. Looking up the phrases of all items in
each document therefore misses no copy, whatever the item's length and the kind of
edits. What shares a phrase is confirmed by its exact edit distance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD = re.compile(r"\w+")
#: Letters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u31f0-\u31ff"
                      "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Edits (words changed, added or left out) allowed per word of an item.
EDITS = 0.2
#: Words of documents that are searched at once.
CHUNK_WORDS = 1 << 20
#: Phrases shared by documents and items that are weighed at once.
CHUNK_PHRASES = 1 << 20
#: Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 32 << 20

#: An odd multiplier that spreads the codes of phrases over 64 bits.
SPREAD = 0x9E3779B97F4A7C15

LEAKS = "array<struct<item_id: long, edits: int, first_word: int, words: int>>"


def words_of(text: str) -> list[str]:
    """The words of a text in lower case; in scripts without spaces every letter is one."""
    text = text.lower()
    return WORD.findall(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def fit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance of ``item`` to any stretch of ``text``, and where the first such stretch ends."""
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.concatenate([[i], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        row = np.minimum.accumulate(best - places) + places
    return int(row.min()), int(row.argmin())


class BenchmarkIndex:
    """Searches whole texts for the items of a benchmark."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        texts = [(i, w) for i, w in ((i, words_of(t)) for i, t in items) if w]
        # 0 stands for words that no item has, the last number for the end of a document.
        self.words = {w: k for k, w in enumerate(sorted({w for _, ws in texts for w in ws}), 1)}
        self.end = len(self.words) + 1
        self.items = [(i, np.array([self.words[w] for w in ws], np.int32)) for i, ws in texts]
        self.allowed = np.array([int(EDITS * len(w)) for _, w in self.items], np.int64)
        self.codes = np.random.default_rng(1).integers(0, 1 << 64, self.end + 1, np.uint64)
        self.marked = np.zeros(self.end + 1, bool)
        phrases = []
        for item, ((_, words), edits) in enumerate(zip(self.items, self.allowed.tolist())):
            cuts = [len(words) * k // (edits + 1) for k in range(edits + 2)]
            codes = self.codes[words].tolist()
            for first, stop in zip(cuts, cuts[1:]):
                code = 0
                for word in codes[first:stop]:
                    code = (code * SPREAD + word) % (1 << 64)
                phrases.append((code, item, first, stop - first))
        phrases.sort()
        codes = np.array([p[0] for p in phrases], np.uint64)
        self.owners, self.offsets = (np.array([p[k] for p in phrases], np.int64) for k in (1, 2))
        self.lengths = {p[3] for p in phrases}
        self.phrases, first = np.unique(codes, return_index=True)
        self.ranges = np.append(first, len(codes))
        # Most phrases of documents are ruled out by the leading bits of their codes.
        self.shift = np.uint64(64 - max(16, (16 * len(codes)).bit_length()))
        self.leading = np.zeros(1 << (64 - int(self.shift)), bool)
        self.leading[self.phrases >> self.shift] = True

    def search(self, texts: list[str]) -> list[list[dict]]:
        """The items in each text, each at its closest place."""
        leaks, get = [[] for _ in texts], self.words.get
        if not self.items:
            return leaks
        chunk, size = [], 0
        for k, text in enumerate(texts):
            tokens = np.array([get(w, 0) for w in words_of(text)], np.int32)
            chunk.append((k, tokens))
            size += len(tokens)
            if size >= CHUNK_WORDS or k == len(texts) - 1:
                self.search_chunk(chunk, leaks)
                chunk, size = [], 0
        return leaks

    def shared_phrases(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``tokens`` where a phrase of an item stands, and the phrase's number.

        Different phrases may share a code; the edit distance tells them apart later.
        """
        places = np.arange(len(tokens))
        codes = np.zeros(len(tokens), np.uint64)
        found = []
        for length in range(1, max(self.lengths) + 1):
            # The last token ends a document, so no phrase reaches past it.
            word = tokens[places + length - 1]
            alive = (word != 0) & (word != self.end)
            places, codes = places[alive], codes[alive] * np.uint64(SPREAD) + self.codes[word[alive]]
            if length in self.lengths:
                likely = np.flatnonzero(self.leading[codes >> self.shift])
                number = np.minimum(np.searchsorted(self.phrases, codes[likely]), len(self.phrases) - 1)
                same = self.phrases[number] == codes[likely]
                found.append((places[likely[same]], number[same]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def candidates(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, item, and the first and last place where the item may start, as its phrases tell."""
        places, numbers = self.shared_phrases(tokens)
        counts = self.ranges[numbers + 1] - self.ranges[numbers]
        chunks = np.flatnonzero(np.diff(np.cumsum(counts) // CHUNK_PHRASES)) + 1
        for place, number, count in zip(*(np.split(a, chunks) for a in (places, numbers, counts))):
            if not len(place):
                continue
            phrase = np.arange(count.sum()) + np.repeat(self.ranges[number] - np.cumsum(count) + count, count)
            item = self.owners[phrase]
            start = np.repeat(place, count) - self.offsets[phrase]
            doc = np.repeat(np.searchsorted(bounds, place, side="right") - 1, count)
            order = np.lexsort((start, item, doc))
            doc, item, start = doc[order], item[order], start[order]
            new = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.allowed[item[1:]])
            first = np.append(0, np.flatnonzero(new) + 1)
            last = np.append(first[1:], len(start)) - 1
            yield from zip(doc[first].tolist(), item[first].tolist(), start[first].tolist(), start[last].tolist())

    def search_chunk(self, chunk: list[tuple[int, np.ndarray]], leaks: list[list[dict]]) -> None:
        gap = np.full(1, self.end, np.int32)
        tokens = np.concatenate([part for _, t in chunk for part in (t, gap)])
        bounds = np.cumsum([0, *(len(t) + 1 for _, t in chunk)])
        best = {}
        for doc, item, first, last in self.candidates(tokens, bounds):
            words, allowed = self.items[item][1], int(self.allowed[item])
            low = max(int(bounds[doc]), first - allowed)
            known = best.get((doc, item), (allowed + 1, 0, 0))
            if known[0] == 0 and known[1] <= low - bounds[doc]:
                continue
            text = tokens[low:min(int(bounds[doc + 1]) - 1, last + len(words) + allowed)]
            # All words but the edited ones must be there.
            self.marked[words] = True
            kept = np.count_nonzero(self.marked[text])
            self.marked[words] = False
            if kept < len(words) - allowed:
                continue
            edits, end = fit_distance(words, text)
            if edits <= min(allowed, known[0]):
                length = fit_distance(words[::-1], text[:end][::-1])[1]
                best[doc, item] = min(known, (edits, int(low - bounds[doc]) + end - length, length))
        for (doc, item), (edits, first, length) in sorted(best.items()):
            leaks[chunk[doc][0]].append({"item_id": self.items[item][0], "edits": edits, "first_word": first,
                                         "words": length})


@lru_cache(maxsize=1)
def index_of(items: tuple[tuple[int, str], ...]) -> BenchmarkIndex:
    """One index for all tasks of a worker process."""
    return BenchmarkIndex(items)


def leak_finders(benchmark: DataFrame) -> list:
    """Column functions from text to the items of ``benchmark`` (item_id, text) that it holds.

    Each returns an array of item_id, edits, first_word and words (the place of the
    passage, counted in words). Items are broadcast in passes of bounded size, one function for each.
    Null texts hold nothing; null items and items without words are never found.
    """
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    spark = benchmark.sparkSession

    def finder(number: int):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        known = spark.sparkContext.broadcast(tuple(sorted(tuple(r) for r in part.collect())))

        @arrow_udf(LEAKS)
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = index_of(known.value)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int32()),
                                       ("words", pa.int32())]))
            for texts in batches:
                yield pa.array(index.search([t.as_py() or "" for t in texts]), kind)

        return find

    return [finder(n) for n in range(passes)]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) and item found in it, at its closest place.

    An item is found if at most a fifth of its words are changed, added or left out, so items
    under five words are found only as they are. Letters of scripts without spaces count as words.
    Case and punctuation do not count. Documents without a match have no row.
    """
    found = F.flatten(F.array(*[find("text") for find in leak_finders(benchmark)]))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
