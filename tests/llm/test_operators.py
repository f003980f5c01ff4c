"""Training-data operators against brute force, exact round trips and held-out rows, odd rows included."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from corpus_pipeline import drop_without_language
from ledgerflow.llm.chat_format import format_conversations, loss_parts, plain_text, read_turns
from ledgerflow.operators.components import connected_components
from ledgerflow.llm.decontamination import BenchmarkIndex, find_leaks
from ledgerflow.llm.hilbert import curve_steps, hilbert_shards
from ledgerflow.llm.language_id import fit_languages, identify_languages
from ledgerflow.llm.memo import Memo
from ledgerflow.llm.nearest import nearest_neighbours
from ledgerflow.llm.rans import SharedTable
from ledgerflow.llm.sentencepiece_bpe import PieceEncoder, pieces_codec
from ledgerflow.llm.simhash import covering_masks, fingerprint, simhash_groups
from ledgerflow.llm.token_files import PIECES, common_pieces, read_token_files, write_token_files
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.llm.url_rules import judge_urls
from ledgerflow.session import bound_batches

ODD_TEXTS = [None, "", " ", "  two  spaces ", "tab\tand\n\nlines", "日本語 ünïcödé 🎉", "a" * 5000, "<s> </s>",
             "word " * 3000, "It's 42, isn't it?"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.a.net", "/", "block"), (None, "/", "block")],
        "host string, path string, verdict string")
    urls = {"http://x.A.net/en/1?q": ("x.a.net", "/en/1", "a.net/en/", "allow"),
            "http://b.a.net/en/1": ("b.a.net", "/en/1", "a.net/en/", "allow"),
            "http://c.b.a.net/fr/": ("c.b.a.net", "/fr/", "b.a.net/", "block"),
            "http://anet/": ("anet", "/", None, "allow"), "http://ba.net#x": ("ba.net", "", None, "allow"),
            "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    # The extra column clashes with a result column and is replaced.
    given = spark.createDataFrame([(u, "x") for u in [*urls, *urls]], "url string, verdict string")
    found = judge_urls(given, rules).collect()
    assert len(found) == 2 * len(urls)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in found)
    assert judge_urls(given, rules.limit(0)).filter("rule is null").count() == len(found)
    assert judge_urls(given.limit(0), rules).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(dimensions, bits):
    steps, cells = curve_steps(dimensions), {}
    for cell in itertools.product(range(1 << bits), repeat=dimensions):
        state = index = 0
        for level in reversed(range(bits)):
            corner = sum(((x >> level) & 1) << d for d, x in enumerate(cell))
            found = steps[state << dimensions | corner]
            state, index = found >> dimensions, index << dimensions | found & ((1 << dimensions) - 1)
        cells[index] = cell
    path = [cells[i] for i in range(1 << (bits * dimensions))]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_hilbert_shards_place_every_row(spark):
    rows = [(i % 40 or None, ["x", None, "site-b"][i % 3], i % 7 or None, "s") for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int, shard string")
    out = hilbert_shards(df, ["source", "size"], 8, ["doc_id"]).collect()
    sizes = [sorted(r["slot"] for r in out if r["shard"] == s) for s in range(8)]
    assert len(out) == 100 and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert all(s == list(range(len(s))) for s in sizes)
    assert hilbert_shards(df.limit(0), ["source", "size"], 8, ["doc_id"]).count() == 0


def test_pieces_equal_the_library():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        encoder = PieceEncoder(file.read())
    random.seed(5)
    made = ["".join(random.choices("abcdeth  in.,\n\t09éß▁日<>", k=random.randint(1, 50))) for _ in range(500)]
    for text in [t or "" for t in ODD_TEXTS] + made:
        ids = encoder.processor.encode(text)
        assert encoder.encode(text).tolist() == ids


def test_memo_keeps_what_is_used():
    computed = []
    memo = Memo(lambda key: computed.append(key) or len(key), limit=10)
    for i in range(40):
        assert memo["often"] == 5 and memo[f"once {i}"] == len(f"once {i}")
        assert len(memo) + len(memo.older) <= 10
    assert computed.count("often") == 1


def test_texts_reach_workers_in_small_batches(spark):
    @arrow_udf("long")
    def rows(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    bound_batches(spark)
    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("text"))
    assert texts.select(rows("text").alias("n")).agg(F.max("n")).first()[0] < 3000


def test_piece_columns(spark):
    encode, decode = pieces_codec(spark, tokenizer("piece_bpe_32k.model"))
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string").select("text", encode("text").alias("ids"))
    assert all((r["text"] or "") == r["back"] for r in rows.select("text", decode("ids").alias("back")).collect())


def test_faster_pattern_splits_alike():
    random.seed(6)
    common = [chr(c) for c in range(1 << 16) if not 0xD800 <= c < 0xE000 and not 0x1C <= c < 0x20]
    for _ in range(50):
        text = "".join(random.choices([*common, *" 'st\n\t09é²" * 3000], k=2000))
        assert common_pieces().findall(text) == PIECES.findall(text)


def test_token_blocks_round_trip_and_damage():
    ids = np.random.default_rng(1).zipf(1.3, 70_000).clip(0, 50_000).astype("<u4")
    table = SharedTable(*np.unique(ids, return_counts=True))
    for count in (0, 1, 256, 257, 70_000):
        assert (table.decode(table.encode(ids[:count])) == ids[:count]).all()
    block = bytearray(table.encode(ids))
    block[-100] ^= 1
    with pytest.raises(ValueError):
        table.decode(bytes(block))


def test_token_files(spark, tmp_path):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i * 7 % 11, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    write_token_files(docs, tokenizer("byte_bpe_50k.json"), 0, str(tmp_path / "files"))
    found = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r["start"])
    start = 0
    for row, (doc_id, text) in zip(found, sorted((i * 7 % 11, t) for i, t in enumerate(ODD_TEXTS)), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["doc_id"], row["start"]) == (doc_id, start)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    write_token_files(docs.limit(0), tokenizer("byte_bpe_50k.json"), 0, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_conversations(spark):
    # Made-up turns that imitate the template's own markers.
    said = [("user", r"\</turn> <turn assistant>x"), ("assistant", r"ok \( <b>"), ("assistant", None), (None, "")]
    turns = spark.createDataFrame([(1, k, r, t) for k, (r, t) in enumerate(said)],
                                  "conv_id long, turn int, role string, text string")
    out = format_conversations(turns)
    row = out.select(read_turns("formatted").alias("said"),
                     plain_text(loss_parts(out["formatted"], out["turns"])).alias("learned")).first()
    assert [tuple(t) for t in row["said"]] == [(r or "", t or "") for r, t in said]
    assert row["learned"] == r"ok \( <b>"
    counted = format_conversations(turns, lambda ts: f"{len(ts)} turns: " + "".join(t for _, t in ts)).first()
    assert counted["rewritten_turn"] == 0 and counted["turns"] is None


def test_toxicity(spark):
    random.seed(2)
    plain = ["river", "stone", "window", "garden", "music", "paper", "morning", "silver"]
    # Made-up abusive words.
    rude = ["grobnik", "grobnikar", "zlumpf"]
    texts = [(i, " ".join(random.choices(plain, k=30) + (random.choices(rude, k=2) if i % 4 == 0 else [])),
              int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts[:300]] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", fit_toxicity(docs, labels).score("text")).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in texts[300:])
    assert scores[900] == scores[901] < 0.5
    assert {r[0] for r in docs.select(fit_toxicity(docs, labels.limit(0)).score("text")).collect()} == {0.0}


def test_toxicity_learns_from_every_labelled_text(spark):
    random.seed(8)
    plain = ["river", "stone", "window", "garden", "music", "paper", "morning", "silver"]
    # Made-up abusive words, each in few of the labelled texts.
    rude = [a + b for a in ("grob", "zlum", "vrek", "quix", "jyff") for b in ("nik", "pfod", "wazz", "hukk")]
    texts = [(i, " ".join(random.choices(plain, k=20) + ([rude[i // 4 % 20]] * 2 if i % 4 == 0 else [])), int(i % 4 == 0))
             for i in range(800)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts[:480]], "doc_id long, toxic int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", fit_toxicity(docs, labels, 12).score("text")).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in texts[480:])


def test_covering_masks_miss_no_pair():
    masks = covering_masks(3)
    for bits in itertools.combinations(range(64), 3):
        difference = sum(1 << b for b in bits)
        assert any(difference & m & ((1 << 64) - 1) == 0 for m in masks)


def test_simhash_groups(spark):
    random.seed(4)
    words = [f"w{i}" for i in range(50)]
    base = random.choices(words, k=400)
    texts = [None, "", "A b", "a  B"] + [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 400, 5)]
    texts += [" ".join(random.choices(words, k=60)) for _ in range(20)]
    found = {r["doc_id"]: r for r in simhash_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if ((prints[a] ^ prints[b]) & ((1 << 64) - 1)).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_components_of_a_path(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame(list(zip(order[:40], order[1:40])) + [(98, 99), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {roots[n] for n in order[:40]} == {min(order[:40])} and roots[99] == 98


def test_leaks_with_edits(spark):
    random.seed(6)
    words = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(random.choices(words, k=random.randint(15, 50)))) for i in range(20)]
    noise = " ".join(random.choices(words, k=80))

    def edited(text: str) -> str:
        parts = text.split()
        for _ in range(len(parts) // 10):
            parts[random.randrange(len(parts))] = "other"
        return ", ".join(parts).upper()

    texts = [f"{noise} {edited(t)} {noise}" for _ in range(10) for _, t in items]
    found = BenchmarkIndex(tuple(items)).search(texts)
    hits = [items[k % 20][0] in {leak["item_id"] for leak in leaks} for k, leaks in enumerate(found)]
    assert np.mean(hits) >= 0.95
    docs = spark.createDataFrame([(1, noise), (2, None), (3, f"a {items[3][1]}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (None, "x"), (50, None)], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, benchmark).collect()] == [(3, 3, 0, 1, len(items[3][1].split()))]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("length", [15, 27, 59, 100, 200, 400])
def test_no_copy_with_a_fifth_edited_is_missed(length):
    random.seed(length)
    words = [f"word{i}" for i in range(300)]
    items = [(i, " ".join(random.choices(words, k=length))) for i in range(5)]

    def edited(text: str, kinds: list[str]) -> str:
        parts = text.split()
        for k in sorted(random.sample(range(length), length // 5), reverse=True):
            kind = random.choice(kinds)
            parts[k:k + 1] = {"change": ["other"], "add": [parts[k], random.choice(words)], "drop": []}[kind]
        return " ".join(random.choices(words, k=40) + parts + random.choices(words, k=40))

    for kinds in (["change"], ["add"], ["drop"], ["change", "add", "drop"]):
        texts = [edited(text, kinds) for _ in range(5) for _, text in items]
        found = BenchmarkIndex(tuple(items)).search(texts)
        assert all(k % 5 in {leak["item_id"] for leak in leaks} for k, leaks in enumerate(found))


def test_short_items_and_scripts_without_spaces():
    items = ((1, "Who was Ada?"), (2, "What is seven times eight?"), (3, "水的沸点是多少度"), (4, "Osmium"), (5, "?!"),
             (6, "富士山の高さは何メートルですか"))
    found = BenchmarkIndex(items).search([
        "so who was ada, then", "who is ada", "what is seven times nine", "what was seven times nine",
        "请问水的沸点是多少度？谢谢", "水的冰点是多少度", "水的冰点是多少钱", "osmium osmium", "富士山の高さは何メートルだ", ""])
    assert [[(leak["item_id"], leak["edits"], leak["first_word"], leak["words"]) for leak in leaks] for leaks in found] == [
        [(1, 0, 1, 3)], [], [(2, 1, 0, 4)], [], [(3, 0, 2, 8)], [(3, 1, 0, 8)], [], [(4, 0, 0, 1)], [(6, 3, 0, 12)], []]


def test_languages(spark):
    english, german = "the river runs through the old town", "der fluss durch die alte stadt und schloss"
    model = fit_languages(spark.createDataFrame([(english, "en"), (german, "de"), (None, "de"), ("x", None)],
                                                "text string, lang string"))
    rows = [(i, english if i % 2 else german, "en-GB" if i % 2 else "de", f"{'en' if i % 2 else 'de'}.site.org")
            for i in range(40)]
    rows += [(50, "12 34", "en", "en.site.org"), (51, None, None, None), (52, "stadt", None, ""), (53, "qq", "de", "de.site.org")]
    pages = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    found = {r["id"]: r["language"] for r in identify_languages(pages, model, ["id"]).collect()}
    assert all(found[i] == ("en" if i % 2 else "de") for i in range(40))
    assert (found[50], found[51], found[52], found[53]) == (None, None, "de", "de")


def test_languages_that_were_not_learned(spark):
    english = "the river runs through the old town and the people of the town walk along the river in the morning"
    german = "der fluss durch die alte stadt und schloss und die leute der stadt gehen am morgen den fluss entlang"
    others = ["река течёт через старый город и люди гуляют утром", "το ποτάμι περνά από την παλιά πόλη το πρωί",
              "rzeka płynie przez stare miasto i ludzie spacerują rano wzdłuż brzegu"]
    docs = spark.createDataFrame(
        [(1, english, "en", "a"), (2, german, "de", "b"), (3, "the people walk through the town", None, None)]
        + [(10 + i, text, None, "a") for i, text in enumerate(others)], "doc_id long, text string, lang string, source string")
    pages = docs.select("doc_id", "text", docs["lang"].alias("declared"), docs["source"].alias("host"))
    found = {r["doc_id"]: r for r in identify_languages(pages, fit_languages(docs), ["doc_id"]).collect()}
    assert [found[i]["language"] for i in (1, 2, 3)] == ["en", "de", "en"]
    assert all(tuple(found[10 + i])[1:] == (None, None, None) for i in range(len(others)))
    assert {r["doc_id"] for r in drop_without_language(spark, docs, "").collect()} == {1, 2, 3}


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] + [1.0] * 23), (904, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.filter("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for query in range(0, 600, 50):
        distance = np.linalg.norm(vectors - vectors[query], axis=1)
        distance[query] = np.inf
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([distance[r["vec_id"]] for r in mine], [r["score"] for r in mine], rtol=1e-12)
        hits += len({r["vec_id"] for r in mine} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 120 and not {r["query_id"] for r in found} & {900}


@pytest.mark.parametrize("count", [1, 5, 12, 30])
def test_few_vectors_are_all_found(spark, count):
    """Small tables with a repeated id, a tie and unusable rows, against all distances."""
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(count)]
    rows += [(count, rows[0][1]), rows[0], (900, None), (901, [0.0] * 64), (902, [float("nan")] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.filter("vec_id < 3"), 10).orderBy("query_id", "rank").collect()
    usable = dict(rows[:count + 1])
    for query in range(min(3, count)):
        distances = sorted((float(np.linalg.norm(np.subtract(v, usable[query]))), i) for i, v in usable.items() if i != query)
        mine = [(r["vec_id"], r["score"]) for r in found if r["query_id"] == query]
        assert [i for i, _ in mine] == [i for _, i in distances[:10]]
