"""Conversation tries, spelling variants and main texts against brute force, odd rows included."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import prefix_trie
from ledgerflow.llm.main_text import main_texts
from ledgerflow.llm.prefix_trie import SpillingQueue, digest_of_ids, described_trie
from ledgerflow.llm.spelling import spelling_variants


def trie_of(talks: dict[int, list[tuple[str, str]]]) -> dict:
    """Every node by plain Python: (conv_id, depth) to the other columns but the digest."""
    members, children = defaultdict(list), Counter()
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {(min(found), len(node)): (min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node])
            for node, found in members.items()}


def check_trie(spark, talks, extra=()):
    rows = [(conv, i, role, text, "other") for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, *extra], "conv_id long, turn int, role string, text string, depth string").repartition(7)
    nodes = described_trie(turns, spark.createDataFrame([(c,) for c in [*talks, *talks]], "conv_id long")).collect()
    assert len(nodes) == len({(r.conv_id, r.depth) for r in nodes})
    assert {(r.conv_id, r.depth): tuple(r)[2:7] for r in nodes} == trie_of(talks)


def test_trie_of_branching_conversations(spark, monkeypatch):
    """Made-up turns: shared beginnings, copies, turnless conversations, one long one, and empty texts; queues that spill."""
    monkeypatch.setattr(prefix_trie, "QUEUE_ROWS", 3)
    rng = random.Random(1)
    talks = {c: [("user" if i % 2 else "", rng.choice(["", "a", "bé", "hello"])) for i in range(rng.randrange(7))] for c in range(1, 260)}
    talks |= {c: [("user", "same"), ("assistant", "answer")] for c in range(300, 420)} | {500: [("user", str(i % 3)) for i in range(400)]}
    talks[501] = talks[500][:300]
    check_trie(spark, talks, extra=[(None, 1, "user", "no conversation", "")])


def test_trie_without_conversations(spark):
    check_trie(spark, {})
    check_trie(spark, {7: []})


def test_null_turns_come_first(spark):
    turns = spark.createDataFrame([(1, 5, "user", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 0, "", "a")],
                                  "conv_id long, turn int, role string, text string")
    nodes = described_trie(turns, turns.select("conv_id")).collect()
    assert {(r.conv_id, r.depth): r.n_convs for r in nodes} == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (2, 2): 1}


def test_spilling_queue_keeps_the_order():
    rng, queue = random.Random(2), SpillingQueue(limit=10)
    items = [(rng.randrange(50), i) for i in range(500)]
    for item in items:
        queue.push(item)
    popped = [item for order in range(0, 60, 7) for item in queue.pop_up_to((order,))]
    assert popped == sorted(items)


def test_digest_over_many_chunks(spark, monkeypatch):
    from hashlib import sha256

    monkeypatch.setattr(prefix_trie, "CHUNK_CHARS", 200)
    rows = [(bytes([i % 3]), i) for i in range(-5, 2000)] + [(b"x", 1)]
    got = digest_of_ids(spark.createDataFrame(rows, "key binary, id long").repartition(5), "key", "id").collect()
    want = {k: sha256(",".join(str(i) for key, i in sorted(rows, key=lambda r: r[1]) if key == k).encode()).hexdigest() for k, _ in rows}
    assert {bytes(r.key): r.digest for r in got} == want and len(got) == len(want)


def near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced, by trying every place."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def test_spelling_variants(spark):
    """Made-up words over few letters, so that many are near each other, doubled letters and ties included."""
    rng = random.Random(3)
    counts = Counter({"".join(rng.choices("abÀé", k=rng.randrange(3, 7))): rng.choice([1, 2, 2, 10, 11, 60, 300]) for _ in range(300)})
    counts |= {"aaaa": 50, "aaa": 2, "aaaaa": 50, "z" * 3000: 2, "z" * 3001: 20}
    words = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(words)
    texts = [" ".join(w.replace("a", rng.choice("aA")) for w in words[i::40]) for i in range(40)]
    docs = spark.createDataFrame([(t, 1) for t in [*texts, None, "", "42 - !"]], "text string, word int")
    kept = {w: n for w, n in counts.items() if n >= 2}
    want, form = {}, {}
    neighbours = {w: [v for v in kept if near(v, w)] for w in kept}
    for w, found in neighbours.items():
        best = min(found, key=lambda v: (-kept[v], v), default=None)
        if best and kept[best] >= 5 * kept[w]:
            form[w] = best
    for w, n in kept.items():
        root = w
        while root in form:
            root = form[root]
        want[w] = (w, form.get(w), root, n, len(neighbours[w]), kept.get(form.get(w)))
    got = spelling_variants(docs, letters=3, at_least=2).collect()
    assert {r.word: tuple(r) for r in got} == want and len(got) == len(want)
    assert form and any(form.get(f) for f in form.values())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []


# Made-up pages. The notice has no telling name, so only its repetition on the site gives it away.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head><body class="no-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="x{n}y"><p>We use biscuits.</div>
<div class="z"><h1>Title {n}</h1><p>First&nbsp;&amp; <b>bold {n}<br>line<p>Text of {n}
  goes on.</p>{more}<ul><li>one {n}<li>two {n}</ul></div><aside>See also</aside><form>Mail <input></form>
<section id="comments"><p>Nice {n}</p></section><div class="ad">Buy</div><footer>&copy; us</footer>"""


def main_of(n: int, more: str = "") -> str:
    return "\n".join([f"Title {n}", f"First & bold {n} line", f"Text of {n} goes on.", *([more] if more else []), f"one {n}", f"two {n}"])


def test_main_texts(spark):
    rows = [(n, f"https://site.example/{n}", PAGE.format(n=n, more=f"<p>More {n}</p>" if n % 2 else ""), 0) for n in range(12)]
    alone = [(100, "https://other.example/", PAGE.format(n=1, more=""), 0), (101, None, "<article class=post><h2>A</h2>b<p>c</article>d", 0),
             (102, "https://site.example/x", None, 0), (103, "no url", "", 0), (104, "https://site.example/y", "<p>" + "long " * 50_000, 0)]
    pages = spark.createDataFrame(rows + alone + alone[:1], "page_id long, url string, html string, text int")
    got = main_texts(pages)
    assert got.columns == ["page_id", "url", "text"]
    texts = {r.page_id: r.text for r in got.collect()}
    assert got.count() == len(rows) + len(alone) + 1
    assert {n: texts[n] for n in range(12)} == {n: main_of(n, f"More {n}" if n % 2 else "") for n in range(12)}
    # One page does not show what its site repeats.
    assert texts[100] == "We use biscuits.\n" + main_of(1)
    assert (texts[101], texts[102], texts[103], texts[104]) == ("A\nb\nc", "", "", ("long " * 50_000).strip())


@pytest.mark.parametrize("html, text", [
    ("<div><p>a<div>b</div>c</div>", "a\nb\nc"), ("a < b <!-- c --> d", "a < b d"), ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
    ("<main><header><h1>T</h1></header><p>x</p></main><div>y</div>", "T\nx"), ("</div></p>x", "x"), ("&#8364;&eacute;&unknown;", "€é&unknown;"),
    ("<article><p>x</p><div class='comment-list'><article>y</article></div></article>", "x")])
def test_markup(html, text):
    from ledgerflow.llm.main_text import PageBlocks
    assert "\n".join(t for _, t in PageBlocks(html).kept()) == text
