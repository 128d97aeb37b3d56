"""Lexical search, inner-product search and spelling variants against brute force. All rows are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import cover_tree, lexical, spelling


def ranked(documents: list, queries: list, k: int) -> set:
    """The same scores, document by document."""
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counted = [(key, Counter(words(text))) for key, text in documents if words(text) and key is not None]
    total, every = len(counted), sum(sum(c.values()) for _, c in counted)
    out = set()
    for query, text in set(queries):
        scores = []
        for key, found in counted:
            spread = 10 + 90 * sum(found.values()) * total // every
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in counted) + 1)))
            scores.append((-sum(weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * spread)) for t in set(words(text)) if t in found), key))
        out |= {(query, i + 1, key, -score) for i, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])}
    return out


def test_lexical_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical, "RUN_DOCUMENTS", 60)
    monkeypatch.setattr(lexical, "FEW_POSTINGS", 5)
    monkeypatch.setattr(lexical, "QUERIES_PER_PASS", 3)
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é", "ABC", "abc", "x-y", "日本"]
    text = lambda n: " ".join(vocabulary[min(int(draw.expovariate(0.12)), len(vocabulary) - 1)] for _ in range(n))
    documents = [(i, text(draw.choice([1, 5, 20, 80]))) for i in range(300)] + [(400, None), (401, ""), (402, "--- !"), (None, "w1 w2"), (403, "w1 w2"), (404, "w1 w2"), (405, "w3 " * 50_000)]
    queries = [(i, text(8)) for i in range(6)] + [(0, "w1 w2"), (7, None), (8, "nowhere"), (9, "w1 w2"), (9, "w1 w2")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id int, text string").withColumn("doc_id", F.lit(1))
    assert {tuple(r) for r in lexical.search(docs, asked, 4).collect()} == ranked(documents, queries, 4)
    assert lexical.search(docs.limit(0), asked).count() == lexical.search(docs, asked.limit(0)).count() == 0


@pytest.mark.parametrize("factor", [1, 2**20], ids=["small", "beyond doubles"])
def test_inner_products_equal_brute_force(spark, monkeypatch, factor):
    monkeypatch.setattr(cover_tree, "BLOCK", 100)
    monkeypatch.setattr(cover_tree, "CENTRES", 12)
    monkeypatch.setattr(cover_tree, "LEAF", 4)
    draw = np.random.default_rng(2)
    vectors = np.concatenate([draw.integers(-40, 40, (1, 6)) * 9 + draw.integers(-9, 9, (n, 6)) for n in (500, 120, 60, 5)])
    vectors[50:60] = vectors[50]
    vectors = vectors * factor + factor // 3
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [1, None, 1, 1, 1, 1]), (9200, [1]), (None, [1] * 6), rows[50], rows[0]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>").withColumn("centre", F.lit("x"))
    got = {tuple(r) for r in cover_tree.search(df, F.col("vec_id") % 10 == 0, 7).collect()}
    want = set()
    for q in range(0, len(vectors), 10):
        scores = [(-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:7])}
    assert got == want
    assert cover_tree.search(df.limit(0), F.lit(True)).count() == cover_tree.search(df, F.lit(False)).count() == 0
    assert {r.vec_id for r in cover_tree.search(df.filter("vec_id < 3"), F.col("vec_id") == 0).collect()} == {1, 2}


def test_nodes_of_a_cover_tree_hold_their_rows():
    draw = np.random.default_rng(1)
    vectors = np.concatenate([c + draw.normal(0, 0.1, (200, 3)) for c in draw.normal(0, 9, (5, 3))])

    def check(node):
        assert np.sqrt(((vectors[node.rows] - node.centre)**2).sum(1)).max() <= node.radius + 1e-9
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            assert all(c.radius <= node.radius / 2 + 1e-9 for c in node.children)
        return 1 + sum(map(check, node.children))

    assert check(cover_tree.cover(vectors)) > 5


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark):
    draw = random.Random(4)
    stems = ["aabbaab", "strasse", "straße", "übersee", "abababab", "mississippi"]
    words = []
    for stem in stems:
        for _ in range(60):
            at, letter = draw.randrange(len(stem)), draw.choice("abßüs")
            words.append(draw.choice([stem[:at] + letter + stem[at + 1:], stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:]]))
    counts = {w: draw.choice([1, 2, 3, 30, 400]) for w in sorted({*words, *stems, "a", "zzzzzzzz"})}
    df = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"), F.lit(0).alias("n"))
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(df, least_letters=6).collect()}

    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 2}
    near = {w: [o for o in known if one_letter_apart(w, o)] for w in known}
    best = {w: min(own, key=lambda o: (-known[o], o)) for w, own in near.items() if own}
    form = {w: o for w, o in best.items() if known[o] >= 10 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), known[form[w]] if w in form else None) for w, n in known.items()}
    assert sum(root(w) != form[w] for w in form) > 0
    assert spelling.group_variants(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.group_variants(df, times=1)


def test_words_of_texts(spark):
    df = spark.createDataFrame([(1, "Straße ÀB-c 2x"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.words_of(df).collect()] == [(1, "straße"), (1, "Àb"), (1, "c"), (1, "x")]
