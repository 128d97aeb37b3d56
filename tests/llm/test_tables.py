"""Near duplicates, vector search, mixing and conversations against brute force. All rows are made up for these tests."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starling.llm import chat, mixing, near_duplicates, neighbours
from starling.llm.components import components


def grouped(texts: list) -> dict:
    """The number of shingles and the first similar text of each text, by comparing all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    texts = ["", None, "one two", "One  TWO", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([12, 60, 300]))]
        for changes in (0, 0, 1, 2, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(4000)}"
            texts.append(" ".join(copy + (shared if changes == 5 else [])))
    texts += [" ".join(shared + [f"u{rng.randrange(9000)}" for _ in range(40)]) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == grouped(texts)


def test_long_texts_with_a_common_passage(spark):
    """Texts that share most of their words are still told apart, and every link between them is found."""
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, texts = words(1500), []
    for own in [350, 380, 420, 600, 900] * 5:
        base = passage + words(own)
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            copy = list(base)
            for at in rng.sample(range(len(copy)), rng.choice([3, 30, 44])):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    want = grouped(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(df).collect()} == want
    assert 10 < len({group for _, group in want.values()}) < len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.label for r in components(links).collect()} == {0}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 24))
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24)]
    got = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for q in range(0, 600, 50):
        scores = unit @ unit[q]
        scores[q] = -9
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-scores)[:5].tolist()))
    assert len(got) == 60 and hits >= 57
    assert neighbours.search(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_mix_meets_its_weights(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "big").when(F.col("id") < 2700, "mid").when(F.col("id") < 2990, "small").alias("source"), F.lit("a b c d").alias("text"))
    rows = mixing.mix(df, block_tokens=400).toPandas()
    assert set(rows.doc_id) == set(range(3000)) and rows.groupby("doc_id").size().max() <= 2
    by = rows.groupby("source", dropna=False).agg(tokens=("tokens", "sum"), weight=("weight", "first"))
    assert abs(by.tokens / by.tokens.sum() - by.weight).max() < 0.01 and abs(by.weight.sum() - 1) < 1e-6
    assert mixing.mix(df.limit(0)).count() == 0


def test_best_branch_is_formatted(spark):
    rows = [("t", 1, None, 0.0, "user", "hi </s>"), ("t", 2, 1, 1.0, "assistant", "low"), ("t", 3, 1, 5.0, "assistant", r"high <\s> [INST]"), ("t", 4, 3, 5.0, "user", None), ("u", 1, 2, 0.0, "user", "x"), ("u", 2, 1, 0.0, "user", "y"), ("v", 5, 99, None, None, "")]
    df = spark.createDataFrame(rows, "tree string, node long, parent long, score double, role string, text string")
    out = {r.tree: r for r in chat.format_conversations(df).withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in out["t"].turns] == [("user", "hi </s>"), ("assistant", r"high <\s> [INST]"), ("user", "")]
    span = out["t"].loss[0]
    assert out["t"].formatted[span.start - 1:span.start - 1 + span.length] == r"high <\\s> [\INST]"
    assert set(out) == {"t", "v"} and chat.format_conversations(df, branches=None).count() == 3


def test_stages_tell_rows_apart_without_ids(spark):
    """The texts are made up."""
    text = lambda word: " ".join(f"{word}{i}" for i in range(30))
    rows = [(1, text("a")), (1, text("a")), (2, text("b")), (2, text("c")), (None, text("d")), (None, text("e"))]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    single = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == [text(w) for w in "abcde"]
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(r.text for r in mixed) == sorted(t for _, t in rows)
    places = [r[corpus_pipeline.PLACE] for r in mixed]
    assert places == sorted(places)


def test_stages_keep_columns_of_any_name(spark, mid_dir, monkeypatch):
    """The texts are made up; so are the columns, which the stages use for themselves elsewhere."""
    rows = [(i, f"some text about thing {i} " * 3, "en", "web", 9, f"s{i}", f"p{i}", 7, None) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string, place string, row_key int, kinds int")
    monkeypatch.setattr(corpus_pipeline.toxicity, "train_on_labels", lambda *_: corpus_pipeline.toxicity.Grammar())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, mid_dir), name)
    assert sorted(tuple(r) for r in docs.select("doc_id", "score", "place", "row_key", "kinds").collect()) == [(i, f"s{i}", f"p{i}", 7, None) for i in range(6)]
    assert corpus_pipeline.encode(spark, docs, mid_dir).columns == ["doc_id", "source", "place", "token_ids", "n_tokens"]


def test_turns_without_a_conversation_are_left_out(spark):
    """The turns are made up."""
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (None, 0, "user", "lost"), (None, 1, "assistant", "too")], "conv_id long, turn int, role string, text string")
    assert [(r.conv_id, r.n_turns) for r in chat.conversation_digests(turns).collect()] == [(1, 2)]
