"""Encoding, extraction, pseudonyms, quality rules and the toxicity grammar. All texts are made up for these tests."""

import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starling.llm import bpe, html_text, pseudonyms, quality, toxicity, warc

TEXTS = ["", " ", "a", "  two  spaces \n\n tab\t end ", "he's I'll don't", "aaaaaaaaaaaaaaaaaaaaaaaa", "日本語 テキスト é ü", "x" * 5000, "123 45.6 %%% a%b", "a b  c"]


@pytest.fixture(scope="module")
def codecs():
    ranks = bpe.read_ranks(bpe.default_ranks_path())
    return bpe.Codec(ranks), tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@given(st.text(alphabet=st.sampled_from("abcdehinorst  \n\té.,'日1"), max_size=60))
@settings(max_examples=300, deadline=None)
def test_ids_equal_plain_merging(codecs, text):
    own, plain = codecs
    ids = own.encode(text).tolist()
    assert ids == plain.encode_ordinary(text)
    assert own.decode(ids) == text
    own.chunks.clear()
    own.prepare([text])  # words side by side
    assert own.encode(text).tolist() == ids


def test_utf8_stream_holds_back_open_characters():
    stream, data = bpe.Utf8Stream(), "aé日😀b".encode()
    assert "".join(stream.feed(data[i:i + 1]) for i in range(len(data))) + stream.feed(b"", last=True) == "aé日😀b"


def test_encode_and_decode_tables(spark):
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, None])], "id long, text string, TOKEN_IDS int")
    back = bpe.decode_texts(bpe.encode_texts(df), text="again").collect()
    assert {r.id: r.again for r in back} == {i: t or "" for i, t in enumerate([*TEXTS, None])}
    digests = {r.id: r for r in bpe.round_trip(df, key="id").collect()}
    assert digests[2].decoded_sha256 == hashlib.sha256(b"a").hexdigest() and all(r.exact for r in digests.values())
    assert bpe.round_trip(df.limit(0), key="id").count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    rows = ["card 4990108715159781, again 4990 1087 1515 9781", "not 4990108715159782 or 1.2.3", "call +1 (446) 555-8962 from 11.180.247.116", "born 1999-12-31 not 2001-02-30", None, "", "a.b@example.com"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id int, text string")
    out = {r.id: r for r in pseudonyms.pseudonymise(df, "key", found="n").collect()}
    first, second = re.findall(r"\d[\d ]{14,}\d", out[0].text)
    assert first == second.replace(" ", "") != "4990108715159781"
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(first)))) % 10 == 0
    assert out[1].text == rows[1] and out[4].text is None and out[5].text == ""
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} from \d+(\.\d+){3}", out[2].text) and out[2].n == 2
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d not 2001-02-30", out[3].text) and out[3].text != rows[3]
    assert out[6].text.endswith("@example.com") and "a.b" not in out[6].text


def test_cards_beside_other_numbers(spark):
    """The card numbers are the usual made-up test numbers."""
    rows = ["{} 12/27", "{} 123", "3 {}", "1234 {} 99", "{} {}", "{} 555 123 4567", "{}"]
    cards = ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111", "378282246310005", "3782 822463 10005"]
    df = spark.createDataFrame([(row, card, row.replace("{}", card)) for row in rows for card in cards], "row string, card string, text string")
    for r in pseudonyms.pseudonymise(df, "key", found="n").collect():
        assert r.card not in r.text and r.n >= 1 and len(r.text) == len(r.row.replace("{}", r.card)), r
        if "555" in r.row:
            assert "555 123 4567" not in r.text
        else:
            assert re.fullmatch(re.escape(r.row).replace(r"\{\}", re.sub(r"\d", r"\\d", r.card)), r.text), r


def test_pseudonyms_are_a_permutation(spark):
    df = spark.range(1000).selectExpr("id", "concat(lpad(id, 3, '0'), '-00-0000') text")
    assert pseudonyms.pseudonymise(df, "key").select("text").distinct().count() == 1000


def test_repeated_words_equal_brute_force():
    for words in (["a"] * 9, list("abcdefgh" * 2), list("abcdefghi"), list("abcdefghxabcdefgh"), []):
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)}
        assert quality.repeated_words([w.encode() for w in words]) == len(covered)


def test_word_codes_tell_words_apart():
    texts = ["The cat\u2028x THE  \n cat", "", " é É the\x00 ", "日本 the"]
    codes, where = quality.word_codes(texts)
    words = [(w.lower() if w.isascii() else w, i) for i, t in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", t)]
    assert where.tolist() == [i for _, i in words] and len(set(codes.tolist())) == len({w for w, _ in words})
    assert all((codes[i] == codes[j]) == (v == w) for i, (v, _) in enumerate(words) for j, (w, _) in enumerate(words))
    assert len(quality.word_codes([])[0]) == len(quality.word_codes(["", " "])[0]) == 0


def test_pairs_equal_plain_counts(spark):
    """Each pair counts its different predecessors, however often a text is repeated."""
    texts = ["a b c a b d", "x b c", "a b c a b d", None, "", "b c"]
    df = spark.createDataFrame([(t,) for t in texts * 3], "text string")
    frequent, total = quality.frequent_words(df, share=0.0, fewest=1)
    model = quality.train_pairs(df, frequent)
    names = {int(quality.symbols_of(quality.word_codes([w])[0], frequent)[0]): w for w in "abcdx"} | {quality.START: "^"}
    runs = {run for t in texts for w in [["^", "^", *(t or "").split()]] for run in zip(w, w[1:], w[2:])}
    wanted = {}
    for _, v, w in runs:
        wanted[v, w] = wanted.get((v, w), 0) + 1
    assert {(names[int(p) >> 16], names[int(p) & 65535]): int(n) for p, n in zip(model.pairs, model.counts, strict=True)} == wanted
    assert total == 3 * sum(len((t or "").split()) for t in texts)


def test_pairs_outside_the_table_count_as_much(spark, monkeypatch):
    """The table of pairs only saves time: without any pair in it, every text gets the same perplexity."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghij", k=60)) for _ in range(30)]
    df = spark.createDataFrame([(i, t, "xx") for i, t in enumerate([*texts, *texts[:1] * 5, None])], "doc_id long, text string, lang string")
    rate = lambda: {r.doc_id: r.log_perplexity for r in quality.rate_documents(df).collect()}
    usual = rate()
    monkeypatch.setattr(quality, "SMALLEST_SHARE", 2.0)
    assert rate() == pytest.approx(usual) and len({round(x, 6) for x in usual.values() if x is not None}) > 20


def test_shuffled_words_are_noise(spark):
    """In this made-up language, each word has three possible successors."""
    draw = random.Random(3)
    after = {w: [draw.randrange(300) for _ in range(3)] for w in range(300)}

    def text():
        words = [draw.randrange(300)]
        while len(words) < 200:
            words.append(draw.choice(after[words[-1]]))
        return words

    rows = [text() for _ in range(320)]
    rows = [(i, " ".join(f"w{w}" for w in (draw.sample(t, len(t)) if i < 20 else t)), "xx") for i, t in enumerate(rows)]
    out = {r.doc_id: r.kept for r in quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(out[i] for i in range(20)) and all(out[i] for i in range(20, 320))


def test_rare_words_count_their_contexts(spark):
    """With no frequent words at all, a word seen after different words is less surprising than a new one, and copies change nothing."""
    texts = ["p known", "q known", "r known", *(f"s{i} new{i}" for i in range(20))]

    def mean(own):
        df = spark.createDataFrame([(t,) for t in own], "text string")
        codes = df.selectExpr("text", "xxhash64(text) text_code").distinct()
        return {r.text: r.rare_surprise for r in codes.join(quality.rare_surprise(df, quality.np.empty(0, "u8"), 50), "text_code").collect()}

    once, often = mean(texts), mean(texts + texts[-1:] * 30)
    assert once["p known"] < once["s1 new1"] == pytest.approx(once["s19 new19"]) and often == pytest.approx(once)


def test_no_documents_to_rate(spark):
    assert quality.rate_documents(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_quality_verdicts(spark):
    usual = "the quick brown fox jumps over a lazy dog while some birds sing in tall trees near the old river bank today number "
    rows = [(i, usual + f"{i} and {i * 7}", "en") for i in range(200)] + [(900, None, "en"), (901, "short", None), (902, "一龥㐀 " * 5 + " ".join(f"{chr(0x4e00 + i * 37)}{chr(0x5e00 + i * 91)}" for i in range(60)), "en")]
    out = {r.doc_id: r for r in quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(out) == 203 and all(out[i].kept for i in range(200))
    assert out[900].base_failed and not out[901].kept and not out[902].base_failed and not out[902].kept


def test_copies_do_not_narrow_the_band(spark):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdeilmnorstu", k=draw.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=150)) for _ in range(60)]
    rows = [(i, t, "de") for i, t in enumerate(texts + texts[:1] * 200)]
    out = quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(out) == 260 and all(r.kept for r in out if 0 < r.doc_id < 60)


def test_grammar_reads_clauses():
    grammar = toxicity.Grammar()
    kind = lambda text: {toxicity.KINDS[i] for i, n in enumerate(grammar.kinds(text)) if n}
    assert kind("You are an idiot.") == {("insult", "targeted")}
    assert kind("This is not an idiot. Fine.") == {("insult", "negated")}
    assert kind("He said you idiot") == {("insult", "reported")}
    assert kind("I will kill you") == {("threat", "targeted")}
    assert grammar.score(grammar.kinds("You idiot!")) > 0.5 > grammar.score(grammar.kinds("")) and not kind("idiomatic")


def test_toxicity_on_held_out_labels(spark, mid_dir):
    scored = toxicity.document_toxicity(spark, mid_dir)
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.93 * len(rows)
    assert scored.count() == spark.read.parquet(os.path.join(mid_dir, "documents.parquet")).count()


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav>menu {0}</nav><div class='ad'>buy {0}</div><article><h1>Head {0}</h1><p>One &amp; {0}\n two<p>Three</article><div id=comments>me {0}</div><footer>f</footer></body></html>"
    rows = [(i, f"http://Host.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "x", ""), (11, "http://b.example", "<p>only <b>this</b>"), (12, "http://c.example", "<div>" * 3000 + "deep")]
    out = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[3].text == "Head 3\nOne & 3 two\nThree" and out[3].n_chars == len(out[3].text)
    assert (out[9].text, out[10].text, out[11].text, out[12].text) == ("", "", "only this", "deep")


def texts_of(spark, pages: dict[str, list[str]]) -> dict[str, list[str]]:
    rows = [(f"{name} {i:03}", f"http://{name}.example/{i}", html) for name, own in pages.items() for i, html in enumerate(own)]
    out = sorted(html_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect())
    return {name: [r.text for r in out if r.page_id.split()[0] == name] for name in pages}


def test_all_parts_of_an_article_stay(spark):
    section = "<section><p>part {0} " + "long text {0} " * 20 + "</p></section>"
    pages = {"sections": "<article><h1>Title {0}</h1><p>Lead {0}</p>" + section * 3 + "</article>",
             "table": "<body><p>Before {0}</p><table><tr><td>" + "cell {0} " * 40 + "</td></tr></table><p>After {0}</p></body>"}
    out = texts_of(spark, {name: [page.format(i) for i in range(6)] for name, page in pages.items()})
    assert all(t.startswith(f"Title {i}\nLead {i}\npart {i}") and t.count("part") == 3 for i, t in enumerate(out["sections"]))
    assert all(t.startswith(f"Before {i}\ncell") and t.endswith(f"After {i}") for i, t in enumerate(out["table"]))


def test_class_words_do_not_hide_the_article(spark):
    pages = {"body": "<body class='right-sidebar'><p>Text {0}</p></body>", "article": "<article class='post has-comments'><p>Text {0}</p></article>",
             "wrapper": "<div class='page with-sidebar'><h1>Text {0}</h1></div><div class='sidebar'>Other {0}</div>", "plain": "<h1>Site</h1><div class='no-ads'><p>Text {0}</p></div>"}
    out = texts_of(spark, {name: [page.format(i) for i in range(n)] for name, page in pages.items() for n in [4]} | {"alone": [pages["body"].format(0)]})
    assert all(own == [f"Text {i}" for i in range(len(own))] for own in out.values())


def test_comments_on_few_pages_go(spark):
    """The comments are made up."""
    comments = "<section class='comments'><p>Reader {0} agrees</p></section>"
    pages = {"article": "<article><h1>Head {0}</h1><p>Text {0}</p></article>", "main": "<main><h1>Head {0}</h1><p>Text {0}</p></main>", "plain": "<div><h1>Head {0}</h1><p>Text {0}</p></div>"}
    out = texts_of(spark, {name: [(page + comments * (i % 4 == 1)).format(i) for i in range(10)] for name, page in pages.items()})
    assert all(own == [f"Head {i}\nText {i}" for i in range(10)] for own in out.values())


def test_shared_subheadings_stay(spark):
    """The recipes are made up."""
    recipe = "<h1>Soup {0}</h1><h2>Ingredients</h2><p>Leek {0}</p><h2>Method</h2><p>Boil {0}</p>"
    parts = "<section><h2>Ingredients</h2><p>Leek {0}</p></section><section><h2>Method</h2><p>Boil {0}</p></section>"
    menu, end = "<div><p>Home</p><p>News</p></div>", "<div><h2>About</h2><p>All recipes are ours</p></div>"
    pages = {"main": f"<body>{menu}<main>{recipe}</main>{end}</body>", "div": f"<body>{menu}<div>{recipe}</div>{end}</body>", "parts": f"<body>{menu}<div><h1>Soup {{0}}</h1>{parts}</div>{end}</body>"}
    out = texts_of(spark, {name: [page.format(i) for i in range(6)] for name, page in pages.items()})
    assert all(own == [f"Soup {i}\nIngredients\nLeek {i}\nMethod\nBoil {i}" for i in range(6)] for own in out.values())


def test_page_order_and_element_numbers_do_not_matter(spark):
    """The pages are made up: many texts in one place, a notice on 26 of 50 pages, and comment boxes with names of their own."""
    def page(i):
        notice = "Closed on Monday" if i % 50 < 26 else f"News {i}"
        return f"<body><div><p>{notice}</p><p>Menu</p></div><div><h1>Head {i}</h1>" + "".join(f"<p>Text {i} {k}</p>" for k in range(i % 7)) + f"</div><div id='comment-x{i}'><p>Reader {i}</p></div></body>"

    pages = [page(i) for i in range(50)]
    out = texts_of(spark, {"up": pages, "down": pages[::-1]})
    assert out["up"] == out["down"][::-1]
    assert all("Closed" not in text and "Menu" not in text and "Reader" not in text and f"Head {i}" in text for i, text in enumerate(out["up"]))


def test_best_pairs_weigh_the_most():
    rng = np.random.default_rng(5)
    for n, m in [(1, 1), (1, 6), (6, 1), (4, 7), (9, 5), (30, 40)] * 5:
        table = rng.integers(0, 4, (n, m))
        best = np.zeros((n + 1, m + 1), int)
        for i in range(n):
            for j in range(m):
                best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + table[i, j])
        pairs = html_text.best_pairs(table.__getitem__, 0, n, 0, m)
        assert sum(table[p] for p in pairs) == best[n, m] and all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:]))


def test_constant_siblings_are_template(spark):
    def page(i):
        notice = "<p>All rights reserved</p>"
        return f"<body><div>Home News</div><div>{notice * (i % 2)}" + "".join(f"<p>Text {i} {k}</p>" for k in range(1 + i % 3)) + f"{notice * (1 - i % 2)}</div></body>"
    out = texts_of(spark, {f"h{n}": [page(i) for i in range(n)] for n in (2, 24, 25)} | {"copies": [page(0)] * 5 + [page(1)]})
    for name in ("h2", "h24", "h25"):
        assert out[name] == ["\n".join(f"Text {i} {k}" for k in range(1 + i % 3)) for i in range(len(out[name]))]
    assert out["copies"] == ["Text 0 0"] * 5 + ["Text 1 0\nText 1 1"]


def test_warc_derivatives(spark):
    body = gzip.compress("<p>Café</p><script>x</script><a href='/'>more</a>".encode("latin-1"))
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nContent-Encoding: gzip\r\n\r\n" + body
    record = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(http)}\r\n\r\n".encode() + http
    df = spark.createDataFrame([(1, record), (2, record[:-5]), (3, None), (4, record.replace(b"response", b"request"))], "id int, record binary")
    rows = {(r.id, r.record_type): r for r in warc.derive_records(df, "id").collect()}
    assert set(rows) == {(1, "metadata"), (1, "conversion"), (2, "unreadable"), (3, "unreadable")}
    assert bytes(rows[1, "conversion"].record).endswith("\r\n\r\nCafé\nmore\r\n\r\n".encode())
    assert rows[1, "conversion"].refers_to == "<urn:uuid:1>" and b"source-payload-digest-valid: true" in rows[1, "metadata"].record


def test_only_text_is_converted(spark):
    """The responses are made up."""
    page, raw = b"<p>Hello", zlib.compressobj(wbits=-15)
    sent = {1: (b"image/jpeg", b"", b"\xff\xd8\xff"), 2: (b"text/html", b"br", b"??"), 3: (b"text/html", b"x-gzip", gzip.compress(page)), 4: (b"text/html", b"deflate", raw.compress(page) + raw.flush()),
            5: (b"text/html", b"deflate", zlib.compress(page)), 6: (b"text/plain", b"", page)}
    rows = []
    for i, (kind, packing, body) in sent.items():
        http = b"HTTP/1.1 200 OK\r\nContent-Type: " + kind + b"\r\nContent-Encoding: " + packing + b"\r\n\r\n" + body
        rows.append((i, b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: " + str(len(http)).encode() + b"\r\n\r\n" + http))
    out = [(r.id, r.record_type) for r in warc.derive_records(spark.createDataFrame(rows, "id int, record binary"), "id").collect()]
    assert sorted(out) == sorted([(i, "metadata") for i in sent] + [(i, "conversion") for i in (3, 4, 5, 6)])


def test_session_without_a_key_draws_one(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    key = pseudonyms.session_key(spark)
    assert len(key) == 64 and pseudonyms.session_key(spark) == key
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert pseudonyms.session_key(spark) != key
