"""The main text of web pages, by wrappers learnt from each host's own pages.

Pages of one host share a template. Each page's DOM tree is aligned with that of the host's typical page (one of the
most frequent layout) by simple tree matching, which pairs equal elements in order so that the most nodes match. A text
that more than half of the host's pages show in the same element is constant there and belongs to the template; what varies is
content. Constant text stays inside an ``article`` element, between varying texts of one element, such as a subheading
that many recipes share, and in a heading that opens a section of varying text. An element that by name or class is a menu,
notice, advert, comment box or the like is template on however few pages, if the host's articles are known to stand elsewhere. Where no
``main``, ``article`` or heading tells, more than half of the pages must have it, and it must hold less than half of the text.
Pages with the same content count once, so copies of an article aren't taken for template. A page that has nothing but
template gives all it has.

Spark counts the texts of all pages, so a host may have any number of them, and their order doesn't matter. Null and
empty html, and pages without text, give the empty text; an empty table gives no rows. Pages without an address share one
host. Nesting deeper than ``DEEPEST`` counts as text of the last level.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import saved

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Never template as a whole, whatever their class.
WHOLE = frozenset("html body main article h1".split())
#: These tell where the article is.
ARTICLE = frozenset("main article h1".split())
NEVER_TEXT = frozenset("head script style noscript template nav footer aside button select textarea iframe svg canvas object dialog menu title".split())
#: Words in class, id or role of elements that often aren't the article.
MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header masthead menu modal nav navbar navigation "
                  "newsletter notice popup promo related replies share sharing sidebar social sponsored subscribe toolbar widget".split())
#: An open element that a new one of these names closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
DEEPEST = 60
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())


class Page(HTMLParser):
    """``blocks``: (path of labels, numbers of these elements, text) in page order, without what is never text.
    A label is the element's name, with a mark if it has one."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.path, self.numbers, self.hidden, self.blocks, self.words, self.seen = [], [], [], [], [], 0
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((tuple(self.path[:DEEPEST]), tuple(self.numbers[:DEEPEST]), text))
        self.words = []

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            return
        self.flush()
        if tag in VOID:
            return
        ends = CLOSES.get(tag)
        if ends or "p" in self.path[-1:]:
            while self.path and self.path[-1].split(".")[0] in (ends or {"p"}) | {"p"}:
                self.leave()
        # other parts of a word, such as a number of its own for each element, say nothing
        words = (w.replace("_", "-").split("-") for name, value in attrs if name in ("class", "id", "role") for w in (value or "").lower().split())
        marks = {"-".join(part if part in MARKS else "" for part in word) for word in words if not MARKS.isdisjoint(word)}
        if tag == "form" or tag == "header" and not any(p.split(".")[0] in ("article", "main") for p in self.path):
            marks |= {tag}
        self.path.append(f"{tag}.{min(marks)}" if marks and tag not in WHOLE else tag)
        self.seen += 1
        self.numbers.append(self.seen)
        self.hidden.append(tag in NEVER_TEXT or bool(self.hidden and self.hidden[-1]))

    def leave(self) -> None:
        self.path.pop()
        self.numbers.pop()
        self.hidden.pop()

    def handle_endtag(self, tag):
        if tag in INLINE:
            return
        self.flush()
        for back in range(len(self.path) - 1, -1, -1):
            if self.path[back].split(".")[0] == tag:
                while len(self.path) > back:
                    self.leave()
                break

    def handle_data(self, data):
        if not (self.hidden and self.hidden[-1]):
            self.words.append(data)


def code_of(text: str) -> str:
    return f"{crc32(text.encode('utf-8', 'replace')):x}.{len(text):x}"


def outline(blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]]) -> list[list]:
    """The page's tree without its texts: for each block, how many elements it shares with the one before, its further labels, and the text's code and length."""
    lines, before = [], ()
    for path, numbers, text in blocks:
        same = 0
        while same < min(len(numbers), len(before)) and numbers[same] == before[same]:
            same += 1
        lines.append([same, " ".join(path[same:]), code_of(text), len(text)])
        before = numbers
    return lines


class Node:
    """An element, or a text: a node without a label. ``shape`` is equal for trees of the same elements."""

    __slots__ = ("children", "code", "label", "length", "number", "shape")

    def __init__(self, label: str, number: int, code: str = "", length: int = 0):
        self.label, self.number, self.code, self.length, self.children, self.shape = label, number, code, length, [], 0

    def close(self) -> Node:
        for child in self.children:
            child.close()
            self.length += child.length
        self.shape = hash((self.label, *(child.shape for child in self.children)))
        return self

    def codes(self) -> set[str]:
        return set().union(*(child.codes() for child in self.children)) if self.children else {self.code}

    def nested(self) -> bool:
        """Whether it holds more than one text."""
        return len(self.children) > 1 or any(child.label for child in self.children)


def tree_of(lines: list[list]) -> Node:
    line, seen = [Node("", 0)], 0
    for same, labels, code, length in lines:
        del line[same + 1:]
        for label in labels.split():
            seen += 1
            line.append(Node(label, seen))
            line[-2].children.append(line[-1])
        line[-1].children.append(Node("", -1, code, length))
    return line[0].close()


def best_scores(weights: Callable[[int], np.ndarray], rows: range, columns: slice) -> np.ndarray:
    """The most that pairs in order can weigh, between all ``rows`` and each beginning of ``columns``."""
    best = np.zeros(len(weights(rows[0])[columns]) + 1, "i8")
    for i in rows:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + weights(i)[columns]))
    return best


def best_pairs(weights: Callable[[int], np.ndarray], top: int, bottom: int, left: int, right: int) -> list[tuple[int, int]]:
    """The pairs in order that weigh the most. Halving the rows keeps only two lines of scores, however many siblings there are."""
    if top == bottom or left == right:
        return []
    if bottom - top == 1:
        at = int(np.argmax(weights(top)[left:right])) + left
        return [(top, at)] if weights(top)[at] else []
    middle = (top + bottom) // 2
    before = best_scores(weights, range(top, middle), slice(left, right))
    after = best_scores(weights, range(bottom - 1, middle - 1, -1), slice(right - 1, left - 1 if left else None, -1))
    cut = left + int(np.argmax(before + after[::-1]))
    return best_pairs(weights, top, middle, left, cut) + best_pairs(weights, middle, bottom, cut, right)


def matched(a: Node, b: Node, known: dict[tuple[int, int], int]) -> int:
    """How many nodes of two trees can be paired in order."""
    if a.label != b.label:
        return 0
    if not a.children or not b.children:
        return 1
    if (a.shape, b.shape) not in known:
        shapes, where = np.unique([child.shape for child in b.children], return_inverse=True)
        one = {child.shape: child for child in b.children}
        lines: dict[int, np.ndarray] = {}

        def weights(i: int) -> np.ndarray:
            child = a.children[i]
            if child.shape not in lines:
                lines[child.shape] = np.array([matched(child, one[int(shape)], known) for shape in shapes])
            return lines[child.shape][where]

        known[a.shape, b.shape] = 1 + int(best_scores(weights, range(len(a.children)), slice(None))[-1])
    return known[a.shape, b.shape]


def aligned(a: list[Node], b: list[Node], known: dict[tuple[int, int], int]) -> dict[int, Node]:
    """For siblings ``a``, by position, their partners in ``b``: simple tree matching, where texts that are the same count as well."""
    if len(a) == len(b) == 1:
        return {0: b[0]} if a[0].label == b[0].label else {}
    texts = [node.codes() for node in b]

    @lru_cache(maxsize=2)
    def weights(i: int) -> np.ndarray:
        own = a[i].codes()
        return np.array([m and m + len(own & codes) for m, codes in ((matched(a[i], node, known), codes) for node, codes in zip(b, texts, strict=True))])

    return {i: b[j] for i, j in best_pairs(weights, 0, len(a), 0, len(b))}


def placed(page: Node, typical: Node) -> Iterator[tuple[str, int, str | None, int]]:
    """(path, element of the typical page, code, length) of each text. Marked elements, and those that tell where an article is, come without a code; so does the page as a whole."""
    known: dict[tuple[int, int], int] = {}

    def walk(node: Node, twin: Node | None, place: int, path: str) -> Iterator[tuple[str, int, str | None, int]]:
        if not node.label or "." in node.label or node.label in ARTICLE:
            yield path, -1, None, node.length
        inner = [child for child in node.children if child.nested()]
        partners = aligned(inner, [child for child in twin.children if child.nested()], known) if twin and inner else {}
        seen = 0
        for child in node.children:
            below = f"{path} {child.label}".strip()
            if not child.label:
                yield path, place, child.code, child.length
            elif child.nested():
                partner = partners.get(seen)
                seen += 1
                yield from walk(child, partner, partner.number if partner else place, below)
            else:
                yield from walk(child, None, place, below)

    return walk(page, typical, 0, "")


@lru_cache(maxsize=64)
def template_of(rules: str) -> tuple[set[str], set[tuple[str, str]]]:
    """Paths of the elements that are template as a whole, and (path, code) of each constant text, from the counts of a host."""
    counts = json.loads(rules)
    texts = {(c["path"], c["code"]) for c in counts if "code" in c}
    elements = {c["path"]: c for c in counts if "code" not in c}
    within = lambda path, outer: path == outer or path.startswith(outer + " ")
    name = lambda path: path.rpartition(" ")[2]
    # a heading that most pages share is the site's name
    articles = [path for path in elements if name(path) in ARTICLE and not (name(path) == "h1" and any(within(p, path) for p, _ in texts))]
    whole = elements[""]
    small = lambda c: 2 * c["n"] > whole["n"] and 2 * c["length"] < whole["length"]
    return {path for path, c in elements.items() if "." in name(path) and not any(within(a, path) for a in articles) and (articles or small(c))}, texts


def belongs(at: int, path: tuple[str, ...], numbers: tuple[int, ...], varying: dict[int, tuple[int, int]]) -> bool:
    """Whether a constant text is part of the varying text around it. ``varying``: for each element, its first and last varying block."""
    if "article" in path:
        return True
    line = (0, *numbers)
    depth = next((d for d in range(len(line) - 1, -1, -1) if line[d] in varying), None)
    if depth is None:
        return False
    first, last = varying[line[depth]]
    section = depth > 0 and path[depth - 1] not in ("html", "body")
    near = depth >= len(line) - 2
    return (section or near) and first < at < last or section and near and path[-1] in SUBHEADINGS and at < last


def main_text(html: str | None, rules: str | None) -> str:
    """The text of a page by the counts of its host."""
    blocks = Page(html or "").blocks
    elements, texts = template_of(rules) if rules else (set(), set())
    own = [b for b in blocks if not any(" ".join(b[0][:n]) in elements for n in range(1, len(b[0]) + 1) if "." in b[0][n - 1])] if elements else blocks
    constant = [bool(texts) and (" ".join(path), code_of(text)) in texts for path, _, text in own]
    varying: dict[int, tuple[int, int]] = {}
    if any(constant):
        for i, (_, numbers, _) in enumerate(own):
            if not constant[i]:
                for number in (0, *numbers):
                    varying[number] = (varying.get(number, (i, i))[0], i)
    left = [text for i, (path, numbers, text) in enumerate(own) if not constant[i] or belongs(i, path, numbers, varying)]
    return "\n".join(left or [text for _, _, text in own or blocks])


def host(url: str = "url") -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(host, rules) for every host that shows text: how many of its pages have each marked element, and the texts that most of them share."""
    def read(batches):
        for batch in batches:
            blocks = [Page(html.as_py() or "").blocks for html in batch.column(1)]
            layouts = [crc32("\n".join(sorted({" ".join(path) for path, _, _ in own})).encode("utf-8", "replace")) for own in blocks]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(layouts, pa.int64()), pa.array([json.dumps(outline(own)) if own else None for own in blocks], pa.string())],
                                              names=["host", "layout", "tree"])

    def align(batches):
        typical = lru_cache(maxsize=64)(lambda tree: tree_of(json.loads(tree)))
        for batch in batches:
            rows = []
            for i, (tree, model) in enumerate(zip(batch.column("tree"), batch.column("typical"), strict=True)):
                found: dict[tuple, int] = {}
                for path, place, code, length in placed(tree_of(json.loads(tree.as_py())), typical(model.as_py())):
                    found[path, place, code] = found.get((path, place, code), 0) + length
                rows += [(i, *key, length) for key, length in found.items()]
            at, path, place, code, length = zip(*rows, strict=True) if rows else [()] * 5
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("host").take(at), batch.column("pages").take(at), pa.array(path, pa.string()), pa.array(place, pa.int64()), pa.array(code, pa.string()), pa.array(length, pa.int64())],
                                              names=["host", "pages", "path", "place", "code", "length"])

    contents = saved(pages.select(host().alias("host"), "html").mapInArrow(read, "host string, layout long, tree string").filter("tree is not null").distinct(), "page_trees")
    layouts = contents.groupBy("host", "layout").agg(F.count("*").alias("n"), F.min(F.xxhash64("tree")).alias("code"))
    chosen = layouts.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "layout", "code")).alias("most")).select("host", "pages", "most.layout", "most.code")
    typical = saved(contents.withColumn("code", F.xxhash64("tree")).join(chosen, ["host", "layout", "code"]).groupBy("host", "pages").agg(F.min("tree").alias("typical")), "typical_pages")
    counts = (contents.join(typical, "host").select("host", "pages", "tree", "typical").mapInArrow(align, "host string, pages long, path string, place long, code string, length long")
              .groupBy("host", "pages", "path", "place", "code").agg(F.count("*").alias("n"), F.sum("length").alias("length")))
    told = counts.filter("code is null or pages > 1 and 2 * n > pages")
    return saved(told.groupBy("host").agg(F.to_json(F.collect_list(F.struct("path", "code", "n", "length"))).alias("rules")), "wrappers")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page."""
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    rules = learn_wrappers(pages)

    def run(batches):
        for batch in batches:
            texts = [main_text(h.as_py(), r.as_py()) for h, r in zip(batch.column("html"), batch.column("rules"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                              names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html", host().alias("host")).join(rules, "host", "left")
    return rows.select("page_id", "url", "html", "rules").mapInArrow(run, schema)


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
