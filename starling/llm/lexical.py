"""Ranked lexical search: the documents that score highest for each of many queries, exactly.

Documents are read once, in whatever partitions they lie. Each task keeps posting lists of the
queries' terms for runs of documents, so postings are never shuffled. Over every posting
list lies a sparse table of range maxima: the greatest impact between any two documents takes two
look-ups. A search starts with the interval of all documents of a run, bounded by the sum of its terms'
maxima. The most promising intervals come first: the document of greatest impact is scored,
and the interval is split there. Intervals whose bound is below the k-th best score are dropped unread;
those with few postings left are scored whole. The best of every run are then merged.

A term is a run of letters, digits and characters beyond ASCII, with only A-Z in lower case.
Null and empty texts have no terms: such documents don't count, such queries find nothing, and so do all queries over an empty table.
Documents without an id are left out; rows with one id are documents of their own. Equal query rows count once; queries with one id but different texts are ranked apart.
Equal scores go to the smaller id. Only the columns named are read, so others may have any name.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import saved

#: Queries whose terms are held at once; more take several passes over the documents.
QUERIES_PER_PASS = 5000
#: Most documents and postings of one run.
RUN_DOCUMENTS, RUN_POSTINGS = 32_768, 500_000
#: An interval with at most so many postings is scored whole.
FEW_POSTINGS = 2048
#: Intervals split at once.
WAVE = 32
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def posting_runs(documents: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """One row for each run of documents: how many have terms, their terms in all, and the postings of the terms in ``numbers``,
    by term and document."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)
    names = ["documents", "length", "ids", "lengths", "terms", "places", "counts"]

    def pack(seen: int, length: int, rows: list[tuple[int, int, Counter]]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[0])
        sizes = [len(found) for _, _, found in rows]
        places = np.repeat(np.arange(len(rows), dtype="i4"), sizes)
        own = np.fromiter((t for _, _, found in rows for t in found), "i4", len(places))
        counts = np.fromiter((n for _, _, found in rows for n in found.values()), "i8", len(places))
        order = np.lexsort((places, own))
        arrays = np.array([r[0] for r in rows], "i8"), np.array([r[1] for r in rows], "i8"), own[order], places[order], counts[order]
        return pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([length]), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], names=names)

    def run(batches):
        numbers = shared.value
        seen, length, rows, postings = 0, 0, [], 0
        for batch in batches:
            for own_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms(value.as_py())
                if not words:
                    continue
                seen, length = seen + 1, length + len(words)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                if found:
                    rows.append((own_id, len(words), found))
                    postings += len(found)
                if len(rows) >= RUN_DOCUMENTS or postings >= RUN_POSTINGS:
                    yield pack(seen, length, rows)
                    seen, length, rows, postings = 0, 0, [], 0
        yield pack(seen, length, rows)

    texts = documents.filter(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.col(text).cast("binary"))
    return texts.mapInArrow(run, "documents long, length long, ids binary, lengths binary, terms binary, places binary, counts binary")


class Postings:
    """The posting lists of one run of documents, each with a sparse table of range maxima."""

    def __init__(self, run: dict, weights: np.ndarray, documents: int, length: int):
        self.ids, lengths = np.frombuffer(run["ids"], "i8"), np.frombuffer(run["lengths"], "i8")
        own, self.places, counts = np.frombuffer(run["terms"], "i4"), np.frombuffer(run["places"], "i4"), np.frombuffer(run["counts"], "i8")
        spread = 10 + 90 * lengths * documents // max(1, length)
        self.impacts = weights[own] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[self.places]))
        self.keys = own.astype("i8") << 32 | self.places
        self.starts = np.searchsorted(own, np.arange(len(weights) + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        #: table[j, i] is where the greatest impact of the 2**j postings from i on stands.
        self.table = np.empty((longest.bit_length(), len(own)), "i4")
        self.table[0] = np.arange(len(own))
        for j in range(1, len(self.table)):
            half, before = 1 << j - 1, self.table[j - 1]
            self.table[j] = before
            near, far = before[:-half], before[half:]
            self.table[j, :-half] = np.where(self.impacts[far] > self.impacts[near], far, near)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range of postings: where its greatest impact stands, and that impact (0 for empty ranges)."""
        some = high > low
        j = np.where(some, np.frexp(high - low)[1] - 1, 0)
        near, far = self.table[j, np.where(some, low, 0)], self.table[j, np.where(some, high - (1 << j), 0)]
        at = np.where(self.impacts[far] > self.impacts[near], far, near)
        return at, np.where(some, self.impacts[at], 0)

    def scored(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents with postings in the ranges, and their scores."""
        sizes = (high - low).ravel()
        at = np.repeat(low.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        places, where = np.unique(self.places[at], return_inverse=True)
        return places, np.bincount(where, self.impacts[at], len(places)).astype("i8")

    def search(self, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for the terms ``wanted``."""
        wanted = wanted[self.starts[wanted] < self.starts[wanted + 1]]
        low, high = self.starts[wanted][None], self.starts[wanted + 1][None]
        places, scores, least = np.empty(0, "i8"), np.empty(0, "i8"), 1
        bounds = self.greatest(low, high)[1].sum(1)
        while True:
            open_ = bounds >= least  # an equal score may belong to a smaller id
            low, high, bounds = low[open_], high[open_], bounds[open_]
            if not len(bounds):
                return self.ids[places], scores
            first = np.argsort(-bounds, kind="stable")
            first, later = first[:WAVE], first[WAVE:]
            few = (high[first] - low[first]).sum(1) <= FEW_POSTINGS
            found, values = self.scored(low[first[few]], high[first[few]])
            a, b = low[first[~few]], high[first[~few]]
            at, impacts = self.greatest(a, b)
            split = self.places[at[np.arange(len(a)), impacts.argmax(1)]].astype("i8")
            targets = wanted[None].astype("i8") << 32 | split[:, None]
            cut = np.clip(np.searchsorted(self.keys, targets), a, b)
            held = (cut < b) & (self.keys[np.minimum(cut, len(self.keys) - 1)] == targets)
            places = np.concatenate([places, found, split])
            scores = np.concatenate([scores, values, np.where(held, self.impacts[np.minimum(cut, len(self.keys) - 1)], 0).sum(1)])
            best = np.lexsort((places, -scores))[:k]
            places, scores = places[best], scores[best]
            least = scores[-1] if len(scores) == k else 1
            low, high = np.concatenate([low[later], a, cut + held]), np.concatenate([high[later], cut, b])
            bounds = np.concatenate([bounds[later], self.greatest(low[len(later):], high[len(later):])[1].sum(1)])


def search_pass(documents: DataFrame, queries: list[tuple[object, bytes]], k: int, key: str, text: str, schema: T.StructType) -> DataFrame:
    """(query id, query number, document id, score): the best ``k`` of every run for each of ``queries``."""
    spark = documents.sparkSession
    wanted = [sorted(set(terms(text))) for _, text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    runs = saved(posting_runs(documents, numbers, key, text), "posting_runs")
    total = runs.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()

    def held(batches):
        for batch in batches:
            for own in batch.column(0):
                term, n = np.unique(np.frombuffer(own.as_py(), "i4"), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n)], names=["term", "n"])

    weights = np.zeros(len(numbers), "i8")
    for row in runs.select("terms").mapInArrow(held, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        weights[row.term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * row.n + 1)))
    asked = [np.array([numbers[t] for t in own], "i8") for own in wanted]
    shared = spark.sparkContext.broadcast((weights, asked, [own_id for own_id, _ in queries]))

    def run(batches):
        weights, asked, ids = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                lists = Postings(batch.slice(at, 1).to_pylist()[0], weights, total.documents, total.length)
                hits = [lists.search(own, k) for own in asked] if len(lists.ids) else []
                query = np.repeat(np.arange(len(hits)), [len(found) for found, _ in hits])
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in query], batch_type), pa.array(query), pa.array(np.concatenate([h[0] for h in hits] or [[]]), pa.int64()),
                                                  pa.array(np.concatenate([h[1] for h in hits] or [[]]), pa.int64())], names=schema.names)

    batch_type = pa.string() if isinstance(schema[0].dataType, T.StringType) else pa.int32() if isinstance(schema[0].dataType, T.IntegerType) else pa.int64()
    return runs.drop("documents", "length").mapInArrow(run, schema)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query id, rank, document id, score) of the ``k`` best documents for each row of ``queries``, whose ids are numbers or text."""
    rows = queries.select(F.col(query), F.col(query_text).cast("binary").alias("asked")).distinct()
    schema = T.StructType([rows.schema[query], T.StructField("query_number", T.LongType()), T.StructField(key, T.LongType()), T.StructField("score", T.LongType())])
    passes = max(1, -(-rows.count() // QUERIES_PER_PASS))
    best = Window.partitionBy("query_number").orderBy(F.desc("score"), key)
    out = None
    for at in range(passes):
        own = rows.filter(F.pmod(F.xxhash64(query, "asked"), F.lit(passes)) == at).collect()
        found = search_pass(documents, [(r[0], r[1]) for r in own], k, key, text, schema)
        ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(query, "rank", key, "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def passages_in_documents(spark, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark passage best: where to look for leaked test data."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
