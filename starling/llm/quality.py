"""Quality rules and a perplexity band per language.

Base rules count words, symbols, repeated lines and repeated passages of each
text. What passes them is judged by a word n-gram model of the whole corpus with
modified Kneser-Ney smoothing. A text far above the usual perplexity of its
language is noise, one far below it is padding; both are rejected.

**Copies don't count.** Every count is a number of different contexts, not of
occurrences, and the context that a word stands in itself is left out. A
passage repeated in a million texts is therefore as surprising as in one.

**Frequent words** make up at least ``FREQUENT`` of all words, so there are at
most ``1 / FREQUENT``. Their pairs, with all other words as one symbol, are
predicted from the pair's different predecessors. Workers get a table of the pairs that make up at least
``SMALLEST_SHARE`` of all words, so there are at most ``1 / SMALLEST_SHARE``.

**Rare words and all other pairs** have no such bound. Each is asked for in one of many hash buckets: the
words or pairs of a bucket, as sorted arrays, tell in how many contexts each occurs.
Buckets grow in number with the corpus. No word or pair outside the tables is frequent enough to fill one.

Null text has no words and fails the base rules; so does empty text. Rows with a
null language form a language of their own. An empty table gives an empty result.
Repeated rows and ids are judged one by one, equal texts alike.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import saved

SYMBOLS = "#*$%&|<>"
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: The least share of all words that makes a word frequent.
FREQUENT = 1 / 15_000
#: In a small corpus a frequent word must also occur this often.
FEWEST_USES = 10
#: The least share of all words that puts a pair of frequent words into the table for workers.
SMALLEST_SHARE = 1e-6
#: About so many rare words, or pairs outside the table, go into one hash bucket.
BUCKET_WORDS, BUCKET_PAIRS = 8_000_000, 2_000_000
#: How many interquartile ranges beyond the quartiles of log perplexity a language's band reaches.
BAND_REACH = 3.0
#: The interquartile range counts as at least this much, in nats a word: about what unrelated prose of one language has.
LEAST_SPREAD = 0.25
#: The mean over a short text varies more: at this many code points its band is twice as wide.
SHORT_TEXT = 500
#: So many texts are split into words at once.
BLOCK = 1000
_WORD = re.compile(r"[^ \t-\r]")
#: Symbols of the pair model: before the first word, any rare word, then the frequent words.
START, RARE = 0, 1
#: The factor of the word hash, and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in runs of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), "i8", len(words)).astype("u8")
    runs = np.zeros(n, "u8")
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (codes[i:i + n] ^ (codes[i:i + n] >> np.uint64(29)))
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, "i8")
    starts = np.flatnonzero(np.isin(runs, twice))
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(steps[:-1])))


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, lines that repeat an earlier one, words in repeated passages."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    spaces = len(data) - sum(map(len, words))
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash factor and of its inverse."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(n - 1, x, "u8")]), dtype="u8") for x in (FACTOR, INVERSE))


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z in lower case, and the number of the text it stands in."""
    data = [t.encode("utf-8", "replace") for t in texts]
    b = np.frombuffer(b" ".join([*data, b""]), "u1")
    inside = (b != 32) & ((b < 9) | (b > 13))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, back = _powers(1 << max(20, len(b).bit_length()))
    lower = b + np.where((b >= 65) & (b <= 90), 32, 0).astype("u1")
    sums = np.concatenate([np.zeros(1, "u8"), np.cumsum((lower.astype("u8") + np.uint64(1)) * power[:len(b)], dtype="u8")])
    codes = (sums[ends] - sums[starts]) * back[starts]
    for shift in (32, 29):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(FACTOR)
    borders = np.cumsum([len(d) + 1 for d in data])
    return codes ^ (codes >> np.uint64(32)), np.searchsorted(borders, starts, "right")


def blocks_of(column: pa.Array):
    for at in range(0, len(column), BLOCK):
        yield at, *word_codes([t or "" for t in column.slice(at, BLOCK).to_pylist()])


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off a count of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = map(float, counts)
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.95, 1.9, 2.85])


def frequent_words(df: DataFrame, text: str = "text", share: float = FREQUENT, fewest: int = FEWEST_USES) -> tuple[np.ndarray, int]:
    """Sorted codes of the frequent words, and the number of all words. Tasks report words down to a tenth
    of the wanted share, so a word's count misses less than a tenth of the threshold."""
    def run(batches):
        words, counts, total = np.empty(0, "u8"), np.empty(0, "i8"), 0
        for batch in batches:
            for _, codes, _ in blocks_of(batch.column(0)):
                new, n = np.unique(codes, return_counts=True)
                words, where = np.unique(np.concatenate([words, new]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([counts, n]), len(words)).astype("i8")
                total += len(codes)
        own = counts >= share / 10 * total
        yield pa.RecordBatch.from_arrays([pa.array([None, *words[own].astype("i8").tolist()], pa.int64()), pa.array([total, *counts[own].tolist()], pa.int64())], names=["word", "n"])

    counts = df.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = saved(counts, "quality_words")
    total = counts.filter("word is null").agg(F.sum("n")).first()[0] or 0
    words = counts.filter(F.col("word").isNotNull() & (F.col("n") >= max(fewest, share * total))).select("word").toArrow().column(0).to_numpy()
    return np.sort(words.astype("u8")), total


def symbols_of(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    if not len(frequent):
        return np.full(len(codes), RARE)
    at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
    return np.where(frequent[at] == codes, at + 2, RARE)


def before(values: np.ndarray, texts: np.ndarray, start: int = START) -> np.ndarray:
    """The value of each word's predecessor in its text."""
    return np.where(np.diff(texts, prepend=-1) != 0, start, np.concatenate([values[:1], values[:-1]])).astype(values.dtype)


@dataclass(frozen=True)
class PairModel:
    """The most used pairs of symbols in sorted arrays, with their numbers of contexts. ``kept`` is how much of a symbol's
    probability all pairs that start with it hold, ``others`` how many words stand in pairs outside the table."""
    frequent: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kept: np.ndarray
    single: np.ndarray
    taken: np.ndarray
    others: int

    @staticmethod
    def single_words(singles: np.ndarray) -> np.ndarray:
        """The probability of each symbol by itself, from the number of different symbols before it."""
        rest = discounts([np.count_nonzero(singles == k) for k in (1, 2, 3, 4)])[np.minimum(singles, 3)]
        return np.maximum((singles - rest + rest.sum() / len(singles)) / max(1, singles.sum()), 1e-9)

    def contexts(self, pairs: np.ndarray) -> np.ndarray:
        """In how many contexts each pair occurs; 0 if it isn't in the table."""
        if not len(self.pairs):
            return np.zeros(len(pairs), "i8")
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.counts[at], 0)

    def surprise(self, pairs: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """-log p of every pair's second symbol after its first, without the context it stands in."""
        last = pairs >> 16
        weight = lambda count: count - self.taken[np.minimum(count, 3)]
        less = np.maximum(contexts - 1, 0)
        total = np.maximum(self.totals[last] - 1, 1)
        rest = np.clip(1 - (self.kept[last] - weight(contexts) + weight(less)) / total, 1e-6, 1)
        return -np.log(weight(less) / total + rest * self.single[pairs & 65535])


def pairs_of(symbols: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Every symbol with its predecessor, as one number."""
    return before(symbols, texts) << 16 | symbols


def train_pairs(df: DataFrame, frequent: np.ndarray, text: str = "text") -> PairModel:
    """The pair model of all texts. At most ``1 / SMALLEST_SHARE`` pairs and one row a symbol reach the driver."""
    shared = df.sparkSession.sparkContext.broadcast(frequent)

    def merged(parts):
        runs, where = np.unique(np.concatenate([run for run, _ in parts]), return_inverse=True)
        return runs, np.bincount(where, np.concatenate([uses for _, uses in parts]), len(runs)).astype("i8")

    def run(batches):
        seen, fresh = (np.empty(0, "i8"), np.empty(0, "i8")), []
        for batch in batches:
            for _, codes, texts in blocks_of(batch.column(0)):
                w = symbols_of(codes, shared.value)
                v = before(w, texts)
                fresh.append(np.unique(before(v, texts) << 32 | v << 16 | w, return_counts=True))
                if sum(len(runs) for runs, _ in fresh) > max(2_000_000, len(seen[0])):
                    seen, fresh = merged([seen, *fresh]), []
            if len(seen[0]) > 10_000_000:  # enough for one task's memory; the groups below are formed over all tasks anyway
                yield pa.RecordBatch.from_arrays([*map(pa.array, seen)], names=["run", "uses"])
                seen = seen[0][:0], seen[1][:0]
        runs, uses = merged([seen, *fresh])
        for at in range(0, len(runs), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(runs[at:at + 100_000]), pa.array(uses[at:at + 100_000])], names=["run", "uses"])

    runs = df.select(text).mapInArrow(run, "run long, uses long").groupBy("run").agg(F.sum("uses").alias("uses"))
    pairs = saved(runs.groupBy((F.col("run").bitwiseAND(F.lit((1 << 32) - 1))).alias("pair")).agg(F.count("*").alias("n"), F.sum("uses").alias("uses")), "quality_pairs")
    words, *sizes = pairs.agg(F.sum("uses"), *(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first()
    taken = discounts(sizes)
    table = pairs.filter(F.col("uses") >= SMALLEST_SHARE * (words or 0)).toArrow()
    keys, counts, uses = (table.column(c).to_numpy().astype("i8") for c in ("pair", "n", "uses"))

    def each(symbol, *values):
        rows = pairs.groupBy(symbol.alias("symbol")).agg(*(v.alias(f"v{i}") for i, v in enumerate(values))).toArrow()
        return [np.bincount(rows.column("symbol").to_numpy().astype("i8"), rows.column(f"v{i}").to_numpy(), len(frequent) + 2) for i in range(len(values))]

    left = F.col("n") - F.get(F.lit(taken.tolist()), F.least("n", F.lit(3)).cast("int"))
    totals, kept = each(F.shiftright("pair", 16), F.sum("n"), F.sum(left))
    singles = each(F.col("pair").bitwiseAND(F.lit(65535)), F.count("*"))[0].astype("i8")
    order = np.argsort(keys)
    return PairModel(frequent, keys[order], counts[order], totals.astype("i8"), kept, PairModel.single_words(singles), taken, (words or 0) - int(uses.sum()))


def bucket_answers(df: DataFrame, buckets: int, pick, tell, text: str = "text") -> DataFrame:
    """Blocks of texts send words to hash buckets, which answer each block with sums for its texts.
    ``pick`` chooses from a block's word codes and texts: which words to send, and for each its bucket, a code of 32 bits and its
    context in 16. ``tell`` gets the different codes of a bucket with their numbers of contexts, and says which are new, each one's value and how much was taken off."""
    sent = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("texts", "sizes", "words", "last"))])
    told = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("texts", "sizes", "new", "sums")), ("n_new", pa.int64()), ("n_seen", pa.int64()), ("taken", pa.float64())])

    def ask(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, codes, texts in blocks_of(batch.column(0)):
                chosen, bucket, words, last = pick(codes, texts)
                texts = texts[chosen]
                names = batch.column(1).slice(at, BLOCK).to_numpy(zero_copy_only=False)
                block, rows = block + 1, []
                for k in np.unique(bucket):
                    own = bucket == k
                    which, n = np.unique(texts[own], return_counts=True)
                    rows.append((int(k), block, names[which].tobytes(), n.astype("u4").tobytes(), words[own].astype("u4").tobytes(), last[own].astype("u2").tobytes()))
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(sent.names, row, strict=True)) for row in rows], sent)

    def answer(batches):
        asked: dict[int, list] = {}
        for batch in batches:
            for k, *parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                asked.setdefault(k, []).append(parts)
        for k in list(asked):
            blocks, texts, *parts = zip(*asked.pop(k), strict=True)
            sizes, own, last = (np.frombuffer(b"".join(p), kind) for p, kind in zip(parts, ("u4", "u4", "u2"), strict=True))
            different = np.unique(own.astype("u8") << np.uint64(16) | last)
            table, contexts = np.unique((different >> np.uint64(16)).astype("u4"), return_counts=True)
            is_new, values, taken = tell(table, contexts)
            at = np.searchsorted(table, own)
            starts = np.cumsum(sizes, dtype="i8") - sizes
            new = np.add.reduceat(is_new[at].astype("u4"), starts).astype("u4")
            sums = np.add.reduceat(values[at], starts)
            ends = np.cumsum([len(t) // 8 for t in texts])[:-1]
            rows = [dict(zip(told.names, (block, t, *(x.tobytes() for x in xs)), strict=False)) for block, t, *xs in zip(blocks, texts, *(np.split(x, ends) for x in (sizes, new, sums)), strict=True)]
            yield pa.RecordBatch.from_pylist([*rows, {"n_new": int(np.count_nonzero(is_new)), "n_seen": int(contexts.sum()) - len(table), "taken": taken}], told)

    asked = df.select(text, F.xxhash64(text).alias("text_code")).mapInArrow(ask, "bucket int, block long, texts binary, sizes binary, words binary, last binary")
    return asked.repartitionById(buckets, F.col("bucket")).mapInArrow(
        answer, "block long, texts binary, sizes binary, new binary, sums binary, n_new long, n_seen long, taken double")


def text_sums(answers: DataFrame) -> DataFrame:
    """(text_code, n, n_new, value) for each text of each block. A text that stands in several blocks has its sums several times, which leaves means as they are."""
    def add_up(table):
        texts, *parts = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("texts", "i8"), ("sizes", "u4"), ("new", "u4"), ("sums", "f8")))
        codes, where = np.unique(texts, return_inverse=True)
        return pa.table([pa.array(codes), *(pa.array(np.bincount(where, part)) for part in parts)], names=["text_code", "n", "n_new", "value"])

    rows = answers.filter("block is not null").select("block", "texts", "sizes", "new", "sums")
    return rows.groupBy("block").applyInArrow(add_up, "text_code long, n double, n_new double, value double")


def rare_surprise(df: DataFrame, frequent: np.ndarray, words: int, text: str = "text") -> DataFrame:
    """(text_code, rare_surprise): the mean -log p of a text's rare words among all rare words."""
    shared, buckets = df.sparkSession.sparkContext.broadcast(frequent), max(1, math.ceil(words / 2 / BUCKET_WORDS))

    def pick(codes, texts):
        rare = symbols_of(codes, shared.value) == RARE
        own = codes[rare]
        return rare, (own >> np.uint64(40)) % np.uint64(buckets), own, before(codes, texts)[rare]

    def tell(table, contexts):
        others = contexts - 1
        taken = discounts([np.count_nonzero(others == i) for i in (1, 2, 3, 4)])[np.minimum(others, 3)]
        return others == 0, np.log(np.where(others > 0, others - taken, 1)), float(taken.sum())

    answers = saved(bucket_answers(df, buckets, pick, tell, text), "quality_rare")
    new, total, taken = (x or 1 for x in answers.filter("block is null").agg(F.sum("n_new"), F.sum("n_seen"), F.sum("taken")).first())
    each_new = math.log(max(taken, 0.5) / total / new)
    mean = -(F.sum("value") - F.sum(F.col("n") - F.col("n_new")) * math.log(total) + F.sum("n_new") * each_new) / F.sum("n")
    return text_sums(answers).groupBy("text_code").agg(mean.alias("rare_surprise"))


def pair_surprise(df: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """(text_code, pair_surprise): the mean -log p of a text's symbols whose pairs are not in the model's table."""
    shared, buckets = df.sparkSession.sparkContext.broadcast(model), max(1, math.ceil(model.others / BUCKET_PAIRS))

    def pick(codes, texts):
        symbols = symbols_of(codes, shared.value.frequent)
        pairs = pairs_of(symbols, texts)
        other = shared.value.contexts(pairs) == 0
        own = pairs[other]
        return other, (own.astype("u8") * np.uint64(FACTOR) >> np.uint64(40)) % np.uint64(buckets), own, before(before(symbols, texts), texts)[other]

    def tell(table, contexts):
        return np.zeros(len(table), bool), shared.value.surprise(table.astype("i8"), contexts), 0.0

    return text_sums(bucket_answers(df, buckets, pick, tell, text)).groupBy("text_code").agg((F.sum("value") / F.sum("n")).alias("pair_surprise"))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(df: DataFrame, model: PairModel, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The base counts of every text, the surprise of its symbols in all, but for those whose pairs are not in the model's table, and
    the numbers of these and of its rare words; equal texts have equal ``text_code``."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([df.schema[key], df.schema[lang], T.StructField("text_code", T.LongType()), *(T.StructField(c, T.LongType()) for c in COUNTS),
                           T.StructField("n_rare", T.LongType()), T.StructField("n_other_pairs", T.LongType()), T.StructField("surprise", T.DoubleType())])

    def run(batches):
        own = shared.value
        for batch in batches:
            column = batch.column(text)
            counts = list(zip(*(base_counts(t.as_py() or "") for t in column), strict=True)) or [()] * len(COUNTS)
            rare, others, surprise = np.zeros(len(column), "i8"), np.zeros(len(column), "i8"), np.zeros(len(column))
            for at, codes, texts in blocks_of(column):
                symbols = symbols_of(codes, own.frequent)
                size = min(BLOCK, len(column) - at)
                rare[at:at + size] = np.bincount(texts, symbols == RARE, size)
                pairs = pairs_of(symbols, texts)
                contexts = own.contexts(pairs)
                others[at:at + size] = np.bincount(texts, contexts == 0, size)
                surprise[at:at + size] = np.bincount(texts, np.where(contexts > 0, own.surprise(pairs, contexts), 0), size)
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column(lang), batch.column("text_code"), *(pa.array(c, pa.int64()) for c in counts), pa.array(rare), pa.array(others), pa.array(surprise)], names=schema.names)

    return df.select(key, lang, text, F.xxhash64(text).alias("text_code")).mapInArrow(run, schema)


def judge(measured: DataFrame, lang: str = "lang", reach: float = BAND_REACH) -> DataFrame:
    """Add ``base_failed``, the band of the row's language and ``kept``. The bands come from all
    texts that pass the base rules, each counted once however many copies it has; they are as many as there are languages."""
    rows = measured.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                               | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    q = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    texts = rows.filter(~F.col("base_failed")).groupBy(lang, "text_code").agg(F.min("log_perplexity").alias("log_perplexity"))
    bands = (texts.groupBy(F.col(lang).alias("band_lang")).agg(q.alias("q"))
             .select("band_lang", F.col("q")[0].alias("band_low"), F.col("q")[1].alias("band_high")))
    width = reach * F.greatest(F.col("band_high") - F.col("band_low"), F.lit(LEAST_SPREAD)) * (1 + F.sqrt(SHORT_TEXT / F.greatest(F.col("word_chars"), F.lit(1))))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("band_low"), F.col("band_high")), F.lit(True))
    return (rows.join(bands, F.col(lang).eqNullSafe(F.col("band_lang")), "left").drop("band_lang")
            .withColumns({"band_low": F.col("band_low") - width, "band_high": F.col("band_high") + width})
            .withColumn("kept", ~F.col("base_failed") & inside))


def rate_documents(df: DataFrame) -> DataFrame:
    """Base counts, log perplexity a word and verdict of every row of ``df``."""
    frequent, words = frequent_words(df)
    model = train_pairs(df, frequent)
    rated = measure(df, model).join(rare_surprise(df, frequent, words), "text_code", "left").join(pair_surprise(df, model), "text_code", "left")
    total = F.col("surprise") + F.col("n_rare") * F.coalesce("rare_surprise", F.lit(0.0)) + F.col("n_other_pairs") * F.coalesce("pair_surprise", F.lit(0.0))
    return judge(saved(rated.withColumn("log_perplexity", F.when(F.col("n_words") > 0, total / F.col("n_words"))).drop("surprise", "rare_surprise", "pair_surprise", "n_other_pairs"), "quality"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality verdict on every document, with what led to it."""
    rated = rate_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rated.select("doc_id", *COUNTS, "base_failed", "kept", "lang", "log_perplexity", "band_low", "band_high")
