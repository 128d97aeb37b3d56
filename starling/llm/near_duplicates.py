"""Documents whose sets of word shingles are alike: every pair of Jaccard similarity 0.8 or more, and their groups.

Parity sketches find the pairs without comparing all. A set's shingles are dealt
by hash into k parts, and each part is reduced to the XOR of its hashes: a shingle that only
one of two sets has changes one part. Sets that are alike differ by at most d
shingles, d following from their sizes, so k = d + s parts leave s equal ones, the
pigeonhole principle. Bands of sizes fix d and k. That leaves room to skip the parts
that say least, on both sides alike: first the emptiest, then the most
frequent, so passages that many documents share lead to no comparisons, yet no pair is lost.

What is left is compared in rounds. First each member of a group with equal parts is compared with two
pivots of the group. Groups whose other members are still in different components do so again with new pivots, each
different group once; large groups of near copies so grow together. Only members that stay apart after ``PIVOT_ROUNDS`` rounds are compared with each other. A second sketch of parity bits, several for each shingle, rules
out pairs whose Hamming distance alone exceeds what two similar sets can have; its first form, folded to
512 bits, settles most of them. The rest is verified on the whole shingle sets.

Equal sets are one set throughout, so exact copies cost nothing more. Null and empty
texts have no shingles and are linked with nothing; texts of fewer words than a shingle are
one shingle. A part's group holds 6 bytes for each different set in its task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from starling.llm.components import components
from starling.llm.tables import partitions_for, saved

WORDS = 5
#: Two sets are alike when PERCENT * union <= 100 * intersection.
PERCENT = 80
#: Sizes of one band differ by at most this factor.
BAND = 1.5
#: Parts to skip, as shares of d: the emptiest and the most frequent.
SKIP_EMPTY, SKIP_FREQUENT = 0.35, 0.35
ENTRIES_PER_TASK = 2_000_000
SKETCH_LONGS = 8
BITS_PER_SHINGLE = 8
PIVOT_ROUNDS = 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted different hashes of all runs of ``words`` words, A-Z in lower case."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.empty(0, "u8")
    codes = np.fromiter(map(xxh3_64_intdigest, parts), "u8", len(parts))
    size = min(words, len(codes))
    out = np.full(len(codes) - size + 1, size, "u8")
    for i in range(size):
        out = out * _MIX + codes[i:i + len(out)]
    return np.unique(mixed(out))


def set_id(hashes: np.ndarray) -> int:
    return xxh3_64_intdigest(hashes.tobytes()) >> 1


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """A power of two of bits, ``BITS_PER_SHINGLE`` or more for each shingle; each shingle flips one, so two sets' sketches differ in no more bits than the sets in shingles."""
    size = max(64 * SKETCH_LONGS, 1 << (BITS_PER_SHINGLE * len(hashes) - 1).bit_length() if len(hashes) else 0)
    odd = np.bincount((hashes >> np.uint64(20) & np.uint64(size - 1)).astype("i8"), minlength=size) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def folded(bits: np.ndarray) -> np.ndarray:
    """The same sketch with the fewest bits."""
    return np.bitwise_xor.reduce(bits.reshape(-1, SKETCH_LONGS))


def band_of(n: int) -> int:
    return math.floor(math.log(n) / math.log(BAND) + 1e-9)


def band_plan(band: int) -> tuple[int, int, int]:
    """Parts, emptiest parts to skip, and most frequent parts to skip, for pairs whose smaller set is in ``band``:
    the larger has at most 100 / PERCENT times its size."""
    small = BAND ** (band + 1)
    d = math.floor(small * (100 / PERCENT - 1) + 1e-6)
    empty, frequent = math.ceil(SKIP_EMPTY * d), math.ceil(SKIP_FREQUENT * d)
    return 1 + d + empty + frequent, empty, frequent


def part_keys(hashes: np.ndarray, band: int) -> np.ndarray:
    """One key for each part that isn't among the emptiest."""
    k, empty, _ = band_plan(band)
    part = ((hashes >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype("i8")
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    filled, xors = np.zeros(k, "i8"), np.zeros(k, "u8")
    filled[part[starts]] = np.diff(starts, append=len(part))
    xors[part[starts]] = np.bitwise_xor.reduceat(mixed(hashes), starts)
    keys = mixed(xors + np.arange(1, k + 1, dtype="u8") * np.uint64(0xD6E8FEB86659FD93) + np.uint64((band + 1) * 0xA5A3564E27F88693 % 2**64))
    return keys[np.lexsort((keys, filled))[empty:]] if empty else keys


def bands(n: int) -> list[int]:
    """The bands of pairs that a set of ``n`` shingles can be in: as the smaller one, and as the larger one."""
    own = band_of(n)
    below = band_of(math.ceil(n * PERCENT / 100))
    return [own] if below == own else [below, own]


def describe_sets(df: DataFrame, key: str, text: str) -> DataFrame:
    """For each document: the size, id and parity bits of its shingle set, folded and whole."""
    longs = T.ArrayType(T.LongType(), False)
    schema = T.StructType([df.schema[key], T.StructField("n", T.LongType()), T.StructField("set", T.LongType()), T.StructField("bits", longs), T.StructField("all_bits", longs)])

    def run(batches):
        for batch in batches:
            sets = [shingles(t.as_py()) for t in batch.column(text)]
            bits = [parity_bits(s) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(map(len, sets), pa.int64()), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                                              pa.array(map(folded, bits), pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))], names=schema.names)

    return df.select(key, text).mapInArrow(run, schema)


def part_groups(df: DataFrame, text: str, buckets: int) -> DataFrame:
    """(set, band, spare, key, members) for each part key that different sets share. Entries travel packed: one row for each task and bucket."""
    def pack(sets: list[int], own_bands: list[int], keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not sets:
            return
        every, owner = np.concatenate(keys), np.repeat(np.arange(len(keys), dtype="u2"), [len(k) for k in keys])
        bucket = (every % np.uint64(buckets)).astype("i4")
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        ids, levels = np.array(sets, "i8"), np.array(own_bands, "u1")
        for b in np.flatnonzero(np.diff(edges)):
            rows = order[edges[b]:edges[b + 1]]
            used, where = np.unique(owner[rows], return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (
                (every[rows] >> np.uint64(32)).astype("u4"), where.astype("u2"), ids[used], levels[used]))], names=["bucket", "keys", "owners", "sets", "bands"])

    def deal(batches):
        seen: set[int] = set()
        sets, own_bands, keys, held = [], [], [], 0
        for batch in batches:
            for value in batch.column(0):
                hashes = shingles(value.as_py())
                if not len(hashes) or (own := set_id(hashes)) in seen:
                    continue
                seen.add(own)
                for band in bands(len(hashes)):
                    sets.append(own)
                    own_bands.append(band)
                    keys.append(part_keys(hashes, band))
                    held += len(keys[-1])
                if held > 4_000_000 or len(sets) > 65_000:
                    yield from pack(sets, own_bands, keys)
                    sets, own_bands, keys, held = [], [], [], 0
        yield from pack(sets, own_bands, keys)

    def meet(batches):
        packed: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                where = np.frombuffer(row["owners"], "u2")
                packed.setdefault(row["bucket"], []).append((np.frombuffer(row["keys"], "u4"), np.frombuffer(row["sets"], "i8")[where], np.frombuffer(row["bands"], "u1")[where]))
        for bucket, blocks in packed.items():
            keys, sets, levels = (np.concatenate(x) for x in zip(*blocks, strict=True))
            order = np.lexsort((sets, keys))
            keys, sets, levels = keys[order], sets[order], levels[order]
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])])  # a set that several tasks met
            keys, sets, levels = keys[new], sets[new], levels[new]
            _, group, members = np.unique(keys, return_inverse=True, return_counts=True)
            shared = members[group] > 1
            keys, sets, levels, members = keys[shared], sets[shared], levels[shared], members[group][shared]
            known = {b: band_plan(int(b))[2] for b in np.unique(levels)}
            spare = np.array([known[b] for b in levels], "i4")
            for at in range(0, len(keys), 100_000):
                cut = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(sets[cut]), pa.array(levels[cut].astype("i4")), pa.array(spare[cut]),
                                                  pa.array(np.int64(bucket) << 32 | keys[cut].astype("i8")), pa.array(members[cut].astype("i8"))], names=["set", "band", "spare", "key", "members"])

    dealt = df.select(text).mapInArrow(deal, "bucket int, keys binary, owners binary, sets binary, bands binary")
    return dealt.repartitionById(buckets, F.col("bucket")).mapInArrow(meet, "set long, band int, spare int, key long, members long")


def alike_bits(a: str, b: str) -> F.Column:
    """Whether two sketches leave room for similarity: of n + m shingles at most a share can differ."""
    apart = sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    n, m, x, y = (F.col(f"{side}.{name}") for name in ("n", "all_bits") for side in (a, b))
    near = lambda different: (100 + PERCENT) * different <= (100 - PERCENT) * (n + m)
    # Of sets that are alike in size, one has at most twice the bits of the other; its halves together make up for that.
    short = F.least(F.size(x), F.size(y))
    fold = lambda bits: F.when(F.size(bits) == short, bits).otherwise(F.zip_with(F.slice(bits, F.lit(1), short), F.slice(bits, short + 1, short), lambda p, q: p.bitwiseXOR(q)))
    all_apart = F.aggregate(F.zip_with(fold(x), fold(y), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, one: total + one)
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & near(apart) & near(all_apart)


def verified(pairs: DataFrame, df: DataFrame, described: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a, b) of set ids whose whole shingle sets are alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    chosen = described.join(wanted, "set").groupBy("set").agg(F.min(key).alias(key))
    schema = T.StructType([T.StructField("set", T.LongType()), T.StructField("hashes", T.ArrayType(T.LongType(), False))])

    def run(batches):
        for batch in batches:
            sets = [shingles(t.as_py()).view("i8") for t in batch.column("text")]
            for at in range(len(sets)):
                yield pa.RecordBatch.from_arrays([batch.column("set").slice(at, 1), pa.array([sets[at]], pa.list_(pa.int64()))], names=schema.names)

    sets = saved(df.select(key, F.col(text).alias("text")).join(chosen, key).select("set", "text").mapInArrow(run, schema), "shingle_sets")
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col("hashes").alias("x")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("hashes").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def pivots_of(members: DataFrame, turn: int) -> DataFrame:
    """(key, p, q): two members (set, label) of each group of two or more, others in every turn. In the first turn many groups
    choose alike, so that pairs repeat and count once; later each group chooses for itself, so that what is still apart meets many others."""
    member, code = F.struct("set", "label"), F.xxhash64("set", F.col("key") % 4 if turn == 0 else F.col("key"), F.lit(turn))
    return members.groupBy("key").agg(F.min(member).alias("p"), F.min_by(member, F.struct(code, "set")).alias("q"), F.count("*").alias("m")).filter("m > 1").drop("m")


def pivot_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each member (key, set, label) with the pivots of its group that are in other components."""
    return (members.join(pivots_of(members, turn), "key").select("set", "label", F.explode(F.array("p", "q")).alias("pivot")).filter("label != pivot.label")
            .select(F.least("set", "pivot.set").alias("a"), F.greatest("set", "pivot.set").alias("b")).distinct())


def member_pairs(members: DataFrame, facts: DataFrame) -> DataFrame:
    """The members of each group that are in different components and may be alike."""
    rest = members.join(facts, "set")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.set") < F.col("y.set")) & (F.col("x.label") != F.col("y.label"))
    return rest.alias("x").join(rest.alias("y"), apart & alike_bits("x", "y")).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def still_mixed(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """The members without the pivots, which all of them have met, where they belong to different components. Groups of the same members count once."""
    others = members.join(pivots_of(members, turn), "key").filter("set != p.set and set != q.set").select("key", "set")
    placed = saved(others.join(labels, F.col("set") == F.col("node"), "left").select("key", "set", F.coalesce("label", "set").alias("label")), "part_groups")
    mixed_keys = (placed.groupBy("key").agg(F.min("label").alias("l"), F.max("label").alias("h"), F.count("*").alias("m"), F.bit_xor(F.xxhash64("set")).alias("x"), F.bit_xor(F.xxhash64("set", F.lit(1))).alias("y"))
                  .filter("l != h").groupBy("m", "x", "y").agg(F.min("key").alias("key")).select("key"))
    return placed.join(mixed_keys, "key")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id): the smallest key that links reach from each document."""
    spark = df.sparkSession
    described = saved(describe_sets(df, key, text), "shingle_ids")
    entries = described.agg(F.sum("n")).first()[0] or 0
    buckets = partitions_for(0.7 * entries, ENTRIES_PER_TASK, spark)
    shared = part_groups(df, text, buckets)
    order = Window.partitionBy("set", "band").orderBy(F.desc("members"), "key")
    groups = saved(shared.withColumn("rank", F.row_number().over(order)).filter("rank > spare").select("key", "set"), "part_groups")

    facts = described.filter("set is not null").groupBy("set").agg(F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("all_bits").alias("all_bits"))
    labels = links = compared = None
    members = groups.withColumn("label", F.col("set"))
    for turn in range(PIVOT_ROUNDS + 1):
        found = pivot_pairs(members, turn) if turn < PIVOT_ROUNDS else member_pairs(members, facts)
        found = found if compared is None else found.join(compared, ["a", "b"], "left_anti")
        found = saved(found.join(facts.alias("x"), F.col("a") == F.col("x.set")).join(facts.alias("y"), F.col("b") == F.col("y.set"))
                      .filter(alike_bits("x", "y")).select("a", "b"), "pairs")
        if labels is None or not found.isEmpty():
            compared = found if compared is None else compared.unionByName(found)
            new = saved(verified(found, df, described, key, text), "links")
            links = new if links is None else links.unionByName(new)
            labels = saved(components(links), "labels")
        if turn < PIVOT_ROUNDS:
            members = saved(still_mixed(members, labels, turn), "part_groups")

    placed = described.join(labels, F.col("set") == F.col("node"), "left").select(key, "n", F.coalesce("label", "set").alias("label"))
    least = placed.filter("label is not null").groupBy("label").agg(F.min(key).alias("component_id"))
    return (placed.join(least, "label", "left").select(key, F.col("n").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id")))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Each document with the number of its shingles and its group of near copies."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
