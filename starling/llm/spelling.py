"""Spelling variants: for every word of a corpus the words one letter away, and the usual form among them.

Two tries hold the vocabulary, one read forwards and one backwards, and their nodes are
numbered. A pair of numbers (node of a beginning, node of an ending) then stands for a word, or for
a word with one position skipped. Words that differ by one replaced letter meet at a pair that both
reach by a skip; a word with one letter more meets the shorter word where its skip gives the pair of the whole shorter word.
Joining on equal pairs so finds exactly the neighbours, without comparing texts. Words that meet at one
pair differ in a single letter, so they are never more than the alphabet has letters, however large the vocabulary.

Nodes are numbered in sorted order, range by range: a task only looks at the word before. Beginnings that go on from
one range to the next are given one number afterwards; there are at most as many as two words per range have letters.
Null words are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import partitions_for, saved

#: Latin letters with and without accents.
LETTERS = r"[A-Za-zÀ-ÿ]+"
WORDS_PER_RANGE = 200_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word) for every run of letters in every text, A-Z in lower case; null texts have none."""
    return documents.select(key, F.explode(F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(LETTERS), F.lit(0))).alias("word"))


def shared_letters(a: str, b: str) -> int:
    """How many letters two words have in common at their beginnings."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def trie_nodes(words: DataFrame, word: str, ranges: int) -> DataFrame:
    """``words``, whose ``word`` is different in every row, with ``place``, a number that grows with the word, and ``nodes``, the
    numbers of the trie nodes of all its beginnings, from the empty one to the whole word."""
    ranged = words.repartitionByRange(ranges, word).sortWithinPartitions(word).withColumn("part", F.spark_partition_id().cast("long"))

    def number(batches):
        before, line, next_node, row = None, [], 0, 0
        for batch in batches:
            part = batch.column("part")[0].as_py() << 40 if batch.num_rows else 0
            flat, ends = [], [0]
            for own in batch.column(word).to_pylist():
                same = -1 if before is None else shared_letters(before, own)
                new = len(own) - same
                line = line[:same + 1] + list(range(part + next_node, part + next_node + new))
                next_node += new
                before = own
                flat += line
                ends.append(len(flat))
            place = part + row + np.arange(batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))],
                                             names=[*batch.schema.names, "place", "nodes"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema.fields)
    numbered = saved(ranged.mapInArrow(number, f"{fields}, place long, nodes array<long>"), "trie_nodes")
    edges = numbered.groupBy("part").agg(F.min(F.struct(word, "nodes")).alias("first"), F.max(F.struct(word, "nodes")).alias("last")).orderBy("part").collect()
    known: dict[int, int] = {}
    for left, right in zip(edges, edges[1:], strict=False):
        for a, b in list(zip(left["last"].nodes, right["first"].nodes, strict=False))[:shared_letters(left["last"][0], right["first"][0]) + 1]:
            known[b] = known.get(a, a)
    if not known:
        return numbered.drop("part")
    shared = words.sparkSession.sparkContext.broadcast(tuple(np.array(x, "i8") for x in zip(*sorted(known.items()), strict=True)))

    def join_ranges(batches):
        old, new = shared.value
        for batch in batches:
            lists = batch.column("nodes")
            flat = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(old, flat), len(old) - 1)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), pa.int32())
            renamed = pa.ListArray.from_arrays(offsets, pa.array(np.where(old[at] == flat, new[at], flat)))
            yield batch.set_column(batch.schema.get_field_index("nodes"), "nodes", renamed)

    return numbered.mapInArrow(join_ranges, numbered.schema).drop("part")


def node_pairs(word: Column, forwards: Column, backwards: Column) -> Column:
    """What a word is joined on: the pairs of the whole word, then those with each position skipped. ``once`` marks one skip of
    each run of equal letters, as skipping any of them gives the same word."""
    n = F.length(word)
    once = F.transform(F.sequence(F.lit(1), n), lambda i: (i == 1) | (word.substr(i, F.lit(1)) != word.substr(i - 1, F.lit(1))))
    whole = F.transform(F.arrays_zip(forwards.alias("a"), F.reverse(backwards).alias("b")), lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), F.lit(False).alias("skip"), F.lit(True).alias("once")))
    skipped = F.transform(F.arrays_zip(F.slice(forwards, 1, n).alias("a"), F.reverse(F.slice(backwards, 1, n)).alias("b"), once.alias("once")),
                          lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"), F.lit(True).alias("skip"), p["once"].alias("once")))
    return F.concat(whole, skipped)


def neighbours(words: DataFrame) -> DataFrame:
    """(place, n_near, best) for each of ``words`` (place, word, n, forwards, backwards) with a word one letter away: how many there are, and n and
    place of the most frequent; ``best.place`` is negative, so that of equal ones the first in the alphabet is the greatest."""
    met = (words.select("place", "n", F.explode(node_pairs(F.col("word"), F.col("forwards"), F.col("backwards"))).alias("p")).groupBy("p.a", "p.b")
           .agg(F.collect_list(F.struct("n", (-F.col("place")).alias("place"), "p.skip", "p.once")).alias("met")).filter("size(met) > 1"))

    def near(own: Column) -> Column:
        return F.filter("met", lambda other: F.when(own["skip"] & other["skip"], own["place"] != other["place"]).otherwise((own["skip"] != other["skip"]) & own["once"] & other["once"]))

    sides = met.select(F.explode(F.transform("met", lambda own: F.struct((-own["place"]).alias("place"), near(own).alias("near")))).alias("x")).filter("size(x.near) > 0")
    best = F.array_max(F.transform("x.near", lambda other: F.struct(other["n"].alias("n"), other["place"].alias("place"))))
    return sides.groupBy("x.place").agg(F.sum(F.size("x.near")).alias("n_near"), F.max(best).alias("best"))


def group_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different ``word`` of at least ``least_letters`` letters that ``words`` holds at least ``least_count`` times.

    ``form`` is the most frequent word one letter away if it is at least ``times`` as frequent, else null;
    ``root`` is where following forms ends. Of equally frequent words the first by code point counts."""
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in a circle")
    counted = saved(words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "vocabulary")
    ranges = partitions_for(counted.count(), WORDS_PER_RANGE, words.sparkSession)
    forwards = saved(trie_nodes(counted, "word", ranges).withColumnRenamed("nodes", "forwards"), "vocabulary")
    backwards = trie_nodes(forwards.select(F.col("place").alias("own"), F.reverse("word").alias("drow")), "drow", ranges).select(F.col("own").alias("place"), F.col("nodes").alias("backwards"))
    near = saved(neighbours(forwards.join(backwards, "place")), "near_words")

    known = forwards.select("place", "word", "n")
    usual = known.join(near, "place").filter(F.col("best.n") >= times * F.col("n")).select("place", (-F.col("best.place")).alias("form"), F.col("best.n").alias("form_n"))
    roots = saved(usual.withColumn("root", F.col("form")), "word_forms")
    for _ in range(math.ceil(math.log2(63 / math.log2(times)))):  # each form is ``times`` as frequent, so chains are short, and every round doubles the steps
        onward = roots.select(F.col("place").alias("root"), F.col("root").alias("onward"))
        roots = saved(roots.join(onward, "root", "left").select("place", "form", "form_n", F.coalesce("onward", "root").alias("root")), "word_forms")
    named = (roots.join(known.select(F.col("place").alias("form"), F.col("word").alias("form_word")), "form")
             .join(known.select(F.col("place").alias("root"), F.col("word").alias("root_word")), "root").select("place", "form_word", "root_word", "form_n"))
    return (known.join(near.select("place", "n_near"), "place", "left").join(named, "place", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
