"""Exact top-k search by inner product, with cover trees over the queries and the data alike.

A cover tree halves its radius from level to level: every row lies within a node's radius of its centre. No
inner product between two nodes can exceed that of their centres by more than their radii and lengths allow.
So a pair of nodes is skipped as a whole once that bound is below the worst k-th best score among the queries of
its query node. Nothing is estimated: the result is that of comparing everything.

The top level is shared by all tasks. Its centres come from a sample of at most ``CENTRES`` rows, but every row is dealt
to its nearest centre, and lengths and radii are measured over all rows. First each query looks at the rows of its own
centre; the k-th scores found there then rule out most other centres. The rows of a centre
are split into blocks of at most about ``BLOCK`` rows, each with a tree of its own, so a crowded centre spreads over many tasks.

Components are whole numbers. Vectors that are null, hold null, or have another length than the first query take no part, nor do rows without
an id. Equal scores go to the smaller id. Of several rows with one id, the best score counts; none is a hit for a query of that id.
An empty table, or one without queries, gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import partitions_for, saved

CENTRES = 256
BLOCK = 8192
#: Nodes with at most so many rows aren't split.
LEAF = 64
#: Below this, sums of products are exact in double precision.
EXACT = 2.0**53


@dataclass
class Node:
    """The rows of one node, by number, all within ``radius`` of ``centre``."""
    centre: np.ndarray
    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    @property
    def length(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover(vectors: np.ndarray, rows: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """The cover tree of ``rows`` of ``vectors``: children have half the radius, and no centre lies within another child."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows].mean(0) if centre is None else centre
    node = Node(centre, rows, float(np.sqrt(((vectors[rows] - centre)**2).sum(1).max())))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, groups = rows, []
    while len(left):
        own = vectors[left[0]]
        near = ((vectors[left] - own)**2).sum(1) <= (node.radius / 2)**2
        groups.append((left[near], own))
        left = left[~near]
        if len(groups) > len(rows) / 8:  # rows about equally far from each other: halving the radius separates nothing
            return node
    node.children = [cover(vectors, group, own) for group, own in groups] if len(groups) > 1 else []
    return node


def highest(a: Node, b: Node) -> float:
    """No inner product of a row of ``a`` and one of ``b`` is larger."""
    bound = float(a.centre @ b.centre) + a.radius * b.length + b.radius * a.length + a.radius * b.radius
    return bound + 1e-9 * (a.length + a.radius) * (b.length + b.radius)


class Search:
    """The best rows found so far for each of ``queries``, whose scores below ``least`` are not wanted."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, tree: Node, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.query_ids, self.least, self.k = ids, query_ids, least.copy(), k
        self.whole = vectors, queries
        self.vectors, self.queries = vectors.astype("f8"), queries.astype("f8")
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(self.queries).max(initial=0)) * vectors.shape[1]
        self.exact = largest < EXACT
        self.found = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(queries)
        self.visit(cover(self.queries), tree)

    def visit(self, a: Node, b: Node) -> None:
        if highest(a, b) < self.least[a.rows].min():
            return
        if not a.children and not b.children:
            self.compare(a.rows, b.rows)
        elif not b.children or a.children and a.radius > b.radius:
            for child in a.children:
                self.visit(child, b)
        else:
            for child in sorted(b.children, key=lambda child: -highest(a, child)):
                self.visit(a, child)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        if self.exact:
            scores = (self.queries[queries] @ self.vectors[rows].T).astype("i8")
        else:
            scores = self.whole[1][queries] @ self.whole[0][rows].T
        for q, own in zip(queries, scores, strict=True):
            good = (own >= self.least[q]) & (self.ids[rows] != self.query_ids[q])
            if good.any():
                ids, best = np.concatenate([self.found[q][0], self.ids[rows[good]]]), np.concatenate([self.found[q][1], own[good]])
                order = np.lexsort((ids, -best))
                order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:self.k]
                self.found[q] = ids[order], best[order]
                if len(order) == self.k:
                    self.least[q] = max(self.least[q], best[order[-1]])


def compared(dealt: DataFrame, pairs: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best rows for each query among those of the centres that ``pairs`` (asking, centre) gives it.
    ``dealt`` has for each query the least score that still counts."""
    spark = dealt.sparkSession
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    data = dealt.join(F.broadcast(blocks.join(pairs.select("centre").distinct(), "centre")), "centre").select("centre", block.alias("block"), F.lit(0).alias("side"), "id", "v", F.lit(0).cast("long").alias("least"))
    asked = (dealt.filter("asks").withColumnRenamed("centre", "asking").join(F.broadcast(pairs.join(blocks, "centre")), "asking")
             .select("centre", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).alias("block"), F.lit(1).alias("side"), "id", "v", "least"))

    def run(batches):
        own, ids, parts, block = None, [], [], None
        for batch in batches:
            centre, number, side, every = (batch.column(i).to_numpy() for i in range(4))
            matrix, least = batch.column(4).flatten().to_numpy().reshape(batch.num_rows, -1), batch.column(5).to_numpy()
            steps = np.flatnonzero((np.diff(centre, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0) | (np.diff(side, prepend=-1) != 0))
            for start, end in zip(steps, [*steps[1:], batch.num_rows], strict=True):
                if own != (centre[start], number[start]):
                    own, ids, parts, block = (centre[start], number[start]), [], [], None
                if side[start] == 0:
                    ids.append(every[start:end])
                    parts.append(matrix[start:end])
                elif ids:
                    if block is None:
                        vectors = np.concatenate(parts)
                        block = np.concatenate(ids), vectors, cover(vectors.astype("f8"))
                    search = Search(*block, every[start:end], matrix[start:end], least[start:end], k)
                    query = np.repeat(every[start:end], [len(found) for found, _ in search.found])
                    yield pa.RecordBatch.from_arrays([pa.array(query), *(pa.array(np.concatenate([f[i] for f in search.found])) for i in (0, 1))], names=["query_id", "vec_id", "score"])

    tasks = partitions_for(blocks.agg(F.sum("blocks")).first()[0] or 0, 1, spark)
    return data.unionByName(asked).repartition(tasks, "centre", "block").sortWithinPartitions("centre", "block", "side").mapInArrow(run, "query_id long, vec_id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).filter(F.col("rank") <= k)


def search(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows of largest inner product for each row for which ``queries`` holds."""
    spark = vectors.sparkSession
    rows = vectors.filter(F.col(key).isNotNull() & F.forall(vector, lambda x: x.isNotNull())).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    size = rows.filter("asks").select(F.size("v").alias("n"), "id").orderBy("id").first()
    rows = rows.filter((F.size("v") == (size.n if size else 0)) & (F.size("v") > 0))
    sample = [r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(CENTRES).collect()] if size else []
    centres = np.array(sample, "f8").reshape(len(sample), size.n if size else 0)

    def deal(batches):
        for batch in batches:
            matrix = batch.column("v").flatten().to_numpy().astype("f8").reshape(batch.num_rows, -1)
            apart = (centres**2).sum(1) - 2 * matrix @ centres.T
            own = apart.argmin(1) if batch.num_rows else np.empty(0, "i8")
            radius = np.sqrt(((matrix - centres[own])**2).sum(1)) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype("i4")), pa.array(radius)], names=[*batch.schema.names, "centre", "radius"])

    dealt = saved(rows.mapInArrow(deal, "id long, v array<long>, asks boolean, centre int, radius double"), "dealt_vectors")
    nodes = dealt.groupBy("centre").agg(F.count("*").alias("n"), F.max("radius").alias("radius"), F.max(F.when(F.col("asks"), F.col("radius"))).alias("asking")).orderBy("centre").collect()
    blocks = spark.createDataFrame([(r.centre, -(-r.n // BLOCK)) for r in nodes], "centre int, blocks long")
    lowest = F.lit(-2**63).cast("long")
    own = spark.createDataFrame([(r.centre, r.centre) for r in nodes if r.asking is not None], "asking int, centre int")
    first = saved(best_of(compared(dealt.withColumn("least", lowest), own, blocks, k), k), "nearest_rows")

    worst = first.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least")).distinct()
    asked = saved(dealt.filter("asks").join(worst, "id", "left").withColumn("least", F.coalesce("least", lowest)), "dealt_vectors")
    least = {r.centre: r.least for r in asked.groupBy("centre").agg(F.min("least").alias("least")).collect()}
    node = lambda r, radius: Node(centres[r.centre], np.empty(0), radius)
    open_pairs = [(a.centre, b.centre) for a in nodes if a.asking is not None for b in nodes if a.centre != b.centre and highest(node(a, a.asking), node(b, b.radius)) >= least[a.centre]]
    pairs = spark.createDataFrame(open_pairs, "asking int, centre int")
    every = dealt.filter("not asks").withColumn("least", lowest).unionByName(asked)
    return best_of(first.drop("rank").unionByName(compared(every, pairs, blocks, k)), k).select("query_id", "rank", "vec_id", "score")


def scaled_products(spark, data_dir: str) -> DataFrame:
    """The ten vectors of largest inner product for every hundredth one, with components in steps of 1/1024."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    steps = vectors.filter(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("embedding"))
    return search(steps, F.col("vec_id") % 100 == 0)
