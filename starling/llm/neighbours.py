"""Nearest neighbours by cosine, over randomly rotated one-bit codes.

Every vector is normalised, rotated by a random orthogonal matrix, and kept as the signs of
its coordinates, packed into 64-bit words, with one correction scalar: its inner product with the
code. A query keeps six bits per coordinate. Counting common bits then estimates each
inner product, and the scalar bounds the error, so only vectors whose upper bound reaches the
k-th best lower bound are compared in full, in double precision.

Candidates are dealt into cells of bounded size and every cell sees all queries, a batch at a time. Vectors that are
null, zero, of another length than the first query, or have null or non-finite components take no part. Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import partitions_for

VECTORS_PER_CELL = 8192
#: Standard deviations of the estimate that its bounds allow for.
REACH = 3.5
QUERY_BITS = 6


def rotation(size: int, seed: int = 0) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    wide = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    wide[:, :bits.shape[1]] = bits
    return np.packbits(wide, axis=1).view("u8")


class Cell:
    """The codes and vectors of one cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(1))
        size = vectors.shape[1]
        self.turn, self.root = rotation(size), np.sqrt(size)
        turned = self.vectors / self.norms[:, None] @ self.turn
        self.codes, self.ones = packed(turned > 0), (turned > 0).sum(1)
        self.fit = np.abs(turned).sum(1) / self.root  # inner product of a vector and its code
        self.error = REACH * np.sqrt(np.maximum(0, 1 - self.fit**2)) / self.fit / np.sqrt(max(1, size - 1))

    def estimates(self, query: np.ndarray) -> tuple[np.ndarray, float]:
        """Estimated cosines with a unit query, and what its own rounding adds to the error."""
        turned = query @ self.turn
        low, step = turned.min(), max(1e-12, np.ptp(turned) / (2**QUERY_BITS - 1))
        levels = np.rint((turned - low) / step).astype("i8")
        common = sum((np.bitwise_count(self.codes & packed((levels >> b & 1).astype(bool)[None])).sum(1, dtype="i8") << b) for b in range(QUERY_BITS))
        signed = 2 * (low * self.ones + step * common) - (low * len(levels) + step * levels.sum())
        return signed / self.root / self.fit, step / 2

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, float]]:
        norm = np.sqrt((query**2).sum())
        about, rounding = self.estimates(query / norm)
        error = self.error + REACH * rounding
        others = self.ids != query_id
        if others.sum() > k:
            lower = np.where(others, about - error, -np.inf)
            others &= about + error >= np.partition(lower, -k)[-k]
        rows = np.flatnonzero(others)
        scores = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * norm)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return [(int(self.ids[rows[i]]), float(scores[i])) for i in best]


def usable(vector: str) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest other vectors of each row for which ``queries`` holds."""
    rows = vectors.filter(usable(vector) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), queries.alias("asks"))
    size = rows.filter("asks").select(F.size("v").alias("n"), "id").orderBy("id").first()
    rows = rows.filter(F.size("v") == (size.n if size else 0))
    cells = max(1, -(-rows.count() // VECTORS_PER_CELL))
    dealt = (rows.select(F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell"), F.lit(0).alias("side"), "id", "v")
             .unionByName(rows.filter("asks").select(F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.lit(1).alias("side"), "id", "v")))

    def run(batches):
        at, ids, parts, cell = None, [], [], None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            matrix = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1)
            edges = np.flatnonzero(np.diff(columns[0] * 2 + columns[1], prepend=-1, append=-1))
            found = []
            for start, end in zip(edges, edges[1:], strict=False):
                if columns[0][start] != at:
                    at, ids, parts, cell = columns[0][start], [], [], None
                if columns[1][start] == 0:
                    ids.append(columns[2][start:end])
                    parts.append(matrix[start:end])
                    continue
                if ids:
                    cell = cell or Cell(np.concatenate(ids), np.concatenate(parts))
                    found += [(int(columns[2][i]), *hit) for i in range(start, end) for hit in cell.nearest(int(columns[2][i]), matrix[i], k)]
            query, near, score = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(near, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "vec_id", "score"])

    tasks = partitions_for(cells, 1, vectors.sparkSession)
    found = dealt.repartition(tasks, "cell").sortWithinPartitions("cell", "side").mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
