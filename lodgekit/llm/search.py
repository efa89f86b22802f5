"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are scaled to integers and indexed in blocks. In a block, every
dimension is a list of postings (a vector and its component), sorted by the
component and quantised into levels. A query reads, over all dimensions at
once, the segments with the highest impact first (query weight times level) and
adds them up per vector. It stops as soon as the impacts still unread prove
that only a few vectors can be among the best, and scores those exactly. If no
such proof turns up, everything is read, and the quantisation error alone
decides who is scored exactly. No member of the true result is ever lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.operators.materialize import materialize

VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 2_048
LEVELS = 64
READ_DOWN_TO = (0.5, 0.25, 0.125, 0.0)  # of the highest impact, in each round


class ImpactIndex:
    """Postings of one block, by dimension, sorted by component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        self.width = (vectors.max(axis=0) - self.low) // LEVELS + 1
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.levels = np.take_along_axis((vectors - self.low) // self.width, self.order.T, axis=0).T.copy()
        self.top = self.levels[:, -1] if len(vectors) else None

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all vectors that can be among the k best (at least k of them, if there are so many)."""
        count, dims = self.vectors.shape
        if count <= 4 * k:
            return np.arange(count)
        # A posting's impact is its distance from the dimension's worst component, in levels, times this.
        weight = np.abs(query) * self.width
        up = query >= 0
        highest = float((weight * (self.top + 1)).max())
        error = float(weight.sum())  # an impact is known up to one level
        score, seen = np.zeros(count), np.zeros(count)
        read = np.zeros(dims, np.int64)
        for share in READ_DOWN_TO:
            least = share * highest
            where, what = [], []
            for d in np.flatnonzero(weight):
                # Levels from `need` on have an impact of `least` or more; the lists are sorted by level.
                need = int(np.ceil(least / weight[d]))
                if up[d]:
                    stop = count - int(np.searchsorted(self.levels[d], need))
                    part = slice(count - stop, count - read[d])
                    gain = self.levels[d, part]
                else:
                    stop = int(np.searchsorted(self.levels[d], self.top[d] - need, "right"))
                    part = slice(read[d], stop)
                    gain = self.top[d] - self.levels[d, part]
                if stop > read[d]:
                    where.append(self.order[d, part])
                    what.append(gain * float(weight[d]))
                    read[d] = stop
            if where:
                where = np.concatenate(where)
                score += np.bincount(where, np.concatenate(what), count)
                seen += np.bincount(where, minlength=count)
            unread = (np.count_nonzero(weight) - seen) * least
            bar = np.partition(score, count - k)[count - k]
            possible = np.flatnonzero(score + unread + error >= bar)
            if len(possible) <= max(4 * k, count // 64):
                break
        return possible


def _block_results(k: int):
    def search(key, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            rows = [t.column("v").combine_chunks() for t in (vectors, queries)]
            width = max(int(np.max(r.value_lengths().to_numpy(zero_copy_only=False))) for r in rows)
            ids, asked = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            index, wanted = ImpactIndex(_matrix(rows[0], width)), _matrix(rows[1], width)
            for query_id, query in zip(asked, wanted):
                some = index.candidates(query, k + 1)  # the query itself may be among them
                some = some[ids[some] != query_id]
                score = index.vectors[some] @ query
                best = np.lexsort((ids[some], -score))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(ids[some][best])
                out["score"].append(score[best])
        return pa.table({c: pa.array(np.concatenate(x).astype(np.int64) if x else np.zeros(0, np.int64)) for c, x in out.items()})

    return search


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, row_id: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k highest inner products, ties to the smaller id.

    Components become floor(scale * x). Vectors that are null or hold a null or
    a non-finite component take no part, nor do rows without an id. Shorter
    vectors count as filled up with zeros. Exact repeats of a row count once. A
    query is not its own result; ids are integers.
    """

    def whole(table: DataFrame) -> DataFrame:
        value = F.col(vector).cast("array<double>")
        sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        kept = table.where(F.col(row_id).isNotNull() & sound)
        return kept.select(F.col(row_id).cast("long").alias("id"), F.transform(value, lambda x: F.floor(x * scale)).alias("v")).distinct()

    indexed, asked = materialize(whole(vectors)), materialize(whole(queries))
    blocks, packs = (max(1, -(-t.count() // size)) for t, size in ((indexed, VECTORS_PER_BLOCK), (asked, QUERIES_PER_BLOCK)))
    # Every block of vectors meets every block of queries, each pair as a task of bounded size.
    left = indexed.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(blocks))).withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1))))
    right = asked.withColumn("pack", F.pmod(F.xxhash64("id", "v"), F.lit(packs)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack")).applyInArrow(_block_results(k), "query_id long, vec_id long, score long")
    order = "OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return found.selectExpr("query_id", f"row_number() {order} AS rank", "vec_id", "score").where(F.col("rank") <= k)


def run_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
