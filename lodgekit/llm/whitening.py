"""Whiten embeddings: turn vectors so that their components are uncorrelated and vary by one.

Centred rows are numbered and put into a distributed block matrix. Its transpose
times itself is the scatter, a small matrix whose eigenvectors the driver
computes. A second multiplication, by the whitening matrix, projects the rows.
Only matrices of dimensions x dimensions ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgekit.llm.numbering import numbered
from lodgekit.operators.materialize import materialize

ROWS_PER_BLOCK = 4096
BLOCKS_PER_SUM = 64  # blocks whose products one task adds up
ROWS_PER_MATRIX = 1 << 30  # a block matrix counts rows in 32 bits; more rows make several matrices
NO_SPREAD = 1e-12  # components with a smaller share of the variance are rounding errors


def _matrices(rows: DataFrame, value: str, count: int, dims: int) -> list[tuple[int, BlockMatrix]]:
    """(number of the first row, matrix) for each run of ROWS_PER_MATRIX rows; `rows` are numbered from 0."""
    found = []
    for low in range(0, count, ROWS_PER_MATRIX):
        size = min(ROWS_PER_MATRIX, count - low)
        part = rows.where(F.col("number").between(low, low + size - 1)).select((F.col("number") - low).alias("index"), array_to_vector(value).alias("vector"))
        found.append((low, IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(part, "vector"), size, dims).toBlockMatrix(ROWS_PER_BLOCK, dims)))
    return found


def _scatter(matrices: list[tuple[int, BlockMatrix]]) -> np.ndarray:
    """Sum of row^T row over all rows."""
    total = 0
    for _, matrix in matrices:
        splits = -(-matrix.numRowBlocks // BLOCKS_PER_SUM)
        # The product is a single block. The number of splits, which only the JVM method takes, spreads its sum over tasks.
        java = matrix.transpose()._java_matrix_wrapper._java_model.multiply(matrix._java_matrix_wrapper._java_model, splits)
        total = total + BlockMatrix(java, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
    return total


def _column_sums(rows: DataFrame, value: str, kind: str) -> list:
    """The sum of each array position over all rows."""
    parts = rows.select(F.posexplode(value).alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast(kind)).alias("s")).collect()
    return [r["s"] for r in sorted(parts)]


def _numbers(values: list) -> str:
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def whiten(vectors: DataFrame, components: int = 32, row_id: str = "vec_id", vector: str = "embedding", scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(row_id, n, deviation, whitened, explained, identity_error), one row per vector.

    Entries become the integers floor(scale * entry) + shift. `whitened` holds the
    projections on the first `components` principal components, each divided by
    its standard deviation, and `explained` each one's share of the variance.
    `n` counts the vectors, and `deviation` is the exact sum over dimensions of
    (n * x - sum of x)^2. `identity_error` is the largest entry by which the
    covariance of all whitened rows differs from the identity.

    Vectors that are null or hold a null or a non-finite entry are left out;
    shorter ones count as filled up with zeros. Equal rows count as often as they
    occur. Components without any variance are left out: equal vectors have none,
    and an empty table gives no rows. Entries may reach 10^9 in size.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    whole = vectors.where(sound).select(F.col(row_id).alias("id"), F.transform(value, lambda e: F.floor(e * scale) + shift).alias("x"))
    dims = whole.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(shift).cast("long"), F.lit(dims) - F.size("x")))
    rows = numbered(whole.withColumn("x", filled), [], ["id"])
    count = rows.count() if dims else 0
    sums = _column_sums(rows, "x", "decimal(38,0)") if count else []

    means = F.expr("array(" + ", ".join(f"{s}BD" for s in sums) + ")")
    n = F.lit(count).cast("long")
    gaps = F.zip_with("x", means, lambda x, s: (n * x - s.cast("long")))  # n times the distance from the mean, exact
    squares = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda total, g: (total + g.cast("decimal(19,0)") * g.cast("decimal(19,0)")).cast("decimal(38,0)"))
    centred = rows.select("number", "id", squares.alias("deviation"), F.transform(gaps, lambda g: g / F.lit(float(max(count, 1)))).alias("v"))

    matrices = _matrices(centred, "v", count, dims)
    spread, directions = np.linalg.eigh(_scatter(matrices) / count) if count else (np.zeros(0), np.zeros((0, 0)))
    order = [i for i in np.argsort(-spread)[:components] if spread[i] > NO_SPREAD * spread.sum()]
    if order:
        local = DenseMatrix(dims, len(order), (directions[:, order] / np.sqrt(spread[order])).ravel("F"))
        projected = materialize(reduce(DataFrame.union, [_project(rows.sparkSession, m, local, low) for low, m in matrices]))
        middle = _numbers([s / count for s in _column_sums(projected, "whitened", "double")])
        again = projected.select("number", F.zip_with("whitened", F.expr(middle), lambda a, b: a - b).alias("v"))
        error = float(np.abs(_scatter(_matrices(again, "v", count, len(order))) / count - np.eye(len(order))).max())
    else:
        projected, error = rows.sparkSession.createDataFrame([], "number long, whitened array<double>"), 0.0
    share = _numbers([spread[i] / spread.sum() for i in order])
    return centred.join(projected, "number").select(
        F.col("id").alias(row_id), n.alias("n"), "deviation", "whitened", F.expr(share).alias("explained"), F.lit(error).alias("identity_error")
    )


def _project(spark: SparkSession, matrix: BlockMatrix, whitening: DenseMatrix, low: int) -> DataFrame:
    """(number, whitened): every row of `matrix` times the whitening matrix."""
    right = BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), whitening.numRows, whitening.numCols)
    product = matrix.multiply(right).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)  # a DataFrame; `product.rows` would pass through Python
    return rows.select((F.col("index") + low).alias("number"), vector_to_array("vector").alias("whitened"))


def run_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the first 32 whitened components, one row per component."""
    whitened = whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    long = whitened.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one"))
    return long.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("one.whitened").alias("whitened"), F.col("one.explained").alias("explained"), "identity_error",
    )
