"""Whiten embeddings: rotate and scale them so that their components are
uncorrelated and of variance one.

The centred rows become the blocks of a distributed matrix. Its transpose times
itself is the scatter, which is as wide as the vectors are long and is taken apart
on the driver. The matrix times the eigenvectors, scaled, gives the whitened
rows. All three steps are Spark MLlib's BlockMatrix.

Entries are taken in units of 1/64 as whole numbers, so sums over any number of
rows are exact, and the mean is taken off before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .order import number_within
from .tables import with_row

UNITS, SHIFT = 64, 1_000_000
BLOCK_ROWS = 1024
BLOCKS_A_TASK = 16


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(row, x, index): rows whose vector is there, with entries that are all
    finite, as whole numbers; ``index`` counts them from 0. Vectors of another
    length than most (of two as common lengths, the longer) are left out."""
    entries = F.col(f"`{column}`").cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(f"`{column}`").isNotNull() & sound).select(
        F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != column]).alias("row"),
        F.transform(entries, lambda c: F.floor(c * UNITS) + SHIFT).alias("x"))
    length = (rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n"))
              .agg(F.max_by("length", F.struct("n", "length"))).first()[0])
    return number_within(rows.where(F.size("x") == (length or 0)).withColumn("name", F.xxhash64("x")), [], ["name"],
                         "index").drop("name")


def column_sums(numbered: DataFrame) -> tuple[int, list[int]]:
    """The number of rows and the exact sum of each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.vstack(batch.column("x").to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_pydict({"rows": [len(x)], "sums": [x.sum(axis=0)]})

    parts = numbered.select("x").mapInArrow(add, "rows long, sums array<long>")
    sums = (parts.select("rows", F.posexplode("sums")).groupBy("pos")
            .agg(F.sum("rows"), F.sum(F.col("col").cast("decimal(38,0)"))).orderBy("pos").collect())
    return (sums[0][1] if sums else 0), [int(s[2]) for s in sums]


def centre(numbered: DataFrame, count: int, sums: list[int]) -> DataFrame:
    """(row, index, deviation, centred): ``centred`` is x less the mean;
    ``deviation`` the sum of (count * x - sum)^2, null if it exceeds a long."""
    whole = np.array([s // count for s in sums])
    rest = np.array([s % count / count for s in sums])
    left = np.array([s % count for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.vstack(batch.column("x").to_numpy(zero_copy_only=False)) - whole
                # Whole numbers of any length where 64 bits might not do.
                wide = (count * (float(np.abs(x).max()) + 1)) ** 2 * len(sums) >= 2 ** 62
                far = count * x.astype(object if wide else np.int64) - left
                total = [int(t) if t < 1 << 63 else None for t in (far * far).sum(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("index"), pa.array(total, pa.int64()), pa.array(list(x - rest))],
                    ["row", "index", "deviation", "centred"])

    return numbered.mapInArrow(run, with_row(numbered, "index long, deviation long, centred array<double>"))


def block_matrix(rows: DataFrame, column: str, count: int, width: int) -> BlockMatrix:
    """The array ``column`` of ``rows`` as a matrix; ``index`` is the row's number."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(column).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK_ROWS, width)


def covariance(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, by rows. The sum over its blocks is
    split among tasks, which PySpark's ``multiply`` has no argument for."""
    splits = -(-matrix.numRows() // (BLOCK_ROWS * BLOCKS_A_TASK))
    turned = matrix.transpose()
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / matrix.numRows()


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32) -> tuple[DataFrame, np.ndarray, float, int]:
    """Whitened rows (row, deviation, whitened), an array of up to ``components``
    numbers; each component's share of the variance; the largest difference of
    their covariance from the identity; and the number of rows.

    Components without variance, to rounding, are left out. Repeated rows count
    as often as they occur. Without any sound vector the result is empty.
    """
    spark = vectors.sparkSession
    numbered = whole_vectors(vectors, column)
    count, sums = column_sums(numbered)
    if not count:
        none = numbered.select("row", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return none, np.zeros(0), 0.0, 0
    rows = centre(numbered, count, sums)
    matrix = block_matrix(rows, "centred", count, len(sums))
    spread, directions = np.linalg.eigh(covariance(matrix))
    order = np.argsort(spread)[::-1][:components]
    order = order[spread[order] > spread.max() * len(sums) * 1e-14]
    if not len(order):
        return rows.select("row", "deviation", F.array().cast("array<double>").alias("whitened")), np.zeros(0), 0.0, count
    scaled = directions[:, order] / np.sqrt(spread[order])
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1),
                            len(sums), len(order))
    projected = matrix.multiply(whitening).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))
    kept = (rows.drop("centred").join(found, F.col("index") == F.col("at"))
            .select("index", "row", "deviation", "whitened").checkpoint())
    error = covariance(block_matrix(kept, "whitened", count, len(order))) - np.eye(len(order))
    return kept.drop("index"), spread[order] / spread.sum(), float(np.abs(error).max(initial=0)), count


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's whitened components, one a row."""
    rows, shares, error, count = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(float(s)) for s in shares]) if len(shares) else F.array().cast("array<double>")
    return (rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
            .select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("nth")].alias("explained"), F.lit(error).alias("identity_error")))
