"""Whitening of embeddings: coordinates along the principal axes, each with a variance of one.

The centred vectors are the rows of a distributed block matrix. Its transpose
times itself is the scatter, a small matrix whose eigenvectors are computed in the driver;
the block matrix times the whitening matrix made of them gives the new coordinates.

Entries are first cut to whole steps. So sums and means are exact, and vectors are
centred without rounding, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.session import written

#: Steps in one unit of an entry, and what is added to keep them above zero.
STEPS, ZERO = 64, 1_000_000
#: Numbers in a block of the matrix, and blocks that one task multiplies.
BLOCK_SIZE, BLOCKS_AT_ONCE = 1 << 17, 32
#: An axis with less than this share of all variance is flat: rounding alone gives as much.
FLAT = 1e-13


@dataclass
class Axes:
    """What a table of vectors has been whitened by: how many there are, and the variance, share of variance and direction (a column) of each axis."""

    n: int
    variances: np.ndarray
    shares: np.ndarray
    directions: np.ndarray
    identity_error: float


def _matrix(rows: DataFrame, size: int) -> BlockMatrix:
    """Rows (place, values) as a matrix of blocks as wide as the rows."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("place", array_to_vector("values").alias("values")), "values")
    return IndexedRowMatrix(vectors, numCols=size).toBlockMatrix(max(1, BLOCK_SIZE // size), size)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    The result is one block, to which all others add. Splits of the long dimension let many tasks add up
    their own share first; Spark has them in Scala and Java, but Python's multiply doesn't pass them on.
    """
    splits = -(-matrix.numRows() // (matrix.rowsPerBlock * BLOCKS_AT_ONCE))
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    return BlockMatrix(left.call("multiply", right, splits), matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _numbered(rows: DataFrame) -> DataFrame:
    """rows, written once, with their number from 0 on, without gaps, as place."""
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("at", 33)
    sizes = [(r.part, r["count"]) for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect()]
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = rows.sparkSession.createDataFrame([(k, start) for (k, _), start in zip(sizes, before)], "part bigint, start bigint")
    return rows.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("place", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "start", "at")


def _rows(block: tuple[tuple[int, int], DenseMatrix], height: int) -> Iterator[tuple[int, list[float]]]:
    (row, _), values = block
    return zip(range(row * height, row * height + values.numRows), values.toArray().tolist())


def whitened(vectors: DataFrame, most: int = 32) -> tuple[DataFrame, Axes | None]:
    """(vec_id, deviation, values) for each sound row of vectors (vec_id, embedding), and the axes.

    values are the vector's coordinates on the axes of most variance, the most at
    most; over all rows each has mean 0 and variance 1, and no two vary together.
    deviation is the squared distance from the mean, in steps, times the square of
    the number of rows, as a whole number; null if it exceeds a bigint. Axes are unit vectors, by falling variance; flat ones are left out, so a
    single vector, or equal ones, have none.

    Rows are left out if the vector is null or empty, has null or non-finite entries or
    ones beyond 2^40, or has another length than most. Equal rows
    count as often as they occur; a null vec_id is kept. Without sound rows there are no axes.
    """
    entries = F.expr(f"transform(embedding, c -> cast(floor({STEPS}D * c) as bigint) + {ZERO}L)")
    sound = vectors.select("vec_id", "embedding").where(f"size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < {1 << 40})")
    length = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if length is None:
        return vectors.select("vec_id", F.lit(None).cast("bigint").alias("deviation"), F.lit(None).cast("array<double>").alias("values")).limit(0), None
    n, size = length["count"], length["size"]
    rows = _numbered(sound.where(F.size("embedding") == size).select("vec_id", entries.alias("steps")))
    sums = rows.select(F.posexplode("steps")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum")).orderBy("pos").collect()
    sums = ", ".join(f"{row['sum']}BD" for row in sums)
    centred = rows.withColumn("apart", F.expr(f"transform(steps, (x, i) -> cast({n}BD * x - array({sums})[i] as bigint))"))
    matrix = _matrix(centred.select("place", F.expr(f"transform(apart, x -> x / {n}D)").alias("values")), size)
    variances, directions = np.linalg.eigh(_scatter(matrix) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    shares = variances / max(variances.sum(), 1e-300)
    count = min(most, int((shares > FLAT).sum()))
    axes = Axes(n, variances[:count], shares[:count], directions[:, :count], 0.0)
    square = F.expr("if(aggregate(apart, 0D, (a, x) -> a + double(x) * x) < 9e18D, aggregate(apart, 0L, (a, x) -> a + x * x), null)").alias("deviation")
    if not count:
        return centred.select("vec_id", square, F.expr("cast(array() as array<double>)").alias("values")), axes
    turn = DenseMatrix(size, count, (axes.directions / np.sqrt(axes.variances)).ravel(order="F"))
    session = vectors.sparkSession
    turned = matrix.multiply(BlockMatrix(session.sparkContext.parallelize([((0, 0), turn)], 1), size, count))
    height = matrix.rowsPerBlock
    found = written(session.createDataFrame(turned.blocks.flatMap(lambda block: _rows(block, height)), "place bigint, values array<double>"), "whitened")
    axes.identity_error = float(np.abs(_scatter(_matrix(found, count)) / n - np.eye(count)).max())
    return centred.select("place", "vec_id", square).join(found, "place").drop("place"), axes


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """A row for each embedding and axis: the whitened coordinate, and how much of all variance the axis explains."""
    table, axes = whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    shares = ", ".join(f"{share!r}D" for share in (axes.shares.tolist() if axes else []))
    rows = table.select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(axes.n if axes else 0).cast("bigint").alias("n"), "deviation", "whitened",
                       F.expr(f"cast(array({shares})[place] as double)").alias("explained"), F.lit(axes.identity_error if axes else 0.0).alias("identity_error"))
