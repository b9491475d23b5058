"""Whitening of embeddings: centred, uncorrelated and of unit variance.

Vectors lie in the blocks of a distributed matrix.  A product of that matrix
with its own transpose gives the scatter of all vectors, whose eigenvectors are
small enough for one machine; another product projects every vector.

Entries are counted in whole steps (1/256 by default), so means and distances
are sums of integers and come out the same however the rows are dealt.
Repeated vectors count once in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.operators.numbering import sequence_numbers
from shoplane.session import stage

BLOCK_ROWS = 512
#: Blocks that one task of a product holds at a time.
BLOCKS_PER_TASK = 64

OUTPUT = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _blocks(rows: DataFrame, dimensions: int) -> DataFrame:
    """``rows`` (id, x, fit) in numbered blocks, with the size and sum of each block's fit rows."""
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                x = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
                fit = part.column(2).to_numpy(zero_copy_only=False)
                ids = pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), part.column(0))
                sums = pa.array([x[fit].sum(0)], pa.list_(pa.int64()))
                yield pa.record_batch([ids, pa.array([x.tobytes()]), pa.array([fit.tobytes()]), pa.array([int(fit.sum())]), sums], ["ids", "x", "fit", "size", "sums"])

    packed = rows.mapInArrow(pack, f"ids array<{kind}>, x binary, fit binary, size bigint, sums array<bigint>")
    return sequence_numbers(packed.withColumn("_order", F.monotonically_increasing_id()), [F.col("_order").asc()], name="block", presorted=True)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the terms of each block's sum dealt over ``splits`` tasks.

    MLlib can do so, but its Python method has no argument for it.
    """
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock)


def _principal(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns; none that is zero but for rounding."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    real = values > max(values[0], 0) * len(covariance) * np.finfo(float).eps
    return values[real], vectors[:, real]


def whiten(df: DataFrame, components: int, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 256) -> DataFrame:
    """Fit a whitening on the vectors of ``df`` and apply it to each of them.

    Returns the id column and

    * ``n``: the number of distinct vectors, on which it is fitted;
    * ``deviation``: the squared distance from the mean, in steps and times
      ``n`` squared, exact; null if it exceeds 64 bits;
    * ``whitened``: the coordinates along the first ``components`` principal
      axes (fewer if the vectors span fewer), each with unit variance;
    * ``explained``: the share of the variance along each of these axes;
    * ``identity_error``: how far the covariance of ``whitened`` is from the
      identity.

    Vectors that are null or empty, hold a null or a non-finite number, or have
    another length than most are left out.  Repeated rows and null ids are kept
    as they are.  Without variance there are no axes, and no rows either.
    Other columns are not read.
    """
    spark = df.sparkSession
    vectors = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    kind = vectors.schema["id"].dataType.simpleString()
    lengths = vectors.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("rows"))
    usual = lengths.orderBy(F.desc("rows"), F.desc("length")).first()
    nothing = spark.createDataFrame([], f"{id_col} {kind}, {OUTPUT}")
    if usual is None:
        return nothing
    d = usual["length"]

    steps_of = F.transform("vector", lambda c: F.floor(c.cast("double") * steps))
    rows = vectors.where(F.size("vector") == d).select("id", steps_of.alias("x"), F.monotonically_increasing_id().alias("row"))
    rows = stage(rows, "vectors")
    # The first row of each distinct vector is marked by its unique row number: no row travels to its copies.
    first = rows.groupBy("x").agg(F.min("row").alias("first")).select("first")
    marked = rows.join(first, F.col("row") == F.col("first"), "left").select("id", "x", F.col("first").isNotNull().alias("fit"))
    blocks = _blocks(marked, d)

    count, n = blocks.agg(F.max("block"), F.sum("size")).first()
    sums = blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).orderBy("pos").collect()
    sums = np.array([int(r["s"]) for r in sums])
    mean = sums / n

    def matrix(place, fit_only: bool = False) -> BlockMatrix:
        """The centred vectors, each block at its ``place``; with ``fit_only`` repeated vectors are zero."""

        def block(row) -> tuple[tuple[int, int], DenseMatrix]:
            x = np.frombuffer(row["x"], np.int64).reshape(-1, d) - mean
            if fit_only:
                x *= np.frombuffer(row["fit"], bool)[:, None]
            x = np.vstack([x, np.zeros((BLOCK_ROWS - len(x), d))])
            return place(row["block"] - 1), DenseMatrix(BLOCK_ROWS, d, x.ravel("F"))

        return BlockMatrix(blocks.select("block", "x", "fit").rdd.map(block), BLOCK_ROWS, d)

    def below(k: int) -> tuple[int, int]:
        return k, 0

    scatter = _product(matrix(below, fit_only=True).transpose(), matrix(below), -(-count // BLOCKS_PER_TASK)).toLocalMatrix().toArray()
    values, axes = _principal(scatter / n, components)
    m = len(values)
    if not m:
        return nothing
    # MLlib deals a product's blocks as a grid: a square of blocks reaches all tasks, a column would reach few.
    side = int(np.ceil(np.sqrt(count)))
    whitening = DenseMatrix(d, m, (axes / np.sqrt(values)).ravel("F"))
    diagonal = BlockMatrix(spark.sparkContext.parallelize([((c, c), whitening) for c in range(side)]), d, m)
    projected: RDD = _product(matrix(lambda k: divmod(k, side)), diagonal, 1).blocks
    # The product also has blocks of zeros where no vectors lie; they find no partner below.
    coordinates = projected.map(lambda b: (b[0][0] * side + b[0][1] + 1, b[1].toArray().tobytes()))
    coordinates = spark.createDataFrame(coordinates, "number bigint, z binary")
    done = blocks.join(coordinates, F.col("block") == F.col("number")).select("ids", "x", "fit", "z")
    done = stage(done, "whitened-vectors")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each task's part of the covariance of what was whitened."""
        total = np.zeros((m, m))
        for batch in batches:
            for fit, z in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                fit = np.frombuffer(fit, bool)
                z = np.frombuffer(z).reshape(-1, m)[: len(fit)][fit]
                total += z.T @ z
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    parts = done.select("fit", "z").mapInArrow(products, "products array<double>").select(F.posexplode("products"))
    covariance = np.array([r["s"] for r in parts.groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()]).reshape(m, m) / n
    error = float(np.abs(covariance - np.eye(m)).max())
    explained = (values / np.trace(scatter / n)).tolist()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(0)[i].values
                x = np.frombuffer(batch.column(1)[i].as_py(), np.int64).reshape(-1, d)
                z = np.frombuffer(batch.column(2)[i].as_py()).reshape(-1, m)[: len(x)]
                # Sums of 64-bit integers that wrap round are right wherever the true sum fits.
                far = ((n * x.astype(float) - sums.astype(float)) ** 2).sum(1) >= 2.0**63
                distance = ((n * x - sums) ** 2).sum(1)
                columns = [
                    ids,
                    pa.array(np.full(len(x), n)),
                    pa.array(distance, mask=far),
                    pa.array(list(z), pa.list_(pa.float64())),
                    pa.array([explained] * len(x), pa.list_(pa.float64())),
                    pa.array(np.full(len(x), error)),
                ]
                yield pa.record_batch(columns, [id_col, "n", "deviation", "whitened", "explained", "identity_error"])

    return done.select("ids", "x", "z").mapInArrow(unpack, f"{id_col} {kind}, {OUTPUT}")
