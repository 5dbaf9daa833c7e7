"""Whitening of embeddings by shifted Cholesky QR.

Centred vectors are projected on the directions in which they vary most, and scaled so that every
direction has variance 1 and none is correlated with another. The matrix of centred vectors is
never moved. Each pass over it sums a small Gram matrix, whose Cholesky factor makes the rows
nearly orthogonal by a triangular solve in the next pass. The first factor is shifted, so that it
exists even where directions are almost or wholly dependent. The product R of all factors is what a
QR decomposition gives, and the singular value decomposition of R holds the components.

Only sums over rows reach the driver: a square matrix with one row per dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table
from eventide.workspace import ensure_checkpoint_dir

STEPS = 64
ORIGIN = 1_000_000
COMPONENTS = 16
# Directions whose deviation is smaller than this share of the largest one are rounding errors.
NOISE = 1e-9


def on_grid(vectors: DataFrame, embedding: str = "embedding", steps: int = STEPS, origin: int = ORIGIN) -> DataFrame:
    """Replace the embedding by `x`, its entries in whole steps of 1/64, so that sums over rows are exact.

    Rows whose embedding is null, or holds null or non-finite entries, are left out.
    """
    fit = F.col(embedding).isNotNull() & F.forall(embedding, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    x = F.transform(embedding, lambda c: F.floor(c.cast("double") * steps) + origin)
    return vectors.where(fit).withColumn("__x", x).drop(*{embedding, "x"}).withColumnRenamed("__x", "x")


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def right_solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The rows times the inverse of an upper triangular matrix, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def gram(points: DataFrame, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all points of the outer product of `rows(x)` with itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = rows(rows_of(batch.column(0)))
            total += block.T @ block
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total))], ["i", "amounts"])

    parts = points.select("x").mapInArrow(run, "i int, amounts array<double>")
    sums = parts.select("i", F.posexplode("amounts").alias("j", "amount")).groupBy("i", "j").agg(F.sum("amount").alias("amount")).toArrow()
    out = np.zeros((width, width))
    out[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["amount"].to_numpy()
    return out


@dataclass
class Whitening:
    """Sums over the `n` fitted points, and one column and one variance per component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n times the difference of each point from the mean, without rounding."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def totals(points: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The number of points and their exact sum in every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            total += np.append(rows_of(batch.column(0)).sum(0), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1, dtype=np.int32)), pa.array(total)], ["i", "amount"])

    sums = dict(points.select("x").mapInArrow(run, "i int, amount long").groupBy("i").agg(F.sum("amount")).collect())
    return sums.get(width, 0), np.array([sums.get(i, 0) for i in range(width)], np.int64)


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the distinct points of a table with a column `x` of whole numbers; None if there are none.

    Where points differ in length, those of the commonest length count. There are fewer components than asked for
    where the points vary in fewer directions.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select("x").distinct().checkpoint()
    lengths = points.groupBy(F.size("x").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return None
    width = lengths.width
    points = points.where(F.size("x") == width)
    n, sums = totals(points, width)
    model = Whitening(n, sums, np.eye(width), np.ones(width), np.ones(width))

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = model.centred(x)
        for factor in factors:
            rows = right_solve(rows, factor)
        return rows

    product = np.eye(width)
    for _ in range(2):
        products = gram(points, orthogonal, width)
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 if not factors else width * np.finfo(float).eps
        factors.append(np.linalg.cholesky(products + max(shift * np.trace(products), np.finfo(float).tiny) * np.eye(width)).T)
        product = factors[-1] @ product
    # What is left to orthogonalise is taken by the symmetric root, which exists for dependent directions too.
    left, axes = np.linalg.eigh(gram(points, orthogonal, width))
    product = (np.sqrt(np.maximum(left, 0))[:, None] * axes.T) @ product
    _, deviations, directions = np.linalg.svd(product)

    kept = min(components, int(np.count_nonzero(deviations > NOISE * deviations[0])))
    variances = deviations**2 / n
    model = Whitening(n, sums, directions[:kept].T, variances[:kept], variances[:kept] / max(variances.sum(), np.finfo(float).tiny))
    if kept:
        model.identity_error = float(np.abs(gram(points, model.whitened, kept) / n - np.eye(kept)).max())
    return model


def whitened(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings, one row per vector and component.

    Returns the id, component (from 1, by falling variance), n (distinct vectors fitted), deviation (squared
    distance of n times the vector from the sum of all, exact within 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (how far the whitened covariance is from the identity
    matrix at most).

    Repeated vectors count once in the fit, and every row has its own result; null ids stay. Vectors that are null,
    empty, of an uncommon length, or hold null or non-finite entries have none. Other columns are ignored. If
    all vectors are equal there are no components and no rows.
    """
    points = on_grid(vectors.select(F.col(vec_id).alias("__id"), F.col(embedding).alias("embedding")))
    model = fit(points, components)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = vectors.schema[vec_id].dataType.simpleString()
    schema = f"`{vec_id}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    k = len(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size = rows_of(batch.column("x")), len(batch)
            each = np.repeat(np.arange(size), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("__id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, model.n)),
                 pa.array((model.deviations(x) ** 2).sum(1)[each]), pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, size)),
                 pa.array(np.full(size * k, model.identity_error))],
                [vec_id, *names])

    return points.where(F.size("x") == len(model.sums)).select("__id", "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whitened(read_table(spark, tables_dir, "embeddings"))
