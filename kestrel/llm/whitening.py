"""Whitens embedding vectors: uncorrelated components of variance one.

Entries are first rounded down to whole steps, so that every sum over the
rows is exact in whatever order Spark adds it up. The sums of products of
any two dimensions come from bit planes: a plane holds one bit of a dimension's
values, packed over the rows into 64-bit words. The AND of two planes has
as many bits set as rows have both, so each product sum is a weighted sum of
such counts. They are centred as whole numbers too; only the covariance that
results is turned into floating point and decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

STEPS = 64  # steps per unit of an entry
SHIFT = 1_000_000  # added to every stepped entry
COMPONENTS = 32
# Vectors with larger entries are left out, as those with infinite ones are.
LARGEST = float(1 << 40)
PART_ROWS = 4096


@dataclass
class Whitening:
    """The fitted transformation of ``dims`` dimensions into the components, largest variance first."""

    dims: int
    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray  # one column per component

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / np.trace(self.covariance)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of stepped vectors, one per row."""
        # Whole parts are taken away first, so large values lose no digits.
        whole = [s // self.n for s in self.sums]
        rest = np.array([(s - self.n * w) / self.n for s, w in zip(self.sums, whole)])
        return ((x - np.array(whole, np.int64)) - rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each row, the sum over dimensions of (n * x - sum)^2; null if it doesn't fit in 64 bits."""
        # 64-bit products wrap around, which gives the right sum wherever the sum fits.
        wrapped = np.array([s & 0xFFFFFFFFFFFFFFFF for s in self.sums], np.uint64)
        off = x.astype(np.uint64) * np.uint64(self.n & 0xFFFFFFFFFFFFFFFF) - wrapped
        exact = (off * off).sum(axis=1).astype(np.int64)
        about = ((x.astype(float) * self.n - np.array(self.sums, float)) ** 2).sum(axis=1)
        return [int(v) if size < 2.0 ** 63 else None for v, size in zip(exact, about)]


def usable(vector: F.Column, dims: int | None = None) -> F.Column:
    """Whether a vector has entries, all finite and not null, and ``dims`` of them if given."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) > 0 if dims is None else F.size(vector) == dims) & whole, F.lit(False))


def stepped(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors of an Arrow column as whole steps, one row each."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, dims) + SHIFT


def product_sums(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of any two columns of ``x``, whose last row and column stand for a constant 1.

    So the last column holds the plain sums, and its last entry the number of rows.
    """
    low = x.min(axis=0)
    rest = np.concatenate([(x - low).astype(np.uint64), np.ones((len(x), 1), np.uint64)], axis=1)
    bits = max(int(rest.max()).bit_length(), 1)
    rest = np.concatenate([rest, np.zeros((-len(rest) % 64, rest.shape[1]), np.uint64)])
    planes = np.stack([np.packbits(np.ascontiguousarray((rest >> np.uint64(k) & np.uint64(1)).astype(np.uint8).T), axis=1).view(np.uint64)
                       for k in range(bits)])
    size = rest.shape[1]
    found = np.zeros((size, size), object)
    for a in range(bits):
        for b in range(bits):
            both = np.stack([np.bitwise_count(plane & planes[b]).sum(axis=1, dtype=np.int64) for plane in planes[a]])
            found += both.astype(object) << (a + b)
    # Undo the shift of each dimension to its smallest value.
    low = np.append(low, 0).astype(object)
    sums = found[:, -1]
    return found + np.outer(low, sums) + np.outer(sums, low) + np.outer(low, low) * len(x)


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Fit the transformation to all usable vectors of a column; None if there is none.

    Null vectors and those with null, infinite or NaN entries take no part. If
    vectors differ in length, those of the most frequent length count, the
    longer one among equals. Repeated rows count each time. The driver gets one
    row per pair of dimensions, however many vectors there are. Directions in
    which the vectors don't vary have no component.
    """
    vectors = vectors.select(F.col(column).alias("vector"))
    lengths = vectors.where(usable(F.col("vector"))).groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims = common["dims"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            x = stepped(batch.column(0), dims)
            for k in range(0, len(x), PART_ROWS):
                total = total + product_sums(x[k:k + PART_ROWS])
        if total[-1, -1]:
            i, j = np.triu_indices(dims + 1)
            sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), sums], ["i", "j", "s"])

    parts = vectors.where(usable(F.col("vector"), dims)).mapInArrow(run, "i int, j int, s decimal(38,0)")
    sums = np.zeros((dims + 1, dims + 1), object)
    for r in parts.groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        sums[r.i, r.j] = sums[r.j, r.i] = int(r.s)
    n, first = sums[-1, -1], sums[:-1, -1]
    centred = n * sums[:-1, :-1] - np.outer(first, first)
    covariance = np.array([[v / (n * n) for v in row] for row in centred], float)
    variances, axes = np.linalg.eigh(covariance)
    varies = np.flatnonzero(variances > 1e-12 * max(np.trace(covariance), 1e-300))[::-1]
    return Whitening(dims, n, [int(s) for s in first], covariance, variances[varies], axes[:, varies])


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` for each row whose vector the model can take.

    ``whitened`` has the row's components in order; ``deviation`` is the sum
    over all dimensions of the squared distance to the mean, times n^2. Rows
    without a usable vector are left out; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = stepped(batch.column(1), model.dims)
            white = model.apply(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                                             ["key", "deviation", "whitened"])

    rows = rows.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    key_type = rows.schema["key"].dataType.simpleString()
    return (rows.where(usable(F.col("vector"), model.dims))
            .mapInArrow(run, f"key {key_type}, deviation long, whitened array<double>").withColumnRenamed("key", key))


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, as the largest difference of an entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            white = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            white = np.concatenate([white, np.ones((len(batch), 1))], axis=1)
            total = total + white.T @ white
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["at", "s"])

    found = whitened.select("whitened").mapInArrow(run, "at int, s double").groupBy("at").agg(F.sum("s").alias("s")).collect()
    if not found:
        return 0.0
    size = int(round(len(found) ** 0.5))
    sums = np.zeros(size * size)
    sums[[r["at"] for r in found]] = [r.s for r in found]
    sums = sums.reshape(size, size) / sums[-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(sums[:-1, -1], sums[-1, :-1]) - np.eye(size - 1)).max(initial=0.0))


def whitening_report(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component of ``rows`` (``vec_id``, ``embedding``), fitted to all of them.

    Returns ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` and ``identity_error``, which is measured on the whitened
    vectors. Without any usable vector the result is empty.
    """
    key_type = rows.schema["vec_id"].dataType.simpleString()
    model = fit_whitening(rows)
    if model is None:
        return rows.sparkSession.createDataFrame([], f"vec_id {key_type}, component int, n long, deviation long, whitened double, "
                                                     "explained double, identity_error double")
    white = whiten(rows, model)
    error = identity_error(white)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:components]])
    return (white.select("vec_id", "deviation", F.posexplode(F.slice("whitened", 1, components)).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error")))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whitened components of every embedding."""
    return whitening_report(read_table(spark, sf_dir, "embeddings"))
