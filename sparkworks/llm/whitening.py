"""Whitening of embedding vectors: uncorrelated components of equal variance.

Every entry is scaled to a whole number, so all sums are exact and do not depend on how rows
are split over tasks.  The products of two dimensions are added up without multiplying: the
entries of a block of rows are cut into bit planes, 64 rows to a word, and two planes have as
many rows in common as their AND has bits.  Only sums over pairs of dimensions reach the
driver, whose size depends on the number of dimensions and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkworks.llm.saved import saved
from sparkworks.session import read_table

SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this size count as this size, so that they fit a whole number.
LARGEST = float(1 << 45)


def scaled(vector: Column) -> Column:
    """Each entry ``c`` as ``floor(64 * c) + 1000000``; null if the vector or an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET
    return F.when(usable, F.transform(entries, whole))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in the value of a zero."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    matrix = np.full((len(lengths), width), OFFSET, np.int64)
    matrix[np.arange(width) < lengths[:, None]] = flat
    return matrix


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact ``x.T @ x`` of non-negative whole numbers, from bit planes (Python integers)."""
    rows, width = x.shape
    bits = max(int(x.max(initial=0)).bit_length(), 1)
    planes = np.zeros((bits * width, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        packed = np.packbits(((x >> bit) & 1).astype(np.uint8).T, axis=1)
        planes[bit * width : (bit + 1) * width, : packed.shape[1]] = packed
    planes = planes.view(np.uint64)
    common = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        common[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    common = np.triu(common) + np.triu(common, 1).T
    total = np.zeros((width, width), object if 2 * bits + rows.bit_length() > 62 else np.int64)
    for a in range(bits):
        for b in range(bits):
            total += common[a * width : (a + 1) * width, b * width : (b + 1) * width].astype(total.dtype) * (1 << (a + b))
    return total.astype(object)


def _sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Count, sums and products of this task's rows, measured from ``OFFSET``, as text."""
    count, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
    for batch in batches:
        x = _rows(batch.column(0), width)
        if not len(x):
            continue
        low = x.min(axis=0)
        shifted = x - low
        part = shifted.sum(axis=0).astype(object)
        base = low.astype(object) - OFFSET
        products += cross_products(shifted) + np.outer(base, part) + np.outer(part, base) + len(x) * np.outer(base, base)
        sums += part + len(x) * base
        count += len(x)
    if count:
        places = [(-1, -1, count), *((-1, i, v) for i, v in enumerate(sums))]
        places += [(i, j, products[i, j]) for i in range(width) for j in range(i, width)]
        first, second, values = zip(*places, strict=True)
        yield pa.record_batch([pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(map(str, values))], ["i", "j", "v"])


@dataclass
class Whitening:
    """What whitening a vector needs: exact count and sums, and one projection per component."""

    count: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    has_variance: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of the rows of ``x`` (nan where a component has no variance)."""
        base = np.array([total // self.count for total in self.sums], np.int64)
        rest = np.array([(total % self.count) / self.count for total in self.sums])
        return ((x - base) - rest) @ self.projection

    def deviation(self, x: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(count * x - sum)^2`` of each row."""
        base = np.array([total // self.count for total in self.sums], np.int64)
        rest = np.array([total % self.count for total in self.sums], object)
        near = x - base
        size = int(np.abs(near).max(initial=0))
        if size * size * x.shape[1] >= 1 << 62 or size * self.count * x.shape[1] >= 1 << 62:
            near = near.astype(object)
            squares, mixed = (near * near).sum(axis=1), near @ rest
        else:
            squares, mixed = np.einsum("ij,ij->i", near, near), near @ rest.astype(np.int64)
        constant = int((rest * rest).sum())
        return [self.count * (self.count * int(s) - 2 * int(m)) + constant for s, m in zip(squares, mixed, strict=True)]


def fit(distinct: DataFrame, width: int, components: int) -> Whitening:
    """Fit on the scaled vectors of ``distinct`` (one column); empty tables have no fit."""
    parts = distinct.mapInArrow(lambda batches: _sums(batches, width), "i int, j int, v string")
    found = {(r.i, r.j): int(r.v) for r in parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()}
    count = found[-1, -1]
    near = [found[-1, i] for i in range(width)]
    scatter = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            # Whole numbers up to the division, which rounds once.
            scatter[i, j] = scatter[j, i] = (count * found[i, j] - near[i] * near[j]) / (count * count)
    variances, vectors = np.linalg.eigh(scatter)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, vectors, total = variances[order], vectors[:, order], float(np.trace(scatter))
    has_variance = variances > total * width * np.finfo(float).eps
    spread = np.sqrt(np.where(has_variance, variances, np.nan))
    explained = np.where(has_variance, variances / total if total else 0.0, 0.0)
    return Whitening(count, [s + count * OFFSET for s in near], vectors / spread, explained, has_variance)


def identity_error(distinct: DataFrame, model: Whitening, width: int) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = model.apply(_rows(batch.column(0), width))[:, model.has_variance]
            total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], ["k", "v"])

    size = int(model.has_variance.sum())
    found = distinct.mapInArrow(products, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect() if size else []
    return max((abs(r.v / model.count - (r.k // size == r.k % size)) for r in found), default=0.0)


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Whitened components of every vector, fitted on each distinct scaled vector once.

    Returns one row per vector and component, numbered from 1 by falling variance:
    ``id_col, component, n`` (distinct vectors), ``deviation`` (exact sum over dimensions of
    ``(n * x - sum)^2``), ``whitened, explained`` (share of the variance) and ``identity_error``.

    Vectors that are null or hold a null or an entry that is not finite are left out.  A shorter
    vector goes on with zeros but counts as different.  A component without variance, as in a
    table of equal vectors, is null.  Repeated rows each give rows, a null id stays, and a table
    without usable vectors gives none.  Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("x")).where("x IS NOT NULL")
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    width = distinct.agg(F.max(F.size("x"))).first()[0]
    schema = T.StructType(
        [T.StructField(id_col, rows.schema["id"].dataType), T.StructField("component", T.IntegerType())]
        + [T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0))]
        + [T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")]
    )
    if not width:
        return spark.createDataFrame([], schema)
    model = fit(distinct, width, components)
    error = identity_error(distinct, model, width)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), width)
            values = model.apply(x)
            count, size = values.shape
            owner = np.repeat(np.arange(count), size)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(owner)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                    pa.array(np.full(count * size, model.count)),
                    pa.array([Decimal(d) for d in model.deviation(x)], pa.decimal128(38, 0)).take(pa.array(owner)),
                    pa.array(values.ravel(), from_pandas=True),
                    pa.array(np.tile(model.explained, count)),
                    pa.array(np.full(count * size, error)),
                ],
                schema.names,
            )

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
