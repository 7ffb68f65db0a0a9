"""Whitening of embedding vectors, with an exact covariance from bit counts.

Entries become integers.  Every task cuts its vectors into blocks, shifts each dimension
of a block to start at zero and packs its bit planes into 64-bit words, one bit per
vector.  The number of vectors with bit ``a`` set in dimension ``i`` and bit ``b`` in
dimension ``j`` is the count of ones in the AND of two planes, so weighted counts add up to
exact cross-products.  Spark sums them over all tasks; the driver sees one number per pair
of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardline.llm.tables import written
from wardline.session import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 8192
PLANE_WORDS = 1 << 20       # words compared at once
LIMIT = 2.0 ** 36           # larger entries would not leave room for exact sums
ADDED = {"n": "BIGINT", "deviation": "DECIMAL(38,0)", "whitened": "ARRAY<DOUBLE>", "explained": "ARRAY<DOUBLE>",
         "identity_error": "DOUBLE"}


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 32, steps: int = 64) -> DataFrame:
    """The rows of ``vectors``, with each vector projected on whitened principal components.

    An entry ``c`` counts as ``floor(steps * c)``.  Added columns, which replace columns of
    the same names: ``n``, the number of vectors; ``deviation``, the sum over dimensions of
    ``(n * x - sum of x)`` squared, exact (null beyond 38 digits); ``whitened``, the centred
    vector on each component over the square root of its variance; ``explained``, each
    component's share of all variance; ``identity_error``, the largest absolute entry of the
    covariance of ``whitened`` minus the identity.  Components come by falling variance, up
    to ``components``; those without variance are left out, so a single vector or equal
    vectors have none.  A component's largest entry is positive.

    Rows whose vector is null or empty, or holds an entry that is null, not finite or beyond
    2**36, are dropped, as are vectors of another length than most.  Repeated rows count each
    time.  An empty table gives an empty result.
    """
    entry_ok = F.forall(column, lambda v: v.isNotNull() & (F.abs(v) < LIMIT))
    usable = vectors.where((F.size(column) > 0) & entry_ok)
    sums = _cross_products(usable, column, steps)
    kept = usable.select(*[f"`{c}`" for c in vectors.columns if c not in ADDED])
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in ADDED.items()))
    schema = StructType(kept.schema.fields + added.fields)
    most = sums.where("i = j AND i = width").orderBy(F.desc("product"), "width").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = most["width"], int(most["product"])
    products = np.zeros((width + 1, width + 1), object)
    for r in sums.where(F.col("width") == width).collect():
        products[r.i, r.j] = products[r.j, r.i] = int(r["product"])
    total = products[width, :width]
    weights, explained, error = _components(products[:width, :width], total, n, components)
    return (kept.where(F.size(column) == width)
            .mapInArrow(_project(column, steps, n, total, weights, explained, error), schema))


def _entries(vectors: pa.Array, steps: int) -> np.ndarray:
    """Vectors of one length as a matrix of integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * steps).astype(np.int64).reshape(len(vectors), -1)


def _cross_products(vectors: DataFrame, column: str, steps: int) -> DataFrame:
    """Sums over all vectors of ``x[i] * x[j]``, by vector length, for ``i <= j``.

    Each vector ends with an extra entry 1, whose products are the sums of the others and the
    number of vectors.
    """
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(lengths).tolist():
                x = _entries(batch.column(0).take(np.flatnonzero(lengths == width)), steps)
                for start in range(0, len(x), BLOCK_ROWS):
                    totals[width] = totals.get(width, 0) + block_products(x[start:start + BLOCK_ROWS])
        for width, total in totals.items():
            i, j = np.triu_indices(width + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), width), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(total[i, j].tolist(), pa.decimal128(38, 0))], ["width", "i", "j", "product"])

    parts = vectors.select(column).mapInArrow(tasks, "width INT, i INT, j INT, product DECIMAL(38,0)")
    return written(parts.groupBy("width", "i", "j").agg(F.sum("product").alias("product")),
                   new_work_dir(vectors.sparkSession, "whitening"))


def block_products(x: np.ndarray) -> np.ndarray:
    """Exact cross-products of the columns of ``x`` and a column of ones, as Python integers."""
    x = np.hstack([x, np.ones((len(x), 1), np.int64)])
    low = x.min(axis=0)
    x = x - low
    bits = int(x.max()).bit_length()
    padded = np.zeros((-(-len(x) // 64) * 64, x.shape[1]), np.int64)
    padded[:len(x)] = x
    planes = [np.ascontiguousarray(np.packbits((padded >> b & 1).astype(bool), axis=0).T).view(np.uint64)
              for b in range(bits)]
    shifted = np.zeros((x.shape[1], x.shape[1]), object)
    for a in range(bits):
        for b in range(a, bits):
            both = _common_ones(planes[a], planes[b]).astype(object) << (a + b)
            shifted += both if a == b else both + both.T
    low, sums = low.astype(object), x.sum(axis=0).astype(object)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def _common_ones(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For every row of ``a`` and of ``b``, how many bits are set in both."""
    rows = max(1, PLANE_WORDS // b.size)
    return np.vstack([np.bitwise_count(a[i:i + rows, None] & b).sum(axis=2, dtype=np.int64)
                      for i in range(0, len(a), rows)])


def _components(products: np.ndarray, total: np.ndarray, n: int,
                components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Whitening weights by column, explained shares, and the largest error of the result."""
    covariance = ((n * products - np.outer(total, total)) / (n * n)).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    varied = variances > variances.max() * len(covariance) * np.finfo(float).eps
    variances, vectors = variances[varied], vectors[:, varied]
    largest = np.abs(vectors).argmax(axis=0)
    weights = vectors * np.sign(vectors[largest, np.arange(len(largest))]) / np.sqrt(variances)
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(variances))).max(initial=0.0)
    return weights, variances / max(np.trace(covariance), np.finfo(float).tiny), float(error)


def _project(column: str, steps: int, n: int, total: np.ndarray, weights: np.ndarray,
             explained: np.ndarray, error: float):
    mean = total // n
    rest = total - n * mean
    fraction = (rest / n).astype(np.float64)
    mean = mean.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            away = _entries(batch.column(batch.schema.get_field_index(column)), steps) - mean
            most = n * (int(np.abs(away).max()) + 1)
            kind = np.int64 if most * most * len(mean) < 1 << 63 else object
            squares = ((away.astype(kind) * n - rest.astype(kind)) ** 2).sum(axis=1).tolist()
            white = (away - fraction) @ weights
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([n] * len(white), pa.int64()),
                 pa.array([s if s < 10 ** 38 else None for s in squares], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, pa.array(white.ravel())),
                 pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, len(white)))),
                 pa.array([error] * len(white), pa.float64())],
                [*batch.schema.names, *ADDED])
    return run
