"""Whitening of vectors: centred, uncorrelated components of equal variance, the widest first.

The components come from a QR factorisation of the centred vectors, which keeps the
small variances that a plain covariance matrix blurs (shifted CholeskyQR).  Each pass
over the vectors sums the products of their columns, whose Cholesky factor makes the
columns more orthogonal in the next pass.  A small shift lets the factor exist even if
columns depend on each other.  The product of all factors has the singular values and
directions of the vectors themselves, yet is as small as one vector is long, squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whitespark.llm.common import annotated

COMPONENTS = 32
# Vectors handled at a time.
BLOCK = 1024
# Four passes make columns orthogonal whose widths differ by a factor of up to 10**10.
MAX_PASSES = 6
# Directions narrower than this part of the widest one are rounding errors.
NARROWEST = 1e-12


class Whitening(NamedTuple):
    """Number and sum of the vectors it was fitted on, and of each component the direction (a column), variance and share of all variance."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.n, self.total) @ self.directions / np.sqrt(self.variance)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has no null and no infinite entry, and at least one entry."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where((F.size("embedding") > 0) & finite)


def _centred(vectors: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    # Multiplied before subtracting: this is exact for whole numbers, however far from zero they lie.
    return (n * vectors - total) / n


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, by substitution."""
    found = np.empty_like(rows)
    for i in range(len(factor)):
        found[:, i] = (rows[:, i] - found[:, :i] @ factor[:i, i]) / factor[i, i]
    return found


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    for at in range(0, len(column), BLOCK):
        some = column.slice(at, BLOCK)
        yield some.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(some), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrix ``part(block)`` over all blocks of vectors, added up by matrix row on the executors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch.column(0)):
                found = part(block)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": [*range(len(total))], "sums": [row.tobytes() for row in total]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(*(c.to_pylist() for c in batch.columns)):
                totals[at] = totals.get(at, 0) + np.frombuffer(sums)
        if totals:
            yield pa.RecordBatch.from_pydict({"at": [*totals], "sums": [t.tobytes() for t in totals.values()]})

    schema = "at long, sums binary"
    rows = vectors.select("embedding").mapInArrow(partial, schema).repartition("at").mapInArrow(add, schema).collect()  # one matrix
    return np.stack([np.frombuffer(row["sums"]) for row in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the column ``embedding`` of rows from ``usable_vectors``, which must be of one length.

    Directions without variance are no components, so there may be fewer than asked for,
    or none.  Variances are divided by the number of vectors.
    """
    sizes = vectors.agg(F.count("*").alias("n"), F.min(F.size("embedding")).alias("least"), F.max(F.size("embedding")).alias("most")).first()
    n, width = sizes["n"], sizes["most"] or 0
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    if sizes["least"] != width:
        raise ValueError(f"vectors have {sizes['least']} to {width} entries; whitening needs one length")
    total = _summed(vectors, lambda block: block.sum(0, keepdims=True))[0]
    factors: list[np.ndarray] = []

    def products(block: np.ndarray) -> np.ndarray:
        rows = _centred(block, n, total)
        for factor in factors:
            rows = _solved(rows, factor)
        return rows.T @ rows

    while True:
        gram = _summed(vectors, products)
        widths, turned = np.linalg.eigh(gram)
        settled = len(factors) and (np.abs(widths - 1) < 0.5).all()
        if settled or len(factors) == MAX_PASSES or not widths[-1] > 0:
            break
        shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * widths[-1]
        factors.append(np.linalg.cholesky(gram + min(shift, widths[-1]) * np.eye(width)).T)
    # The columns are nearly orthogonal by now; the root of what is left completes the factor.
    combined = np.sqrt(np.maximum(widths, 0))[:, None] * turned.T
    for factor in reversed(factors):
        combined = combined @ factor
    _, width_of, directions = np.linalg.svd(combined)
    variance = width_of**2 / n
    kept = np.flatnonzero(width_of > NARROWEST * width_of[0])[:components] if width_of[0] > 0 else np.zeros(0, int)
    return Whitening(n, total, directions[kept].T, variance[kept], variance[kept] / (variance.sum() or 1))


def with_whitened(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """Add ``whitened``, the components of ``embedding``, to rows from ``usable_vectors``; a column of that name gives way."""

    def whitened(column: pa.Array) -> pa.Array:
        found = np.concatenate([whitening.apply(block) for block in _blocks(column)])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))

    return annotated(vectors, "whitened", "array<double>", whitened, BLOCK, source="embedding")


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, whose mean is zero, and the identity."""
    if not len(whitening.variance):
        return 0.0

    def products(block: np.ndarray) -> np.ndarray:
        rows = whitening.apply(block)
        return rows.T @ rows

    return float(np.abs(_summed(vectors, products) / whitening.n - np.eye(len(whitening.variance))).max())


def describe_whitening(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector of whole numbers (vec_id, embedding) and component.

    Returns vec_id, component (from 1), n (vectors fitted on), deviation (sum over the entries x of
    (n x - sum of all x)**2, exact, or null if it exceeds a long), whitened, explained (share
    of the variance) and identity_error.  Rows that are not usable are left out.  Rows with
    equal ids are vectors of their own.
    """
    vectors = usable_vectors(rows.select("vec_id", F.col("embedding").cast("array<bigint>").alias("embedding")))
    fitted = fit_whitening(vectors, components)
    error = identity_error(vectors, fitted)
    literal = lambda values: F.array(*map(F.lit, values)) if len(values) else F.array().cast("array<double>")
    n, total = F.lit(fitted.n).cast("long"), F.array(*[F.lit(int(t)).cast("long") for t in fitted.total])
    off = lambda x, t: F.try_subtract(F.try_multiply(n, x), t)
    squares = F.transform(F.zip_with("embedding", total, off), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    found = with_whitened(vectors.withColumn("deviation", deviation), fitted)
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                        F.get(literal(fitted.explained.tolist()), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
