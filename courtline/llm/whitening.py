"""Whitening of embedding vectors along their leading principal components.

Spark reduces the table to one covariance matrix, whose size depends on the
vectors' dimension alone. Its leading eigenvalues are found by spectrum slicing:
the inertia of the matrix shifted by ``s`` is the number of eigenvalues on each
side of ``s``, so bisection isolates the k-th largest one without computing the
others. Rayleigh quotient iteration then converges to it, cubically, and the
same counts certify that it is the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import stored

COMPONENTS = 4
# Vectors are compared and measured in steps of 1/256.
STEPS = 256


def inertia(matrix: np.ndarray) -> tuple[int, int]:
    """Numbers of positive and of negative eigenvalues, by a pivoted LDL-transposed factorization.

    Pivots are the largest diagonal entry or, where that is small beside the
    largest other entry, the two rows of that entry; such a pair of rows has one
    eigenvalue of each sign.
    """
    a = np.array(matrix, np.float64)
    zero = np.abs(a).max(initial=0.0) * len(a) * np.finfo(float).eps
    positive = negative = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        other = np.abs(a - np.diag(np.diag(a)))
        p, q = np.unravel_index(other.argmax(), other.shape)
        if max(diagonal[i], other[p, q]) <= zero:
            break
        if diagonal[i] >= 0.64 * other[p, q]:
            rows = [i]
            positive, negative = positive + int(a[i, i] > 0), negative + int(a[i, i] < 0)
        else:
            rows = [int(p), int(q)]
            positive, negative = positive + 1, negative + 1
        keep = np.delete(np.arange(len(a)), rows)
        side = a[np.ix_(keep, rows)]
        a = a[np.ix_(keep, keep)] - side @ np.linalg.solve(a[np.ix_(rows, rows)], side.T)
    return positive, negative


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to working precision are left out. Equal ones get
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    unit = np.eye(size)
    bound = float(np.abs(matrix).sum(axis=0).max(initial=0.0))
    precision = bound * size * np.finfo(float).eps
    values, vectors = [], np.empty((size, 0))

    def above(shift: float) -> int:
        return inertia(matrix - shift * unit)[0]

    for k in range(min(count, above(precision))):
        low, high = precision, bound * (1 + 1e-9) + precision
        n_low, n_high = above(low), 0
        while True:
            middle = (low + high) / 2
            isolated = n_low == k + 1 and n_high == k
            vector = None
            if isolated or high - low <= 4 * precision:
                vector, value = _rayleigh(matrix, middle, vectors)
            if vector is not None and low - 4 * precision <= value <= high + 4 * precision:
                # The counts on both sides say whether this is the k-th eigenvalue.
                gap = 8 * precision
                if above(value + gap) <= k < above(value - gap):
                    break
            if high - low <= precision:
                raise ArithmeticError(f"eigenvalue {k + 1} could not be told from its neighbours")
            n = above(middle)
            low, n_low, high, n_high = (middle, n, high, n_high) if n > k else (low, n_low, middle, n)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[np.ndarray, float]:
    """Rayleigh quotient iteration from near ``shift``, orthogonal to the vectors already found."""
    size = len(matrix)
    vector, value = np.random.default_rng(size).standard_normal(size), shift
    residual = np.inf
    for turn in range(50):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - value * (1 + 1e-14) * np.eye(size), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        off = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if turn > 2 and off >= residual / 2:
            break
        residual = off
        # The first turns stay at the shift, so that the start vector turns to the nearest eigenvalue.
        value = quotient if turn >= 2 else shift
    return vector, quotient


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``: vectors in whole steps, without those that hold null or non-finite entries."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return (
        table.where(F.coalesce(finite, F.lit(False)) & (F.size(v) > 0))
        .select(F.col(id_col).alias("vec_id"), F.transform(v, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))
    )


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def dimension_sums(fit: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the exact sum of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = as_matrix(batch.column("x")).sum(axis=0)
                yield pa.RecordBatch.from_pydict(
                    {"i": np.arange(len(sums), dtype="int32"), "n": np.full(len(sums), batch.num_rows), "s": sums}
                )

    rows = fit.mapInArrow(run, "i int, n bigint, s bigint").groupBy("i").agg(F.sum("n"), F.sum("s"))
    found = sorted(rows.collect())
    return (found[0][1] if found else 0), np.array([r[2] for r in found], np.int64)


def covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """Covariance with divisor ``n``; vectors are centred before they are multiplied."""
    mean = sums / max(n, 1)
    upper = np.triu_indices(len(sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = as_matrix(batch.column("x")).astype(np.float64) - mean if batch.num_rows else total[:0]
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": upper[0].astype("int32"), "j": upper[1].astype("int32"), "v": total[upper]})

    out = np.zeros((len(mean), len(mean)))
    for i, j, v in fit.mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = out[j, i] = v / n
    return out


def projected(vectors: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened``, one number for every column of ``axes``."""
    mean = sums / max(n, 1)
    square = sum(int(s) ** 2 for s in sums)
    most = 2**63 - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x")) if batch.num_rows else np.zeros((0, len(mean)), np.int64)
            # The sum of (n * x - s) ** 2, multiplied out: only its parts fit into 64 bits at every size.
            own, cross = (x * x).sum(axis=1).astype(object), (x * sums).sum(axis=1).astype(object)
            deviation = n * n * own - 2 * n * cross + square
            white = (x - mean) @ axes
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([d if d <= most else None for d in deviation], pa.int64()),
                    pa.array(list(white), pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")


def identity_error(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, at most in any entry."""
    count = axes.shape[1]
    if not count:
        return 0.0
    white = projected(fit.select(F.lit(0).alias("vec_id"), "x"), n, sums, axes)

    def entry(i: int, j: int) -> Column:
        return F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j))

    return float(white.agg(F.array_max(F.array(*[entry(i, j) for i in range(count) for j in range(i + 1)]))).first()[0])


def whiten(
    table: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to variance one.

    Vectors are taken in steps of 1/256. Components are fitted on every distinct
    vector once, so that copies don't pull them. Returns one row per vector and
    component: ``vec_id``, ``component`` (from 1), ``n`` (vectors fitted on),
    ``deviation`` (squared distance from the mean, times ``n`` squared; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are
    left out, and so are vectors of another length than the most frequent one
    (the longer of two equally frequent ones). Repeated rows each get their own
    result. Where the vectors span fewer dimensions than ``components``, only
    these are returned; with one distinct vector or an empty table, nothing is.
    """
    vectors = usable_vectors(table, id_col, vector_col)
    lengths = vectors.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    vectors = vectors.where(F.size("x") == F.lit(usual))
    fit = stored(vectors.groupBy("x").agg(F.lit(True).alias("distinct")).select("x"), "whitening")
    n, sums = dimension_sums(fit)
    matrix = covariance(fit, n, sums)
    values, axes = leading_eigenpairs(matrix, components)
    axes = axes / np.sqrt(values)
    error = identity_error(fit, n, sums, axes)
    shares = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values]) if len(values) else F.array().cast("array<double>")
    return (
        projected(vectors, n, sums, axes)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
