"""Whitening embeddings along their leading principal components.

The covariance is added up by the executors and only then, a small square
matrix, looked at by the driver.  Its leading eigenvalues are found by
spectrum slicing: the signs in an LDLᵀ factorisation of the shifted matrix say
how many eigenvalues lie above the shift, so halving an interval isolates
each one.  Rayleigh quotient iteration then converges to it cubically, and a
last pair of counts proves its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from epilake.llm.common import written

#: Scaled entries are cut off beyond this size, so that their differences fit into a long.
LARGEST = 1 << 61
_PIVOT = (1 + sqrt(17)) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``.

    They are as many as D of the LDLᵀ factorisation of ``matrix - shift``
    has positive ones.  Pivots of one or two rows are chosen so that no entry
    grows much; one of two rows has an eigenvalue of either sign.
    """
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = 1
        if len(left) > 1:
            other = 1 + int(np.argmax(np.abs(left[1:, 0])))
            first, beside = abs(left[0, 0]), abs(left[other, 0])
            if first < _PIVOT * beside:
                largest = np.abs(np.delete(left[other], other)).max()
                if first * largest < _PIVOT * beside**2:
                    size = 1 if abs(left[other, other]) >= _PIVOT * largest else 2
                    order = np.arange(len(left))
                    order[[size - 1, other]] = order[[other, size - 1]]
                    left = left[np.ix_(order, order)]
        pivot, below = left[:size, :size], left[size:, :size]
        left = left[size:, size:]
        if size == 2:
            above += 1
        elif pivot[0, 0] == 0:
            continue  # the whole column is zero: an eigenvalue at the shift
        else:
            above += int(pivot[0, 0] > 0)
        left = left - below @ np.linalg.solve(pivot, below.T)
    return above


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero to double precision are left out.  Of equal
    ones, any orthonormal eigenvectors are given.
    """
    size = len(covariance)
    bound = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    error = 4 * size * np.finfo(float).eps * bound
    values, vectors = [], np.zeros((size, 0))
    for number in range(1, min(count, count_above(covariance, error) if bound else 0) + 1):
        low, high = error, 2 * bound
        # At least `number` eigenvalues lie above low, fewer above high.
        while high - low > error:
            low, high = _half(covariance, number, low, high)
            if count_above(covariance, low) == number == count_above(covariance, high) + 1:
                break
        value, vector = _converged(covariance, number, low, high, vectors, error)
        if not count_above(covariance, value + error) < number <= count_above(covariance, value - error):
            raise ArithmeticError(f"eigenvalue {number} was not isolated")
        values.append(value)
        vectors = np.column_stack((vectors, vector))
    return np.array(values), vectors


def _half(matrix: np.ndarray, number: int, low: float, high: float) -> tuple[float, float]:
    """The half of an interval that holds the eigenvalue of this number."""
    middle = (low + high) / 2
    return (middle, high) if count_above(matrix, middle) >= number else (low, middle)


def _converged(
    matrix: np.ndarray, number: int, low: float, high: float, known: np.ndarray, error: float
) -> tuple[float, np.ndarray]:
    """The eigenvalue between ``low`` and ``high`` and its vector, orthogonal to the known ones.

    An eigenvalue lies within the residual around the Rayleigh quotient.  Once
    that range is inside the interval, the quotient is the next shift; until
    then the interval is halved and its middle is, to which no other
    eigenvalue is closer.
    """
    vector, best = np.random.default_rng(0).normal(size=len(matrix)), None
    shift = (low + high) / 2
    for _ in range(100):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + error) * np.eye(len(matrix)), vector)
        for _ in range(2):  # once is not enough if little is left
            vector = vector - known @ (known.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        rest = float(np.linalg.norm(matrix @ vector - value * vector))
        inside = low - error <= value - rest and value + rest <= high + error
        if inside and best and rest >= best[0] and best[0] <= error:
            return best[1], best[2]
        if inside and (best is None or rest < best[0]):
            best = (rest, value, vector)
        if not inside and high - low > error:
            low, high = _half(matrix, number, low, high)
        shift = value if inside else (low + high) / 2
    if best is None:
        raise ArithmeticError("no eigenvector was found in the interval")
    return best[1], best[2]


def _vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values of a column of vectors without nulls, the place and the length of each vector."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    return values, offsets[:-1], np.diff(offsets)


def scaled_vectors(embeddings: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector's entries times ``scale``, rounded down.

    Rows whose vector is null, empty or holds a null or non-finite entry are dropped.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column(1)), 0), 0))
            if not batch.num_rows:
                continue
            values, starts, sizes = _vectors(batch.column(1).cast(pa.list_(pa.float64())))
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
            values = values[inner]  # a null entry has become NaN
            usable = np.logical_and.reduceat(np.isfinite(values), np.cumsum(sizes) - sizes)
            whole = np.clip(np.floor(values[np.repeat(usable, sizes)] * scale), -LARGEST, LARGEST).astype(np.int64)
            offsets = np.concatenate(([0], np.cumsum(sizes[usable]))).astype(np.int32)
            vectors = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole))
            yield pa.record_batch([batch.column(0).filter(pa.array(usable)), vectors], ["vec_id", "x"])

    return embeddings.select("vec_id", column).mapInArrow(scaled, "vec_id long, x array<long>")


def _matrices(batches: Iterator[pa.RecordBatch], column: int, size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The vectors of each batch as rows of matrices, one for each length or only for ``size``."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(column)).to_numpy()
        for length in np.unique(lengths) if size is None else [size]:
            own = batch.filter(pa.array(lengths == length))
            if own.num_rows:
                yield own, own.column(column).flatten().to_numpy().reshape(-1, length)


def _added(rows: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """The sum of the number arrays in ``numbers`` for each ``key``.

    Each task adds up what it reads, and few sums reach the driver: no more
    than there are keys.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, numbers in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[key] = sums.get(key, 0) + np.frombuffer(numbers.as_py(), kind)
        if sums:
            yield _sums(sums)

    found = rows.repartition("key").mapInArrow(add, SUMS).collect()
    return {row["key"]: np.frombuffer(bytes(row["numbers"]), kind) for row in found}


SUMS = "key long, numbers binary"


def _sums(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(list(sums)), pa.array([x.tobytes() for x in sums.values()])], ["key", "numbers"])


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the most frequent length, the longer one if tied."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for own, x in _matrices(batches, 0):
            sums[x.shape[1]] = sums.get(x.shape[1], 0) + np.concatenate(([own.num_rows], x.sum(axis=0)))
        if sums:
            yield _sums(sums)

    sums = _added(vectors.mapInArrow(total, SUMS), "<i8")
    if not sums:
        return 0, np.zeros(0, np.int64)
    most = max(sums, key=lambda length: (sums[length][0], length))
    return int(sums[most][0]), sums[most][1:]


def _products(vectors: DataFrame, size: int, centre: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """The sum over all vectors of ``[1, y]ᵀ[1, y]``, where y is the centred, weighted vector."""

    def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for _, x in _matrices(batches, 0, size):
            y = (x - centre).astype(np.float64)
            y = np.column_stack((np.ones(len(y)), y if weights is None else y @ weights))
            sums = sums + y.T @ y
        if np.ndim(sums):
            yield _sums(dict(enumerate(sums)))

    sums = _added(vectors.mapInArrow(product, SUMS), "<f8")
    return np.stack([sums[key] for key in sorted(sums)])


def _covariance(products: np.ndarray) -> np.ndarray:
    n, rest = products[0, 0], products[0, 1:] / products[0, 0]
    return products[1:, 1:] / n - np.outer(rest, rest)


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """``n*x - total``, and the exact sum of its squares per row; None if no long can hold that."""
    largest = float(np.abs(x).max(initial=0)) * n + float(np.abs(total).max(initial=0))
    if largest**2 * x.shape[1] < 2.0**62:
        apart = n * x - total
        return apart, (apart * apart).sum(axis=1).tolist()
    apart = x.astype(object) * n - total.astype(object)
    squares = (apart * apart).sum(axis=1).tolist()
    return apart, [value if value < 1 << 63 else None for value in squares]


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, column: str = "embedding", count: int = 4, scale: int = 256) -> DataFrame:
    """Whiten vectors along their ``count`` leading principal components.

    A vector's entries are multiplied by ``scale`` and rounded down.  The
    components are those of the covariance of the distinct vectors, so copies,
    however many, do not pull them.  Result for each row and component, from 1 by
    falling variance: ``n`` distinct vectors; ``deviation``, the sum of
    squares of ``n`` times the vector minus the vectors' sum (null if it
    exceeds a long); ``whitened``, the centred vector along the component
    over its standard deviation; ``explained``, the component's share of the
    variance; ``identity_error``, how far the covariance of the whitened
    distinct vectors is from the identity at most.

    Rows are left out if their vector is null, empty, holds a null or
    non-finite entry, or is not of the most frequent length.  Components
    without variance are left out, so one distinct vector gives no rows.
    """
    scaled = scaled_vectors(embeddings, column, scale)
    distinct = written(scaled.select("x").distinct(), "distinct-vectors")
    n, total = _totals(distinct)
    size = len(total)
    if not n:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    # Whole numbers near the mean: what is left of the mean is below 1.
    centre = total // n
    covariance = _covariance(_products(distinct, size, centre))
    values, vectors = leading_components(covariance, count)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], RESULT)
    weights = vectors / np.sqrt(values)
    error = float(np.abs(_covariance(_products(distinct, size, centre, weights)) - np.eye(len(values))).max())
    explained = values / np.trace(covariance)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for own, x in _matrices(batches, 1, size):
            apart, deviation = _deviations(x, n, total)
            found = (apart / n).astype(np.float64) @ weights
            rows = len(x)
            columns = [
                own.column(0).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(found.ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error)),
            ]
            yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return scaled.mapInArrow(whitened, RESULT)
