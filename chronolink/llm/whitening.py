"""Embeddings whitened on components that are exact to double precision.

Vectors are read as integers, so their scatter matrix is an integer matrix and its characteristic
polynomial has integer coefficients.  These are found modulo many primes by Hessenberg reduction
and put together by the Chinese remainder theorem.  The roots are isolated and refined in integer
arithmetic, and inverse iteration in long decimals gives the component of each root.  No step
loses digits, however close two eigenvalues lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: An entry ``c`` becomes the integer ``floor(SCALE * c)``; adding a constant to it changes no deviation.
SCALE = 64
#: Entries from here on have no room in exact sums, so that their vectors take no part.
TOO_LARGE = 2.0**40
MOST_COMPONENTS = 32
#: Binary digits of the largest root, and decimal digits when solving for its component.
ROOT_BITS, DIGITS = 220, 75
_EXACT = 2**53


# ---------------------------------------------------------------- exact sums over all vectors


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= TOO_LARGE))
    return ~F.coalesce(bad, F.lit(True)) & (F.size(vector) > 0)


def _integers(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, all of one width, as a matrix of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(vectors), -1)


def _python_integers(values: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in values], object)


def exact_scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and sum of outer products of whole-numbered rows, as Python integers.

    Rows are centred first and multiplied in blocks so small that doubles hold every sum exactly;
    where not even one product fits, Python integers multiply.
    """
    shift = np.floor(rows.mean(axis=0))
    near = rows - shift
    many = int(_EXACT // max(1, float(np.abs(near).max()) ** 2))
    products = np.zeros((rows.shape[1],) * 2, object)
    for first in range(0, len(near), max(many, 1)):
        part = near[first:first + max(many, 1)]
        part = part if many else _python_integers(part)
        products += _python_integers(part.T @ part)
    moved, total = (np.array([int(x) for x in v], object) for v in (shift, near.astype(np.int64).sum(axis=0)))
    products += np.outer(moved, total) + np.outer(total, moved) + len(rows) * np.outer(moved, moved)
    return total + len(rows) * moved, products


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places and values of a part's sums: (i, j) for products, (i, -1) for sums and (-1, -1) for the number of rows."""
    n, total, products = 0, 0, 0
    for batch in batches:
        if len(batch):
            sums, more = exact_scatter(_integers(batch["vector"]))
            n, total, products = n + len(batch), total + sums, products + more
    if n:
        width = len(total)
        values = [(i, j, products[i, j]) for i in range(width) for j in range(i, width)] + [(i, -1, total[i]) for i in range(width)] + [(-1, -1, n)]
        i, j, value = zip(*values)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "value": pa.array(map(Decimal, value), pa.decimal128(38))})


# ---------------------------------------------------------------- characteristic polynomial


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that leave no doubt below 3,215,031,751."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``bound``."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomials_modulo(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, lowest first, of ``det(x - matrix)`` for a matrix under each prime.

    Each matrix is brought to upper Hessenberg form by similar row and column steps; the polynomials of
    its leading blocks then follow one from another.
    """
    h, p = matrices.copy(), primes[:, None]
    many, width = len(primes), h.shape[1]
    every = np.arange(many)

    def inverses(values: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(values, primes)], np.int64)

    for m in range(1, width - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[every, pivot], h[:, m] = h[:, m].copy(), h[every, pivot].copy()
        h[every, :, pivot], h[:, :, m] = h[:, :, m].copy(), h[every, :, pivot].copy()
        factor = h[:, m + 1:, m - 1] * inverses(h[:, m, m - 1])[:, None] % p
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m:m + 1] % p[:, :, None]) % p[:, :, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p[:, :, None]).sum(axis=2)) % p
    blocks = np.zeros((width + 1, many, width + 1), np.int64)
    blocks[0, :, 0] = 1
    for k in range(1, width + 1):
        blocks[k, :, 1:] = blocks[k - 1, :, :-1]
        blocks[k] -= h[:, k - 1, k - 1, None] * blocks[k - 1] % p
        below = np.ones(many, np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % primes
            blocks[k] -= (h[:, i - 1, k - 1] * below % primes)[:, None] * blocks[i - 1] % p
        blocks[k] %= p
    return blocks[width]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, of a positive semidefinite integer matrix.

    The primes are dealt to tasks; what comes back is one number for each prime and coefficient.
    """
    width, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient sums the products of k eigenvalues; it is largest where all are equal.
    bound = max(comb(width, k) * -(-trace**k // width**k) for k in range(width + 1))
    primes = primes_beyond(2 * bound + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = batch["prime"].to_numpy()
            matrices = np.stack([(shared.value % int(q)).astype(np.int64) for q in dealt])
            yield pa.RecordBatch.from_pydict({"prime": batch["prime"], "residues": pa.array(polynomials_modulo(matrices, dealt).tolist(), pa.list_(pa.int64()))})

    dealt = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    found = dealt.mapInArrow(reduce, "prime long, residues array<long>").collect()
    product = 1
    for q in primes:
        product *= q
    total = [0] * (width + 1)
    for q, residues in found:
        unit = product // q * pow(product // q, -1, q)
        total = [t + unit * r for t, r in zip(total, residues)]
    return [t - product if (t := x % product) > product // 2 else t for x in total]


# ---------------------------------------------------------------- roots


def _roots_above(coefficients: list[int], x: int) -> int:
    """How many roots lie above ``x``.  With real roots only, these are the sign changes after moving ``x`` to 0."""
    c = list(coefficients)
    for first in range(len(c) - 1):
        for k in range(len(c) - 2, first - 1, -1):
            c[k] += x * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], x: int) -> int:
    total = 0
    for c in reversed(coefficients):
        total = total * x + c
    return total


def _refined(coefficients: list[int], low: int, high: int) -> int:
    """The single root in ``(low, high]`` by Newton's method, kept inside by halving.

    A root is at most as many steps away as the polynomial has roots, so a step below 1 ends the search.
    """
    slope = [k * c for k, c in enumerate(coefficients)][1:]
    above = _value(coefficients, high)
    if not above:
        return high
    x = (low + high) // 2
    while True:
        value = _value(coefficients, x)
        if (value > 0) == (above > 0):
            high = x
        else:
            low = x
        steep = _value(slope, x)
        step = value // steep if steep else high - low
        if abs(step) <= 1 or high - low <= 1:
            return x
        x = x - step if low < x - step < high else (low + high) // 2


def largest_roots(coefficients: list[int], most: int, scale: int) -> list[int]:
    """The largest positive roots times ``2**scale``, falling, as often as they occur; all roots must be real."""
    degree = len(coefficients) - 1
    scaled = [c << scale * (degree - k) for k, c in enumerate(coefficients)]
    top = -scaled[-2] + 1
    found: list[int] = []
    waiting = [(0, top, _roots_above(scaled, 0), 0)]
    while waiting and len(found) < most:
        low, high, over_low, over_high = waiting.pop()
        many = over_low - over_high
        if many == 1:
            found.append(_refined(scaled, low, high))
        elif many and high - low == 1:
            found += [high] * many
        elif many:
            middle = (low + high) // 2
            over = _roots_above(scaled, middle)
            waiting += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found[:most]


def null_vector(matrix: np.ndarray, root: Decimal, known: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix - root`` nearly maps to zero, orthogonal to those ``known`` for the same root."""
    width = len(matrix)
    left = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
    left[range(width), range(width)] -= root
    least = abs(root) * Decimal(10) ** -DIGITS
    order = np.arange(width)
    for k in range(width):
        best = k + int(np.argmax(np.abs(left[k:, k])))
        left[[k, best]], order[[k, best]] = left[[best, k]], order[[best, k]]
        left[k, k] = left[k, k] if abs(left[k, k]) > least else least
        left[k + 1:, k] /= left[k, k]
        left[k + 1:, k + 1:] -= np.outer(left[k + 1:, k], left[k, k + 1:])
    v = np.array([Decimal(1) / (1 + (i * (len(known) + 1)) % width) for i in range(width)], object)
    for _ in range(3):
        v = v[order]
        for k in range(1, width):
            v[k] -= left[k, :k] @ v[:k]
        for k in range(width - 1, -1, -1):
            v[k] = (v[k] - (left[k, k + 1:] @ v[k + 1:] if k + 1 < width else 0)) / left[k, k]
        for other in known:
            v = v - (v @ other) * other
        v = v / (v @ v).sqrt()
    return v if v[int(np.argmax(np.abs(v)))] > 0 else -v


# ---------------------------------------------------------------- whitening


class Whitening(NamedTuple):
    """Number and sums of the vectors it was fitted on, and for each component its unit vector,
    eigenvalue and share of the trace."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Whole-numbered rows less the mean, rounded once only."""
        whole = np.array([int(s) // self.n for s in self.sums], np.float64)
        rest = np.array([int(s) % self.n / self.n for s in self.sums])
        return rows - whole - rest

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """For each row the sum over dimensions of ``(n * row - sums) ** 2``, exactly."""
        reach = self.n * float(np.abs(rows).max(initial=0)) + max(abs(float(s)) for s in self.sums)
        if reach**2 * rows.shape[1] < 2**62:
            apart = self.n * rows.astype(np.int64) - self.sums.astype(np.int64)
            return pa.array(np.einsum("nd,nd->n", apart, apart)).cast(pa.decimal128(38))
        return pa.array([Decimal(sum((self.n * int(x) - s) ** 2 for x, s in zip(row, self.sums))) for row in rows], pa.decimal128(38))


def fit_whitening(rows: DataFrame, most: int = MOST_COMPONENTS) -> Whitening | None:
    """Fits on ``rows.vector``, all of one width; None without any row."""
    sums = rows.select("vector").mapInArrow(_partial_sums, "i int, j int, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value")).collect()
    values = {(i, j): int(value) for i, j, value in sums}
    if not values:
        return None
    n = values.pop((-1, -1))
    width = sum(j < 0 for _, j in values)
    total = np.array([values[i, -1] for i in range(width)], object)
    scatter = np.array([[n * values[min(i, j), max(i, j)] - total[i] * total[j] for j in range(width)] for i in range(width)], object)
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, total, np.zeros((0, width)), np.zeros(0), np.zeros(0))
    scale = max(0, ROOT_BITS - trace.bit_length())
    roots = largest_roots(characteristic_polynomial(rows.sparkSession, scatter), most, scale)
    vectors: list[np.ndarray] = []
    with localcontext() as context:
        context.prec = DIGITS
        for k, root in enumerate(roots):
            same = [vectors[i] for i in range(k) if roots[i] == root]
            vectors.append(null_vector(scatter, Decimal(root) / (1 << scale), same))
    return Whitening(
        n, total, np.array([[float(x) for x in v] for v in vectors]).reshape(-1, width),
        np.array([root / (n * n << scale) for root in roots]), np.array([root / (trace << scale) for root in roots]))


def _identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, over all rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.components) + 1,) * 2)
        for batch in batches:
            if len(batch):
                white = np.column_stack([model.whitened(_integers(batch["vector"])), np.ones(len(batch))])
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32), "value": total.ravel()})

    sums = rows.select("vector").mapInArrow(products, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect()
    k = len(model.components)
    total = np.zeros((k + 1, k + 1))
    for i, j, value in sums:
        total[i, j] = value / model.n
    # Vectors are centred before they are multiplied, so the means left here are rounding errors.
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, most: int = MOST_COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the ``most`` strongest components, scaled to variance 1.

    Returns ``id_col``, ``n`` (vectors fitted on), ``deviation`` (sum of squares of ``n * x - sum(x)``, exact),
    ``whitened`` and ``explained`` (arrays by falling eigenvalue) and ``identity_error``.  All vectors are fitted
    on.  Those that are null, empty, or hold null, non-finite or huge (``TOO_LARGE``) entries take no part, nor
    do those of another width than most.  Directions without any variance have no component, so equal vectors
    give empty arrays.  Repeated rows count each.  The polynomial's cost grows with the fourth power of the width: hundreds
    of dimensions are slow, whatever the number of vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(_usable(F.col("vector")))
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"id {kind}, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], result).withColumnRenamed("id", id_col)
    rows = rows.filter(F.size("vector") == widths["width"])
    model = fit_whitening(rows, most)
    error = _identity_error(rows, model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _integers(batch["vector"])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "n": pa.array([model.n] * len(batch), pa.int64()), "deviation": model.deviations(whole),
                "whitened": pa.array(list(model.whitened(whole)), pa.list_(pa.float64())),
                "explained": pa.array([model.explained] * len(batch), pa.list_(pa.float64())),
                "identity_error": pa.array([error] * len(batch), pa.float64())})

    return rows.mapInArrow(project, result).withColumnRenamed("id", id_col)
