"""Whitening of embeddings with principal components from exact arithmetic.

1. Entries become whole numbers, ``floor(1024 * c)``. Tasks add up their
   products exactly; what reaches Spark's driver are the sums over the table,
   whose number depends on the length of a vector only.
2. n times the products minus the outer product of the sums is the scatter
   matrix: whole numbers, n^2 times the covariance.
3. Its characteristic polynomial is computed modulo many primes (Hessenberg
   form, spread over tasks) and put together by Chinese remaindering.
4. All roots are real, so the sign changes of the shifted polynomial count the
   roots above any point. Bisection by that count isolates the largest ones.
5. Inverse iteration with long decimals gives each root's null space, the
   components.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.runtime import materialize

SCALE = 1024
LARGEST = 2.0**42  # scaled entries beyond it, either way, count as it
FRACTION = 80  # bits of a root after the point
DIGITS = 100


@dataclass(frozen=True)
class Whitening:
    """What was learned: rows, sums of the scaled entries, variances and unit components (one a row)."""

    rows: int
    sums: tuple[int, ...]
    variances: tuple[float, ...]
    components: tuple[tuple[float, ...], ...]
    total: float


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, entries) of vectors without null, NaN or infinite entries, of the table's usual length."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))) & (F.size(entries) > 0)
    rows = vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", entries.alias("entries"))
    lengths = rows.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), "length").limit(1)
    return rows.where(F.size("entries") == lengths.select("length").scalar())


def _scaled(entries: pd.Series) -> np.ndarray:
    return np.clip(np.floor(np.stack(entries.to_numpy()) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def exact_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` as Python integers, through floating-point products that stay below 2^53."""
    length = values.shape[1]
    total = np.zeros((length, length), object)
    for start in range(0, len(values), 1024):
        block = values[start : start + 1024]
        high = (block + (1 << 20)) >> 21
        low = (block - (high << 21)).astype(float)
        total += (low.T @ low).astype(np.int64)
        if high.any():
            high = high.astype(float)
            mixed = (high.T @ low).astype(np.int64).astype(object)
            total += ((mixed + mixed.T) << 21) + ((high.T @ high).astype(np.int64).astype(object) << 42)
    return total


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows, sums and the upper half of the products of one task, numbered in this order."""
    rows, sums, products = 0, 0, 0
    for batch in batches:
        if len(batch):
            values = _scaled(batch["entries"])
            rows += len(values)
            sums = sums + values.astype(object).sum(axis=0)
            products = products + exact_products(values)
    if rows:
        numbers = [rows, *sums, *products[np.triu_indices(len(sums))]]
        yield pd.DataFrame({"at": range(len(numbers)), "number": [Decimal(int(x)) for x in numbers]})


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every n below 3 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo the prime ``p`` < 2^31."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, n - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        i = m + filled[0]
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m]) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    polynomials = np.zeros((n + 1, n + 1), np.int64)  # of the leading blocks
    polynomials[0, 0] = 1
    for k in range(n):
        new = np.roll(polynomials[k], 1) - h[k, k] * polynomials[k] % p
        weight, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weight = weight * int(h[i + 1, i]) % p
            weights[i] = weight * int(h[i, k]) % p
        polynomials[k + 1] = (new - (weights[:, None] * polynomials[:k] % p).sum(axis=0)) % p
    return polynomials[n]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a matrix of integers without negative eigenvalues."""
    n = len(matrix)
    bound = 2 * (int(np.trace(matrix)) + 1) ** n + 1  # coefficients lie within half of it
    primes, product, candidate = [], 1, 2**31 - 1
    while product < bound:
        if _is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "residues": [polynomial_modulo(matrix, int(p)) for p in batch["prime"]]})

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 64))
    found = tasks.mapInPandas(residues, "prime long, residues array<long>").collect()
    coefficients = [0] * (n + 1)
    for p, values in found:
        others = product // p
        unit = others * pow(others, -1, p)
        coefficients = [(c + unit * r) % product for c, r in zip(coefficients, values)]
    return [c - product if 2 * c > product else c for c in coefficients]


def _roots_above(coefficients: list[int], at: int) -> int:
    """Roots above ``at``, repeats included, of a polynomial that has real roots only."""
    shifted = list(coefficients)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += at * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(coefficients: list[int], at: int) -> int:
    value = 0
    for c in reversed(coefficients):
        value = value * at + c
    return value


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The largest positive roots, times 2^FRACTION and rounded up; repeated roots come repeatedly."""
    degree = len(coefficients) - 1
    scaled = [c << FRACTION * (degree - k) for k, c in enumerate(coefficients)]
    positive = degree - next(k for k, c in enumerate(coefficients) if c)
    top = (abs(coefficients[-2]) + 1) << FRACTION if degree else 0
    roots = []
    for wanted in range(1, min(count, positive) + 1):
        low, high, above_low, above_high = 0, top, positive, 0  # at least ``wanted`` above low, fewer above high
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = _roots_above(scaled, middle)
            else:  # the sign tells on which side the only root left is
                value = _value(scaled, middle)
                above = above_high if value == 0 or (value > 0) == (above_high % 2 == 0) else above_low
            if above >= wanted:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solve by elimination; a pivot of zero counts as a very small one."""
    a, n = np.concatenate([matrix, sides], axis=1), len(matrix)
    for i in range(n):
        best = i + int(np.argmax(np.abs(a[i:, i])))
        a[[i, best]] = a[[best, i]]
        a[i, i] = a[i, i] or Decimal(10) ** -DIGITS
        a[i + 1 :, i:] -= (a[i + 1 :, i] / a[i, i])[:, None] * a[i, i:]
    solution = a[:, n:]
    for i in range(n - 1, -1, -1):
        solution[i] = (solution[i] - a[i, i + 1 : n] @ solution[i + 1 :]) / a[i, i] if i < n - 1 else solution[i] / a[i, i]
    return solution


def null_space(matrix: np.ndarray, root: int, size: int) -> list[np.ndarray]:
    """``size`` orthogonal unit vectors that ``matrix`` stretches by ``root`` / 2^FRACTION."""
    with localcontext() as context:
        context.prec = DIGITS
        shifted = np.vectorize(Decimal, otypes=[object])(matrix)
        shifted[np.diag_indices(len(matrix))] -= Decimal(root) / Decimal(1 << FRACTION)
        start = np.random.default_rng(0).integers(1, 1000, (len(matrix), size))
        block = np.vectorize(lambda x: Decimal(int(x)), otypes=[object])(start)
        for _ in range(3):
            block = _solve(shifted, block)
            for i in range(size):
                for j in range(i):
                    block[:, i] -= (block[:, j] @ block[:, i]) * block[:, j]
                block[:, i] /= (block[:, i] @ block[:, i]).sqrt()
        vectors = block.T.astype(float)
    return [v * np.sign(v[np.argmax(np.abs(v))]) for v in vectors]


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Learn the components with the largest variance from all usable ``vectors``; None if there are none."""
    sums = usable(vectors).select("entries").mapInPandas(_moments, "at int, number decimal(38,0)")
    numbers = [int(r["number"]) for r in sums.groupBy("at").agg(F.sum("number").alias("number")).orderBy("at").collect()]
    if not numbers:
        return None
    length = next(d for d in range(1, len(numbers)) if 1 + d + d * (d + 1) // 2 == len(numbers))
    rows, sums = numbers[0], np.array(numbers[1 : length + 1], object)
    products = np.zeros((length, length), object)
    products[np.triu_indices(length)] = numbers[length + 1 :]
    products += np.triu(products, 1).T
    scatter = rows * products - np.outer(sums, sums)
    total = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components) if total else []
    found = [v for root, size in Counter(roots).items() for v in null_space(scatter, root, size)]
    variances = tuple(root / 2**FRACTION / rows**2 for root in roots)
    return Whitening(rows, tuple(map(int, sums)), variances, tuple(map(tuple, found)), total / rows**2)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) for every usable row: its coordinate on each component in standard deviations.

    ``deviation`` is the exact sum of (n * x - S)^2 over the entries x and
    their sums S; null if it does not fit a long.
    """
    sums = np.array(model.sums, object)
    centre = (sums / model.rows).astype(float)
    directions = np.array(model.components).reshape(-1, len(sums)).T / np.sqrt(model.variances)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = _scaled(batch["entries"])
            reach = model.rows * int(np.abs(values).max()) + max(map(abs, model.sums))
            if reach**2 * len(sums) < 2**63:
                deviation = ((model.rows * values - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = [int(x) if x < 2**63 else None for x in ((model.rows * values.astype(object) - sums) ** 2).sum(axis=1)]
            whitened = list((values - centre) @ directions)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(deviation, "Int64"), "whitened": whitened})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return usable(vectors).mapInPandas(project, f"vec_id {id_type}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding) and component, fitted on these rows.

    ``component`` counts from 1 by falling variance. ``explained`` is its share
    of all variance; ``identity_error`` is how far the covariance of the
    whitened columns is from the identity at most.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are those of another length than most (the shorter, if tied).
    Components without variance do not exist, so a table of equal vectors
    gives no rows. Rows may repeat or lack a vec_id. Other columns are ignored.
    """
    model = fit(vectors, components)
    ids = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}"
    if model is None or not model.components:
        return vectors.sparkSession.createDataFrame(
            [], f"{ids}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    rows = materialize(whiten(vectors, model), "whitened")
    pairs = [(i, j) for i in range(len(model.components)) for j in range(i + 1)]
    covariances = [F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]
    found = rows.agg(*[c.alias(f"pair_{k}") for k, c in enumerate(covariances)]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
    explained = F.array(*[F.lit(v / model.total) for v in model.variances])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
