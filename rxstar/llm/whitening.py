"""Whitening of embeddings along their main directions, found by the Jacobi-Davidson method.

The covariance of the vectors is never formed. Spark only multiplies it by a few vectors at a time:
each task multiplies its own centred rows, and the products are added up. From such products the
solver refines the eigenvectors: it solves a projected correction equation for each of them by a few
MINRES steps, adds the solutions to a small search space, takes the best approximations in that
space, and locks those whose residual has reached double precision.

Entries are held as whole numbers (64 steps a unit), so sums and deviations are exact however large
the offset of the vectors is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxstar.sources.tables import shared_root

COMPONENTS = 16
STEPS_A_UNIT = 64
OFFSET = 1_000_000
LARGEST = 2.0**50  # entries beyond this many steps are taken as this many
BLOCK_ROWS = 4096
INNER_STEPS = 10
TASK_BYTES = 64 * 1024 * 1024

WHITENED_DDL = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)
WHITENED = pa.schema([
    ("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
    ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64()),
])

Product = Callable[[np.ndarray], np.ndarray]


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """(vec_id, x): the usable vectors in whole steps.

    Vectors that are null or empty or hold a null or non-finite entry are left out, and so are
    vectors of another length than most.
    """
    usable = F.forall("embedding", lambda c: F.abs(c.cast("double")) < float("inf"))
    steps = lambda c: F.least(F.greatest(c.cast("double") * STEPS_A_UNIT, F.lit(-LARGEST)), F.lit(LARGEST))
    x = F.transform("embedding", lambda c: F.floor(steps(c)) + F.lit(OFFSET))
    rows = embeddings.filter(usable & (F.size("embedding") > 0)).select("vec_id", x.alias("x"))
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("x") == (usual["length"] if usual else 0))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def blocks_of(vectors: DataFrame) -> RDD:
    """The vectors as whole-number matrices of up to BLOCK_ROWS rows, from a table in the shared folder."""

    def stack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                values = matrix(part.column(0), len(part)).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([len(part)], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["length", "values"])

    shared_root(vectors.sparkSession)
    stored = vectors.mapInArrow(stack, "length int, values binary").checkpoint()
    return stored.rdd.map(lambda r: np.frombuffer(bytes(r["values"]), "<i8").reshape(r["length"], -1))


def add_up(blocks: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` over all blocks: first within tasks, then, if there are many, in two levels."""

    def within(items: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        total = None
        for block in items:
            total = part(block) if total is None else total + part(block)
        return iter(() if total is None else (total,))

    return blocks.mapPartitions(within).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= 32 else 2)


def minres(apply: Product, right: np.ndarray, tolerance: float, steps: int) -> np.ndarray:
    """Solve apply(x) = right for several right sides at once; one product serves all of them in each step."""
    divide = lambda a, b: a / np.where(b > 0, b, 1)
    first = np.linalg.norm(right, axis=0)
    x, before, way, way_before = (np.zeros_like(right) for _ in range(4))
    unit, left = divide(right, first), first.copy()
    beta = np.zeros_like(first)
    cos = cos_before = np.ones_like(first)
    sin = sin_before = np.zeros_like(first)
    for _ in range(steps):
        image = apply(unit)
        alpha = (unit * image).sum(axis=0)
        image = image - alpha * unit - beta * before
        beta_next = np.linalg.norm(image, axis=0)
        # The tridiagonal matrix of the Lanczos steps is made triangular by one rotation a step.
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, beta_next)
        above, two_above = sin * alpha + cos_before * cos * beta, sin_before * beta
        cos_before, sin_before = cos, sin
        cos, sin = divide(diagonal, length), divide(beta_next, length)
        way, way_before = divide(unit - above * way - two_above * way_before, length), way
        x = x + cos * left * way
        left = -sin * left
        before, unit, beta = unit, divide(image, beta_next), beta_next
        if (np.abs(left) <= tolerance * first).all():
            break
    return x


def new_directions(found: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal directions of `found` outside the spaces of `known`; none if it has no others."""
    size = np.linalg.norm(found, axis=0)
    found = found[:, size > 0] / size[size > 0]
    for _ in range(2):
        for space in known:
            found = found - space @ (space.T @ found)
        if found.size:
            left, strength, _ = np.linalg.svd(found, full_matrices=False)
            found = left[:, strength > 1e-10]
    return found


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator and their unit eigenvectors, by Jacobi-Davidson."""
    wanted = min(wanted, size)
    # Random directions; the fixed seed makes reruns agree.
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, wanted + 4))))[0]
    image = product(basis)
    locked, values, rounds = np.zeros((size, 0)), np.zeros(0), 0
    while True:
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        open_count = wanted - len(values)
        residual = image[:, :open_count] - ritz[:open_count] * basis[:, :open_count]
        residual -= locked @ (locked.T @ residual)
        largest = max([0.0, *values, *ritz[:1]])
        rest = np.linalg.norm(residual, axis=0) > 2e-15 * np.sqrt(size) * largest
        whole = basis.shape[1] + len(values) == size  # the search space holds every direction
        done = open_count if whole or not rest.any() else int(rest.argmax())
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            return values, locked
        near, shift, residual = basis[:, done:open_count], ritz[done:open_count], residual[:, done:]
        basis, image = basis[:, done:], image[:, done:]

        def outside(t: np.ndarray) -> np.ndarray:
            t = t - locked @ (locked.T @ t)
            return t - near * (near * t).sum(axis=0)

        rounds += 1
        if rounds > 200:
            raise ArithmeticError(f"{wanted - len(values)} directions did not converge")
        correction = minres(lambda t: outside(product(t) - shift * t), outside(-residual), 0.5 ** (rounds + 1), INNER_STEPS)
        if basis.shape[1] + correction.shape[1] > 3 * wanted:
            basis, image = basis[:, : 2 * wanted], image[:, : 2 * wanted]
        added = new_directions(correction, locked, basis)
        if not added.size:
            added = new_directions(np.random.default_rng(rounds).standard_normal((size, 1)), locked, basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector of (vec_id, x) on the main components, scaled to unit variance.

    The components are fitted to each different vector once. Per vector and component: `n`, the number
    of different vectors; `deviation`, the exact sum over dimensions of (n * x - sum)^2, null if it
    exceeds a bigint; `whitened`; `explained`, the component's share of all variance; `identity_error`,
    the largest deviation of the whitened vectors' covariance from the identity. Repeated ids and
    vectors each keep their rows. Directions in which the vectors don't vary are no components, so
    there are fewer than `components` for short or few different vectors, and no row at all where
    all vectors are equal. Of directions with equal variance any perpendicular ones may be returned.
    """
    spark = vectors.sparkSession
    whole = blocks_of(vectors.select("x").distinct())
    if whole.isEmpty():
        return spark.createDataFrame([], WHITENED_DDL)
    # Python's integers, since sums may exceed 64 bits.
    sums = add_up(whole, lambda x: np.array([len(x), *x.sum(axis=0).tolist()], dtype=object))
    n = int(sums[0])
    floor = np.array([s // n for s in sums[1:]], dtype=np.int64)
    over = np.array([s % n for s in sums[1:]], dtype=np.int64)
    # Every product reads all blocks, so they lie in few tasks that are worth starting.
    tasks = max(spark.sparkContext.defaultParallelism, n * len(floor) * 8 // TASK_BYTES)
    centred = whole.coalesce(tasks).map(lambda x: (x - floor) - over / n).persist(StorageLevel.MEMORY_AND_DISK)
    variance = float(add_up(centred, lambda c: np.square(c).sum())) / n
    values, directions = leading_eigenpairs(lambda w: add_up(centred, lambda c: c.T @ (c @ w)) / n, len(floor), components)
    varied = values > 1e-13 * len(floor) * variance
    values, directions = values[varied], directions[:, varied]
    count = len(values)
    if not count:
        centred.unpersist()
        return spark.createDataFrame([], WHITENED_DDL)
    scaled = directions / np.sqrt(values)
    mean = add_up(centred, lambda c: (c @ scaled).sum(axis=0)) / n
    covariance = add_up(centred, lambda c: (c @ scaled - mean).T @ (c @ scaled - mean)) / n
    error = float(np.abs(covariance - np.eye(count)).max())
    centred.unpersist()
    explained = values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                away = matrix(part.column("x"), len(part)) - floor
                deviation = np.repeat(np.array(deviations(away, over, n), dtype=object), count)
                each = lambda value, kind: pa.array(np.tile(value, len(part)), kind)
                yield pa.RecordBatch.from_arrays([
                    part.column("vec_id").take(pa.array(np.repeat(np.arange(len(part)), count))),
                    each(np.arange(1, count + 1), pa.int32()), each([n] * count, pa.int64()), pa.array(deviation, pa.int64()),
                    pa.array(((away - over / n) @ scaled).ravel()), each(explained, pa.float64()), each([error] * count, pa.float64()),
                ], schema=WHITENED)

    return vectors.select("vec_id", "x").mapInArrow(project, WHITENED_DDL)


def deviations(away: np.ndarray, over: np.ndarray, n: int) -> list[int | None]:
    """Each row's exact sum of (n * away - over)^2, None if it exceeds 64 bits."""
    if away.shape[1] * (float(n) * (np.abs(away).max() + 1.0)) ** 2 < 2.0**62:
        return np.square(n * away - over).sum(axis=1).tolist()
    exact = (sum((n * a - o) ** 2 for a, o in zip(row, over.tolist())) for row in away.tolist())
    return [value if value < 2**63 else None for value in exact]


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """The embeddings whitened along their 16 main components."""
    return whiten(whole_numbers(embeddings))
