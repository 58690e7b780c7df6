"""Whitening of embeddings: principal components of equal variance.

The components come from spectral divide and conquer.  The polar decomposition of the covariance
minus a shift gives the projectors onto the eigenvectors above and below that shift; each of the two
subspaces is then split in the same way until single directions are left.  Spark adds up
the covariance; only this matrix, whose size depends on the length of a vector, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import ship_package

COMPONENTS = 8
#: Entries are scaled by ``SCALE``, rounded down and moved by ``OFFSET``.
SCALE, OFFSET = 1024, 100_000
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based dynamically weighted Halley steps."""
    size = len(a)
    x, least = a / max(np.linalg.norm(a), np.finfo(float).tiny), EPS
    for _ in range(40):
        ratio = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + ratio)
        alpha = root + np.sqrt(8 - 4 * ratio + 8 * (2 - least**2) / (least**2 * root)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(size)]))
        moved = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:size] @ q[size:].T
        moved = (moved + moved.T) / 2
        change, x = np.linalg.norm(moved - x), moved
        least = min(1.0, least * (alpha + beta * least**2) / (1 + gamma * least**2))
        if change < np.cbrt(EPS) and 1 - least < 10 * EPS:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and their number."""
    size = len(a)
    mean = np.trace(a) / size  # lies strictly between the extreme eigenvalues
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    for shift in (np.median(np.diag(a)), mean, *(mean + spread * k for k in (0.1, -0.1, 0.03, -0.03, 0.01, -0.01, 0.3, -0.3))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if not 0 < above < size:
            continue
        basis = np.random.default_rng(size).normal(size=(size, above))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis)[0]
        basis = np.linalg.qr(basis, mode="complete")[0]
        if np.linalg.norm(basis[:, above:].T @ a @ basis[:, :above]) <= 100 * size * EPS * scale:
            return basis, above
    return None


def eigenvectors(a: np.ndarray, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    scale = np.linalg.norm(a) if scale is None else scale
    found = None
    if len(a) > 1 and np.linalg.norm(a - np.diag(np.diag(a))) > EPS * scale:
        found = _split(a, scale)
    if found is None:  # no direction differs from another by more than rounding
        order = np.argsort(-np.diag(a), kind="stable")
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, above = found
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        inner = part.T @ a @ part
        own, directions = eigenvectors((inner + inner.T) / 2, scale)
        values.append(own)
        vectors.append(part @ directions)
    joined, columns = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-joined, kind="stable")
    return joined[order], columns[:, order]


def _whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, x``: vectors of finite entries, scaled to whole numbers that fit into a long."""
    entries = F.transform("embedding", lambda c: c.cast("double") * SCALE)
    usable = F.col("embedding").isNotNull() & F.forall("entries", lambda c: F.coalesce(F.abs(c) < 2.0**62, F.lit(False)))
    scaled = vectors.select("vec_id", "embedding", entries.alias("entries")).where(usable)
    return scaled.select("vec_id", F.transform("entries", lambda c: F.try_add(F.floor(c), F.lit(OFFSET))).alias("x"))


def _centred(batch: pa.RecordBatch, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors of a batch minus their mean; the whole part of the mean is taken off first, without rounding."""
    whole = sums // n
    return (batch["x"].flatten().to_numpy().reshape(-1, len(sums)) - whole) - (sums - n * whole) / n


def _covariance(rows: DataFrame, n: int, sums: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The covariance of all rows in the given directions, added up from one small matrix for each task."""
    size = directions.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            moved = _centred(batch, n, sums) @ directions
            total += moved.T @ moved
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "value"])

    found = rows.mapInArrow(run, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros((size, size))
    total[found["i"].to_numpy(), found["j"].to_numpy()] = found["value"].to_numpy() / n
    return total


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distances ``sum((n * x - sums) ** 2)``; those that do not fit into a long are NULL."""
    rough = n * np.abs(x.astype(float)) + np.abs(sums.astype(float))
    if (rough**2).sum(1).max(initial=0) < 2.0**62:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [int(d) if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project ``vec_id, embedding`` on its first principal components, each scaled to variance one.

    Every entry c counts as the whole number ``floor(1024 * c) + 100000``.  Rows are left out if the vector is
    NULL or empty, has NULL, infinite or NaN entries or ones too large for a long, or has another length than
    most vectors.  Repeated rows all count.  Directions without variance are no components, so
    a single vector, or several equal ones, give no rows; neither does an empty table.

    Returns one row for each vector and component: ``vec_id, component, n, deviation, whitened, explained,
    identity_error``.  ``deviation`` is the squared distance of n times the vector from the sum of all,
    NULL if it does not fit into a long; ``identity_error`` is how far the covariance of the result is from the
    identity.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = _whole_numbers(vectors)
    places = rows.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "entry"))
    totals = places.groupBy("size", "at").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("total")).collect()
    n, size = max(((r["n"], r["size"]) for r in totals), default=(1, 1))
    sums = np.array([int(r["total"]) for r in sorted(totals, key=lambda r: r["at"]) if r["size"] == size] or [0])
    rows = rows.where(F.size("x") == size)
    covariance = _covariance(rows, n, sums, np.eye(size))
    variances, directions = eigenvectors(covariance)
    spread = np.flatnonzero(variances[:components] > size * EPS * np.trace(covariance))
    scaled = directions[:, spread] / np.sqrt(variances[spread])
    error = float(np.abs(_covariance(rows, n, sums, scaled) - np.eye(len(spread))).max(initial=0))
    explained = variances[spread] / np.trace(covariance) if len(spread) else spread

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, k = batch.num_rows, len(spread)
            deviations = pa.array(_deviations(batch["x"].flatten().to_numpy().reshape(-1, size), n, sums), pa.int64())
            each = pa.array(np.repeat(np.arange(count), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(each), pa.array(np.tile(spread + 1, count), pa.int32()), pa.array(np.full(count * k, n)), deviations.take(each),
                    pa.array((_centred(batch, n, sums) @ scaled).ravel()), pa.array(np.tile(explained, count), pa.float64()), pa.array(np.full(count * k, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
