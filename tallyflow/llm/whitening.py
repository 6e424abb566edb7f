"""Whiten embeddings: principal components of equal variance.

Each task keeps the eigenvalues and eigenvectors of the scatter of the vectors
that it has seen.  One more vector is a rank-one update, centred on the mean so
far, whose new eigenvalues are the roots of a secular equation.  The spectra of
the tasks are added up in the same way, one eigenvector at a time.  Their sum
spans the space in which the exact covariance of all vectors is then taken and
solved once more (Rayleigh-Ritz), which removes what rounding had added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFT = 1_000_000
FAN_IN = 16
_EPS = np.finfo(float).eps
_PARTS = pa.schema([("part", pa.int64()), ("state", pa.binary())])


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances of the poles from the roots of 1 + sum(weights / (poles - x)) = 0.

    ``poles`` rise and ``weights`` are positive, so one root follows each pole.
    Entry [j, i] is pole j less root i, taken from the pole next to the root, so
    that small distances stay exact.
    """
    size = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (above - poles) / 2
    from_pole = poles[:, None] - poles
    value = 1 + (weights[:, None] / (from_pole - middle)).sum(0)
    right = value < 0
    right[-1] = False
    origin = np.where(right, above, poles)
    apart = poles[:, None] - origin
    low = np.where(right, -middle, 0)
    high = np.where(right, 0, np.where(value < 0, above - poles, middle))
    low = np.where(~right & (value < 0), middle, low)
    x = (low + high) / 2
    below = np.tri(size, dtype=bool).T  # pole j at or below root i
    for _ in range(80):
        distance = apart - x
        terms = weights[:, None] / distance
        value = 1 + terms.sum(0)
        found = np.abs(value) <= 4 * _EPS * size * (1 + np.abs(terms).sum(0))
        if found.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value > 0, x, high)
        # Replace the poles on each side by the nearest one there, with the same slope.
        slopes = terms / distance
        left, total = (slopes * below).sum(0), slopes.sum(0)
        d1, d2 = poles - origin - x, above - origin - x
        a = (d1 + d2) * value - d1 * d2 * total
        b = d1 * d2 * value
        c = value - d1 * left - d2 * (total - left)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        x = np.where(found, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return apart - x


def add_direction(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> None:
    """Turn the eigenpairs of a matrix, in place, into those of it plus the direction's outer square.

    ``values`` rise.  Directions without a share in the update and equal
    eigenvalues are set aside first (deflation); only the rest has new roots.
    """
    share = direction @ vectors
    slack = 8 * _EPS * max(values[-1], share @ share)
    for i in np.flatnonzero(np.diff(values) <= slack):
        length = np.hypot(share[i], share[i + 1])
        if share[i] and length:
            # Turn two directions of the same eigenvalue until one has the whole share.
            cosine, sine = share[i + 1] / length, share[i] / length
            first, second = vectors[:, i].copy(), vectors[:, i + 1].copy()
            vectors[:, i], vectors[:, i + 1] = cosine * first - sine * second, sine * first + cosine * second
            share[i], share[i + 1] = 0, length
    moved = np.flatnonzero(share * share > slack * _EPS)
    if not len(moved):
        return
    poles, weights = values[moved], share[moved] ** 2
    distance = secular_roots(poles, weights)
    # Weights for which the roots found are exact keep the eigenvectors orthogonal.
    between = poles[:, None] - poles
    np.fill_diagonal(between, -1)
    exact = np.sqrt(np.abs((distance / between).prod(1)))
    turned = np.copysign(exact, share[moved])[:, None] / distance
    turned /= np.sqrt((turned * turned).sum(0))
    vectors[:, moved] = vectors[:, moved] @ turned
    values[moved] = poles - np.diagonal(distance)
    order = np.argsort(values, kind="stable")
    values[:], vectors[:] = values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter of some vectors, the scatter as eigenpairs."""

    size: int
    count: float = 0
    mean: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.mean is None:
            self.mean, self.values = np.zeros(self.size), np.zeros(self.size)
            self.vectors = np.eye(self.size)

    def add(self, vector: np.ndarray) -> None:
        self._move(vector, 1)

    def _move(self, mean: np.ndarray, count: float) -> None:
        apart, total = mean - self.mean, self.count + count
        if self.count:
            add_direction(self.values, self.vectors, apart * np.sqrt(self.count * count / total))
        self.mean = self.mean + apart * (count / total)
        self.count = total

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                add_direction(self.values, self.vectors, vector * np.sqrt(value))
        self._move(other.mean, other.count)

    def packed(self) -> np.ndarray:
        return np.concatenate([[self.count], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def unpacked(cls, state: np.ndarray, size: int) -> Spectrum:
        count, mean, values, vectors = np.split(state, [1, 1 + size, 1 + 2 * size])
        return cls(size, count[0], mean.copy(), values.copy(), vectors.reshape(size, size).copy())


def _reduced(vectors: DataFrame, folder: str, of_task: Callable, merge: Callable) -> np.ndarray | None:
    """One array from all rows: ``of_task`` makes one per task, ``merge`` adds up some of them.

    At most ``FAN_IN`` arrays meet in a task, so neither a task nor the driver
    holds more than that, however many tasks there are.
    """
    spark = vectors.sparkSession

    def state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = of_task(np.stack(b["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1))
                         for b in batches if len(b))
        if result is not None:
            yield pa.RecordBatch.from_pydict(
                {"part": [TaskContext.get().partitionId()], "state": [result.tobytes()]}, _PARTS)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for batch in batches:
            for part, raw in zip(batch["part"].to_pylist(), batch["state"].to_pylist()):
                if held and part != current:
                    yield pa.RecordBatch.from_pydict({"part": [current], "state": [merge(held).tobytes()]}, _PARTS)
                    held = []
                current = part
                held.append(np.frombuffer(raw))
        if held:
            yield pa.RecordBatch.from_pydict({"part": [current], "state": [merge(held).tobytes()]}, _PARTS)

    step, frame = 0, vectors.select("x").mapInArrow(state, "part BIGINT, state BINARY")
    while True:
        path = f"{folder}/step-{step}"
        frame.write.parquet(path)
        frame = spark.read.schema("part BIGINT, state BINARY").parquet(path)
        parts = frame.count()
        if parts <= 1:
            rows = frame.collect()
            return np.frombuffer(rows[0].state) if rows else None
        step += 1
        frame = (frame.withColumn("part", F.floor(F.col("part") / FAN_IN)).repartition("part")
                 .sortWithinPartitions("part", "state").mapInArrow(merged, "part BIGINT, state BINARY"))


def _covariance(vectors: DataFrame, folder: str, mean: np.ndarray, basis: np.ndarray, count: int) -> np.ndarray:
    """The covariance of all vectors, centred on ``mean`` and projected on the columns of ``basis``."""

    def of_task(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        total = None
        for block in blocks:
            seen = (block - mean) @ basis
            total = seen.T @ seen + (0 if total is None else total)
        return total

    total = _reduced(vectors, folder, of_task, lambda held: np.sum(held, axis=0))
    return total.reshape(basis.shape[1], -1) / count


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``x``: the usable vectors as integers, rounded down in steps of 1 / ``scale``.

    Vectors that are null or empty or hold null or non-finite entries are left
    out, and so are those whose length isn't the most frequent one (of equals,
    the greatest).
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("x"))
    usable = rows.where("size(x) > 0").where(F.forall(
        "x", lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False))))
    lengths = usable.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable = usable.where(F.size("x") == (lengths.n if lengths else 0))
    return usable.withColumn("x", F.transform("x", lambda c: F.floor(c * scale) + SHIFT))


def whiten(vectors: DataFrame, folder: str, components: int = 32, scale: int = 64) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id``, ``embedding``), a row per vector and component.

    The covariance is that of all vectors ``scaled`` keeps, as integers.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors), ``deviation`` (the exact squared distance from the mean times
    ``n`` squared; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of the result is from the identity at most).  Components without
    variance are left out, so equal vectors give no rows.  Repeated rows are
    vectors of their own, rows without a ``vec_id`` too.  Intermediate results go
    below ``folder``, which the executors must share.
    """
    spark, schema = vectors.sparkSession, "vec_id BIGINT, x ARRAY<BIGINT>"
    result = ("vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, "
              "identity_error DOUBLE")
    scaled(vectors, scale).write.parquet(f"{folder}/scaled")
    points = spark.read.schema(schema).parquet(f"{folder}/scaled")
    first = points.first()
    if first is None:
        return spark.createDataFrame([], result)
    size = len(first.x)
    totals = (points.select(F.posexplode("x")).groupBy("pos")
              .agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
              .orderBy("pos").collect())  # a row per dimension
    n, sums = totals[0].n, np.array([int(t.total) for t in totals], object)
    mean = (sums / n).astype(float)

    def of_task(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        spectrum = Spectrum(size)
        for block in blocks:
            for vector in block.astype(float) - SHIFT:
                spectrum.add(vector)
        return spectrum.packed() if spectrum.count else None

    def merge(held: list[np.ndarray]) -> np.ndarray:
        spectrum = Spectrum.unpacked(held[0], size)
        for state in held[1:]:
            spectrum.merge(Spectrum.unpacked(state, size))
        return spectrum.packed()

    found = Spectrum.unpacked(_reduced(points, f"{folder}/spectra", of_task, merge), size)
    basis = np.linalg.qr(found.vectors)[0]
    inner = _covariance(points, f"{folder}/inner", mean, basis, n)
    values, turned = np.linalg.eigh(inner)
    values, axes = values[::-1], (basis @ turned)[:, ::-1]
    kept = min(components, int((values > size * _EPS * max(values[0], 0) * 16).sum()))
    if not kept:
        return spark.createDataFrame([], result)
    axes = axes[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(inner)
    error = float(np.abs(_covariance(points, f"{folder}/whitened", mean, axes, n) - np.eye(kept)).max())
    names = [f.split()[0] for f in result.split(", ")]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch["x"].flatten().to_numpy().reshape(len(batch), size)
            # Below this bound, every sum of squares fits 64 bits.
            small = n * (np.abs(x - mean).max() + 1) < 2 ** 31.5 / np.sqrt(size)
            apart = x * n - sums.astype(np.int64) if small else x.astype(object) * n - sums
            squares = (apart * apart).sum(axis=1)
            deviation = pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64())
            rows = np.repeat(np.arange(len(batch)), kept)
            whitened = (apart / n).astype(float) @ axes
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(batch))),
                 pa.array(np.full(len(rows), n)), deviation.take(pa.array(rows)), pa.array(whitened.ravel()),
                 pa.array(np.tile(explained, len(batch))), pa.array(np.full(len(rows), error))], names)

    return points.mapInArrow(project, result)
