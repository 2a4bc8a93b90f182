"""Whitening of embeddings by an eigendecomposition that is built up row by row.

Every partition keeps the mean, the eigenvalues and the eigenvectors of the rows seen so far, and
takes in more by centred rank-one updates. The spectra of all partitions are combined in the same
way. A last pass over the data (Rayleigh-Ritz) brings the leading vectors to full precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import map_batches
from painel.session import durable, fresh_dir
from painel.sources.parquet import read_table

#: Parts of the largest eigenvalue below which a difference counts as none.
TINY = 1e-15
#: Eigenvalues below this part of their sum are directions without spread, which cannot be whitened.
NO_SPREAD = 1e-12
#: Vectors refined beside the wanted ones.
SPARE = 16
#: Entries count as whole multiples of this part of one, so that sums are exact in any order.
STEPS = 64
#: Larger entries have no exact multiple.
LARGEST = float(1 << 46)
SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``gaps[j, i]``: pole j minus the i-th root of 1 + sum(weights / (poles - root)) = 0.

    The poles rise strictly and the weights are positive, so one root lies above every pole. It is
    found by bisection as its distance from the nearer pole, which keeps small gaps exact.
    """
    above = np.append(np.diff(poles), weights.sum())
    gaps = poles[:, None] - poles
    with np.errstate(divide="ignore"):
        upper = 1 + (weights[:, None] / (gaps - above / 2)).sum(axis=0) < 0
    upper[-1] = False
    gaps -= np.where(upper, above, 0)
    np.fill_diagonal(gaps[1:], np.where(upper[:-1], 0, gaps.diagonal(-1)))
    low, high = np.where(upper, -above / 2, 0), np.where(upper, 0, above / np.where(np.arange(len(above)) == len(above) - 1, 1, 2))
    for _ in range(60):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + (weights[:, None] / (gaps - middle)).sum(axis=0) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return gaps - np.where(upper, low, high)


class Spectrum(NamedTuple):
    """Eigenvalues (rising) and vectors (columns) of the scatter of ``n`` rows around ``mean``."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def updated(self, row: np.ndarray) -> Spectrum:
        """With the outer product of ``row`` added to the scatter."""
        part, values, vectors = row @ self.vectors, self.values.copy(), self.vectors.copy()
        least = TINY * max(values[-1], part @ part)
        # Deflation: of equal eigenvalues only one direction meets the row; a turn gives it all of the part.
        for n in np.flatnonzero(np.diff(values) <= least):
            size = math.hypot(part[n], part[n + 1])
            if size:
                cos, sin = part[n + 1] / size, part[n] / size
                vectors[:, n], vectors[:, n + 1] = cos * vectors[:, n] - sin * vectors[:, n + 1], sin * vectors[:, n] + cos * vectors[:, n + 1]
                part[n], part[n + 1] = 0, size
        met = np.flatnonzero(np.abs(part) * np.linalg.norm(part) > least)
        met = met[np.append(np.diff(values[met]) > 0, True)] if len(met) else met
        if not len(met):
            return self
        gaps = secular_roots(values[met], part[met] ** 2)
        # The weights for which the computed roots are exact keep the new vectors orthogonal.
        poles = values[met][:, None] - values[met]
        np.fill_diagonal(poles, 1)
        ratio = -gaps / np.where(np.eye(len(met), dtype=bool), 1, -poles.T)
        exact = np.sqrt(np.abs(ratio.prod(axis=1))) * np.sign(part[met])
        turn = exact[:, None] / gaps
        vectors[:, met] = vectors[:, met] @ (turn / np.linalg.norm(turn, axis=0))
        values[met] -= gaps.diagonal()
        order = np.argsort(values, kind="stable")
        return self._replace(values=values[order], vectors=vectors[:, order])

    def joined(self, n: int, mean: np.ndarray, rows: Iterable[np.ndarray]) -> Spectrum:
        """With ``n`` more rows, whose scatter around their ``mean`` is that of ``rows`` around zero."""
        total, shift, out = self.n + n, mean - self.mean, self
        for row in [*rows, math.sqrt(self.n * n / total) * shift]:
            out = out.updated(row)
        return out._replace(n=total, mean=self.mean + shift * (n / total))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _as_row(spectrum: Spectrum) -> dict:
    return {name: [value if name == "n" else value.ravel()] for name, value in spectrum._asdict().items()}


def fitted_spectrum(fit: DataFrame, width: int) -> Spectrum:
    """The spectrum of all rows of ``fit``, whose arrays ``x`` have ``width`` entries.

    A batch is first reduced to the rows of its triangular factor, at most ``width``, which have
    the same scatter; so the updates cost no more for a large batch than for a small one.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(width)
        for batch in filter(len, batches):
            rows = _matrix(batch["x"]).astype(float)
            mean = rows.mean(axis=0)
            spectrum = spectrum.joined(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(_as_row(spectrum))

    def combined(batches: Iterable[pa.RecordBatch]) -> Spectrum:
        total = Spectrum.empty(width)
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.reshape(row["vectors"], (width, width))
            total = total.joined(row["n"], np.array(row["mean"]), (vectors * np.sqrt(np.maximum(row["values"], 0))).T)
        return total

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = combined(batches)
        if spectrum.n:
            yield pa.RecordBatch.from_pydict(_as_row(spectrum))

    partial = durable(fit.mapInArrow(learn, SPECTRUM))
    # As many tasks combine the partitions' spectra as each of them and the driver then has to read.
    tasks = math.isqrt(partial.count()) + 1
    return combined(partial.repartition(tasks).mapInArrow(combine, SPECTRUM).toArrow().to_batches())


def _totals(fit: DataFrame, function, kind: str) -> np.ndarray:
    """The sums over all batches of the flat arrays that ``function`` makes of a batch's rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(_matrix(batch["x"])) for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total.ravel()]})

    cells = fit.mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
    return np.array([row[1] for row in sorted(cells.groupBy("pos").agg(F.sum("col")).collect())])


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Every vector's coordinates along the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Every entry counts as floor(64 x). Vectors that
    are NULL, or hold a NULL or non-finite entry or one beyond 2**46 in size, take no part; a
    shorter vector is zero beyond its end. The components are fitted to the distinct vectors, so
    copies add no weight, and numbered from 1 by falling variance. Gives one row for each vector
    and component, at most ``components`` of them; directions without any spread are no
    components, so fewer than two distinct vectors give no rows. Repeated rows are repeated in the
    result, and other columns are ignored, whatever their names.

    Columns: ``vec_id``, ``component``, ``n`` (distinct vectors), ``deviation`` (exact sum of
    (n x - sum of x)^2 over the entries; NULL beyond 38 digits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest difference between the
    whitened vectors' covariance and the identity).
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    pool = vectors.where(sound).select("vec_id", scaled.alias("x"))
    width = pool.agg(F.max(F.size("x"))).first()[0] or 0
    pool = pool.select("vec_id", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))).alias("x"))
    path = fresh_dir(vectors.sparkSession, "distinct-vectors")
    pool.select("x").distinct().write.parquet(path)
    fit = vectors.sparkSession.read.schema("x array<long>").parquet(path)

    spectrum = fitted_spectrum(fit, width) if width else Spectrum.empty(1)
    n, axes = spectrum.n, spectrum.vectors[:, ::-1][:, : components + SPARE]
    sums = _totals(fit, lambda x: x.sum(axis=0), "long") if n else np.zeros(1, np.int64)
    whole, rest = sums // max(n, 1), sums % max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def spread(x: np.ndarray) -> np.ndarray:
        along = centred(x) @ axes
        return along.T @ along

    values, turn = np.linalg.eigh(_totals(fit, spread, "double").reshape(axes.shape[1], -1) / n) if n else (np.zeros(1), np.eye(1))
    variance = spectrum.values.sum() / max(n, 1)
    used = [i for i in np.argsort(-values)[:components] if values[i] > NO_SPREAD * variance]
    scale = axes @ turn[:, used] / np.sqrt(values[used]) if n else np.zeros((1, 0))

    def products(x: np.ndarray) -> np.ndarray:
        found = centred(x) @ scale
        return np.vstack([found.T @ found, found.sum(axis=0)])

    error = 0.0
    if used:
        found = _totals(fit, products, "double").reshape(-1, len(used)) / n
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(used))).max())
    explained = values[used] / variance if used else np.zeros(0)

    def project(batch: pa.RecordBatch) -> Iterator[dict]:
        if not len(batch) or not used:
            return
        x = _matrix(batch["x"])
        steps = x - whole
        exact = steps.astype(object) if n * width * float(np.abs(steps).max()) ** 2 > 2**62 else steps
        squares, shared, own = (exact**2).sum(axis=1), (exact * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
        deviation = [n * n * int(a) - 2 * n * int(b) + own for a, b in zip(squares, shared)]
        rows = np.repeat(np.arange(len(x)), len(used))
        yield {
            "vec_id": batch["vec_id"].take(pa.array(rows)), "component": np.tile(np.arange(1, len(used) + 1, dtype=np.int32), len(x)),
            "n": np.full(len(rows), n),
            "deviation": pa.array([d if d < 10**38 else None for d in deviation], pa.decimal128(38, 0)).take(pa.array(rows)),
            "whitened": (centred(x) @ scale).ravel(), "explained": np.tile(explained, len(x)), "identity_error": np.full(len(rows), error),
        }

    return map_batches(pool, project, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings along their 16 leading components; a deviation beyond a long is NULL."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
