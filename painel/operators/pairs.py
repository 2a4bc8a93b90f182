"""Correlation of every pair of series, by products of blocks of series.

A block holds some hundred series as rows and the time as columns. The product of two blocks gives
the sums that the correlations of all their pairs need, so each series is sent out once for each
block instead of once for each pair and point in time.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.operators.aggregates import CONSTANT_TOLERANCE

# Executors may not have this package on their path, so this module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Series in a block.
BLOCK = 256
#: A variance below this part of the series' own mean square is worked out anew, without rounding errors.
CLOSE = 1e-9


def _dense(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Values and presence, one row per series and one column per point in time of the two blocks."""
    lengths = np.array([len(times) for times in rows["times"].to_pylist()])
    times = np.concatenate([np.asarray(t, object) for t in rows["times"].to_pylist()])
    _, columns = np.unique(times.astype(str), return_inverse=True)
    values = np.zeros((len(rows), columns.max() + 1))
    present = np.zeros_like(values)
    places = np.repeat(np.arange(len(rows)), lengths), columns
    values[places] = np.concatenate(rows["values"].to_pylist())
    present[places] = 1
    return values, present


def pair_correlations(names: np.ndarray, values: np.ndarray, present: np.ndarray, one: np.ndarray, other: np.ndarray, least: int) -> dict:
    """Shared points and Pearson r of the pairs of rows ``one`` and ``other`` with ascending names."""
    levels = values.sum(axis=1, keepdims=True) / present.sum(axis=1, keepdims=True)
    centred = (values - levels) * present
    a, b, there, too = centred[one], centred[other], present[one], present[other]
    n = there @ too.T
    rows, columns = np.nonzero((n >= least) & (names[one][:, None] < names[other]))
    n = n[rows, columns]

    def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ right.T)[rows, columns]

    sum_a, sum_b = products(a, too), products(there, b)
    var_a, var_b = products(a**2, too) / n - (sum_a / n) ** 2, products(there, b**2) / n - (sum_b / n) ** 2
    cov = products(a, b) / n - sum_a * sum_b / n**2
    mean_a, mean_b = sum_a / n + levels[one[rows], 0], sum_b / n + levels[other[columns], 0]
    scale_a, scale_b = (a**2).sum(axis=1)[rows] / n, (b**2).sum(axis=1)[columns] / n
    for pair in np.flatnonzero((var_a <= CLOSE * (scale_a + mean_a**2)) | (var_b <= CLOSE * (scale_b + mean_b**2))):
        shared = (there[rows[pair]] * too[columns[pair]]).astype(bool)
        x, y = values[one[rows[pair]], shared], values[other[columns[pair]], shared]
        x, y = x - x.mean(), y - y.mean()
        var_a[pair], var_b[pair], cov[pair] = (x**2).mean(), (y**2).mean(), (x * y).mean()
    varies = (np.sqrt(np.maximum(var_a, 0)) > CONSTANT_TOLERANCE * np.abs(mean_a)) & (np.sqrt(np.maximum(var_b, 0)) > CONSTANT_TOLERANCE * np.abs(mean_b))
    r = np.divide(cov, np.sqrt(var_a * var_b, where=varies, out=np.ones_like(cov)))
    return {"a": names[one[rows]], "b": names[other[columns]], "shared": n.astype(np.int64), "r": pa.array(r, mask=~varies)}


def correlated_pairs(rows: DataFrame, series: str, time: str, value: str, least: int = 2) -> DataFrame:
    """Columns ``a``, ``b``, ``shared`` and ``r`` for each pair of series that share ``least`` points in time.

    ``rows`` has one row per ``series`` and ``time``, both text without NULL, and a ``value``. The
    names ascend within a pair in binary order. ``r`` is NULL if either side is constant over the
    shared points: its population standard deviation is at most 1e-12 of its absolute mean.
    """
    points = F.collect_list(F.struct(F.col(time).alias("time"), F.col(value).cast("double").alias("value")))
    lines = rows.groupBy(F.col(series).alias("name")).agg(points.alias("points"))
    blocks = F.greatest(F.lit(1), F.ceil(rows.agg(F.count_distinct(F.col(series))).scalar() / BLOCK))
    own = F.pmod(F.xxhash64("name"), blocks)
    dealt = lines.withColumns({"own": own, "with": F.explode(F.sequence(F.lit(0), blocks - 1))}).select(
        F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", "name",
        F.col("points.time").alias("times"), F.col("points.value").alias("values"))

    def correlate(part: pa.Table) -> pa.Table:
        names, own = np.array(part["name"].to_pylist(), object), part["own"].to_numpy()
        values, present = _dense(part)
        low, high = np.flatnonzero(own == part["low"][0].as_py()), np.flatnonzero(own == part["high"][0].as_py())
        sides = [(low, high)] if part["low"][0] == part["high"][0] else [(low, high), (high, low)]
        found = [pa.table(pair_correlations(names, values, present, one, other, least), SCHEMA) for one, other in sides]
        return pa.concat_tables(found)

    return dealt.groupBy("low", "high").applyInArrow(correlate, "a string, b string, shared long, r double")


SCHEMA = pa.schema([("a", pa.string()), ("b", pa.string()), ("shared", pa.int64()), ("r", pa.float64())])
