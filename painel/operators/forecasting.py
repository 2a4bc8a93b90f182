"""Forecasts of one monthly series, and what another series' past adds to them.

Months are numbered without gaps (year times 12 plus month). A series has at most one value per month.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Executors may not have this package on their path, so this module travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR = 12
#: Part of the values' deviation below which errors are only rounding.
ROUNDING = 1e-9
CONSTANT = 1e-12


def last_value(months: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    return np.full(len(ahead), values[-1])


def back_to_mean(months: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """The last deviation from the mean fades as fast as deviations did so far."""
    apart = values - values.mean()
    spread = (apart[:-1] ** 2).sum()
    fade = np.clip((apart[1:] * apart[:-1]).sum() / spread, 0, 1) if spread > 0 else 1.0
    return values.mean() + apart[-1] * fade ** (ahead - months[-1])


def fading_trend(months: np.ndarray, values: np.ndarray, ahead: np.ndarray, fade: float = 0.9) -> np.ndarray:
    """Last year's mean monthly change goes on, a tenth weaker each month."""
    since = np.searchsorted(months, months[-1] - YEAR)
    step = (values[-1] - values[since]) / max(months[-1] - months[since], 1)
    return values[-1] + step * fade * (1 - fade ** (ahead - months[-1])) / (1 - fade)


def last_season(months: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """The value of the same month in the last twelve, else the last value."""
    same = months[-1] - (months[-1] - ahead) % YEAR
    place = np.minimum(np.searchsorted(months, same), len(months) - 1)
    return np.where(months[place] == same, values[place], values[-1])


METHODS = (last_value, back_to_mean, fading_trend, last_season)


def forecast(months: np.ndarray, values: np.ndarray, ahead: np.ndarray) -> np.ndarray:
    """Expected values of the months ``ahead`` by the method that would have served best so far.

    Every method forecasts the year after each past month from what was known then. A method
    replaces the last value only if its mean error was smaller. ``months`` ascend, and the result
    is finite.
    """
    errors = np.zeros(len(METHODS))
    with np.errstate(all="ignore"):
        for known in range(YEAR, len(months)):
            later = slice(known, np.searchsorted(months, months[known - 1] + YEAR, "right"))
            for number, method in enumerate(METHODS):
                errors[number] += np.abs(method(months[:known], values[:known], months[later]) - values[later]).sum()
        best = METHODS[int(np.argmin(np.where(np.isfinite(errors), errors, np.inf)))](months, values, ahead)
    return np.where(np.isfinite(best), best, values[-1])


def lag_gain(months: np.ndarray, values: np.ndarray, other: np.ndarray, lags: int = 3, least: int = 24) -> tuple[int, float | None]:
    """(usable months, F statistic of adding ``other``'s last ``lags`` values to the series' own).

    ``other`` is NaN where it has no value. A month is usable if the series has a value there, and
    both have one in each of the ``lags`` months before. F is None with fewer than ``least`` months,
    with constant or non-finite values, and if the larger fit isn't unique or leaves no error.
    """
    # Months are distinct, so as many rows as ``lags`` since the first of them means that none is missing.
    usable = np.flatnonzero(np.arange(len(months)) - np.searchsorted(months, months - lags) == lags)
    rows = usable[:, None] - np.arange(1, lags + 1)
    there = ~np.isnan(other[rows]).any(axis=1)
    rows, target = rows[there], values[usable[there]]
    n = len(target)
    columns = np.hstack([values[rows], other[rows]])
    if n < least or not (np.isfinite(columns).all() and np.isfinite(target).all()) or target.std() <= CONSTANT * abs(target.mean()):
        return n, None
    means, spreads = columns.mean(axis=0), columns.std(axis=0)
    if (spreads <= CONSTANT * np.abs(means)).any():
        return n, None
    columns, target = (columns - means) / spreads, (target - target.mean()) / target.std()

    def error(part: np.ndarray) -> tuple[float, int]:
        found, _, rank, _ = np.linalg.lstsq(part, target, rcond=ROUNDING)
        return float(((target - part @ found) ** 2).sum()), rank

    (own, _), (both, rank) = error(columns[:, :lags]), error(columns)
    if rank < 2 * lags or both <= n * ROUNDING**2:
        return n, None
    return n, (own - both) / lags / (both / (n - 2 * lags - 1))
