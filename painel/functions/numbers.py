"""Numeric parsing, rounding and range expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from painel.functions.text import strip

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so it cannot poison means, minima and maxima."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_number(c: Column | str, pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to double.

    The value is stripped of edge white space and must then match ``pattern``; anything else
    (``$1,200``, ``1d``, ``NaN``, ``R$ 250``, ``''``) is NULL. ``try_cast`` alone would accept
    ``1d`` and ``NaN``. A numeric input column is passed through with NaN mapped to NULL.
    """
    c = _col(c)
    text = strip(c.cast("string"))
    return nan_to_null(F.when(text.rlike(pattern), text.try_cast("double")))


def to_long(c: Column | str) -> Column:
    """Text or number to a long, truncating through double (``'2.7'`` gives 2)."""
    return to_number(c).try_cast("long")


def round_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even at ``digits`` places: ``rint(c * 10**d) / 10**d`` (4.25 gives 4.2)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def is_finite(c: Column | str) -> Column:
    """True for numbers that are neither NaN nor infinite; NULL stays NULL."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def clip(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` would return a bound)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def near(a: Column | str, b: Column | str, tolerance: float = 1e-9) -> Column:
    """``|a - b| < tolerance``."""
    return F.abs(_col(a) - _col(b)) < F.lit(tolerance)


def format_fixed(c: Column | str, digits: int) -> Column:
    """Fixed-point label text, NULL for NULL (``format_string`` would print ``null``)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{digits}f", c))
