"""Day-first date parsing and month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D/M/YYYY: day and month of one or two digits, a four-digit year.
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """``'1/3/2011'`` and ``'01/03/2011'`` to 2011-03-01. Impossible days (``31/02/2019``),
    other layouts (``2019-05-03``) and blanks give NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_SHAPE), F.try_to_date(c, "d/M/yyyy"))


def date_status(c: Column | str) -> Column:
    """``'blank'`` for NULL or empty text, ``'ok'`` for a real D/M/YYYY day, else ``'invalid'``."""
    c = _col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("blank"))
        .when(parse_day_first(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def month_key(d: Column | str) -> Column:
    """A date as its ``yyyy-MM`` month key."""
    return F.date_format(_col(d), "yyyy-MM")


def date_stamp(d: Column | str) -> Column:
    """A date as a ``dd-MM-yyyy`` stamp, as used in export folder names."""
    return F.date_format(_col(d), "dd-MM-yyyy")
