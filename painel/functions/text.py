"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark, en quad through
# hair space, line separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space. Spark's trim() only removes the plain space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Runs of Unicode white space inside a value.
WHITESPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove all Unicode white space (spaces, tabs, line breaks, no-break spaces) at both ends."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def collapse_spaces(c: Column | str) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def remove_tokens(c: Column | str, tokens: list[str]) -> Column:
    """Delete every occurrence of each token, in the given order, then strip the ends."""
    out = _col(c)
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return strip(out)


def null_sentinel(c: Column | str, token: str = "N/A") -> Column:
    """A whole-value sentinel such as ``N/A`` becomes NULL."""
    return F.nullif(_col(c), F.lit(token))


def sentinel_for_null(c: Column | str, token: str = "N/A") -> Column:
    """NULL becomes the sentinel text, for output that cannot carry NULL."""
    return F.coalesce(_col(c), F.lit(token))


def prefix_url(base: str, c: Column | str) -> Column:
    """Plain concatenation of a site root and a link path (no URL resolution)."""
    return F.concat(F.lit(base), _col(c))


def decimal_comma(c: Column | str) -> Column:
    """Turn a decimal comma into a point, so ``"4,8"`` can be read as 4.8."""
    return F.translate(_col(c), ",", ".")


def empty_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL."""
    return F.nullif(_col(c), F.lit(""))
