"""Column-to-column expressions. All run inside the JVM as native Spark expressions."""

from painel.functions.dates import date_stamp, date_status, month_key, parse_day_first
from painel.functions.numbers import (
    clip,
    format_fixed,
    is_finite,
    nan_to_null,
    near,
    round_even,
    to_long,
    to_number,
)
from painel.functions.text import (
    collapse_spaces,
    decimal_comma,
    empty_to_null,
    null_sentinel,
    prefix_url,
    remove_tokens,
    sentinel_for_null,
    strip,
)
from painel.functions.hashing import seeded_hash

__all__ = [
    "clip",
    "collapse_spaces",
    "empty_to_null",
    "date_stamp",
    "date_status",
    "decimal_comma",
    "format_fixed",
    "is_finite",
    "month_key",
    "nan_to_null",
    "near",
    "null_sentinel",
    "parse_day_first",
    "prefix_url",
    "remove_tokens",
    "round_even",
    "seeded_hash",
    "sentinel_for_null",
    "strip",
    "to_long",
    "to_number",
]
