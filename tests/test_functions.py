"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from painel.functions import (
    clip,
    collapse_spaces,
    date_stamp,
    decimal_comma,
    empty_to_null,
    format_fixed,
    is_finite,
    month_key,
    nan_to_null,
    near,
    null_sentinel,
    prefix_url,
    remove_tokens,
    round_even,
    sentinel_for_null,
    strip,
    to_long,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    assert one(spark, strip("v"), "\u00a0\t a  b \n\u3000") == "a  b"
    assert one(spark, strip("v"), None) is None
    assert one(spark, collapse_spaces("v"), "a \t\n b") == "a b"


def test_remove_tokens_in_order(spark):
    # Made-up director block text with a label, separators and line breaks.
    text = "Direção:\nAna Lima, Rui | Sá\r\n"
    assert one(spark, remove_tokens("v", ["Direção", ",", "|", "\n", "\r"]), text) == ":Ana Lima Rui  Sá"


def test_sentinels_and_blanks(spark):
    assert one(spark, null_sentinel("v"), "N/A") is None
    assert one(spark, null_sentinel("v"), " N/A") == " N/A"
    assert one(spark, sentinel_for_null("v"), None) == "N/A"
    assert one(spark, empty_to_null("v"), "") is None


def test_links_and_decimal_commas(spark):
    assert one(spark, prefix_url("https://site.test", "v"), "/f/1/") == "https://site.test/f/1/"
    assert one(spark, decimal_comma("v"), "4,8") == "4.8"


def test_truncating_integer_through_double(spark):
    assert one(spark, to_long("v"), "2.7") == 2
    assert one(spark, to_long("v"), "-2.7") == -2
    assert one(spark, to_long("v"), "1d") is None


def test_rounding_is_half_to_even(spark):
    assert one(spark, round_even("v", 1), 4.25, "v double") == 4.2
    assert one(spark, round_even("v", 1), 4.35, "v double") == 4.4
    assert one(spark, round_even("v", 0), 2.5, "v double") == 2.0


def test_range_helpers_keep_null(spark):
    assert one(spark, clip("v", 6, 26), None, "v double") is None
    assert one(spark, clip("v", 6, 26), 30.0, "v double") == 26.0
    assert one(spark, clip("v", 6, 26), 1.0, "v double") == 6.0
    assert one(spark, is_finite("v"), float("inf"), "v double") is False
    assert one(spark, is_finite("v"), float("nan"), "v double") is False
    assert one(spark, is_finite("v"), 1.0, "v double") is True
    assert one(spark, nan_to_null("v"), float("nan"), "v double") is None
    assert one(spark, near(F.lit(1.0), "v"), 1.0 + 1e-12, "v double") is True
    assert one(spark, format_fixed("v", 3), 0.1860061, "v double") == "0.186"
    assert one(spark, format_fixed("v", 3), None, "v double") is None


def test_month_key_and_date_stamp(spark):
    d = datetime.date(2025, 9, 9)
    assert one(spark, month_key("v"), d, "v date") == "2025-09"
    assert one(spark, date_stamp("v"), d, "v date") == "09-09-2025"
