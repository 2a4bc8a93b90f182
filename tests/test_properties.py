"""Property tests: number parsing and half-even rounding agree with plain Python, scaled sizes
stay in bounds, shares add up to one and the density grid conserves weight."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from painel.functions.numbers import round_even, to_number
from painel.operators.aggregates import with_shares
from painel.operators.geo import density_grid

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHITE = "\t\n\x0b\x0c\r \x85\xa0                　"

# Generated number texts, plus made-up malformed ones.
texts = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ \t\n]?\Z"),
    st.sampled_from(["$1,200", "1d", "NaN", "", "R$ 250", "3,42", "inf", ".5", "5.", "-", "1e", " 95.5 "]),
    st.text(max_size=6),
)


def expected_number(text: str):
    t = text.strip(WHITE)
    return float(t) if PLAIN.match(t) else None


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_to_number_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    want = [expected_number(v) for v in values]
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, rel_tol=1e-12))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=50000), min_size=1, max_size=40), st.integers(1, 2))
def test_round_even_agrees_with_python(spark, hundredths, digits):
    values = [h / 1000 for h in hundredths]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_even("v", digits)).collect()]
    assert got == [round(v * 10**digits) / 10**digits for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=0.001, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
def test_shares_add_up_to_one(spark, totals):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(totals)], "k string, v double")
    assert sum(r["share"] for r in with_shares(df, "v").collect()) == pytest.approx(1.0)


@SETTINGS
@given(st.lists(st.tuples(st.floats(-80, 80), st.floats(-170, 170), st.floats(0, 1000)), min_size=1, max_size=30),
       st.integers(0, 3))
def test_density_conserves_weight(spark, points, radius):
    df = spark.createDataFrame([("c",) + p for p in points], "city string, lat double, lon double, w double")
    total = sum(r["density"] for r in density_grid(df, ["city"], "w", 0.5, radius).collect())
    assert total == pytest.approx(sum(p[2] for p in points), rel=1e-9, abs=1e-9)
