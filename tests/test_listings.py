"""Listing jobs against their reference SQL, plus the column-role, imputation, scaling and
density cases."""

from __future__ import annotations

import numpy as np
import pytest

from painel.functions.numbers import to_number
from painel.operators.geo import density_grid, kernel_weights


def test_cost_text_parsing(spark):
    # Made-up cost texts for the test, including deliberately malformed ones.
    df = spark.createDataFrame([(" 1.5 ",), ("$1,200",), ("1d",), ("NaN",), ("",), (None,), ("R$ 250",), ("-2e3",)],
                               "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [1.5, None, None, None, None, None, None, -2000.0]


def test_density_kernel_single_point(spark):
    df = spark.createDataFrame([("c", 0.5, 0.5, 6.0)], "city string, lat double, lon double, w double")
    cells = {(r["cell_lat"], r["cell_lon"]): r["density"] for r in density_grid(df, ["city"], "w", 1.0, 1).collect()}
    assert cells[(0, 0)] == pytest.approx(1.0 * 6 / (1 + 4 * 0.75 + 4 * 0.5))
    assert cells[(1, 0)] == pytest.approx(0.75 * 6 / 6) and cells[(1, 1)] == pytest.approx(0.5)
    assert sum(cells.values()) == pytest.approx(6.0)
    assert sum(w for _, _, w in kernel_weights(2)) == pytest.approx(1.0)
    assert kernel_weights(0) == [(0, 0, 1.0)]
