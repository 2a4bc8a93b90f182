"""Physical plans: Python runs only for HTML parsing and pair correlations, filters and column pruning reach the scan,
and statistics with a bounded number of groups are broadcast instead of shuffling the rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from painel.plans import drinks, films

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapGroupsInArrow"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_html_jobs_parse_in_arrow_batches(spark, sf001):
    text = plan(films.listing_card_records(spark, sf001))
    assert "MapInArrow" in text
    # The fetch bookkeeping reads no HTML; only the parse reads it.
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "film_pages" in block]
    assert any("html" not in block.split("ReadSchema:")[1] for block in scans)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(drinks.top10_litres(spark, sf001))
    assert "PushedFilters: [IsNotNull(total_litres_of_pure_alcohol)]" in text
    assert "ReadSchema: struct<country:string,district:string,survey_year:int,total_litres_of_pure_alcohol:double>" in text
    assert "TakeOrderedAndProject" in text


def test_regional_sums_aggregate_before_joining(spark, sf001):
    text = plan(drinks.group_litre_shares(spark, sf001))
    first_agg = text.index("HashAggregate")
    assert "partial_sum(total_litres_of_pure_alcohol" in text
    assert first_agg < text.rindex("Join")
