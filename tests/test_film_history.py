"""Film versions against a plain replay of all stored pages, day by day."""

from __future__ import annotations

import datetime

import pytest
from painel.plans import film_history
from painel.plans.films import DETAIL_PATH, SITE


def number(text: str | None) -> float | None:
    try:
        return float((text or "").replace(",", "."))
    except ValueError:
        return None


def test_returning_values_and_early_details(spark):
    """Made-up fetches: details before the first card, two changes in a day, a value that comes back."""
    link, day = f"{SITE}{DETAIL_PATH}1/", datetime.datetime(2024, 5, 1)
    shown = [(0, False, None, "Ana", None), (24, True, "A", None, 4.0), (25, True, "B", None, 4.0), (26, True, "A", None, 4.0),
             (72, True, "B", None, None), (96, True, "A", None, 4.0), (97, False, None, None, None)]
    rows = [(link, day + datetime.timedelta(hours=hour), n, *rest, None, None) for n, (hour, *rest) in enumerate(shown)]
    schema = "link string, fetched_at timestamp_ntz, page_id long, carded boolean, titulo string, direcao string, nota double, ano string, categoria string"
    found = film_history.film_versions(spark.createDataFrame(rows, schema)).orderBy("versao").collect()
    date = datetime.date
    assert [tuple(row)[1:7] for row in found] == [
        (1, date(2024, 5, 2), date(2024, 5, 3), "A", "Ana", 4.0), (2, date(2024, 5, 4), date(2024, 5, 4), "B", "Ana", 4.0),
        (3, date(2024, 5, 5), None, "A", "Ana", 4.0)]
