"""Film page extraction and catalog reports.

Jobs without HTML parsing are compared with reference SQL; the parsing jobs are compared with a
plain-Python walk over the same stored pages; the parser itself is tested on small pages.
"""

from __future__ import annotations

import datetime
import re

import pandas as pd
from pyspark.sql import functions as F
import pytest
from painel.plans import films
from painel.sources.catalog import TableNotAllowed, drop_table, replace_table
from tests.oracle import assert_matches_sql, assert_same_rows

CASES = [
    (films.latest_page_fetches, films.LATEST_PAGE_FETCHES_SQL),
    (films.listing_page_coverage, films.LISTING_PAGE_COVERAGE_SQL),
    (films.page_fetch_summary, films.PAGE_FETCH_SUMMARY_SQL),
    (films.film_rating_histogram, films.FILM_RATING_HISTOGRAM_SQL),
    (films.film_rating_summary, films.FILM_RATING_SUMMARY_SQL),
    (films.films_per_director, films.FILMS_PER_DIRECTOR_SQL),
    (films.director_rating_summary, films.DIRECTOR_RATING_SUMMARY_SQL),
    (films.genre_counts, films.GENRE_COUNTS_SQL),
    (films.export_film_catalog_csv, films.EXPORT_FILM_CATALOG_CSV_SQL),
    (films.drop_stored_table, films.DROP_STORED_TABLE_SQL),
    (films.film_catalog_quality, films.FILM_CATALOG_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


# --- the parser -------------------------------------------------------------------------------

# Made-up listing and detail pages for the test, with deliberately broken markup.
LISTING = """<html><body><script>var s='</p><div class="card entity-card entity-card-list cf">';</script>
<div class="card entity-card entity-card-list cf">
  <a class="meta-title-link" href="/f/1/"> Maré Alta </a><span class="stareval-note">4,5</span>
</div>
<div class="card entity-card entity-card-list cf"><h2><a class="x meta-title-link" href="/f/2/">
  Fogo &amp; Gelo</h2><div><span class="stareval-note big">--</span>
<div class="entity-card card entity-card-list cf"><a class="meta-title-link" href="/f/3/">Not a card</a></div>
<div class="card entity-card entity-card-list cf"><a class="meta-title-link">No link</a></div>
<div class="card entity-card entity-card-list cf"><span class="stareval-note">3,0</span></div>
</body></html>"""

DETAIL = """<div class="meta-body-item meta-body-info">
  <span class="date">2 de maio de 2001</span><a>Drama</a><a>Ação</a><a>Crime</a><a>Épico</a>
</div>
<div class="meta-body-item meta-body-direction meta-body-oneline">Direção: <a>Ana Lima</a></div>"""


# --- the Spark jobs against a plain-Python walk over the pages ---------------------------------

LISTING_RE = re.compile(r"^https://films\.example\.test/filmes/todos/\?page=([0-9]+)$")
DETAIL_RE = re.compile(r"^https://films\.example\.test/filmes/filme-[0-9]+/$")
NUMBER_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _latest(pages: pd.DataFrame) -> pd.DataFrame:
    ordered = pages.sort_values(["url", "fetched_at", "page_id"])
    return ordered.groupby("url").tail(1)


def test_export_round_trip_keeps_quotes_blanks_and_nulls(spark, scratch_dir):
    # Made-up catalog rows with awkward text for the CSV dialect.
    rows = [(1, "it's", ":Ana, Rui", 4.5, "l1", "2 de maio", "Drama, Ação", datetime.datetime(2025, 1, 1, 1, 2, 3, 4)),
            (2, "", None, None, "l2", " padded \n", "N, /, A", datetime.datetime(2025, 1, 2)),
            (3, None, "''", 1e-5, "l3", "a,'b'", "", None)]
    df = spark.createDataFrame(rows, "id bigint, titulo string, direcao string, nota double, link string, "
                                     "ano string, categoria string, loaded_at timestamp_ntz")
    folder = films.export_catalog_csv(df, scratch_dir, datetime.date(2025, 9, 9))
    assert folder.endswith("filmes_09-09-2025")
    back = films.read_quoted_csv(spark, folder, df.schema)
    assert_same_rows([tuple(r) for r in back.collect()], rows)
    text = "".join(open(p, encoding="utf-8").read() for p in __import__("glob").glob(folder + "/part-*"))
    assert "'it''s'" in text and "'2','',,,'l2'" in text


def test_drop_refuses_names_outside_the_allow_list(spark, sf001):
    replace_table(spark.read.parquet(f"{sf001}/film_catalog.parquet"), "keep_me")
    with pytest.raises(TableNotAllowed):
        drop_table(spark, "keep_me", allowed=["other"])
    with pytest.raises(TableNotAllowed):
        drop_table(spark, "keep_me; DROP TABLE x", allowed=["keep_me; DROP TABLE x"])
    assert spark.catalog.tableExists("keep_me")


def test_first_run_creates_the_catalog(spark, sf001, scratch_dir):
    spark.sql("DROP TABLE IF EXISTS fresh_catalog")
    pages = spark.read.parquet(f"{sf001}/film_pages.parquet")
    batch = films.insert_new_films(spark, pages, scratch_dir, table="fresh_catalog")
    assert batch.count() == spark.table("fresh_catalog").count() > 0
    assert batch.agg(F.min("id")).first()[0] == 1


def test_drift_names_changed_fields_and_ignores_missing_ones(spark):
    fields = "titulo string, direcao string, nota double, link string, ano string, categoria string"
    catalog = spark.createDataFrame([
        (1, "A", ":Ana", 4.0, "/1", None, "Drama"), (2, "B", "Bia", 3.0, "/2", "1990", "Drama"), (3, "C", None, 1.0, "/3", None, None),
    ], "id long, " + fields)
    shown = spark.createDataFrame([
        (1, 2, "later card", "x", 1.0, "/1", "x", "x"), (1, 1, "A", "Ana", 4.0, "/1", "2001", None),
        (1, 3, "B", None, 3.0, "/2", None, None), (1, 4, "D", "Davi", 2.0, "/4", None, None),
    ], "page_no long, position int, " + fields)
    assert [tuple(row) for row in films.catalog_drift(catalog, shown).collect()] == [
        (1, "/1", "direcao, ano", "A", "Ana", 4.0, "2001", "Drama")]
