"""Film site extraction and catalog reports.

``film_pages`` holds stored fetches (page_id, url, status, fetched_at, html) of listing pages
``<site>/filmes/todos/?page=N`` and detail pages ``<site>/filmes/filme-<n>/``; a URL may have
been fetched several times, and only its latest fetch counts. ``film_catalog`` holds the films
stored by earlier loads (id, titulo, direcao, nota, link, ano, categoria, loaded_at).

Pages are parsed on the executors before any join, so HTML is never shuffled; superseded
fetches are parsed too and then dropped, trading a little CPU for no HTML in any exchange.
"""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from painel.functions.numbers import round_even, to_number
from painel.functions.text import decimal_comma, prefix_url, strip
from painel.operators.aggregates import rounded_histogram, value_counts
from painel.operators.extraction import extract_cards, extract_details
from painel.operators.ordering import global_offsets
from painel.session import fresh_dir
from painel.sources.catalog import append_table, drop_table, ensure_table, replace_table, table_exists
from painel.sources.csv import read_quoted_csv, write_quoted_csv
from painel.sources.parquet import read_table

SITE = "https://films.example.test"
LISTING_PATH = "/filmes/todos/?page="
DETAIL_PATH = "/filmes/filme-"
CATALOG_TABLE = "film_catalog"

# Categoria values that mean "no genres".
NO_GENRES = ["N/A", "N, /, A"]
# A director text that means "unknown".
NO_DIRECTOR = "N/A"

CATALOG_COLUMNS = ["id", "titulo", "direcao", "nota", "link", "ano", "categoria"]
# The stored catalog as a first run creates it.
CATALOG_SCHEMA = StructType([
    StructField("id", LongType()), StructField("titulo", StringType()), StructField("direcao", StringType()),
    StructField("nota", DoubleType()), StructField("link", StringType()), StructField("ano", StringType()),
    StructField("categoria", StringType()), StructField("loaded_at", TimestampNTZType()),
])


def _listing_pattern(site: str) -> str:
    """Listing URLs: the site root, the listing path and the page number."""
    return "^" + re.escape(site + LISTING_PATH) + "([0-9]+)$"


def _detail_pattern(site: str) -> str:
    """Detail URLs: the site root, the detail path, a film number and a closing slash."""
    return "^" + re.escape(site + DETAIL_PATH) + "[0-9]+/$"


def classified(pages: DataFrame, site: str = SITE) -> DataFrame:
    """Add ``kind`` (listing, detail or other) and ``page_no`` (listing pages only)."""
    listing = F.col("url").rlike(_listing_pattern(site))
    detail = F.col("url").rlike(_detail_pattern(site))
    return pages.withColumn(
        "kind", F.when(listing, "listing").when(detail, "detail").otherwise("other")
    ).withColumn(
        "page_no", F.when(listing, F.regexp_extract("url", _listing_pattern(site), 1).try_cast("long"))
    )


def latest_fetch_keys(pages: DataFrame) -> DataFrame:
    """Per URL, the latest fetch (greatest fetched_at, ties by greater page_id): its page_id,
    status and the number of fetches. Reads no HTML."""
    light = pages.select("url", "page_id", "status", "fetched_at")
    latest = F.max(F.struct("fetched_at", "page_id", "status"))
    return light.groupBy("url").agg(
        latest.getField("page_id").alias("page_id"),
        latest.getField("status").alias("status"),
        F.count(F.lit(1)).alias("fetches"),
    )


def latest_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored fetch of every URL, all its columns, with the URL's fetch count."""
    pages = read_table(spark, data_dir, "film_pages")
    # The winners are picked without their HTML, which is joined back by page_id.
    winners = latest_fetch_keys(pages).select("page_id", "fetches")
    return pages.join(winners, "page_id").select("url", "page_id", "status", "fetched_at", "html", "fetches")


def card_records(pages: DataFrame, site: str = SITE, latest_only: bool = True) -> DataFrame:
    """Cards of the status-200 listing fetches (only the latest fetch of each URL when
    ``latest_only``): (page_no, url, position, title, href, rating_text)."""
    c = classified(pages, site)
    candidates = c.where((F.col("kind") == "listing") & (F.col("status") == 200) & F.col("html").isNotNull())
    cards = extract_cards(candidates)
    keys = c.where(F.col("kind") == "listing").select("page_id", "page_no", "url")
    if latest_only:
        winners = latest_fetch_keys(c.where(F.col("kind") == "listing")).where(F.col("status") == 200)
        keys = keys.join(winners.select("page_id"), "page_id")
    return cards.join(keys, "page_id").select("page_no", "url", "position", "title", "href", "rating_text")


def detail_records(pages: DataFrame, site: str = SITE) -> DataFrame:
    """One row per detail URL from its latest fetch: (url, status, director, released,
    genres), fields NULL unless that fetch has status 200 and HTML."""
    c = classified(pages, site).where(F.col("kind") == "detail")
    winners = latest_fetch_keys(c)
    parsed = extract_details(c.where((F.col("status") == 200) & F.col("html").isNotNull()))
    return winners.join(parsed, "page_id", "left").select("url", "status", "director", "released", "genres")


def listing_card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, link path and rating text of every film card of the stored listing pages."""
    return card_records(read_table(spark, data_dir, "film_pages"))


def detail_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Director, release date text and genres of every stored film detail page."""
    return detail_records(read_table(spark, data_dir, "film_pages"))


def reject_reason() -> F.Column:
    """Why a card cannot be used, or NULL when it can: the first of no_title, no_link,
    no_rating and bad_rating that applies."""
    return (
        F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("no_title"))
        .when(F.col("href").isNull(), F.lit("no_link"))
        .when(F.col("rating_text").isNull(), F.lit("no_rating"))
        .when(to_number(decimal_comma("rating_text")).isNull(), F.lit("bad_rating"))
    )


def judged(cards: DataFrame, site: str = SITE) -> DataFrame:
    """``cards`` with ``link``, parsed ``rating`` and ``reason`` (NULL for accepted cards)."""
    return cards.select(
        "*",
        prefix_url(site, "href").alias("link"),
        to_number(decimal_comma("rating_text")).alias("rating"),
        reject_reason().alias("reason"),
    )


def judged_cards(pages: DataFrame, site: str = SITE, latest_only: bool = True) -> DataFrame:
    """The cards of the stored listing pages, judged."""
    return judged(card_records(pages, site, latest_only), site)


def first_genres(genres: F.Column, n: int = 3, sep: str = ", ") -> F.Column:
    """The first ``n`` genres joined by ``sep``; NULL when there are none."""
    joined = F.array_join(F.slice(F.transform(genres, lambda g: strip(g)), 1, n), sep)
    return F.when(F.size(genres) > 0, joined)


def records(pages: DataFrame, site: str = SITE, details: DataFrame | None = None,
            latest_only: bool = True, cards: DataFrame | None = None) -> DataFrame:
    """Accepted cards joined with the fields of their detail page (NULL when the detail page
    is missing or its latest fetch failed): (page_no, position, titulo, direcao, nota, link,
    ano, categoria). ``cards`` (as from :func:`judged_cards`) and ``details`` (url, status,
    director, released, genres) default to those parsed from ``pages``."""
    cards = judged_cards(pages, site, latest_only) if cards is None else cards
    details = detail_records(pages, site) if details is None else details
    details = details.where(F.col("status") == 200).select(
        F.col("url").alias("link"), "director", "released", "genres"
    )
    return cards.where(F.col("reason").isNull()).join(details, "link", "left").select(
        "page_no", "position",
        F.col("title").alias("titulo"), F.col("director").alias("direcao"), F.col("rating").alias("nota"),
        "link", F.col("released").alias("ano"), first_genres(F.col("genres")).alias("categoria"),
    )


def film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated film records, every accepted card with its detail fields, before the insert."""
    return records(read_table(spark, data_dir, "film_pages"))


def rejects(pages: DataFrame, site: str = SITE, cards: DataFrame | None = None) -> DataFrame:
    """Listing pages whose latest fetch failed and cards that cannot be used, with a reason:
    (url, position, reason, title, href). ``cards`` defaults to those parsed from ``pages``."""
    c = classified(pages, site)
    failed = latest_fetch_keys(c.where(F.col("kind") == "listing")).where(
        F.col("status").isNull() | (F.col("status") != 200)
    ).select(
        "url", F.lit(None).cast("int").alias("position"), F.lit("listing_status").alias("reason"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("href"),
    )
    cards = judged_cards(pages, site) if cards is None else cards
    bad_cards = cards.where(F.col("reason").isNotNull()).select("url", "position", "reason", "title", "href")
    return failed.unionByName(bad_cards)


def film_extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards and listing pages the extraction could not use, each with a reason."""
    return rejects(read_table(spark, data_dir, "film_pages"))


def first_records(accepted: DataFrame) -> DataFrame:
    """The first record of each link in (page_no, position) order.

    It is chosen by an aggregate (partial per task), so a link repeated on many pages costs
    one row per task.
    """
    fields = ["page_no", "position", "titulo", "direcao", "nota", "ano", "categoria"]
    return accepted.groupBy("link").agg(
        F.min_by(F.struct(*fields), F.struct("page_no", "position")).alias("_r")
    ).select("link", "_r.*")


def new_catalog_rows(accepted: DataFrame, catalog: DataFrame, start_id: int) -> DataFrame:
    """Accepted records whose link the catalog lacks, the first card per link in
    (page_no, position) order, with ids ``start_id``, ``start_id + 1``, ... in that order.

    The ids come from a distributed prefix count.
    """
    fresh = first_records(accepted).join(catalog.select("link"), "link", "left_anti")
    numbered = global_offsets(fresh, [F.col("page_no"), F.col("position")])
    return numbered.select(
        (F.col("offset") + F.lit(start_id)).alias("id"), "titulo", "direcao", "nota", "link", "ano", "categoria"
    )


def insert_new_films(spark: SparkSession, pages: DataFrame, export_root: str, table: str = CATALOG_TABLE,
                     run_date: datetime.date | None = None, site: str = SITE) -> DataFrame:
    """Extract films from the stored pages and append the new ones to the stored catalog.

    Steps: parse the listing and detail pages once each into run tables (``<table>_cards``,
    ``<table>_pages_details``); from them store the accepted records (``<table>_records``) and
    the rejects (``<table>_rejects``); export the accepted records as single-quoted CSV into
    ``<export_root>/filmes_<dd-MM-yyyy>``; compute the rows whose link the catalog lacks and
    write them to ``<table>_new``; append that batch to the catalog. Returns the batch.

    Re-running is safe: links already stored are never inserted again, so a run stopped
    before the append is completed by the next one, and a finished run inserts nothing more.
    """
    run_date = run_date or datetime.date.today()
    cards = replace_table(judged_cards(pages, site), f"{table}_cards")
    details = replace_table(detail_records(pages, site), f"{table}_pages_details")
    accepted = replace_table(records(pages, site, details=details, cards=cards), f"{table}_records")
    replace_table(rejects(pages, site, cards=cards), f"{table}_rejects")
    export_catalog_csv(accepted, export_root, run_date)
    catalog = ensure_table(spark, table, CATALOG_SCHEMA)
    max_id = catalog.agg(F.max("id")).first()[0]
    start_id = (max_id if max_id is not None else 0) + 1
    batch = replace_table(new_catalog_rows(accepted, catalog, start_id), f"{table}_new")
    stored = spark.table(table)
    extra = [c for c in stored.columns if c not in CATALOG_COLUMNS]
    to_append = batch.select(*CATALOG_COLUMNS, *[
        (F.localtimestamp() if c == "loaded_at" else F.lit(None)).cast(stored.schema[c].dataType).alias(c)
        for c in extra
    ])
    append_table(to_append.select(*stored.columns), table)
    return batch


def film_page_extraction(spark: SparkSession, data_dir: str, resume: bool = False) -> DataFrame:
    """From stored pages to new catalog rows, starting from the given catalog: the stored
    catalog is loaded from the ``film_catalog`` input, then new films are inserted. With
    ``resume`` the catalog already stored is kept and continued."""
    if not (resume and table_exists(spark, CATALOG_TABLE)):
        replace_table(read_table(spark, data_dir, "film_catalog"), CATALOG_TABLE)
    pages = read_table(spark, data_dir, "film_pages")
    return insert_new_films(spark, pages, fresh_dir(spark, "film-export"))


def catalog_drift(catalog: DataFrame, accepted: DataFrame) -> DataFrame:
    """Films of ``catalog`` that the site now shows differently: (id, link, changed) and the
    fields with their current values. ``changed`` names the fields that differ.

    A field that the site does not show counts as unchanged, since the page may only have
    failed to load.
    """
    fields = ["titulo", "direcao", "nota", "ano", "categoria"]
    current = first_records(accepted).select("link", F.struct(*fields).alias("_now"))

    def differs(field: str) -> F.Column:
        now = F.col("_now").getField(field)
        return now.isNotNull() & ~now.eqNullSafe(F.col(field))

    changed = F.concat_ws(", ", *[F.when(differs(field), F.lit(field)) for field in fields])
    return catalog.join(current, "link").withColumn("changed", changed).where("changed <> ''").select(
        "id", "link", "changed", *[F.coalesce(F.col("_now").getField(field), field).alias(field) for field in fields]
    )


def film_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored films whose data the site has changed since, as loads never update stored rows."""
    return catalog_drift(read_table(spark, data_dir, "film_catalog"), film_records(spark, data_dir))


def listing_page_coverage(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """For listing pages 1..N (N the largest page number stored): the URL, its fetch count,
    the status of its latest fetch and whether that was a success."""
    c = classified(read_table(spark, data_dir, "film_pages"), site).where(F.col("kind") == "listing")
    # The page numbers 1..N are generated in parallel from the one number N.
    last = c.agg(F.max("page_no")).first()[0] or 0
    numbers = spark.range(1, last + 1).select(F.col("id").alias("page_no"))
    expected = numbers.withColumn("url", F.concat(F.lit(site + LISTING_PATH), F.col("page_no").cast("string")))
    stats = latest_fetch_keys(c).select("url", "fetches", F.col("status").alias("latest_status"))
    return expected.join(stats, "url", "left").select(
        "page_no", "url", F.coalesce("fetches", F.lit(0)).alias("fetches"), "latest_status",
        F.coalesce(F.col("latest_status") == 200, F.lit(False)).alias("ok"),
    )


def page_fetch_summary(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Fetch outcomes by page kind and status: fetches, distinct URLs and empty pages."""
    c = classified(read_table(spark, data_dir, "film_pages"), site)
    return c.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("url").alias("urls"),
        F.count(F.when(F.col("html").isNull() | (F.col("html") == ""), F.lit(1))).alias("empty"),
    )


# ---------------------------------------------------------------------------------------------
# Catalog reports.


def director_text() -> F.Column:
    """Director as reported: NULL as '', white space stripped; other text unchanged."""
    return strip(F.coalesce(F.col("direcao"), F.lit("")))


def known_directors(catalog: DataFrame) -> DataFrame:
    d = catalog.withColumn("diretor", director_text())
    return d.where((F.col("diretor") != "") & (F.col("diretor") != NO_DIRECTOR))


def film_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per rating rounded half to even to one decimal; untitled films are not counted."""
    catalog = read_table(spark, data_dir, "film_catalog")
    return rounded_histogram(catalog, "nota", "titulo", 1, "nota_arred", "qtd")


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film count and mean, exact median, minimum and maximum rating to 2 places."""
    from painel.operators.aggregates import summary

    names = {"mean": "media", "median": "mediana", "min": "minimo", "max": "maximo"}
    return summary(read_table(spark, data_dir, "film_catalog"), "nota", count_name="films", names=names)


def films_per_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per director text; co-directors stay one value."""
    return value_counts(known_directors(read_table(spark, data_dir, "film_catalog")), "diretor", "quantidade")


def director_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per director: films, rated films and mean rating to 2 places."""
    catalog = known_directors(read_table(spark, data_dir, "film_catalog"))
    return catalog.groupBy("diretor").agg(
        F.count(F.lit(1)).alias("films"), F.count("nota").alias("rated"), round_even(F.avg("nota"), 2).alias("media")
    )


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored films per genre of the comma-joined category text; a film counts once per genre."""
    catalog = read_table(spark, data_dir, "film_catalog").select("id", "categoria")
    listed = catalog.where(F.col("categoria").isNotNull() & ~F.col("categoria").isin(NO_GENRES))
    genres = listed.select(
        "id", F.array_distinct(F.transform(F.split("categoria", ","), lambda g: strip(g))).alias("_g")
    ).select("id", F.explode("_g").alias("genre")).where(F.col("genre") != "")
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("films"))


# ---------------------------------------------------------------------------------------------
# Export and stored-table maintenance.


def export_folder(root: str, run_date: datetime.date) -> str:
    return f"{root.rstrip('/')}/filmes_{run_date.strftime('%d-%m-%Y')}"


def export_catalog_csv(df: DataFrame, root: str, run_date: datetime.date) -> str:
    """Write ``df`` as single-quoted CSV into ``<root>/filmes_<dd-MM-yyyy>``; returns the folder."""
    folder = export_folder(root, run_date)
    write_quoted_csv(df, folder)
    return folder


def export_film_catalog_csv(spark: SparkSession, data_dir: str, run_date: datetime.date | None = None) -> DataFrame:
    """Export the film catalog as single-quoted CSV into a folder stamped with the run date and
    read it back with the catalog's schema."""
    catalog = read_table(spark, data_dir, "film_catalog")
    folder = export_catalog_csv(catalog, fresh_dir(spark, "film-export"), run_date or datetime.date.today())
    schema: StructType = catalog.schema
    return read_quoted_csv(spark, folder, schema)


def drop_stored_table(spark: SparkSession, data_dir: str, name: str = "film_catalog_copy") -> DataFrame:
    """Store a copy of the film catalog, then drop it twice through the allow-list check,
    reporting for each attempt whether the table existed and whether it was dropped."""
    replace_table(read_table(spark, data_dir, "film_catalog"), name)
    rows = []
    for attempt in (1, 2):
        existed, dropped = drop_table(spark, name, allowed=[name])
        rows.append((attempt, name, existed, dropped))
    return spark.createDataFrame(rows, "attempt int, table_name string, existed boolean, dropped boolean")


# Reference SQL (DuckDB dialect) stating what the jobs that need no HTML parsing return, over
# the input tables registered as views under their own names. The tests compare the jobs with
# these; the parsing jobs are checked against a plain-Python walk over the same pages.

_LISTING_RE = r"^https://films\.example\.test/filmes/todos/\?page=([0-9]+)$"
_DETAIL_RE = r"^https://films\.example\.test/filmes/filme-[0-9]+/$"

LATEST_PAGE_FETCHES_SQL = """
SELECT url, page_id, status, fetched_at, html, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS fetches
  FROM film_pages)
WHERE rn = 1
"""

LISTING_PAGE_COVERAGE_SQL = f"""
WITH l AS (
  SELECT *, TRY_CAST(regexp_extract(url, '{_LISTING_RE}', 1) AS BIGINT) AS page_no,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS fetches
  FROM film_pages WHERE regexp_matches(url, '{_LISTING_RE}')),
n AS (SELECT range AS page_no FROM range(1, (SELECT max(page_no) FROM l) + 1)),
s AS (SELECT url, fetches, status FROM l WHERE rn = 1)
SELECT n.page_no, 'https://films.example.test/filmes/todos/?page=' || CAST(n.page_no AS VARCHAR) AS url,
       coalesce(s.fetches, 0) AS fetches, s.status AS latest_status, coalesce(s.status = 200, false) AS ok
FROM n LEFT JOIN s ON s.url = 'https://films.example.test/filmes/todos/?page=' || CAST(n.page_no AS VARCHAR)
"""

PAGE_FETCH_SUMMARY_SQL = f"""
SELECT CASE WHEN regexp_matches(url, '{_LISTING_RE}') THEN 'listing'
            WHEN regexp_matches(url, '{_DETAIL_RE}') THEN 'detail' ELSE 'other' END AS kind,
       status, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS empty
FROM film_pages GROUP BY ALL
"""

FILM_RATING_HISTOGRAM_SQL = """
SELECT round_even(nota * 10, 0) / 10 AS nota_arred, count(titulo) AS qtd
FROM film_catalog WHERE nota IS NOT NULL GROUP BY 1
"""

FILM_RATING_SUMMARY_SQL = """
SELECT count(*) AS films, round_even(avg(nota) * 100, 0) / 100 AS media,
       round_even(median(nota) * 100, 0) / 100 AS mediana, round_even(min(nota) * 100, 0) / 100 AS minimo,
       round_even(max(nota) * 100, 0) / 100 AS maximo
FROM film_catalog
"""

_DIRECTORS_SQL = r"""
WITH d AS (SELECT *, regexp_replace(coalesce(direcao, ''), '^\s+|\s+$', '', 'g') AS diretor FROM film_catalog),
k AS (SELECT * FROM d WHERE diretor <> '' AND diretor <> 'N/A')
"""

FILMS_PER_DIRECTOR_SQL = _DIRECTORS_SQL + "SELECT diretor, count(*) AS quantidade FROM k GROUP BY diretor"

DIRECTOR_RATING_SUMMARY_SQL = _DIRECTORS_SQL + """
SELECT diretor, count(*) AS films, count(nota) AS rated, round_even(avg(nota) * 100, 0) / 100 AS media
FROM k GROUP BY diretor
"""

GENRE_COUNTS_SQL = r"""
WITH g AS (
  SELECT DISTINCT id, regexp_replace(unnest(string_split(categoria, ',')), '^\s+|\s+$', '', 'g') AS genre
  FROM film_catalog WHERE categoria IS NOT NULL AND categoria NOT IN ('N/A', 'N, /, A'))
SELECT genre, count(*) AS films FROM g WHERE genre <> '' GROUP BY genre
"""

EXPORT_FILM_CATALOG_CSV_SQL = "SELECT * FROM film_catalog"

DROP_STORED_TABLE_SQL = """
SELECT * FROM (VALUES (1, 'film_catalog_copy', true, true), (2, 'film_catalog_copy', false, false))
  AS t(attempt, table_name, existed, dropped)
"""


def film_catalog_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date of the stored catalog: films, and how many carry each legacy defect
    (a leading ':' in the director, the 'N, /, A' category, no title, no rating), to track
    the clean-up of rows stored by older loads. One aggregate pass."""
    catalog = read_table(spark, data_dir, "film_catalog")

    def flag(cond):
        return F.count(F.when(cond, F.lit(1)))

    return catalog.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("films"),
        flag(F.col("direcao").startswith(":")).alias("colon_director"),
        flag(F.col("categoria") == F.lit("N, /, A")).alias("legacy_category"),
        flag(F.col("titulo").isNull()).alias("no_title"),
        flag(F.col("nota").isNull()).alias("no_rating"),
    )


FILM_CATALOG_QUALITY_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS films,
       count(*) FILTER (WHERE starts_with(direcao, ':')) AS colon_director,
       count(*) FILTER (WHERE categoria = 'N, /, A') AS legacy_category,
       count(*) FILTER (WHERE titulo IS NULL) AS no_title,
       count(*) FILTER (WHERE nota IS NULL) AS no_rating
FROM film_catalog GROUP BY 1
"""
