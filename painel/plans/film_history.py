"""How films changed on the site while it was crawled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.operators.extraction import extract_cards, extract_details
from painel.plans.films import SITE, classified, first_genres, judged
from painel.sources.parquet import read_table

FIELDS = ["titulo", "direcao", "nota", "ano", "categoria"]


def shown_values(pages: DataFrame, site: str = SITE) -> DataFrame:
    """What every good fetch showed of each film: (link, fetched_at, page_id, carded, FIELDS).

    Title and rating come from the film's first accepted card on a listing page, the other
    fields from its detail page; ``carded`` tells the two kinds of page apart.
    """
    good = classified(pages, site).where("status = 200 AND html IS NOT NULL")
    fetches = good.select("page_id", "fetched_at", "url")
    accepted = judged(extract_cards(good.where("kind = 'listing'")), site).where("reason IS NULL")
    first = F.min_by(F.struct("title", "rating"), "position").alias("card")
    cards = accepted.groupBy("link", "page_id").agg(first).join(fetches.drop("url"), "page_id").select(
        "link", "fetched_at", "page_id", F.lit(True).alias("carded"), F.col("card.title").alias("titulo"), F.col("card.rating").alias("nota"))
    details = extract_details(good.where("kind = 'detail'")).join(fetches, "page_id").select(
        F.col("url").alias("link"), "fetched_at", "page_id", F.lit(False).alias("carded"),
        F.col("director").alias("direcao"), F.col("released").alias("ano"), first_genres(F.col("genres")).alias("categoria"))
    return cards.unionByName(details, allowMissingColumns=True)


def film_versions(shown: DataFrame) -> DataFrame:
    """One row per film and longest run of days with an equal record, from :func:`shown_values`.

    A day's record has the latest value of each field that was shown by the end of the day. It
    begins with the day of the film's first accepted card. A missing value changes nothing.
    """
    film = Window.partitionBy("link")
    past = film.orderBy("fetched_at", "page_id").rowsBetween(Window.unboundedPreceding, 0)
    known = shown.withColumns({name: F.last(name, ignorenulls=True).over(past) for name in FIELDS}).withColumns({
        "day": F.to_date("fetched_at"), "since": F.min(F.when(F.col("carded"), F.to_date("fetched_at"))).over(film)})
    record = F.max_by(F.struct(*FIELDS), F.struct("fetched_at", "page_id")).alias("record")
    daily = known.where("day >= since").groupBy("link", "day").agg(record)
    days = film.orderBy("day")
    changed = daily.withColumn("before", F.lag("record").over(days)).where(~F.col("record").eqNullSafe(F.col("before")))
    return changed.select(
        "link", F.row_number().over(days).alias("versao"), F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(days), 1).alias("valid_to"), "record.*")


def film_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every film's record that the stored pages show."""
    return film_versions(shown_values(read_table(spark, data_dir, "film_pages"))).select(
        "link", "versao", "valid_from", "valid_to", *FIELDS)
