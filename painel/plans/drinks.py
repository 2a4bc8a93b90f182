"""Drink consumption reports: the start-up load, rankings, means, regional shares and
per-country breakdowns of the survey table ``drink_reports``.

Inputs: ``drink_reports`` (country, district, survey_year, beer_servings, spirit_servings,
wine_servings, total_litres_of_pure_alcohol, source_file, loaded_at) and ``country_groups``
(group_name, country). Country text is used exactly as stored: case and spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.functions.text import UNICODE_WHITESPACE, strip
from painel.operators.aggregates import means_as_rows, presence_counts, sum_by_mapping, with_shares
from painel.operators.ordering import top_k, top_k_per_group
from painel.sources.catalog import replace_table
from painel.sources.parquet import read_table

SERVINGS = ["beer_servings", "spirit_servings", "wine_servings"]
LITRES = "total_litres_of_pure_alcohol"
MEASURES = SERVINGS + [LITRES]

# Chart labels of the three serving measures, in chart order.
SERVING_LABELS = {"cerveja": "beer_servings", "destilados": "spirit_servings", "vinho": "wine_servings"}

# Display labels of the selectable drink measures; an empty or unknown label picks the default.
METRIC_LABELS = {
    "Total (L de alcool)": LITRES,
    "Cerveja (Doses)": "beer_servings",
    "Destilados (Doses)": "spirit_servings",
    "Vinho (Doses)": "wine_servings",
}
DEFAULT_METRIC = LITRES

STORED_TABLE = "bebidas"
CLEAN_TABLE = "bebidas_limpas"
QUARANTINE_TABLE = "bebidas_quarentena"


def load_drink_reports(spark: SparkSession, data_dir: str, table: str = STORED_TABLE) -> DataFrame:
    """Replace stored table ``bebidas`` with every raw report, values and schema unchanged
    (no deduplication, no trimming), and return the stored rows."""
    reports = read_table(spark, data_dir, "drink_reports")
    return replace_table(reports, table)


def one_spelling(reports: DataFrame) -> DataFrame:
    """``reports`` with ``country`` replaced by ``pais``: among texts that differ only in case
    and edge white space, the most frequent one (ties: the smallest); NULL if empty."""
    stripped = reports.withColumn("_text", F.nullif(strip("country"), F.lit(""))).withColumn("_key", F.lower("_text"))
    spellings = stripped.where(F.col("_text").isNotNull()).groupBy("_key", "_text").agg(F.count(F.lit(1)).alias("_n"))
    chosen = spellings.groupBy("_key").agg(F.min_by("_text", F.struct(-F.col("_n"), "_text")).alias("pais"))
    others = [c for c in reports.columns if c != "country"]
    return stripped.join(chosen, "_key", "left").select("pais", *others)


def clean_drink_reports(spark: SparkSession, data_dir: str, table: str = CLEAN_TABLE,
                        quarantine: str = QUARANTINE_TABLE) -> DataFrame:
    """Store the reports that can be trusted and return them.

    Reports with a negative measure go to ``quarantine`` as they came. The others get one
    spelling per country, judged over all reports, and equal rows become one with their number
    in ``copies``. Both tables are replaced.
    """
    reports = read_table(spark, data_dir, "drink_reports")
    negative = F.coalesce(F.least(*MEASURES) < 0, F.lit(False))
    replace_table(reports.where(negative), quarantine)
    trusted = one_spelling(reports).where(~negative)
    return replace_table(trusted.groupBy(*trusted.columns).agg(F.count(F.lit(1)).alias("copies")), table)


def top10_litres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reports with the most litres of pure alcohol, ranked 1..k; ties go by
    country (NULL last), district and survey year ascending."""
    reports = read_table(spark, data_dir, "drink_reports").where(F.col(LITRES).isNotNull())
    order = [F.col(LITRES).desc(), F.col("country").asc_nulls_last(), F.col("district").asc_nulls_last(),
             F.col("survey_year").asc_nulls_last()]
    ranked = top_k(reports.select("country", "district", "survey_year", LITRES), order, k)
    return ranked.select("rank", "country", "district", "survey_year", LITRES)


def serving_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean servings of each drink type over all reports, one row per type."""
    reports = read_table(spark, data_dir, "drink_reports")
    return means_as_rows(reports, SERVING_LABELS, "bebidas", "media_porcoes")


def serving_mean_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean servings per drink type and each type's share of the three means."""
    reports = read_table(spark, data_dir, "drink_reports")
    means = means_as_rows(reports, {c: c for c in SERVINGS}, "tipo", "media")
    return with_shares(means, "media")


def group_litre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total litres per named country group and each group's share of the grand total.

    Every group of ``country_groups`` keeps its row; a group matching no report (or only NULL
    litres) has a NULL total and share.
    """
    reports = read_table(spark, data_dir, "drink_reports")
    groups = read_table(spark, data_dir, "country_groups")
    totals = sum_by_mapping(reports, "country", LITRES, groups, "group_name", "country")
    names = groups.select("group_name").distinct()
    per_group = names.join(totals, "group_name", "left").select("group_name", F.col("total").cast("double"))
    return with_shares(per_group, "total")


def group_litre_shares_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional litre totals and shares computed separately for every survey year, with a
    row for every (year, group) pair and NULL where nothing matched that year."""
    reports = read_table(spark, data_dir, "drink_reports")
    groups = read_table(spark, data_dir, "country_groups")
    totals = sum_by_mapping(reports, "country", LITRES, groups, "group_name", "country", by=["survey_year"])
    # Every year meets every group name. The distinct years and the group names are both small
    # lists; one aggregate gathers them into two arrays, which are exploded into the grid.
    years = reports.select("survey_year").distinct().select("survey_year", F.lit(None).cast("string").alias("_g"))
    names = groups.select(F.lit(None).cast("int").alias("survey_year"), F.col("group_name").alias("_g"))
    lists = years.unionByName(names).agg(
        F.collect_set("survey_year").alias("_years"), F.collect_set("_g").alias("_names")
    )
    grid = lists.select(F.explode("_years").alias("survey_year"), "_names").select(
        "survey_year", F.explode("_names").alias("group_name")
    )
    per_year = grid.join(totals, ["survey_year", "group_name"], "left").select(
        "survey_year", "group_name", F.col("total").cast("double")
    )
    return with_shares(per_year, "total", by=["survey_year"])


def compare_measures(
    spark: SparkSession, data_dir: str, eixo_x: str = "beer_servings", eixo_y: str = "wine_servings"
) -> DataFrame:
    """Two chosen measures of every report, as ``x`` and ``y`` for a scatter comparison.
    Equal axes, or a name that is not a drink measure, are refused."""
    for axis in (eixo_x, eixo_y):
        if axis not in MEASURES:
            raise ValueError(f"unknown measure {axis!r}; choose one of {MEASURES}")
    if eixo_x == eixo_y:
        raise ValueError("the two axes must be different measures")
    reports = read_table(spark, data_dir, "drink_reports")
    return reports.select(
        "country", "district", "survey_year",
        F.col(eixo_x).cast("double").alias("x"), F.col(eixo_y).cast("double").alias("y"),
    )


def country_year_top_litres(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per survey year, the ``k`` countries with the highest mean litres, ties by country."""
    reports = read_table(spark, data_dir, "drink_reports").where(
        F.col("country").isNotNull() & F.col(LITRES).isNotNull()
    )
    per_country = reports.groupBy("survey_year", "country").agg(
        F.avg(LITRES).alias("mean_litres"), F.count(F.lit(1)).alias("reports")
    )
    ranked = top_k_per_group(per_country, ["survey_year"], [F.col("mean_litres").desc(), F.col("country")], k)
    return ranked.select("survey_year", "rank", "country", "mean_litres", "reports")


def drink_reports_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report's three serving measures as ``(measure, value)`` rows, NULLs kept."""
    reports = read_table(spark, data_dir, "drink_reports")
    return reports.unpivot(["country", "district", "survey_year"], SERVINGS, "measure", "value")


def drink_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-NULL count of every column of the drink reports."""
    return presence_counts(read_table(spark, data_dir, "drink_reports"))


def metric_for_label(label: str | None) -> str:
    """The measure column a display label picks; empty, NULL or unknown labels give the default."""
    return METRIC_LABELS.get(label or "", DEFAULT_METRIC)


def country_metric(reports: DataFrame, metrica_beb: str | None) -> DataFrame:
    """Per non-NULL country text: mean of the measure picked by ``metrica_beb`` and the
    number of its reports."""
    column = metric_for_label(metrica_beb)
    return (
        reports.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("pais"))
        .agg(F.avg(F.col(column)).cast("double").alias("consumo"), F.count(F.lit(1)).alias("reports"))
    )


def country_metric_select(spark: SparkSession, data_dir: str, metrica_beb: str | None = "Vinho (Doses)") -> DataFrame:
    """Per-country value of the drink measure chosen by its display label."""
    return country_metric(read_table(spark, data_dir, "drink_reports"), metrica_beb)


def country_serving_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean servings of each drink type and mean litres per country text (NULL its own group)."""
    reports = read_table(spark, data_dir, "drink_reports")
    return reports.groupBy("country").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("beer_servings").alias("cerveja"),
        F.avg("spirit_servings").alias("destilados"),
        F.avg("wine_servings").alias("vinho"),
        F.avg(LITRES).alias("litros"),
    )


# Reference SQL (DuckDB dialect) stating what each job returns, over the input tables
# registered as views under their own names. The tests compare the jobs with these.

LOAD_DRINK_REPORTS_SQL = "SELECT * FROM drink_reports"

TOP10_LITRES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_litres_of_pure_alcohol DESC, country ASC NULLS LAST,
                                      district ASC NULLS LAST, survey_year ASC NULLS LAST) AS INTEGER) AS rank,
       country, district, survey_year, total_litres_of_pure_alcohol
FROM drink_reports WHERE total_litres_of_pure_alcohol IS NOT NULL
ORDER BY rank LIMIT 10
"""

SERVING_MEANS_SQL = """
SELECT 'cerveja' AS bebidas, avg(beer_servings) AS media_porcoes FROM drink_reports
UNION ALL SELECT 'destilados', avg(spirit_servings) FROM drink_reports
UNION ALL SELECT 'vinho', avg(wine_servings) FROM drink_reports
"""

SERVING_MEAN_SHARES_SQL = """
WITH m AS (
  SELECT 'beer_servings' AS tipo, avg(beer_servings) AS media FROM drink_reports
  UNION ALL SELECT 'spirit_servings', avg(spirit_servings) FROM drink_reports
  UNION ALL SELECT 'wine_servings', avg(wine_servings) FROM drink_reports)
SELECT tipo, media,
       CASE WHEN media IS NULL OR sum(media) OVER () = 0 THEN NULL ELSE media / sum(media) OVER () END AS share
FROM m
"""

GROUP_LITRE_SHARES_SQL = """
WITH members AS (SELECT DISTINCT group_name, country FROM country_groups),
totals AS (
  SELECT m.group_name, sum(d.total_litres_of_pure_alcohol) AS total
  FROM members m JOIN drink_reports d ON d.country = m.country GROUP BY m.group_name),
t AS (SELECT g.group_name, totals.total
      FROM (SELECT DISTINCT group_name FROM country_groups) g LEFT JOIN totals USING (group_name))
SELECT group_name, total,
       CASE WHEN total IS NULL OR sum(total) OVER () = 0 THEN NULL ELSE total / sum(total) OVER () END AS share
FROM t
"""

GROUP_LITRE_SHARES_BY_YEAR_SQL = """
WITH members AS (SELECT DISTINCT group_name, country FROM country_groups),
totals AS (
  SELECT d.survey_year, m.group_name, sum(d.total_litres_of_pure_alcohol) AS total
  FROM members m JOIN drink_reports d ON d.country = m.country GROUP BY d.survey_year, m.group_name),
grid AS (SELECT y.survey_year, g.group_name
         FROM (SELECT DISTINCT survey_year FROM drink_reports) y,
              (SELECT DISTINCT group_name FROM country_groups) g),
t AS (SELECT grid.survey_year, grid.group_name, totals.total
      FROM grid LEFT JOIN totals USING (survey_year, group_name))
SELECT survey_year, group_name, total,
       CASE WHEN total IS NULL OR sum(total) OVER (PARTITION BY survey_year) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY survey_year) END AS share
FROM t
"""

COMPARE_MEASURES_SQL = """
SELECT country, district, survey_year, CAST(beer_servings AS DOUBLE) AS x, CAST(wine_servings AS DOUBLE) AS y
FROM drink_reports
"""

COUNTRY_YEAR_TOP_LITRES_SQL = """
WITH c AS (
  SELECT survey_year, country, avg(total_litres_of_pure_alcohol) AS mean_litres, count(*) AS reports
  FROM drink_reports WHERE country IS NOT NULL AND total_litres_of_pure_alcohol IS NOT NULL
  GROUP BY survey_year, country),
r AS (SELECT *, row_number() OVER (PARTITION BY survey_year ORDER BY mean_litres DESC, country) AS rn FROM c)
SELECT survey_year, CAST(rn AS INTEGER) AS rank, country, mean_litres, reports FROM r WHERE rn <= 10
"""

DRINK_REPORTS_LONG_SQL = " UNION ALL ".join(
    f"SELECT country, district, survey_year, '{c}' AS measure, {c} AS value FROM drink_reports" for c in SERVINGS
)

DRINK_REPORT_COLUMNS = ["country", "district", "survey_year", "beer_servings", "spirit_servings", "wine_servings",
                        "total_litres_of_pure_alcohol", "source_file", "loaded_at"]
DRINK_REPORT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null, count({c}) > 0 AS any_present "
    f"FROM drink_reports" for c in DRINK_REPORT_COLUMNS
)

COUNTRY_METRIC_SELECT_SQL = """
SELECT country AS pais, avg(wine_servings) AS consumo, count(*) AS reports
FROM drink_reports WHERE country IS NOT NULL GROUP BY country
"""

COUNTRY_SERVING_MEANS_SQL = """
SELECT country, count(*) AS reports, avg(beer_servings) AS cerveja, avg(spirit_servings) AS destilados,
       avg(wine_servings) AS vinho, avg(total_litres_of_pure_alcohol) AS litros
FROM drink_reports GROUP BY country
"""


def drink_report_duplicates(spark: SparkSession, data_dir: str, late_years: int = 2) -> DataFrame:
    """Load quality per source file: reports, exact repeated rows beyond the first copy, and
    reports loaded ``late_years`` or more calendar years after their survey year.

    Identical rows are counted in one aggregate over all columns (combined map-side, so a row
    repeated a million times costs one row per task), then rolled up per file.
    """
    reports = read_table(spark, data_dir, "drink_reports")
    copies = reports.groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("_n"))
    late = (F.year("loaded_at") - F.col("survey_year")) >= late_years
    return copies.groupBy("source_file").agg(
        F.sum("_n").alias("reports"),
        F.sum(F.col("_n") - 1).alias("repeated"),
        F.coalesce(F.sum(F.when(late, F.col("_n"))), F.lit(0)).alias("late"),
    )


DRINK_REPORT_DUPLICATES_SQL = """
WITH copies AS (SELECT *, count(*) AS n FROM drink_reports GROUP BY ALL)
SELECT source_file, sum(n) AS reports, sum(n - 1) AS repeated,
       coalesce(sum(CASE WHEN year(loaded_at) - survey_year >= 2 THEN n END), 0) AS late
FROM copies GROUP BY source_file
"""


def drink_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r between every pair of the four drink measures over the reports where both
    are present, with the number of such reports: the scatter comparison for all axes at once.
    One aggregate pass computes all six pairs; r is NULL for a constant side or under 3 rows."""
    from painel.operators.aggregates import fit_columns

    reports = read_table(spark, data_dir, "drink_reports").select(
        *[F.col(m).cast("double").alias(m) for m in MEASURES]
    )
    pairs = [(a, b) for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        fit = fit_columns(a, b, min_rows=3)
        aggs += [fit["n"].alias(f"n{i}"), fit["r"].alias(f"r{i}")]
    wide = reports.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("measure_x"), F.lit(b).alias("measure_y"), F.col(f"n{i}").alias("reports"),
                 F.col(f"r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)
    ])
    return wide.select(F.inline(rows))


DRINK_MEASURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_x, '{b}' AS measure_y, CAST(regr_count({b}, {a}) AS BIGINT) AS reports,
       CASE WHEN regr_count({b}, {a}) >= 3
             AND NOT (sqrt(regr_sxx({b}, {a}) / regr_count({b}, {a})) <= 1e-12 * abs(regr_avgx({b}, {a})))
             AND NOT (sqrt(regr_syy({b}, {a}) / regr_count({b}, {a})) <= 1e-12 * abs(regr_avgy({b}, {a})))
            THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r
FROM (SELECT {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES)} FROM drink_reports)"""
    for i, a in enumerate(MEASURES) for b in MEASURES[i + 1:]
)

CLEAN_DRINK_REPORTS_SQL = f"""
WITH texts AS (SELECT *, nullif(trim(country, '{UNICODE_WHITESPACE}'), '') AS txt FROM drink_reports),
spellings AS (SELECT lower(txt) AS k, txt, count(*) AS n FROM texts WHERE txt IS NOT NULL GROUP BY ALL),
chosen AS (SELECT k, txt AS pais FROM spellings QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, txt) = 1)
SELECT pais, district, survey_year, beer_servings, spirit_servings, wine_servings, total_litres_of_pure_alcohol,
       source_file, loaded_at, count(*) AS copies
FROM texts LEFT JOIN chosen ON k = lower(txt)
WHERE coalesce(beer_servings, 0) >= 0 AND coalesce(spirit_servings, 0) >= 0 AND coalesce(wine_servings, 0) >= 0
  AND coalesce(total_litres_of_pure_alcohol, 0) >= 0
GROUP BY ALL
"""
