"""Character roster study: deaths per character, and a reproducible random assignment of a
country to each character to relate deaths to that country's drink consumption.

``hero_roster`` has one row per character (row_id, a label column, Death1..Death5 flags and
other attributes). A death is any present cell in a column whose name contains "death".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.operators.aggregates import fit_columns, presence_counts, quoted
from painel.operators.joins import assign_random
from painel.operators.shaping import count_present, label_column
from painel.plans.drinks import country_metric
from painel.sources.parquet import read_table

# Preferred label columns, in order; otherwise the first text column labels the row.
LABEL_COLUMNS = ["Name/Alias", "Name", "Alias"]
DEATH_MARK = "death"


def death_counts(roster: DataFrame) -> DataFrame:
    """(row_id, personagem, mortes) for every character."""
    label = label_column(roster.drop("row_id"), LABEL_COLUMNS)
    return roster.select(
        "row_id", quoted(label).alias("personagem"), count_present(roster, DEATH_MARK).alias("mortes")
    )


def hero_death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each character's label and number of recorded deaths."""
    return death_counts(read_table(spark, data_dir, "hero_roster"))


def hero_roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-NULL count of every roster column."""
    return presence_counts(read_table(spark, data_dir, "hero_roster"))


def deaths_with_consumption(spark: SparkSession, data_dir: str, semente=42,
                            metrica_beb: str | None = "Total (L de alcool)") -> DataFrame:
    """Characters with a country drawn reproducibly from the reports' country column
    (duplicates kept, so busy countries are drawn more often) and that country's mean value
    of the chosen drink measure; characters whose country has no value are dropped."""
    roster = read_table(spark, data_dir, "hero_roster")
    reports = read_table(spark, data_dir, "drink_reports")
    deaths = death_counts(roster)
    assigned = assign_random(deaths, "row_id", "country", reports, seed=semente, out="pais")
    consumption = country_metric(reports, metrica_beb).select("pais", "consumo")
    return (
        assigned.join(consumption, "pais", "inner")
        .where(F.col("consumo").isNotNull())
        .select("row_id", "personagem", "mortes", "pais", "consumo")
    )


def deaths_consumption_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the deaths-versus-consumption study."""
    return deaths_with_consumption(spark, data_dir)


def deaths_consumption_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and Pearson r of deaths against consumption (NULL under 3 rows or when either
    side is constant)."""
    rows = deaths_with_consumption(spark, data_dir)
    fit = fit_columns("mortes", "consumo", min_rows=3)
    return rows.agg(F.count(F.lit(1)).alias("n"), fit["r"].alias("r"))


# Reference SQL (DuckDB dialect) over the input tables registered as views.

HERO_COLUMNS = ["row_id", "name_alias", "appearances", "current_member", "gender", "year_joined",
                "Death1", "Return1", "Death2", "Return2", "Death3", "Return3", "Death4", "Return4",
                "Death5", "Return5", "notes"]

HERO_DEATH_COUNTS_SQL = (
    "SELECT row_id, name_alias AS personagem, "
    + " + ".join(f"CAST(Death{i} IS NOT NULL AS BIGINT)" for i in range(1, 6))
    + " AS mortes FROM hero_roster"
)

HERO_ROSTER_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(\"{c}\") AS non_null, count(\"{c}\") > 0 AS any_present "
    f"FROM hero_roster" for c in HERO_COLUMNS
)

_STUDY_SQL = f"""
WITH choices AS (
  SELECT country, row_number() OVER (ORDER BY country) - 1 AS idx FROM drink_reports WHERE country IS NOT NULL),
n AS (SELECT count(*) AS n FROM choices),
deaths AS ({HERO_DEATH_COUNTS_SQL}),
drawn AS (
  SELECT deaths.*, ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 15))::BIGINT % n.n AS idx
  FROM deaths, n),
m AS (SELECT country AS pais, avg(total_litres_of_pure_alcohol) AS consumo
      FROM drink_reports WHERE country IS NOT NULL GROUP BY country),
study AS (
  SELECT drawn.row_id, drawn.personagem, drawn.mortes, c.country AS pais, m.consumo
  FROM drawn JOIN choices c ON c.idx = drawn.idx JOIN m ON m.pais = c.country
  WHERE m.consumo IS NOT NULL)
"""

DEATHS_CONSUMPTION_ROWS_SQL = _STUDY_SQL + "SELECT * FROM study"

DEATHS_CONSUMPTION_CORRELATION_SQL = _STUDY_SQL + """,
s AS (SELECT count(*) AS n, regr_count(consumo, mortes) AS k, regr_sxx(consumo, mortes) AS sxx,
             regr_syy(consumo, mortes) AS syy, regr_sxy(consumo, mortes) AS sxy,
             regr_avgx(consumo, mortes) AS ax, regr_avgy(consumo, mortes) AS ay FROM study)
SELECT n, CASE WHEN k >= 3 AND NOT (sqrt(sxx / k) <= 1e-12 * abs(ax)) AND NOT (sqrt(syy / k) <= 1e-12 * abs(ay))
               THEN sxy / sqrt(sxx * syy) END AS r
FROM s
"""
