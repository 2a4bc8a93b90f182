"""Economic rate series: date validation, the monthly load, point edits, monthly charts,
correlations and trend fits of the observation table ``rate_points``.

``rate_points`` holds (series, data, valor, received_at): day-first date text and a value, for
daily and monthly series; ``rate_edits`` holds requested point edits (edit_id, series, mes,
new_value, requested_at). The monthly table stores one mean value per (series, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.functions.dates import date_status, month_key, parse_day_first
from painel.functions.numbers import to_number
from painel.operators.pairs import correlated_pairs
from painel.operators.aggregates import approx_median, fit_columns
from painel.session import durable
from painel.sources.catalog import replace_table
from painel.sources.parquet import read_table

MONTHLY_TABLE = "rate_monthly"
REJECTS_TABLE = "rate_rejects"
EDIT_REPORT_TABLE = "rate_edit_report"
# An edit value: optional sign, digits with an optional decimal point and fraction, optional
# exponent (after trimming); NaN, inf, decimal commas and blanks are not numbers.
EDIT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"
DEFAULT_RATE = "inadimplencia"
POLICY_RATE = "selic_diaria"


def validated_points(points: DataFrame) -> DataFrame:
    """Add ``parsed`` (the date, else NULL), ``mes`` (``yyyy-MM``, else NULL) and ``status``
    (``ok``, ``blank`` or ``invalid``) to every observation."""
    parsed = parse_day_first("data")
    return (
        points.withColumn("parsed", parsed)
        .withColumn("mes", month_key(F.col("parsed")))
        .withColumn("status", date_status("data"))
    )


def rate_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with its parsed date, month key and date status, for quarantine."""
    points = validated_points(read_table(spark, data_dir, "rate_points"))
    return points.select("series", "data", "parsed", "mes", "status")


def monthly_means(points: DataFrame, reject_bad_series: bool = True) -> tuple[DataFrame, DataFrame]:
    """One row per (series, mes): mean of non-NULL valor and the row count; blank dates form
    the month NULL group. Returns ``(monthly, rejects)``.

    With ``reject_bad_series`` a series holding any invalid date text is left out whole and
    reported in ``rejects`` (series, invalid_dates, example); otherwise invalid rows are only
    left out. The observations are reduced once, per (series, month, validity), with partial
    aggregation; the rejection then works on that small aggregate.
    """
    v = validated_points(points).withColumn("_invalid", F.col("status") == "invalid")
    grouped = v.groupBy("series", "mes", "_invalid").agg(
        F.avg("valor").alias("valor"), F.count(F.lit(1)).alias("n_obs")
    )
    # Invalid dates are rare: the reject report reads only those rows.
    rejects = v.where(F.col("_invalid")).groupBy("series").agg(
        F.count(F.lit(1)).alias("invalid_dates"), F.min("data").alias("example")
    )
    good = grouped.where(~F.col("_invalid"))
    if reject_bad_series:
        # One row per (series, month) here, so a window per series is small.
        flagged = Window.partitionBy("series")
        good = (
            grouped.withColumn("_series_bad", F.max(F.col("_invalid").cast("int")).over(flagged))
            .where(F.col("_series_bad") == 0)
        )
    monthly = good.select("series", "mes", F.col("valor").cast("double"), F.col("n_obs").cast("long"))
    return monthly, rejects


def load_rate_series(spark: SparkSession, data_dir: str, table: str = MONTHLY_TABLE,
                     rejects_table: str = REJECTS_TABLE) -> DataFrame:
    """Store one mean value per accepted series and month in ``rate_monthly``, replacing it,
    and the rejected series in ``rate_rejects``; returns the stored monthly table."""
    points = read_table(spark, data_dir, "rate_points")
    monthly, rejects = monthly_means(points)
    replace_table(rejects, rejects_table)
    return replace_table(monthly, table)


def rate_monthly_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (series, mes, valor) triples of the observations with valid or blank dates;
    a month with two different values keeps both."""
    v = validated_points(read_table(spark, data_dir, "rate_points"))
    return v.where(F.col("status") != "invalid").select("series", "mes", "valor").distinct()


def rate_monthly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series in month order, with a 1-based position per series."""
    monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
    monthly = monthly.where(F.col("mes").isNotNull())
    position = F.row_number().over(Window.partitionBy("series").orderBy("mes")).cast("int")
    return monthly.select("series", "mes", position.alias("position"), "valor")


def rate_correlation_fit(spark: SparkSession, data_dir: str, x_series: str = POLICY_RATE,
                         y_series: str = DEFAULT_RATE) -> DataFrame:
    """The monthly default rate against the monthly mean policy rate.

    x per month is the mean of the policy series; y rows are the distinct (month, value) pairs
    of the default-rate series; months without x drop out. r, slope and intercept are taken
    over all joined rows and repeated on each, with the fitted trend value per row.
    """
    v = validated_points(read_table(spark, data_dir, "rate_points")).where(
        (F.col("status") == "ok") & F.col("valor").isNotNull()
    )
    x = v.where(F.col("series") == x_series).groupBy("mes").agg(F.avg("valor").alias("x"))
    y = v.where(F.col("series") == y_series).select("mes", F.col("valor").alias("y")).distinct()
    # x has at most one row per calendar month, a proven bound, so it is broadcast.
    joined = y.join(F.broadcast(x), "mes", "inner")
    fit = fit_columns("x", "y")
    # The fit is a single row, which a scalar subquery hands to every task.
    one = joined.agg(F.struct(*[fit[name].alias(name) for name in ("r", "slope", "intercept")])).scalar()
    return joined.withColumn("_fit", one).select(
        "mes", "x", "y",
        (F.col("_fit.slope") * F.col("x") + F.col("_fit.intercept")).alias("fitted"), "_fit.r", "_fit.slope", "_fit.intercept",
    )


def series_fit_on_selic(spark: SparkSession, data_dir: str, x_series: str = POLICY_RATE) -> DataFrame:
    """Least-squares trend of every other accepted series' monthly mean on the monthly policy
    rate, with Pearson r, over the months both share (at least 2)."""
    points = read_table(spark, data_dir, "rate_points")
    monthly, _ = monthly_means(points)
    monthly = monthly.where(F.col("mes").isNotNull() & F.col("valor").isNotNull())
    x = monthly.where(F.col("series") == x_series).select("mes", F.col("valor").alias("x"))
    y = monthly.where(F.col("series") != x_series).select("series", "mes", F.col("valor").alias("y"))
    fit = fit_columns("x", "y")
    # x has at most one row per calendar month, a proven bound, so it is broadcast.
    return (
        y.join(F.broadcast(x), "mes", "inner")
        .groupBy("series")
        .agg(fit["n"].alias("months"), fit["slope"].alias("slope"), fit["intercept"].alias("intercept"),
             fit["r"].alias("r"))
        .where(F.col("months") >= 2)
    )


def series_pair_correlation(spark: SparkSession, data_dir: str, min_months: int = 3) -> DataFrame:
    """Pearson r of monthly means for every pair of accepted series sharing at least
    ``min_months`` months."""
    monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
    monthly = monthly.where(F.col("mes").isNotNull() & F.col("valor").isNotNull())
    found = correlated_pairs(monthly.select("series", "mes", "valor"), "series", "mes", "valor", min_months)
    return found.select(F.col("a").alias("series_a"), F.col("b").alias("series_b"), F.col("shared").alias("months"), "r")


def approx_monthly_rate_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median observation per (series, month) from a bounded-memory sketch."""
    v = validated_points(read_table(spark, data_dir, "rate_points")).where(F.col("status") == "ok")
    return approx_median(v, "valor", ["series", "mes"], accuracy).select("series", "mes", "n", "median_approx")


# ---------------------------------------------------------------------------------------------
# Point edits of the stored monthly table.


def edit_decisions(monthly: DataFrame, edits: DataFrame) -> DataFrame:
    """Every edit with ``numeric_value`` (NULL when not numeric), ``matched`` (0 or 1 stored
    rows with equal series and exact month text) and ``outcome``: ``rejected``, ``no_match``,
    ``applied`` or ``superseded``. Per stored row the numeric edit with the latest
    ``requested_at`` wins, ties by the larger ``edit_id``."""
    keys = monthly.select("series", "mes").where(F.col("mes").isNotNull()).withColumn("_hit", F.lit(1))
    e = edits.withColumn("numeric_value", to_number("new_value", EDIT_NUMBER))
    matched = e.join(keys, ["series", "mes"], "left").withColumn("matched", F.coalesce("_hit", F.lit(0)).cast("long"))
    numeric = matched.where(F.col("numeric_value").isNotNull() & (F.col("matched") > 0))
    winners = numeric.groupBy("series", "mes").agg(
        F.max(F.struct("requested_at", "edit_id")).getField("edit_id").alias("_winner")
    )
    decided = matched.join(winners, ["series", "mes"], "left")
    outcome = (
        F.when(F.col("numeric_value").isNull(), F.lit("rejected"))
        .when(F.col("matched") == 0, F.lit("no_match"))
        .when(F.col("edit_id") == F.col("_winner"), F.lit("applied"))
        .otherwise(F.lit("superseded"))
    )
    return decided.withColumn("outcome", outcome).drop("_hit", "_winner")


def apply_edits(monthly: DataFrame, edits: DataFrame) -> DataFrame:
    """The monthly rows with winning numeric edits applied (``edited`` true); edits never add
    rows, and rows without an edit keep their value."""
    decisions = edit_decisions(monthly, edits)
    applied = decisions.where(F.col("outcome") == "applied").select(
        "series", "mes", F.col("numeric_value").alias("_new")
    )
    return (
        monthly.join(applied, ["series", "mes"], "left")
        .select(
            "series", "mes",
            F.coalesce("_new", "valor").alias("valor"),
            "n_obs",
            F.col("_new").isNotNull().alias("edited"),
        )
    )


def apply_rate_edits(spark: SparkSession, data_dir: str, table: str = MONTHLY_TABLE,
                     report_table: str = EDIT_REPORT_TABLE) -> DataFrame:
    """Load the monthly table, then rewrite it with the requested edits and store a report of
    how many rows each edit matched; returns the rewritten table."""
    load_rate_series(spark, data_dir, table)
    stored = spark.table(table)
    edits = read_table(spark, data_dir, "rate_edits")
    replace_table(edit_decisions(stored, edits).select("edit_id", "outcome", "matched"), report_table)
    return replace_table(apply_edits(stored, edits), table)


def rate_edit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested edit: applied, superseded, rejected as non-numeric or matched no month,
    with the number of stored rows it matched."""
    points = read_table(spark, data_dir, "rate_points")
    monthly, _ = monthly_means(points)
    edits = read_table(spark, data_dir, "rate_edits")
    return edit_decisions(monthly, edits).select("edit_id", "outcome", "matched")


# Reference SQL (DuckDB dialect) stating what each job returns, over the input tables
# registered as views under their own names. The tests compare the jobs with these.

# Shared prefix: every observation with parsed date, month and status (w), and the accepted
# series' monthly means (monthly).
VALIDATED_POINTS_SQL = """
WITH v AS (
  SELECT *, CASE WHEN regexp_matches(data, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
                 THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS parsed
  FROM rate_points),
w AS (
  SELECT *, strftime(parsed, '%Y-%m') AS mes,
         CASE WHEN data IS NULL OR data = '' THEN 'blank' WHEN parsed IS NOT NULL THEN 'ok' ELSE 'invalid' END
           AS status
  FROM v),
monthly AS (
  SELECT series, mes, avg(valor) AS valor, count(*) AS n_obs FROM w
  WHERE series NOT IN (SELECT series FROM w WHERE status = 'invalid')
  GROUP BY series, mes)
"""

RATE_DATE_VALIDATION_SQL = VALIDATED_POINTS_SQL + "SELECT series, data, parsed, mes, status FROM w"

LOAD_RATE_SERIES_SQL = VALIDATED_POINTS_SQL + "SELECT * FROM monthly"

RATE_MONTHLY_DISTINCT_SQL = VALIDATED_POINTS_SQL + "SELECT DISTINCT series, mes, valor FROM w WHERE status <> 'invalid'"

RATE_MONTHLY_CHART_SERIES_SQL = VALIDATED_POINTS_SQL + """
SELECT series, mes, CAST(row_number() OVER (PARTITION BY series ORDER BY mes) AS INTEGER) AS position, valor
FROM monthly WHERE mes IS NOT NULL
"""


RATE_CORRELATION_FIT_SQL = VALIDATED_POINTS_SQL + """,
x AS (SELECT mes, avg(valor) AS x FROM w WHERE status = 'ok' AND valor IS NOT NULL AND series = 'selic_diaria'
      GROUP BY mes),
y AS (SELECT DISTINCT mes, valor AS y FROM w WHERE status = 'ok' AND valor IS NOT NULL AND series = 'inadimplencia'),
j AS (SELECT y.mes, x.x, y.y FROM y JOIN x USING (mes)),
s AS (SELECT regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM j),
f AS (SELECT *, n >= 2 AND NOT (sqrt(sxx / n) <= 1e-12 * abs(ax)) AS fit_ok,
             NOT (sqrt(syy / n) <= 1e-12 * abs(ay)) AS y_ok FROM s)
SELECT j.mes, j.x, j.y,
       CASE WHEN fit_ok THEN sxy / sxx * j.x + (ay - sxy / sxx * ax) END AS fitted,
       CASE WHEN fit_ok AND y_ok THEN sxy / sqrt(sxx * syy) END AS r,
       CASE WHEN fit_ok THEN sxy / sxx END AS slope,
       CASE WHEN fit_ok THEN ay - sxy / sxx * ax END AS intercept
FROM j, f
"""

SERIES_FIT_ON_SELIC_SQL = VALIDATED_POINTS_SQL + """,
m AS (SELECT * FROM monthly WHERE mes IS NOT NULL AND valor IS NOT NULL),
j AS (SELECT o.series, o.mes, s.valor AS x, o.valor AS y
      FROM m o JOIN m s ON s.mes = o.mes AND s.series = 'selic_diaria' WHERE o.series <> 'selic_diaria'),
s AS (SELECT series, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
             regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay FROM j GROUP BY series),
f AS (SELECT *, n >= 2 AND NOT (sqrt(sxx / n) <= 1e-12 * abs(ax)) AS fit_ok,
             NOT (sqrt(syy / n) <= 1e-12 * abs(ay)) AS y_ok FROM s)
SELECT series, CAST(n AS BIGINT) AS months,
       CASE WHEN fit_ok THEN sxy / sxx END AS slope,
       CASE WHEN fit_ok THEN ay - sxy / sxx * ax END AS intercept,
       CASE WHEN fit_ok AND y_ok THEN sxy / sqrt(sxx * syy) END AS r
FROM f WHERE n >= 2
"""

SERIES_PAIR_CORRELATION_SQL = VALIDATED_POINTS_SQL + """,
m AS (SELECT * FROM monthly WHERE mes IS NOT NULL AND valor IS NOT NULL),
j AS (SELECT a.series AS series_a, b.series AS series_b, a.valor AS a, b.valor AS b
      FROM m a JOIN m b ON a.mes = b.mes AND a.series < b.series),
s AS (SELECT series_a, series_b, regr_count(b, a) AS n, regr_sxx(b, a) AS sxx, regr_syy(b, a) AS syy,
             regr_sxy(b, a) AS sxy, regr_avgx(b, a) AS ax, regr_avgy(b, a) AS ay FROM j GROUP BY ALL)
SELECT series_a, series_b, CAST(n AS BIGINT) AS months,
       CASE WHEN NOT (sqrt(sxx / n) <= 1e-12 * abs(ax)) AND NOT (sqrt(syy / n) <= 1e-12 * abs(ay))
            THEN sxy / sqrt(sxx * syy) END AS r
FROM s WHERE n >= 3
"""

_EDITS_SQL = VALIDATED_POINTS_SQL + r""",
e AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(new_value, '^\s+|\s+$', '', 'g'),
                                     '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
                 THEN CAST(regexp_replace(new_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num
  FROM rate_edits),
m AS (SELECT e.*, b.series IS NOT NULL AS hit
      FROM e LEFT JOIN (SELECT series, mes FROM monthly WHERE mes IS NOT NULL) b
      ON b.series = e.series AND b.mes = e.mes),
ranked AS (
  SELECT *, num IS NOT NULL AND hit AS eligible,
         row_number() OVER (PARTITION BY series, mes, num IS NOT NULL AND hit
                            ORDER BY requested_at DESC, edit_id DESC) AS rn
  FROM m),
win AS (SELECT series, mes, num FROM ranked WHERE eligible AND rn = 1)
"""

APPLY_RATE_EDITS_SQL = _EDITS_SQL + """
SELECT b.series, b.mes, coalesce(win.num, b.valor) AS valor, b.n_obs, win.num IS NOT NULL AS edited
FROM monthly b LEFT JOIN win ON win.series = b.series AND win.mes = b.mes
"""

RATE_EDIT_OUTCOMES_SQL = _EDITS_SQL + """
SELECT edit_id,
       CASE WHEN num IS NULL THEN 'rejected' WHEN NOT hit THEN 'no_match'
            WHEN rn = 1 THEN 'applied' ELSE 'superseded' END AS outcome,
       CAST(hit AS BIGINT) AS matched
FROM ranked
"""


# ---------------------------------------------------------------------------------------------
# Grouping series by the shape of their monthly paths.


def series_paths(monthly: DataFrame) -> DataFrame:
    """(series, months, features): the standardized path of each series of (series, mes, valor).

    Each series' values are standardized within the series (z-scores, so level and scale do
    not matter) and laid out as one vector over the calendar of months present (a missing
    month is the series mean, z = 0). Vectors are as long as the calendar, which is bounded by
    the months covered.
    """
    from pyspark.ml.functions import array_to_vector

    per_series = Window.partitionBy("series")
    z = monthly.withColumn(
        "z",
        # Rounding may leave a constant path a tiny deviation, so its range is what counts.
        F.when(
            F.min("valor").over(per_series) < F.max("valor").over(per_series),
            (F.col("valor") - F.avg("valor").over(per_series)) / F.stddev_pop("valor").over(per_series),
        ).otherwise(0.0),
    )
    # The calendar: every month present, numbered in order (one row per month).
    calendar = monthly.select("mes").distinct()
    calendar = calendar.withColumn("_pos", F.row_number().over(Window.orderBy("mes")) - 1).withColumn(
        "_len", F.count(F.lit(1)).over(Window.partitionBy())
    )
    return z.join(F.broadcast(calendar), "mes").groupBy("series").agg(
        F.count(F.lit(1)).alias("months"),
        F.first("_len").alias("_len"),
        F.map_from_entries(F.collect_list(F.struct("_pos", "z"))).alias("_m"),
    ).select(
        "series", "months",
        array_to_vector(F.transform(F.sequence(F.lit(0), F.col("_len") - 1),
                                    lambda i: F.coalesce(F.element_at("_m", i), F.lit(0.0)))).alias("features"),
    )


def cluster_series(monthly: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """Group series of (series, mes, valor) rows by the shape of their paths with k-means.

    MLlib's distributed k-means clusters the vectors of :func:`series_paths`. Returns (series,
    cluster, months, distance), ``distance`` being the Euclidean distance of the series to its
    cluster centre. ``k`` shrinks to the number of series when there are fewer.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import vector_to_array

    vectors = series_paths(monthly)
    spark = monthly.sparkSession
    n_series = vectors.count()
    if n_series == 0:
        return spark.createDataFrame([], "series string, cluster int, months bigint, distance double")
    model = KMeans(k=max(1, min(k, n_series)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))
    squared = F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "series", "cluster", "months", F.sqrt(F.aggregate(squared, F.lit(0.0), lambda acc, v: acc + v)).alias("distance"),
    )


def rate_series_clusters(spark: SparkSession, data_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Cluster the accepted rate series by the shape of their standardized monthly paths."""
    monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
    return cluster_series(monthly.where(F.col("mes").isNotNull() & F.col("valor").isNotNull()), k, seed)


def cluster_stability(monthly: DataFrame, k: int = 3, seeds: range = range(1, 11)) -> DataFrame:
    """How often each pair of series shares a cluster: (series_a, series_b, runs, together, share).

    K-means runs once per seed over the same stored paths. Pairs that only some seeds put
    together owe it to the starting centres, not to their shape. There are fewer clusters than
    series, so that some pair always shares one.
    """
    from pyspark.ml.clustering import KMeans

    paths = durable(series_paths(monthly))
    clusters = max(1, min(k, paths.count() - 1))
    labelled = paths
    if not paths.isEmpty():
        for seed in seeds:
            # More starting steps than usual, as few series may else yield a single centre.
            means = KMeans(k=clusters, seed=seed, initSteps=5, predictionCol=f"_{seed}")
            labelled = means.fit(paths).transform(labelled)
    else:
        labelled = paths.select("*", *[F.lit(0).alias(f"_{seed}") for seed in seeds])
    runs = labelled.select("series", F.array(*[f"_{seed}" for seed in seeds]).alias("runs"))
    # The result has a row for every pair, so the join does no more than it returns.
    pairs = runs.alias("a").join(runs.alias("b"), F.col("a.series") < F.col("b.series"))
    same = F.size(F.filter(F.zip_with("a.runs", "b.runs", lambda a, b: a == b), lambda equal: equal)).cast("long")
    return pairs.select(
        F.col("a.series").alias("series_a"), F.col("b.series").alias("series_b"),
        F.lit(len(seeds)).cast("long").alias("runs"), same.alias("together"), (same / len(seeds)).alias("share"),
    )


def rate_series_clusters_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stability of all accepted series, national and regional."""
    points = read_table(spark, data_dir, "rate_points").unionByName(read_table(spark, data_dir, "regional_rates"))
    monthly, _ = monthly_means(points)
    return cluster_stability(monthly.where(F.col("mes").isNotNull() & F.col("valor").isNotNull()))


def rate_monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted series, every month missing between its first and last stored month.

    The monthly load does no gap filling and the line charts join consecutive points, so the
    gaps are reported separately. Each series' span is expanded into its calendar (at most
    one row per month) and the months present are removed with an anti-join.
    """
    monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
    present = monthly.where(F.col("mes").isNotNull()).select("series", "mes")
    spans = present.groupBy("series").agg(F.min("mes").alias("_first"), F.max("mes").alias("_last"))
    first = F.to_date(F.concat(F.col("_first"), F.lit("-01")))
    last = F.to_date(F.concat(F.col("_last"), F.lit("-01")))
    calendar = spans.select(
        "series", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_month")
    ).select("series", F.date_format("_month", "yyyy-MM").alias("mes"))
    return calendar.join(present, ["series", "mes"], "left_anti")


RATE_MONTHLY_GAPS_SQL = VALIDATED_POINTS_SQL + """,
present AS (SELECT series, mes FROM monthly WHERE mes IS NOT NULL),
spans AS (SELECT series, min(mes) AS f, max(mes) AS l FROM present GROUP BY series),
cal AS (SELECT series, strftime(unnest(generate_series(strptime(f || '-01', '%Y-%m-%d'),
                                                        strptime(l || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)), '%Y-%m') AS mes
        FROM spans)
SELECT series, mes FROM cal WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.series = cal.series AND p.mes = cal.mes)
"""


def rate_monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of every accepted series: the stored monthly value, the
    previous stored month and value, and the difference, for change charts. The first month
    of a series has no previous month; gaps are not filled, so the previous month is the
    latest earlier month present. The window holds one series' months at a time."""
    monthly, _ = monthly_means(read_table(spark, data_dir, "rate_points"))
    monthly = monthly.where(F.col("mes").isNotNull())
    w = Window.partitionBy("series").orderBy("mes")
    return monthly.select(
        "series", "mes", "valor",
        F.lag("mes").over(w).alias("prev_mes"),
        F.lag("valor").over(w).alias("prev_valor"),
    ).withColumn("change", F.col("valor") - F.col("prev_valor"))


RATE_MONTHLY_CHANGES_SQL = VALIDATED_POINTS_SQL + """
SELECT series, mes, valor, lag(mes) OVER w AS prev_mes, lag(valor) OVER w AS prev_valor,
       valor - lag(valor) OVER w AS change
FROM monthly WHERE mes IS NOT NULL
WINDOW w AS (PARTITION BY series ORDER BY mes)
"""
