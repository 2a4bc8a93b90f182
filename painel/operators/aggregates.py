"""Statistics: means, shares, presence counts, summaries, correlation and fits.

Every operator here is built from aggregates (a partial aggregate per task, a final one after
a shuffle), so none holds a whole table or group in one place; exact percentiles are found by a
distributed prefix count rather than by gathering a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from painel.functions.numbers import round_even

# A variable counts as constant when its population standard deviation is at most this
# fraction of its absolute mean; float noise in means of a constant rate stays below it.
CONSTANT_TOLERANCE = 1e-12


def quoted(name: str) -> Column:
    """A column by its exact name, however odd (``Name/Alias``, ``Direção``)."""
    return F.col("`" + name.replace("`", "``") + "`")


def means_as_rows(df: DataFrame, measures: dict[str, str], name_col: str, value_col: str) -> DataFrame:
    """Mean of each measure column in one pass, returned as one ``(name, mean)`` row per
    measure, in the order given. NULLs are skipped; zeros and negatives count."""
    wide = df.agg(*[F.avg(quoted(c)).cast("double").alias(label) for label, c in measures.items()])
    return wide.unpivot([], list(measures), name_col, value_col)


def with_shares(df: DataFrame, value_col: str, share_col: str = "share", by: list[str] | None = None) -> DataFrame:
    """Add each row's fraction of the sum of ``value_col`` (over ``by`` groups when given).

    Meant for aggregated inputs such as one row per region: the sum is a window over the
    aggregate, which is small. NULL values get a NULL share; a zero sum gives NULL shares.
    """
    window = Window.partitionBy(*[F.col(c) for c in (by or [])])
    total = F.sum(value_col).over(window)
    return df.withColumn(share_col, F.try_divide(F.col(value_col), F.nullif(total, F.lit(0.0))))


def sum_by_mapping(
    facts: DataFrame,
    key: str,
    value: str,
    mapping: DataFrame,
    group_col: str,
    member_col: str,
    by: list[str] | None = None,
) -> DataFrame:
    """One sum of ``value`` per named key list.

    ``mapping`` holds ``(group_col, member_col)`` pairs. Members match ``key`` exactly; a key
    listed in two groups counts in both; unlisted keys are ignored. Facts are summed per
    (``by``, key) before the join, so a hot key costs one row, not a third of the table.
    Returns one row per (``by``, group) that matched, with NULL when only NULL values matched.
    """
    by = by or []
    per_key = (
        facts.where(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.sum(value).alias("_sum"))
    )
    members = mapping.select(F.col(group_col), F.col(member_col).alias(key)).distinct()
    return (
        per_key.join(members, key, "inner")
        .groupBy(*by, group_col)
        .agg(F.sum("_sum").alias("total"))
    )


def presence_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``rows`` (all rows), ``non_null`` and
    ``any_present``, from a single aggregate pass. Empty text counts as present."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(quoted(c)).alias(f"_c{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("non_null"))
                      for i, c in enumerate(columns)])
    return (
        wide.select(F.col("_rows").alias("rows"), F.inline(pairs))
        .select(
            "column_name",
            F.col("rows").cast("long").alias("rows"),
            F.col("non_null").cast("long").alias("non_null"),
            (F.col("non_null") > 0).alias("any_present"),
        )
    )


def summary(df: DataFrame, value: str, digits: int = 2, count_name: str = "rows", names=None, by=None,
            few_groups: bool = False) -> DataFrame:
    """Row count plus mean, exact median, minimum and maximum of the non-NULL values, each
    rounded half to even at ``digits`` places; NULL when no value is present. The median is
    computed by :func:`exact_percentiles`, so no group is gathered into one task. ``few_groups``
    is as there."""
    names = names or {"mean": "mean", "median": "median", "min": "min", "max": "max"}
    by = list(by or [])
    c = F.col(value)
    keys = by or ["_all"]
    base = df.withColumn("_all", F.lit(0)) if not by else df
    # Without keys the aggregate is global, which gives a row for an empty table too.
    main = (base.groupBy(*keys) if by else base).agg(
        F.count(F.lit(1)).alias(count_name), F.avg(c).alias("_mean"), F.min(c).alias("_min"), F.max(c).alias("_max")
    )
    if not by:
        main = main.withColumn("_all", F.col(count_name) * 0)
    few_groups = few_groups or not by
    medians = exact_percentiles(base, value, keys, [0.5], ["_median"], few_groups).drop("n")
    renamed = medians.select(*[F.col(k).alias(f"_mk{i}") for i, k in enumerate(keys)], "_median")
    if few_groups:
        renamed = F.broadcast(renamed)
    cond = [F.col(k).eqNullSafe(F.col(f"_mk{i}")) for i, k in enumerate(keys)]
    joined = main.join(renamed, cond, "left")
    return joined.select(
        *by,
        F.col(count_name),
        round_even("_mean", digits).alias(names["mean"]),
        round_even("_median", digits).alias(names["median"]),
        round_even("_min", digits).alias(names["min"]),
        round_even("_max", digits).alias(names["max"]),
    )


def approx_median(df: DataFrame, value: str, by: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch.

    The result is one of the group's values whose rank is within ``n / accuracy`` of the
    middle, so memory stays bounded however large a group grows.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col(value), F.lit(0.5), F.lit(accuracy)).alias("median_approx"),
        )
    )


def fit_columns(x: str, y: str, min_rows: int = 2, r_min_rows: int | None = None,
                window: Window | None = None) -> dict[str, Column]:
    """Expressions for Pearson r and the least-squares fit of ``y`` on ``x`` over rows where
    both are present: aggregates, or window expressions over ``window`` when one is given
    (to attach the fit to each row of a small, already aggregated table).

    Built from ``regr_*`` sums rather than ``corr``: ``corr`` fails on a constant column under
    ANSI mode, and means of a constant rate differ in the last bit, which would give a false r
    and a huge slope. A side counts as constant when its population standard deviation is at
    most 1e-12 of its absolute mean. Constant x nulls r, slope and intercept; constant y nulls r.
    """
    r_min_rows = min_rows if r_min_rows is None else r_min_rows
    yc, xc = F.col(y), F.col(x)

    def over(agg: Column) -> Column:
        return agg.over(window) if window is not None else agg

    n = over(F.regr_count(yc, xc))
    sxx = over(F.regr_sxx(yc, xc))
    syy = over(F.regr_syy(yc, xc))
    sxy = over(F.regr_sxy(yc, xc))
    avgx = over(F.regr_avgx(yc, xc))
    avgy = over(F.regr_avgy(yc, xc))
    const_x = F.sqrt(sxx / n) <= F.lit(CONSTANT_TOLERANCE) * F.abs(avgx)
    const_y = F.sqrt(syy / n) <= F.lit(CONSTANT_TOLERANCE) * F.abs(avgy)
    fit_ok = (n >= min_rows) & ~const_x
    r_ok = (n >= r_min_rows) & ~const_x & ~const_y
    slope = sxy / sxx
    return {
        "n": n.cast("long"),
        "r": F.when(r_ok, sxy / F.sqrt(sxx * syy)),
        "slope": F.when(fit_ok, slope),
        "intercept": F.when(fit_ok, avgy - slope * avgx),
    }


def rounded_histogram(df: DataFrame, value: str, counted: str, digits: int, out: str, count_name: str) -> DataFrame:
    """Rows with a value, grouped by the value rounded half to even at ``digits`` places; each
    bucket counts the rows whose ``counted`` column is present (so a bucket can count 0)."""
    return df.where(F.col(value).isNotNull()).groupBy(round_even(value, digits).alias(out)).agg(
        F.count(counted).alias(count_name)
    )


def value_counts(df: DataFrame, value: str, count_name: str) -> DataFrame:
    """Number of rows per distinct value."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias(count_name))


def _bucket(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises, one for about every 0.1 % of its size; NaN comes last."""
    number = value.cast("double")
    place = F.floor(F.signum(number) * F.log1p(F.abs(number) * 1e6) * 1_000)
    return F.when(F.isnan(number), F.lit((1 << 63) - 1)).when(F.abs(number) >= 1e300, F.signum(number).cast("long") * (1 << 62)).otherwise(place)


def exact_percentiles(df: DataFrame, value: str, by: list[str], percentages: list[float],
                      names: list[str], few_groups: bool = False) -> DataFrame:
    """Exact percentiles of the non-NULL ``value`` per ``by`` group (NULL keys form a group),
    interpolated linearly between the two nearest ranks as Spark's ``percentile`` does, so
    the median of an even count is the mean of the two middle values.

    No group is gathered into one task and no table is sorted. Equal values of a group are counted
    once, and these counts are added up by narrow buckets of values; prefix sums of the buckets tell
    which of them hold the target ranks, and only the values in those are put in order. Returns one
    row per group with ``n`` and one column per name.

    With ``few_groups`` the caller vouches that the number of groups is bounded. The target buckets,
    at most two per group and percentage, are then broadcast, and the counts are not shuffled again.
    """
    if len(percentages) != len(names) or not percentages:
        raise ValueError("give one output name per percentage")
    if any(not 0.0 <= float(p) <= 1.0 for p in percentages):
        raise ValueError(f"percentages must lie in [0, 1]: {percentages}")
    whole = not by
    if whole:
        # The whole table is one group.
        df, by = df.withColumn("_all", F.lit(0)), ["_all"]
    keys = [quoted(c) for c in by]
    group = [F.col(c) for c in by]
    rows = df.where(F.col(value).isNotNull()).select(*[k.alias(c) for k, c in zip(keys, by)], F.col(value).alias("_v"))
    counts = rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_b", _bucket(F.col("_v")))
    totals = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_pt"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_ps", F.coalesce(F.sum("_pt").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_pt").over(Window.partitionBy(*group))
    )

    def rank_bounds(i: int, p: float):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        return pos, F.floor(pos), F.ceil(pos)

    def in_range(rank: Column, start: Column, size: Column) -> Column:
        return (start <= rank) & (rank < start + size)

    # The buckets of each group that hold a target rank: at most two per percentile.
    holding = None
    for i, p in enumerate(percentages):
        _, lo, hi = rank_bounds(i, p)
        cond = in_range(lo, F.col("_ps"), F.col("_pt")) | in_range(hi, F.col("_ps"), F.col("_pt"))
        holding = cond if holding is None else holding | cond
    targets = starts.where(holding).select(
        F.col("_b").alias("_tb"), *[F.col(c).alias(f"_tk{i}") for i, c in enumerate(by)], "_ps", "_n"
    )
    # No bucket is NULL, but a plain comparison would have Spark test that on every row it reads, and
    # then count the values anew for this join.
    cond = [F.col("_b").eqNullSafe(F.col("_tb"))] + [F.col(c).eqNullSafe(F.col(f"_tk{i}")) for i, c in enumerate(by)]
    if few_groups or whole:
        targets = F.broadcast(targets)
    near = counts.join(targets, cond, "inner").drop("_tb", *[f"_tk{i}" for i in range(len(by))])
    within = Window.partitionBy("_b", *group).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    numbered = near.withColumn("_start", F.col("_ps") + F.coalesce(F.sum("_c").over(within), F.lit(0)))

    aggs = []
    for i, p in enumerate(percentages):
        pos, lo, hi = rank_bounds(i, p)
        aggs += [
            F.max(F.when(in_range(lo, F.col("_start"), F.col("_c")), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(in_range(hi, F.col("_start"), F.col("_c")), F.col("_v"))).alias(f"_hi{i}"),
            F.max(pos).alias(f"_pos{i}"),
        ]
    picked = numbered.groupBy(*by).agg(F.max("_n").alias("n"), *aggs)
    outs = []
    for i, name in enumerate(names):
        pos, lo_v, hi_v = F.col(f"_pos{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo, hi = F.floor(pos), F.ceil(pos)
        value_at = F.when(lo == hi, lo_v).otherwise((hi - pos) * lo_v + (pos - lo) * hi_v)
        outs.append(value_at.cast("double").alias(name))
    result = picked.select(*by, F.col("n").cast("long").alias("n"), *outs)
    return result.drop("_all") if whole else result
