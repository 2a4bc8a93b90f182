"""Joins the engine has no single operator for: a reproducible random pick from a weighted,
ordered list of choices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from painel.functions.hashing import seeded_hash
from painel.operators.ordering import global_offsets

DEFAULT_SEED = 42


def normalize_seed(seed) -> int:
    """An integer seed, or the default 42 for anything that is not an integer."""
    if isinstance(seed, bool):
        return DEFAULT_SEED
    if isinstance(seed, int):
        return seed
    try:
        text = str(seed).strip()
        return int(text) if text.lstrip("+-").isdigit() else DEFAULT_SEED
    except (TypeError, ValueError):
        return DEFAULT_SEED


def assign_random(rows: DataFrame, key: str, choices: Column | str, source: DataFrame, seed=DEFAULT_SEED,
                  out: str = "choice", buckets: int = 4096) -> DataFrame:
    """Give every row of ``rows`` one value drawn from ``source[choices]``.

    The choices are all non-NULL values of the column, one per source row (duplicates kept),
    sorted ascending and numbered from 0; row ``r`` gets choice number
    ``seeded_hash(seed, r[key]) mod n``. The draw depends only on the seed and the key, never on
    partitioning. Choices are reduced to one row per distinct value with its count, numbered by
    a distributed prefix sum, and matched to rows by an equi-join on fixed-width index buckets,
    so a value repeated a billion times is still one range. No choices is an error.
    """
    seed = normalize_seed(seed)
    values = source.select(F.col(choices).alias(out) if isinstance(choices, str) else choices.alias(out))
    counts = values.where(F.col(out).isNotNull()).groupBy(out).agg(F.count(F.lit(1)).alias("_w"))
    ranges = global_offsets(counts, [F.col(out)], weight="_w", offset_col="_start")
    total = counts.agg(F.sum("_w")).first()[0] or 0
    if total == 0:
        raise ValueError("no choices to draw from")
    width = max(1, -(-total // buckets))
    spans = ranges.select(
        out, "_start", "_w",
        F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor((F.col("_start") + F.col("_w") - 1) / width)))
        .alias("_bucket"),
    )
    drawn = rows.withColumn("_idx", F.pmod(seeded_hash(seed, key), F.lit(total)))
    drawn = drawn.withColumn("_bucket", F.floor(F.col("_idx") / width))
    matched = drawn.join(spans, "_bucket").where(
        (F.col("_idx") >= F.col("_start")) & (F.col("_idx") < F.col("_start") + F.col("_w"))
    )
    return matched.drop("_bucket", "_idx", "_start", "_w")
