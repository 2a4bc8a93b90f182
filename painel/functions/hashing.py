"""Reproducible pseudo-random draws from a seed and a row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: Column | str | int, key: Column | str) -> Column:
    """The first 15 hex digits of ``md5(seed + ':' + key)`` as a non-negative long.

    It depends only on the two values, never on partitioning or row order, so a draw made
    with it is the same on one partition or a thousand.
    """
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else (F.col(seed) if isinstance(seed, str) else seed)
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
