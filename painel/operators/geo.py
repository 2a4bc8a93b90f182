"""Point-set statistics: centroids and a kernel-smoothed density grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def centroid(df: DataFrame, by: list[str], lat: str = "lat", lon: str = "lon", count_col: str = "listings") -> DataFrame:
    """Unweighted mean position and point count per group."""
    return df.groupBy(*by).agg(
        F.avg(lat).alias(lat), F.avg(lon).alias(lon), F.count(F.lit(1)).alias(count_col)
    )


def kernel_weights(radius: int) -> list[tuple[int, int, float]]:
    """Cell offsets ``(dx, dy)`` in ``-radius..radius`` with weight
    ``max(0, 1 - (dx² + dy²) / (radius + 1)²)``, normalized to sum to 1. Radius 0 is one
    offset of weight 1, plain binning."""
    raw = []
    for dx in range(-radius, radius + 1):
        for dy in range(-radius, radius + 1):
            raw.append((dx, dy, max(0.0, 1.0 - (dx * dx + dy * dy) / float((radius + 1) ** 2))))
    total = sum(w for _, _, w in raw)
    return [(dx, dy, w / total) for dx, dy, w in raw]


def density_grid(df: DataFrame, by: list[str], weight: str, cell: float, radius: int,
                 lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Weight-smoothed density on a square grid of ``cell`` degrees.

    A point lies in cell ``(floor(lat / cell), floor(lon / cell))`` and spreads its weight
    over the neighbouring cells with :func:`kernel_weights`. Weights are first summed per cell,
    so the kernel is applied once per occupied cell rather than once per point; each group's
    densities add up to its total weight.
    """
    cells = (
        df.where(F.col(weight).isNotNull())
        .groupBy(*by, F.floor(F.col(lat) / F.lit(cell)).alias("_i"), F.floor(F.col(lon) / F.lit(cell)).alias("_j"))
        .agg(F.sum(weight).alias("_w"))
    )
    kernel = F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w).alias("k"))
        for dx, dy, w in kernel_weights(radius)
    ])
    spread = cells.select(*by, "_i", "_j", "_w", F.inline(kernel))
    return (
        spread.groupBy(*by, (F.col("_i") + F.col("dx")).alias("cell_lat"), (F.col("_j") + F.col("dy")).alias("cell_lon"))
        .agg(F.sum(F.col("_w") * F.col("k")).alias("density"))
    )
