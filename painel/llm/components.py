"""Connected components of a link table by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.session import durable


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: every linked node but the roots, with its smallest peer.

    ``links`` has two long columns, ``a`` and ``b``, in any order and with repeats; a link of a
    node to itself or to NULL says nothing. Each turn hangs larger neighbours on a node's
    smallest one, first outwards, then inwards, so path lengths shrink geometrically. The turns
    run as joins and map-side minima; a node with very many neighbours is never gathered.
    """
    edges = durable(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while (state := _state(edges)) != seen:
        seen = state
        edges = durable(_inwards(_outwards(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _outwards(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of its neighbours and itself."""
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    upward = edges.select(F.col("b").alias("node"), F.col("a").alias("up")).join(lowest, "node", "left")
    smallest = F.coalesce("low", "node")
    return upward.select(F.col("up").alias("a"), smallest.alias("b")).distinct()


def _inwards(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
