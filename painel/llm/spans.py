"""Byte ranges of texts: keys that tell texts apart, and joining ranges back to their texts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = "array<struct<first: bigint, last: bigint>>"


def keyed(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id``, ``text_id`` and ``text``, with a NULL text as an empty one.

    ``text_id`` tells apart different texts that share a ``doc_id``. Rows equal in both are the
    same document, and each of them gets that document's ranges. It goes with every range, so it
    is small where ids tell nearly all texts apart; any number of texts may lack an id, so theirs
    has 64 bits.
    """
    text = F.coalesce("text", F.lit(""))
    full = F.xxhash64(text)
    text_id = F.when(F.col("doc_id").isNull(), full).otherwise(full.bitwiseAND(F.lit(0xFFFFFF)))
    return documents.select("doc_id", text_id.alias("text_id"), text.alias("text"))


def with_ranges(texts: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``texts`` with the array ``ranges`` of their rows (``first``, ``last``) in ``ranges``."""
    one = F.struct(F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"))
    lists = ranges.groupBy(F.col("doc_id").alias("of"), F.col("text_id").alias("of_text")).agg(F.collect_set(one).alias("ranges"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_id") == F.col("of_text"))
    return texts.join(lists, same, how).select("doc_id", "text_id", "text", F.coalesce("ranges", _none()).alias("ranges"))


def _none() -> Column:
    return F.expr(f"cast(array() as {RANGES})")


def merged(ranges: Iterable[dict]) -> list[dict]:
    """The ranges in order, with those that touch or overlap made one."""
    out: list[dict] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(last, out[-1]["last"])
        else:
            out.append({"first": first, "last": last})
    return out


def kept_bytes(text: bytes, removed: list[dict]) -> bytes:
    """What is left of ``text`` without the merged ranges ``removed``."""
    edges = [0, *(edge for r in removed for edge in (r["first"], r["last"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
