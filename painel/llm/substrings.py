"""Removal of byte strings that occur earlier in the same or another document.

Sorting every suffix would take many times the space of the texts. Only sampled suffixes are
sorted: those at the smallest hash in each window, which equal strings choose alike. The order
of the others is induced from the sampled suffix inside them. Spark's sort spills to disk, so
a partition may be far larger than memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.llm.batches import map_batches
from painel.llm.spans import kept_bytes, keyed, merged, with_ranges
from painel.session import fresh_dir
from painel.sources.parquet import read_table

#: Odd multipliers of two independent hashes that wrap at 64 bits.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MIX = np.uint64(0xD6E8FEB86659FD93)
SIDE_BITS, SHAPE_BITS = 20, 20


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64).repeat(count, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))


class Hashes:
    """Hashes of any substrings of a text, each from two running sums."""

    def __init__(self, text: np.ndarray, base: int = BASES[0]) -> None:
        powers, self.back = _powers(base, 1 << int(len(text)).bit_length())
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text + np.uint64(1)) * powers[: len(text)])])

    def of(self, first: np.ndarray | slice, last: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[last] - self.sums[first]) * self.back[: len(self.sums)][first] * MIX
        return (value ^ (value >> np.uint64(32))) * MIX


def sampled_spans(text: np.ndarray, size: int, sample: int) -> tuple[np.ndarray, ...]:
    """(sampled suffix's hash, span's hash, first byte, shape, sides) of the spans that cover ``text``.

    A span is the bytes of neighbouring strings of ``size`` bytes that have the same sampled
    suffix; spans overlap, and every string lies in exactly one. The shape has the span's length
    above ``SHAPE_BITS`` bits with the place of the sampled suffix. The last ``SIDE_BITS`` bits of
    the sides stand for the bytes right after the sampled suffix, and as many before them for
    those right before it.
    """
    hashes = Hashes(text)
    heads = hashes.of(slice(0, len(text) - sample + 1), slice(sample, len(text) + 1))
    lowest = (heads >> np.uint64(32) << np.uint64(32)) | np.arange(len(heads), dtype=np.uint64)
    width, wanted = 1, size - sample + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    last = np.append(first[1:], len(chosen)) - 1 + size
    chosen, side = chosen[first], side_bytes(size, sample)
    shape = chosen - first + (last - first << SHAPE_BITS)
    before = hashes.of(np.maximum(chosen - side, first), chosen)
    after = hashes.of(chosen + sample, np.minimum(chosen + sample + side, last))
    span = hashes.of(first, last) + shape.astype(np.uint64) * MIX
    before, after = (beside >> np.uint64(64 - SIDE_BITS) for beside in (before, after))
    sides = (before << np.uint64(SIDE_BITS)) | after
    return heads[chosen].view(np.int64), span.view(np.int64), first, shape, sides.view(np.int64)


def side_bytes(size: int, sample: int) -> int:
    """Every string has at least so many bytes before its sampled suffix, or after it."""
    return (size - sample) // 2


def _columns(parts: list[list[np.ndarray]], names: list[str]) -> dict:
    return {name: np.concatenate([part[n] for part in parts] or [np.empty(0, np.int64)]) for n, name in enumerate(names)}


def _spans(texts: DataFrame, size: int, sample: int) -> DataFrame:
    def sampled(batch: pa.RecordBatch) -> Iterator[dict]:
        parts, owners = [], []
        for row, text in enumerate(batch["text"].cast(pa.binary())):
            data = np.frombuffer(text.as_py(), np.uint8)
            if len(data) >= size:
                parts.append(sampled_spans(data, size, sample))
                owners.append(np.full(len(parts[-1][0]), row))
        rows = np.concatenate(owners or [np.empty(0, np.int64)])
        keys = {name: batch[name].take(pa.array(rows)) for name in ("doc_id", "text_id")}
        yield _columns(parts, ["suffix", "span", "first", "shape", "sides"]) | keys

    return map_batches(texts, sampled, "suffix long, span long, first long, shape long, sides long, doc_id long, text_id long")


def _strings(texts: DataFrame, size: int) -> DataFrame:
    """96 bits of hashes of every string inside ``ranges``, with its start."""

    def hashed(batch: pa.RecordBatch) -> Iterator[dict]:
        parts, owners = [], []
        for row, (text, ranges) in enumerate(zip(batch["text"].cast(pa.binary()), batch["ranges"].to_pylist())):
            data = np.frombuffer(text.as_py(), np.uint8)
            first = np.unique(np.concatenate([np.arange(r["first"], r["last"] - size + 1) for r in ranges]))
            high, low = (Hashes(data, base).of(first, first + size) for base in BASES)
            parts.append([high.view(np.int64), (low >> np.uint64(32)).astype(np.int64), first])
            owners.append(np.full(len(first), row))
        rows = np.concatenate(owners or [np.empty(0, np.int64)])
        yield _columns(parts, ["high", "low", "first"]) | {n: batch[n].take(pa.array(rows)) for n in ("doc_id", "text_id")}

    return map_batches(texts, hashed, "high long, low long, first long, doc_id long, text_id long")


def _compared(spans: DataFrame, size: int, sample: int) -> DataFrame:
    """``spans`` with ``first`` and ``last`` of the strings that another, different span may have too.

    Such a string shares the bytes on one side of the sampled suffix. Where no other span with
    that suffix has the bytes before it, the strings that reach that far cannot repeat; the same
    goes for the bytes after it. ``last`` is too small for a string where none can.
    """
    side, at = side_bytes(size, sample), F.col("first") + F.col("shape").bitwiseAND((1 << SHAPE_BITS) - 1)

    def shared(shift: int) -> Column:
        same = Window.partitionBy("suffix", F.shiftright("sides", shift).bitwiseAND((1 << SIDE_BITS) - 1))
        return F.min("span").over(same) != F.max("span").over(same)

    last = F.col("first") + F.shiftright("shape", SHAPE_BITS)
    spans = spans.withColumns({"before": shared(SIDE_BITS), "after": shared(0), "at": at, "last": last})
    return spans.withColumns({
        "first": F.when(F.col("later") | F.col("before"), F.col("first")).otherwise(F.greatest("first", F.col("at") + sample + side - size)),
        "last": F.when(F.col("later") | F.col("after"), F.col("last")).otherwise(F.least("last", F.col("at") - side + size)),
    }).where(F.col("later") | ((F.col("before") | F.col("after")) & (F.col("last") - F.col("first") >= size)))


def repeated_substrings(documents: DataFrame, size: int = 100, sample: int = 32) -> DataFrame:
    """Columns ``doc_id``, ``text_id``, ``text`` and ``ranges`` of every document.

    ``ranges`` has the byte ranges of all strings of ``size`` bytes that start earlier too: in a
    document with a smaller ``doc_id`` (NULL is the smallest), or before in the same document.
    The ranges may overlap. A NULL text is empty; texts shorter than ``size`` have no ranges.
    Repeated rows of one document are the same document and don't count as earlier.

    Equal spans are settled by their hashes: all strings of a later one are repeated. Where
    spans with the same sampled suffix differ, as at the edges of a shared passage, the strings
    of the first such spans that share more than the suffix are compared one by one.
    """
    texts = keyed(documents)
    by_suffix = Window.partitionBy("suffix").orderBy("span", "doc_id", "first")
    whole = by_suffix.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = _spans(texts, size, sample).withColumn("differ", F.first("span").over(whole) != F.last("span").over(whole))
    spans = spans.withColumn("later", F.rank().over(Window.partitionBy("suffix", "span").orderBy("doc_id", "first")) > 1)
    found = _compared(spans.where("later or differ"), size, sample)
    path = fresh_dir(texts.sparkSession, "repeated-spans")  # as Parquet it takes a fifth of a checkpoint's space
    found.select("doc_id", "text_id", "first", "last", "later").write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    strings = _strings(with_ranges(texts, found.where("not later"), "inner"), size)
    again = F.rank().over(Window.partitionBy("high", "low").orderBy("doc_id", "first")) > 1
    repeated = strings.withColumn("later", again).where("later").select(
        "doc_id", "text_id", "first", (F.col("first") + size).alias("last"))
    return with_ranges(texts, found.where("later").drop("later").unionByName(repeated), "left")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without strings of 100 bytes that occur earlier."""

    def measured(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [text.as_py() for text in batch["text"].cast(pa.binary())]
        removed = [merged(ranges) for ranges in batch["ranges"].to_pylist()]
        kept = [kept_bytes(text, ranges) for text, ranges in zip(texts, removed)]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "n_removed": pa.array([len(text) - len(rest) for text, rest in zip(texts, kept)], pa.int64()),
            "n_spans": pa.array(map(len, removed), pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(rest).hexdigest() for rest in kept], pa.string()),
        }

    found = repeated_substrings(read_table(spark, data_dir, "documents"))
    return map_batches(found, measured, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
