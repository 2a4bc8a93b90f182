"""Removal of passages whose lines and sentences an earlier document, or the same one, already has."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import map_batches
from painel.llm.spans import RANGES, kept_bytes, keyed, merged, with_ranges
from painel.session import durable
from painel.sources.parquet import read_table


#: A sentence or a line ends here; the space after it belongs to it.
ENDS = re.compile(r"(?<=[.!?])\s+|\n\s*|(?<=[。！？।])")


def line_digests(texts: DataFrame) -> DataFrame:
    """A 128-bit digest and the byte range of every sentence of every line.

    Sentences are compared rather than whole lines because the same passage may be wrapped
    differently elsewhere.
    """

    def digests(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for doc_id, text_id, text in zip(batch["doc_id"].to_pylist(), batch["text_id"].to_pylist(), batch["text"].to_pylist()):
            first = start = 0
            for end in [*(match.end() for match in ENDS.finditer(text)), len(text)]:
                unit, start = text[start:end], end
                last, words = first + len(unit.encode("utf-8", "replace")), unit.lower().split()
                if words:
                    digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace"))
                    rows.append((*struct.unpack(">qq", digest), doc_id, text_id, first, last))
                first = last
        columns = zip(*rows) if rows else [[]] * 6
        names = ["high", "low", "doc_id", "text_id", "first", "last"]
        yield {name: pa.array(values, pa.int64()) for name, values in zip(names, columns)}

    return map_batches(texts, digests, "high long, low long, doc_id long, text_id long, first long, last long")


def without_repeated_lines(documents: DataFrame, least_bytes: int = 150) -> DataFrame:
    """Columns ``doc_id``, ``text`` without its repeated lines and sentences, and ``removed``.

    They are equal if they have the same words in lower case. Of equal ones the one in the
    document with the smallest ``doc_id`` stays, there the first one; a NULL ``doc_id`` counts
    as the smallest. The others go if they stand in an unbroken run of such repeats that has
    ``least_bytes`` of UTF-8 or more, so a stray "Yes." or a heading stays while a copied passage
    goes. Bytes rather than words are counted because some scripts have no spaces. Blank lines
    belong to the text before them.

    ``removed`` has the byte ranges taken out, as offsets into the original text. A NULL text
    becomes an empty one, and an empty table gives no rows. Repeated rows of one document are
    the same document. Other columns of ``documents`` are ignored, whatever their names.

    Only what does repeat is joined back, by a table with one row for each repeated digest.
    """
    texts = keyed(documents)
    lines = line_digests(texts)
    place = F.struct("doc_id", "first")
    repeated = durable(lines.groupBy("high", "low").agg(F.min(place).alias("kept"), F.max(place).alias("latest")).where("kept <> latest"))
    # A computed key, so that the join deals out both sides afresh and can split a crowded line.
    repeated = repeated.select((F.col("high") + F.lit(0)).alias("high"), "low", "kept")
    later = lines.join(repeated, ["high", "low"]).where(~place.eqNullSafe(F.col("kept")))

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        removed = [[run for run in merged(ranges) if run["last"] - run["first"] >= least_bytes] for ranges in batch["ranges"].to_pylist()]
        texts = [kept_bytes(text.as_py(), ranges).decode("utf-8") for text, ranges in zip(batch["text"].cast(pa.binary()), removed)]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        yield {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string()), "removed": pa.array(removed, kind)}

    return map_batches(with_ranges(texts, later, "left"), cut, f"doc_id long, text string, removed {RANGES}")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the passages that repeat an earlier one."""
    return without_repeated_lines(read_table(spark, data_dir, "documents"))
