"""Benchmark decontamination: Wu-Manber search for benchmark windows in document words.

A block of two words decides at each step how far the search may jump: blocks that occur in no
window let it skip almost a whole window, and blocks that end one lead to the few windows to
compare word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import map_batches
from painel.session import durable
from painel.sources.parquet import read_table

#: Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)
#: Benchmark words searched for in one pass; a larger benchmark takes several passes.
WORDS_PER_PASS = 1_000_000

Patterns = dict[int, tuple[dict, dict]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def search_tables(items: list[tuple[str | None, list[bytes]]], window: int) -> Patterns:
    """Per window length, the jump for each block and the windows ending in each block.

    An item shorter than ``window`` words is one window of its own length.
    """
    tables: Patterns = {}
    for item, words in items:
        size = min(window, len(words))
        block = min(2, size)
        jumps, endings = tables.setdefault(size, ({}, defaultdict(dict)))
        for first in range(len(words) - size + 1 if size else 0):
            found = tuple(words[first : first + size])
            for end in range(block, size + 1):
                key = found[end - block : end]
                jumps[key] = min(jumps.get(key, size), size - end)
            endings[found[-block:]].setdefault(found, set()).add(item)
    tables.pop(0, None)
    return tables


def search(words: list[bytes], tables: Patterns) -> tuple[set[int], set[str | None]]:
    """Positions of words inside any window, and the items those windows belong to."""
    hit: set[int] = set()
    items: set[str | None] = set()
    for size, (jumps, endings) in tables.items():
        block = min(2, size)
        farthest, end = size - block + 1, size
        while end <= len(words):
            key = tuple(words[end - block : end])
            jump = jumps.get(key, farthest)
            if jump == 0:
                if owners := endings[key].get(tuple(words[end - size : end])):
                    hit.update(range(end - size, end))
                    items |= owners
                jump = 1
            end += jump
    return hit, items


def _passes(benchmark: DataFrame, words_per_pass: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    items, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((row[0], words_of(row[1])))
        size += len(items[-1][1])
        if size >= words_per_pass:
            yield items
            items, size = [], 0
    yield items


def benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, words_per_pass: int = WORDS_PER_PASS
) -> DataFrame:
    """``documents`` with columns ``n_words``, ``hit_words`` and ``items``.

    ``hit_words`` are the positions of words inside any occurrence of a benchmark window, and
    ``items`` the ids of the benchmark items those windows come from. Words are runs of a-z,
    0-9 and non-ASCII characters, with A-Z lower-cased. A NULL or empty text has no words. An
    item without words is ignored; one with a NULL id marks words but is not listed. Repeated
    documents each get a row, and items that share an id count as one. Existing columns of these
    names are replaced.

    The benchmark is searched in passes of bounded size, each over all documents.
    """
    found = documents.withColumns({
        "n_words": F.lit(0).cast("long"),
        "hit_words": F.expr("cast(array() as array<int>)"),
        "items": F.expr("cast(array() as array<string>)"),
    })
    for number, items in enumerate(_passes(benchmark, words_per_pass)):
        tables = search_tables(items, window)

        def marked(batch: pa.RecordBatch, tables: Patterns = tables) -> Iterator[dict]:
            counts, hits, owners = [], [], []
            for text, hit, items in zip(*(batch[name] for name in ("text", "hit_words", "items"))):
                words = words_of(text.as_py())
                new_hit, new_items = search(words, tables)
                counts.append(len(words))
                hits.append(sorted(new_hit.union(hit.as_py())))
                owners.append(sorted((new_items - {None}).union(items.as_py())))
            yield dict(zip(batch.schema.names, batch.columns)) | {
                "n_words": pa.array(counts, pa.int64()),
                "hit_words": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(owners, pa.list_(pa.string())),
            }

        found = map_batches(durable(found) if number else found, marked, found.schema)
    return found


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur in benchmark windows, and in how many items."""
    found = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
