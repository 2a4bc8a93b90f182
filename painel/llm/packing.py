"""Packing of tokenized documents into training sequences by vector best fit.

What a sequence can still take is a vector: tokens, documents and attention cost. All three
follow from the lengths of its pieces, so the packing is planned on the counts per length,
which stay small however many documents there are, and then dealt out to the pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from painel.llm.batches import map_batches
from painel.session import durable
from painel.sources.parquet import read_table

END_OF_DOCUMENT = (0).to_bytes(4, "little")
#: Characters that Python, but not the tokenizer, takes for white space.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
CACHED_WORDS = 800_000
LONGEST_CACHED = 40
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 20_000


#: How byte-level tokenizers write bytes: printable ones as themselves, the others in order
#: from U+0100.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + n for n, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


class WordEncoder(dict[str, bytes]):
    """Token ids of whole texts as little-endian 32-bit bytes.

    The tokenizer never joins characters across white space, so the ids of a text are those of
    its words in a row. Words seen before are looked up in the encoder itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in SEPARATORS):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: str) -> bytes:
        lower = word.lower()
        if len(word) > LONGEST_CACHED:
            return self._whole(word)
        if lower.isalpha() and "Σ" not in word and is_normalized("NFC", word):
            letters = lower.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(letters)])
        elif word[-1] in ".,;:!?" and word[-2:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]  # a mark after a letter is a word of its own
        else:
            ids = self._whole(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


#: One encoder per tokenizer file; a worker process keeps it for all its tasks.
_encoders: dict[str, WordEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer_path: str, max_tokens: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Columns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document.

    A document is its token ids followed by id 0; a NULL text is empty. Documents longer than
    ``max_tokens`` are cut into pieces of that length, of which the last may be shorter.
    ``keep_ids`` adds the token ids as column ``ids``.
    """

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encoder.encode(text.as_py() or "") + END_OF_DOCUMENT
            for piece, first in enumerate(range(0, len(ids), 4 * max_tokens)):
                part = ids[first : first + 4 * max_tokens]
                row = (doc_id, piece, first // 4, len(part) // 4, zlib.crc32(part))
                rows.append((*row, np.frombuffer(part, "<u4")) if keep_ids else row)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        yield {name: pa.array(values, kind) for name, values, kind in zip(names, zip(*rows), kinds)}

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return map_batches(documents.select("doc_id", "text"), cut, schema)


def plan_sequences(
    counts: dict[int, int], max_tokens: int, max_documents: int, max_attention: int
) -> list[tuple[int, int, int, int, int, int]]:
    """Slots (length, first number, pieces, pieces per sequence, first sequence, offset).

    Lengths are placed from long to short. Among the open sequences that can take a piece under
    every limit, those left with the smallest residual vector come first, with each residual
    weighed by its limit; sequences with equal residuals are handled as one group. A group gets
    as many pieces of the length as fit each sequence, as the next piece would fit best there.
    """
    limits = np.array([max_tokens, max_documents, max_attention], np.int64)
    residuals = np.empty((0, 3), np.int64)
    groups: list[tuple[int, int]] = []  # first sequence, sequences
    slots, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        placed, left = 0, counts[length]
        while left:
            fits = np.flatnonzero((residuals >= need).all(axis=1))
            if len(fits):
                after = (residuals[fits] - need) / limits
                best = fits[np.argmin((after**2).sum(axis=1))]
                (first, size), room = groups.pop(best), residuals[best]
                residuals = np.delete(residuals, best, axis=0)
            else:
                first, size, room = sequences, left, limits
            each = min(int((room // need).min()), left)
            used = min(size, left // each)
            slots.append((length, placed, used * each, each, first, int(max_tokens - room[0])))
            residuals = np.vstack([residuals, room - each * need])
            groups.append((first, used))
            if not len(fits):
                sequences += used
            elif size > used:
                residuals = np.vstack([residuals, room])
                groups.append((first + used, size - used))
            placed, left = placed + used * each, left - used * each
    return slots


def pack(
    pieces: DataFrame, max_tokens: int = 2048, max_documents: int | None = None, max_attention: int | None = None
) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``, filling few sequences without gaps.

    A sequence holds at most ``max_tokens`` tokens, ``max_documents`` pieces and an attention
    cost (the sum of squared piece lengths) of ``max_attention``; the last two have no effect
    when left out. A single piece that breaks a limit is an error. Repeated pieces are packed
    like any other; an empty input gives an empty result.
    """
    numbered = durable(pieces.withColumn("number", F.monotonically_increasing_id()))
    total = numbered.groupBy("length").count()
    counts = {row["length"]: row["count"] for row in total.collect()}
    limits = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    if counts and (max(counts) > max_tokens or max(counts) ** 2 > limits[2]):
        raise ValueError("a piece is longer than a sequence may hold")
    slots = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, *limits), "length long, first long, n long, each long, sequence long, base long")

    buckets = max(64, sum(counts.values()) // NUMBERED_TOGETHER)
    dealt = numbered.withColumn("bucket", F.pmod(F.xxhash64("number"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("number")) - 1
    ranked = dealt.withColumn("place", place).join(offsets, ["length", "bucket"])
    ranked = ranked.withColumn("place", F.col("place") + F.col("earlier"))
    inside = (F.col("place") - F.col("first")).alias("inside")
    slot = (ranked["length"] == slots["length"]) & (F.col("place") >= F.col("first")) & (F.col("place") < F.col("first") + F.col("n"))
    return ranked.join(F.broadcast(slots), slot).select(
        *(ranked[name] for name in pieces.columns),
        (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("base") + inside % F.col("each") * ranked["length"]).alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every stored document, tokenized and packed into sequences of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, data_dir, "documents"), path))
