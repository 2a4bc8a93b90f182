"""Text quality by hashed word n-grams and logistic regression.

The weights are trained with follow-the-regularised-leader updates and stay zero for n-grams
that do not matter; a text is scored as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import as_lists, from_lists, joined, map_batches, text_slices, with_fields
from painel.llm.languages import held_out
from painel.sources.parquet import read_table

FEATURES = 1 << 20
#: An odd multiplier and its inverse for word hashes that wrap at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Byte classes: 0 white space, 1 letters and digits, 2 marks. A word is a run of one class.
CLASSES = np.array([0 if b <= 0x20 else 1 if b > 0x7F or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hashed n-gram, weight) of the distinct word unigrams and bigrams.

    A word that follows itself counts as one and the same bigram, whatever the word. The weights
    of one text have unit length, so long texts do not outweigh short ones.
    """
    data, starts = joined(texts)
    kinds = CLASSES[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    first, last = edges[:-1], edges[1:]
    word = kinds[first] > 0
    first, last = first[word], last[word]
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * np.cumprod(powers)[:-1])])
    back = np.full(len(data) + 1, INVERSE)
    back[0] = 1
    words = (sums[last] - sums[first]) * np.cumprod(back)[first] * BASE
    rows = np.searchsorted(starts, first, side="right") - 1
    same = rows[1:] == rows[:-1]
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] * np.uint64(31) + words[1:])[same] * BASE
    grams = np.concatenate([words, pairs]) >> np.uint64(44)
    cells, counts = np.unique(np.concatenate([rows, rows[1:][same]]) * FEATURES + grams.astype(np.int64), return_counts=True)
    rows, values = cells // FEATURES, np.log1p(counts)
    lengths = np.sqrt(np.bincount(rows, values**2, minlength=len(texts)))
    return rows, cells % FEATURES, values / lengths[rows]


class QualityModel:
    """Logistic regression whose weights follow the regularised leader."""

    def __init__(self, rate: float = 1.0, smoothing: float = 1.0, sparsity: float = 0.05, decay: float = 0.01) -> None:
        self.rate, self.smoothing, self.sparsity, self.decay = rate, smoothing, sparsity, decay
        self.sums, self.squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, cells: np.ndarray | slice) -> np.ndarray:
        sums, strength = self.sums[cells], (self.smoothing + np.sqrt(self.squares[cells])) / self.rate + self.decay
        return np.where(np.abs(sums) <= self.sparsity, 0.0, (np.sign(sums) * self.sparsity - sums) / strength)

    def learn(self, cells: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update; the last cell is the intercept."""
        cells, values = np.append(cells, FEATURES), np.append(values, 1.0)
        weights = self.weights(cells)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self.squares[cells]
        self.sums[cells] += gradient - (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[cells] = squares + gradient**2

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], turns: int = 4) -> np.ndarray:
        """Final weights after ``turns`` passes in a fixed random order over (n-grams, weights) of texts."""
        order = np.random.default_rng(5)
        for _ in range(turns):
            for row in order.permutation(len(rows)):
                self.learn(*rows[row], labels[row])
        return self.weights(slice(None)).astype(np.float32)


def learn_quality(documents: DataFrame, labels: DataFrame, texts: int = 12_000) -> np.ndarray:
    """Weights learned from the ``text`` of ``documents`` and their ``quality`` (0 or 1) in ``labels``.

    It learns from a random sample of about ``texts`` labels and their whole texts, one for each
    ``doc_id``. The labels are sampled first, so they are few enough to broadcast, and texts are
    turned into n-grams where they lie, so their length does not matter. Without any labelled
    text all weights are zero.
    """
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = usable.sample(min(1.0, texts / max(1, usable.count())), seed=23)
    known = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batch: pa.RecordBatch) -> Iterator[dict]:
        first = 0
        for part in text_slices(text.as_py() for text in batch["text"].cast(pa.binary())):
            owner, cells, values = word_features(part)
            lists = {"cells": as_lists(owner, len(part), cells, np.int32), "weights": as_lists(owner, len(part), values, np.float32)}
            yield {name: batch[name].slice(first, len(part)) for name in ("doc_id", "quality")} | lists
            first += len(part)

    sample = map_batches(known.select("doc_id", F.col("quality").cast("int"), "text"), features,
                         "doc_id long, quality int, cells array<int>, weights array<float>")
    # Copies of a document are told apart only here, since texts are not to be shuffled.
    found = {doc_id: (label, row) for table in sample.toArrow().to_batches() for doc_id, label, *row in zip(
        table["doc_id"].to_pylist(), table["quality"].to_pylist(), *(from_lists(table[name]) for name in ("cells", "weights")))}
    ordered = [found[doc_id] for doc_id in sorted(found)]
    return QualityModel().fit([row for _, row in ordered], [label for label, _ in ordered])


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with column ``score``: how likely label 1 is for the whole text, 0 to 1.

    A NULL or empty text has no n-grams and gets the score of the intercept. An existing
    ``score`` column is replaced; repeated rows are kept.
    """
    kept = documents.drop("score")
    shared = kept.sparkSession.sparkContext.broadcast(weights)

    def scored(batch: pa.RecordBatch) -> Iterator[dict]:
        known, scores = shared.value, []
        for part in text_slices(text.as_py() or b"" for text in batch["text"].cast(pa.binary())):
            rows, cells, values = word_features(part)
            sums = np.bincount(rows, known[cells] * values, minlength=len(part)) + known[FEATURES]
            scores.append(1 / (1 + np.exp(-sums)))
        columns = dict(zip(batch.schema.names, batch.columns))
        yield columns | {"score": pa.array(np.concatenate(scores) if scores else [], pa.float64())}

    return map_batches(kept, scored, with_fields(kept, "score double"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every stored document; a fifth is held out from learning."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(0, 5))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    weights = learn_quality(documents.where("not held_out"), labels.where(~held_out(0, 5)))
    scored = score_quality(documents, weights).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
