"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over the byte trigrams of the
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import as_lists, joined, map_batches, text_slices, with_fields
from painel.sources.parquet import read_table

#: Language families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
UNDETERMINED = "und"
FEATURES = 1 << 12
LETTER = regex.compile(r"\p{L}")
DIGITS_AND_MARKS = np.array([b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


class Machine(NamedTuple):
    """Separates ``positive`` from ``negative`` by the sign of ``features @ weights``."""

    positive: str
    negative: str
    weights: np.ndarray


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def trigram_features(texts: list[bytes]) -> np.ndarray:
    """One row of unit length per text: square roots of its hashed trigram frequencies."""
    data, starts = joined(texts, gap=b"   ")
    data = DIGITS_AND_MARKS[data].astype(np.int64)
    grams = (data[:-2] * 31_337 + data[1:-1] * 1_009 + data[2:] * 7) * 40_503 >> 7 & FEATURES - 1
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(grams)]
    used = data[:-2] + data[1:-1] + data[2:] > 3 * 0x20
    cells = np.bincount(rows[used] * FEATURES + grams[used], minlength=len(texts) * FEATURES)
    counts = cells.reshape(len(texts), FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def support_vector_weights(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, turns: int = 12) -> np.ndarray:
    """Weights of a linear machine with hinge loss, by dual coordinate descent."""
    weights, duals = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    lengths = np.maximum((rows**2).sum(axis=1), 1e-9)
    order = np.random.default_rng(11)
    for _ in range(turns):
        for row in order.permutation(len(rows)):
            gradient = signs[row] * (weights @ rows[row]) - 1
            dual = min(max(duals[row] - gradient / lengths[row], 0.0), cost)
            if dual != duals[row]:
                weights += np.float32((dual - duals[row]) * signs[row]) * rows[row]
                duals[row] = dual
    return weights


def train_machines(features: np.ndarray, labels: np.ndarray) -> list[Machine]:
    """One machine for each pair of labels."""
    machines = []
    for positive, negative in combinations(sorted(set(labels)), 2):
        rows = np.flatnonzero((labels == positive) | (labels == negative))
        signs = np.where(labels[rows] == positive, 1.0, -1.0)
        machines.append(Machine(positive, negative, support_vector_weights(features[rows], signs)))
    return machines


def decide(features: np.ndarray, labels: list[str], machines: list[Machine]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's label position with most support, and that support from 0 to 1.

    Support is the mean, over the machines of a label, of the logistic of its side's margin.
    """
    support = np.zeros((len(features), len(labels)))
    for positive, negative, weights in machines:
        share = 1 / (1 + np.exp(-2 * (features @ weights)))
        support[:, labels.index(positive)] += share
        support[:, labels.index(negative)] += 1 - share
    support /= max(1, len(labels) - 1)
    if len(labels) == 1:
        support += 1
    best = support.argmax(axis=1)
    return best, support[np.arange(len(features)), best]


class LanguageModel:
    """The family machines, and for each family the machines of its languages."""

    def __init__(self, features: np.ndarray, languages: list[str]) -> None:
        spoken = np.array(languages, object)
        families = np.array([family_of(language) for language in languages], object)
        self.families = sorted(set(families))
        self.family_machines = train_machines(features, families)
        self.languages = {f: sorted(set(spoken[families == f])) for f in self.families}
        self.machines = {f: train_machines(features[families == f], spoken[families == f]) for f in self.families}

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Languages and scores; ``und`` and 0 for texts without a letter."""
        names, scores = [], []
        for part in text_slices(map(folded, texts)):
            features = trigram_features(part)
            family, trust = decide(features, self.families, self.family_machines)
            language = np.full(len(part), UNDETERMINED, object)
            for number, name in enumerate(self.families):
                if len(rows := np.flatnonzero(family == number)):
                    best, share = decide(features[rows], self.languages[name], self.machines[name])
                    language[rows] = np.array(self.languages[name], object)[best]
                    trust[rows] *= share
            names += language.tolist()
            scores += trust.tolist()
        for row, text in enumerate(texts):
            if not LETTER.search(text):
                names[row], scores[row] = UNDETERMINED, 0.0
        return names, scores


def folded(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def learn_languages(labelled: DataFrame, texts_per_language: int = 1_000) -> LanguageModel | None:
    """A model of the languages in column ``lang`` of ``labelled``, or None without any text.

    It learns from a random sample of about ``texts_per_language`` whole texts of each language.
    Their trigrams are counted where they lie, so texts may have any length.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in labelled.where("lang is not null").groupBy("lang").count().collect()}
    shares = {language: min(1.0, texts_per_language / count) for language, count in counts.items()}
    if not shares:
        return None

    def features(batch: pa.RecordBatch) -> Iterator[dict]:
        first = 0
        for part in text_slices(folded(text) for text in batch["text"].to_pylist()):
            rows = trigram_features(part)
            text, cells = np.nonzero(rows)
            yield {
                "lang": batch["lang"].slice(first, len(part)), "cells": as_lists(text, len(part), cells, np.int32),
                "weights": as_lists(text, len(part), rows[text, cells], np.float32)}
            first += len(part)

    chosen = usable.select("text", "lang").sampleBy("lang", shares, seed=17)
    sample = map_batches(chosen, features, "lang string, cells array<int>, weights array<float>").toArrow().combine_chunks()
    if not len(sample):
        return None
    cells, weights = (sample[name].chunk(0) for name in ("cells", "weights"))
    rows = np.zeros((len(sample), FEATURES), np.float32)
    rows[np.repeat(np.arange(len(sample)), cells.value_lengths().to_numpy()), cells.flatten().to_numpy()] = weights.flatten().to_numpy()
    return LanguageModel(rows, sample["lang"].to_pylist())


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with columns ``lang_pred`` and ``score`` (0 to 1), read from ``text`` alone.

    The language is ``und`` with score 0 where the text is NULL or has no letter, or where there
    was nothing to learn from. Existing columns of these names are replaced; rows are kept as
    they are, repeated ones too.
    """
    kept = documents.drop("lang_pred", "score")
    shared = kept.sparkSession.sparkContext.broadcast(model)

    def named(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = [text or "" for text in batch["text"].to_pylist()]
        names, scores = shared.value.predict(texts) if shared.value else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
        columns = dict(zip(batch.schema.names, batch.columns))
        yield columns | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_batches(kept, named, with_fields(kept, "lang_pred string, score double"))


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document; a quarter is held out from learning."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(2, 4))
    model = learn_languages(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text")
