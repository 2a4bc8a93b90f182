"""Whitened vectors against a dense eigendecomposition of the same covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from painel.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def check(found: list, rows: dict[int, list[float]], components: int) -> None:
    whole = {n: np.floor(np.array(row, np.float32).astype(float) * 64).astype(np.int64) for n, row in rows.items()}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    table = {(row["vec_id"], row["component"]): row for row in found}
    for number, value in enumerate(values, 1):
        ids = sorted(whole)
        wanted = np.array([whole[i] - sums / n for i in ids]) @ vectors[:, number - 1] / np.sqrt(value)
        got = np.array([table[i, number]["whitened"] for i in ids])
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-9
        assert table[ids[0], number]["explained"] == pytest.approx(value / (centred**2).sum() * n, rel=1e-9)
    for row in found:
        assert row["n"] == n and row["identity_error"] < 1e-9
        assert row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[row["vec_id"]], sums))


def test_components_match_a_dense_decomposition(spark):
    """Random vectors with copies, repeated rows, a large one and rows that take no part."""
    rng = np.random.default_rng(2)
    rows = {n: (rng.normal(size=12) * np.linspace(1, 6, 12)).tolist() for n in range(400)}
    rows |= {n: rows[3] for n in range(500, 800)} | {900: [70_000.0] + [0.0] * 11}
    odd = [(901, None), (902, [float("nan")] * 12), (903, [None] + [1.0] * 11), (904, [float("inf")] * 12)]
    table = spark.createDataFrame([(n, row, "a") for n, row in [*rows.items(), *odd, (5, rows[5])]], SCHEMA).repartition(7)
    found = whitening.whiten(table, 5).collect()
    assert len(found) == 5 * (len(rows) + 1)
    check(found, rows, 5)


def test_few_vectors_have_few_components(spark):
    def count(*rows: list | None) -> int:
        return whitening.whiten(spark.createDataFrame([(n, row, None) for n, row in enumerate(rows)], SCHEMA)).count()

    assert [count(None), count([1.0, 2.0]), count([1.0, 2.0], [1.0, 2.0]), count([], None)] == [0] * 4
    assert count([1.0, 2.0], [3.0, 1.0]) == 2 and count([1.0], [1.0, 2.0], [0.0, 5.0]) == 6


def test_stored_embeddings(spark, sf001, odd):
    for folder in (sf001, odd):
        table = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        rows = {row["vec_id"]: row["embedding"] for row in table.collect()}
        check(whitening.whitened_embeddings(spark, folder).where(F.col("component") <= 3).collect(), rows, 3)


def test_equal_eigenvalues_are_deflated():
    spectrum, total = whitening.Spectrum.empty(6), np.zeros((6, 6))
    for row in [*np.eye(6) * 3, *np.eye(6)[:3], np.ones(6), np.ones(6), np.zeros(6), *np.eye(6) * 1e-9]:
        spectrum, total = spectrum.updated(row), total + np.outer(row, row)
    assert np.allclose(spectrum.vectors @ np.diag(spectrum.values) @ spectrum.vectors.T, total, atol=1e-13)
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(6), atol=1e-13)
