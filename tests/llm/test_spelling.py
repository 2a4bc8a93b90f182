"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from painel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))


def expected(counts: dict[str, int]) -> list[tuple]:
    near = {word: [other for other in counts if abs(len(other) - len(word)) <= 1 and one_edit(word, other)] for word in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return sorted(rows)


@pytest.mark.parametrize("words_per_part", [5, 60, 20_000])
def test_variants_match_all_pairs(spark, monkeypatch, words_per_part):
    """Made-up words of few letters, chains of forms, accents and a very long word with its misspelling."""
    monkeypatch.setattr(spelling, "WORDS_PER_PART", words_per_part)
    rng = random.Random(4)
    counts = Counter({"".join(rng.choices("aeionçã", k=rng.randint(5, 7))): rng.randint(3, 40) for _ in range(500)})
    counts |= {"chain" + "s" * n: 3 * 2**n for n in range(7)} | {"y" * 3_000: 9, "y" * 1_500 + "z" + "y" * 1_499: 3}
    rows = [(word, n % 5) for word, times in counts.items() for n in range(times)]
    rows += [(None, 1), ("", 1), ("abcd", 1), ("abcd", 1), ("abcd", 1), ("rarely", 1), ("rarely", 1)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(4))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == expected(counts)


def test_words_of_odd_texts(spark):
    texts = [(1, "São Tomé, ÉTÉ x2y"), (2, None), (3, ""), (4, "12 ?"), (1, "b")]
    found = spelling.words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted([(1, "são"), (1, "tomé"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "b")])
    assert spelling.spelling_variants(found.limit(0)).count() == 0
