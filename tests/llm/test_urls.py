"""URL models against plain counting of every context."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from painel.llm import urls


def plain_ratio(url: str, seen: dict[str, Counter]) -> float:
    text = "\0" * urls.ORDERS + url + "\0"
    total = 0.0
    for place in range(urls.ORDERS, len(text)):
        for verdict, sign in (("allow", 1), ("block", -1)):
            chance = 1 / 256
            for order in range(urls.ORDERS):
                before = text[place - order : place]
                chance = (seen[verdict]["end", before, text[place]] + urls.TRUST * chance) / (seen[verdict]["before", before] + urls.TRUST)
            total += sign * math.log(chance)
    return total / (len(url) + 1)


def plain_counts(pages: list[tuple[str, str]]) -> dict[str, Counter]:
    seen = {"allow": Counter(), "block": Counter()}
    for url, verdict in pages:
        text = "\0" * urls.ORDERS + url + "\0"
        for place in range(urls.ORDERS, len(text)):
            for order in range(urls.ORDERS):
                before = text[place - order : place]
                seen[verdict].update([("end", before, text[place]), ("before", before)])
    return seen


@pytest.mark.parametrize("block_bytes", [300, 1 << 18])
def test_ratios_match_plain_counting(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(urls, "BLOCK_BYTES", block_bytes)
    allowed = [f"https://news{n % 7}.example.org/fr/page-{n}" for n in range(40)] * 2
    blocked = [f"http://shop{n % 5}.net/buy?item={n * 37}" for n in range(50)]
    open_ones = ["https://news9.example.com/page-3", "http://shop.example.com/buy?item=12", "", "x", "x", "a" * 50_000]
    pages = [(n, url, "kept") for n, url in enumerate(allowed + blocked + open_ones + [None])]
    found = urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string, log_ratio string").repartition(3)).collect()
    assert sorted(row.page_id for row in found) == list(range(len(pages)))
    seen = plain_counts([(url, "allow") for url in allowed] + [(url, "block") for url in blocked])
    for row in found:
        assert row.log_ratio == pytest.approx(0.0 if row.url is None else plain_ratio(row.url, seen), abs=1e-9)
    verdicts = {row.url: row.verdict for row in found}
    assert [verdicts[url] for url in open_ones[:2]] == ["allow", "block"]


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([("http://a.net/",), (None,)], "url string")
    assert urls.filter_urls(pages.limit(0)).collect() == []
    assert [(row.rule, row.log_ratio, row.verdict) for row in urls.filter_urls(pages, []).collect()] == [(None, 0.0, "allow")] * 2
