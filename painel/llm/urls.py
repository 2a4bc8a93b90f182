"""URL filtering: explicit rules first, then the ratio of two character language models.

One model is learned from URLs that the rules allow and one from those they block. Each is a
variable-order Markov model: a character's probability blends all context lengths, and trusts
a longer context the more often it was seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import joined, map_batches, text_slices
from painel.session import durable
from painel.sources.parquet import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDERS = 6
TRUST = 4.0
#: URLs whose contexts are looked up together, in bytes, and how many are hashed at once.
BLOCK_BYTES, SLICE = 1 << 18, 4096
SCORED = pa.schema([("url", pa.string()), ("ruled", pa.string()), ("copies", pa.int64()), ("log_ratio", pa.float64())])


class Rule(NamedTuple):
    """``path`` is a prefix; ``host`` stands for itself and all its subdomains."""

    host: str
    path: str
    verdict: str


RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def with_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``pages`` with ``host``, ``path`` and the longest fitting ``rule`` and its ``ruled`` verdict."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    split = pages.withColumns({
        "host": F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), "path": F.regexp_extract(url, parts, 2)})

    def first_fit(value: str) -> Column:
        fit = F.lit(None).cast("string")
        for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
            host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
            fit = F.when(host & F.col("path").startswith(rule.path), {"rule": rule.host + rule.path, "ruled": rule.verdict}[value]).otherwise(fit)
        return fit

    return split.withColumns({"rule": first_fit("rule"), "ruled": first_fit("ruled")})


def _contexts(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys of each character after 0 to ``ORDERS`` - 1 others, keys of those others, URL number).

    A key is a 64-bit hash. The end of a URL counts as a character.
    """
    data, starts = joined(urls, bytes(ORDERS))
    data = np.concatenate([np.zeros(ORDERS, np.uint64), data.astype(np.uint64)])
    rows = np.repeat(np.arange(len(urls)), np.diff(starts) - ORDERS + 1)
    places = np.concatenate([np.arange(a, b - ORDERS + 1) for a, b in zip(starts, starts[1:])]) + ORDERS
    hashed, ends, befores = np.zeros(len(places), np.uint64), [], []
    for order in range(ORDERS):
        befores.append(_key(hashed))
        ends.append(_key(hashed + (data[places] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))
        hashed = (hashed + data[places - order - 1] + np.uint64(3)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.array(ends), np.array(befores), rows


def _key(hashed: np.ndarray) -> np.ndarray:
    return ((hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def count_contexts(learned: DataFrame) -> DataFrame:
    """(key, blocked, allowed): how often each context, and each character after one, was seen.

    ``learned`` has distinct URLs with their ``ruled`` verdict and number of ``copies``.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        allowed = batch["ruled"].to_numpy(zero_copy_only=False) == "allow"
        copies, done = batch["copies"].to_numpy(), 0
        for part in text_slices(batch["url"].cast(pa.binary()).to_pylist(), SLICE):
            ends, befores, rows = _contexts(part)
            keys, places = np.unique(np.concatenate([ends, befores]), return_inverse=True)
            rows, places = np.tile(rows + done, 2 * ORDERS), places.ravel()
            seen = [np.bincount(places, copies[rows] * (allowed[rows] == verdict), len(keys)) for verdict in (False, True)]
            yield {"key": keys, "blocked": seen[0], "allowed": seen[1]}
            done += len(part)

    return map_batches(learned, count, "key long, blocked double, allowed double").groupBy("key").agg(
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))


def log_ratios(urls: list[bytes], keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood per character under the allowed minus the blocked URLs' model.

    ``keys`` ascend, and ``counts`` has their blocked and allowed counts; other keys were never seen.
    """
    keys, counts = np.append(keys, 0), np.hstack([counts, np.zeros((2, 1))])
    ratios = []
    for part in text_slices(urls, SLICE):
        ends, befores, rows = _contexts(part)
        chances = np.full((2, len(rows)), 1 / 256)
        for end, before in zip(ends, befores):
            (seen, all_seen) = (counts[:, np.where(keys[place] == wanted, place, -1)] for wanted, place in (
                (wanted, np.searchsorted(keys[:-1], wanted)) for wanted in (end, before)))
            chances = (seen + TRUST * chances) / (all_seen + TRUST)
        difference = np.log(chances[1]) - np.log(chances[0])
        ratios.append(np.bincount(rows, difference, len(part)) / np.bincount(rows, minlength=len(part)))
    return np.concatenate(ratios)


def with_log_ratios(urls: DataFrame) -> DataFrame:
    """Distinct ``urls`` (``url``, ``ruled``, ``copies``) with ``log_ratio``.

    The counts grow with the corpus, so they are never sent to every task. URLs are scored in blocks
    of bounded size, each of which is sent the counts of its own contexts.
    """
    size = urls.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    blocks = urls.withColumn("block", F.pmod(F.xxhash64("url"), F.lit(size // BLOCK_BYTES + 1)))

    def contexts(block: pa.Table) -> pa.Table:
        found = [np.unique(np.concatenate(_contexts(part)[:2])) for part in text_slices(block["url"].cast(pa.binary()).to_pylist(), SLICE)]
        keys = np.unique(np.concatenate(found))
        return pa.table({"block": np.full(len(keys), block["block"][0].as_py()), "key": keys})

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(block):
            return SCORED.empty_table()
        counts = counts.sort_by("key")
        seen = np.array([counts[name].to_numpy() for name in ("blocked", "allowed")])
        ratios = log_ratios(block["url"].cast(pa.binary()).to_pylist(), counts["key"].to_numpy(), seen)
        return block.select(["url", "ruled", "copies"]).append_column("log_ratio", pa.array(ratios)).cast(SCORED)

    wanted = blocks.groupBy("block").applyInArrow(contexts, "block long, key long")
    counts = wanted.join(count_contexts(urls.where("ruled is not null")), "key")
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, "url string, ruled string, copies long, log_ratio double")


def filter_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``log_ratio`` and ``verdict`` (allow or block).

    The longest fitting rule decides, else the models: a URL is allowed if its log-likelihood
    ratio is at least the threshold, which lies equally many standard deviations from the mean
    ratios of allowed and blocked URLs. If the rules allow or block no URL at all, it is 0. A URL
    that is NULL or has no ``://`` has an empty host and path and fits no rule; a NULL one has
    ratio 0. Existing columns of these names are replaced, and repeated rows are kept.
    """
    ruled = with_rules(pages.drop("host", "path", "rule", "ruled", "log_ratio", "verdict"), rules)
    urls = ruled.where("url is not null").groupBy("url", "ruled").agg(F.count(F.lit(1)).alias("copies"))
    scores = durable(with_log_ratios(urls))
    n, ratio = F.sum("copies"), F.col("log_ratio")
    mean = F.sum(ratio * F.col("copies")) / n
    spread = F.sqrt(F.greatest(F.sum(ratio * ratio * F.col("copies")) / n - mean * mean, F.lit(0.0)))
    means = {row[0]: (row[1], row[2] + 1e-9) for row in scores.where("ruled is not null").groupBy("ruled").agg(mean, spread).collect()}
    threshold = 0.0
    if len(means) == 2:
        (low, low_spread), (high, high_spread) = means["block"], means["allow"]
        threshold = (low * high_spread + high * low_spread) / (low_spread + high_spread)
    scored = ruled.join(scores.select("url", "log_ratio"), "url", "left").select(
        *(F.col(f"`{name}`") for name in ruled.columns), F.coalesce("log_ratio", F.lit(0.0)).alias("log_ratio"))
    verdict = F.coalesce("ruled", F.when(F.col("log_ratio") >= threshold, "allow").otherwise("block"))
    return scored.withColumn("verdict", verdict).drop("ruled")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each stored page, judged by its URL."""
    judged = filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "log_ratio")
