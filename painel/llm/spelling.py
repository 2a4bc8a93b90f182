"""Grouping of spelling variants: words that differ by one letter, led by the most frequent.

Words lie in a trie whose levels are the counts of successive letter groups. One letter more, less
or another one changes the counts by at most one surplus and one deficit, so a search follows only
the branches within that budget and compares the words it finds there. The top levels of the trie
deal the words out to tasks; each task searches the levels below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from painel.llm.batches import map_batches
from painel.session import durable

#: Letters fall into groups by their code points modulo 16; those with common letters come first.
GROUP_ORDER = [5, 14, 4, 9, 1, 3, 15, 2, 12, 8, 7, 13, 6, 0, 11, 10]
GROUPS = len(GROUP_ORDER)
#: Top levels are added until no part of the trie has more words.
WORDS_PER_PART = 20_000
#: A branch with so few words is compared without going deeper.
LEAF_WORDS = 8
#: Code points compared at once.
BLOCK = 1 << 22
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())])


def words(documents: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``word``: every run of Latin letters, with A to Z in lower case.

    A NULL or empty text has no words.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), 0)).alias("word"))


class Words:
    """Words as code points, with the counts of their letter groups."""

    def __init__(self, column: pa.Array) -> None:
        self.lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
        cells = np.repeat(np.arange(len(self.lengths)), self.lengths) * GROUPS + self.codes % GROUPS
        self.counts = np.bincount(cells, minlength=len(self.lengths) * GROUPS).reshape(-1, GROUPS)[:, GROUP_ORDER]

    def one_edit_apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Which pairs of different words differ by one inserted, deleted or replaced letter.

        Their common start and common end then cover all of the longer word but one letter.
        """
        out = np.zeros(len(one), bool)
        longest = np.maximum(self.lengths[one], self.lengths[other])
        order = np.flatnonzero(np.abs(self.lengths[one] - self.lengths[other]) <= 1)
        order = order[np.argsort(longest[order], kind="stable")]
        while len(order):
            width = longest[order[min(len(order), BLOCK // longest[order[0]] + 1) - 1]]
            part, order = np.split(order, [max(1, BLOCK // width)])
            a, b, shared = one[part], other[part], 0
            places = np.arange(longest[part[-1]])
            inside = places < np.minimum(self.lengths[a], self.lengths[b])[:, None]
            for edge, step in ((0, 1), (1, -1)):
                at = [(self.starts[w] + edge * (self.lengths[w] - 1))[:, None] + step * places for w in (a, b)]
                same = inside & (self.codes.take(at[0], mode="clip") == self.codes.take(at[1], mode="clip"))
                shared += np.where(same.all(axis=1), len(places), same.argmin(axis=1))
            out[part] = shared >= longest[part] - 1
        return out


def within_budget(counts: np.ndarray, residents: int, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a resident and a word whose counts differ by one surplus and one deficit at most.

    The first ``residents`` rows of ``counts`` form one branch of the trie below ``level``. All
    rows are looked up in it together, depth first.
    """
    order = np.lexsort(counts[:residents].T[::-1])
    trie, everyone = counts[order], np.arange(len(counts))
    above = trie[0, :level] - counts[:, :level]
    stack = [(0, residents, level, everyone, np.maximum(above, 0).sum(axis=1), np.maximum(-above, 0).sum(axis=1))]
    while stack:
        first, last, level, found, surplus, deficit = stack.pop()
        fits = (surplus <= 1) & (deficit <= 1)
        if not fits.all():
            found, surplus, deficit = found[fits], surplus[fits], deficit[fits]
        if not len(found):
            continue
        if last - first <= LEAF_WORDS or level == GROUPS:
            yield np.repeat(order[first:last], len(found)), np.tile(found, last - first)
            continue
        branch, wanted = trie[first:last, level], counts[found, level]
        edges = [0, *(np.flatnonzero(branch[1:] != branch[:-1]) + 1), last - first]
        for start, end in zip(edges, edges[1:]):
            change = branch[start] - wanted
            stack.append((first + start, first + end, level + 1, found, surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)))


def near_words(column: pa.Array, n: np.ndarray, residents: int, level: int) -> dict:
    """For each word of one part with near words among its residents, or with itself as one: their number and the best."""
    table, pairs, held, size = Words(column), [], [], 0

    def compare() -> None:
        one, other = (np.concatenate(side) for side in zip(*held))
        new = (other >= residents) | (other > one)
        one, other = one[new], other[new]
        near = table.one_edit_apart(one, other)
        pairs.append((one[near], other[near]))

    for pair in within_budget(table.counts, residents, level):
        held.append(pair)
        size += len(pair[0])
        if size > BLOCK:
            compare()
            held, size = [], 0
    if held:
        compare()
    one, other = (np.concatenate(side) for side in zip(*pairs))
    word, near = np.concatenate([one, other]), np.concatenate([other, one])
    rank = np.empty(len(n), np.int64)
    rank[pc.sort_indices(column).to_numpy()] = np.arange(len(n))
    best = np.lexsort([rank[near], -n[near], word])
    word, near = word[best], near[best]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return {
        "word": column.take(pa.array(word[first])), "n_near": np.diff(first, append=len(word)),
        "near_n": n[near[first]], "near": column.take(pa.array(near[first])),
    }


def _levels(vocabulary: DataFrame) -> int:
    """How many top levels of the trie leave no part with over ``WORDS_PER_PART`` words."""

    def paths(batch: pa.RecordBatch) -> Iterator[dict]:
        counts = Words(batch["word"]).counts
        yield {"path": pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), GROUPS).cast(pa.list_(pa.int64()))}

    depths = map_batches(vocabulary.select("word"), paths, "path array<long>").select(
        "path", F.explode(F.sequence(F.lit(1), F.lit(GROUPS))).alias("depth"))
    sizes = depths.groupBy("depth", F.slice("path", 1, F.col("depth")).alias("part")).count()
    largest = sizes.groupBy("depth").agg(F.max("count").alias("words")).where(F.col("words") <= WORDS_PER_PART)
    return largest.agg(F.min("depth")).first()[0] or GROUPS


def _parts(vocabulary: DataFrame, levels: int) -> DataFrame:
    """Every word in its own part of the trie and, as a visitor, in the later parts within the budget."""
    steps = np.eye(levels, dtype=np.int64)
    moves = np.array([0 * steps[0], *steps, *(steps[a] - steps[b] for a in range(levels) for b in range(a + 1, levels))])

    def dealt(batch: pa.RecordBatch) -> Iterator[dict]:
        own = Words(batch["word"]).counts[:, :levels]
        for number, move in enumerate(moves):
            place = own + move
            rows = np.flatnonzero((place >= 0).all(axis=1))
            texts = [pc.cast(pa.array(level), pa.string()) for level in place[rows].T]
            yield {
                "part": pc.binary_join_element_wise(*texts, ","), "visitor": pa.array(np.full(len(rows), number > 0)),
                "word": batch["word"].take(pa.array(rows)), "n": batch["n"].take(pa.array(rows)),
            }

    return map_batches(vocabulary, dealt, "part string, visitor boolean, word string, n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Columns ``word`` and ``root``, from ``word`` and ``form``; each step doubles the forms followed."""
    links, open_links = durable(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("done"))), True
    while open_links:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = durable(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNull().alias("done")))
        open_links = not links.where("not done").isEmpty()
    return links.drop("done")


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Columns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``, one row for each distinct word.

    ``words`` has one row for each occurrence, in column ``word``. Words with fewer than
    ``min_letters`` code points or ``min_count`` occurrences are left out; NULL is no word. Two
    words are near if one inserted, deleted or replaced code point makes them equal. A word's
    ``form`` is its most frequent near word (of equally frequent ones the first in code-point
    order), if that occurs at least twice as often, else NULL. ``root`` is where following the
    forms ends: the word itself, if it has none. ``n_near`` counts the near words. An empty table
    gives no rows, and other columns of ``words`` are ignored, whatever their names.
    """
    counted = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = durable(counted.where(F.col("n") >= min_count))
    levels = _levels(vocabulary)

    def search(part: pa.Table) -> pa.Table:
        part = part.sort_by("visitor").combine_chunks()
        residents = len(part) - pc.sum(part["visitor"]).as_py()
        if not residents:
            return NEAR.empty_table()
        return pa.table(near_words(part["word"].combine_chunks(), part["n"].to_numpy(), residents, levels), NEAR)

    found = _parts(vocabulary, levels).groupBy("part").applyInArrow(search, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= 2 * F.col("n")
    judged = durable(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
