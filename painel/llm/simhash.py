"""Near-duplicate documents by SimHash fingerprints, matched in BK-trees.

A fingerprint has one bit per majority vote of the text's shingle hashes, so texts that share
most shingles get fingerprints that differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.llm.batches import map_batches, whole_groups
from painel.llm.components import connected_components
from painel.session import durable
from painel.sources.parquet import read_table

HASH_SEED = 42
#: Fingerprints in one tree; a more crowded shard is spread over several trees.
TREE_SIZE = 20_000
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit majority fingerprint of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    lasts = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, lasts)], np.uint64)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[first : first + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (a signed long) of every document."""

    def hashed(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch["text"].cast(pa.binary())
        prints = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
        yield {"doc_id": batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())}

    return map_batches(documents.select("doc_id", "text"), hashed, "doc_id long, fingerprint long")


def shard_masks(max_distance: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_distance`` agree on at least one.

    With one block of bits more than differing bits, some block is equal. The bits outside it
    are cut again in the same way, which makes the shards small.
    """
    bits = np.arange(64)
    return [
        int(np.bitwise_or.reduce(np.int64(1) << np.concatenate([block, part])))
        for block in np.array_split(bits, max_distance + 1)
        for part in np.array_split(np.setdiff1d(bits, block), max_distance + 1)
    ]


def tree_labels(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked to, directly or not.

    The tree's first member is its node, and the others hang below it by their distance to it.
    All fingerprints are looked up at once: at a node with distance ``d`` to a fingerprint,
    only children at distances ``d - radius`` to ``d + radius`` can hold a match.
    """
    prints, labels = prints.view(np.uint64), np.arange(len(prints))
    open_nodes = [(labels.copy(), labels.copy())]
    while open_nodes:
        members, sought = open_nodes.pop()
        node, members = members[0], members[1:]
        away = np.bitwise_count(prints[sought] ^ prints[node])
        found = np.unique(labels[sought[away <= radius]])
        if len(found) > 1 or (len(found) and found[0] != labels[node]):
            found = np.union1d(found, labels[node])
            labels[np.isin(labels, found)] = found[0]
        below = np.bitwise_count(prints[members] ^ prints[node]).astype(np.int64)
        for distance in np.unique(below):
            near = sought[np.abs(away.astype(np.int64) - distance) <= radius]
            if len(near):
                open_nodes.append((members[below == distance], near))
    return labels


def fingerprint_links(prints: DataFrame, max_distance: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    Each shard sends one link per fingerprint, to the first of its group, not all its pairs.
    """
    masks = [F.struct(F.lit(n).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
             for n, mask in enumerate(shard_masks(max_distance))]
    shards = prints.select(F.explode(F.array(*masks)).alias("shard"), "fingerprint").select("shard.*", "fingerprint")
    crowded = durable(shards.groupBy("mask", "bits").count().where(F.col("count") > tree_size))
    if crowded.isEmpty():
        shards = shards.select("mask", "bits", F.lit(0).alias("low"), F.lit(0).alias("high"), "fingerprint")
    else:
        parts = F.ceil(F.coalesce("count", F.lit(1)) / tree_size)
        own = F.pmod(F.xxhash64("fingerprint"), "parts")
        shards = (
            shards.join(crowded, ["mask", "bits"], "left")
            .withColumn("parts", parts)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("mask", "bits", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "fingerprint")
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, bounds in whole_groups(batches, keys=4):
            links = [np.empty((2, 0), np.int64)]
            for first, last in zip(bounds[:-1], bounds[1:]):
                if last - first > 1:
                    members = columns[4][first:last]
                    labels = tree_labels(members, max_distance)
                    linked = labels != np.arange(len(labels))
                    links.append(np.stack([members[linked], members[labels[linked]]]))
            a, b = np.concatenate(links, axis=1)
            yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    keys = ["mask", "bits", "low", "high"]
    return shards.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(search, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and linked
    documents form one component, named by its smallest ``doc_id``. Words are runs of bytes
    other than ASCII white space, with A-Z lower-cased; a text shorter than a shingle is one
    shingle, and a text that is NULL or without words has fingerprint 0 and is linked like any
    other. Rows with a NULL ``doc_id`` take part but name no component. Repeated rows are
    repeated in the result. Other columns are ignored.

    Equal fingerprints are reduced to one before any search, so groups of exact copies cost no
    more than single documents.
    """
    prints = durable(with_fingerprints(documents, shingle_words))
    classes = durable(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance, tree_size))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = durable(rooted.join(names, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
