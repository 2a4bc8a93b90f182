"""Exact search for the vectors with the highest inner products, through quantised cells.

As in a vector-approximation file, every component is known at first only by the cell it lies
in. The cells bound each score from above; exact vectors are read from the highest bound down
until no unread one can still reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.session import durable
from painel.sources.parquet import read_table

CELLS = 64
#: Queries searched for in one pass over all vectors, and exact vectors read at once.
QUERIES_PER_PASS, READ_AT_ONCE = 4096, 32
#: Inner products of vectors whose sizes multiply to less stay exact in 64 bits.
LONG_SAFE = float(1 << 62)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of whole numbers as rows; a shorter vector is zero beyond its end."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), max(width, lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False) * 1024)
    return rows


def exact_products(rows: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which rows have an inner product that fits a long, those products), without rounding."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * (len(query) + 1) < LONG_SAFE:
        return np.arange(len(rows)), rows.astype(np.int64) @ query.astype(np.int64)
    whole = [int(number) for number in query]
    products = [sum(int(a) * b for a, b in zip(row, whole)) for row in rows]
    fits = [n for n, product in enumerate(products) if -(1 << 63) <= product < 1 << 63]
    return np.array(fits, np.int64), np.array([products[n] for n in fits], np.int64)


class Nearest:
    """The best (score, vector id) of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the vectors of one block."""
        queries = np.pad(self.queries, ((0, 0), (0, vectors.shape[1] - self.queries.shape[1])))
        low = vectors.min(axis=0)
        step = (vectors.max(axis=0) - low) // CELLS + 1.0
        cells = np.minimum((vectors - low) // step, CELLS).astype(np.uint8)
        middles = low + (cells + 0.5) * step
        largest = np.maximum(np.abs(low), np.abs(low + (CELLS + 1) * step))
        with np.errstate(over="ignore", invalid="ignore"):
            # Rounding errors grow with the sizes of the summands, not with that of their sum.
            bounds = queries @ middles.T + np.abs(queries) @ (step / 2 + 1e-12 * largest)[:, None] + 1
        bounds[np.isnan(bounds)] = np.inf
        for number, bound in enumerate(bounds):
            scores, found = self.best[number]
            order = np.flatnonzero(bound >= scores[-1]) if len(scores) == self.k else np.arange(len(ids))
            order = order[np.argsort(-bound[order], kind="stable")]
            first, count = 0, READ_AT_ONCE
            while first < len(order) and (len(scores) < self.k or bound[order[first]] >= scores[-1]):
                rows = order[first : first + count]
                rows = rows[ids[rows] != self.ids[number]]
                fits, products = exact_products(vectors[rows], queries[number])
                scores = np.concatenate([scores, products])
                found = np.concatenate([found, ids[rows[fits]]])
                best = np.lexsort([found, -scores])[: self.k]
                scores, found = scores[best], found[best]
                first, count = first + count, count * 2
            self.best[number] = scores, found


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Columns ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both tables have ``vec_id`` and ``embedding``; every component x counts as floor(1024 x).
    The score is the inner product; equal scores rank by ``vec_id``. A vector is never found by
    a query of the same id. Vectors without id, and those that are NULL or hold a NULL or
    non-finite component, take no part; neither do pairs whose score does not fit a long. An empty table, or one
    without other vectors, gives no rows. Vectors of repeated rows are found repeatedly, while
    repeated queries count once.

    Queries go out in passes of bounded size. Each task sends its ``k`` best for each query.
    """
    pool = _whole(vectors)
    asked = durable(_whole(queries).distinct())
    passes = -(-asked.count() // QUERIES_PER_PASS)
    found = []
    for number in range(max(1, passes)):
        part = asked.where(F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(max(1, passes))) == number).toArrow().combine_chunks()
        ids = part["vec_id"].to_numpy()
        rows = _matrix(part["embedding"].combine_chunks(), 0) if len(ids) else np.zeros((0, 0), np.int64)

        def nearest(batches: Iterator[pa.RecordBatch], ids: np.ndarray = ids, rows: np.ndarray = rows) -> Iterator[pa.RecordBatch]:
            best = Nearest(ids, rows, k)
            for batch in batches:
                if batch.num_rows and len(ids):
                    best.search(batch["vec_id"].to_numpy(), _matrix(batch["embedding"], rows.shape[1]))
            counts = [len(scores) for scores, _ in best.best]
            scores, near = (np.concatenate([pair[n] for pair in best.best] or [ids]) for n in (0, 1))
            yield pa.RecordBatch.from_pydict({"query_id": np.repeat(ids, counts), "vec_id": near, "score": scores})

        partial = pool.mapInArrow(nearest, "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        best = partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        found.append(durable(best) if passes > 1 else best)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _whole(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * 1024 < float("inf"), F.lit(False)))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def most_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth stored vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
