"""Helpers shared by the text operators: Arrow batches and raw text bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


#: Texts handled at once inside a task, in bytes; one longer text is handled alone.
CHUNK_BYTES = 4 << 20


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterable[dict]], schema: str | StructType) -> DataFrame:
    """``function`` turns each Arrow batch of ``df`` into dictionaries of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by ``fields``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def text_slices(texts: Iterable[bytes], rows: int = 256) -> Iterator[list[bytes]]:
    """Slices of at most ``rows`` texts and about ``CHUNK_BYTES``."""
    part, size = [], 0
    for text in texts:
        if part and (size + len(text) > CHUNK_BYTES or len(part) == rows):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def joined(texts: list[bytes], gap: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, each followed by ``gap``, and every text's start."""
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts])
    return np.frombuffer(gap.join(texts) + gap, np.uint8), starts


def as_lists(rows: np.ndarray, count: int, values: np.ndarray, kind: type) -> pa.ListArray:
    """``values``, whose ascending ``rows`` are given, as one list for each of ``count`` rows."""
    cuts = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(kind)))


def from_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """The values of each list."""
    lengths = lists.value_lengths().to_numpy()
    return np.split(lists.flatten().to_numpy(), np.cumsum(lengths)[:-1]) if len(lists) else []


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """(columns, group bounds) of sorted integer batches; no group is cut between two results.

    A group is a run of rows with equal values in the first ``keys`` columns.
    """
    held: list[np.ndarray] = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns[:keys]], axis=0)) + 1
        if len(new):
            yield [c[: new[-1]] for c in columns], np.concatenate([[0], new])
            columns = [c[new[-1] :] for c in columns]
        held = columns
    if held and len(held[0]):
        yield held, np.array([0, len(held[0])])
