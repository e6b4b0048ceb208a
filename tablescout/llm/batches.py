"""Helpers for processing Arrow batches inside executor tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES_PER_CHUNK = 2 << 20


def hash_words(text: bytes) -> np.ndarray:
    """Split ``text`` on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the ascending ``offsets`` within each complete sliding window."""
    hashes = np.zeros(max(0, len(words) - offsets[-1]), np.uint64)
    for offset in offsets:
        hashes *= HASH_MULTIPLIER
        hashes += words[offset : offset + len(hashes)]
    return hashes


def chunk_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Yield chunks of a few megabytes as (batch without the ``text`` column, list of ``text`` values)."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        offset = 0
        for texts in chunk_by_size(
            (text.as_py() for text in batch["text"]), len, TEXT_BYTES_PER_CHUNK
        ):
            yield other_columns.slice(offset, len(texts)), texts
            offset += len(texts)


def iter_sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group consecutive rows by their first column. Cheaper than ``applyInArrow`` for very small groups."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    return (list(group) for _, group in groupby(rows, itemgetter(0)))


def append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return ``batch`` with ``columns`` appended."""
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches of at most ``batch_size`` rows."""
    for chunk in chunk_by_size(rows, lambda row: 1, batch_size):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
