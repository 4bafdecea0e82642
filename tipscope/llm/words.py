"""Batch tokenization and caching, so that a worker runs expensive computations once per distinct word."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tipscope.llm.ragged import (
    chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 3 * 2**20
CACHE_BYTES = 48 * 2**20
# The models treat a token longer than this as several words.
MAX_WORD_BYTES = 256
# Top two bits of a UTF-8 continuation byte.
_CONTINUATION_BITS = 0b10

Tool = TypeVar("Tool")


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory()`` once per Python worker, so the instance's cache stays warm.

    A worker retains a broadcast value across tasks and releases it when its next task does not use it.
    """
    holder = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole, non-null texts into chunks of about ``limit`` bytes."""
    return chunks(pc.binary_length(texts).to_numpy(), limit)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the non-null ``texts`` and their offsets into that buffer."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. The inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_at_word_starts(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> pa.LargeListArray:
    """Split each text before every byte flagged in ``is_word_start``. The split is zero-copy and lossless."""
    is_boundary = np.append(is_word_start, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, offsets), strings_from_utf8(data, word_offsets)
    )


def split_long_words(words: pa.Array) -> pa.LargeListArray:
    """Split each word into a list of segments of about ``MAX_WORD_BYTES``. Shorter words form a single segment."""
    data, offsets = utf8_bytes(words)
    counts = np.maximum(-(-np.diff(offsets) // MAX_WORD_BYTES), 1)
    segment_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = offsets[parent_indices(counts)] + segment_indices * MAX_WORD_BYTES
    splits = np.flatnonzero(segment_indices)
    while (splits := splits[data[starts[splits]] >> 6 == _CONTINUATION_BITS]).size:
        starts[splits] -= 1
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(counts),
        strings_from_utf8(data, np.append(starts, len(data))),
    )


class WordCache:
    """Memoizes a vectorized function from words to values. The cache is cleared once it exceeds ``limit`` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], limit: int = CACHE_BYTES
    ):
        self._compute, self._limit = compute, limit
        self._forget()

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing only the cache misses."""
        if self._words.nbytes + self._values.nbytes > self._limit:
            self._forget()
        encoded = words.dictionary_encode()
        # Build the hash table on the batch, which is the smaller side, and probe it with the cached words.
        matches = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(cache_indices).take(encoded.indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._values = self._compute(self._words)
