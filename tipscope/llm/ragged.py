"""Indexing utilities for ragged arrays: variable-length rows stored as a flat array plus offsets."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal ``keys``."""
    return itertools.starmap(
        slice, itertools.pairwise([*run_starts(keys).tolist(), len(keys)])
    )


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total weight exceeds ``limit`` by at most the last row's weight."""
    return iter_runs(lengths_to_offsets(weights)[:-1] // limit)


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group a sorted partition by the integer column ``key_col``, without materializing the groups."""
    sub_batches = (
        batch[run] for batch in batches for run in iter_runs(batch[key_col].to_numpy())
    )
    return itertools.groupby(
        sub_batches, lambda sub_batch: sub_batch[key_col][0].as_py()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array containing the raw bytes of each row of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
