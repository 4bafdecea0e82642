"""Cuckoo filters (Fan et al., 2014): compact probabilistic sets of 64-bit hashes that support deletion.

Each item is stored as a 16-bit tag (fingerprint) in one of two buckets, each derivable from the other and the tag.
There are no false negatives, and the false positive rate is about 1 in 8,000.
"""

from collections.abc import Iterable, Mapping, Sequence
from random import Random

import numpy as np

from tipscope.llm.ragged import lengths_to_offsets

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Maximum load factor of a new filter, leaving room for later insertions.
INITIAL_LOAD = 0.8
_TAG_TYPE = "<u2"
_HASH_MULTIPLIER = 0x9E3779B1

Hashes = int | np.ndarray


class CuckooFilter:
    """Mutable cuckoo filter for a single shard."""

    def __init__(self, table: bytes):
        self._buckets = (
            np.frombuffer(table, _TAG_TYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1
        self._random = Random(0)

    @classmethod
    def of(cls, hashes: Sequence[int]) -> "CuckooFilter":
        """Build a filter containing all ``hashes``."""
        num_buckets = (
            1 << int(len(hashes) / (SLOTS_PER_BUCKET * INITIAL_LOAD)).bit_length()
        )
        while not (
            new_filter := cls(
                np.zeros((num_buckets, SLOTS_PER_BUCKET), _TAG_TYPE).tobytes()
            )
        ).insert(hashes):
            num_buckets *= 2
        return new_filter

    def insert(self, hashes: Iterable[int]) -> bool:
        """Insert ``hashes``. Return False if the filter overflowed and must be rebuilt with more capacity."""
        return all(map(self._insert, hashes))

    def delete(self, hashes: Iterable[int]) -> None:
        """Delete ``hashes``, which must be members: deleting a non-member could remove another item's tag."""
        for hash_value in hashes:
            tag = _tag(hash_value)
            bucket = hash_value & self._mask
            if not (
                self._replace(bucket, tag, 0)
                or self._replace(_alternate_buckets(bucket, tag, self._mask), tag, 0)
            ):
                raise KeyError(hash_value)

    def to_bytes(self) -> bytes:
        """Serialize the bucket table in the format accepted by the constructor."""
        return self._buckets.tobytes()

    def _insert(self, hash_value: int) -> bool:
        tag = _tag(hash_value)
        bucket = hash_value & self._mask
        if self._replace(bucket, 0, tag):
            return True
        for _ in range(MAX_KICKS):
            bucket = _alternate_buckets(bucket, tag, self._mask)
            if self._replace(bucket, 0, tag):
                return True
            slot = self._random.randrange(SLOTS_PER_BUCKET)
            tag, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), tag
        return False

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._buckets[bucket].tolist()
        if old_tag in tags:
            self._buckets[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags


class ShardedFilter:
    """Per-shard filters concatenated for vectorized membership tests. Missing shards are treated as empty."""

    def __init__(self, tables: Mapping[int, bytes], shards: int):
        self.shards = shards
        empty = CuckooFilter.of([]).to_bytes()
        arrays = [
            np.frombuffer(tables.get(shard, empty), _TAG_TYPE).reshape(
                -1, SLOTS_PER_BUCKET
            )
            for shard in range(shards)
        ]
        sizes = np.array([len(array) for array in arrays])
        self._buckets = np.concatenate(arrays)
        self._starts = lengths_to_offsets(sizes)
        self._masks = sizes - 1

    def may_hold(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask indicating whether each hash's tag is in its shard's filter."""
        tags, masks = _tag(hashes), self._masks[shards]
        primary_buckets = hashes & masks
        buckets = self._starts[shards] + np.stack(
            [primary_buckets, _alternate_buckets(primary_buckets, tags, masks)]
        )
        return (self._buckets[buckets] == tags[:, None]).any(axis=(0, 2))


def _tag(hashes: Hashes) -> Hashes:
    """Compute a non-zero 16-bit tag for each hash. Zero is reserved for empty slots."""
    return (hashes >> 32) % 0xFFFF + 1


def _alternate_buckets(buckets: Hashes, tags: Hashes, masks: Hashes) -> Hashes:
    return (buckets ^ (tags * _HASH_MULTIPLIER >> 8)) & masks
