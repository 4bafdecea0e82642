"""Elias-Fano encoding of non-decreasing sequences, with random access.

Each value is split into low and high bits. The low bits are packed verbatim. The high part sets one bit in a bit
vector at position ``high + rank``, and is recovered with a select query on that rank. Encoding n values up to u
takes at most ``2 + log2(u / n)`` bits per value, plus half a bit for the select samples.
"""

import struct

import numpy as np

SAMPLE_STEP = 64
# The header holds the value count and low-bit width. It is followed by the samples, low bits and high bits, in order.
_HEADER = "<IB"
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_BITS.sum(axis=1, dtype=np.int64)
_BYTE_SELECT = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


def encode_sequence(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit ``values``."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("The values must not decrease")
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    high_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    packed = [
        np.packbits(bits.astype(bool), bitorder="little").tobytes()
        for bits in (low, np.bincount(high_positions))
    ]
    return b"".join(
        [
            struct.pack(_HEADER, count, width),
            high_positions[::SAMPLE_STEP].astype("<u4").tobytes(),
            *packed,
        ]
    )


class EliasFano:
    """Random-access reader that looks up values without decoding the entire sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(_HEADER, encoded)
        header_size = struct.calcsize(_HEADER)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // SAMPLE_STEP), header_size
        )
        bits = np.frombuffer(encoded, np.uint8)[header_size + self._samples.nbytes :]
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, rank: int) -> int:
        return int(self.take(np.array([rank]))[0])

    def take(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based ranks."""
        if np.any((ranks < 0) | (ranks >= self._count)):
            raise IndexError(f"The code holds {self._count} values")
        shifts = np.arange(self._width)
        bit_positions = ranks[:, None] * self._width + shifts
        low = (
            ((self._low[bit_positions >> 3] >> (bit_positions & 7)) & 1) << shifts
        ).sum(axis=1)
        high = self._select(ranks) - ranks
        return high.astype(np.uint64) << np.uint64(self._width) | low.astype(np.uint64)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, scanning byte popcounts from the preceding sample."""
        byte_idx, bit_offset = np.divmod(
            self._samples[ranks // SAMPLE_STEP].astype(np.int64), 8
        )
        bits = self._high[byte_idx] >> bit_offset << bit_offset
        to_skip = ranks % SAMPLE_STEP
        while (unresolved := np.flatnonzero(to_skip >= _BYTE_POPCOUNT[bits])).size:
            to_skip[unresolved] -= _BYTE_POPCOUNT[bits[unresolved]]
            byte_idx[unresolved] += 1
            bits[unresolved] = self._high[byte_idx[unresolved]]
        return 8 * byte_idx + _BYTE_SELECT[bits, to_skip]
