"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between input words and a small set of landmark words.

Each word is padded with boundary markers and represented as a feature vector of its three-character subsequences.
An occurrence is weighted by ``DECAY`` raised to the number of skipped characters, so inserting a character preserves
most of the weight. The kernel is the cosine similarity of two vectors, raised to ``DEGREE`` to suppress weak matches.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tipscope.llm.ragged import chunks, parent_indices, run_starts, concat_ranges

DECAY = 0.7
MAX_SKIPPED = 3
DEGREE = 2
_SKIPS = [
    pair
    for pair in itertools.product(range(MAX_SKIPPED + 1), repeat=2)
    if sum(pair) <= MAX_SKIPPED
]
_CODE_POINT_BITS = 21
_CHARACTERS_PER_BATCH = 2**14


class SubsequenceFeatures:
    """L2-normalized subsequence feature vectors, one per word, in sparse coordinate (COO) format.

    Entry ``n`` holds the weight ``weight[n]`` of subsequence ``keys[feature[n]]`` in the word at index ``word[n]``.
    """

    def __init__(self, words: pa.Array):
        padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
        word_indices = parent_indices(pc.utf8_length(words).to_numpy() + 2)
        keys, positions, gap_lengths = [], [], []
        for left_gap, right_gap in _SKIPS:
            span = left_gap + right_gap + 2
            first_pos = np.flatnonzero(
                word_indices[span:] == word_indices[: max(len(word_indices) - span, 0)]
            )
            prefix = (
                code_points[first_pos] << _CODE_POINT_BITS
                | code_points[first_pos + left_gap + 1]
            )
            keys.append(prefix << _CODE_POINT_BITS | code_points[first_pos + span])
            positions.append(first_pos)
            gap_lengths.append(np.full(len(first_pos), left_gap + right_gap))
        encoded_keys = pa.array(np.concatenate(keys)).dictionary_encode()
        self.keys = encoded_keys.dictionary

        # Bit-pack the fields so that a single sort groups occurrences by word and subsequence.
        entry_keys = (
            word_indices[np.concatenate(positions)] << 32
            | encoded_keys.indices.to_numpy()
        )
        packed = np.sort(entry_keys << 4 | np.concatenate(gap_lengths))
        starts = run_starts(packed >> 4)
        weight = np.add.reduceat((DECAY ** np.arange(16))[packed & 15], starts)
        self.word = packed[starts] >> 36
        self.feature = packed[starts] >> 4 & 0xFFFFFFFF
        self.weight = weight / np.sqrt(np.bincount(self.word, weight**2))[self.word]


def word_chunks(words: pa.Array) -> Iterator[slice]:
    """Yield slices of ``words`` small enough for their subsequences to fit in the CPU cache."""
    return chunks(pc.binary_length(words).to_numpy() + 2, _CHARACTERS_PER_BATCH)


class LandmarkIndex:
    """An inverted index from subsequences to the landmark words that contain them."""

    def __init__(self, words: list[str]):
        self.words = words
        features = SubsequenceFeatures(pa.array(words, pa.string()))
        order = np.argsort(features.feature, kind="stable")
        self._keys = features.keys
        self._word = features.word[order]
        self._weight = features.weight[order]
        # The extra trailing count is for subsequences that appear in no landmark.
        self._counts = np.bincount(features.feature, minlength=len(self._keys) + 1)
        self._starts = self._counts.cumsum() - self._counts

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        features = SubsequenceFeatures(words)
        key_indices = (
            pc.index_in(features.keys, self._keys)
            .fill_null(len(self._keys))
            .to_numpy()[features.feature]
        )
        counts = self._counts[key_indices]
        postings = concat_ranges(self._starts[key_indices], counts)
        flat_indices = (
            np.repeat(features.word * len(self.words), counts) + self._word[postings]
        )
        products = np.repeat(features.weight, counts) * self._weight[postings]
        similarities = np.bincount(flat_indices, products, len(words) * len(self.words))
        return similarities.reshape(len(words), len(self.words)) ** DEGREE

    def project(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights`` in chunks to limit memory use."""
        projected = np.zeros((len(words), *weights.shape[1:]), np.float32)
        for chunk in word_chunks(words):
            projected[chunk] = self.kernel(words[chunk]) @ weights
        return projected
