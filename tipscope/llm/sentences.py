"""Sentence segmentation and word normalization for the toxicity model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tipscope.llm.ragged import lengths_to_offsets, run_starts
from tipscope.llm.words import (
    strings_from_utf8,
    split_at_word_starts,
    split_long_words,
    utf8_bytes,
)

# Longer runs of words without a terminator are split into multiple sentences.
MAX_SENTENCE_WORDS = 24
_SPACE, _NEWLINE = 0x20, 0x0A
_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PADDING = "\n\n\n"


@dataclass(frozen=True)
class Sentences:
    """The distinct ``words`` of each sentence as indices into ``vocabulary``, with sentence and text offsets.

    Words are lowercased and stripped of non-alphanumeric characters, and elongations are collapsed. Every text
    has at least one sentence and every sentence has at least one word, which may be empty.
    """

    vocabulary: pa.Array
    words: np.ndarray
    sentence_starts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split non-null ``texts`` into words on whitespace, and into sentences after ``.!?`` and at line breaks."""
        # Pad each text so that lookbehind and lookahead around a word never cross into another text.
        padding = pa.scalar(_PADDING, texts.type)
        data, offsets = utf8_bytes(pc.binary_join_element_wise(padding, padding, texts))
        whole_words = split_at_word_starts(data, offsets, _word_start_mask(data))
        word_pieces = split_long_words(whole_words.values)
        sentence_ids = _sentence_numbers(data, utf8_bytes(word_pieces.values)[1][:-1])

        raw_words = word_pieces.values.dictionary_encode()
        alnum_words = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), r"[^\pL\pN]+", ""
        )
        normalized = _collapse_repeated_chars(alnum_words).dictionary_encode()
        packed_ids = np.sort(
            sentence_ids << 32 | normalized.indices.take(raw_words.indices).to_numpy()
        )
        packed_ids = packed_ids[run_starts(packed_ids)]
        text_starts = sentence_ids[
            word_pieces.offsets.take(whole_words.offsets[:-1]).to_numpy()
        ]
        return cls(
            normalized.dictionary,
            packed_ids & 0xFFFFFFFF,
            run_starts(packed_ids >> 32),
            text_starts,
        )

    def per_text(self) -> np.ndarray:
        """Return the number of sentences in each text."""
        return np.diff(self.text_starts, append=len(self.sentence_starts))

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the distinct words of each sentence."""
        return np.add.reduceat(
            word_values[self.words], self.sentence_starts, dtype=np.float64
        )

    def highest(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum of ``sentence_values`` for each text."""
        return np.maximum.reduceat(sentence_values, self.text_starts)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_whitespace = data <= _SPACE
    is_word_start = ~is_whitespace & np.roll(is_whitespace, 1)
    # Treat consecutive single letters as one spaced-out word, e.g. "w o r d".
    after_single_char = np.flatnonzero(
        is_word_start & np.roll(is_whitespace, 3) & (np.roll(data, 1) == _SPACE)
    )
    is_word_start[after_single_char] = (
        ~_IS_WORD_BYTE[data[after_single_char - 2]]
        | _IS_WORD_BYTE[data[after_single_char + 1]]
    )
    return is_word_start


def _collapse_repeated_chars(words: pa.Array) -> pa.Array:
    """Collapse runs of three or more identical ASCII characters to one, as they can exceed the kernel's gap limit."""
    data, offsets = utf8_bytes(words)
    is_repeat = np.append(data == np.roll(data, 1), False) & np.append(
        data < 0x80, False
    )
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[:-1]
    return strings_from_utf8(data[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def _sentence_numbers(data: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    is_sentence_start = (data[word_starts - 1] == _NEWLINE) | np.isin(
        data[word_starts - 2], _SENTENCE_TERMINATORS
    )
    word_indices = np.arange(len(word_starts))
    position_in_sentence = word_indices - np.maximum.accumulate(
        word_indices * is_sentence_start
    )
    return np.cumsum(position_in_sentence % MAX_SENTENCE_WORDS == 0) - 1
