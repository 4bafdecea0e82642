"""Full-text tokenization using a Hugging Face ``tokenizers`` file."""

import itertools
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tipscope.llm.ragged import lengths_to_offsets
from tipscope.llm.words import (
    WordCache,
    split_at_word_starts,
    cache_per_worker,
    text_chunks,
    utf8_bytes,
)

# The dtype of token ids in the operators' binary output columns. Decode with ``numpy.frombuffer(ids, ID_TYPE)``.
ID_TYPE = "<u4"
_BYTES_PER_CALL = 2**10
_UNSURE, _BLANK, _LETTER, _OTHER = range(4)


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Return an ``Encoder`` factory for tasks. The file's contents are shipped, so executors need no local copy."""
    return cache_per_worker(
        spark,
        partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id),
    )


class Encoder:
    """Tokenizes texts within a task, appending ``end_id`` to each and adding no other special tokens.

    A plain byte-level BPE tokenizer never merges across word boundaries, so texts are pre-tokenized and each distinct
    word is encoded once, which produces the same ids many times faster. Other tokenizers encode each text whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each Spark task is allocated one core, regardless of how many the machine has.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._kinds = _build_char_class_table()
        self._memo = (
            None if self._token_bytes is None else WordCache(self._encode_words)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null ``texts`` and return their concatenated token ids and per-text offsets."""
        if self._memo is None:
            ids_per_text = [
                np.array(self._ids(text, False), ID_TYPE) for text in texts.to_pylist()
            ]
            token_ids = np.concatenate(ids_per_text)
            offsets = lengths_to_offsets([len(ids) for ids in ids_per_text])
        else:
            words = _pretokenize(texts, self._kinds, self._added)
            tokens = self._memo(words.values)
            token_ids = tokens.values.to_numpy()
            offsets = tokens.offsets.to_numpy()[words.offsets.to_numpy()]
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column in chunks of a few megabytes, yielding (rows, token ids, offsets) for each."""
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                yield batch[chunk], *self.encode(batch["text"][chunk])

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )[0].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded_chunks = (
            self._ids(word_list[chunk], True)
            for chunk in text_chunks(words, _BYTES_PER_CALL)
        )
        token_ids = np.fromiter(itertools.chain.from_iterable(encoded_chunks), ID_TYPE)
        # Every byte belongs to exactly one token, so word boundaries can be recovered from the token lengths.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), utf8_bytes(words)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, token_ids)


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not is_plain_byte_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _build_char_class_table() -> np.ndarray:
    """Map each byte pair to the class of the character ending there. Characters over two bytes stay ``_UNSURE``."""
    char_classes = np.full((256, 256), _UNSURE, np.uint8)
    for char in map(chr, range(0x800)):
        *lead_bytes, last_byte = char.encode()
        char_classes[lead_bytes or slice(None), last_byte] = (
            _BLANK if char.isspace() else _LETTER if char.isalpha() else _OTHER
        )
    return char_classes


def _pretokenize(
    texts: pa.Array, char_classes: np.ndarray, added_tokens: list[bytes]
) -> pa.LargeListArray:
    """Split texts only where the tokenizer's regex splits in any context. Omitting a split never changes the ids.

    Splits occur between a letter and an ASCII non-letter, before a space or newline that follows a non-whitespace
    character, and after such a newline if a letter follows. Occurrences of ``added_tokens`` are never split.
    """
    data, offsets = utf8_bytes(texts)
    ascii_classes = char_classes[0]
    splits = np.flatnonzero(np.isin(ascii_classes, (_BLANK, _OTHER))[data[2:-1]]) + 2
    prev_class = char_classes[data[splits - 2], data[splits - 1]]
    byte = data[splits]
    splits = splits[
        (prev_class == _LETTER)
        | ((prev_class == _OTHER) & ((byte == ord(" ")) | (byte == ord("\n"))))
    ]
    line_starts = splits[data[splits] == ord("\n")] + 1
    is_word_start = np.zeros(len(data), bool)
    is_word_start[splits] = is_word_start[
        line_starts[ascii_classes[data[line_starts]] == _LETTER]
    ] = True
    raw_bytes = data.tobytes()
    for token in added_tokens:
        start = -1
        while (start := raw_bytes.find(token, start + 1)) >= 0:
            is_word_start[start + 1 : start + len(token)] = False
    return split_at_word_starts(data, offsets, is_word_start)
