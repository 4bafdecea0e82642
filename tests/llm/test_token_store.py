"""Tests that token ids round-trip through the token store and that Elias-Fano encoding is compact and lossless."""

import itertools
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    make_skewed_docs,
)
from tipscope.llm import recipe
from tipscope.llm.elias_fano import EliasFano, encode_sequence
from tipscope.llm.token_store import read_token_store, write_token_store
from tipscope.llm.tokenizing import ID_TYPE, Encoder
from tipscope.llm.words import WordCache

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ᠎  　aé×я1.'日🙂",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(), recipe.END_ID)


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def collect_token_store(spark, path, **options):
    rows = sorted(
        read_token_store(spark, str(path), **options).collect(),
        key=lambda row: row.start,
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, ID_TYPE).tolist())
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=300).map(sorted)
)
def test_elias_fano_round_trip(values):
    sequence = EliasFano(encode_sequence(np.array(values, np.uint64)))
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.random.default_rng(0).integers(1, 2000, 50_000).cumsum()
    encoded = encode_sequence(offsets)
    assert 8 * len(encoded) / len(offsets) < 2.6 + math.log2(1000)
    assert (EliasFano(encoded).take(np.arange(len(offsets))) == offsets).all()
    with pytest.raises(IndexError):
        EliasFano(encoded)[len(offsets)]
    with pytest.raises(ValueError):
        encode_sequence(offsets[::-1])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_to_lists(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = recipe.resolve_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        encoding.ids + [7]
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encode_to_lists(Encoder(Path(path).read_text(), 7), texts) == expected


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, limit=200)
    for words in (["a", "bb", "a"], ["bb", "c" * 300], ["bb"]):
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "c" * 300, "bb"]


def test_token_store_supports_full_and_range_reads(
    spark, settings, tmp_path, tokenizer_file, plain_ids
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 150_000),
        *(generate_text(seed, seed % 40) for seed in range(400)),
    ]
    doc_ids = [-(2**63), *range(-20, 3 * (len(texts) - 2) - 20, 3), 2**63 - 1]
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids)).repartition(3)
    write_token_store(docs_df, str(tmp_path), tokenizer_file, recipe.END_ID)

    tokens = list(map(plain_ids, texts))
    expected = list(
        zip(doc_ids, itertools.accumulate(map(len, tokens), initial=0), tokens)
    )
    assert collect_token_store(spark, tmp_path) == expected
    for low, high in ((100, 400), (101, 102), (2**62, 2**63 - 1)):
        assert collect_token_store(spark, tmp_path, between=(low, high)) == [
            row for row in expected if low <= row[0] <= high
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, str(tmp_path), tokenizer_file, recipe.END_ID)


def test_handles_null_and_duplicate_keys_large_token_ids_and_invalid_utf8(
    spark, tmp_path, tokenizer_file, plain_ids
):
    # The last text is intentionally malformed: its second byte is not valid UTF-8.
    malformed_df = spark.range(9, 10).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    docs_df = documents(spark, ["b", "a", "a", "no id"], [4, 4, 4, None]).union(
        malformed_df
    )
    write_token_store(docs_df, str(tmp_path), tokenizer_file, end_id=70_000)
    expected = [(None, "no id"), (4, "a"), (4, "a"), (4, "b"), (9, "a�")]
    actual = [
        (doc_id, token_ids)
        for doc_id, _, token_ids in collect_token_store(spark, tmp_path)
    ]
    assert actual == [
        (doc_id, plain_ids(text)[:-1] + [70_000]) for doc_id, text in expected
    ]


def test_skewed_and_null_keys_are_written_across_partitions(
    spark, tmp_path, tokenizer_file, plain_ids
):
    docs_df = make_skewed_docs(spark, 6000)
    write_token_store(docs_df, str(tmp_path), tokenizer_file, recipe.END_ID)
    doc_ids, texts = zip(*docs_df.orderBy("doc_id", xxhash64("text")).collect())
    tokens = list(map(plain_ids, texts))
    assert collect_token_store(spark, tmp_path) == list(
        zip(doc_ids, itertools.accumulate(map(len, tokens), initial=0), tokens)
    )
    partition_sizes = [
        size
        for _, size in spark.read.parquet(str(tmp_path / "segments"))
        .groupBy("part")
        .sum("tokens")
        .collect()
    ]
    assert max(partition_sizes) < 0.05 * sum(partition_sizes)


def test_index_uses_under_two_bytes_per_document(
    spark, settings, tmp_path, tokenizer_file
):
    settings({"spark.sql.shuffle.partitions": "1"})
    write_token_store(
        documents(spark, [generate_text(seed, 60) for seed in range(4000)]),
        str(tmp_path),
        tokenizer_file,
        2,
    )
    sizes = Counter()
    for segment in spark.read.parquet(str(tmp_path / "segments")).collect():
        sizes.update(
            index=len(segment.boundaries + segment.doc_ids),
            spare=len(segment.ids) - 2 * segment.tokens,
        )
    assert sizes["index"] < 2 * 4000 and sizes["spare"] == 0


def test_empty_input(spark, tmp_path, tokenizer_file):
    write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_file, recipe.END_ID
    )
    assert collect_token_store(spark, tmp_path) == []
