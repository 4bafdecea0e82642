"""Tests that fingerprints match a reference SimHash and multi-index hashing matches an all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tipscope.llm.components import connected_components
from tipscope.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)


def plain_simhash(text):
    words = ascii_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        (min_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_near_duplicate_groups_match_reference(spark):
    original = generate_text(0, 2000)
    variants = [
        original.replace(word, "changed", 1) for word in original.split()[:40:4]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        original,
        original.upper(),
        *variants,
        generate_text(1, 70_000),
        "a b c " * 9 + "d",
    ]
    texts += [generate_text(seed, 50) for seed in range(2, 60)]
    rows = collect_by_id(
        find_near_duplicate_groups(with_clashing_columns(documents(spark, texts)))
    )
    expected = list(map(plain_simhash, texts))
    assert [
        rows[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == expected
    assert [
        rows[doc_id].component_id for doc_id in range(len(texts))
    ] == brute_force_components(expected, 3)
    assert (
        len({rows[texts.index(text)].component_id for text in [original, *variants]})
        < 4
    )


@pytest.mark.parametrize(
    ("distance", "segments", "bucket_size"),
    [(3, 2, 1024), (3, 2, 24), (4, 2, 1024), (2, 3, 60)],
)
def test_clustering_matches_brute_force_on_dense_clusters_and_chains(
    spark, distance, segments, bucket_size
):
    rng = random.Random(distance)
    centre = rng.getrandbits(64) | 1 << 63
    fingerprints = [
        flip_random_bits(rng, centre, rng.randrange(7)) for _ in range(500)
    ] + [0, 1 << 63, 2**64 - 1]
    for _ in range(150):
        fingerprints.append(rng.getrandbits(64))
        fingerprints += [flip_random_bits(rng, fingerprints[-1], rng.randrange(6))]
    for _ in range(20):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], distance))
    rng.shuffle(fingerprints)

    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    rows = collect_by_id(
        cluster_fingerprints(fingerprints_df, distance, segments, bucket_size)
    )
    assert [
        rows[doc_id].component_id for doc_id in range(len(fingerprints))
    ] == brute_force_components(fingerprints, distance)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(200), 200)
    pairs = [*zip(chain, chain[1:]), *((2000, node) for node in range(1000, 1500))]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node bigint, root bigint"
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(expected.items())


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    texts = [first, first.upper(), second, second, None, "", third]
    docs_df = with_clashing_columns(documents(spark, texts, [7, 3, 5, 5, 9, 8, None]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (3, first.upper()),
        (5, second),
        (8, ""),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
