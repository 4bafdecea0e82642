"""Tests that shards are contiguous, balanced, and match a cumulative-sum reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    make_skewed_docs,
)
from tests.support import get_executed_plan
from tipscope.llm.frames import range_partition_id
from tipscope.llm.sharding import assign_shards, stored_size_bytes, write_shards


def reference_shard_assignments(sizes, num_shards):
    total_size = sum(sizes)
    offset = 0
    row_counts = Counter()
    assignments = []
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + ["é" * rng.randrange(300) for _ in range(900)]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**61), 2**61), len(texts) - 2)]
    return sorted(zip(doc_ids, texts))


@pytest.mark.parametrize("shards", [1, 16, 2000])
def test_shards_match_cumulative_sum_reference(spark, corpus, shards):
    doc_ids, texts = zip(*corpus)
    docs_df = with_clashing_columns(documents(spark, texts, doc_ids)).repartition(5)
    rows = sorted(assign_shards(docs_df, shards, stored_size_bytes()).collect())
    sizes = [len((text or "").encode()) + 1 for text in texts]
    assert [(row.shard, row.slot) for row in rows] == reference_shard_assignments(
        sizes, shards
    )
    assert all(rows[0][name] == "extra" for name in CONFLICTING_COLUMN_NAMES)

    shard_sizes = Counter()
    for row, size in zip(rows, sizes):
        shard_sizes[row.shard] += size
    assert all(
        abs(shard_sizes[shard] - sum(sizes) / shards) <= max(sizes)
        for shard in range(shards)
    )


def test_handles_null_and_duplicate_keys_and_oversized_row(spark):
    docs_df = documents(
        spark, ["a", "a", "b", "x" * 2_000_000, "c"], [5, 5, None, 7, 9]
    ).withColumn("SHARD", lit("old"))
    rows = (
        assign_shards(docs_df, 4, stored_size_bytes())
        .select("shard", "slot", "doc_id")
        .collect()
    )
    assert sorted(rows) == [(0, 0, None), (0, 1, 5), (0, 2, 5), (2, 0, 7), (3, 0, 9)]


def test_skewed_and_null_keys_split_into_small_ordered_partitions(spark):
    skewed_df = make_skewed_docs(spark, 30_000).withColumn("tie", xxhash64("text"))
    partition_ids = (
        skewed_df.withColumn("part", range_partition_id(skewed_df, "doc_id", "tie"))
        .orderBy("doc_id", "tie")
        .toPandas()
        .part
    )
    assert (
        partition_ids.is_monotonic_increasing
        and partition_ids.value_counts(normalize=True).max() < 0.05
    )

    sharded_pdf = (
        assign_shards(skewed_df, 6, lit(1)).orderBy("shard", "slot").toPandas()
    )
    assert list(
        zip(sharded_pdf.shard, sharded_pdf.slot)
    ) == reference_shard_assignments([1] * 30_000, 6)
    assert (
        sharded_pdf.doc_id.fillna(-1).is_monotonic_increasing
        and sharded_pdf.text.is_unique
    )


def test_written_shards_match_assignments(spark, corpus, tmp_path):
    doc_ids, texts = zip(*corpus)
    docs_df = documents(spark, [*texts, "no id"], [*doc_ids, None])
    write_shards(docs_df, str(tmp_path / "shards"), 5)
    sharded_df = assign_shards(docs_df, 5, stored_size_bytes())
    assert Counter(spark.read.parquet(str(tmp_path / "shards")).collect()) == Counter(
        sharded_df.drop("slot").collect()
    )
    assert not any(
        node in get_executed_plan(sharded_df) for node in ("Python", "Arrow")
    )


def test_empty_input_and_invalid_shard_count(spark):
    assert assign_shards(documents(spark, []), 3, stored_size_bytes()).count() == 0
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, ["a"]), 0, stored_size_bytes())
