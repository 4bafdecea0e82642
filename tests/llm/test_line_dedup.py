"""Test that line deduplication is exact and that index inserts, index deletes and cleaning are reversible."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from tipscope.llm import line_dedup
from tipscope.llm.cuckoo import CuckooFilter, ShardedFilter
from tipscope.llm.line_dedup import LineIndex, drop_common_lines, restore_lines


def key_of(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def reference_line_dedup(texts, indexed_texts, min_documents):
    counts = Counter(
        key
        for text in indexed_texts
        for key in set(map(key_of, (text or "").split("\n")))
        if key
    )
    lines_per_doc = [(text or "").split("\n") for text in texts]
    return [
        "\n".join(line for line in lines if counts[key_of(line)] < min_documents)
        for lines in lines_per_doc
    ]


def collect_texts(df):
    return [row.text for row in sorted(df.select("doc_id", "text").collect())]


def holds(cuckoo, hashes):
    return ShardedFilter({1: cuckoo.to_bytes()}, 3).may_hold(
        np.ones(len(hashes), int), hashes
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    templates = ("line {}", " LINE {}\r", "Line {} ", "É {}", "é {}", "")

    def make_text(num_lines):
        return "\n".join(
            rng.choice(templates).format(rng.randrange(150)) for _ in range(num_lines)
        )

    return [
        *EDGE_CASE_TEXTS * 3,
        "twice\n" * 9,
        make_text(30_000),
        *(make_text(rng.randrange(8)) for _ in range(300)),
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    members, deleted, non_members = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 6000)
    )
    cuckoo = CuckooFilter.of([*members.tolist(), *deleted.tolist()])
    assert holds(cuckoo, deleted).all() and len(cuckoo.to_bytes()) < 3 * 12_000
    cuckoo.delete(deleted.tolist())
    assert holds(cuckoo, members).all()
    assert holds(cuckoo, deleted).sum() + holds(cuckoo, non_members).sum() < 8
    assert not CuckooFilter.of([]).insert(members[:5].tolist())


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_line_dedup_matches_reference_and_is_reversible(
    spark, corpus, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    docs = with_clashing_columns(documents(spark, corpus))
    cleaned_df = drop_common_lines(
        docs.withColumn("n_lines", lit("old")), min_documents=3
    )
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped", "dropped"]
    rows = collect_by_id(cleaned_df)
    assert [rows[doc_id].text for doc_id in range(len(corpus))] == reference_line_dedup(
        corpus, corpus, 3
    )
    counts = [
        (rows[doc_id].n_lines, rows[doc_id].n_dropped) for doc_id in (0, 3, 4, 30)
    ]
    assert counts == [(1, 0), (3, 0), (1, 1), (10, 0)]
    assert collect_texts(restore_lines(cleaned_df)) == [text or "" for text in corpus]


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_index_delete_reverts_insert(
    spark, corpus, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    batch1, batch2 = corpus[::2], corpus[1::2]
    initial_index = LineIndex.empty(spark, min_documents=3, shards=4).insert(
        documents(spark, batch1)
    )
    initial_index.insert(documents(spark, batch2)).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    assert collect_texts(
        full_index.clean(documents(spark, batch1))
    ) == reference_line_dedup(batch1, corpus, 3)

    reverted_index = full_index.delete(documents(spark, batch2))
    assert sorted(reverted_index.counts.collect()) == sorted(
        initial_index.counts.collect()
    )
    assert collect_texts(
        reverted_index.clean(documents(spark, batch1))
    ) == reference_line_dedup(batch1, batch1, 3)
    num_tags = sum(
        np.count_nonzero(np.frombuffer(row.table, "<u2"))
        for row in reverted_index.filters.collect()
    )
    assert num_tags == reverted_index.counts.filter("documents >= 3").count()

    # Stale filter entries simulate false positives, which the exact counts must reject.
    stale_index = replace(reverted_index, filters=full_index.filters)
    assert collect_texts(
        stale_index.clean(documents(spark, batch1))
    ) == reference_line_dedup(batch1, batch1, 3)

    empty_index = reverted_index.delete(documents(spark, batch1))
    assert empty_index.counts.count() == empty_index.filters.count() == 0
    with pytest.raises(ValueError, match="not in the index"):
        reverted_index.delete(documents(spark, ["never inserted"]))


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_incremental_save_writes_only_count_deltas(
    spark, corpus, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    base_path = str(tmp_path / "base")
    update_path = str(tmp_path / "update")
    LineIndex.empty(spark, min_documents=3, shards=4).insert(
        documents(spark, corpus)
    ).save(base_path)
    index = (
        LineIndex.load(spark, base_path)
        .insert(documents(spark, ["twice\nnew"] * 2))
        .delete(documents(spark, ["one"]))
    )
    index.save(update_path, changes_only=True)
    assert sorted(
        row.documents for row in spark.read.parquet(f"{update_path}/counts").collect()
    ) == [-1, 2, 2]

    indexed_texts = [*corpus, "twice\nnew", "twice\nnew"]
    indexed_texts.remove("one")
    texts = ["one\ntwice\nnew", *corpus[-50:]]
    cleaned_texts = collect_texts(
        LineIndex.load(spark, update_path).clean(documents(spark, texts))
    )
    assert cleaned_texts[0] == "one\nnew" and cleaned_texts == reference_line_dedup(
        texts, indexed_texts, 3
    )


def test_filter_resizes_on_overflow_and_preserves_existing_entries(spark):
    short_text, long_text = (
        "\n".join(f"{prefix} {i}" for i in range(count))
        for prefix, count in (("a", 5), ("b", 500))
    )
    index = LineIndex.empty(spark, min_documents=1, shards=2).insert(
        documents(spark, [short_text])
    )
    resized_index = index.insert(documents(spark, [long_text]))
    assert collect_texts(
        resized_index.clean(documents(spark, [short_text, long_text, "other"]))
    ) == ["", "", "other"]


def test_small_index_avoids_shuffle(spark, corpus):
    assert "Exchange" not in get_executed_plan(
        drop_common_lines(documents(spark, corpus), min_documents=3)
    )


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_rows_with_null_or_duplicate_ids_are_cleaned_independently(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(
        spark,
        ["a\nshared", "shared\nb", "shared\nc", "same", "same"],
        [1, 1, None, 2, 2],
    )
    row_counts = Counter(
        (row.doc_id, row.text) for row in drop_common_lines(docs, 2).collect()
    )
    assert row_counts == {(1, "a"): 1, (1, "b"): 1, (None, "c"): 1, (2, ""): 2}


def test_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, []), 2).count() == 0
