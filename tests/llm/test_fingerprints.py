"""Test that subtracting and decoding fingerprints recovers the exact difference between two paragraph sets."""

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_digest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_clashing_columns,
)
from tests.support import get_executed_plan
from tipscope.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    diff_versions,
    fingerprint_documents,
)


def digests(text):
    lines = {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), 42), signed=True) for line in lines
    }


def make_paragraphs(start, stop):
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def test_diff_recovers_changed_digests_and_increases_width_only_when_needed(spark):
    pairs = [
        (make_paragraphs(0, 20_000), make_paragraphs(1, 20_001)),
        (make_paragraphs(0, 700), make_paragraphs(500, 900)),
        *(
            (make_paragraphs(0, count), make_paragraphs(count // 2, 2 * count))
            for count in range(1, 40)
        ),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    old_df, new_df = (
        with_clashing_columns(documents(spark, texts)) for texts in zip(*pairs)
    )
    diffs = collect_by_id(diff_versions(old_df, new_df))
    for doc_id, (before, after) in enumerate(
        (digests(old), digests(new)) for old, new in pairs
    ):
        assert (diffs[doc_id].removed, diffs[doc_id].added) == (
            sorted(before - after),
            sorted(after - before),
        )
        union = before | after
        assert diffs[doc_id].likeness == pytest.approx(
            len(before & after) / len(union) if union else 1
        )
    assert diffs[0].width == DEFAULT_WIDTH
    assert diffs[1].width > 300


def test_diff_handles_missing_duplicate_and_null_ids(spark):
    old_df = documents(spark, ["a", "b", "b", "gone", "no id"], [1, 1, 1, 2, None])
    diffs = collect_by_id(
        diff_versions(old_df, documents(spark, ["b\na", "new"], [1, 3]))
    )
    summary = {
        doc_id: (len(row.removed), len(row.added), row.likeness)
        for doc_id, row in diffs.items()
    }
    assert summary == {1: (0, 0, 1.0), 2: (1, 0, 0.0), 3: (0, 1, 0.0)}


def test_stored_fingerprints_are_compact_and_comparable_without_source_text(spark):
    texts = [
        make_paragraphs(0, 5000),
        make_paragraphs(2, 5001),
        make_paragraphs(4000, 9000),
        None,
        "",
        "b\n a \na",
        "a\nb",
    ]
    fingerprints = {
        doc_id: row.fingerprint
        for doc_id, row in collect_by_id(
            fingerprint_documents(documents(spark, texts))
        ).items()
    }
    assert len(fingerprints[0]) < 2000
    assert (fingerprints[3], fingerprints[5]) == (fingerprints[4], fingerprints[6])

    new_fingerprints = [fingerprints[1], fingerprints[2], None, "8"]
    pairs_df = spark.createDataFrame(
        [(fingerprints[0], new) for new in new_fingerprints], "old string, new string"
    )
    diffs = pairs_df.select(compare_fingerprints(col("old"), col("new"))).collect()
    small_diff, large_diff, null_input_diff, width_mismatch_diff = (
        diff for (diff,) in diffs
    )
    assert small_diff.decoded and not large_diff.decoded
    assert (set(small_diff.removed), set(small_diff.added)) == (
        digests(make_paragraphs(0, 2)),
        digests(make_paragraphs(5000, 5001)),
    )
    assert null_input_diff is width_mismatch_diff is None


def test_version_columns_are_compared_against_text_column(spark):
    docs = with_clashing_columns(documents(spark, ["a\nb\nc", None])).withColumn(
        "later", lit("c\nd\nb")
    )
    rows = collect_by_id(compare_versions(docs, ["later", "text"]))
    assert (set(rows[0].later_diff.removed), set(rows[0].later_diff.added)) == (
        digests("a"),
        digests("d"),
    )
    assert [
        (row.later_diff.likeness, row.text_diff.likeness) for row in rows.values()
    ] == [(0.5, 1), (0, 1)]
    assert (
        rows[0].fingerprint
        == rows[0].text_diff.fingerprint
        != rows[0].later_diff.fingerprint
    )


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    empty_df = documents(spark, [])
    assert (
        diff_versions(empty_df, empty_df).count()
        == fingerprint_documents(empty_df).count()
        == 0
    )
    plan = get_executed_plan(fingerprint_documents(documents(spark, ["a"])))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
