"""Tests for the built-in corpus queries and the pipeline, using the test datasets and edge-case tables."""

import itertools
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_sharding import reference_shard_assignments
from tests.llm.test_simhash import brute_force_components, plain_simhash
from tests.support import assert_same_table
from tipscope.llm import queries, queries_sql
from tipscope.llm.tokenizing import ID_TYPE
from tipscope.sources.dataset import get_table_path
from tipscope.workspace import run_concurrently


def read(folder, table_name):
    return pq.read_table(get_table_path(str(folder), table_name))


def collect_sorted_by_id(df, *columns):
    return [tuple(row[1:]) for row in sorted(df.select("doc_id", *columns).collect())]


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE).tobytes())


@pytest.fixture(scope="module")
def docs(typical_folder):
    return read(typical_folder, "documents").sort_by("doc_id").to_pandas()


def test_deduplicated_lines_match_reference_sql(spark, typical_folder):
    with duckdb.connect() as connection:
        connection.register("documents", read(typical_folder, "documents"))
        expected = connection.sql(queries_sql.DEDUPLICATED_LINES).to_arrow_table()
    assert_same_table(
        queries.deduplicated_lines(spark, typical_folder).toArrow(), expected
    )


def test_balanced_shards(spark, typical_folder, docs):
    encoded_texts = [text.encode() for text in docs.text]
    assignments = reference_shard_assignments(
        [len(text) + 1 for text in encoded_texts], 16
    )
    expected = [
        (len(text) + 1, zlib.crc32(text), *assignment)
        for text, assignment in zip(encoded_texts, assignments)
    ]
    sharded_df = queries.balanced_shards(spark, typical_folder)
    assert (
        collect_sorted_by_id(sharded_df, "size", "text_crc32", "shard", "slot")
        == expected
    )


def test_stored_and_packed_token_ids(spark, typical_folder, docs, plain_ids):
    token_ids = dict(zip(docs.doc_id, map(plain_ids, docs.text)))
    token_counts = list(map(len, token_ids.values()))
    expected = list(
        zip(
            itertools.accumulate(token_counts, initial=0),
            token_counts,
            map(checksum, token_ids.values()),
        )
    )
    assert (
        collect_sorted_by_id(
            queries.stored_token_ids(spark, typical_folder),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )

    chunks = queries.packed_sequences(spark, typical_folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(token_counts)
    assert all(
        chunk.ids_crc32
        == checksum(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert (
        len({chunk.sequence_id for chunk in chunks}) < 1.04 * sum(token_counts) / 1024
    )


def test_simhash_groups(spark, typical_folder, docs):
    fingerprints = list(map(plain_simhash, docs.text))
    root_ids = docs.doc_id[brute_force_components(fingerprints, 3)]
    expected = [
        (f"{fingerprint:016x}", root_id)
        for fingerprint, root_id in zip(fingerprints, root_ids)
    ]
    assert (
        collect_sorted_by_id(
            queries.simhash_groups(spark, typical_folder), "fingerprint", "component_id"
        )
        == expected
    )


def test_mixed_sources(spark, typical_folder, docs):
    mixed_pdf = (
        queries.mixed_sources(spark, typical_folder).toPandas().sort_values("doc_id")
    )
    assert mixed_pdf["size"].tolist() == [len(ascii_words(text)) for text in docs.text]
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    by_source = mixed_pdf.groupby("source")
    assert (by_source["size"].sum() == by_source.source_size.first()).all()
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2 + 1
    ).all()


def test_nearest_embeddings_recall(spark, large_folder):
    embeddings_pdf = read(large_folder, "embeddings").to_pandas().set_index("vec_id")
    matrix = np.stack(embeddings_pdf.embedding).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (query_id, vec_id)
        for query_id, vector in zip(embeddings_pdf.index, matrix)
        if query_id % 50 == 0
        for vec_id in embeddings_pdf.index[np.argsort(-matrix @ vector)].drop(query_id)[
            :5
        ]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.find_nearest_embeddings(spark, large_folder).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_language_accuracy_on_held_out_docs(spark, typical_folder, docs):
    result_pdf = (
        queries.predicted_languages(spark, typical_folder).toPandas().merge(docs)
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.97


def test_toxicity_error_rates_on_held_out_docs(spark, large_folder):
    result_pdf = (
        queries.toxicity_scores(spark, large_folder)
        .toPandas()
        .merge(read(large_folder, "labels").to_pandas())
    )
    result_pdf = result_pdf[result_pdf.held_out]
    # Label noise: some garbled texts labelled toxic no longer contain an insult, and some clean ones do by chance.
    assert (
        result_pdf.predicted[(result_pdf.toxic == 1) & (result_pdf.quality == 1)].mean()
        >= 0.97
    )
    assert result_pdf.predicted[result_pdf.toxic == 1].mean() >= 0.92
    assert result_pdf.predicted[result_pdf.toxic == 0].mean() <= 0.015


def test_pipeline_applies_every_stage(spark, tmp_path, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "1234 5678",
        *(
            f"{generate_text(seed % 50, 900)}\nAll rights reserved."
            for seed in range(70)
        ),
    ]
    rows = [
        (i, text, [None, "xx"][i % 5 > 0], [None, "a", "b"][i % 3], None)
        for i, text in enumerate(texts)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    input_df = with_clashing_columns(spark.createDataFrame(rows, schema))
    input_df.write.parquet(get_table_path(str(tmp_path), "documents"))

    chunks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_dfs)
    filtered, cleaned, deduped = (
        dict(sorted(collect_by_id(stage_df).items())) for stage_df in stage_dfs[:3]
    )

    assert list(filtered) == [
        doc_id for doc_id, text in enumerate(texts) if any(map(str.isalpha, text or ""))
    ]
    filtered_texts = [row.text for row in filtered.values()]
    expected = reference_line_dedup(filtered_texts, filtered_texts, 10)
    assert [(row.text, row.n_chars) for row in cleaned.values()] == [
        (text, len(text)) for text in expected
    ]
    root_indices = sorted(
        set(brute_force_components(list(map(plain_simhash, expected)), 3))
    )
    assert (
        list(deduped) == [list(cleaned)[index] for index in root_indices]
        and len(deduped) <= len(cleaned) - 20
    )

    mixed = stage_dfs[3].collect()
    word_counts = [
        sum(len(ascii_words(row.text)) for row in stage_rows)
        for stage_rows in (mixed, deduped.values())
    ]
    assert set(mixed) <= set(deduped.values()) and max(Counter(mixed).values()) == 2
    assert word_counts[0] == pytest.approx(1.5 * word_counts[1], rel=0.03)
    assert sum(chunk.length for chunk in chunks) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, None],
        ["a" * 2_000_000, "é日" * 200_000, "\n" * 100_000, "plain words"],
    ],
    ids=["no rows", "only nulls", "unbroken runs"],
)
def test_queries_return_every_document_for_edge_case_tables(spark, tmp_path, texts):
    doc_ids = pa.array(range(len(texts)), pa.int64())
    tags = pa.array([text and "xx" for text in texts], pa.string())
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": pa.array(texts, pa.string()),
            "lang": tags,
            "source": tags,
        },
        "labels": {
            "doc_id": doc_ids,
            "toxic": pa.array(
                [text and int("a" in text) for text in texts], pa.int32()
            ),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), get_table_path(str(tmp_path), name))

    def collect_doc_ids(query):
        return {row.doc_id for row in query(spark, str(tmp_path)).collect()}

    doc_queries = [
        queries.balanced_shards,
        queries.stored_token_ids,
        queries.deduplicated_lines,
        queries.packed_sequences,
        queries.mixed_sources,
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.predicted_languages,
    ]
    *ids_per_query, pipeline_ids = run_concurrently(
        spark,
        [
            partial(collect_doc_ids, query)
            for query in (*doc_queries, corpus_pipeline.run)
        ],
    )
    assert ids_per_query == [set(range(len(texts)))] * len(doc_queries)
    assert pipeline_ids == {
        doc_id for doc_id, text in enumerate(texts) if text and text.strip()
    }
