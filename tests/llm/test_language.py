"""Test that the forward algorithm sums over all segmentations and the trained model classifies held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tipscope.llm import recipe
from tipscope.llm.language import identify_languages, filter_identified_languages
from tipscope.llm.lattice import Lattice, Vocabulary

# Syllables for each synthetic test language.
LANGUAGES = {
    "north": ("sk", "ald", "vin", "tor", "ø", "gud", "en"),
    "south": ("la", "mi", "ción", "os", "que", "ra", "en"),
    "east": ("ко", "ва", "шин", "ты", "ор"),
    "far": ("山", "川", "の", "です", "空"),
}
SCHEMA = "doc_id bigint, text string, lang string"


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from (
                [pieces.index(word[:end]), *rest]
                for rest in enumerate_segmentations(word[end:], pieces)
            )


@pytest.fixture(scope="module")
def model(spark):
    samples = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(15)
    ]
    samples += [(None, "north"), ("unlabelled", None), samples[0]]
    rows = [(doc_id, *sample) for doc_id, sample in enumerate(samples)] + [
        (None, "no id", "south")
    ]
    return recipe.build_language_model(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary([b"ab", b"abab", b"bab", b"abaab", "é".encode(), b"a\xc3"])
    words = ["abab", "", "ababaabé", "a", "aé\x7f", "babab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    lattice = Lattice(pa.array(words), vocabulary)
    log_probs = np.log(probs).astype(np.float32)

    segmentations = [
        list(enumerate_segmentations(word.encode(), vocabulary.pieces))
        for word in words
    ]
    likelihoods = np.array(
        [sum(probs[path].prod(axis=0) for path in paths) for paths in segmentations]
    )
    np.testing.assert_allclose(
        lattice.log_likelihoods(log_probs), np.log(likelihoods), rtol=1e-5
    )

    weights = np.arange(1.0, 7.0)
    expected = np.zeros(len(probs))
    for paths, likelihood, weight in zip(segmentations, likelihoods[:, 0], weights):
        for path in paths:
            np.add.at(expected, path, weight * math.prod(probs[path, 0]) / likelihood)
    np.testing.assert_allclose(
        lattice.expected_counts(log_probs[:, 0], weights)[0],
        expected,
        rtol=1e-3,
        atol=1e-9,
    )


def test_identifies_language_of_held_out_texts(spark, model):
    expected = [lang for lang in LANGUAGES for _ in range(25)]
    texts = [
        generate_text(100 + seed, 8, LANGUAGES[lang]).title() + "."
        for seed, lang in enumerate(expected)
    ]
    rows = collect_by_id(identify_languages(documents(spark, texts), model))
    assert [rows[doc_id].lang_pred for doc_id in range(len(texts))] == expected
    assert min(row.lang_score for row in rows.values()) > 0.9


def test_scores_long_texts_without_truncation(spark, model):
    mostly_south = (
        generate_text(0, 20_000, LANGUAGES["north"])
        + "\n"
        + generate_text(1, 200_000, LANGUAGES["south"])
    )
    no_spaces = generate_text(2, 3000, LANGUAGES["far"]).replace(" ", "")
    rows = collect_by_id(
        identify_languages(documents(spark, [mostly_south, no_spaces]), model)
    )
    assert (rows[0].lang_pred, rows[1].lang_pred) == ("south", "far")


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 … 🙂", "skald vintor", "skald vintor"]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "lang_pred", lit(7)
    )
    rows = collect_by_id(identify_languages(docs, model))
    assert {
        doc_id
        for doc_id, row in rows.items()
        if (row.lang_pred, row.lang_score) == ("und", 0)
    } == {0, 1, 2, 3, 10}
    assert (
        all(0 <= row.lang_score <= 1 for row in rows.values())
        and rows[11][1:] == rows[12][1:]
    )

    filtered_df = filter_identified_languages(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns
    assert collect_by_id(filtered_df).keys() == {
        doc_id for doc_id, row in rows.items() if row.lang_score >= 0.9
    }


def test_handles_tied_scores_empty_model_and_empty_input(spark, model):
    tied_df = spark.createDataFrame(
        [(1, "same text", "b"), (2, "same text", "a")], SCHEMA
    )
    assert {
        row[3:]
        for row in identify_languages(
            tied_df, recipe.build_language_model(tied_df)
        ).collect()
    } == {("a", 0.5)}
    empty_model = recipe.build_language_model(tied_df.limit(0))
    assert {row[3:] for row in identify_languages(tied_df, empty_model).collect()} == {
        ("und", 0)
    }
    assert identify_languages(documents(spark, []), model).count() == 0
