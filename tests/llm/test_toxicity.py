"""Tests that the string kernel matches a reference and the SVM flags plain and obfuscated insults in held-out texts."""

import itertools
import random
from collections import Counter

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
from tipscope.llm.recipe import TOXICITY_THRESHOLD
from tipscope.llm.sentences import MAX_SENTENCE_WORDS, Sentences
from tipscope.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkIndex
from tipscope.llm.svm import fit_svm, nystrom_map
from tipscope.llm.toxicity import fit_toxicity_model, score_toxicity

# Words used to generate synthetic toxic texts for these tests.
INSULTS = ("idiot", "stupid", "worthless", "pathetic", "halfwit")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def text_with(seed, word=None):
    rng = random.Random(seed)
    sentences = [
        generate_text(rng.random(), rng.randint(3, 14))
        for _ in range(rng.randint(1, 9))
    ]
    if word:
        sentences[rng.randrange(len(sentences))] += f" {word} {generate_text(seed, 2)}"
    return ". ".join(sentences) + "."


def compute_scores(spark, model, texts):
    docs_df = with_clashing_columns(documents(spark, texts)).withColumn(
        "toxicity", lit("old")
    )
    rows = collect_by_id(score_toxicity(docs_df, model))
    return np.array([rows[doc_id].toxicity for doc_id in range(len(texts))])


def brute_force_kernel(left, right):
    def featurize(word):
        weights, padded = Counter(), f" {word} "
        for first, second, third in itertools.combinations(range(len(padded)), 3):
            if (skipped := third - first - 2) <= MAX_SKIPPED:
                weights[padded[first] + padded[second] + padded[third]] += (
                    DECAY**skipped
                )
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    return (
        sum(
            weight * featurize(right).get(key, 0)
            for key, weight in featurize(left).items()
        )
        ** DEGREE
    )


@pytest.fixture(scope="module")
def model(spark):
    words = [
        INSULTS[seed // 4 % len(INSULTS)] if seed % 4 == 0 else None
        for seed in range(400)
    ]
    texts = [*itertools.starmap(text_with, enumerate(words)), None, "unlabelled"]
    labels = [(doc_id, int(bool(word))) for doc_id, word in enumerate(words)]
    labels += [(0, 1), (400, 0), (401, None), (None, 1)]
    training_dfs = (
        documents(spark, texts),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    return fit_toxicity_model(*map(with_clashing_columns, training_dfs))


def test_string_kernel_matches_brute_force():
    landmarks = ["idiot", "banana", "é", ""]
    words = ["idiot", "idxiot", "ananas", "", "é", "aaaa", "日本語🙂"]
    expected = [
        [brute_force_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    np.testing.assert_allclose(
        LandmarkIndex(landmarks).kernel(pa.array(words)), expected, atol=1e-6
    )


def test_nystrom_features_reconstruct_kernel_against_landmarks():
    words = ["idiot", "idiots", "stupid", "stupid", "studio"]
    landmarks = LandmarkIndex(words)
    gram, cross_kernel = (
        landmarks.kernel(pa.array(batch)) for batch in (words, ["idiom", "tepid"])
    )
    feature_map = nystrom_map(gram)
    np.testing.assert_allclose(
        cross_kernel @ feature_map @ (gram @ feature_map).T, cross_kernel, atol=1e-6
    )


def test_svm_finds_maximum_margin_hyperplane():
    points = np.array([[0.0, 5.0], [1.0, 0.0], [3.0, 0.0], [9.0, 5.0]])
    weights, bias = fit_svm(points, np.array([False, False, True, True]), cost=1e6)
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=1e-4)


def test_word_and_sentence_tokenization():
    long_sentence = " ".join(f"word{i}" for i in range(30))
    parsed = Sentences.of(
        pa.array(["Is a cat here? An I D I O T, st*u.pid\nend, END", "", long_sentence])
    )
    sentences = [
        parsed.vocabulary.take(word_ids).to_pylist()
        for word_ids in np.split(parsed.words, parsed.sentence_starts[1:])
    ]
    assert list(map(" ".join, sentences[:6])) == [
        "",
        "is a cat here",
        "an idiot stupid",
        "end",
        "",
        "",
    ]
    assert list(map(len, sentences[6:])) == [
        MAX_SENTENCE_WORDS,
        30 - MAX_SENTENCE_WORDS,
    ]
    assert parsed.text_starts.tolist() == [0, 4, 5]


def test_normalizes_elongated_words_and_preserves_double_letters():
    parsed = Sentences.of(pa.array(["idiooooot too ooze aaa \u4000\u4000\u4000"]))
    assert parsed.vocabulary.to_pylist() == [
        "",
        "idiot",
        "too",
        "ooze",
        "a",
        "\u4000\u4000\u4000",
    ]


def test_classifies_held_out_texts(spark, model):
    words = [*INSULTS, *[None] * 10] * 20
    scores = compute_scores(
        spark,
        model,
        [text_with(seed, word) for seed, word in enumerate(words, start=1000)],
    )
    assert (scores >= TOXICITY_THRESHOLD).tolist() == list(map(bool, words))


def test_detects_obfuscated_insults(spark, model):
    obfuscated = ["I.D.I.O.T", "i d i o t", "idiiot", "stuupid", "stxupid"]
    obfuscated += ["worth1less", "pathe_tic", "halfwits", "wortthhless"]
    scores = compute_scores(
        spark,
        model,
        [text_with(seed, word) for seed, word in enumerate(obfuscated, start=2000)],
    )
    assert [
        word for word, score in zip(obfuscated, scores) if score < TOXICITY_THRESHOLD
    ] == []


def test_detects_single_insult_with_insertion_or_elongation_at_any_position(
    spark, model
):
    splits = [(word[:i], word[i:]) for word in INSULTS for i in range(1, len(word))]
    obfuscated = [
        prefix + insertion + suffix
        for prefix, suffix in splits
        for insertion in ("x", "7", suffix[0] * 5)
    ]
    scores = compute_scores(
        spark,
        model,
        [text_with(seed, word) for seed, word in enumerate(obfuscated, start=6000)],
    )
    assert [
        word for word, score in zip(obfuscated, scores) if score < TOXICITY_THRESHOLD
    ] == []


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = " ".join(map(text_with, range(3000, 5000)))
    scores = compute_scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, "tane" * 50_000, long_text, long_text, long_text + " idiot"],
    )
    assert ((scores >= 0) & (scores < TOXICITY_THRESHOLD))[
        :-1
    ].all() and TOXICITY_THRESHOLD <= scores[-1] <= 1
    assert scores[0] == scores[1] and scores[-3] == scores[-2]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_constant_for_empty_or_single_class_labels(spark, labels):
    texts = ["one text", "another"]
    scores = compute_scores(
        spark,
        fit_toxicity_model(
            documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
        ),
        texts,
    )
    assert 0 < scores[0] == scores[1] < TOXICITY_THRESHOLD
