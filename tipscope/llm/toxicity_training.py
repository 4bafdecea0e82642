"""Train the toxicity SVM on sentences from a sample of labelled texts.

Labels may apply to sentences or to longer texts. Every sentence of a clean text is clean. A toxic text's label is
propagated to its highest-scoring sentences, those whose words are most typical of the other toxic texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa

from tipscope.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    concat_ranges,
)
from tipscope.llm.sentences import Sentences
from tipscope.llm.string_kernel import LandmarkIndex, SubsequenceFeatures, word_chunks
from tipscope.llm.svm import fit_svm, nystrom_map

# Hard negative mining: each round adds the top-scoring clean sentences, and the top-scoring clean words as landmarks.
ROUNDS = 3
CLEAN_SENTENCES_PER_ROUND = 1500
# A toxic text whose top sentence score is below this fraction of the toxic median is probably mislabelled.
EXPLAINED_SHARE = 0.25
# A sentence of a toxic text is labelled toxic if it scores above this fraction of the text's top sentence score.
SUSPECT_SHARE = 0.4
TOXIC_SENTENCES_PER_TEXT = 3
# Maximum fraction of landmarks taken from toxic sentences.
TOXIC_LANDMARK_SHARE = 0.625
# Number of obfuscated insults scored to calibrate the fitted SVM.
OBFUSCATION_TRIALS = 1500
# Pseudo-count for additive smoothing, split between the classes at the base rate.
_PRIOR_COUNT = 4
_SUBSEQUENCE_HASH_BUCKETS = 1_000_003


@dataclass(frozen=True)
class TrainedSvm:
    """The fitted ``landmarks`` and ``weights``, with the raw scores needed for probability calibration.

    ``text_sums`` holds each text's top sentence score. ``disguise_sums`` holds the scores of clean sentences with
    one obfuscated insult added. ``most_sentences`` is the sentence count of the longest clean text.
    """

    landmarks: LandmarkIndex
    weights: np.ndarray
    text_sums: np.ndarray
    disguise_sums: np.ndarray
    most_sentences: int


class SentenceTrainer:
    """Trains a sentence-level SVM from ``texts`` and their ``toxic`` labels. Both classes must be present."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        self._sentences = sentences = Sentences.of(texts)
        self._vocabulary = sentences.vocabulary
        self._toxic = toxic
        self._lengths = np.diff(sentences.sentence_starts, append=len(sentences.words))
        self._text_of = parent_indices(sentences.per_text())
        self._original = self._find_originals()

    def fit(self, landmark_count: int, cost: float) -> TrainedSvm:
        """Select up to ``landmark_count`` landmarks and fit their weights with hinge loss penalty ``cost``."""
        sentences = self._sentences
        word_scores = self._suspicion()
        scores = np.maximum.reduceat(
            word_scores[sentences.words], sentences.sentence_starts
        )
        positives, top_word_ids = self._toxic_sentences(scores, word_scores)
        candidate_ids, counts = np.unique(top_word_ids, return_counts=True)
        order = np.argsort(-counts * word_scores[candidate_ids], kind="stable")
        landmark_ids = candidate_ids[
            order[: int(np.ceil(TOXIC_LANDMARK_SHARE * landmark_count))]
        ]

        clean_sentences = np.flatnonzero(~self._toxic[self._text_of])
        clean_words = np.flatnonzero(np.bincount(self._words_of(clean_sentences)))
        landmarks_per_round = (landmark_count - len(landmark_ids)) // ROUNDS
        negatives = clean_sentences[:1]
        for _ in range(ROUNDS):
            landmark_ids = _add_top_candidates(
                landmark_ids, clean_words, word_scores, landmarks_per_round
            )
            negatives = _add_top_candidates(
                negatives, clean_sentences, scores, CLEAN_SENTENCES_PER_ROUND
            )
            landmarks = LandmarkIndex(self._vocabulary.take(landmark_ids).to_pylist())
            weights = _fit_landmark_weights(
                landmarks, positives, self._spelt(negatives), cost
            )
            word_scores = landmarks.project(self._vocabulary, weights)
            scores = sentences.sums(word_scores)

        rng = Random(1)
        insults = self._vocabulary.take(
            rng.choices(candidate_ids, counts**2, k=OBFUSCATION_TRIALS)
        ).to_pylist()
        sampled_ids = np.array(rng.choices(clean_sentences, k=OBFUSCATION_TRIALS))
        obfuscated = [
            _obfuscate_word(insult, words, rng)
            for insult, words in zip(insults, self._spelt(sampled_ids))
        ]
        obfuscated_scores = scores[sampled_ids] + landmarks.project(
            pa.array(obfuscated), weights
        )
        max_sentences = int(sentences.per_text()[~self._toxic].max())
        return TrainedSvm(
            landmarks,
            weights,
            sentences.highest(scores),
            obfuscated_scores,
            max_sentences,
        )

    def _find_originals(self) -> np.ndarray:
        """Flag texts whose sentences are mostly new to their class. Near-duplicates would inflate rare word scores."""
        signatures = self._sentences.sums(
            np.random.default_rng(0).integers(1, 2**46, len(self._vocabulary))
        )
        _, first_indices = np.unique(
            np.where(self._toxic[self._text_of], signatures, -signatures),
            return_index=True,
        )
        new_word_counts = np.bincount(
            self._text_of[first_indices], self._lengths[first_indices], len(self._toxic)
        )
        return 2 * new_word_counts >= np.bincount(self._text_of, self._lengths)

    def _suspicion(self) -> np.ndarray:
        """Score each word by the smoothed toxic-to-clean log frequency ratio of the word and its subsequences.

        One toxic occurrence of each word is left out; otherwise any word seen once in a toxic text would score high.
        """
        vocab_size, text_ids = len(self._vocabulary), np.repeat(
            self._text_of, self._lengths
        )
        pairs = np.sort(
            (text_ids * vocab_size + self._sentences.words)[self._original[text_ids]]
        )
        text_ids, word_ids = np.divmod(pairs[run_starts(pairs)], vocab_size)
        doc_freqs = np.array(
            [
                np.bincount(
                    word_ids[self._toxic[text_ids] == label], minlength=vocab_size
                )
                for label in (True, False)
            ]
        )
        held_out = np.minimum(doc_freqs, [[1], [0]])
        priors = (
            _PRIOR_COUNT
            * (doc_freqs.sum(axis=1, keepdims=True) + 1)
            / (doc_freqs.sum() + 2)
        )

        def log_ratio(counts: np.ndarray) -> np.ndarray:
            return np.subtract(*np.log1p(counts / priors))

        def iter_hashed_features(
            vocab_ids: np.ndarray,
        ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            words = self._vocabulary.take(vocab_ids)
            for chunk in word_chunks(words):
                features = SubsequenceFeatures(words[chunk])
                buckets = features.keys.to_numpy() % _SUBSEQUENCE_HASH_BUCKETS
                yield vocab_ids[chunk][features.word], buckets[
                    features.feature
                ], features.weight

        bucket_freqs = np.zeros((2, _SUBSEQUENCE_HASH_BUCKETS))
        for word, bucket, weight in iter_hashed_features(np.arange(vocab_size)):
            for totals, counts in zip(bucket_freqs, doc_freqs):
                np.add.at(totals, bucket, counts[word] * weight)
        word_scores = log_ratio(doc_freqs - held_out)
        for word, bucket, weight in iter_hashed_features(np.arange(vocab_size)):
            np.add.at(
                word_scores,
                word,
                weight
                * log_ratio(bucket_freqs[:, bucket] - held_out[:, word] * weight),
            )
        return word_scores

    def _toxic_sentences(
        self, scores: np.ndarray, word_scores: np.ndarray
    ) -> tuple[list[list[str]], list[int]]:
        """Return the sentences labelled toxic and the id of the top-scoring word in each.

        Each sentence is augmented with a copy that obfuscates that word, making the SVM robust to inserted characters.
        """
        max_scores = self._sentences.highest(scores)
        median_score = np.median(max_scores[self._toxic])
        is_likely_toxic = self._toxic & (
            max_scores >= min(EXPLAINED_SHARE * median_score, median_score)
        )
        order = np.lexsort((-scores, self._text_of))
        rank = np.arange(len(order)) - self._sentences.text_starts[self._text_of]
        is_candidate = (
            scores[order] > SUSPECT_SHARE * np.abs(max_scores)[self._text_of]
        ) & self._original[self._text_of]
        sentence_ids = order[
            is_likely_toxic[self._text_of]
            & ((rank == 0) | (is_candidate & (rank < TOXIC_SENTENCES_PER_TEXT)))
        ]

        rng, examples, top_word_ids = Random(0), [], []
        for sentence_id, words in zip(sentence_ids, self._spelt(sentence_ids)):
            word_ids = self._words_of(sentence_id[None])
            top_idx = word_scores[word_ids].argmax()
            examples += [
                words,
                [
                    *words[:top_idx],
                    _obfuscate_word(words[top_idx], words, rng),
                    *words[top_idx + 1 :],
                ],
            ]
            top_word_ids.append(word_ids[top_idx])
        return examples, top_word_ids

    def _words_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        return self._sentences.words[
            concat_ranges(
                self._sentences.sentence_starts[sentence_ids],
                self._lengths[sentence_ids],
            )
        ]

    def _spelt(self, sentence_ids: np.ndarray) -> list[list[str]]:
        words = self._vocabulary.take(self._words_of(sentence_ids))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(self._lengths[sentence_ids]), words
        ).to_pylist()


def _obfuscate_word(word: str, sentence: list[str], rng: Random) -> str:
    """Insert a random character from ``sentence`` at a random position in ``word``."""
    position = rng.randint(0, len(word))
    return word[:position] + rng.choice("".join(sentence) or " ") + word[position:]


def _fit_landmark_weights(
    landmarks: LandmarkIndex,
    toxic: list[list[str]],
    clean: list[list[str]],
    cost: float,
) -> np.ndarray:
    """Fit the SVM on the sentences' Nystrom features and convert its coefficients to landmark kernel weights."""
    feature_map = nystrom_map(landmarks.kernel(pa.array(landmarks.words)))
    sentences = pa.array(toxic + clean)
    words = sentences.values.dictionary_encode()
    word_features = landmarks.project(words.dictionary, feature_map)
    sentence_word_ids = np.split(
        words.indices.to_numpy(), sentences.offsets.to_numpy()[1:-1]
    )
    features = np.array(
        [
            word_features[word_ids].sum(axis=0, dtype=float)
            for word_ids in sentence_word_ids
        ]
    )
    return (
        feature_map @ fit_svm(features, np.arange(len(sentences)) < len(toxic), cost)[0]
    )


def _add_top_candidates(
    selected: np.ndarray, candidates: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return ``selected`` plus the ``count`` highest-scoring ``candidates`` not already in it."""
    remaining = candidates[~np.isin(candidates, selected)]
    return np.concatenate(
        [selected, remaining[np.argsort(-scores[remaining], kind="stable")[:count]]]
    )
