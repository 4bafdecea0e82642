"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language has its own probabilities for the same public subword pieces, fitted by expectation maximization (EM).
A text's likelihood in a language is the sum over all segmentations of its words, computed by the forward algorithm.
Words are lowercased and prefixed with a space; ASCII digits and punctuation act only as separators. No piece spans
two words, so the sum factorizes over words and a worker scores each distinct word once. A run of hundreds of
letters is split into several words.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_distinct,
    inline,
    lit,
    struct,
)

from tipscope.llm.frames import (
    column,
    columns_except,
    document_id,
    sample_labelled_texts,
    require_positive,
    valid_utf8_text,
)
from tipscope.llm.lattice import Lattice, Vocabulary
from tipscope.llm.words import (
    CHUNK_BYTES,
    WordCache,
    strings_from_utf8,
    cache_per_worker,
    split_long_words,
    text_chunks,
    utf8_bytes,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Additive smoothing for piece counts, so no text has zero probability in any language.
PSEUDO_COUNT = 0.01
# EM stops when an iteration's relative improvement in log likelihood falls below this threshold.
TOLERANCE = 1e-3
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram ``log_probabilities``, with a row per piece of ``vocabulary`` and a column for each of ``languages``."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sample_documents: int = 2000,
    sample_bytes: int = 2 * 2**20,
    seed: int = 0,
    label: str = "lang",
    key: str = "doc_id",
    text: str = "text",
) -> LanguageModel:
    """Fit each language's unigram model in its own task, on a sample of its documents.

    Each sample has at most ``sample_documents`` whole texts and stops once it reaches ``sample_bytes``. Rows with a
    null label or id are ignored, and texts are deduplicated. Without labelled rows, the model has no languages.
    """
    require_positive(sample_documents=sample_documents, sample_bytes=sample_bytes)
    labels = docs.select(document_id(key), column(label).cast("string").alias("label"))
    if labels.agg(count_distinct("label")).first()[0] > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has over {MAX_LANGUAGES} values")
    texts = docs.select(document_id(key), valid_utf8_text(text).alias("text"))
    sample = sample_labelled_texts(texts, labels, sample_documents, sample_bytes, seed)

    def fit_language(group: pa.Table) -> pa.Table:
        fitted = _fit_pieces(group["text"].combine_chunks(), vocabulary)
        return pa.table({"label": group["label"][:1], "fitted": [fitted.tobytes()]})

    # An explicit partition count stops Spark from coalescing the small samples into one task.
    by_language = sample.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "label"
    ).groupBy("label")
    fits = sorted(
        by_language.applyInArrow(fit_language, "label string, fitted binary").collect()
    )
    log_probabilities = np.array(
        [np.frombuffer(fitted, np.float32) for _, fitted in fits]
    ).T.copy()
    return LanguageModel(
        vocabulary, [language for language, _ in fits], log_probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and ``lang_score``, from 0 to 1.

    The score is that language's softmax probability. Words in a text are far from independent, so log likelihoods
    are first divided by the square root of the word count. Ties go to the language that sorts first. Text that
    is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Existing columns with the output names are replaced, and only the text column is read.
    """
    get_predictor = cache_per_worker(docs.sparkSession, partial(_Predictor, model))

    @arrow_udf("lang_pred string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        return get_predictor()(texts)

    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("lang_score"))
    prediction = predict(valid_utf8_text(text)) if model.languages else unknown
    return docs.select(
        *columns_except(docs, "lang_pred", "lang_score"), inline(array(prediction))
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9, text: str = "text"
) -> DataFrame:
    """Return the unmodified rows whose text is in a known language with a score of at least ``min_score``."""
    predictions = identify_languages(
        docs.select(column(text).alias("text"), struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("lang_score") >= min_score)
    ).select("row.*")


class _Predictor:
    """Language predictor reused across batches within one worker."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._languages = len(model.languages)
        # Memory use scales with chunk size times the number of languages.
        self._chunk_bytes = min(4 * CHUNK_BYTES // self._languages, CHUNK_BYTES)
        self._memo = WordCache(self._score_words)

    def __call__(self, texts: pa.Array) -> pa.Array:
        logits = np.concatenate(
            [
                self._evidence(texts[chunk])
                for chunk in text_chunks(texts, self._chunk_bytes)
            ]
        )
        predictions = pa.array(self._model.languages).take(logits.argmax(axis=1))
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        fields = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, confidence, 0.0),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "lang_score"])

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        words = _split_words(texts)
        starts = words.offsets.to_numpy()[:-1]
        scores = self._memo(words.values).values.to_numpy().reshape(-1, self._languages)
        word_counts = np.add.reduceat(
            pc.binary_length(words.values).to_numpy() > 0, starts, dtype=np.int64
        )
        return (
            np.add.reduceat(scores, starts, dtype=np.float64)
            / np.sqrt(np.maximum(word_counts, 1))[:, None]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        normalized = _to_vocabulary_form(words)
        model = self._model
        scores = np.zeros((len(normalized.values), self._languages), np.float32)
        for chunk in text_chunks(normalized.values, self._chunk_bytes // 8):
            scores[chunk] = Lattice(
                normalized.values[chunk], model.vocabulary
            ).log_likelihoods(model.log_probabilities)
        word_scores = np.add.reduceat(scores, normalized.offsets.to_numpy()[:-1])
        return pa.FixedSizeListArray.from_arrays(word_scores.ravel(), self._languages)


def _fit_pieces(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Fit one language's piece log probabilities by EM, which converges as the likelihood is increasing and bounded."""
    words, counts = (
        pc.value_counts(_to_vocabulary_form(_split_words(texts).values).values)
        .sort(by="values")
        .flatten()
    )
    lattice = Lattice(words, vocabulary)
    weights = counts.to_numpy().astype(np.float64)
    expected_counts = np.zeros(len(vocabulary.pieces))
    log_likelihood = -np.inf
    while True:
        smoothed = expected_counts + PSEUDO_COUNT
        log_probabilities = np.log(smoothed / smoothed.sum()).astype(np.float32)
        prev_log_likelihood = log_likelihood
        expected_counts, log_likelihood = lattice.expected_counts(
            log_probabilities, weights
        )
        if log_likelihood - prev_log_likelihood <= TOLERANCE * abs(log_likelihood):
            return log_probabilities


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts into words. Every text yields at least one, since leading and trailing empty words are kept."""
    data, offsets = utf8_bytes(texts)
    return pc.ascii_split_whitespace(
        strings_from_utf8(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )


def _to_vocabulary_form(words: pa.Array) -> pa.LargeListArray:
    """Lowercase words, prefix a space and split them into bounded-length parts. Empty words stay empty (likelihood 1)."""
    prefixed = pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")
    return split_long_words(pc.if_else(pc.equal(words, ""), words, prefixed))
