"""Sentence-level SVM toxicity classifier with a subsequence string kernel and a Nystrom approximation.

The kernel between two sentences is the sum of the subsequence kernels of their distinct words, so insults still match
when they are inflected, spaced out or have characters inserted. Landmarks are single words, so a sentence's margin is
a sum over its words and a worker scores each distinct word once. A text is scored by its most toxic sentence.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tipscope.llm.frames import (
    column,
    columns_except,
    document_id,
    sample_labelled_texts,
    require_positive,
    valid_utf8_text,
)
from tipscope.llm.sentences import Sentences
from tipscope.llm.string_kernel import LandmarkIndex
from tipscope.llm.svm import fit_platt_scaling, sigmoid
from tipscope.llm.toxicity_training import TrainedSvm, SentenceTrainer
from tipscope.llm.words import WordCache, cache_per_worker, text_chunks

# Prior odds that a text is toxic, as (toxic, clean) pseudo-counts.
_PRIOR_ODDS = (1, 4)


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated model: sentence log odds are ``intercept`` plus the word-landmark kernels weighted by ``weights``.

    Calibration covers texts of up to ``most_sentences`` sentences. A text ten times that long has ten times as many
    chances of a false positive, so its odds are a tenth of those of its highest-scoring sentence.
    """

    landmarks: LandmarkIndex
    weights: np.ndarray
    intercept: float
    most_sentences: float = np.inf

    def word_log_odds(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to a sentence's log odds."""
        return pa.array(self.landmarks.project(words, self.weights))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    landmarks: int = 256,
    cost: float = 3.0,
    disguised_share: float = 0.1,
    sample_documents: int = 2000,
    sample_bytes: int = 4 * 2**20,
    seed: int = 0,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of the texts that ``labels`` marks as clean (0) or toxic (nonzero).

    Each class is sampled up to ``sample_documents`` whole texts, stopping once it reaches ``sample_bytes``.
    Probabilities are calibrated to the class distribution of all labels, assuming ``disguised_share`` of the toxic
    texts contain just one insult, obfuscated by an inserted character. A larger share improves recall on those but
    adds false positives. Null ids and labels are ignored, and texts are deduplicated. If either class has no
    texts, the model predicts a constant score.
    """
    if not 0 <= disguised_share <= 1:
        raise ValueError(f"disguised_share must be from 0 to 1, not {disguised_share}")
    require_positive(
        landmarks=landmarks,
        cost=cost,
        sample_documents=sample_documents,
        sample_bytes=sample_bytes,
    )
    labels = labels.select(
        document_id(key), (column(label).cast("double") != 0).alias("label")
    ).dropna()
    texts = docs.select(document_id(key), valid_utf8_text(text).alias("text"))
    class_sizes = {False: 0, True: 0} | dict(labels.groupBy("label").count().collect())
    sample = sample_labelled_texts(
        texts, labels, sample_documents, sample_bytes, seed
    ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("text", "ascending")])
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        odds = (class_sizes[True] + _PRIOR_ODDS[0]) / (
            class_sizes[False] + _PRIOR_ODDS[1]
        )
        return ToxicityModel(LandmarkIndex([]), np.zeros(0), float(np.log(odds)))

    svm = SentenceTrainer(sample["text"].combine_chunks(), is_toxic).fit(
        landmarks, cost
    )
    return _calibrate(svm, is_toxic, class_sizes, disguised_share)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with the probability that each row's full text is toxic.

    A null or empty text is scored as an empty sentence. Identical texts get identical scores. An existing
    ``toxicity`` column is replaced, and only the text column is read.
    """
    get_word_cache = cache_per_worker(
        docs.sparkSession, partial(WordCache, model.word_log_odds)
    )

    def score_texts(texts: pa.Array) -> np.ndarray:
        sentences = Sentences.of(texts)
        max_scores = sentences.highest(
            sentences.sums(get_word_cache()(sentences.vocabulary).to_numpy())
        )
        return max_scores - np.log(
            np.maximum(sentences.per_text() / model.most_sentences, 1)
        )

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        log_odds = np.concatenate(
            [score_texts(texts[chunk]) for chunk in text_chunks(texts)]
        )
        return pa.array(sigmoid(log_odds + model.intercept))

    return docs.select(
        *columns_except(docs, "toxicity"),
        toxicity_udf(valid_utf8_text(text)).alias("toxicity"),
    )


def _calibrate(
    svm: TrainedSvm,
    is_toxic: np.ndarray,
    class_sizes: dict[bool, int],
    disguised_share: float,
) -> ToxicityModel:
    """Apply Platt scaling, weighting clean, toxic and obfuscated examples by the number of texts they represent."""
    scores = [svm.text_sums[~is_toxic], svm.text_sums[is_toxic], svm.disguise_sums]
    counts = list(map(len, scores))
    totals = np.array(
        [
            class_sizes[False],
            (1 - disguised_share) * class_sizes[True],
            disguised_share * class_sizes[True],
        ]
    )
    weights = np.repeat(totals / counts, counts)
    is_positive = np.repeat([False, True, True], counts)
    slope, intercept = fit_platt_scaling(
        np.concatenate(scores), is_positive, weights / weights.mean()
    )
    return ToxicityModel(
        svm.landmarks, slope * svm.weights, intercept, svm.most_sentences
    )
