"""Operator configuration shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame

from tipscope.llm.language import LanguageModel, fit_language_model
from tipscope.llm.lattice import Vocabulary
from tipscope.llm.mixing import MixPlan, cycled_weights, mix_sources

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_ID = 2
SEQUENCE_TOKENS = 1024

COMMON_LINE_MIN_DOCUMENTS = 10
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOXICITY_THRESHOLD = 0.3

WEIGHT_CYCLE = (5, 2, 1)
MIX_SCALE = 1.5
MAX_REPEATS = 2

SHARDS = 16
NEIGHBOURS = 5


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(tokenizer_dir, name)


def build_language_model(
    labelled_docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Fit a language identification model on ``labelled_docs`` using the multilingual vocabulary."""
    return fit_language_model(
        labelled_docs,
        Vocabulary.from_rank_file(
            resolve_tokenizer_path(LANGUAGE_VOCABULARY, tokenizer_dir)
        ),
    )


def build_source_mix(docs: DataFrame) -> MixPlan:
    """Build a mix plan that weights the sources, in order, by cycling through ``WEIGHT_CYCLE``."""
    return mix_sources(docs, cycled_weights(docs, WEIGHT_CYCLE), MIX_SCALE, MAX_REPEATS)
