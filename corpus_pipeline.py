"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the ``documents`` schema. ``run`` writes each result to Parquet before the next stage reads it, so losing an
executor never requires recomputing more than part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tipscope.llm import recipe
from tipscope.llm.frames import columns_except
from tipscope.llm.language import filter_identified_languages
from tipscope.llm.line_dedup import drop_common_lines
from tipscope.llm.packing import pack_documents
from tipscope.llm.queries import read_documents
from tipscope.llm.simhash import drop_near_duplicates
from tipscope.session import build_session
from tipscope.workspace import make_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify confidently."""
    return filter_identified_languages(docs, recipe.build_language_model(docs))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``. No documents are dropped."""
    metadata = struct(*columns_except(docs, "text")).alias("others")
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", metadata), recipe.COMMON_LINE_MIN_DOCUMENTS
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return cleaned_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the smallest id in each cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampling adds duplicate rows with the same id."""
    return recipe.build_source_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_documents(
        docs,
        recipe.resolve_tokenizer_path(recipe.TOKENIZER),
        recipe.END_ID,
        recipe.SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``.

    Each stage writes to ``<output>/<stage name>``. ``output`` is a new directory and defaults to a shared scratch path.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}", compression="zstd")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or with ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("folder", help="the data folder, which holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.folder, args.output)


if __name__ == "__main__":
    main()
