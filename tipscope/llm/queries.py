"""Predefined queries that run each corpus operator on a full table in a data directory and return per-row results.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding) as ``<name>.parquet``. Text and token ids are returned as digests to keep results small.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, lower, lpad, sha2

from tipscope.llm import recipe
from tipscope.llm.frames import text_or_empty
from tipscope.llm.language import identify_languages
from tipscope.llm.line_dedup import drop_common_lines
from tipscope.llm.neighbours import build_index, search, filter_valid_vectors
from tipscope.llm.packing import pack_documents
from tipscope.llm.sharding import assign_shards, stored_size_bytes
from tipscope.llm.simhash import find_near_duplicate_groups
from tipscope.llm.token_store import read_token_store, write_token_store
from tipscope.llm.toxicity import fit_toxicity_model, score_toxicity
from tipscope.sources.dataset import get_table_path
from tipscope.workspace import make_scratch_path

FOLDS = 4
HELD_OUT_FOLD = 2
QUERY_STRIDE = 50


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(get_table_path(folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents, ordered by id, to 16 shards of roughly equal byte size."""
    checksum = crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    doc_sizes_df = read_documents(spark, folder).select(
        "doc_id", stored_size_bytes().alias("size"), checksum
    )
    sharded_df = assign_shards(
        doc_sizes_df.withColumn("law", lit("bytes")), recipe.SHARDS, col("size")
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by cosine similarity."""
    vectors_df = filter_valid_vectors(
        spark.read.parquet(get_table_path(folder, "embeddings"))
    )
    return search(
        build_index(vectors_df),
        vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0),
        recipe.NEIGHBOURS,
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to a token store at ``output``, then read it back and summarize each document."""
    output = output or make_scratch_path(spark, "token-store")
    tokenizer_path = recipe.resolve_tokenizer_path(recipe.TOKENIZER, tokenizers)
    write_token_store(
        read_documents(spark, folder), output, tokenizer_path, recipe.END_ID
    )
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all lines that occur in ten or more documents."""
    cleaned_df = drop_common_lines(
        read_documents(spark, folder).select("doc_id", "text"),
        recipe.COMMON_LINE_MIN_DOCUMENTS,
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the position of each piece."""
    tokenizer_path = recipe.resolve_tokenizer_path(recipe.TOKENIZER, tokenizers)
    pieces_df = pack_documents(
        read_documents(spark, folder),
        tokenizer_path,
        recipe.END_ID,
        recipe.SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the mix samples from each document, along with its source's size and target."""
    mix = recipe.build_source_mix(read_documents(spark, folder))
    joined_df = mix.selection.join(
        broadcast(mix.quotas), col("sources")[0].eqNullSafe(col("source"))
    )
    return joined_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a toxicity model on the labels of three folds and score the documents in all four."""
    docs = read_documents(spark, folder)
    model = fit_toxicity_model(
        docs,
        spark.read.parquet(get_table_path(folder, "labels")).filter(~_is_held_out()),
    )
    scored_df = score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), col("toxicity").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_documents(spark, folder), recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Train a language classifier on three folds and predict the language of the documents in all four."""
    docs = read_documents(spark, folder)
    predictions_df = identify_languages(
        docs, recipe.build_language_model(docs.filter(~_is_held_out()), tokenizers)
    )
    return predictions_df.select(
        "doc_id", _is_held_out(), "lang_pred", col("lang_score").alias("score")
    )


def _is_held_out() -> Column:
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD
    ).alias("held_out")
