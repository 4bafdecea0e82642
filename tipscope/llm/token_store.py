"""Stores a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is sorted by ascending document id. It is range-partitioned by id into parts that tasks write
independently, and each part is split into segments of a few megabytes. A store is a directory of two Parquet tables,
so Spark can commit it on any file system and task retries leave no partial output.

``segments``  One row per segment. ``ids`` holds little-endian unsigned integers of ``id_bytes`` bytes.
              ``boundaries`` encodes the document offsets within ``ids``, and ``doc_ids`` encodes the document ids as
              deltas from ``first_doc_id``. This is the only per-document overhead: about two bytes in total.
``parts``     One row per part, with its offset in the global array. Written last, it marks the store as complete.
"""

import bisect
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tipscope.llm.elias_fano import EliasFano, encode_sequence
from tipscope.llm.frames import document_id, range_partition_id, valid_utf8_text
from tipscope.llm.ragged import to_binary_array, group_batches_by_key
from tipscope.llm.tokenizing import ID_TYPE, Encoder, make_encoder_factory

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "id_bytes": pa.int32(),
        "doc_ids": pa.binary(),
        "boundaries": pa.binary(),
        "ids": pa.binary(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are megabytes each, so the writer must check its buffer size after every row. Small row groups limit how
# many rows a reader loads at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the store to ``path``, which must not already exist.

    A null or empty text is stored as just ``end_id``. Rows with a null id sort first. Rows with duplicate ids are
    all stored, ordered by text hash, which also spreads hot keys across tasks. Other columns are ignored. Empty
    input produces an empty store.
    """
    texts = docs.select(
        document_id(key), valid_utf8_text(text).alias("text")
    ).withColumn("tie", xxhash64("text"))
    partitioned = texts.withColumn("part", range_partition_id(texts, "doc_id", "tie"))
    sorted_texts = partitioned.repartition("part").sortWithinPartitions(
        "part", "doc_id", "tie", "text"
    )
    encode_partition = partial(
        _build_segments,
        get_encoder=make_encoder_factory(docs.sparkSession, tokenizer_path, end_id),
    )
    sorted_texts.mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    ).write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/segments")

    token_counts = (
        _load_segment_table(docs.sparkSession, path)
        .groupBy("part")
        .agg(F.sum("tokens").alias("tokens"))
    )
    part_start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    token_counts.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its offset in the global array), ``n_tokens``, and ``ids``
    as little-endian unsigned 32-bit integers.

    ``between`` filters to an inclusive range of document ids. Only overlapping segments are read, and only the
    boundaries of documents in the range are decoded.
    """
    segments = _load_segment_table(spark, path)
    if between is not None:
        segments = segments.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )
    # Safe to broadcast: a store has at most 2 * frames.MAX_RANGES parts.
    parts = broadcast(
        spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")
    )
    decode_partition = partial(_decode_segments, between=between)
    return segments.join(parts, "part").mapInArrow(
        decode_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _load_segment_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _build_segments(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable[[], Encoder]
) -> Iterator[pa.RecordBatch]:
    for part, part_batches in group_batches_by_key(batches, "part"):
        tokens_written = 0
        for rows, token_ids, offsets in get_encoder().encode_batches(part_batches):
            doc_ids = rows["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            id_bytes = 2 if token_ids.max() < 2**16 else 4
            segment = {
                "part": part,
                "start_in_part": tokens_written,
                "tokens": len(token_ids),
                "first_doc_id": rows["doc_id"][0].as_py(),
                "last_doc_id": rows["doc_id"][-1].as_py(),
                "id_bytes": id_bytes,
                "doc_ids": encode_sequence(doc_ids - doc_ids[0]),
                "boundaries": encode_sequence(offsets),
                "ids": token_ids.astype(f"<u{id_bytes}").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([segment], _SEGMENT_SCHEMA)
            tokens_written += len(token_ids)


def _decode_segments(
    batches: Iterator[pa.RecordBatch], between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield _decode_segment(batch.slice(row_index, 1).to_pylist()[0], between)


def _decode_segment(segment: dict, between: tuple[int, int] | None) -> pa.RecordBatch:
    doc_id_deltas = EliasFano(segment["doc_ids"])
    first_doc_id = segment["first_doc_id"]
    start, end = 0, len(doc_id_deltas)
    if between is not None:
        start = bisect.bisect_left(doc_id_deltas, between[0] - first_doc_id)
        end = bisect.bisect_right(doc_id_deltas, between[1] - first_doc_id, lo=start)
    if first_doc_id is None:
        doc_ids = pa.nulls(end - start, pa.int64())
    else:
        doc_ids = (
            doc_id_deltas.take(np.arange(start, end)).view(np.int64) + first_doc_id
        )
    offsets = (
        EliasFano(segment["boundaries"]).take(np.arange(start, end + 1)).view(np.int64)
    )
    token_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
        offsets[0] : offsets[-1]
    ].astype(ID_TYPE)
    global_offsets = segment["part_start"] + segment["start_in_part"] + offsets[:-1]
    return pa.record_batch(
        [
            doc_ids,
            global_offsets,
            np.diff(offsets),
            to_binary_array(token_ids, offsets - offsets[0]),
        ],
        _DOCUMENT_SCHEMA,
    )
