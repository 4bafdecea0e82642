"""Pack documents into training sequences using bounded-space online best fit (Csirik and Johnson, 2001).

Documents are hashed into buckets ("lanes") of a fixed expected size. Each lane is packed independently, in an order
determined by its rows, so the result is deterministic across clusters, partitionings and task retries.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tipscope.llm.frames import (
    document_id,
    require_positive,
    get_shuffle_partitions,
    valid_utf8_text,
)
from tipscope.llm.ragged import (
    to_binary_array,
    group_batches_by_key,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tipscope.llm.tokenizing import make_encoder_factory

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "copy": pa.int32(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class OpenBins:
    """Best-fit packer with at most ``max_open`` open bins. Bit ``n`` of the bitset marks a bin with ``n`` free slots."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._bitset = 0
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin, or to a new bin if none fits. Return the bin id and offset."""
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            free_slots, bin_id = self._capacity, self._started
            self._started += 1
        if free_slots > length:
            if self._open == self._max_open:
                self._take(_lowest_set_bit(self._bitset))
            self._keep(bin_id, free_slots - length)
        return bin_id, self._capacity - free_slots

    def _keep(self, bin_id: int, free_slots: int) -> None:
        self._by_free[free_slots].append(bin_id)
        self._bitset |= 1 << free_slots
        self._open += 1

    def _take(self, free_slots: int) -> int:
        bin_id = self._by_free[free_slots].pop()
        if not self._by_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self._open -= 1
        return bin_id


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    max_open: int = 512,
    lane_documents: int = 4096,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, and every piece but the first is full-length. Each lane keeps
    up to ``max_open`` sequences open and closes the fullest when it needs another. Returns one row per piece:
    ``doc_id``, ``copy``, ``piece``, its ``start`` in the document, its ``length``, its ``sequence_id``, its
    ``offset`` in that sequence, and its token ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``. Rows with duplicate or null ids are all packed; ``copy`` numbers
    the duplicates from 0. Best-fit ties go to the most recently used sequence. Other columns are ignored, and
    empty input gives empty output.
    """
    require_positive(
        capacity=capacity, max_open=max_open, lane_documents=lane_documents
    )
    num_lanes = max(-(-docs.count() // lane_documents), 1)
    doc_hash = xxhash64(lit(seed), coalesce("doc_id", xxhash64("text")))
    texts_df = docs.select(
        document_id(key), valid_utf8_text(text).alias("text")
    ).withColumn("draw", doc_hash)
    # Assign lanes to partitions round-robin. Hash partitioning would give some tasks several lanes and others none.
    bucketed_df = texts_df.withColumn("lane", pmod("draw", lit(num_lanes)).cast("int"))
    partitioned_df = bucketed_df.repartitionById(
        min(num_lanes, get_shuffle_partitions(docs.sparkSession)), "lane"
    )
    copy_index = (
        row_number().over(Window.partitionBy("lane", "draw").orderBy("text")) - 1
    )
    # Sort duplicates after all first copies, so copies of a document rarely share a sequence.
    sorted_df = partitioned_df.withColumn("copy", copy_index).sortWithinPartitions(
        "lane", "copy", "draw"
    )
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_file, end_id)

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane, lane_batches in group_batches_by_key(batches, "lane"):
            bins = OpenBins(capacity, max_open)
            for batch, token_ids, token_offsets in get_encoder().encode_batches(
                lane_batches
            ):
                doc_indices, piece_indices, starts, lengths = _split_into_pieces(
                    np.diff(token_offsets), capacity
                )
                bin_ids, bin_offsets = np.array(
                    [bins.place(length) for length in lengths.tolist()]
                ).T
                doc_cols = [
                    batch["doc_id"].take(doc_indices),
                    batch["copy"].take(doc_indices),
                    piece_indices,
                    starts,
                    lengths,
                ]
                sequence_cols = [
                    bin_ids * num_lanes + lane,
                    bin_offsets,
                    to_binary_array(token_ids, lengths_to_offsets(lengths)),
                ]
                yield pa.record_batch(doc_cols + sequence_cols, _PIECE_SCHEMA)

    return sorted_df.mapInArrow(pack_lanes, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence, with its ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start offset and length of each piece."""
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, piece_indices.astype(np.int32), starts, ends - starts


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
