"""Near-duplicate detection using 64-bit SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // segments`` bits in at least one segment.
Each segment's distinct values are therefore indexed, each value probes the index within its small Hamming ball, and
candidates that share a bucket are compared on all bits. Identical fingerprints are deduplicated first. Oversized
buckets are split repeatedly without losing matches, and tasks emit a spanning forest instead of all matching pairs.
"""

import itertools
import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    lit,
    map_from_arrays,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from tipscope.llm.components import connected_components, local_star_edges
from tipscope.llm.frames import (
    bigint_array_literal,
    document_id,
    require_positive,
    salted_join,
    stored,
    text_or_empty,
)
from tipscope.llm.ragged import (
    chunks,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tipscope.workspace import materialize

BITS = 64
HASH_SEED = 42
# Buckets with more fingerprints than this are split.
BUCKET_SIZE = 1024
_SHINGLES_PER_BATCH = 2**16
_PAIRS_PER_BATCH = 2**19


def simhash(text: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of the ``text`` column as a signed bigint.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is 1 if it is set in the XXH64 hash of more
    than half the shingles, counting duplicates. A text with fewer than ``shingle_words`` words is a single shingle.
    Null or blank text has fingerprint 0.
    """
    require_positive(shingle_words=shingle_words)

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(raw_text.as_py(), shingle_words) for raw_text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    segments: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Label each (doc_id, fingerprint) row with ``component_id``, the smallest id in its connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. ``segments`` and ``bucket_size`` affect
    only performance.

    A row with a null id adds no edges. It takes the component of an identical fingerprint, or null if there is none.
    """
    require_positive(segments=segments, bucket_size=bucket_size)
    if not 0 <= max_distance < BITS or segments > BITS:
        raise ValueError(
            f"The distance and the number of segments must fit a fingerprint of {BITS} bits"
        )
    doc_fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    masks = _split_bits_into_masks(range(BITS), segments)
    buckets = _split_oversized_buckets(
        _probe_segment_buckets(nodes, masks, max_distance // segments),
        max_distance,
        bucket_size,
    )
    edges = buckets.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        "node bigint, root bigint",
    )
    labels = nodes.join(
        connected_components(edges).hint("shuffle_hash"), "node", "left"
    )
    components = labels.select(
        "fingerprint", coalesce("root", "node").alias("component_id")
    )
    clustered = salted_join(
        doc_fingerprints, components, ["fingerprint"], spread_by="doc_id", how="left"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each input row; see ``simhash`` and ``cluster_fingerprints``.

    Null and empty texts have fingerprint 0 and are clustered like any other. Duplicate input rows produce duplicate
    output rows, and groups with the same minimum id are merged. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    fingerprints = docs.select(
        document_id(key), simhash(text, shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id cannot represent a
    group and are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance, key, text)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    canonical_docs = docs.select(document_id(key), struct("*").alias("row")).join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(col("row")[text].desc())
    )
    return (
        canonical_docs.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (
        itertools.islice(words, offset, None)
        for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _probe_segment_buckets(
    nodes: DataFrame, masks: Sequence[int], radius: int
) -> DataFrame:
    """Assign each fingerprint to the buckets within its segments' Hamming balls where it has a candidate match.

    A bucket is keyed by ``mask`` and the masked bits, ``bucket``. Each distinct value enumerates its Hamming ball
    once and probes only smaller values, since a pair needs to be compared only once.
    """
    entries = nodes.withColumn("mask", explode(bigint_array_literal(masks)))
    entries = entries.withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    value_counts = materialize(
        entries.groupBy("mask", "value").agg(F.count("*").alias("residents"))
    )

    flip_masks = _lookup_by_mask({mask: _hamming_ball(mask, radius) for mask in masks})
    probes = value_counts.select("mask", "value", explode(flip_masks).alias("flip"))
    probes = probes.select(
        "mask", "value", col("value").bitwiseXOR(col("flip")).alias("bucket")
    )
    nonempty_buckets = value_counts.select(
        "mask", col("value").alias("bucket"), "residents"
    )
    probe_hits = probes.filter(col("bucket") < col("value"))
    probe_hits = probe_hits.join(
        nonempty_buckets.hint("shuffle_hash"), ["mask", "bucket"], "left_semi"
    )

    # A probe hit assigns both the probing value and the bucket's own value to the bucket. A value shared by
    # multiple fingerprints is also assigned to its own bucket.
    assignments = probe_hits.select(
        "mask", explode(array("value", "bucket")).alias("value"), "bucket"
    )
    collisions = nonempty_buckets.filter(col("residents") > 1).select(
        "mask", col("bucket").alias("value"), "bucket"
    )
    assignments = (
        assignments.unionByName(collisions)
        .groupBy("mask", "value")
        .agg(collect_set("bucket").alias("buckets"))
    )
    candidates = salted_join(entries, assignments, ["mask", "value"], spread_by="node")
    return candidates.select(
        "mask", explode("buckets").alias("bucket"), "fingerprint", "node"
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Split oversized buckets and return one row per bucket with its ``members``, probes (``visitor``) sorted last.

    An oversized bucket's unmasked bits are divided into ``max_distance + 1`` groups. Matching fingerprints must
    agree on at least one whole group, so creating sub-buckets keyed on each group preserves every match.
    """
    bucket_keys, finalized = ["mask", "bucket"], []
    while True:
        entries = stored(entries, "buckets")
        is_splittable = BITS - bit_count("mask") > max_distance
        oversized = materialize(
            entries.groupBy(*bucket_keys)
            .count()
            .filter((col("count") > bucket_size) & is_splittable)
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        entries = salted_join(
            entries, oversized, bucket_keys, spread_by="node", how="left"
        )
        finalized.append(entries.filter(col("count").isNull()).drop("count"))
        group_masks = _lookup_by_mask(
            {
                mask: _split_bits_into_masks(_mask_to_bits(~mask), max_distance + 1)
                for mask in masks
            }
        )
        entries = entries.filter(col("count").isNotNull()).withColumn(
            "group", explode(group_masks)
        )
        entries = entries.select(
            col("mask").bitwiseOR(col("group")).alias("mask"),
            col("bucket")
            .bitwiseOR(col("fingerprint").bitwiseAND(col("group")))
            .alias("bucket"),
            "fingerprint",
            "node",
        )
    is_probe = col("fingerprint").bitwiseAND(col("mask")) != col("bucket")
    members = sort_array(
        collect_list(struct(is_probe.alias("visitor"), "fingerprint", "node"))
    )
    return (
        reduce(DataFrame.unionByName, finalized, entries)
        .groupBy(*bucket_keys)
        .agg(members.alias("members"))
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each non-probe bucket member with all later members, and yield a spanning forest of the matches."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        is_probe, fingerprints, nodes = (
            field.to_numpy(False) for field in batch["members"].flatten().flatten()
        )
        indices = np.arange(len(nodes))
        pair_counts = np.where(
            is_probe, 0, np.repeat(lengths_to_offsets(sizes)[1:], sizes) - indices - 1
        )
        for chunk in chunks(pair_counts, _PAIRS_PER_BATCH):
            left = chunk.start + parent_indices(pair_counts[chunk])
            right = concat_ranges(indices[chunk] + 1, pair_counts[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            yield pa.record_batch(
                list(local_star_edges(nodes[left[is_match]], nodes[right[is_match]])),
                ["node", "root"],
            )


def _lookup_by_mask(values_by_mask: dict[int, list[int]]) -> Column:
    """Return an array column that looks up each row's ``mask`` in ``values_by_mask``."""
    value_arrays = from_json(
        lit(json.dumps(list(values_by_mask.values()))), "array<array<bigint>>"
    )
    return map_from_arrays(bigint_array_literal(list(values_by_mask)), value_arrays)[
        col("mask")
    ]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return every XOR mask that flips between 1 and ``radius`` of the bits in ``mask``."""
    return [
        _bits_to_mask(bits)
        for count in range(1, radius + 1)
        for bits in itertools.combinations(_mask_to_bits(mask), count)
    ]


def _split_bits_into_masks(bits: Sequence[int], num_groups: int) -> list[int]:
    return [
        _bits_to_mask(group.tolist())
        for group in np.array_split(np.array(bits), num_groups)
    ]


def _mask_to_bits(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if mask >> bit & 1]


def _bits_to_mask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
