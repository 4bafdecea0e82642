"""Approximate nearest neighbour search by cosine similarity, using inverted lists (IVF) and adaptive dimension scans.

Centroids are fitted on a bounded sample, and each vector is assigned to the list of its nearest centroid. The lists
are concatenated and split into equal-sized segments, so large lists are spread across tasks. A query is routed only
to the segments that overlap its probed lists. Each task holds one segment in memory and streams its queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    avg,
    col,
    desc,
    exists,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from tipscope.functions.numbers import deterministic_uniform
from tipscope.llm.adaptive_scan import TopKNeighbours, Vectors, l2_normalize
from tipscope.llm.frames import (
    bigint_array_literal,
    column,
    is_sample_candidate,
    require_positive,
    get_shuffle_partitions,
)
from tipscope.llm.ragged import (
    group_batches_by_key,
    lengths_to_offsets,
    iter_runs,
    concat_ranges,
)
from tipscope.sources.stores import create_empty_df
from tipscope.workspace import materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_KMEANS_ROUNDS = 12
# Minimum number of training samples per list, which caps the number of lists.
_SAMPLES_PER_LIST = 32
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
_QUERIES_PER_BATCH = 512
# Maximum number of vector components a task holds in memory, at 12 bytes each.
SEGMENT_VALUES = 2**23


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: ``rows`` of (vec_id, vector, list) and the small in-memory model used to search them."""

    rows: DataFrame
    centroids: np.ndarray
    list_sizes: np.ndarray
    rotation: np.ndarray
    probes: int


def filter_valid_vectors(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector) for rows with a non-null id and a non-zero vector of finite values."""
    vectors_df = df.select(
        column(key).cast("bigint").alias("vec_id"), column(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return vectors_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def build_index(
    vectors_df: DataFrame,
    recall: float = 0.98,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> VectorIndex:
    """Index the output of ``filter_valid_vectors``, keeping only vectors of the most common dimensionality.

    Other vectors are excluded because they are not comparable. Centroids are fitted on at most ``sample_rows``
    vectors. Part of the sample is held out to calibrate how many lists must be probed to reach the target
    ``recall``, measured against exact neighbours in the sample.
    """
    require_positive(recall=recall, sample_rows=sample_rows)
    length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    dimensions, count = length_counts_df.orderBy(desc("count"), "length").first() or (
        0,
        0,
    )
    if not count:
        return VectorIndex(
            vectors_df.withColumn("list", lit(0)),
            np.zeros((0, 0)),
            np.zeros(0, int),
            np.eye(0),
            0,
        )
    vectors_df = vectors_df.filter(size("vector") == dimensions)
    sample = l2_normalize(_sample_vectors(vectors_df, sample_rows, count, seed))

    rng = np.random.default_rng(seed)
    held_out, training = np.split(sample, [min(_CALIBRATION_QUERIES, len(sample) // 2)])
    centroids = _spherical_kmeans(
        training,
        max(min(math.isqrt(count), len(training) // _SAMPLES_PER_LIST), 1),
        rng,
    )
    rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))

    @arrow_udf("int")
    def find_nearest_centroid(batch: pa.Array) -> pa.Array:
        return pa.array(
            (_to_scaled_matrix(batch) @ centroids.T).argmax(axis=1), pa.int32()
        )

    assigned_df = materialize(
        vectors_df.withColumn("list", find_nearest_centroid("vector"))
    )
    list_ids, sizes = zip(*assigned_df.groupBy("list").count().collect())
    list_sizes = np.bincount(list_ids, sizes, len(centroids)).astype(np.int64)
    return VectorIndex(
        assigned_df,
        centroids,
        list_sizes,
        rotation,
        _calibrate_probe_count(held_out, training, centroids, recall),
    )


def search(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int,
    probes: int | None = None,
    epsilon: float = 2.1,
    block_width: int = 16,
    segment_rows: int | None = None,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as (query_id, rank, vec_id, score).

    ``queries_df`` should come from ``filter_valid_vectors``. The score is the double-precision cosine similarity
    of the original vectors, with ties broken by the smaller id. A query never matches its own id, and has no
    results if its dimensionality differs from the index's. Duplicate rows are separate candidates, and queries
    with the same id share one result list. An empty index or query set gives empty output.
    A larger ``epsilon`` prunes fewer candidates; ``probes`` overrides the index's probe count.
    """
    require_positive(k=k, epsilon=epsilon, block_width=block_width)
    spark = queries_df.sparkSession
    offsets = lengths_to_offsets(index.list_sizes)
    if not offsets[-1]:
        return create_empty_df(spark, _RESULT_SCHEMA)
    num_segments = math.ceil(
        offsets[-1]
        / (segment_rows or _rows_per_segment(offsets[-1], len(index.rotation)))
    )
    segment_size = math.ceil(offsets[-1] / num_segments)
    searcher = _IndexSearcher(
        index.centroids,
        index.rotation,
        offsets,
        segment_size,
        probes or index.probes,
        k,
        epsilon,
        block_width,
    )

    start, end = (
        bigint_array_literal(offsets.tolist())[col("list") + step] for step in (0, 1)
    )
    position = start + pmod(xxhash64("vec_id"), end - start)
    candidates_df = index.rows.withColumn("segment", floor(position / segment_size))
    queries_df = queries_df.filter(size("vector") == len(index.rotation)).distinct()
    routed_df = queries_df.mapInArrow(
        searcher.route,
        queries_df.withColumn("segment", lit(None).cast("bigint")).schema,
    )
    # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for compute cost here.
    results_df = (
        candidates_df.unionByName(routed_df, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(spark), "segment")
        .sortWithinPartitions("segment", asc_nulls_last("list"), "vec_id")
        .mapInArrow(searcher.scan, "query_id bigint, vec_id bigint, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(
    index: VectorIndex, queries_df: DataFrame, results_df: DataFrame, k: int
) -> float:
    """Compute recall@k of ``results_df`` against an exact search that scans every list without pruning."""
    exact_df = search(
        index, queries_df, k, probes=len(index.centroids), epsilon=math.inf
    ).select("query_id", "vec_id")
    hit = col("rank").isNotNull().cast("double")
    (recall,) = (
        exact_df.join(results_df, ["query_id", "vec_id"], "left").agg(avg(hit)).first()
    )
    return 1.0 if recall is None else recall


@dataclass(frozen=True)
class _IndexSearcher:
    """Executor-side routing and scanning for one search. List ``n`` starts at position ``offsets[n]``."""

    centroids: np.ndarray
    rotation: np.ndarray
    offsets: np.ndarray
    segment_rows: int
    probes: int
    k: int
    epsilon: float
    block_width: int

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each query once per ``segment`` that overlaps any of its probed lists."""
        for batch in _split_batches(batches):
            for query_index, probe_mask in enumerate(self._probed(batch)):
                first_segments = self.offsets[:-1][probe_mask] // self.segment_rows
                last_segments = (self.offsets[1:][probe_mask] - 1) // self.segment_rows
                segments = np.unique(
                    concat_ranges(first_segments, last_segments - first_segments + 1)
                )
                yield batch.take(np.full(len(segments), query_index)).append_column(
                    "segment", pa.array(segments)
                )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k per segment. A segment's vectors must be sorted by list and precede its queries."""
        for _, segment_batches in group_batches_by_key(batches, "segment"):
            inverted_lists = []
            for batch in _split_batches(segment_batches):
                candidates, queries = batch.filter(
                    batch["list"].is_valid()
                ), batch.filter(batch["list"].is_null())
                list_ids = candidates["list"].to_numpy()
                inverted_lists += [
                    (list_ids[run.start], self._rotated(candidates[run]))
                    for run in iter_runs(list_ids)
                ]
                if len(queries):
                    probe_mask = self._probed(queries)
                    top_k = TopKNeighbours(self._rotated(queries), self.k, self.epsilon)
                    for list_id, vectors in inverted_lists:
                        top_k.scan(np.flatnonzero(probe_mask[:, list_id]), vectors)
                    yield pa.record_batch(
                        top_k.results(), ["query_id", "vec_id", "score"]
                    )

    def _probed(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-list mask of the ``probes`` nearest lists, plus any needed to cover ``k`` other rows."""
        ranks = _rank_centroids(_to_scaled_matrix(queries["vector"]), self.centroids)
        sizes = np.diff(self.offsets)
        sizes_by_rank = sizes[ranks.argsort(axis=1)]
        rows_before = np.take_along_axis(
            sizes_by_rank.cumsum(axis=1) - sizes_by_rank, ranks, axis=1
        )
        return ((ranks < self.probes) | (rows_before <= self.k)) & (sizes > 0)

    def _rotated(self, batch: pa.RecordBatch) -> Vectors:
        return Vectors.rotate(
            batch["vec_id"].to_numpy(),
            _to_scaled_matrix(batch["vector"]),
            self.rotation,
            self.block_width,
        )


def _sample_vectors(
    vectors_df: DataFrame, sample_rows: int, total_rows: int, seed: int
) -> np.ndarray:
    sample_key = deterministic_uniform(seed, "vec_id", "vector")
    sample = (
        vectors_df.filter(is_sample_candidate(sample_key, sample_rows, total_rows))
        .orderBy(sample_key)
        .limit(sample_rows)
        .toArrow()
    )
    # Duplicate rows share a sample key, so a table of mostly duplicates may produce an empty sample.
    return _to_scaled_matrix(
        (sample if len(sample) else vectors_df.orderBy(sample_key).limit(1).toArrow())[
            "vector"
        ].combine_chunks()
    )


def _rows_per_segment(total_rows: int, dimensions: int) -> int:
    """Choose a segment size that balances query replication against parallelism, capped by task memory."""
    return max(min(16 * math.isqrt(total_rows), SEGMENT_VALUES // dimensions), 1)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to a matrix, scaling each row by a power of two so squaring cannot overflow. Cosines are unchanged."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _QUERIES_PER_BATCH)
            for start in range(0, len(batch), _QUERIES_PER_BATCH)
        )


def _spherical_kmeans(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit the centroids. A few iterations suffice, since they only route queries and recall is calibrated later."""
    unique_vectors = np.unique(sample, axis=0)
    centroids = rng.permutation(unique_vectors)[:num_clusters]
    for _ in range(_KMEANS_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unique_vectors @ centroids.T).argmax(axis=1), unique_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def _rank_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(-vectors @ centroids.T, axis=1, kind="stable").argsort(axis=1)


def _calibrate_probe_count(
    held_out: np.ndarray, sample: np.ndarray, centroids: np.ndarray, recall: float
) -> int:
    if len(centroids) == 1:
        return 1
    neighbours = np.argsort(-held_out @ sample.T, axis=1)[:, :_CALIBRATION_NEIGHBOURS]
    neighbour_list_ids = (sample @ centroids.T).argmax(axis=1)[neighbours]
    ranks = np.take_along_axis(
        _rank_centroids(held_out, centroids), neighbour_list_ids, axis=1
    )
    return int(np.quantile(ranks, min(recall, 1), method="higher")) + 1
