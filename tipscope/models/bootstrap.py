"""Bootstrap estimate of how likely each zone is to rank in the top k.

Sampling a zone's n trips with replacement is one multinomial draw over its distinct tip percentages. For
a high-volume zone these are split into chunks: the n draws are first allocated across the chunks, and then
each chunk is sampled independently. This is an exact bootstrap whose cost does not grow with n.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    least,
    pandas_udf,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tipscope.functions.numbers import fill_null
from tipscope.operators.cumulative import value_counts, weighted_mean
from tipscope.operators.joins import join_lookup
from tipscope.operators.ranking import DEFAULT_TOP_K
from tipscope.operators.sampling import DEFAULT_SEED
from tipscope.schema import AVG_PCT, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# Resampled means that agree to this many decimals are ties: they differ only by summation order.
TIE_DECIMALS = 9


def bootstrap_top_k_shares(
    trips: DataFrame,
    k: int = DEFAULT_TOP_K,
    resamples: int = 200,
    seed: int = DEFAULT_SEED,
    chunk_values: int = 4096,
) -> DataFrame:
    """Return each zone's trip count, mean and ``top_share``, the fraction of resamples ranking it in the top ``k``.

    Expects trips with a finite tip percentage. A share's standard error is at most ``0.5 / sqrt(resamples)``.
    """
    counts = value_counts(trips, [ZONE_ID])
    # Cap at the square root so that a zone's list of chunks is no longer than a single chunk.
    chunk_count = ceil(least(count("*") / chunk_values, sqrt(count("*"))))
    zone_stats = materialize(
        counts.groupBy(ZONE_ID).agg(
            F.sum(TRIPS).alias(TRIPS),
            weighted_mean().alias(AVG_PCT),
            chunk_count.alias("chunks"),
        )
    )
    chunks = _build_chunks(counts, zone_stats)
    resample_udf = _make_resampler(resamples, seed % 2**64)
    contributions = resample_udf(
        ZONE_ID, "place", "sizes", f"values.{TIP_PCT}", f"values.{TRIPS}"
    )

    rank_window = Window.partitionBy("resample").orderBy(desc("mean"), ZONE_ID)
    top_k_counts = (
        chunks.select(
            ZONE_ID, posexplode_outer(contributions).alias("resample", "part")
        )
        .groupBy("resample", ZONE_ID)
        .agg(F.round(F.sum("part"), TIE_DECIMALS).alias("mean"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .groupBy(ZONE_ID)
        .count()
    )
    return zone_stats.join(top_k_counts, ZONE_ID, "left").select(
        ZONE_ID, TRIPS, AVG_PCT, (fill_null("count", 0) / resamples).alias("top_share")
    )


def _build_chunks(counts: DataFrame, zone_stats: DataFrame) -> DataFrame:
    """Return one row per chunk: its ``values``, the ``sizes`` of all chunks in its zone, and its index ``place``."""
    by_chunk = join_lookup(
        counts, zone_stats.select(ZONE_ID, "chunks"), [ZONE_ID]
    ).groupBy(ZONE_ID, pmod(xxhash64(TIP_PCT), col("chunks")).alias("chunk"))
    chunk_contents = by_chunk.agg(
        sort_array(collect_list(struct(TIP_PCT, TRIPS))).alias("values")
    )
    chunk_metadata = (
        by_chunk.agg(F.sum(TRIPS).alias("size"))
        .groupBy(ZONE_ID)
        .agg(sort_array(collect_list(struct("chunk", "size"))).alias("all"))
        .select(
            ZONE_ID,
            col("all.size").alias("sizes"),
            posexplode("all.chunk").alias("place", "chunk"),
        )
    )
    # Chunks are small but expensive to sample, so repartition to stop Spark coalescing them into a few tasks.
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    return chunk_contents.join(chunk_metadata, [ZONE_ID, "chunk"]).repartition(
        num_partitions, ZONE_ID, "place"
    )


def _make_resampler(resamples: int, seed: int):
    """Return a pandas UDF that computes a chunk's contribution to its zone's mean in each resample."""

    def resample_chunk(zone_id, chunk_idx, sizes, percents, counts):
        total = sizes.sum()
        # All chunks of a zone use the same seed here, so their draws sum to the zone's trip count.
        draws = np.random.default_rng([seed, 0, zone_id]).multinomial(
            total, sizes / total, resamples
        )[:, chunk_idx]
        rng = np.random.default_rng([seed, chunk_idx + 1, zone_id])
        scaled_percents = percents / total
        return (rng.multinomial(draws, counts / counts.sum()) * scaled_percents).sum(
            axis=1
        )

    @pandas_udf("array<double>")
    def resample_udf(*columns: pd.Series) -> pd.Series:
        return pd.Series(
            [resample_chunk(*chunk) for chunk in zip(*columns)], dtype=object
        )

    return resample_udf
