"""Partition sizing that keeps per-task memory bounded as the input grows."""

import math

from pyspark.sql import DataFrame, SparkSession

from tipscope.workspace import clone_session, with_settings

# In-memory trip rows take about 12 times their Parquet size.
MAX_SPLIT_BYTES = 32 * 2**20
# A hash table of this many full trip rows takes about 130 MB.
TRIPS_PER_TASK = 500_000

_SHUFFLE_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits capped at about ``MAX_SPLIT_BYTES``, or one row group if larger."""
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_SPLIT_BYTES,
    )
    return clone_session(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)})


def get_task_count(spark: SparkSession, trips: int) -> int:
    """Return the task count needed to use every core and limit each task to about ``TRIPS_PER_TASK`` trips."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(trips / TRIPS_PER_TASK))


def with_scaled_shuffle_partitions(df: DataFrame, trips: int) -> DataFrame:
    """Return ``df`` in a cloned session with at least ``get_task_count(spark, trips)`` shuffle partitions."""
    spark = df.sparkSession
    num_partitions = max(
        spark._jsparkSession.sessionState().conf().numShufflePartitions(),
        get_task_count(spark, trips),
    )
    return with_settings(df, dict.fromkeys(_SHUFFLE_SETTINGS, str(num_partitions)))
