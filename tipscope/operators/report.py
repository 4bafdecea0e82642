"""Compute the data for the three charts in the report on a saved ranking.

Rankings sort NaN means first to surface invalid tips. The report treats NaN as missing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from tipscope.functions.numbers import is_finite, nan_to_null, round_significant
from tipscope.operators.ranking import POSITION
from tipscope.schema import AVG_PCT, ZONE_ID
from tipscope.sources.stores import create_empty_df


def get_top_ranked_zones(ranking: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones by mean tip percentage, with a leading ``position`` column."""
    sort_keys = (_mean_desc_order(), ZONE_ID)
    top_zones = ranking.orderBy(*sort_keys).limit(k)
    return top_zones.select(
        row_number().over(Window.orderBy(*sort_keys)).alias(POSITION), "*"
    )


def compute_borough_means(ranking: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the zone means in each non-null borough, with the borough's ``position``."""
    window = Window.orderBy(_mean_desc_order(), "borough")
    return (
        ranking.filter(isnotnull("borough"))
        .groupBy("borough")
        .agg(avg(nan_to_null(AVG_PCT)).alias(AVG_PCT))
        .withColumn(POSITION, row_number().over(window))
    )


def _mean_desc_order() -> Column:
    return round_significant(nan_to_null(AVG_PCT)).desc_nulls_last()


def compute_mean_histogram(ranking: DataFrame, bins: int = 20) -> DataFrame:
    """Count the finite zone means in ``bins`` equal-width bins between the minimum and maximum.

    A bin includes its lower edge, and the last one also its upper edge. Means are compared directly with the
    reported edges, since dividing by the width can put a boundary value in the wrong bin.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    means = ranking.filter(is_finite(AVG_PCT))
    low, high = means.agg(F.min(AVG_PCT), F.max(AVG_PCT)).first()
    if low is None:
        return create_empty_df(
            ranking.sparkSession,
            "bin int, lower double, upper double, frequency bigint",
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    width = (high - low) / bins
    bin_indices = sequence(lit(0), lit(bins - 1))
    lower_edge_count = size(
        F.filter(bin_indices, lambda index: low + index * width <= col(AVG_PCT))
    )
    binned_means = means.select(
        (lower_edge_count - 1).alias("bin"), lit(1).alias("frequency")
    )
    all_bins = ranking.sparkSession.range(bins, numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    bin_index = col("bin")
    return (
        binned_means.union(all_bins)
        .groupBy("bin")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            "bin",
            (low + bin_index * width).alias("lower"),
            when(bin_index < bins - 1, low + (bin_index + 1) * width)
            .otherwise(high)
            .alias("upper"),
            "frequency",
        )
    )
