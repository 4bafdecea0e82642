"""Compute exact running totals without shuffling a whole group to one partition.

An ordered window partitioned by zone sorts each zone in a single task, and a global window sorts all rows in
one task. This module splits the sort key into narrow range buckets instead. Only the bucket totals, whose count
is bounded, are accumulated per group. Each bucket is then sorted independently, preceded by an offset row that
holds the total of all earlier buckets.

Bucket boundaries come from a formula rather than sampling, so the plan is lazy and task retries are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    floor,
    isnull,
    lit,
    try_divide,
    when,
)

from tipscope.functions.numbers import as_column, magnitude_bucket
from tipscope.schema import TIP_PCT, TRIPS
from tipscope.workspace import materialize

BAND_RESOLUTION = 128

CUMULATIVE_TRIPS = f"{TRIPS}_upto"
TOTAL_TRIPS = f"{TRIPS}_total"


def with_running_totals(
    df: DataFrame,
    order_col: str,
    weight_cols: Sequence[str] = (TRIPS,),
    by: Sequence[str] = (),
    descending: bool = False,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_upto`` and ``<weight>_total`` for each of ``weight_cols``, within the groups defined by ``by``.

    ``upto`` is the inclusive running sum ordered by ``order_col``, which must be numeric and non-null. Rows tied
    on both ``order_col`` and ``ties`` are included in each other's sums. Equal values go to the same partition
    and ``df`` is read twice, so pass materialized counts, such as the output of ``value_counts``.
    """
    direction = desc if descending else asc
    bucketed = df.withColumn("_band", magnitude_bucket(order_col, BAND_RESOLUTION))

    group_window = Window.partitionBy(*by).orderBy(direction("_band"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*by, "_band")
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *by,
            "_band",
            lit(True).alias("_opening"),
            *(
                F.sum(weight).over(preceding_window).alias(weight)
                for weight in weight_cols
            ),
            *(
                F.sum(weight).over(full_window).alias(f"{weight}_total")
                for weight in weight_cols
            ),
        )
    )

    bucket_window = Window.partitionBy(*by, "_band").orderBy(
        desc_nulls_last("_opening"), direction(order_col), *ties
    )
    running_sums = {
        f"{weight}_upto": F.sum(weight).over(bucket_window) for weight in weight_cols
    }
    totals = {
        f"{weight}_total": first(f"{weight}_total").over(bucket_window)
        for weight in weight_cols
    }
    return (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumns(running_sums | totals)
        .filter(isnull("_opening"))
        .drop("_band", "_opening")
    )


def value_counts(
    trips: DataFrame, by: Sequence[str] = (), value_col: str = TIP_PCT
) -> DataFrame:
    """Count ``trips`` per group and value, materializing the result so that the trips are scanned only once.

    Amounts have cent precision, so this table grows far more slowly than the number of trips.
    """
    return materialize(trips.groupBy(*by, value_col).agg(count("*").alias(TRIPS)))


def compute_tip_distribution(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct tip percentages with ``trips``, ``trips_upto`` and ``trips_total``."""
    return with_running_totals(value_counts(trips, by), TIP_PCT, by=by)


def value_at_rank(rank: Column, value_col: str = TIP_PCT) -> Column:
    """Aggregate a distribution to the value at the 1-based ``rank``."""
    return F.min(when(col(CUMULATIVE_TRIPS) >= rank, col(value_col)))


def nearest_rank(percentile: int, value_col: str = TIP_PCT) -> Column:
    """Aggregate a distribution to its nearest-rank percentile, the value at rank ``ceil(percentile * n / 100)``."""
    return F.min(
        when(
            col(CUMULATIVE_TRIPS) * 100 >= col(TOTAL_TRIPS) * percentile, col(value_col)
        )
    )


def interpolated_quantile(quantile: float, value_col: str = TIP_PCT) -> Column:
    """Aggregate a distribution to the given ``quantile``, interpolating linearly between adjacent ranks."""
    position = (col(TOTAL_TRIPS) - 1) * quantile
    lower = value_at_rank(floor(position) + 1, value_col)
    upper = value_at_rank(ceil(position) + 1, value_col)
    return lower + (upper - lower) * F.max(position - floor(position))


def weighted_mean(
    value: Column | str = TIP_PCT, weight: Column | str = TRIPS
) -> Column:
    """Aggregate to the mean of ``value`` weighted by ``weight``; null if the weights sum to 0."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))
