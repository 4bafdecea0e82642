"""Analyze the relationship between tips and fare amounts. Inputs must be paid trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tipscope.functions.numbers import int_divide
from tipscope.operators.cumulative import (
    TOTAL_TRIPS,
    CUMULATIVE_TRIPS,
    with_running_totals,
)
from tipscope.schema import AVG_PCT, FARE, HOUR, SUM_PCT, TIP, TIP_PCT, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# A fitted value this close to 0 is floating-point noise.
ZERO_TOLERANCE = 1e-9


def aggregate_by_fare_decile(trips: DataFrame) -> DataFrame:
    """Aggregate tip statistics by hour and exact citywide fare decile. Equal fares share a decile."""
    fare_hour_stats = trips.groupBy(FARE, HOUR).agg(
        count("*").alias(TRIPS), F.sum(TIP_PCT).alias(SUM_PCT), F.sum(TIP).alias("tips")
    )
    # The total minus the descending running count is the number of trips with a strictly lower fare.
    lower_fare_count = col(TOTAL_TRIPS) - col(CUMULATIVE_TRIPS)
    return (
        with_running_totals(materialize(fare_hour_stats), FARE, descending=True)
        .groupBy(
            (int_divide(lower_fare_count * 10, col(TOTAL_TRIPS)) + 1)
            .cast("int")
            .alias("fare_decile"),
            HOUR,
        )
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            F.min(FARE).alias("min_fare"),
            F.max(FARE).alias("max_fare"),
            (F.sum(SUM_PCT) / F.sum(TRIPS)).alias(AVG_PCT),
            (100 * F.sum("tips") / F.sum(col(FARE) * col(TRIPS))).alias(
                "pooled_tip_pct"
            ),
        )
    )


def fit_tip_fare_regression(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of tip on fare per zone, and report the correlation and pooled tip percentage.

    Slope and intercept are null if fares are constant. Correlation is null if fares or tips are constant.
    """
    fares_vary = F.min(FARE) < F.max(FARE)
    tips_vary = F.min(TIP) < F.max(TIP)
    covariance = when(tips_vary, covar_pop(FARE, TIP)).otherwise(0.0)
    slope = when(fares_vary, try_divide(covariance, var_pop(FARE)))
    correlation = try_divide(covariance, sqrt(var_pop(FARE)) * sqrt(var_pop(TIP)))
    metrics = {
        "pooled_tip_pct": 100 * F.sum(TIP) / F.sum(FARE),
        "slope": slope,
        "intercept": when(tips_vary, avg(TIP)).otherwise(F.min(TIP))
        - slope * avg(FARE),
        "correlation": when(fares_vary & tips_vary, correlation),
    }
    return (
        trips.groupBy(ZONE_ID)
        .agg(
            count("*").alias(TRIPS),
            *(metric.alias(name) for name, metric in metrics.items())
        )
        .withColumns({name: _snap_to_zero(name) for name in metrics})
    )


def _snap_to_zero(name: str) -> Column:
    return when(F.abs(name) <= ZERO_TOLERANCE, 0.0).otherwise(col(name))
