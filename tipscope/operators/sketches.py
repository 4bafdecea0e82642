"""Statistics computed from sketches and partial aggregates that each task builds before the shuffle.

Quantile and minute sketches have a bounded size. Amounts are counted exactly, per distinct fare and tip pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from tipscope.functions.times import epoch_minutes, month_label, month_start
from tipscope.schema import (
    FARE,
    FILE_MONTH,
    HOUR,
    PICKUP_TIME,
    TIP,
    TIP_PCT,
    TRIPS,
    ZONE_ID,
)
from tipscope.workspace import materialize

# A minute sketch keeps 2**13 hashes: it is exact up to that cardinality, with a 1.1% standard error above it.
SKETCH_BITS = 13


def estimate_hourly_quantiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99), accuracy: int = 500
) -> DataFrame:
    """Estimate quantiles of finite tip percentages per zone and hour, with a rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        TIP_PCT, [percent / 100 for percent in percents], accuracy
    )
    return trips.groupBy(ZONE_ID, HOUR).agg(
        count("*").alias(TRIPS),
        *(
            estimates[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ),
    )


def build_minute_sketches(trips: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build a sketch of pickup minutes per zone and file month, with an exact count of trips that have a pickup time.

    These are theta sketches, whose estimate depends only on the set of minutes. Spark's HyperLogLog
    sketch is smaller, but its estimate changes when rows are duplicated or partitioned differently.
    """
    return (
        trips.filter(isnotnull(PICKUP_TIME))
        .select(
            ZONE_ID,
            month_start(FILE_MONTH).alias(FILE_MONTH),
            epoch_minutes(PICKUP_TIME).alias("minute"),
        )
        .groupBy(ZONE_ID, FILE_MONTH)
        .agg(count("*").alias(TRIPS), theta_sketch_agg("minute", bits).alias("sketch"))
    )


def active_minutes(sketches: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate each zone's distinct pickup minutes per month and overall ('all') from ``build_minute_sketches`` output."""
    periods = explode(array(month_label(FILE_MONTH), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy(ZONE_ID, "period")
        .agg(
            F.sum(TRIPS).alias(TRIPS),
            theta_sketch_estimate(theta_union_agg("sketch", bits)).alias(
                "active_minutes"
            ),
        )
    )


def find_frequent_amounts(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the fare and tip pairs that occur in at least ``min_share`` of trips.

    Amounts are whole cents, so each task's partial counts are already both small and exact.
    """
    pair_counts = materialize(
        trips.groupBy(FARE, TIP).agg(count("*").alias("est_trips"))
    )
    return pair_counts.filter(
        col("est_trips") >= min_share * pair_counts.agg(F.sum("est_trips")).scalar()
    )
