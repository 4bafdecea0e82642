"""Tip statistics by hour, borough, route and payment type. All functions expect finite prepared trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    map_from_entries,
    struct,
    when,
)

from tipscope.functions.numbers import fill_null
from tipscope.functions.times import iso_weekday
from tipscope.operators.lookup import with_zone_names
from tipscope.operators.ranking import (
    aggregate_hourly_stats,
    round_score,
    aggregate_tip_stats,
    get_top_k_per_group,
)
from tipscope.schema import (
    AVG_PCT,
    DROPOFF_ID,
    HOUR,
    HOURS_OF_DAY,
    MISSING,
    PAYMENT_TYPE,
    PICKUP_TIME,
    SUM_PCT,
    TIP_PCT,
    TRIPS,
    ZONE_ID,
)
from tipscope.workspace import materialize


def get_top_zones_by_borough(
    trips: DataFrame, zones: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` zones per non-null borough, with ``borough_tip_pct``, the unweighted mean of all its zones."""
    zone_means = materialize(
        with_zone_names(aggregate_tip_stats(trips, ZONE_ID), zones).filter(
            isnotnull("borough")
        )
    )
    borough_means = zone_means.groupBy("borough").agg(
        avg(AVG_PCT).alias("borough_tip_pct")
    )
    return get_top_k_per_group(zone_means, ["borough"], k).join(
        borough_means, "borough"
    )


def find_extreme_hours(trips: DataFrame) -> DataFrame:
    """Find each zone's hours with the highest mean, lowest mean and most trips, breaking ties by earliest hour."""
    score = round_score(AVG_PCT)

    def first_by(sort_key: Column) -> Column:
        return F.min(struct(sort_key.alias("key"), HOUR, AVG_PCT))

    best = first_by(-score)
    worst = first_by(score)
    busiest = first_by(-col(TRIPS))
    return (
        aggregate_hourly_stats(trips)
        .groupBy(ZONE_ID)
        .agg(
            count("*").cast("int").alias("hours"),
            best[HOUR].alias("best_hour"),
            best[AVG_PCT].alias("best_tip_pct"),
            worst[HOUR].alias("worst_hour"),
            worst[AVG_PCT].alias("worst_tip_pct"),
            busiest[HOUR].alias("busiest_hour"),
        )
    )


def pivot_hourly_means(trips: DataFrame) -> DataFrame:
    """Pivot each zone's hourly means into ``h00`` to ``h23`` and ``h_unknown``; null for hours with no trips."""
    hour_cols = {hour: f"h{hour:02d}" for hour in HOURS_OF_DAY} | {MISSING: "h_unknown"}
    means_by_hour = map_from_entries(collect_list(struct(HOUR, AVG_PCT)))
    return (
        aggregate_hourly_stats(trips)
        .groupBy(ZONE_ID)
        .agg(F.sum(TRIPS).alias(TRIPS), means_by_hour.alias("means"))
        .selectExpr(
            ZONE_ID,
            TRIPS,
            *(f"means[{hour}] AS {name}" for hour, name in hour_cols.items()),
        )
    )


def build_time_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of tip statistics by borough, weekday and hour, including all subtotals.

    ``level`` is the grouping ID, with one bit per rolled-up dimension, which distinguishes a subtotal from a null
    borough. Trips are pre-aggregated by zone, weekday and hour before the cube's eightfold row expansion.
    """
    stats = with_zone_names(
        aggregate_tip_stats(
            trips, ZONE_ID, iso_weekday(PICKUP_TIME).alias("weekday"), HOUR
        ),
        zones,
    )
    dimensions = ("borough", "weekday", HOUR)
    return (
        stats.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum(TRIPS).alias(TRIPS),
            count_distinct(ZONE_ID).alias("zone_count"),
            (F.sum(SUM_PCT) / F.sum(TRIPS)).alias(AVG_PCT),
        )
        .select("level", *dimensions, TRIPS, "zone_count", AVG_PCT)
    )


def compute_route_means(trips: DataFrame) -> DataFrame:
    """Compute the trip count and mean of each route and its reverse. A route within a zone is its own reverse."""
    routes = aggregate_tip_stats(
        trips.filter(col(DROPOFF_ID) >= 0), ZONE_ID, DROPOFF_ID
    )
    # A window over both directions has at most two rows per partition and avoids a self-join.
    route_window = Window.partitionBy(
        least(ZONE_ID, DROPOFF_ID), greatest(ZONE_ID, DROPOFF_ID)
    ).orderBy(ZONE_ID)

    def get_reverse_value(name: str) -> Column:
        same_zone_value = when(col(ZONE_ID) == col(DROPOFF_ID), col(name))
        return coalesce(
            lag(name).over(route_window), lead(name).over(route_window), same_zone_value
        )

    return routes.withColumns(
        {
            "return_trips": fill_null(get_reverse_value(TRIPS), 0),
            "return_tip_pct": get_reverse_value(AVG_PCT),
        }
    )


def aggregate_by_payment_type(trips: DataFrame) -> DataFrame:
    """Compute the share of zone trips, share of tipped trips and mean tip percentages per zone and payment type."""
    positive_tip_pct = when(col(TIP_PCT) > 0, col(TIP_PCT))
    stats = trips.groupBy(
        ZONE_ID, fill_null(PAYMENT_TYPE, MISSING).alias(PAYMENT_TYPE)
    ).agg(
        count("*").alias(TRIPS),
        (count(positive_tip_pct) / count("*")).alias("tipped_share"),
        avg(TIP_PCT).alias(AVG_PCT),
        avg(positive_tip_pct).alias("tipped_avg_pct"),
    )
    zone_share = col(TRIPS) / F.sum(TRIPS).over(Window.partitionBy(ZONE_ID))
    return stats.select(
        ZONE_ID,
        PAYMENT_TYPE,
        TRIPS,
        zone_share.alias("zone_share"),
        "tipped_share",
        AVG_PCT,
        "tipped_avg_pct",
    )
