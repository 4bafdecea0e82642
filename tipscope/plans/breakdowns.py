"""Tipping breakdowns by hour, borough, day, month, route and payment type."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.operators import breakdowns, trends
from tipscope.operators.cleaning import get_dated_trips, get_finite_trips
from tipscope.operators.lookup import with_zone_names
from tipscope.operators.ranking import (
    POSITION,
    aggregate_hourly_stats,
    get_top_k_per_group,
)
from tipscope.schema import AVG_PCT, DROPOFF_ID, HOUR, MONTH, TRIPS, ZONE_ID
from tipscope.sources.dataset import read_table


def top_zones_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 pickup zones by mean tip percent for each hour of the day."""
    top_zones = get_top_k_per_group(
        aggregate_hourly_stats(get_finite_trips(read_table(spark, folder, "trips"))),
        [HOUR],
        10,
    )
    top_zones = top_zones.select(HOUR, POSITION, ZONE_ID, AVG_PCT, TRIPS)
    return with_zone_names(top_zones, read_table(spark, folder, "zones"))


def top_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return each borough's top 10 zones by mean tip percent, with the average across all its zones."""
    trips = get_finite_trips(read_table(spark, folder, "trips"))
    top_zones = breakdowns.get_top_zones_by_borough(
        trips, read_table(spark, folder, "zones")
    )
    return top_zones.select(
        "borough", POSITION, ZONE_ID, "zone", AVG_PCT, TRIPS, "borough_tip_pct"
    )


def zone_best_worst_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's hours of day with the highest and lowest mean tip percent, and its busiest hour."""
    return breakdowns.find_extreme_hours(
        get_dated_trips(read_table(spark, folder, "trips"))
    )


def zone_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean tip percent to one row per zone and one column per hour, for heat maps."""
    matrix = breakdowns.pivot_hourly_means(
        get_finite_trips(read_table(spark, folder, "trips"))
    )
    return with_zone_names(matrix, read_table(spark, folder, "zones"))


def borough_time_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of tip statistics by borough, weekday and hour, for drill-down dashboards."""
    trips = get_finite_trips(read_table(spark, folder, "trips"))
    return breakdowns.build_time_cube(trips, read_table(spark, folder, "zones"))


def route_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean tip percent for each pickup-to-dropoff route and its reverse route."""
    routes = breakdowns.compute_route_means(
        get_finite_trips(read_table(spark, folder, "trips"))
    )
    zones = read_table(spark, folder, "zones")
    for join_key, name_col in ((ZONE_ID, "pickup_zone"), (DROPOFF_ID, "dropoff_zone")):
        routes = (
            with_zone_names(routes, zones, join_key)
            .drop("borough")
            .withColumnRenamed("zone", name_col)
        )
    return routes.select(
        ZONE_ID,
        DROPOFF_ID,
        "pickup_zone",
        "dropoff_zone",
        TRIPS,
        AVG_PCT,
        "return_trips",
        "return_tip_pct",
    )


def tips_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate tips by zone and payment type, since unrecorded cash tips bias a zone's mean downward."""
    return breakdowns.aggregate_by_payment_type(
        get_finite_trips(read_table(spark, folder, "trips"))
    )


def monthly_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 zones per month, with their rank and mean tip percent from the previous month."""
    top_zones = trends.get_monthly_top_zones(
        get_dated_trips(read_table(spark, folder, "trips"))
    )
    return with_zone_names(top_zones, read_table(spark, folder, "zones")).select(
        MONTH,
        POSITION,
        ZONE_ID,
        "zone",
        AVG_PCT,
        TRIPS,
        "previous_position",
        "previous_tip_pct",
    )


def top_zone_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ranking consistency by counting each zone's total and consecutive days in the daily top 20."""
    return trends.compute_top_k_streaks(
        get_dated_trips(read_table(spark, folder, "trips"))
    )


def zone_rolling_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily, trailing seven-day and cumulative mean tip percent for each pickup zone."""
    return trends.compute_rolling_means(
        get_dated_trips(read_table(spark, folder, "trips"))
    )


def zone_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days when a zone's mean tip percent is anomalous against its trailing four-week baseline."""
    return trends.detect_daily_anomalies(
        get_dated_trips(read_table(spark, folder, "trips"))
    )
