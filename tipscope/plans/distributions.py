"""Tip distributions and robust statistics that, unlike the mean, are not dominated by a few near-zero fares."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.operators import distributions, fares
from tipscope.operators.cleaning import get_finite_trips, get_paid_trips
from tipscope.operators.lookup import with_zone_names
from tipscope.operators.ranking import with_position
from tipscope.schema import PICKUP_TIME, TIP_PCT, CORE_COLUMNS, ZONE_ID
from tipscope.sources.dataset import read_table


def zone_tip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median, quartiles and 99th percentile of tip percent for each zone."""
    return distributions.zone_quantiles(_load_finite_trips(spark, folder))


def zone_trimmed_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by mean tip percent after trimming 5% of trips from each tail."""
    ranked = with_position(
        distributions.trimmed_means(_load_finite_trips(spark, folder)),
        "trimmed_tip_pct",
    )
    return with_zone_names(ranked, read_table(spark, folder, "zones"))


def zone_robust_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's Huber mean tip percent, which uses every trip but limits the influence of outliers."""
    return distributions.huber_means(_load_finite_trips(spark, folder))


def zone_confidence_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by the lower bound of a 95% confidence interval, so small samples don't rank high by chance."""
    ranked = with_position(
        distributions.compute_confidence_intervals(_load_finite_trips(spark, folder)),
        "low_pct",
    )
    return with_zone_names(ranked, read_table(spark, folder, "zones"))


def tip_outlier_trips(spark: SparkSession, folder: str) -> DataFrame:
    """List trips whose tip percent is an outlier for their zone, with each trip's contribution to the zone mean."""
    outliers = distributions.find_outlier_trips(_load_finite_trips(spark, folder))
    return outliers.select(*CORE_COLUMNS, TIP_PCT, "fence", "mean_points")


def trip_tip_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentile rank of each trip's tip percent within its pickup zone and citywide."""
    ranked = distributions.with_percentiles(_load_finite_trips(spark, folder))
    return ranked.select(
        ZONE_ID, PICKUP_TIME, TIP_PCT, "zone_percentile", "city_percentile"
    )


def trip_tip_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of trip-level tip percent for each borough, with one-percentage-point bins."""
    return distributions.compute_borough_histogram(
        _load_finite_trips(spark, folder), read_table(spark, folder, "zones")
    )


def tip_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each zone's tip percent distribution between successive monthly deliveries."""
    return distributions.monthly_drift(_load_finite_trips(spark, folder))


def tips_by_fare_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate tip statistics by hour and exact citywide fare decile."""
    return fares.aggregate_by_fare_decile(
        get_paid_trips(read_table(spark, folder, "trips"))
    )


def zone_tip_fare_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's fare-weighted tip percent and fit a linear regression of tip on fare."""
    return fares.fit_tip_fare_regression(
        get_paid_trips(read_table(spark, folder, "trips"))
    )


def _load_finite_trips(spark: SparkSession, folder: str) -> DataFrame:
    return get_finite_trips(read_table(spark, folder, "trips"))
