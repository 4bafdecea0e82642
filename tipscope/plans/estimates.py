"""Approximate queries using sketches, sampling and bootstrapping. Deterministic for a given input and seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tipscope.models.bootstrap import bootstrap_top_k_shares
from tipscope.operators import sketches
from tipscope.operators.cleaning import (
    drop_invalid_zones,
    get_finite_trips,
    get_paid_trips,
)
from tipscope.operators.sampling import (
    DEFAULT_SEED,
    bernoulli_sample,
    stratified_sample_by_zone,
)
from tipscope.schema import FILE_MONTH, TIP, TIP_PCT, CORE_COLUMNS, ZONE_ID
from tipscope.sources.dataset import read_table, with_row_key
from tipscope.sources.exports import save_table
from tipscope.workspace import make_scratch_path


def approx_tip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of tip percent per zone and hour."""
    return sketches.estimate_hourly_quantiles(
        get_finite_trips(read_table(spark, folder, "trips"))
    )


def approx_active_minutes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save monthly sketches of each zone's pickup minutes and use them to estimate its active minutes."""
    monthly_sketches = sketches.build_minute_sketches(
        drop_invalid_zones(read_table(spark, folder, "trips"))
    )
    return sketches.active_minutes(
        save_table(monthly_sketches, output or make_scratch_path(spark, "minutes"))
    )


def approx_frequent_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent (fare, tip) pairs, which indicate preset tip buttons and whole amounts."""
    return sketches.find_frequent_amounts(
        get_paid_trips(read_table(spark, folder, "trips")).filter(col(TIP) > 0)
    )


def sample_trips_by_zone(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save a stratified sample of up to 100 trips per pickup zone, usable as input to the ranking jobs."""
    sample = stratified_sample_by_zone(
        drop_invalid_zones(with_row_key(read_table(spark, folder, "trips"))), seed=seed
    )
    saved_sample = save_table(sample, output or make_scratch_path(spark, "sample"))
    return saved_sample.select(*CORE_COLUMNS, FILE_MONTH, "zone_trips", "weight")


def sampled_zone_means(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each zone's mean tip percent from a 10% Bernoulli sample of the trips."""
    sample = bernoulli_sample(
        get_finite_trips(with_row_key(read_table(spark, folder, "trips"))), 0.1, seed
    )
    return sample.groupBy(ZONE_ID).agg(
        count("*").alias("sampled_trips"), avg(TIP_PCT).alias("est_tip_pct")
    )


def bootstrap_top_zones(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each zone's probability of ranking in the top 20 by bootstrap resampling its trips."""
    shares = bootstrap_top_k_shares(
        get_finite_trips(read_table(spark, folder, "trips")), k=20, seed=seed
    )
    return shares.withColumnRenamed("top_share", "top20_share")
