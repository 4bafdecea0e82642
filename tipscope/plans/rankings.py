"""Ranking jobs, their intermediate tables, and reports on their saved output."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tipscope.jobs.rank import load_trips, run_ranking
from tipscope.operators import report
from tipscope.operators.cleaning import prepare_trips
from tipscope.operators.lookup import (
    NAME_COLUMNS,
    get_latest_zones,
    enrich_trips_with_zone_names,
    with_zone_names,
)
from tipscope.operators.ranking import (
    Weighting,
    compare_rankings,
    aggregate_hourly_stats,
    rank_zones,
    union_rankings,
    aggregate_tip_stats,
    get_top_zones,
    with_position,
    compute_zone_means,
)
from tipscope.schema import (
    HOUR,
    LOOKUP_ID,
    PICKUP_TIME,
    SOURCE_FILE,
    TIP_PCT,
    ZONE_ID,
    ZONE_SCHEMA,
)
from tipscope.sources.dataset import (
    restore_lookup_csv,
    read_table,
    get_table_path,
    get_trip_paths,
)
from tipscope.sources.rankings import read_ranking, write_ranking
from tipscope.sources.stores import create_empty_df
from tipscope.sources.zone_csv import LINE_NO, read_zone_lines
from tipscope.workspace import make_scratch_path


def job_by_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the top 20 pickup zones by trip-weighted mean tip percent."""
    return _publish_rankings(spark, folder, get_trip_paths(folder), output, job=1)[
        Weighting.TRIP
    ]


def job_by_hour(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the top 20 pickup zones by mean tip percent, weighting each hour of day equally."""
    return _publish_rankings(spark, folder, get_trip_paths(folder), output, job=2)[
        Weighting.HOUR
    ]


def job_both(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Publish both rankings from one scan of the trips."""
    return union_rankings(
        _publish_rankings(spark, folder, get_trip_paths(folder), output, job=3)
    )


def job_single_file(
    spark: SparkSession, folder: str, output: str | None = None, csv: bool = False
) -> DataFrame:
    """Publish both rankings of one trip file as JSON Lines, keeping trips with a missing or negative id."""
    formats = ("csv", "json") if csv else ("json",)
    paths = [get_table_path(folder, "trips")]
    return union_rankings(
        _publish_rankings(
            spark, folder, paths, output, job=3, drop_invalid=False, formats=formats
        )
    )


def _publish_rankings(
    spark: SparkSession,
    folder: str,
    paths: Sequence[str],
    output: str | None,
    **options,
) -> dict[Weighting, DataFrame]:
    prefix = output or f"{make_scratch_path(spark, 'rankings')}/top"
    run = run_ranking(
        spark, paths, restore_lookup_csv(spark, folder), prefix, **options
    )
    print(f"Published {prefix}*\n{run.timing_report()}", file=sys.stderr)
    return run.rankings


def compare_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the trip-weighted and hour-weighted top-20 rankings by zone."""
    hourly_stats = _load_hourly_stats(spark, folder)
    by_trip, by_hour = (
        get_top_zones(compute_zone_means(hourly_stats, weighting))
        for weighting in (Weighting.TRIP, Weighting.HOUR)
    )
    return compare_rankings(by_trip, by_hour)


def scan_trips_drifted(spark: SparkSession, folder: str) -> DataFrame:
    """Load trip files with schema drift into one normalized table of zone id, hour, fare and tip."""
    return load_trips(spark, *get_trip_paths(folder), keep=[SOURCE_FILE])


def load_zone_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the zone CSV into a typed, deduplicated lookup table, keeping the last line for each id."""
    lines = read_zone_lines(spark, restore_lookup_csv(spark, folder, numbered=True))
    return get_latest_zones(lines).select(
        LOOKUP_ID, *NAME_COLUMNS, LINE_NO, "line_count"
    )


def enrich_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each trip with its borough, zone name, hour of day and tip percent."""
    enriched_df = enrich_trips_with_zone_names(
        prepare_trips(read_table(spark, folder, "trips")),
        read_table(spark, folder, "zones"),
    )
    return enriched_df.select(ZONE_ID, PICKUP_TIME, *NAME_COLUMNS, HOUR, TIP_PCT)


def zone_hour_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, count and mean of tip percent per pickup zone and hour of day."""
    return with_zone_names(
        _load_hourly_stats(spark, folder), read_table(spark, folder, "zones")
    )


def zone_avg_by_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pickup zones by trip-weighted mean tip percent."""
    means = compute_zone_means(
        aggregate_tip_stats(prepare_trips(read_table(spark, folder, "trips")), ZONE_ID),
        Weighting.TRIP,
    )
    return with_zone_names(with_position(means), read_table(spark, folder, "zones"))


def zone_avg_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all pickup zones by mean tip percent, weighting each hour of day equally."""
    means = compute_zone_means(_load_hourly_stats(spark, folder), Weighting.HOUR)
    return with_zone_names(with_position(means), read_table(spark, folder, "zones"))


def _load_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate_hourly_stats(prepare_trips(read_table(spark, folder, "trips")))


def report_top_zones(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the hour-weighted top 20 and return the top 10 zones from the saved file."""
    return report.get_top_ranked_zones(
        _save_and_reload_ranking(
            spark, folder, read_table(spark, folder, "zones"), output
        )
    )


def report_borough_avg(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the hour-weighted top 20 and average the saved zone means per borough."""
    return report.compute_borough_means(
        _save_and_reload_ranking(
            spark, folder, read_table(spark, folder, "zones"), output
        )
    )


def report_tip_histogram(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the hour-weighted top 20 and compute a histogram of the saved means with 20 equal-width bins.

    Uses an empty zone lookup because the histogram does not need zone names.
    """
    return report.compute_mean_histogram(
        _save_and_reload_ranking(
            spark, folder, create_empty_df(spark, ZONE_SCHEMA), output
        )
    )


def _save_and_reload_ranking(
    spark: SparkSession, folder: str, zones: DataFrame, output: str | None
) -> DataFrame:
    path = output or make_scratch_path(spark, "ranking")
    write_ranking(
        rank_zones(_load_hourly_stats(spark, folder), zones, Weighting.HOUR), path
    )
    return read_ranking(spark, path)
