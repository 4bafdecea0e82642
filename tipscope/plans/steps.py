"""Individual steps of the ranking pipeline, for tracing an unexpected result back to its source rows."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.jobs.rank import load_trips
from tipscope.operators import cleaning, lookup, ranking, report
from tipscope.operators.ranking import Weighting
from tipscope.schema import (
    FARE,
    HOUR,
    LOOKUP_ID,
    PICKUP_TIME,
    TIP,
    CORE_COLUMNS,
    ZONE_ID,
)
from tipscope.sources.dataset import (
    TRIP_LAYOUTS,
    restore_lookup_csv,
    read_table,
    get_table_path,
    get_trip_paths,
)
from tipscope.sources.rankings import read_ranking, write_ranking
from tipscope.sources.zone_csv import read_zone_lines
from tipscope.workspace import materialize, make_scratch_path


def scan_trips_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw trips from Parquet with schema merging."""
    return spark.read.parquet(get_table_path(folder, "trips"), mergeSchema=True)


def project_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Select the four core columns of the exported trips, casting floating-point ids to bigint."""
    return cleaning.project_trips(read_table(spark, folder, "trips_export"))


def clean_location_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed zone id of each text-layout trip, using -1 for unparseable ids."""
    raw_ids = read_table(spark, folder, "trips_text").selectExpr(
        f"{ZONE_ID} AS raw_id", ZONE_ID
    )
    return cleaning.mark_invalid_zones(raw_ids)


def filter_valid_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text-layout trips with a parseable, non-negative zone id."""
    return cleaning.drop_invalid_zones(
        read_table(spark, folder, "trips_text").select(*CORE_COLUMNS)
    )


def fill_null_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Select the core trip columns and fill null fares and tips with 0."""
    return cleaning.fill_missing_amounts(
        read_table(spark, folder, "trips").select(*CORE_COLUMNS)
    )


def hour_from_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's pickup timestamp and hour of day."""
    return cleaning.with_pickup_hour(
        read_table(spark, folder, "trips").select(PICKUP_TIME)
    )


def hour_from_string(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text-layout trip's pickup time and the hour parsed from it."""
    return cleaning.with_pickup_hour(
        read_table(spark, folder, "trips_text").select(PICKUP_TIME)
    )


def tip_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's fare, tip and tip percent."""
    return cleaning.with_tip_pct(read_table(spark, folder, "trips").select(FARE, TIP))


def union_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Union the trips from all layouts, keeping duplicates and invalid ids."""
    normalized_dfs = (
        cleaning.normalize_trips(read_table(spark, folder, table), drop_invalid=False)
        for table in TRIP_LAYOUTS
    )
    return cleaning.union_all(
        df.select(ZONE_ID, HOUR, FARE, TIP) for df in normalized_dfs
    )


def scan_zones_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup CSV as string columns, with lines numbered in file order."""
    return read_zone_lines(spark, restore_lookup_csv(spark, folder))


def project_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Select the id, borough and zone of each lookup line with a parseable id."""
    return lookup.get_valid_lines(scan_zones_csv(spark, folder)).select(
        LOOKUP_ID, *lookup.NAME_COLUMNS
    )


def dedupe_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the zone lookup, keeping the last line for each id."""
    return lookup.get_latest_zones(scan_zones_csv(spark, folder)).select(
        LOOKUP_ID, *lookup.NAME_COLUMNS
    )


def enrich_zones_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich trips from all layouts with zone names from the lookup CSV, broadcasting it if it is small."""
    trips = cleaning.with_tip_pct(load_trips(spark, *get_trip_paths(folder))).drop(
        FARE, TIP
    )
    return lookup.enrich_trips_with_zone_names(
        trips, materialize(dedupe_zones(spark, folder))
    )


def sort_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all zones by trip-weighted mean tip percent in descending order."""
    return ranking.sort_by_mean_desc(_compute_all_zone_means(spark, folder))


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 zones by trip-weighted mean tip percent."""
    return ranking.get_top_zones(_compute_all_zone_means(spark, folder))


def sink_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the top 20 zones to a single CSV file and read it back."""
    return _write_and_read_back(
        top_zones(spark, folder), output, "csv", single_file=True
    )


def sink_json(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the top 20 zones to a single JSON Lines file and read it back."""
    return _write_and_read_back(
        top_zones(spark, folder), output, "json", single_file=True
    )


def scan_results_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ranking of all zones to ordered JSON Lines part files and read them back."""
    return _write_and_read_back(
        _compute_all_zone_means(spark, folder), output, "json", single_file=False
    )


def top_saved_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 from the saved ranking of all zones, with NaN means sorted last."""
    return report.get_top_ranked_zones(scan_results_json(spark, folder))


def borough_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unweighted mean of zone means per borough over all zones, not just the top 20."""
    return report.compute_borough_means(_compute_all_zone_means(spark, folder))


def tip_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of all zone means, not just the top 20, with 20 equal-width bins."""
    return report.compute_mean_histogram(
        materialize(_compute_all_zone_means(spark, folder))
    )


def _compute_all_zone_means(spark: SparkSession, folder: str) -> DataFrame:
    stats = ranking.aggregate_tip_stats(
        cleaning.prepare_trips(read_table(spark, folder, "trips")), ZONE_ID
    )
    return lookup.with_zone_names(
        ranking.compute_zone_means(stats, Weighting.TRIP),
        read_table(spark, folder, "zones"),
    )


def _write_and_read_back(
    df: DataFrame, output: str | None, file_format: str, single_file: bool
) -> DataFrame:
    path = output or make_scratch_path(df.sparkSession, "ranking")
    write_ranking(df, path, file_format, single_file)
    return read_ranking(df.sparkSession, path, file_format)
