"""Queries that validate, correct, store and export delivered trip files."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.functions.times import date_of
from tipscope.jobs import archive
from tipscope.jobs.monthly_stats import MonthlyStats
from tipscope.jobs.zone_store import ZoneStore
from tipscope.operators import cleaning, corrections, lookup, quality
from tipscope.operators.ranking import aggregate_tip_stats
from tipscope.schema import (
    AVG_PCT,
    DATE,
    HOUR,
    PICKUP_TIME,
    SOURCE_FILE,
    SUM_PCT,
    TRIPS,
    CORE_COLUMNS,
    ZONE_ID,
)
from tipscope.sizing import with_small_splits
from tipscope.sources import exports
from tipscope.sources.dataset import (
    TRIP_LAYOUTS,
    restore_lookup_csv,
    read_table,
    get_table_path,
    get_trip_paths,
)
from tipscope.sources.trip_files import scan_layouts
from tipscope.workspace import make_scratch_path


def clean_location_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Report the parsed value of each raw string zone ID and the number of trips kept or dropped."""
    return quality.profile_raw_zone_ids(read_table(spark, folder, "trips_text"))


def pickup_hours_by_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by layout and extracted pickup hour to detect timestamp parsing failures."""
    hour_dfs = (
        quality.label_hours_with_layout(read_table(spark, folder, name), name)
        for name in TRIP_LAYOUTS
    )
    return quality.shares(cleaning.union_all(hour_dfs), "layout", HOUR, TRIPS)


def profile_trip_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Profile the values in each source file. The JSON report at ``output`` also includes the column types."""
    profiles = quality.profile_files(
        (name, layout.trips)
        for name in TRIP_LAYOUTS
        for layout in scan_layouts(
            spark, get_table_path(folder, name), columns=(SOURCE_FILE, *CORE_COLUMNS)
        )
    )
    path = output or make_scratch_path(spark, "profiles")
    exports.write_json(profiles, path)
    return exports.read_json(spark, path, profiles.schema).drop(
        *quality.TYPE_COLUMNS.values()
    )


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find pickup location IDs missing from the lookup table, and zones with no pickups."""
    return lookup.compute_lookup_coverage(
        read_table(spark, folder, "trips"), read_table(spark, folder, "zones")
    )


def quarantine_bad_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split trips into accepted and quarantine tables, and count rows by source file and validation result."""
    path = output or make_scratch_path(spark, "checked")
    return archive.quarantine_trips(
        read_table(spark, folder, "trips"), f"{path}/accepted", f"{path}/quarantine"
    )


def dedupe_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate trips and save the result, since the rankings count duplicates as separate trips."""
    deduplicated = corrections.deduplicate_trips(read_table(spark, folder, "trips"))
    stored = exports.save_table(
        deduplicated, output or make_scratch_path(spark, "unique")
    )
    return stored.select(SOURCE_FILE, *CORE_COLUMNS, "copies")


def cancel_reversed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each zone's mean tip percent before and after removing matched charge and reversal pairs."""
    return corrections.compute_means_net_of_reversals(
        cleaning.get_finite_trips(read_table(spark, folder, "trips"))
    )


def diff_reissued_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the records removed, added or changed in reissued files, for review before applying them."""
    stored, reissued = (
        read_table(spark, folder, name) for name in ("trips", "trips_reissued")
    )
    differences = corrections.diff_file_versions(stored, reissued)
    return differences.select(SOURCE_FILE, *CORE_COLUMNS, "old_copies", "new_copies")


def replace_reissued_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive trips by source file, then upsert reissued files, replacing any previous versions."""
    file_archive = archive.FileArchive(
        spark, output or make_scratch_path(spark, "files")
    )
    # Use small input splits, since a split spanning too many source files requires a sort on write.
    read_session = with_small_splits(spark)
    file_archive.create(read_table(read_session, folder, "trips"))
    file_archive.reissue(read_table(read_session, folder, "trips_reissued"))
    return file_archive.file_stats()


def store_trips_by_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the typed layouts partitioned by actual pickup month, and report each month's arrival delays."""
    layout_dfs = [read_table(spark, folder, name) for name in ("trips", "trips_recent")]
    return archive.compute_arrival_delays(
        archive.write_partitioned_by_month(
            layout_dfs, output or make_scratch_path(spark, "months")
        )
    )


def merge_monthly_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the stored zone-by-hour statistics, one delivery month at a time."""
    store = MonthlyStats(spark, output or make_scratch_path(spark, "stats"))
    store.merge_new_files(*get_trip_paths(folder))
    return store.stats().select(ZONE_ID, HOUR, TRIPS, AVG_PCT, "last_file_month")


def merge_zone_lookup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the manually maintained zone CSV into the published lookup, and count trips per location ID."""
    path = output or make_scratch_path(spark, "lookup")
    store = ZoneStore(spark, f"{path}/zones")
    store.replace(read_table(spark, folder, "zones"))
    changes = store.merge_csv(
        restore_lookup_csv(spark, folder, numbered=True), f"{path}/rejects"
    )
    return lookup.with_pickup_counts(changes, read_table(spark, folder, "trips"))


def export_zone_days_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export tip statistics per zone, day and hour as CSV for dashboard tools, and read the export back."""
    trips = cleaning.prepare_trips(read_table(spark, folder, "trips"))
    stats = aggregate_tip_stats(
        trips, ZONE_ID, date_of(PICKUP_TIME).alias(DATE), HOUR
    ).drop(SUM_PCT)
    export_df = lookup.with_zone_names(stats, read_table(spark, folder, "zones"))
    path = output or make_scratch_path(spark, "zone-days")
    exports.write_csv(export_df, path, trim=True)
    return exports.read_csv(spark, path, export_df.schema)


def export_trips_json(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export each trip's core columns and zone name as JSON Lines, and read the export back."""
    trips = cleaning.project_trips(read_table(spark, folder, "trips"))
    cleaned = cleaning.fill_missing_amounts(cleaning.mark_invalid_zones(trips))
    export_df = lookup.enrich_trips_with_zone_names(
        cleaned, read_table(spark, folder, "zones")
    ).drop("borough")
    path = output or make_scratch_path(spark, "trips")
    exports.write_json(export_df, path)
    return exports.read_json(spark, path, export_df.schema)
