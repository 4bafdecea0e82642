"""Streaming jobs that process all currently available files.

When rerun with the same ``output``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tipscope.schema import DROPOFF_ID, FARE, PICKUP_TIME, TIP, ZONE_ID
from tipscope.sources.dataset import TABLES, TRIP_LAYOUTS, read_table, get_table_glob
from tipscope.streaming.base import file_stream, trip_stream
from tipscope.streaming.rankings import (
    LiveHourlyStats,
    LiveRankings,
    MixedLayoutRankings,
)
from tipscope.streaming.timelines import DailyClose, PickupSpells, SlidingTips
from tipscope.streaming.trips import EnrichedTrips, TipAlerts, UniqueTrips
from tipscope.workspace import make_scratch_path


def stream_enrich_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append incoming trips enriched with zone, hour and tip percent, quarantining those without an id."""
    job = EnrichedTrips(
        spark,
        output or make_scratch_path(spark, "enriched"),
        read_table(spark, folder, "zones"),
    )
    return job.run(_read_table_stream(spark, folder))


def stream_zone_hour_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update tip statistics per zone and hour as trip files arrive."""
    job = LiveHourlyStats(
        spark,
        output or make_scratch_path(spark, "hourly"),
        read_table(spark, folder, "zones"),
    )
    return job.run(_read_table_stream(spark, folder))


def stream_top_zones(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and publish both top-20 rankings as trip files arrive."""
    job = LiveRankings(
        spark,
        output or make_scratch_path(spark, "rankings"),
        read_table(spark, folder, "zones"),
    )
    return job.run(_read_table_stream(spark, folder))


def stream_mixed_top_zones(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update both top-20 rankings from files of all layouts, reading each file once."""
    job = MixedLayoutRankings(
        spark,
        output or make_scratch_path(spark, "rankings"),
        read_table(spark, folder, "zones"),
    )
    return job.run(file_stream(spark, get_table_glob(folder, *TRIP_LAYOUTS)))


def stream_sliding_tips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain tip statistics per borough over a one-hour pickup-time window that slides every 15 minutes."""
    job = SlidingTips(
        spark,
        output or make_scratch_path(spark, "sliding"),
        read_table(spark, folder, "zones"),
    )
    return job.run(_read_table_stream(spark, folder))


def stream_daily_close(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain daily zone statistics, diverting trips outside their file's month so closed months stay unchanged."""
    return DailyClose(spark, output or make_scratch_path(spark, "daily")).run(
        _read_table_stream(spark, folder)
    )


def stream_pickup_spells(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize each zone's pickups and maintain tip statistics per session."""
    return PickupSpells(spark, output or make_scratch_path(spark, "spells")).run(
        _read_table_stream(spark, folder)
    )


def stream_dedupe_trips(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming trips, including those redelivered in a later month's file."""
    deduplicated_df = UniqueTrips(
        spark, output or make_scratch_path(spark, "unique")
    ).run(_read_table_stream(spark, folder))
    return deduplicated_df.select(ZONE_ID, DROPOFF_ID, PICKUP_TIME, FARE, TIP)


def stream_tip_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each recent trip whose tip percent exceeds its zone's historical 99th percentile."""
    job = TipAlerts(
        spark, output or make_scratch_path(spark, "alerts"), time_type="timestamp_ltz"
    )
    job.learn(read_table(spark, folder, "trips"))
    return job.run(_read_table_stream(spark, folder, "trips_recent"))


def _read_table_stream(
    spark: SparkSession, folder: str, table: str = "trips"
) -> DataFrame:
    return trip_stream(spark, get_table_glob(folder, table), TABLES[table])
