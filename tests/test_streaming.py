"""Streaming results match batch results regardless of file arrival order or failure point."""

import os
import shutil
from datetime import datetime
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_table,
    corrupt_column,
    snapshot_file_stats,
    sql_to_arrow,
    crash_on_call,
    trip,
    collect_tuples,
    write_parquet,
)
from tipscope.plans import streams, streams_sql
from tipscope.plans.catalog import get_all_queries
from tipscope.plans.common_sql import DATED_TRIPS
from tipscope.schema import RECENT_TRIP_SCHEMA, CORE_COLUMNS, ZONE_SCHEMA
from tipscope.sources import stores
from tipscope.sources.files import InputError
from tipscope.streaming.base import trip_stream
from tipscope.streaming.rankings import STATE_PARTITIONS
from tipscope.streaming.timelines import DailyClose, PickupSpells
from tipscope.streaming.trips import UniqueTrips

STREAMS = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ == streams.__name__
}


def remove_last_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a crash after the last write and force a batch replay."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_commit = max(
            (path for path in commits_dir.iterdir() if path.name.isdigit()),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_incremental_files_and_replays(
    spark, awkward_folder, tmp_path, name
):
    source_dir = Path(awkward_folder)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    streamed_table = (
        "trips_recent.parquet" if name == "stream_tip_alerts" else "trips.parquet"
    )
    shutil.copytree(source_dir, data_dir, ignore=shutil.ignore_patterns(streamed_table))
    (data_dir / streamed_table).mkdir()
    for part in sorted((source_dir / streamed_table).iterdir(), reverse=True):
        shutil.copy(part, data_dir / streamed_table)
        result = STREAMS[name](spark, str(data_dir), str(output_dir)).toArrow()
        remove_last_commit(output_dir)
    assert_same_table(
        result, sql_to_arrow(awkward_folder, getattr(streams_sql, name.upper()))
    )


def test_rejected_and_diverted_trips_are_stored_unchanged(
    spark, awkward_folder, tmp_path
):
    streams.stream_enrich_trips(spark, awkward_folder, str(tmp_path))
    streams.stream_daily_close(spark, awkward_folder, str(tmp_path))
    expected_sql = {
        "rejects": "FROM trips WHERE coalesce(pulocationid, -1) < 0",
        "diverted": f"""SELECT * EXCLUDE (pickup_hour, pickup_date, tip_pct) FROM {DATED_TRIPS}
                        WHERE date_diff('month', pickup_date, file_month) <> 0""",
    }
    for table, statement in expected_sql.items():
        assert_same_table(
            spark.read.parquet(str(tmp_path / table)).toArrow(),
            sql_to_arrow(awkward_folder, statement),
        )


def test_state_partition_count_is_independent_of_session_shuffle_partitions(
    spark, settings, small_folder, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "500"})
    with mock.patch.object(
        type(spark.conf), "set", side_effect=AssertionError("the session was changed")
    ):
        streams.stream_zone_hour_stats(spark, small_folder, str(tmp_path))
    assert (
        len(list(tmp_path.glob("checkpoints/stats/state/0/[0-9]*"))) == STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds an input file with one trip per given pickup time, if any, then runs the job."""
    input_dir = tmp_path / "inbox"

    def write_and_run(job, *pickup_times):
        if pickup_times:
            write_parquet(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
                [trip(time=time) for time in pickup_times],
            )
        return job.run(trip_stream(spark, str(input_dir), files_per_batch=1))

    return write_and_run


def test_late_trip_merges_sessions_across_month_boundary(spark, tmp_path, deliver):
    job = PickupSpells(spark, str(tmp_path / "job"))
    assert (
        deliver(
            job, "2023-01-31 23:15", "2023-02-01 00:45", "2023-02-01 01:15:00.000001"
        ).count()
        == 3
    )
    assert deliver(job, "2023-01-31 23:45").count() == 3
    assert collect_tuples(
        deliver(job, "2023-02-01 00:15").select("first_pickup", "last_pickup", "trips")
    )[0] == (
        datetime(2023, 1, 31, 23, 15),
        datetime(2023, 2, 1, 0, 45),
        4,
    )
    assert spark.read.parquet(job.path("spells")).count() == 2


def test_session_gap_must_divide_day_evenly(spark, tmp_path):
    with pytest.raises(ValueError, match="divide a day"):
        PickupSpells(spark, str(tmp_path), gap_minutes=7)


def test_batch_does_not_rewrite_other_month_partitions(spark, tmp_path, deliver):
    job = DailyClose(spark, str(tmp_path / "job"))
    deliver(job, "2023-01-10", "2023-02-10")
    february_snapshot = snapshot_file_stats(
        tmp_path / "job" / "days" / "pickup_month=2023-02"
    )
    assert collect_tuples(
        deliver(job, "2023-01-10").select("trips", "diverted_trips")
    ) == [(0, 1), (2, 0)]
    assert february_snapshot and february_snapshot == snapshot_file_stats(
        tmp_path / "job" / "days" / "pickup_month=2023-02"
    )


@pytest.mark.parametrize("step", ["write_marker", "replace_partitions"])
def test_crash_during_merge_does_not_lose_or_duplicate_trips(
    spark, tmp_path, deliver, step
):
    job = DailyClose(spark, str(tmp_path / "job"))
    deliver(job, "2023-01-10")
    with crash_on_call(stores, step), pytest.raises(StreamingQueryException):
        deliver(job, "2023-01-10", "2022-12-24")
    assert collect_tuples(deliver(job).select("trips", "diverted_trips")) == [
        (0, 1),
        (2, 0),
    ]
    assert spark.read.parquet(job.path("diverted")).count() == 1
    assert spark.streams.active == []


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, deliver):
    job = PickupSpells(spark, str(tmp_path / "job"))
    deliver(job, "2023-01-10")
    os.utime(
        write_parquet(
            tmp_path / "inbox" / "restored.parquet", [trip(time="2023-01-20")]
        ),
        (1e9, 1e9),
    )
    assert deliver(job).count() == 2


def test_polling_job_processes_new_files_while_running(spark, tmp_path):
    job = PickupSpells(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (query,) = job.start(
        trip_stream(spark, str(input_dir)), interval="100 milliseconds"
    )
    try:
        for day in (1, 2):
            # A leading dot hides the file from Spark until it is fully written.
            Path(
                write_parquet(input_dir / ".partial", [trip(time=f"2023-01-1{day}")])
            ).rename(input_dir / f"{day}.parquet")
            query.processAllAvailable()
            assert job.result().count() == day
    finally:
        query.stop()


@pytest.mark.parametrize("absent", CORE_COLUMNS)
def test_missing_required_column_fails_batch_until_file_is_fixed(
    spark, tmp_path, absent
):
    write_parquet(tmp_path / "zones.parquet", [], ZONE_SCHEMA)
    write_parquet(
        tmp_path / "trips.parquet" / "a.parquet", [trip(), trip(None, None, None, None)]
    )
    pq.write_table(
        make_arrow_table([trip(tip=4.0)]).drop_columns(absent),
        tmp_path / "trips.parquet" / "b.parquet",
    )
    with pytest.raises(InputError, match=f"b.parquet lacks {absent}"):
        streams.stream_top_zones(spark, str(tmp_path), str(tmp_path / "job"))
    assert list(tmp_path.glob("job/top*")) == []

    write_parquet(tmp_path / "trips.parquet" / "b.parquet", [trip(tip=4.0)])
    published_df = streams.stream_top_zones(spark, str(tmp_path), str(tmp_path / "job"))
    assert collect_tuples(published_df.select("avg_tip_pct")) == [(30.0,), (30.0,)]


def test_resumed_alert_stream_reuses_thresholds(spark, tmp_path):
    def write_and_resume(file_index, baseline_tip):
        write_parquet(
            tmp_path / "trips.parquet" / f"{file_index}.parquet",
            [trip(tip=baseline_tip)] * 100,
        )
        write_parquet(
            tmp_path / "trips_recent.parquet" / f"{file_index}.parquet",
            [trip(tip=5.0)],
            RECENT_TRIP_SCHEMA,
        )
        return collect_tuples(
            streams.stream_tip_alerts(
                spark, str(tmp_path), str(tmp_path / "job")
            ).select("threshold")
        )

    assert write_and_resume(1, baseline_tip=2.0) == [(20.0,)]
    thresholds_snapshot = snapshot_file_stats(tmp_path / "job" / "thresholds")
    assert write_and_resume(2, baseline_tip=9.0) == [(20.0,), (20.0,)]
    assert snapshot_file_stats(tmp_path / "job" / "thresholds") == thresholds_snapshot


def test_deduplication_reads_stored_trips_only_for_matching_dates_and_hashes(
    spark, tmp_path, deliver
):
    job = UniqueTrips(spark, str(tmp_path / "job"))
    deliver(job, "2023-01-10 08:00", "2023-01-11 08:00", "2023-01-12 08:00")
    other_date_path, unmatched_path = (
        next(tmp_path.glob(f"job/trips/*-01-{day}/*/*.parquet")) for day in (10, 11)
    )
    original_bytes = {
        path: path.read_bytes() for path in (other_date_path, unmatched_path)
    }
    corrupt_column(other_date_path, "trip_hash")
    corrupt_column(unmatched_path, "tip_amount")
    result_df = deliver(job, "2023-01-11 09:00", "2023-01-12 08:00", "2023-01-12 09:00")
    for path, contents in original_bytes.items():
        path.write_bytes(contents)
    assert len(result_df.collect()) == 5
