"""Jobs that persist tables write the correct files, including on reruns and after partial failures."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error, when

from tests.support import (
    SimulatedCrash,
    corrupt_column,
    snapshot_file_stats,
    make_df,
    crash_on_call,
    trip,
    collect_tuples,
    write_parquet,
)
from tipscope.jobs.archive import (
    FileArchive,
    quarantine_trips,
    write_partitioned_by_month,
)
from tipscope.jobs.monthly_stats import MonthlyStats
from tipscope.jobs.rank import load_trips
from tipscope.jobs.zone_store import ZoneStore
from tipscope.operators.cleaning import normalize_trips
from tipscope.plans import deliveries
from tipscope.schema import DELIVERY_COLUMNS, RECENT_TRIP_SCHEMA, ZONE_SCHEMA
from tipscope.sources import stores
from tipscope.sources.dataset import read_table


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_folder, tmp_path
):
    trips_df = read_table(spark, awkward_folder, "trips")
    paths = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    quarantine_trips(trips_df.union(trips_df), *paths)
    quarantine_trips(trips_df, *paths)
    accepted_df, quarantined_df = map(spark.read.parquet, paths)
    assert collect_tuples(
        accepted_df.unionByName(quarantined_df.drop("verdict"))
    ) == collect_tuples(trips_df)
    assert {row.verdict for row in quarantined_df.collect()} == {
        "bad_location",
        "no_time",
        "bad_fare",
        "bad_tip",
    }


def test_profile_report_lists_column_types_per_file(spark, awkward_folder, tmp_path):
    deliveries.profile_trip_files(spark, awkward_folder, str(tmp_path))
    assert collect_tuples(
        spark.read.json(str(tmp_path))
        .select("layout", "id_type", "time_type", "tip_type")
        .distinct()
    ) == [
        ("trips", "bigint", "timestamp_ntz", "double"),
        ("trips_export", "double", "date", "double"),
        ("trips_recent", "int", "timestamp", "double"),
        ("trips_text", "string", "string", "double"),
    ]


def test_deduplicated_trips_are_stored_with_all_columns(
    spark, awkward_folder, tmp_path
):
    deliveries.dedupe_trips(spark, awkward_folder, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path)).drop("copies")
    assert set(collect_tuples(stored_df)) <= set(
        collect_tuples(read_table(spark, awkward_folder, "trips"))
    )


def test_partitioning_by_month_preserves_columns_and_values(spark, tmp_path):
    old_df = make_df(spark, [trip(time=None, passenger_count=1.5)])
    end_of_january = datetime(2024, 1, 31, 23, 59, tzinfo=UTC)
    new_df = make_df(
        spark,
        [trip(time=end_of_january, cordon_fee=0.75, passenger_count=2**53 + 1)],
        RECENT_TRIP_SCHEMA,
    )
    write_partitioned_by_month([make_df(spark, [trip()])], str(tmp_path))
    stored_df = write_partitioned_by_month([old_df, new_df], str(tmp_path))

    assert sorted(path.name for path in tmp_path.glob("*=*")) == [
        "pickup_month=2024-01",
        "pickup_month=unknown",
    ]
    assert set(stored_df.columns) >= {*old_df.columns, *new_df.columns}
    assert collect_tuples(
        stored_df.select(
            "tpep_pickup_datetime",
            "cordon_fee",
            "passenger_count",
            "passenger_count_exact",
        )
    ) == [
        (datetime(2024, 1, 31, 23, 59), 0.75, 2.0**53, 2**53 + 1),
        (None, None, 1.5, None),
    ]


def test_reissue_is_idempotent_and_rewrites_only_affected_files(spark, tmp_path):
    archive = FileArchive(spark, str(tmp_path))
    archive.create(
        make_df(
            spark,
            [
                trip(source_file="kept"),
                trip(source_file="old"),
                trip(2, source_file="old"),
            ],
        )
    )
    (unaffected_uri,) = {
        row[0]
        for row in archive.trips()
        .filter("source_file = 'kept'")
        .select(input_file_name())
        .collect()
    }
    stats_before = snapshot_file_stats(tmp_path)[unaffected_uri.removeprefix("file://")]
    reissued_df = make_df(
        spark, [trip(tip=5.0, source_file="old"), trip(source_file="extra")]
    )

    with pytest.raises(Exception, match="stopped"):
        archive.reissue(
            reissued_df.withColumn(
                "vendorid", when(col("tip_amount") > 4, raise_error("stopped"))
            )
        )
    for _ in range(2):
        archive.reissue(reissued_df)
        assert collect_tuples(archive.file_stats()) == [
            ("extra", 1, "added", 1, 20.0),
            ("kept", 1, "kept", 1, 20.0),
            ("old", 1, "replaced", 1, 50.0),
        ]
    assert (
        snapshot_file_stats(tmp_path)[unaffected_uri.removeprefix("file://")]
        == stats_before
    )


def make_delivery(spark, *months):
    rows = [
        trip(
            tip=float(month),
            source_file=f"file {month}",
            file_month=date(2023, month, 1),
        )
        for month in months
    ]
    return normalize_trips(make_df(spark, rows), drop_invalid=False)


def collect_totals(store):
    return collect_tuples(
        store.stats().select("trips", "avg_tip_pct", F.month("last_file_month"))
    )


def test_files_are_merged_exactly_once_in_any_order(spark, tmp_path):
    store = MonthlyStats(spark, str(tmp_path))
    for months in ([6], [1], [6], [1, 2]):
        store.merge(make_delivery(spark, *months))
    store.merge(
        normalize_trips(
            make_df(spark, [trip(None, source_file="no valid trip")]),
            drop_invalid=False,
        )
    )
    assert collect_totals(store) == [(3, 30.0, 6)]
    assert [name for _, name in collect_tuples(store.merged_files())] == [
        "file 1",
        "no valid trip",
        "file 2",
        "file 6",
    ]


def test_trips_from_merged_files_are_not_reread(spark, tmp_path):
    def load_and_merge(*paths):
        store.merge_by_month(
            load_trips(spark, *paths, drop_invalid=False, keep=DELIVERY_COLUMNS)
        )

    store = MonthlyStats(spark, str(tmp_path / "stats"))
    old_path = write_parquet(tmp_path / "old.parquet", [trip(tip=1.0)])
    load_and_merge(old_path)
    corrupt_column(old_path, "tip_amount")
    load_and_merge(
        old_path,
        write_parquet(
            tmp_path / "new.parquet", [trip(tip=3.0, source_file="supplement")]
        ),
    )
    assert collect_totals(store) == [(2, 20.0, 1)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(old_path).select("tip_amount").collect()


def test_processed_files_are_not_reopened_and_manifest_is_append_only(spark, tmp_path):
    store = MonthlyStats(spark, str(tmp_path / "stats"))
    input_dir = tmp_path / "in box"
    old_path = write_parquet(input_dir / "old [1] 50%.parquet", [trip(tip=1.0)])
    store.merge_new_files(str(input_dir))
    manifest_snapshot = snapshot_file_stats(tmp_path / "stats" / "files")

    corrupt_column(old_path, "source_file")
    write_parquet(input_dir / "sent again.parquet", [trip(tip=1.0)])
    write_parquet(input_dir / "new.parquet", [trip(tip=3.0, source_file="supplement")])
    store.merge_new_files(str(input_dir))
    merged_snapshot = snapshot_file_stats(tmp_path / "stats")
    store.merge_new_files(str(input_dir))
    assert collect_totals(store) == [(2, 20.0, 1)]
    assert (
        manifest_snapshot
        and manifest_snapshot.items()
        < merged_snapshot.items()
        == snapshot_file_stats(tmp_path / "stats").items()
    )


@pytest.mark.parametrize(
    "step, call", [("write_marker", 1), ("write_marker", 3), ("write_table", 4)]
)
def test_backlog_merge_resumes_after_crash(spark, tmp_path, step, call):
    backlog_df = make_delivery(spark, 1, 2, 6)
    with crash_on_call(stores, step, call), pytest.raises(SimulatedCrash):
        MonthlyStats(spark, str(tmp_path)).merge_by_month(backlog_df)
    resumed_store = MonthlyStats(spark, str(tmp_path))
    resumed_store.merge_by_month(backlog_df)
    merged_snapshot = snapshot_file_stats(tmp_path)
    resumed_store.merge_by_month(backlog_df)
    assert collect_totals(resumed_store) == [(3, 30.0, 6)]
    assert snapshot_file_stats(tmp_path) == merged_snapshot


def test_lookup_upsert_is_idempotent(spark, tmp_path):
    (tmp_path / "new.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n2,,Moved,b\n3,East,New,c\nx,East,Bad,d\n"
    )
    store = ZoneStore(spark, str(tmp_path / "zones"))
    store.replace(
        make_df(
            spark, [(1, "North", "Stays", "a"), (2, "North", "Old", "a")], ZONE_SCHEMA
        )
    )
    for expected_actions in (
        ["retained", "updated", "inserted"],
        ["retained", "unchanged", "unchanged"],
    ):
        changes_df = store.merge_csv(
            str(tmp_path / "new.csv"), str(tmp_path / "rejects")
        )
        assert [row[-1] for row in collect_tuples(changes_df)] == expected_actions
        assert collect_tuples(store.zones()) == [
            (1, "North", "Stays", "a"),
            (2, None, "Moved", "b"),
            (3, "East", "New", "c"),
        ]
        assert collect_tuples(spark.read.parquet(str(tmp_path / "rejects"))) == [
            (3, "x", "East", "Bad", "d")
        ]
