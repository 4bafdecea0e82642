"""End-to-end query tests that check edge cases on small datasets against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from tests.support import NAN, trip, collect_tuples, write_parquet
from tests.test_operators import assert_rows, make_trips_with_tips
from tipscope.plans import (
    audits,
    breakdowns,
    deliveries,
    distributions,
    rankings,
    streams,
)
from tipscope.sources.dataset import TABLES, get_table_path

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2023, month, 1) for month in range(1, 6))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Unspecified tables are empty."""

    def run_query(query, **tables):
        for table, schema in TABLES.items():
            write_parquet(
                get_table_path(str(tmp_path), table), tables.get(table, []), schema
            )
        return query(spark, str(tmp_path))

    return run_query


def make_text_trip(zone, time, **overrides):
    return trip(zone, None, **overrides) | {
        "tpep_pickup_datetime": time,
        "payment_type": "card",
    }


def test_each_layout_is_corrected_using_its_own_columns(run):
    result_df = run(
        audits.corrected_zone_ranking,
        trips=make_trips_with_tips(1, 10, 10, 40)
        + make_trips_with_tips(2, 90, source_file="old")
        + make_trips_with_tips(5, NAN),
        trips_reissued=make_trips_with_tips(2, 30, source_file="old")
        + make_trips_with_tips(6, 1, source_file="supplement"),
        trips_recent=[
            trip(3, tip=8.0),
            trip(3, fare=-10.0, tip=-8.0),
            trip(3, tip=0.5),
        ],
        trips_text=[make_text_trip(" 1.5", "junk", tip=7.0)] * 2,
        trips_export=[
            trip(4.0, JANUARY, tip=1.0),
            trip(4.0, JANUARY, fare=-10.0, tip=-1.0),
        ],
    )
    assert_rows(
        result_df.select(
            "pulocationid",
            "position",
            "trips",
            "avg_tip_pct",
            "raw_position",
            "raw_trips",
            "raw_tip_pct",
        ),
        [
            (1, 1, 3, 40, 3, 5, 40),
            (2, 2, 1, 30, 2, 1, 90),
            (3, 3, 1, 5, 4, 3, 85 / 3),
            (4, None, None, None, 5, 2, 5),
            (5, None, None, None, 1, 1, "nan"),
            (6, 4, 1, 1, None, None, None),
        ],
    )


def test_raw_positions_match_published_rankings(spark, typical_folder):
    published_zones = [
        row.pulocationid
        for row in rankings.job_by_trip(spark, typical_folder).collect()
    ]
    raw_df = audits.corrected_zone_ranking(spark, typical_folder).filter(
        "raw_position <= 20"
    )
    assert [
        zone
        for _, zone in collect_tuples(raw_df.select("raw_position", "pulocationid"))
    ] == published_zones
    baseline_positions, fragility_positions = (
        collect_tuples(query(spark, typical_folder).select("position", "pulocationid"))
        for query in (rankings.zone_avg_by_trip, audits.zone_rank_fragility)
    )
    assert fragility_positions == baseline_positions


def test_totals_are_reconciled_against_layout_specific_charges(run):
    result_df = run(
        audits.reconcile_trip_totals,
        trips=[
            trip(total_amount=total, extra=0.5)
            for total in (12.5, 12.504, 15.0, 11.5, None, NAN)
        ],
        trips_recent=[
            trip(total_amount=total, cordon_fee=0.75, vendorid=2, source_file="new")
            for total in (12.75, 12)
        ],
    )
    assert_rows(
        result_df,
        [("january", -1, 6, 2, 2, 1.5, 2.5), ("new", 2, 2, 0, 1, -0.75, 0.75)],
    )


def test_day_coverage_includes_all_layouts_and_flags_missing_months(run):
    time_strings = ("2023-02-06T01", "02/07/2023 8 AM", "2023-02")
    result_rows = run(
        audits.delivery_day_coverage,
        trips_export=[trip(1.0, date(2023, 1, 5))],
        trips_text=[
            make_text_trip("1", time, file_month=FEBRUARY) for time in time_strings
        ],
        trips=[
            trip(time=time, file_month=APRIL) for time in ("2023-04-08", "2023-03-31")
        ],
        trips_recent=[
            trip(time=datetime(2023, 5, 1, 0, 30, tzinfo=UTC), file_month=MAY)
        ],
    ).collect()
    assert len(result_rows) == 31 + 28 + 31 + 30 + 31
    covered_days = sorted(
        (row.pickup_date.month, row.pickup_date.day)
        for row in result_rows
        if row.status != "missing"
    )
    assert covered_days == [(1, 5), (2, 6), (2, 7), (4, 8), (5, 1)]


def test_reissue_diff_lists_only_records_with_changed_counts(run):
    result_df = run(
        deliveries.diff_reissued_files,
        trips=make_trips_with_tips(1, NAN, 5, 5, 7)
        + make_trips_with_tips(None, 1)
        + make_trips_with_tips(9, 9, source_file="January"),
        trips_reissued=make_trips_with_tips(1, NAN, 5, 8)
        + make_trips_with_tips(None, 1)
        + make_trips_with_tips(1, 5, source_file="supplement"),
    )
    assert collect_tuples(
        result_df.select("source_file", "tip_amount", "old_copies", "new_copies")
    ) == [
        ("january", 5, 2, 1),
        ("january", 7, 1, 0),
        ("january", 8, 0, 1),
        ("supplement", 5, 0, 1),
    ]


def test_lookup_coverage_assigns_first_matching_status(run):
    result_df = run(
        deliveries.lookup_coverage,
        trips=[trip(None), trip(-1, file_month=MARCH), trip(0), trip(2)],
        zones=[(zone, None, None, None) for zone in (-5, 2, 3)],
    )
    assert collect_tuples(result_df) == [
        (-5, "invalid", 0, None, None),
        (-1, "invalid", 2, JANUARY, MARCH),
        (0, "unlisted", 1, JANUARY, JANUARY),
        (2, "matched", 1, JANUARY, JANUARY),
        (3, "unused", 0, None, None),
    ]


def test_hourly_top_ten_breaks_ties_by_lowest_zone_id(run):
    rows = [
        row for zone in range(1, 10) for row in make_trips_with_tips(zone, 50 + zone)
    ]
    rows += (
        make_trips_with_tips(20, 5)
        + make_trips_with_tips(21, 5.0000004)
        + make_trips_with_tips(21, 1, time=None)
    )
    result_df = run(breakdowns.top_zones_per_hour, trips=rows)
    expected = [
        (-1, 1, 21),
        *((8, 10 - zone, zone) for zone in range(9, 0, -1)),
        (8, 10, 20),
    ]
    assert (
        collect_tuples(result_df.select("pickup_hour", "position", "pulocationid"))
        == expected
    )


def test_borough_mean_includes_zones_outside_top_ten_and_null_borough_is_excluded(run):
    result_df = run(
        breakdowns.top_zones_per_borough,
        trips=[
            row
            for zone in range(1, 15)
            for row in make_trips_with_tips(zone, *[zone] * zone)
        ],
        zones=[
            *((zone, "North", "z", None) for zone in range(1, 12)),
            (12, "north", "z", None),
            (13, None, "z", None),
        ],
    )
    expected = [("North", 12 - zone, zone, 6) for zone in range(11, 1, -1)]
    expected += [("Unknown", 1, 14, 14), ("north", 1, 12, 12)]
    assert_rows(
        result_df.select("borough", "position", "pulocationid", "borough_tip_pct"),
        expected,
    )


def test_best_and_worst_hour_ties_resolve_to_earliest_hour(run):
    tip_pcts_by_hour = {3: [30], 5: [30.0000004], 7: [5, 15], 9: [10, 10]}
    rows = [
        row
        for hour, values in tip_pcts_by_hour.items()
        for row in make_trips_with_tips(1, *values, time=f"2023-01-10 0{hour}:00")
    ]
    rows += make_trips_with_tips(1, 99, 99, 99, time=None)
    assert_rows(
        run(breakdowns.zone_best_worst_hour, trips=rows), [(1, 4, 3, 30, 7, 10, 7)]
    )


def test_matrix_cell_is_null_without_trips_and_zero_without_tips(run):
    rows = make_trips_with_tips(1, 10, time="2023-01-10 23:59") + make_trips_with_tips(
        1, 20, time="2023-06-01 23:00"
    )
    rows += make_trips_with_tips(1, 0, time="2023-01-11") + make_trips_with_tips(
        1, 7, NAN, time=None
    )
    result_df = run(breakdowns.zone_hour_matrix, trips=rows)
    assert_rows(result_df, [(1, "Unknown", "Unknown", 4, 0, *[None] * 22, 15, 7)])


def test_previous_month_rank_can_exceed_top_n_and_is_null_after_gap(run):
    rows = [
        row for zone in range(1, 22) for row in make_trips_with_tips(zone, 100 - zone)
    ]
    later_rows = make_trips_with_tips(
        21, 9, time="2023-02-28 23:59"
    ) + make_trips_with_tips(21, 8, time="2023-04-01")
    result_df = run(breakdowns.monthly_top_zones, trips=rows + later_rows).filter(
        "pulocationid = 21"
    )
    expected = [(2, 1, 21, 79), (4, 1, None, None)]
    assert_rows(
        result_df.selectExpr(
            "month(pickup_month)", "position", "previous_position", "previous_tip_pct"
        ),
        expected,
    )


def test_null_payment_type_maps_to_minus_one_and_negative_tip_counts_as_untipped(run):
    unknown_payment_rows = make_trips_with_tips(
        1, 30, payment_type=None
    ) + make_trips_with_tips(1, -10, payment_type=-1)
    result_df = run(
        breakdowns.tips_by_payment_type,
        trips=unknown_payment_rows
        + make_trips_with_tips(1, 0, 0, 0, NAN, payment_type=2),
    )
    assert_rows(result_df, [(1, -1, 2, 0.4, 0.5, 10, 30), (1, 2, 3, 0.6, 0, 0, None)])


def test_histogram_clamps_out_of_range_values_to_edge_bins(run):
    rows = make_trips_with_tips(
        1, -900, -0.5, 0, 0.9, 99.9, 100, 1e30, 25
    ) + make_trips_with_tips(2, 25)
    result_df = run(
        distributions.trip_tip_histogram, trips=rows, zones=[(1, None, "z", None)]
    )
    nonempty_bins = [
        (None, -1, 2, 0.25),
        (None, 0, 2, 0.5),
        (None, 25, 1, 0.625),
        (None, 99, 1, 0.75),
        (None, 100, 2, 1),
    ]
    assert_rows(
        result_df.filter("frequency > 0"), [("Unknown", 25, 1, 1), *nonempty_bins]
    )
    assert result_df.count() == 2 * 102


def test_sliding_window_includes_start_and_excludes_end(run):
    rows = make_trips_with_tips(1, 10, time="2023-01-31 23:15") + make_trips_with_tips(
        1, 30, time="2023-02-01 00:14:59.999999"
    )
    rows += make_trips_with_tips(1, 70, time="2023-02-01 00:15")
    result_df = run(
        streams.stream_sliding_tips, trips=rows, zones=[(1, None, "z", None)]
    ).filter("borough IS NULL")
    assert_rows(
        result_df.selectExpr(
            "date_format(window_start, 'HH:mm')", "trips", "avg_tip_pct", "max_tip_pct"
        ),
        [
            ("00:00", 2, 50, 70),
            ("00:15", 1, 70, 70),
            *((start, 1, 10, 10) for start in ("22:30", "22:45", "23:00")),
            ("23:15", 2, 20, 30),
            *((start, 2, 50, 70) for start in ("23:30", "23:45")),
        ],
    )


def test_backtest_ranks_using_only_prior_months(run):
    # Zone 1 averages 20% by trip, missing the top 20. By hour it averages 30% and displaces zone 21, the last tied at 25%.
    history_rows = (
        make_trips_with_tips(1, 10, 10, 10)
        + make_trips_with_tips(1, 50, time=None)
        + [trip(zone, tip=2.5) for zone in range(2, 22)]
    )
    later_rows = make_trips_with_tips(
        1, 1, 2, 3, 90, file_month=MARCH
    ) + make_trips_with_tips(99, 5, file_month=MAY)
    result_df = run(audits.backtest_rankings, trips=history_rows + later_rows)
    assert_rows(
        result_df.withColumn("file_month", result_df.file_month.cast("string")),
        [
            ("hour", "2023-03-01", 4, 24, 2.5, 0, None, None),
            ("hour", "2023-05-01", 0, None, None, 1, 5, 5),
            ("trip", "2023-03-01", 0, None, None, 4, 24, 2.5),
            ("trip", "2023-05-01", 0, None, None, 1, 5, 5),
        ],
    )


def test_variance_is_decomposed_by_zone_and_hour(run):
    rows = (
        make_trips_with_tips(1, 8, 12)
        + make_trips_with_tips(1, 20, 20, time=None)
        + make_trips_with_tips(2, 30, 30)
        + make_trips_with_tips(2, 40, 40, time=None)
    )
    assert_rows(
        run(audits.tip_variance_explained, trips=rows),
        [
            ("tip_pct", "hour", 8, 2, 126, 25, 25 / 126),
            ("tip_pct", "zone", 8, 2, 126, 100, 100 / 126),
            ("tip_pct", "zone_hour", 8, 4, 126, 125, 125 / 126),
            ("tipped", "hour", 8, 2, 0, 0, None),
            ("tipped", "zone", 8, 2, 0, 0, None),
            ("tipped", "zone_hour", 8, 4, 0, 0, None),
        ],
    )
