"""Boundary tests for the analysis operators, using small inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import NAN, make_df, trip, collect_tuples
from tipscope.operators import (
    audits,
    breakdowns,
    corrections,
    distributions,
    fares,
    quality,
    trends,
)
from tipscope.operators.cleaning import (
    get_dated_trips,
    get_finite_trips,
    get_paid_trips,
)
from tipscope.schema import ZONE_SCHEMA


def make_trips_with_tips(zone, *tip_pcts, **overrides):
    return [
        trip(zone, fare=100.0, tip=float(tip_pct), **overrides) for tip_pct in tip_pcts
    ]


def on_day(day):
    return datetime(2023, 1, 1, 12) + timedelta(days=day - 1)


def assert_rows(df, expected):
    assert collect_tuples(df) == [pytest.approx(row) for row in expected]


def test_deduplication_prefers_earliest_month_then_lowest_file_name(spark):
    source_files = [
        ("a", date(2023, 2, 1)),
        ("z", date(2023, 1, 1)),
        ("b", date(2023, 1, 1)),
    ]
    rows = [
        trip(None, None, tip=NAN, source_file=name, file_month=month)
        for name, month in source_files
    ]
    assert collect_tuples(
        corrections.deduplicate_trips(make_df(spark, rows)).select(
            "source_file", "copies"
        )
    ) == [("b", 3)]


def test_filter_new_trips_matches_nulls_nan_and_signed_zeros(spark):
    existing = make_df(spark, [trip(None, None, NAN, 0.0), trip(1, dolocationid=None)])
    incoming = make_df(
        spark,
        [trip(None, None, NAN, -0.0, source_file="later"), trip(None, dolocationid=1)],
    )
    assert collect_tuples(
        corrections.filter_new_trips(incoming, existing).select(
            "pulocationid", "dolocationid"
        )
    ) == [(None, 1)]


def test_reversals_are_matched_one_to_one(spark):
    rows = [trip(1)] * 3 + [trip(1, fare=-10.0, tip=-2.0), trip(1, fare=-10.0, tip=2.0)]
    rows += [trip(2, tip=None)] + [trip(2, fare=-10.0, tip=0.0)] * 2
    rows += [trip(3, None), trip(3, None, -10.0, -2.0)]
    assert_rows(
        corrections.compute_means_net_of_reversals(
            get_finite_trips(make_df(spark, rows))
        ),
        [(1, 5, 1, 1, 12, 40 / 3), (2, 3, 1, 1, 0, 0), (3, 2, 1, 0, 10, None)],
    )


def test_quantiles_interpolate_across_repeated_values(spark):
    trips = get_finite_trips(
        make_df(
            spark, make_trips_with_tips(1, 0, 0, 10, 50) + make_trips_with_tips(2, 7)
        )
    )
    assert_rows(
        distributions.zone_quantiles(trips),
        [(1, 4, 15, 0, 5, 20, 48.8), (2, 1, 7, 7, 7, 7, 7)],
    )


def test_trimmed_mean_drops_whole_rows_even_within_ties(spark):
    rows = make_trips_with_tips(1, 0, 0, *[10] * 16, 200, 200) + make_trips_with_tips(
        2, *[0] * 18, 190
    )
    assert_rows(
        distributions.trimmed_means(get_finite_trips(make_df(spark, rows))),
        [(1, 20, 18, 28, 20), (2, 19, 19, 10, 10)],
    )


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    trips = get_finite_trips(
        make_df(spark, make_trips_with_tips(1, 0, 10, 15, 15, 15, 20, 50, 56))
    )
    assert_rows(
        distributions.find_outlier_trips(trips).select(
            "tip_pct", "fence", "mean_points"
        ),
        [(56, 50, 7)],
    )


def test_tied_tip_percentages_share_percentile_across_zones(spark):
    percentiles = distributions.with_percentiles(
        get_finite_trips(
            make_df(
                spark,
                make_trips_with_tips(1, 0, 25, 25) + make_trips_with_tips(2, 25, 50),
            )
        )
    )
    assert_rows(
        percentiles.select("pulocationid", "zone_percentile", "city_percentile"),
        [(1, 1 / 3, 0.2), (1, 1, 0.8), (1, 1, 0.8), (2, 0.5, 0.8), (2, 1, 1)],
    )


def test_drift_compares_only_consecutive_months(spark):
    pcts_by_month = {1: (0, 25), 2: (0, 0, 25, 25), 3: (25, 50, 50, 50), 5: (0,)}
    rows = [
        row
        for month, tip_pcts in pcts_by_month.items()
        for row in make_trips_with_tips(1, *tip_pcts, file_month=date(2023, month, 1))
    ]
    assert collect_tuples(
        distributions.monthly_drift(get_finite_trips(make_df(spark, rows)))
    ) == [
        (1, date(2023, 2, 1), 4, 2, 0.0),
        (1, date(2023, 3, 1), 4, 4, 0.75),
    ]


def test_constant_tip_percentage_has_exactly_zero_stddev(spark):
    trips = get_finite_trips(
        make_df(spark, [trip(1, fare=7.0, tip=0.1)] * 49 + [trip(2)] * 29)
    ).repartition(7)
    assert collect_tuples(
        distributions.compute_confidence_intervals(trips).select(
            "pulocationid", "sd_tip_pct"
        )
    ) == [(1, 0.0)]


def test_equal_fares_share_a_decile(spark):
    trips = get_paid_trips(
        make_df(spark, [trip(fare=fare) for fare in (5.0, 5.0, 5.0, 8.0, 9.0)])
    )
    assert collect_tuples(
        fares.aggregate_by_fare_decile(trips).select("fare_decile", "trips")
    ) == [(1, 3), (7, 1), (9, 1)]


def test_regression_requires_fare_variance_and_correlation_requires_tip_variance(spark):
    amounts = {1: [(10, 3), (20, 5)], 2: [(10, 1), (10, 3)], 3: [(10, 3), (20, 3)]}
    rows = [
        trip(zone, fare=fare, tip=tip)
        for zone, pairs in amounts.items()
        for fare, tip in pairs
    ]
    assert_rows(
        fares.fit_tip_fare_regression(get_paid_trips(make_df(spark, rows))).drop(
            "trips"
        ),
        [(1, 80 / 3, 0.2, 1, 1), (2, 20, None, None, None), (3, 20, 0, 3, None)],
    )


def test_rolling_mean_spans_calendar_days_and_is_trip_weighted(spark):
    rows = (
        make_trips_with_tips(1, 10, 10, 10, time=on_day(1))
        + make_trips_with_tips(1, 50, time=on_day(7))
        + make_trips_with_tips(1, 0, time=on_day(8))
    )
    means = trends.compute_rolling_means(get_dated_trips(make_df(spark, rows)))
    assert_rows(
        means.selectExpr(
            "day(pickup_date)", "week_trips", "week_tip_pct", "running_tip_pct"
        ),
        [(1, 3, 10, 10), (7, 4, 20, 20), (8, 2, 25, 16)],
    )


def test_streak_ends_on_day_outside_top_k_or_without_trips(spark):
    rows = [trip(1, on_day(day)) for day in (1, 3, 4, 5, 6, 7)] + [
        trip(2, on_day(5), tip=9.0)
    ]
    assert collect_tuples(
        trends.compute_top_k_streaks(get_dated_trips(make_df(spark, rows)), k=1)
    ) == [
        (1, 5, 3, 2, date(2023, 1, 3)),
        (2, 1, 1, 1, date(2023, 1, 5)),
    ]


def test_anomaly_requires_fourteen_prior_days_with_nonzero_variance(spark):
    history = {1: [1, 3] * 7, 2: [1, 3] * 6 + [2], 3: [2] * 14}
    rows = [
        trip(zone, on_day(day), tip=tip)
        for zone, tips in history.items()
        for day, tip in enumerate([*tips, 9], 1)
    ]
    anomalies = trends.detect_daily_anomalies(get_dated_trips(make_df(spark, rows)))
    assert_rows(
        anomalies.select("pulocationid", "baseline_pct", "z"),
        [(1, 20, 7 / (14 / 13) ** 0.5)],
    )


def test_cube_distinguishes_subtotal_from_null_borough(spark):
    zones = make_df(spark, [(1, None, "Alpha", None)], ZONE_SCHEMA)
    cube = breakdowns.build_time_cube(
        get_finite_trips(make_df(spark, [trip(1), trip(1), trip(2)])), zones
    )
    assert collect_tuples(
        cube.filter("level IN (3, 7)").select("level", "borough", "trips", "zone_count")
    ) == [
        (3, "Unknown", 1, 1),
        (3, None, 2, 1),
        (7, None, 3, 2),
    ]


def test_route_means_include_return_trip_counts(spark):
    rows = [
        trip(src, dolocationid=dst)
        for src, dst in [(1, 1), (1, 2), (1, 2), (2, 1), (2, 3), (2, None)]
    ]
    routes = breakdowns.compute_route_means(get_finite_trips(make_df(spark, rows)))
    assert collect_tuples(
        routes.select("pulocationid", "dolocationid", "return_trips")
    ) == [
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 2),
        (2, 3, 0),
    ]


def test_hourly_gaps_sum_to_difference_between_weightings(spark):
    # The trip-weighted mean is 20 and the hour-weighted mean is 30.
    rows = make_trips_with_tips(1, 10, 10, 10) + make_trips_with_tips(
        1, 50, time="2023-01-10 17:00"
    )
    gaps = audits.decompose_weighting_gaps(get_finite_trips(make_df(spark, rows)))
    assert_rows(gaps.select("pickup_hour", "gap_points"), [(8, 2.5), (17, 7.5)])


def test_top_zone_drops_in_rank_when_outlier_is_excluded(spark):
    rows = (
        make_trips_with_tips(1, 4, 6, 1e20)
        + make_trips_with_tips(2, 25, 25)
        + make_trips_with_tips(3, 99)
    )
    ranked = audits.compute_rank_sensitivity(get_finite_trips(make_df(spark, rows)))
    assert_rows(
        ranked.select("position", "rest_position", "rest_tip_pct"),
        [(1, 2, 5), (2, None, None), (3, 1, 25)],
    )


def test_single_trip_top_zone_keeps_original_rank(spark):
    ranked = audits.compute_rank_sensitivity(
        get_finite_trips(
            make_df(
                spark, make_trips_with_tips(1, 20, 20) + make_trips_with_tips(2, 900)
            )
        )
    )
    assert collect_tuples(
        ranked.select("position", "rest_position", "pulocationid")
    ) == [(1, None, 2), (2, 1, 1)]


def test_daily_coverage_flags_missing_low_and_high_volume_days(spark):
    counts = dict.fromkeys(range(1, 32), 4) | {2: 0, 10: 2, 18: 7}
    rows = [
        trip(time=on_day(day)) for day, count in counts.items() for _ in range(count)
    ] + [trip(time=on_day(33))]
    flagged = quality.compute_daily_coverage(make_df(spark, rows)).filter(
        "status <> 'usual'"
    )
    assert collect_tuples(flagged.selectExpr("day(pickup_date)", "status")) == [
        (2, "missing"),
        (10, "thin"),
        (18, "heavy"),
    ]
