"""Check that fits with a unique solution match a reference solution computed on the full dataset."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import make_df, sql_to_pandas, trip, collect_tuples
from tipscope.models.clustering import cluster_profiles
from tipscope.models.effects import fit_zone_and_hour_effects
from tipscope.models.smoothing import compute_smoothed_means
from tipscope.operators.cleaning import get_finite_trips
from tipscope.operators.distributions import huber_means
from tipscope.plans import distributions, learning
from tipscope.plans.common_sql import DATED_TRIPS, FINITE_TRIPS


@pytest.fixture(params=["small_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def collect_by_zone(df, column):
    return dict(df.select("pulocationid", column).collect())


def huber_by_bisection(values):
    def find_root_bound(has_root_above):
        low, high = min(values) - 10, max(values) + 10
        for _ in range(200):
            mid = (low + high) / 2
            residual_sum = np.clip(np.asarray(values) - mid, -10, 10).sum()
            low, high = (mid, high) if has_root_above(residual_sum) else (low, mid)
        return low

    return (
        find_root_bound(lambda x: x > 1e-9) + find_root_bound(lambda x: x > -1e-9)
    ) / 2


def test_robust_mean_matches_huber_location(spark, folder):
    tip_pcts = sql_to_pandas(folder, FINITE_TRIPS).groupby("pulocationid").tip_pct
    actual = (
        distributions.zone_robust_mean(spark, folder)
        .toPandas()
        .set_index("pulocationid")
    )
    assert actual.robust_tip_pct.to_dict() == pytest.approx(
        tip_pcts.agg(huber_by_bisection).to_dict(), abs=1e-7
    )
    assert actual.avg_tip_pct.to_dict() == pytest.approx(tip_pcts.mean().to_dict())
    assert actual.trips.to_dict() == tip_pcts.size().to_dict()


def test_robust_mean_handles_breakpoint_and_non_unique_roots(spark):
    rng = np.random.default_rng(3)
    cases = [
        [7],
        [0, 20],
        [0, 100],
        [0, 0, 100, 900],
        [0, 10, 20],
        [-1e18, 4, 6],
        [1e18],
        [0, 19.999999],
    ]
    cases += [
        rng.integers(0, 9, rng.integers(1, 9)) * step
        for step in (5, 10, 10 / 3)
        for _ in range(100)
    ]
    rows = [
        (zone, float(value)) for zone, values in enumerate(cases) for value in values
    ]
    actual = collect_by_zone(
        huber_means(make_df(spark, rows, "pulocationid bigint, tip_pct double")),
        "robust_tip_pct",
    )
    assert actual == pytest.approx(
        dict(enumerate(map(huber_by_bisection, cases))), rel=1e-9, abs=1e-6
    )


def test_zone_and_hour_effects_match_least_squares_solution(spark, folder):
    trips = sql_to_pandas(folder, FINITE_TRIPS)
    zones, hours = (
        pd.get_dummies(trips[name], dtype=float)
        for name in ("pulocationid", "pickup_hour")
    )
    solution = np.linalg.lstsq(np.hstack([zones, hours]), trips.tip_pct)[0]
    levels, effects = np.split(solution, [zones.shape[1]])
    offset = (hours @ effects).mean()

    actual = learning.zone_hour_effects(spark, folder)
    assert collect_by_zone(actual, "zone_level") == pytest.approx(
        dict(zip(zones.columns, levels + offset)), abs=1e-5
    )
    assert dict(actual.select("pickup_hour", "hour_effect").collect()) == pytest.approx(
        dict(zip(hours.columns, effects - offset)), abs=1e-5
    )


def test_hour_effects_are_centred_per_connected_component(spark):
    rows = [trip(1, "2023-01-01 01:00", tip=1.0)] * 3 + [
        trip(1, "2023-01-01 02:00", tip=3.0),
        trip(2, None, tip=9.0),
    ]
    actual = collect_tuples(
        fit_zone_and_hour_effects(get_finite_trips(make_df(spark, rows)))
    )
    np.testing.assert_allclose(
        actual, [(1, 1, 3, 15, -5), (1, 2, 1, 15, 15), (2, -1, 1, 90, 0)], atol=1e-9
    )


def reference_smoothing(folder):
    zones = sql_to_pandas(
        folder,
        f"SELECT pulocationid, count(*) AS n, avg(tip_pct) AS own FROM {FINITE_TRIPS} GROUP BY 1",
    )
    routes = sql_to_pandas(
        folder,
        f"SELECT pulocationid, dolocationid FROM {FINITE_TRIPS} WHERE pulocationid <> dolocationid",
    )
    zone_index = {zone: index for index, zone in enumerate(zones.pulocationid)}
    weights = np.zeros((len(zones), len(zones)))
    for src, dst in routes.itertuples(index=False):
        if dst in zone_index:
            weights[zone_index[src], zone_index[dst]] += 1
            weights[zone_index[dst], zone_index[src]] += 1
    degree = weights.sum(axis=1)
    raw_means = zones.own.to_numpy()
    n = zones.n.to_numpy()
    smoothed = raw_means
    for _ in range(2000):
        smoothed = np.where(
            degree > 0,
            (n * raw_means + 50 * (weights @ smoothed) / np.maximum(degree, 1))
            / (n + 50),
            raw_means,
        )
    return dict(zip(zones.pulocationid, smoothed))


def test_smoothing_converges_to_fixed_point(spark, folder):
    actual = collect_by_zone(learning.smooth_zone_tips(spark, folder), "smooth_tip_pct")
    assert actual == pytest.approx(reference_smoothing(folder), rel=1e-9)


def test_smoothing_handles_many_sparse_zones(spark):
    num_zones, rng = 12_000, np.random.default_rng(0)
    pickups = np.repeat(np.arange(num_zones), rng.integers(1, 6, num_zones))
    dropoffs = (pickups + rng.integers(1, num_zones, len(pickups))) % num_zones
    tip_pcts = rng.exponential(20, len(pickups))
    trips = spark.createDataFrame(
        pa.table(
            {"pulocationid": pickups, "dolocationid": dropoffs, "tip_pct": tip_pcts}
        )
    )

    pct_sums = np.bincount(pickups, tip_pcts)
    src = np.append(pickups, dropoffs)
    dst = np.append(dropoffs, pickups)
    expected = np.zeros(num_zones)
    for _ in range(1000):
        expected = (
            pct_sums + 50 * np.bincount(src, expected[dst]) / np.bincount(src)
        ) / (np.bincount(pickups) + 50)
    actual = collect_by_zone(
        compute_smoothed_means(trips, tolerance=1e-4), "smooth_tip_pct"
    )
    assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-4)


def test_smoothing_converges_on_cycle_of_single_trip_zones(spark):
    tips = np.array([90.0, 0, 1, 2, 3, 4, 5, 6])
    rows = [
        trip(zone, tip=tip, dolocationid=(zone + 1) % len(tips))
        for zone, tip in enumerate(tips)
    ]
    weights = (
        np.roll(np.eye(len(tips)), 1, axis=0) + np.roll(np.eye(len(tips)), -1, axis=0)
    ) / 2
    expected = np.linalg.solve(6 * np.eye(len(tips)) - 5 * weights, tips * 10)
    actual = compute_smoothed_means(
        get_finite_trips(make_df(spark, rows)), strength=5, tolerance=1e-4
    )
    assert collect_by_zone(actual, "smooth_tip_pct") == pytest.approx(
        dict(enumerate(expected)), rel=1e-4
    )


def test_smoothing_preserves_mean_of_isolated_zone(spark):
    rows = [
        trip(1, dolocationid=1),
        trip(1, tip=4.0, dolocationid=77),
        trip(2, tip=1.0, dolocationid=None),
    ]
    assert collect_by_zone(
        compute_smoothed_means(get_finite_trips(make_df(spark, rows))), "smooth_tip_pct"
    ) == {1: 30.0, 2: 10.0}


def squared_distances(profiles, labels):
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    return ((profiles[:, None] - centroids) ** 2).sum(axis=2)


def test_clustering_converges_and_is_no_worse_than_quartile_baseline(spark, folder):
    trips = sql_to_pandas(
        folder,
        f"SELECT pulocationid, pickup_hour, (tip_pct > 0)::DOUBLE AS tipped FROM {DATED_TRIPS}",
    )
    zone_shares = trips.groupby("pulocationid").tipped.mean()
    hourly_shares = trips.pivot_table("tipped", "pulocationid", "pickup_hour").reindex(
        columns=range(24)
    )
    profiles = hourly_shares.apply(lambda shares: shares.fillna(zone_shares)).to_numpy()
    quartiles = np.empty(len(zone_shares), dtype=int)
    for label, members in enumerate(
        np.array_split(np.argsort(zone_shares.to_numpy(), kind="stable"), 4)
    ):
        quartiles[members] = label

    actual = (
        learning.cluster_zone_profiles(spark, folder)
        .toPandas()
        .sort_values("pulocationid")
    )
    labels = actual.cluster.to_numpy()
    row_indices = np.arange(len(actual))
    distances = squared_distances(profiles, labels)
    np.testing.assert_allclose(np.stack(actual.profile), profiles)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances[row_indices, labels] <= distances.min(axis=1) + 1e-12).all()
    assert (
        distances[row_indices, labels].sum()
        <= squared_distances(profiles, quartiles)[row_indices, quartiles].sum()
    )


@pytest.mark.parametrize(
    "shares",
    [
        [0.1],
        [0.1] * 9,
        [0.1] * 8 + [0.7],
        [0.1, 0.1, 0.3],
        [0.1] * 30 + [0.2, 0.3, 0.9],
        [0, 0.1, 0.5, 1],
    ],
)
def test_cluster_count_matches_distinct_profiles_up_to_k(spark, shares):
    rows = [
        (zone, float(share), [float(share)] * 24) for zone, share in enumerate(shares)
    ]
    profiles = spark.createDataFrame(
        rows, "pulocationid bigint, tipped_share double, profile array<double>"
    )
    assignments = {
        (row.profile[0], row.cluster) for row in cluster_profiles(profiles).collect()
    }
    assert (
        len(assignments)
        == len({cluster for _, cluster in assignments})
        == len(set(shares))
    )
