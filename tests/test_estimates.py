"""Tests that sketch, sampling and bootstrap estimates match brute-force results within their stated error bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.support import make_df, sql_to_pandas, trip, collect_tuples, write_parquet
from tipscope.jobs.rank import load_trips
from tipscope.models.bootstrap import bootstrap_top_k_shares
from tipscope.operators import sketches
from tipscope.operators.cleaning import get_finite_trips
from tipscope.operators.sampling import bernoulli_sample, stratified_sample_by_zone
from tipscope.plans import estimates
from tipscope.plans.common_sql import FINITE_TRIPS, PAID_TRIPS, PREPARED_TRIPS
from tipscope.schema import CORE_COLUMNS
from tipscope.sources.dataset import read_table, with_row_key


@pytest.fixture(params=["typical_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    assert_ranks_within_bound(
        estimates.approx_tip_quantiles(spark, folder),
        sql_to_pandas(folder, FINITE_TRIPS),
    )


def test_approx_quantile_rank_error_is_bounded_for_group_much_larger_than_sketch(spark):
    trips_df = spark.range(200_000, numPartitions=7).selectExpr(
        "1L AS pulocationid", "8 AS pickup_hour", "double(id * id % 100003) AS tip_pct"
    )
    assert_ranks_within_bound(
        sketches.estimate_hourly_quantiles(trips_df), trips_df.toArrow().to_pandas()
    )


def assert_ranks_within_bound(quantiles_df, trips_pdf):
    tip_pcts = {
        key: group.to_numpy()
        for key, group in trips_pdf.groupby(["pulocationid", "pickup_hour"]).tip_pct
    }
    rows = quantiles_df.collect()
    assert len(rows) == len(tip_pcts)
    for row in rows:
        values = tip_pcts[row.pulocationid, row.pickup_hour]
        assert row.trips == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


def test_active_minutes_are_exact_below_sketch_capacity(spark, folder):
    expected_pdf = sql_to_pandas(
        folder,
        f"""SELECT pulocationid, period, count(*), count(DISTINCT date_trunc('minute', tpep_pickup_datetime))
            FROM (SELECT *, unnest([strftime(file_month, '%Y-%m'), 'all']) AS period FROM {PREPARED_TRIPS})
            WHERE pickup_hour >= 0 GROUP BY 1, 2""",
    )
    assert collect_tuples(estimates.approx_active_minutes(spark, folder)) == sorted(
        expected_pdf.itertuples(index=False, name=None)
    )


def test_saturated_minute_sketches_have_bounded_size_and_error_and_ignore_duplicates(
    spark,
):
    # Two months of 60,000 minutes each, of which 20,000 occur in both.
    trips_df = spark.range(120_000, numPartitions=3).selectExpr(
        "1L AS pulocationid",
        "add_months(DATE'2023-01-01', int(id div 60000)) AS file_month",
        "timestampadd(MINUTE, id - id div 60000 * 20000, TIMESTAMP_NTZ'2023-01-01') AS tpep_pickup_datetime",
    )
    monthly_sketches_df = sketches.build_minute_sketches(trips_df)
    actual = collect_tuples(
        sketches.active_minutes(monthly_sketches_df).select("period", "active_minutes")
    )
    with_duplicates_df = sketches.active_minutes(
        sketches.build_minute_sketches(trips_df.union(trips_df).repartition(5))
    )

    assert dict(actual) == pytest.approx(
        {"2023-01": 60_000, "2023-02": 60_000, "all": 100_000}, rel=0.05
    )
    assert (
        collect_tuples(with_duplicates_df.select("period", "active_minutes")) == actual
    )
    assert (
        monthly_sketches_df.agg(F.max(length("sketch"))).first()[0]
        < 8 * 2**sketches.SKETCH_BITS + 100
    )


def test_frequent_tips_include_all_heavy_hitters_and_exclude_rare_pairs(spark, folder):
    trips_pdf = sql_to_pandas(folder, f"FROM {PAID_TRIPS} WHERE tip > 0")
    counts = Counter(zip(trips_pdf.fare_amount, trips_pdf.tip))
    actual = {
        (fare, tip): count
        for fare, tip, count in estimates.approx_frequent_tips(spark, folder).collect()
    }
    assert actual.keys() >= {
        pair for pair, count in counts.items() if count >= 0.002 * len(trips_pdf)
    }
    assert all(
        count == counts[pair] >= 0.001 * len(trips_pdf)
        for pair, count in actual.items()
    )


def test_stratified_sample_covers_every_zone_and_is_subset_of_input(
    spark, folder, tmp_path
):
    columns = [*CORE_COLUMNS, "file_month"]
    population = collect_tuples(
        read_table(spark, folder, "trips").where("pulocationid >= 0").select(*columns)
    )
    zone_sizes = Counter(row[0] for row in population)
    sample_df = estimates.sample_trips_by_zone(spark, folder, str(tmp_path / "sample"))
    sampled_rows = collect_tuples(sample_df.select(*columns))

    assert Counter(row[0] for row in sampled_rows) == {
        zone: min(size, 100) for zone, size in zone_sizes.items()
    }
    assert Counter(sampled_rows) <= Counter(population)
    assert set(
        collect_tuples(sample_df.select("pulocationid", "zone_trips", "weight"))
    ) == {(zone, size, size / min(size, 100)) for zone, size in zone_sizes.items()}
    for month, count in Counter(row[-1] for row in sampled_rows).items():
        expected = sum(
            min(1, 100 / zone_sizes[row[0]]) for row in population if row[-1] == month
        )
        assert abs(count - expected) <= 2.5 * len(sampled_rows) ** 0.5
    assert load_trips(spark, str(tmp_path / "sample")).count() == len(sampled_rows)


@pytest.fixture
def mostly_copies(spark, tmp_path):
    rows = [trip(tip=0.0)] * 3000 + [trip(tip=1 + cents / 100) for cents in range(1000)]
    return with_row_key(
        spark.read.parquet(write_parquet(tmp_path / "copies.parquet", rows))
    )


def test_duplicate_rows_are_sampled_independently(mostly_copies):
    assert (
        60
        <= stratified_sample_by_zone(mostly_copies).where("tip_amount = 0").count()
        <= 90
    )
    assert (
        240
        <= bernoulli_sample(mostly_copies, 0.1).where("tip_amount = 0").count()
        <= 360
    )


def test_stratified_sample_depends_on_seed_but_not_oversampling(mostly_copies):
    sample = collect_tuples(stratified_sample_by_zone(mostly_copies, seed=1))
    assert (
        collect_tuples(stratified_sample_by_zone(mostly_copies, seed=1, surplus=0.1))
        == sample
    )
    assert collect_tuples(stratified_sample_by_zone(mostly_copies, seed=2)) != sample


def test_sampled_means_are_accurate_and_independent_of_partitioning(
    spark, settings, large_folder
):
    tip_pcts = sql_to_pandas(large_folder, FINITE_TRIPS).groupby("pulocationid").tip_pct
    zone_stats_pdf = tip_pcts.agg(["size", "mean"]).assign(sd=tip_pcts.std(ddof=0))
    sampled_pdf = (
        estimates.sampled_zone_means(spark, large_folder)
        .toPandas()
        .set_index("pulocationid")
        .join(zone_stats_pdf)
    )

    assert set(zone_stats_pdf.index[zone_stats_pdf["size"] >= 200]) <= set(
        sampled_pdf.index
    )
    assert (
        abs(sampled_pdf.sampled_trips - sampled_pdf["size"] / 10)
        <= 2 * sampled_pdf["size"] ** 0.5 + 3
    ).all()
    assert (
        abs(sampled_pdf.est_tip_pct - sampled_pdf["mean"])
        <= 5 * sampled_pdf.sd / sampled_pdf.sampled_trips**0.5
    ).mean() >= 0.9

    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    rerun_pdf = (
        estimates.sampled_zone_means(spark, large_folder)
        .toPandas()
        .set_index("pulocationid")
    )
    assert rerun_pdf.sampled_trips.to_dict() == sampled_pdf.sampled_trips.to_dict()


def test_bootstrap_shares_match_numpy_reference(spark, folder):
    rng = np.random.default_rng(0)
    num_resamples = 1000
    tip_pcts = sql_to_pandas(folder, FINITE_TRIPS).groupby("pulocationid").tip_pct
    means = np.array(
        [
            rng.choice(values, (num_resamples, len(values))).mean(axis=1)
            for _, values in tip_pcts
        ]
    )
    top_indices = np.argsort(-means.round(9), axis=0, kind="stable")[:20]
    expected = np.bincount(top_indices.ravel(), minlength=len(means)) / num_resamples

    result_pdf = (
        estimates.bootstrap_top_zones(spark, folder)
        .toPandas()
        .sort_values("pulocationid")
    )
    assert result_pdf.trips.tolist() == tip_pcts.size().tolist()
    assert result_pdf.avg_tip_pct.tolist() == pytest.approx(tip_pcts.mean().tolist())
    assert result_pdf.top20_share.sum() == pytest.approx(20)
    assert abs(result_pdf.top20_share - expected).max() <= 0.2
    assert abs(result_pdf.top20_share - expected).mean() <= 0.04


@pytest.mark.parametrize("chunk_values", [1, 4096])
def test_bootstrap_is_accurate_and_deterministic_for_any_chunk_size(
    spark, chunk_values
):
    # Zone 2 ranks first if and only if its single large tip is sampled at least once in nine draws.
    tips = [100.0, *(cents / 100 for cents in range(8))]
    rows = [
        trip(1, tip=5.0),
        *(trip(2, tip=tip, file_month=date(2023, 2, 1)) for tip in tips),
    ]
    trips_df = get_finite_trips(make_df(spark, rows))

    def compute_shares(df):
        shares_df = bootstrap_top_k_shares(
            df, k=1, resamples=4000, chunk_values=chunk_values
        )
        return dict(shares_df.select("pulocationid", "top_share").collect())

    assert compute_shares(trips_df) == pytest.approx(
        {1: (8 / 9) ** 9, 2: 1 - (8 / 9) ** 9}, abs=0.03
    )
    assert compute_shares(trips_df.repartition(3)) == compute_shares(trips_df)


def test_bootstrap_breaks_ties_by_lowest_zone_id(spark):
    trips_df = get_finite_trips(
        make_df(spark, [trip(5, tip=1.1)] * 7 + [trip(3, tip=1.1)] * 3)
    )
    assert collect_tuples(
        bootstrap_top_k_shares(trips_df, k=1).select("pulocationid", "top_share")
    ) == [(3, 1.0), (5, 0.0)]
