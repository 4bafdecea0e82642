"""Check that trained models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lit,
    minute,
    sequence,
    when,
)

from tests.support import (
    NAN,
    assert_same_table,
    make_df,
    sql_to_pandas,
    sql_to_arrow,
    trip,
)
from tipscope.models import habits, prediction
from tipscope.models.forecast import backtest
from tipscope.models.habits import estimate_habit_mixture
from tipscope.models.imputation import compute_imputed_means
from tipscope.models.suspects import fit_baselines, with_anomaly_scores
from tipscope.operators.cleaning import get_card_trips, get_finite_trips
from tipscope.plans import learning
from tipscope.plans.common_sql import DATED_TRIPS, PAID_TRIPS
from tipscope.sources.dataset import read_table

CARD_TRIPS = f"(FROM {PAID_TRIPS} WHERE payment_type = 1 AND tip_amount >= 0)"
TRAINING_FILTER = "file_month < '2023-10-01'"


def copy_with_perturbed_tips(folder, output_dir, start):
    """Copy the trips to ``output_dir``, perturbing tips and totals from file month ``start`` onward."""
    sql = f"""SELECT * REPLACE (if(file_month < '{start}', tip_amount, tip_amount * 3) AS tip_amount,
                                    if(file_month < '{start}', total_amount, 0) AS total_amount) FROM trips"""
    pq.write_table(sql_to_arrow(folder, sql), output_dir / "trips.parquet")
    return str(output_dir)


def test_tip_predictions_beat_median_baseline(spark, typical_folder):
    median = sql_to_pandas(
        typical_folder, f"FROM {CARD_TRIPS} WHERE {TRAINING_FILTER}"
    ).tip_amount.median()
    scored = learning.predict_tip_amount(spark, typical_folder).toPandas()
    assert len(scored) == len(
        sql_to_pandas(typical_folder, f"FROM {CARD_TRIPS} WHERE NOT {TRAINING_FILTER}")
    )
    assert (scored.predicted_tip - scored.tip_amount).abs().mean() <= 0.75 * (
        median - scored.tip_amount
    ).abs().mean()


def test_no_tip_model_meets_auc_threshold_and_is_calibrated(spark, typical_folder):
    scored = learning.predict_no_tip(spark, typical_folder).toPandas()
    positives = scored.no_tip.sum()
    negatives = (~scored.no_tip).sum()
    auc = (
        scored.probability.rank()[scored.no_tip].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.77
    assert scored.probability.mean() == pytest.approx(scored.no_tip.mean(), abs=0.02)


@pytest.mark.parametrize(
    "query, start, observed",
    [
        (learning.predict_tip_amount, "2023-10-01", ["tip_amount"]),
        (learning.predict_no_tip, "2023-10-01", []),
        (learning.complete_zone_hour_grid, "2023-10-01", []),
        (learning.forecast_zone_tips, "2023-12-01", ["actual_tips"]),
    ],
)
def test_holdout_tips_do_not_leak_into_predictions(
    spark, small_folder, tmp_path, query, start, observed
):
    perturbed_folder = copy_with_perturbed_tips(small_folder, tmp_path, start)
    before, after = (
        query(spark, folder).drop(*observed).toArrow()
        for folder in (small_folder, perturbed_folder)
    )
    assert_same_table(after, before)


@pytest.mark.parametrize(
    "query, column, highest",
    [
        (learning.predict_tip_amount, "predicted_tip", 1e300),
        (learning.predict_no_tip, "probability", 1),
        (learning.complete_zone_hour_grid, "expected_tip_pct", 100),
        (learning.forecast_zone_tips, "forecast_tips", 1e5),
        (learning.tip_habit_mixture, "share", 1),
        (learning.score_suspect_trips, "score", 200),
    ],
)
def test_model_outputs_stay_in_range_on_edge_case_data(
    spark, awkward_folder, query, column, highest
):
    values = query(spark, awkward_folder).select(column).toPandas()[column]
    assert len(values) > 0
    assert values.between(0, highest).all()


def test_no_tip_model_trained_on_single_class_scores_unseen_zones(spark, tmp_path):
    path = str(tmp_path / "model")
    prediction.train_no_tip_model(get_card_trips(make_df(spark, [trip()] * 50)), path)
    unseen = get_card_trips(make_df(spark, [trip(999, None, fare=1e300)]))
    assert (
        0 < prediction.with_no_tip_probability(unseen, path).first().probability < 0.1
    )


def test_predicted_tip_scales_with_large_fares(spark, tmp_path):
    path = str(tmp_path / "model")
    trips = get_card_trips(
        make_df(
            spark,
            [trip(fare=fare, tip=0.7 * fare) for fare in (500.0, 1000.0, 5000.0)] * 30,
        )
    )
    for rate, expected in ((0.8, [350, 700, 3500]), (0.5, [250, 500, 2500])):
        prediction.train_tip_amount_model(trips, path, max_tip_rate=rate)
        scored = prediction.with_predicted_tip(trips.distinct(), path).collect()
        assert sorted(row.predicted_tip for row in scored) == pytest.approx(
            expected, rel=0.01
        )


def test_model_fits_every_level_of_high_cardinality_feature(spark, tmp_path):
    single_trip = make_df(spark, [trip()])
    trips = single_trip.withColumn(
        "pulocationid", explode(sequence(lit(1), lit(26_000)))
    )
    prediction.train_no_tip_model(
        get_card_trips(trips.withColumn("tip_amount", col("pulocationid") % 2)),
        str(tmp_path),
    )
    zone_effects = (
        spark.read.parquet(str(tmp_path)).where("factor LIKE 'zone%'").toPandas()
    )
    assert len(zone_effects) == 52_000
    assert (
        zone_effects[zone_effects.factor == "zone"]
        .eval("(effect > 0) == (level % 2 == 0)")
        .all()
    )


def test_fit_raises_on_non_convergence(spark, small_folder, tmp_path, monkeypatch):
    trips = get_card_trips(read_table(spark, small_folder, "trips"))
    monkeypatch.setattr(prediction, "MAX_ITERATIONS", 2)
    monkeypatch.setattr(habits, "MAX_STEPS", 2)
    for fit in (
        lambda: prediction.train_no_tip_model(trips, str(tmp_path)),
        lambda: estimate_habit_mixture(trips),
    ):
        with pytest.raises(RuntimeError, match="did not settle"):
            fit()
    assert list(tmp_path.iterdir()) == []


def test_zone_hour_grid_is_complete_and_beats_global_mean(spark, typical_folder):
    trips = sql_to_pandas(
        typical_folder, f"SELECT *, {TRAINING_FILTER} AS trains FROM {DATED_TRIPS}"
    )
    trips["tip_pct"] = trips.tip_pct.clip(0, 100)
    training = trips[trips.trains]
    grid = learning.complete_zone_hour_grid(spark, typical_folder).toPandas()
    holdout = trips[~trips.trains].merge(grid, on=["pulocationid", "pickup_hour"])

    counts = grid.set_index(
        ["pulocationid", "pickup_hour"], verify_integrity=True
    ).train_trips
    assert len(grid) == 24 * training.pulocationid.nunique()
    assert (
        counts[counts > 0].to_dict()
        == training.groupby(["pulocationid", "pickup_hour"]).size().to_dict()
    )
    mse = ((holdout.tip_pct - holdout.expected_tip_pct) ** 2).mean()
    assert mse <= 0.85 * ((holdout.tip_pct - training.tip_pct.mean()) ** 2).mean()


@pytest.mark.parametrize(
    "size, ratio", [("typical_folder", 1.0), ("large_folder", 0.75)]
)
def test_forecast_beats_zone_daily_mean_baseline(spark, request, size, ratio):
    folder = request.getfixturevalue(size)
    daily_tips = sql_to_pandas(
        folder,
        """SELECT pulocationid, tpep_pickup_datetime::DATE AS day, sum(tip_amount) AS tips FROM trips
           WHERE pulocationid >= 0 AND isfinite(tip_amount) AND tip_amount >= 0
             AND date_trunc('month', tpep_pickup_datetime) = file_month GROUP BY ALL""",
    )
    training = daily_tips[daily_tips.day < date(2023, 12, 1)]
    baseline = training.groupby("pulocationid").tips.sum() / (
        (training.day.max() - training.day.min()).days + 1
    )
    forecast = learning.forecast_zone_tips(spark, folder).toPandas()
    observed = daily_tips.set_index(["pulocationid", "day"]).tips.to_dict()

    assert len(forecast) == 31 * len(baseline)
    assert forecast.actual_tips.tolist() == pytest.approx(
        [
            observed.get(key, 0)
            for key in zip(forecast.pulocationid, forecast.pickup_date)
        ]
    )
    mse = ((forecast.forecast_tips - forecast.actual_tips) ** 2).mean()
    assert (
        mse
        < ratio
        * ((forecast.pulocationid.map(baseline) - forecast.actual_tips) ** 2).mean()
    )


def test_forecast_carries_single_day_of_history_forward(spark):
    forecast = backtest(
        make_df(spark, [trip(tip=3.0), trip(tip=4.0)]),
        date(2023, 2, 1),
        date(2023, 2, 14),
    )
    assert [row.forecast_tips for row in forecast.collect()] == pytest.approx(
        [7.0] * 14
    )


def test_forecast_uses_history_older_than_one_year(spark):
    date_by_zone = {1: date(2022, 1, 1), 2: date(2023, 12, 1)}
    rows = [
        trip(zone, day.isoformat(), tip=2800.0, file_month=day)
        for zone, day in date_by_zone.items()
    ]
    forecast = backtest(
        make_df(spark, rows), date(2023, 12, 2), date(2023, 12, 8), max_growth=1.0
    )
    # The history spans 700 days, so each zone's level is 4 per day.
    assert dict(
        forecast.groupBy("pulocationid").sum("forecast_tips").collect()
    ) == pytest.approx({1: 28, 2: 28})


def test_habit_mixture_detects_preset_tips_on_large_fares(spark):
    rows = [
        trip(fare=600 + cents / 20, tip=120 + cents / 100) for cents in range(1, 400)
    ]
    shares = {
        row.habit: row.share
        for row in estimate_habit_mixture(
            get_card_trips(make_df(spark, rows))
        ).collect()
    }
    assert shares["preset_20"] > 0.98


def test_habit_mixture_recovers_weights_from_synthetic_data(spark):
    rng = random.Random(5)
    tip_fns = {
        "none": lambda bill, raw_tip: 0.0,
        "preset_18": lambda bill, raw_tip: round(bill * 0.18, 2),
        "preset_22": lambda bill, raw_tip: round(bill * 0.22, 2),
        "whole_tip": lambda bill, raw_tip: float(max(round(raw_tip), 1)),
        "whole_total": lambda bill, raw_tip: round(np.ceil(bill + raw_tip) - bill, 2),
        "any_amount": lambda bill, raw_tip: round(raw_tip, 2),
    }
    true_weights = {
        1: [0.1, 0.5, 0.1, 0.1, 0.1, 0.1],
        2: [0.3, 0.0, 0.2, 0.3, 0.0, 0.2],
    }
    rows = []
    for zone, weights in true_weights.items():
        for tip_fn in rng.choices(list(tip_fns.values()), weights, k=4000):
            fare = rng.randrange(60, 500) / 10
            rows.append(
                trip(
                    zone,
                    fare=fare,
                    tip=tip_fn(fare + 0.5, fare * rng.uniform(0.08, 0.3)),
                    extra=0.5,
                )
            )

    actual = {
        (row.pulocationid, row.habit): row.share
        for row in estimate_habit_mixture(
            get_card_trips(make_df(spark, rows))
        ).collect()
    }
    expected = {
        (zone, habit): share
        for zone, weights in true_weights.items()
        for habit, share in zip(tip_fns, weights)
    }
    assert actual == pytest.approx(expected, abs=0.025)


def test_imputation_recovers_card_tips_masked_as_cash(spark, typical_folder):
    card_trips = get_card_trips(read_table(spark, typical_folder, "trips")).where(
        "tip_pct <= 100"
    )
    mask = minute("tpep_dropoff_datetime") < 20
    masked_trips = card_trips.withColumns(
        {
            "payment_type": when(mask, 2).otherwise(1),
            "tip_amount": when(mask, 0).otherwise(col("tip_amount")),
        }
    )
    ground_truth = card_trips.groupBy("pulocationid").agg(
        avg("tip_pct").alias("true_pct"), count_if(mask).alias("hidden")
    )
    zones = (
        compute_imputed_means(get_finite_trips(masked_trips))
        .join(ground_truth, "pulocationid")
        .toPandas()
    )

    def weighted_mae(column):
        return np.average((zones[column] - zones.true_pct).abs(), weights=zones.trips)

    assert zones.imputed_trips.equals(zones.hidden)
    assert weighted_mae("estimated_tip_pct") < 0.1 * weighted_mae("recorded_tip_pct")


def test_imputation_leaves_cash_tips_unchanged_without_card_trips(spark):
    rows = [
        trip(tip=0.0, payment_type=2),
        trip(tip=1.0, payment_type=2),
        trip(fare=None, payment_type=None),
    ]
    zone = compute_imputed_means(get_finite_trips(make_df(spark, rows))).first()
    assert zone.estimated_tip_pct == zone.recorded_tip_pct == pytest.approx(10 / 3)


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(9)
    start = datetime(2023, 1, 10, 8)

    def make_trip(label, **overrides):
        miles, pace = rng.gauss(3, 0.3), rng.gauss(5, 0.5)
        defaults = {
            "miles": miles,
            "minutes": miles * pace,
            "fare": 3 + 2.5 * miles,
            "tip": rng.uniform(1, 3),
        }
        miles, minutes, fare, tip = (defaults | overrides).values()
        end = start + timedelta(minutes=minutes)
        return trip(
            1,
            start,
            fare,
            tip,
            trip_distance=miles,
            tpep_dropoff_datetime=end,
            source_file=label,
        )

    # The injected anomalies are synthetic.
    rows = [make_trip("fine") for _ in range(500)] + [
        make_trip("fine", tip=0.0),
        make_trip("fine", miles=None),
    ]
    rows += [
        make_trip("distance", miles=3000.0),
        make_trip("distance", miles=0.0),
        make_trip("duration", minutes=-15),
    ]
    rows += [
        make_trip("duration", minutes=1400),
        make_trip("fare", fare=0.01),
        make_trip("fare", fare=NAN),
    ]
    rows += [make_trip("tip", tip=200.0), make_trip("tip", tip=-2.0)]
    trips = make_df(spark, rows)
    scored = with_anomaly_scores(trips, fit_baselines(trips)).collect()

    assert len(scored) == len(rows)
    assert [row.reason if row.suspect else "fine" for row in scored] == [
        row.source_file for row in scored
    ]


def test_anomaly_rate_is_low_on_typical_data(spark, typical_folder):
    scored = (
        learning.score_suspect_trips(spark, typical_folder)
        .select("trip_distance", "suspect")
        .toPandas()
    )
    assert len(scored) == read_table(spark, typical_folder, "trips").count()
    assert scored.suspect.mean() < 0.05
    assert scored.suspect[scored.trip_distance > 1000].all()
