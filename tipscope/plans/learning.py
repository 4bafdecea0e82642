"""Model-fitting jobs for tip data. Predictive models train on earlier months and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tipscope.models import (
    clustering,
    effects,
    forecast,
    habits,
    hour_grid,
    imputation,
    prediction,
)
from tipscope.models.smoothing import compute_smoothed_means
from tipscope.models.suspects import MAX_READING, fit_baselines, with_anomaly_scores
from tipscope.operators.cleaning import (
    get_card_trips,
    get_dated_trips,
    get_finite_trips,
)
from tipscope.operators.lookup import with_zone_names
from tipscope.operators.ranking import with_position
from tipscope.schema import (
    DISTANCE,
    DROPOFF_TIME,
    DROPOFF_ID,
    FARE,
    FILE_MONTH,
    PICKUP_TIME,
    RATE_CODE,
    SOURCE_FILE,
    TIP,
    CORE_COLUMNS,
    ZONE_ID,
)
from tipscope.sources.dataset import read_table
from tipscope.workspace import make_scratch_path

# Deliveries from this month on are held out of training.
HOLDOUT_START = date(2023, 10, 1)
FORECAST_START = date(2023, 12, 1)
FORECAST_END = date(2023, 12, 31)


def zone_hour_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly fit zone and hour effects on tipping, so each controls for the other."""
    return effects.fit_zone_and_hour_effects(
        get_finite_trips(read_table(spark, folder, "trips"))
    )


def smooth_zone_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth the means of low-volume zones toward those of the zones connected to them by trips."""
    return compute_smoothed_means(get_finite_trips(read_table(spark, folder, "trips")))


def cluster_zone_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by their time-of-day tipping profiles."""
    profiles = clustering.build_tipping_profiles(
        get_dated_trips(read_table(spark, folder, "trips"))
    )
    return clustering.cluster_profiles(profiles)


def predict_tip_amount(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
    max_tip_rate: float = prediction.MAX_TIP_RATE,
) -> DataFrame:
    """Train and save a tip amount model for card trips, then score the holdout months."""
    train_df, holdout_df = _split_train_holdout(
        get_card_trips(read_table(spark, folder, "trips")), holdout_start
    )
    model_path = output or make_scratch_path(spark, "model")
    prediction.train_tip_amount_model(train_df, model_path, max_tip_rate)
    return prediction.with_predicted_tip(holdout_df, model_path).select(
        *CORE_COLUMNS, "predicted_tip"
    )


def predict_no_tip(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train and save a no-tip probability model for card trips, then score the holdout months."""
    train_df, holdout_df = _split_train_holdout(
        get_card_trips(read_table(spark, folder, "trips")), holdout_start
    )
    model_path = output or make_scratch_path(spark, "model")
    prediction.train_no_tip_model(train_df, model_path)
    scored_df = prediction.with_no_tip_probability(holdout_df, model_path)
    return scored_df.select(
        ZONE_ID, PICKUP_TIME, FARE, (col(TIP) == 0).alias("no_tip"), "probability"
    )


def complete_zone_hour_grid(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Estimate the expected tip percent for every zone and hour, including hours with few or no trips."""
    train_df, _ = _split_train_holdout(
        get_dated_trips(read_table(spark, folder, "trips")), holdout_start
    )
    return hour_grid.estimate_zone_hour_grid(train_df)


def _split_train_holdout(
    trips: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    return trips.filter(col(FILE_MONTH) < holdout_start), trips.filter(
        col(FILE_MONTH) >= holdout_start
    )


def forecast_zone_tips(
    spark: SparkSession,
    folder: str,
    start: date = FORECAST_START,
    end: date = FORECAST_END,
    max_growth: float = forecast.MAX_GROWTH,
) -> DataFrame:
    """Backtest a forecast of daily total tips per pickup zone against actuals from ``start`` to ``end``."""
    return forecast.backtest(read_table(spark, folder, "trips"), start, end, max_growth)


def tip_habit_mixture(
    spark: SparkSession, folder: str, max_preset: int = habits.MAX_PRESET
) -> DataFrame:
    """Fit a mixture model of card tipping habits (e.g. preset percentages, whole amounts) with per-zone weights."""
    return habits.estimate_habit_mixture(
        get_card_trips(read_table(spark, folder, "trips")), max_preset
    )


def impute_cash_tips(
    spark: SparkSession, folder: str, max_donor_pct: float = imputation.MAX_DONOR_PCT
) -> DataFrame:
    """Impute unrecorded cash tips from similar card trips and re-rank the zones."""
    means = imputation.compute_imputed_means(
        get_finite_trips(read_table(spark, folder, "trips")), max_donor_pct
    )
    ranked_df = with_position(
        with_position(means, "recorded_tip_pct", name="recorded_position"),
        "estimated_tip_pct",
    )
    return with_zone_names(ranked_df, read_table(spark, folder, "zones"))


def score_suspect_trips(
    spark: SparkSession, folder: str, max_reading: float = MAX_READING
) -> DataFrame:
    """Fit baselines and compute an anomaly score for each trip to detect meter or data entry errors."""
    trips = read_table(spark, folder, "trips").select(
        SOURCE_FILE,
        ZONE_ID,
        DROPOFF_ID,
        PICKUP_TIME,
        DROPOFF_TIME,
        RATE_CODE,
        DISTANCE,
        FARE,
        TIP,
    )
    return with_anomaly_scores(
        trips, fit_baselines(trips, max_reading), max_reading=max_reading
    )
