"""Forecast each zone's total daily tips as the product of its level, weekly seasonality and trend."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tipscope.functions.numbers import clip, is_finite, fill_null
from tipscope.functions.times import date_of, month_start
from tipscope.models.features import shrunk_mean
from tipscope.operators.cleaning import drop_invalid_zones
from tipscope.schema import DATE, FILE_MONTH, PICKUP_TIME, TIP, TRIPS, ZONE_ID
from tipscope.workspace import materialize

# Trip counts at which a zone's own seasonality or trend gets the same weight as the citywide estimate.
WEEKDAY_PRIOR_WEIGHT = 300.0
TREND_PRIOR_WEIGHT = 2000.0
# By default, the trend can at most halve or double the level.
MAX_GROWTH = 2.0


def aggregate_daily_tips(trips: DataFrame) -> DataFrame:
    """Sum ``tips`` per zone and date over the raw trips whose pickup month matches their file month."""
    is_valid = (
        is_finite(TIP)
        & (col(TIP) >= 0)
        & (month_start(PICKUP_TIME) == month_start(FILE_MONTH))
    )
    return (
        drop_invalid_zones(trips)
        .filter(is_valid)
        .groupBy(ZONE_ID, date_of(PICKUP_TIME).alias(DATE))
        .agg(F.sum(TIP).alias("tips"), F.count("*").alias(TRIPS))
    )


@dataclass(frozen=True)
class _TrainingWindow:
    """A training period of ``days`` days ending on ``last``, with aggregates over ``aggregate_daily_tips`` output.

    Missing days count as zero tips.
    """

    last: date
    days: int

    def elapsed(self) -> Column:
        """Return the number of days since the midpoint of the period."""
        return datediff(DATE, lit(self.last)) + (self.days - 1) / 2

    def pattern(self) -> Column:
        """Return the seasonal factors for Monday to Sunday: each weekday's mean tips divided by the overall mean."""
        occurrences = Counter(
            (self.last.weekday() - offset) % 7 for offset in range(self.days)
        )
        factors = [lit(1.0)] * 7
        for weekday, count in occurrences.items():
            tips = when(F.weekday(DATE) == weekday, col("tips"))
            factors[weekday] = self._share(tips * self.days / count, default=1.0)
        return array(*factors)

    def slope(self) -> Column:
        """Return the least-squares slope per day as a fraction of the mean."""
        variance = max(self.days**2 - 1, 1) / 12
        return self._share(col("tips") * self.elapsed() / variance, default=0.0)

    def _share(self, value: Column, default: float) -> Column:
        return fill_null(
            try_divide(fill_null(F.sum(value), 0.0), F.sum("tips")), default
        )


def forecast_tips(
    history: DataFrame, start: date, end: date, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Return ``forecast_tips`` per zone from ``start`` to ``end``, given ``history`` from ``aggregate_daily_tips``.

    Trains on the full history. The trend scales a level up or down by at most a factor of ``max_growth``.
    """
    first_date, last_date = history.agg(F.min(DATE), F.max(DATE)).first()
    period = (
        _TrainingWindow(last_date, (last_date - first_date).days + 1)
        if last_date
        else _TrainingWindow(start, 1)
    )
    agg_exprs = (period.pattern().alias("pattern"), period.slope().alias("slope"))
    city_stats = history.agg(*agg_exprs).first()
    level = F.sum("tips") / period.days
    zone_stats = history.groupBy(ZONE_ID).agg(
        level.alias("level"), F.sum(TRIPS).alias(TRIPS), *agg_exprs
    )

    def shrink(
        zone_value: Column, city_value: Column | float, prior_weight: float
    ) -> Column:
        return shrunk_mean(zone_value * col(TRIPS), TRIPS, city_value, prior_weight)

    seasonality = shrink(
        col("pattern")[F.weekday(DATE)],
        lit(city_stats.pattern)[F.weekday(DATE)],
        WEEKDAY_PRIOR_WEIGHT,
    )
    trend = shrink(col("slope"), city_stats.slope, TREND_PRIOR_WEIGHT)
    # Limit trend extrapolation to the length of the training period.
    growth = clip(
        1 + trend * least(period.elapsed(), lit(period.days)),
        1 / max_growth,
        max_growth,
    )
    forecast = col("level") * seasonality * growth
    return zone_stats.withColumn(DATE, explode(sequence(lit(start), lit(end)))).select(
        ZONE_ID,
        DATE,
        when(is_finite(forecast), forecast).otherwise(0.0).alias("forecast_tips"),
    )


def backtest(
    trips: DataFrame, start: date, end: date, max_growth: float = MAX_GROWTH
) -> DataFrame:
    """Forecast ``start`` to ``end`` using only the raw trips before ``start``, and join the ``actual_tips``."""
    daily_tips = materialize(aggregate_daily_tips(trips))
    forecast = forecast_tips(
        daily_tips.filter(col(DATE) < start), start, end, max_growth
    )
    return forecast.join(
        daily_tips.filter(col(DATE).between(start, end)), [ZONE_ID, DATE], "left"
    ).select(
        ZONE_ID, DATE, fill_null("tips", 0.0).alias("actual_tips"), "forecast_tips"
    )
