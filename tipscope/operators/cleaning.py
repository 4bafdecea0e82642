"""Clean and filter raw trips for analysis."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from tipscope.functions.ids import parse_zone_id
from tipscope.functions.numbers import is_finite, fill_null, tip_percent
from tipscope.functions.times import date_of, hour_of_day
from tipscope.schema import (
    PAYMENT_CARD,
    DATE,
    FARE,
    HOUR,
    MISSING,
    PAYMENT_TYPE,
    PICKUP_TIME,
    TIP,
    TIP_PCT,
    CORE_COLUMNS,
    ZONE_ID,
)


def zone_id_of(df: DataFrame, column: str = ZONE_ID) -> Column:
    """Parse ``column`` as a zone id according to its type in ``df``; null for invalid values."""
    return parse_zone_id(col(column), df.schema[column].dataType)


def project_trips(trips: DataFrame) -> DataFrame:
    """Select the four core columns, with the zone id as a bigint."""
    return trips.withColumn(ZONE_ID, zone_id_of(trips)).select(*CORE_COLUMNS)


def mark_invalid_zones(trips: DataFrame) -> DataFrame:
    """Replace null or unparseable zone ids with -1, keeping every trip."""
    return trips.withColumn(ZONE_ID, fill_null(zone_id_of(trips), MISSING))


def drop_invalid_zones(trips: DataFrame) -> DataFrame:
    """Drop trips whose zone id is null, unparseable or negative."""
    return trips.withColumn(ZONE_ID, zone_id_of(trips)).filter(col(ZONE_ID) >= 0)


def fill_missing_amounts(trips: DataFrame) -> DataFrame:
    """Cast fare and tip to double and fill nulls with 0. NaN and negative amounts are preserved."""
    return trips.withColumns(
        {name: fill_null(col(name).try_cast("double"), 0.0) for name in (FARE, TIP)}
    )


def with_pickup_hour(trips: DataFrame) -> DataFrame:
    """Add ``pickup_hour``, or -1 if no hour can be extracted from the pickup time."""
    return trips.withColumn(
        HOUR, hour_of_day(col(PICKUP_TIME), trips.schema[PICKUP_TIME].dataType)
    )


def with_tip_pct(trips: DataFrame) -> DataFrame:
    """Add ``tip_pct``, the uncapped tip percentage."""
    return trips.withColumn(TIP_PCT, tip_percent(FARE, TIP))


def normalize_trips(trips: DataFrame, drop_invalid: bool = True) -> DataFrame:
    """Normalize a source schema to common types. The pickup time has no common type, so its hour replaces it."""
    cleaned = drop_invalid_zones(trips) if drop_invalid else mark_invalid_zones(trips)
    return fill_missing_amounts(with_pickup_hour(cleaned)).drop(PICKUP_TIME)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def prepare_trips(trips: DataFrame) -> DataFrame:
    """Prepare trips for ranking: drop invalid zones and add the pickup hour and tip percentage."""
    return with_tip_pct(with_pickup_hour(drop_invalid_zones(trips)))


def get_finite_trips(trips: DataFrame) -> DataFrame:
    """Return prepared trips with a finite tip percentage. A single NaN or infinity would corrupt a zone's mean."""
    return prepare_trips(trips).filter(is_finite(TIP_PCT))


def get_dated_trips(trips: DataFrame) -> DataFrame:
    """Return finite prepared trips with a non-null pickup time, adding ``pickup_date``."""
    return (
        get_finite_trips(trips)
        .filter(isnotnull(PICKUP_TIME))
        .withColumn(DATE, date_of(PICKUP_TIME))
    )


def get_paid_trips(trips: DataFrame) -> DataFrame:
    """Return prepared trips with a finite positive fare and a finite tip, filling null tips with 0."""
    return prepare_trips(fill_missing_amounts(trips.filter(has_valid_fare()))).filter(
        is_finite(TIP)
    )


def get_card_trips(trips: DataFrame) -> DataFrame:
    """Return prepared card trips with a reliably recorded tip."""
    return prepare_trips(trips).filter(has_card_tip())


def has_valid_fare() -> Column:
    """Check whether the fare is finite and positive."""
    return is_finite(FARE) & (col(FARE) > 0)


def has_card_tip() -> Column:
    """Check whether the trip was paid by card, with a valid fare and a finite, non-negative tip."""
    return (
        (col(PAYMENT_TYPE) == PAYMENT_CARD)
        & has_valid_fare()
        & is_finite(TIP)
        & (col(TIP) >= 0)
    )
