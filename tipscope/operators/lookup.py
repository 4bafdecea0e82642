"""Parse and update the zone lookup, and enrich other tables with zone names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tipscope.functions.numbers import fill_null
from tipscope.operators.cleaning import mark_invalid_zones, zone_id_of
from tipscope.operators.joins import join_lookup
from tipscope.schema import FILE_MONTH, LOOKUP_ID, TRIPS, UNKNOWN_NAME, ZONE_ID
from tipscope.sources.zone_csv import LINE_NO

NAME_COLUMNS = ("borough", "zone")


def get_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lookup lines with a parseable id, cast to bigint. Negative ids are kept."""
    return lines.withColumn(LOOKUP_ID, zone_id_of(lines, LOOKUP_ID)).filter(
        isnotnull(LOOKUP_ID)
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lookup lines that ``get_valid_lines`` rejects, unchanged."""
    return lines.filter(zone_id_of(lines, LOOKUP_ID).isNull())


def get_latest_zones(lines: DataFrame) -> DataFrame:
    """Deduplicate the lookup by id, keeping the last line in full, so that joins never duplicate trips."""
    fields = [name for name in lines.columns if name != LOOKUP_ID]
    return (
        get_valid_lines(lines)
        .groupBy(LOOKUP_ID)
        .agg(
            max_by(struct(*fields), LINE_NO).alias("last"),
            count("*").alias("line_count"),
        )
        .select(LOOKUP_ID, "last.*", "line_count")
    )


def with_zone_names(df: DataFrame, zones: DataFrame, key: str = ZONE_ID) -> DataFrame:
    """Add ``borough`` and ``zone`` after ``key`` in an aggregated table, where the join key is no longer skewed.

    Both are 'Unknown' for ids missing from the lookup. Matched zones keep their names, even if null.
    """
    return _insert_name_columns(
        df.join(_select_zone_names(zones, key), key, "left"), df.columns, key
    )


def enrich_trips_with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add names to individual trips like ``with_zone_names``, shuffling only if the lookup is too large to broadcast."""
    return _insert_name_columns(
        join_lookup(trips, _select_zone_names(zones, ZONE_ID), [ZONE_ID]),
        trips.columns,
        ZONE_ID,
    )


def _select_zone_names(zones: DataFrame, key: str) -> DataFrame:
    return zones.select(
        col(LOOKUP_ID).alias(key), *NAME_COLUMNS, lit(True).alias("_listed")
    )


def _insert_name_columns(joined: DataFrame, columns: list[str], key: str) -> DataFrame:
    names = [
        when(col("_listed"), col(name)).otherwise(UNKNOWN_NAME).alias(name)
        for name in NAME_COLUMNS
    ]
    insert_index = columns.index(key) + 1
    return joined.select(*columns[:insert_index], *names, *columns[insert_index:])


def diff_lookup_updates(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each id's new and old names, and the ``action`` that upserting ``updates`` would apply."""
    old = zones.select(LOOKUP_ID, struct(*NAME_COLUMNS).alias("old"))
    new = updates.select(LOOKUP_ID, struct(*NAME_COLUMNS).alias("new"))
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "retained")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    return old.join(new, LOOKUP_ID, "full").select(
        LOOKUP_ID,
        *(coalesce("new", "old")[name].alias(name) for name in NAME_COLUMNS),
        *(col("old")[name].alias(f"old_{name}") for name in NAME_COLUMNS),
        action.alias("action"),
    )


def with_pickup_counts(zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``trips`` that start in each zone."""
    pickups = trips.groupBy(col(ZONE_ID).alias(LOOKUP_ID)).agg(count("*").alias(TRIPS))
    return zones.join(pickups, LOOKUP_ID, "left").withColumn(TRIPS, fill_null(TRIPS, 0))


def compute_lookup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Classify every id in either table as 'invalid', 'unlisted', 'unused' or 'matched', with its trip count."""
    pickups = (
        mark_invalid_zones(trips)
        .groupBy(col(ZONE_ID).alias(LOOKUP_ID))
        .agg(
            count("*").alias(TRIPS),
            F.min(FILE_MONTH).alias("first_file_month"),
            F.max(FILE_MONTH).alias("last_file_month"),
        )
    )
    status = (
        when(col(LOOKUP_ID) < 0, "invalid")
        .when(isnull("_listed"), "unlisted")
        .when(isnull(TRIPS), "unused")
        .otherwise("matched")
    )
    return pickups.join(_select_zone_names(zones, LOOKUP_ID), LOOKUP_ID, "full").select(
        LOOKUP_ID,
        status.alias("status"),
        fill_null(TRIPS, 0).alias(TRIPS),
        "first_file_month",
        "last_file_month",
    )
