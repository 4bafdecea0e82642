"""Read and write the zone ranking files published by the ranking jobs and consumed by the report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc

from tipscope.functions.numbers import round_significant
from tipscope.schema import AVG_PCT, ZONE_ID
from tipscope.sources.exports import read_csv, read_json, write_csv, write_json
from tipscope.workspace import run_concurrently

# The published field names and their types, in file order.
_FIELDS = {
    "PULocationID": "bigint",
    "Borough": "string",
    "Zone": "string",
    "avg_tip_pct": "double",
    "count": "bigint",
}
RANKING_COLUMNS = tuple(name.lower() for name in _FIELDS)
RANKING_SCHEMA = ", ".join(
    f"{name.lower()} {data_type}" for name, data_type in _FIELDS.items()
)
FORMATS = ("csv", "json")

_WRITERS = {"csv": write_csv, "json": write_json}
_READERS = {"csv": read_csv, "json": read_json}


def get_ranking_order() -> tuple[Column, Column]:
    """Return the sort keys: average tip percentage descending (NaN first), then zone ID ascending to break ties."""
    return round_significant(AVG_PCT).desc(), asc(ZONE_ID)


def write_ranking(
    ranking: DataFrame, path: str, file_format: str = "json", single_file: bool = True
) -> None:
    """Overwrite the directory ``path`` with ``ranking``, in rank order.

    A single file suits a top-k ranking. For a ranking of all zones, ``single_file=False`` writes sorted part files.
    """
    sort_keys = get_ranking_order()
    sorted_df = (
        ranking.coalesce(1).sortWithinPartitions(*sort_keys)
        if single_file
        else ranking.orderBy(*sort_keys)
    )
    _WRITERS[file_format](sorted_df.select(*RANKING_COLUMNS).toDF(*_FIELDS), path)


def read_ranking(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read a saved ranking with the column names and types of ``RANKING_SCHEMA``."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _FIELDS.items())
    return _READERS[file_format](spark, path, schema).toDF(*RANKING_COLUMNS)


def get_ranking_path(prefix: str, weighting: str, file_format: str = "json") -> str:
    """Return the output path of a ranking, for example ``<prefix>_by_hour.csv``."""
    return f"{prefix}_by_{weighting}.{file_format}"


def publish_ranking(
    ranking: DataFrame, prefix: str, weighting: str, formats: Sequence[str] = FORMATS
) -> None:
    """Write an already materialized top-k ranking in each of ``formats``."""
    writes = [
        partial(write_ranking, ranking, get_ranking_path(prefix, weighting, fmt), fmt)
        for fmt in formats
    ]
    run_concurrently(ranking.sparkSession, writes)
