"""Persistent zone lookup table, updated by upserting incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tipscope.operators.joins import upsert
from tipscope.operators.lookup import (
    get_invalid_lines,
    get_latest_zones,
    diff_lookup_updates,
)
from tipscope.schema import LOOKUP_ID, ZONE_SCHEMA
from tipscope.sources.exports import write_table
from tipscope.sources.stores import SnapshotStore
from tipscope.sources.zone_csv import read_zone_lines
from tipscope.workspace import materialize


class ZoneStore:
    """Lookup table with one row per zone id, replaced atomically on each merge."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = SnapshotStore(spark, path, {"zones": ZONE_SCHEMA})

    def zones(self) -> DataFrame:
        """Return the current lookup table."""
        return self._store.read("zones")

    def replace(self, zones: DataFrame) -> None:
        """Overwrite the lookup table with ``zones``."""
        self._store.commit(zones=zones)

    def merge_csv(self, csv_path: str, reject_path: str) -> DataFrame:
        """Upsert the last line for each id, quarantine lines without a parseable id, and return the changes.

        Zones absent from the file are retained. The merge is idempotent.
        """
        current_zones = self.zones()
        lines = read_zone_lines(self._store.spark, csv_path)
        updates = get_latest_zones(lines).to(current_zones.schema)
        changes = materialize(diff_lookup_updates(current_zones, updates))
        write_table(get_invalid_lines(lines), reject_path)
        self.replace(upsert(current_zones, updates, [LOOKUP_ID]))
        return changes
