"""Zone-by-hour statistics, updated incrementally with each delivery without reprocessing old trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from tipscope.jobs.rank import load_trips
from tipscope.operators.cleaning import with_tip_pct
from tipscope.operators.joins import semi_join
from tipscope.operators.ranking import merge_stats, aggregate_tip_stats
from tipscope.schema import (
    DELIVERY_COLUMNS,
    FILE_MONTH,
    HOUR,
    SOURCE_FILE,
    SUM_PCT,
    TRIPS,
    ZONE_ID,
)
from tipscope.sources.files import InputError, escape_pattern, list_file_metadata
from tipscope.sources.stores import SnapshotStore, create_empty_df
from tipscope.workspace import materialize

_STATS_SCHEMA = """pulocationid bigint, pickup_hour int, sum_tip_pct double, trips bigint,
            last_file_month date, avg_tip_pct double"""
# Each log entry records either a merged delivery or a Parquet file whose deliveries have all been merged.
_FILES_SCHEMA = "file_month date, source_file string, path string, length bigint, changed timestamp_ltz"
_FILE_STATE_COLUMNS = ["path", "length", "changed"]


class MonthlyStats:
    """Running totals per zone and hour, with a log of the files merged into them.

    Both are committed atomically, so an interruption cannot lose or double-count a delivery. Deliveries are
    trips returned by ``rank.load_trips`` with ``keep=DELIVERY_COLUMNS``, and must contain complete files. Load
    them with ``drop_invalid=False`` so that files with no valid trips are also recorded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = SnapshotStore(
            spark, path, {"stats": _STATS_SCHEMA}, logs={"files": _FILES_SCHEMA}
        )

    def stats(self) -> DataFrame:
        """Return the cumulative ``aggregate_tip_stats`` per zone and hour, with ``last_file_month``."""
        return self._store.read("stats")

    def merged_files(self) -> DataFrame:
        """Return the month and name of every file merged so far."""
        return self._store.read("files").select(*DELIVERY_COLUMNS).dropna()

    def merge(self, delivery: DataFrame) -> None:
        """Merge the files in ``delivery``, skipping those already merged."""
        pending_stats = self._pending(delivery)
        if not pending_stats.isEmpty():
            self._commit(pending_stats)

    def merge_by_month(self, backlog: DataFrame) -> None:
        """Process a backlog in one scan, committing each delivery month separately, oldest first."""
        pending_stats = self._pending(backlog)
        # Use epoch days so that dates outside Python's supported range round-trip unchanged.
        month_epoch_day = unix_date(FILE_MONTH)
        for (epoch_day,) in sorted(
            pending_stats.select(month_epoch_day).distinct().collect()
        ):
            self._commit(pending_stats.filter(month_epoch_day == epoch_day))

    def merge_new_files(self, *paths: str) -> None:
        """Run ``merge_by_month`` on the trip files at or under ``paths``.

        Processed files are identified by path, size and modification time, and are not read again.
        """
        spark = self._store.spark
        listing = materialize(
            list_file_metadata(spark, *paths).withColumnRenamed(
                "modificationTime", "changed"
            )
        )
        if listing.isEmpty():
            raise InputError(f"No trip files in {', '.join(paths)}")
        new_files = materialize(
            listing.join(self._store.read("files"), _FILE_STATE_COLUMNS, "left_anti")
        )
        if new_paths := [
            escape_pattern(path) for (path,) in new_files.select("path").collect()
        ]:
            self.merge_by_month(
                load_trips(spark, *new_paths, drop_invalid=False, keep=DELIVERY_COLUMNS)
            )
            self._store.commit(stats=self.stats(), files=self._entries(new_files))

    def _pending(self, trips: DataFrame) -> DataFrame:
        """Aggregate unmerged files by month, with one row per zone and hour plus one row per file."""
        if self._store.version() > 0:
            # Reading only the file names first lets the trip scan skip files that are already merged.
            trips = semi_join(
                trips,
                self._unmerged(trips.select(*DELIVERY_COLUMNS).distinct()),
                SOURCE_FILE,
            )
        return materialize(
            self._unmerged(
                aggregate_tip_stats(
                    with_tip_pct(trips), *DELIVERY_COLUMNS, ZONE_ID, HOUR
                )
            )
            .groupingSets(
                [[FILE_MONTH, ZONE_ID, HOUR], DELIVERY_COLUMNS],
                *DELIVERY_COLUMNS,
                ZONE_ID,
                HOUR,
            )
            .agg(F.sum(SUM_PCT).alias(SUM_PCT), F.sum(TRIPS).alias(TRIPS))
        )

    def _unmerged(self, df: DataFrame) -> DataFrame:
        return df.join(self.merged_files(), list(DELIVERY_COLUMNS), "left_anti")

    def _commit(self, pending_stats: DataFrame) -> None:
        new_stats = pending_stats.filter(col(ZONE_ID) >= 0).withColumnRenamed(
            FILE_MONTH, "last_file_month"
        )
        combined_stats = self.stats().unionByName(new_stats, allowMissingColumns=True)
        self._store.commit(
            stats=merge_stats(
                combined_stats, ZONE_ID, HOUR, last_file_month=F.max("last_file_month")
            ),
            files=self._entries(pending_stats.select(*DELIVERY_COLUMNS).dropna()),
        )

    def _entries(self, files: DataFrame) -> DataFrame:
        return (
            create_empty_df(self._store.spark, _FILES_SCHEMA)
            .unionByName(files, allowMissingColumns=True)
            .hint("rebalance")
        )
