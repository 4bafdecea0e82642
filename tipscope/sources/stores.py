"""Parquet tables with read-modify-write updates, for which a plain overwrite is unsafe.

Both store types assume a single writer and can recover from a writer failure at any point.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tipscope.sources.exports import replace_partitions, write_table
from tipscope.sources.files import list_directory, exists, write_marker
from tipscope.workspace import materialize, run_concurrently

_MARKER = "_version_"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


@dataclass(frozen=True)
class SnapshotStore:
    """A versioned set of small tables that are committed together atomically.

    Versions alternate between two directories. A version is committed once its marker file exists, so an
    interrupted write can only corrupt the inactive directory. Tables named in ``logs`` are append-only:
    each commit adds a partition without rewriting existing data.
    """

    spark: SparkSession
    path: str
    schemas: Mapping[str, str]
    logs: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        names = (
            name
            for parity in (0, 1)
            for name in list_directory(self.spark, self._marker_folder(parity))
        )
        return max(
            (
                int(name.removeprefix(_MARKER))
                for name in names
                if name.startswith(_MARKER)
            ),
            default=0,
        )

    def read(self, table: str) -> DataFrame:
        """Read the current version of ``table``. The result stays valid until the second subsequent commit."""
        version = self.version()
        if version == 0:
            return create_empty_df(self.spark, {**self.schemas, **self.logs}[table])
        if table in self.logs:
            log_df = self.spark.read.schema(
                f"{self.logs[table]}, version bigint"
            ).parquet(f"{self.path}/{table}")
            return log_df.filter(col("version") <= version).drop("version")
        return self.spark.read.schema(self.schemas[table]).parquet(
            self._location(version, table)
        )

    def commit(self, **tables: DataFrame) -> None:
        """Commit ``tables`` as a new version, appending to log tables. Every table in the store must be provided."""
        if tables.keys() != {*self.schemas, *self.logs}:
            raise ValueError(
                f"A commit needs exactly these tables: {', '.join([*self.schemas, *self.logs])}"
            )
        version = self.version() + 1
        writes = [
            partial(write_table, df, self._location(version, name))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)
        write_marker(self.spark, f"{self._marker_folder(version)}/{_MARKER}{version}")

    def _marker_folder(self, version: int) -> str:
        # Keep markers in a table directory so that overwriting a version deletes its marker and none accumulate.
        return self._location(version, min(self.schemas))

    def _location(self, version: int, table: str) -> str:
        if table in self.logs:
            return f"{self.path}/{table}/version={version}"
        return f"{self.path}/{'odd' if version % 2 else 'even'}/{table}"


@dataclass(frozen=True)
class MergedTable:
    """A partitioned Parquet table that merges batches idempotently, rewriting only the affected partitions.

    The merged partitions are staged next to the table before it is modified. A batch that is replayed
    after a failure is completed from the staged data for its batch ID, so it is not applied twice.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_or_empty(self.spark, self.path, self.schema)

    def merge(
        self,
        updates_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
        extra_partitions: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions in ``updates_df`` and ``extra_partitions`` with ``combine(existing + updates)``.

        ``combine`` may move rows between those partitions but not into others. Batch 0 initializes the table.
        """
        staging_path = f"{self.path}_pending"
        if batch_id == 0:
            if exists(self.spark, staging_path):
                # Batch IDs have restarted, so clear stale staged data that could be mistaken for a new batch's.
                write_table(updates_df.limit(0), staging_path)
            write_table(
                combine(updates_df).hint("rebalance", self.partition),
                self.path,
                self.partition,
            )
            return

        marker_path = f"{staging_path}/{_MARKER}{batch_id}"
        updates_df = materialize(updates_df)
        affected_partitions = self._partitions(updates_df) | set(extra_partitions)
        if not exists(self.spark, marker_path):
            existing_df = self.read().filter(
                col(self.partition).isin(sorted(affected_partitions))
            )
            write_table(combine(existing_df.unionByName(updates_df)), staging_path)
            write_marker(self.spark, marker_path)

        merged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        replace_partitions(
            merged_df.hint("rebalance", self.partition), self.path, self.partition
        )
        stale_dirs = {
            f"{self.partition}={value}"
            for value in affected_partitions - self._partitions(merged_df)
        }
        for name in stale_dirs.intersection(list_directory(self.spark, self.path)):
            write_table(merged_df.drop(self.partition).limit(0), f"{self.path}/{name}")

    def _partitions(self, df: DataFrame) -> set[str]:
        return {value for (value,) in df.select(self.partition).distinct().collect()}
