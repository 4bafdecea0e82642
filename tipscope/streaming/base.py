"""File sources and query lifecycle management shared by all streaming jobs."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tipscope.schema import TRIP_SCHEMA, CORE_COLUMNS
from tipscope.sources.files import InputError

# Limits how much data is reprocessed after an interruption when there is a large backlog.
BATCH_BYTES = 256 * 2**30
# By default Spark skips files modified over a week before the newest one, which can exclude copied files.
MAX_FILE_AGE = "36500d"
# Sentinel values, by data type, that the reader substitutes for a missing column. They never occur in real trips.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2147480713",
    "bigint": "-9223372036854770713",
    "float": "-3.0713E38",
    "double": "-1.0713E308",
    "string": "'(no such column in this file)'",
    "date": "'-7130-07-13'",
    "timestamp": "'-7130-07-13 07:13:07.130713Z'",
    "timestamp_ntz": "'-7130-07-13 07:13:07.130713'",
}
_MISSING_COLUMN_ERROR_PATTERN = re.compile(r"\[USER_RAISED_EXCEPTION\] (.+ lacks \w+)")


def trip_stream(
    spark: SparkSession,
    path: str,
    schema: str = TRIP_SCHEMA,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from the directory or glob pattern ``path`` with an explicit schema.

    A file missing a core column fails its micro-batch. Spark would normally read that column as null. A sentinel
    default distinguishes missing columns from null values during the scan, so no file is opened twice.
    """
    read_schema = StructType.fromDDL(schema)
    checks = []
    for name in CORE_COLUMNS:
        data_type = read_schema[name].dataType.simpleString()
        sentinel = f"CAST({_MISSING_COLUMN_SENTINELS[data_type]} AS {data_type})"
        read_schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
        error_message = concat("_metadata.file_path", lit(f" lacks {name}"))
        checks.append(
            when(
                col(name) == expr(sentinel), raise_error(error_message).cast("boolean")
            )
        )
    trips = (
        _create_stream_reader(spark, files_per_batch)
        .schema(read_schema)
        .parquet(path)
        .filter(coalesce(*checks, lit(True)))
    )
    # Clear the column metadata so that the defaults do not propagate to output tables.
    return trips.select(
        *(col(name).alias(name, metadata={}) for name in read_schema.names)
    )


def file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory or glob pattern, for files with differing schemas."""
    schema = (
        "path string, modificationTime timestamp_ltz, length bigint, content binary"
    )
    return (
        _create_stream_reader(spark, files_per_batch)
        .load(path, format="binaryFile", schema=schema)
        .select("path")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store all their tables and checkpoints under ``folder``."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def writers(self, trips: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for ``trips``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, trips: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries. Trigger every ``interval`` (e.g. '5 minutes'), or use availableNow if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=self.path(f"checkpoints/{name}")
            )
            for name, writer in self.writers(trips).items()
        ]

    def run(self, trips: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the queries, await termination and return the result. If one query fails, all are stopped.

        Raises ``InputError`` if ``trip_stream`` finds a file with a missing column. Fix the file in place and rerun.
        """
        queries = self.start(trips, interval)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        except StreamingQueryException as error:
            if match := _MISSING_COLUMN_ERROR_PATTERN.search(str(error)):
                raise InputError(match[1]) from error
            raise
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's directory."""
        return f"{self.folder}/{name}"

    def appender(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends ``df`` to a Parquet table exactly once, using the file sink's commit log."""
        return df.writeStream.format("parquet").option("path", self.path(table))
