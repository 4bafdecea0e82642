"""Readers and writers for CSV, JSON Lines and Parquet directories.

A write fully overwrites the previous output. It fails if the directory contains any other files, so that a
mistyped path cannot cause data loss.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tipscope.sources.files import InputError, list_directory

# Spark's default timestamp formats only have millisecond precision.
_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# Escape embedded quotes by doubling them, as RFC 4180 specifies and spreadsheet tools expect.
_CSV_DIALECT = {"header": True, "escape": '"', **_TIME_FORMATS}
# Name prefixes of the entries that a completed or interrupted write leaves in its output directory.
_OUTPUT_NAMES = ("part-", ".part-", "_", "._", ".spark-staging-")


def _create_overwrite_writer(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    prefixes = _OUTPUT_NAMES + ((f"{partition_by}=",) if partition_by else ())
    if unexpected := [
        name
        for name in list_directory(rows.sparkSession, path)
        if not name.startswith(prefixes)
    ]:
        raise InputError(
            f"{path} holds {unexpected[0]}, which is no earlier output; choose another location"
        )
    return rows.write.mode("overwrite")


def write_csv(rows: DataFrame, path: str, trim: bool = False) -> None:
    """Write one CSV file per partition, with a header. ``trim`` strips leading and trailing whitespace."""
    trim_options = {"ignoreLeadingWhiteSpace": trim, "ignoreTrailingWhiteSpace": trim}
    _create_overwrite_writer(rows, path).options(**_CSV_DIALECT, **trim_options).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed records. Empty strings are read as null."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON Lines file per partition, omitting null fields."""
    _create_overwrite_writer(rows, path).options(**_TIME_FORMATS).json(
        path, ignoreNullFields=True
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_json``, failing on malformed records."""
    return spark.read.options(**_TIME_FORMATS).json(
        path, schema=schema, mode="FAILFAST"
    )


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``rows`` as a Parquet table."""
    writer = _create_overwrite_writer(rows, path, partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=partition_by)


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` with ``write_table`` and return a DataFrame that reads the saved table."""
    write_table(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
