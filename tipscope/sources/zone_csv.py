"""Read and write the manually maintained zone lookup CSV, in which later lines override earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
)

from tipscope.schema import LOOKUP_ID
from tipscope.sources.files import InputError

LINE_NO = "line_no"

# The header of the published lookup file.
_HEADER = {LOOKUP_ID: "LocationID", "borough": "Borough", "zone": "Zone"}


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup as string columns with lowercase names, and add line numbers.

    LF and CRLF line endings may be mixed. Empty fields become null and all other values are preserved. Lines are
    numbered from 1 in file order, unless the file already has a ``line_no`` column.
    """
    # Without lineSep, Spark infers the line ending from the first line and merges lines that end differently.
    df = spark.read.csv(path, header=True, escape='"', multiLine=True, lineSep="\n")
    if len(df.inputFiles()) != 1:
        raise InputError(
            f"{path} must hold exactly one file, since the order of its lines matters"
        )
    df = df.toDF(*(name.strip().lower() for name in df.columns))
    if missing := [
        header for name, header in _HEADER.items() if name not in df.columns
    ]:
        raise InputError(f"{path} lacks {', '.join(missing)}")
    last_column = df.columns[-1]
    df = df.withColumn(
        last_column, nullif(regexp_replace(df[-1], r"\r\z", ""), lit(""))
    )
    if LINE_NO in df.columns:
        return df.withColumn(LINE_NO, col(LINE_NO).try_cast("bigint"))
    # A multiline CSV file is not splittable, so the generated IDs are consecutive.
    return df.select((monotonically_increasing_id() + 1).alias(LINE_NO), "*")


def write_zone_lines(df: DataFrame, path: str, include_line_no: bool = False) -> None:
    """Write the lookup as one quoted CSV file sorted by ``line_no``, optionally including that column."""
    sorted_df = df.coalesce(1).sortWithinPartitions(LINE_NO).withColumnsRenamed(_HEADER)
    (sorted_df if include_line_no else sorted_df.drop(LINE_NO)).write.csv(
        path,
        mode="overwrite",
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
