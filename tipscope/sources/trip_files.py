"""Read Parquet trip files with schema drift in their column types.

Spark reads a directory with a single schema and cannot merge an integer ID with a string ID. Files are
therefore grouped by the types of the requested columns, and each group is scanned separately. The query plan
grows with the number of layouts rather than the number of files.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tipscope.schema import FILE_MONTH, SOURCE_FILE, CORE_COLUMNS
from tipscope.sources.files import InputError, escape_pattern, list_data_files
from tipscope.sources.footers import group_files_by_schema
from tipscope.workspace import run_concurrently

# Matches a file under Hive-style 'column=value' partition directories and captures the table root.
_PARTITIONED_FILE = re.compile("(.*?)(?:/[^/=]+=[^/]*)+/[^/]*")
# Partition values are stored as strings. Declare these types rather than infer them from one directory name.
_PARTITION_TYPES = {FILE_MONTH: DateType(), SOURCE_FILE: StringType()}


@dataclass(frozen=True)
class Layout:
    """A group of files with the same types for the requested columns, and the DataFrame that reads them."""

    files: tuple[str, ...]
    trips: DataFrame


def scan_layouts(
    spark: SparkSession, *paths: str, columns: Sequence[str] = CORE_COLUMNS
) -> list[Layout]:
    """Group the trip files at or under ``paths`` into layouts, reading ``columns`` with their stored types.

    Column names are matched case-insensitively and may refer to partition columns. Extra columns and column
    order are ignored.
    """
    files = list_data_files(spark, *paths)
    if not files:
        raise InputError(f"No trip files in {', '.join(paths)}")
    batches = defaultdict(list)
    for group_id, group in enumerate(group_files_by_schema(spark, files)):
        for file in group:
            batches[group_id, _get_partition_root(file, columns)].append(file)
    schemas = run_concurrently(
        spark,
        [
            partial(_stored_schema, spark, batch[0], columns)
            for batch in batches.values()
        ],
    )

    files_by_layout = defaultdict(list)
    for schema, ((_, base_path), batch) in zip(schemas, batches.items()):
        files_by_layout[schema, base_path].extend(batch)
    return [
        Layout(tuple(group), _open(spark, group, schema, base_path).toDF(*columns))
        for (schema, base_path), group in files_by_layout.items()
    ]


def _open(
    spark: SparkSession, files: Sequence[str], schema: StructType, base_path: str | None
) -> DataFrame:
    # Restore the column order: Spark puts partition columns last regardless of the schema.
    return (
        _create_reader(spark, base_path)
        .schema(schema)
        .parquet(*map(escape_pattern, files))
        .select(*schema.names)
    )


def _get_partition_root(file: str, columns: Sequence[str]) -> str | None:
    """Return the root of the table containing ``file`` if it is partitioned by any of ``columns``, else None."""
    match = _PARTITIONED_FILE.fullmatch(file)
    return (
        match[1]
        if match and any(f"/{name.lower()}=" in file.lower() for name in columns)
        else None
    )


def _create_reader(spark: SparkSession, base_path: str | None) -> DataFrameReader:
    return spark.read.option("basePath", base_path) if base_path else spark.read


def _stored_schema(
    spark: SparkSession, file: str, columns: Sequence[str]
) -> StructType:
    file_schema = (
        _create_reader(spark, _get_partition_root(file, columns))
        .parquet(escape_pattern(file))
        .schema
    )
    fields_by_name = {
        field.name.lower(): StructField(field.name, field.dataType)
        for field in file_schema
    }
    if missing := [name for name in columns if name.lower() not in fields_by_name]:
        raise InputError(f"{file} lacks {', '.join(missing)}")
    for name, data_type in _PARTITION_TYPES.items():
        if name in fields_by_name and f"/{name}=" in file.lower():
            fields_by_name[name].dataType = data_type
    return StructType([fields_by_name[name.lower()] for name in columns])
