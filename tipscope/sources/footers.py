"""Group Parquet files by schema, reading only their footers."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tipscope.sources.files import InputError, get_hadoop_conf

logger = logging.getLogger(__name__)

# Up to this many files, reading footers in driver threads is faster than starting Python workers.
FEW_FILES = 2_000
READER_THREADS = 32


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group ``files`` by schema. Footers are read on the executors if there are more than ``FEW_FILES``."""
    if len(files) == 1:
        return [list(files)]
    schemas = _read_schemas_on_executors(spark, files) if len(files) > FEW_FILES else {}
    unread = [file for file in files if file not in schemas]
    if len(unread) > FEW_FILES:
        logger.warning(
            "Arrow cannot open %d files, such as %s; their footers are read here",
            len(unread),
            unread[0],
        )
    schemas |= _read_schemas_on_driver(spark, unread)
    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[schemas[file]].append(file)
    return list(files_by_schema.values())


def require_columns(
    spark: SparkSession, files: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise ``InputError`` unless every file has all ``columns`` as data or partition columns, ignoring case."""
    read_schema = _create_schema_reader(spark)
    for group in group_files_by_schema(spark, files):
        schema = read_schema(group[0])
        field_names = None
        for name in columns:
            if schema.containsField(name):
                continue
            field_names = field_names or {
                field.getName().lower() for field in schema.getFields()
            }
            if name not in field_names and (
                invalid := [file for file in group if f"/{name}=" not in file.lower()]
            ):
                raise InputError(f"{invalid[0]} lacks {name}")


def _create_schema_reader(spark: SparkSession) -> Callable[[str], JavaObject]:
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = get_hadoop_conf(spark)
    read_footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter
    schema_only = getattr(
        spark._jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    ).SKIP_ROW_GROUPS
    return (
        lambda file: read_footer(hadoop_conf, to_path(file), schema_only)
        .getFileMetaData()
        .getSchema()
    )


def _read_schemas_on_driver(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str]:
    read_schema = _create_schema_reader(spark)
    with ThreadPoolExecutor(READER_THREADS) as pool:
        return dict(
            zip(files, pool.map(lambda file: read_schema(file).toString(), files))
        )


def _read_schemas_on_executors(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, str]:
    """Hash each file's schema, skipping files Arrow cannot read, e.g. on file systems configured only for Spark."""

    def add_schema_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        from urllib.parse import quote

        from pyarrow import fs, parquet

        def hash_schema(file: str) -> str | None:
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    quote(file, safe="/:@").replace("s3a://", "s3://")
                )
                columns = parquet.read_metadata(path, filesystem=filesystem).schema
            except (OSError, pa.ArrowException):
                return None
            column_specs = [
                (column.path, column.physical_type, str(column.logical_type))
                for column in columns
            ]
            return sha256(repr(column_specs).encode()).hexdigest()

        for batch in batches:
            yield batch.append_column(
                "digest",
                pa.array(map(hash_schema, batch["file"].to_pylist()), pa.string()),
            )

    files_df = spark.createDataFrame([(file,) for file in files], "file string")
    return dict(
        files_df.mapInArrow(add_schema_hashes, "file string, digest string")
        .dropna()
        .collect()
    )
