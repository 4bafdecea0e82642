"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class InputError(ValueError):
    """Raised when an input is missing or lacks a column, or an output directory contains unrelated files."""


def get_hadoop_conf(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration that the session uses to access files, including credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries directly in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a new, empty marker file. Unlike a table, it can never be partially written."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def list_file_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of every non-hidden file at or under ``paths``.

    Paths may be glob patterns. Spark lists them in parallel without opening any files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted, URL-decoded paths of the input files of ``df``."""
    return sorted(unquote(uri) for uri in df.inputFiles())


def list_data_files(spark: SparkSession, *paths: str) -> list[str]:
    """Return the sorted paths of the files found by ``list_file_metadata``."""
    return get_input_files(list_file_metadata(spark, *paths))


def escape_pattern(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
