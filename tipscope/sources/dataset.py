"""Access to the tables in a data folder, each stored as a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tipscope import schema
from tipscope.sources.files import get_input_files
from tipscope.sources.footers import require_columns
from tipscope.sources.zone_csv import write_zone_lines
from tipscope.workspace import make_scratch_path

TABLES = {
    "trips": schema.TRIP_SCHEMA,
    "trips_recent": schema.RECENT_TRIP_SCHEMA,
    "trips_text": schema.TEXT_TRIP_SCHEMA,
    "trips_export": schema.EXPORT_TRIP_SCHEMA,
    "trips_reissued": schema.TRIP_SCHEMA,
    "zones": schema.ZONE_SCHEMA,
    "zone_lookup": schema.ZONE_LINE_SCHEMA,
}
# One table per trip file layout. Together they contain all delivered trips.
TRIP_LAYOUTS = ("trips", "trips_recent", "trips_text", "trips_export")

ROW_KEY = "row_key"

_LOOKUP_COLUMNS = dict.fromkeys(
    ("zones", "zone_lookup"), (schema.LOOKUP_ID, "borough", "zone")
)


def get_table_path(folder: str, table: str) -> str:
    """Return the path of ``table`` in the data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def get_table_glob(folder: str, *tables: str) -> str:
    """Return a glob matching exactly ``tables``. Streaming sources reject a plain path to a single file."""
    return get_table_path(folder, f"{{{','.join(tables)}}}")


def get_trip_paths(folder: str) -> list[str]:
    """Return the trip table paths for all layouts."""
    return [get_table_path(folder, table) for table in TRIP_LAYOUTS]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema, avoiding a schema inference job.

    Files missing a required column are rejected, because Spark would otherwise read it as nulls.
    """
    df = spark.read.schema(TABLES[table]).parquet(get_table_path(folder, table))
    require_columns(
        spark, get_input_files(df), _LOOKUP_COLUMNS.get(table, schema.CORE_COLUMNS)
    )
    return df


def restore_lookup_csv(spark: SparkSession, folder: str, numbered: bool = False) -> str:
    """Rebuild the lookup CSV from the ``zone_lookup`` table and return its path."""
    path = make_scratch_path(spark, "zone-lookup")
    write_zone_lines(read_table(spark, folder, "zone_lookup"), path, numbered)
    return path


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a surrogate key to a Parquet scan by hashing each row's file name, file size and row index.

    The key distinguishes duplicate rows and is stable regardless of how the files are split into tasks
    or where they are copied.
    """
    metadata_columns = (
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    return df.withColumn(ROW_KEY, xxhash64(*metadata_columns))
