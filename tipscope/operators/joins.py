"""Skew-aware joins between a fact table and a lookup, where a single key may hold a third of the fact rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tipscope.functions.numbers import fill_null
from tipscope.schema import TRIPS
from tipscope.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
# A key with more rows than this is treated as a hot key.
HOT_ROWS = 100_000
# Maximum number of keys to salt. Any key beyond this cap holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
# Up to this many values are inlined as an IN filter, which lets Parquet skip row groups.
MAX_LISTED_KEYS = 1_000
# Hot keys cannot be detected up front in a stream, so every key is salted into this many buckets.
STREAM_SALTS = 32


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` by scanning it. Nested columns are not supported."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += fill_null(octet_length(field.name), 0)
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested column {field.name}")
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    known_bytes: int | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join ``facts`` to a ``lookup`` with one row per key, broadcasting it if small enough.

    Estimating the size of ``lookup`` takes an extra scan, so materialize it first if it is expensive to compute.
    If it is a subset of a table whose size is already known, pass that size as ``known_bytes``.
    """
    keys = list(on)
    if (
        known_bytes is not None and known_bytes <= BROADCAST_BYTES
    ) or estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), keys, how)
    if facts.isStreaming:
        return _join_salted(facts, lookup, keys, how, lit(STREAM_SALTS))
    return join_skewed(
        facts, lookup, facts.groupBy(*keys).agg(F.count("*").alias(TRIPS)), keys, how
    )


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like ``join_lookup`` with one shuffle and no broadcast, given the ``trips`` per key in ``key_counts``.

    Only hot keys are salted, each into a power-of-two number of buckets that leaves about ``HOT_ROWS`` rows per task.
    """
    keys = list(on)
    hash_expr = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        key_counts.filter(col(TRIPS) > HOT_ROWS)
        .orderBy(desc(TRIPS))
        .selectExpr(hash_expr, TRIPS)
        .take(MAX_HOT_KEYS)
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, row_count in hot_keys:
        hashes_by_salt_count[2 ** (row_count // HOT_ROWS).bit_length()].append(
            f"{key_hash}L"
        )
    salt_counts = (
        when(expr(f"{hash_expr} IN ({', '.join(hashes)})"), count)
        for count, hashes in hashes_by_salt_count.items()
    )
    return _join_salted(facts, lookup, keys, how, coalesce(*salt_counts, lit(1)))


def _join_salted(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str, salt_count: Column
) -> DataFrame:
    # Salting by partition id spreads even duplicate rows, needs no extra column, and is stable across retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % salt_count)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def semi_join(df: DataFrame, filter_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``df`` whose ``column`` value occurs in ``filter_df``."""
    keys = filter_df.select(column).distinct()
    key_values = [value for (value,) in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return df.filter(col(column).isin(key_values))
    return join_lookup(df, materialize(keys), [column], "inner").select(*df.columns)


def upsert(target: DataFrame, updates: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return ``updates`` plus the ``target`` rows with no matching key in it. Null keys never match."""
    return updates.unionByName(target.join(updates, list(on), "left_anti"))
