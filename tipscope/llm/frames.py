"""DataFrame helpers shared by the corpus operators. All use built-in Spark functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    floor,
    get,
    isnull,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    pmod,
    rand,
    row_number,
    shiftright,
    split,
    try_subtract,
    when,
    xxhash64,
)

from tipscope.functions.numbers import deterministic_uniform
from tipscope.sources.exports import save_table
from tipscope.workspace import make_scratch_path

# Ranges are hash-partitioned, so several are needed per partition to keep partition sizes balanced.
RANGES_PER_PARTITION = 8
MAX_RANGES = 2**18
SALT_BUCKETS = 1024
_SAMPLES_PER_RANGE = 16
_OVERSAMPLE_MARGIN = 50


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, for steps that decode the text."""
    return make_valid_utf8(text_or_empty(name))


def document_id(name: str) -> Column:
    """Cast the integer id column ``name`` to bigint and alias it as ``doc_id``."""
    return column(name).cast("bigint").alias("doc_id")


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` not in ``names``, ignoring case. ``names`` must be lowercase."""
    return [column(name) for name in df.columns if name.lower() not in names]


def require_positive(**settings: float) -> None:
    """Raise ``ValueError`` if any setting is not positive."""
    for name, value in settings.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value}")


def bigint_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single string, which Spark constant-folds, to avoid a JVM call per value."""
    if not values:
        return array().cast("array<bigint>")
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def is_sample_candidate(
    draw: Column, sample_size: int, population_size: Column | int
) -> Column:
    """Check whether a uniform ``draw`` may be among the population's ``sample_size`` lowest. About twice as many pass."""
    return draw * population_size < 2 * sample_size + _OVERSAMPLE_MARGIN


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_range_count(spark: SparkSession) -> int:
    """Return the number of key ranges needed to spread rows across the session's shuffle partitions."""
    return min(RANGES_PER_PARTITION * get_shuffle_partitions(spark), MAX_RANGES)


def compute_range_bounds(df: DataFrame, key: str) -> list[int]:
    """Return ascending bounds that split the integer column ``key`` into at most ``MAX_RANGES`` similarly sized ranges.

    A key that spans several ranges appears once per range. Unlike those of ``repartitionByRange``, these bounds are
    computed once, so every job and retry sees the same ranges.
    """
    num_ranges = get_range_count(df.sparkSession)
    quantiles = split(
        lit(",".join(str(step / num_ranges) for step in range(1, num_ranges))), ","
    ).cast("array<double>")
    keys = df.select(key).dropna()
    # A single task merges the percentile summaries, so keep the sample size independent of the row count.
    sampled_keys = keys.filter(
        is_sample_candidate(rand(0), _SAMPLES_PER_RANGE * num_ranges, keys.count())
    )
    return (
        sampled_keys.agg(percentile_approx(key, quantiles, 4 * num_ranges)).first()[0]
        or []
    )


def range_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` that are at most ``value`` using binary search. Returns 0 for null."""
    bounds_array = bigint_array_literal(bounds)
    strides = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda i, stride: when(
            get(bounds_array, i + stride - 1) <= value, i + stride
        ).otherwise(i),
    )


def range_partition_id(df: DataFrame, key: str, tiebreaker: str) -> Column:
    """Return a range partition id for ``df``, ordered by the integer ``key`` and then the 64-bit hash ``tiebreaker``.

    No partition is much larger than an average range unless its rows are equal in both columns: the high bits of
    ``tiebreaker`` spread a hot key across all the ranges it spans. Null keys sort first and get their own negative ids.
    """
    bounds = compute_range_bounds(df, key)
    num_ranges = get_range_count(df.sparkSession)
    hash_fraction = (shiftright(tiebreaker, 32) + 2**31) / 2**32
    lower = range_index(try_subtract(key, lit(1)), bounds)
    upper = range_index(col(key), bounds)
    partition_id = least(lower + 1 + floor(hash_fraction * (upper - lower)), upper)
    return (
        when(isnull(key), floor(hash_fraction * num_ranges) - num_ranges)
        .otherwise(partition_id)
        .cast("int")
    )


def add_prefix_sums(
    df: DataFrame,
    amounts: Mapping[str, Column],
    partition_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``amounts`` within each ``group_cols`` group.

    Rows are ordered by the non-null ``partition_col`` and then by ``order_cols``. Each partition is summed by its own
    task and then offset by the totals of the preceding partitions, so only those totals are shuffled to a single task.
    """
    keys = [*group_cols, partition_col]

    def sum_preceding(
        amount: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(amount).over(window), lit(0))

    totals = df.groupBy(*keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = totals.withColumns(
        {
            name: sum_preceding(col(name), group_cols, [partition_col])
            for name in amounts
        }
    )
    prefix_sums = {
        name: col(name) + sum_preceding(amount, keys, order_cols)
        for name, amount in amounts.items()
    }
    return df.join(offsets, keys).withColumns(prefix_sums)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared scratch directory to truncate lineage in a loop.

    A checkpoint would keep Spark's size estimate, which each iteration's joins multiply until planning stalls.
    """
    return save_table(df, make_scratch_path(df.sparkSession, label))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df``, whose join keys may be skewed, to a ``lookup`` of any size with one row per key.

    Each key's rows are salted by ``spread_by`` across up to ``SALT_BUCKETS`` tasks. Its lookup row is replicated only
    for the salts that occur, so rare keys need no extra copies. ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    salted_lookup = (
        salted.select(*on, "_salt")
        .distinct()
        .join(lookup.hint("shuffle_hash"), list(on))
    )
    return salted.join(salted_lookup.hint("shuffle_hash"), [*on, "_salt"], how).drop(
        "_salt"
    )


def sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return a deterministic stratified sample of (label, text) for fitting a classifier.

    ``texts`` is (doc_id, text) and ``labels`` is (doc_id, label); null ids and labels are excluded. For each
    label, up to ``max_rows`` ids are sampled, and their distinct texts are kept until they reach ``max_bytes``.
    Ids are sampled first so that only the sampled texts are shuffled. The caller must limit the number of labels.
    """
    labels = labels.dropna().withColumn("draw", deterministic_uniform(seed, "doc_id"))
    # Pre-filter so the task that ranks a label gets only about 2 * max_rows ids, however common the label is.
    with_counts = labels.join(broadcast(labels.groupBy("label").count()), "label")
    candidates = with_counts.filter(
        is_sample_candidate(col("draw"), max_rows, col("count"))
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw", "doc_id"))
    sampled_ids = candidates.select("doc_id", "label", rank.alias("place")).filter(
        col("place") <= max_rows
    )
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("label", "text")
        .agg(F.min("place").alias("place"))
    )
    text_bytes = octet_length("text")
    preceding_bytes = (
        F.sum(text_bytes).over(Window.partitionBy("label").orderBy("place", "text"))
        - text_bytes
    )
    return (
        sample.withColumn("before", preceding_bytes)
        .filter(col("before") < max_bytes)
        .select("label", "text")
    )
