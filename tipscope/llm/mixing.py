"""Weighted source mixing for corpora in which a document may belong to multiple sources.

Spark aggregates word counts by source membership pattern, a minimum-cost flow allocates those words to the source
quotas, and Spark then samples the documents. Within each pattern, documents get cumulative word offsets in a seeded
order, repeated once per epoch. Each source's allocation is a contiguous range of offsets, and a document copy is
selected if its midpoint falls within a range. Documents are never split, so each range is off by at most half a
document at either end.
"""

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tipscope.llm.flow import (
    Pattern,
    Source,
    allocate_capped_shares,
    solve_min_cost_flow,
)
from tipscope.llm.frames import (
    column,
    document_id,
    add_prefix_sums,
    get_range_count,
    require_positive,
    text_or_empty,
)
from tipscope.workspace import materialize

# The flow is solved on the driver and its allocations are broadcast, so a corpus with more patterns is rejected.
MAX_PATTERNS = 100_000
_WORD = r"[^\x20\x09-\x0D]+"
_QUOTAS = pa.struct(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)
_STRETCH = pa.struct({"source": pa.string(), "stop": pa.int64()})
_TAPES = pa.struct(
    {
        "sources": pa.list_(pa.string()),
        "pass_size": pa.int64(),
        "stretches": pa.list_(_STRETCH),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """The result of ``mix_sources``.

    ``quotas`` has one row per source: its ``source_size``, its ``target``, and its allocated words (``routed``).
    ``selection`` has one row per document: ``doc_id``, its ``sources``, its ``size``, the number of ``copies``
    selected, the source each copy is assigned to (``taken_for``), and the total words selected (``taken``).
    ``documents`` contains the selected input rows with all their columns, one row per copy.
    """

    quotas: DataFrame
    selection: DataFrame
    documents: DataFrame


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(text_or_empty(text), lit(_WORD)).cast("bigint")


def cycled_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> dict[Source, float]:
    """Assign the weights in ``cycle`` round-robin to the sources in code point order, with the null source last."""
    source_rows = _collect_patterns_with_limit(
        docs.select(explode(_source_pattern(docs, source))).distinct()
    )
    return dict(
        zip(
            sorted((name for (name,) in source_rows), key=_source_sort_key),
            itertools.cycle(cycle),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    scale: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> MixPlan:
    """Sample ``scale`` times the total word count of ``docs``, allocated across sources by weight.

    The ``source`` column holds a name or an array of names. A document is selected at most ``max_repeats`` times,
    so each target is capped at that multiple of its source's size and the excess is redistributed to other sources.
    Sources that share documents may not all reach their targets; ``routed`` then shows the shortfall.

    Null is a regular source, keyed by None, and sources without a weight get no allocation. Documents with no words
    are never selected. Ids may be null or duplicated; rows with the same id, text and sources are all counted, are
    selected equally often, and share one selection row. Other columns pass through. Empty input gives empty output.
    """
    require_positive(scale=scale, max_repeats=max_repeats)
    if not all(weight >= 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    sources = _source_pattern(docs, source)
    key_cols = [
        document_id(key),
        xxhash64(lit(seed), column(key), column(text), to_json(sources)).alias("draw"),
    ]
    doc_sizes_df = docs.select(
        *key_cols, sources.alias("sources"), word_count(text).alias("size")
    )
    doc_sizes_df = materialize(
        doc_sizes_df.groupBy("doc_id", "draw", "sources", "size").agg(
            F.sum("size").alias("words")
        )
    )

    totals = _collect_patterns_with_limit(
        doc_sizes_df.groupBy("sources").agg(F.sum("words"))
    )
    pattern_sizes = {
        tuple(names): words
        for names, words in sorted(
            totals, key=lambda row: list(map(_source_sort_key, row[0]))
        )
    }
    quotas, flows = _plan_mix(pattern_sizes, weights, scale, max_repeats)
    pattern_ranges = [
        (
            list(pattern),
            pattern_sizes[pattern],
            list(zip(flow, itertools.accumulate(flow.values()))),
        )
        for pattern, flow in flows.items()
    ]
    spark = docs.sparkSession
    selection_df = _select(
        doc_sizes_df, _create_df_via_arrow(spark, pattern_ranges, _TAPES), max_repeats
    )

    keyed_df = docs.select(
        struct(*key_cols).alias("identity"), struct("*").alias("row")
    )
    copy_counts_df = selection_df.filter(col("copies") > 0).select(
        struct("doc_id", "draw").alias("identity"), "copies"
    )
    sampled_df = keyed_df.join(copy_counts_df.hint("shuffle_hash"), "identity")
    mixed_df = sampled_df.select(inline(array_repeat("row", "copies")))
    return MixPlan(
        _create_df_via_arrow(spark, quotas, _QUOTAS),
        selection_df.drop("draw"),
        mixed_df,
    )


def _plan_mix(
    pattern_sizes: Mapping[Pattern, int],
    weights: Mapping[Source, float],
    scale: float,
    max_repeats: int,
) -> tuple[list[tuple], dict[Pattern, dict[Source, int]]]:
    """Return the rows of ``MixPlan.quotas`` and the word count allocated from each pattern to each of its sources."""
    source_sizes, allocated = Counter(), Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    caps = {name: max_repeats * size for name, size in source_sizes.items()}
    targets = allocate_capped_shares(scale * sum(pattern_sizes.values()), weights, caps)
    flows = solve_min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )
    for flow in flows.values():
        allocated.update(flow)
    return [
        (name, size, targets[name], allocated[name])
        for name, size in source_sizes.items()
    ], flows


def _select(
    doc_sizes_df: DataFrame, ranges_df: DataFrame, max_repeats: int
) -> DataFrame:
    # Bucket by the leading bits of the hash, which splits even the largest pattern while preserving its order.
    bucket = shiftright(
        "draw", 64 - get_range_count(doc_sizes_df.sparkSession).bit_length()
    )
    offsets_df = add_prefix_sums(
        doc_sizes_df.withColumn("part", bucket),
        {"start": col("words")},
        "part",
        ["draw", "doc_id"],
        ["sources"],
    )

    def find_range_for_epoch(epoch: Column) -> Column:
        doubled_midpoint = 2 * (epoch * col("pass_size") + col("start")) + col("words")
        return get(
            F.filter(
                "stretches",
                lambda word_range: doubled_midpoint < 2 * word_range["stop"],
            ),
            0,
        )

    epoch_ranges = transform(
        sequence(lit(0), lit(max_repeats - 1)), find_range_for_epoch
    )
    assigned_sources = F.filter(
        epoch_ranges, lambda word_range: word_range.isNotNull() & (col("size") > 0)
    )["source"]
    assigned_df = offsets_df.join(broadcast(ranges_df), "sources").withColumn(
        "taken_for", assigned_sources
    )
    num_copies = F.size("taken_for")
    selection_cols = [
        num_copies.alias("copies"),
        "taken_for",
        (num_copies * col("words")).alias("taken"),
    ]
    return assigned_df.select("doc_id", "draw", "sources", "size", *selection_cols)


def _source_pattern(docs: DataFrame, source: str) -> Column:
    """Return each row's sorted, distinct sources. Rows with no sources are assigned to the null source."""
    if not isinstance(docs.select(column(source)).schema[0].dataType, ArrayType):
        return array(column(source).cast("string"))
    names = sort_array(array_distinct(column(source).cast("array<string>")))
    return when(F.size(names) > 0, names).otherwise(array(lit(None).cast("string")))


def _collect_patterns_with_limit(rows: DataFrame) -> list[Row]:
    patterns = rows.take(MAX_PATTERNS + 1)
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"There are over {MAX_PATTERNS} combinations of sources; group the sources first"
        )
    return patterns


def _create_df_via_arrow(
    spark: SparkSession, rows: list[tuple], fields: pa.StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, since creating one from a list starts extra Python workers on the executors."""
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, fields)))


def _source_sort_key(name: Source) -> tuple[bool, str]:
    return name is None, name or ""
