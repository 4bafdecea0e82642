"""Contiguous shards of nearly equal size, cut from global prefix sums. Only built-in functions run on the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    greatest,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tipscope.llm.frames import (
    bigint_array_literal,
    column,
    range_partition_id,
    add_prefix_sums,
    range_index,
    require_positive,
    text_or_empty,
)
from tipscope.workspace import materialize

MAX_SHARDS = 2**20


def stored_size_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a text, none if it is null, plus one for a separator."""
    return octet_length(text_or_empty(text)).cast("bigint") + 1


def assign_shards(
    rows: DataFrame, shards: int, size: Column, key: str = "doc_id"
) -> DataFrame:
    """Add to every row its ``shard`` and its ``slot``, the gapless place in that shard.

    Rows are laid end to end in the order of the integer ``key``, and the whole is cut at equal targets. A row
    goes where its middle lies, so no shard is further from the mean than the size of the largest row. A row
    larger than the mean can leave shards empty. All columns are shuffled, so leave out those that are not needed.

    A null or negative size counts as 0 and null keys come first. Rows with equal keys each get a slot, in
    an order that their values fix, and a hot key is shared among tasks. Input columns named ``shard`` or ``slot``
    are replaced. No rows give no rows.
    """
    require_positive(shards=shards)
    if shards > MAX_SHARDS:
        raise ValueError(f"There can be at most {MAX_SHARDS} shards")
    sized = materialize(
        rows.select(
            column(key).cast("bigint").alias("key"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            struct("*").alias("row"),
        )
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    tied = sized.withColumn("tie", xxhash64(col("row").cast("string")))
    parts = tied.withColumn("part", range_partition_id(tied, "key", "tie"))
    laid_out = add_prefix_sums(
        parts, {"start": col("size"), "place": lit(1)}, "part", ["key", "tie"]
    )

    # Everything is doubled, so that middles are whole numbers.
    cuts = [-(-2 * total * shard // shards) for shard in range(1, shards)]
    placed = laid_out.withColumn(
        "shard", range_index(2 * col("start") + col("size"), cuts)
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    carried = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    slot = col("place") - col("first_place")
    return placed.join(broadcast(firsts), "shard").select(
        *carried, "shard", slot.alias("slot")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write ``docs`` to the new Parquet table ``path``, with one folder ``shard=<n>`` for each shard.

    Shards are ranges of the key, so the texts are routed by the shards' first keys and never shuffled. Odd rows
    are treated as in ``assign_shards``, except that rows with equal keys stay together, in the later shard.
    """
    sizes = docs.select(
        column(key).cast("bigint").alias("key"), stored_size_bytes(text).alias("size")
    )
    assigned = assign_shards(sizes, shards, col("size"), "key").filter(
        col("key").isNotNull()
    )
    firsts = sorted(assigned.groupBy("shard").agg(F.min("key")).collect())
    numbers = bigint_array_literal([0, *(shard for shard, _ in firsts)])
    shard = get(
        numbers, range_index(column(key).cast("bigint"), [first for _, first in firsts])
    )
    docs.withColumn("shard", shard).sortWithinPartitions(
        "shard", column(key)
    ).write.partitionBy("shard").parquet(path)
