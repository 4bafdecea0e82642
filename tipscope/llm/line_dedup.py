"""Line-level deduplication across documents, using an index that supports incremental inserts and deletes.

Each line is normalized to a key by stripping surrounding ASCII whitespace and lowercasing A-Z. A counts table stores
the exact document frequency of each non-empty key, identified by 128 bits of its SHA-256. Sharded cuckoo filters
store the keys whose count has reached the threshold, at about three bytes per key. The exact counts determine when a
key is inserted into or deleted from its filter, which makes deletion safe. Cleaning probes the filters for every
line and verifies only the hits against the counts, so a false positive never removes a line.

Counts are stored as a sum of delta layers. Each update appends a layer of signed counts without rewriting earlier ones.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tipscope.llm.cuckoo import CuckooFilter, ShardedFilter
from tipscope.llm.frames import (
    column,
    columns_except,
    document_id,
    quote_identifier,
    require_positive,
    salted_join,
    text_or_empty,
)
from tipscope.llm.ragged import group_batches_by_key, lengths_to_offsets, parent_indices
from tipscope.operators.joins import estimate_size_bytes
from tipscope.sources.stores import create_empty_df
from tipscope.workspace import materialize

# Broadcast threshold for the filters and keys combined. Above it, lines are shuffled by filter shard instead.
BROADCAST_BYTES = 32 * 2**20
# Salt buckets per filter on the shuffle path. Spreads very frequent lines across tasks to limit skew.
FILTER_COPIES = 64
# Each two-byte filter slot corresponds to at most one 16-byte digest.
_SENT_PER_FILTER_BYTE = 9
_COUNTS = "digest binary, documents bigint"
_FILTERS = "shard int, table binary"
_SETTINGS = "min_documents int, shards int, builds_on array<string>"
_LINES = "identity struct<doc_id: bigint, version: bigint>, number int, digest binary"
_LINE_FIELDS = ["identity", "number", "digest"]
_ADDED = ("n_lines", "n_dropped", "dropped")


@dataclass(frozen=True)
class LineIndex:
    """Immutable index of per-line document frequencies. ``insert`` and ``delete`` return a new index.

    Every row counts as a document regardless of its id, so duplicate rows are counted separately. Null text is
    treated as empty, and blank lines are never counted or removed.
    """

    layers: tuple[DataFrame, ...]
    filters: DataFrame
    min_documents: int
    shards: int
    # Directories that the leading layers were loaded from.
    folders: tuple[str, ...] = ()

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int, shards: int = 1024
    ) -> "LineIndex":
        """Create an empty index that treats a line as common once it occurs in ``min_documents`` documents.

        Each shard's filter is built by a single task, so allow one shard per million common lines.
        """
        require_positive(min_documents=min_documents, shards=shards)
        return cls((), create_empty_df(spark, _FILTERS), min_documents, shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        """Load an index written by ``save``."""
        settings = spark.read.schema(_SETTINGS).parquet(f"{path}/settings").first()
        folders = (*(settings.builds_on or ()), path)
        layers = tuple(
            spark.read.schema(_COUNTS).parquet(f"{folder}/counts") for folder in folders
        )
        filters = spark.read.schema(_FILTERS).parquet(f"{path}/filters")
        return cls(layers, filters, settings.min_documents, settings.shards, folders)

    @property
    def counts(self) -> DataFrame:
        """The document frequency (``documents``) of each key's ``digest``, summed across all layers."""
        return self._sum_of(self.layers)

    def save(self, path: str, changes_only: bool = False) -> None:
        """Write the index to a new directory ``path``. Settings are written last, so a partial write cannot be loaded.

        All layers are compacted into one. With ``changes_only``, only the layers added since ``load`` are written,
        and the new directory references the loaded directories, which must be retained.
        """
        base_folders = list(self.folders) if changes_only else []
        self._sum_of(self.layers[len(base_folders) :]).write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        self.filters.sparkSession.range(1, numPartitions=1).select(
            lit(self.min_documents).alias("min_documents"),
            lit(self.shards).alias("shards"),
            lit(base_folders).cast("array<string>").alias("builds_on"),
        ).write.parquet(f"{path}/settings")

    def insert(self, docs: DataFrame, text: str = "text") -> "LineIndex":
        """Return a new index with ``docs`` added, without rereading previously indexed documents."""
        return self._changed(docs, text, 1)

    def delete(self, docs: DataFrame, text: str = "text") -> "LineIndex":
        """Return a new index with ``docs`` removed. Raise ``ValueError`` if any count would become negative."""
        return self._changed(docs, text, -1)

    def clean(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Remove common lines from each document and join the remaining lines with newlines.

        Adds ``n_lines`` (before cleaning), ``n_dropped`` and ``dropped`` (the removed lines and their line numbers,
        which ``restore_lines`` uses to rebuild the text). Input columns with those names are replaced; others pass
        through. All rows are kept, including those with null or duplicate ids. Null text becomes one empty line.
        Text is shuffled only when the common keys exceed the broadcast threshold.
        """
        row = struct(*columns_except(docs, *_ADDED)).alias("row")
        filter_bytes = self.filters.agg(F.sum(octet_length("table"))).first()[0] or 0
        if filter_bytes * _SENT_PER_FILTER_BYTE <= BROADCAST_BYTES:
            flagged_df = docs.select(
                row, self._numbers_in_place(_text_as_binary(text)).alias("numbers")
            )
        else:
            join_key = struct(
                document_id(key), xxhash64(text_or_empty(text)).alias("version")
            ).alias("identity")
            line_numbers_df = self._numbers_by_shard(
                docs.select(join_key, _text_as_binary(text))
            )
            flagged_df = docs.select(join_key, row).join(
                line_numbers_df.hint("shuffle_hash"), "identity", "left"
            )

        split_df = flagged_df.select(
            "row",
            split(coalesce(col("row")[text], lit("")), "\n").alias("lines"),
            coalesce("numbers", array().cast("array<int>")).alias("numbers"),
        )
        lines = col("lines")
        kept_lines = transform(
            array_except(sequence(lit(0), size(lines) - 1), "numbers"),
            lambda i: lines[i],
        )
        dropped_lines = transform(
            "numbers", lambda i: struct(i.alias("number"), lines[i].alias("line"))
        )
        return split_df.select(
            col("row")
            .withField(quote_identifier(text), array_join(kept_lines, "\n"))
            .alias("row"),
            size(lines).cast("bigint").alias("n_lines"),
            size("numbers").cast("bigint").alias("n_dropped"),
            dropped_lines.alias("dropped"),
        ).select("row.*", *_ADDED)

    def _changed(self, docs: DataFrame, text: str, sign: int) -> "LineIndex":
        digests_df = docs.select(
            explode(_distinct_digests(_text_as_binary(text))).alias("digest")
        )
        delta_df = materialize(
            digests_df.groupBy("digest").agg((sign * count("*")).alias("documents"))
        )
        previous_counts_df = self._counts_for(delta_df).withColumnRenamed(
            "documents", "before"
        )
        affected_df = delta_df.join(
            previous_counts_df.hint("merge"), "digest", "left"
        ).fillna(0, "before")
        new_count = col("before") + col("documents")
        was_common = col("before") >= self.min_documents
        is_common = new_count >= self.min_documents
        if sign < 0 and not affected_df.filter(new_count < 0).isEmpty():
            raise ValueError("Some of the documents to delete are not in the index")

        filters = self._applied(
            affected_df.filter(was_common != is_common), is_common, self.filters
        )
        updated_index = replace(self, layers=(*self.layers, delta_df), filters=filters)
        return (
            updated_index._with_grown_filters()
            if sign > 0 and self.layers
            else updated_index
        )

    def _applied(
        self, keys_df: DataFrame, is_insert: Column, filters: DataFrame
    ) -> DataFrame:
        """Return ``filters`` with each key in ``keys_df`` inserted into or deleted from its shard."""
        changes_by_shard = keys_df.select(
            *self._address(), is_insert.alias("entering")
        ).groupBy("shard")
        return materialize(
            changes_by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
                _update_filter, _FILTERS
            )
        )

    def _with_grown_filters(self) -> "LineIndex":
        """Rebuild any overflowed filters from the counts of their shards."""
        overflowed_df = self.filters.filter(isnull("table")).select("shard")
        if not (shards := [shard for (shard,) in overflowed_df.collect()]):
            return self
        common_df = self._common(self.counts).filter(self._address()[0].isin(shards))
        rebuilt_df = self._applied(
            common_df, lit(True), create_empty_df(self.filters.sparkSession, _FILTERS)
        )
        return replace(self, filters=self.filters.dropna().unionByName(rebuilt_df))

    def _counts_for(self, keys_df: DataFrame) -> DataFrame:
        """Return counts covering the materialized ``keys_df``. If it can be broadcast, no other keys are shuffled."""
        digests_df = keys_df.select("digest")
        if not self.layers or estimate_size_bytes(digests_df) > BROADCAST_BYTES:
            return self.counts
        return self._sum_of(
            [
                layer.join(broadcast(digests_df), "digest", "left_semi")
                for layer in self.layers
            ]
        )

    def _sum_of(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) <= 1:
            return (
                layers[0]
                if layers
                else create_empty_df(self.filters.sparkSession, _COUNTS)
            )
        totals_df = (
            reduce(DataFrame.unionByName, layers)
            .groupBy("digest")
            .agg(F.sum("documents").alias("documents"))
        )
        return totals_df.filter(col("documents") != 0)

    def _address(self) -> list[Column]:
        """Derive ``shard`` and ``hash`` from the two halves of a digest, matching ``_probe_filters``."""
        high, low = (
            conv(F.hex(substring("digest", pos, 8)), 16, -10).cast("bigint")
            for pos in (1, 9)
        )
        return [
            pmod(high, lit(self.shards)).cast("int").alias("shard"),
            low.alias("hash"),
        ]

    def _common(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(col("documents") >= self.min_documents).select("digest")

    def _numbers_in_place(self, raw: Column) -> Column:
        """Return the line numbers of each text's common lines, broadcasting all filters and common keys."""
        filters = ShardedFilter(
            {shard: bytes(table) for shard, table in self.filters.collect()},
            self.shards,
        )

        @arrow_udf("boolean")
        def is_filter_hit(digests: pa.Array) -> pa.Array:
            return pa.array(_probe_filters(filters, _to_fixed_width(digests)))

        # A single layer needs no aggregation. With multiple layers, prefilter so that only filter hits are summed.
        layers = (
            [layer.filter(is_filter_hit("digest")) for layer in self.layers]
            if len(self.layers) > 1
            else self.layers
        )
        common_keys = np.sort(
            _to_fixed_width(self._common(self._sum_of(layers)).toArrow()["digest"])
        )

        @arrow_udf("array<int>")
        def find_common_line_numbers(texts: pa.Array) -> pa.Array:
            text_indices, line_numbers, digests = _hash_lines(texts)
            digests = _to_fixed_width(digests)
            hits = np.flatnonzero(_probe_filters(filters, digests))
            hits = hits[
                common_keys.searchsorted(digests[hits], "left")
                < common_keys.searchsorted(digests[hits], "right")
            ]
            offsets = lengths_to_offsets(
                np.bincount(text_indices[hits], minlength=len(texts))
            )
            return pa.ListArray.from_arrays(offsets, line_numbers.take(hits))

        return find_common_line_numbers(raw)

    def _numbers_by_shard(self, texts_df: DataFrame) -> DataFrame:
        """Return the common line ``numbers`` for each ``identity`` that has any, shuffling lines by filter shard."""
        salted_filters_df = self.filters.withColumn(
            "salt", explode(sequence(lit(0), lit(FILTER_COPIES - 1)))
        )
        salt = pmod(F.hash("identity"), lit(FILTER_COPIES)).alias("salt")
        lines_df = texts_df.mapInArrow(_explode_line_digests, _LINES).select(
            "*", *self._address(), salt
        )
        combined_df = (
            lines_df.unionByName(salted_filters_df, allowMissingColumns=True)
            .drop("hash")
            .repartition("shard", "salt")
        )
        filters_first_df = combined_df.sortWithinPartitions(
            "shard", col("table").isNull()
        )
        hits_df = materialize(
            filters_first_df.mapInArrow(_probe_filters_by_shard, _LINES)
        )

        common_df = self._common(
            self._counts_for(hits_df) if len(self.layers) > 1 else self.counts
        )
        verified_df = salted_join(hits_df, common_df, ["digest"], spread_by="identity")
        return verified_df.groupBy("identity").agg(
            sort_array(collect_set("number")).alias("numbers")
        )


def drop_common_lines(
    docs: DataFrame, min_documents: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build an index from ``docs`` and use it to remove their common lines; see ``LineIndex.clean``."""
    return (
        LineIndex.empty(docs.sparkSession, min_documents)
        .insert(docs, text)
        .clean(docs, key, text)
    )


def restore_lines(cleaned_df: DataFrame, text: str = "text") -> DataFrame:
    """Rebuild the original text from the output of ``LineIndex.clean``. Null text is restored as an empty string."""
    kept_line_numbers = array_except(
        sequence(lit(0), col("n_lines").cast("int") - 1), col("dropped.number")
    )
    kept_lines = zip_with(
        kept_line_numbers,
        split(column(text), "\n"),
        lambda i, line: struct(i.alias("number"), line.alias("line")),
    )
    lines = sort_array(
        concat(
            F.filter(kept_lines, lambda entry: entry["number"].isNotNull()), "dropped"
        )
    )
    return cleaned_df.withColumn(text, array_join(lines["line"], "\n")).drop(*_ADDED)


def _text_as_binary(text: str) -> Column:
    return text_or_empty(text).cast("binary").alias("raw")


def _line_digests(raw: pa.BinaryScalar) -> dict[int, bytes]:
    """Map each non-blank line's number to the digest of its normalized key."""
    keys = map(bytes.strip, raw.as_py().lower().split(b"\n"))
    return {
        line_number: hashlib.sha256(key).digest()[:16]
        for line_number, key in enumerate(keys)
        if key
    }


def _distinct_digests(raw: Column) -> Column:
    @arrow_udf("array<binary>")
    def distinct_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sorted(set(_line_digests(text).values())) for text in texts],
            pa.list_(pa.binary()),
        )

    return distinct_digests(raw)


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the parent text index, line number and digest of every non-blank line."""
    line_digests = pa.array(map(_line_digests, texts), pa.map_(pa.int32(), pa.binary()))
    return (
        parent_indices(np.diff(line_digests.offsets)),
        line_digests.keys,
        line_digests.items,
    )


def _explode_line_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, line_numbers, digests = _hash_lines(batch["raw"])
        yield pa.record_batch(
            [batch["identity"].take(text_indices), line_numbers, digests], _LINE_FIELDS
        )


def _to_fixed_width(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_numpy(False)), "S16")


def _probe_filters(filters: ShardedFilter, digests: np.ndarray) -> np.ndarray:
    high, low = digests.view(">i8").reshape(-1, 2).T
    return filters.may_hold(high % filters.shards, low)


def _probe_filters_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that match their shard's filter. The filter row, if any, must precede the shard's lines."""
    for _, shard_batches in group_batches_by_key(batches, "shard"):
        filters = ShardedFilter({}, 1)
        for batch in shard_batches:
            if batch["table"][0].is_valid:
                filters = ShardedFilter({0: batch["table"][0].as_py()}, 1)
            lines = batch.filter(batch["table"].is_null()).select(_LINE_FIELDS)
            yield lines.filter(
                _probe_filters(filters, _to_fixed_width(lines["digest"]))
            )


def _update_filter(
    key: tuple[pa.Scalar], crossing: pa.Table, stored: pa.Table
) -> pa.Table:
    """Update one shard's filter with the keys that crossed the threshold. On overflow, ``table`` is set to null."""
    if not len(crossing):
        return stored
    crossing = crossing.sort_by("hash")
    hashes = crossing["hash"].to_numpy()
    is_insert = crossing["entering"].to_numpy()
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["table"][0].as_py())
        cuckoo_filter.delete(hashes[~is_insert].tolist())
        serialized = (
            cuckoo_filter.to_bytes()
            if cuckoo_filter.insert(hashes[is_insert].tolist())
            else None
        )
    else:
        serialized = CuckooFilter.of(hashes.tolist()).to_bytes()
    updated = pa.table(
        {
            "shard": pa.array(key, pa.int32()),
            "table": pa.array([serialized], pa.binary()),
        }
    )
    return updated if serialized is None or any(serialized) else updated[:0]
