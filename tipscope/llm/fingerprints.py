"""Document fingerprints that can be subtracted to find which paragraphs differ.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of a text's paragraph
digests. Each digest is inserted into one cell in each of three subtables; a cell holds a count, the XOR of its
digests and the XOR of their checksums. Subtracting two tables cancels any number of shared paragraphs. The rest
is decoded by peeling: a pure cell (one with a single digest) yields its digest, and removing that digest from its
other cells exposes more pure cells. If peeling stalls, both tables are rebuilt with four times as many cells.

A paragraph is a non-blank line with surrounding whitespace trimmed. Paragraphs form a set: order and duplicates
are ignored. Everything here is a built-in expression evaluated per row, in O(n log n) time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tipscope.llm.frames import column, document_id, require_positive, text_or_empty

NUM_HASHES = 3
# Cells per subtable. The 48 cells in total can usually decode up to about 25 differing paragraphs.
DEFAULT_WIDTH = 16
GROWTH_FACTOR = 4
MAX_RETRIES = 12
# Each round peels all pure cells. If more rounds are needed, decoding fails and is retried with a larger table.
PEELING_ROUNDS = 24
_WHITE_SPACE = " \t\x0b\x0c\r"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs, or an empty array for null or blank text."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"),
        lambda line: btrim(line, lit(_WHITE_SPACE)),
    )
    return array_distinct(
        transform(F.filter(lines, lambda line: line != ""), lambda line: xxhash64(line))
    )


def sketch(digests: Column, width: int | Column = DEFAULT_WIDTH) -> Column:
    """Build the IBLT of ``digests`` as a sorted array of its non-empty cells."""
    return _sum_by_cell(_entries(digests, 1, lit(width)))


def format_fingerprint(cells: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Serialize an IBLT as its width, then ``cell:count:digests:checksums`` in hexadecimal for each non-empty cell."""
    fields = ("cell", "count", "digest", "check")
    encoded_cells = transform(
        cells, lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return concat_ws(",", lit(str(width)), encoded_cells)


def parse_fingerprint(fingerprint: Column) -> Column:
    """Parse an IBLT serialized by ``format_fingerprint``."""

    def parse_cell(fields: Column) -> Column:
        return _make_cell(*(conv(fields[i], 16, -10).cast("bigint") for i in range(4)))

    encoded_cells = F.filter(split(fingerprint, ","), lambda _, i: i > 0)
    return transform(encoded_cells, lambda cell: _let(split(cell, ":"), parse_cell))


def difference(
    old_cells: Column, new_cells: Column, width: int | Column = DEFAULT_WIDTH
) -> Column:
    """Subtract two IBLTs of the same width and decode the difference by peeling.

    Returns a struct of the ``removed`` and ``added`` digests, the ``width``, and ``decoded``, which is
    false if peeling stalled and the lists are incomplete.
    """
    width = lit(width).cast("bigint")
    negated = transform(
        new_cells,
        lambda cell: _make_cell(cell.cell, -cell["count"], cell.digest, cell.check),
    )
    empty_digests = array().cast("array<bigint>")

    def make_state(
        cells: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            made_progress.alias("moving"),
        )

    def get_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell.check == _checksum(cell.digest)),
        )
        return array_distinct(pure_cells["digest"])

    def peel(state: Column, _round: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            cells = _sum_by_cell(
                concat(
                    state.cells, _entries(removed, -1, width), _entries(added, 1, width)
                )
            )
            peeled = make_state(
                cells,
                concat(state.removed, removed),
                concat(state.added, added),
                lit(True),
            )
            stalled = make_state(state.cells, state.removed, state.added, lit(False))
            return when(size(removed) + size(added) > 0, peeled).otherwise(stalled)

        pure_digests = array(
            get_pure_digests(state.cells, 1), get_pure_digests(state.cells, -1)
        )
        return when(state.moving, _let(pure_digests, remove_digests)).otherwise(state)

    def finish(state: Column) -> Column:
        decoded = (size(state.cells) == 0).alias("decoded")
        return struct(
            state.removed.alias("removed"),
            state.added.alias("added"),
            width.alias("width"),
            decoded,
        )

    initial_state = make_state(
        _sum_by_cell(concat(old_cells, negated)),
        empty_digests,
        empty_digests,
        lit(True),
    )
    return aggregate(sequence(lit(1), lit(PEELING_ROUNDS)), initial_state, peel, finish)


def retry_with_larger_tables(
    initial_diff: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Return ``initial_diff`` if it decoded; otherwise retry ``difference`` with larger tables until it decodes."""

    def retry(digests: Column) -> Column:
        def grow_tables(diff: Column, _retry: Column) -> Column:
            width = diff.width * GROWTH_FACTOR
            retried_diff = difference(
                sketch(digests[0], width), sketch(digests[1], width), width
            )
            return when(diff.decoded, diff).otherwise(retried_diff)

        def require_decoded(diff: Column) -> Column:
            return when(diff.decoded, diff).otherwise(
                raise_error("The paragraphs could not be peeled at any size")
            )

        return aggregate(
            sequence(lit(1), lit(MAX_RETRIES)),
            initial_diff,
            grow_tables,
            require_decoded,
        )

    return _let(array(old_digests, new_digests), retry)


def likeness(old_cells: Column, diff: Column) -> Column:
    """Return the Jaccard similarity of two versions' paragraphs: 1 if both are empty, null if decoding failed."""
    old_count = (
        aggregate(
            old_cells, lit(0).cast("bigint"), lambda acc, cell: acc + cell["count"]
        )
        / NUM_HASHES
    )
    similarity = try_divide(
        old_count - size(diff.removed), old_count + size(diff.added)
    )
    return when(diff.decoded, coalesce(similarity, lit(1.0)))


def fingerprint_documents(
    docs: DataFrame, width: int = DEFAULT_WIDTH, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return (doc_id, fingerprint) for every input row, regardless of its id. Null text is treated as empty."""
    require_positive(width=width)
    cells = sketch(paragraph_digests(text_or_empty(text)), width)
    return docs.select(
        document_id(key), format_fingerprint(cells, width).alias("fingerprint")
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute the ``difference`` from two stored fingerprints alone; null if either is null or the widths differ."""
    old_width, new_width = (
        substring_index(side, ",", 1).cast("bigint") for side in (old, new)
    )
    diff = _let(
        old_width,
        lambda width: difference(parse_fingerprint(old), parse_fingerprint(new), width),
    )
    return when(old_width == new_width, diff)


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str],
    width: int = DEFAULT_WIDTH,
    text: str = "text",
) -> DataFrame:
    """Fingerprint each row's text and compare it with the text in each of the ``versions`` columns.

    Adds ``fingerprint`` and, for each version, a ``<version>_diff`` struct: that version's ``fingerprint``,
    the ``removed`` and ``added`` digests, the ``likeness``, and the table ``width`` at which it decoded.
    Existing columns with those names are replaced. Null text is treated as empty, and rows are processed independently.
    """
    require_positive(width=width)
    diff_cols = {f"{version}_diff": version for version in versions}
    text_cols = {"fingerprint": text, **diff_cols}
    sketched = docs.withColumns(
        {
            name: _build_sketch(
                paragraph_digests(text_or_empty(text_cols[name])), width
            )
            for name in text_cols
        }
    )
    base_sketch = col("fingerprint")
    compared = sketched.withColumns(
        {
            name: _compare_sketches(base_sketch, column(name), width)
            for name in diff_cols
        }
    )
    return compared.withColumn(
        "fingerprint", format_fingerprint(base_sketch.cells, width)
    )


def diff_versions(
    old: DataFrame,
    new: DataFrame,
    width: int = DEFAULT_WIDTH,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Diff two versions of a corpus by document id, returning the same diff fields as ``compare_versions``.

    A missing document or null text is treated as empty in that version. Rows with the same id in a version are
    merged into one document with all their paragraphs, and rows with a null id are dropped. Other columns
    are ignored. Only digests are shuffled.
    """
    require_positive(width=width)
    sides = [
        docs.select(
            document_id(key), paragraph_digests(text_or_empty(text)).alias(name)
        )
        for name, docs in (("old", old), ("new", new))
    ]
    combined = (
        sides[0]
        .unionByName(sides[1], allowMissingColumns=True)
        .filter(col("doc_id").isNotNull())
    )
    digests_by_doc = combined.groupBy("doc_id").agg(
        *(
            array_distinct(flatten(collect_set(name))).alias(name)
            for name in ("old", "new")
        )
    )
    sketched = digests_by_doc.withColumns(
        {name: _build_sketch(col(name), width) for name in ("old", "new")}
    )
    compared = sketched.select(
        "doc_id", _compare_sketches(col("old"), col("new"), width).alias("diff")
    )
    return compared.select("doc_id", "diff.*")


def _build_sketch(digests: Column, width: int) -> Column:
    """Return a struct of a version's IBLT and its digests, which are kept for rebuilding at a larger width."""
    return _let(
        digests,
        lambda values: struct(
            values.alias("digests"), sketch(values, width).alias("cells")
        ),
    )


def _compare_sketches(old: Column, new: Column, width: int) -> Column:
    def build_result(diff: Column) -> Column:
        return struct(
            format_fingerprint(new.cells, width).alias("fingerprint"),
            sort_array(diff.removed).alias("removed"),
            sort_array(diff.added).alias("added"),
            likeness(old.cells, diff).alias("likeness"),
            diff.width.alias("width"),
        )

    return _let(
        retry_with_larger_tables(
            difference(old.cells, new.cells, width), old.digests, new.digests
        ),
        build_result,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), body)[0]


def _make_cell(
    cell_index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        cell_index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 32)


def _entries(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign`` 1) or delete (``sign`` -1) each digest in every subtable."""
    count, width = lit(sign).cast("bigint"), width.cast("bigint")

    def hash_to_cells(digest: Column) -> Column:
        cell_indices = (
            i * width + pmod(xxhash64(digest, lit(i)), width) for i in range(NUM_HASHES)
        )
        return array(
            *(
                _make_cell(cell_index, count, digest, _checksum(digest))
                for cell_index in cell_indices
            )
        )

    return flatten(transform(digests, hash_to_cells))


def _sum_by_cell(entries: Column) -> Column:
    """Sort ``entries``, aggregate them by cell, and drop cells whose count, digest and checksum are all zero."""

    def add(acc: Column, entry: Column) -> Column:
        digest = acc.digest.bitwiseXOR(entry.digest)
        checksum = acc.check.bitwiseXOR(entry.check)
        return _make_cell(acc.cell, acc["count"] + entry["count"], digest, checksum)

    def merge(ordered: Column) -> Column:
        def sum_run(first: Column, last: Column) -> Column:
            run_total = aggregate(
                sequence(first, last - 1),
                ordered[last],
                lambda acc, i: add(acc, ordered[i]),
            )
            return when(first == last, ordered[last]).otherwise(run_total)

        def sum_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda last, i: sum_run(
                    coalesce(get(run_ends, i - 1) + 1, lit(0)), last
                ),
            )

        end_markers = transform(
            ordered,
            lambda entry, i: when(~entry.cell.eqNullSafe(get(ordered, i + 1).cell), i),
        )
        return _let(F.filter(end_markers, lambda i: i.isNotNull()), sum_runs)

    cells = _let(sort_array(entries), merge)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0) | (cell.digest != 0) | (cell.check != 0),
    )
