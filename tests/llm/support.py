"""Small corpora and helpers for testing the corpus operators. All texts are synthetic."""

import random
import re

from pyspark.sql.functions import lit

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "row",
    "key",
    "part",
    "start",
    "place",
    "identity",
    "lines",
    "digest",
    "hash",
    "fingerprint",
    "component_id",
    "node",
    "sources",
    "draw",
    "copies",
    "copy",
    "lane",
    "ids",
    "label",
    "score",
    "_salt",
    "list",
    "segment",
    "vector",
    "dotted.name",
    "back`tick",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "  padded\t \r\n with\x0bevery\x0ckind of blank  ",
    "ÀÉ ß İ non breaking  and  wide　 spaces\u0085 x  y",
    "日本語のテキスト 🙂🙂 é",
    "nul\x00inside <|endoftext|> it's  they'll\n\n 12345 !?",
]


def documents(spark, texts, ids=None):
    """Create a (doc_id, text) DataFrame, with sequential ids from 0 unless ``ids`` is given."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        list(zip(ids, texts)), "doc_id bigint, text string"
    ).coalesce(2)


def with_clashing_columns(rows):
    return rows.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_skewed_docs(spark, count):
    """Create documents with distinct texts, where a third have a null id and another third share a single id."""
    doc_id_expr = f"CASE id % 3 WHEN 0 THEN id WHEN 1 THEN {count // 2} END AS doc_id"
    return spark.range(count, numPartitions=4).selectExpr(
        doc_id_expr, "concat('text ', id) AS text"
    )


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ne", "ko", "ri", "mu", "sha", "lo", "ven", "di", "or"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def ascii_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def collect_by_id(rows):
    return {row.doc_id: row for row in rows.collect()}
