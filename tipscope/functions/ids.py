"""Parsing of zone ids stored as integers, floating-point numbers or strings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
)

# A valid string id: ASCII digits with an optional sign and fractional part, padded with spaces only.
_ID_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"


def parse_zone_id(raw: Column, stored_as: DataType) -> Column:
    """Cast a zone id to bigint, truncating any fraction. Return null if it is non-numeric or out of range.

    Integer columns are only upcast, so filters on the result can still be pushed down to the Parquet scan.
    """
    match stored_as:
        case IntegralType():
            return raw.cast("bigint")
        case FloatType() | DoubleType():
            # The cast alone would accept 2**63 and clamp it to the maximum bigint.
            return when(raw < float(2**63), raw.try_cast("bigint"))
        case DecimalType():
            return raw.try_cast("bigint")
        case StringType():
            return when(raw.rlike(_ID_PATTERN), substring_index(raw, ".", 1)).try_cast(
                "bigint"
            )
        case _:
            return lit(None).cast("bigint")
