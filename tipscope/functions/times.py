"""Date and time expressions for pickup timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    lit,
    minute,
    month,
    pmod,
    regexp_replace,
    substring,
    timestamp_add,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tipscope.functions.numbers import as_column, int_divide, fill_null
from tipscope.schema import MISSING

UNKNOWN_MONTH = "unknown"

_MICROS_PER_HOUR = 3_600_000_000
# Matches the two-character hour field of 'yyyy-MM-dd HH:mm:ss' if it is a valid integer.
_HOUR_PATTERN = r"\A(?:[0-9+ -][0-9]|[0-9] )\z"
# Timestamp strings start with a date in 'yyyy-MM-dd' or 'MM/dd/yyyy' format.
_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "([0-9]{2})/([0-9]{2})/([0-9]{4})"


def hour_of_day(time: Column, stored_as: DataType) -> Column:
    """Extract the hour from a timestamp (in UTC if timezone-aware) or string. Return -1 for anything else.

    Strings are sliced by position rather than parsed: UTC offsets are ignored and out-of-range hours are kept.
    """
    match stored_as:
        case TimestampNTZType():
            hour = F.hour(time)
        case TimestampType():
            hour = int_divide(
                pmod(unix_micros(time), 24 * _MICROS_PER_HOUR), _MICROS_PER_HOUR
            )
        case StringType():
            digits = substring(time, 12, 2)
            hour = when(digits.rlike(_HOUR_PATTERN), digits)
        case _:
            hour = lit(None)
    return fill_null(hour.try_cast("int"), MISSING)


def calendar_date(time: Column, stored_as: DataType) -> Column:
    """Extract the date from a date, timestamp (in UTC if timezone-aware) or string prefix, or return null."""
    match stored_as:
        case TimestampNTZType() | DateType():
            return date_of(time)
        case TimestampType():
            return date_of(to_utc_ntz(time))
        case StringType():
            iso_date = regexp_replace(
                substring(time, 1, 10), _US_DATE_PATTERN, "$3-$1-$2"
            )
            return when(iso_date.rlike(_ISO_DATE_PATTERN), iso_date).try_cast("date")
        case _:
            return lit(None).cast("date")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def date_of(time: Column | str) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return as_column(time).cast("date")


def month_start(time: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of the month."""
    return trunc(date_of(time), "month")


def month_label(time: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as 'yyyy-MM', or return 'unknown' for null."""
    return fill_null(date_format(month_start(time), "yyyy-MM"), UNKNOWN_MONTH)


def month_index(time: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(time) * 12 + month(time)


def epoch_minutes(time: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since the Unix epoch."""
    return (unix_date(date_of(time)).cast("bigint") * 24 + F.hour(time)) * 60 + minute(
        time
    )


def iso_weekday(time: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7), or -1 for null."""
    return fill_null(weekday(time) + 1, MISSING)
