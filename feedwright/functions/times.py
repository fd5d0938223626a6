"""Date and timestamp helpers for the feeds. All values are UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.functions.sql import identifier, literal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc(year: int, month: int, day: int) -> datetime:
    return datetime(year, month, day, tzinfo=UTC)


def _parse_strict_date(column: str, separator: str) -> str:
    pattern = literal(
        rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    )
    return f"CASE WHEN {column} RLIKE {pattern} THEN try_cast(substr({column}, 1, 10) AS DATE) END"


def _parse_strict_timestamp(column: str, separator: str) -> Column:
    """Parse a timestamp using arithmetic, since a cast would do a time zone lookup for every row."""
    hour, minute, second = (
        f"try_cast(substr({column}, {start}, 2) AS INT)" for start in (12, 15, 18)
    )
    epoch_days = f"unix_date({_parse_strict_date(column, separator)})"
    return F.expr(
        f"timestamp_seconds((({epoch_days} * 24L + {hour}) * 60 + {minute}) * 60 + {second})"
    )


def review_timestamp() -> Column:
    """A review's `date` as a time; null unless it is a real time written exactly like 2020-09-15 04:00:00."""
    return _parse_strict_timestamp("date", " ")


def review_date() -> Column:
    """Return the calendar date of `review_timestamp`."""
    return F.expr(_parse_strict_date("date", " "))


def closed_until() -> Column:
    """The end of a notice's temporary closure; null unless it is a real time written like 2020-09-15T04:00:00."""
    return _parse_strict_timestamp("Temporary_Closed_Until", "T")


def may_have_closed_until(column: str) -> Column:
    """Check if the unparsed JSON in `column` has a time in `closed_until` format or an escape that could encode one."""
    text = F.col(column).cast("string")
    return text.contains("\\u") | text.rlike(r"T\d\d:\d\d:\d\d")


def units_since_epoch(timestamp_col: str, micros_per_unit: int) -> Column:
    """Return the number of whole units from the epoch to `timestamp_col`, rounding down even before 1970."""
    micros = f"unix_micros({identifier(timestamp_col)})"
    return F.expr(
        f"({micros} - pmod({micros}, {micros_per_unit})) DIV {micros_per_unit}"
    )


def utc_day(timestamp_col: str) -> Column:
    return F.date_from_unix_date(
        units_since_epoch(timestamp_col, MICROS_PER_DAY).cast("int")
    )
