"""Parsing and validation of feed values: ratings, flags, coordinates and opening hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.specs import BUSINESS, WEEKDAYS

_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]?\d"
_OPENING_HOURS = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def rating() -> Column:
    """Return `stars` if it is between 1 and 5, otherwise null, so that aggregates skip invalid ratings."""
    return F.expr("CASE WHEN stars BETWEEN 1 AND 5 THEN stars END")


def is_rated() -> Column:
    return F.expr("stars BETWEEN 1 AND 5")


def has_valid_coordinates() -> Column:
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def _matches_word(column: Column | str, alternatives: str) -> Column:
    return F.rlike(column, F.lit(rf"(?i)\A({alternatives})\z"))


def parse_boolean(column: Column | str) -> Column:
    """Parse TRUE or FALSE (ASCII case-insensitive) as a boolean; null for anything else."""
    return F.when(_matches_word(column, "true"), True).when(
        _matches_word(column, "false"), False
    )


def says_something(column: Column | str) -> Column:
    """Check whether a notice's text field has content. Producers use FALSE, an empty string or null for "none"."""
    return F.coalesce(~_matches_word(column, "false|"), F.lit(False))


def is_opening_interval(day_hours: Column) -> Column:
    """Check whether one day's value in `hours` exactly matches the format H:M-H:M."""
    return day_hours.rlike(_OPENING_HOURS)


def flatten_hours() -> list[Column]:
    """Flatten `hours` into `has_hours` and one column per day, for tools that cannot read nested columns."""
    day_cols = (F.expr(f"hours.{day} AS hours_{day.lower()}") for day in WEEKDAYS)
    return [F.expr("hours IS NOT NULL AS has_hours"), *day_cols]


def flatten_listing() -> list[Column | str]:
    """Return all columns of a listing, with `hours` flattened."""
    return [
        *(column for column in BUSINESS.columns if column != "hours"),
        *flatten_hours(),
    ]
