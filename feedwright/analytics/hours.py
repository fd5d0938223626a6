"""Opening hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.values import is_opening_interval
from feedwright.operators.current import deduplicate
from feedwright.specs import WEEKDAYS

_MINUTES_PER_DAY = 24 * 60
_WEEKLY_HOURS_SQL = f"array({', '.join(f'hours.{day}' for day in WEEKDAYS)})"


def _weekday_name(day_col: str) -> Column:
    return F.get(F.lit(list(WEEKDAYS)), day_col).alias("weekday")


def _with_interval_minutes(
    df: DataFrame, interval_col: str, open_col: str, close_col: str
) -> DataFrame:
    """Parse `interval_col` into open and close minutes since midnight (null if invalid). Closing may be the next day."""
    time_parts = F.when(
        is_opening_interval(F.col(interval_col)),
        F.split(interval_col, "[:-]").cast("array<int>"),
    )
    open_sql = "_clock[0] * 60 + _clock[1]"
    close_sql = "_clock[2] * 60 + _clock[3]"
    return df.withColumn("_clock", time_parts).selectExpr(
        "* EXCEPT (_clock)",
        f"{open_sql} AS {open_col}",
        f"{close_sql} + if({close_sql} > {open_sql}, 0, {_MINUTES_PER_DAY}) AS {close_col}",
    )


def opening_intervals(businesses: DataFrame) -> DataFrame:
    """Return the `raw` hours per business and listed `weekday`, parsed into minutes since midnight when `valid`."""
    daily_hours = deduplicate(businesses, "business_id", "hours").selectExpr(
        "business_id", f"posexplode({_WEEKLY_HOURS_SQL}) AS (day, raw)"
    )
    return _with_interval_minutes(
        daily_hours.where("raw IS NOT NULL"), "raw", "open_minute", "close_minute"
    ).select(
        "business_id",
        _weekday_name("day"),
        "raw",
        F.isnotnull("open_minute").alias("valid"),
        "open_minute",
        "close_minute",
    )


def count_open_by_hour(businesses: DataFrame) -> DataFrame:
    """Count the businesses open at the start of each hour of the week, per state.

    The result depends only on the current and previous day's hours, so businesses are pre-aggregated by those two
    strings and each pair is parsed once per group.
    """
    weekly_hours = deduplicate(
        businesses.where("is_open = 1"),
        "business_id",
        "state",
        F.expr(f"{_WEEKLY_HOURS_SQL} AS week"),
    )
    schedules = (
        weekly_hours.selectExpr("state", "week", "posexplode(week) AS (day, today)")
        .groupBy("state", "day", "today", F.expr("week[(day + 6) % 7] AS yesterday"))
        .agg(F.expr("count(*) AS businesses"))
    )
    intervals = _with_interval_minutes(
        _with_interval_minutes(schedules, "today", "opens", "closes"),
        "yesterday",
        "opened",
        "night_ends",
    )
    is_open = f"hour * 60 >= opens AND hour * 60 < closes OR hour * 60 + {_MINUTES_PER_DAY} < night_ends"
    return (
        intervals.withColumn(
            "hour_of_day",
            F.expr(f"explode(filter(sequence(0, 23), hour -> {is_open}))"),
        )
        .groupBy("state", _weekday_name("day"), "hour_of_day")
        .agg(F.expr("sum(businesses) AS open_businesses"))
    )
