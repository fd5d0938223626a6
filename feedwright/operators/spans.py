"""The time range covered by a DataFrame, as a continuous interval or a set of days."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.functions.times import MICROS_PER_DAY, units_since_epoch

_MAX_TIMESTAMP_MICROS = 2**63 - 1


@dataclass(frozen=True)
class TimeSpan:
    """A time interval with inclusive bounds, in microseconds since the epoch."""

    start: int
    end: int

    @classmethod
    def of(cls, rows: DataFrame, *time_columns: str) -> list["TimeSpan | None"]:
        """Return the min-to-max span of each timestamp column, or None for a column with no non-null values."""
        bounds = rows.selectExpr(
            *(
                f"array(unix_micros(min({column})), unix_micros(max({column})))"
                for column in time_columns
            )
        )
        return [
            None if start is None else cls(start, end)
            for start, end in bounds.collect()[0]
        ]

    def widened(self, before: int) -> "TimeSpan":
        return TimeSpan(self.start - before, self.end)

    def onwards(self) -> "TimeSpan":
        return TimeSpan(self.start, _MAX_TIMESTAMP_MICROS)

    def holds(self, time_column: str) -> str:
        """Return a SQL predicate that checks whether `time_column` falls within the span."""
        return f"unix_micros({time_column}) BETWEEN {self.start} AND {self.end}"

    def touches(self, day_column: str) -> str:
        """Return a SQL predicate that checks whether `day_column` (days since the epoch) overlaps the span."""
        return f"{day_column} BETWEEN {self.start // MICROS_PER_DAY} AND {self.end // MICROS_PER_DAY}"


class Days(frozenset[int]):
    """A set of days since the epoch. Unlike `TimeSpan`, it excludes the gaps between old and new rows."""

    @classmethod
    def of(cls, rows: DataFrame, *time_columns: str) -> list["Days"]:
        """Collect the distinct days of each timestamp column. The result size is bounded by the date range."""
        day_sets = rows.agg(
            *(
                F.collect_set(units_since_epoch(column, MICROS_PER_DAY))
                for column in time_columns
            )
        )
        return [cls(days) for days in day_sets.first()]

    def widened(self, before: int = 0, after: int = 0) -> "Days":
        """Return the days covered after extending each day back by `before` and forward by `after` microseconds."""
        offsets = range(-before // MICROS_PER_DAY, 1 - -after // MICROS_PER_DAY)
        return Days(day + offset for day in self for offset in offsets)

    def holds(self, time_column: str) -> str:
        """Return a SQL null check. The set covers whole days, so `touches` already does the range filtering."""
        return f"{time_column} IS NOT NULL"

    def touches(self, day_column: str) -> str:
        return f"{day_column} IN ({', '.join(map(str, sorted(self)))})"


Period = TimeSpan | Days
