"""Date filters that select which days of the logs a job reads."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lagledger.functions.times import day_start
from lagledger.sinks.tables import is_in_days


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``, optionally restricted to the dates in ``only``.

    Either bound may be omitted. A day of ``None`` represents rows with a null start time, which are excluded
    whenever a bound is set.
    """

    first: date | None = None
    last: date | None = None
    only: frozenset[date | None] | None = None

    @classmethod
    def among(cls, days: Collection[date | None]) -> "Days":
        """Create a filter that matches exactly ``days``, which may be empty."""
        bounds = (min(days), max(days)) if days and None not in days else (None, None)
        return cls(*bounds, frozenset(days))

    @property
    def is_all(self) -> bool:
        return self == Days()

    @property
    def is_empty(self) -> bool:
        return None not in self and not self.meets(date.min, date.max)

    def __contains__(self, day: date | None) -> bool:
        in_range = (
            (self.first or day) <= day <= (self.last or day)
            if day
            else not (self.first or self.last)
        )
        return in_range and (self.only is None or day in self.only)

    def meets(self, start: date, end: date) -> bool:
        """Return whether this filter overlaps the inclusive range from ``start`` to ``end``."""
        start, end = max(start, self.first or start), min(end, self.last or end)
        return start <= end and (
            self.only is None or any(day and start <= day <= end for day in self.only)
        )

    def rows_of(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter to rows that started on these days. The range uses the uncast column to allow predicate pushdown."""
        start_time = col(time_column)
        if self.first:
            df = df.filter(start_time >= day_start(self.first))
        if self.last:
            df = df.filter(start_time < day_start(self.last + timedelta(days=1)))
        return (
            df
            if self.only is None
            else df.filter(is_in_days(start_time.cast("date"), self.only))
        )
