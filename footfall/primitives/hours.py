"""Sets of UTC hours, used by incremental updates to select the stored rows they need to read."""

import math
from dataclasses import dataclass
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, slot


@dataclass(frozen=True)
class HourSet:
    """A set of hours since the Unix epoch. Its size is bounded by the time range, regardless of the row count."""

    numbers: frozenset[int]

    @classmethod
    def of(
        cls, df: DataFrame, start_col: str = "ts", end_col: str | None = None
    ) -> Self:
        """Collect the distinct hours of ``start_col`` or, given ``end_col``, all hours that the intervals overlap."""
        start_hour = hour_number(start_col)
        hours = df.select(
            start_hour
            if end_col is None
            else F.explode(F.sequence(start_hour, hour_number(end_col)))
        )
        return cls(frozenset(hour for (hour,) in hours.distinct().collect()))

    def __or__(self, other: Self) -> Self:
        return type(self)(self.numbers | other.numbers)

    def widened(
        self, earlier: timedelta = timedelta(), later: timedelta = timedelta()
    ) -> Self:
        """Return the set expanded to cover ``earlier`` before and ``later`` after each hour."""
        offsets = range(-math.ceil(earlier / HOUR), math.ceil(later / HOUR) + 1)
        return type(self)(
            frozenset(hour + offset for hour in self.numbers for offset in offsets)
        )

    def days(self) -> list[int]:
        """Return the distinct epoch days, sorted. These are integers because log dates can be outside Python's range."""
        return sorted({hour // 24 for hour in self.numbers})

    def split_at(self, epoch_day: int) -> tuple[Self, Self]:
        """Split the set into the hours before ``epoch_day`` and the hours on or after it."""
        hours_before = frozenset(
            hour for hour in self.numbers if hour // 24 < epoch_day
        )
        return type(self)(hours_before), type(self)(self.numbers - hours_before)

    def contain(self, hour_col: str) -> Column:
        """Return a predicate that tests whether the epoch hour in ``hour_col`` is in this set."""
        in_list = ", ".join(map(str, sorted(self.numbers)))
        return F.expr(f"{hour_col} in ({in_list})") if in_list else F.lit(False)


def hour_number(time_col: str) -> Column:
    """Convert a timestamp column to hours since the Unix epoch. A date maps to its first hour."""
    return slot(F.col(time_col).cast("timestamp_ntz"), HOUR)
