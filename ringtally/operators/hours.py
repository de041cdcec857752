"""Track and filter by the hourly buckets that tickets fall into."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ringtally.operators.calls import with_date_hour
from ringtally.operators.time_filters import filter_on_dates


@dataclass(frozen=True)
class Hours:
    """A set of (date, hour) buckets; (None, None) represents calls with a null start time.

    Its size is bounded by 24 entries per date, regardless of the number of tickets.
    """

    members: frozenset[tuple[date, int] | tuple[None, None]]

    @classmethod
    def of(cls, tickets: DataFrame) -> "Hours":
        """Collect the distinct hours in which these tickets start."""
        distinct_hours = (
            with_date_hour(tickets).select("call_date", "call_hour").distinct()
        )
        return cls(frozenset(tuple(row) for row in distinct_hours.collect()))

    @property
    def dates(self) -> set[date | None]:
        """The distinct dates that the hours fall on."""
        return {day for day, _ in self.members}

    def contain_row(self) -> Column:
        """Return a non-null predicate matching ``call_date`` and ``call_hour`` against this set."""
        hour_indexes = sorted(
            (day - date.min).days * 24 + hour for day, hour in self.members if day
        )
        # Use bigints to get a set lookup; an IN list of ints compiles to a switch too large to JIT.
        index_sql = f"datediff(call_date, DATE '{date.min}') * 24L + call_hour"
        predicate = (
            f"{index_sql} IN ({', '.join(map(str, hour_indexes))})"
            if hour_indexes
            else "false"
        )
        includes_null = (None, None) in self.members
        return expr(
            f"if(call_date IS NULL, {includes_null}, coalesce({predicate}, false))"
        )

    def select(self, tickets: DataFrame) -> DataFrame:
        """Return the tickets that start in one of these hours."""
        return with_date_hour(
            filter_on_dates(tickets, "start_time", self.dates)
        ).filter(self.contain_row())
