"""Duration ranges, in seconds, used to bucket abandoned calls."""

from dataclasses import dataclass

# Inclusive upper bounds in seconds. An open-ended range follows the last edge of each tuple.
FINE_EDGES = (5, 10, 15, 20, 25, 30, 40, 50, 60, 120, 180, 240, 300)
COARSE_EDGES = (5, 10, 15, 20, 30, 60, 120)


@dataclass(frozen=True)
class AbandonRange:
    """A range of whole seconds from ``low`` to ``high``, inclusive.

    The range that starts at 0 also includes negative durations. A ``high`` of None is open-ended.
    """

    low: int
    high: int | None

    @property
    def name(self) -> str:
        """The short name, such as ``6_10`` or ``over_300``."""
        return (
            f"over_{self.low - 1}" if self.high is None else f"{self.low}_{self.high}"
        )

    @property
    def column(self) -> str:
        """The name of the summary column that holds the count for this range."""
        return f"abandoned_{self.name}_sec"

    def condition(self, seconds_col: str) -> str:
        """Return a SQL predicate that tests whether ``seconds_col`` falls in this range."""
        if self.high is None:
            return f"{seconds_col} >= {self.low}"
        if self.low == 0:
            return f"{seconds_col} <= {self.high}"
        return f"{seconds_col} BETWEEN {self.low} AND {self.high}"

    def covers(self, other: "AbandonRange") -> bool:
        """Return whether this range fully contains ``other``."""
        covers_high = self.high is None or (
            other.high is not None and other.high <= self.high
        )
        return self.low <= other.low and covers_high


def ranges_from_edges(edges: tuple[int, ...]) -> tuple[AbandonRange, ...]:
    """Build contiguous ranges ending at the ascending ``edges``, plus a final open-ended range."""
    lows = (0, *(edge + 1 for edge in edges))
    return tuple(
        AbandonRange(low, high) for low, high in zip(lows, (*edges, None), strict=True)
    )


FINE_RANGES = ranges_from_edges(FINE_EDGES)
COARSE_RANGES = ranges_from_edges(COARSE_EDGES)
# Coarse ranges that span multiple fine ranges.
MERGED_RANGES = tuple(r for r in COARSE_RANGES if r not in FINE_RANGES)
ALL_RANGES = FINE_RANGES + MERGED_RANGES
