"""Date ranges and per-day helpers for jobs."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)

# Jobs never read the system clock. The built-in queries use this run time by default.
DEFAULT_RUN_TIME = datetime(2026, 3, 15, 6, tzinfo=UTC)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()


@dataclass(frozen=True)
class DayRange:
    """A date range from `start` (inclusive) to `end` (exclusive). A reversed range is empty."""

    start: date
    end: date

    @property
    def last(self) -> date:
        """The last day included in the range."""
        return self.end - ONE_DAY

    def days(self) -> list[date]:
        """Return every day in the range in ascending order."""
        return [
            self.start + ONE_DAY * offset
            for offset in range((self.end - self.start).days)
        ]


def resolve_day_range(
    day: date | None = None, start: date | None = None, end: date | None = None
) -> DayRange | None:
    """Build a range from a single `day`, or from `start` and an exclusive `end`. Return None if no date is given."""
    if day is not None and (start is not None or end is not None):
        raise ValueError("give either one date or a start and an end, not both")
    if (start is None) != (end is None):
        raise ValueError("a range needs both a start and an end")
    if day is not None:
        return DayRange(day, day + ONE_DAY)
    return None if start is None else DayRange(start, end)


def filter_by_day_range(
    df: DataFrame, date_column: str, day_range: DayRange | None
) -> DataFrame:
    """Filter to rows whose `date_column` is in `day_range`. The predicate is pushed down for partition pruning."""
    return (
        df
        if day_range is None
        else df.filter(F.col(date_column).between(day_range.start, day_range.last))
    )


def collect_distinct_days(df: DataFrame, date_column: str) -> list[date]:
    """Collect the distinct non-null dates in ascending order.

    The result size is bounded by the date span, not by the table size.
    """
    return sorted(
        row[0] for row in df.select(date_column).dropna().distinct().collect()
    )


def compute_day_digests(df: DataFrame, date_column: str) -> dict[date, str]:
    """Return an order-independent digest of each day's rows, sorted by date.

    The digest combines the row count with the sums of two 64-bit row hashes, so each task pre-aggregates its own rows
    and no input rows are shuffled.
    """
    row_hashes = (
        F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
        for seed in (1, 2)
    )
    hash_sums = (F.sum(row_hash.cast("decimal(20, 0)")) for row_hash in row_hashes)
    digests = (
        df.dropna(subset=date_column)
        .groupBy(date_column)
        .agg(F.md5(F.concat_ws(",", F.count("*"), *hash_sums)))
    )
    return dict(sorted(digests.collect()))
