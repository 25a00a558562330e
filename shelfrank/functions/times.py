"""Date and time arithmetic in UTC, independent of the session time zone.

Purchase times stay in ``epoch_s`` (Unix epoch seconds) until output. Cutoffs are precomputed as integers, so every
time filter is an integer comparison that can be pushed down to the Parquet scan.
"""

from calendar import monthrange, timegm
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, floor, lit, pmod

HOUR = 3600
DAY = 24 * HOUR


def utc_time(epoch_s: Column | str = "epoch_s") -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch_s = col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_s * expr(
        "INTERVAL 1 SECOND"
    )


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch seconds, the inverse of :func:`utc_time`.

    Avoids ``timestamp_diff``, which would shift times that fall in a DST gap of the session time zone.
    """
    return (
        (col(timestamp_col) - utc_time(lit(0))).cast("interval second").cast("bigint")
    )


def utc_date() -> Column:
    """Return the UTC date of ``epoch_s``."""
    return date_from_unix_date(floor(col("epoch_s") / DAY).cast("int"))


def utc_hour() -> Column:
    """Return the UTC hour of ``epoch_s``, from 0 to 23."""
    return floor(pmod("epoch_s", lit(DAY)) / HOUR).cast("int")


def between_days(start: date | None, end: date | None) -> Column:
    """Build a predicate for ``epoch_s`` in the date range ``[start, end)``. ``None`` leaves that side unbounded."""
    start_filter = col("epoch_s") >= start_of_day_epoch(start) if start else lit(True)
    return (
        start_filter & (col("epoch_s") < start_of_day_epoch(end))
        if end
        else start_filter
    )


def start_of_day_epoch(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch seconds."""
    return timegm((day.year, day.month, day.day, 0, 0, 0))


def epoch_to_date(epoch_s: int) -> date:
    """Convert epoch seconds to a UTC date."""
    return datetime.fromtimestamp(epoch_s, UTC).date()


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping the day to the end of a shorter month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def months_before(epoch_s: int, months: int) -> int:
    """Subtract calendar months from an epoch timestamp, preserving the time of day."""
    return (
        start_of_day_epoch(add_months(epoch_to_date(epoch_s), -months)) + epoch_s % DAY
    )
