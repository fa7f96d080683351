"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` would interpret these timestamps in the
session time zone and shift them at daylight-saving transitions; these functions don't.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds from ``start`` to ``end``, with microsecond precision."""
    return F.expr(f"cast({end} - {start} AS decimal(18, 6))")


def days_between(start: str, end: str) -> Column:
    """Return the time from ``start`` to ``end`` in fractional 24-hour days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def epoch_day(date: str) -> Column:
    """Return days since the Unix epoch, for window frames measured in calendar days."""
    return F.unix_date(date)


def month_start(timestamp: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")


def format_month(timestamp: str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.expr(f"left(string(date({timestamp})), 7)")


def time_bucket_start(timestamp: str, minutes: int) -> Column:
    """Floor a timestamp to its ``minutes``-long bucket. Buckets restart at midnight."""
    bucket_index = f"int((hour({timestamp}) * 60 + minute({timestamp})) div {minutes})"
    return F.expr(
        f"cast(date({timestamp}) AS timestamp_ntz) + make_dt_interval(0, 0, {bucket_index} * {minutes})"
    )
