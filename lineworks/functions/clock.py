"""Date and time arithmetic on the log's TIMESTAMP_NTZ columns.

`date_trunc`, `timestampdiff` and `unix_timestamp` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineworks.schema import START

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(column: str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return (F.col(column) - F.expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def minutes_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("bigint") / MINUTE


def start_date() -> Column:
    """Return the calendar date on which a record starts."""
    return F.col(START).cast("date").alias("start_date")


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return F.date_sub(date, F.weekday(date))
