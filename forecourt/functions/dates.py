"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

from forecourt.functions.expressions import ColumnOrName
from forecourt.rules import RUN_HOUR

SECOND_MICROS = 1_000_000
HOUR_MICROS = 3600 * SECOND_MICROS
DAY_MICROS = 24 * HOUR_MICROS
DAY_SECONDS = DAY_MICROS // SECOND_MICROS


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(moment) / DAY_SECONDS).cast("int"))


def week_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return trunc(utc_date(moment), "week")


def run_date(moment: ColumnOrName) -> Column:
    """Return the date of the first daily run at or after a timestamp."""
    micros_to_midnight = (24 - RUN_HOUR) * HOUR_MICROS
    return utc_date(timestamp_micros(unix_micros(moment) + (micros_to_midnight - 1)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down. The result is negative if ``end`` is earlier."""
    return floor((unix_micros(end) - unix_micros(start)) / SECOND_MICROS)
