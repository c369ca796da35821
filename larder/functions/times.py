"""Parsing and arithmetic for timestamps without a time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` depend on the session time zone
and shift around daylight saving transitions, so these helpers use offsets from a TIMESTAMP_NTZ epoch.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.conventions import BUSINESS_DAY_OFFSET, FIRMWARE_CLOCK_SKEW
from larder.functions.columns import ColumnOrName, as_column, mapped

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a wall-clock timestamp, returning null if it is invalid."""
    return _null_if_partial_date(text).try_cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as a date, returning null if it is invalid."""
    return _null_if_partial_date(text).try_cast("date")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")


def week_start(day: ColumnOrName, anchor: date) -> Column:
    """Return the first day of the week containing ``day``. Weeks align to ``anchor``, both before and after it."""
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit(anchor)), F.lit(7)))


def start_of_day(day: date | Column) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return F.lit(day).cast("timestamp_ntz")


def to_business_time(
    utc_timestamp: ColumnOrName, offset: timedelta = BUSINESS_DAY_OFFSET
) -> Column:
    """Convert a UTC timestamp to local business time."""
    return as_column(utc_timestamp) + F.lit(offset)


def business_date(
    utc_timestamp: ColumnOrName, offset: timedelta = BUSINESS_DAY_OFFSET
) -> Column:
    """Return the business date of a UTC timestamp."""
    return to_calendar_date(to_business_time(utc_timestamp, offset))


def correct_clock_skew(
    timestamp: ColumnOrName,
    firmware: ColumnOrName,
    skew_by_firmware: Mapping[str, timedelta] = FIRMWARE_CLOCK_SKEW,
) -> Column:
    """Subtract the firmware version's known clock skew from a device timestamp."""
    timestamp = as_column(timestamp)
    return mapped(
        firmware,
        {
            version: timestamp - F.lit(skew)
            for version, skew in skew_by_firmware.items()
        },
        timestamp,
    )


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since 1970-01-01 00:00, with no time zone conversion."""
    return (as_column(timestamp) - _epoch()).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return _epoch() + as_column(seconds).cast("interval second")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` that contains ``timestamp``."""
    return F.floor(to_epoch_seconds(timestamp) / width.total_seconds())


def time_bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Floor ``timestamp`` to a multiple of ``width``, such as the start of its hour."""
    return from_epoch_seconds(
        time_bucket(timestamp, width) * int(width.total_seconds())
    )


def minute_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of minute boundaries between two timestamps: 10:00:59 to 10:01:00 is 1."""
    return time_bucket(end, MINUTE) - time_bucket(start, MINUTE)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _null_if_partial_date(text: ColumnOrName) -> Column:
    """Null out strings shorter than a full date, because Spark parses a bare number such as ``0000`` as a year."""
    return F.when(F.octet_length(text) >= len("yyyy-mm-dd"), as_column(text))
