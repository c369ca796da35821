"""Filter conditions for reporting periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.times import DAY, start_of_day


def date_in_range(date_col: str, start: date, end: date) -> Column:
    """Return whether ``date_col`` is between ``start`` and ``end``, inclusive."""
    _validate_date_range(start, end)
    return F.col(date_col).between(start, end)


def timestamp_in_range(
    timestamp_col: str, start: date, end: date, whole_end_day: bool
) -> Column:
    """Return whether ``timestamp_col`` is between 00:00 on ``start`` and 00:00 on ``end``, inclusive.

    These bounds match the governed metric definitions. Set ``whole_end_day`` to include the rest of the end day.
    """
    _validate_date_range(start, end)
    within_upper_bound = (
        F.col(timestamp_col) < start_of_day(end + DAY)
        if whole_end_day
        else F.col(timestamp_col) <= start_of_day(end)
    )
    return (F.col(timestamp_col) >= start_of_day(start)) & within_upper_bound


def _validate_date_range(start: date, end: date) -> None:
    if start > end:
        raise ValueError(f"The period starts on {start}, after its end on {end}")
