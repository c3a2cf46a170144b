"""Parsing of 12-hour request timestamps such as ``01/31/2019 11:05:00 PM``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two-digit month, day, hour, minute and second fields, a four-digit
# year and an upper-case AM/PM marker, as written by the request export.
REQUEST_TIME_SHAPE = (
    r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z")


def parse_request_time(c: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a request time, NULL unless well formed.

    One regex test checks the shape; its fields have fixed widths, so they
    are then cut out by position and rebuilt with ``try_make_timestamp_ntz``,
    which rejects impossible dates without raising.  The 12-hour clock (1-12,
    12 AM being midnight) is checked here.  Working on wall-clock time keeps
    results independent of the session time zone and of daylight-saving gaps.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(c, pos, n).try_cast("int")

    month, day, year = part(1, 2), part(4, 2), part(7, 4)
    hour, minute, second = part(12, 2), part(15, 2), part(18, 2)
    hour24 = hour % 12 + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    clock_ok = (year >= 1) & (hour >= 1) & (hour <= 12) & (minute <= 59) & (second <= 59)
    return F.when(c.rlike(REQUEST_TIME_SHAPE),
                  F.when(clock_ok, F.try_make_timestamp_ntz(
                      year, month, day, hour24, minute, second.cast("decimal(8,6)"))))


def days_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional days, on wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(86_400_000_000.0)
