"""Time expressions that do not depend on the session time zone.

Days and hours are computed from epoch microseconds, so the UTC date of a
timestamp is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_UNITS = {"microsecond": 1, "millisecond": 1000, "second": SECOND_US, "minute": MINUTE_US,
          "hour": HOUR_US, "day": DAY_US}


def duration_us(text: str | int) -> int:
    """Parse a duration such as '30 minutes' or '10 seconds' into microseconds."""
    if isinstance(text, int):
        return text
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", text.lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {text!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division that is also right for negative values."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def bucket_of(ts: Column | str, width_us: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return floor_div(F.unix_micros(_col(ts)), width_us)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket_of(ts, DAY_US).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def utc_hour_text(ts: Column | str) -> Column:
    """UTC hour of day as two-digit text, '00' to '23'."""
    return F.lpad(utc_hour(ts).cast("string"), 2, "0")


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_in_range(ms: Column | str) -> Column:
    """Whether epoch milliseconds lie in the years 1 to 9999; false for null."""
    return F.coalesce(_col(ms).between(-62_135_596_800_000, 253_402_300_799_999), F.lit(False))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(SECOND_US))


def strict_iso_date(text: Column | str) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd`` and a real calendar date, else null."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
