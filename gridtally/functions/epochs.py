"""Epoch normalisation, period buckets and calendar columns.

All results are computed with integer arithmetic on epoch milliseconds, so they never depend
on the session time zone.  A *zone* is a fixed UTC offset written ``+HH:MM`` / ``-HH:MM``
(``UTC`` and ``Z`` mean ``+00:00``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Epoch lengths in digits and their unit: seconds, milliseconds, microseconds.
EPOCH_SECONDS_DIGITS = 10
EPOCH_MILLIS_DIGITS = 13
EPOCH_MICROS_DIGITS = 16


def zone_offset_ms(zone: str) -> int:
    """Milliseconds east of UTC for a fixed-offset zone such as ``+08:00``."""
    if zone.upper() in ("UTC", "Z", "GMT"):
        return 0
    m = re.fullmatch(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?", zone.strip())
    if not m:
        raise ValueError(f"zone must be a fixed UTC offset such as +08:00, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * MS_PER_HOUR + int(m.group(3) or 0) * 60_000)


def normalize_epoch_text(digits: Column) -> Column:
    """Epoch digits to milliseconds: 10 digits are seconds, 13 milliseconds, 16 microseconds.

    Any other length gives null.  ``digits`` must hold only digits (or be null).
    """
    n = F.length(digits)
    as_long = digits.try_cast("bigint")
    return (
        F.when(n == EPOCH_SECONDS_DIGITS, as_long * 1000)
        .when(n == EPOCH_MILLIS_DIGITS, as_long)
        .when(n == EPOCH_MICROS_DIGITS, F.floor(as_long / 1000).cast("bigint"))
    )


def floor_div(x: Column, d: int) -> Column:
    return F.floor(x / F.lit(d)).cast("bigint")


def hour_bucket(ts_ms: Column) -> Column:
    """Hours since the epoch, i.e. the UTC hour the time falls in."""
    return floor_div(ts_ms, MS_PER_HOUR)


def hour_start(ts_ms: Column) -> Column:
    """The time truncated to its UTC hour, as a timestamp."""
    return F.timestamp_millis(hour_bucket(ts_ms) * MS_PER_HOUR)


def hour_of_day(ts_ms: Column) -> Column:
    """Hour of day (0..23) in UTC."""
    return F.pmod(hour_bucket(ts_ms), F.lit(24)).cast("int")


def local_day_number(ts_ms: Column, zone: str) -> Column:
    """Days since 1970-01-01 of the time's date in ``zone``."""
    return floor_div(ts_ms + F.lit(zone_offset_ms(zone)), MS_PER_DAY)


def local_week_number(ts_ms: Column, zone: str) -> Column:
    """Weeks since the one that holds 1970-01-01, a Thursday; they begin on Mondays in ``zone``."""
    return floor_div(local_day_number(ts_ms, zone) + 3, 7)


def local_date(ts_ms: Column, zone: str) -> Column:
    """The time's calendar date in ``zone``."""
    return F.date_from_unix_date(local_day_number(ts_ms, zone).cast("int"))


def iso_text_utc(ts_ms: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC."""
    day = F.date_from_unix_date(floor_div(ts_ms, MS_PER_DAY).cast("int"))
    ms_of_day = F.pmod(ts_ms, F.lit(MS_PER_DAY))
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        day.cast("string"),
        (ms_of_day / MS_PER_HOUR).cast("int"),
        (F.pmod(ms_of_day, F.lit(MS_PER_HOUR)) / 60_000).cast("int"),
        (F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(ms_of_day, F.lit(1000)).cast("int"),
    )
    return F.when(ts_ms.isNotNull(), text)


def calendar_columns(ts_ms: Column, zone: str = "+08:00") -> dict[str, Column]:
    """Day of month in ``zone`` (-1 when null), ISO text in UTC ('' when null), Monday flag."""
    d = local_date(ts_ms, zone)
    return {
        "day_of_month": F.coalesce(F.dayofmonth(d), F.lit(-1)).cast("int"),
        "iso_text": F.coalesce(iso_text_utc(ts_ms), F.lit("")),
        "is_monday": F.coalesce(F.dayofweek(d) == 2, F.lit(False)),
    }


def period_bucket(ts_ms: Column, period: str, boundary: str = "calendar", zone: str = "+08:00") -> Column:
    """The number a period delta compares between a reading and its anchor.

    ``calendar`` compares truncated times (hours since the epoch, or days since the epoch in
    ``zone``).  ``field`` compares the calendar field alone: the UTC hour of day, or the day
    of month in ``zone``, so an anchor at hour 23 or on the 31st blocks its key.  Weeks have no
    such field and always compare weeks since the epoch.
    """
    if boundary not in ("calendar", "field"):
        raise ValueError("boundary must be 'calendar' or 'field'")
    if period == "hourly":
        return hour_bucket(ts_ms) if boundary == "calendar" else hour_of_day(ts_ms).cast("bigint")
    if period == "daily":
        if boundary == "calendar":
            return local_day_number(ts_ms, zone)
        return F.dayofmonth(local_date(ts_ms, zone)).cast("bigint")
    if period == "weekly":
        return local_week_number(ts_ms, zone)
    raise ValueError("period must be 'hourly', 'daily' or 'weekly'")
