"""Calendar expressions on zone-less (``timestamp_ntz``) columns.

Exports carry local wall-clock times at minute grain with no zone, so every
report parameter such as ``as_of`` is also a zone-less literal and all
arithmetic stays in ``timestamp_ntz`` / ``date``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EPOCH = "1970-01-01 00:00:00"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD[ HH:MM[:SS]]'`` or a
    Python date/datetime."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value).strip()
        if len(text) == 10:
            text += " 00:00:00"
        elif len(text) == 16:
            text += ":00"
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def date_lit(value: str | dt.date) -> Column:
    """A ``date`` literal from ``'YYYY-MM-DD'`` or a Python date."""
    text = value.strftime("%Y-%m-%d") if isinstance(value, dt.date) else str(value)[:10]
    return F.to_date(F.lit(text), "yyyy-MM-dd")


def days(n: int | Column) -> Column:
    """A day-time interval of ``n`` days (weeks are ``7 * n`` days)."""
    return F.make_dt_interval(F.lit(n) if isinstance(n, int) else n)


def weeks(n: int) -> Column:
    return days(7 * n)


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a ``timestamp_ntz``.

    Built from the date and clock fields, which carry no zone, so the result
    never depends on the session time zone (wall-clock times that fall in a
    daylight-saving gap somewhere stay as written).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(c), F.to_date(F.lit("1970-01-01"))).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def from_epoch_seconds(secs: Column) -> Column:
    """Inverse of :func:`epoch_seconds`: a ``timestamp_ntz`` built from its
    date and clock fields."""
    days = F.floor(secs / 86400)
    rest = (secs - days * 86400).cast("bigint")
    date = F.date_add(F.to_date(F.lit("1970-01-01")), days.cast("int"))
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                F.floor(rest / 3600).cast("int"), F.floor((rest % 3600) / 60).cast("int"),
                                (rest % 60).cast("decimal(8,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, negative when ``end`` is earlier."""
    return epoch_seconds(end) - epoch_seconds(start)


def floor_days(seconds: Column) -> Column:
    """Whole days of a duration, floored (so -1 second is -1 day)."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def midnight(value: Column) -> Column:
    """Midnight at the start of the day of a timestamp or date."""
    return F.to_timestamp_ntz(F.date_format(F.to_date(value), "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a ``date``."""
    return F.trunc(F.col(ts) if isinstance(ts, str) else ts, "month")


def month_spine(lo: Column, hi: Column) -> Column:
    """Array of month starts from ``lo`` to ``hi`` inclusive; empty when
    ``hi`` precedes ``lo`` (a reversed ``sequence`` would raise)."""
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def season(ts: Column | str) -> Column:
    """Meteorological season of a timestamp's month."""
    m = F.month(F.col(ts) if isinstance(ts, str) else ts)
    return (F.when(m.isin(12, 1, 2), "winter")
            .when(m.isin(3, 4, 5), "spring")
            .when(m.isin(6, 7, 8), "summer")
            .otherwise("fall"))


def season_of(value: dt.datetime) -> str:
    """Season name of a Python datetime, the same rule as :func:`season`."""
    m = value.month
    if m in (12, 1, 2):
        return "winter"
    if m in (3, 4, 5):
        return "spring"
    if m in (6, 7, 8):
        return "summer"
    return "fall"


def weekday_name(ts: Column | str) -> Column:
    """English weekday name, e.g. ``Saturday``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "EEEE")


def minute_of_day(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.hour(c) * 60 + F.minute(c)).cast("int")


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """Python datetime from ``'YYYY-MM-DD[ HH:MM]'``."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")
