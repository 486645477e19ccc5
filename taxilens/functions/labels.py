"""Calendar keys and text labels built from zone-free wall-clock timestamps.

All labels come from `hour`, `month`, `year` and `weekday`, which read the
wall-clock fields of a TIMESTAMP_NTZ directly. `date_format` is avoided on
purpose: it renders through the session time zone, so a label would change
with `spark.sql.session.timeZone` and shift inside daylight-saving gaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxilens.schema import MONTH_ABBREVIATIONS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when a text value is neither NULL nor empty; it is not trimmed."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def hour_of_day(ts: Column | str) -> Column:
    """Wall-clock hour 0-23."""
    return F.hour(_col(ts))


def two_digit_hour12(hour: Column) -> Column:
    """Two-digit 12-hour clock text for an hour 0-23: 0 -> '12', 13 -> '01'."""
    return F.lpad((((hour + F.lit(11)) % F.lit(12)) + F.lit(1)).cast("string"), 2, "0")


def am_pm(hour: Column) -> Column:
    return F.when(hour < F.lit(12), F.lit("AM")).when(hour.isNotNull(), F.lit("PM"))


def hour_label(ts_or_hour: Column | str, sep: str = " ", from_hour: bool = False) -> Column:
    """'12 AM' for midnight, '05 PM' for 17:00; NULL for a NULL input.

    With `from_hour=True` the argument is already an hour 0-23, which lets a
    report group on the integer hour and build the label after aggregating.
    """
    h = _col(ts_or_hour) if from_hour else hour_of_day(ts_or_hour)
    return F.concat(two_digit_hour12(h), F.lit(sep), am_pm(h))


def weekday(ts: Column | str) -> Column:
    """0 = Monday to 6 = Sunday."""
    return F.weekday(_col(ts))


def month_number(ts: Column | str) -> Column:
    """Month of year as two-digit text, '01' to '12'."""
    return F.lpad(F.month(_col(ts)).cast("string"), 2, "0")


def month_key(ts: Column | str) -> Column:
    """Year and English month abbreviation, e.g. '2019 Mar'."""
    ts = _col(ts)
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.year(ts).cast("string"), F.lit(" "), F.element_at(names, F.month(ts)))


def floor_minutes(ts: Column | str, minutes: int = 60) -> Column:
    """A zone-free timestamp floored to a `minutes` boundary of its hour
    (60 floors to the hour). Built from the wall-clock fields with
    `make_timestamp_ntz`, because `date_trunc` returns a zone-aware value
    computed through the session time zone."""
    ts = _col(ts)
    minute = (F.floor(F.minute(ts) / F.lit(minutes)) * F.lit(minutes)).cast("int") if minutes < 60 else F.lit(0)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute, F.lit(0))
