"""Period labels and boundary-counting differences on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_c(c).cast("date"), "month")


def week_start(c: Column | str) -> Column:
    """Monday of the ISO week, as a date."""
    return F.trunc(_c(c).cast("date"), "week")


def hour_start(c: Column | str) -> Column:
    """The full hour a zone-less timestamp lies in, on the same clock."""
    col = _c(c)
    return col - F.make_dt_interval(mins=F.minute(col), secs=F.date_part(F.lit("second"), col))


def period_label(c: Column | str, grain: str = "month") -> Column:
    """'yyyy-MM-dd' of the month's first day, or 'yyyy' for a year."""
    if grain == "month":
        return F.date_format(month_start(c), "yyyy-MM-dd")
    if grain == "year":
        return F.date_format(_c(c), "yyyy")
    raise ValueError(f"unknown grain {grain!r}")


def month_index(c: Column | str) -> Column:
    """year * 12 + month, so differences count month boundaries crossed."""
    col = _c(c)
    return F.year(col) * 12 + F.month(col)


def months_between_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``; 31 Jan to 1 Feb is 1."""
    return month_index(end) - month_index(start)


def _unit_index(c: Column, unit: str) -> Column:
    """Whole hours, minutes or seconds since 1970-01-01 00:00 from calendar fields.

    Built from the date and the clock fields, so zone-less timestamps give
    the same answer in any session time zone, daylight-saving days included.
    """
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    hours = days * 24 + F.hour(c)
    if unit == "hour":
        return hours
    minutes = hours * 60 + F.minute(c)
    if unit == "minute":
        return minutes
    return minutes * 60 + F.floor(F.second(c))


def units_between_boundaries(unit: str, start: Column | str,
                             end: Column | str) -> Column:
    """Hour, minute or second boundaries crossed from ``start`` to ``end``."""
    if unit not in ("hour", "minute", "second"):
        raise ValueError(f"unknown unit {unit!r}")
    return (_unit_index(_c(end), unit) - _unit_index(_c(start), unit)).cast("bigint")


def half_open(c: Column | str, start: str | None, end: str | None) -> Column:
    """start <= c < end on a timestamp, with either bound optional."""
    col = _c(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (col < F.lit(end).cast("timestamp_ntz"))
    return cond
