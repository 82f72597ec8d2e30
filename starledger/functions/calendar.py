"""Calendar attributes of a date column.

Week numbers follow the Sunday-start convention in which week 1 is the week
holding 1 January (values 1 to 54), not ISO weeks. Weekday numbers run from 1
(Sunday) to 7 (Saturday). Month and weekday names are full English names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: str | Column) -> Column:
    """'yyyy-MM' label of the date."""
    return F.date_format(_c(d), "yyyy-MM")


def month_name(d: str | Column) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_c(d), "MMMM")


def weekday_name(d: str | Column) -> Column:
    """Full English weekday name, e.g. 'Sunday'."""
    return F.date_format(_c(d), "EEEE")


def weekday_number(d: str | Column) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_c(d))


def week_number(d: str | Column) -> Column:
    """Sunday-start week of the year in which week 1 holds 1 January (1..54)."""
    col = _c(d)
    jan1_weekday = F.dayofweek(F.trunc(col, "year"))
    return (F.floor((F.dayofyear(col) + jan1_weekday - 2) / 7) + 1).cast("int")


def day_type(d: str | Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(weekday_number(d).isin(1, 7), "Weekend").otherwise("Weekday")


def quarter_label(d: str | Column) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))
