"""Calendar expressions of the day-grain time dimension.

The warehouse pairs the calendar year with the ISO-8601 week number, so the
last days of December can fall in week 1 of their own calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: Column) -> Column:
    """yyyymmdd integer of a date or timestamp."""
    d = F.to_date(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(day: Column) -> list[Column]:
    """date_key, full_date, week, month, year, quarter of a date."""
    d = F.to_date(day)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.weekofyear(d).cast("short").alias("week"),
        F.month(d).cast("short").alias("month"),
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
    ]
