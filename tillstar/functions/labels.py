"""Text labels for report rows and text keys for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(year: Column, month: Column) -> Column:
    """'2025-03' style period."""
    return F.format_string("%d-%02d", year.cast("int"), month.cast("int"))


def week_label(year: Column, week: Column) -> Column:
    """'2025-W01' style period."""
    return F.format_string("%d-W%02d", year.cast("int"), week.cast("int"))


def quarter_label(year: Column, quarter: Column) -> Column:
    """'2025 Q3' style period."""
    return F.format_string("%d Q%d", year.cast("int"), quarter.cast("int"))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, as stored; NULL if either is NULL."""
    return F.concat(first, F.lit(" "), last)


def email_key(email: Column) -> Column:
    """E-mail compared without case or outer white space (any white space, not only blanks)."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
