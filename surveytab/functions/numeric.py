"""Lenient numbers and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_number(col: Column, to: str = "double") -> Column:
    """Text to a number, null when the text is not a number (such as '...')."""
    return F.trim(col).try_cast(to)


def subtract_if_present(total: Column, part: Column) -> Column:
    """``total - part`` when ``part`` is known, else ``total``."""
    return F.when(part.isNull(), total).otherwise(total - part)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when either is null or ``den`` is 0."""
    return F.try_divide(num, den)


def round_half_even(col: Column, digits: int = 3) -> Column:
    return F.bround(col, digits)


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """Two-way choice where a null condition gives null, not the ``no`` branch."""
    return F.when(cond, yes).when(~cond, no)
