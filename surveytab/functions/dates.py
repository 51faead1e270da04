"""Survey calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_start_date(year: Column, quarter: Column) -> Column:
    """First day of a calendar quarter."""
    return F.make_date(year, quarter * 3 - 2, F.lit(1))


def quarter_start_after(year: Column, quarter: Column, quarters_after: int) -> Column:
    """UTC timestamp of the first day of the quarter ``quarters_after`` quarters later."""
    idx = year * 4 + (quarter - 1) + quarters_after
    y = F.floor(idx / 4).cast("int")
    q = (idx % 4 + 1).cast("int")
    return F.make_timestamp(y, q * 3 - 2, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
