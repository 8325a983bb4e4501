"""Strict calendar-date parsing and integer date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only text of exactly this shape is a date; Spark's own cast would also accept "2024",
# "2024-03" or "2024-03-05 junk".
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(text) -> Column:
    """``yyyy-mm-dd`` text as a date; any other text or an impossible day is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def date_key(d) -> Column:
    """The day as the integer yyyymmdd; NULL for NULL."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
