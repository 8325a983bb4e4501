"""Gap-free daily calendar over a table's date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import date_key


def calendar(df: DataFrame, date_col: str) -> DataFrame:
    """One row per day from the smallest to the largest non-NULL ``date_col``,
    inclusive, with calendar attributes; empty when there is no date.

    The bounds are one global aggregate (a partial min/max per task, then one row), and
    the days are generated from that single row; the output size depends on the date
    span, not on the table size."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    d = F.col("d")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month_number"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        (F.dayofweek(d) - 1).cast("int").alias("day_of_week_number"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.quarter(d).cast("int").alias("quarter_of_year"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    )
