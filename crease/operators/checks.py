"""Data tests: each returns the offending rows; an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: list[str] | str) -> DataFrame:
    """Non-NULL key values occurring more than once, with their row counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return (df.select(*cols).dropna(subset=cols).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())
