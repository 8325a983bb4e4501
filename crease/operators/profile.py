"""Counting what is missing in every column of a table, in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_BITS = 14
WEIGHT = "rows of a combination"


def profile_columns(df: DataFrame, repeated: Sequence[str] = ()) -> DataFrame:
    """One row per column: column_name, row_count, null_rows, not_null (no null rows),
    blank_rows (texts that are empty or only spaces; 0 for other types) and distinct_values,
    the approximate number of distinct non-null values.

    Every task keeps one mergeable sketch per column (about 0.8% standard error at 2 ** 14
    buckets, exact for few values), so only sketches are shuffled. An empty table has
    row_count 0 and no null rows. Columns must be castable to text.

    ``repeated`` names columns that mostly hold the same values together on many rows. They are
    looked at once per combination, weighted by its rows, which gives the same figures."""
    if repeated:
        together = df.groupBy(*[_quoted(c) for c in repeated]).agg(F.count(F.lit(1)).alias(WEIGHT))
        others = df.select(*[_quoted(c) for c in df.columns if c not in repeated])
        return _profile(others, F.lit(1)).unionByName(_profile(together, F.col(WEIGHT)))
    return _profile(df, F.lit(1))


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _profile(df: DataFrame, weight: Column) -> DataFrame:
    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0)).cast("long")

    fields = [f for f in df.schema.fields if f.name != WEIGHT]
    figures = [rows(F.lit(True)).alias("rows")]
    for i, field in enumerate(fields):
        column = _quoted(field.name)
        text = isinstance(field.dataType, T.StringType)
        # Sketches skip empty texts, so every value gets a first letter.
        value = F.concat(F.lit("="), column.cast("string"))
        figures += [rows(column.isNotNull()).alias(f"filled_{i}"),
                    (rows(F.trim(column) == "") if text else F.lit(0).cast("long")).alias(f"blank_{i}"),
                    F.hll_sketch_agg(value, F.lit(SKETCH_BITS)).alias(f"sketch_{i}")]
    nulls = [F.col("rows") - F.col(f"filled_{i}") for i in range(len(fields))]
    return df.agg(*figures).select(F.inline(F.array(*[
        F.struct(F.lit(field.name).alias("column_name"), F.col("rows").alias("row_count"), nulls[i].alias("null_rows"),
                 (nulls[i] == 0).alias("not_null"), F.col(f"blank_{i}").alias("blank_rows"),
                 F.hll_sketch_estimate(f"sketch_{i}").alias("distinct_values"))
        for i, field in enumerate(fields)])))
