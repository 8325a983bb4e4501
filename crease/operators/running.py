"""Running totals that never sort a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, partition: list[str], major: str, minor: str,
                   measures: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """Add, for each measure, its running sum over the rows of ``partition`` in
    (``major``, ``minor``) order: up to and including the row, or strictly before it
    when ``inclusive`` is false. (major, minor) must be unique within a partition.

    A single window over the whole partition would sort all of its rows in one task.
    Here the sums are split in two: totals per major step (a hash aggregate), their
    prefix sums over a partition's major steps (one small row per step), and prefix
    sums within each major step; the two are joined back. No window partition holds
    more than one major step's rows or one partition's step totals."""
    names = list(measures)
    base = df.select("*", *[measures[n].cast("long").alias(f"__m_{n}") for n in names])
    per_step = base.groupBy(*partition, major).agg(*[F.sum(f"__m_{n}").alias(f"__t_{n}") for n in names])
    earlier_steps = Window.partitionBy(*partition).orderBy(major).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_step.select(*partition, major, *[
        F.coalesce(F.sum(f"__t_{n}").over(earlier_steps), F.lit(0)).alias(f"__p_{n}") for n in names])
    end = Window.currentRow if inclusive else -1
    within_step = Window.partitionBy(*partition, major).orderBy(minor).rowsBetween(Window.unboundedPreceding, end)
    within = base.select("*", *[
        F.coalesce(F.sum(f"__m_{n}").over(within_step), F.lit(0)).alias(f"__w_{n}") for n in names])
    out = within.join(prior, partition + [major])
    return out.select(*df.columns, *[(F.col(f"__p_{n}") + F.col(f"__w_{n}")).alias(n) for n in names])
