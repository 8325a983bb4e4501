"""Fitting two sets of effects at once, such as those of batters and bowlers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch

# Steps after which a fit is given up; each multiplies the error by a factor well below 1.
MOST_STEPS = 500


def two_way_effects(pairs: DataFrame, left: str, right: str, penalty: float,
                    max_error: float = 0.00005) -> tuple[DataFrame, DataFrame]:
    """Effects of ``left`` and ``right`` that best explain the pairs' sums.

    ``pairs`` has one row per (left, right) with ``n`` observations whose deviations from the
    overall mean add up to ``excess``. The effects minimise the squared error over all
    observations plus ``penalty`` times the sum of their squares; every one is within
    ``max_error`` of the exact minimum. Returns (left, effect) and (right, effect).

    The left effects follow from the right ones, so only those are searched, by conjugate
    gradients. A step is two joins and two sums over the pairs, and its vectors are stored
    tables; the driver sees a few totals only."""
    scratch = Scratch(pairs.sparkSession)
    pairs = scratch.store(pairs.select(left, right, F.col("n").cast("double").alias("n"), "excess"))
    lefts = scratch.store(pairs.groupBy(left).agg((F.sum("n") + penalty).alias("weight"), F.sum("excess").alias("excess")))

    def carried(values: DataFrame) -> DataFrame:
        """What ``values`` per left add up to over the pairs of each right."""
        return pairs.join(values, left).groupBy(right).agg(F.sum(F.col("n") * F.col("value")).alias("carried"))

    start = pairs.groupBy(right).agg((F.sum("n") + penalty).alias("weight"), F.sum("excess").alias("excess"))
    own = carried(lefts.select(left, (F.col("excess") / F.col("weight")).alias("value")))
    rest = F.col("excess") - F.col("carried")
    state = scratch.store(start.join(own, right).select(
        right, "weight", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / F.col("weight")).alias("step")))
    for _ in range(MOST_STEPS):
        spread = pairs.join(state.select(right, "step"), right).groupBy(left).agg(F.sum(F.col("n") * F.col("step")).alias("sum"))
        pushed = carried(spread.join(lefts, left).select(left, (F.col("sum") / F.col("weight")).alias("value")))
        moved = scratch.store(state.join(pushed, right).withColumn("change", F.col("weight") * F.col("step") - F.col("carried")))
        t = moved.agg(F.sum(F.col("rest") * F.col("rest") / F.col("weight")).alias("before"),
                      F.sum(F.col("step") * F.col("change")).alias("curve")).first()
        if not t.curve:
            break
        size = t.before / t.curve
        left_over = F.col("rest") - size * F.col("change")
        after, length = moved.agg(F.sum(left_over * left_over / F.col("weight")), F.sum(left_over * left_over)).first()
        following = scratch.store(moved.select(
            right, "weight", (F.col("effect") + size * F.col("step")).alias("effect"), left_over.alias("rest"),
            (left_over / F.col("weight") + after / t.before * F.col("step")).alias("step")))
        scratch.drop(moved)
        scratch.drop(state)
        state = following
        # The penalty bounds the curvature from below, and with it the error.
        if math.sqrt(length) <= penalty * max_error:
            break
    else:
        raise RuntimeError(f"no fit within {MOST_STEPS} steps")
    met = pairs.join(state, right).groupBy(left).agg(F.sum(F.col("n") * F.col("effect")).alias("met"))
    return (lefts.join(met, left).select(left, ((F.col("excess") - F.col("met")) / F.col("weight")).alias("effect")),
            state.select(right, "effect"))
