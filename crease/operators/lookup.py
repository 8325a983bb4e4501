"""Left lookups of dimension attributes, with role-playing renames."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ids = itertools.count()


def lookup(df: DataFrame, dim: DataFrame, on: dict[str, str], columns: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` to ``df``. ``on`` maps df columns to dim columns; ``columns``
    maps dim columns to the names they get in the output. Renaming the dimension's
    columns first lets one dimension play several roles without ambiguous references.

    Every matching dimension row adds a row, as a SQL left join does. No broadcast hint
    is given: adaptive execution broadcasts the dimension only once its measured size
    is under the threshold and keeps a sort-merge join otherwise."""
    tag = f"__lk{next(_ids)}_"
    keys = {d: f"{tag}{d}" for d in on.values()}
    right = dim.select(*[F.col(d).alias(k) for d, k in keys.items()],
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    cond = None
    for left_col, dim_col in on.items():
        c = df[left_col] == right[keys[dim_col]]
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*keys.values())
