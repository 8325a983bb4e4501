"""Hash-keyed dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crease.functions.keys import surrogate_key


def keyed_dimension(df: DataFrame, cols: list[str], key: str,
                    key_cols: list[str] | None = None) -> DataFrame:
    """Distinct combinations of ``cols`` (NULLs equal) with a deterministic hash key
    over ``key_cols`` (default ``cols``) placed first. The distinct runs as a partial
    aggregate in each task before the shuffle, so only distinct tuples cross the
    network."""
    distinct = df.select(*cols).distinct()
    return distinct.select(surrogate_key(*(key_cols or cols)).alias(key), *cols)
