"""Deterministic hash keys for dimensions and deliveries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is the lower-case hex MD5 of the column values as text, NULL written as the
# token below, joined by the separator.
NULL_TOKEN = "<null>"
SEPARATOR = "-"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_digest(columns: list[str]) -> Column:
    """128 bits that are equal for equal rows, NULL equal to NULL. Hashes skip NULLs, so which
    columns are NULL is hashed too."""
    parts = [*map(F.col, columns), *(F.isnull(c) for c in columns)]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("high"), F.xxhash64(F.lit(2), *parts).alias("low"))


def surrogate_key(*cols, sep: str = SEPARATOR, null_token: str = NULL_TOKEN) -> Column:
    """MD5 over the ordered columns. Integers render in decimal; cast fractional columns
    to a fixed type first, as ``20`` and ``20.0`` give different keys. ``concat_ws``
    would silently skip NULLs, so each NULL is replaced by the token."""
    parts = [F.coalesce(_as_col(c).cast("string"), F.lit(null_token)) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
