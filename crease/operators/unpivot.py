"""Stacking repeated column groups into rows in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unpivot_entities(df: DataFrame, fields: Sequence[str], slots: Sequence[Sequence],
                     required: Sequence[str] = (), keep: Sequence[str] = (),
                     distinct: bool = True) -> DataFrame:
    """Turn each slot (a tuple of columns or literals, one per output field) into a row.

    ``required`` fields must be non-NULL for a row to be kept; ``keep`` columns of the
    input are carried onto every row. All slots come out of a single scan through
    ``inline(array(struct...))`` instead of one scan per slot joined by ``union all``.
    With ``distinct`` the rows are de-duplicated (a map-side partial aggregate first).
    """
    structs = [F.struct(*[_as_col(v).alias(f) for f, v in zip(fields, slot)]) for slot in slots]
    out = df.select(*[F.col(k) for k in keep], F.inline(F.array(*structs)))
    for f in required:
        out = out.filter(F.col(f).isNotNull())
    return out.distinct() if distinct else out
