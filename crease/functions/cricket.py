"""Scoring rules shared by the batting, bowling and scorecard jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that are not credited to the bowler.
NON_BOWLER_DISMISSALS = ["run out", "retired hurt", "obstructing the field", "retired out"]

# Phase boundaries of a twenty-over innings, by over number counted from 0:
# overs 0-5 are the powerplay, 6-14 the middle overs, 15 and later the death overs.
POWERPLAY_LAST_OVER = 5
MIDDLE_LAST_OVER = 14


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legal_ball(wides="extras_wides", noballs="extras_noballs") -> Column:
    """A ball counts towards the over unless it carries a wide or a no-ball."""
    return (F.coalesce(_as_col(wides), F.lit(0)) == 0) & (F.coalesce(_as_col(noballs), F.lit(0)) == 0)


def is_bowler_wicket(kind="wicket_kind") -> Column:
    """A dismissal credited to the bowler; false when there is no dismissal."""
    k = _as_col(kind)
    return F.coalesce(k.isNotNull() & ~k.isin(*NON_BOWLER_DISMISSALS), F.lit(False))


def innings_phase(over="over_number") -> Column:
    o = _as_col(over)
    return (F.when(o <= POWERPLAY_LAST_OVER, F.lit("powerplay"))
            .when(o <= MIDDLE_LAST_OVER, F.lit("middle"))
            .otherwise(F.lit("death")))


def team_of_batter(batter="batter", clean=lambda name: name) -> Column:
    """The team whose printed roster of the row lists the batter; NULL if both or neither do.
    ``clean`` is applied to every name before they are compared."""
    def listed(team: int) -> Column:
        names = F.array(*[clean(F.col(f"team_{team}_player_{slot}")) for slot in range(1, 13)])
        return F.coalesce(F.array_contains(names, clean(_as_col(batter))), F.lit(False))

    first, second = listed(1), listed(2)
    return F.when(first & ~second, F.col("team_1")).when(second & ~first, F.col("team_2"))
