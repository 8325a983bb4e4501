"""Player IDs from a match's own team sheets, so that namesakes elsewhere stay apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.unpivot import unpivot_entities
from crease.plans.facts import PLAYER_ROLES
from crease.sources.feed import ROSTER_ID_COLUMNS, ROSTER_NAME_COLUMNS

# Ignores letter case and whether an accent is part of its letter, but not the accent.
NAME_COLLATION = "UNICODE_CI"


def _comparable(name: str) -> Column:
    """A name without spaces at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(name, " +", " "))


def resolve_match_names(feed: DataFrame) -> DataFrame:
    """(match_id, printed_name, player_id, candidates): every name printed in a role of a
    match's deliveries, with the ID that the match's team sheets list for it.

    Names match if they differ only in letter case, surplus spaces or composed accents.
    ``candidates`` counts the distinct IDs of matching sheet names; the ID is null unless
    there is exactly one. Repeated rows change nothing.

    A match repeats its rosters on every delivery, so distinct rosters and distinct printed
    names are taken first. Both are a few dozen per match, however many rows it has, and
    meet in one join on the match."""
    slots = list(zip(ROSTER_ID_COLUMNS, ROSTER_NAME_COLUMNS))
    rosters = feed.select("match_id", *ROSTER_ID_COLUMNS, *ROSTER_NAME_COLUMNS).distinct()
    listed = unpivot_entities(rosters, ["id", "name"], slots, required=["id", "name"], keep=["match_id"])
    sheets = (listed.select("match_id", F.struct(_comparable("name").alias("name"), "id").alias("player"))
              .groupBy("match_id").agg(F.collect_set("player").alias("sheet")))
    names = unpivot_entities(feed, ["printed_name"], [(c,) for c, _ in PLAYER_ROLES],
                             required=["printed_name"], keep=["match_id"])
    wanted = F.collate(_comparable("printed_name"), NAME_COLLATION)
    matching = F.filter("sheet", lambda player: F.collate(player["name"], NAME_COLLATION) == wanted)
    ids = F.coalesce(F.array_distinct(F.transform(matching, lambda player: player["id"])), F.array())
    return (names.join(sheets, "match_id", "left").select("match_id", "printed_name", ids.alias("ids"))
            .select("match_id", "printed_name", F.when(F.size("ids") == 1, F.col("ids")[0]).alias("player_id"),
                    F.size("ids").cast("long").alias("candidates")))
