"""The delivery fact.

Dimension keys of a delivery are computed from its own row (see ``dim_matches``); only
the six player roles need a lookup, because a printed name has to be turned into a
player ID through the player dimension.

The index of printed names grows with the players, not with the deliveries. While it is
small, every task looks names up in its own copy, and the fact is never shuffled.

With more names than that, six joins of the fact on six name columns would be six shuffles
of the largest table, each with every NULL fielder name hashed to one partition. Names are
then resolved once per match: the distinct (match, name) pairs of the feed, a few dozen per
match, are joined to the name index and folded into one small map per match. The fact
takes a single join on ``match_id`` and reads each role's ID out of that map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.keys import surrogate_key
from crease.functions.dates import date_key
from crease.plans.dimensions import EVENT_ATTRIBUTES, event_id, team_id, venue_id
from crease.sources.scratch import Scratch

# (staged name column, fact ID column) for the six player roles of a delivery.
PLAYER_ROLES = [
    ("batter", "batter_id"),
    ("bowler", "bowler_id"),
    ("non_striker", "non_striker_id"),
    ("wicket_player_out", "wicket_player_out_id"),
    ("wicket_fielder_1", "wicket_fielder1_id"),
    ("wicket_fielder_2", "wicket_fielder2_id"),
]

# An index of so many names takes some tens of MB in an executor.
MOST_COPIED_NAMES = 250_000

FACT_COLUMNS = [
    "delivery_key", "match_id", "event_id", "match_date_key", "venue_id",
    "batting_team_id", "bowling_team_id", "batter_id", "bowler_id", "non_striker_id",
    "wicket_player_out_id", "wicket_fielder1_id", "wicket_fielder2_id", "innings",
    "over_in_innings", "delivery_in_over", "runs_batter", "runs_extras", "runs_total",
    "extras_wides", "extras_noballs", "extras_byes", "extras_legbyes", "extras_penalty",
    "target_remaining", "balls_remaining", "is_powerplay", "is_wicket", "is_super_over",
    "is_review_umpires_call", "wicket_kind", "review_by", "review_umpire",
    "review_batter", "review_decision", "review_type",
]


# Staged columns that name a delivery.
STAGED_KEY = ["match_id", "innings", "over_in_innings", "delivery_in_over"]
_DERIVED = ["delivery_key", "event_id", "match_date_key", "venue_id", "batting_team_id", "bowling_team_id",
            "is_wicket", *(out for _, out in PLAYER_ROLES)]
# Staged columns that a fact row is made of.
FACT_INPUTS = list(dict.fromkeys(
    [*STAGED_KEY, *EVENT_ATTRIBUTES, "match_date", "venue", "city", "team_1", "team_2",
     *(name for name, _ in PLAYER_ROLES), *(c for c in FACT_COLUMNS if c not in _DERIVED)]))


def delivery_key(match="match_id", innings="innings", over="over_in_innings",
                 ball="delivery_in_over") -> F.Column:
    return surrogate_key(match, innings, over, ball)


def name_index(players: DataFrame) -> DataFrame:
    """One resolved ID per printed name: the smallest ID that differs from the name,
    else the name itself when it is listed as its own ID. (player_name, player_id)."""
    p = players.filter(F.col("player_name").isNotNull())
    return (p.groupBy("player_name")
            .agg(F.min(F.when(F.col("player_id") != F.col("player_name"), F.col("player_id"))).alias("other"),
                 F.max((F.col("player_id") == F.col("player_name")).cast("int")).alias("self"))
            .select("player_name",
                    F.coalesce("other", F.when(F.col("self") == 1, F.col("player_name"))).alias("player_id")))


def name_candidates(players: DataFrame) -> DataFrame:
    """Every ID listed for a printed name, for the literal name joins.
    (player_name, player_ids)."""
    p = players.filter(F.col("player_name").isNotNull())
    return p.groupBy("player_name").agg(F.array_sort(F.collect_list("player_id")).alias("player_ids"))


def _names_by_match(stg: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Distinct (match_id, name) over the given role columns (default all six)."""
    names = F.array(*[F.col(c) for c in (roles or [c for c, _ in PLAYER_ROLES])])
    return (stg.select("match_id", F.explode(names).alias("name"))
            .filter(F.col("name").isNotNull()).distinct())


def match_name_map(stg: DataFrame, index: DataFrame, value: str,
                   roles: list[str] | None = None) -> DataFrame:
    """(match_id, names) with ``names`` a map from each printed name of the match to
    ``value`` of the index (an ID, or a list of IDs). The map holds the distinct names
    of one match, a few dozen entries however many deliveries the match has."""
    pairs = _names_by_match(stg, roles).join(index, F.col("name") == F.col("player_name"), "left")
    return (pairs.groupBy("match_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("name", value))).alias("names")))


def with_players(stg: DataFrame, index: DataFrame, value: str, most_copied: int = MOST_COPIED_NAMES) -> DataFrame:
    """Staged rows with ``value`` of the name index for each role, under the name of the role's
    ID column. Rows without a match have none. An index of at most ``most_copied`` names is
    copied to every executor."""
    index = Scratch(stg.sparkSession).store(index.select("player_name", value))
    if index.count() > most_copied:
        joined = stg.join(match_name_map(stg, index, value), "match_id", "left")
        return joined.withColumns({out: F.try_element_at(F.col("names"), F.col(src)) for src, out in PLAYER_ROLES}).drop("names")
    for src, out in PLAYER_ROLES:
        known = index.select(F.col("player_name").alias("known_name"), F.col(value).alias(out))
        same = (F.col(src) == F.col("known_name")) & F.col("match_id").isNotNull()
        stg = stg.join(F.broadcast(known), same, "left").drop("known_name")
    return stg


def sums_by_player(rows: DataFrame, players: DataFrame, keys: list[str], roles: dict[str, str],
                   sums: dict[str, F.Column]) -> DataFrame:
    """Sum delivery-level figures per ``keys`` and resolved player ID. ``roles`` maps columns
    of printed names to ID columns, and ``sums`` names additive aggregates.

    Deliveries are added up by printed name first, which each task does for its own rows.
    Names then resolve as in the fact, on the small result, and spellings of one player are
    added together. A match, ground or player with a large part of all rows is no burden."""
    printed = rows.groupBy(*keys, *roles).agg(*[total.alias(name) for name, total in sums.items()])
    index = name_index(players)
    for name, player in roles.items():
        ids = index.select(F.col("player_name").alias(name), F.col("player_id").alias(player))
        printed = printed.join(ids, name, "left")
    return printed.groupBy(*keys, *roles.values()).agg(*[F.sum(name).alias(name) for name in sums])


def batting_and_bowling_team() -> tuple[F.Column, F.Column]:
    """Team keys of the two sides: team_1 bats in innings 1 and team_2 in innings 2."""
    innings = F.col("innings")
    return (F.when(innings == 1, team_id("team_1")).when(innings == 2, team_id("team_2")),
            F.when(innings == 1, team_id("team_2")).when(innings == 2, team_id("team_1")))


def _fact_columns(with_ids: dict) -> list:
    batting, bowling = batting_and_bowling_team()
    derived = {
        "delivery_key": delivery_key(),
        "event_id": event_id(),
        "match_date_key": date_key("match_date"),
        "venue_id": venue_id(),
        "batting_team_id": batting,
        "bowling_team_id": bowling,
        "is_wicket": F.col("wicket_kind").isNotNull(),
        **with_ids,
    }
    return [derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]


def fct_deliveries(stg: DataFrame, players: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per staged row, repeats kept, with one resolved ID per role. ``keep``
    names staged columns to carry along."""
    return with_players(stg, name_index(players), "player_id").select(*_fact_columns({}), *keep)


def fct_deliveries_literal(stg: DataFrame, players: DataFrame) -> DataFrame:
    """The fact with literal name joins: each role matches every player row with that
    exact name, so a row appears once per combination of matches across the six roles
    (a NULL or unknown name gives one NULL ID). The fan-out is the product of the IDs
    per name, a handful. It comes last, so keys are hashed once per staged row."""
    out = with_players(stg, name_candidates(players), "player_ids").select(_fact_columns({}))
    for _, dst in PLAYER_ROLES:
        out = out.withColumn(dst, F.explode_outer(dst))
    return out
