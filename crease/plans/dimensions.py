"""The star schema's dimensions, each built from the staged feed.

Every dimension is a distinct over a few columns of the staged rows, so each task
reduces its rows to distinct tuples before anything is shuffled; the shuffled volume
is the number of distinct tuples per task, not the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import date_key
from crease.functions.keys import surrogate_key
from crease.operators.calendar import calendar
from crease.operators.dimension import keyed_dimension
from crease.operators.unpivot import unpivot_entities
from crease.sources.feed import ROSTER_NAME_COLUMNS

# Columns that identify a competition edition, in key order.
EVENT_ATTRIBUTES = ["event_name", "season", "match_type", "gender", "overs_limit",
                    "team_type", "balls_per_over"]
# Team columns of a match row; each is paired with the row's team_type.
TEAM_COLUMNS = ["team_1", "team_2", "toss_winner", "match_winner"]
# Roles whose printed name also serves as a player ID.
NAMED_ROLES = ["batter", "bowler", "non_striker", "wicket_player_out"]
# Official slots: (ID column, name column, role label).
OFFICIAL_SLOTS = [
    ("match_referees_id", "match_referees", "Referee"),
    ("reserve_umpires_id", "reserve_umpires", "Reserve Umpire"),
    ("tv_umpires_id", "tv_umpires", "TV Umpire"),
    ("umpire_1_id", "umpire_1", "Umpire"),
    ("umpire_2_id", "umpire_2", "Umpire"),
]


def dim_dates(stg: DataFrame) -> DataFrame:
    """Daily calendar from the first to the last parseable match date."""
    return calendar(stg, "match_date")


def event_id() -> F.Column:
    return surrogate_key(*EVENT_ATTRIBUTES)


def dim_events(stg: DataFrame) -> DataFrame:
    """Distinct competition editions over seven attributes; NULL attributes kept."""
    return keyed_dimension(stg, EVENT_ATTRIBUTES, "event_id")


def venue_id(venue="venue", city="city") -> F.Column:
    """The venue key of a row; NULL when venue or city is missing, as such grounds have
    no dimension row."""
    v, c = F.col(venue), F.col(city)
    return F.when(v.isNotNull() & c.isNotNull(), surrogate_key(v, c))


def dim_venues(stg: DataFrame) -> DataFrame:
    """Distinct (venue, city) pairs with both parts present."""
    grounds = stg.filter(F.col("venue").isNotNull() & F.col("city").isNotNull())
    return (keyed_dimension(grounds, ["venue", "city"], "venue_id")
            .select("venue_id", F.col("venue").alias("venue_name"), "city"))


def team_id(name: str, team_type: str = "team_type") -> F.Column:
    """The team key of a named side; NULL for a NULL name."""
    n = F.col(name)
    return F.when(n.isNotNull(), surrogate_key(n, F.col(team_type)))


def dim_teams(stg: DataFrame) -> DataFrame:
    """Distinct (name, team_type) over the four team columns, names present."""
    pairs = unpivot_entities(stg, ["team_name", "team_type"],
                             [(c, "team_type") for c in TEAM_COLUMNS], required=["team_name"])
    return pairs.select(surrogate_key("team_name", "team_type").alias("team_id"),
                        "team_name", "team_type")


def player_slots() -> list[tuple]:
    """(ID, name) sources of the player dimension, in one list for a single scan."""
    roster = [(f"{c}_id", c) for c in ROSTER_NAME_COLUMNS]
    return roster + [("player_of_match_id", "player_of_match")] + [(r, r) for r in NAMED_ROLES]


def dim_players(stg: DataFrame) -> DataFrame:
    """Distinct (player_id, player_name) from 24 roster slots, the player of the match
    (both where the ID is present) and the four named roles (name as ID)."""
    return unpivot_entities(stg, ["player_id", "player_name"], player_slots(),
                            required=["player_id"])


def dim_officials(stg: DataFrame) -> DataFrame:
    """Distinct (ID, name, role) from the five official slots, IDs present."""
    slots = [(i, n, F.lit(r)) for i, n, r in OFFICIAL_SLOTS]
    return unpivot_entities(stg, ["official_id", "official_name", "official_role"], slots,
                            required=["official_id"])


# Match-level columns of a staged row that define a dim_matches row.
MATCH_ATTRIBUTES = (
    ["match_id", "match_date", "match_number", "event_stage", "match_type_number",
     "venue", "city", "team_1", "team_2", "toss_winner", "toss_decision",
     "match_result", "match_winner", "won_by_runs", "won_by_wickets", "result_method",
     "player_of_match_id"]
    + [slot[0] for slot in OFFICIAL_SLOTS]
    + EVENT_ATTRIBUTES
)


def dim_matches(stg: DataFrame) -> DataFrame:
    """One row per distinct combination of match attributes, with its keys.

    The keys are computed from the row itself rather than looked up: each dimension is
    built from the same rows, so the lookup would find exactly the hash it computes
    whenever the dimension has a row for it, and NULL otherwise (no city, no date, no
    team name). That removes seven joins without changing a value."""
    m = stg.select(*MATCH_ATTRIBUTES).distinct()
    return m.select(
        "match_id",
        event_id().alias("event_id"),
        date_key("match_date").alias("match_date_key"),
        venue_id().alias("venue_id"),
        team_id("team_1").alias("team1_id"),
        team_id("team_2").alias("team2_id"),
        team_id("toss_winner").alias("toss_winner_team_id"),
        team_id("match_winner").alias("winner_team_id"),
        "player_of_match_id",
        "umpire_1_id",
        "umpire_2_id",
        F.col("tv_umpires_id").alias("tv_umpire_id"),
        F.col("match_referees_id").alias("match_referee_id"),
        F.col("reserve_umpires_id").alias("reserve_umpire_id"),
        "match_number",
        "event_stage",
        "match_type_number",
        "toss_decision",
        "match_result",
        "won_by_runs",
        "won_by_wickets",
        "result_method",
    )
