"""The raw ball-by-ball feed and its staging projection.

The feed is one wide row per delivery with every match attribute repeated on each row.
``read_feed`` reads it with a fixed schema (missing columns are an error, so a renamed
export fails loudly rather than yielding NULL keys). ``stage_deliveries`` is the single
projection every model starts from: it keeps the columns the models use, gives them
model names, parses the match date and defaults two flags. It is lazy; Catalyst prunes
it down to the columns each job actually reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.functions.dates import iso_date

TEAMS = (1, 2)
SLOTS = tuple(range(1, 13))
OFFICIAL_NAME_COLUMNS = ["match_referees", "reserve_umpires", "tv_umpires", "umpire_1", "umpire_2"]
ROSTER_NAME_COLUMNS = [f"team_{t}_player_{s}" for t in TEAMS for s in SLOTS]
ROSTER_ID_COLUMNS = [f"{c}_id" for c in ROSTER_NAME_COLUMNS]

_S, _I, _L, _B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()

_RAW_FIELDS = (
    [("match_id", _L), ("innings", _I), ("over_number", _I), ("delivery_number", _I),
     ("city", _S), ("dates_1", _S), ("dates_2", _S), ("dates_3", _S), ("event_name", _S),
     ("match_number", _I), ("event_stage", _S), ("gender", _S), ("match_type", _S),
     ("match_type_number", _I), ("season", _S), ("team_type", _S), ("venue", _S),
     ("team_1", _S), ("team_2", _S), ("toss_winner", _S), ("toss_decision", _S),
     ("winner", _S), ("match_result", _S), ("by_wickets", _I), ("by_runs", _I),
     ("method", _S), ("overs", _I), ("balls_per_over", _I), ("batter", _S), ("bowler", _S),
     ("non_striker", _S), ("player_of_match", _S), ("runs_batter", _I),
     ("runs_extras", _I), ("runs_total", _I), ("powerplay", _B), ("super_over", _B),
     ("wicket_kind", _S), ("wicket_player_out", _S), ("wicket_fielder_1", _S),
     ("wicket_fielder_2", _S), ("extras_wides", _I), ("extras_noballs", _I),
     ("extras_byes", _I), ("extras_legbyes", _I), ("extras_penalty", _I),
     ("review_by", _S), ("review_umpire", _S), ("review_batter", _S),
     ("review_decision", _S), ("review_type", _S), ("review_umpires_call", _B),
     ("target_remaining", _I), ("balls_remaining", _I)]
    + [(c, _S) for c in OFFICIAL_NAME_COLUMNS]
    + [(f"{c}_id", _S) for c in OFFICIAL_NAME_COLUMNS]
    + [("player_of_match_id", _S)]
    + [(c, _S) for c in ROSTER_NAME_COLUMNS]
    + [(c, _S) for c in ROSTER_ID_COLUMNS]
    + [("replacement_in", _S), ("replacement_out", _S), ("replacement_team", _S),
       ("replacement_reason", _S), ("loaded_at", T.TimestampType())]
)

# Columns that every delivery of a match repeats.
MATCH_COLUMNS = (["match_id", "city", "dates_1", "dates_2", "dates_3", "event_name", "match_number", "event_stage",
                  "gender", "match_type", "match_type_number", "season", "team_type", "venue", "team_1", "team_2",
                  "toss_winner", "toss_decision", "winner", "match_result", "by_wickets", "by_runs", "method", "overs",
                  "balls_per_over", "player_of_match", "player_of_match_id"]
                 + OFFICIAL_NAME_COLUMNS + [f"{c}_id" for c in OFFICIAL_NAME_COLUMNS]
                 + ROSTER_NAME_COLUMNS + ROSTER_ID_COLUMNS)

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in _RAW_FIELDS])


def conform(df: DataFrame) -> DataFrame:
    """Project a feed DataFrame onto the raw schema, in its order and types."""
    missing = [f.name for f in RAW_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"feed is missing columns: {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table of the source folder, as stored."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str = "ball_by_ball") -> DataFrame:
    """A delivery feed table of the source folder, conformed to the raw schema."""
    return conform(read_table(spark, source_dir, name))


# Raw column -> staging name, for the columns the staging projection renames.
STAGE_RENAMES = {
    "over_number": "over_in_innings",
    "delivery_number": "delivery_in_over",
    "winner": "match_winner",
    "by_wickets": "won_by_wickets",
    "by_runs": "won_by_runs",
    "method": "result_method",
    "overs": "overs_limit",
    "super_over": "is_super_over",
}

_STAGE_ORDER = (
    ["match_id", "innings", "over_number", "delivery_number", "match_date", "city",
     "event_name", "event_stage", "gender", "match_number", "match_type",
     "match_type_number", "season", "team_type", "venue", "team_1", "team_2",
     "toss_winner", "toss_decision", "winner", "match_result", "by_wickets", "by_runs",
     "method", "overs", "balls_per_over", "batter", "bowler", "non_striker",
     "player_of_match", "runs_batter", "runs_extras", "runs_total", "is_powerplay",
     "super_over", "wicket_kind", "wicket_player_out", "wicket_fielder_1",
     "wicket_fielder_2", "extras_wides", "extras_noballs", "extras_byes",
     "extras_legbyes", "extras_penalty", "review_by", "review_umpire", "review_batter",
     "review_decision", "review_type", "is_review_umpires_call", "target_remaining",
     "balls_remaining"]
    + OFFICIAL_NAME_COLUMNS + [f"{c}_id" for c in OFFICIAL_NAME_COLUMNS]
    + ["player_of_match_id"] + ROSTER_NAME_COLUMNS + ROSTER_ID_COLUMNS
    + ["replacement_in", "replacement_out", "replacement_team", "replacement_reason"]
)


def stage_deliveries(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging view: 115 columns, renamed, with ``match_date`` parsed strictly from
    ``dates_1`` and the powerplay and umpire's-call flags defaulted to false. No rows
    are filtered or de-duplicated. ``keep`` names raw columns to carry along."""
    derived = {
        "match_date": iso_date("dates_1"),
        "is_powerplay": F.coalesce(F.col("powerplay"), F.lit(False)),
        "is_review_umpires_call": F.coalesce(F.col("review_umpires_call"), F.lit(False)),
    }
    cols = []
    for name in _STAGE_ORDER:
        if name in derived:
            cols.append(derived[name].alias(name))
        else:
            cols.append(F.col(name).alias(STAGE_RENAMES.get(name, name)))
    return raw.select(*cols, *keep)
