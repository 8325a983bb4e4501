"""The player-per-match performance table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.lookup import lookup
from crease.plans.aggregates import player_names

MART_COLUMNS = [
    "match_id", "match_number", "event_stage", "match_date", "match_year", "match_month",
    "match_day_name", "venue_name", "venue_city", "event_name", "season", "match_type",
    "player_id", "player_name", "team_id", "team_name", "opponent_team_id",
    "opponent_team_name", "total_runs", "balls_faced", "batting_fours", "batting_sixes",
    "is_out", "batting_strike_rate", "scored_hundred", "scored_fifty", "balls_bowled",
    "overs_bowled_decimal", "runs_conceded", "wickets_taken", "dot_balls",
    "bowling_fours_conceded", "bowling_sixes_conceded", "wides", "noballs",
    "economy_rate", "bowling_average", "bowling_strike_rate", "match_result",
    "winner_team_id", "winner_team_name", "is_winning_team_player",
]


def player_match_performance(batting: DataFrame, bowling: DataFrame, matches: DataFrame,
                             teams: DataFrame, players: DataFrame, events: DataFrame,
                             venues: DataFrame, dates: DataFrame) -> DataFrame:
    """Batting and bowling of each player in each match, merged, with context.

    A full outer join on (match, player) keeps players who only batted or only
    bowled; the side a player took no part in stays NULL. The team is not part of the
    join key, and key columns take the batting side first. Context comes from left
    lookups, every matching dimension row adding a row. All inputs are aggregates or
    dimensions, so nothing here touches delivery-level data."""
    bat = batting.select(
        F.col("match_id").alias("b_match_id"), F.col("match_date_key").alias("b_date_key"),
        F.col("batting_team_id").alias("b_team_id"), F.col("batter_id").alias("b_player_id"),
        "total_runs", "balls_faced", F.col("fours").alias("batting_fours"),
        F.col("sixes").alias("batting_sixes"), "is_out",
        F.col("strike_rate").alias("batting_strike_rate"), "scored_hundred", "scored_fifty")
    bowl = bowling.select(
        F.col("match_id").alias("w_match_id"), F.col("match_date_key").alias("w_date_key"),
        F.col("bowling_team_id").alias("w_team_id"), F.col("bowler_id").alias("w_player_id"),
        "balls_bowled", "overs_bowled_decimal", "runs_conceded", "wickets_taken", "dot_balls",
        F.col("fours_conceded").alias("bowling_fours_conceded"),
        F.col("sixes_conceded").alias("bowling_sixes_conceded"), "wides", "noballs",
        "economy_rate", "bowling_average", "bowling_strike_rate")
    merged = bat.join(
        bowl, (F.col("b_match_id") == F.col("w_match_id")) & (F.col("b_player_id") == F.col("w_player_id")),
        "full")
    merged = merged.select(
        "*",
        F.coalesce("b_match_id", "w_match_id").alias("match_id"),
        F.coalesce("b_player_id", "w_player_id").alias("player_id"),
        F.coalesce("b_team_id", "w_team_id").alias("team_id"),
        F.coalesce("b_date_key", "w_date_key").alias("match_date_key"),
    )
    out = lookup(merged, matches, {"match_id": "match_id"}, {
        "match_number": "match_number", "event_stage": "event_stage",
        "match_result": "match_result", "winner_team_id": "winner_team_id",
        "team1_id": "m_team1_id", "team2_id": "m_team2_id", "venue_id": "m_venue_id",
        "event_id": "m_event_id"})
    out = lookup(out, dates, {"match_date_key": "date_key"}, {
        "full_date": "match_date", "year": "match_year", "month_name": "match_month",
        "day_name": "match_day_name"})
    out = lookup(out, venues, {"m_venue_id": "venue_id"}, {"venue_name": "venue_name", "city": "venue_city"})
    out = lookup(out, events, {"m_event_id": "event_id"}, {
        "event_name": "event_name", "season": "season", "match_type": "match_type"})
    out = lookup(out, player_names(players), {"player_id": "player_id"}, {"player_name": "player_name"})
    out = lookup(out, teams, {"team_id": "team_id"}, {"team_name": "team_name"})
    out = out.withColumn(
        "opponent_team_id",
        F.when(F.col("team_id") == F.col("m_team1_id"), F.col("m_team2_id"))
        .when(F.col("team_id") == F.col("m_team2_id"), F.col("m_team1_id")))
    out = lookup(out, teams, {"opponent_team_id": "team_id"}, {"team_name": "opponent_team_name"})
    out = lookup(out, teams, {"winner_team_id": "team_id"}, {"team_name": "winner_team_name"})
    out = out.withColumn("is_winning_team_player", F.col("team_id") == F.col("winner_team_id"))
    return out.select(*MART_COLUMNS)
