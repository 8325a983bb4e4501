"""Batting and bowling figures per player and match.

Both come from one aggregate of all deliveries per (match, side, team, player), then
join the small aggregate to the match dimension. A match whose attributes vary between
rows has several ``dim_matches`` rows, and every fact row counts once per matching row;
grouping by the matched row's date key therefore multiplies each group's counts and
sums by the number of match rows carrying that date key. Applying that multiplicity to
the pre-aggregated figures gives exactly the join-then-aggregate result, while the
join handles one row per player and match instead of one per delivery. Maxima and
rates are unchanged by the multiplicity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import is_bowler_wicket
from crease.functions.numbers import overs_notation, ratio_half_up
from crease.plans.facts import batting_and_bowling_team, sums_by_player


def player_names(players: DataFrame) -> DataFrame:
    """The smallest printed name of each player ID. (player_id, player_name)."""
    return players.groupBy("player_id").agg(F.min("player_name").alias("player_name"))


def match_date_variants(matches: DataFrame) -> DataFrame:
    """(match_id, match_date_key, variants): how many match rows carry each date key."""
    return matches.groupBy("match_id", "match_date_key").agg(F.count(F.lit(1)).alias("variants"))


TOTAL_KEYS = ["match_id", "side", "team_id", "player_id"]


def _both_sides(deliveries: DataFrame, batter: str, bowler: str, out: F.Column, keep: list[str]) -> DataFrame:
    """A batting and a bowling row of every delivery, with who was out, if anyone."""
    side = [F.struct(F.lit("bat").alias("side"), F.col("batting_team_id").alias("team_id"), F.col(batter).alias("player")),
            F.struct(F.lit("bowl").alias("side"), F.col("bowling_team_id").alias("team_id"), F.col(bowler).alias("player"))]
    return deliveries.select("match_id", *keep, F.when(F.col("wicket_kind").isNotNull(), out).alias("out"),
                             F.inline(F.array(*side)))


def _sums() -> dict[str, F.Column]:
    """Additive figures of both sides."""
    total = F.col("runs_total")
    return {
        "balls": F.count(F.lit(1)),
        "bat_runs": F.sum("runs_batter"),
        "bat_n4": F.count_if(F.col("runs_batter") == 4),
        "bat_n6": F.count_if(F.col("runs_batter") == 6),
        "runs": F.sum(total),
        "wkts": F.count_if(F.col("wicket_kind").isNotNull() & is_bowler_wicket("wicket_kind")),
        "dots": F.count_if(total == 0),
        "n4": F.count_if(total == 4),
        "n6": F.count_if(total == 6),
        "wd": F.sum("extras_wides"),
        "nb": F.sum("extras_noballs"),
    }


MEASURES = ["runs_batter", "runs_total", "wicket_kind", "extras_wides", "extras_noballs"]
# Staged columns beside a delivery's key that its totals are made of.
TOTALS_COLUMNS = ["team_1", "team_2", "team_type", "batter", "bowler", "wicket_player_out", *MEASURES]


def _with_dismissal(sums: DataFrame) -> DataFrame:
    """Sums per player and player out, added up per player."""
    return sums.filter(F.col("player_id").isNotNull()).groupBy(*TOTAL_KEYS).agg(
        *[F.sum(name).alias(name) for name in _sums()],
        F.max(F.when(F.col("out_id") == F.col("player_id"), 1).otherwise(0)).alias("is_out"))


def player_match_totals(fact: DataFrame) -> DataFrame:
    """Per (match, side, team, player) totals of both sides of every delivery of the fact."""
    rows = _both_sides(fact, "batter_id", "bowler_id", F.col("wicket_player_out_id"), MEASURES)
    keys = ["match_id", "side", "team_id", F.col("player").alias("player_id"), F.col("out").alias("out_id")]
    return _with_dismissal(rows.groupBy(*keys).agg(*[total.alias(name) for name, total in _sums().items()]))


def player_match_totals_by_name(stg: DataFrame, players: DataFrame) -> DataFrame:
    """The same totals from staged rows, with names resolved after the deliveries are added
    up, so that the fact need not be built for them."""
    teams = stg.withColumns(dict(zip(("batting_team_id", "bowling_team_id"), batting_and_bowling_team())))
    rows = _both_sides(teams, "batter", "bowler", F.col("wicket_player_out"), MEASURES)
    return _with_dismissal(sums_by_player(rows, players, ["match_id", "side", "team_id"],
                                          {"player": "player_id", "out": "out_id"}, _sums()))


def batting_by_match(totals: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """Batting figures per player, team and match from the shared totals."""
    per_player = totals.filter(F.col("side") == "bat").select(
        "match_id", F.col("team_id").alias("batting_team_id"), F.col("player_id").alias("batter_id"),
        F.col("bat_runs").alias("runs"), "balls", F.col("bat_n4").alias("n4"),
        F.col("bat_n6").alias("n6"), "is_out")
    k = F.col("variants")
    g = per_player.join(match_date_variants(matches), "match_id")
    g = g.select(
        "match_id", "match_date_key", "batting_team_id", "batter_id",
        (F.col("runs") * k).alias("total_runs"),
        (F.col("balls") * k).alias("balls_faced"),
        (F.col("n4") * k).alias("fours"),
        (F.col("n6") * k).alias("sixes"),
        F.col("is_out").cast("int").alias("is_out"),
    )
    runs = F.col("total_runs")
    g = g.select(
        "*",
        F.when(F.col("balls_faced") > 0, ratio_half_up(runs, "balls_faced", scale=100))
        .otherwise(F.lit(0.0)).alias("strike_rate"),
        F.coalesce(runs >= 100, F.lit(False)).alias("scored_hundred"),
        F.coalesce((runs >= 50) & (runs < 100), F.lit(False)).alias("scored_fifty"),
    )
    names = player_names(players).withColumnRenamed("player_id", "batter_id")
    return g.join(names, "batter_id", "left").select(
        "match_id", "match_date_key", "batting_team_id", "batter_id",
        F.col("player_name").alias("batter_name"), "total_runs", "balls_faced", "fours",
        "sixes", "is_out", "strike_rate", "scored_hundred", "scored_fifty")


def bowling_by_match(totals: DataFrame, matches: DataFrame, players: DataFrame) -> DataFrame:
    """Bowling figures per player, team and match from the shared totals."""
    per_player = totals.filter(F.col("side") == "bowl").select(
        "match_id", F.col("team_id").alias("bowling_team_id"), F.col("player_id").alias("bowler_id"),
        "balls", "runs", "wkts", "dots", "n4", "n6", "wd", "nb")
    k = F.col("variants")
    g = per_player.join(match_date_variants(matches), "match_id").select(
        "match_id", "match_date_key", "bowling_team_id", "bowler_id",
        (F.col("balls") * k).alias("balls_bowled"),
        (F.col("runs") * k).alias("runs_conceded"),
        (F.col("wkts") * k).alias("wickets_taken"),
        (F.col("dots") * k).alias("dot_balls"),
        (F.col("n4") * k).alias("fours_conceded"),
        (F.col("n6") * k).alias("sixes_conceded"),
        (F.col("wd") * k).alias("wides"),
        (F.col("nb") * k).alias("noballs"),
    )
    balls, runs, wkts = F.col("balls_bowled"), F.col("runs_conceded"), F.col("wickets_taken")
    g = g.select(
        "*",
        overs_notation(balls).alias("overs_bowled_decimal"),
        F.when(balls > 0, ratio_half_up(runs, balls, scale=6)).otherwise(F.lit(0.0)).alias("economy_rate"),
        F.when(wkts > 0, ratio_half_up(runs, wkts)).alias("bowling_average"),
        F.when(wkts > 0, ratio_half_up(balls, wkts)).alias("bowling_strike_rate"),
    )
    names = player_names(players).withColumnRenamed("player_id", "bowler_id")
    return g.join(names, "bowler_id", "left").select(
        "match_id", "match_date_key", "bowling_team_id", "bowler_id",
        F.col("player_name").alias("bowler_name"), "balls_bowled", "overs_bowled_decimal",
        "runs_conceded", "wickets_taken", "dot_balls", "fours_conceded", "sixes_conceded",
        "wides", "noballs", "economy_rate", "bowling_average", "bowling_strike_rate")
