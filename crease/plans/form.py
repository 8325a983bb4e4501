"""How well teams and players do: net run rate, recent form and run values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import is_legal_ball
from crease.functions.dates import iso_date
from crease.functions.numbers import ratio_half_up
from crease.operators.effects import two_way_effects
from crease.operators.running import running_totals
from crease.plans.facts import name_index, sums_by_player
from crease.plans.scorecards import INNINGS_BALLS, latest_deliveries
from crease.sources.scratch import Scratch

# A side with so many wickets down is all out and counts as having faced all its overs.
ALL_OUT = 10
# Matches that make up a batter's form.
FORM_MATCHES = 10
# Smaller run values are sums of opposite numbers that cancel out.
NO_VALUE = 0.000001
# Deliveries of average outcome that every player is taken to have had besides their own.
AVERAGE_BALLS = 100.0


def matches_with_sides(raw: DataFrame, attributes: list[str]) -> DataFrame:
    """Every match with its two regular innings, the side that batted first and the side that
    chased, as the toss tells. ``counts`` is false for matches without a result, decided by a
    rain rule, with an unclear toss, or without both innings.
    (match_id, attributes, opener, chaser, first, second, counts)"""
    d = latest_deliveries(raw.filter(F.col("innings").isin(1, 2)),
                          ["runs_total", "wicket_kind", "extras_wides", "extras_noballs"])
    wickets = F.count("wicket_kind")
    balls = F.when(wickets >= ALL_OUT, INNINGS_BALLS).otherwise(F.count_if(is_legal_ball()))
    innings = d.groupBy("match_id", "innings").agg(
        F.struct(F.sum("runs_total").alias("runs"), balls.alias("balls"), wickets.alias("wickets")).alias("score"))
    first, second = (innings.filter(F.col("innings") == i).select("match_id", F.col("score").alias(name))
                     for i, name in ((1, "first"), (2, "second")))
    needed = ["team_1", "team_2", "toss_winner", "toss_decision", "match_result", "method"]
    matches = raw.groupBy("match_id").agg(*[F.min(c).alias(c) for c in dict.fromkeys(attributes + needed)])
    opener = F.when((F.col("toss_winner") == F.col("team_1")) == (F.col("toss_decision") == "bat"), F.col("team_1")).otherwise(F.col("team_2"))
    chaser = F.when(opener == F.col("team_1"), F.col("team_2")).otherwise(F.col("team_1"))
    counts = ((F.col("team_1") != F.col("team_2")) & F.col("toss_winner").isin(F.col("team_1"), F.col("team_2"))
              & F.col("toss_decision").isin("bat", "field") & F.col("method").isNull()
              & ~F.col("match_result").eqNullSafe("no result") & F.col("first").isNotNull() & F.col("second").isNotNull())
    return matches.join(first, "match_id", "left").join(second, "match_id", "left").select(
        "match_id", *attributes, opener.alias("opener"), chaser.alias("chaser"), "first", "second",
        F.coalesce(counts, F.lit(False)).alias("counts"))


def season_net_run_rate(raw: DataFrame) -> DataFrame:
    """Runs scored minus runs conceded per over, for each team and competition season."""
    sides = F.array(F.struct(F.col("opener").alias("team"), F.col("first").alias("bat"), F.col("second").alias("bowl")),
                    F.struct(F.col("chaser").alias("team"), F.col("second").alias("bat"), F.col("first").alias("bowl")))
    g = (matches_with_sides(raw, ["event_name", "season"]).filter("counts").select("event_name", "season", F.inline(sides))
         .groupBy("event_name", "season", "team").agg(
             F.count(F.lit(1)).alias("matches"),
             F.sum("bat.runs").alias("runs_for"), F.sum("bat.balls").alias("balls_for"),
             F.sum("bowl.runs").alias("runs_against"), F.sum("bowl.balls").alias("balls_against")))
    difference = F.col("runs_for") * F.col("balls_against") - F.col("runs_against") * F.col("balls_for")
    return g.withColumn("net_run_rate", ratio_half_up(
        difference, F.col("balls_for") * F.col("balls_against"), places=3, scale=6))


def result_reconciliation(raw: DataFrame) -> DataFrame:
    """Every match's result and margin worked out from its deliveries, and whether the feed
    states the same. A difference points to missing or wrongly corrected balls."""
    m = matches_with_sides(raw, ["winner", "match_result", "by_runs", "by_wickets"])
    ahead = F.when(F.col("counts"), F.col("first.runs") - F.col("second.runs"))
    m = m.select(
        "*", F.when(ahead > 0, F.col("opener")).when(ahead < 0, F.col("chaser")).alias("computed_winner"),
        F.when(ahead > 0, ahead).alias("computed_by_runs"),
        F.when(ahead < 0, ALL_OUT - F.col("second.wickets")).alias("computed_by_wickets"))
    stated_tie = F.col("match_result").eqNullSafe("tie")
    same_result = F.when(stated_tie, F.col("computed_winner").isNull()).otherwise(
        F.coalesce(F.col("computed_winner") == F.col("winner"), F.lit(False)))
    same_margin = (F.col("computed_by_runs").eqNullSafe(F.col("by_runs"))
                   & F.col("computed_by_wickets").eqNullSafe(F.col("by_wickets")))
    verdict = (F.when(~F.col("counts"), "unchecked").when(~same_result, "result differs")
               .when(~same_margin, "margin differs").otherwise("agrees"))
    return m.select("match_id", F.col("first.runs").alias("first_runs"), F.col("second.runs").alias("second_runs"),
                    "computed_winner", "computed_by_runs", "computed_by_wickets", verdict.alias("verdict"))


def batter_form(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Each batter's runs in a match and their figures over the ten matches before it.
    Matches without a valid date are left out, as their place in the order is unknown."""
    dates = raw.groupBy("match_id").agg(F.min(iso_date("dates_1")).alias("match_date")).filter("match_date IS NOT NULL")
    d = raw.filter(F.col("innings").isin(1, 2)).withColumn(
        "out", F.when(F.col("wicket_kind").isNotNull(), F.col("wicket_player_out")))
    d = sums_by_player(d, players, ["match_id"], {"batter": "batter_id", "out": "out_id"},
                       {"runs": F.sum("runs_batter"), "balls": F.count(F.lit(1))})
    g = d.filter(F.col("batter_id").isNotNull()).groupBy("match_id", "batter_id").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.max(F.when(F.col("out_id") == F.col("batter_id"), 1).otherwise(0)).alias("out"))
    before = Window.partitionBy("batter_id").orderBy("match_date", "match_id").rowsBetween(-FORM_MATCHES, -1)
    form = {name: F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"form_{name}")
            for name, c in (("runs", "runs"), ("balls", "balls"), ("outs", "out"))}
    return g.join(dates, "match_id").select(
        "match_id", "batter_id", "match_date", "runs",
        F.count(F.lit(1)).over(before).alias("form_matches"), *form.values()).select(
        "*", ratio_half_up("form_runs", "form_outs").alias("form_average"),
        ratio_half_up("form_runs", "form_balls", scale=100).alias("form_strike_rate"))


def player_run_values(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Runs that batters gained and bowlers saved in first innings, against what sides
    score on average from the same over with as many wickets down.

    A ball is worth its runs plus what it changes in the runs still to be expected. Values
    are added up by printed name first, so only a small table is matched to player IDs."""
    d = latest_deliveries(raw.filter(F.col("innings") == 1), ["runs_total", "wicket_kind", "batter", "bowler"])
    d = running_totals(d, ["match_id", "innings"], "over_number", "delivery_number",
                       {"wickets": F.col("wicket_kind").isNotNull(), "scored": F.col("runs_total")}, inclusive=False)
    totals = d.groupBy("match_id").agg(F.sum("runs_total").alias("total"))
    expected = (d.join(totals, "match_id").groupBy("over_number", "wickets")
                .agg(F.avg(F.col("total") - F.col("scored")).alias("runs_to_come")))
    in_order = Window.partitionBy("match_id").orderBy("over_number", "delivery_number")
    d = d.select("batter", "bowler", "runs_total", "over_number", "wickets",
                 F.lead("over_number").over(in_order).alias("next_over"), F.lead("wickets").over(in_order).alias("next_wickets"))
    after = expected.select(F.col("over_number").alias("next_over"), F.col("wickets").alias("next_wickets"),
                            F.col("runs_to_come").alias("left"))
    value = F.col("runs_total") + F.coalesce("left", F.lit(0.0)) - F.col("runs_to_come")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    roles = F.array(
        F.struct(F.col("batter").alias("player_name"), one.alias("faced"), value.alias("gained"), none.alias("bowled"), F.lit(0.0).alias("saved")),
        F.struct(F.col("bowler").alias("player_name"), none.alias("faced"), F.lit(0.0).alias("gained"), one.alias("bowled"), (-value).alias("saved")))
    sums = [F.sum(c).alias(c) for c in ("faced", "gained", "bowled", "saved")]
    names = (d.join(expected, ["over_number", "wickets"]).join(after, ["next_over", "next_wickets"], "left")
             .select(F.inline(roles)).groupBy("player_name").agg(*sums))
    g = names.join(name_index(players), "player_name").groupBy("player_id").agg(*sums)

    def settled(c: str) -> F.Column:
        return F.when(F.abs(c) < NO_VALUE, 0.0).otherwise(F.col(c))

    return g.select("player_id", F.col("faced").alias("balls_faced"), settled("gained").alias("batting_value"),
                    F.col("bowled").alias("balls_bowled"), settled("saved").alias("bowling_value"))


def opposition_adjusted_ratings(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Runs per ball expected of each batter against an average bowler, and of each bowler
    against an average batter.

    Batters and bowlers get an effect each, fitted together over all deliveries of regular
    innings and drawn towards 0 where there are few. Deliveries are added up per pair of
    players first. Those whose batter or bowler resolves to no ID are left out."""
    d = latest_deliveries(raw.filter(F.col("innings").isin(1, 2)), ["runs_total", "batter", "bowler"])
    pairs = Scratch(raw.sparkSession).store(
        sums_by_player(d, players, [], {"batter": "batter_id", "bowler": "bowler_id"},
                       {"n": F.count(F.lit(1)), "runs": F.sum("runs_total")}).dropna(subset=["batter_id", "bowler_id"]))
    mean = pairs.agg(F.sum("runs") / F.sum("n")).first()[0] or 0.0
    batters, bowlers = two_way_effects(
        pairs.select("batter_id", "bowler_id", "n", (F.col("runs") - mean * F.col("n")).alias("excess")),
        "batter_id", "bowler_id", AVERAGE_BALLS)

    def side(effects: DataFrame, player: str, balls: str, rating: str) -> DataFrame:
        faced = pairs.groupBy(player).agg(F.sum("n").alias(balls))
        return faced.join(effects, player).select(F.col(player).alias("player_id"), balls, (mean + F.col("effect")).alias(rating))

    both = side(batters, "batter_id", "balls_faced", "batting_rating").join(
        side(bowlers, "bowler_id", "balls_bowled", "bowling_rating"), "player_id", "full")
    return both.select("player_id", F.coalesce("balls_faced", F.lit(0)).alias("balls_faced"), "batting_rating",
                       F.coalesce("balls_bowled", F.lit(0)).alias("balls_bowled"), "bowling_rating")
