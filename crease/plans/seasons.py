"""Career, season, team, venue and official reports.

All are grouped aggregates over the feed or over the per-match aggregates. Where a
report needs distinct matches it reduces the feed to distinct match-level tuples first,
so the shuffle carries one row per match rather than one per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import innings_phase, is_bowler_wicket, is_legal_ball
from crease.functions.dates import date_key, iso_date
from crease.functions.numbers import overs_notation, ratio_half_up
from crease.operators.unpivot import unpivot_entities
from crease.plans.aggregates import player_names
from crease.plans.dimensions import OFFICIAL_SLOTS
from crease.plans.facts import sums_by_player
from crease.sources.feed import ROSTER_ID_COLUMNS, ROSTER_NAME_COLUMNS

SEASON = ["event_name", "season"]
# Number of places in a season leaderboard.
LEADERBOARD_PLACES = 10


def batting_career(batting: DataFrame, players: DataFrame) -> DataFrame:
    """Career batting record per batter ID from the per-match figures."""
    g = batting.groupBy("batter_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("innings"),
        F.sum("total_runs").alias("runs"),
        F.sum("balls_faced").alias("balls"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.sum("is_out").cast("long").alias("outs"),
        F.max("total_runs").alias("highest"),
        F.count_if(F.col("scored_hundred")).alias("hundreds"),
        F.count_if(F.col("scored_fifty")).alias("fifties"),
    )
    g = g.select("*",
                 F.when(F.col("outs") > 0, ratio_half_up("runs", "outs")).alias("average"),
                 F.when(F.col("balls") > 0, ratio_half_up("runs", "balls", scale=100))
                 .otherwise(F.lit(0.0)).alias("strike_rate"))
    names = player_names(players).withColumnRenamed("player_id", "batter_id")
    return g.join(names, "batter_id", "left").select(
        "batter_id", F.col("player_name").alias("batter_name"), "matches", "innings", "runs",
        "balls", "fours", "sixes", "outs", "highest", "hundreds", "fifties", "average",
        "strike_rate")


def bowling_career(bowling: DataFrame, players: DataFrame) -> DataFrame:
    """Career bowling record per bowler ID, with best match figures (most wickets,
    then fewest runs)."""
    g = bowling.groupBy("bowler_id").agg(
        F.count_distinct("match_id").alias("matches"),
        F.sum("balls_bowled").alias("balls"),
        F.sum("runs_conceded").alias("runs"),
        F.sum("wickets_taken").alias("wickets"),
        F.sum("dot_balls").alias("dots"),
        F.max(F.struct(F.col("wickets_taken").alias("w"), (-F.col("runs_conceded")).alias("r")))
        .alias("best"),
    )
    balls, runs, wkts = F.col("balls"), F.col("runs"), F.col("wickets")
    g = g.select(
        "*",
        overs_notation(balls).alias("overs"),
        F.when(balls > 0, ratio_half_up(runs, balls, scale=6)).otherwise(F.lit(0.0)).alias("economy"),
        F.when(wkts > 0, ratio_half_up(runs, wkts)).alias("average"),
        F.when(wkts > 0, ratio_half_up(balls, wkts)).alias("strike_rate"),
        F.col("best.w").alias("best_wickets"),
        (-F.col("best.r")).alias("best_runs"),
    )
    names = player_names(players).withColumnRenamed("player_id", "bowler_id")
    return g.join(names, "bowler_id", "left").select(
        "bowler_id", F.col("player_name").alias("bowler_name"), "matches", "balls", "runs",
        "wickets", "dots", "overs", "economy", "average", "strike_rate", "best_wickets",
        "best_runs")


def season_top_run_scorers(raw: DataFrame, players: DataFrame) -> DataFrame:
    """The ten best run scorers of each competition season; ties at the boundary kept."""
    g = sums_by_player(raw, players, SEASON, {"batter": "batter_id"},
                       {"runs": F.sum("runs_batter"), "balls": F.count(F.lit(1))}).dropna(subset=["batter_id"])
    w = Window.partitionBy(*SEASON).orderBy(F.col("runs").desc())
    return (g.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= LEADERBOARD_PLACES))


def season_top_wicket_takers(raw: DataFrame, players: DataFrame) -> DataFrame:
    """The ten best wicket takers of each competition season (wickets, then fewer runs)."""
    g = sums_by_player(raw, players, SEASON, {"bowler": "bowler_id"},
                       {"wickets": F.count_if(is_bowler_wicket()), "runs": F.sum("runs_total")}).dropna(subset=["bowler_id"])
    w = Window.partitionBy(*SEASON).orderBy(F.col("wickets").desc(), F.col("runs").asc())
    return (g.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= LEADERBOARD_PLACES))


# Dismissal kinds credited to a fielder as a catch.
CATCH_KINDS = ["caught", "caught and bowled"]


def fielding_by_match(fact: DataFrame) -> DataFrame:
    """Catches, run outs and stumpings per fielder ID and match, from the resolved
    fielder IDs of the delivery fact. A run out with two fielders credits both."""
    d = (fact.filter(F.col("is_wicket"))
         .select("match_id", "wicket_kind",
                 F.explode(F.array_distinct(F.array("wicket_fielder1_id", "wicket_fielder2_id"))).alias("fielder_id"))
         .filter(F.col("fielder_id").isNotNull()))
    kind = F.col("wicket_kind")
    return d.groupBy("match_id", "fielder_id").agg(
        F.count_if(kind.isin(*CATCH_KINDS)).alias("catches"),
        F.count_if(kind == "run out").alias("run_outs"),
        F.count_if(kind == "stumped").alias("stumpings"),
        F.count(F.lit(1)).alias("dismissals"))


def team_season_standings(raw: DataFrame) -> DataFrame:
    """Played, won, lost and undecided per team and competition season."""
    m = raw.select("match_id", *SEASON, "team_1", "team_2", "winner").distinct()
    sides = m.select(*SEASON, "winner",
                     F.explode(F.array_distinct(F.array("team_1", "team_2"))).alias("team"))
    sides = sides.filter(F.col("team").isNotNull())
    w = F.col("winner")
    return sides.groupBy(*SEASON, "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(w == F.col("team")).alias("won"),
        F.count_if(w.isNotNull() & (w != F.col("team"))).alias("lost"),
        F.count_if(w.isNull()).alias("no_decision"))


def venue_summary(raw: DataFrame) -> DataFrame:
    """Matches, deliveries and first-innings scoring per ground (venue, city)."""
    per_match = raw.groupBy("venue", "city", "match_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("innings") == 1, F.col("runs_total"))).alias("first"),
        F.count_if(F.col("innings") == 1).alias("first_rows"))
    has_first = F.col("first_rows") > 0
    g = per_match.groupBy("venue", "city").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("rows").alias("deliveries"),
        F.sum(F.when(has_first, F.col("first"))).alias("first_sum"),
        F.count_if(has_first).alias("first_n"),
        F.max(F.when(has_first, F.col("first"))).alias("max_first_innings"))
    return g.select("venue", "city", "matches", "deliveries",
                    ratio_half_up("first_sum", "first_n").alias("avg_first_innings"),
                    "max_first_innings")


def toss_impact(raw: DataFrame) -> DataFrame:
    """How often the toss winner wins, per competition and toss decision."""
    m = (raw.select("match_id", "event_name", "toss_winner", "toss_decision", "winner")
         .filter(F.col("toss_winner").isNotNull() & F.col("winner").isNotNull()).distinct())
    g = m.groupBy("event_name", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"))
    return g.withColumn("share", ratio_half_up("toss_winner_won", "matches"))


def batter_vs_bowler(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Head-to-head record of every batter ID against every bowler ID."""
    r = F.col("runs_batter")
    d = raw.withColumn("out", F.when(is_bowler_wicket(), F.col("wicket_player_out")))
    sums = {"balls": F.count(F.lit(1)), "runs": F.sum(r), "dots": F.count_if(r == 0),
            "fours": F.count_if(r == 4), "sixes": F.count_if(r == 6)}
    g = sums_by_player(d, players, [], {"batter": "batter_id", "bowler": "bowler_id", "out": "out_id"}, sums)
    return g.dropna(subset=["batter_id", "bowler_id"]).groupBy("batter_id", "bowler_id").agg(
        *[F.sum(name).alias(name) for name in sums],
        F.sum(F.when(F.col("out_id") == F.col("batter_id"), F.col("balls")).otherwise(0)).alias("dismissals"))


def phase_scoring(raw: DataFrame) -> DataFrame:
    """Scoring rate and wickets per innings phase and competition season."""
    d = raw.filter(F.col("innings").isin(1, 2))
    g = d.groupBy(*SEASON, innings_phase().alias("phase")).agg(
        F.sum("runs_total").alias("runs"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.count_if(F.col("wicket_kind").isNotNull()).alias("wickets"))
    return g.withColumn("run_rate", ratio_half_up("runs", "legal_balls", scale=6))


def venue_phase_scoring(raw: DataFrame) -> DataFrame:
    """Scoring rate and wickets per ground and innings phase."""
    d = raw.filter(F.col("innings").isin(1, 2))
    g = d.groupBy("venue", "city", innings_phase().alias("phase")).agg(
        F.countDistinct("match_id").alias("matches"),
        F.sum("runs_total").alias("runs"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.count_if(F.col("wicket_kind").isNotNull()).alias("wickets"))
    return g.withColumn("run_rate", ratio_half_up("runs", "legal_balls", scale=6))


def bowler_phase_economy(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Economy and wickets of each bowler ID per innings phase."""
    d = raw.filter(F.col("innings").isin(1, 2)).withColumn("phase", innings_phase())
    g = sums_by_player(d, players, ["phase"], {"bowler": "bowler_id"},
                       {"balls": F.count(F.lit(1)), "runs": F.sum("runs_total"),
                        "wickets": F.count_if(is_bowler_wicket())}).dropna(subset=["bowler_id"])
    return g.withColumn("economy", ratio_half_up("runs", "balls", scale=6))


def dismissal_kinds_by_season(raw: DataFrame) -> DataFrame:
    """Dismissals per kind and competition season, with each kind's share."""
    g = (raw.filter(F.col("wicket_kind").isNotNull())
         .groupBy(*SEASON, "wicket_kind").agg(F.count(F.lit(1)).alias("wickets")))
    total = F.sum("wickets").over(Window.partitionBy(*SEASON))
    return g.withColumn("share", ratio_half_up(F.col("wickets"), total))


def extras_by_bowling_team(raw: DataFrame) -> DataFrame:
    """Extras conceded per bowling team and competition season."""
    inn = F.col("innings")
    team = F.when(inn == 1, F.col("team_2")).when(inn == 2, F.col("team_1"))
    d = raw.filter(inn.isin(1, 2)).withColumn("bowling_team", team)
    d = d.filter(F.col("bowling_team").isNotNull())

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return d.groupBy(*SEASON, "bowling_team").agg(
        total("extras_wides").alias("wides"), total("extras_noballs").alias("noballs"),
        total("extras_byes").alias("byes"), total("extras_legbyes").alias("legbyes"),
        total("extras_penalty").alias("penalty"), F.count(F.lit(1)).alias("deliveries"))


def event_season_summary(raw: DataFrame) -> DataFrame:
    """Size and scoring of each competition season."""
    g = raw.groupBy(*SEASON).agg(
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("runs_total").alias("runs"),
        F.count_if(F.col("wicket_kind").isNotNull()).alias("wickets"),
        F.count_if(F.col("runs_batter") == 6).alias("sixes"))
    return g.withColumn("runs_per_match", ratio_half_up("runs", "matches"))


def head_to_head_teams(raw: DataFrame) -> DataFrame:
    """Results between every pair of teams, the pair ordered by name."""
    m = (raw.select("match_id", "team_1", "team_2", "winner")
         .filter(F.col("team_1").isNotNull() & F.col("team_2").isNotNull()
                 & (F.col("team_1") != F.col("team_2"))).distinct())
    m = m.select("winner", F.least("team_1", "team_2").alias("team_a"),
                 F.greatest("team_1", "team_2").alias("team_b"))
    w = F.col("winner")
    return m.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(w == F.col("team_a")).alias("team_a_wins"),
        F.count_if(w == F.col("team_b")).alias("team_b_wins"),
        F.count_if(w.isNull()).alias("no_decision"))


def review_outcomes(raw: DataFrame) -> DataFrame:
    """Player reviews per season and reviewing side, by outcome; repeated rows once."""
    d = raw.filter(F.col("review_by").isNotNull()).distinct()
    dec = F.col("review_decision")
    return d.groupBy("season", "review_by").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(dec == "upheld").alias("upheld"),
        F.count_if(dec == "struck down").alias("struck_down"),
        F.count_if(F.col("review_umpires_call")).alias("umpires_call"))


def replacements_log(raw: DataFrame) -> DataFrame:
    """Distinct substitution records, texts kept whole."""
    return (raw.filter(F.col("replacement_in").isNotNull())
            .select("match_id", "innings", "over_number", "delivery_number", "replacement_team",
                    "replacement_in", "replacement_out", "replacement_reason").distinct())


def player_of_match_counts(raw: DataFrame) -> DataFrame:
    """Awards per player-of-the-match ID, with the spellings printed for it."""
    d = (raw.filter(F.col("player_of_match_id").isNotNull())
         .select("player_of_match_id", "match_id", "player_of_match").distinct())
    return d.groupBy("player_of_match_id").agg(
        F.count_distinct("match_id").alias("awards"),
        F.array_sort(F.collect_set("player_of_match")).alias("names"))


def official_appointments(raw: DataFrame) -> DataFrame:
    """Matches officiated per official ID and role."""
    slots = [("match_id", i, n, F.lit(r)) for i, n, r in OFFICIAL_SLOTS]
    d = unpivot_entities(raw, ["match_id", "official_id", "official_name", "official_role"],
                         slots, required=["official_id"])
    return d.groupBy("official_id", "official_role").agg(
        F.min("official_name").alias("official_name"),
        F.count_distinct("match_id").alias("matches"))


def daily_match_calendar(raw: DataFrame, dates: DataFrame) -> DataFrame:
    """Matches on every calendar day of the match-date range, idle days as 0."""
    per_day = (raw.select("match_id", iso_date("dates_1").alias("d"))
               .filter(F.col("d").isNotNull()).distinct()
               .groupBy("d").agg(F.count(F.lit(1)).alias("n")))
    return (dates.select("full_date", "date_key")
            .join(per_day, F.col("full_date") == F.col("d"), "left")
            .select("full_date", "date_key", F.coalesce("n", F.lit(0)).cast("long").alias("matches")))


def _roster_slots(value_of_slot) -> list[tuple]:
    return [value_of_slot(c) for c in ROSTER_NAME_COLUMNS]


def player_team_seasons(raw: DataFrame) -> DataFrame:
    """Teams each rostered player ID was named for, per competition season. A match repeats
    its rosters on every delivery, so distinct rosters are taken before they are unpivoted."""
    slots = [(F.col("match_id"), F.col("event_name"), F.col("season"), F.col(f"{c}_id"),
              F.col(c[:6])) for c in ROSTER_NAME_COLUMNS]
    rosters = raw.select("match_id", *SEASON, "team_1", "team_2", *ROSTER_ID_COLUMNS).distinct()
    d = unpivot_entities(rosters, ["match_id", "event_name", "season", "player_id", "team"], slots,
                         required=["player_id", "team"])
    g = d.groupBy("player_id", *SEASON).agg(
        F.array_sort(F.collect_set("team")).alias("teams"),
        F.count_distinct("match_id").alias("matches"))
    return g.select("player_id", *SEASON, "teams", F.size("teams").alias("team_count"), "matches")


def player_debuts(raw: DataFrame) -> DataFrame:
    """First and last appearance of every rostered player ID, from the distinct rosters."""
    slots = [(F.col("match_id"), iso_date("dates_1"), F.col(f"{c}_id")) for c in ROSTER_NAME_COLUMNS]
    rosters = raw.select("match_id", "dates_1", *ROSTER_ID_COLUMNS).distinct()
    d = unpivot_entities(rosters, ["match_id", "match_date", "player_id"], slots, required=["player_id"])
    dated = F.col("match_date").isNotNull()
    g = d.groupBy("player_id").agg(
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
        F.count_distinct("match_id").alias("matches"),
        F.min(F.when(dated, F.struct("match_date", "match_id"))).alias("first"))
    return g.select("player_id", "first_date", "last_date", "matches",
                    F.col("first.match_id").alias("first_match_id"))


def approx_distinct_batters(raw: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct batter names per competition season, by HyperLogLog++ sketches that
    merge across tasks instead of shuffling every name."""
    return raw.groupBy(*SEASON).agg(
        F.approx_count_distinct("batter", rsd=relative_error).cast("double").alias("distinct_batters"))


def approx_strike_rate_quantiles(batting: DataFrame, matches: DataFrame, events: DataFrame,
                                 min_balls: int = 10, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of match strike rates per competition
    season, for innings of at least ``min_balls`` balls, from mergeable quantile
    sketches."""
    b = batting.filter(F.col("balls_faced") >= min_balls).select("match_id", "strike_rate")
    b = b.join(matches.select("match_id", "event_id"), "match_id")
    b = b.join(events.select("event_id", *SEASON), "event_id")
    g = b.groupBy(*SEASON).agg(
        F.count(F.lit(1)).alias("innings"),
        F.percentile_approx("strike_rate", [0.5, 0.9], accuracy).alias("q"))
    return g.select(*SEASON, "innings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
