"""Scorecards: innings totals, match results, partnerships and ball-by-ball
progressions of single matches.

Reports that follow an innings ball by ball first keep one version of each delivery
(the feed re-sends and corrects rows), then build running totals in two levels, per over and within an over, so
no window holds a whole innings, let alone a season. Deliveries are dealt out by match for
that, once: all steps after it group and join within matches, so none shuffles them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import is_bowler_wicket, is_legal_ball, team_of_batter
from crease.functions.numbers import overs_notation, ratio_half_up
from crease.operators.running import running_totals
from crease.operators.versions import one_version_per_key

DELIVERY_KEY = ["match_id", "innings", "over_number", "delivery_number"]
# Legal deliveries in a full twenty-over innings.
INNINGS_BALLS = 120


def latest_deliveries(raw: DataFrame, cols: list[str]) -> DataFrame:
    """One row per delivery key, the latest loaded version, with ``cols``. The rows of a match
    are in one partition."""
    keep = [c for c in dict.fromkeys(DELIVERY_KEY + cols + ["loaded_at"])]
    return one_version_per_key(raw.select(*keep).repartition("match_id"), DELIVERY_KEY, "loaded_at", latest=True)


def _has_wicket() -> F.Column:
    return F.col("wicket_kind").isNotNull()


def innings_totals(raw: DataFrame) -> DataFrame:
    """Runs, extras, wickets, legal balls, overs and run rate per match and innings,
    over the rows as given."""
    g = raw.groupBy("match_id", "innings").agg(
        F.sum("runs_total").alias("runs"),
        F.sum("runs_extras").alias("extras"),
        F.count_if(_has_wicket()).alias("wickets"),
        F.count_if(is_legal_ball()).alias("legal_balls"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return g.select("match_id", "innings", "runs", "extras", "wickets", "legal_balls",
                    overs_notation("legal_balls").alias("overs"), "deliveries",
                    ratio_half_up("runs", "legal_balls", scale=6).alias("run_rate"))


def match_summary(raw: DataFrame) -> DataFrame:
    """One line per match: sides, first two innings' runs and wickets, result."""
    inn = F.col("innings")

    def innings_sum(i):
        return F.sum(F.when(inn == i, F.col("runs_total")))

    def innings_wickets(i):
        return F.when(F.count_if(inn == i) > 0, F.count_if((inn == i) & _has_wicket()))

    return raw.groupBy("match_id").agg(
        F.min("team_1").alias("team_1"), F.min("team_2").alias("team_2"),
        innings_sum(1).alias("inn1_runs"), innings_wickets(1).alias("inn1_wickets"),
        innings_sum(2).alias("inn2_runs"), innings_wickets(2).alias("inn2_wickets"),
        F.min("winner").alias("winner"), F.min("match_result").alias("match_result"),
        F.max(inn > 2).alias("super_over"),
    )


def super_over_summary(raw: DataFrame) -> DataFrame:
    """Runs, wickets, deliveries and batters of each super-over innings."""
    return (raw.filter(F.col("innings") > 2).groupBy("match_id", "innings").agg(
        F.sum("runs_total").alias("runs"),
        F.count_if(_has_wicket()).alias("wickets"),
        F.count(F.lit(1)).alias("deliveries"),
        F.array_sort(F.collect_set("batter")).alias("batters")))


def partnerships(raw: DataFrame) -> DataFrame:
    """Runs and balls of each unordered batting pair per match and innings."""
    a = F.least("batter", "non_striker")
    b = F.greatest("batter", "non_striker")
    return (raw.groupBy("match_id", "innings", a.alias("player_a"), b.alias("player_b")).agg(
        F.sum("runs_total").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.max(_has_wicket()).alias("ended_by_wicket")))


def fall_of_wickets(raw: DataFrame) -> DataFrame:
    """Team score and wicket number at each dismissal."""
    d = latest_deliveries(raw, ["runs_total", "wicket_kind", "wicket_player_out"])
    d = running_totals(d, ["match_id", "innings"], "over_number", "delivery_number",
                       {"wicket_number": _has_wicket(), "score": F.col("runs_total")})
    return d.filter(_has_wicket()).select(
        "match_id", "innings", "over_number", "delivery_number",
        F.col("wicket_player_out").alias("player_out"), "wicket_number", "score")


def partnership_records(raw: DataFrame) -> DataFrame:
    """The highest partnership for each wicket in every competition season, all of them
    where several share the most runs. A partnership is what an innings scores between two
    dismissals, the ball of the second included, and is named after its last pair."""
    d = latest_deliveries(raw.filter(F.col("innings").isin(1, 2)),
                          ["runs_total", "wicket_kind", "batter", "non_striker"])
    d = running_totals(d, ["match_id", "innings"], "over_number", "delivery_number",
                       {"fallen": _has_wicket()}, inclusive=False)
    last = F.max_by(F.struct("batter", "non_striker"), F.struct("over_number", "delivery_number"))
    stands = d.groupBy("match_id", "innings", (F.col("fallen") + 1).alias("wicket_number")).agg(
        F.sum("runs_total").alias("runs"), F.count(F.lit(1)).alias("balls"),
        (F.count_if(_has_wicket()) == 0).alias("unbroken"), last.alias("pair"))
    seasons = raw.groupBy("match_id").agg(F.min("event_name").alias("event_name"), F.min("season").alias("season"))
    best = Window.partitionBy("event_name", "season", "wicket_number").orderBy(F.desc("runs"))
    return (stands.join(seasons, "match_id").withColumn("place", F.rank().over(best)).filter("place = 1")
            .select("event_name", "season", "wicket_number", "match_id", "innings",
                    F.least("pair.batter", "pair.non_striker").alias("player_a"),
                    F.greatest("pair.batter", "pair.non_striker").alias("player_b"), "runs", "balls", "unbroken"))


def over_progression(raw: DataFrame) -> DataFrame:
    """Runs and wickets per over with running totals."""
    d = latest_deliveries(raw, ["runs_total", "wicket_kind", "extras_wides", "extras_noballs"])
    per_over = d.groupBy("match_id", "innings", "over_number").agg(
        F.sum("runs_total").alias("runs"),
        F.count_if(_has_wicket()).alias("wickets"),
        F.count_if(is_legal_ball()).alias("legal_balls"))
    upto = (Window.partitionBy("match_id", "innings").orderBy("over_number")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_over.select(
        "match_id", "innings", "over_number", "runs", "wickets",
        F.sum("runs").over(upto).alias("total_runs"),
        F.sum("wickets").over(upto).alias("total_wickets"),
        "legal_balls")


CHASE_COLUMNS = ["runs_total", "wicket_kind", "extras_wides", "extras_noballs"]


def chase_states(d: DataFrame, **about: F.Column) -> DataFrame:
    """State of the chase before every innings-2 delivery of ``d``, the latest deliveries with
    at least CHASE_COLUMNS: target, runs needed, legal balls left and wickets lost, plus the
    innings' final runs. Matches without both innings are left out. ``about`` names further
    aggregates over all deliveries of a match.

    (match_id, over_number, delivery_number, target, runs_needed, balls_left,
    wickets_lost, runs_total, chase_runs, about)"""
    inn, runs = F.col("innings"), F.col("runs_total")
    totals = d.groupBy("match_id").agg(
        (F.sum(F.when(inn == 1, runs)) + 1).alias("target"), F.count_if(inn == 1).alias("first_balls"),
        F.sum(F.when(inn == 2, runs)).alias("chase_runs"), *[value.alias(name) for name, value in about.items()])
    chase = running_totals(d.filter(inn == 2), ["match_id", "innings"], "over_number", "delivery_number",
                           {"runs_before": runs, "legal_before": is_legal_ball(),
                            "wickets_lost": _has_wicket()}, inclusive=False)
    return chase.join(totals.filter("first_balls > 0"), "match_id").select(
        "match_id", "over_number", "delivery_number", "target",
        (F.col("target") - F.col("runs_before")).alias("runs_needed"),
        (F.lit(INNINGS_BALLS) - F.col("legal_before")).alias("balls_left"),
        "wickets_lost", "runs_total", "chase_runs", *about)


def chase_required_rate(raw: DataFrame) -> DataFrame:
    """Runs needed, legal balls left and required rate before each chase delivery."""
    s = chase_states(latest_deliveries(raw, CHASE_COLUMNS))
    return s.select(
        "match_id", "over_number", "delivery_number", "target", "runs_needed", "balls_left",
        F.when(F.col("balls_left") > 0, ratio_half_up("runs_needed", "balls_left", scale=6))
        .alias("required_rate"))


def match_scorecards(raw: DataFrame) -> DataFrame:
    """The full scorecard of every innings: the side batting, its total, and lists of batters
    and bowlers in order of appearance.

    Each delivery adds a line for everyone it concerns, for the innings and for the team that
    lists its batter. Lines are added up per name before an innings is put together, so a task
    holds a few dozen lines per innings however many deliveries it has. The side batting is
    NULL if as many deliveries speak for one team as for the other. Names are taken without
    surrounding blanks; missing names get no line."""
    names = ["batter", "non_striker", "bowler", "wicket_player_out", "wicket_fielder_1", "wicket_fielder_2"]
    rows = raw.withColumns({"team": team_of_batter(clean=F.trim), **{c: F.trim(c) for c in names}})
    d = latest_deliveries(rows, [*names, "team", "wicket_kind", "runs_batter", "runs_extras", "runs_total"])

    def line(part: str, name: F.Column, place: int, own: bool = True) -> F.Column:
        return F.struct(F.lit(part).alias("part"), name.alias("name"), F.lit(place).alias("place"), F.lit(own).alias("own"))

    lines = d.withColumn("line", F.explode(F.array(
        line("innings", F.lit(""), 0), line("team", F.col("team"), 0), line("bowl", F.col("bowler"), 0),
        line("bat", F.col("batter"), 0), line("bat", F.col("non_striker"), 1, False),
        line("bat", F.col("wicket_player_out"), 2, False)))).filter(F.col("line.name").isNotNull())
    own, off_bat = F.col("line.own"), F.col("runs_batter")
    out = F.struct(F.col("wicket_kind").alias("how_out"), "bowler", F.col("wicket_fielder_1").alias("fielder_1"),
                   F.col("wicket_fielder_2").alias("fielder_2"))
    ball = F.struct("over_number", "delivery_number")
    g = lines.groupBy("match_id", "innings", "line.part", "line.name").agg(
        F.min(F.struct("over_number", "delivery_number", "line.place")).alias("first"),
        F.count_if(own).alias("balls"),
        F.sum("runs_total").alias("total"), F.sum("runs_extras").alias("extras"),
        F.count("wicket_kind").alias("wickets"), F.count_if(is_bowler_wicket()).alias("taken"),
        F.coalesce(F.sum(F.when(own, off_bat)), F.lit(0)).alias("runs"),
        F.count_if(own & (off_bat == 4)).alias("fours"), F.count_if(own & (off_bat == 6)).alias("sixes"),
        F.max_by(out, F.when(F.col("wicket_player_out") == F.col("line.name"), ball)).alias("out"))

    def listed(part: str, *columns) -> F.Column:
        return F.array_sort(F.collect_list(F.when(F.col("part") == part, F.struct(*columns))))

    def of_innings(column: str) -> F.Column:
        return F.max(F.when(F.col("part") == "innings", F.col(column))).alias(column)

    cards = g.groupBy("match_id", "innings").agg(
        listed("team", (-F.col("balls")).alias("votes"), "name").alias("teams"),
        of_innings("total"), of_innings("wickets"), of_innings("extras"),
        listed("bat", "first", F.struct("name", "runs", "balls", "fours", "sixes", "out.*").alias("card")).alias("bat"),
        listed("bowl", "first", F.struct("name", "balls", F.col("total").alias("runs"),
                                         F.col("taken").alias("wickets")).alias("card")).alias("bowl"))
    leader, other = F.get("teams", F.lit(0)), F.get("teams", F.lit(1))
    return cards.select(
        "match_id", "innings", F.when(~leader["votes"].eqNullSafe(other["votes"]), leader["name"]).alias("batting_team"),
        F.col("total").alias("runs"), "wickets", "extras", F.col("bat.card").alias("batting"), F.col("bowl.card").alias("bowling"))
