"""Hand-worked values of one small match, and its edge cases."""

from pyspark.sql import functions as F

from crease.plans.model import StarSchema
from tests.worked_match import feed, worked_rows


def schema(spark, rows=None):
    return StarSchema(feed(spark, rows or worked_rows()))


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_batting_figures(spark):
    b = by(schema(spark).batting, "batter_name")
    assert set(b) == {"Ana", "Di", "Ed"}  # Bo never faced a ball
    assert (b["Ana"]["total_runs"], b["Ana"]["balls_faced"], b["Ana"]["fours"], b["Ana"]["sixes"],
            b["Ana"]["is_out"], b["Ana"]["strike_rate"]) == (10, 7, 1, 1, 1, 142.86)
    assert (b["Di"]["total_runs"], b["Di"]["balls_faced"], b["Di"]["is_out"], b["Di"]["strike_rate"]) == (1, 1, 0, 100.0)
    assert (b["Ed"]["total_runs"], b["Ed"]["is_out"], b["Ed"]["strike_rate"]) == (0, 1, 0.0)
    assert not any(r["scored_hundred"] or r["scored_fifty"] for r in b.values())


def test_bowling_figures(spark):
    w = by(schema(spark).bowling, "bowler_name")
    di, cy = w["Di"], w["Cy"]
    assert (di["balls_bowled"], di["overs_bowled_decimal"], di["runs_conceded"], di["wickets_taken"],
            di["dot_balls"], di["fours_conceded"], di["sixes_conceded"], di["wides"], di["noballs"],
            di["economy_rate"], di["bowling_average"], di["bowling_strike_rate"]) == \
        (7, 1.1, 15, 1, 3, 2, 1, 1, None, 12.86, 15.0, 7.0)
    assert (cy["balls_bowled"], cy["overs_bowled_decimal"], cy["runs_conceded"], cy["wickets_taken"],
            cy["dot_balls"], cy["wides"], cy["noballs"], cy["economy_rate"], cy["bowling_average"]) == \
        (2, 0.2, 2, 0, 1, None, 1, 6.0, None)


def test_dimensions(spark):
    s = schema(spark)
    d = s.dates.collect()
    assert len(d) == 1
    assert (d[0].date_key, d[0].day_name, d[0].day_of_week_number, d[0].day_of_year,
            d[0].week_of_year, d[0].quarter_of_year, d[0].month_name) == (20240331, "Sunday", 0, 91, 13, 1, "March")
    teams = by(s.teams, "team_name")
    assert teams["Reds"]["team_id"] == "c553f14152be97dd6a4fcc062e4c4acf"
    assert s.players.count() == 11
    assert s.players.filter(F.col("player_name") == "Flo").count() == 1


def test_fact_keys_and_literal_fanout(spark):
    s = schema(spark)
    fact = s.fact.orderBy("innings", "delivery_in_over").collect()
    assert len(fact) == 9
    assert fact[0].delivery_key == "f5b03492dcd4eff356efd39fae5423c3"
    assert fact[0].batter_id == "r1" and fact[5].wicket_fielder2_id == "b3"
    lit = s.fact_literal
    assert lit.count() == 128
    per_ball = [r["count"] for r in lit.groupBy("innings", "delivery_in_over").count()
                .orderBy("innings", "delivery_in_over").collect()]
    assert per_ball == [8, 8, 8, 8, 8, 32, 32, 8, 16]


def test_performance_rows(spark):
    perf = by(schema(spark).performance, "player_name")
    assert set(perf) == {"Ana", "Cy", "Di", "Ed"}
    assert perf["Ana"]["is_winning_team_player"] is True
    assert perf["Di"]["is_winning_team_player"] is False
    assert perf["Di"]["total_runs"] == 1 and perf["Di"]["balls_bowled"] == 7
    assert perf["Cy"]["total_runs"] is None and perf["Cy"]["team_name"] == "Reds"
    assert perf["Ana"]["opponent_team_name"] == "Blues"


def test_edge_cases(spark):
    # A ground without a city has no venue row; the deliveries keep a NULL venue key.
    s = schema(spark, worked_rows(city=None))
    assert s.venues.count() == 0 and s.fact.filter("venue_id is null").count() == 9
    # An unparseable date empties the calendar and leaves NULL date keys.
    s = schema(spark, worked_rows(dates_1="n/a"))
    assert s.dates.count() == 0 and s.fact.filter("match_date_key is null").count() == 9
    # Overs are six balls whatever the feed says.
    s = schema(spark, worked_rows(balls_per_over=5))
    assert by(s.bowling, "bowler_name")["Di"]["overs_bowled_decimal"] == 1.1
    # No winner: the winning flag is unknown.
    s = schema(spark, worked_rows(winner=None))
    assert all(r.is_winning_team_player is None for r in s.performance.collect())


def test_split_match_doubles_totals(spark):
    rows = worked_rows()
    rows[0] = dict(rows[0], match_number=2)
    s = schema(spark, rows)
    assert s.matches.count() == 2
    assert by(s.batting, "batter_name")["Ana"]["total_runs"] == 20


def test_empty_feed_keeps_schemas(spark):
    s = StarSchema(feed(spark, []))
    for name in ["dates", "events", "venues", "teams", "players", "officials", "matches",
                 "fact", "batting", "bowling", "performance"]:
        df = getattr(s, name)
        assert df.count() == 0 and len(df.columns) > 0
    assert len(s.performance.columns) == 42 and len(s.fact.columns) == 36
