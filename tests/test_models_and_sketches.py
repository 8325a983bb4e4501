"""Jobs whose output is not fixed by SQL: checked against brute force, exact values or
held-out accuracy."""

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crease import jobs
from crease.oracles import oracle_sql

ROSTER_PAIRS = """
  SELECT DISTINCT player_id, player_name FROM (
    SELECT unnest([{ids}]) AS player_id, unnest([{names}]) AS player_name
    FROM read_parquet('{src}/ball_by_ball.parquet'))
  WHERE player_id IS NOT NULL AND player_name IS NOT NULL
"""


def _slots():
    cols = [f"team_{t}_player_{s}" for t in (1, 2) for s in range(1, 13)] + ["player_of_match"]
    ids = [c + "_id" if c != "player_of_match" else "player_of_match_id" for c in cols]
    return ", ".join(ids), ", ".join(cols)


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, name in pairs:
        a, b = find(("id", pid)), find(("name", name))
        if a != b:
            parent[a] = b
    groups = {}
    for pid, name in pairs:
        groups.setdefault(find(("id", pid)), (set(), set()))
        groups[find(("id", pid))][0].add(pid)
        groups[find(("id", pid))][1].add(name)
    out = {}
    for ids, names in groups.values():
        for pid in ids:
            out[pid] = (min(ids), len(ids), tuple(sorted(names)))
    return out


def test_identity_components_match_union_find(spark, odd_dir):
    ids, names = _slots()
    pairs = duckdb.sql(ROSTER_PAIRS.format(ids=ids, names=names, src=odd_dir)).fetchall()
    want = union_find_components(pairs)
    got = {r.player_id: (r.component_id, r.component_ids, tuple(r.names))
           for r in jobs.player_identity_components(spark, odd_dir).collect()}
    assert got == want


def test_approx_distinct_batters_within_five_percent(spark, sf001):
    exact = dict(((r[0], r[1]), r[2]) for r in duckdb.sql(
        f"SELECT event_name, season, count(DISTINCT batter) FROM read_parquet('{sf001}/ball_by_ball.parquet') GROUP BY ALL"
    ).fetchall())
    got = {(r.event_name, r.season): r.distinct_batters for r in jobs.approx_distinct_batters(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_quantiles_within_two_percent(spark, sf001):
    sql = oracle_sql()
    con = duckdb.connect()
    for t in ["ball_by_ball", "ball_by_ball_update", "example_ids"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    rows = con.execute(f"""
        SELECT e.event_name, e.season, b.strike_rate FROM ({sql['batting_by_match']}) b
        JOIN ({sql['dim_matches']}) m ON m.match_id = b.match_id
        JOIN ({sql['dim_events']}) e ON e.event_id = m.event_id WHERE b.balls_faced >= 10""").df()
    got = {(r.event_name, r.season): r for r in jobs.approx_strike_rate_quantiles(spark, sf001).collect()}
    for (event, season), g in rows.groupby(["event_name", "season"], dropna=False):
        v = np.sort(g["strike_rate"].to_numpy())
        n = len(v)
        r = got[(event, season)]
        assert r.innings == n
        for q, value in [(0.5, r.p50), (0.9, r.p90)]:
            exact = v[int(np.ceil(q * n)) - 1]
            assert abs(value - exact) <= 0.02 * abs(exact) + 1e-9


def _auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_chase_model_held_out_accuracy(spark, request, which):
    sf001 = request.getfixturevalue(which)
    from crease.plans import forecasts
    from crease.sources.feed import read_feed
    raw = read_feed(spark, sf001)
    labels = (forecasts.chase_features(raw).filter("is_test")
              .select("match_id", "over_number", "delivery_number", "label"))
    scored = jobs.chase_win_model(spark, sf001).join(labels, ["match_id", "over_number", "delivery_number"])
    pdf = scored.toPandas()
    assert pdf["win_probability"].between(0, 1).all()
    assert _auc(pdf["win_probability"].to_numpy(), pdf["label"].to_numpy()) >= 0.75
    assert abs(pdf["win_probability"].mean() - pdf["label"].mean()) <= 0.05


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_first_innings_model_beats_the_mean(spark, request, which):
    sf001 = request.getfixturevalue(which)
    from crease.plans import forecasts
    from crease.sources.feed import read_feed
    feats = forecasts.first_innings_features(read_feed(spark, sf001))
    mean = feats.filter("not is_test").agg(F.avg("label")).first()[0]
    pdf = jobs.first_innings_total_model(spark, sf001).join(feats.filter("is_test"), "match_id").toPandas()
    mae = (pdf["predicted_total"] - pdf["label"]).abs().mean()
    baseline = (mean - pdf["label"]).abs().mean()
    assert mae <= 0.8 * baseline


def test_two_way_effects_match_the_normal_equations(spark):
    from crease.operators.effects import two_way_effects

    rng = np.random.default_rng(5)
    # One bowler has most observations, another a single pair; "b0" and "w0" meet nobody else.
    rows = [(f"b{i}", f"w{j}", int(rng.integers(1, 9)) * (5000 if j == 1 else 1), float(rng.normal(0, 30)))
            for i in range(1, 12) for j in range(1, 9) if rng.random() < 0.6] + [("b0", "w0", 40, 25.0), ("b1", "w99", 1, -3.0)]
    names = sorted({r[0] for r in rows}) + sorted({r[1] for r in rows})
    place = {name: i for i, name in enumerate(names)}
    matrix, sums = 100.0 * np.eye(len(names)), np.zeros(len(names))
    for left, right, n, excess in rows:
        for own, other in ((place[left], place[right]), (place[right], place[left])):
            matrix[own, own] += n
            matrix[own, other] += n
            sums[own] += excess
    exact = dict(zip(names, np.linalg.solve(matrix, sums)))
    pairs = spark.createDataFrame(rows, "bat string, bowl string, n long, excess double")
    got = {r[0]: r[1] for side in two_way_effects(pairs, "bat", "bowl", 100.0) for r in side.collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[k] - exact[k]) for k in exact) < 0.0001
    assert [side.count() for side in two_way_effects(pairs.limit(0), "bat", "bowl", 100.0)] == [0, 0]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_adjusted_ratings_balance(spark, request, which):
    """At the minimum, each side's effects add up to the same total."""
    rows = jobs.opposition_adjusted_ratings(spark, request.getfixturevalue(which)).toPandas()
    assert rows["player_id"].is_unique and rows["balls_faced"].sum() == rows["balls_bowled"].sum() > 0
    for balls, rating in (("balls_faced", "batting_rating"), ("balls_bowled", "bowling_rating")):
        assert (rows[rating].isna() == (rows[balls] == 0)).all()
        assert rows[rating].dropna().between(0, 4).all()


def test_later_matches_never_change_an_earlier_rating(spark, sf001):
    from crease.plans.forecasts import team_strength_ratings
    from crease.sources.feed import read_feed

    feed = read_feed(spark, sf001)
    whole = {(r.team, r.match_date): r for r in team_strength_ratings(feed).collect()}
    early = {(r.team, r.match_date): r for r in team_strength_ratings(feed.where("dates_1 < '2018-01-01'")).collect()}
    assert 0 < len(early) < len(whole)
    for key, row in early.items():
        assert row[2:4] == whole[key][2:4] and abs(row.rating - whole[key].rating) < 1e-6


def test_wins_over_strong_teams_count_for_more(spark):
    from crease.plans.forecasts import team_strength_ratings

    # Made-up results: A beats B all year, then C beats A and D beats B.
    rows = [(i, f"2020-01-{i:02d}", "A", "B", "A") for i in range(1, 13)]
    rows += [(20, "2020-02-01", "C", "A", "C"), (21, "2020-02-01", "D", "B", "D"), (22, "2020-02-02", "C", "D", None)]
    feed = spark.createDataFrame(rows * 2, "match_id long, dates_1 string, team_1 string, team_2 string, winner string")
    last = {r.team: r for r in team_strength_ratings(feed).orderBy("match_date").collect()}
    assert last["A"].rating > 0 > last["B"].rating
    assert last["C"].rating > last["D"].rating
    assert (last["A"].matches, last["A"].wins) == (13, 12)


def test_regular_innings_mart_has_one_row_per_player_match_team(spark, sf001):
    df = jobs.player_match_performance_regular(spark, sf001)
    assert df.filter("team_id is null").count() == 0
    dup = df.groupBy("match_id", "player_id", "team_id").count().filter("count > 1")
    # Only matches whose attributes split can repeat a player.
    split = jobs.match_attribute_conflicts(spark, sf001).select("match_id")
    assert dup.join(split, "match_id", "left_anti").count() == 0


def test_chases_are_not_shuffled_again_at_every_step(spark, sf001, capsys):
    """All steps stay within a match, so only reading its deliveries deals rows out: for the
    totals of the match, those of each over, and the single balls."""
    jobs.chase_required_rate(spark, sf001).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
