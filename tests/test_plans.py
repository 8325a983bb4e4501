"""Invariants of the star schema and the shape of its physical plans."""

from pyspark.sql import functions as F

from crease.plans.dimensions import dim_players
from crease.plans.facts import PLAYER_ROLES, name_index, with_players
from crease.plans.model import StarSchema
from crease.plans.quality import duplicate_delivery_report, match_attribute_conflicts, not_null_checks
from crease.plans.seasons import player_debuts, player_team_seasons
from crease.sources.feed import read_feed, stage_deliveries
from tests.worked_match import feed, worked_rows


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_keeps_every_row_and_batting_adds_up(spark, sf001):
    raw = read_feed(spark, sf001)
    s = StarSchema(raw)
    assert s.fact.count() == raw.count()
    split = match_attribute_conflicts(s.matches).select("match_id")
    fact_runs = (s.fact.filter(F.col("batter_id").isNotNull()).join(split, "match_id", "left_anti")
                 .agg(F.sum("runs_batter")).first()[0])
    batting_runs = s.batting.join(split, "match_id", "left_anti").agg(F.sum("total_runs")).first()[0]
    assert fact_runs == batting_runs


def test_core_plans_stay_in_the_jvm(spark, sf001):
    s = StarSchema(read_feed(spark, sf001))
    for df in [s.fact, s.fact_literal, s.batting, s.bowling, s.performance]:
        plan = physical(df)
        for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert node not in plan


def test_player_unpivot_reads_the_feed_once(spark, sf001):
    from crease.plans.dimensions import dim_players
    from crease.sources.feed import stage_deliveries
    plan = physical(dim_players(stage_deliveries(read_feed(spark, sf001))))
    assert plan.count("FileScan parquet") == 1


def test_scans_read_only_needed_columns(spark, sf001):
    from crease.plans.scorecards import innings_totals
    plan = physical(innings_totals(read_feed(spark, sf001)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "team_1_player_1" not in read_schema and "runs_total" in read_schema


def test_repeated_deliveries_are_compared_without_shuffling_whole_rows(spark):
    one, other = worked_rows()[0], worked_rows()[1]
    moved = dict(one, review_by=None, review_umpire="Reds")
    raw = feed(spark, [dict(one, review_by="Reds"), moved, moved, other, other])
    report = duplicate_delivery_report(raw)
    assert sorted((r.delivery_number, r.row_count, r.versions, r.conflicting) for r in report.collect()) == [
        (1, 3, 2, True), (2, 2, 1, False)]
    plan = physical(report)
    assert "Join" not in plan and not [line for line in plan.splitlines() if "Exchange" in line and "team_1_player_1" in line]


def test_rosters_are_made_distinct_before_they_are_unpivoted(spark):
    raw = feed(spark, worked_rows())
    for report in (player_debuts(raw), player_team_seasons(raw)):
        assert {r.player_id for r in report.collect()} == {"r1", "r2", "r3", "b1", "b2", "b3"}
        before = physical(report).split("Generate")[-1]
        assert "HashAggregate" in before


def test_few_names_are_looked_up_without_shuffling_the_fact(spark):
    stg = stage_deliveries(feed(spark, worked_rows() + worked_rows(match_id=None)))
    index = name_index(dim_players(stg))
    copied, joined = (with_players(stg, index, "player_id", most) for most in (100, 2))
    assert "SortMergeJoin" not in physical(copied) and "match_id" in physical(joined)
    columns = ["match_id", "batter", *(out for _, out in PLAYER_ROLES)]
    assert sorted(map(str, copied.select(columns).collect())) == sorted(map(str, joined.select(columns).collect()))
    assert {r.batter_id for r in copied.where("match_id = 1").collect()} == {"r1", "b1", "b2"}


def test_literal_fact_hashes_keys_before_rows_fan_out(spark):
    fact = StarSchema(feed(spark, worked_rows())).fact_literal
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert "md5" in plan and "md5" not in plan[:plan.rindex("Generate explode")]
    assert fact.where("innings = 1 AND delivery_in_over = 1").count() == 8


def test_unresolved_keys_are_counted_without_joining_deliveries(spark):
    s = StarSchema(feed(spark, worked_rows() + worked_rows(match_id=None, city=None, innings=3)))
    checks = not_null_checks(s.stg, s.players)
    assert {r.column_name: (r.null_rows, r.total_rows) for r in checks.collect()} == {
        "event_id": (0, 18), "match_date_key": (0, 18), "venue_id": (9, 18), "batting_team_id": (9, 18),
        "bowling_team_id": (9, 18), "batter_id": (9, 18), "bowler_id": (9, 18), "non_striker_id": (9, 18)}
    plan = checks._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Aggregate" in plan[plan.index("Join"):plan.rindex("Generate")]
