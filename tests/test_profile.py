import datetime as dt

import pytest

from crease import jobs
from crease.operators.profile import profile_columns


def test_nulls_blanks_and_distinct_values(spark):
    rows = [(i % 7, f"v{i}", " " * (i % 3) if i % 2 else "x", None, i % 2 == 0, dt.datetime(2024, 1, 1 + i % 20)) for i in range(3000)]
    rows += [(None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "`a.b` int, many string, blank string, `no``ne` string, flag boolean, at timestamp")
    got = {r.column_name: tuple(r)[1:5] for r in profile_columns(df).collect()}
    assert got == {"a.b": (3001, 1, False, 0), "many": (3001, 1, False, 0), "blank": (3001, 1, False, 1500),
                   "no`ne": (3001, 3001, False, 0), "flag": (3001, 1, False, 0), "at": (3001, 1, False, 0)}
    distinct = {r.column_name: r.distinct_values for r in profile_columns(df).collect()}
    assert abs(distinct.pop("many") - 3000) <= 150
    assert distinct == {"a.b": 7, "blank": 4, "no`ne": 0, "flag": 2, "at": 20}


def test_empty_table(spark):
    got = profile_columns(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(r) for r in got] == [("a", 0, 0, True, 0, 0), ("b", 0, 0, True, 0, 0)]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_every_feed_column_is_profiled(spark, request, which):
    import duckdb

    source = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): r for r in jobs.feed_column_profile(spark, source).collect()}
    for table in ("ball_by_ball", "ball_by_ball_update"):
        found = duckdb.sql(f"FROM read_parquet('{source}/{table}.parquet')")
        columns = found.columns
        exact = found.aggregate(", ".join(f'count(*) - count("{c}"), count(DISTINCT "{c}")' for c in columns)).fetchall()[0]
        for i, c in enumerate(columns):
            row = got.pop((table, c))
            assert row.null_rows == exact[2 * i] and row.not_null == (exact[2 * i] == 0)
            assert abs(row.distinct_values - exact[2 * i + 1]) <= max(2, exact[2 * i + 1] / 20), c
    assert not got


def test_repeated_columns_are_sketched_once_per_combination(spark):
    rows = [(i, "home" if i % 2 else None, " ", i % 2) for i in range(40)]
    df = spark.createDataFrame(rows, "ball int, side string, note string, innings int")
    got = profile_columns(df, ["side", "note", "innings"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, profile_columns(df).collect()))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [side" in plan[plan.rindex("hll_sketch_agg"):]
    empty = profile_columns(df.limit(0), ["side", "note", "innings"]).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, True, 0, 0)}
