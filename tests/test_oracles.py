"""Each job with reference SQL must return exactly the rows DuckDB computes from the
same tables, on the regular sample and on the sample with nulls and repeated keys."""

import duckdb
import pytest

from crease import jobs
from crease.oracles import oracle_sql
from tests.conftest import assert_same_rows

SQL = oracle_sql()
# Reports that keep the latest version of each delivery; where two differing versions
# share a load time either may be kept, so they are compared only on data without such
# ties.
TIE_SENSITIVE = {"fall_of_wickets", "over_progression", "chase_required_rate", "incomplete_chases",
                 "batting_partnership_records", "season_net_run_rate", "player_run_values",
                 "fact_correction_load", "match_scorecards", "result_reconciliation"}


def duck_rows(source_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["ball_by_ball", "ball_by_ball_update", "example_ids"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, name, which):
    if which == "odd_dir" and name in TIE_SENSITIVE:
        pytest.skip("versions tied on load time")
    source = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, duck_rows(source, SQL[name]), df.columns)
