"""The live views must equal a batch computation over all rows, whatever the arrival
order, including when the stream stops and later resumes from its checkpoint."""

import duckdb
import pandas as pd
import pyarrow.parquet as pq

from crease import jobs
from crease.plans import forecasts
from crease.sources.feed import read_feed
from crease.streaming import live
from tests.conftest import assert_same_rows

FIRST_VERSIONS = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings, over_number, delivery_number
                                 ORDER BY loaded_at) AS rn
    FROM read_parquet('{src}/*.parquet')) WHERE rn = 1
"""
BATTING = """
  SELECT match_id, innings, batter, sum(runs_batter) AS runs, count(*) AS balls,
    count(*) FILTER (WHERE runs_batter = 4) AS fours, count(*) FILTER (WHERE runs_batter = 6) AS sixes
  FROM ({first}) GROUP BY ALL
"""
SCOREBOARD = """
  SELECT match_id, innings, sum(runs_total) AS runs, count(wicket_kind) AS wickets,
    count(*) FILTER (WHERE coalesce(extras_wides, 0) = 0 AND coalesce(extras_noballs, 0) = 0) AS legal_balls,
    max(loaded_at) AS last_loaded_at
  FROM ({first}) GROUP BY ALL
"""


def split_update(sf_dir, folder, parts):
    """Write the update batch as several files, last rows first, to arrive in pieces."""
    t = pq.read_table(f"{sf_dir}/ball_by_ball_update.parquet")
    t = t.take(list(range(t.num_rows - 1, -1, -1)))
    step = (t.num_rows + parts - 1) // parts
    return [(t.slice(i * step, step), f"{folder}/ball_by_ball_update_{i}.parquet") for i in range(parts)]


def run_view(spark, src, view, out, ckpt):
    stream = live.feed_stream(spark, str(src), "ball_by_ball_update_*")
    live.start_live_view(stream, view, str(out), str(ckpt)).awaitTermination()


def expected(src, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql.format(first=FIRST_VERSIONS.format(src=src)))
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def test_live_views_survive_restart(spark, sf001, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    pieces = split_update(sf001, src, 2)
    for view, sql in [("batting", BATTING), ("scoreboard", SCOREBOARD)]:
        out, ckpt = tmp_path / f"out_{view}", tmp_path / f"ckpt_{view}"
        pq.write_table(*pieces[0])
        run_view(spark, src, view, out, ckpt)          # first run sees half the rows
        pq.write_table(*pieces[1])
        run_view(spark, src, view, out, ckpt)          # resumed run sees the rest
        got = live.current_view(spark, str(out), view)
        assert_same_rows(got, expected(src, sql), got.columns)
        (src / "ball_by_ball_update_1.parquet").unlink()


def test_scoreboard_outside_utc_and_from_a_folder(spark, sf001, tmp_path):
    folder = tmp_path / "feed.parquet"
    folder.mkdir()
    for table, path in split_update(sf001, folder, 3):
        pq.write_table(table, path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        live.start_live_view(live.feed_stream(spark, str(tmp_path), "feed"), "scoreboard",
                             str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    got = live.current_view(spark, str(tmp_path / "out"), "scoreboard")
    assert_same_rows(got, expected(folder, SCOREBOARD), got.columns)


def test_late_rows_are_routed(spark, sf001, tmp_path):
    stream = live.feed_stream(spark, sf001, "ball_by_ball_update")
    late, on_time = tmp_path / "late", tmp_path / "on_time"
    for q in live.route_late_rows(stream, str(late), str(on_time), str(tmp_path / "ckpt")):
        q.awaitTermination()
    keys = ["match_id", "innings", "over_number", "delivery_number", "days_late"]
    want = duckdb.sql(f"""
        SELECT match_id, innings, over_number, delivery_number,
          date_diff('day', try_cast(dates_1 AS DATE), CAST(loaded_at AS DATE)) AS days_late
        FROM read_parquet('{sf001}/ball_by_ball_update.parquet')
        WHERE regexp_full_match(dates_1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')""").fetchall()
    want = sorted(r for r in want if r[-1] is not None and r[-1] > 2)
    got_late = spark.read.parquet(str(late))
    assert want and sorted(map(tuple, got_late.select(keys).collect())) == want
    total = spark.read.parquet(f"{sf001}/ball_by_ball_update.parquet").count()
    assert len(want) + spark.read.parquet(str(on_time)).count() == total


def chances(spark, src, score, out):
    stream = live.feed_stream(spark, str(src), "ball_by_ball_update_*")
    live.start_win_chances(stream, score, str(out / "chances"), str(out / "ckpt")).awaitTermination()
    return live.current_win_chances(spark, str(out / "chances"))


def test_live_chances_rank_chases_and_survive_restart(spark, sf001, tmp_path):
    model = forecasts.fit_stated_chances(read_feed(spark, sf001), str(tmp_path / "model"))
    src = tmp_path / "src"
    src.mkdir()
    pieces = split_update(sf001, src, 2)
    for piece in pieces:
        pq.write_table(*piece)
        got = chances(spark, src, lambda rows: forecasts.stated_chances(model, rows), tmp_path)
    whole = jobs.stream_live_win_chance(spark, sf001)
    assert_same_rows(got, [r.asDict() for r in whole.collect()])
    scored = whole.toPandas()
    won = duckdb.sql(f"""
        SELECT match_id, sum(runs_total) FILTER (innings = 2) > sum(runs_total) FILTER (innings = 1) AS won
        FROM ({FIRST_VERSIONS.format(src=src)}) WHERE match_result IS NULL AND method IS NULL
          AND match_id NOT IN (SELECT match_id FROM read_parquet('{sf001}/ball_by_ball.parquet'))
        GROUP BY ALL HAVING won IS NOT NULL""").df()
    both = scored.merge(won, on="match_id")
    ranks, hit = both["win_probability"].rank(), both["won"].astype(bool)
    n = hit.sum()
    assert scored["win_probability"].between(0, 1).all() and 0 < n < len(both)
    assert (ranks[hit].sum() - n * (n + 1) / 2) / (n * (len(both) - n)) >= 0.75


def test_first_version_of_each_ball_is_kept_whatever_arrives():
    columns = [*live.BALL, "loaded_at", "batter", "runs_batter"]
    rows = [(0, 1, 50, "A", 4), (0, 1, 40, "A", None), (0, 1, 40, "A", 6), (0, 2, 40, None, 1), (None, 2, 40, "B", 1), (None, 2, 45, "B", 2)]
    want = [[0, 1, 40, "A", 6], [0, 2, 40, None, 1], [None, 2, 40, "B", 1]]
    for given in (rows, rows[::-1]):
        for cut in range(len(rows)):
            stored = live.first_versions([], [pd.DataFrame(given[:cut], columns=columns)], columns[3:])
            got = live.first_versions(stored, [pd.DataFrame(given[cut:], columns=columns)], columns[3:])
            assert sorted(got, key=str) == sorted(want, key=str)
