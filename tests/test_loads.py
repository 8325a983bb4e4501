"""Insert-only loads: stored rows never change, and a load stopped while writing and
started again ends exactly like one uninterrupted load."""

import time
from collections import Counter

from pyspark import InheritableThread

from crease import jobs
from crease.plans import loads
from crease.plans.model import StarSchema
from crease.sources.feed import read_feed
from crease.sources.store import TableStore
from tests.worked_match import feed, worked_rows


def _feeds(spark, source):
    first = read_feed(spark, source)
    both = first.unionByName(read_feed(spark, source, "ball_by_ball_update"))
    return first, both


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_second_run_keeps_first_run_rows(spark, sf001):
    first, both = _feeds(spark, sf001)
    store = TableStore.fresh(spark, label="test-load")
    run1 = _rows(loads.load_fact(store, first))
    run2 = _rows(loads.load_fact(store, both))
    assert not (run1 - run2)
    run3 = _rows(loads.load_fact(store, both))
    assert run3 == run2


def test_stopped_load_restarts_to_the_same_table(spark, sf001):
    first, both = _feeds(spark, sf001)
    uninterrupted = TableStore.fresh(spark, label="test-load")
    loads.load_fact(uninterrupted, first)
    want = _rows(loads.load_fact(uninterrupted, both))

    store = TableStore.fresh(spark, label="test-load")
    run1 = _rows(loads.load_fact(store, first))
    group = f"stopped-load-{time.time_ns()}"
    failure = []

    def second_run():
        spark.sparkContext.setJobGroup(group, "load to be stopped", interruptOnCancel=True)
        try:
            loads.load_fact(store, both)
        except Exception as e:
            failure.append(e)

    worker = InheritableThread(target=second_run)
    worker.start()
    # Stop the load once it has started writing its pending folder.
    deadline = time.time() + 120
    while time.time() < deadline and worker.is_alive():
        if store.fs.list_dirs(f"{store.path('fct_deliveries')}/_pending"):
            break
        time.sleep(0.05)
    spark.sparkContext.cancelJobGroup(group)
    worker.join(300)
    assert not worker.is_alive()
    # Whether the stop landed before or after the publish, readers see run 1 alone or
    # run 1 plus the whole second batch, never part of it.
    seen = _rows(store.read("fct_deliveries"))
    assert seen in (run1, want)
    got = _rows(loads.load_fact(store, both))
    assert got == want


def test_second_build_adds_to_the_same_store(spark, sf001):
    store = TableStore.fresh(spark)
    counts = {r.table_name: (r.first_rows, r.second_rows) for r in jobs.repeat_build(spark, sf001, store).collect()}
    assert len(counts) == 8 and all(0 < a <= b for a, b in counts.values())
    assert counts["fct_deliveries"][0] == spark.read.parquet(f"{sf001}/ball_by_ball.parquet").count()
    assert counts["fct_deliveries"][1] == jobs.incremental_fact_load(spark, sf001).count()
    again = {r.table_name: r.row_count for r in jobs.full_build(spark, sf001, store).collect()}
    assert again["fct_deliveries"] == counts["fct_deliveries"][1] and again["dim_events"] == counts["dim_events"][1]


def test_unseen_deliveries_are_found_by_their_keys_alone(spark):
    first = feed(spark, worked_rows())
    store = TableStore.fresh(spark)
    loads.load_fact(store, first)
    new = worked_rows(match_id=2) + worked_rows(match_id=None)
    schema = loads.unseen_deliveries(store, StarSchema(first.unionByName(feed(spark, new + new))))
    assert Counter(r.match_id for r in schema.fact_source.collect()) == {2: 18, None: 18}
    assert "md5" not in schema.fact_source._jdf.queryExecution().optimizedPlan().toString()
    loads.load_fact(store, first.unionByName(feed(spark, new + new)))
    assert loads.load_fact(store, first.unionByName(feed(spark, new))).count() == 45


def test_whole_rows_of_loaded_matches_are_not_shuffled(spark):
    first = feed(spark, worked_rows())
    store = TableStore.fresh(spark)
    loads.load_fact(store, first)
    far = [dict(r, delivery_number=r["delivery_number"] + 64) for r in worked_rows()]
    source = first.unionByName(feed(spark, far + worked_rows(over_number=1) + worked_rows(match_id=2)))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unseen = loads.unseen_deliveries(store, StarSchema(source)).fact_source
        plan = unseen._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan.split("Exchange hashpartitioning")[1]
    assert Counter((r.match_id, r.over_in_innings, r.delivery_in_over > 64) for r in unseen.collect()) == {
        (1, 0, True): 9, (1, 1, False): 9, (2, 0, False): 9}
