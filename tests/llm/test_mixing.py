import numpy as np
import pytest

from crease.llm.mixing import mix_sources, mixture_report, shard_quota, source_targets


def test_targets_follow_weights_and_stop_at_the_cap():
    assert source_targets({"b": 50, "a": 50}, (1, 3), 3) == {"a": 25, "b": 75}
    got = source_targets({"a": 100, "b": 100, None: 10}, (1, 2, 3), 3)
    assert got[None] == 30 and got["b"] == pytest.approx(120) and got["a"] == pytest.approx(60)
    assert source_targets({}, (1,), 3) == {} and source_targets({"a": 0}, (1,), 3) == {"a": 0}


def test_shard_quotas_partition_all_draws():
    draws = np.array([1000, 3, 0, 57])
    at = np.zeros(4, int)
    for shard in range(7):
        first, n = shard_quota(draws, 7, shard, 1)
        assert (first == at).all() and abs(n.sum() - 1060 / 7) < 2
        at += n
    assert (at == draws).all()


def corpus(spark):
    rows = [(i, None if i % 50 == 0 else "w " * (i % 23 + 1), [None, "a", "b", "b", "b", "é"][i % 6], i) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix_meets_targets_and_repeats_agree(spark):
    docs = corpus(spark)
    report = [r.asDict() for r in mixture_report(docs, shard_words=4000).collect()]
    assert len(report) == 3000
    by_source = {}
    for r in report:
        assert r["taken"] % max(r["size"], 1) == 0 and r["taken"] <= 3 * r["size"]
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    assert len(by_source) == 4
    for (_, target), taken in by_source.items():
        assert abs(sum(taken) - target) <= 5
    mixed = mix_sources(docs, shard_words=4000)
    assert mixed.columns == docs.columns
    rows = [r.doc_id for r in mixed.where("text is not null").collect()]
    counts = {r["doc_id"]: r["taken"] // r["size"] for r in report if r["size"]}
    assert all(rows.count(i) == counts[i] for i in range(1, 3000, 97) if i % 50)
    assert rows == [r.doc_id for r in mix_sources(docs, shard_words=4000).where("text is not null").collect()]


def test_empty_table(spark):
    assert mix_sources(corpus(spark).limit(0)).count() == 0
    assert mixture_report(corpus(spark).limit(0)).count() == 0
