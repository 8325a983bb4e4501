import math
import pickle
import random

import numpy as np

from crease.llm.hard_negatives import _pack, _sound, _visits, hard_negatives, scores_along_tree

COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def brute_force(rows, every):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor in whole:
        if anchor % every:
            continue
        vector, label = whole[anchor]
        order = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, i, _ in [o for o in order if o[2] == label][:5]:
            inside = [(s, j) for s, j, other in order if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            found += [(anchor, i, rank, j, -positive, -s) for rank, (s, j) in enumerate(inside[:3], 1)]
    return sorted(found)


def test_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(7)
    centres = [[rng.choice([-1.5, -0.25, 0.0, 0.5, 0.75]) for _ in range(10)] for _ in range(12)]
    rows = [(i, [x + rng.choice([0, 0, 0.125, -0.125]) for x in rng.choice(centres)], rng.choice("aabc")) for i in range(400)]
    rows += [(i + 400, v, "c") for i, v, _ in rows[:40]]
    rows += [(900, None, "a"), (905, [1.0], None), (910, [1.0, None], "a"), (915, [math.nan], "b"), (920, [], "a"), (925, [4.0], "b")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, v array<float>, kind string, rank int")
    got = hard_negatives(df, df.where("id % 5 = 0"), "id", "v", "kind", shard_rows=90, anchor_rows=30).collect()
    want = brute_force(rows, 5)
    assert len(want) > 500
    assert sorted(tuple(r[c] for c in COLUMNS) for r in got) == want


def test_no_rows_and_repeated_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 0), (1, [1.0], 0), (2, [1.0], 0), (3, [0.75], 1)], "id long, v array<double>, kind int")
    got = hard_negatives(df, df.where("id = 1"), "id", "v", "kind").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 65536, 49152)]
    assert hard_negatives(df.limit(0), df.limit(0), "id", "v", "kind").count() == 0


def test_close_anchors_share_their_scores():
    rng = np.random.default_rng(2)
    rows = rng.integers(-200, 200, (500, 16))
    anchors = np.repeat(rng.integers(-200, 200, (4, 16)), 10, axis=0) + rng.integers(0, 2, (40, 16))
    scored = 0
    for anchor, picked, score in scores_along_tree(rows, anchors, lambda a, low, high: high >= np.partition(low, -5)[-5]):
        exact = rows @ anchors[anchor]
        assert (score == exact[picked]).all() and set(np.argsort(-exact)[:5]) <= set(picked)
        scored += len(picked)
    assert scored < 40 * 500 / 2


def test_vectors_are_packed_small_and_never_broadcast(spark):
    rows = spark.createDataFrame([(i, [i / 50, -0.5, 1.0], str(i % 3)) for i in range(100)], "id long, v array<double>, label string")
    packed = _pack(_sound(rows, "id", "v", "label", 256), 2)
    matrices = [pickle.loads(r.data)[0] for r in packed.collect()]
    assert {m.dtype for m in matrices} == {np.dtype(np.int16)} and max(m.max() for m in matrices) == 506
    found = _visits(packed, packed, 2, lambda visit: iter(()), ["anchor"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
