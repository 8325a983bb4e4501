import math
import random

from crease.llm.maxscore import top_matches


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-1.5, -0.3, 0.0, 0.004, 0.7]) for _ in range(12)]) for i in range(300)]
    rows += [(i + 300, v) for i, v in rows[:40]]
    rows += [(900, None), (901, [1.0, None]), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [9.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "id long, weights array<float>, part string")
    got = {}
    for r in top_matches(vectors, vectors.where("id % 5 = 0"), "id", "weights", 4, shard_rows=60, query_rows=20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], -r.score, r.id))
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    # The 32-bit values differ from the literals above; take what the table holds.
    for r in vectors.where("id < 900").collect():
        whole[r.id] = [math.floor(256 * x) for x in r.weights]
    assert set(got) == {i for i in whole if i % 5 == 0}
    for q, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:4]
        assert [(s, i) for _, s, i in sorted(found)] == best


def test_fewer_vectors_than_asked_for_and_none(spark):
    two = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], "id long, weights array<float>")
    assert sorted((r.query_id, r.id, r.score) for r in top_matches(two, two, "id", "weights", 5).collect()) == [
        (1, 2, -65536), (2, 1, -65536)]
    assert top_matches(two.limit(0), two.limit(0), "id", "weights", 5).count() == 0
