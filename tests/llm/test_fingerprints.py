import random

import pytest
from pyspark.sql import functions as F

from crease.llm import fingerprints as fp


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_estimates_are_near_the_truth_and_parts_merge(spark):
    rng = random.Random(2)
    base = [str(rng.randrange(10**6)) for _ in range(4000)]
    texts = [" ".join(base), " ".join(base[:3000]), " ".join(base[1500:]), " ".join(base[:90]), "a B", "A b", "", None, " \n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fp.fingerprints()(F.col("text")).alias("f"))
    raw = {r.id: r.f for r in df.collect()}
    got = {i: fp.unpack(f) for i, f in raw.items()}
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    for a in got:
        assert fp.distinct_shingles(got[a], 256) == pytest.approx(len(sets[a]), rel=0.2)
        for b in got:
            assert fp.resemblance(got[a], got[b], 256) == pytest.approx(jaccard(sets[a], sets[b]), abs=0.12)
            if sets[a]:
                assert fp.containment(got[a], got[b], 256) == pytest.approx(len(sets[a] & sets[b]) / len(sets[a]), abs=0.2)
    assert raw[4] == raw[5] != "" and raw[6] == raw[7] == raw[8] == ""
    assert len(got[3]) == 86 and fp.pack(got[3]) == raw[3]
    halves = df.where("id in (1, 2)").agg(fp.merge_fingerprints()("f").alias("f")).first().f
    assert fp.resemblance(fp.unpack(halves), got[0], 256) > 0.97
    pair = df.where("id = 0").crossJoin(df.where("id = 1").withColumnRenamed("f", "g"))
    assert pair.select(fp.compared(fp.resemblance)("f", "g").alias("r")).first().r == pytest.approx(0.75, abs=0.1)
