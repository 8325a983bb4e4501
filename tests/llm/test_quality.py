import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm.quality import fit, keep_good, score

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no") for b in ("ra", "sti", "von", "pel", "", "shu")]


def corpus(n, seed):
    """Made-up documents: a tenth shouts, a tenth holds one of a few made-up slurs."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(5, 300))
        kind = i % 10
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        if kind == 1:
            words[rng.randrange(len(words))] = rng.choice(["zorgel", "Xempt,", "qwibes"])
        yield i + seed * 10_000, " ".join(words), f"host{i % 7 if kind else 0}", "ab"[i % 2], int(kind != 0), int(kind == 1)


SCHEMA = "doc_id long, text string, source string, lang string, quality int, toxic int"


def test_held_out_documents_are_judged_well(spark):
    model = fit(*(2 * [spark.createDataFrame(list(corpus(2000, 1)), SCHEMA)]))
    rows = score(spark.createDataFrame(list(corpus(1000, 2)), SCHEMA), model).collect()
    bad = np.array([[r.low_quality >= 0.5, r.toxic >= 0.5] for r in rows])
    truth = np.array([[r.doc.quality == 0, r.doc.toxic == 1] for r in rows])
    assert (bad == truth).mean(axis=0).min() > 0.98


def test_sites_with_few_documents_follow_the_rest(spark):
    train = spark.createDataFrame(list(corpus(1000, 1)), SCHEMA)
    text = "ba do ki lu me no"
    shouts = "BA!! DO!! KI!! LU!! NO!!"
    rows = [(i, shouts, "bad", "a", 1, 0) for i in range(300)] + [(i + 300, "bara " * 9, "good", "a", 1, 0) for i in range(300)]
    rows += [(900, text, "bad", "a", 1, 0), (901, text, "good", "a", 1, 0), (902, text, "rare", "a", 1, 0)]
    got = {r.doc.doc_id: r.low_quality for r in score(spark.createDataFrame(rows, SCHEMA), fit(train, train)).collect() if r.doc.doc_id >= 900}
    assert got[901] < got[902] < got[900]


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, None, None, "x"), (2, "", "s", None, None), (2, "", "s", None, None), (3, "ba do", "s", "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n string")
    labels = spark.createDataFrame([(3, 1, None), (9, 0, 1)], "doc_id long, quality int, toxic int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect()), key=repr) == sorted(rows, key=repr)
    assert keep_good(docs.limit(0), labels).count() == 0
