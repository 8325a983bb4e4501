import random

import numpy as np

from crease.llm.near_duplicates import drop_near_duplicates, links_between_groups, meetings, most_shared, near_duplicate_groups, outline
from crease.sources.scratch import Scratch


def brute_force(texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def corpus():
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(10**5))
    texts = {}
    for group in range(60):
        base = [word() for _ in range(rng.randrange(1, 160))]
        for copy in range(rng.choice([1, 2, 3, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = word()
            texts[rng.randrange(10**9)] = " ".join(words)
    passage = " ".join(word() for _ in range(60))
    for _ in range(40):
        texts[rng.randrange(10**9)] = passage + " " + " ".join(word() for _ in range(rng.randrange(5, 40)))
    for odd in (None, None, "", " ", "One", "one", "one two", "One\ttwo"):
        texts[rng.randrange(10**9)] = odd
    return texts


def test_groups_match_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, keys string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    want = brute_force(texts)
    assert got == want
    kept = drop_near_duplicates(docs.union(docs.limit(20)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_many_groups_around_one_passage(spark):
    rng = random.Random(8)
    word = lambda: "w" + str(rng.randrange(10**5))
    passage, texts = [word() for _ in range(100)], {}
    for _ in range(70):
        own = [word() for _ in range(rng.randrange(8, 32))]
        for _ in range(rng.randrange(1, 4)):
            texts[rng.randrange(10**9)] = " ".join(passage + own[:len(own) - rng.randrange(3)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = brute_force(texts)
    assert len({c for _, c in want.values()}) > 10
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()} == want


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 0, 1]


def test_no_documents(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_groups_at_one_key_make_no_row_per_pair(spark, monkeypatch):
    rng, sizes = random.Random(5), []
    store = Scratch.store

    def counted(self, df):
        stored = store(self, df)
        sizes.append(stored.count())
        return stored

    monkeypatch.setattr(Scratch, "store", counted)
    word = lambda: "w" + str(rng.randrange(10**5))
    passage = [word() for _ in range(40)]
    texts = {i: " ".join(passage + [word() for _ in range(30)]) for i in range(300)}
    texts[300] = texts[7] + " " + word()
    texts = [(i, bytearray(t, "utf-8")) for i, t in texts.items()]
    at_keys = [(key, i, i % 250 if i < 300 else 999) for key in (1, 2) for i, _ in texts]
    links = links_between_groups(spark.createDataFrame(at_keys, "key long, doc_id long, label long"),
                                 spark.createDataFrame(texts, "doc_id long, text binary"), Scratch(spark))
    assert {tuple(sorted(r)) for r in links.collect()} == {(7, 999)}
    assert max(sizes) <= len(texts)


def test_documents_that_may_link_meet_once(spark):
    rng = random.Random(4)
    word = lambda: "w" + str(rng.randrange(10**5))
    passage = [word() for _ in range(60)]
    texts = {i: " ".join(passage + [word() for _ in range(100)]) for i in range(40)}
    texts |= {100 + i: texts[i] + " " + " ".join(word() for _ in range(30)) for i in (3, 4)}
    at_keys = [(key, i) for key in range(10) for i in (3, 4, 103, 104, 5 + 3 * key, 6 + 3 * key)]
    found = meetings(spark.createDataFrame([(key, i, i) for key, i in at_keys], "key long, doc_id long, label long"),
                     spark.createDataFrame([(i, bytearray(t, "utf-8")) for i, t in texts.items()], "doc_id long, text binary"), Scratch(spark))
    met = {}
    for r in found.collect():
        met.setdefault(r.meeting, []).append(r.doc_id)
    assert sorted(map(sorted, met.values())) == [[3, 103], [4, 104]]


def test_outlines_never_understate_what_sets_share():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 1 << 64, 6_000, np.uint64)
    sets = [np.unique(rng.choice(pool[:n], n // 2)) for n in (2, 900, 2_000, 6_000, 6_000)] + [pool[:5_000], pool[1_000:], pool[:1_000] >> np.uint64(20)]
    most = most_shared([outline(s) for s in sets], np.array([len(s) for s in sets]))
    shared = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    assert (most >= shared).all() and (np.diag(most) == np.diag(shared)).all()
    strangers = [np.unique(rng.integers(0, 1 << 64, 5_000, np.uint64)) for _ in range(2)]
    assert most_shared([outline(s) for s in strangers], np.array([5_000, 5_000]))[0, 1] < 3_500
