import random

import pytest

from crease.llm import repeated_text
from crease.llm.repeated_text import drop_repeated_text, repeated_spans, without_repeats


def brute_force(texts):
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(window)
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        result[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return result


def corpus():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdefé \n") for _ in range(n))
    passages = [text(rng.randrange(90, 500)) for _ in range(12)] + ["x" * 300, "ab" * 130, text(40) * 7]
    texts = {}
    for i in range(260):
        parts = [text(rng.randrange(200))] + [p for _ in range(rng.randrange(4)) for p in (rng.choice(passages), text(rng.randrange(60)))]
        texts[i * 3] = "".join(parts)
    whole = list(texts.values())[:15]
    texts |= {1000 + i: t[:len(t) // 2] + "!" + t[len(t) // 2:] for i, t in enumerate(whole)} | {2000 + i: t for i, t in enumerate(whole)}
    return texts | {5000: None, 5001: "", 5002: "z" * 99, 5003: "y" * 101}


def test_removes_what_brute_force_removes(spark, monkeypatch):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, start int").repartition(4)
    got = {r.doc.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in without_repeats(docs).collect()}
    want = brute_force(texts)
    assert got == want
    left = drop_repeated_text(docs)
    assert left.columns == docs.columns
    for r in left.collect():
        assert r.text == (None if texts[r.doc_id] is None else want[r.doc_id][0].decode("utf-8", "ignore"))


@pytest.mark.parametrize("group_bytes", [0, 5_000])
def test_passage_shared_in_many_surroundings_is_compared_in_parts(spark, group_bytes):
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    texts = corpus() | {9000 + i: "".join(rng.choice("ab") for _ in range(150)) + passage + f"{i} " * 40 for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    gone = {i: set() for i in texts}
    for r in repeated_spans(docs, shard_bytes=100_000, group_bytes=group_bytes).collect():
        gone[r.doc_id].update(range(r.start, r.end))
    kept = {i: bytes(b for at, b in enumerate((t or "").encode()) if at not in gone[i]) for i, t in texts.items()}
    assert kept == {i: want[0] for i, want in brute_force(texts).items()}


def test_long_texts_are_cut_without_losing_windows(monkeypatch):
    text = "".join(random.Random(1).choice("abcd") for _ in range(5000)).encode()
    whole = {w for f in repeated_text.regions([text]) for s, n in zip(f["start"], f["length"]) for w in range(s, s + n - 99)}
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", 700)
    parts = [w for f in repeated_text.regions([b"ab", text, None]) for s, n in zip(f["start"], f["length"]) for w in range(s, s + n - 99)]
    assert sorted(parts) == sorted(whole) == list(range(4901))


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
