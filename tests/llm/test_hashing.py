import random

import numpy as np

from crease.llm import hashing


def test_equal_words_and_shingles_get_equal_hashes(monkeypatch):
    monkeypatch.setattr(hashing, "PIECE_BYTES", 40)
    rng = random.Random(1)
    texts = [None, b"", b" \t\n", b"One", b"one two", "Ünï a b c\x0bd E f".encode()]
    texts += [bytes(rng.choice(b"aB c\n\xc3\xa9") for _ in range(rng.randrange(120))) for _ in range(200)]
    words, counts = hashing.word_hashes(texts)
    want = [(t or b"").lower().split() for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    flat = [w for ws in want for w in ws]
    assert len({*zip(flat, words.tolist())}) == len({*flat}) == len({*words.tolist()})
    values, n = hashing.shingles(words, counts, 3)
    sets = [[tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else [] for w in want]
    assert n.tolist() == [len(s) for s in sets]
    flat = [s for ss in sets for s in ss]
    assert len({*zip(flat, values.tolist())}) == len({*flat}) == len({*values.tolist()})
    assert sum(len(x) for x in hashing.split(values, n)) == len(values)
    assert hashing.ngrams(np.zeros(2, np.uint64), 3).size == 0
