import random
from collections import Counter

from crease.llm.spelling import group_spellings, word_counts


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(words, ratio=5):
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: v[0][1] if v and -v[0][0] >= ratio * words[w] else None for w, v in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def grouped(spark, words, **sizes):
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(rows, **sizes).collect()}


def test_equals_brute_force_over_many_cells(spark):
    rng = random.Random(11)
    words = {}
    for _ in range(250):
        word = "".join(rng.choice("aaabcdeéÀst") for _ in range(rng.randrange(1, 9)))
        n = rng.randrange(1, 2000)
        for _ in range(6):
            words[word] = max(1, n)
            at, n = rng.randrange(len(word)), n // rng.randrange(1, 9)
            word = word[:at] + rng.choice(["", "x", word[at] + "a"]) + word[at + 1:] or "z"
    want = brute_force(words)
    assert sum(v[0] is not None for v in want.values()) > 100
    assert grouped(spark, words) == want
    assert grouped(spark, words, cell_words=40, sample_words=300) == want


def test_chains_ties_and_nothing_to_group(spark):
    words = {"aaaaaa": 1, "aaaaab": 5, "aaaabb": 25, "aaabbb": 125, "stream": 10, "streams": 50, "streamz": 50, "alone": 9}
    got = grouped(spark, words)
    assert got == brute_force(words)
    assert got["aaaaaa"][1] == "aaabbb" and got["stream"][0] == "streams"
    none = spark.createDataFrame([(None, 3)], "word string, n long")
    assert group_spellings(none).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    # The upper-case accented letter stays apart from its lower-case form.
    texts = ["Rivers rivers, RIVERS-rivers rivers1", None, "", "Éclair éclair " * 5, "short short short short short", "rare-word"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter({"rivers": 5, "Éclair": 5, "éclair": 5})
    assert {r.word: r.n for r in word_counts(rows).collect()} == want
