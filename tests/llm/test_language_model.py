import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from crease.llm.arrays import BLOCKS, blocks, mapped
from crease.llm.hashing import word_hashes
from crease.llm.language_model import Model, discounts, end, merge, pair_blocks, pairs_of, score_texts, train


def brute_force(train_texts, texts):
    split = lambda t: (t or "").lower().split() + ["</s>"]
    words, pairs = Counter(), Counter()
    for t in train_texts:
        w = split(t)
        words.update(w)
        pairs.update(zip(["</s>"] + w, w))
    n, v = sum(words.values()), len(words)
    endings, contexts = Counter(b for _, b in pairs), {}
    for (a, _), c in pairs.items():
        contexts.setdefault(a, []).append(c)
    off = discounts([sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)])
    low_off = discounts([sum(c == k for c in endings.values()) for k in (1, 2, 3, 4)])
    rest = sum(low_off[min(c, 3)] for c in endings.values()) / len(pairs)

    def chance(a, b):
        low = max(endings[b] - low_off[min(endings[b], 3)], 0) / len(pairs) + rest / (v + 1)
        if a not in contexts:
            return low
        return (max(pairs[a, b] - off[min(pairs[a, b], 3)], 0) + sum(off[min(c, 3)] for c in contexts[a]) * low) / sum(contexts[a])

    assert sum(chance("the", w) for w in words) + chance("the", "unseen") == pytest.approx(1)
    for t in texts:
        w = split(t)
        yield (len(w), sum(words[x] > 0 for x in w), sum(math.log10((words[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w),
               sum(math.log10(chance(a, b)) for a, b in zip(["</s>"] + w, w)))


def test_scores_match_the_formulas(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "The", "of"] + [f"w{i}" for i in range(300)], k=rng.randrange(80))) for _ in range(300)]
    texts += [None, "", "the unseen words", " \n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, shard string").repartition(3)
    model = train(docs.where("id < 250"), shard_tokens=700, chunk_tokens=500)
    assert model.shards > 1
    got = {r.id: tuple(r.scored) for r in score_texts(docs, model).collect()}
    for i, want in enumerate(brute_force(texts[:250], texts)):
        assert got[i] == pytest.approx(want)


def test_pairs_of_a_common_word_are_spread(spark):
    docs = spark.createDataFrame([(" ".join(f"the w{j}" for j in range(i, i + 50)),) for i in range(0, 2_000, 50)], "text string")
    model = train(docs, shard_tokens=500)
    after_the = pairs_of(word_hashes([b"the"])[0], word_hashes([f"w{j}".encode() for j in range(2_000)])[0])
    held = [np.isin(after_the, mapped(f)).sum() for f in model.files["pairs"].values()]
    assert sum(held) == 2_000 and max(held) < 2 * 2_000 / model.shards


def test_counts_beyond_32_bits(tmp_path):
    word, many = word_hashes([b"the"])[0], 3_000_000_000
    pair = next(pair_blocks(word, word, 1)) | {"counts": pa.compress(np.array([many]).tobytes(), "zstd", asbytes=True)}
    merged = merge(pa.Table.from_pylist([*blocks("words", word, np.array([many]), 1), pair], BLOCKS), str(tmp_path), 1)
    rows = merged.to_pylist()
    rows += end(merged.filter(pc.is_valid(merged["n"])), str(tmp_path)).to_pylist()
    model = Model(1, {r["kind"]: {0: r["file"]} for r in rows if r["file"]}, tokens=many, words=1, pair_kinds=1)
    assert model.look_up("words", word, 1).tolist() == model.look_up("pairs", pairs_of(word, word), 1).tolist() == [[many]]
    assert model.look_up("contexts", word, 4).tolist() == [[many, 0, 0, 1]]
    _, known, base, score = model.score([b"the the"])
    assert known.tolist() == [2] and np.isfinite([base, score]).all()


def test_untrained_model(spark):
    docs = spark.createDataFrame([(1, "a b")], "id long, text string")
    got = score_texts(docs, train(docs.limit(0))).first().scored
    assert (got.n_tokens, got.n_known) == (3, 0) and np.isfinite([got.base_score, got.score]).all()
