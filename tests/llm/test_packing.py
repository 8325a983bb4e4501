import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm.packing import fill_windows, pack_documents, window_sizes
from crease.llm.tokens import encode_words

ODD = [None, "", " \n ", "It's the end... ok., A1, don't", "Éá ſ ΑΣ. x y,", "<|endoftext|> a", "<|ENDOFTEXT|> b<|StartOfText|>", "日本,語. (a).", "İi ", "e ́x"]


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")


def test_words_encode_as_whole_texts(spark, sf001, definition):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r.ids for r in encode_words(docs, ["id"], definition, block_bytes=20_000).collect()}
    whole = Tokenizer.from_str(definition)
    assert got == {i: whole.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_windows_keep_target_proportions():
    lengths = [[700] * 60, [90] * 200, [5000] * 9]
    total = np.array([sum(q) for q in lengths])
    pieces = list(fill_windows(lengths, total / total.sum(), np.zeros(3), 1024, 64))
    assert sum(p[3] for p in pieces) == total.sum()
    for last in range(10, 90, 10):
        got = np.bincount([p[0] for p in pieces if p[4] < last], [p[3] for p in pieces if p[4] < last], 3)
        assert np.abs(got - last * 1024 * total / total.sum()).max() < 150
    assert window_sizes(4096 * 2 + 11, 4096) == [4096, 4096, 8, 2, 1] and window_sizes(0, 8) == []


def test_every_id_is_packed_once(spark, definition):
    rows = [(i, f"word{i} and, more. " * (i % 40), [None, "a", "b"][i % 3], i) for i in range(200)] + [(7, None, "a", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part long")
    pieces = pack_documents(docs, definition, window=128, part_tokens=3000, least=16).collect()
    whole = Tokenizer.from_str(definition)
    got = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.doc_tokens, p.start)):
        got.setdefault((p.doc_id, p.doc_tokens), []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for i, text, _, _ in rows[:200]:
        want = whole.encode(text, add_special_tokens=False).ids + [2]
        assert got[i, len(want)] == want
    assert got[7, 1] == [2, 2]
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + len(p.ids) // 4
    assert all(n & (n - 1) == 0 and n <= 128 for n in by_sequence.values())
    assert pack_documents(docs.limit(0), definition).count() == 0
