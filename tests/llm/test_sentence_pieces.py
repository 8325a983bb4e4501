import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crease.llm.sentence_pieces import decode_texts, encode_texts, for_marked_words, marked_words

# Made up to hold every kind of space, marker, control character and script.
ODD = [None, "", " ", "  a", "a ", "a▁b", " ▁ x", "▁", "a\x00b", "日本 語", "́x", "<s> </s> <0x41> ▁▁",
       "\ta\n\n b\r", "x" * 3000, "a  b   c    d" * 50, "\U0001f600 ​ ok"]


@pytest.fixture(scope="module")
def model():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


def odd_texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice(" ▁aeé,.\n日1the ") for _ in range(rng.randrange(60))) for _ in range(300)]


def check(spark, model, texts, **sizes):
    whole = SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs, model, **sizes), model).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = whole.encode(text or "")
        assert got[i].ids == want, repr(text)
        assert got[i].text == whole.decode(want)


def test_ids_and_texts_equal_the_library(spark, model):
    check(spark, model, odd_texts(), block_bytes=700, shard_bytes=900)


def test_documents_equal_the_library(spark, sf001, model):
    check(spark, model, [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()])


def test_models_that_reach_across_words_get_whole_texts(spark, model):
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.remove_extra_whitespaces = True
    assert for_marked_words(model) and for_marked_words(proto.SerializeToString()) is None
    check(spark, proto.SerializeToString(), odd_texts()[:60])


def test_marked_words_of_a_slice():
    words, n = marked_words(pa.array(["zz", "", " a b", "c"])[1:])
    assert words.to_pylist() == ["  a", " b", " c"] and n.tolist() == [0, 2, 1]


def test_repeated_rows_and_an_empty_table(spark, model):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, None)], "doc_id long, text string")
    whole = SentencePieceProcessor(model_proto=model)
    got = sorted((r.doc_id or 0, r.ids) for r in encode_texts(rows, model).collect())
    assert got == [(0, whole.encode("a")), (1, whole.encode("a b")), (1, whole.encode("a b")), (2, [])]
    assert encode_texts(rows.limit(0), model).count() == 0
