"""Encode texts into the pieces of a SentencePiece model, and decode them.

SentencePiece writes spaces as markers. Where no piece of a model holds a marker after
another character, a text falls into marked words (a run of markers and what follows it)
that are segmented on their own, so each distinct marked word is segmented once for the
whole corpus. Other models get whole texts, each distinct one once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from crease.llm.chunks import encode_chunks

MARKER = "▁"
SPACE = 32


def for_marked_words(model: bytes) -> bytes | None:
    """The model set to take marked words as they are, or None if its pieces, or what it
    does to texts beforehand, can reach across marked words."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = proto.normalizer_spec
    crossing = any(re.search(f"[^{MARKER}]{MARKER}", p.piece) for p in proto.pieces)
    if (crossing or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
            or not rules.add_dummy_prefix or not proto.trainer_spec.byte_fallback):
        return None
    rules.add_dummy_prefix = False
    return proto.SerializeToString()


def marked_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All marked words of the texts in order, markers as spaces, and how many each text
    has. Every text but an empty one starts with a marker of its own."""
    plain = pc.replace_substring(texts, MARKER, " ")
    marked = pc.binary_join_element_wise(pc.if_else(pc.equal(plain, ""), "", " "), plain, "")
    ends = np.frombuffer(marked.buffers()[1], "<i4", len(marked) + 1, 4 * marked.offset)
    first, last = int(ends[0]), int(ends[-1])
    data = marked.buffers()[2]
    space = np.frombuffer(data, np.uint8, last - first, first) == SPACE if last > first else np.zeros(0, bool)
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    own = ends[:-1] - first
    starts[own[own < len(starts)]] = True
    at = np.append(np.flatnonzero(starts), len(starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at + np.int32(first)), data) if last > first else pa.array([], "string")
    return words, np.diff(np.searchsorted(at[:-1], ends - first))


def whole_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts, np.ones(len(texts), np.int64)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", **sizes: int) -> DataFrame:
    """(key, ids): for every document, the ids that the model's own library gives its whole
    text, without begin or end ids. Null and empty texts have none; other columns are not
    read, and repeated documents or keys come back as often as given."""
    pieces = for_marked_words(model)

    def segment(chunks: list[str]) -> list[list[int]]:
        return SentencePieceProcessor(model_proto=pieces or model).encode(chunks, num_threads=1)

    return encode_chunks(docs, [key], text, marked_words if pieces else whole_texts, segment, **sizes)


def decode_texts(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "text") -> DataFrame:
    """``encoded`` with its column ``ids`` decoded into ``text``, which replaces a column of
    that name. Null ids give a null text."""
    others = encoded.drop(text)
    result = others.withColumn(text, F.lit(None).cast("string"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [None if i is None else processor.decode(i) for i in rows[ids].to_pylist()]
                yield pa.record_batch([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, text])

    return others.mapInArrow(decode, result.schema)


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the decoded text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decode_texts(encoded.withColumn("ids_sha256", F.sha2(joined.cast("binary"), 256)), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
