"""Token ids of whole texts, with every distinct chunk of the corpus segmented only once.

Where a tokenizer never joins text across certain cuts, the ids of a text are those of its
chunks in order. Corpora repeat their chunks, so the work is split in three:

1. Documents are read in blocks. A block keeps, per document, the numbers of its chunks in
   the block's own list of distinct chunks; the list itself is dealt out by hash.
2. All lists with the same hash meet in one task, which segments each distinct chunk once
   and answers every list with ids.
3. The answers return to their block, where the numbers pick ids in order of position.

Only compressed lists of distinct chunks are shuffled, so a chunk found in every document
travels once per block. A task holds one block or one hash range at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.hashing import PLACE, mix
from crease.sources.scratch import Scratch

Cut = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Segment = Callable[[list[str]], list]
Form = Callable[[pa.ListArray], pa.Array]

PACKED = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("data", pa.binary())])
PACKED_SQL = "block long, shard long, data binary"
OWN = -1
SOME = 20_000
BYTE_CODES = mix(np.arange(2_000, 2_256, dtype=np.uint64))


def planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, all their lowest bytes first: that compresses far better."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def from_planes(data: bytes, n: int) -> np.ndarray:
    split = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(split.T).view("<u4").reshape(n)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))).astype(np.int32)


def _bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each string ends among the bytes of all, from 0 on, and these bytes."""
    ends = np.frombuffer(strings.buffers()[1], "<i4", len(strings) + 1, 4 * strings.offset)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return ends - ends[0], data[ends[0]:ends[-1]]


def _hashes(strings: pa.StringArray) -> np.ndarray:
    """A hash of each string's bytes and their places."""
    ends, data = _bytes(strings)
    lengths = np.diff(ends)
    place = np.arange(len(data)) - np.repeat(ends[:-1], lengths)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * PLACE[place % len(PLACE)], dtype=np.uint64)))
    return mix(sums[ends[1:]] - sums[ends[:-1]])


def pack_strings(strings: pa.Array) -> bytes:
    """A compressed list of strings; sorted ones take the least room."""
    ends, data = _bytes(strings)
    lengths, joined = np.diff(ends), data.tobytes()
    return pickle.dumps((len(strings), planes(lengths), len(joined), pa.compress(joined, "zstd", asbytes=True)))


def unpack_strings(data: bytes) -> pa.Array:
    n, lengths, size, joined = pickle.loads(data)
    return pa.StringArray.from_buffers(n, pa.py_buffer(_offsets(from_planes(lengths, n))), pa.decompress(joined, size, "zstd"))


def pack_lists(lists: pa.ListArray) -> bytes:
    """A compressed list of lists of ids."""
    ids = lists.flatten().to_numpy()
    return pickle.dumps((len(lists), planes(lists.value_lengths().to_numpy()), len(ids), planes(ids)))


def unpack_lists(data: bytes) -> pa.ListArray:
    n, lengths, size, ids = pickle.loads(data)
    return pa.ListArray.from_arrays(pa.array(_offsets(from_planes(lengths, n))), pa.array(from_planes(ids, size)))


def _slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``most_bytes``; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield start, stop
        start = stop


def _number_chunks(batches: Iterator[pa.RecordBatch], cut: Cut, shards: int, block_bytes: int) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        for start, stop in _slices(texts, block_bytes):
            chunks, counts = cut(pc.fill_null(texts[start:stop], ""))
            coded = chunks.dictionary_encode()
            by_text = pc.sort_indices(coded.dictionary).to_numpy()
            distinct = coded.dictionary.take(pa.array(by_text))
            shard = (_hashes(distinct) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            at = np.append(np.flatnonzero(np.diff(shard[order], prepend=-1)), len(order))
            number = np.empty(len(order), np.uint32)
            number[by_text[order]] = (np.arange(len(order)) - np.repeat(at[:-1], np.diff(at))) * shards + shard[order]
            kept = [c.take(pa.array(np.arange(start, stop))) for c in batch.columns[:-1]]
            own = pickle.dumps((kept, counts, planes(number[coded.indices.to_numpy()])))
            rows = [(block, OWN, own)]
            for a, b in zip(at, at[1:]):
                rows.append((block, int(shard[order[a]]), pack_strings(distinct.take(pa.array(order[a:b])))))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PACKED)], schema=PACKED)
            block += 1
            del chunks, counts, coded, distinct, number, own, rows
            pa.default_memory_pool().release_unused()


def _segment_shard(table: pa.Table, segment: Segment) -> pa.Table:
    lists = [unpack_strings(d) for d in table["data"].to_pylist()]
    coded = pa.concat_arrays(lists).dictionary_encode()
    ids = pa.concat_arrays([pa.array(segment(coded.dictionary[at:at + SOME].to_pylist()), pa.list_(pa.uint32()))
                            for at in range(0, len(coded.dictionary), SOME)])
    answers, at = [], 0
    for chunks in lists:
        answers.append(pack_lists(ids.take(coded.indices[at:at + len(chunks)])))
        at += len(chunks)
    del ids, coded, lists
    pa.default_memory_pool().release_unused()
    return pa.table([table["block"], table["shard"], pa.array(answers, pa.binary())], PACKED)


def as_ids(lists: pa.ListArray) -> pa.Array:
    return lists.cast(pa.list_(pa.int32()))


def _pick(own: bytes, answers: list[dict], shards: int, form: Form, names: list[str], step: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The documents of a block with their ids, from its answers in order of shard."""
    kept, n, codes = pickle.loads(own)
    codes = from_planes(codes, int(n.sum()))
    lists = [unpack_lists(a["data"]) for a in answers]
    ids = pa.concat_arrays(lists or [pa.array([], pa.list_(pa.uint32()))])
    first = np.zeros(shards, np.int64)
    first[[a["shard"] for a in answers]] = np.cumsum([0, *map(len, lists)])[:-1]
    ends = np.concatenate(([0], np.cumsum(n)))
    for a in range(0, len(n), step):
        b = min(a + step, len(n))
        some = codes[ends[a]:ends[b]]
        picked = ids.take(pa.array(first[some % shards] + some // shards))
        starts = picked.offsets.to_numpy()[ends[a:b + 1] - ends[a]]
        found = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), picked.values)
        yield pa.record_batch([*(c.slice(a, b - a) for c in kept), form(found)], names)


def encode_chunks(docs: DataFrame, keep: list[str], text: str, cut: Cut, segment: Segment,
                  form: Form = as_ids, kind: str = "array<int>", scratch: Scratch | None = None,
                  block_bytes: int = 1 << 23, shard_bytes: int = 1 << 24) -> DataFrame:
    """The columns ``keep`` of every document and ``ids``, the token ids of its whole text.

    ``cut`` turns an array of texts into all their chunks in order and the number of chunks
    per text; ``segment`` gives the ids of each of a list of distinct chunks. ``form`` turns
    lists of ids into a column of the SQL type ``kind``. Whoever passes a ``scratch`` may
    clear it once the result is stored. A null text counts as empty. Rows are never merged: repeated documents come back as often as given."""
    scratch = scratch or Scratch(docs.sparkSession)
    chosen = docs.select(*keep, F.col(text).cast("string").alias("\0text"))
    size = chosen.agg(F.sum(F.octet_length("\0text"))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    coded = scratch.store_bucketed(chosen.mapInArrow(
        lambda batches: _number_chunks(batches, cut, shards, block_bytes), PACKED_SQL), "block", shards)
    answers = (coded.where(F.col("shard") != OWN).repartition(shards, "shard").groupBy("shard")
               .applyInArrow(lambda table: _segment_shard(table, segment), PACKED_SQL))
    by_block = (answers.repartition(shards, "block").groupBy("block")
                .agg(F.sort_array(F.collect_list(F.struct("shard", "data"))).alias("answers")))
    result = chosen.drop("\0text").withColumn("ids", F.lit(None).cast(kind)).schema

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, found in zip(batch["data"], batch["answers"]):
                yield from _pick(own.as_py(), found.as_py() or [], shards, form, result.names)

    return (coded.where(F.col("shard") == OWN).join(by_block, "block", "left")
            .select("data", "answers").mapInArrow(join, result))
