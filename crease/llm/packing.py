"""Pack tokenised documents into fixed windows that hold the sources in target proportions.

Each source is a queue of documents. Before a window is filled, every source earns credit
in proportion to its target; sources then spend it in turn, richest first, and what they
could not spend or had to overspend is carried to the next window. The corpus is packed in
parallel parts; each part starts with the credit that the parts before it leave, which
follows from their token counts, so the proportions hold over the whole corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.tokens import encode_words
from crease.sources.scratch import Scratch

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64())])


def tokenize(docs: DataFrame, definition: str, end_id: int, small: bool, scratch: Scratch) -> DataFrame:
    """(doc_id, source, n, ids): whole texts as little-endian ids, each with ``end_id``."""
    kind = "<u2" if small else "<u4"

    def closed(lists: pa.ListArray) -> pa.Array:
        ends = np.cumsum(lists.value_lengths().to_numpy())
        ids = np.insert(lists.flatten().to_numpy(), ends, end_id).astype(kind)
        offsets = np.concatenate(([0], ends + np.arange(1, len(lists) + 1))) * ids.itemsize
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return encode_words(texts, ["doc_id", "source"], definition, form=closed, kind="binary", scratch=scratch).select(
        "doc_id", "source", F.expr(f"octet_length(ids) div {kind[2]}").alias("n"), "ids")


def window_sizes(tokens: int, window: int) -> list[int]:
    """Full windows, then the rest in powers of two, so that no window needs padding."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def fill_windows(lengths: list[list[int]], shares: np.ndarray, credit: np.ndarray, window: int,
                 least: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Cut queues of documents, given as token counts per source, into windows. Yields
    (source, document, start, length, window number, offset in it). A source is served
    once it has credit for ``least`` tokens, which keeps pieces long."""
    left = np.array([sum(q) for q in lengths], np.int64)
    at = [(0, 0)] * len(lengths)
    credit = credit.astype(float)
    for number, size in enumerate(window_sizes(int(left.sum()), window)):
        credit += shares * size
        offset = 0
        for spend in (True, False):
            for source in np.argsort(-credit, kind="stable").tolist():
                if offset == size:
                    break
                most = int(credit[source]) if spend else size
                take = min(size - offset, most, int(left[source]))
                if take <= 0 or spend and most < least:
                    continue
                left[source] -= take
                credit[source] -= take
                while take:
                    doc, start = at[source]
                    n = min(take, lengths[source][doc] - start)
                    if n:
                        yield source, doc, start, n, number, offset
                    offset, take, start = offset + n, take - n, start + n
                    at[source] = (doc + 1, 0) if start == lengths[source][doc] else (doc, start)


def _pack_part(part: int, plan: list[dict], docs: list[tuple], kind: str, window: int, least: int) -> pa.RecordBatch:
    names = {p["source"]: i for i, p in enumerate(plan)}
    queues: list[list[int]] = [[] for _ in plan]
    for row, (_, source, _, _) in enumerate(docs):
        queues[names[source]].append(row)
    lengths = [[docs[row][2] for row in q] for q in queues]
    shares, credit = (np.array([p[k] for p in plan]) for k in ("share", "credit"))
    found = []
    for source, doc, start, n, number, offset in fill_windows(lengths, shares, credit, window, least):
        doc_id, _, tokens, ids = docs[queues[source][doc]]
        piece = np.frombuffer(ids, kind, n, start * int(kind[2])).astype("<u4").tobytes()
        found.append((doc_id, start, piece, tokens, part << 32 | number, offset))
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, definition: str, end_id: int = 2, window: int = 4096,
                   targets: dict[str | None, float] | None = None, part_tokens: int = 4_000_000,
                   least: int = 256) -> DataFrame:
    """Pack whole documents into sequences of at most ``window`` tokens.

    ``docs`` has doc_id, source and text; ``definition`` is the tokenizer's JSON. Returns
    one row per piece: doc_id, start (the document's ids before it), ids (binary, unsigned
    32-bit little-endian), doc_tokens, sequence_id and offset. Every id, with ``end_id``
    after each document, is in exactly one piece, and a sequence has no gaps. All
    sequences are full but a few per part, whose lengths are powers of two.

    ``targets`` weighs the sources; by default they keep their own proportions. A source
    that runs out leaves its room to the others. Null texts count as empty, null sources
    are a source of their own, and repeated rows are packed once each."""
    scratch = Scratch(docs.sparkSession)
    small = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16
    words = Scratch(docs.sparkSession)
    tokens = scratch.store(tokenize(docs, definition, end_id, small, words).withColumn("spot", F.rand(17)))
    words.clear()
    totals = {r.source: r.n for r in tokens.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    weights = {s: float(n if targets is None else targets.get(s, 0)) for s, n in totals.items()}
    parts = max(1, -(-sum(totals.values()) // part_tokens))
    tokens = tokens.withColumn("part", F.floor(F.col("spot") * parts))

    sources = docs.sparkSession.createDataFrame(
        [([(s, w / (sum(weights.values()) or 1)) for s, w in weights.items()],)],
        "sources array<struct<source:string,share:double>>")
    grid = (sources.select(F.inline("sources")).select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))
    counts = scratch.store(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    packed = counts.groupBy("part").agg(F.sum("n").alias("all"))
    earlier = packed.select("part", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("earlier"))
    plan = (grid.alias("g").join(counts.alias("c"), F.expr("g.part = c.part AND g.source <=> c.source"), "left")
            .select("g.part", "g.source", "share", F.coalesce("n", F.lit(0)).alias("n"))
            .withColumn("own", F.coalesce(F.sum("n").over(before.partitionBy("source")), F.lit(0)))
            .join(earlier, "part")
            .groupBy("part").agg(F.collect_list(F.struct(
                "source", "share", (F.col("share") * F.col("earlier") - F.col("own")).alias("credit"))).alias("plan")))
    kind = "<u2" if small else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, plan, held = None, None, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("part", "plan", "doc_id", "source", "n", "ids"))):
                if row[1] is None:
                    held.append(row[2:])
                else:
                    if held:
                        yield _pack_part(part, plan, held, kind, window, least)
                    part, plan, held = row[0], row[1], []
        if held:
            yield _pack_part(part, plan, held, kind, window, least)

    rows = plan.withColumn("spot", F.lit(-1.0)).unionByName(tokens, allowMissingColumns=True)
    return rows.repartition("part").sortWithinPartitions("part", "spot").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and list the pieces with checksums."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
