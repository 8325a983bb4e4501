"""Remove text that already occurs earlier in the corpus, at the level of bytes.

A byte goes when it lies in a string of 100 bytes that also starts earlier: in a document
with a smaller doc_id, or further up in the same one. The work is cut so that equal strings
meet in one task:

* The anchor of a 100-byte window is the smallest hash among its 32-byte grams. It depends
  on the window's bytes alone, so equal windows have equal anchors. Neighbouring windows
  mostly share theirs, and each such stretch of text is one region.
* Regions whose anchor occurs once in the corpus are done. Of equal regions only the first
  is looked at further; all later ones are repeats throughout.
* The regions that are left are put together by anchor. A suffix array of what may repeat in
  them brings equal windows side by side, and all but the earliest of them are repeats.
* An anchor at the edge of a passage that many documents share in different surroundings has
  more regions than one task can hold. Their windows are dealt out by hash instead, each hash
  with the first place where it occurs, and every later place is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.arrays import edges, mapped, repeated_values, squeeze, write_array
from crease.llm.hashing import BASE, mix, powers, small_batches
from crease.llm.suffix_array import suffix_array
from crease.sources.scratch import Scratch

WINDOW, GRAM = 100, 32
GRAMS = WINDOW - GRAM + 1
CODES = mix(np.arange(9_000, 9_256, dtype=np.uint64))
PIECE_BYTES = 1 << 18


def _hashes(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice, back: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * back)


def _piece_regions(texts: list[bytes]) -> dict[str, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, sizes = len(data), np.array([len(t) for t in texts])
    if n < WINDOW:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "length", "anchor", "content", "twice")}
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(BASE, n), dtype=np.uint64)))
    back = powers(pow(BASE, -1, 1 << 64), n)
    grams = _hashes(sums, slice(None, n - GRAM + 1), slice(GRAM, None), back[:n - GRAM + 1])
    least, width = grams, 1
    while 2 * width <= GRAMS:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n - WINDOW + 1], least[GRAMS - width:])
    text_ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + WINDOW <= text_ends[owner])
    anchors = least[windows]
    new = np.append(True, (np.diff(windows) != 1) | (anchors[1:] != anchors[:-1]))[:len(windows)]
    at = np.flatnonzero(new)
    start, last, anchor = windows[at], windows[np.append(at[1:], len(windows))[:len(at)] - 1], anchors[at]
    steps = np.arange(GRAMS)
    twice = np.empty(len(at), np.int64)
    for a in range(0, len(at), 20_000):
        some = slice(a, a + 20_000)
        low = start[some] + (grams[start[some, None] + steps] == anchor[some, None]).argmax(axis=1)
        high = last[some] + GRAMS - 1 - (grams[last[some, None] + steps[::-1]] == anchor[some, None]).argmax(axis=1)
        twice[some] = low != high
    length = last - start + WINDOW
    content = mix(_hashes(sums, start, start + length, back[start]) + length.astype(np.uint64))
    return {"text": owner[start], "start": start - (text_ends - sizes)[owner[start]], "length": length,
            "anchor": anchor, "content": content, "twice": twice}


def regions(texts: list[bytes | None]) -> Iterator[dict[str, np.ndarray]]:
    """The regions of all texts, some texts at a time: the text's number, start, length,
    anchor, a hash of the content, and whether the anchor occurs twice inside. A very long
    text is taken in pieces that overlap, so that each window is in one of them."""
    group, first, size = [], 0, 0
    for i, text in enumerate(texts):
        text = text or b""
        if len(text) > 2 * PIECE_BYTES:
            for at in range(0, len(text) - WINDOW + 1, PIECE_BYTES):
                found = _piece_regions([text[at:at + PIECE_BYTES + WINDOW - 1]])
                yield found | {"text": found["text"] + i, "start": found["start"] + at}
            text = b""
        group.append(text)
        size += len(text)
        if size > PIECE_BYTES or i == len(texts) - 1:
            found = _piece_regions(group)
            yield found | {"text": found["text"] + first}
            group, first, size = [], i + 1, 0


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edge[::2], edge[1::2]


def _windows(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, ...]:
    """The bytes of all texts in one array, where each text starts and ends there, where each
    100-byte window that lies in one text starts, and the hashes of these windows."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    starts, ends, n = offsets[:-1] - offsets[0], offsets[1:] - offsets[0], len(data)
    windows = np.flatnonzero(np.repeat(ends, ends - starts) - np.arange(n) >= WINDOW)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(CODES[data] * powers(BASE, n), dtype=np.uint64)))
    return data, starts, ends, windows, _hashes(sums, windows, windows + WINDOW, powers(pow(BASE, -1, 1 << 64), n)[windows])


def repeated_runs(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 100-byte windows that also start earlier, in a text before or further up in
    the same one: the text's number, the first window and the one after the last.

    Only stretches of windows whose hash occurs twice can repeat. Equal stretches are told
    apart from their first copy at once; a suffix array of the others decides the rest."""
    data, starts, ends, windows, hashes = _windows(texts)
    n = len(data)
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    # A text ends in windows that are too short, so no stretch runs on into the next text.
    repeated, likely = np.zeros(n, bool), np.zeros(n, bool)
    if len(twice):
        likely[windows] = twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes

    stretches: dict[bytes, np.ndarray] = {}
    for a, b in zip(*_runs(likely)):
        content = data[a:b + WINDOW - 1].tobytes()
        if content in stretches:
            repeated[a:b] = True
        else:
            stretches[content] = np.append(np.arange(a, b + WINDOW - 1), -1)
    if stretches:
        place = np.concatenate(list(stretches.values()))
        joined = np.where(place < 0, -1, data[place].astype(np.int16))
        stops = np.repeat(np.flatnonzero(joined < 0), [len(s) for s in stretches.values()])
        order = np.array(suffix_array(joined.tolist()))
        order = order[stops[order] - order >= WINDOW]
        views = np.lib.stride_tricks.sliding_window_view(joined, WINDOW)
        same = np.zeros(len(order), bool)
        for at in range(1, len(order), 10_000):
            to = min(at + 10_000, len(order))
            same[at:to] = (views[order[at:to]] == views[order[at - 1:to - 1]]).all(axis=1)
        repeated[place[order]] = True
        repeated[np.minimum.reduceat(place[order], np.flatnonzero(~same))] = False
    start, end = _runs(repeated)
    text = np.searchsorted(ends, start, "right")
    return text, start - starts[text], end - starts[text]


def first_places(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct hash, ascending, with its smallest (id, start) and the sum of its times."""
    order = np.lexsort((starts, ids, hashes))
    hashes = hashes[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    return hashes[new], ids[order][new], starts[order][new], np.add.reduceat(times[order], new) if len(new) else times


def repeated_windows(regions: DataFrame, shards: int) -> DataFrame:
    """(doc_id, start, end): byte ranges of ``regions`` (doc_id, start, text) made of 100-byte
    strings that also start earlier in one of them, told apart by 64-bit hashes. Each of the
    ``shards`` holds an equal range of hashes, so no common string or passage fills a task."""
    folder = Scratch(regions.sparkSession).folder("windows")
    names = ("hashes", "ids", "starts")

    def hashed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        piece = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
        for some in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
            _, starts, ends, windows, hashes = _windows(some["text"].cast(pa.large_binary()))
            text = np.searchsorted(ends, windows, "right")
            yield windows, hashes, some["doc_id"].to_numpy()[text], some["start"].to_numpy()[text] + windows - starts[text]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def send() -> pa.RecordBatch:
            found = first_places(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            cuts = [0, *np.searchsorted(found[0], edges(shards)), len(found[0])]
            return pa.RecordBatch.from_pylist([{"shard": s, "places": [x[a:b].tobytes() for x in found]}
                                               for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], PLACES)

        for batch in batches:
            for _, *found in hashed(batch):
                held.append((*found, np.ones(len(found[0]), np.int64)))
                if sum(len(h[0]) for h in held) > 300_000:
                    yield send()
        if held:
            yield send()

    def keep(table: pa.Table) -> pa.Table:
        parts = zip(*table["places"].to_pylist())
        *found, times = first_places(*(np.frombuffer(b"".join(x), kind) for x, kind in zip(parts, ("<u8", "<i8", "<i8", "<i8"))))
        return pa.table({"shard": table["shard"][:1], "files": [[write_array(folder, name, x[times > 1]) for name, x in zip(names, found)]]})

    files = {r.shard: r.files for r in regions.mapInArrow(places, "shard long, places array<binary>").groupBy("shard")
             .applyInArrow(keep, "shard long, files array<string>").collect()}

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows, hashes, ids, starts in hashed(batch):
                shard, repeated = np.searchsorted(edges(shards), hashes, "right"), np.zeros(len(hashes), bool)
                for s in np.unique(shard):
                    known, first_id, first_start = (mapped(f, kind) for f, kind in zip(files[s], ("<u8", "<i8", "<i8")))
                    own = np.flatnonzero(shard == s)
                    if len(known):
                        place = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
                        after = (ids[own] > first_id[place]) | (ids[own] == first_id[place]) & (starts[own] > first_start[place])
                        repeated[own] = (known[place] == hashes[own]) & after
                # Windows of different texts never follow each other without a gap.
                flags = np.zeros(windows[-1] + 1 if len(windows) else 0, bool)
                flags[windows] = repeated
                a, b = (np.searchsorted(windows, x) for x in (_runs(flags)[0], _runs(flags)[1] - 1))
                yield pa.record_batch({"doc_id": ids[a], "start": starts[a], "end": starts[b] + WINDOW})

    return regions.mapInArrow(later, "doc_id long, start long, end long")


PLACES = pa.schema([("shard", pa.int64()), ("places", pa.list_(pa.binary()))])
ANCHORS = pa.schema([("shard", pa.int64()), ("n", pa.int64()), ("anchors", pa.binary())])


def repeated_spans(docs: DataFrame, shard_bytes: int = 100_000_000, group_bytes: int = 250_000) -> DataFrame:
    """(doc_id, start, end): byte ranges of ``docs`` (doc_id, text) made of repeated
    100-byte strings. Ranges of a document may overlap; together they cover every such
    string. doc_id must be unique; null texts count as empty. Anchors whose different
    regions have more than ``group_bytes`` of text are not compared in one task."""
    scratch = Scratch(docs.sparkSession)
    folder = scratch.folder("anchors")
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    shards = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            anchors = np.sort(np.concatenate(held))
            held.clear()
            # An anchor that is there twice is known to repeat, so no more of it is sent.
            anchors = np.append(anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]])
            cuts = [0, *np.searchsorted(anchors, edges(shards)), len(anchors)]
            return pa.RecordBatch.from_pylist([{"shard": s, "n": b - a, "anchors": squeeze(anchors[a:b])}
                                               for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], ANCHORS)

        for batch in small_batches(batches):
            for found in regions(batch["text"].to_pylist()):
                held.append(np.repeat(found["anchor"].astype(np.uint64), 1 + found["twice"]))
            if sum(map(len, held)) > 500_000:
                yield send()
        if held:
            yield send()

    def keep(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        anchors = repeated_values(zip((a.as_py() for a in table["anchors"]), sizes), sum(sizes))
        return pa.table({"shard": table["shard"][:1], "file": [write_array(folder, "anchors", anchors)]})

    files = {r.shard: r.file for r in docs.select("text").mapInArrow(count, "shard long, n long, anchors binary").groupBy("shard")
             .applyInArrow(keep, "shard long, file string").collect()}

    def shared(anchors: np.ndarray) -> np.ndarray:
        found = np.zeros(len(anchors), bool)
        shard = np.searchsorted(edges(shards), anchors, "right")
        for s in np.unique(shard):
            known, own = mapped(files[s]), np.flatnonzero(shard == s)
            if len(known):
                found[own] = known[np.minimum(np.searchsorted(known, anchors[own]), len(known) - 1)] == anchors[own]
        return found

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch["doc_id"].to_numpy()
            for found in regions(batch["text"].to_pylist()):
                some = shared(found["anchor"].astype(np.uint64))
                part = {k: v[some] for k, v in found.items()}
                yield pa.record_batch({"anchor": part["anchor"].view(np.int64), "content": part["content"].view(np.int64),
                                       "length": part["length"], "twice": part["twice"], "doc_id": ids[part["text"]], "start": part["start"]})

    held = scratch.store(docs.mapInArrow(find, "anchor long, content long, length long, twice long, doc_id long, start long"))
    first = scratch.store(held.groupBy("anchor", "content", "length").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.max("twice").alias("twice"), F.count("*").alias("n")))
    copies = held.join(first.where("n > 1").select("anchor", "content", "length", "first"), ["anchor", "content", "length"]).where(
        "struct(doc_id, start) > first").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    mixed = scratch.store(first.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("again"), F.sum("length").alias("size"))
                          .where("kinds > 1 OR again > 0").select("anchor", "size", (F.col("size") > group_bytes).alias("large")))
    large_bytes = mixed.where("large").agg(F.sum("size")).first()[0]
    cases = first.join(mixed, "anchor").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("anchor", "first.start", "length", "large")).alias("regions"))
    cut = docs.join(scratch.store(cases), "doc_id").select("doc_id", "text", F.inline("regions")).select(
        "anchor", "doc_id", "start", F.expr("substring(text, int(start) + 1, int(length))").alias("text"), "large")
    if large_bytes:
        cut = scratch.store(cut)
        large = cut.where("large").select("doc_id", "start", "text")
        copies = copies.union(repeated_windows(large, -(-32 * large_bytes // shard_bytes)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def spans(rows: pa.RecordBatch) -> pa.RecordBatch:
            text, a, b = repeated_runs(rows["text"])
            start = rows["start"].to_numpy()[text]
            return pa.record_batch({"doc_id": rows["doc_id"].to_numpy()[text], "start": start + a, "end": start + b + WINDOW - 1})

        for batch in batches:
            if not len(batch):
                continue
            held.append(batch.set_column(3, "text", batch["text"].cast(pa.large_binary())))
            if held[0]["anchor"][0] != batch["anchor"][-1]:
                rows = pa.concat_batches(held)
                anchors = rows["anchor"].to_numpy()
                # Some anchors at a time, as a suffix array takes far more memory than its text.
                first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                piece = np.cumsum(pc.binary_length(rows["text"]).to_numpy(), dtype=np.int64)[first[1:] - 1] // PIECE_BYTES
                cuts = [0, *first[1:-1][np.diff(piece) != 0].tolist(), int(first[-1])]
                for a, b in zip(cuts, cuts[1:]):
                    yield spans(rows.slice(a, b - a))
                held = [rows.slice(cuts[-1])]
        if held:
            yield spans(pa.concat_batches(held))

    edge = (cut.where("NOT large").drop("large").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .mapInArrow(compare, "doc_id long, start long, end long"))
    return copies.union(edge)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as struct ``doc`` with ``kept`` (the bytes that stay), n_bytes,
    n_removed and n_spans (separate stretches removed). Texts under 100 bytes, empty texts
    and nulls (kept as empty) lose nothing."""
    scratch = Scratch(docs.sparkSession)
    spans = scratch.store(repeated_spans(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))

    @F.arrow_udf("struct<kept binary, n_bytes long, n_removed long, n_spans long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            steps = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                np.add.at(steps, found.values.field("start").to_numpy(), 1)
                np.add.at(steps, found.values.field("end").to_numpy(), -1)
            gone = np.cumsum(steps)[:-1] > 0
            rows.append({"kept": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": len(_runs(gone)[0])})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return (docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("doc_id"), "left")
            .select("doc", cut(F.col("doc.text").cast("binary"), "spans").alias("cut")).select("doc", "cut.*"))


@F.arrow_udf(T.StringType())
def whole_characters(kept: pa.Array) -> pa.Array:
    """UTF-8 bytes as text, without the remains of characters that were cut."""
    return pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` without its repeated text. Characters of which only some bytes are left go
    too. Documents stay, even if nothing of their text does; null texts stay null."""
    text = F.when(F.col("doc.text").isNotNull(), whole_characters("kept"))
    return without_repeats(docs).withColumn("new", text).select(
        *(F.col("new").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated 100-byte strings leaves of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
