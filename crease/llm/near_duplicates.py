"""Find near-duplicate documents: five-word shingle sets with a Jaccard index of 0.75 or more.

Each document gets a signature of 32 MinHash values, kept to 16 bits. Signatures are
joined by a multi-index Hamming join: a signature is cut into eight chunks of four values,
and every chunk is looked up with each of its values left out in turn, which enumerates
all chunks with one error. By the pigeonhole principle two signatures that differ in at
most 15 places have a chunk with at most one error, so no such pair is missed; at a Jaccard
index of 0.75, more distant pairs miss every chunk about twice in 100,000.

Candidates are confirmed on the full shingle sets. Groups of many copies are never paired
off: members are compared with leaders of their buckets first. Documents of one bucket that
are in different groups after that are compared where they share one of their rarest shingles,
without which they cannot have a link. This spares the many documents that share a passage
and nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.hashing import mix, shingles, split, word_hashes
from crease.operators.components import connected_components
from crease.sources.scratch import Scratch

CHUNKS, CHUNK = 8, 4
VALUES = CHUNKS * CHUNK
FACTORS = mix(np.arange(5_000, 5_000 + VALUES, dtype=np.uint64)) | np.uint64(1)
#: Signatures that differ in more places belong to sets below 0.75 but for one in a million.
MOST_ERRORS = 20
SIGNED = "doc_id long, n_shingles long, set_low long, set_high long, signature array<int>, keys array<long>"


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit MinHash values for each non-empty set of shingle hashes."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = np.concatenate(sets)
    return np.stack([mix(np.minimum.reduceat(values * f, starts)) & np.uint64(0xFFFF) for f in FACTORS], axis=1)


def lookup_keys(signature: np.ndarray) -> np.ndarray:
    """The keys of each signature: for every chunk and every value left out, the others."""
    keys = []
    for chunk in range(CHUNKS):
        for out in range(CHUNK):
            key = np.full(len(signature), chunk * CHUNK + out, np.uint64)
            for i in range(CHUNK):
                if i != out:
                    key = key << np.uint64(16) | signature[:, chunk * CHUNK + i]
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def sign(docs: DataFrame) -> DataFrame:
    """Shingle count, a 128-bit identity of the shingle set, signature and keys of every
    whole text. Texts without words have no signature."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows = batch.slice(at, 1_000)
                sets = [np.unique(v) for v in split(*shingles(*word_hashes(rows["text"].to_pylist())))]
                full = [i for i, s in enumerate(sets) if len(s)]
                signature, keys = [None] * len(sets), [None] * len(sets)
                if full:
                    signed = signatures([sets[i] for i in full])
                    for i, s, k in zip(full, signed.astype(np.int32), lookup_keys(signed)):
                        signature[i], keys[i] = s, k
                identity = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_shingles": np.array([len(s) for s in sets], np.int64),
                    "set_low": identity[:, 0], "set_high": identity[:, 1],
                    "signature": pa.array(signature, pa.list_(pa.int32())), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, SIGNED)


def alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) rows of ``pairs`` whose full shingle sets reach the similarity."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                a, b = rows["a"].to_pylist(), rows["b"].to_pylist()
                text = dict(zip(b, rows["text_b"].to_pylist())) | dict(zip(a, rows["text_a"].to_pylist()))
                sets = dict(zip(text, (np.unique(v) for v in split(*shingles(*word_hashes(list(text.values())))))))
                keep = []
                for x, y in zip(a, b):
                    both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    keep.append(100 * both >= 75 * (len(sets[x]) + len(sets[y]) - both))
                yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = one.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _errors(a: str, b: str) -> Column:
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda differs: differs))


def meeting_points(labelled: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, doc_id, label): shingles by which those of the (doc_id, text, label) rows meet
    that may have a link to another label.

    Linked sets share at least three quarters of the shingles of each, so they share one of
    the rarest quarter of each, plus one. A shingle that only one label has is rarer than all
    others and cannot be shared; a document with more than a quarter of those has no link."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                sets = [np.unique(v) for v in split(*shingles(*word_hashes(rows["text"].to_pylist())))]
                n = [len(s) for s in sets]
                yield pa.record_batch({"doc_id": np.repeat(rows["doc_id"].to_numpy(), n), "label": np.repeat(rows["label"].to_numpy(), n),
                                       "n": np.repeat(n, n), "shingle": np.concatenate(sets).view(np.int64)})

    held = scratch.store(labelled.mapInArrow(run, "doc_id long, label long, n long, shingle long"))
    common = scratch.store(held.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("held"))
                           .where("low < high").select("shingle", "held"))
    shared = held.join(common, "shingle").groupBy("doc_id", "label", "n").agg(
        F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared"))
    rarest = F.expr("slice(shared, 1, CAST(size(shared) - ceil(0.75 * n) + 1 AS INT))")
    return (shared.where("100 * size(shared) >= 75 * n")
            .select("doc_id", "label", F.explode(rarest).alias("found")).select(F.col("found.shingle").alias("key"), "doc_id", "label"))


def _sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The label and number of shingles of every text, and the shingles of all."""
    sets = [np.unique(v) for v in split(*shingles(*word_hashes(table["text"].to_pylist())))]
    return table["label"].to_numpy(), np.array([len(s) for s in sets], np.int64), np.concatenate(sets)


def _links(label: np.ndarray, n: np.ndarray, values: np.ndarray,
           other: np.ndarray, other_n: np.ndarray, others: np.ndarray) -> dict[str, np.ndarray]:
    """The distinct pairs of different labels with a link between two of their sets."""
    order = np.argsort(others)
    owner = np.repeat(np.arange(len(other_n)), other_n)[order]
    low, high = (np.searchsorted(others[order], values, side) for side in ("left", "right"))
    both = np.zeros((len(n), len(other_n)), np.int64)
    ends = np.cumsum(n)
    for i in range(len(n)):
        own = slice(ends[i] - n[i], ends[i])
        hits = high[own] - low[own]
        at = np.repeat(low[own] - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
        both[i] = np.bincount(owner[at], minlength=len(other_n))
    a, b = np.nonzero((100 * both >= 75 * (n[:, None] + other_n - both)) & (label[:, None] != other))
    found = np.unique(np.stack([label[a], other[b]], axis=1), axis=0)
    return {"label_a": found[:, 0], "label_b": found[:, 1]}


def outline(shingles: np.ndarray) -> np.ndarray:
    """How many of a set's shingles fall in each of so many equal ranges of hashes, at most 255.
    There are one or two shingles to a range, but for small sets, so that sets which share
    little differ in many ranges however long they are."""
    bits = max(9, (len(shingles) // 2).bit_length())
    return np.minimum(np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def most_shared(outlines: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For every two sets, a number of shingles that they can't share more than: the sum of the
    smaller counts. Of sets with different ranges, the finer are added up to the coarser."""
    most = np.zeros((len(sizes), len(sizes)), np.int64)
    ranges = np.array([len(o) for o in outlines])
    for r in np.unique(ranges):
        finer, own = np.flatnonzero(ranges >= r), np.flatnonzero(ranges == r)
        counts = np.stack([np.minimum(outlines[i].reshape(r, -1).sum(axis=1), 255).astype(np.uint8) for i in finer])
        uncounted = sizes[finer] - counts.sum(axis=1, dtype=np.int64)
        for i, at in zip(own, np.searchsorted(finer, own)):
            most[i, finer] = most[finer, i] = np.minimum(counts[at], counts).sum(axis=1, dtype=np.int64) + np.minimum(uncounted[at], uncounted)
    return most


def _may_link(table: pa.Table) -> pa.Table:
    """The (doc_id, label, size, ranges, outline) rows that may have a link to another label, with
    a number for all that hang together by such links."""
    doc, label, size = (table[c].to_numpy() for c in ("doc_id", "label", "size"))
    outlines = [np.frombuffer(pa.decompress(o.as_py(), n, "zstd", asbytes=True), np.uint8) for o, n in zip(table["outline"], table["ranges"].to_pylist())]
    both = most_shared(outlines, size)
    near = (100 * both >= 75 * (size[:, None] + size - both)) & (label[:, None] != label)
    some = near.any(axis=1)
    np.fill_diagonal(near, some)
    first, before = np.arange(len(doc)), np.zeros(0)
    while not np.array_equal(first, before):
        before, first = first, np.where(near, first, len(doc)).min(axis=1)
    members = np.zeros(len(doc) + 1, np.uint64)
    np.add.at(members, first, mix(doc.astype(np.uint64)))
    return pa.table({"meeting": members[first[some]].view(np.int64), "doc_id": doc[some], "label": label[some]})


def meetings(buckets: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """(meeting, doc_id, label): the documents of each key that are worth comparing in full, from
    rows (key, doc_id, label). Those found together at several keys are given once, so that
    few texts travel, and seldom twice."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                sets = [np.unique(v) for v in split(*shingles(*word_hashes(rows["text"].to_pylist())))]
                found = [outline(s) for s in sets]
                yield pa.record_batch({"doc_id": rows["doc_id"], "size": np.array([len(s) for s in sets], np.int64), "ranges": np.array([len(o) for o in found], np.int64),
                                       "outline": [pa.compress(o.tobytes(), "zstd", asbytes=True) for o in found]})

    outlines = scratch.store(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                             .select("doc_id", "text").mapInArrow(run, "doc_id long, size long, ranges long, outline binary"))
    return scratch.store(buckets.join(outlines, "doc_id").groupBy("key").applyInArrow(
        _may_link, "meeting long, doc_id long, label long").distinct())


def links_between_groups(buckets: DataFrame, texts: DataFrame, scratch: Scratch, size: int = 128) -> DataFrame:
    """(label_a, label_b) for groups with a link between two documents that meet at a key, from
    rows (key, doc_id, label) with each document once per key.

    No pair of documents or groups becomes a row: up to ``size`` documents of a key are
    compared in one go, without those that cannot have a link there, and more are dealt into blocks of about that size, which are compared
    with each other. A group that fills a block has blocks of its own, not compared among
    themselves. Where the same documents meet at several keys, they are compared at one."""
    same = [F.bit_xor(F.xxhash64(F.lit(i), "doc_id")).alias(f"docs_{i}") for i in range(2)]
    keys = (buckets.groupBy("key").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), *same)
            .where("low < high").groupBy("n", "docs_0", "docs_1").agg(F.min("key").alias("key")).select("key", "n"))
    held = scratch.store(buckets.join(keys, "key"))
    few, many = held.where(F.col("n") <= size), held.where(F.col("n") > size).drop("n")
    links = meetings(few.drop("n"), texts, scratch).join(texts, "doc_id").groupBy("meeting").applyInArrow(
        lambda table: pa.table(_links(*_sets(table), *_sets(table))), "label_a long, label_b long")
    if many.isEmpty():
        return links.distinct()

    groups = scratch.store(many.groupBy("key", "label").agg(F.count("*").alias("n")))
    fills = F.col("n") >= size
    shared = groups.where(~fills).groupBy("key").agg(F.sum("n").alias("rest"))
    places = groups.join(shared, "key", "left").select(
        "key", "label", F.when(fills, F.col("label")).alias("only"), F.ceil(F.when(fills, F.col("n")).otherwise(F.col("rest")) / size).alias("blocks"))
    dealt = scratch.store(many.join(places, ["key", "label"]).select(
        "key", "only", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "label"))

    def pack(table: pa.Table) -> pa.Table:
        return pa.table({c: table[c][:1] for c in ("key", "only", "block")}
                        | {c: [v.tobytes()] for c, v in zip(("labels", "counts", "sets"), _sets(table))})

    def compare(batches):
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                yield pa.record_batch(_links(*(np.frombuffer(row[f"{side}{c}"], kind) for side in ("", "other_")
                                               for c, kind in (("labels", np.int64), ("counts", np.int64), ("sets", np.uint64)))))

    packed = scratch.store(dealt.join(texts, "doc_id").groupBy("key", "only", "block").applyInArrow(
        pack, "key long, only long, block long, labels binary, counts binary, sets binary"))
    others = packed.select("key", *(F.col(c).alias(f"other_{c}") for c in packed.columns[1:]))
    pairs = packed.join(others, "key").where(
        "struct(only, block) <= struct(other_only, other_block) AND (only IS NULL OR only <> other_only)")
    return links.union(pairs.drop("key", "only", "block", "other_only", "other_block").mapInArrow(
        compare, "label_a long, label_b long")).distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the group of every document of ``docs``.

    ``docs`` has a unique doc_id and text. Documents are linked when their sets of distinct
    five-word shingles have a Jaccard index of at least 0.75; a group holds all documents
    reachable over links and is named after its smallest doc_id. A text of one to four
    words has its whole sequence as only shingle. Null texts and texts without words have
    none and stay alone."""
    scratch = Scratch(docs.sparkSession)
    signed = scratch.store(sign(docs))
    first = scratch.store(signed.where("n_shingles > 0").groupBy("set_low", "set_high", "n_shingles")
                          .agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n"))
    same = scratch.store(signed.join(first, ["set_low", "set_high", "n_shingles"]).where("doc_id > a")
                         .select("a", F.col("doc_id").alias("b")))
    keys = (signed.where("n_shingles > 0").join(same.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")
            .select("doc_id", F.explode("keys").alias("key")))
    shared = scratch.store(keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"))
    members = scratch.store(keys.join(shared, "key"))
    involved = scratch.store(members.select("doc_id").distinct())
    texts = scratch.store(docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(involved, "doc_id"))
    marks = signed.join(involved, "doc_id").select("doc_id", "signature")

    def close(pairs: DataFrame) -> DataFrame:
        """New candidates whose signatures are near enough, ready to be confirmed."""
        a, b = (marks.select(F.col("doc_id").alias(x), F.col("signature").alias(f"signature_{x}")) for x in "ab")
        near = pairs.join(b, "b").join(a, "a").where(_errors("signature_a", "signature_b") <= MOST_ERRORS)
        return scratch.store(near.select("a", "b"))

    def merge(labels: DataFrame, links: DataFrame) -> DataFrame:
        a, b = (labels.select(F.col("doc_id").alias(x), F.col("label").alias(f"label_{x}")) for x in "ab")
        apart = scratch.store(links.join(b, "b").join(a, "a").where("label_a <> label_b").select("label_a", "label_b"))
        return relabel(labels, apart)

    def relabel(labels: DataFrame, apart: DataFrame) -> DataFrame:
        if apart.isEmpty():
            return labels
        joined = scratch.store(connected_components(apart, "label_a", "label_b").withColumnRenamed("label", "into"))
        return scratch.store(labels.join(joined, F.col("label") == F.col("node"), "left")
                             .select("doc_id", F.coalesce("into", "label").alias("label")))

    def split_buckets(labels: DataFrame) -> DataFrame:
        held = scratch.store(members.select("key", "doc_id").join(labels, "doc_id"))
        leaders = scratch.store(held.groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.min_by(F.struct("doc_id", "label"), F.xxhash64("doc_id", "key")).alias("leader"))
            .where("low < high").select("key", "leader"))
        return scratch.store(held.join(leaders, "key"))

    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
                .distinct().join(tried, ["a", "b"], "left_anti"))

    tried = close(members.where("doc_id > leader").groupBy(F.col("doc_id").alias("b")).agg(F.min("leader").alias("a")))
    labels = merge(scratch.store(involved.withColumn("label", F.col("doc_id"))), alike(tried, texts))
    left = split_buckets(labels)
    if not left.isEmpty():
        fresh = close(ordered(left.where("label <> leader.label").select("doc_id", F.col("leader.doc_id").alias("other"))))
        tried = tried.union(fresh)
        labels = merge(labels, alike(fresh, texts))
        left = split_buckets(labels)
    if not left.isEmpty():
        meeting = scratch.store(meeting_points(texts.join(left.select("doc_id", "label").distinct(), "doc_id"), scratch))
        labels = relabel(labels, scratch.store(links_between_groups(meeting, texts, scratch)))
    copies = same.join(labels.withColumnRenamed("doc_id", "a"), "a", "left").select(
        F.col("b").alias("doc_id"), F.coalesce("label", "a").alias("label"))
    named = scratch.store(copies.union(labels))
    return (signed.select("doc_id", "n_shingles").join(named, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near duplicates, whole. Of
    rows that repeat a doc_id, one stays. Rows without a doc_id all stay, uncompared."""
    once = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    kept = near_duplicate_groups(once).where("doc_id = component_id").select("doc_id")
    first = once.join(Scratch(docs.sparkSession).store(kept), "doc_id", "left_semi").select(docs.columns)
    return first.union(docs.where("doc_id IS NULL"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
