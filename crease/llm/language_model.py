"""A word bigram language model with interpolated modified Kneser-Ney smoothing.

Counting runs in Spark. Tasks count the word pairs of their documents and send compressed
arrays to the shard of the whole pair's hash, so that the pairs of a very common word are
spread over all shards. Each shard adds them up and writes sorted hash arrays into the
session's shared folder; what the pairs say about their first and second words is added up
in a second step. Workers map those files into memory and look words and pairs up by binary
search, so a model is never loaded or copied whole.

Words and pairs are told apart by 64-bit hashes. Texts are
lower-cased (A-Z) runs of non-space bytes, followed by one end token, which also stands
before the first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.arrays import BLOCK, BLOCKS, blocks, edges, gather, mapped, write_array
from crease.llm.hashing import PLACE, mix, word_hashes
from crease.sources.scratch import Scratch

END = mix(np.array([77], np.uint64))[0]


def token_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of all texts, the token before each, and the number of tokens per text."""
    words, counts = word_hashes(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    return tokens, np.concatenate(([END], tokens[:-1])).astype(np.uint64), counts + 1


def pairs_of(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of words."""
    return mix(before * PLACE[0] + tokens * PLACE[1])


def pair_blocks(before: np.ndarray, tokens: np.ndarray, shards: int) -> Iterator[dict]:
    """The distinct pairs with their counts, cut by shard. Both words are sent in full."""
    pairs, at, counts = np.unique(pairs_of(before, tokens), return_index=True, return_counts=True)
    words = np.stack((before[at], tokens[at]))
    cuts = [0, *np.searchsorted(pairs, edges(shards)), len(pairs)]
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            # Equal first words side by side compress well.
            order = a + np.argsort(words[0, a:b], kind="stable")
            yield {"shard": shard, "kind": "pairs", "n": b - a, "values": pa.compress(words[:, order].tobytes(), "zstd", asbytes=True),
                   "counts": pa.compress(counts[order].astype("<i8").tobytes(), "zstd", asbytes=True)}


def gather_pairs(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, ascending, with the first word, the second word and the count of each."""
    own = [r for r in rows if r["kind"] == "pairs"]
    unpack = lambda r, name, n: np.frombuffer(pa.decompress(r[name], 8 * n, "zstd", asbytes=True), "<u8")
    words = np.concatenate([np.zeros((2, 0), np.uint64)] + [unpack(r, "values", 2 * r["n"]).reshape(2, -1) for r in own], axis=1)
    counts = np.concatenate([np.zeros(0, np.int64)] + [unpack(r, "counts", r["n"]).astype(np.int64) for r in own])
    pairs = pairs_of(*words)
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return pairs[first], *words[:, order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def discounts(n: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not n[0] or not n[1]:
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.array([0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1))])


@dataclass
class Model:
    """Where the sorted arrays lie, and the totals that the formulas need."""

    shards: int
    files: dict[str, dict[int, str]]
    tokens: int = 0
    words: int = 0
    pair_kinds: int = 0
    pair_off: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    word_off: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    word_rest: float = 1.0

    def look_up(self, table: str, wanted: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` numbers stored for each of the ascending values, zeros if none."""
        found = np.zeros((len(wanted), width))
        cuts = [0, *np.searchsorted(wanted, edges(self.shards)), len(wanted)]
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and shard in self.files[table]:
                keys, numbers = mapped(self.files[table][shard]), mapped(self.files[f"{table}_numbers"][shard], "u1")
                if len(keys):
                    numbers = numbers.view(f"<u{len(numbers) // (len(keys) * width)}")
                    at = np.minimum(np.searchsorted(keys, wanted[a:b]), len(keys) - 1)
                    found[a:b] = numbers.reshape(-1, width)[at] * (keys[at] == wanted[a:b])[:, None]
        return found

    def score(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, unigram score and model score (log10) of each text."""
        tokens, before, counts = token_hashes(texts)
        words, back = np.unique(tokens, return_inverse=True)
        count = self.look_up("words", words, 1)[:, 0]
        starts = np.cumsum(counts) - counts
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        followed = self.look_up("contexts", words, 4)
        kinds = self.look_up("endings", words, 1)[:, 0]
        low = (np.maximum(kinds - self.word_off[np.minimum(kinds, 3).astype(int)], 0) / max(1, self.pair_kinds)
               + self.word_rest / (self.words + 1))
        pairs, pair_back = np.unique(pairs_of(before, tokens), return_inverse=True)
        pair = self.look_up("pairs", pairs, 1)[pair_back, 0]
        context = followed[np.searchsorted(words, before)]
        total = context[:, 0]
        seen = np.maximum(pair - self.pair_off[np.minimum(pair, 3).astype(int)], 0)
        rest = context[:, 1:] @ self.pair_off[1:]
        chance = np.where(total > 0, (seen + rest * low[back]) / np.maximum(total, 1), low[back])
        return (counts, np.add.reduceat((count > 0)[back].astype(np.int64), starts),
                np.add.reduceat(base[back], starts), np.add.reduceat(np.log10(chance), starts))


MERGED = pa.schema([*BLOCKS, ("file", pa.string()), ("totals", pa.list_(pa.int64()))])


def _files(shard: int, folder: str, name: str, keys: np.ndarray, numbers: np.ndarray) -> list[dict]:
    """Store counts in as few bytes each, up to eight, as the largest of the shard needs."""
    return [{"shard": shard, "kind": name, "file": write_array(folder, name, keys)},
            {"shard": shard, "kind": f"{name}_numbers", "file": write_array(folder, name, numbers.astype(np.min_scalar_type(numbers.max(initial=0))))}]


def merge(table: pa.Table, folder: str, shards: int) -> pa.Table:
    """Store the words and pairs of a shard, and pass on what its pairs add to the counts of
    their first words (all, and pairs seen once, twice and more) and of their second words."""
    rows, shard = table.to_pylist(), table["shard"][0].as_py()
    words, word_counts = gather(rows, "words")
    pairs, before, after, pair_counts = gather_pairs(rows)
    found = _files(shard, folder, "words", words, word_counts) + _files(shard, folder, "pairs", pairs, pair_counts)
    found.append({"shard": shard, "kind": "totals", "totals": [int(word_counts.sum()), len(words), len(pairs),
                                                                *(int((pair_counts == k).sum()) for k in (1, 2, 3, 4))]})
    order = np.argsort(before, kind="stable")
    before, counts = before[order], pair_counts[order]
    first = np.flatnonzero(np.append(True, before[1:] != before[:-1])[:len(before)])
    if len(first):
        by_count = [np.add.reduceat(x.astype(np.int64), first) for x in (counts, counts == 1, counts == 2, counts > 2)]
        found += blocks("contexts", before[first], np.stack(by_count, axis=1), shards)
    found += blocks("endings", *np.unique(after, return_counts=True), shards)
    return pa.Table.from_pylist(found, MERGED)


def end(table: pa.Table, folder: str) -> pa.Table:
    """Add up and store what all pairs say about the first and second words of a shard."""
    rows, shard = table.to_pylist(), table["shard"][0].as_py()
    endings, kinds = gather(rows, "endings")
    found = _files(shard, folder, "endings", endings, kinds) + _files(shard, folder, "contexts", *gather(rows, "contexts", (4,)))
    found.append({"shard": shard, "kind": "ending_totals", "totals": [len(endings), *(int((kinds == k).sum()) for k in (1, 2, 3, 4))]})
    return pa.Table.from_pylist(found, MERGED)


def train(docs: DataFrame, shard_tokens: int = 4_000_000, chunk_tokens: int = 3_000_000) -> Model:
    """Count the words and word pairs of all whole texts of ``docs`` and store the model.

    Null texts count as empty and add one end token. Each shard holds about
    ``shard_tokens`` of the corpus; tasks hold ``chunk_tokens`` before they send counts."""
    scratch = Scratch(docs.sparkSession)
    folder = scratch.folder("model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / 6 / shard_tokens))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            tokens, before = (np.concatenate(x) for x in zip(*held))
            held.clear()
            rows = [*blocks("words", *np.unique(tokens, return_counts=True), shards), *pair_blocks(before, tokens, shards)]
            return pa.RecordBatch.from_pylist(rows, BLOCKS)

        for batch in batches:
            for at in range(0, len(batch), 1_000):
                held.append(token_hashes(batch["text"][at:at + 1_000].to_pylist())[:2])
                if sum(len(t) for t, _ in held) > chunk_tokens:
                    yield send()
        if held:
            yield send()

    merged = "shard long, kind string, n long, values binary, counts binary, file string, totals array<long>"
    counted = scratch.store(docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, BLOCK)
                            .groupBy("shard").applyInArrow(lambda table: merge(table, folder, shards), merged))
    ended = scratch.store(counted.where("n IS NOT NULL").groupBy("shard").applyInArrow(lambda table: end(table, folder), merged))
    rows = counted.where("n IS NULL").union(ended).select("shard", "kind", "file", "totals").collect()
    files: dict[str, dict[int, str]] = {f"{t}{n}": {} for t in ("words", "pairs", "contexts", "endings") for n in ("", "_numbers")}
    for r in rows:
        if r.file:
            files[r.kind][r.shard] = r.file
    model = Model(shards, files)
    if rows:
        total, ending = ([sum(x) for x in zip(*(r.totals for r in rows if r.kind == kind))] for kind in ("totals", "ending_totals"))
        model.tokens, model.words, model.pair_kinds = total[:3]
        model.pair_off, model.word_off = discounts(total[3:]), discounts(ending[1:])
        ones, twos = ending[1:3]
        model.word_rest = float(np.dot(model.word_off[1:], [ones, twos, ending[0] - ones - twos])) / model.pair_kinds
    return model


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a struct column ``scored``: n_tokens, n_known, base_score (unigram with
    0.5 added to each count) and score, both log10 probabilities of the whole text."""

    @F.arrow_udf("struct<n_tokens long, n_known long, base_score double, score double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = [model.score(texts[at:at + 1_000].to_pylist()) for at in range(0, len(texts), 1_000)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                          ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn("scored", scored(F.col("text").cast("binary")))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on four fifths of the documents and score all of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).alias("held_out"))
    model = train(docs.where("NOT held_out"))
    return score_texts(docs, model).select("doc_id", "held_out", "scored.n_tokens", "scored.n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "scored.base_score", "scored.score")
