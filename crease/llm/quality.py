"""Score documents for low quality and toxicity with site-level evidence.

A logistic model over words, word beginnings and text shape gives each document's own
evidence. Sites add theirs by hierarchical empirical Bayes: every path's rate of bad
documents is shrunk toward its host's rate, and every host's toward the global one, the
more so the fewer documents it has. A document's log-odds are its own evidence plus the
log-odds of its path, which leave the document itself out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.hashing import IS_SPACE, mix, prefix_hashes
from crease.sources.scratch import Scratch

TARGETS = ("low_quality", "toxic")
PREFIXES = (4, 5, 6)
LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
UPPER = np.array([65 <= b <= 90 for b in range(256)])
MARK = ~LETTER & ~IS_SPACE & ~np.isin(np.arange(256), [ord(c) for c in ".,0123456789"])


def shape(text: bytes, words: np.ndarray) -> np.ndarray:
    """Features for the text's shape: shares of capitals, of marks and of words that
    repeat the one before, and the number of words, each on a scale of steps."""
    if not len(words):
        return mix(np.array([7_000], np.uint64))
    data = np.frombuffer(text, np.uint8)
    repeats = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
    shares = (UPPER[data].sum() / max(1, LETTER[data].sum()), MARK[data].mean(), repeats,
              min(1.0, np.log2(len(words)) / 16))
    return mix(np.array([1_000 * i + int(20 * s ** 0.5) for i, s in enumerate(shares, 1)], np.uint64))


def features(texts: list[bytes | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts and, alongside, the number of the text that has each.
    Features of words may repeat. ``wanted`` says by their last bits which ones matter."""
    hashes, counts = prefix_hashes(texts, PREFIXES)
    owner, ends = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts)
    values, owners = [], []
    for n, row in zip((0, *PREFIXES), hashes):
        row = row + np.uint64(n)
        some = slice(None) if wanted is None else wanted[row & np.uint64(len(wanted) - 1)]
        values.append(row[some])
        owners.append(owner[some])
    for i, text in enumerate(texts):
        found = shape(text or b"", hashes[0, ends[i] - counts[i]:ends[i]])
        values.append(found)
        owners.append(np.full(len(found), i))
    return np.concatenate(values), np.concatenate(owners)


@dataclass
class Model:
    """A sorted vocabulary of features and, per target, their weights and a bias."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def known(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """(text number, vocabulary position) of every known feature, once per text."""
        wanted = np.zeros(1 << 20, bool)
        wanted[self.vocabulary & np.uint64(len(wanted) - 1)] = True
        values, owner = features(texts, wanted)
        size = max(1, len(self.vocabulary))
        at = np.searchsorted(self.vocabulary, values)
        hit = np.append(self.vocabulary, 0)[at] == values if len(self.vocabulary) else np.zeros(len(values), bool)
        pairs = np.unique(owner[hit] * size + at[hit])
        return pairs // size, pairs % size

    def evidence(self, texts: list[bytes | None]) -> np.ndarray:
        """Log-likelihood ratio of bad to good for every target and text."""
        rows, columns = self.known(texts)
        return np.stack([np.bincount(rows, w[columns], len(texts)) for w in self.weights]) + self.bias[:, None]


def logistic(rows: np.ndarray, columns: np.ndarray, wanted: np.ndarray, width: int,
             ridge: float = 0.3, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge-regularised logistic regression on binary features."""
    n = len(wanted)
    weights, bias = np.zeros(width), 0.0
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, rounds + 1):
        miss = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[columns], n) + bias, -30, 30))) - wanted
        slope = np.append(np.bincount(columns, miss[rows], width) + ridge * weights, miss.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.2 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 10_000, most_features: int = 2_048) -> Model:
    """Train on at most ``most_labelled`` labelled documents, picked by a hash of doc_id.

    ``labels`` has doc_id, quality (0 is low) and toxic (1 is toxic). For each target the
    ``most_features`` features that tell most about it enter the model. A target without
    both kinds of examples gets no evidence from any document."""
    sample = Scratch(docs.sparkSession).store(
        docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(
            labels.select("doc_id", (F.col("quality") == 0).alias("low_quality"), (F.col("toxic") == 1).alias("toxic"))
            .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled), "doc_id")
        .repartition(2 * docs.sparkSession.sparkContext.defaultParallelism))

    def count(batches):
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows = batch.slice(at, 1_000)
                values, owner = features(rows["text"].to_pylist())
                order = np.lexsort((owner, values))
                values, owner = values[order], owner[order]
                new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))
                found, inverse = np.unique(values[new], return_inverse=True)
                marks = [rows[t].to_numpy(zero_copy_only=False)[owner[new]].astype(float) for t in TARGETS]
                yield pa.record_batch({"feature": found.view(np.int64), "n": np.bincount(inverse).astype(np.int64),
                                       **{t: np.bincount(inverse, m).astype(np.int64) for t, m in zip(TARGETS, marks)}})

    totals = sample.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(F.col(t).cast("long")), F.lit(0)).alias(t) for t in TARGETS)).first()
    table = Scratch(docs.sparkSession).store(
        sample.mapInArrow(count, "feature long, n long, low_quality long, toxic long")
        .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS))).where("n >= 3"))
    chosen: set[int] = set()
    usable = [0 < totals[t] < totals.n for t in TARGETS]
    for target, use in zip(TARGETS, usable):
        if use:
            expected = F.col("n") * totals[target] / totals.n
            surprise = F.col(target) * F.log((F.col(target) + 0.5) / (expected + 0.5)) + (F.col("n") - F.col(target)) * F.log(
                (F.col("n") - F.col(target) + 0.5) / (F.col("n") - expected + 0.5))
            chosen |= {r.feature for r in table.orderBy(surprise.desc(), "feature").limit(most_features).collect()}
    model = Model(np.sort(np.array(list(chosen), np.int64).view(np.uint64)), np.zeros((len(TARGETS), len(chosen))), np.zeros(len(TARGETS)))
    if not chosen:
        return model

    def encode(batches):
        for batch in batches:
            for at in range(0, len(batch), 1_000):
                rows = batch.slice(at, 1_000)
                owner, columns = model.known(rows["text"].to_pylist())
                parts = np.split(columns.astype(np.int32), np.searchsorted(owner, np.arange(1, len(rows))))
                yield pa.record_batch({"columns": [p.tobytes() for p in parts], **{t: rows[t] for t in TARGETS}})

    examples = sample.mapInArrow(encode, "columns binary, low_quality boolean, toxic boolean").toArrow()
    parts = [np.frombuffer(c, np.int32) for c in examples["columns"].to_pylist()]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    for i, target in enumerate(TARGETS):
        if usable[i]:
            wanted = examples[target].to_numpy().astype(float)
            model.weights[i], bias = logistic(rows, np.concatenate(parts), wanted, len(chosen))
            model.bias[i] = bias - np.log(wanted.mean() / (1 - wanted.mean()))
    return model


def _odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _concentration(groups: DataFrame, bad: str, expected: Column) -> float:
    """How many documents the prior of a level weighs, from how far the groups' rates
    spread around what the level above expects, beyond the spread of chance."""
    spread = groups.agg(
        F.sum((F.col(bad) - F.col("n") * expected) ** 2 / F.col("n")).alias("seen"), F.sum("n").alias("n"),
        F.sum(expected * (1 - expected)).alias("chance"), F.avg(expected * (1 - expected)).alias("room")).first()
    if not spread.n:
        return 1.0
    beyond = max((spread.seen - spread.chance) / spread.n, 1e-6)
    return min(max(spread.room / beyond - 1, 1.0), 10_000.0)


def score(docs: DataFrame, model: Model, host: str = "source", path: str = "lang") -> DataFrame:
    """(doc, low_quality, toxic): every row of ``docs`` in a struct, with the probability
    of each fault. ``host`` and ``path`` name the columns of site and part of the site;
    nulls form groups of their own. Null texts count as empty."""
    scratch = Scratch(docs.sparkSession)

    @F.arrow_udf("struct<low_quality double, toxic double>")
    def evidence(texts: pa.Array) -> pa.Array:
        found = [model.evidence(texts[at:at + 500].to_pylist()) for at in range(0, len(texts), 500)]
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], list(TARGETS))

    judged = docs.select(F.struct("*").alias("doc"), F.col(host).alias("host"), F.col(path).alias("path"),
                         evidence(F.col("text").cast("binary")).alias("own"))
    chance = {t: 1 / (1 + F.exp(-F.col(f"own.{t}") + 2.0)) for t in TARGETS}
    paths = scratch.store(judged.groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(chance[t]).alias(t) for t in TARGETS)))
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS)))
    total = paths.agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS))).first()
    if not total.n:
        return judged.select("doc", *(F.lit(0.0).alias(t) for t in TARGETS))
    rates = {t: F.lit((total[t] + 0.5) / (total.n + 1)) for t in TARGETS}
    weigh = {t: _concentration(hosts, t, rates[t]) for t in TARGETS}
    hosts = hosts.select(F.col("host").alias("name"), *(
        ((weigh[t] * rates[t] + F.col(t)) / (weigh[t] + F.col("n"))).alias(f"host_{t}") for t in TARGETS))
    sites = scratch.store(paths.join(hosts, F.expr("host <=> name")).drop("name"))
    weigh = {t: _concentration(sites, t, F.col(f"host_{t}")) for t in TARGETS}
    posterior = {t: (weigh[t] * F.col(f"host_{t}") + F.greatest(F.col(f"s.{t}") - chance[t], F.lit(0.0))) / (weigh[t] + F.col("n") - 1)
                 for t in TARGETS}
    return (judged.alias("d").join(sites.alias("s"), F.expr("d.host <=> s.host AND d.path <=> s.path"))
            .select("doc", *((1 / (1 + F.exp(-F.col(f"own.{t}") - _odds(posterior[t])))).alias(t) for t in TARGETS)))


def keep_good(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source, lang and any others) whose chance of
    low quality and of toxicity are both below ``limit``, with all their columns."""
    return (score(docs, fit(docs, labels)).where(" AND ".join(f"{t} < {limit}" for t in TARGETS)).select("doc.*"))


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that pass the quality and toxicity model, with both probabilities."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    scored = score(docs, fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return scored.where("low_quality < 0.5 AND toxic < 0.5").select("doc.doc_id", "low_quality", "toxic")
