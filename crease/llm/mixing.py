"""Mix document sources to target weights, dealt over output shards.

Each source's documents fall into a fixed number of pseudo-random blocks. Whole blocks are
drawn, up to ``max_repeats`` times each, until the source's word target is met. A splitting
tree then halves the set of output shards again and again; at every node a multivariate
hypergeometric draw decides how many blocks of each source go left and right. The quotas
of all shards therefore add up exactly, every shard holds the mixture a random deal would
give, and any shard can work out its own quota alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...],
                   max_repeats: int) -> dict[str | None, float]:
    """Words to take from each source, adding up to all words there are.

    Sources in code-point order, ``None`` last, get the weights in turn. A target stops at
    ``max_repeats`` times its source; what it leaves is shared again by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > max_repeats * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in free}
        target |= {s: float(max_repeats * sizes[s]) for s in full}
        free -= full
        left -= sum(target[s] for s in full)
    return target


def _copies(blocks: pd.DataFrame) -> pd.DataFrame:
    """How often to take each block of one source so that its words meet the target: all
    blocks as often as they fit, then one more of those that still fit, in random order."""
    blocks = blocks.sort_values("spot", ignore_index=True)
    total, target = int(blocks["words"].sum()), float(blocks["target"].iloc[0])
    whole = int(target // total) if total else 0
    left, extra = target - whole * total, np.zeros(len(blocks), np.int64)
    for i, words in enumerate(blocks["words"]):
        if words <= left:
            extra[i], left = 1, left - words
    rest = blocks["words"].where(extra == 0)
    if left and rest.notna().any() and rest.min() < 2 * left:
        extra[int(rest.idxmin())] = 1
    return blocks[["source", "block"]].assign(copies=whole + extra)


def shard_quota(draws: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """For one shard, the first block draw and the number of draws of each source."""
    low, high, first = 0, shards, np.zeros_like(draws)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(draws, int(draws.sum()) * (middle - low) // (high - low))
        if shard < middle:
            draws, high = left, middle
        else:
            draws, first, low = draws - left, first + left, middle
    return first, draws


def _deal(spark: SparkSession, draws: dict[str | None, int], shards: int, seed: int) -> DataFrame:
    """(source, draw, shard): the shard that gets each numbered block draw of a source."""
    names, counts = list(draws), np.array(list(draws.values()), np.int64)

    def quotas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_quota(counts, shards, int(shard), seed)
                yield pd.DataFrame({"source": pd.Series(names, dtype=object), "shard": shard,
                                    "first": first, "n": n})[n > 0]

    return (spark.range(shards).mapInPandas(quotas, "source string, shard long, first long, n long")
            .select("source", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw")))


def _plan(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: int = 3,
          blocks: int = 4096, shard_words: int = 50_000_000, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents as (doc, source, size, block), and one row per block that has any:
    (source, block, source_size, target, shards), where shards lists who takes it."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    sized = docs.select(
        F.struct("*").alias("doc"), "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("block"))
    words = scratch.store(sized.groupBy("source", "block").agg(F.sum("size").alias("words")))
    sizes = {r.source: r.words for r in words.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    target = source_targets(sizes, weights, max_repeats)
    sources = spark.createDataFrame([(s, sizes[s], float(target[s])) for s in sizes],
                                    "name string, source_size long, target double")
    known = words.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    copies = scratch.store(
        known.withColumn("spot", F.xxhash64("block", F.lit(seed + 1)))
        .groupBy("source").applyInPandas(_copies, "source string, block long, copies long")
        .where("copies > 0"))
    draws = {r.source: r.n for r in copies.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    shards = max(1, round(sum(target.values()) / shard_words))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("block", "copy", F.lit(seed + 2)), "block", "copy")
    drawn = (copies.select("source", "block", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
             .select("source", "block", (F.row_number().over(shuffled) - 1).cast("long").alias("draw")))
    dealt = _deal(spark, draws, shards, seed).withColumnRenamed("source", "name")
    taken = (drawn.join(dealt, F.col("source").eqNullSafe(F.col("name")) & (drawn.draw == dealt.draw))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    shares = (known.alias("k").join(taken.alias("t"), F.expr("k.source <=> t.source AND k.block = t.block"), "left")
              .select("k.source", "k.block", "source_size", "target",
                      F.coalesce("shards", F.array().cast("array<long>")).alias("shards")))
    return sized, scratch.store(shares)


def _with_shares(docs: DataFrame, **settings) -> DataFrame:
    sized, shares = _plan(docs, **settings)
    return (sized.alias("d").join(shares.alias("s"), F.expr("d.source <=> s.source AND d.block = s.block"))
            .select("doc", "size", "source_size", "target", "shards"))


def mix_sources(docs: DataFrame, seed: int = 0, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, grouped
    by output shard and shuffled within it. All columns of ``docs`` stay as they are.

    ``docs`` needs doc_id, source and text. A source counts its words (null text: none);
    documents without words ride along with their block. Repeated rows count each time
    and stay together; an empty table gives an empty result. One row per source, and
    nothing else, passes through the driver. The same input gives the same mix."""
    order = F.xxhash64("doc.doc_id", "copy", F.lit(seed + 3))
    return (_with_shares(docs, seed=seed, **settings)
            .select("doc", F.posexplode("shards").alias("copy", "shard"))
            .repartition("shard").sortWithinPartitions("shard", order)
            .select("doc.*"))


def mixture_report(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, taken), in
    words, with repeats counted in ``taken``. See ``mix_sources``."""
    return _with_shares(docs.select("doc_id", "source", "text"), **settings).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def mixture_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the documents' sources to weights 1, 2, 3 and report the words taken of each."""
    return mixture_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
