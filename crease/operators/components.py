"""Connected components of a graph given as an edge list, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an edge list with the smallest node of its component.

    ``left`` and ``right`` hold nodes of one type; a row links the two. A row whose ends
    are equal only makes the node known; rows with a NULL end are ignored.

    Every round gives each node a fresh random rank and merges it into the lowest-ranked
    node among itself and its neighbours. The expected number of nodes shrinks by a
    constant factor whatever the graph looks like, so a chain of n nodes takes about
    log(n) rounds. The per-round choices are then followed back from the last round to
    the first. All steps are joins and aggregations with a map-side partial step; each
    round's tables are stored, which lets skewed joins be split.

    Returns (node, label)."""
    scratch = Scratch(edges.sparkSession)
    pairs = scratch.store(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna())
    turned = pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))
    links = scratch.store(pairs.union(turned).where("u <> v").distinct())
    choices: list[DataFrame] = []
    while not links.isEmpty():
        def rank(node: str):
            return F.struct(F.xxhash64(node, F.lit(len(choices))).alias("rank"),
                            F.col(node).alias("node"))
        choice = scratch.store(
            links.groupBy("u").agg(F.min(rank("v")).alias("best"))
            .select("u", F.least("best", rank("u"))["node"].alias("into")))
        choices.append(choice)
        merged = (links.join(choice, "u").select(F.col("into").alias("a"), "v")
                  .join(choice.withColumnRenamed("u", "v"), "v")
                  .select(F.col("a").alias("u"), F.col("into").alias("v")))
        shrunk = scratch.store(merged.where("u <> v").distinct())
        scratch.drop(links)
        links = shrunk
    nodes = pairs.select("u").union(pairs.select("v")).distinct()
    if not choices:
        return nodes.select(F.col("u").alias("node"), F.col("u").alias("label"))
    roots = choices[-1]
    for choice in reversed(choices[:-1]):
        later = roots.select(F.col("u").alias("into"), F.col("into").alias("root"))
        roots = scratch.store(choice.join(later, "into", "left")
                              .select("u", F.coalesce("root", "into").alias("into")))
    smallest = scratch.store(roots.groupBy("into").agg(F.min("u").alias("label")))
    labels = roots.join(smallest, "into").select(F.col("u").alias("node"), "label")
    alone = nodes.join(roots, "u", "left_anti").select(F.col("u").alias("node"), F.col("u").alias("label"))
    return labels.union(alone)


def components_by_shared_value(rows: DataFrame, node: str, value: str) -> DataFrame:
    """Components of nodes that are linked by holding a common value.

    Each value links its nodes to the smallest of them, one row per (node, value), so a
    value held by many nodes never forms all their pairs. Returns (node, label)."""
    scratch = Scratch(rows.sparkSession)
    held = scratch.store(rows.select(F.col(node).alias("node"), F.col(value).alias("value"))
                         .dropna().distinct())
    first = scratch.store(held.groupBy("value").agg(F.min("node").alias("first")))
    return connected_components(held.join(first, "value"), "node", "first")
