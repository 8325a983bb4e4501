"""Mine hard negatives: rows of another label that score close to an anchor's positives.

Anchors are linked by a minimum spanning tree. If a row's score with one anchor is known to
lie between two bounds, its score with a neighbouring anchor lies within the same bounds,
moved apart by the distance between the anchors times the row's norm. So only rows whose
bounds overlap what an anchor is looking for are scored again, and their scores tighten the
bounds for the anchors further down the tree.

Rows are dealt into shards and anchors into blocks. Every block visits every shard twice:
for the positives, and then for the negatives in the score windows that these set.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.scratch import Scratch

PACKED = pa.schema([("part", pa.int64()), ("data", pa.binary())])
EXACT = 2.0 ** 53


def _sound(rows: DataFrame, id_column: str, vector_column: str, label_column: str, scale: int) -> DataFrame:
    """(id, label, weights) of rows that can take part."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("weights"))


def _pack(rows: DataFrame, parts: int) -> DataFrame:
    """Rows in ``parts`` blocks, one row each: a matrix, filled up with zeros, and the other
    columns as lists."""

    def pack(table: pa.Table) -> pa.Table:
        weights = table["weights"].combine_chunks()
        lengths = weights.value_lengths().to_numpy(zero_copy_only=False)
        matrix = np.zeros((len(lengths), max(1, int(lengths.max()))), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = weights.flatten()
        others = table.drop_columns(["weights", "part"]).to_pydict()
        least = np.promote_types(np.min_scalar_type(min(matrix.min(), -1)), np.min_scalar_type(-abs(int(matrix.max())) - 1))
        return pa.table([table["part"][:1], [pickle.dumps((matrix.astype(least), others))]], schema=PACKED)

    return (rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
            .groupBy("part").applyInArrow(pack, "part long, data binary"))


def spanning_tree(points: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(point, parent, distance) of a minimum spanning tree, parents first; the root's
    parent is -1."""
    parent, distance = np.full(len(points), -1), np.full(len(points), np.inf)
    open_ = np.ones(len(points), bool)
    point = 0
    for _ in range(len(points)):
        open_[point] = False
        yield point, int(parent[point]), float(distance[point])
        away = np.sqrt(((points - points[point]) ** 2).sum(axis=1))
        closer = open_ & (away < distance)
        parent[closer], distance[closer] = point, away[closer]
        point = int(np.argmin(np.where(open_, distance, np.inf)))


def _scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point where that holds them."""
    largest = float(np.abs(rows).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * len(anchor)
    return (rows.astype(float) @ anchor.astype(float)).astype(np.int64) if largest < EXACT else rows @ anchor


def scores_along_tree(rows: np.ndarray, anchors: np.ndarray,
                      wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows that ``wanted`` picks by their least and greatest possible
    scores, with their exact scores."""
    width = min(rows.shape[1], anchors.shape[1])
    norms, lengths = (np.sqrt((side.astype(float) ** 2).sum(axis=1)) for side in (rows, anchors))
    rows, near = rows[:, :width], anchors[:, :width]
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, distance in spanning_tree(anchors.astype(float)):
        if parent < 0:
            low, high = -norms * lengths[anchor] - 1, norms * lengths[anchor] + 1
        else:
            rounding = 1e-9 * (lengths[anchor] + lengths[parent])
            reach = (distance + rounding) * norms + 1
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
        picked = np.flatnonzero(wanted(anchor, low, high)) if parent >= 0 else np.arange(len(rows))
        score = _scores(rows[picked], near[anchor])
        low[picked] = high[picked] = score
        bounds[anchor] = low, high
        yield anchor, picked, score


def _first(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:k]


def _at_least(low: np.ndarray, k: int) -> float:
    """A score that ``k`` rows are known to reach."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


class Visit:
    """A block of anchors at a shard of rows."""

    def __init__(self, shard: bytes, block: bytes):
        (self.rows, rows), (self.anchors, self.asked) = pickle.loads(shard), pickle.loads(block)
        self.rows, self.anchors = self.rows.astype(np.int64), self.anchors.astype(np.int64)
        self.ids = np.array(rows["id"], np.int64)
        names = {label: i for i, label in enumerate(dict.fromkeys(rows["label"] + self.asked["label"]))}
        self.labels, self.own = (np.array([names[x] for x in side["label"]]) for side in (rows, self.asked))

    def positives(self, k: int) -> Iterator[tuple]:
        def allowed(anchor: int) -> np.ndarray:
            return (self.labels == self.own[anchor]) & (self.ids != self.asked["id"][anchor])

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = allowed(anchor)
            return same & (high >= _at_least(low[same], k))

        for anchor, picked, score in scores_along_tree(self.rows, self.anchors, wanted):
            keep = allowed(anchor)[picked]
            ids, score = self.ids[picked[keep]], score[keep]
            for i in _first(ids, score, k):
                yield self.asked["id"][anchor], ids[i], score[i]

    def negatives(self, k: int, least: int, most: int) -> Iterator[tuple]:
        def windows(anchor: int) -> Iterator[tuple[int, int, int]]:
            """Each positive with the least and greatest score its negatives may have."""
            for p in self.asked["positives"][anchor]:
                yield p["id"], -(-least * p["score"] // 100), most * p["score"] // 100

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            other, found = self.labels != self.own[anchor], np.zeros(len(low), bool)
            for _, floor, ceiling in windows(anchor):
                sure = low[other & (low >= floor) & (high <= ceiling)]
                found |= other & (high >= max(floor, _at_least(sure, k))) & (low <= ceiling)
            return found

        for anchor, picked, score in scores_along_tree(self.rows, self.anchors, wanted):
            other = self.labels[picked] != self.own[anchor]
            for positive, floor, ceiling in windows(anchor):
                inside = np.flatnonzero(other & (score >= floor) & (score <= ceiling))
                for i in inside[_first(self.ids[picked[inside]], score[inside], k)]:
                    yield self.asked["id"][anchor], positive, self.ids[picked[i]], score[i]


def _visits(shards: DataFrame, blocks: DataFrame, n: int, search: Callable[[Visit], Iterator[tuple]], columns: list[str]) -> DataFrame:
    """What ``search`` finds for every block of anchors at each of the ``n`` shards. They meet
    in a shuffle: packed vectors are far larger than their files, too large to broadcast."""
    schema = pa.schema([(c, pa.int64()) for c in columns])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["data"], batch["block"]):
                found = list(search(Visit(shard.as_py(), block.as_py())))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)] or [[]] * len(columns), schema=schema)

    every = F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")).alias("part")
    return (blocks.select(F.col("data").alias("block"), every).hint("merge").join(shards.hint("merge"), "part").select("data", "block")
            .mapInArrow(find, ", ".join(f"{c} long" for c in columns)))


def _best(found: DataFrame, group: list[str], row: str, score: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, id_column: str, vector_column: str, label_column: str,
                   positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
                   shard_rows: int = 4_096, anchor_rows: int = 512) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the integer inner product of vectors turned into floor(scale * component);
    higher scores come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. Each positive gets the first ``negatives``
    rows of other labels that score ``least`` to ``most`` percent of the positive's score,
    or as many as there are.

    Rows and anchors without id, label or vector, or with a null or non-finite component,
    take no part; shorter vectors count as filled up with zeros. Rows that share an id stay
    apart; of anchors that share one, the smallest by label and vector counts. Scores must
    fit a 64-bit integer."""
    scratch = Scratch(rows.sparkSession)
    sound = _sound(rows, id_column, vector_column, label_column, scale)
    asked = (_sound(anchors, id_column, vector_column, label_column, scale)
             .groupBy("id").agg(F.min(F.struct("label", "weights")).alias("first")).select("id", "first.*"))
    shards, blocks = (max(1, -(-side.count() // size)) for side, size in ((sound, shard_rows), (asked, anchor_rows)))
    packed = scratch.store(_pack(sound, shards))
    near = _best(_visits(packed, _pack(asked, blocks), shards, lambda v: v.positives(positives), ["anchor", "id", "score"]),
                 ["anchor"], "id", "score", positives)
    found = scratch.store(near.select("anchor", F.struct("id", "score").alias("positive")))
    told = asked.join(found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("positive").alias("positives")), "id")
    far = _visits(packed, _pack(told, blocks), shards, lambda v: v.negatives(negatives, least, most),
                  ["anchor_id", "positive_id", "negative_id", "negative_score"])
    scores = found.select(F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"),
                          F.col("positive.score").alias("positive_score")).distinct()
    return (_best(far, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
            .join(scores, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
