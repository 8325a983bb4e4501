"""Exact search for the highest inner products, with MaxScore pruning over shards.

A vector is a document whose terms are its dimensions. Within a shard, each dimension has
a posting column and known extremes, so every term of a query has an upper bound on what
it can add. A query first sums its essential terms, those with the largest bounds, over
all rows of the shard; once the remaining terms together cannot lift a row past the k-th
best so far, that row is out, and only rows still competing are probed for the rest.
Shards are searched independently and their best rows merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PACKED = "part long, ids binary, width long, weights binary"


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, weights): each vector as floor(scale * component). Vectors that are null or
    hold a null, NaN or infinite component are left out."""
    x = F.col(vector_column)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(x.isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("weights"))


def _pack(rows: DataFrame, parts: int) -> DataFrame:
    """The vectors in ``parts`` blocks, one row each, ids ascending; short vectors are
    filled up with zeros, which add nothing to a product."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        lengths = table["weights"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        width = int(lengths.max())
        block = np.zeros((len(lengths), width), np.int64)
        block[np.arange(width) < lengths[:, None]] = table["weights"].combine_chunks().flatten()
        return pa.table({"part": table["part"][:1], "ids": [table["id"].to_numpy().astype("<i8").tobytes()],
                         "width": [width], "weights": [block.T.astype("<i8").tobytes()]},
                        pa.schema([("part", pa.int64()), ("ids", pa.binary()), ("width", pa.int64()), ("weights", pa.binary())]))

    return (rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
            .groupBy("part").applyInArrow(pack, PACKED))


def _unpack(ids: bytes, width: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(weights, "<i8").reshape(width, len(found))


def search_shard(ids: np.ndarray, postings: np.ndarray, query_id: int, query: np.ndarray,
                 k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the shard's ``k`` best rows but the query's own, ties to the
    smaller id. ``postings`` holds one row per dimension."""
    width = min(len(query), len(postings))
    query, postings = query[:width], postings[:width]
    low, high = postings.min(axis=1), postings.max(axis=1)
    floor = np.where(query > 0, low, high)
    bound = query * (np.where(query > 0, high, low) - floor)
    terms = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[terms][::-1])[::-1], 0)
    rows = np.flatnonzero(ids != query_id)
    score = np.full(len(rows), query @ floor)
    for at in range(0, width, step):
        some = terms[at:at + step]
        score = score + query[some] @ (postings[np.ix_(some, rows)] - floor[some, None])
        if len(rows) > k:
            competitive = score + rest[min(at + step, width)] >= np.partition(score, -k)[-k]
            rows, score = rows[competitive], score[competitive]
    best = np.lexsort((ids[rows], -score))[:k]
    return ids[rows[best]], score[best]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            shard, queries = ([batch[f"{side}{c}"][row].as_py() for c in ("ids", "width", "weights")]
                              for side in ("", "query_"))
            (ids, postings), (query_ids, columns) = _unpack(*shard), _unpack(*queries)
            found = [search_shard(ids, postings, i, q, k) for i, q in zip(query_ids, columns.T)]
            yield pa.record_batch({"query_id": np.repeat(query_ids, [len(i) for i, _ in found]),
                                   "id": np.concatenate([i for i, _ in found]),
                                   "score": np.concatenate([s for _, s in found])})


def top_matches(vectors: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int,
                scale: int = 256, shard_rows: int = 16_384, query_rows: int = 1_024) -> DataFrame:
    """(query_id, rank, id, score): each query's ``k`` best vectors by the integer inner
    product of components turned into floor(scale * component), ties to the smaller id.

    A vector never matches its own id. Null vectors and those with null or non-finite
    components take no part; a query with fewer than ``k`` other vectors gets them all.
    Vectors and queries are packed into blocks, and every query block visits every shard;
    a task holds one pair of blocks at a time. Scores must fit a 64-bit integer."""
    rows = whole_numbers(vectors, id_column, vector_column, scale)
    asked = whole_numbers(queries, id_column, vector_column, scale)
    shards, blocks = (max(1, -(-side.count() // size)) for side, size in ((rows, shard_rows), (asked, query_rows)))
    visits = _pack(asked, blocks).select(
        *(F.col(c).alias(f"query_{c}") for c in ("ids", "width", "weights")),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("part"))
    found = (visits.join(_pack(rows, shards), "part").drop("part")
             .mapInArrow(lambda batches: _search(batches, k), "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, by integer inner product."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return (top_matches(vectors, vectors.where("vec_id % 50 = 0"), "vec_id", "embedding", k=5)
            .withColumnRenamed("id", "vec_id"))
