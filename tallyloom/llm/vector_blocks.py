"""Compares a query set with all vectors, block by block, and merges each query's best."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.common import block_count

VECTORS_PER_BLOCK = 8192
FOUND = "query_id long, vec_id long, score double"

# Takes query ids, query vectors, ids and vectors of a block; returns positions of queries and vectors, and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(embeddings: DataFrame, zero: bool) -> DataFrame:
    """`vec_id` and `vector` (doubles) of the vectors whose components are all finite; repeated rows once.

    `zero` tells whether vectors of zeros alone count too.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter("vec_id IS NOT NULL AND size(vector) > 0")
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    return (rows if zero else rows.filter(F.exists("vector", lambda x: x != 0))).distinct()


def matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def best_in_blocks(vectors: DataFrame, is_query: Column, search: Search, k: int) -> DataFrame:
    """Each query's `k` best vectors but itself: `query_id`, `rank`, `vec_id`, `score`.

    Vectors and queries are dealt over blocks by their ids, and `search` runs on
    every pair of a query block and a vector block of the same dimension. It
    returns at most `k` rows for each query, so what is merged stays small.
    """
    vectors = vectors.withColumn("dimension", F.size("vector"))
    queries = vectors.filter(is_query)
    blocks, query_blocks = block_count(vectors.count(), VECTORS_PER_BLOCK), block_count(queries.count(), VECTORS_PER_BLOCK)

    def dealt(rows: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return rows.select("dimension", "vec_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    keys = ("dimension", "q", "v")
    left = dealt(queries, "q", query_blocks, "v", blocks).groupBy(*keys)
    right = dealt(vectors, "v", blocks, "q", query_blocks).groupBy(*keys)

    def compare(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        ids = [t.column("vec_id").to_numpy() for t in (queries, vectors)]
        if len(ids[0]) and len(ids[1]):
            q, v, score = search(ids[0], matrix(queries.column("vector"), len(ids[0])), ids[1], matrix(vectors.column("vector"), len(ids[1])))
        else:
            q, v, score = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
        return pa.table({"query_id": ids[0][q], "vec_id": ids[1][v], "score": score})

    found = left.cogroup(right).applyInArrow(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the `k` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        held = np.flatnonzero(scores >= kth)
    else:
        held = np.arange(len(scores))
    return held[np.lexsort((ids[held], -scores[held]))[:k]]
