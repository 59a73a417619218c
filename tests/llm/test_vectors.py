"""Vector searches against all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm import cover_tree, hamming_search


def embeddings(spark, odd: bool = True):
    random = np.random.default_rng(1)
    centres = random.standard_normal((12, 16))
    vectors = centres[random.integers(0, 12, 400)] + 0.3 * random.standard_normal((400, 16))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    strange = [(900, None, 0), (920, [float("nan")] * 16, 0), (940, [None] * 16, 0), (960, [], 0), rows[0], rows[1]]
    return vectors, spark.createDataFrame(rows + strange * odd, "vec_id long, embedding array<float>, dimension int")


def test_cover_tree_is_exact(spark):
    vectors, table = embeddings(spark)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 1024)
    rows = cover_tree.highest_integer_products(table).collect()
    for query in range(0, 400, 100):
        scores = whole @ whole[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(400), -scores))[:10]
        got = [(r.vec_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query]
        assert got == [(i, int(scores[i])) for i in best]


def test_hamming_search_finds_most_neighbours(spark):
    vectors, table = embeddings(spark)
    rows = hamming_search.nearest(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in rows if r.query_id == query} & set(np.argsort(-scores)[:20].tolist()))
    assert len(rows) == 400 and hits >= 0.9 * 400


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in hamming_search.nearest_embeddings(few).collect()] == [(0, 1, 1, 0.5)]
    assert [(r.vec_id, r.score) for r in cover_tree.highest_integer_products(few).orderBy("rank").collect()] == [(1, 524288), (2, 0)]
    assert hamming_search.nearest_embeddings(few.limit(0)).count() == 0
    assert cover_tree.highest_integer_products(few.limit(0)).count() == 0
