"""Exact top-k search by inner product, with cover trees over queries and vectors.

A node of a tree covers its points with a ball. The inner product of any query
in one ball and any vector in another is bounded by the balls' centres and
radii, so a pair of nodes is skipped when its bound lies below the worst k-th
score among the queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.vector_blocks import best_in_blocks, usable

LEAF = 128
# A node whose points need more balls of half its radius is a leaf: such points lie
# about equally far apart, and smaller balls would exclude nothing.
MOST_CHILDREN = 32


class Node(NamedTuple):
    """Points (positions), and the ball that covers them."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None, centre: np.ndarray | None = None) -> Node:
    """Cover points with balls of half the radius, each centred on a point that no earlier ball covers."""
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points].mean(axis=0) if centre is None else centre
    radius = float(np.sqrt(((vectors[points] - centre) ** 2).sum(axis=1).max()))
    children, left = [], points
    if len(points) > LEAF and radius > 0:
        while len(left):
            if len(children) == MOST_CHILDREN:
                return Node(points, centre, radius, [])
            first = vectors[left[0]]
            inside = ((vectors[left] - first) ** 2).sum(axis=1) <= (radius / 2) ** 2
            children.append((left[inside], first))
            left = left[~inside]
    return Node(points, centre, radius, [cover_tree(vectors, *child) for child in children])


class Search:
    """A dual-tree search of one block; keeps each query's best `k` so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pending = [(np.inf, cover_tree(self.queries), cover_tree(self.vectors))]
        while pending:
            bound, q, v = pending.pop()
            # An equal score may still win by its smaller id.
            if bound < self.scores[q.points, -1].min():
                continue
            if not q.children and not v.children:
                self.compare(q.points, v.points)
                continue
            pairs = [(a, b) for a in q.children or [q] for b in v.children or [v]]
            pending += sorted(((self.bound(a, b), a, b) for a, b in pairs), key=lambda p: p[0])
        rows, places = np.nonzero(self.found >= 0)
        return rows, self.found[rows, places], self.scores[rows, places]

    @staticmethod
    def bound(q: Node, v: Node) -> float:
        lengths = np.linalg.norm(q.centre), np.linalg.norm(v.centre)
        most = q.centre @ v.centre + lengths[0] * v.radius + lengths[1] * q.radius + q.radius * v.radius
        return most + 1e-9 * (1 + abs(most))

    def compare(self, q: np.ndarray, v: np.ndarray) -> None:
        for at in range(0, len(q), 256):
            rows = q[at : at + 256]
            scores = self.queries[rows] @ self.vectors[v].T
            scores[self.query_ids[rows][:, None] == self.ids[v]] = -np.inf
            kth = self.scores[rows, -1]
            if len(v) > self.k:
                kth = np.maximum(kth, np.partition(scores, len(v) - self.k, axis=1)[:, len(v) - self.k])
            for i, row in enumerate(rows):
                better = np.flatnonzero((scores[i] >= kth[i]) & (scores[i] > -np.inf))
                if len(better):
                    held = self.found[row] >= 0
                    found = np.concatenate((self.found[row][held], v[better]))
                    score = np.concatenate((self.scores[row][held], scores[i][better]))
                    best = np.lexsort((self.ids[found], -score))[: self.k]
                    self.found[row, : len(best)], self.scores[row, : len(best)] = found[best], score[best]


def highest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's `k` highest inner products: `query_id`, `rank`, `vec_id`, `score`.

    Takes `vec_id` and `vector` (doubles); `is_query` selects the queries by
    `vec_id`. A query isn't compared with itself; ties go to the smaller id. With
    fewer than `k` vectors, all are returned. Sums of whole numbers are exact up
    to 2^53.
    """
    return best_in_blocks(vectors, is_query, lambda *block: Search(*block, k).run(), k)


def highest_integer_products(embeddings: DataFrame) -> DataFrame:
    """The 10 highest integer inner products of every hundredth vector, in steps of 1/1024.

    Vectors that are null, empty or hold a null or non-finite component take no
    part; repeated rows count once.
    """
    whole = F.transform("vector", lambda x: F.floor(x * 1024).cast("double"))
    vectors = usable(embeddings, zero=True).withColumn("vector", whole).checkpoint()
    return highest(vectors, F.col("vec_id") % 100 == 0).withColumn("score", F.col("score").cast("long"))
