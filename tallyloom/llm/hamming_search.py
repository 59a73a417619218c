"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become bits: the signs of their coordinates after rotations that are
learned to lose little (iterative quantisation). A code is cut into substrings,
and each substring is indexed by its value. Two codes within a Hamming radius
have some substring within that radius over the number of substrings, so the
union of the matching lists holds every code in the radius. These are then
ranked by the inner product of the original vectors.

The radius follows from the results: it grows until a query has enough
candidates, and then once more to where vectors as near as the last of them
have their codes.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.vector_blocks import best_in_blocks, top, usable

CODE_BITS = 256
# Vectors that the rotations are learned on, as expected from a hash sample of the ids.
SAMPLE = 10_000
# By how many standard deviations the radius exceeds the expected distance of a neighbour's code.
MARGIN = 2.0


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a coordinate that gives all vectors one length, so that angles order them as inner products do."""
    rest = np.sqrt(np.maximum(0.0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack((vectors, rest))


def learn_rotations(sample: np.ndarray, seed: int = 0, rounds: int = 20) -> np.ndarray:
    """Rotations, side by side, whose coordinates lie close to the corners of a cube."""
    size = sample.shape[1]
    random = np.random.default_rng(seed)
    scaled = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    rotations = []
    for _ in range(-(-CODE_BITS // size)):
        rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
        for _ in range(rounds if len(sample) > size else 0):
            u, _, v = np.linalg.svd(scaled.T @ np.sign(scaled @ rotation))
            rotation = u @ v
        rotations.append(rotation)
    return np.hstack(rotations)


@functools.cache
def distances() -> np.ndarray:
    """Hamming distance of any two bytes."""
    values = np.arange(256, dtype=np.uint8)
    return np.bitwise_count(values[:, None] ^ values)


class CodeIndex:
    """An index of one block's codes by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.size = codes, codes.shape[1]
        values = np.arange(256, dtype=np.uint8)
        # The list of each byte's value, as a bit for every code.
        self.lists = [np.packbits(codes[:, j] == values[:, None], axis=1) for j in range(self.size)]
        self.near = functools.cache(self.lists_within)

    def lists_within(self, radius: int) -> list[np.ndarray]:
        """For each byte and value: the codes whose byte differs from it by at most `radius` bits."""
        close = distances() <= radius
        return [np.stack([np.bitwise_or.reduce(lists[c], axis=0) for c in close]) for lists in self.lists]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes within a Hamming distance of `radius`."""
        near = self.near(min(8, radius // self.size))
        union = near[0][code[0]].copy()
        for j in range(1, self.size):
            union |= near[j][code[j]]
        held = np.flatnonzero(np.unpackbits(union, count=len(self.codes)))
        return held[np.bitwise_count(self.codes[held] ^ code).sum(axis=1) <= radius]


def nearest(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` vectors with the largest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Takes `vec_id` and `embedding`; `is_query` selects the queries by `vec_id`. A
    query isn't its own neighbour. Vectors that are null, empty, all zeros or hold
    a null or non-finite component take no part; repeated rows count once, and
    ties go to the smaller id. With fewer than `k` vectors, all are returned.
    """
    vectors = usable(embeddings, zero=False).checkpoint()
    total = vectors.count()
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    place = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = vectors.filter(place < int(1_000_000 * min(1.0, SAMPLE / max(1, total)))).collect()
    by_size: dict[int, list] = {}
    for row in sorted(sample):
        by_size.setdefault(len(row.vector), []).append(row.vector)
    learned = vectors.sparkSession.sparkContext.broadcast({n: learn_rotations(lifted(np.array(rows), longest)) for n, rows in by_size.items()})

    def search(query_ids, queries, ids, vectors):
        size = vectors.shape[1]
        rotations = learned.value.get(size)
        if rotations is None:
            rotations = learn_rotations(np.zeros((0, size + 1)))
        bits = rotations.shape[1]
        index = CodeIndex(np.packbits(lifted(vectors, longest) @ rotations > 0, axis=1))
        lengths = np.linalg.norm(queries, axis=1)
        codes = np.packbits(queries @ rotations[:-1] > 0, axis=1)
        found = []
        for q, code in enumerate(codes):
            radius, settled = index.size - 1, False
            while True:
                held = index.within(code, radius)
                held = held[ids[held] != query_ids[q]]
                scores = vectors[held] @ queries[q]
                if settled or radius >= bits:
                    break
                if len(held) < k:
                    radius += index.size
                    continue
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                share = np.arccos(np.clip(worst / (lengths[q] * longest), -1, 1)) / np.pi
                needed = int(bits * share + MARGIN * np.sqrt(bits * share * (1 - share)))
                if needed <= radius:
                    break
                radius, settled = needed, True
            best = top(scores, ids[held], k)
            found.append((np.full(len(best), q), held[best], scores[best]))
        return tuple(map(np.concatenate, zip(*found)))

    return best_in_blocks(vectors, is_query, search, k)


def nearest_embeddings(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(embeddings, F.col("vec_id") % 20 == 0)
