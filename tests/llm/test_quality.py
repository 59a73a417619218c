"""The quality network: held-out accuracy, responses against a plain loop, and odd tables. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tallyloom.llm import quality


def sentence(chance: random.Random, good: bool) -> str:
    words = ["".join(chance.choices("aeioulnrst", k=chance.randrange(2, 8))) for _ in range(chance.randrange(5, 60))]
    return " ".join(words) + "." if good else "$$ ".join(words)


def test_held_out_texts_are_told_apart(spark):
    chance = random.Random(6)
    rows = [(i, sentence(chance, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.score_quality(table.select("doc_id", "text", F.lit("x").alias("score")), table.select("doc_id", "quality")).collect()
    assert len(got) == 400 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    unseen = [r for r in got if r.held_out]
    assert 90 < len(unseen) < 180
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in unseen) >= 0.95 * len(unseen)


def test_the_whole_text_counts(monkeypatch):
    network = quality.new_network()
    chance = random.Random(2)
    for size in (0, 1, quality.CHUNK, quality.CHUNK + 1, 3_000):
        data = quality.text_bytes("".join(chance.choices("abcé ", k=size)))
        starts = range(0, len(data) - quality.CHUNK + 1, quality.HOP)
        each = np.array([network.vectors[data[s : s + quality.CHUNK]].ravel() @ network.filters for s in starts])
        for at_once in (7, quality.CHUNKS_AT_ONCE):
            monkeypatch.setattr(quality, "CHUNKS_AT_ONCE", at_once)
            best, places = quality.responses(network, data)
            assert np.allclose(best, each.max(axis=0), atol=1e-5)
            assert np.allclose(each[places // quality.HOP, np.arange(quality.FILTERS)], best, atol=1e-5)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x" * 500_000), (3, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in quality.score_quality(docs, none).collect()] == [(0.5, 1)] * 5
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (9, 1)], "doc_id long, quality int")
    assert quality.score(docs, quality.train(docs, labels)).count() == 5
    assert quality.score_quality(docs.limit(0), labels).count() == 0
