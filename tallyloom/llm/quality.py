"""Scores the quality of whole texts with a small convolutional network on their bytes.

Each byte becomes a short vector. Learned filters read the text in overlapping
chunks from its first to its last byte; each filter keeps its greatest response
in the text, and a logistic unit combines these into one probability. Texts are
read in stretches of bounded size, so their length doesn't matter.

Training takes place on the driver, on a bounded sample of the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes in a chunk, and from one chunk's start to the next one's.
CHUNK, HOP = 16, 4
FILTERS, BYTE_VALUES = 48, 8
CHUNKS_AT_ONCE = 1 << 14
# The network is fitted on about so many texts of each label, none of them longer than this.
TRAINING_ROWS, LONGEST_BYTES = 1_500, 1 << 15
PLACES = 1 << 40
EPOCHS, BATCH, RATE, DECAY = 12, 32, 0.01, 1e-4


class Network(NamedTuple):
    """Vectors of the bytes, filters over chunks of them, and the weights of the filters' greatest responses."""

    vectors: np.ndarray
    filters: np.ndarray
    floors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def new_network(seed: int = 7) -> Network:
    chance = np.random.default_rng(seed)
    vectors = chance.normal(0, 0.5, (257, BYTE_VALUES))
    filters = chance.normal(0, 1 / np.sqrt(CHUNK * BYTE_VALUES), (CHUNK * BYTE_VALUES, FILTERS))
    return Network(*(a.astype(np.float32) for a in (vectors, filters, np.zeros(FILTERS), chance.normal(0, 0.1, FILTERS), np.zeros(1))))


def text_bytes(text: str | None) -> np.ndarray:
    """The text's UTF-8 bytes from 1 on, padded with 0 to whole chunks; an empty text is one chunk of padding."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    chunks = max(1, -(-(len(data) - CHUNK) // HOP) + 1)
    out = np.zeros((chunks - 1) * HOP + CHUNK, dtype=np.int16)
    out[: len(data)] = data
    out[: len(data)] += 1
    return out


def responses(network: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's greatest response in a text, and the place of the chunk that gives it."""
    best, places = np.full(FILTERS, -np.inf, dtype=np.float32), np.zeros(FILTERS, dtype=np.int64)
    last = len(data) - CHUNK
    for start in range(0, last + 1, CHUNKS_AT_ONCE * HOP):
        held = network.vectors[data[start : start + (CHUNKS_AT_ONCE - 1) * HOP + CHUNK]]
        chunks = np.lib.stride_tricks.sliding_window_view(held.ravel(), CHUNK * BYTE_VALUES)[:: HOP * BYTE_VALUES]
        found = chunks @ network.filters
        top = found.argmax(axis=0)
        value = found[top, np.arange(FILTERS)]
        better = value > best
        best[better], places[better] = value[better], (start + top * HOP)[better]
    return best, places


def probability(network: Network, text: str | None) -> float:
    best, _ = responses(network, text_bytes(text))
    score = np.maximum(best + network.floors, 0) @ network.weights + network.bias[0]
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def gradients(network: Network, data: np.ndarray, label: int, weight: float) -> list[np.ndarray]:
    """Gradients of one text's loss. Only the chunks that gave a greatest response take part."""
    best, places = responses(network, data)
    active = np.maximum(best + network.floors, 0)
    score = np.clip(active @ network.weights + network.bias[0], -30, 30)
    error = np.float32(weight * (1 / (1 + np.exp(-score)) - label))
    back = error * network.weights * (active > 0)
    chunks = data[places[:, None] + np.arange(CHUNK)]
    to_filters = network.vectors[chunks].reshape(FILTERS, -1).T * back
    to_vectors = np.zeros_like(network.vectors)
    np.add.at(to_vectors, chunks, (network.filters * back).T.reshape(FILTERS, CHUNK, BYTE_VALUES))
    return [to_vectors, to_filters, back, error * active, np.array([error])]


def fit(texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, epochs: int = EPOCHS) -> Network:
    """Train on the texts by Adam; `weights` tell how much each text counts."""
    network, chance = new_network(), np.random.default_rng(11)
    means, squares = ([np.zeros_like(p) for p in network] for _ in range(2))
    step, steps = 0, epochs * -(-len(texts) // BATCH)
    for _ in range(epochs):
        order = chance.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            step += 1
            batch = order[at : at + BATCH]
            total = [sum(g) / len(batch) for g in zip(*(gradients(network, texts[i], labels[i], weights[i]) for i in batch))]
            rate = RATE * (1 - step / (steps + 1))
            for p, g, mean, square in zip(network, total, means, squares):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) + DECAY * p)
    return network


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Network | None:
    """Fit a network on documents (`doc_id`, `text`) with labels (`doc_id`, `quality`: 1 good, 0 bad).

    Of each label about `training_rows` documents are drawn by their ids'
    checksum, or all if there are fewer. They count by the label's share among
    all labels. Other values of `quality` don't count; without labelled
    documents there is no network.
    """
    labels = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    counts = {r.quality: r.n for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    upto = F.lit(0)
    for quality, n in counts.items():
        upto = F.when(F.col("quality") == quality, int(PLACES * min(1.0, training_rows / n))).otherwise(upto)
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)) < upto)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter(F.octet_length("text") <= LONGEST_BYTES)
    sample = sorted(texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "quality").collect())
    if not sample:
        return None
    good = np.array([r.quality for r in sample])
    shares = np.array([counts.get(q, 0) / max(1, (good == q).sum()) for q in (0, 1)])
    return fit([text_bytes(r.text) for r in sample], good, shares[good] / shares[good].mean())


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add `score`, the probability that the whole `text` is good, and `predicted`, 1 from 0.5 on and else 0.

    A null text counts as an empty one. Without a network all texts score 0.5.
    Repeated rows stay repeated; other columns stay, unless they have one of
    the two new names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: 0.5 if shared.value is None else probability(shared.value, t)).astype("float64")

    kept = [F.col(c) for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(*kept, scored(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the third that no label is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after training on the labels of two thirds of them."""
    network = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), network).drop("text")
