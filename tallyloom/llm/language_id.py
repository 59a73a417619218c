"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. One weight vector for
each language is trained with follow-the-regularised-leader (FTRL-Proximal),
whose elastic-net penalties leave most weights at exactly zero. A temperature,
fitted on rows that training didn't see, turns the scores into calibrated
probabilities.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 14
LONGEST_NGRAM = 3
# Labelled rows that the classifier is fitted on, as expected from a hash sample. Languages take part
# by their share of the labelled rows, but with LANGUAGE_ROWS each at least, or all that they have.
# Document frequencies come from all labelled rows.
TRAINING_ROWS = 5_000
LANGUAGE_ROWS = 200
PLACES = 1 << 40
UNDETERMINED = "und"


class Penalties(NamedTuple):
    """Learning rate and penalties of the training."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.001


@functools.cache
def letter_table() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed n-grams of 1 to 3 characters; None without any letter.

    Letters count in lower case; what lies between words counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = letter_table()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    after_letter = np.concatenate(([False], letter[:-1]))
    codes = np.concatenate((codes[:0], [32], codes[letter | after_letter], [32])).astype(np.uint32)
    hashes, grams = codes, []
    for size in range(1, LONGEST_NGRAM + 1):
        if size > 1:
            hashes = hashes[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        grams.append((hashes + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(18))
    return np.bincount(np.concatenate(grams), minlength=FEATURES)


def tfidf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that occur and their weights, scaled to length 1."""
    held = np.flatnonzero(counts)
    weights = np.log1p(counts[held]) * idf[held]
    return held, weights / np.sqrt((weights**2).sum())


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int, penalties: Penalties) -> np.ndarray:
    """Weights (classes, features) of a multinomial logistic regression."""
    alpha, beta, l1, l2 = penalties
    z, n = np.zeros((classes, FEATURES)), np.zeros((classes, FEATURES))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for (held, values), label in zip(rows, labels):
            z_held, n_held = z[:, held], n[:, held]
            w = weights(z_held, n_held)
            error = softmax(w @ values)
            error[label] -= 1
            gradient = error[:, None] * values
            grown = n_held + gradient**2
            z[:, held] = z_held + gradient - (np.sqrt(grown) - np.sqrt(n_held)) / alpha * w
            n[:, held] = grown
    return weights(z, n)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray, stand_for: np.ndarray) -> float:
    """The divisor of the scores that makes the labels of unseen rows most likely.

    A row counts as much as the labelled rows that it stands for, so that the
    probabilities hold for the whole table and not for the sample's shares.
    One more row of each language counts as seen for every label, so that
    flawless scores don't end up as certainty.
    """
    wanted = np.full(scores.shape, 1 / (len(labels) + scores.shape[1]))
    wanted[np.arange(len(labels)), labels] *= len(labels) + 1
    candidates = np.geomspace(0.05, 20, 60)
    likely = [stand_for @ (wanted * np.log(softmax(scores / t) + 1e-12)).sum(axis=1) for t in candidates]
    return float(candidates[int(np.argmax(likely))])


class Model(NamedTuple):
    """Languages, their weights over the temperature, and inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without letters."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        held, values = tfidf(counts, self.idf)
        likely = softmax(self.weights[:, held] @ values)
        best = int(likely.argmax())
        return self.languages[best], float(likely[best])


class Seen(NamedTuple):
    """Of labelled texts with a letter: how many hold each feature, how many each language has, and its least place."""

    features: np.ndarray
    languages: dict[str, int]
    least: dict[str, int]


def survey(labelled: DataFrame) -> Seen:
    """Count features and languages in one pass over `text`, `lang` and `place`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, languages, least = np.zeros(FEATURES, dtype=np.int64), Counter(), {}
        for batch in batches:
            for text, lang, place in zip(*(column.to_pylist() for column in batch.columns)):
                counts = ngram_counts(text)
                if counts is not None:
                    features += counts > 0
                    languages[lang] += 1
                    least[lang] = min(place, least.get(lang, place))
        held = np.flatnonzero(features)
        rows = [(int(i), None, int(features[i]), None) for i in held] + [(None, lang, n, least[lang]) for lang, n in languages.items()]
        kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64())
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["feature", "lang", "texts", "least"])

    counted = labelled.select("text", "lang", "place").mapInArrow(count, "feature int, lang string, texts long, least long")
    seen = Seen(np.zeros(FEATURES, dtype=np.int64), {}, {})
    for row in counted.groupBy("feature", "lang").agg(F.sum("texts").alias("texts"), F.min("least").alias("least")).collect():
        if row.feature is None:
            seen.languages[row.lang], seen.least[row.lang] = row.texts, row.least
        else:
            seen.features[row.feature] = row.texts
    return seen


def train(labelled: DataFrame, training_rows: int = TRAINING_ROWS, penalties: Penalties = Penalties(), language_rows: int = LANGUAGE_ROWS) -> Model:
    """Fit a model on the columns `doc_id`, `text` and `lang`; rows without a language don't count.

    The model knows every language that a labelled text with a letter has,
    however rare it is among them.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PLACES)).alias("place")
    labelled = labelled.filter(F.col("lang").isNotNull()).select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).select("text", "lang", place)
    seen = survey(labelled)
    total = sum(seen.languages.values())
    idf = np.log((1 + total) / (1 + seen.features)) + 1
    if not total:
        return Model([], np.zeros((0, FEATURES)), idf)
    # The row in a language's least place is always drawn.
    drawn = {lang: max(seen.least[lang] + 1, int(PLACES * min(1.0, max(training_rows / total, language_rows / n)))) for lang, n in seen.languages.items()}
    limits = labelled.sparkSession.createDataFrame(list(drawn.items()), "lang string, upto long")
    sampled = labelled.join(F.broadcast(limits), "lang").filter("place < upto").select("place", "text", "lang")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, text, lang in zip(*(batch.column(n).to_pylist() for n in ("place", "text", "lang"))):
                counts = ngram_counts(text)
                if counts is not None:
                    held, values = tfidf(counts, idf)
                    rows.append((place, lang, held.astype("<u2").tobytes(), values.astype("<f4").tobytes()))
            kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary())
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["place", "lang", "held", "weights"])

    # Places are compared by the share of the language's limit, so that a rare language isn't fitted in one go.
    rows = sampled.mapInArrow(vectors, "place long, lang string, held binary, weights binary").collect()
    rows.sort(key=lambda r: (r.place / drawn[r.lang], r))
    languages = sorted(seen.languages)
    examples = [(np.frombuffer(r.held, "<u2").astype(np.int64), np.frombuffer(r.weights, "<f4").astype(np.float64)) for r in rows]
    labels = np.array([languages.index(r.lang) for r in rows])
    # Every tenth row of each language stays unseen.
    met: Counter[str] = Counter()
    unseen = np.zeros(len(rows), dtype=bool)
    for i, r in enumerate(rows):
        met[r.lang] += 1
        unseen[i] = met[r.lang] % 10 == 0
    fitted = [e for e, u in zip(examples, unseen) if not u]
    epochs = max(2, min(20, 10_000 // len(rows)))
    weights = train_ftrl(fitted, labels[~unseen], len(languages), epochs, penalties)
    if unseen.any():
        scores = np.array([weights[:, held] @ values for (held, values), u in zip(examples, unseen) if u])
        stand_for = np.array([seen.languages[lang] / met[lang] for lang in languages])
        weights = weights / fit_temperature(scores, labels[unseen], stand_for[labels[unseen]])
    return Model(languages, weights, idf)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add `lang_pred` and `score` to `docs`, from the whole `text` of each row.

    A text that is null or has no letter gives `und` and 0. Repeated rows stay
    repeated; other columns stay, unless they have one of the two new names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    kept = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*kept).alias("row"), predicted(F.col("text").cast("string")).alias("found"))
    return rows.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def fold(doc_id: Column) -> Column:
    """Which fifth of the documents an id belongs to."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language after training on four fifths of the labelled ones."""
    held_out = fold(F.col("doc_id")) == 0
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
