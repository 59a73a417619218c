"""Groups spelling variants: words that differ by one letter, led by the commonest of them.

Letters are hashed to a few symbols. Each word is reduced to its symbols, and
all strings one edit away from them are listed. Only words whose reduced forms
meet there are compared letter by letter. A few symbols keep that list short
(32 entries for each letter, where the full alphabet needs some 180), and still
tell most words apart. A Bloom filter of the reduced words, of bounded size,
drops most entries that no word has before they move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bloom import build_filter, may_hold
from tallyloom.llm.common import stored
from tallyloom.llm.components import ends

# Letters of words: A to Z, a to z, and U+00C0 to U+00FF.
WORD = r"([A-Za-zÀ-ÿ]+)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_WORD, FEWEST_USES = 5, 3
# How many times commoner than a word its correct form must be.
DOMINANCE = 2
SYMBOLS = 16
# Reduced words are compared by their value as a polynomial of this base, modulo 2^64.
BASE = 0x5851F42D4C957F2D


def word_runs(docs: DataFrame) -> DataFrame:
    """Every run of letters in `text` as a `word`, with the row's `doc_id`; only A to Z change to small letters."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD))).alias("run"))
    # `lower` is faster, and the same for words of ASCII letters alone.
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("word"))


class Reduced:
    """Words as symbols: of each letter its symbol, from 1, and its place; of each word its length and whole value."""

    def __init__(self, words: pa.Array) -> None:
        texts = words.to_pylist()
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
        self.symbols = ((letters * np.uint32(0x9E3779B1) >> np.uint32(16)) % np.uint32(SYMBOLS) + np.uint32(1)).astype(np.uint64)
        self.lengths = np.array([len(t) for t in texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.places = np.arange(len(letters)) - np.repeat(self.starts, self.lengths)
        longest = max(self.lengths, default=0)
        self.powers = np.cumprod(np.concatenate(([1], np.full(longest, BASE))).astype(np.uint64), dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.symbols * self.powers[self.places], dtype=np.uint64)))
        self.values = self.sums[self.starts + self.lengths] - self.sums[self.starts]


def neighbours(words: Reduced) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values of the reduced words and of all strings one edit away, with the word that each is for, none twice.

    Comes in pieces, one for each kind of edit and symbol, so that a very long
    word doesn't fill the memory with its whole neighbourhood at once.
    """
    each = np.arange(len(words.lengths))
    owners = np.repeat(each, words.lengths)
    whole, symbols, power = words.values[owners], words.symbols, words.powers[words.places]
    before = words.sums[:-1] - words.sums[words.starts][owners]
    after = whole - before - symbols * power
    yield each, words.values

    # Leaving out either of two equal neighbours gives the same string.
    first_of_run = (words.places == 0) | (symbols != np.concatenate((symbols[:1], symbols[:-1])))
    yield owners[first_of_run], (before + after * np.uint64(pow(BASE, -1, 1 << 64)))[first_of_run]
    moved = (whole - before) * np.uint64(BASE)
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        other = symbols != symbol
        yield owners[other], (whole + (symbol - symbols) * power)[other]
        # A symbol put in before its equal gives the same string as one put in behind it.
        yield owners[other], (before + symbol * power + moved)[other]
        yield each, words.values + symbol * words.powers[words.lengths]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of ids from `vocabulary` (`id`, `word`), each once, whose words differ by exactly one letter."""

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(Reduced(batch.column(1)).values.view(np.int64))], names=["b", "value"])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for owners, values in neighbours(Reduced(batch.column(1))):
                values = values.view(np.int64)
                held = may_hold(known.value, values)
                yield pa.RecordBatch.from_arrays([pa.array(ids[owners[held]]), pa.array(values[held])], names=["a", "value"])

    words = vocabulary.select("id", "word")
    own = stored(words.mapInArrow(reduced, "b long, value long"), "reduced-words")
    known = vocabulary.sparkSession.sparkContext.broadcast(build_filter(own.select(F.col("value").alias("hash"))))
    # Neighbourhoods are symmetric, so each pair is met from its smaller id.
    met = words.mapInArrow(edited, "a long, value long").join(own, "value").filter("a < b").select("a", "b")
    for side in ("a", "b"):
        met = met.join(words.select(F.col("id").alias(side), F.col("word").alias(f"word_{side}")), side)
    return met.filter(F.levenshtein("word_a", "word_b", 1) == 1).select("a", "b")


def variant_groups(runs: DataFrame) -> DataFrame:
    """Count the words of `runs` (column `word`) and lead each to the spelling that it is likely a variant of.

    Returns `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word of
    at least 5 letters that occurs at least 3 times. Words are near if one
    inserted, deleted or replaced letter turns one into the other. A word's
    `form` is the commonest near word (of equals, the first in code-point
    order), if it occurs at least twice as often; else null. `root` is where
    the forms lead in the end: the word itself, if it has none. Words that are
    null count as none, and no words give an empty table.
    """
    counts = runs.filter(F.length("word") >= SHORTEST_WORD).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.filter(F.col("n") >= FEWEST_USES).withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    pairs = stored(near_words(vocabulary), "near-words")
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = vocabulary.select(F.col("id").alias("b"), F.struct((-F.col("n")).alias("less"), "word").alias("other"))
    best = links.join(others, "b").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    led = vocabulary.join(best, "id", "left").withColumn("form_n", F.when(-F.col("best.less") >= DOMINANCE * F.col("n"), -F.col("best.less")))
    led = led.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    led = stored(led, "word-forms")
    roots = ends(led.select(F.col("word").alias("node"), F.coalesce("form", "word").alias("root")))
    return led.join(roots.withColumnRenamed("node", "word"), "word").select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The `variant_groups` of all words in `text`; null texts have none, and other columns are ignored."""
    return variant_groups(word_runs(docs))
