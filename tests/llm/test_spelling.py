"""Spelling variants on small tables, against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyloom.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-n, o) for o, n in words.items() if one_apart(w, o)) for w in words}
    form = {w: o[0][1] if o and -o[0][0] >= 2 * words[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def rows(df) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_equal_all_pairs(spark):
    chance = random.Random(3)
    counts = Counter()
    for _ in range(25):
        word = "".join(chance.choices("abcdeé", k=chance.randrange(4, 9)))
        counts[word] += chance.randrange(2, 60)
        for _ in range(12):
            at, kind = chance.randrange(len(word)), chance.randrange(3)
            edited = word[:at] + ("" if kind == 0 else chance.choice("abcdeé")) + word[at + (kind != 1) :]
            counts[edited] += chance.randrange(1, 9)
    runs = spark.createDataFrame(list(counts.items()), "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    assert rows(spelling.variant_groups(runs)) == expected(counts)


def test_words_of_texts(documents):
    texts = [None, "", "12 !?", "Colour colour COLOUR, colour;colour-colour", "color color\ncolor", "ÉCOLE École", "école'école école"]
    got = rows(spelling.spelling_variants(documents(enumerate(texts))))
    assert got == {"colour": (None, "colour", 6, 1, None), "color": ("colour", "colour", 3, 1, 6), "école": (None, "école", 3, 0, None)}


def test_equals_and_repeats(documents):
    # "aaaaa" and "aaaaaa" have many equal edits; the two near words of "bitter" occur equally often.
    text = " ".join(["aaaaa"] * 3 + ["aaaaaa"] * 9 + ["bitter"] * 3 + ["batter"] * 6 + ["butter"] * 6)
    got = rows(spelling.spelling_variants(documents([(1, text)])))
    assert got["aaaaa"] == ("aaaaaa", "aaaaaa", 3, 1, 9)
    assert got["bitter"] == ("batter", "batter", 3, 2, 6)
    assert got["batter"] == (None, "batter", 6, 2, None)


def test_very_long_words_and_no_words(documents):
    long = "ab" * 20_000
    got = rows(spelling.spelling_variants(documents([(i, t) for i, t in enumerate([long] * 3 + [long + "c"] * 6)])))
    assert got == {long: (long + "c", long + "c", 3, 1, 6), long + "c": (None, long + "c", 6, 1, None)}
    assert rows(spelling.spelling_variants(documents([]))) == {}
