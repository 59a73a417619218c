"""Stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_only_texts_in_a_known_language_stay(spark):
    chance = random.Random(6)
    syllables = {"aa": "ka lo mi tu re", "bb": "sch ung ein ber tz", "cc": "ou eau que la ment", "dd": "xi wo hy do"}
    rows = [(lang, " ".join("".join(chance.choices(syllables[lang].split(), k=3)) for _ in range(20))) for lang in syllables for _ in range(40)]
    # Made up for the test: a text in a script that no labelled row has, and texts without letters.
    odd = [(500, "\u0416\u0449\u042d \u042e\u0424\u0416 \u0429\u042d\u042e", None), (501, "12 !?", "aa"), (502, None, "aa"), (503, rows[0][1], None)]
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)] + odd, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(len(rows)), 503}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, unlabelled, "").collect()} == {*range(len(rows)), 500, 503}


def test_null_and_repeated_ids_lose_no_text(documents, spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[4]), (8, texts[4]), (None, texts[4])]
    kept = corpus_pipeline.one_of_each_group(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, texts[0]), (0, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4])]
