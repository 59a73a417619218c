"""Cleans a document table and packs it for training, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; `run` writes
every stage's result as Parquet in the shared storage and gives it to the next
one. All but the last return the columns that they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import language_id, near_dedup, packing, secrets
from tallyloom.llm.common import corpus_table, stored
from tallyloom.llm.jobs import tokenizer_definition


# Nearly all prose in a known language scores 0.5 and more, even a few words of it; random letters
# and foreign scripts come near one over the number of languages.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a known language: null, without a letter, or unlike all of them.

    The score decides on documents without a label only; labelled ones with a letter
    stay. Without labelled rows no language is known, and every text with a letter stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    likely = (F.col("score") >= LEAST_SCORE) | F.col("lang").isNotNull()
    return language_id.identify(docs, model).filter((F.col("lang_pred") != language_id.UNDETERMINED) & likely).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, similarity 0.8): that with the least id.

    Ids may be null or repeated: rows are told apart by id and text together.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = near_dedup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_key")).alias("first")
    kept = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(first).select("first._key")
    # Repeated rows have the same key, so the join alone would keep them all.
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key", "doc_id"]).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, access keys and long hexadecimal strings; every document stays."""
    return secrets.mask_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"))


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of `folder`."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
