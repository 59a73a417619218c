"""End-to-end jobs on the document tables, each taking a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm import chat_format, cover_tree, hamming_search, language_id, near_dedup, packing, prefix_bpe, quality, secrets, sharding, url_filter
from tallyloom.llm.common import corpus_table
from tallyloom.session import storage_root


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact word-level BPE ids of every document and their decoded text, as digests."""
    return prefix_bpe.encoding_digests(corpus_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    return secrets.secret_digests(corpus_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack_documents(corpus_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, with a calibrated probability."""
    return language_id.identify_languages(corpus_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(corpus_table(spark, folder, "documents"), words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good text, learned from the `labels` table."""
    return quality.score_quality(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))


# Hosts and paths with a fixed verdict; each covers its subdomains and all that lies below its path.
LISTED = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = corpus_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, url_filter.listing(pages, LISTED)).drop("url")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal counts, equal texts together."""
    return sharding.sharded_documents(corpus_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue from the side of each participant, with loss masks."""
    return chat_format.perspectives(corpus_table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate nearest neighbours of every twentieth embedding."""
    return hamming_search.nearest_embeddings(shared_embeddings(spark, folder))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Exact highest integer inner products of every hundredth embedding."""
    return cover_tree.highest_integer_products(shared_embeddings(spark, folder))


def shared_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings table, with the checkpoint folder set that the searches write to."""
    storage_root(spark)
    return corpus_table(spark, folder, "embeddings")
