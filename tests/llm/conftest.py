"""Small tables for the corpus operators, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest

# All texts in these tests, secrets and chat turns included, are made up.


@pytest.fixture(scope="session")
def tokenizer():
    """Reads a tokenizer file from the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")

    def read(name: str) -> str:
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            return file.read()

    return read


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from (doc_id, text) rows, with further columns whose names the operators use too."""

    def build(rows):
        clashing = "doc_id long, text string, lang string, node string, length int, row int, shard int, secrets string"
        return spark.createDataFrame([(i, t, "xx", "n", 1, 2, 3, "s") for i, t in rows], clashing)

    return build
