"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can come last in its BPE encoding.
An automaton lists the tokens that end at each position; of these, the right
one is the token that covers the whole prefix, or is compatible with the last
token of the prefix before it. Following the stored tokens back from the end
of the word gives its ids.

Two tokens are compatible if BPE leaves a boundary between them. The merges
that could remove it join a token on the right edge of the first with one on
the left edge of the second, while both exist.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm.token_pieces import PieceCache, byte_symbols, special_splitter

# Up to U+017F the letters and numbers are few enough to list. Texts with other
# characters are normalised and cut into words by the tokenizer file's own rules.
LETTERS, NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ſ", "0-9²³¹¼½¾"
UNUSUAL = re.compile("[^\t\n\r -~\xa1-ſ‐-‧]").search
WORDS = re.compile(f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{NUMBERS}]|[^\\s{LETTERS}{NUMBERS}]+").findall
COMPATIBLE_PAIRS = 1_000_000
# Added to the last character of a word, so that its tokens differ from those inside a word.
WORD_END = 0x1000
NEVER = 1 << 60


class PrefixEncoder:
    """Encodes and decodes with a word-level BPE vocabulary (lower case, white space dropped)."""

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        model = definition["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not self.suffix:
            raise ValueError("a BPE tokenizer file with an end-of-word suffix is needed")
        self.special, self.splitter = special_splitter(definition)
        vocab = {t: i for t, i in model["vocab"].items() if t not in self.special}
        self.token_of = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.length = {}
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            symbols = self.marked(token.removesuffix(self.suffix)) if token.endswith(self.suffix) else token
            self.length[i] = len(symbols)
            self.matches.add_word(symbols, i)
        self.matches.make_automaton()
        self.merge_rank = {}
        parts = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = (vocab[left], vocab[right])
            self.merge_rank[pair] = rank
            parts[vocab[left + right]] = (*pair, rank)
        self.right_edge = {i: self.edge(i, 1, parts) for i in vocab.values()}
        self.left_edge = {i: self.edge(i, 0, parts) for i in vocab.values()}
        self.symbols = byte_symbols()
        self.rules = Tokenizer.from_str(definition_json)
        self.compatible = {}
        self.words = PieceCache(self.word_ids)
        self.chunks = PieceCache(self.encode_chunk)

    @staticmethod
    def marked(word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + WORD_END)

    @staticmethod
    def edge(token: int, side: int, parts: dict) -> list[tuple[int, int]]:
        """Tokens that lie on one edge of `token` while BPE builds it, each with the merge that uses it up."""
        out, until = [(token, NEVER)], 0
        while token in parts:
            until = parts[token][2]
            token = parts[token][side]
            out.append((token, until))
        return out

    def keep_boundary(self, first: int, second: int) -> bool:
        """Whether BPE encodes the two tokens' joined text as just these tokens.

        Of equal merges, BPE does the leftmost first; so a merge over the
        boundary comes after an equal one in `first`, and before one in `second`.
        """
        for a, a_until in self.right_edge[first]:
            for b, b_until in self.left_edge[second]:
                rank = self.merge_rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def word_ids(self, word: str) -> list[int]:
        """Ids of one normalised word."""
        return self.symbol_ids("".join(map(self.symbols.__getitem__, word.encode())))

    def symbol_ids(self, symbols: str) -> list[int]:
        """Ids of one word given as the vocabulary's byte characters."""
        symbols = self.marked(symbols)
        last: list[int | None] = [None] * (len(symbols) + 1)
        compatible, length = self.compatible, self.length
        for end, token in self.matches.iter(symbols):
            end += 1
            if last[end] is not None:
                continue
            start = end - length[token]
            if start:
                pair = (last[start], token)
                keeps = compatible.get(pair)
                if keeps is None:
                    if len(compatible) >= COMPATIBLE_PAIRS:
                        compatible.clear()
                    keeps = compatible[pair] = self.keep_boundary(*pair)
                if not keeps:
                    continue
            last[end] = token
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= length[last[at]]
        return ids[::-1]

    def encode_chunk(self, chunk: str) -> tuple[bytes, str]:
        """Encode text without white space."""
        words = WORDS(unicodedata.normalize("NFC", chunk).lower())
        return self.packed([i for word in words for i in self.words[word]])

    def encode_unusual(self, text: str) -> tuple[bytes, str]:
        """Encode text whose characters need the tokenizer file's own Unicode tables."""
        words = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))
        return self.packed([i for symbols, _ in words for i in self.symbol_ids(symbols)])

    def packed(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, dtype="<u4").tobytes(), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by spaces, as for a vocabulary that names no decoder."""
        return " ".join(map(self.token_of.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, str]:
        """The text's ids (little-endian unsigned 32-bit integers) and their decoded text."""
        encoded = []
        for part in self.splitter.split(text) if self.splitter and self.splitter.search(text) else [text]:
            if part in self.special:
                encoded.append((self.special[part].to_bytes(4, "little"), part))
            elif UNUSUAL(part):
                encoded.append(self.encode_unusual(part))
            else:
                encoded.extend(self.chunks.all(part.split()))
        encoded = [e for e in encoded if e[0]]
        if not encoded:
            return b"", ""
        ids, texts = zip(*encoded)
        return b"".join(ids), " ".join(texts)


@functools.lru_cache(maxsize=1)
def prefix_encoder(definition_json: str) -> PrefixEncoder:
    """One encoder per Python worker, so its caches outlive a task."""
    return PrefixEncoder(definition_json)


def encode_and_decode(docs: DataFrame, definition_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids.

    Returns the id column, `n_tokens`, `ids` (binary, little-endian unsigned
    32-bit integers) and `decoded`. A null text counts as empty and gives no
    tokens; repeated rows stay repeated; an empty table gives an empty result.
    Other columns of `docs` are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = prefix_encoder(definition.value)
        for batch in batches:
            encoded = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
            ids = [e[0] for e in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array([e[1] for e in encoded], pa.string())],
                names=["id", "n_tokens", "ids", "decoded"],
            )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    out = rows.mapInArrow(encode, f"id {kind}, n_tokens long, ids binary, decoded string")
    return out.withColumnRenamed("id", id_column)


def encoding_digests(docs: DataFrame, definition_json: str) -> DataFrame:
    """Per document: token count and SHA-256 of the ids and of the decoded text."""
    encoded = encode_and_decode(docs, definition_json)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
