"""Byte-level BPE ids of whole texts, with a bounded cache of words per worker."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np
import tiktoken

# Pre-token pattern of byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)").search
# The pattern engine follows white space back step by step, which overflows its stack on very long runs.
LONG_SPACE = 10_000
SPACE_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
CACHED_PIECES = 200_000
LONGEST_CACHED = 48


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


class PieceCache:
    """Remembers the encoded form of up to twice `CACHED_PIECES` pieces of text, the latest used ones."""

    def __init__(self, encode: Callable[[str], object]):
        self.encode = encode
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def __getitem__(self, piece: str):
        value = self.known.get(piece)
        if value is None:
            value = self.older.get(piece) or self.encode(piece)
            if len(piece) <= LONGEST_CACHED:
                if len(self.known) >= CACHED_PIECES:
                    self.known, self.older = {}, self.known
                self.known[piece] = value
        return value

    def all(self, pieces: list[str]) -> list:
        """The encoded form of each piece."""
        found = list(map(self.known.get, pieces))
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            found[at] = self[pieces[at]]
        return found


def special_splitter(definition: dict) -> tuple[dict[str, int], re.Pattern | None]:
    """Special tokens of a tokenizer file, and a pattern that cuts a text at them."""
    special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
    if not special:
        return special, None
    longest_first = sorted(special, key=len, reverse=True)
    return special, re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")


class ByteLevelEncoder:
    """Encodes texts to the ids that the tokenizer file `definition` describes."""

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        if definition["model"]["type"] != "BPE" or definition["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("a byte-level BPE tokenizer file is needed")
        to_byte = {s: b for b, s in byte_symbols().items()}
        self.special, self.splitter = special_splitter(definition)
        ranks = {
            bytes(to_byte[s] for s in token): i for token, i in definition["model"]["vocab"].items() if token not in self.special
        }
        merged = [ranks[bytes(to_byte[s] for s in "".join(m if isinstance(m, list) else m.split(" ")))] for m in definition["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        bpe = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.plain = lambda text: np.array(bpe.encode_ordinary(text), dtype="<u4").tobytes()
        whole = tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.white_space = lambda text: np.array(whole.encode_ordinary(text), dtype="<u4").tobytes()
        self.spaced = PieceCache(lambda word: self.plain(" " + word))

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if self.splitter is None or not self.splitter.search(text):
            return self.encode_ordinary(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.encode_ordinary(part)
            for part in self.splitter.split(text)
        )

    def encode_ordinary(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A very long run of white space is one pre-token, except for its last
        character if more text follows.
        """
        out, at = [], 0
        for run in SPACE_RUN.finditer(text) if len(text) >= LONG_SPACE else ():
            end = run.end() - (run.end() < len(text))
            out += [self.encode_words(text[at : run.start()]), self.white_space(text[run.start() : end])]
            at = end
        return b"".join(out) + self.encode_words(text[at:])

    def encode_words(self, text: str) -> bytes:
        """Ids of a text without very long white space.

        A space before a visible character always begins a pre-token, so the
        words between such spaces are encoded apart, each with its space.
        """
        if SPACE_BEFORE_SPACE(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(self.spaced.all(words))


@functools.lru_cache(maxsize=1)
def byte_level_encoder(definition_json: str) -> ByteLevelEncoder:
    """One encoder per Python worker, so its cache outlives a task."""
    return ByteLevelEncoder(definition_json)
