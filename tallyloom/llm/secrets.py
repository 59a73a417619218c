"""Finds secrets in texts with regular expressions, behind a trigram index.

Each rule's pattern is turned into a Boolean query on trigrams that every match
must hold: a set of clauses, one of which must have all its trigrams in the
text. An inverted index lists the documents of each trigram that some rule asks
for; intersecting its postings leaves a rule's candidates, and only on these
does the pattern run. A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

import itertools
import re._constants as ops
import re._parser as pattern_parser
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLAUSES = 64


class Rule(NamedTuple):
    """A kind of secret; a match counts if `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNED = Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_length=12)
# A run of one character class ends where the class does, so a minimum in the
# pattern finds the same runs as a length test after it.
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", r"[0-9a-f]{16,}")
RULES = (ASSIGNED, ACCESS_KEY, HEX)


def literals(nodes) -> list[str | None]:
    """The strings that a pattern's parts can match, in lower case; None stands for unknown text.

    Each alternative is one string in which None-separated parts are joined by a
    line break, which no trigram may span.
    """
    gap, found = "\n", [""]
    for op, value in nodes:
        if op is ops.LITERAL:
            options = [chr(value).lower()]
        elif op is ops.SUBPATTERN:
            options = literals(value[3])
        elif op is ops.BRANCH:
            options = [o for branch in value[1] for o in literals(branch)]
        elif op is ops.MAX_REPEAT and value[1] == 1:
            options = ["", *literals(value[2])] if value[0] == 0 else literals(value[2])
        elif op is ops.MAX_REPEAT and value[0] > 0:
            options = [gap + o + gap for o in literals(value[2])]
        else:
            options = [gap]
        options = list(dict.fromkeys(options))
        found = [a + b for a, b in itertools.product(found, options)] if len(found) * len(options) <= MAX_CLAUSES else [f + gap for f in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Clauses of trigrams: a text with a match has all trigrams of at least one clause.

    Empty if a match needs no trigram.
    """
    clauses = set()
    for text in literals(pattern_parser.parse(pattern)):
        trigrams = {part[i : i + 3] for part in text.split("\n") for i in range(len(part) - 2)}
        clauses.add(frozenset(t for t in trigrams if t.isascii()))
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def postings(docs: DataFrame, keys: Sequence[str], trigrams: Sequence[str]) -> DataFrame:
    """Inverted index: a row for each document and each of `trigrams` that its text holds in any case."""
    lowered = docs.select(*keys, F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(held).alias("trigram"), *keys)


def rule_spans(rule: Rule) -> Column:
    """Array of (start, end, order) of the rule's matches in `text`, in code points.

    The text between the matches gives their places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("kept"),
    )
    none = F.array().cast("array<struct<start:int,end:int,kept:int>>")
    walked = F.aggregate(
        found,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
            F.when(
                m["kept"] >= rule.min_length,
                F.concat(
                    a["spans"],
                    F.array(F.struct((a["at"] + m["gap"]).alias("start"), (a["at"] + m["gap"] + m["size"]).alias("end"), m["kept"].alias("kept"))),
                ),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
    )
    return F.when(F.col("text").rlike(rule.pattern), walked["spans"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets` to every document: an array of (start, order, end, kind), by start, then the order of `rules`.

    Takes `doc_id` and `text`; other columns stay, unless named `secrets`. Places
    are code points, the end exclusive. A null text counts as empty and holds no
    secret; repeated rows stay repeated; an empty table gives an empty result.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for t in clause})
    kept = [F.col(c) for c in docs.columns if c != "secrets"]
    texts = docs.select(F.struct(*kept).alias("row"), F.col("text"), F.xxhash64("doc_id", "text").alias("digest"))
    if trigrams:
        # A document's postings meet in one row: at most one entry for each trigram that the rules name.
        held = postings(texts, ["digest"], trigrams).groupBy("digest").agg(F.collect_set("trigram").alias("held"))
        candidates = held.filter(any_of(holds_all(clause) for clauses in queries.values() for clause in clauses))
        texts = texts.join(candidates, "digest", "left")
    spans = [ordered_spans(order, rule, queries[rule.kind]) for order, rule in enumerate(rules)]
    nothing = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    every = F.array_sort(F.concat(*(F.coalesce(s, nothing) for s in spans)))
    return texts.select("row.*", every.alias("secrets"))


def ordered_spans(order: int, rule: Rule, query: Sequence[frozenset[str]]) -> Column:
    """The rule's matches as (start, order, end, kind), sought only in texts that pass its trigram query."""
    found = F.transform(
        rule_spans(rule),
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")),
    )
    return F.when(any_of(map(holds_all, query)), found) if query else found


def holds_all(clause: frozenset[str]) -> Column:
    """Whether a document's postings have every trigram of the clause (null without postings)."""
    return F.size(F.array_except(F.array(*map(F.lit, sorted(clause))), "held")) == 0


def any_of(conditions: Iterable[Column]) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: secrets of each kind, and their places as text and as a SHA-256 digest."""
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return find_secrets(docs.select("doc_id", "text")).select("doc_id", *counts, F.sha2(F.encode(listed, "UTF-8"), 256).alias("base_sha256"), listed.alias("spans"))


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by `mask`; other columns stay. Spans that overlap are masked as one."""
    found = find_secrets(docs, rules)
    kept = F.aggregate(
        "secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"])
            .otherwise(F.concat(a["out"], F.substring("text", a["at"] + 1, s["start"] - a["at"]), F.lit(mask)))
            .alias("out"),
        ),
    )
    masked = F.concat(kept["out"], F.substring("text", kept["at"] + 1, F.length("text")))
    changed = found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")))
    return changed.select(*docs.columns)
