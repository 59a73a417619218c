"""Repairs the turn order of dialogues at the least cost, by generalised LR parsing.

A sound dialogue is an optional system message and then pairs of a user's and
an assistant's message. Damaged ones are parsed with edits: a message may be
kept, deleted or given to the other role, and an empty one may be inserted.
The parser follows all stacks at once. Stacks with equal tops act alike from
there on, so only the one with the least (cost, audit) lives on; the audit
names the edits in order.

A dialogue may have any number of messages. They are cut into pieces in order;
each is parsed once from every stack top that the one before may end with.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import block_count, stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, OPEN_END_COST = 3, 4, 3, 3
# Faults of a message: it must go, or its text breaks off.
SOUND, BROKEN_OFF, NEEDLESS = ".", "t", "x"

# The parser's stack tops, and where each leads with the next role's first letter. An assistant's message
# completes a pair, which is reduced at once together with the pairs before it.
START, SYSTEM, USER, PAIRS = range(4)
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
ACCEPTED = (START, PAIRS)
# The only role that can follow each top by an edit.
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", PAIRS: "user"}

SPACE = "\t\n\x0b\x0c\r "
BEFORE_ALL = -(1 << 63)
ROWS_PER_PIECE = 50_000
ROWS_PARSED_AT_ONCE = 32

# The best way to each top: its cost and its audit.
Tops = dict[int, tuple[int, str]]


def merge(tops: Tops, top: int, cost: int, audit: str) -> None:
    """Let a stack join those with the same top."""
    tops[top] = min(tops.get(top, (cost, audit)), (cost, audit))


def with_inserts(tops: Tops) -> Tops:
    """Add the stacks that one or two inserted messages lead to."""
    for _ in range(2):
        for top, (cost, audit) in list(tops.items()):
            merge(tops, SHIFTS[top, NEXT_ROLE[top][0]], cost + INSERT_COST, audit + INSERT)
    return tops


@functools.lru_cache(maxsize=1 << 16)
def parsed(start: int, initials: str, faults: str) -> Tops:
    """Parse some messages from one stack top on."""
    tops: Tops = with_inserts({start: (0, "")})
    for initial, fault in zip(initials, faults):
        after: Tops = {}
        for top, (cost, audit) in tops.items():
            merge(after, top, cost + DELETE_COST, audit + DELETE)
            if fault != NEEDLESS:
                held = cost + (OPEN_END_COST if fault == BROKEN_OFF else 0)
                if (top, initial) in SHIFTS:
                    merge(after, SHIFTS[top, initial], held, audit + KEEP)
                merge(after, SHIFTS[top, NEXT_ROLE[top][0]], held + REROLE_COST, audit + REROLE)
        tops = with_inserts(after)
    return tops


def joined(first: dict[int, Tops], second: dict[int, Tops]) -> dict[int, Tops]:
    """Parse on from where `first` ends, by what `second` found from each top."""
    out: dict[int, Tops] = {}
    for start, tops in first.items():
        out[start] = {}
        for middle, (cost, audit) in tops.items():
            for top, (more, edits) in second[middle].items():
                merge(out[start], top, cost + more, audit + edits)
    return out


def crossings(initials: str, faults: str) -> dict[int, Tops]:
    """Parse messages from every stack top; halves are joined, so the time grows little faster than their number."""
    if len(initials) > ROWS_PARSED_AT_ONCE:
        half = len(initials) // 2
        return joined(crossings(initials[:half], faults[:half]), crossings(initials[half:], faults[half:]))
    return {start: parsed(start, initials, faults) for start in NEXT_ROLE}


def messages(turns: DataFrame) -> DataFrame:
    """The rows with an id, in one form: `at` orders them, with missing turn numbers first."""
    at = F.coalesce(F.col("turn").cast("long"), F.lit(BEFORE_ALL)).alias("at")
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), at, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return rows.withColumn("digest", F.md5("text"))


def faulty_messages(rows: DataFrame) -> DataFrame:
    """Equal messages as one row with their number `copies`, and the first fault of each; texts stay behind."""
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = F.when(end == "", "blank").when(end.isin(".", "!", "?"), "none").otherwise("truncated")
    distinct = rows.withColumn("fault", fault).groupBy("conv_id", "at", "role", "digest", "fault").agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("first"))
    found = distinct.join(first, ["conv_id", "role", "digest"])
    return found.withColumn("fault", F.when((F.col("fault") != "blank") & (F.col("at") > F.col("first")), "duplicate").otherwise(F.col("fault"))).drop("first")


def pieces(found: DataFrame) -> DataFrame:
    """The messages of each dialogue in order, in one row, or in several for one that fills more than a partition."""
    order = ["at", "role", "digest"]
    ranged = found.repartitionByRange(block_count(found.count(), ROWS_PER_PIECE), "conv_id", *order).withColumn("piece", F.spark_partition_id())
    grouped = ranged.groupBy("conv_id", "piece").agg(F.array_sort(F.collect_list(F.struct(*order, "fault", "copies"))).alias("rows"))

    def initials(message: Column) -> Column:
        initial = F.substring(message["role"], 1, 1)
        return F.repeat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), message["copies"].cast("int"))

    def faults(message: Column) -> Column:
        # Only the first of equal messages can stay, so each further one is needless.
        first = F.when(message["fault"].isin("blank", "duplicate"), NEEDLESS).when(message["fault"] == "truncated", BROKEN_OFF).otherwise(SOUND)
        return F.concat(first, F.repeat(F.lit(NEEDLESS), message["copies"].cast("int") - 1))

    letters = (F.array_join(F.transform("rows", letter), "").alias(letter.__name__) for letter in (initials, faults))
    return grouped.select("conv_id", "piece", "rows", *letters)


def parsed_pieces(cut: DataFrame) -> DataFrame:
    """Add to each piece what the parser finds from every stack top."""
    kind = "array<struct<start: int, top: int, cost: long, audit: string>>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for initials, faults in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
                found = crossings(initials, faults)
                rows.append([{"start": s, "top": t, "cost": c, "audit": a} for s, tops in found.items() for t, (c, a) in tops.items()])
            element = pa.struct([("start", pa.int32()), ("top", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
            yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "piece", "initials"]).columns, pa.array(rows, pa.list_(element))], names=["conv_id", "piece", "initials", "ways"])

    return cut.select("conv_id", "piece", "initials", "faults").mapInArrow(parse, f"conv_id long, piece int, initials string, ways {kind}")


def cheapest(parts: Iterable[dict]) -> tuple[int, str]:
    """Cost and audit of the best repair of a dialogue, given its parsed pieces in order."""
    tops: dict[int, Tops] = {START: {START: (0, "")}}
    for part in parts:
        found: dict[int, Tops] = {start: {} for start in NEXT_ROLE}
        for way in part["ways"]:
            found[way["start"]][way["top"]] = way["cost"], way["audit"]
        tops = joined(tops, found)
    return min(tops[START][top] for top in ACCEPTED if top in tops[START])


def pieces_of_audit(audit: str, sizes: list[int]) -> list[tuple[int, str]]:
    """Each piece's stretch of the audit, and how many messages are inserted or kept before it."""
    out, at, kept = [], 0, 0
    for i, size in enumerate(sizes):
        end = at
        while size or (i == len(sizes) - 1 and end < len(audit)):
            size -= audit[end] != INSERT
            end += 1
        out.append((kept, audit[at:end]))
        kept += end - at - audit.count(DELETE, at, end)
        at = end
    return out


def repairs(found: DataFrame) -> DataFrame:
    """Per dialogue: `illegal` neighbours before the repair, its `cost` and `audit`, whether it opens with a `system` message, and the audit by piece."""
    part = "array<struct<piece: int, kept: long, edits: string>>"

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for parts in batch.column("parts").to_pylist():
                cost, audit = cheapest(parts)
                initials = "".join(p["initials"] for p in parts)
                illegal = len(initials) - 1 - sum(initials.count(legal) for legal in ("su", "ua", "au"))
                cut = pieces_of_audit(audit, [len(p["initials"]) for p in parts])
                opening = len(audit) - len(audit.lstrip(DELETE))
                system = audit[opening : opening + 1] == KEEP and initials[opening] == "s"
                out.append((illegal, cost, audit, int(system), [{"piece": p["piece"], "kept": kept, "edits": edits} for p, (kept, edits) in zip(parts, cut)]))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.struct([("piece", pa.int32()), ("kept", pa.int64()), ("edits", pa.string())])))
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["conv_id", "illegal", "cost", "audit", "system", "parts"])

    whole = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "initials", "ways"))).alias("parts"))
    return whole.mapInArrow(solve, f"conv_id long, illegal long, cost long, audit string, system int, parts {part}")


def written(rows: list[dict], edits: str, number: int, system: int) -> Iterator[tuple]:
    """The repaired messages of a piece: number, new role, and which message's text each has (none, if inserted)."""
    each = (m for m in rows for _ in range(m["copies"]))
    for edit in edits:
        message = {"at": None, "role": None, "digest": None} if edit == INSERT else next(each)
        if edit != DELETE:
            # Roles alternate after the system message.
            role = message["role"] if edit == KEEP else ("user", "assistant")[(number - system) % 2]
            yield number, role, message["at"], message["role"], message["digest"]
            number += 1


def repaired_messages(cut: DataFrame, solved: DataFrame) -> DataFrame:
    """One row for each message of the repaired dialogues, with the key of its text."""
    kinds = {"conv_id": pa.int64(), "number": pa.int64(), "new_role": pa.string(), "at": pa.int64(), "role": pa.string(), "digest": pa.string()}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, rows, edits, kept, system in zip(*(c.to_pylist() for c in batch.columns)):
                columns = list(zip(*written(rows, edits, kept, system)))
                if columns:
                    columns = [[conv_id] * len(columns[0]), *columns]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    parts = solved.select("conv_id", "system", F.inline("parts"))
    rows = cut.join(parts, ["conv_id", "piece"]).select("conv_id", "rows", "edits", "kept", "system")
    return rows.mapInArrow(write, "conv_id long, number long, new_role string, at long, role string, digest string")


def repaired_dialogues(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the faults of dialogues and repair them at the least cost.

    Takes `conv_id`, `turn`, `role` and `text`; other columns are ignored. A
    message's first fault counts: it is blank, says what its role said before
    (duplicate), or doesn't end with `.`, `!` or `?` (truncated). Blank and
    duplicate ones are always deleted. Rows are ordered by turn, those without
    one first, and those of one turn by role and the text's checksum. Roles count by their
    first letter. Null roles and texts are empty; rows without `conv_id` belong
    to no dialogue and are left out.

    Returns a report and the repaired messages. The report has a row for each
    dialogue: `conv_id`, `gaps` (turn numbers that are missing), `blank`,
    `duplicate`, `truncated`, `illegal` (neighbours that can't follow each
    other), `cost` and `audit` (a letter for each edit in order: Keep, Rerole,
    Delete, Insert; of equally cheap ones the first by alphabet). The messages
    are `conv_id`, `number` (from 0), `role` and `text`.
    """
    rows = messages(turns)
    found = stored(faulty_messages(rows), "messages")
    cut = stored(pieces(found), "dialogue-pieces")
    solved = stored(repairs(parsed_pieces(cut)), "repairs")

    turn, copies, fault = F.when(F.col("at") != BEFORE_ALL, F.col("at")), F.col("copies"), F.col("fault")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"),
        F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(fault == "duplicate", copies).when(fault == "blank", 0).otherwise(copies - 1)).alias("duplicate"),
        F.count_if(fault == "truncated").alias("truncated"),
    )
    report = counts.join(solved.select("conv_id", "illegal", "cost", "audit"), "conv_id")

    key = ["conv_id", "at", "role", "digest"]
    texts = rows.groupBy(*key).agg(F.first("text").alias("text"))
    repaired = repaired_messages(cut, solved).join(texts, key, "left")
    return report, repaired.select("conv_id", "number", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def dialogue_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each dialogue's lines `role:text`, joined by line feeds.

    A dialogue's digest needs its messages one after another; they pass through
    one task, but never lie in memory together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id == current:
                    state.update(b"\n")
                else:
                    done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode("utf-8"))
            yield finished(done)
        yield finished([(current, state.hexdigest())])

    def finished(done: list[tuple]) -> pa.RecordBatch:
        done = [d for d in done if d[0] is not None]
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "number")
    return ordered.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(digest, "conv_id long, sha256 string")
