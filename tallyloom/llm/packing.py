"""Packs documents into sequences of a fixed token length, as few as it can.

The lengths of all pieces come down to one count for each length, however many
documents there are. On these counts, first the Martello-Toth reduction fixes
sets of pieces that no other filling of a sequence beats; then best fit
decreasing packs the remainder. The resulting plan says, for each length, which
piece number goes to which sequence and offset; the pieces look up their places
in it on all executors.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import block_count, numbered, stored
from tallyloom.llm.token_pieces import byte_level_encoder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first one that may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, definition_json: str, capacity: int, end_id: int) -> DataFrame:
    """Ids of every whole text with `end_id` after them, cut into pieces of at most `capacity`."""
    definition = docs.sparkSession.sparkContext.broadcast(definition_json)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = memoryview(encoder.encode(text or "") + end)
                for number, (start, length) in enumerate(cut_pieces(len(ids) // 4, capacity)):
                    rows.append((doc_id, number, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


# A filling is a list of (length, copies); a plan holds (filling, number of sequences filled so).
Filling = tuple[tuple[int, int], ...]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Martello-Toth reduction: take out sets that dominate every other set with the same longest piece.

    Changes `counts` to what remains. For the longest piece, the longest partner
    that fits dominates if it fills the sequence, if no two pieces fit in its
    place, or if no three do and no two that fit are longer together. A piece
    that nothing fits beside is fixed alone.
    """
    plan = []
    lengths = sorted(counts)
    for longest in sorted(counts, reverse=True):
        while counts.get(longest):
            room = capacity - longest
            at = bisect_right(lengths, room)
            if not at:
                plan.append((((longest, 1),), counts[longest]))
                times = {longest: counts[longest]}
            else:
                partner = lengths[at - 1]
                if partner == longest and counts[longest] < 2:
                    partner = lengths[at - 2] if at > 1 else 0
                if not partner:
                    plan.append((((longest, 1),), 1))
                    times = {longest: 1}
                elif not dominates(lengths, counts, partner, room):
                    break
                elif partner == longest:
                    n = counts[longest] // 2
                    plan.append((((longest, 2),), n))
                    times = {longest: 2 * n}
                else:
                    n = min(counts[longest], counts[partner])
                    plan.append((((longest, 1), (partner, 1)), n))
                    times = {longest: n, partner: n}
            for length, n in times.items():
                counts[length] -= n
                if not counts[length]:
                    del counts[length]
                    lengths.remove(length)
    return plan


def dominates(lengths: list[int], counts: dict[int, int], partner: int, room: int) -> bool:
    """Whether one piece of length `partner` is worth every set of shorter pieces that fits in `room`."""
    if partner == room:
        return True
    smallest = []
    for length in lengths[:3]:
        smallest += [length] * min(counts[length], 3 - len(smallest))
    if sum(smallest[:2]) > room or len(smallest) < 2:
        return True
    if len(smallest) == 3 and sum(smallest) <= room:
        return False
    low, high, best = 0, bisect_right(lengths, room) - 1, 0
    while low <= high:
        both = lengths[low] + lengths[high]
        if both > room or (low == high and counts[lengths[low]] < 2):
            high -= 1
        else:
            best = max(best, both)
            low += 1
    return best <= partner


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best fit decreasing on counts: equal sequences are filled together.

    Each piece goes to the fullest sequence it fits in, so a sequence that gets
    one piece of a length gets as many of them as fit, before any other does.
    """
    open_by_room: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def put(filling: Filling, times: int, room: int) -> None:
        if times:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((filling, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room]
                    rooms.pop(at)
            else:
                room, filling, times = capacity, (), -(-left // (capacity // length))
            copies = room // length
            full = min(times, left // copies)
            left -= full * copies
            put((*filling, (length, copies)), full, room - copies * length)
            times -= full
            if times and left:
                put((*filling, (length, left)), 1, room - left * length)
                times, left = times - 1, 0
            put(filling, times, room)
    return [group for groups in open_by_room.values() for group in groups]


def places(plan: list[tuple[Filling, int]]) -> np.ndarray:
    """For each length and range of piece numbers: where they go.

    Columns: length, first piece number, first sequence, copies in a sequence, offset.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, copies in filling:
            first = used.get(length, 0)
            rows.append((length, first, sequence, copies, offset))
            used[length] = first + copies * times
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, definition_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Takes the columns `doc_id` and `text`; others are ignored. Returns a row for
    each piece of a document: `doc_id`, `piece`, `start`, `length`, `ids_crc32`,
    `sequence_id` and `offset`. Only a document with more than `capacity` ids is
    cut. A null or empty text is a document of one token, the end token;
    repeated rows are packed each; an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, definition_json, capacity, end_id), "token-pieces")
    # One row per length, so at most `capacity` rows.
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    total = sum(counts.values())
    plan = fix_dominating(counts, capacity)
    plan += best_fit(counts, capacity)
    table = docs.sparkSession.sparkContext.broadcast(places(plan))
    order = ["doc_id", "piece", "ids_crc32"]
    ranked = numbered(pieces, ["length"], order, "number", block_count(total))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, firsts, sequences, copies, offsets = table.value.T
        keys = lengths * (1 << 48) + firsts
        for batch in batches:
            length, number = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "number"))
            at = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
            within = number - firsts[at]
            out = {
                "sequence_id": sequences[at] + within // copies[at],
                "offset": offsets[at] + within % copies[at] * length,
            }
            kept = [batch.column(n) for n in batch.schema.names if n != "number"]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, out.values())], names=[*(n for n in batch.schema.names if n != "number"), *out])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, "number").mapInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")
