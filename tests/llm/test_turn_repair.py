"""Dialogue repair on small tables, against a search over all edits. All messages are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from tallyloom.llm import turn_repair

FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "pair", ("pair", "u"): "u"}


def fault(text: str, heard: bool) -> str:
    text = text.strip(" \t\n\x0b\x0c\r")
    return "blank" if not text else "duplicate" if heard else "" if text[-1] in ".!?" else "truncated"


def cheapest(rows: list[tuple]) -> tuple:
    """Cost, edits and messages of the best repair, by trying edits in the order of (cost, edits)."""
    faults = [fault(text, (role, text) in {r[1:] for r in rows[:i]}) for i, (_, role, text) in enumerate(rows)]
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "pair"):
            return cost, audit, list(out), faults
        if (i, last) in done:
            continue
        done.add((i, last))
        follow = [(r, FOLLOWS[last, r[0]]) for r in ("user", "assistant") if (last, r[0]) in FOLLOWS]
        ways = [(3, "I", i, top, (role, "")) for role, top in follow]
        if i < len(rows):
            _, role, text = rows[i]
            ways.append((4, "D", i + 1, last, None))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                ways += [(3 + more, "R", i + 1, top, (new, text)) for new, top in follow]
                if (last, role[:1]) in FOLLOWS:
                    ways.append((more, "K", i + 1, FOLLOWS[last, role[:1]], (role, text)))
        for more, edit, at, top, message in ways:
            heapq.heappush(queue, (cost + more, audit + edit, at, top, out if message is None else (*out, message)))


@pytest.mark.parametrize("rows_per_piece", [5, 50_000])
def test_repairs_equal_a_full_search(spark, monkeypatch, rows_per_piece):
    monkeypatch.setattr(turn_repair, "ROWS_PER_PIECE", rows_per_piece)
    chance = random.Random(1)
    texts = ["Hi.", "Yes!", "No?", "cut off", "", " \n", "What?  ", "Fine.", "So it is.", "Go on."]
    dialogues = {}
    for conv in range(60):
        turns = [(t, chance.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), chance.choice(texts)) for t in range(chance.randrange(1, 9))]
        turns += chance.choices(turns, k=chance.randrange(3))
        dialogues[conv] = sorted(turns, key=lambda m: (m[0], m[1], hashlib.md5(m[2].encode()).hexdigest()))
    shuffled = [(conv, *m, "extra") for conv, turns in dialogues.items() for m in turns]
    chance.shuffle(shuffled)
    turns = spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string, piece string")
    report, repaired = turn_repair.repaired_dialogues(turns)
    messages: dict[int, list] = {}
    for r in sorted(repaired.collect()):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    digests = {r.conv_id: r.sha256 for r in turn_repair.dialogue_digests(repaired).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == set(dialogues)
    for conv, rows in dialogues.items():
        cost, audit, out, faults = cheapest(rows)
        r = found[conv]
        assert (r.cost, r.audit, messages.get(conv, [])) == (cost, audit, out)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert digests.get(conv) == (hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest() if out else None)


def test_missing_values_and_long_dialogues(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, "assistant", "Ho."), (1, 7, None, None), (None, 1, "user", "Lost."), (2, None, None, "x")]
    rows += [(3, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(2_000)] + [(3, 5, "assistant", "5.")] * 500
    report, repaired = turn_repair.repaired_dialogues(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in report.collect()}
    assert set(found) == {1, 2, 3}
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (2, 1, "KKD", 4)
    assert (found[2].gaps, found[2].truncated, found[2].audit, found[2].cost) == (0, 1, "D", 4)
    assert (found[3].duplicate, found[3].cost, found[3].audit) == (500, 2_000, "K" * 6 + "D" * 500 + "K" * 1_994)
    assert repaired.filter("conv_id = 3").count() == 2_000


def test_no_dialogues(spark):
    report, repaired = turn_repair.repaired_dialogues(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == turn_repair.dialogue_digests(repaired).count() == 0
