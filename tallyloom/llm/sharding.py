"""Balanced label propagation: linked documents gather in one shard while shards keep equal sizes.

Documents start in shards by a hash. Those with equal texts are all linked with
each other, so every one of them wants to be where most of its group is, and one
round settles them. Shards have limited room, so the round is planned for whole
groups, the largest first: a group whose shard is full goes to another one with
room for all of it, and only a group that fits nowhere is split. Documents
without links fill the room that is left, until counts are at most one apart.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import block_count, numbered, stored

# A group with more than this share of all documents is dealt over many tasks.
LARGE_GROUP = 0.01


class Run(NamedTuple):
    """Of the groups of one size that like one shard, `first` to `last` send their members `start` to `end` to `target`.

    Both ends are exclusive.
    """

    size: int
    liked: int
    first: int
    last: int
    start: int
    end: int
    target: int


def shard_counts(rows: DataFrame, shards: int) -> list[int]:
    held = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [held.get(s, 0) for s in range(shards)]


def lookup(values: list[int]) -> Column:
    return F.array(*(F.lit(int(v)) for v in values))


def quotas(total: int, shards: int) -> list[int]:
    """How many documents each shard gets."""
    return [total // shards + (s < total % shards) for s in range(shards)]


def plan(groups: Mapping[tuple[int, int], int], quota: list[int]) -> tuple[list[Run], int]:
    """Find room for all groups, given how many there are of each size and liked shard.

    Also returns how many groups, or rests of groups larger than a shard, had to
    be split for want of a shard with enough room: fewer than there are shards.
    Where groups like to be counts only if it splits no more of them.
    """
    runs, split = arranged(groups, quota, True)
    return min((runs, split), arranged(groups, quota, False), key=lambda p: p[1]) if split else (runs, split)


def arranged(groups: Mapping[tuple[int, int], int], quota: list[int], stay: bool) -> tuple[list[Run], int]:
    room, runs, waiting, split = list(quota), [], [], []

    def fill(size: int, liked: int, group: int, start: int) -> int:
        """Send as many members of a group as fit to the emptiest shard."""
        target = max(range(len(room)), key=room.__getitem__)
        end = min(size, start + room[target])
        runs.append(Run(size, liked, group, group + 1, start, end, target))
        room[target] -= end - start
        return end

    for (size, liked), count in groups.items():
        if size <= max(quota):
            waiting.append((size, size, liked, 0, count, 0))
            continue
        for group in range(count):
            start = 0
            while size - start > max(room):
                start = fill(size, liked, group, start)
            waiting.append((size - start, size, liked, group, group + 1, start))
    for rest, size, liked, first, last, start in sorted(waiting, reverse=True):
        tightest = sorted(range(len(room)), key=room.__getitem__)
        for target in [liked, *tightest] if stay else tightest:
            fitting = min(last - first, room[target] // rest)
            if fitting:
                runs.append(Run(size, liked, first, first + fitting, start, size, target))
                room[target] -= fitting * rest
                first += fitting
        split += [(size, liked, group, start) for group in range(first, last)]
    for size, liked, group, start in split:
        while start < size:
            start = fill(size, liked, group, start)
    return runs, len(split)


def propagate(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Move documents of `rows` (`link`, `shard`, `row`) to the shard of their group, and add whether they have one as `linked`."""
    here = rows.filter("link IS NOT NULL").groupBy("link", "shard").agg(F.count("*").alias("n"))
    # Of equally full shards the first wins.
    best = here.groupBy("link").agg(F.sum("n").alias("size"), F.max(F.struct("n", (-F.col("shard")).alias("last"))).alias("best"))
    groups = stored(best.filter("size > 1").select("link", "size", (-F.col("best.last")).cast("int").alias("liked")), "shard-groups")
    # Few sizes are possible among many groups: n documents have less than 1.5 times the root of n.
    held = {(r.size, r.liked): r["count"] for r in groups.groupBy("size", "liked").count().collect()}
    runs, _ = plan(held, quotas(total, shards))
    planned = rows.sparkSession.createDataFrame(runs, "size long, liked int, first long, last long, start long, end long, target int")
    ranked = numbered(groups, ["size", "liked"], ["link"], "place", block_count(sum(held.values())))
    targets = ranked.join(F.broadcast(planned), ["size", "liked"]).filter("place >= first AND place < last")
    targets = stored(targets.select("link", "size", "start", "end", "target"), "shard-targets")

    # Large groups and split ones are few, so their rows stay where they are in joins.
    by_member = (F.col("size") > LARGE_GROUP * total) | (F.col("end") - F.col("start") < F.col("size"))
    parts = targets.filter(by_member).select("link", "start", "end", "target")
    names = F.broadcast(parts.select("link").distinct())
    members = numbered(rows.join(names, "link", "left_semi"), ["link"], ["row"], "member", block_count(total))
    members = members.join(F.broadcast(parts), "link").filter("member >= start AND member < end")
    # Rows without a link get a key of their own, so that they don't meet in one task.
    others = rows.join(names, "link", "left_anti").withColumn("key", F.coalesce("link", F.xxhash64("row")))
    whole = targets.filter(~by_member).select(F.col("link").alias("key"), "target")
    others = others.join(whole, "key", "left").withColumn("target", F.when(F.col("link").isNotNull(), F.col("target")))
    moved = [part.select(*rows.columns, "target") for part in (members, others)]
    return moved[0].unionByName(moved[1]).withColumn("shard", F.coalesce("target", "shard")).withColumn("linked", F.col("target").isNotNull()).drop("target")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all documents into `shards` shards whose counts are at most one apart, equal texts together.

    Takes `doc_id` and `text`; other columns are ignored. Documents are linked if
    their texts are equal; a null text links with nothing. Returns `doc_id`,
    `size` (UTF-8 bytes and 1), `text_crc32`, `shard` and `slot` (gapless from 0
    in each shard). A group that is larger than a shard fills several; of the
    others, fewer than `shards` are split, and only if no shard has room for them.
    Repeated rows are documents of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    measured = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("bytes"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"),
    )
    # The number tells repeated rows apart; it comes from the scan, and is written before anything depends on it.
    rows = stored(measured.withColumn("row", F.monotonically_increasing_id()), "shard-rows")
    total = rows.count()
    placed = propagate(rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), shards, total)
    return balanced(stored(placed, "shard-placed"), shards, total).select("doc_id", F.col("bytes").alias("size"), "text_crc32", "shard", "slot")


def balanced(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Move documents without links from shards above their quota to those below it, and number the slots."""
    counts, linked = shard_counts(rows, shards), shard_counts(rows.filter("linked"), shards)
    quota = quotas(total, shards)
    ranked = numbered(rows, ["shard", "linked"], ["link", "row"], "place", block_count(total))
    # Documents with links are numbered first, and never exceed the quota; others beyond it leave.
    shard = F.col("shard") + 1
    ranked = ranked.withColumn("place", F.col("place") + F.when(F.col("linked"), 0).otherwise(F.element_at(lookup(linked), shard)))
    over = F.col("place") - F.element_at(lookup(quota), shard)
    # Leaving documents are numbered across shards, and fill the free slots in that order.
    before, free, at = [], [], 0
    for s in range(shards):
        before.append(at)
        at += max(0, counts[s] - quota[s])
    for s in range(shards):
        if counts[s] < quota[s]:
            first = free[-1][0] + free[-1][3] if free else 0
            free.append((first, s, counts[s], quota[s] - counts[s]))
    leaving = over + F.element_at(lookup(before), shard)
    new_shard, slot = F.col("shard"), F.col("place")
    for first, s, held, n in free:
        here = (over >= 0) & (leaving >= first) & (leaving < first + n)
        new_shard, slot = F.when(here, F.lit(s)).otherwise(new_shard), F.when(here, leaving - first + held).otherwise(slot)
    return ranked.select("doc_id", "bytes", "text_crc32", new_shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def sharded_documents(docs: DataFrame) -> DataFrame:
    """All documents in eight shards, with the law that their sizes follow."""
    return balanced_shards(docs).select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
