"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

Each of 32 hash functions deals a document's shingles to four registers. A
register keeps the least hash it gets in 16 bits: the count of its leading
zeros and the ten bits after the first one. The four registers of a function
form a band; documents that share a band are candidates. At a similarity of 0.8
all 32 bands differ with a chance below one in ten million.

Documents with equal sets are one node of the graph. To find the components
without all pairs of a group, each node is first compared with the hub of each
of its bands only: the node that shares most bands with others, and so lies
nearest to what a group's copies have in common. This joins most of them. Nodes
that share a band but are still apart go through a prefix filter: with shingles
in one fixed order, rare ones first, two similar sets must share one of their
first few. A much edited copy has rare shingles there, and so meets few others.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.bloom import build_filter, may_hold
from tallyloom.llm.common import stored
from tallyloom.llm.components import components, relabelled

FUNCTIONS, REGISTERS = 32, 4
MIXER = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.uint16(0xFFFF)
# Two different hashes fall on the same register value with about this chance:
# 2^-10 for the kept bits, times one third for equal leading zeros.
COLLISION = 2.0**-10 / 3
# Standard deviations of the estimate by which a candidate may fall short before
# it is confirmed or dropped on the full sets.
MARGIN = 5
LINKS = "a binary, b binary"


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (modulo 2^64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def byte_values() -> np.ndarray:
    """A random value for each byte; capitals have those of their small letters."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * MIXER)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as the longest text needs."""

    base = 0x5851F42D4C957F2D
    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n).bit_length()
            cls.up, cls.down = (np.cumprod(np.where(np.arange(size) == 0, np.uint64(1), np.uint64(b)), dtype=np.uint64) for b in (cls.base, pow(cls.base, -1, 1 << 64)))
        return cls.up, cls.down


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `words` words.

    Words are split at ASCII white space; A-Z count as a-z. A text with fewer
    words is one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    solid = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], solid, [False]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = Powers.upto(len(data))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(byte_values()[data] * up[: len(data)], dtype=np.uint64)))
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    width = min(words, len(hashes))
    out = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = mixed(out * MIXER + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(out)


@functools.cache
def function_seeds() -> np.ndarray:
    return mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * MIXER)[:, None] | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit band for each function, made of four 16-bit registers."""
    least = np.full((REGISTERS, FUNCTIONS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        hashes = shingles[at : at + 4096] * function_seeds()
        hashes ^= hashes >> np.uint64(32)
        hashes *= MIXER
        for register in range(REGISTERS):
            # The two top bits name the register; where they match they turn to zero, below all others.
            np.minimum(least[register], (hashes ^ np.uint64(register << 62)).min(axis=1), out=least[register])
    # A float's exponent counts the leading zeros, and its top mantissa bits follow the first one.
    kept = (least.astype(np.float64).view(np.uint64) >> np.uint64(42)).astype(np.int64) - (1023 << 10)
    registers = np.where(least >> np.uint64(62) == 0, np.clip(kept, 0, EMPTY - 1), EMPTY).astype(np.uint16)
    return np.ascontiguousarray(registers.T).view(np.uint64)[:, 0]


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of rows of registers, corrected for collisions, and its standard deviation at 0.8 or more."""
    filled = (a != EMPTY) | (b != EMPTY)
    n = np.maximum(filled.sum(axis=1), 1)
    equal = ((a == b) & filled).sum(axis=1) / n
    return (equal - COLLISION) / (1 - COLLISION), np.sqrt(0.16 / n)


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """Per document: size of its shingle set, a digest that names the set, and its bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, bands = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                nodes.append(digest(shingles))
                bands.append(signature(shingles).view(np.int64) if len(shingles) else None)
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_shingles", "node", "bands"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, node binary, bands array<long>")


def digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def similar_enough(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Estimate each pair's similarity as `likely`, and drop pairs far below the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("bands").alias(f"bands_{side}")), side)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(f"bands_{s}").flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(batch.num_rows, -1) for s in "ab")
            likely, deviation = estimated_similarity(a, b)
            held = likely >= threshold - MARGIN * deviation
            yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).filter(pa.array(held)).columns, pa.array(likely[held])], names=["a", "b", "likely"])

    return pairs.mapInArrow(keep, LINKS + ", likely double")


def across(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Those of `pairs` that lead from one component to another."""
    placed = pairs.select("a", "b", F.col("a").alias("root_a"), F.col("b").alias("root_b"))
    return relabelled(relabelled(placed, roots, "root_a"), roots, "root_b").filter("root_a != root_b").select("a", "b")


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components that `links` connect; only the roots take part, not their nodes."""
    between = components(relabelled(relabelled(links, roots, "a"), roots, "b"))
    new = between.join(roots, "node", "left_anti")
    return stored(relabelled(roots, between, "root").unionByName(new), "roots")


def likeliest(pairs: DataFrame) -> DataFrame:
    """The likeliest pair of each node."""
    ends = pairs.select("a", "b", "likely", F.explode(F.array("a", "b")).alias("node"))
    best = ends.groupBy("node").agg(F.max(F.struct("likely", "a", "b")).alias("best"))
    return best.select("best.a", "best.b").distinct()


def pairs_to_hubs(shared: DataFrame) -> DataFrame:
    """Pair each node with the hub of each of its bands, as `a` and `b`."""
    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("hub"))
    paired = shared.join(hubs.select("key", F.col("hub.node").alias("hub")), "key").filter("hub != node")
    return paired.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()


def full_sets(docs: DataFrame, sketches: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The shingle sets of `nodes`, computed anew from one document of each.

    A filter of these documents' ids, of bounded size, spares the others; the
    join on the node drops what it lets through in excess.
    """
    holders = sketches.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    ids = docs.sparkSession.sparkContext.broadcast(build_filter(holders.select(F.xxhash64("doc_id").alias("hash")).checkpoint()))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = may_hold(ids.value, batch.column(0).to_numpy(zero_copy_only=False))
            found = [shingle_set(t, words) for t in batch.column(1).filter(pa.array(held)).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(map(digest, found), pa.binary()), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])

    rows = docs.select(F.xxhash64(F.col("doc_id").cast("long")).alias("hash"), F.col("text").cast("string"))
    found = rows.mapInArrow(sets, "node binary, shingles binary").join(nodes, "node", "left_semi")
    return stored(found.dropDuplicates(["node"]), "shingle-sets")


def confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs whose full shingle sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(100 * common >= round(100 * threshold) * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.mapInArrow(keep, LINKS)


def prefixes(sets: DataFrame, threshold: float) -> DataFrame:
    """Each node's first shingles, the rarest of `sets` first, with their position.

    Any fixed order is right; exact counts make it a good one at every size.
    Shingles that one node alone has come first and lead nowhere, so they take
    up positions but give no rows.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), dtype=np.int64) for s in batch.column("shingles")]
            if found:
                nodes = batch.column("node").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(np.concatenate(found))], names=["node", "shingle"])

    each = sets.select("node", "shingles").mapInArrow(spread, "node binary, shingle long")
    counts = each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    common = each.join(counts, "shingle").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    placed = sets.select("node", "root", "size").join(common, "node")
    placed = placed.select("node", "root", "size", F.size("common").alias("n"), F.posexplode("common").alias("at", "shared"))
    length = F.col("size") - F.ceil(F.col("size") * round(100 * threshold) / 100) + 1
    position = (F.col("size") - F.col("n") + F.col("at")).alias("position")
    return placed.select("node", "root", "size", F.col("shared.shingle").alias("shingle"), position).filter(F.col("position") < length)


def pairs_apart(shared: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs that may be similar among nodes that share a band but no component.

    In each band, the component with most nodes is the main one; two nodes that
    are apart can't both be in it, so one side of the join is the others only.
    """
    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
    main = split.agg(F.max_by("root", "n").alias("main"), F.count("*").alias("roots")).filter("roots > 1").select("key", "main")
    apart = placed.join(main, "key").groupBy("node").agg(F.first("root").alias("root"), F.first("size").alias("size"), F.max(F.col("root") != F.col("main")).alias("stray"))
    apart = stored(apart, "nodes-apart")
    first = stored(prefixes(sets.join(apart, "node").select("node", "root", "size", "shingles"), threshold), "prefixes")
    strays = first.join(apart.filter("stray").select("node"), "node", "left_semi")
    strays = strays.select("shingle", *(F.col(c).alias(f"stray_{c}") for c in ("node", "root", "size", "position")))
    # So many shingles must be common; those before the shared one can't be.
    needed = (F.col("size") + F.col("stray_size")) * (threshold / (1 + threshold)) - 1e-6
    return (
        strays.join(first, "shingle")
        .filter((F.col("root") != F.col("stray_root")) & (F.col("size") - F.col("position") >= needed) & (F.col("stray_size") - F.col("stray_position") >= needed))
        .select(F.least("node", "stray_node").alias("a"), F.greatest("node", "stray_node").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of `threshold` or more.

    Takes `doc_id` and `text`; other columns are ignored. Returns a row for each
    row of `docs`: `doc_id`, `n_shingles`, `component_id` (the least doc_id that
    links lead to) and `kept` (whether it is the document's own). Texts that are
    null or have no words link with nothing. Repeated rows have equal sets, so
    they share a component. An empty table gives an empty result.
    """
    sketches = stored(sketched(docs, words), "sketches")
    nodes = sketches.filter("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    nodes = stored(nodes, "shingle-nodes")
    bands = nodes.select("node", "size", F.posexplode("bands").alias("band", "value"))
    bands = bands.select("node", "size", F.xxhash64("band", "value").alias("key"))
    # Most bands belong to one node alone; only those that nodes share go on.
    keys = bands.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(bands.join(keys, "key"), "shared-bands")

    candidates = stored(similar_enough(pairs_to_hubs(shared), nodes, threshold), "candidates")
    sets = full_sets(docs, sketches, stored(shared.select("node").distinct(), "linked-nodes"), words)
    # A node's likeliest link joins it to its group in most cases; the others are tried where it doesn't.
    roots = components(confirmed(likeliest(candidates), sets, threshold))
    roots = merged(roots, confirmed(across(candidates, roots), sets, threshold))
    rest = similar_enough(pairs_apart(shared, roots, sets, threshold), nodes, threshold)
    roots = merged(roots, confirmed(rest, sets, threshold))

    labelled = sketches.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = labelled.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    out = labelled.join(ids, "root", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
