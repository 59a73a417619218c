"""Counting: multi-select answers to yearly have/want/base counts per canonical item.

Input is the long `answers` frame of `harmonized_answers`
(dimension, survey_year, response_id, have_raw, want_raw). Every grouping is
keyed by `dimension` too, so one plan serves all dimensions at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import share
from tallyloom.functions.text import WHITESPACE, canonical_items, fold_name, has_content, split_tokens
from tallyloom.session import storage_root
from tallyloom.sources.tables import broadcast_if_small

SUMMARY_COLUMNS = ["dimension", "survey_year", "item", "have_count", "want_count", "base_count"]

# Every token is sought in its dimension's whole alias map, entry by entry. Beyond
# so many aliases tokens are joined to them instead.
MAX_LOOKUP_ALIASES = 2_000

# Respondents with several releases are looked up in place up to this number (about
# 100 MB in each executor). Beyond it, rows are moved to meet them.
MAX_LOOKUP_RERELEASED = 1_000_000


def alias_maps(aliases: DataFrame) -> DataFrame:
    """One row per dimension holding its `raw_name -> canonical_name` map."""
    pairs = aliases.select("dimension", "raw_name", "canonical_name").dropDuplicates(["dimension", "raw_name"])
    return pairs.groupBy("dimension").agg(
        F.map_from_entries(F.collect_list(F.struct("raw_name", "canonical_name"))).alias("alias_map")
    )


def few_aliases(aliases: DataFrame) -> bool:
    """Whether each token may be sought in its dimension's whole alias map."""
    return aliases.limit(MAX_LOOKUP_ALIASES + 1).count() <= MAX_LOOKUP_ALIASES


def items_of_answers(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """Distinct canonical items of each distinct raw answer of a dimension, for alias tables of any size.

    Tokens join the aliases and are put together again by the answer's own
    text, in its order, so no row needs an id and an answer that many give is
    worked out once.
    """
    raws = answers.select("dimension", F.explode(F.array("have_raw", "want_raw")).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    tokens = raws.select("dimension", "raw", F.posexplode(split_tokens("raw", separator)).alias("place", "token"))
    pairs = aliases.select("dimension", F.col("raw_name").alias("token"), "canonical_name").dropDuplicates(["dimension", "token"])
    named = tokens.join(pairs, ["dimension", "token"], "left").withColumn("item", F.coalesce("canonical_name", "token"))
    placed = F.array_sort(F.collect_list(F.struct("place", "item")))
    return named.groupBy("dimension", "raw").agg(F.array_distinct(placed["item"]).alias("items"))


def item_arrays(answers: DataFrame, aliases: DataFrame, separator: str = ";", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per answer row: distinct canonical have and want items, and whether it counts in the base.

    A row is in the base when either raw answer holds a non-white-space
    character; the test runs before splitting, so ';' alone counts. Columns
    named in `carry` are passed through.

    Up to MAX_LOOKUP_ALIASES aliases come to the rows as one map for each
    dimension, so aliases of one never apply to another. Larger alias tables
    are joined to the tokens.
    """
    if few_aliases(aliases):
        rows = answers.join(F.broadcast(alias_maps(aliases)), "dimension", "left")
        have, want = (canonical_items(c, F.col("alias_map"), separator) for c in ("have_raw", "want_raw"))
    else:
        rows, items = answers, items_of_answers(answers, aliases, separator)
        for side in ("have", "want"):
            rows = rows.join(items.select("dimension", F.col("raw").alias(f"{side}_raw"), F.col("items").alias(f"_{side}")), ["dimension", f"{side}_raw"], "left")
        have, want = (F.coalesce(c, F.array().cast("array<string>")) for c in ("_have", "_want"))
    return rows.select(
        "dimension",
        "survey_year",
        "response_id",
        *carry,
        have.alias("have_items"),
        want.alias("want_items"),
        (has_content("have_raw") | has_content("want_raw")).alias("in_base"),
    )


def respondent_items(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """One row per (answer row, side, distinct canonical item)."""
    arrays = item_arrays(answers, aliases, separator)
    sides = F.array(
        F.struct(F.lit("have").alias("side"), F.col("have_items").alias("items")),
        F.struct(F.lit("want").alias("side"), F.col("want_items").alias("items")),
    )
    per_side = arrays.select("dimension", "survey_year", "response_id", F.inline(sides))
    return per_side.select("dimension", "survey_year", "response_id", "side", F.explode("items").alias("item"))


def base_counts(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Respondents with any have or want answer, per catalog entry (0 when none)."""
    counts = answers.groupBy("dimension", "survey_year").agg(
        F.count_if(has_content("have_raw") | has_content("want_raw")).alias("base_count")
    )
    entries = catalog.select("dimension", "survey_year").distinct()
    return entries.join(counts, ["dimension", "survey_year"], "left").select(
        "dimension", "survey_year", F.coalesce("base_count", F.lit(0)).cast("bigint").alias("base_count")
    )


def item_counts(arrays: DataFrame, weight: F.Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (dimension, survey_year, item): have and want counts, plus base rows.

    Each base row emits its distinct items (the union of both sides) and a
    NULL-item marker standing for the respondent; one grouping by
    (dimension, year, item) then yields the item counts and, on the marker
    row, the base. Only map-side partial counts cross the shuffle, so hot
    items and years are pre-aggregated before it. `weight` (default 1) lets
    a caller add or withdraw rows with +1 / -1. `by` names further columns
    that the counts are split by.
    """
    w = F.lit(1) if weight is None else weight
    items = F.concat(F.array_union("have_items", "want_items"), F.array(F.lit(None).cast("string")))
    exploded = arrays.where("in_base").select(
        "dimension", "survey_year", *by, "have_items", "want_items", w.cast("bigint").alias("_w"), F.explode(items).alias("item")
    )
    def side(items_col: str) -> F.Column:
        return F.coalesce(F.array_contains(items_col, F.col("item")), F.lit(False)).cast("bigint")

    return exploded.groupBy("dimension", "survey_year", *by, "item").agg(
        F.sum(side("have_items") * F.col("_w")).cast("bigint").alias("have_count"),
        F.sum(side("want_items") * F.col("_w")).cast("bigint").alias("want_count"),
        F.sum("_w").cast("bigint").alias("rows"),
    )


def counts_to_summary(counts: DataFrame) -> DataFrame:
    """Summary rows from `item_counts` output: items with their year's base attached.

    The base rows (one per dimension and year, bounded by the catalog) are
    broadcast onto the item rows; items counted on neither side are dropped.
    """
    base = counts.where(F.col("item").isNull()).select("dimension", "survey_year", F.col("rows").alias("base_count"))
    items = counts.where(F.col("item").isNotNull() & ((F.col("have_count") != 0) | (F.col("want_count") != 0))).drop("rows")
    return items.join(F.broadcast(base), ["dimension", "survey_year"]).select(*SUMMARY_COLUMNS)


def answer_counts(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """Per (dimension, survey_year, item): have and want counts, plus base rows, as `item_counts` gives them.

    Each Arrow batch of answers is split, named and counted column by column,
    so only partial counts leave the tasks. This is the faster way when nothing
    but the counts is needed. The aliases go to every task; see MAX_LOOKUP_ALIASES.
    """
    pairs = aliases.dropDuplicates(["dimension", "raw_name"]).where(F.col("canonical_name").isNotNull()).collect()
    spellings, names = [f"{p.dimension}\0{p.raw_name}" for p in pairs], [p.canonical_name for p in pairs]
    keys = ["dimension", "survey_year", "item"]

    def items(batch: pa.RecordBatch, column: str) -> pa.Table:
        """One row for each distinct canonical item of each answer in `column`."""
        parts = pc.split_pattern(batch[column], separator)
        row, token = pc.list_parent_indices(parts), pc.utf8_trim(parts.flatten(), characters=WHITESPACE)
        dimension = batch["dimension"].take(row)
        alias = pc.index_in(pc.binary_join_element_wise(dimension, token, "\0"), value_set=pa.array(spellings, pa.string()))
        item = pc.coalesce(pa.array(names, pa.string()).take(alias), token)
        named = pa.table({"row": row, "dimension": dimension, "survey_year": batch["survey_year"].take(row), "item": item})
        return named.filter(pc.not_equal(token, "")).group_by(["row", *keys], use_threads=False).aggregate([])

    def respondents(batch: pa.RecordBatch) -> pa.Table:
        """One row without an item for each answer row that holds more than white space."""
        have, want = (pc.not_equal(pc.utf8_trim(pc.coalesce(batch[c], ""), characters=WHITESPACE), "") for c in ("have_raw", "want_raw"))
        rows = pa.table({"dimension": batch["dimension"], "survey_year": batch["survey_year"], "item": pa.nulls(len(batch), pa.string())})
        return rows.filter(pc.or_(have, want))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side, picks in (("have", items(batch, "have_raw")), ("want", items(batch, "want_raw")), ("base", respondents(batch))):
                counts = picks.group_by(keys, use_threads=False).aggregate([([], "count_all")])
                columns = [*(counts[k] for k in keys), pa.array([side] * len(counts), pa.string()), counts["count_all"]]
                yield from pa.table(columns, [*keys, "side", "n"]).to_batches()

    # The batches test for white space themselves: a filter here would look up each answer twice.
    texts = answers.select("dimension", "survey_year", "have_raw", "want_raw")
    partial = texts.mapInArrow(count_batches, "dimension string, survey_year int, item string, side string, n bigint")

    def total(side: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0)).cast("bigint")

    return partial.groupBy(*keys).agg(total("have").alias("have_count"), total("want").alias("want_count"), total("base").alias("rows"))


def summarize_items(arrays: DataFrame) -> DataFrame:
    """Yearly have/want counts per item, with the year's base, from `item_arrays` rows.

    The aggregated counts are checkpointed to the session's storage folder
    (they are vocabulary-sized, far smaller than the input), so the base and
    item branches read them instead of each recomputing the whole scan.
    """
    storage_root(arrays.sparkSession)
    return counts_to_summary(item_counts(arrays).checkpoint(eager=True))


def build_summary(
    answers: DataFrame, aliases: DataFrame, separator: str = ";", max_broadcast_aliases: int = MAX_LOOKUP_ALIASES
) -> DataFrame:
    """The summary (dimension, survey_year, item, have_count, want_count, base_count).

    Alias tables up to `max_broadcast_aliases` rows are applied to the
    answers in place; larger ones go through `build_summary_by_join`, which
    never broadcasts them. The counts are checkpointed like those of
    `summarize_items`.
    """
    if aliases.limit(max_broadcast_aliases + 1).count() <= max_broadcast_aliases:
        storage_root(answers.sparkSession)
        return counts_to_summary(answer_counts(answers, aliases, separator).checkpoint())
    return build_summary_by_join(answers, aliases, separator)


def build_summary_by_join(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """The summary with aliases applied by a distributed join, for alias tables of any size.

    Identical answer rows are first collapsed with their multiplicity, so a
    row is identified by its own content and no row id is needed; a hot
    identical row is pre-aggregated map-side. Tokens then join the aliases
    on (dimension, token), are de-duplicated per (row, side, item), and
    counted with the row's multiplicity.
    """
    rows = answers.groupBy("dimension", "survey_year", "have_raw", "want_raw").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.where(has_content("have_raw") | has_content("want_raw"))
    base = rows.groupBy("dimension", "survey_year").agg(F.sum("copies").cast("bigint").alias("base_count"))
    sides = F.array(
        F.struct(F.lit("have").alias("side"), split_tokens("have_raw", separator).alias("tokens")),
        F.struct(F.lit("want").alias("side"), split_tokens("want_raw", separator).alias("tokens")),
    )
    per_side = rows.select("dimension", "survey_year", "have_raw", "want_raw", "copies", F.inline(sides))
    tokens = per_side.select(
        "dimension", "survey_year", "have_raw", "want_raw", "copies", "side", F.explode("tokens").alias("token")
    )
    pairs = aliases.select("dimension", F.col("raw_name").alias("token"), "canonical_name").dropDuplicates(["dimension", "token"])
    named = tokens.join(pairs, ["dimension", "token"], "left").select(
        "dimension", "survey_year", "have_raw", "want_raw", "copies", "side", F.coalesce("canonical_name", "token").alias("item")
    )
    picks = named.dropDuplicates(["dimension", "survey_year", "have_raw", "want_raw", "side", "item"])
    counts = picks.groupBy("dimension", "survey_year", "item").agg(
        F.sum(F.when(F.col("side") == "have", F.col("copies")).otherwise(0)).cast("bigint").alias("have_count"),
        F.sum(F.when(F.col("side") == "want", F.col("copies")).otherwise(0)).cast("bigint").alias("want_count"),
    )
    return counts.join(F.broadcast(base), ["dimension", "survey_year"]).select(*SUMMARY_COLUMNS)


def keep_current_release(rows: DataFrame, responses: DataFrame, max_lookup: int = MAX_LOOKUP_RERELEASED) -> DataFrame:
    """Keep rows whose export_release is the greatest of their (survey_year, response_id).

    Only respondents with several releases can have rows to drop. They are
    found from the responses' key columns and stored; up to `max_lookup` of
    them are broadcast, so `rows` stay where they are. More are joined by key.
    """
    storage_root(rows.sparkSession)
    releases = responses.groupBy(F.col("survey_year").alias("_year"), F.col("response_id").alias("_id")).agg(
        F.max("export_release").alias("_latest"), F.min("export_release").alias("_first")
    )
    rereleased = broadcast_if_small(releases.where("_first < _latest").drop("_first").checkpoint(), max_lookup)
    replaced = (F.col("survey_year") == F.col("_year")) & (F.col("response_id") == F.col("_id")) & (F.col("export_release") < F.col("_latest"))
    return rows.dropna(subset=["survey_year", "response_id", "export_release"]).join(rereleased, replaced, "left_anti")


def country_item_shares(arrays: DataFrame) -> DataFrame:
    """Yearly have and want shares of each item among the respondents of each country.

    `arrays` are `item_arrays` rows that carry `country`, which counts exactly
    as written; rows without one are left out. Countries are free text, so
    their bases may be many and are joined by key, not broadcast.
    """
    storage_root(arrays.sparkSession)
    keys = ["dimension", "survey_year", "country"]
    counts = item_counts(arrays.where(F.col("country").isNotNull()), by=("country",)).checkpoint()
    base = counts.where(F.col("item").isNull()).select(*keys, F.col("rows").alias("base_count"))
    items = counts.where(F.col("item").isNotNull()).drop("rows")
    return with_ratios(items.join(base, keys)).select(
        *keys, "item", "have_count", "want_count", "base_count", "have_ratio", "want_ratio"
    )


def with_ratios(summary: DataFrame) -> DataFrame:
    """Add have_ratio and want_ratio: shares of the year's base, 0.0 for a zero base."""
    return summary.withColumn("have_ratio", share("have_count", "base_count")).withColumn(
        "want_ratio", share("want_count", "base_count")
    )


def answer_tokens(answers: DataFrame, separator: str = ";") -> DataFrame:
    """Every stripped, non-empty raw token with its dimension and year, repeats kept."""
    both = F.concat(split_tokens("have_raw", separator), split_tokens("want_raw", separator))
    return answers.select("dimension", "survey_year", F.explode(both).alias("spelling"))


def spelling_inventory(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """Every raw spelling per dimension: what it counts as, how often, first and last year."""
    tokens = answer_tokens(answers, separator)
    seen = tokens.groupBy("dimension", "spelling").agg(
        F.count(F.lit(1)).alias("token_count"),
        F.min("survey_year").alias("first_year"),
        F.max("survey_year").alias("last_year"),
    )
    pairs = broadcast_if_small(
        aliases.select("dimension", F.col("raw_name").alias("spelling"), "canonical_name").dropDuplicates(["dimension", "spelling"])
    )
    out = seen.join(pairs, ["dimension", "spelling"], "left")
    return out.select(
        "dimension",
        "spelling",
        F.coalesce("canonical_name", "spelling").alias("canonical"),
        F.coalesce(F.col("canonical_name") != F.col("spelling"), F.lit(False)).alias("aliased"),
        "token_count",
        "first_year",
        "last_year",
    )


def alias_candidates(summary: DataFrame) -> DataFrame:
    """Pairs of item names of one dimension whose folded forms are equal.

    Names fold to lower case without non-alphanumerics. The pairs come from an
    equi-join on (dimension, folded) over one row per distinct name, so only
    names that actually collide are ever paired.
    """
    names = summary.groupBy("dimension", "item").agg(
        F.sum("have_count").cast("bigint").alias("have_total"),
        F.sum("want_count").cast("bigint").alias("want_total"),
    )
    names = names.withColumn("folded", fold_name("item")).where(F.col("folded") != "")
    others = names.select("dimension", "folded", F.col("item").alias("other_item"))
    pairs = names.join(others, ["dimension", "folded"]).where(F.col("item") != F.col("other_item"))
    return pairs.select("dimension", "item", "other_item", "folded", "have_total", "want_total")


def approx_distinct_spellings(answers: DataFrame, separator: str = ";", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw spellings per (dimension, year)."""
    tokens = answer_tokens(answers, separator)
    return tokens.groupBy("dimension", "survey_year").agg(
        F.approx_count_distinct("spelling", rsd).cast("double").alias("est_spellings")
    )


def approx_item_counts(answers: DataFrame, aliases: DataFrame, separator: str = ";") -> DataFrame:
    """Yearly have and want counts as estimates, for readers that accept an error of 1% of the base.

    All respondents are counted, in one pass with partial counts before the
    shuffle, so the estimates are exact at any size.
    """
    counted = summarize_items(item_arrays(answers, aliases, separator))
    return counted.select(
        "dimension",
        "survey_year",
        "item",
        F.col("have_count").cast("double").alias("est_have_count"),
        F.col("want_count").cast("double").alias("est_want_count"),
        "base_count",
    )
