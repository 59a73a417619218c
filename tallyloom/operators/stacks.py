"""What respondents use together, where they want to go next, and what they earn."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import share
from tallyloom.functions.text import canonical_items, null_if_marker
from tallyloom.operators.insights import pay_amount
from tallyloom.operators.responses import RESPONDENT_KEY, catalog_entries
from tallyloom.operators.summary import alias_maps, few_aliases, items_of_answers, keep_current_release
from tallyloom.session import storage_root
from tallyloom.sources.tables import broadcast_if_small

# A common stack is used by at least one in so many respondents of its year, and by at least so many of them.
SUPPORT_ONE_IN = 20
MIN_RESPONDENTS = 5
# So many sets are counted at once in a batch, which bounds their bits in memory.
SETS_AT_ONCE = 2_000


def technology_stacks(responses: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each current response's distinct used items of all dimensions, written `dimension:item`; rows without any drop out.

    The catalog entries of a year come to each of its rows as one array, so a
    row's stack is put together without moving it. With too many aliases for
    that, equal rows are counted and joined to their items, and then repeated.
    Superseded releases are dropped after the answers are read, so the
    responses' full cells never move.
    """
    few = few_aliases(aliases)
    entries = catalog_entries(catalog).join(alias_maps(aliases if few else aliases.limit(0)), "dimension", "left")
    by_year = entries.groupBy("survey_year").agg(F.collect_list(F.struct("dimension", "have_header", "alias_map")).alias("entries"))
    key = [*RESPONDENT_KEY, "export_release"]
    rows = responses.select(*key, "cells").join(broadcast_if_small(by_year), "survey_year")

    def answer(entry: Column) -> Column:
        position = F.array_position(F.col("cells.header"), entry["have_header"]).cast("int")
        return null_if_marker(F.get(F.col("cells"), position - 1)["value"])

    def named(dimension: Column, items: Column) -> Column:
        return F.transform(items, lambda item: F.concat(dimension, F.lit(":"), item))

    if few:
        stacks = rows.select(*key, F.flatten(F.transform("entries", lambda e: named(e["dimension"], canonical_items(answer(e), e["alias_map"])))).alias("items"))
        return keep_current_release(stacks.where(F.size("items") > 0), responses).select("survey_year", "items")
    answers = F.transform("entries", lambda e: F.struct(e["dimension"].alias("dimension"), answer(e).alias("have_raw")))
    distinct = keep_current_release(rows.select(*key, answers.alias("answers")), responses).groupBy("survey_year", "answers").agg(F.count(F.lit(1)).alias("copies"))
    each = distinct.select("*", F.inline("answers"))
    items = items_of_answers(each.withColumn("want_raw", F.lit(None).cast("string")), aliases).withColumnRenamed("raw", "have_raw")
    whole = each.join(items, ["dimension", "have_raw"]).groupBy("survey_year", "answers", "copies")
    stacks = whole.agg(F.flatten(F.collect_list(named(F.col("dimension"), F.col("items")))).alias("items"))
    return stacks.select("survey_year", "items", F.explode(F.sequence(F.lit(1), "copies"))).drop("col")


def set_counts(stacks: DataFrame, sought: dict[int, list[tuple[str, ...]]]) -> DataFrame:
    """How many of a year's `stacks` hold each of the year's sought sets, which are all of one size.

    Each batch of stacks becomes one row of bits for each item, one bit a
    stack. A set is held where the bits of all its items are set, so a task
    needs memory for one batch and the counts only, and only counts move.
    """
    places = {}
    for year, sets in sought.items():
        items = sorted({item for s in sets for item in s})
        index = {item: i for i, item in enumerate(items)}
        places[year] = items, np.array([[index[item] for item in s] for s in sets])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {year: np.zeros(len(sets), np.int64) for year, (_, sets) in places.items()}
        for batch in batches:
            for year in set(batch["survey_year"].to_pylist()) & places.keys():
                (items, sets), stacks = places[year], batch["items"].filter(pc.equal(batch["survey_year"], year))
                names = pc.list_flatten(stacks)
                place = pc.fill_null(pc.index_in(names, value_set=pa.array(items, names.type)), -1).to_numpy()
                held = np.zeros((len(items), len(stacks)), bool)
                held[place[place >= 0], pc.list_parent_indices(stacks).to_numpy()[place >= 0]] = True
                bits = np.packbits(held, axis=1)
                for first in range(0, len(sets), SETS_AT_ONCE):
                    some = slice(first, first + SETS_AT_ONCE)
                    totals[year][some] += np.bitwise_count(np.bitwise_and.reduce(bits[sets[some]], axis=1)).sum(axis=1, dtype=np.int64)
        for year, counts in totals.items():
            for first in range(0, len(counts), SETS_AT_ONCE):
                some = [i for i in range(first, min(first + SETS_AT_ONCE, len(counts))) if counts[i]]
                columns = [pa.array([year] * len(some), pa.int32()), pa.array([sought[year][i] for i in some], pa.list_(pa.string())), pa.array(counts[some], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["survey_year", "items", "respondents"])

    parts = stacks.select("survey_year", "items").mapInArrow(counted, "survey_year INT, items ARRAY<STRING>, respondents BIGINT")
    return parts.groupBy("survey_year", "items").agg(F.sum("respondents").alias("respondents"))


def larger_sets(sets: set[tuple[str, ...]]) -> list[tuple[str, ...]]:
    """The sets of one item more whose every part is among `sets`, each in ascending order."""
    ends = defaultdict(list)
    for s in sorted(sets):
        ends[s[:-1]].append(s[-1])
    joined = ((*start, *pair) for start, last in ends.items() for pair in combinations(last, 2))
    return [s for s in joined if all(s[:i] + s[i + 1 :] in sets for i in range(len(s) - 2))]


def common_stacks(stacks: DataFrame, one_in: int = SUPPORT_ONE_IN, least: int = MIN_RESPONDENTS) -> DataFrame:
    """All sets of two or more items that enough of a year's `stacks` hold in full, of any size.

    `support` is the share of the year's stacks with the whole set, `lift` how
    many times that is what independent items would give. Sets are counted by
    size, all years at once: a set can be common only if all its parts are, so
    common sets of one size tell which to count next. Their number depends on
    the support asked for, not on the number of stacks. `stacks` is read once
    for each size, so it should be a stored table.
    """
    spark = stacks.sparkSession
    storage_root(spark)
    bases = stacks.groupBy("survey_year").agg(F.count(F.lit(1)).alias("base_count")).checkpoint()
    needed = F.greatest(F.lit(least), F.ceil(F.col("base_count") / one_in))

    def common(counts: DataFrame) -> DataFrame:
        return counts.join(F.broadcast(bases), "survey_year").where(F.col("respondents") >= needed).checkpoint()

    items = stacks.select("survey_year", F.explode(F.array_distinct("items")).alias("item"))
    singles = common(items.groupBy("survey_year", F.array("item").alias("items")).agg(F.count(F.lit(1)).alias("respondents")))
    found, level = [], singles
    while True:
        by_year = defaultdict(set)
        for row in level.select("survey_year", "items").toLocalIterator():
            by_year[row.survey_year].add(tuple(row["items"]))
        sought = {year: larger for year, sets in by_year.items() if (larger := larger_sets(sets))}
        if not sought:
            break
        level = common(set_counts(stacks, sought))
        found.append(level)
    sets = reduce(DataFrame.unionByName, found, singles.limit(0)).withColumn("support", share("respondents", "base_count"))
    # A year has few single items: no more than `one_in` times the size of its average stack.
    single = F.map_from_entries(F.collect_list(F.struct(F.col("items")[0], share("respondents", "base_count"))))
    expected = F.aggregate("items", F.lit(1.0), lambda product, item: product * F.element_at("single", item))
    return sets.join(F.broadcast(singles.groupBy("survey_year").agg(single.alias("single"))), "survey_year").select(
        "survey_year",
        F.array_join("items", ";").alias("stack"),
        F.size("items").alias("size"),
        "respondents",
        "base_count",
        "support",
        (F.col("support") / expected).alias("lift"),
    )


def next_technologies(arrays: DataFrame) -> DataFrame:
    """Per dimension and year: how many users of each item want each other item that they don't use yet.

    `arrays` are `item_arrays` rows of current responses. A respondent's pairs
    are counted where the row lies, so only partial counts move. The pair with
    a NULL goal stands for the user alone.
    """
    storage_root(arrays.sparkSession)
    keys = ["dimension", "survey_year", "from_item"]
    goals = F.concat(F.array_except("want_items", "have_items"), F.array(F.lit(None).cast("string")))
    users = arrays.select("dimension", "survey_year", F.explode("have_items").alias("from_item"), goals.alias("goals"))
    counts = users.select(*keys, F.explode("goals").alias("to_item")).groupBy(*keys, "to_item").agg(F.count(F.lit(1)).alias("movers")).checkpoint()
    totals = counts.where(F.col("to_item").isNull()).select(*keys, F.col("movers").alias("from_users"))
    moves = counts.where(F.col("to_item").isNotNull()).join(totals, keys)
    return moves.select(*keys, "to_item", "movers", "from_users", share("movers", "from_users").alias("share"))


def exact_medians(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: the number of non-null values, and their exact median (the mean of the middle two, if even).

    Equal values are counted first. The median then lies where the running
    total of these counts passes the half, so no group is ever held whole.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*keys)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(whole))
    lower = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col(value)))
    upper = F.min(F.when(2 * F.col("upto") > F.col("total"), F.col(value)))
    return placed.groupBy(*keys).agg(F.max("total").alias("n"), ((lower.cast("double") + upper.cast("double")) / 2).alias("median"))


def technology_pay(arrays: DataFrame, responses: DataFrame) -> DataFrame:
    """Median yearly pay of each item's users, and its ratio to the median of all respondents of the year.

    `arrays` are `item_arrays` rows of current responses that carry
    `comp_yearly`; `responses` are all current responses, those without any
    item included. The ratio is NULL where the year's median is 0.
    """
    users = arrays.select("dimension", "survey_year", F.explode("have_items").alias("item"), pay_amount("comp_yearly").alias("pay"))
    medians = exact_medians(users, ["dimension", "survey_year", "item"], "pay")
    everyone = exact_medians(responses.select("survey_year", pay_amount("comp_yearly").alias("pay")), ["survey_year"], "pay")
    # One row for each survey year.
    rows = medians.join(F.broadcast(everyone.select("survey_year", F.col("median").alias("overall"))), "survey_year")
    ratio = F.when(F.col("overall") != 0, F.col("median") / F.col("overall"))
    return rows.select("dimension", "survey_year", "item", F.col("n").alias("paid_users"), F.col("median").alias("median_pay"), ratio.alias("pay_ratio"))
