"""Analyses beyond the share series: pay, advice, momentum and admiration.

Pay quartiles use `percentile_approx`, a mergeable sketch, so a year with
hundreds of millions of respondents is summarised with partial aggregates
rather than one sorted group. Advice and admiration count each
respondent's distinct items with map-side partial counts, like the summary.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import share
from tallyloom.operators.summary import item_counts, with_ratios
from tallyloom.session import storage_root

# Experience bands for pay analysis: (label, lowest years of coding).
EXPERIENCE_BANDS = (("0-1", 0), ("2-4", 2), ("5-9", 5), ("10-19", 10), ("20-29", 20), ("30+", 30))
PAY_ACCURACY = 10_000
ADVICE_PER_DIMENSION = 5


def years_of_coding(c: F.Column | str) -> F.Column:
    """Years of coding as a number: digits, 'Less than 1 year' as 0, 'More than 50 years' as 51."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c == "Less than 1 year", F.lit(0))
        .when(c == "More than 50 years", F.lit(51))
        .when(c.rlike("^[0-9]+\\z"), c.try_cast("int"))
    )


def experience_band(years: F.Column) -> F.Column:
    band = F.lit("unknown")
    for label, lowest in EXPERIENCE_BANDS:
        band = F.when(years >= lowest, F.lit(label)).otherwise(band)
    return band


def salary_analysis(responses: DataFrame) -> DataFrame:
    """Yearly pay per experience band, per country and for all respondents.

    Pay is `comp_yearly` when it is all digits; other values (the NA
    marker) are unreported. One grouping-sets aggregation gives rows for
    (year, band), (year, country) and (year); the column not grouped on
    reads 'all', and an unanswered country reads 'unknown'. Each row has
    respondents, reported, min, quartiles, max and mean pay. A country
    holding a large share of the rows is combined map-side like any other
    key: the quartiles come from mergeable sketches.
    """
    rows = responses.select(
        "survey_year",
        experience_band(years_of_coding("years_code")).alias("band"),
        F.coalesce(F.col("country"), F.lit("unknown")).alias("place"),
        pay_amount("comp_yearly").alias("pay"),
    )
    stats = rows.groupingSets(
        [["survey_year", "band"], ["survey_year", "place"], ["survey_year"]], "survey_year", "band", "place"
    ).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count("pay").alias("reported"),
        F.min("pay").alias("min_pay"),
        F.percentile_approx("pay", [0.25, 0.5, 0.75], PAY_ACCURACY).alias("_q"),
        F.max("pay").alias("max_pay"),
        F.avg("pay").alias("mean_pay"),
        F.grouping("band").alias("_all_bands"),
        F.grouping("place").alias("_all_places"),
    )
    return stats.select(
        "survey_year",
        F.when(F.col("_all_places") == 1, F.lit("all")).otherwise(F.col("place")).alias("country"),
        F.when(F.col("_all_bands") == 1, F.lit("all")).otherwise(F.col("band")).alias("experience_band"),
        "respondents",
        "reported",
        "min_pay",
        F.col("_q")[0].alias("p25_pay"),
        F.col("_q")[1].alias("median_pay"),
        F.col("_q")[2].alias("p75_pay"),
        "max_pay",
        "mean_pay",
    )


def pay_amount(c: F.Column | str = "comp_yearly") -> F.Column:
    """Yearly pay as a number when the text is all digits, else NULL (the NA marker)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]+\\z"), c.try_cast("bigint"))


def personal_advice(
    arrays: DataFrame,
    summary: DataFrame,
    profile: Mapping[str, Sequence[str]],
    years_code: int | None = None,
    per_dimension: int = ADVICE_PER_DIMENSION,
) -> DataFrame:
    """Items to learn next, per dimension, for a visitor with the stack in `profile`.

    Peers are the respondents of a dimension's latest year who have worked
    with any of the visitor's items there (everyone, when the visitor names
    none) and, when `years_code` is given, share the visitor's experience
    band. Each item the visitor does not use is scored by the share of peers
    who want to work with it; `lift` compares that with all respondents,
    `have_growth` is its change in have share since the previous year with
    data, and `user_median_pay` is the median pay of peers who already work
    with it, next to `peer_median_pay` for all peers. `arrays` are
    `item_arrays` rows carrying `years_code` and `comp_yearly`.
    """
    spark = arrays.sparkSession
    entries = [(d, sorted(set(items))) for d, items in profile.items()]
    known = spark.createDataFrame(entries, "dimension string, known array<string>")
    latest = summary.groupBy("dimension").agg(F.max("survey_year").alias("survey_year"))
    rows = arrays.where("in_base").join(F.broadcast(latest), ["dimension", "survey_year"], "left_semi")
    rows = rows.join(F.broadcast(known), "dimension", "left")
    is_peer = F.coalesce(F.arrays_overlap("have_items", "known"), F.lit(False)) | F.coalesce(F.size("known") == 0, F.lit(True))
    if years_code is not None:
        band = experience_band(F.lit(years_code))
        is_peer = is_peer & (experience_band(years_of_coding("years_code")) == band)
    peers = rows.where(is_peer).withColumn("pay", pay_amount("comp_yearly"))
    marker = F.array(F.lit(None).cast("string"))
    candidates = F.concat(F.array_union("want_items", "have_items"), marker)
    per_item = peers.select(
        "dimension", "survey_year", "known", "want_items", "have_items", "pay", F.explode(candidates).alias("item")
    )
    wants = F.coalesce(F.array_contains("want_items", F.col("item")), F.lit(False))
    has = F.coalesce(F.array_contains("have_items", F.col("item")), F.lit(False))
    counts = per_item.groupBy("dimension", "survey_year", "item").agg(
        F.count_if(wants).alias("peer_wants"),
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.when(has | F.col("item").isNull(), F.col("pay")), 0.5, PAY_ACCURACY).alias("median_pay"),
        F.first("known").alias("known"),
    )
    peer_base = counts.where(F.col("item").isNull()).select(
        "dimension", F.col("rows").alias("peer_respondents"), F.col("median_pay").alias("peer_median_pay")
    )
    counts = counts.where(
        F.col("item").isNotNull() & (F.col("peer_wants") > 0) & ~F.coalesce(F.array_contains("known", F.col("item")), F.lit(False))
    )
    ratios = summary.select(
        "dimension", "item", "survey_year", share("have_count", "base_count").alias("have_ratio"),
        share("want_count", "base_count").alias("want_ratio"),
    )
    order = Window.partitionBy("dimension", "item").orderBy("survey_year")
    ratios = ratios.withColumn("have_growth", F.col("have_ratio") - F.lag("have_ratio").over(order))
    scored = counts.join(F.broadcast(peer_base), "dimension").join(ratios, ["dimension", "item", "survey_year"])
    scored = scored.withColumn("peer_want_share", share("peer_wants", "peer_respondents"))
    scored = scored.withColumn(
        "lift", F.when(F.col("want_ratio") > 0, F.col("peer_want_share") / F.col("want_ratio"))
    )
    rank_order = Window.partitionBy("dimension").orderBy(F.col("peer_want_share").desc(), F.col("item").asc())
    ranked = scored.withColumn("rank", F.row_number().over(rank_order)).where(F.col("rank") <= per_dimension)
    return ranked.select(
        "dimension",
        F.col("rank").cast("int").alias("rank"),
        "item",
        F.col("survey_year").alias("latest_year"),
        "peer_respondents",
        "peer_want_share",
        F.col("want_ratio").alias("overall_want_share"),
        "lift",
        "have_ratio",
        "have_growth",
        F.col("median_pay").alias("user_median_pay"),
        "peer_median_pay",
    )


def item_momentum(summary: DataFrame) -> DataFrame:
    """Year-over-year movement of each item's shares.

    Per (dimension, item, survey_year): the shares, the item's previous year
    with a point, the change of each share since then, and a label: 'new'
    without an earlier point, else 'rising', 'falling' or 'flat' by the have
    share. The window is per item, a handful of years each.
    """
    ratios = summary.select(
        "dimension",
        "item",
        "survey_year",
        share("have_count", "base_count").alias("have_ratio"),
        share("want_count", "base_count").alias("want_ratio"),
    )
    order = Window.partitionBy("dimension", "item").orderBy("survey_year")
    moved = ratios.select(
        "*",
        F.lag("survey_year").over(order).alias("previous_year"),
        (F.col("have_ratio") - F.lag("have_ratio").over(order)).alias("have_change"),
        (F.col("want_ratio") - F.lag("want_ratio").over(order)).alias("want_change"),
    )
    label = (
        F.when(F.col("previous_year").isNull(), F.lit("new"))
        .when(F.col("have_change") > 0, F.lit("rising"))
        .when(F.col("have_change") < 0, F.lit("falling"))
        .otherwise(F.lit("flat"))
    )
    return moved.withColumn("movement", label)


def admired_and_desired(arrays: DataFrame) -> DataFrame:
    """Per (dimension, survey_year, item): how many users want to keep it, and how many want it.

    `admired` is the share of the item's users (have) who also name it as
    wanted; `desired` is the share of all respondents who want it. Both come
    from one grouping of each respondent's distinct items, with map-side
    partial counts; `arrays` are `item_arrays` rows of current responses.
    """
    marker = F.array(F.lit(None).cast("string"))
    rows = arrays.where("in_base").select(
        "dimension",
        "survey_year",
        "have_items",
        "want_items",
        F.explode(F.concat(F.array_union("have_items", "want_items"), marker)).alias("item"),
    )
    has = F.coalesce(F.array_contains("have_items", F.col("item")), F.lit(False))
    wants = F.coalesce(F.array_contains("want_items", F.col("item")), F.lit(False))
    counts = rows.groupBy("dimension", "survey_year", "item").agg(
        F.count_if(has).alias("have_count"),
        F.count_if(wants).alias("want_count"),
        F.count_if(has & wants).alias("both_count"),
        F.count(F.lit(1)).alias("rows"),
    )
    base = counts.where(F.col("item").isNull()).select("dimension", "survey_year", F.col("rows").alias("base_count"))
    items = counts.where(F.col("item").isNotNull()).drop("rows")
    out = items.join(F.broadcast(base), ["dimension", "survey_year"])
    return out.select(
        "dimension",
        "survey_year",
        "item",
        "have_count",
        "want_count",
        "both_count",
        "base_count",
        share("both_count", "have_count").alias("admired"),
        share("want_count", "base_count").alias("desired"),
    )


def balanced_shares(arrays: DataFrame) -> DataFrame:
    """Each item's yearly shares as if every year had the same mix of respondents, beside its plain shares.

    `arrays` are `item_arrays` rows that carry `country` and `years_code`.
    Respondents of one country and experience band form a group; a missing
    country and unknown experience are values of their own. A group weighs as
    much as it has respondents in all years of the dimension, and a year's
    share is the weighted mean over the groups that answered in it.
    """
    storage_root(arrays.sparkSession)
    group = F.concat(experience_band(years_of_coding("years_code")), F.coalesce(F.concat(F.lit(":"), "country"), F.lit("")))
    counts = item_counts(arrays.withColumn("group", group), by=("group",)).checkpoint()
    year, member = ["dimension", "survey_year"], ["dimension", "survey_year", "group"]
    sizes = counts.where(F.col("item").isNull()).select(*member, F.col("rows").alias("size"))
    weights = sizes.groupBy("dimension", "group").agg(F.sum("size").cast("double").alias("weight"))
    sizes = sizes.join(weights, ["dimension", "group"])
    totals = sizes.groupBy(*year).agg(F.sum("size").alias("base_count"), F.sum("weight").alias("total_weight"))

    def weighted(count: str) -> F.Column:
        return F.sum(F.col(count) * F.col("weight") / F.col("size"))

    items = counts.where(F.col("item").isNotNull()).drop("rows").join(sizes, member)
    items = items.groupBy(*year, "item").agg(
        F.sum("have_count").alias("have_count"),
        F.sum("want_count").alias("want_count"),
        weighted("have_count").alias("have_weight"),
        weighted("want_count").alias("want_weight"),
    )
    # Rounding in the sums may lift a share of one a little above it.
    return with_ratios(items.join(totals, year)).select(
        *year,
        "item",
        F.least(F.lit(1.0), F.col("have_weight") / F.col("total_weight")).alias("balanced_have_ratio"),
        F.least(F.lit(1.0), F.col("want_weight") / F.col("total_weight")).alias("balanced_want_ratio"),
        "have_ratio",
        "want_ratio",
    )
