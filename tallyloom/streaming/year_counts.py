"""Keep the yearly summary current while responses arrive as a stream.

Each micro-batch is merged into stored tables under a state folder:

* `log/batch_id=N/survey_year=Y`: the rows of batch N by year. Together they
  are the current-responses table in log form: per (survey_year,
  response_id) the rows of the greatest release are the current ones.
* `counts/survey_year=Y/snapshot_N`: that year's counts after batch N,
  including one base row per dimension with a NULL item. A batch writes
  snapshots only for the years it touches.
* `commits/snapshot_N`: written last; batch N counts once this exists.

A batch adds its rows of each key's new greatest release; when that release
supersedes an older one, the older rows' contribution is withdrawn (counted
with weight -1). Only then are the answers of earlier batches read again, and
only in the years corrected; otherwise their keys and releases are enough. Late rows are never dropped: arrival order does not matter,
only releases do. A committed batch replayed after a restart is skipped; an
unfinished one rewrites its own snapshot numbers, so every batch is applied
exactly once, and readers ignore snapshots newer than the last commit.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.responses import RESPONDENT_KEY, harmonized_answers
from tallyloom.operators.summary import SUMMARY_COLUMNS, item_arrays, item_counts
from tallyloom.plans import store
from tallyloom.session import storage_root
from tallyloom.sources.tables import spread_input

COUNT_COLUMNS = ["dimension", "survey_year", "item", "have_count", "want_count", "rows"]
COUNT_SCHEMA = "dimension STRING, survey_year INT, item STRING, have_count BIGINT, want_count BIGINT, rows BIGINT"
LOG_COLUMNS = ["response_id", "survey_year", "export_release", "submitted_at", "cells"]
MAX_CONCURRENT_YEARS = 8


def _year_root(counts_root: str, year: int) -> str:
    return f"{counts_root}/survey_year={year}"


def _year_snapshot(spark: SparkSession, counts_root: str, year: int, last: int) -> str | None:
    """The path of `year`'s newest counts snapshot numbered at most `last`, if any."""
    versions = [v for v in store.snapshot_versions(spark, _year_root(counts_root, year)) if v <= last]
    return store.snapshot_path(_year_root(counts_root, year), versions[-1]) if versions else None


class YearCountsUpdater:
    """The foreachBatch function of the streaming summary."""

    def __init__(self, state_root: str, catalog: DataFrame, aliases: DataFrame):
        self.state_root = state_root.rstrip("/")
        self.catalog = catalog
        self.aliases = aliases

    @property
    def log_path(self) -> str:
        return f"{self.state_root}/log"

    @property
    def counts_root(self) -> str:
        return f"{self.state_root}/counts"

    @property
    def commits_root(self) -> str:
        return f"{self.state_root}/commits"

    def _counts(self, rows: DataFrame, weight: int) -> DataFrame:
        answers = harmonized_answers(rows, self.catalog)
        return item_counts(item_arrays(answers, self.aliases), F.lit(weight))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        committed = store.snapshot_versions(spark, self.commits_root)
        if batch_id in committed:
            return
        earlier = [v for v in committed if v < batch_id]
        batch_path = f"{self.log_path}/batch_id={batch_id}"
        batch.select(*LOG_COLUMNS).write.mode("overwrite").partitionBy("survey_year").parquet(batch_path)
        batch = spread_input(spark.read.parquet(batch_path).select(*LOG_COLUMNS))
        years = sorted(r.survey_year for r in batch.select("survey_year").distinct().collect())

        incoming = batch.groupBy(*RESPONDENT_KEY).agg(F.max("export_release").alias("new_release"))
        if earlier:
            # Earlier batches only, and only the years this batch touches.
            log = spark.read.parquet(self.log_path).where((F.col("batch_id") < batch_id) & F.col("survey_year").isin(years))
            held = log.join(incoming, RESPONDENT_KEY, "left_semi").groupBy(*RESPONDENT_KEY).agg(F.max("export_release").alias("held_release"))
            releases = incoming.join(held, RESPONDENT_KEY, "left").checkpoint(eager=True)
            superseded = releases.where(F.col("new_release") > F.col("held_release")).select(
                *RESPONDENT_KEY, F.col("held_release").alias("export_release")
            )
            corrected = [r.survey_year for r in superseded.select("survey_year").distinct().collect()]
            kept = releases.where(F.col("held_release").isNull() | (F.col("new_release") >= F.col("held_release")))
            added = batch.join(
                kept.select(*RESPONDENT_KEY, F.col("new_release").alias("export_release")),
                RESPONDENT_KEY + ["export_release"],
                "left_semi",
            )
            delta = self._counts(added, 1)
            if corrected:
                old = log.where(F.col("survey_year").isin(corrected)).select(*LOG_COLUMNS)
                withdrawn = old.join(superseded, RESPONDENT_KEY + ["export_release"], "left_semi")
                delta = delta.unionByName(self._counts(withdrawn, -1))
        else:
            added = batch.join(
                incoming.withColumnRenamed("new_release", "export_release"), RESPONDENT_KEY + ["export_release"], "left_semi"
            )
            delta = self._counts(added, 1)
        delta = delta.checkpoint(eager=True)
        last = earlier[-1] if earlier else -1

        def merge_year(year: int) -> None:
            parts = delta.where(F.col("survey_year") == year)
            prior = _year_snapshot(spark, self.counts_root, year, last)
            if prior is not None:
                parts = spark.read.schema(COUNT_SCHEMA).parquet(prior).unionByName(parts)
            merged = parts.groupBy("dimension", "survey_year", "item").agg(
                F.sum("have_count").alias("have_count"), F.sum("want_count").alias("want_count"), F.sum("rows").alias("rows")
            )
            merged = merged.where(
                (F.col("item").isNull() & (F.col("rows") != 0))
                | (F.col("item").isNotNull() & ((F.col("have_count") != 0) | (F.col("want_count") != 0)))
            )
            store.write_snapshot(merged.select(*COUNT_COLUMNS), _year_root(self.counts_root, year), batch_id)

        with ThreadPoolExecutor(max_workers=max(1, min(len(years), MAX_CONCURRENT_YEARS))) as pool:
            list(pool.map(merge_year, years))
        store.write_snapshot(spark.createDataFrame([(batch_id,)], "batch_id BIGINT"), self.commits_root, batch_id)


def current_summary(spark: SparkSession, state_root: str) -> DataFrame:
    """The summary as of the last committed batch: each year's newest committed counts."""
    root = state_root.rstrip("/")
    commits = store.snapshot_versions(spark, f"{root}/commits")
    paths = []
    if commits:
        for folder in store.child_folders(spark, f"{root}/counts", "survey_year="):
            year = int(folder.rsplit("=", 1)[1])
            path = _year_snapshot(spark, f"{root}/counts", year, commits[-1])
            if path is not None:
                paths.append(path)
    if not paths:
        return spark.createDataFrame([], store.SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)
    counts = spark.read.schema(COUNT_SCHEMA).parquet(*paths)
    base = counts.where(F.col("item").isNull()).select("dimension", "survey_year", F.col("rows").alias("base_count"))
    items = counts.where(F.col("item").isNotNull()).drop("rows")
    return items.join(F.broadcast(base), ["dimension", "survey_year"]).select(*SUMMARY_COLUMNS)


def run_year_counts_stream(
    spark: SparkSession,
    source_folder: str,
    file_glob: str,
    schema,
    catalog: DataFrame,
    aliases: DataFrame,
    state_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every response file available now, then return the stored summary.

    Progress lives in `<state_root>/checkpoint`; rerunning after a stop picks
    up the files not yet committed without recounting the others.
    """
    storage_root(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_folder)
    query = (
        stream.writeStream.foreachBatch(YearCountsUpdater(state_root, catalog, aliases))
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_summary(spark, state_root)
