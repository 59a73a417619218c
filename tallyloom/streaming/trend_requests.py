"""Answer trend requests as they arrive, each request_id exactly once.

Retried requests repeat the whole row, possibly much later, so duplicates
are removed by request_id in the stream's own state store (kept in the
checkpoint, hence across restarts). Each micro-batch is answered against the
stored summary: answers go to `answers/batch_id=N`, and requests that cannot
be answered go, with their status, to `rejected/batch_id=N`. Rewriting a
batch's folders is idempotent, so a batch replayed after a failure leaves
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import requests as req
from tallyloom.plans.store import path_exists


class RequestAnswerer:
    """The foreachBatch function of the request stream."""

    def __init__(self, output_root: str, summary: DataFrame, dimensions: DataFrame):
        self.output_root = output_root.rstrip("/")
        self.summary = summary
        self.dimensions = dimensions

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{self.output_root}/staged/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        requests = spark.read.parquet(staged)
        screened = req.screen_requests(requests, self.dimensions)
        answers = req.answer_requests(screened, self.summary)
        answers.write.mode("overwrite").parquet(f"{self.output_root}/answers/batch_id={batch_id}")
        answered = spark.read.parquet(f"{self.output_root}/answers/batch_id={batch_id}")
        statuses = req.validate_requests(screened, answered).where(F.col("status") != "ok")
        statuses.write.mode("overwrite").parquet(f"{self.output_root}/rejected/batch_id={batch_id}")


def read_outputs(spark: SparkSession, output_root: str, name: str, schema) -> DataFrame:
    path = f"{output_root.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_request_stream(
    spark: SparkSession,
    source_folder: str,
    file_glob: str,
    schema,
    summary: DataFrame,
    dimensions: DataFrame,
    output_root: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process every request file available now; return (answers, rejected)."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_folder).dropDuplicates(["request_id"])
    query = (
        stream.writeStream.foreachBatch(RequestAnswerer(output_root, summary, dimensions))
        .option("checkpointLocation", f"{output_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    answers = read_outputs(spark, output_root, "answers", ANSWER_SCHEMA).select(*req.ANSWER_COLUMNS)
    rejected = read_outputs(spark, output_root, "rejected", REJECTED_SCHEMA).select("request_id", "dimension", "status", "series")
    return answers, rejected


ANSWER_SCHEMA = (
    "request_id BIGINT, dimension STRING, item STRING, survey_year INT, have_ratio DOUBLE, want_ratio DOUBLE, "
    "have_count BIGINT, want_count BIGINT, base_count BIGINT, batch_id INT"
)
REJECTED_SCHEMA = "request_id BIGINT, dimension STRING, status STRING, series BIGINT, batch_id INT"
