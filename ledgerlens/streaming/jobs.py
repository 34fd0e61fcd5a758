"""Structured Streaming jobs: request scoring, hourly metrics, incremental features.

Each job keeps a checkpoint in the shared output folder, so a stopped job
resumes where it left off.  Jobs that write through ``foreachBatch`` replace
their own ``batch_id`` partition, which makes a replayed micro-batch
overwrite rather than duplicate its output.  Jobs run with the
``availableNow`` trigger: they process everything that has arrived, then
stop; scheduling them repeatedly gives incremental processing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.requests import CUSTOMER_REQUEST, validate
from ledgerlens.operators import partials as pt
from ledgerlens.operators import scoring as sc
from ledgerlens.plans.scoring_jobs import stored_features
from ledgerlens.sources.store import overwrite_partitions, table_location
from ledgerlens.sources.tables import read_weights, table_path
from ledgerlens.streaming import feature_store as fs
from ledgerlens.streaming.sources import (
    instant_to_ntz,
    ntz_to_instant,
    read_if_exists,
    read_table_files,
    stream_table,
)

DEFAULT_VERSION = "risk-2024.11"

SCORE_SCHEMA = "request_id long, customer_id string, probability double, prediction int, batch_id long"
STORE_SCORE_SCHEMA = "request_id long, customer_id string, source string, probability double, prediction int, batch_id long"


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _score_stream(
    requests: DataFrame, base: str, schema: str, score_valid: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Score all requests that have arrived; return the scores of this and earlier runs.

    Each micro-batch is validated and scored; valid scores and rejected requests go
    to two tables partitioned by ``batch_id``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # Kept, so that no filter of a later step is pushed into the validation.
        checked = validate(batch, CUSTOMER_REQUEST).persist()
        scores = score_valid(checked.where(F.col("valid")))
        overwrite_partitions(scores.withColumn("batch_id", F.lit(batch_id)), f"{base}/scores", ["batch_id"])
        rejected = checked.where(~F.col("valid")).select("request_id", "reject_class", "errors")
        overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id)), f"{base}/rejected", ["batch_id"])
        checked.unpersist()

    query = (
        requests.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    return read_if_exists(requests.sparkSession, f"{base}/scores", schema).drop("batch_id")


def score_request_stream(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, files_per_batch: int | None = None
) -> DataFrame:
    """Score customer requests as they arrive; return all scores so far.

    The model is loaded and checked once, before the stream starts (the job
    fails at start when it is absent or incomplete).
    """
    model = sc.load_model(read_weights(spark, data_dir), version)
    base = table_location(spark, "request_stream", table_path(data_dir, "scoring_requests"), version)
    requests = stream_table(spark, data_dir, "scoring_requests", files_per_batch)
    return _score_stream(
        requests, base, SCORE_SCHEMA, lambda valid: sc.score(valid, model, sc.request_inputs(), ["request_id", "customer_id"])
    )


def score_stream_with_store(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION, files_per_batch: int | None = None
) -> DataFrame:
    """Score requests as they arrive, with stored features for known customers.

    The stream is joined with the feature table as it stands when the run starts;
    that table is computed beforehand, and again only after the ledger has changed.
    New customers are scored from what their request says.
    """
    model = sc.load_model(read_weights(spark, data_dir), version)
    features = stored_features(spark, data_dir)
    base = table_location(spark, "request_stream_with_store", table_path(data_dir, "scoring_requests"), version)
    requests = stream_table(spark, data_dir, "scoring_requests", files_per_batch)
    return _score_stream(requests, base, STORE_SCORE_SCHEMA, lambda valid: sc.score_with_features(valid, features, model))


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("requests", T.LongType()),
        T.StructField("errors", T.LongType()),
        T.StructField("error_rate", T.DoubleType()),
    ]
)


def _hourly_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") != 200).alias("errors")
    )


def _metrics_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"),
        "requests",
        "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
    )


def scoring_metrics_stream(
    spark: SparkSession, data_dir: str, lateness: str = "7 hours", files_per_batch: int | None = None
) -> DataFrame:
    """Hourly volume and error rate, each hour emitted once it is closed.

    Event time is ``requested_at``; the watermark allows ``lateness``.  A
    ``log_id`` counts once (duplicates are dropped within the watermark).
    Closed hours are appended by the stream; hours still open when the input
    ends are computed from the unprocessed tail once the stream has stopped
    and stored in their own table, replaced on every run, so each hour
    appears exactly once in the result.
    """
    base = table_location(spark, "metrics_stream", table_path(data_dir, "scoring_log"))
    log = stream_table(spark, data_dir, "scoring_log", files_per_batch)
    lines = (
        log.select("log_id", "status_code", ntz_to_instant(F.col("requested_at")).alias("event_time"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["log_id"])
    )
    query = (
        _metrics_columns(_hourly_counts(lines))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{base}/closed")
        .option("checkpointLocation", f"{base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    closed = read_if_exists(spark, f"{base}/closed", METRICS_SCHEMA)
    last_end = closed.agg(F.max("window_end")).first()[0]
    tail = read_table_files(spark, data_dir, "scoring_log")
    if last_end is not None:
        tail = tail.where(F.col("requested_at") >= F.lit(last_end))
    tail_lines = tail.dropDuplicates(["log_id"]).select(
        "status_code", ntz_to_instant(F.col("requested_at")).alias("event_time")
    )
    open_hours = _metrics_columns(_hourly_counts(tail_lines))
    open_hours.write.mode("overwrite").parquet(f"{base}/open_at_end")
    flushed = spark.read.schema(METRICS_SCHEMA).parquet(f"{base}/open_at_end")
    return closed.unionByName(flushed)


def _feature_store(spark: SparkSession, data_dir: str) -> str:
    return table_location(spark, "feature_store", table_path(data_dir, "bank_transactions"))


def incremental_features(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None, compact_after: int = 24
) -> DataFrame:
    """Customer features kept up to date from newly loaded ledger files.

    Each micro-batch reduces its rows to partials per customer and day (a replayed
    batch replaces its own); features are the merge of all stored partials and equal
    a full recomputation.  Once ``compact_after`` batches have gathered, they are
    merged, so the store does not grow with the number of runs.
    """
    store = _feature_store(spark, data_dir)
    ledger = stream_table(spark, data_dir, "bank_transactions", files_per_batch)
    query = (
        ledger.writeStream.foreachBatch(lambda rows, batch_id: fs.add_batch(rows, store, batch_id))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)
    if fs.waiting_batches(spark, store) >= compact_after:
        fs.compact(spark, store)
    return pt.features_from_partials(fs.stored_partials(spark, store))


def compact_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches that :func:`incremental_features` has stored; return the daily partials."""
    return pt.partials_view(fs.compact(spark, _feature_store(spark, data_dir)))
