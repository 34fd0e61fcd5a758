"""Declared schemas and readers for the tables the jobs consume.

Every reader takes a folder path and reads ``<folder>/<table>.parquet`` with
an explicit schema, so column types never depend on inference and a column
that is missing or mistyped fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("txn_timestamp", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LABELS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("defaulted_within_90d", T.IntegerType()),
    ]
)

DATED_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("defaulted_within_90d", T.IntegerType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

SCORING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("num_transactions", T.DoubleType()),
        T.StructField("total_debit", T.DoubleType()),
        T.StructField("total_credit", T.DoubleType()),
        T.StructField("avg_amount", T.DoubleType()),
        T.StructField("has_rent", T.IntegerType()),
        T.StructField("has_salary", T.IntegerType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "bank_transactions": LEDGER_SCHEMA,
    "default_labels": LABELS_SCHEMA,
    "dated_labels": DATED_LABELS_SCHEMA,
    "scoring_requests": REQUESTS_SCHEMA,
    "feature_requests": REQUESTS_SCHEMA,
    "model_weights": WEIGHTS_SCHEMA,
    "scoring_log": SCORING_LOG_SCHEMA,
    "txn_feed_lines": FEED_LINES_SCHEMA,
}

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]


def table_path(folder: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from ``folder`` with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction ledger, one row per received record."""
    return read_table(spark, folder, "bank_transactions")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Default outcome labels per customer (may repeat or conflict)."""
    return read_table(spark, folder, "default_labels")


def read_dated_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Default outcomes per customer and review day."""
    return read_table(spark, folder, "dated_labels")


def read_customer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw request log of the customer scoring endpoint."""
    return read_table(spark, folder, "scoring_requests")


def read_feature_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw request log of the nine-feature scoring endpoint."""
    return read_table(spark, folder, "feature_requests")


def read_weights(spark: SparkSession, folder: str) -> DataFrame:
    """All stored versions of the linear default model."""
    return read_table(spark, folder, "model_weights")


def read_scoring_log(spark: SparkSession, folder: str) -> DataFrame:
    """What the live scoring service logged, one line per request."""
    return read_table(spark, folder, "scoring_log")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text lines of the daily CSV transaction feed files."""
    return read_table(spark, folder, "txn_feed_lines")
