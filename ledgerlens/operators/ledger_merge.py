"""Comparing and merging parsed feed transactions with the ledger by ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import labels_where

COMPARED_COLUMNS = ["customer_id", "txn_timestamp", "amount", "txn_type", "description"]


def reconcile_feed(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of each feed row with an ID: new, same or changed.

    'same' when some ledger row with the ID equals the feed row in every
    compared column (nulls equal nulls, NaN equals NaN); otherwise 'changed'
    with the sorted names of the columns that differ from the ledger row
    with that ID and the smallest ingest_seq.  Only ledger rows whose ID
    occurs in the feed take part: a semi-join first trims the ledger, so a
    small nightly feed does not shuffle the whole ledger.
    """
    rows = feed.where(F.col("transaction_id").isNotNull())
    hits = ledger.join(rows, "transaction_id", "left_semi").select(
        "transaction_id", "ingest_seq", *[F.col(c).alias(f"l_{c}") for c in COMPARED_COLUMNS]
    )
    j = rows.select("file_name", "line_no", "transaction_id", *COMPARED_COLUMNS).join(
        hits, "transaction_id", "left"
    )
    equal = F.lit(True)
    for c in COMPARED_COLUMNS:
        equal = equal & F.col(c).eqNullSafe(F.col(f"l_{c}"))
    per_row = j.groupBy("file_name", "line_no", "transaction_id", *COMPARED_COLUMNS).agg(
        F.count("ingest_seq").alias("matches"),
        F.max(F.when(F.col("ingest_seq").isNotNull(), equal)).alias("any_equal"),
        F.min_by(F.struct(*[F.col(f"l_{c}").alias(c) for c in COMPARED_COLUMNS]), F.col("ingest_seq")).alias("first"),
    )
    status = (
        F.when(F.col("matches") == 0, F.lit("new"))
        .when(F.col("any_equal"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    differing = labels_where([(~F.col(c).eqNullSafe(F.col("first")[c]), F.lit(c)) for c in sorted(COMPARED_COLUMNS)])
    return per_row.select(
        "file_name",
        "line_no",
        "transaction_id",
        status.alias("status"),
        F.when(status == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def latest_feed_rows(feed: DataFrame) -> DataFrame:
    """The latest feed row per ID (greatest file_name, then line_no), plus
    every feed row without an ID."""
    cols = [c for c in feed.columns if c != "transaction_id"]
    with_id = (
        feed.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(F.struct(*cols), F.struct("file_name", "line_no")).alias("r"))
        .select("transaction_id", "r.*")
    )
    without_id = feed.where(F.col("transaction_id").isNull())
    return with_id.unionByName(without_id)


def merge_feed(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Ledger rows whose transaction the feed does not name, and the feed's latest rows.

    Each row tells its ``source``: ledger rows keep their ``ingest_seq``, feed rows
    their ``file_name`` and ``line_no``.
    """
    latest = latest_feed_rows(feed)
    # Rows without an ID match nothing; kept out of the join, they are not gathered under one key.
    named, unnamed = ledger.where(F.col("transaction_id").isNotNull()), ledger.where(F.col("transaction_id").isNull())
    kept = named.join(latest.where(F.col("transaction_id").isNotNull()), "transaction_id", "left_anti").unionByName(unnamed)
    none = F.lit(None)
    return kept.select(
        F.lit("ledger").alias("source"), "ingest_seq", none.cast("string").alias("file_name"), none.cast("long").alias("line_no"),
        "transaction_id", *COMPARED_COLUMNS,
    ).unionByName(latest.select(
        F.lit("feed").alias("source"), none.cast("long").alias("ingest_seq"), "file_name", "line_no", "transaction_id", *COMPARED_COLUMNS,
    ))
