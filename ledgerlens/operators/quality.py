"""Data-quality checks over the transaction ledger.

The checks only report: they return DataFrames describing missing values,
repeated IDs, amount outliers and near-duplicate postings, and never change
the ledger or the features built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import labels_where
from ledgerlens.functions.money import amount_value, seconds_between
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.ordering import previous_values, timeline_positions
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.sources.store import cut_lineage

CONTENT_COLUMNS = ["customer_id", "txn_timestamp", "amount", "txn_type", "description"]


def _null_count_aggregates(tx: DataFrame) -> list:
    aggs = []
    types = dict(tx.dtypes)
    for c in tx.columns:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(c))
    aggs.append(F.count_if(clean_text(F.col("description")).isNull()).alias("clean_desc"))
    return aggs


def _unpivot_counts(wide: DataFrame, names: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', `{c}`" for c in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (column_name, null_count)")


def null_counts(tx: DataFrame) -> DataFrame:
    """Missing values per column plus the cleaned description (never null).

    NaN amounts count as missing; empty strings and tokens such as 'N/A' are
    values.  One aggregate pass, then the one wide row is unpivoted.
    """
    return _unpivot_counts(tx.agg(*_null_count_aggregates(tx)), tx.columns + ["clean_desc"])


def duplicate_id_count(tx: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Rows beyond the first per ID; null IDs count as one value."""
    return tx.agg(
        (
            F.count(F.lit(1))
            - F.count_distinct(F.col(key))
            - F.max(F.col(key).isNull().cast("int"))
        ).alias("duplicate_rows")
    ).select(F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_id_groups(tx: DataFrame) -> DataFrame:
    """IDs seen more than once, with copies, distinct contents and seq range.

    Two aggregates: first per (ID, content) -- which collapses pure replays
    on the map side -- then per ID.  ``versions`` 1 means only replays.
    """
    content = tx.where(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id", *CONTENT_COLUMNS
    ).agg(
        F.count(F.lit(1)).alias("c"),
        F.min("ingest_seq").alias("lo"),
        F.max("ingest_seq").alias("hi"),
    )
    per_id = content.groupBy("transaction_id").agg(
        F.sum("c").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_seq"),
        F.max("hi").alias("last_seq"),
    )
    return per_id.where(F.col("copies") > 1).select(
        "transaction_id",
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        "first_seq",
        "last_seq",
    )


def iqr_bounds(tx: DataFrame, column: str = "amount", k: float = 1.5) -> DataFrame:
    """Exact interpolated quartiles of all non-null amounts and the fences."""
    values = tx.select(amount_value(F.col(column)).alias("v")).where(F.col("v").isNotNull())
    q = exact_quantiles(values, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def approx_iqr_bounds(tx: DataFrame, column: str = "amount", k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a quantile sketch (rank error at most n / accuracy)."""
    v = amount_value(F.col(column))
    q = tx.agg(F.percentile_approx(v, [0.25, 0.75], accuracy).alias("q"))
    q = q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def fences(tx: DataFrame, column: str = "amount", k: float = 1.5) -> tuple[float | None, float | None]:
    """The (lower, upper) outlier fences as two numbers."""
    row = iqr_bounds(tx, column, k).first()
    return (row["lower"], row["upper"]) if row else (None, None)


def outside_fences(amount, lower: float | None, upper: float | None):
    """Predicate: amount strictly outside the fences (false for null/NaN)."""
    if lower is None or upper is None:
        return F.lit(False)
    # A plain range test first, so the Parquet reader can skip row groups;
    # NaN (which Spark orders above every number) is excluded separately.
    outside = (amount < F.lit(lower)) | (amount > F.lit(upper))
    return F.coalesce(outside & ~F.isnan(amount), F.lit(False))


def amount_outliers(tx: DataFrame, column: str = "amount", k: float = 1.5) -> DataFrame:
    """Ledger rows whose amount lies strictly outside the IQR fences.

    The fences are computed first and enter the filter as constants, so the
    filter is pushed into the Parquet scan.
    """
    lower, upper = fences(tx, column, k)
    if lower is None or upper is None:
        return tx.where(F.lit(False))
    amount = F.col(column)
    return tx.where(((amount < F.lit(lower)) | (amount > F.lit(upper))) & ~F.isnan(amount))


def with_previous(tx: DataFrame) -> DataFrame:
    """Ledger rows with clean text and the previous timeline row's values."""
    rows = tx.withColumn("clean_desc", clean_text(F.col("description"))).withColumn(
        "amount_v", amount_value(F.col("amount"))
    )
    return previous_values(rows, ["txn_timestamp", "amount_v", "clean_desc"])


def _time_diff():
    return F.when(
        F.col("customer_id").isNotNull(),
        seconds_between(F.col("prev_txn_timestamp"), F.col("txn_timestamp")),
    )


def near_duplicate_flag(seconds: float = 30):
    """Same non-null amount and text as the previous row, at most N s later."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("amount_v").isNotNull()
        & (F.col("amount_v") == F.col("prev_amount_v"))
        & (F.col("clean_desc") == F.col("prev_clean_desc"))
        & (_time_diff() <= F.lit(float(seconds)))
    )


def near_duplicates(tx: DataFrame, seconds: float = 30) -> DataFrame:
    """Rows repeating the previous row of the same customer within N seconds.

    Only the later row is returned; chains continue, and a row in between
    hides a match.  Output: the ledger row plus ``time_diff``.
    """
    p = with_previous(tx.where(F.col("customer_id").isNotNull()))
    return p.where(F.coalesce(near_duplicate_flag(seconds), F.lit(False))).select(
        *tx.columns, _time_diff().alias("time_diff")
    )


def time_since_previous(tx: DataFrame) -> DataFrame:
    """Seconds since the same customer's previous transaction."""
    p = previous_values(tx.select("ingest_seq", "customer_id", "txn_timestamp"), ["txn_timestamp"])
    return p.select("ingest_seq", "customer_id", "txn_timestamp", _time_diff().alias("time_diff"))


def previous_row_values(tx: DataFrame) -> DataFrame:
    """Amount and cleaned text of the same customer's preceding transaction."""
    rows = tx.select(
        "ingest_seq",
        "customer_id",
        "txn_timestamp",
        amount_value(F.col("amount")).alias("amount"),
        clean_text(F.col("description")).alias("clean_desc"),
    )
    p = previous_values(rows, ["amount", "clean_desc"])
    known = F.col("customer_id").isNotNull()
    return p.select(
        "ingest_seq",
        "customer_id",
        "amount",
        "clean_desc",
        F.when(known, F.col("prev_amount")).alias("prev_amount"),
        F.when(known, F.col("prev_clean_desc")).alias("prev_clean_desc"),
    )


def customer_timeline(tx: DataFrame) -> DataFrame:
    """Global and per-customer positions in (customer, time, seq) order."""
    rows = tx.select("ingest_seq", "customer_id", "txn_timestamp")
    return timeline_positions(rows)


def table_shape(tx: DataFrame) -> DataFrame:
    """Row and column counts of a table as loaded."""
    return tx.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(tx.columns)).cast("int").alias("columns")
    )


def quality_report(tx: DataFrame, seconds: float = 30, k: float = 1.5) -> DataFrame:
    """All checks as one long (check, subject, value) table.

    Null counts, shape and the outlier count share a single aggregate pass
    (the fences are constants by then); repeated IDs and near-duplicates
    each need one shuffle.
    """
    bounds = iqr_bounds(tx, "amount", k).first()
    lower, upper = (bounds["lower"], bounds["upper"]) if bounds else (None, None)
    # Null counts, row count and outlier count share one aggregate pass.
    wide = cut_lineage(tx.agg(
        *_null_count_aggregates(tx),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(outside_fences(F.col("amount"), lower, upper)).alias("_outliers"),
    ))
    names = tx.columns + ["clean_desc"]
    nulls = _unpivot_counts(wide, names).select(
        F.lit("null_count").alias("check"),
        F.col("column_name").alias("subject"),
        F.col("null_count").cast("double").alias("value"),
    )
    simple = wide.selectExpr(
        f"stack(3, 'outliers', 'amount', double(_outliers), 'shape', 'rows', double(_rows), "
        f"'shape', 'columns', double({len(tx.columns) + 1})) as (check, subject, value)"
    )
    dups = duplicate_id_count(tx).select(
        F.lit("duplicate_ids").alias("check"),
        F.lit("transaction_id").alias("subject"),
        F.col("duplicate_rows").cast("double").alias("value"),
    )
    iqr_rows = tx.sparkSession.createDataFrame(
        [("iqr", name, bounds[name] if bounds else None) for name in ("q1", "q3", "iqr", "lower", "upper")],
        "check string, subject string, value double",
    )
    near = near_duplicates(tx, seconds).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("near_duplicates").alias("check"), F.lit("rows").alias("subject"), F.col("n").cast("double").alias("value")
    )
    return nulls.unionByName(dups).unionByName(iqr_rows).unionByName(simple).unionByName(near)


QUARANTINE_REASONS = ["near_duplicate", "null_amount", "null_key", "outlier", "repeated_id"]


def quarantine_suspect_rows(tx: DataFrame, seconds: float = 30, k: float = 1.5) -> DataFrame:
    """Every suspect ledger row with the sorted list of reasons.

    Reasons: null_key (ID or customer missing), null_amount (null or NaN),
    repeated_id (an earlier ingest_seq has the same ID), outlier (outside the
    IQR fences) and near_duplicate (as in :func:`near_duplicates`).
    """
    lower, upper = fences(tx, "amount", k)
    firsts = (
        tx.where(F.col("transaction_id").isNotNull())
        .groupBy(F.col("transaction_id").alias("_id"))
        .agg(F.min("ingest_seq").alias("first_seq"))
    )
    p = with_previous(tx.select("ingest_seq", "transaction_id", "customer_id", "txn_timestamp", "amount", "description"))
    flagged = p.select(
        "ingest_seq",
        "transaction_id",
        "customer_id",
        "amount",
        F.coalesce(near_duplicate_flag(seconds), F.lit(False)).alias("near"),
    )
    # Rows without an ID get a key of their own, so that they do not meet in one task.
    key = F.coalesce("transaction_id", F.concat(F.lit("row "), F.col("ingest_seq")))
    flagged = flagged.join(firsts, key == F.col("_id"), "left")
    repeated = F.col("transaction_id").isNotNull() & (F.col("ingest_seq") > F.col("first_seq"))
    reasons = labels_where(
        [
            (F.col("near"), F.lit("near_duplicate")),
            (amount_value(F.col("amount")).isNull(), F.lit("null_amount")),
            (F.col("transaction_id").isNull() | F.col("customer_id").isNull(), F.lit("null_key")),
            (outside_fences(F.col("amount"), lower, upper), F.lit("outlier")),
            (F.coalesce(repeated, F.lit(False)), F.lit("repeated_id")),
        ]
    )
    out = flagged.select("ingest_seq", "transaction_id", "customer_id", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)

