"""Label bookkeeping and ledger load summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import plain_id


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Customers with two or more label rows, counting zeros, ones and nulls."""
    y = F.col("defaulted_within_90d")
    agg = (
        labels.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("label_rows"),
            F.count_if(y == 0).alias("zeros"),
            F.count_if(y == 1).alias("ones"),
            F.count_if(y.isNull()).alias("nulls"),
        )
    )
    return agg.where(F.col("label_rows") >= 2).withColumn(
        "conflicting", (F.col("zeros") > 0) & (F.col("ones") > 0)
    )


def label_coverage(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: labelled, unlabelled, orphan, conflicting and repeated labels.

    Labels are summarised per customer (null customers as one group), joined
    to the distinct ledger customers with a full outer join, and everything
    is counted in one final aggregate.
    """
    y = F.col("defaulted_within_90d")
    per_customer = labels.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y.isNull()).alias("null_rows"),
        (F.count_distinct(y) + F.max(y.isNull().cast("int"))).alias("pairs"),
        F.max(y.isNotNull()).alias("has_label"),
        F.max(y == 0).alias("has0"),
        F.max(y == 1).alias("has1"),
    ).withColumn("in_labels", F.lit(True))
    customers = (
        tx.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("in_ledger", F.lit(True))
    )
    j = customers.join(per_customer, "customer_id", "full_outer")
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    named = F.col("customer_id").isNotNull() & F.col("in_labels").isNotNull()
    out = j.agg(
        F.count_if(in_ledger).alias("customers"),
        F.count_if(in_ledger & F.coalesce(F.col("has_label"), F.lit(False))).alias("labelled"),
        F.count_if(named & ~in_ledger).alias("orphan_labels"),
        F.count_if(named & F.coalesce(F.col("has0") & F.col("has1"), F.lit(False))).alias("conflicting"),
        F.coalesce(F.sum("rows") - F.sum("pairs"), F.lit(0)).cast("long").alias("repeated_label_rows"),
        F.coalesce(F.sum("null_rows"), F.lit(0)).cast("long").alias("null_labels"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("rows"))), F.lit(0))
        .cast("long")
        .alias("null_customer_rows"),
    )
    return out.select(
        "customers",
        "labelled",
        (F.col("customers") - F.col("labelled")).alias("unlabelled"),
        "orphan_labels",
        "conflicting",
        "repeated_label_rows",
        "null_labels",
        "null_customer_rows",
    )


def late_arrival_counts(tx: DataFrame, on_time_days: int = 1) -> DataFrame:
    """Per load day: loaded, on-time, late and untimed rows, and the worst lag."""
    lag = F.datediff(F.to_date("ingested_at"), F.to_date("txn_timestamp"))
    rows = tx.select(F.to_date("ingested_at").alias("load_date"), lag.alias("lag_days"))
    return rows.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("lag_days") <= on_time_days).alias("on_time"),
        F.count_if(F.col("lag_days") > on_time_days).alias("late"),
        F.count_if(F.col("lag_days").isNull()).alias("no_time"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def preview(df: DataFrame, n: int = 5, order_col: str = "ingest_seq") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order with a 1-based ``pos``.

    A top-n: each task keeps its n smallest rows and one task merges them.
    """
    first = df.orderBy(order_col).limit(n)
    pos = F.row_number().over(Window.orderBy(order_col)).cast("int")
    return first.select(pos.alias("pos"), *df.columns)


def customer_id_crosswalk(ledger: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """IDs of other tables that the ledger spells differently, with the ledger IDs they stand for.

    ``sources`` names tables with a ``customer_id``.  IDs are alike if they differ only in
    white space at the ends and the case of A-Z.  An ID with several ``candidates`` is
    ambiguous and has a row for each; one without any has none.
    """
    known = ledger.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("ledger_customer_id")).distinct()
    named = [df.select(F.lit(name).alias("source"), "customer_id") for name, df in sources.items()]
    counted = reduce(DataFrame.unionByName, named).groupBy("source", "customer_id").agg(F.count("*").alias("source_rows"))
    unknown = counted.join(known, F.col("customer_id") == F.col("ledger_customer_id"), "left_anti")
    plain = known.withColumn("plain", plain_id(F.col("ledger_customer_id")))
    alike = plain.select("*", F.count("*").over(Window.partitionBy("plain")).alias("candidates"))
    return unknown.withColumn("plain", plain_id(F.col("customer_id"))).join(alike, "plain").select(
        "source", "customer_id", "ledger_customer_id", "source_rows", "candidates"
    )
