"""Mergeable per-customer partial aggregates: the incremental feature store.

A partial holds, for one customer and one key (a transaction date or a
batch), the non-null ID count, exact sums of debits and credits, the non-null amount
count and the keyword maxima.  Sums
and maxima merge associatively, so features can be recombined from any set
of partials -- daily, per batch, or mixed with late arrivals -- and equal a
full recomputation exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import labels_where
from ledgerlens.functions.money import money_total, net, turnover
from ledgerlens.functions.text import DEFAULT_KEYWORDS
from ledgerlens.operators.features import NO_TEXT_COLUMNS, finish_features, merge_aggregates, partial_aggregates, with_partial_inputs



def kw_columns(keywords=DEFAULT_KEYWORDS) -> list[str]:
    return [f"kw_{w}" for w in keywords]


def partials(tx: DataFrame, keys: list[Column], keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Partial aggregates of non-null customers per ``customer_id`` + keys."""
    return with_partial_inputs(tx).groupBy(F.col("customer_id"), *keys).agg(*partial_aggregates(keywords))


def daily_partials(tx: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Partials per customer and calendar date of the transaction time.

    Rows without a time form the customer's null-date partial.
    """
    return partials(tx, [F.to_date("txn_timestamp").alias("txn_date")], keywords)


def merge_partials(parts: DataFrame, keys: list[str], keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Sum counts and money and take flag maxima per ``keys``."""
    return parts.groupBy(*keys).agg(*merge_aggregates(keywords))


def features_from_partials(parts: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Customer features (as :func:`features_without_text`) from partials."""
    merged = merge_partials(parts, ["customer_id"], keywords)
    return finish_features(merged, keywords).select("customer_id", *NO_TEXT_COLUMNS)


def partials_view(parts: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Daily partials as money columns (the published store layout)."""
    sums = F.col("debit_sum"), F.col("credit_sum")
    return parts.select(
        "customer_id",
        "txn_date",
        F.col("txn_count").cast("long").alias("txn_count"),
        money_total(sums[0]).alias("debit_sum"),
        money_total(sums[1]).alias("credit_sum"),
        money_total(net(*sums)).alias("amount_sum"),
        F.col("amount_n").cast("long").alias("amount_n"),
        money_total(turnover(*sums)).alias("abs_sum"),
        *kw_columns(keywords),
    )


def reconcile(left: DataFrame, right: DataFrame, key: str, columns: list[str], rel_tol: float = 1e-9) -> DataFrame:
    """Differences between two keyed tables, one row per differing cell.

    A key on one side only gives ``column_name`` 'row' with the missing side
    null and the other 'present'.  For keys on both sides, each column whose
    values differ (doubles beyond a relative gap ``rel_tol``, nulls equal to
    nulls) gives a row with both values as text.
    """
    l = left.select(key, F.lit(True).alias("_in_l"), *[F.col(c).alias(f"l_{c}") for c in columns])
    r = right.select(key, F.lit(True).alias("_in_r"), *[F.col(c).alias(f"r_{c}") for c in columns])
    j = l.join(r, key, "full_outer")
    dtypes = dict(left.dtypes)
    diffs = []
    for c in columns:
        a, b = F.col(f"l_{c}"), F.col(f"r_{c}")
        if dtypes[c] in ("double", "float"):
            gap = F.abs(a - b) > F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
            differ = (a.isNull() != b.isNull()) | F.coalesce(gap, F.lit(False))
        else:
            differ = ~a.eqNullSafe(b)
        diffs.append(
            (differ, F.struct(F.lit(c).alias("column_name"), a.cast("string").alias("left_value"),
                              b.cast("string").alias("right_value")))
        )
    both = F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull()
    row_diff = F.struct(
        F.lit("row").alias("column_name"),
        F.when(F.col("_in_l").isNotNull(), F.lit("present")).alias("left_value"),
        F.when(F.col("_in_r").isNotNull(), F.lit("present")).alias("right_value"),
    )
    cell_type = "struct<column_name:string,left_value:string,right_value:string>"
    cells = F.when(both, labels_where(diffs, cell_type)).otherwise(F.array(row_diff))
    return j.select(key, F.explode(cells).alias("d")).select(key, "d.column_name", "d.left_value", "d.right_value")
