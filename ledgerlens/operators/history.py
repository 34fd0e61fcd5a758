"""Customer features as of past days.

The ledger is first reduced to partial sums per customer and day, combined before the
shuffle.  A customer then has at most one row a day, however busy they are, and sums
over any stretch of days come from a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import money_mean, money_total, net
from ledgerlens.functions.text import DEFAULT_KEYWORDS
from ledgerlens.operators.features import NO_TEXT_COLUMNS, SUM_COLUMNS, finish_features
from ledgerlens.operators.partials import daily_partials, kw_columns


def _active_days(tx: DataFrame) -> DataFrame:
    return daily_partials(tx.where(F.col("txn_timestamp").isNotNull()))


def training_set_as_of(tx: DataFrame, dated_labels: DataFrame) -> DataFrame:
    """One row per dated outcome, with features of what happened before its ``as_of`` day.

    Outcomes and active days of a customer form one timeline, in which an outcome comes
    before the transactions of its own day.  Running sums up to the outcome are its
    features, so repeated outcomes never multiply the ledger.  Transactions without a
    time do not count.  Outcomes without a customer or a day, and those before the
    customer's first transaction, are left out.
    """
    days = _active_days(tx).withColumnRenamed("txn_date", "as_of").withColumn("order", F.lit(1))
    outcomes = dated_labels.where(F.col("customer_id").isNotNull() & F.col("as_of").isNotNull()).select(
        "label_id", "customer_id", "as_of", "defaulted_within_90d", F.lit(0).alias("order")
    )
    timeline = outcomes.unionByName(days, allowMissingColumns=True)
    before = Window.partitionBy("customer_id").orderBy("as_of", "order").rowsBetween(Window.unboundedPreceding, 0)
    label = ["label_id", "as_of", "defaulted_within_90d"]
    running = timeline.select(
        "customer_id",
        "order",
        *label,
        *[F.sum(c).over(before).alias(c) for c in SUM_COLUMNS],
        *[F.max(c).over(before).alias(c) for c in kw_columns(DEFAULT_KEYWORDS)],
    )
    known = running.where((F.col("order") == 0) & F.col("txn_count").isNotNull())
    return finish_features(known, extra=tuple(F.col(c) for c in label)).select(
        "label_id", "customer_id", "as_of", *NO_TEXT_COLUMNS, "defaulted_within_90d"
    )


def rolling_series(tx: DataFrame, days=(30, 60, 90)) -> DataFrame:
    """Activity over the N calendar days up to each day on which a customer was active.

    Each row equals the customer's row of ``rolling_features`` for that day.
    """
    active = _active_days(tx).withColumn("day", F.unix_date("txn_date"))
    columns = []
    for n in days:
        frame = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1 - n, 0)
        sums = F.sum("debit_sum").over(frame), F.sum("credit_sum").over(frame)
        columns += [
            F.sum("txn_count").over(frame).alias(f"txn_count_{n}d"),
            money_total(sums[0]).alias(f"total_debit_{n}d"),
            money_total(sums[1]).alias(f"total_credit_{n}d"),
            money_mean(net(*sums), F.sum("amount_n").over(frame)).alias(f"avg_amount_{n}d"),
        ]
    return active.select("customer_id", "txn_date", *columns)
