"""What customers receive or pay month after month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_value, exact_amount, money_mean
from ledgerlens.functions.text import clean_text


def recurring_payments(tx: DataFrame, min_months: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_months`` months with a payment of the same customer, direction and text.

    The ledger is first reduced to one row per series and month, combined before the
    shuffle, so a very frequent payment takes no more than its months.
    """
    amount = amount_value(F.col("amount"))
    rows = tx.select(
        "customer_id",
        F.when(amount > 0, "in").when(amount < 0, "out").alias("direction"),
        clean_text(F.col("description")).alias("description"),
        F.trunc(F.to_date("txn_timestamp"), "month").alias("month"),
        "amount",
    ).where(F.col("customer_id").isNotNull() & F.col("month").isNotNull() & F.col("direction").isNotNull() & (F.col("description") != ""))
    series = ["customer_id", "direction", "description"]
    months = rows.groupBy(*series, "month").agg(
        F.count("*").alias("payments"), F.sum(exact_amount(F.col("amount"))).alias("total"),
        F.min("amount").alias("least"), F.max("amount").alias("most"),
    )
    # Within a run, months and their places in the series rise together.
    place = F.row_number().over(Window.partitionBy(*series).orderBy("month"))
    run = (F.year("month") * 12 + F.month("month") - place).alias("run")
    return months.select("*", run).groupBy(*series, "run").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("months"),
        F.sum("payments").alias("payments"),
        money_mean(F.sum("total"), F.sum("payments")).alias("mean_amount"),
        F.min("least").alias("min_amount"),
        F.max("most").alias("max_amount"),
    ).where(F.col("months") >= min_months).drop("run")
