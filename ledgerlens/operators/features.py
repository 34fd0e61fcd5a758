"""Per-customer features from the transaction ledger.

All customer features come from one ``groupBy("customer_id")`` whose
aggregates (counts, exact money sums, keyword maxima) are all mergeable, so
Spark pre-aggregates on the map side and a customer with a huge share of the
rows costs no more shuffle than any other.  The optional joined text
(``all_desc``) is one string per customer by definition; it is built in two
levels so that ordering and joining are spread over chunks of rows, and it
is off unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import labels_where
from ledgerlens.functions.money import (
    amount_value,
    credits,
    debits,
    exact_amount,
    money_mean,
    money_total,
    net,
    turnover,
)
from ledgerlens.functions.text import DEFAULT_KEYWORDS, clean_text, contains_word

# The model's nine inputs, in the order the coefficients use.
MODEL_INPUTS = [
    "txn_count",
    "total_debit",
    "total_credit",
    "avg_amount",
    "kw_rent",
    "kw_netflix",
    "kw_tesco",
    "kw_payroll",
    "kw_bonus",
]

NO_TEXT_COLUMNS = MODEL_INPUTS + ["avg_transaction_value", "salary_stability", "net_cashflow"]

BASE_COLUMNS = [
    "customer_id",
    "txn_count",
    "total_debit",
    "total_credit",
    "avg_amount",
    "all_desc",
    "kw_rent",
    "kw_netflix",
    "kw_tesco",
    "kw_payroll",
    "kw_bonus",
]

EXTENDED_COLUMNS = BASE_COLUMNS + ["avg_transaction_value", "salary_stability", "net_cashflow"]


def keyword_maxima(cleaned: Column, keywords=DEFAULT_KEYWORDS) -> list[Column]:
    """Aggregates: 1 when some row's cleaned text has the keyword as a word."""
    return [F.max(contains_word(cleaned, w).cast("int")).alias(f"kw_{w}") for w in keywords]


def with_partial_inputs(tx: DataFrame) -> DataFrame:
    """Ledger rows of known customers with what :func:`partial_aggregates` adds up."""
    return tx.where(F.col("customer_id").isNotNull()).withColumns(
        {"clean_desc": clean_text(F.col("description")), "money": exact_amount(F.col("amount"))}
    )


def partial_aggregates(keywords=DEFAULT_KEYWORDS) -> list[Column]:
    """Mergeable per-group sums: counts, exact money sums and keyword maxima.

    Amounts and absolute amounts follow from the sums of debits and credits.
    """
    return [
        F.count("transaction_id").alias("txn_count"),
        debits(F.col("money")).alias("debit_sum"),
        credits(F.col("money")).alias("credit_sum"),
        F.count("money").alias("amount_n"),
        *keyword_maxima(F.col("clean_desc"), keywords),
    ]


def finish_features(agg: DataFrame, keywords=DEFAULT_KEYWORDS, extra: tuple = ()) -> DataFrame:
    """Turn mergeable sums into the customer feature columns."""
    kw_cols = [F.col(f"kw_{w}") for w in keywords]
    sums = F.col("debit_sum"), F.col("credit_sum")
    out = agg.select(
        "customer_id",
        F.col("txn_count").cast("long").alias("txn_count"),
        money_total(sums[0]).alias("total_debit"),
        money_total(sums[1]).alias("total_credit"),
        money_mean(net(*sums), F.col("amount_n")).alias("avg_amount"),
        *extra,
        *kw_cols,
        money_mean(turnover(*sums), F.col("amount_n")).alias("avg_transaction_value"),
    )
    if "payroll" in keywords:
        out = out.withColumn("salary_stability", (F.col("kw_payroll") > 0).cast("int"))
    return out.withColumn("net_cashflow", F.col("total_credit") - F.col("total_debit"))


# Rows are grouped into chunks of this many consecutive ingest_seq values
# when joining a customer's descriptions (see :func:`customer_features`).
TEXT_CHUNK = 1 << 18

SUM_COLUMNS = ["txn_count", "debit_sum", "credit_sum", "amount_n"]


def merge_aggregates(keywords=DEFAULT_KEYWORDS) -> list[Column]:
    """Aggregates that combine partial sums and flag maxima."""
    return [F.sum(c).alias(c) for c in SUM_COLUMNS] + [F.max(f"kw_{w}").alias(f"kw_{w}") for w in keywords]


def customer_features(
    tx: DataFrame,
    keywords=DEFAULT_KEYWORDS,
    include_text: bool = False,
    order_col: str = "ingest_seq",
) -> DataFrame:
    """One feature row per non-null customer.

    txn_count counts non-null transaction IDs (repeats included); debit and
    credit totals are exact sums of negative and positive amounts (0 when
    none); avg_amount and avg_transaction_value are the signed and absolute
    means of non-null amounts (NaN counts as missing); ``kw_<word>`` is 1 when
    some transaction's cleaned description holds the word.  With
    ``include_text`` the cleaned descriptions are also joined with single
    spaces in ``order_col`` order as ``all_desc``: first per customer and
    chunk of consecutive ``order_col`` values (so a busy customer's rows are
    ordered and joined by many tasks), then the chunk texts in chunk order.
    """
    rows = with_partial_inputs(tx)
    aggs = partial_aggregates(keywords)
    if not include_text:
        return finish_features(rows.groupBy("customer_id").agg(*aggs), keywords)
    chunk = F.floor(F.col(order_col) / TEXT_CHUNK).alias("_chunk")
    per_chunk = rows.groupBy("customer_id", chunk).agg(
        *aggs, F.expr(f"listagg(clean_desc, ' ') WITHIN GROUP (ORDER BY {order_col})").alias("_text")
    )
    agg = per_chunk.groupBy("customer_id").agg(
        *merge_aggregates(keywords),
        F.expr("listagg(_text, ' ') WITHIN GROUP (ORDER BY _chunk)").alias("all_desc"),
    )
    return finish_features(agg, keywords, (F.col("all_desc"),))


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join default labels on the exact customer ID.

    Unlabelled customers keep a null label; every matching label row gives
    its own output row, so repeated or conflicting labels stay visible;
    labels of customers without transactions drop out.
    """
    lab = labels.select("customer_id", "defaulted_within_90d")
    return features.join(lab, "customer_id", "left")


def training_set(tx: DataFrame, labels: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """The fifteen-column labelled training set (features, text, label)."""
    feats = customer_features(tx, keywords, include_text=True)
    return attach_labels(feats, labels).select(*EXTENDED_COLUMNS, "defaulted_within_90d")


def training_set_base(tx: DataFrame, labels: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """The original twelve-column training set."""
    feats = customer_features(tx, keywords, include_text=True)
    return attach_labels(feats, labels).select(*BASE_COLUMNS, "defaulted_within_90d")


def features_without_text(tx: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Customer features without ``all_desc``: the stored feature table."""
    return customer_features(tx, keywords, include_text=False).select("customer_id", *NO_TEXT_COLUMNS)


def transactions_per_customer(tx: DataFrame) -> DataFrame:
    """Non-null transaction IDs per non-null customer (0 when all lack one)."""
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("transaction_id").alias("n"))
    )


def split_by_sign(tx: DataFrame) -> DataFrame:
    """Debit or credit decided by the sign of the amount alone.

    Zero, null and NaN amounts are neither and are left out; the stated
    ``txn_type`` is carried unchanged and may disagree.
    """
    amount = amount_value(F.col("amount"))
    side = F.when(amount < 0, "debit").when(amount > 0, "credit")
    return (
        tx.select("ingest_seq", "customer_id", "amount", "txn_type", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def keyword_hits(tx: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per customer and keyword, how many transactions contain the keyword.

    Only (customer, keyword) pairs with at least one hit are returned.
    """
    cleaned = clean_text(F.col("description"))
    hits = labels_where([(contains_word(cleaned, w), F.lit(w)) for w in keywords])
    rows = tx.where(F.col("customer_id").isNotNull()).select("customer_id", F.explode(hits).alias("keyword"))
    return rows.groupBy("customer_id", "keyword").agg(F.count(F.lit(1)).alias("hit_rows"))


def keyword_prevalence(tx: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """For each keyword, how many customers ever used it, out of all customers."""
    flags = customer_features(tx, keywords).select("customer_id", *[f"kw_{w}" for w in keywords])
    sums = flags.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.sum(F.col(f"kw_{w}")).cast("long").alias(w) for w in keywords],
    )
    stack = ", ".join(f"'{w}', `{w}`" for w in keywords)
    long = sums.selectExpr("customers", f"stack({len(keywords)}, {stack}) as (keyword, customers_flagged)")
    return long.select(
        "keyword",
        F.coalesce(F.col("customers_flagged"), F.lit(0)).cast("long").alias("customers_flagged"),
        "customers",
        F.try_divide(F.col("customers_flagged").cast("double"), F.col("customers")).alias("share"),
    )


def monthly_cashflow(tx: DataFrame) -> DataFrame:
    """Per customer and calendar month: count, debits, credits and signed net."""
    rows = tx.where(F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull())
    rows, money = rows.withColumn("money", exact_amount(F.col("amount"))), F.col("money")
    agg = rows.groupBy(
        "customer_id", F.trunc(F.to_date("txn_timestamp"), "month").alias("month")
    ).agg(
        F.count("transaction_id").alias("txn_count"),
        debits(money).alias("d"),
        credits(money).alias("c"),
    )
    return agg.select(
        "customer_id",
        "month",
        "txn_count",
        money_total(F.col("d")).alias("total_debit"),
        money_total(F.col("c")).alias("total_credit"),
        (money_total(F.col("c")) + money_total(F.col("d"))).alias("net_flow"),
    )


def signed_net_cashflow(tx: DataFrame) -> DataFrame:
    """Per customer: spending, income and what is left over, all from exact sums."""
    rows = tx.where(F.col("customer_id").isNotNull()).select("customer_id", exact_amount(F.col("amount")).alias("money"))
    sums = rows.groupBy("customer_id").agg(debits(F.col("money")).alias("d"), credits(F.col("money")).alias("c"))
    return sums.select(
        "customer_id",
        money_total(F.col("d")).alias("total_debit"),
        money_total(F.col("c")).alias("total_credit"),
        money_total(net(F.col("d"), F.col("c"))).alias("signed_net_cashflow"),
    )


def daily_volume(tx: DataFrame) -> DataFrame:
    """Per calendar day of the transaction time: rows, customers and money flow."""
    rows = tx.where(F.col("txn_timestamp").isNotNull())
    rows, money = rows.withColumn("money", exact_amount(F.col("amount"))), F.col("money")
    agg = rows.groupBy(F.to_date("txn_timestamp").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count_distinct("customer_id").alias("customers"),
        debits(money).alias("d"),
        credits(money).alias("c"),
    )
    return agg.select(
        "txn_date",
        "txn_rows",
        "customers",
        money_total(F.col("d")).alias("debit_total"),
        money_total(F.col("c")).alias("credit_total"),
    )


def rolling_features(tx: DataFrame, as_of: str = "2024-11-30", days=(30, 60, 90)) -> DataFrame:
    """Activity over the N calendar days ending on ``as_of`` (inclusive).

    One conditional aggregate per window length over a single scan that is
    pre-filtered to the longest window, so the date filter reaches the
    Parquet reader.  One row per customer active in the longest window.
    """
    longest = max(days)
    end = F.to_date(F.lit(as_of))
    day = F.to_date("txn_timestamp")
    start_ts = F.to_timestamp_ntz(F.date_sub(end, longest - 1).cast("string"))
    end_ts = F.to_timestamp_ntz(F.date_add(end, 1).cast("string"))
    rows = tx.where(
        F.col("customer_id").isNotNull()
        & (F.col("txn_timestamp") >= start_ts)
        & (F.col("txn_timestamp") < end_ts)
    )
    rows, money = rows.withColumn("money", exact_amount(F.col("amount"))), F.col("money")
    aggs = []
    for n in days:
        inside = day >= F.date_sub(end, n - 1)
        aggs += [
            F.count(F.when(inside, F.col("transaction_id"))).alias(f"txn_count_{n}d"),
            debits(F.when(inside, money)).alias(f"d{n}"),
            credits(F.when(inside, money)).alias(f"c{n}"),
            F.count(F.when(inside, money)).alias(f"n{n}"),
        ]
    agg = rows.groupBy("customer_id").agg(*aggs)
    cols = ["customer_id"]
    for n in days:
        cols += [
            F.col(f"txn_count_{n}d"),
            money_total(F.col(f"d{n}")).alias(f"total_debit_{n}d"),
            money_total(F.col(f"c{n}")).alias(f"total_credit_{n}d"),
            money_mean(net(F.col(f"d{n}"), F.col(f"c{n}")), F.col(f"n{n}")).alias(f"avg_amount_{n}d"),
        ]
    return agg.select(*cols)
