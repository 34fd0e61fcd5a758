"""Jobs that build customer features, training sets and ledger summaries.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame.  Jobs whose output is a stored table write it under the
session's output root (see :mod:`ledgerlens.sources.store`) and return the
table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.operators import features as fe
from ledgerlens.operators import history as hi
from ledgerlens.operators import labels as lb
from ledgerlens.operators import recurring as rc
from ledgerlens.operators import spending as sp
from ledgerlens.plans.sqlparts import (
    LEDGER_CTE,
    amount_sql,
    units_sql,
    clean_sql,
    feature_columns_sql,
    features_sql,
    money_sql,
    mean_sql,
)
from ledgerlens.sources import csv_io
from ledgerlens.sources.store import cut_lineage, kept_table, table_location, write_parquet
from ledgerlens.sources.tables import read_dated_labels, read_labels, read_ledger, table_path


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled fifteen-column training set, stored and read back."""
    ts = fe.training_set(read_ledger(spark, data_dir), read_labels(spark, data_dir))
    path = table_location(spark, "training_set", table_path(data_dir, "bank_transactions"))
    return write_parquet(ts, path)


TRAINING_SET_SQL = f"""WITH {LEDGER_CTE},
f AS ({features_sql(True)})
SELECT {feature_columns_sql(True)}, l.defaulted_within_90d
FROM f LEFT JOIN default_labels l USING (customer_id)"""


def build_training_set_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original twelve-column training set, stored and read back."""
    ts = fe.training_set_base(read_ledger(spark, data_dir), read_labels(spark, data_dir))
    path = table_location(spark, "training_set_base", table_path(data_dir, "bank_transactions"))
    return write_parquet(ts, path)


TRAINING_SET_BASE_SQL = f"""WITH {LEDGER_CTE},
f AS ({features_sql(True)})
SELECT customer_id, txn_count, {money_sql('dc')} AS total_debit, {money_sql('cc')} AS total_credit,
       {mean_sql('sc', 'n')} AS avg_amount, all_desc,
       kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus, l.defaulted_within_90d
FROM f LEFT JOIN default_labels l USING (customer_id)"""


def training_set_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training set without hindsight: each dated outcome with what was known before its day."""
    rows = hi.training_set_as_of(read_ledger(spark, data_dir), read_dated_labels(spark, data_dir))
    return write_parquet(rows, table_location(spark, "training_set_as_of", table_path(data_dir, "dated_labels")))


TRAINING_SET_AS_OF_SQL = f"""WITH tx AS (
  SELECT b.* EXCLUDE (customer_id), {amount_sql()} AS amount_v, {clean_sql('description')} AS clean_desc,
    l.label_id AS customer_id
  FROM dated_labels l JOIN bank_transactions b ON b.customer_id = l.customer_id AND b.txn_timestamp < l.as_of),
f AS ({features_sql(False)}),
c AS (SELECT {feature_columns_sql(False)} FROM f)
SELECT label_id, l.customer_id, as_of, c.* EXCLUDE (customer_id), defaulted_within_90d
FROM c JOIN dated_labels l ON c.customer_id = l.label_id"""


def training_set_from_csv(
    spark: SparkSession, transactions_path: str, labels_path: str, line_breaks: bool = True
) -> DataFrame:
    """Labelled training set from headed CSV files of transactions and labels, stored and read back.

    Set ``line_breaks`` to False when no field holds one, so that large files are split.
    """
    transactions = csv_io.read_transactions_csv(spark, transactions_path, line_breaks=line_breaks)
    labels = csv_io.read_labels_csv(spark, labels_path, line_breaks)
    path = table_location(spark, "training_set_from_csv", transactions_path, labels_path)
    return write_parquet(fe.training_set(transactions, labels), path)


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set as headed CSV in customer order; read it back."""
    ts = fe.training_set(read_ledger(spark, data_dir), read_labels(spark, data_dir))
    path = table_location(spark, "training_set_csv", table_path(data_dir, "bank_transactions"))
    written = csv_io.write_sorted_csv(ts, path, order_by=["customer_id"])
    if _content(written) != _content(ts):
        raise RuntimeError(f"the export in {path} differs from the training set it was written from")
    return written


def _content(df: DataFrame) -> tuple:
    """Row count and an order-free digest of all rows."""
    digest = F.xxhash64(*df.columns)
    return tuple(df.agg(F.count("*"), F.sum(digest.cast("decimal(38,0)")), F.bit_xor(digest)).first())


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer features without joined text (the stored feature table)."""
    return fe.features_without_text(read_ledger(spark, data_dir))


CUSTOMER_FEATURES_NO_TEXT_SQL = f"""WITH {LEDGER_CTE},
f AS ({features_sql(False)})
SELECT {feature_columns_sql(False)} FROM f"""


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row with its cleaned description."""
    tx = read_ledger(spark, data_dir)
    return tx.select("ingest_seq", "description", clean_text(F.col("description")).alias("clean_desc"))


CLEAN_DESCRIPTIONS_SQL = f"""SELECT ingest_seq, description, {clean_sql('description')} AS clean_desc
FROM bank_transactions"""


def split_by_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit/credit side of each transaction from the sign of its amount."""
    return fe.split_by_sign(read_ledger(spark, data_dir))


SPLIT_BY_SIGN_SQL = """SELECT ingest_seq, customer_id, amount, txn_type,
  CASE WHEN amount < 0 THEN 'debit' ELSE 'credit' END AS side
FROM bank_transactions WHERE NOT isnan(amount) AND amount <> 0"""


def transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count per customer (the per-customer chart's table)."""
    return fe.transactions_per_customer(read_ledger(spark, data_dir))


TRANSACTIONS_PER_CUSTOMER_SQL = """SELECT customer_id, count(transaction_id) AS n
FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and keyword, transactions naming the keyword."""
    return fe.keyword_hits(read_ledger(spark, data_dir))


KEYWORD_HITS_SQL = f"""WITH {LEDGER_CTE},
k AS (SELECT unnest(['rent', 'netflix', 'tesco', 'payroll', 'bonus']) AS keyword)
SELECT customer_id, keyword, count(*) AS hit_rows
FROM tx JOIN k ON position(' ' || keyword || ' ' IN ' ' || clean_desc || ' ') > 0
WHERE customer_id IS NOT NULL GROUP BY customer_id, keyword"""


def keyword_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers flagged for each default keyword, out of all customers."""
    return fe.keyword_prevalence(read_ledger(spark, data_dir))


KEYWORD_PREVALENCE_SQL = f"""WITH {LEDGER_CTE},
f AS ({features_sql(False)}),
s AS (SELECT count(*) AS customers, sum(kw_rent) AS rent, sum(kw_netflix) AS netflix, sum(kw_tesco) AS tesco,
             sum(kw_payroll) AS payroll, sum(kw_bonus) AS bonus FROM f),
k AS (SELECT * FROM (VALUES ('rent'), ('netflix'), ('tesco'), ('payroll'), ('bonus')) t(keyword)),
j AS (SELECT keyword, customers,
        CAST(coalesce(CASE keyword WHEN 'rent' THEN rent WHEN 'netflix' THEN netflix WHEN 'tesco' THEN tesco
                      WHEN 'payroll' THEN payroll ELSE bonus END, 0) AS BIGINT) AS flagged
      FROM s, k)
SELECT keyword, flagged AS customers_flagged, customers,
  CAST(flagged AS DOUBLE) / NULLIF(CAST(customers AS DOUBLE), 0) AS share
FROM j"""


def signed_net_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: income plus (negative) spending."""
    return fe.signed_net_cashflow(read_ledger(spark, data_dir))


def monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and month: income, spending and signed net flow."""
    return fe.monthly_cashflow(read_ledger(spark, data_dir))


MONTHLY_CASHFLOW_SQL = f"""WITH {LEDGER_CTE}
SELECT customer_id, CAST(date_trunc('month', txn_timestamp) AS DATE) AS month,
  count(transaction_id) AS txn_count,
  {money_sql(f'sum(CASE WHEN amount_v < 0 THEN {units_sql()} END)')} AS total_debit,
  {money_sql(f'sum(CASE WHEN amount_v > 0 THEN {units_sql()} END)')} AS total_credit,
  {money_sql(f'sum(CASE WHEN amount_v > 0 THEN {units_sql()} END)')}
    + {money_sql(f'sum(CASE WHEN amount_v < 0 THEN {units_sql()} END)')} AS net_flow
FROM tx WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL
GROUP BY 1, 2"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date: rows, customers, debit and credit totals."""
    return fe.daily_volume(read_ledger(spark, data_dir))


DAILY_VOLUME_SQL = f"""WITH {LEDGER_CTE}
SELECT CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS txn_rows,
  count(DISTINCT customer_id) AS customers,
  {money_sql(f'sum(CASE WHEN amount_v < 0 THEN {units_sql()} END)')} AS debit_total,
  {money_sql(f'sum(CASE WHEN amount_v > 0 THEN {units_sql()} END)')} AS credit_total
FROM tx WHERE txn_timestamp IS NOT NULL GROUP BY 1"""


def rolling_features(spark: SparkSession, data_dir: str, as_of: str = "2024-11-30") -> DataFrame:
    """Per-customer activity over 30, 60 and 90 days ending on ``as_of``."""
    return fe.rolling_features(read_ledger(spark, data_dir), as_of)


def _rolling_columns_sql(last_day: str) -> str:
    parts = []
    for n in (30, 60, 90):
        inside = f"CAST(txn_timestamp AS DATE) >= {last_day} - INTERVAL {n - 1} DAY"
        parts.append(
            f"""count(CASE WHEN {inside} THEN transaction_id END) AS txn_count_{n}d,
  {money_sql(f'sum(CASE WHEN {inside} AND amount_v < 0 THEN {units_sql()} END)')} AS total_debit_{n}d,
  {money_sql(f'sum(CASE WHEN {inside} AND amount_v > 0 THEN {units_sql()} END)')} AS total_credit_{n}d,
  {mean_sql(f'sum(CASE WHEN {inside} THEN {units_sql()} END)', f'count(CASE WHEN {inside} THEN amount_v END)')} AS avg_amount_{n}d"""
        )
    return ",\n  ".join(parts)


ROLLING_FEATURES_SQL = f"""WITH {LEDGER_CTE}
SELECT customer_id,
  {_rolling_columns_sql("DATE '2024-11-30'")}
FROM tx WHERE customer_id IS NOT NULL
  AND CAST(txn_timestamp AS DATE) BETWEEN DATE '2024-11-30' - INTERVAL 89 DAY AND DATE '2024-11-30'
GROUP BY customer_id"""


def rolling_features_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer activity over 30, 60 and 90 days, as a row for every active day."""
    return hi.rolling_series(read_ledger(spark, data_dir))


ROLLING_FEATURES_SERIES_SQL = f"""WITH {LEDGER_CTE},
d AS (SELECT DISTINCT customer_id, CAST(txn_timestamp AS DATE) AS txn_date FROM bank_transactions
      WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL)
SELECT customer_id, txn_date,
  {_rolling_columns_sql('txn_date')}
FROM d JOIN tx USING (customer_id)
WHERE CAST(txn_timestamp AS DATE) BETWEEN txn_date - INTERVAL 89 DAY AND txn_date
GROUP BY customer_id, txn_date"""


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer receives or pays for at least three months on end."""
    return rc.recurring_payments(read_ledger(spark, data_dir))


RECURRING_PAYMENTS_SQL = f"""WITH {LEDGER_CTE},
m AS (SELECT customer_id, CASE WHEN amount_v > 0 THEN 'in' ELSE 'out' END AS direction, clean_desc AS description,
        CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, amount_v,
        dense_rank() OVER (PARTITION BY customer_id, amount_v > 0, clean_desc ORDER BY date_trunc('month', txn_timestamp)) AS place
      FROM tx WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND amount_v <> 0 AND clean_desc <> '')
SELECT customer_id, direction, description, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) AS months, count(*) AS payments,
  {mean_sql(f'sum({units_sql()})', 'count(*)')} AS mean_amount, min(amount_v) AS min_amount, max(amount_v) AS max_amount
FROM m GROUP BY customer_id, direction, description, year(month) * 12 + month(month) - place
HAVING count(DISTINCT month) >= 3"""


def merchant_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spending ``category`` of every merchant, with its payments; learned again only when the ledger has changed."""
    source = table_path(data_dir, "bank_transactions")

    def learn() -> DataFrame:
        return sp.merchant_categories(cut_lineage(sp.merchant_sizes(read_ledger(spark, data_dir))))

    return kept_table(spark, table_location(spark, "merchant_categories", source), source, learn)


def spending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer spends in each category of merchants; categories are learned from the ledger."""
    return sp.spending_by_category(read_ledger(spark, data_dir), merchant_categories(spark, data_dir))


def late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows loaded on time, late, or without an event time."""
    return lb.late_arrival_counts(read_ledger(spark, data_dir))


LATE_ARRIVAL_COUNTS_SQL = """WITH t AS (
  SELECT CAST(ingested_at AS DATE) AS load_date,
         CAST(ingested_at AS DATE) - CAST(txn_timestamp AS DATE) AS lag_days
  FROM bank_transactions)
SELECT load_date, count(*) AS loaded,
  count(*) FILTER (WHERE lag_days <= 1) AS on_time,
  count(*) FILTER (WHERE lag_days > 1) AS late,
  count(*) FILTER (WHERE lag_days IS NULL) AS no_time,
  CAST(max(lag_days) AS INT) AS max_lag_days
FROM t GROUP BY load_date"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` ledger rows in source order, numbered from 1."""
    return lb.preview(read_ledger(spark, data_dir), n)


PREVIEW_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY ingest_seq) AS INT) AS pos, *
FROM bank_transactions ORDER BY ingest_seq LIMIT 5"""


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How default labels match the ledger's customers (one row)."""
    return lb.label_coverage(read_ledger(spark, data_dir), read_labels(spark, data_dir))


LABEL_COVERAGE_SQL = """WITH c AS (SELECT DISTINCT customer_id FROM bank_transactions WHERE customer_id IS NOT NULL),
l AS (SELECT customer_id,
        bool_or(defaulted_within_90d IS NOT NULL) AS has_label,
        bool_or(defaulted_within_90d = 0) AS has0, bool_or(defaulted_within_90d = 1) AS has1
      FROM default_labels WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.customer_id AS cc, l.* FROM c FULL OUTER JOIN l ON c.customer_id = l.customer_id)
SELECT
  count(cc) AS customers,
  count(*) FILTER (WHERE cc IS NOT NULL AND has_label) AS labelled,
  count(cc) - count(*) FILTER (WHERE cc IS NOT NULL AND has_label) AS unlabelled,
  count(*) FILTER (WHERE cc IS NULL) AS orphan_labels,
  count(*) FILTER (WHERE has0 AND has1) AS conflicting,
  (SELECT count(*) FROM default_labels)
    - (SELECT count(*) FROM (SELECT DISTINCT customer_id, defaulted_within_90d FROM default_labels)) AS repeated_label_rows,
  (SELECT count(*) FROM default_labels WHERE defaulted_within_90d IS NULL) AS null_labels,
  (SELECT count(*) FROM default_labels WHERE customer_id IS NULL) AS null_customer_rows
FROM j"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than one label row, with label counts."""
    return lb.label_conflicts(read_labels(spark, data_dir))


LABEL_CONFLICTS_SQL = """SELECT customer_id, count(*) AS label_rows,
  count(*) FILTER (WHERE defaulted_within_90d = 0) AS zeros,
  count(*) FILTER (WHERE defaulted_within_90d = 1) AS ones,
  count(*) FILTER (WHERE defaulted_within_90d IS NULL) AS nulls,
  (count(*) FILTER (WHERE defaulted_within_90d = 0) > 0 AND count(*) FILTER (WHERE defaulted_within_90d = 1) > 0) AS conflicting
FROM default_labels WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2"""

