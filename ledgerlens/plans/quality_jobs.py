"""Jobs that check ledger quality: nulls, repeated IDs, outliers, near-duplicates.

Checks report and set aside; they never change the ledger or the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as q
from ledgerlens.plans.sqlparts import LEDGER_CTE, clean_sql
from ledgerlens.sources.store import table_location, write_parquet
from ledgerlens.sources.tables import read_ledger, table_path


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per ledger column and for the cleaned description."""
    return q.null_counts(read_ledger(spark, data_dir))


NULL_COUNTS_SQL = f"""SELECT * FROM (VALUES
  ('ingest_seq', (SELECT count(*) FILTER (WHERE ingest_seq IS NULL) FROM bank_transactions)),
  ('transaction_id', (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM bank_transactions)),
  ('customer_id', (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM bank_transactions)),
  ('txn_timestamp', (SELECT count(*) FILTER (WHERE txn_timestamp IS NULL) FROM bank_transactions)),
  ('amount', (SELECT count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM bank_transactions)),
  ('txn_type', (SELECT count(*) FILTER (WHERE txn_type IS NULL) FROM bank_transactions)),
  ('description', (SELECT count(*) FILTER (WHERE description IS NULL) FROM bank_transactions)),
  ('ingested_at', (SELECT count(*) FILTER (WHERE ingested_at IS NULL) FROM bank_transactions)),
  ('clean_desc', (SELECT count(*) FILTER (WHERE {clean_sql('description')} IS NULL) FROM bank_transactions))
) t(column_name, null_count)"""


def duplicate_id_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond the first per transaction ID."""
    return q.duplicate_id_count(read_ledger(spark, data_dir))


DUPLICATE_ID_COUNT_SQL = """SELECT count(*) - count(DISTINCT transaction_id)
  - CAST(coalesce(bool_or(transaction_id IS NULL), false) AS BIGINT) AS duplicate_rows FROM bank_transactions"""


def duplicate_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction IDs seen more than once, with copies and versions."""
    return q.duplicate_id_groups(read_ledger(spark, data_dir))


DUPLICATE_ID_GROUPS_SQL = """SELECT transaction_id, count(*) AS copies,
  count(DISTINCT {'c': customer_id, 't': txn_timestamp, 'a': amount, 'y': txn_type, 'd': description}) AS versions,
  min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq
FROM bank_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of all amounts and the 1.5 IQR fences."""
    return q.iqr_bounds(read_ledger(spark, data_dir))


def quantile_sql(src: str, p: float) -> str:
    """Scalar SQL: interpolated p-quantile of column ``x`` of relation ``src``."""
    return f"""(SELECT lo.x + (h - floor(h)) * (hi.x - lo.x)
   FROM (SELECT CAST(count(*) - 1 AS DOUBLE) * CAST({p} AS DOUBLE) AS h, count(*) AS n FROM {src}) s,
        (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM {src}) lo,
        (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM {src}) hi
   WHERE lo.i = floor(h) AND hi.i = least(floor(h) + 1, n - 1))"""


_BOUNDS_CTE = f"""v AS (SELECT amount AS x FROM bank_transactions WHERE amount IS NOT NULL AND NOT isnan(amount)),
qs AS (SELECT {quantile_sql('v', 0.25)} AS q1, {quantile_sql('v', 0.75)} AS q3),
b AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - CAST(1.5 AS DOUBLE) * (q3 - q1) AS lower,
             q3 + CAST(1.5 AS DOUBLE) * (q3 - q1) AS upper FROM qs)"""

IQR_BOUNDS_SQL = f"""WITH {_BOUNDS_CTE}
SELECT * FROM b"""


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences (rank error below 0.1%)."""
    return q.approx_iqr_bounds(read_ledger(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows strictly outside the IQR fences."""
    return q.amount_outliers(read_ledger(spark, data_dir))


AMOUNT_OUTLIERS_SQL = f"""WITH {_BOUNDS_CTE}
SELECT t.* FROM bank_transactions t, b
WHERE NOT isnan(t.amount) AND (t.amount < b.lower OR t.amount > b.upper)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating the customer's previous row within 30 seconds."""
    return q.near_duplicates(read_ledger(spark, data_dir))


_PREV_CTE = f"""{LEDGER_CTE},
o AS (
  SELECT *, lag(txn_timestamp) OVER w AS p_ts, lag(amount_v) OVER w AS p_amt, lag(clean_desc) OVER w AS p_desc
  FROM tx WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY txn_timestamp ASC NULLS LAST, ingest_seq)
),
d AS (SELECT *, CAST(epoch_us(txn_timestamp) - epoch_us(p_ts) AS DOUBLE) / CAST(1000000 AS DOUBLE) AS time_diff FROM o)"""

NEAR_DUPLICATES_SQL = f"""WITH {_PREV_CTE}
SELECT ingest_seq, transaction_id, customer_id, txn_timestamp, amount, txn_type, description, ingested_at, time_diff
FROM d WHERE amount_v IS NOT NULL AND amount_v = p_amt AND clean_desc = p_desc AND time_diff <= 30"""


def time_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same customer's previous transaction."""
    return q.time_since_previous(read_ledger(spark, data_dir))


TIME_SINCE_PREVIOUS_SQL = f"""WITH {_PREV_CTE}
SELECT ingest_seq, customer_id, txn_timestamp, time_diff FROM d
UNION ALL
SELECT ingest_seq, customer_id, txn_timestamp, NULL FROM bank_transactions WHERE customer_id IS NULL"""


def previous_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous row's amount and cleaned text for each transaction."""
    return q.previous_row_values(read_ledger(spark, data_dir))


PREVIOUS_ROW_VALUES_SQL = f"""WITH {_PREV_CTE}
SELECT ingest_seq, customer_id, amount_v AS amount, clean_desc, p_amt AS prev_amount, p_desc AS prev_clean_desc FROM d
UNION ALL
SELECT ingest_seq, customer_id, amount_v, clean_desc, NULL, NULL FROM tx WHERE customer_id IS NULL"""


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and per-customer positions in timeline order."""
    return q.customer_timeline(read_ledger(spark, data_dir))


CUSTOMER_TIMELINE_SQL = """SELECT ingest_seq, customer_id, txn_timestamp,
  row_number() OVER (ORDER BY customer_id ASC NULLS LAST, txn_timestamp ASC NULLS LAST, ingest_seq) AS sort_pos,
  row_number() OVER (PARTITION BY customer_id ORDER BY txn_timestamp ASC NULLS LAST, ingest_seq) AS customer_pos
FROM bank_transactions"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the ledger as loaded."""
    return q.table_shape(read_ledger(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(8 AS INT) AS columns FROM bank_transactions"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quality checks as one long table, stored and read back."""
    report = q.quality_report(read_ledger(spark, data_dir))
    path = table_location(spark, "quality_report", table_path(data_dir, "bank_transactions"))
    return write_parquet(report, path)


QUALITY_REPORT_SQL = f"""WITH {_BOUNDS_CTE}, {_PREV_CTE}
SELECT 'null_count' AS "check", column_name AS subject, CAST(null_count AS DOUBLE) AS value
FROM ({NULL_COUNTS_SQL}) nc
UNION ALL SELECT 'duplicate_ids', 'transaction_id', CAST(duplicate_rows AS DOUBLE) FROM ({DUPLICATE_ID_COUNT_SQL}) dc
UNION ALL SELECT 'iqr', 'q1', q1 FROM b
UNION ALL SELECT 'iqr', 'q3', q3 FROM b
UNION ALL SELECT 'iqr', 'iqr', iqr FROM b
UNION ALL SELECT 'iqr', 'lower', lower FROM b
UNION ALL SELECT 'iqr', 'upper', upper FROM b
UNION ALL SELECT 'outliers', 'amount', CAST(count(*) AS DOUBLE) FROM bank_transactions t, b
  WHERE NOT isnan(t.amount) AND (t.amount < b.lower OR t.amount > b.upper)
UNION ALL SELECT 'near_duplicates', 'rows', CAST(count(*) AS DOUBLE) FROM d
  WHERE amount_v IS NOT NULL AND amount_v = p_amt AND clean_desc = p_desc AND time_diff <= 30
UNION ALL SELECT 'shape', 'rows', CAST(count(*) AS DOUBLE) FROM bank_transactions
UNION ALL SELECT 'shape', 'columns', CAST(9 AS DOUBLE)"""


def quarantine_suspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect rows with all their reasons, written to a quarantine table."""
    out = q.quarantine_suspect_rows(read_ledger(spark, data_dir))
    path = table_location(spark, "quarantine", table_path(data_dir, "bank_transactions"))
    return write_parquet(out, path)


QUARANTINE_SUSPECT_ROWS_SQL = f"""WITH {_BOUNDS_CTE}, {_PREV_CTE},
nd AS (SELECT ingest_seq FROM d WHERE amount_v IS NOT NULL AND amount_v = p_amt AND clean_desc = p_desc AND time_diff <= 30),
fs AS (SELECT transaction_id, min(ingest_seq) AS first_seq FROM bank_transactions
       WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
r AS (
  SELECT t.ingest_seq, t.transaction_id, t.customer_id,
    list_sort(list_filter([
      CASE WHEN nd.ingest_seq IS NOT NULL THEN 'near_duplicate' END,
      CASE WHEN t.amount_v IS NULL THEN 'null_amount' END,
      CASE WHEN t.transaction_id IS NULL OR t.customer_id IS NULL THEN 'null_key' END,
      CASE WHEN t.amount_v < b.lower OR t.amount_v > b.upper THEN 'outlier' END,
      CASE WHEN t.ingest_seq > fs.first_seq THEN 'repeated_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM tx t CROSS JOIN b LEFT JOIN nd ON nd.ingest_seq = t.ingest_seq
  LEFT JOIN fs ON fs.transaction_id = t.transaction_id)
SELECT * FROM r WHERE len(reasons) > 0"""
