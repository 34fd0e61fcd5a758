"""Jobs that profile the ledger: amount histogram, word counts, top words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profile as pr
from ledgerlens.plans.sqlparts import clean_sql
from ledgerlens.sources.store import table_location, write_parquet
from ledgerlens.sources.tables import read_ledger, table_path


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of amounts from the minimum to the maximum."""
    return pr.amount_histogram(read_ledger(spark, data_dir))


def _histogram_sql(bins: int = 20) -> str:
    return f"""WITH v AS (SELECT amount AS x FROM bank_transactions WHERE amount IS NOT NULL AND NOT isnan(amount)),
s0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
s AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
s2 AS (SELECT lo, hi, (hi - lo) / CAST({bins} AS DOUBLE) AS w FROM s),
e AS (SELECT i, lo + CAST(i AS DOUBLE) * w AS edge FROM s2, range(1, {bins}) t(i)),
vb AS (SELECT v.x, (SELECT count(*) FROM e WHERE e.edge <= v.x) AS bin FROM v),
c AS (SELECT bin, count(*) AS n FROM vb GROUP BY bin),
b AS (SELECT CAST(i AS INT) AS bin, lo + CAST(i AS DOUBLE) * w AS lower,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + CAST(i + 1 AS DOUBLE) * w END AS upper
      FROM s2, range({bins}) t(i))
SELECT b.bin, lower, upper, coalesce(n, 0) AS n FROM b LEFT JOIN c ON b.bin = c.bin"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql()


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word of the cleaned descriptions."""
    return pr.word_counts(read_ledger(spark, data_dir))


_WORDS_CTE = f"""c AS (SELECT ingest_seq, string_split({clean_sql('description')}, ' ') AS ws FROM bank_transactions),
w AS (SELECT ingest_seq, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM c),
t AS (SELECT * FROM w WHERE word <> '')"""

WORD_COUNTS_SQL = f"""WITH {_WORDS_CTE}
SELECT word, count(*) AS n FROM t GROUP BY word"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words, ties to the word seen first."""
    return pr.top_words(read_ledger(spark, data_dir))


TOP_WORDS_SQL = f"""WITH {_WORDS_CTE},
g AS (SELECT word, count(*) AS n, min({{'s': ingest_seq, 'p': pos}}) AS first_seen FROM t GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, first_seen) AS INT) AS rank, word, n
FROM g ORDER BY n DESC, first_seen LIMIT 10"""


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most frequent words in bounded memory per task."""
    return pr.approx_top_words(read_ledger(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three chart tables, each stored, returned as one long table."""
    tables = pr.profile_tables(read_ledger(spark, data_dir))
    source = table_path(data_dir, "bank_transactions")
    stored = [write_parquet(df, table_location(spark, f"profile_{name}", source)) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, stored)


PROFILE_REPORT_SQL = f"""WITH h AS ({AMOUNT_HISTOGRAM_SQL}), tw AS ({TOP_WORDS_SQL})
SELECT 'amount_histogram' AS chart, CAST(bin AS VARCHAR) AS label, CAST(n AS DOUBLE) AS value FROM h
UNION ALL
SELECT 'transactions_per_customer', customer_id, CAST(count(transaction_id) AS DOUBLE)
FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'common_words', word, CAST(n AS DOUBLE) FROM tw"""
