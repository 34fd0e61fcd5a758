"""Jobs around the stored ledger, the daily feature store and the feed.

Stored tables are partitioned by transaction date; updates rewrite only the
dates they touch (dynamic partition overwrite), from other tables than the one
they write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as fe
from ledgerlens.operators import ledger_merge as lm
from ledgerlens.operators import partials as pt
from ledgerlens.operators import scoring as sc
from ledgerlens.plans.sqlparts import (
    LEDGER_CTE,
    amount_sql,
    units_sql,
    clean_sql,
    feature_columns_sql,
    features_sql,
    money_sql,
)
from ledgerlens.sources import feed as fd
from ledgerlens.sources.store import (
    cut_lineage,
    latest_generation,
    overwrite_partitions,
    replace_table,
    replaced_table,
    table_location,
    write_parquet,
)
from ledgerlens.sources.tables import LEDGER_COLUMNS, read_feed_lines, read_ledger, read_weights, table_path

DEFAULT_VERSION = "risk-2024.11"

STORED_LEDGER_COLUMNS = [
    "source",
    "ingest_seq",
    "file_name",
    "line_no",
    "transaction_id",
    "customer_id",
    "txn_timestamp",
    "amount",
    "txn_type",
    "description",
]


def _ledger_source(data_dir: str) -> str:
    return table_path(data_dir, "bank_transactions")


def _dates_filter(col: Column, dates: list) -> Column:
    """Predicate selecting the given dates (None selects null dates)."""
    named = [d for d in dates if d is not None]
    cond = col.isin(*named) if named else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | col.isNull()
    return cond


def _distinct_dates(df: DataFrame, col: str = "txn_date") -> list:
    """Distinct dates of ``df``: one value per calendar day, a bounded list."""
    return [r[0] for r in df.select(col).distinct().collect()]


# ---------------------------------------------------------------------------
# Ledger stored by transaction date.


def to_parquet_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger partitioned by transaction date; read it back."""
    tx = read_ledger(spark, data_dir).withColumn("txn_date", F.to_date("txn_timestamp"))
    path = table_location(spark, "ledger_by_date", _ledger_source(data_dir))
    stored = write_parquet(tx, path, partition_by=["txn_date"], dynamic=True)
    # Days that an earlier run wrote and the ledger no longer has are left out.
    days = _distinct_dates(tx)
    current = F.col("txn_date").isin([d for d in days if d]) | (F.col("txn_date").isNull() & F.lit(None in days))
    return stored.where(current).select(*LEDGER_COLUMNS, "txn_date")


TO_PARQUET_BY_DATE_SQL = "SELECT *, CAST(txn_timestamp AS DATE) AS txn_date FROM bank_transactions"


# ---------------------------------------------------------------------------
# Daily per-customer partials (the feature store).


def _build_daily_store(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Build the daily store from the ledger, in a folder of the job's own that other jobs leave alone."""
    path = table_location(spark, f"daily_partials_{job}", _ledger_source(data_dir))
    return write_parquet(pt.daily_partials(read_ledger(spark, data_dir)), path, partition_by=["txn_date"])


def daily_customer_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-customer, per-day store; return its published columns."""
    store = _build_daily_store(spark, data_dir, "published")
    return pt.partials_view(store)


def _partials_sql() -> str:
    flags = ", ".join(
        f"CAST(max(CAST(position(' {w} ' IN ' ' || clean_desc || ' ') > 0 AS INT)) AS INT) AS kw_{w}"
        for w in ("rent", "netflix", "tesco", "payroll", "bonus")
    )
    return f"""WITH {LEDGER_CTE}
SELECT customer_id, CAST(txn_timestamp AS DATE) AS txn_date, count(transaction_id) AS txn_count,
  {money_sql(f'sum(CASE WHEN amount_v < 0 THEN {units_sql()} END)')} AS debit_sum,
  {money_sql(f'sum(CASE WHEN amount_v > 0 THEN {units_sql()} END)')} AS credit_sum,
  {money_sql(f'sum({units_sql()})')} AS amount_sum,
  count(amount_v) AS amount_n,
  {money_sql(f'sum(abs({units_sql()}))')} AS abs_sum,
  {flags}
FROM tx WHERE customer_id IS NOT NULL GROUP BY 1, 2"""


DAILY_CUSTOMER_PARTIALS_SQL = _partials_sql()


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features recombined from the stored daily partials."""
    store = _build_daily_store(spark, data_dir, "merged")
    return pt.features_from_partials(store)


MERGE_PARTIALS_SQL = f"""WITH {LEDGER_CTE}, f AS ({features_sql(False)})
SELECT {feature_columns_sql(False)} FROM f"""


def reconcile_incremental_vs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell differences between direct and store-recombined features."""
    direct = fe.features_without_text(read_ledger(spark, data_dir))
    store = _build_daily_store(spark, data_dir, "reconciled")
    recombined = pt.features_from_partials(store)
    return pt.reconcile(direct, recombined, "customer_id", fe.NO_TEXT_COLUMNS)


RECONCILE_INCREMENTAL_VS_BATCH_SQL = """SELECT CAST(NULL AS VARCHAR) AS customer_id, CAST(NULL AS VARCHAR) AS column_name,
  CAST(NULL AS VARCHAR) AS left_value, CAST(NULL AS VARCHAR) AS right_value WHERE false"""


# ---------------------------------------------------------------------------
# The daily CSV feed.


def parsed_feed(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Every feed line, classified and parsed once, stored in a folder of the job's own.

    Filters on parsed fields read the stored rows; pushed into the parser, they
    would repeat its patterns until the stage no longer compiles.
    """
    path = table_location(spark, f"parsed_feed_{job}", table_path(data_dir, "txn_feed_lines"))
    return write_parquet(fd.parse_feed_lines(read_feed_lines(spark, data_dir)), path)


def load_transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed transactions; rejected lines go to a quarantine table."""
    parsed = parsed_feed(spark, data_dir, "loaded")
    source = table_path(data_dir, "txn_feed_lines")
    write_parquet(fd.rejected_lines(parsed), table_location(spark, "feed_rejected_lines", source))
    return write_parquet(fd.accepted_rows(parsed), table_location(spark, "feed_transactions", source))


def feed_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, header, blank, accepted and rejected counts."""
    return fd.load_audit(fd.parse_feed_lines(read_feed_lines(spark, data_dir)))


# The same fields for SQL engines whose patterns have no possessive repeats.
_SQL_QUOTED = r'"(?:[^"]|"")*"'
_SQL_FIELD = rf'(?:{_SQL_QUOTED}|[^,"][^,]*|)'
SQL_RECORD_PATTERN = rf"^{_SQL_FIELD}(?:,{_SQL_FIELD}){{5}}$"
SQL_FIELD_PATTERN = rf',({_SQL_QUOTED}|[^,"][^,]*|)'


def _feed_sql() -> str:
    tokens = ", ".join(f"'{t}'" for t in fd.NULL_TOKENS)
    field = (
        "(CASE WHEN starts_with(f[{i}], '\"') THEN replace(f[{i}][2:-2], '\"\"', '\"') ELSE f[{i}] END)"
    )
    vals = []
    for i, name in enumerate(fd.FEED_FIELDS, start=1):
        v = field.format(i=i)
        vals.append(f"CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END AS {name}")
    return f"""l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM txn_feed_lines),
k AS (SELECT *, (line_no = 1 OR text = '{fd.FEED_HEADER}') AS is_header, text = '' AS is_blank,
             regexp_matches(text, '{SQL_RECORD_PATTERN}') AS shaped FROM l),
p AS (SELECT *, CASE WHEN shaped THEN regexp_extract_all(',' || text, '{SQL_FIELD_PATTERN}', 1) END AS f FROM k),
v AS (SELECT file_name, line_no, is_header, is_blank, shaped, {", ".join(vals)} FROM p),
t AS (SELECT *,
        CASE WHEN regexp_matches(txn_timestamp, '{fd.TIMESTAMP_PATTERN}')
             THEN TRY_CAST(replace(txn_timestamp, 'T', ' ') AS TIMESTAMP) END AS ts,
        CASE WHEN regexp_matches(amount, '{fd.AMOUNT_PATTERN}') THEN TRY_CAST(amount AS DOUBLE) END AS amt
      FROM v),
c AS (SELECT *, CASE WHEN is_header THEN 'header' WHEN is_blank THEN 'blank'
                     WHEN shaped AND (txn_timestamp IS NULL OR ts IS NOT NULL) AND (amount IS NULL OR amt IS NOT NULL)
                     THEN 'accepted' ELSE 'rejected' END AS kind FROM t)"""


_FEED_CTE = _feed_sql()

LOAD_TRANSACTION_FEED_SQL = f"""WITH {_FEED_CTE}
SELECT file_name, line_no, transaction_id, customer_id, ts AS txn_timestamp, amt AS amount, txn_type, description
FROM c WHERE kind = 'accepted'"""

FEED_LOAD_AUDIT_SQL = f"""WITH {_FEED_CTE}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
  count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'accepted') AS accepted,
  count(*) FILTER (WHERE kind = 'rejected') AS rejected
FROM c GROUP BY file_name"""


def reconcile_feed_vs_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, identical and changed feed transactions versus the ledger."""
    feed = fd.accepted_rows(parsed_feed(spark, data_dir, "reconciled"))
    return lm.reconcile_feed(feed, read_ledger(spark, data_dir))


RECONCILE_FEED_VS_LEDGER_SQL = f"""WITH {_FEED_CTE},
fr AS (SELECT file_name, line_no, transaction_id, customer_id, ts AS txn_timestamp, amt AS amount, txn_type, description
       FROM c WHERE kind = 'accepted' AND transaction_id IS NOT NULL),
j AS (SELECT fr.*, l.ingest_seq AS l_seq,
        (fr.customer_id IS NOT DISTINCT FROM l.customer_id AND fr.txn_timestamp IS NOT DISTINCT FROM l.txn_timestamp
         AND fr.amount IS NOT DISTINCT FROM l.amount AND fr.txn_type IS NOT DISTINCT FROM l.txn_type
         AND fr.description IS NOT DISTINCT FROM l.description) AS eq
      FROM fr LEFT JOIN bank_transactions l ON fr.transaction_id = l.transaction_id),
s AS (SELECT file_name, line_no, transaction_id, count(l_seq) AS matches, bool_or(l_seq IS NOT NULL AND eq) AS any_eq,
        min(l_seq) AS first_seq FROM j GROUP BY file_name, line_no, transaction_id),
d AS (SELECT s.*, fr.customer_id, fr.txn_timestamp, fr.amount, fr.txn_type, fr.description,
        l.customer_id AS lc, l.txn_timestamp AS lt, l.amount AS la, l.txn_type AS ly, l.description AS ld
      FROM s JOIN fr USING (file_name, line_no) LEFT JOIN bank_transactions l ON l.ingest_seq = s.first_seq)
SELECT file_name, line_no, transaction_id,
  CASE WHEN matches = 0 THEN 'new' WHEN any_eq THEN 'same' ELSE 'changed' END AS status,
  CASE WHEN matches > 0 AND NOT any_eq THEN list_filter([
    CASE WHEN amount IS DISTINCT FROM la THEN 'amount' END,
    CASE WHEN customer_id IS DISTINCT FROM lc THEN 'customer_id' END,
    CASE WHEN description IS DISTINCT FROM ld THEN 'description' END,
    CASE WHEN txn_timestamp IS DISTINCT FROM lt THEN 'txn_timestamp' END,
    CASE WHEN txn_type IS DISTINCT FROM ly THEN 'txn_type' END], lambda x: x IS NOT NULL)
  ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM d"""


# ---------------------------------------------------------------------------
# Upserting the feed into the stored ledger.


def load_feed_files(spark: SparkSession, data_dir: str, lines: DataFrame) -> DataFrame:
    """Parse feed files into the store of all files loaded so far; return its accepted rows.

    Loading a file again replaces its rows. The store is partitioned by file and
    keeps header lines, so a file that lost all its transactions is replaced too.
    """
    path = table_location(spark, "feed_files", table_path(data_dir, "txn_feed_lines"))
    stored = write_parquet(fd.parse_feed_lines(lines), path, partition_by=["file_name"], dynamic=True)
    return fd.accepted_rows(stored)


def _loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """File, transaction and customer of every feed row loaded so far."""
    schema = "file_name string, transaction_id string, customer_id string"
    path = table_location(spark, "feed_files", table_path(data_dir, "txn_feed_lines"))
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _day_digests(rows: DataFrame, name: str) -> DataFrame:
    """Per transaction date, a digest that changes when the date's rows do."""
    of_row = F.xxhash64(*STORED_LEDGER_COLUMNS, *[F.col(c).isNull() for c in STORED_LEDGER_COLUMNS])
    digest = F.struct(F.count(F.lit(1)), F.sum(of_row.cast("decimal(38,0)")))
    return rows.groupBy("txn_date").agg(digest.alias(name))


def merge_feed_into_store(spark: SparkSession, data_dir: str, feed: DataFrame) -> DataFrame:
    """Bring the stored ledger up to date with all loaded feed files, ``feed``; return it.

    The stored ledger follows from the ledger table as it is now and every feed
    file loaded so far, so the order in which files arrive, repeated loads and a
    ledger that grows in between do not matter. Only dates whose rows differ are
    rewritten. A date that lost all its rows keeps one row without a source,
    which readers leave out.
    """
    current = lm.merge_feed(read_ledger(spark, data_dir), feed).withColumn("txn_date", F.to_date("txn_timestamp"))
    path = table_location(spark, "ledger_store", _ledger_source(data_dir))
    try:
        stored = spark.read.schema(current.schema).parquet(path).where(F.col("source").isNotNull())
    except AnalysisException:
        return write_parquet(current, path, partition_by=["txn_date"]).where(F.col("source").isNotNull())
    before, after = _day_digests(stored, "before"), _day_digests(current, "after").withColumnRenamed("txn_date", "day")
    differing = (
        before.join(after, F.col("txn_date").eqNullSafe(F.col("day")), "full")
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .select(F.coalesce("txn_date", "day"), F.col("after").isNull())
        .collect()
    )
    if differing:
        changed = current.where(_dates_filter(F.col("txn_date"), [day for day, _ in differing]))
        emptied = spark.createDataFrame([(day,) for day, empty in differing if empty], "txn_date date")
        overwrite_partitions(changed.unionByName(emptied, allowMissingColumns=True), path, ["txn_date"])
    return spark.read.schema(current.schema).parquet(path).where(F.col("source").isNotNull())


def upsert_feed_into_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all feed files into the stored ledger; return it."""
    feed = load_feed_files(spark, data_dir, read_feed_lines(spark, data_dir))
    return merge_feed_into_store(spark, data_dir, feed).select(*STORED_LEDGER_COLUMNS)


UPSERT_FEED_INTO_LEDGER_SQL = f"""WITH {_FEED_CTE},
fr AS (SELECT file_name, line_no, transaction_id, customer_id, ts AS txn_timestamp, amt AS amount, txn_type, description
       FROM c WHERE kind = 'accepted'),
latest AS (SELECT * FROM fr WHERE transaction_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT 'ledger' AS source, ingest_seq, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no,
  transaction_id, customer_id, txn_timestamp, amount, txn_type, description
FROM bank_transactions
WHERE transaction_id IS NULL OR transaction_id NOT IN (SELECT transaction_id FROM latest)
UNION ALL
SELECT 'feed', NULL, file_name, line_no, transaction_id, customer_id, txn_timestamp, amount, txn_type, description FROM latest
UNION ALL
SELECT 'feed', NULL, file_name, line_no, transaction_id, customer_id, txn_timestamp, amount, txn_type, description
FROM fr WHERE transaction_id IS NULL"""


# ---------------------------------------------------------------------------
# Late feed rows applied to the daily store.

_LATE_COLUMNS = [
    "customer_id",
    "txn_count",
    "total_debit",
    "total_credit",
    "avg_amount",
    "avg_transaction_value",
    "kw_rent",
    "kw_netflix",
    "kw_tesco",
    "kw_payroll",
    "kw_bonus",
]


def late_feed_rows(feed: DataFrame, grace_days: int = 1) -> DataFrame:
    """Feed rows whose event date is before their file's load date minus grace."""
    lag = F.datediff(fd.load_date(F.col("file_name")), F.to_date("txn_timestamp"))
    return feed.where(lag > grace_days)


def apply_late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late feed rows to the days they belong to; refresh the customers they affect.

    Late partials have a table of their own next to those of the ledger, with one
    partition per feed file.  Applying a file again replaces all that it wrote before:
    a row without a customer stands for every file, so that one which has lost its late
    rows is replaced too.  A ledger that has grown since is taken as it is now.
    """
    parsed = parsed_feed(spark, data_dir, "late")
    late = late_feed_rows(fd.accepted_rows(parsed))
    late_parts = pt.partials(late, [F.to_date("txn_timestamp").alias("txn_date"), F.col("file_name").alias("source")])
    files = parsed.select(F.col("file_name").alias("source")).distinct()
    path = table_location(spark, "late_days", table_path(data_dir, "txn_feed_lines"))
    stored = write_parquet(
        late_parts.unionByName(files, allowMissingColumns=True), path, partition_by=["source"], dynamic=True
    )
    affected = late.select("customer_id")
    days = pt.daily_partials(read_ledger(spark, data_dir).join(affected, "customer_id", "left_semi"))
    of_late = stored.join(affected, "customer_id", "left_semi").select(*days.columns)
    return pt.features_from_partials(days.unionByName(of_late)).select(*_LATE_COLUMNS)


APPLY_LATE_TRANSACTIONS_SQL = f"""WITH {_FEED_CTE},
late AS (SELECT NULL AS ingest_seq, transaction_id, customer_id, ts AS txn_timestamp, amt AS amount, txn_type, description,
         NULL AS ingested_at
       FROM c WHERE kind = 'accepted' AND customer_id IS NOT NULL
         AND CAST(ts AS DATE) < CAST(strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) - INTERVAL 1 DAY),
bank_all AS (SELECT * FROM bank_transactions WHERE customer_id IN (SELECT customer_id FROM late)
             UNION ALL SELECT * FROM late),
tx AS (SELECT *, {amount_sql()} AS amount_v, {clean_sql('description')} AS clean_desc FROM bank_all),
f AS ({features_sql(False)})
SELECT customer_id, txn_count, total_debit, total_credit, avg_amount, avg_transaction_value,
  kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus
FROM (SELECT {feature_columns_sql(False)} FROM f)"""


# ---------------------------------------------------------------------------
# The nightly job.


def _file_digests(lines: DataFrame) -> DataFrame:
    """Each feed file with a digest that changes when its lines do."""
    of_line = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    digest = F.concat_ws(" ", F.count(F.lit(1)), F.sum(of_line))
    return lines.groupBy("file_name").agg(digest.alias("digest"))


def nightly_refresh(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """Load all new feed files, merge them into the stored ledger, refresh and rescore.

    New are the files that no finished run has handled as they are now, so a corrected
    file that keeps its name counts too; each run notes its files last, so after a
    failure the next run takes them again.  Features and scores are refreshed for
    customers named by the new files, by what these files held before, or by other rows
    of the same transactions, and the scores are returned; without new files, those of
    the last run.  The model is checked before anything is written.
    """
    model = sc.load_model(read_weights(spark, data_dir), version)
    lines = read_feed_lines(spark, data_dir)
    source = _ledger_source(data_dir)
    scores_path, done_path = (table_location(spark, name, source) for name in ("nightly_scores", "nightly_handled_files"))
    touched = ["transaction_id", "customer_id"]
    # A short list: one line per delivered file.
    files = cut_lineage(_file_digests(lines))
    names = files.select("file_name")
    if latest_generation(spark, done_path):
        names = files.join(replaced_table(spark, done_path), ["file_name", "digest"], "left_anti").select("file_name")
        if names.isEmpty():
            return spark.read.parquet(scores_path)

    # Noted before the files are replaced, so that a run after a failure still knows them.
    replaced_path = table_location(spark, "nightly_replaced_rows", source)
    held_before = _loaded_rows(spark, data_dir).join(F.broadcast(names), "file_name", "left_semi").select(*touched)
    if latest_generation(spark, replaced_path):
        held_before = held_before.unionByName(replaced_table(spark, replaced_path))
    held_before = replace_table(held_before, replaced_path, "open")
    all_files = load_feed_files(spark, data_dir, lines.join(F.broadcast(names), "file_name", "left_semi"))
    ledger = merge_feed_into_store(spark, data_dir, all_files)

    new = all_files.join(F.broadcast(names), "file_name", "left_semi").select(*touched).unionByName(held_before)
    earlier = read_ledger(spark, data_dir).select(*touched).unionByName(all_files.select(*touched))
    owners = earlier.join(new.where(F.col("transaction_id").isNotNull()), "transaction_id", "left_semi")
    affected = new.select("customer_id").unionByName(owners.select("customer_id")).where(F.col("customer_id").isNotNull())
    feats = fe.features_without_text(ledger.join(affected, "customer_id", "left_semi"))
    feats = write_parquet(feats, table_location(spark, "nightly_features", source))
    scores = sc.score(feats, model, sc.feature_inputs(), ["customer_id"]).select(
        "customer_id", F.lit(version).alias("model_version"), "probability", "prediction"
    )
    scores = write_parquet(scores, scores_path)
    replace_table(files, done_path, version)
    replace_table(held_before.limit(0), replaced_path, "done")
    return scores
