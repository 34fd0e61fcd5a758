"""Jobs that monitor the scoring service from its request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import monitoring as mo
from ledgerlens.sources.tables import read_labels, read_scoring_log, read_weights


def scoring_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume, errors, latency percentiles and distinct customers."""
    return mo.scoring_metrics(read_scoring_log(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly approximate latency percentiles (rank error at most 0.1%)."""
    return mo.latency_percentiles_approx(read_scoring_log(spark, data_dir))


def approx_unique_customers_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers scored successfully per day."""
    return mo.approx_unique_customers_scored(read_scoring_log(spark, data_dir))


def daily_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and model version: scores, mean probability, positive rate."""
    return mo.daily_score_summary(read_scoring_log(spark, data_dir))


def served_score_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and model version, how well served scores foretold defaults."""
    return mo.served_score_performance(read_scoring_log(spark, data_dir), read_labels(spark, data_dir))


SERVED_SCORE_PERFORMANCE_SQL = """WITH s AS (
  SELECT DISTINCT log_id, CAST(date_trunc('week', requested_at) AS DATE) AS week, model_version, customer_id, probability
  FROM scoring_log WHERE status_code = 200 AND customer_id IS NOT NULL AND probability IS NOT NULL),
p AS (SELECT week, model_version, probability, defaulted_within_90d AS y
      FROM s JOIN default_labels USING (customer_id) WHERE defaulted_within_90d IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY week, model_version ORDER BY probability)
        + (count(*) OVER (PARTITION BY week, model_version, probability) - 1) / 2.0 AS place FROM p),
g AS (SELECT week, model_version, count(*) AS pairs, CAST(sum(y) AS BIGINT) AS defaults, avg(probability) AS mean_probability,
        sum(CASE WHEN y = 1 THEN place END) AS places, avg(CAST((probability >= 0.5) = (y = 1) AS INT)) AS accuracy
      FROM r GROUP BY ALL)
SELECT week, model_version, pairs, defaults, mean_probability, defaults / pairs AS default_rate,
  CASE WHEN defaults > 0 AND defaults < pairs
       THEN (places - defaults * (defaults + 1) / 2.0) / (CAST(defaults AS DOUBLE) * (pairs - defaults)) END AS auc,
  accuracy
FROM g"""


def audit_served_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served customer score, recomputed from its logged inputs and model version."""
    return mo.audit_scores(read_scoring_log(spark, data_dir), read_weights(spark, data_dir))


_WEIGHT_COLUMNS = ", ".join(f"max(CASE WHEN position = {i} THEN weight END) AS w{i}" for i in range(10))
AUDIT_SERVED_SCORES_SQL = f"""WITH w AS (SELECT model_version, {_WEIGHT_COLUMNS} FROM model_weights GROUP BY model_version),
l AS (SELECT DISTINCT log_id, s.model_version, probability, prediction,
        w0 + w1 * num_transactions + w2 * total_debit + w3 * total_credit + w4 * avg_amount + w5 * has_rent
          + 0 * w6 + 0 * w7 + w8 * has_salary + 0 * w9 AS z
      FROM scoring_log s LEFT JOIN w ON s.model_version = w.model_version
      WHERE status_code = 200 AND endpoint = '/predict'),
e AS (SELECT log_id, model_version, probability, CASE WHEN isfinite(z) THEN 1 / (1 + exp(-z)) END AS expected_probability, prediction FROM l),
p AS (SELECT *, CAST(expected_probability >= 0.5 AS INT) AS expected_prediction FROM e)
SELECT log_id, model_version, probability, expected_probability, prediction, expected_prediction,
  CASE WHEN probability IS NULL OR isnan(probability) OR expected_probability IS NULL OR prediction IS NULL THEN 'unchecked'
       WHEN abs(probability - expected_probability) > 0.000001 OR prediction <> expected_prediction THEN 'different'
       ELSE 'same' END AS result
FROM p"""


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned probabilities in ten equal bins on [0, 1]."""
    return mo.confidence_histogram(read_scoring_log(spark, data_dir))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input drift (PSI over baseline deciles) between two half-months."""
    return mo.feature_drift(read_scoring_log(spark, data_dir))


def output_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output drift (PSI of probabilities) between two half-months."""
    return mo.output_drift(read_scoring_log(spark, data_dir))


_UNIQUE = "u AS (SELECT DISTINCT ON (log_id) * FROM scoring_log)"


def _grouped_quantile_sql(rel: str, keys: str, value: str, p: float) -> str:
    """SQL of an interpolated quantile per group (joined on ``keys``)."""
    return f"""(SELECT {keys}, max(CASE WHEN i = floor(h) THEN x END)
      + (max(h) - floor(max(h))) * (max(CASE WHEN i = least(floor(h) + 1, n - 1) THEN x END)
                                    - max(CASE WHEN i = floor(h) THEN x END)) AS q
   FROM (SELECT {keys}, {value} AS x,
           row_number() OVER (PARTITION BY {keys} ORDER BY {value}) - 1 AS i,
           count(*) OVER (PARTITION BY {keys}) AS n,
           CAST(count(*) OVER (PARTITION BY {keys}) - 1 AS DOUBLE) * CAST({p} AS DOUBLE) AS h
         FROM {rel} WHERE {value} IS NOT NULL) r
   GROUP BY {keys})"""


SCORING_METRICS_SQL = f"""WITH {_UNIQUE},
l AS (SELECT *, time_bucket(INTERVAL 1 HOUR, requested_at) AS ws FROM u),
c AS (SELECT ws, count(*) AS requests, count(*) FILTER (WHERE status_code <> 200) AS errors,
             count(DISTINCT customer_id) AS customers FROM l GROUP BY ws)
SELECT c.ws AS window_start, c.ws + INTERVAL 1 HOUR AS window_end, requests, errors,
  CAST(errors AS DOUBLE) / CAST(requests AS DOUBLE) AS error_rate,
  p50.q AS p50_latency_ms, p95.q AS p95_latency_ms, p99.q AS p99_latency_ms, customers
FROM c
LEFT JOIN {_grouped_quantile_sql('l', 'ws', 'latency_ms', 0.5)} p50 ON p50.ws = c.ws
LEFT JOIN {_grouped_quantile_sql('l', 'ws', 'latency_ms', 0.95)} p95 ON p95.ws = c.ws
LEFT JOIN {_grouped_quantile_sql('l', 'ws', 'latency_ms', 0.99)} p99 ON p99.ws = c.ws"""

DAILY_SCORE_SUMMARY_SQL = f"""WITH {_UNIQUE}
SELECT CAST(requested_at AS DATE) AS day, model_version, count(*) AS scores,
  avg(probability) AS mean_probability,
  CAST(count(*) FILTER (WHERE prediction = 1) AS DOUBLE) / NULLIF(count(prediction), 0) AS positive_rate
FROM u WHERE status_code = 200 GROUP BY 1, 2"""

CONFIDENCE_HISTOGRAM_SQL = f"""WITH {_UNIQUE},
v AS (SELECT probability AS x FROM u WHERE status_code = 200 AND probability IS NOT NULL),
vb AS (SELECT (SELECT count(*) FROM range(1, 10) e(i) WHERE CAST(i AS DOUBLE) / 10.0 <= x) AS bin FROM v),
c AS (SELECT bin, count(*) AS n FROM vb GROUP BY bin)
SELECT CAST(i AS INT) AS bin, CAST(i AS DOUBLE) / 10.0 AS lower, CAST(i + 1 AS DOUBLE) / 10.0 AS upper,
  coalesce(n, 0) AS n
FROM range(10) t(i) LEFT JOIN c ON c.bin = i"""


def _psi_sql(values: str, select_feature: bool) -> str:
    edges = ", ".join(
        f"(SELECT q FROM {_grouped_quantile_sql('bl', 'feature', 'v', k / 10)} g WHERE g.feature = f.feature) AS e{k}"
        for k in range(1, 10)
    )
    edge_list = ", ".join(f"e{k}" for k in range(1, 10))
    feature_col = "feature, " if select_feature else ""
    return f"""WITH {_UNIQUE},
vals AS ({values}),
per AS (SELECT *, CASE WHEN ts >= TIMESTAMP '2024-12-01' AND ts < TIMESTAMP '2024-12-16' THEN 'baseline'
                       WHEN ts >= TIMESTAMP '2024-12-16' AND ts < TIMESTAMP '2025-01-01' THEN 'current' END AS period
        FROM vals WHERE v IS NOT NULL),
bl AS (SELECT * FROM per WHERE period = 'baseline'),
f AS (SELECT DISTINCT feature FROM bl),
ed AS (SELECT feature, [{edge_list}] AS edges FROM (SELECT feature, {edges} FROM f)),
b AS (SELECT per.feature, period, len(list_filter(edges, lambda e: e < v)) AS bin
      FROM per JOIN ed ON per.feature = ed.feature WHERE period IS NOT NULL),
n AS (SELECT feature, count(*) FILTER (WHERE period = 'baseline') AS baseline_n,
             count(*) FILTER (WHERE period = 'current') AS current_n FROM b GROUP BY feature),
g AS (SELECT n.feature, bins.bin, baseline_n, current_n,
        CAST((SELECT count(*) FROM b WHERE b.feature = n.feature AND b.bin = bins.bin AND period = 'baseline') AS DOUBLE) / baseline_n AS p0,
        CAST((SELECT count(*) FROM b WHERE b.feature = n.feature AND b.bin = bins.bin AND period = 'current') AS DOUBLE) / current_n AS q0
      FROM n, range(10) bins(bin)),
s AS (SELECT feature, baseline_n, current_n,
        CASE WHEN p0 = 0 THEN 0.0001 ELSE p0 END AS p, CASE WHEN q0 = 0 THEN 0.0001 ELSE q0 END AS q FROM g)
SELECT {feature_col}baseline_n, current_n, sum((q - p) * ln(q / p)) AS psi
FROM s GROUP BY feature, baseline_n, current_n"""


FEATURE_DRIFT_PSI_SQL = _psi_sql(
    """SELECT requested_at AS ts, feature, v FROM u,
       (VALUES ('num_transactions'), ('total_debit'), ('total_credit'), ('avg_amount')) fs(feature),
       LATERAL (SELECT CASE feature WHEN 'num_transactions' THEN num_transactions WHEN 'total_debit' THEN total_debit
                                    WHEN 'total_credit' THEN total_credit ELSE avg_amount END AS v)
       WHERE status_code = 200""",
    True,
)

OUTPUT_DRIFT_PSI_SQL = _psi_sql(
    "SELECT requested_at AS ts, 'probability' AS feature, probability AS v FROM u "
    "WHERE status_code = 200 AND probability IS NOT NULL",
    False,
)

SCORING_METRICS_STREAM_SQL = f"""WITH {_UNIQUE},
l AS (SELECT *, time_bucket(INTERVAL 1 HOUR, requested_at) AS ws FROM u)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
  count(*) FILTER (WHERE status_code <> 200) AS errors,
  CAST(count(*) FILTER (WHERE status_code <> 200) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS error_rate
FROM l GROUP BY ws"""
