"""Jobs that retrain the default model and evaluate stored versions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evidence as ev
from ledgerlens.operators import features as fe
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import training as tr
from ledgerlens.operators.monitoring import score_performance
from ledgerlens.plans.customer_jobs import TRAINING_SET_AS_OF_SQL, training_set_as_of
from ledgerlens.plans.sqlparts import LEDGER_CTE, STORE_CTE, probability_sql, weights_sql
from ledgerlens.sources.store import table_location, write_parquet
from ledgerlens.sources.tables import read_dated_labels, read_labels, read_ledger, read_weights, table_path

DEFAULT_VERSION = "risk-2024.11"


def _labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features left-joined to labels (the training set without text)."""
    feats = fe.features_without_text(read_ledger(spark, data_dir))
    return fe.attach_labels(feats, read_labels(spark, data_dir))


def train_model(spark: SparkSession, data_dir: str, version: str = "risk-retrained") -> DataFrame:
    """Fit the default model on labelled customers; save and return its weights.

    The weights (intercept and ten inputs in order) are stored as a
    ``model_version`` partition of the trained-weights table, and the whole
    fitted pipeline, imputation means included, is saved next to it.
    """
    rows = tr.labelled_rows(_labelled_features(spark, data_dir))
    model = tr.fit_model(rows)
    weights = tr.weights_table(spark, model, version)
    source = table_path(data_dir, "bank_transactions")
    base = table_location(spark, "trained_models", source)
    model.write().overwrite().save(f"{base}/pipeline/{version}")
    stored = weights.withColumn("created_at", F.localtimestamp().cast("timestamp_ntz"))
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_version").parquet(
        f"{base}/weights"
    )
    back = spark.read.parquet(f"{base}/weights").where(F.col("model_version") == version)
    return back.select("model_version", "feature", "position", "weight")


def retrain_and_score(spark: SparkSession, data_dir: str, version: str = "risk-retrained") -> DataFrame:
    """Train a new model version and score every ledger customer with it.

    The saved pipeline scores, so inputs that a customer lacks get the training
    means, and the model may have other inputs than the stored versions.
    """
    train_model(spark, data_dir, version)
    base = table_location(spark, "trained_models", table_path(data_dir, "bank_transactions"))
    model = PipelineModel.load(f"{base}/pipeline/{version}")
    scores = tr.score_with_pipeline(fe.features_without_text(read_ledger(spark, data_dir)), model).select(
        "customer_id", F.lit(version).alias("model_version"), "probability", "prediction"
    )
    return write_parquet(scores, table_location(spark, "retrained_scores", table_path(data_dir, "bank_transactions"), version))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated outcomes with what was known before their day, stored for repeated use."""
    return tr.labelled_rows(training_set_as_of(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's reviews as a model would have predicted them that was trained on outcomes known by then.

    There is one training a month.  Predictions go to a table partitioned by month, and a
    summary per month (training rows, reviews, defaults, ROC AUC) to one beside it.
    """
    reviews = _reviews(spark, data_dir).withColumn("month", F.trunc("as_of", "month"))
    source = table_path(data_dir, "dated_labels")
    path = table_location(spark, "backtest", source)
    columns = ["label_id", "customer_id", "as_of", "month", "train_rows", "probability", tr.LABEL]
    schema = f"label_id long, customer_id string, as_of date, month date, train_rows long, probability double, {tr.LABEL} int"
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    months = [r["month"] for r in reviews.select("month").distinct().orderBy("month").collect()]
    for month in months:
        train_rows, model = tr.fit_as_of(reviews, month)
        own = reviews.where(F.col("month") == F.lit(month)).withColumn("train_rows", F.lit(train_rows).cast("long"))
        probability = F.lit(None).cast("double")
        if model:
            own = model.transform(own.withColumns({c: F.col(c).cast("double") for c in tr.TRAINING_INPUTS}))
            probability = vector_to_array("probability")[1]
        own.withColumn("probability", probability).select(*columns).write.mode("append").parquet(path)
    predicted = spark.read.schema(schema).parquet(path)
    outcomes = predicted.select("month", "train_rows", "probability", F.col(tr.LABEL).cast("long").alias("ones"))
    performance = score_performance(outcomes.withColumn("zeros", 1 - F.col("ones")), ["month"]).select("month", "auc")
    counts = predicted.groupBy("month", "train_rows").agg(F.count("*").alias("reviews"), F.sum(tr.LABEL).alias("defaults"))
    write_parquet(counts.join(performance, "month", "left"), table_location(spark, "backtest_summary", source))
    return predicted


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default risk per band of each model input, and how much the input tells."""
    return ev.information_value(_reviews(spark, data_dir), tr.TRAINING_INPUTS, tr.LABEL)


_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, round(CAST({f} AS DOUBLE), 8) AS v, defaulted_within_90d AS y FROM r" for f in tr.TRAINING_INPUTS
)
FEATURE_INFORMATION_VALUE_SQL = f"""WITH r AS (SELECT * FROM ({TRAINING_SET_AS_OF_SQL}) WHERE defaulted_within_90d IS NOT NULL),
x AS ({_VALUES_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY v) AS place, count(*) OVER (PARTITION BY feature) AS n FROM x WHERE v IS NOT NULL),
e AS (SELECT feature, v AS edge FROM o, range(1, 10) k(k) WHERE place = (k * n + 9) // 10),
b AS (SELECT feature, v, y, CASE WHEN v IS NULL THEN -1 ELSE
        (SELECT count(*) FROM e WHERE e.feature = x.feature AND edge < v) END AS bin FROM x),
c AS (SELECT feature, CAST(bin AS INT) AS bin, min(v) AS min_value, max(v) AS max_value, count(*) AS reviews, CAST(sum(y) AS BIGINT) AS defaults
      FROM b GROUP BY feature, bin),
t AS (SELECT count(*) - sum(defaulted_within_90d) AS good, sum(defaulted_within_90d) AS bad FROM r),
s AS (SELECT c.*, coalesce(nullif((reviews - defaults) / good, 0), 0.0001) AS g, coalesce(nullif(defaults / bad, 0), 0.0001) AS b
      FROM c, t WHERE good > 0 AND bad > 0
      UNION ALL SELECT c.*, NULL, NULL FROM c, t WHERE good = 0 OR bad = 0)
SELECT feature, bin, min_value, max_value, reviews, defaults, ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM s"""


def predictive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers defaulted who had used a description word before their review."""
    return ev.predictive_words(read_ledger(spark, data_dir), read_dated_labels(spark, data_dir))


PREDICTIVE_WORDS_SQL = f"""WITH {LEDGER_CTE},
k AS (SELECT label_id, defaulted_within_90d AS y, unnest(string_split(clean_desc, ' ')) AS word
      FROM dated_labels l JOIN tx ON tx.customer_id = l.customer_id AND txn_timestamp < as_of WHERE defaulted_within_90d IS NOT NULL),
t AS (SELECT count(*) AS n, sum(y) AS bad FROM (SELECT DISTINCT label_id, y FROM k)),
w AS (SELECT word, count(*) AS reviews, CAST(sum(y) AS BIGINT) AS defaults
      FROM (SELECT DISTINCT label_id, y, word FROM k WHERE word <> '') GROUP BY word),
c AS (SELECT *, defaults + 0.5 AS a, reviews - defaults + 0.5 AS b, bad - defaults + 0.5 AS c, n - reviews - bad + defaults + 0.5 AS d FROM w, t)
SELECT word, reviews, defaults, defaults / reviews AS default_rate, (bad - defaults) / nullif(n - reviews, 0) AS other_default_rate,
  ln(CAST(a * d AS DOUBLE) / (b * c)) AS log_odds, ln(CAST(a * d AS DOUBLE) / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS z
FROM c"""


def model_evaluation(spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION) -> DataFrame:
    """n, positives, ROC AUC, log loss and accuracy of a stored version."""
    model = sc.load_model(read_weights(spark, data_dir), version)
    rows = _labelled_features(spark, data_dir).where(F.col(tr.LABEL).isNotNull())
    for c in fe.MODEL_INPUTS:
        rows = rows.where(F.col(c).isNotNull())
    scored = rows.select(sc.probability(model, sc.feature_inputs()).alias("p"), F.col(tr.LABEL).alias("y"))
    return tr.evaluate(scored).select(F.lit(version).alias("model_version"), "*")


_INPUTS_SQL = list(fe.MODEL_INPUTS)

MODEL_EVALUATION_SQL = f"""WITH {STORE_CTE}, w AS ({weights_sql(DEFAULT_VERSION)}),
r AS (SELECT f.*, l.defaulted_within_90d AS y FROM f JOIN default_labels l USING (customer_id)
      WHERE l.defaulted_within_90d IS NOT NULL AND avg_amount IS NOT NULL),
s AS (SELECT {probability_sql(_INPUTS_SQL)} AS p, y FROM r, w),
k AS (SELECT p, y, (rank() OVER (ORDER BY p) + rank() OVER (ORDER BY p) + count(*) OVER (PARTITION BY p) - 1) / 2.0 AS ar FROM s),
a AS (SELECT count(*) AS n, sum(y) AS pos, sum(CASE WHEN y = 1 THEN ar END) AS rs FROM k)
SELECT '{DEFAULT_VERSION}' AS model_version, (SELECT n FROM a) AS n, CAST((SELECT pos FROM a) AS BIGINT) AS positives,
  (SELECT (rs - pos * (pos + 1) / 2.0) / (pos * (n - pos)) FROM a) AS auc,
  avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
  avg(CASE WHEN CAST(p >= 0.5 AS INT) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s"""
