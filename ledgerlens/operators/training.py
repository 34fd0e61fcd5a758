"""Training and evaluating the linear default model.

Training uses MLlib's logistic regression (distributed L-BFGS over
partition-wise gradient sums) inside a pipeline that imputes missing inputs
with their training means.  The fitted coefficients are reported on the raw
input scale, in model_weights form, so they score with the same expression
as any stored version.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import MODEL_INPUTS
from ledgerlens.operators.quantiles import running_totals
from ledgerlens.operators.scoring import decision

# Inputs of a retrained model, in coefficient order after the intercept.
TRAINING_INPUTS = MODEL_INPUTS + ["avg_transaction_value"]
LABEL = "defaulted_within_90d"
CLIP = 1e-15


def labelled_rows(training_set: DataFrame) -> DataFrame:
    """Training rows with a known label (each matching label row counts)."""
    return training_set.where(F.col(LABEL).isNotNull())


def fit_model(rows: DataFrame, inputs=TRAINING_INPUTS, reg: float = 1e-4, max_iter: int = 200) -> PipelineModel:
    """Imputer (means) -> assembler -> logistic regression, fitted on ``rows``."""
    cast = rows.select(*[F.col(c).cast("double").alias(c) for c in inputs], F.col(LABEL).cast("double").alias("label"))
    imputed = [f"{c}__in" for c in inputs]
    stages = [
        Imputer(strategy="mean", inputCols=list(inputs), outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                           standardization=True, maxIter=max_iter, tol=1e-9),
    ]
    return Pipeline(stages=stages).fit(cast)


def fit_as_of(reviews: DataFrame, day: date, inputs=TRAINING_INPUTS, known_after: int = 90) -> tuple[int, PipelineModel | None]:
    """Fit the model to reviews whose outcome was known on ``day``, ``known_after`` days after their own.

    Returns how many there are, and no model unless both outcomes are among them.  An
    input that none of them has counts as 0.
    """
    known = labelled_rows(reviews).where(F.date_add("as_of", known_after) <= F.lit(day))
    counts = known.agg(F.count("*").alias("n"), F.sum(LABEL).alias("defaults"), *[F.count(c).alias(c) for c in inputs]).first()
    if not counts["n"] or counts["defaults"] in (0, counts["n"]):
        return counts["n"], None
    rows = known.withColumns({c: F.lit(0.0) for c in inputs if not counts[c]})
    return counts["n"], fit_model(rows, inputs)


def weights_table(spark, model: PipelineModel, version: str, inputs=TRAINING_INPUTS) -> DataFrame:
    """The fitted intercept and coefficients as model_weights rows."""
    lr = model.stages[-1]
    rows = [(version, "intercept", 0, float(lr.intercept))]
    rows += [(version, name, i + 1, float(w)) for i, (name, w) in enumerate(zip(inputs, lr.coefficients.toArray()))]
    return spark.createDataFrame(rows, "model_version string, feature string, position int, weight double")


def imputation_values(model: PipelineModel, inputs=TRAINING_INPUTS) -> dict[str, float]:
    """Training means used for missing inputs."""
    surrogate = model.stages[0].surrogateDF.first()
    return {c: float(surrogate[c]) for c in inputs}


def score_with_pipeline(features: DataFrame, model: PipelineModel, inputs=TRAINING_INPUTS, threshold: float = 0.5) -> DataFrame:
    """Default probability and 0/1 decision per customer from a fitted pipeline."""
    rows = features.select("customer_id", *[F.col(c).cast("double").alias(c) for c in inputs])
    scored = model.transform(rows).select("customer_id", vector_to_array("probability")[1].alias("probability"))
    return scored.withColumn("prediction", decision(F.col("probability"), threshold))


def evaluate(scored: DataFrame, p: str = "p", y: str = "y", threshold: float = 0.5) -> DataFrame:
    """n, positives, ROC AUC (ties count 1/2), log loss and accuracy (one row).

    AUC sums, over distinct scores, positives x (negatives scored lower +
    half the negatives tied), using running totals over score blocks, so no
    task sorts all scores.
    """
    rows = scored.select(F.col(p).alias("p"), F.col(y).cast("int").alias("y"))
    q = F.least(F.greatest(F.col("p"), F.lit(CLIP)), F.lit(1 - CLIP))
    loss = -(F.col("y") * F.log(q) + (1 - F.col("y")) * F.log(1 - q))
    base = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").cast("long").alias("positives"),
        F.avg(loss).alias("log_loss"),
        F.avg(((F.col("p") >= threshold).cast("int") == F.col("y")).cast("double")).alias("accuracy"),
    )
    per_score = rows.select("p", F.col("y").alias("pos"), (1 - F.col("y")).alias("neg"))
    tot = running_totals(per_score, "p", ["pos", "neg"])
    parts = tot.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).first()
    auc = None
    if parts and parts["P"] and parts["N"]:
        auc = float(parts["num"]) / (float(parts["P"]) * float(parts["N"]))
    return base.select("n", "positives", F.lit(auc).cast("double").alias("auc"), "log_loss", "accuracy")
