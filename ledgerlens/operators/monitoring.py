"""Monitoring of the scoring service from its request log.

The log may hold a line twice (same ``log_id``, identical content) and lines
may be written hours after the request; all metrics use the request time
(``requested_at``) and count each ``log_id`` once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import count_at_or_below, count_below
from ledgerlens.operators.quantiles import grouped_quantiles, running_totals
from ledgerlens.operators.scoring import MODEL_FEATURES, LinearModel, decision, probability, request_inputs
from ledgerlens.sources.store import cut_lineage

MONITORED_INPUTS = ["num_transactions", "total_debit", "total_credit", "avg_amount"]
PSI_FLOOR = 0.0001


def unique_lines(log: DataFrame) -> DataFrame:
    """One line per log_id (copies are identical, so any one will do)."""
    return log.dropDuplicates(["log_id"])


def successful(log: DataFrame) -> DataFrame:
    return log.where(F.col("status_code") == 200)


def hour_window(ts: str = "requested_at") -> Column:
    """Tumbling one-hour window of a timestamp without time zone."""
    return F.window(ts, "1 hour")


def scoring_metrics(log: DataFrame) -> DataFrame:
    """Hourly volume, errors, error rate, latency percentiles and customers."""
    lines = unique_lines(log.select("log_id", "requested_at", "status_code", "customer_id", "latency_ms"))
    # Stored once: both the counts and the percentiles read the unique lines.
    lines = cut_lineage(lines.withColumn("w", hour_window()))
    counts = lines.groupBy("w").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") != 200).alias("errors"),
        F.count_distinct("customer_id").alias("customers"),
    )
    pct = grouped_quantiles(
        lines, ["w"], "latency_ms", {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95, "p99_latency_ms": 0.99}
    ).drop("n")
    out = counts.join(pct, "w", "left")
    return out.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
        "p50_latency_ms",
        "p95_latency_ms",
        "p99_latency_ms",
        "customers",
    )


def latency_percentiles_approx(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Hourly latency percentiles from a sketch (rank error <= n / accuracy)."""
    lines = unique_lines(log)
    agg = lines.groupBy(hour_window().alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        "requests",
        F.col("p")[0].alias("p50_latency_ms"),
        F.col("p")[1].alias("p95_latency_ms"),
        F.col("p")[2].alias("p99_latency_ms"),
    )


def approx_unique_customers_scored(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers scored per day (HyperLogLog++)."""
    ok = successful(log).where(F.col("customer_id").isNotNull())
    return ok.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def daily_score_summary(log: DataFrame) -> DataFrame:
    """Per day and model version: scores, mean probability, positive rate."""
    ok = successful(unique_lines(log))
    return ok.groupBy(F.to_date("requested_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("scores"),
        F.avg("probability").alias("mean_probability"),
        F.try_divide(
            F.count_if(F.col("prediction") == 1).cast("double"), F.count("prediction").cast("double")
        ).alias("positive_rate"),
    )


def score_performance(pairs: DataFrame, group: list[str], threshold: float = 0.5) -> DataFrame:
    """How well probabilities foretold outcomes, per group.

    ``pairs`` has ``probability`` and, in ``ones`` and ``zeros``, how often each outcome
    followed.  The AUC of all groups comes from running totals over distinct
    probabilities: the ones at each, times the zeros below it and half of those at it.
    It is null where a group has outcomes of one kind only.
    """
    ones, zeros, p = F.col("ones"), F.col("zeros"), F.col("probability")
    sums = running_totals(pairs, "probability", ["ones", "zeros"], group).groupBy(*group).agg(
        F.sum(ones + zeros).alias("pairs"),
        F.sum(ones).alias("defaults"),
        F.sum(p * (ones + zeros)).alias("probabilities"),
        F.sum(ones * (F.col("zeros_below") + 0.5 * zeros)).alias("ordered"),
        F.sum(F.when(p >= threshold, ones).otherwise(zeros)).alias("agreeing"),
    )
    n, defaults = F.col("pairs"), F.col("defaults").cast("double")
    return sums.select(
        *group,
        "pairs",
        "defaults",
        (F.col("probabilities") / n).alias("mean_probability"),
        (defaults / n).alias("default_rate"),
        F.try_divide(F.col("ordered"), defaults * (n - defaults)).alias("auc"),
        (F.col("agreeing") / n).alias("accuracy"),
    )


def served_score_performance(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Served scores against outcomes, per week (its Monday) and model version.

    A score is paired with every known label of its customer.  Labels are counted per
    customer first, so repeated ones weigh more without multiplying the log.
    """
    outcome = F.col("defaulted_within_90d")
    outcomes = labels.where(F.col("customer_id").isNotNull() & outcome.isNotNull()).groupBy("customer_id").agg(
        F.count_if(outcome == 1).alias("ones"), F.count_if(outcome == 0).alias("zeros")
    )
    usable = successful(log).where(F.col("customer_id").isNotNull() & F.col("probability").isNotNull())
    scores = unique_lines(usable.select("log_id", "requested_at", "model_version", "customer_id", "probability"))
    paired = scores.withColumn("week", F.trunc("requested_at", "week")).join(outcomes, "customer_id")
    return score_performance(paired, ["week", "model_version"])


def audit_scores(log: DataFrame, weights: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """Every served customer score next to what its logged inputs and model version give.

    ``result`` is ``same``, ``different`` (probabilities further apart than ``tolerance``, or
    another decision) or ``unchecked`` where something is missing: an input, the logged
    score, or one of the version's ten weights.
    """
    positions = range(len(MODEL_FEATURES))
    versions = weights.groupBy("model_version").agg(
        *[F.max(F.when(F.col("position") == i, F.col("weight"))).alias(f"w{i}") for i in positions]
    )
    lines = unique_lines(successful(log).where(F.col("endpoint") == "/predict"))
    own = LinearModel("logged", tuple(MODEL_FEATURES), tuple(F.col(f"w{i}") for i in positions))
    finite = [F.when(F.abs(x.cast("double")) < float("inf"), x) for x in request_inputs()]
    expected = F.col("expected_probability")
    scored = lines.join(versions, "model_version", "left").select(
        "log_id", "model_version", "probability", probability(own, finite).alias("expected_probability"), "prediction",
    ).withColumn("expected_prediction", decision(expected))
    known = ~F.isnan("probability") & ~F.isnan(expected) & F.col("prediction").isNotNull()
    differs = (F.abs(F.col("probability") - expected) > tolerance) | (F.col("prediction") != F.col("expected_prediction"))
    result = F.when(~known | F.col("probability").isNull() | expected.isNull(), "unchecked").when(differs, "different").otherwise("same")
    return scored.select(
        "log_id", "model_version", "probability", "expected_probability", "prediction", "expected_prediction", result.alias("result")
    )


def fixed_histogram(values: DataFrame, edges: list[float]) -> DataFrame:
    """Counts of ``v`` in bins [e_i, e_i+1), the last bin closed.

    A value's bin is the number of inner edges at or below it; all bins are
    returned, empty ones with 0.
    """
    spark = values.sparkSession
    inner = [F.lit(float(e)) for e in edges[1:-1]]
    counts = (
        values.where(F.col("v").isNotNull())
        .select(count_at_or_below(inner, F.col("v")).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    frame = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
        "bin int, lower double, upper double",
    )
    out = frame.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def confidence_histogram(log: DataFrame, bins: int = 10) -> DataFrame:
    """Returned probabilities in ``bins`` equal bins on [0, 1]."""
    ok = successful(unique_lines(log)).select(F.col("probability").alias("v"))
    return fixed_histogram(ok, [i / bins for i in range(bins + 1)])


def _period(ts: Column, baseline: tuple[str, str], current: tuple[str, str]) -> Column:
    def inside(lo: str, hi: str) -> Column:
        return (ts >= F.to_timestamp_ntz(F.lit(lo))) & (ts < F.to_timestamp_ntz(F.lit(hi)))

    return F.when(inside(*baseline), F.lit("baseline")).when(inside(*current), F.lit("current"))


def population_stability(
    values: DataFrame, baseline: tuple[str, str], current: tuple[str, str], bins: int = 10
) -> DataFrame:
    """PSI of ``v`` per ``feature`` between two periods of ``ts``.

    Edges are the baseline's exact interpolated k/bins quantiles per feature
    (a table with one row per feature, broadcast to the values); a value's
    bin is the number of edges strictly below it.  Shares of empty bins are
    floored at 0.0001; psi = sum((q - p) * ln(q / p)) in bin order.
    """
    periods = values.select(
        "feature", "v", _period(F.col("ts"), baseline, current).alias("period")
    ).where(F.col("period").isNotNull() & F.col("v").isNotNull())
    # Stored once: the edges come from the same values that are then put into bins.
    periods = cut_lineage(periods)
    probs = {f"e{k}": k / bins for k in range(1, bins)}
    baseline_values = periods.where(F.col("period") == "baseline")
    edges = grouped_quantiles(baseline_values, ["feature"], "v", probs).select(
        "feature", F.array(*[F.col(f"e{k}") for k in range(1, bins)]).alias("edges")
    )
    # One row per monitored feature: a fixed, small table.
    binned = periods.join(F.broadcast(edges), "feature").select(
        "feature", "period", count_below([F.col("edges")[i] for i in range(bins - 1)], F.col("v")).alias("bin")
    )
    counts = binned.groupBy("feature", "period").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("bin") == b).alias(f"b{b}") for b in range(bins)],
    )
    base = counts.where(F.col("period") == "baseline").select(
        "feature", F.col("n").alias("baseline_n"), *[F.col(f"b{b}").alias(f"p{b}") for b in range(bins)]
    )
    cur = counts.where(F.col("period") == "current").select(
        "feature", F.col("n").alias("current_n"), *[F.col(f"b{b}").alias(f"q{b}") for b in range(bins)]
    )
    j = base.join(cur, "feature", "full_outer")

    def share(c: str, n: str) -> Column:
        s = F.try_divide(F.coalesce(F.col(c), F.lit(0)).cast("double"), F.col(n).cast("double"))
        return F.when(F.coalesce(s, F.lit(0.0)) == 0.0, F.lit(PSI_FLOOR)).otherwise(s)

    psi = F.lit(0.0)
    for b in range(bins):
        p, q = share(f"p{b}", "baseline_n"), share(f"q{b}", "current_n")
        psi = psi + (q - p) * F.log(q / p)
    return j.select(
        "feature",
        F.coalesce(F.col("baseline_n"), F.lit(0)).cast("long").alias("baseline_n"),
        F.coalesce(F.col("current_n"), F.lit(0)).cast("long").alias("current_n"),
        psi.alias("psi"),
    )


def _between(log: DataFrame, baseline: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    """Lines from the start of the earlier period to the end of the later one, filtered in the scan."""
    first, last = (F.lit(d).cast("timestamp_ntz") for d in (min(baseline[0], current[0]), max(baseline[1], current[1])))
    return log.where((F.col("requested_at") >= first) & (F.col("requested_at") < last))


def feature_drift(
    log: DataFrame,
    baseline=("2024-12-01", "2024-12-16"),
    current=("2024-12-16", "2025-01-01"),
    features=MONITORED_INPUTS,
) -> DataFrame:
    """PSI of each numeric model input between two periods."""
    ok = unique_lines(_between(successful(log), baseline, current))
    stack = ", ".join(f"'{f}', `{f}`" for f in features)
    values = ok.selectExpr("requested_at as ts", f"stack({len(features)}, {stack}) as (feature, v)")
    return population_stability(values, baseline, current)


def output_drift(
    log: DataFrame, baseline=("2024-12-01", "2024-12-16"), current=("2024-12-16", "2025-01-01")
) -> DataFrame:
    """PSI of returned probabilities between two periods."""
    ok = unique_lines(_between(successful(log), baseline, current).where(F.col("probability").isNotNull()))
    values = ok.select(F.col("requested_at").alias("ts"), F.lit("probability").alias("feature"), F.col("probability").alias("v"))
    return population_stability(values, baseline, current).drop("feature")
