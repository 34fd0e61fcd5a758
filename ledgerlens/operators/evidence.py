"""What reviews tell about model inputs: default risk per band of an input, and per description word.

A review is a dated default outcome with what was known before its day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.operators.quantiles import running_totals

# Share that stands in for that of an outcome which a band does not have.
SHARE_FLOOR = 0.0001


def _without_noise(v: Column) -> Column:
    """A number to twelve digits, so that means which differ by rounding alone are equal."""
    return F.when(v.isNotNull(), F.format_string("%.11e", v)).cast("double")


def information_value(reviews: DataFrame, features: list[str], outcome: str, bins: int = 10) -> DataFrame:
    """Default risk in up to ``bins`` bands of each feature, and how much the feature tells.

    Bands hold about equally many reviews, and equal values share one; missing values form
    band -1.  ``woe`` (weight of evidence) is the log of a band's share of all non-defaults
    over its share of all defaults: positive means safer than average.  Ranks come from
    running totals over distinct values, so no task sorts a whole feature.
    """
    pairs = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    values = reviews.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, v)", f"CAST({outcome} AS LONG) AS ones", "1L AS n")
    known = running_totals(values.withColumn("v", _without_noise(F.col("v"))), "v", ["ones", "n"], ["feature"])
    # Of the edges between bands, those at smaller values lie below this one.
    band = F.least(F.floor(bins * F.col("n_below") / F.col("n_all")), F.lit(bins - 1)).cast("int")
    missing = values.where(F.col("v").isNull()).select("feature", "v", "ones", "n", F.lit(-1).alias("bin"))
    counts = known.select("feature", "v", "ones", "n", band.alias("bin")).unionByName(missing).groupBy("feature", "bin").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value"), F.sum("n").alias("reviews"), F.sum("ones").alias("defaults")
    )
    # At most bins + 1 rows per feature from here on.
    whole = Window.partitionBy("feature")

    def share(n: Column) -> Column:
        of_all = F.try_divide(n.cast("double"), F.sum(n).over(whole))
        return F.when(of_all == 0, F.lit(SHARE_FLOOR)).otherwise(of_all)

    shares = counts.select("*", share(F.col("reviews") - F.col("defaults")).alias("g"), share(F.col("defaults")).alias("b"))
    woe = shares.withColumn("woe", F.log(F.col("g") / F.col("b")))
    return woe.withColumn("information_value", F.sum((F.col("g") - F.col("b")) * F.col("woe")).over(whole)).drop("g", "b")


def predictive_words(tx: DataFrame, dated_labels: DataFrame) -> DataFrame:
    """For each description word, defaults among reviews whose customer had used it before, and among the others.

    A customer's transactions reduce to the day on which each word was first seen; a review
    has the words first seen before its day.  ``z`` is the log of the odds ratio in units
    of its standard error, each count being raised by a half.
    """
    # Every transaction has the empty word, which stands for all reviews.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(clean_text(F.col("description")), " ")))
    first_seen = (
        tx.where(F.col("customer_id").isNotNull() & F.col("txn_timestamp").isNotNull())
        .select("customer_id", F.to_date("txn_timestamp").alias("day"), F.explode(words).alias("word"))
        .groupBy("customer_id", "word")
        .agg(F.min("day").alias("first_day"))
    )
    outcomes = dated_labels.where(F.col("defaulted_within_90d").isNotNull()).select("customer_id", "as_of", "defaulted_within_90d")
    counts = (
        first_seen.join(outcomes, "customer_id")
        .where(F.col("first_day") < F.col("as_of"))
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), F.sum("defaulted_within_90d").alias("defaults"))
    )
    everyone = counts.where(F.col("word") == "").select(F.col("reviews").alias("all_reviews"), F.col("defaults").alias("all_defaults"))
    others, other_defaults = F.col("all_reviews") - F.col("reviews"), F.col("all_defaults") - F.col("defaults")
    a, b, c, d = (
        n + 0.5 for n in (F.col("defaults"), F.col("reviews") - F.col("defaults"), other_defaults, others - other_defaults)
    )
    log_odds = F.log(a * d / (b * c))
    # One row.
    return counts.where(F.col("word") != "").crossJoin(F.broadcast(everyone)).select(
        "word",
        "reviews",
        "defaults",
        (F.col("defaults") / F.col("reviews")).alias("default_rate"),
        F.try_divide(other_defaults.cast("double"), others).alias("other_default_rate"),
        log_odds.alias("log_odds"),
        (log_odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z"),
    )
