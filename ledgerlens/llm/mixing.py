"""Mix documents of several sources to target weights by repeating or thinning them.

Each source gets a share of all words in proportion to its weight, but never
more than ``max_repeats`` times its own words; what a capped source cannot use
is shared among the others by weight. A source's repetition rate is its target
over its words. Each document is taken ``floor(rate)`` times, plus once more
with the fraction as probability, decided by a seeded hash of its ID.

Null text has no words. Null is a source of its own, sorted last. Rows with the
same ID share one decision. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_if_small, materialise

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20_240_601
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target`` (words).

    Sources in code-point order take the weights in turn. Sources are ordered by
    the level at which they reach their cap, so that running sums tell for each
    whether it is capped once all before it are.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.lit(max_repeats) * F.col("source_size")
    by_level = W.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    ranked = (
        sizes.withColumn("rank", rank)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("level", cap / F.col("weight"))
        .withColumn("share", left_words / left_weight)
        .withColumn("capped", F.col("level") <= F.col("share"))
    )
    # The first source below its cap fixes the share of all; running shares only fall after it.
    final_share = F.max(F.when(~F.col("capped"), F.col("share"))).over(everything)
    target = F.when(F.col("capped"), cap).otherwise(final_share * F.col("weight")).cast("double")
    return ranked.select("source", "source_size", target.alias("target"))


def copies(rate: Column, doc_id: Column, seed: int = SEED) -> Column:
    """How often a document is taken: ``floor(rate)``, plus one with the fraction as probability."""
    whole = F.floor(rate)
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (whole + (draw < rate - whole).cast("long")).cast("long")


def plan_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``."""
    targets = broadcast_if_small(materialise(source_targets(docs, weights, max_repeats)))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    rows = docs.select(F.struct("*").alias("doc"))
    return (
        rows.join(targets, F.col("doc.source").eqNullSafe(F.col("source")))
        .withColumn("size", word_count(F.col("doc.text")))
        .withColumn("copies", copies(rate, F.col("doc.doc_id"), seed))
        .drop("source")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its own columns."""
    taken = plan_mix(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
