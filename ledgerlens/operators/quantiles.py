"""Exact, linearly interpolated quantiles and running totals that no task holds whole.

``percentile`` keeps every distinct value of a group in one task.  Here rows are
first added up per distinct value (combined before the shuffle, so repeated
amounts collapse).  The distinct values are then range-partitioned: each
partition takes the running sums of its own values, and the totals of the
partitions before it, one row per group and partition, complete them.  The same
steps serve every size and any number of groups, and a large group spreads over
many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import cut_lineage


def running_totals(df: DataFrame, value: str, sums: list[str], keys: list[str] = []) -> DataFrame:
    """Sums per distinct ``value`` of each group, and over all smaller values.

    Output columns: ``keys``, the value, and for each ``c`` of ``sums`` its sum
    at that value, ``<c>_below`` (over strictly smaller values) and ``<c>_all``
    (over the group).  Null values are left out; null keys form a group.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*[F.sum(c).alias(c) for c in sums])
    # Range bounds are sampled, so the placement is fixed before it is used twice.
    placed = cut_lineage(per_value.repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*keys, "_part").agg(*[F.sum(c).alias(f"_{c}") for c in sums]).select(
        F.struct(*keys, "_part").alias("_at"),
        *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}_before") for c in sums],
        *[F.sum(f"_{c}").over(group).alias(f"{c}_all") for c in sums],
    )
    inside = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_{c}_inside") for c in sums])
    return ranked.join(offsets, F.struct(*[ranked[k] for k in keys], ranked["_part"]).eqNullSafe(F.col("_at"))).select(
        *keys,
        value,
        *sums,
        *[(F.col(f"_{c}_before") + F.col(f"_{c}_inside")).alias(f"{c}_below") for c in sums],
        *[f"{c}_all" for c in sums],
    )


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group: a column per entry of ``probs`` (name -> p).

    The p-quantile of the sorted values v[0..n-1] is
    v[floor(h)] + (h - floor(h)) * (v[floor(h)+1] - v[floor(h)]), h = (n-1)p.
    ``n`` is the number of values.  Groups without values have no row.
    """
    copies = df.select(*keys, F.col(value).alias("v"), F.lit(1).alias("k"))
    ranked = running_totals(copies, "v", ["k"], keys)
    n, start, end = F.col("k_all"), F.col("k_below"), F.col("k_below") + F.col("k")
    aggs = [F.max(n).alias("n")]
    for name, p in probs.items():
        h = (n - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + 1, n - 1)
        aggs += [
            F.max(F.when((start <= lo) & (lo < end), F.col("v"))).alias(f"{name}__lo"),
            F.max(F.when((start <= hi) & (hi < end), F.col("v"))).alias(f"{name}__hi"),
            F.max(h - lo).alias(f"{name}__frac"),
        ]

    def between(name: str):
        low, high = F.col(f"{name}__lo"), F.col(f"{name}__hi")
        return (low + F.col(f"{name}__frac") * (high - low)).alias(name)

    return ranked.groupBy(*keys).agg(*aggs).select(*keys, "n", *[between(name) for name in probs])


def exact_quantiles(values: DataFrame, probs: dict[str, float]) -> DataFrame:
    """One row of quantiles of the column ``v``, all null when it has no values."""
    return grouped_quantiles(values, [], "v", probs).drop("n")
