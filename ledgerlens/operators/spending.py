"""Spending categories learned from the ledger, and what each customer spends in them.

Merchants are told by the cleaned description.  Those whose payments are of like sizes form
a category: a monthly subscription costs about the same everywhere, a shop's bills vary.
A category is a normal distribution of the logarithms of payments, and a merchant belongs
to the one under which all its payments together are likeliest, so a merchant seen once
counts for little.  Categories and members are refined in turn until nothing moves.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_value, exact_amount, money_total
from ledgerlens.functions.text import clean_text

# Logarithms (base 10) are summed as whole numbers of this fraction, so results do not depend on partitions.
FRACTION = 10_000
LEAST_SPREAD = 0.02


class Category(NamedTuple):
    """Mean and standard deviation of the payments' logarithms."""

    mean: float
    spread: float


def merchant_sizes(tx: DataFrame) -> DataFrame:
    """Per ``merchant``: its ``payments``, and the ``mean`` and ``variance`` of their logarithms, from exact sums."""
    size = F.round(F.log10(-F.col("amount")) * FRACTION).cast("decimal(10,0)")
    spent = tx.where(amount_value(F.col("amount")) < 0)
    sums = (
        spent.select(clean_text(F.col("description")).alias("merchant"), size.alias("size"))
        .where(F.col("merchant") != "")
        .groupBy("merchant")
        .agg(F.count("*").alias("payments"), F.sum("size").alias("total"), F.sum(F.col("size") * F.col("size")).alias("squares"))
    )
    return sums.select("*", *_moments())


def _moments() -> tuple[Column, Column]:
    n, total, squares = (F.col(c).cast("double") for c in ("payments", "total", "squares"))
    mean = total / n / FRACTION
    return mean.alias("mean"), F.greatest(squares / n / FRACTION**2 - mean * mean, F.lit(0.0)).alias("variance")


def category_of(categories: list[Category]) -> Column:
    """Number, from 1, of the category under which a merchant's payments are likeliest; the first of equal ones."""

    def likelihood(c: Category) -> Column:
        off = (F.col("mean") - c.mean) * (F.col("mean") - c.mean) + F.col("variance")
        return -F.col("payments") * (F.log(F.lit(c.spread)) + off / (2 * c.spread**2))

    options = [F.struct(likelihood(c).alias("fit"), F.lit(-i).alias("number")) for i, c in enumerate(categories, 1)]
    return -F.array_max(F.array(*options))["number"]


def learn_categories(merchants: DataFrame, categories: int = 8, rounds: int = 50) -> list[Category]:
    """Up to ``categories`` categories of the merchants of :func:`merchant_sizes`, smallest payments first.

    ``merchants`` is read once a round, so it should be a stored table.  The first
    category starts at the commonest mean, each further one where most payments lie far from those before.
    """
    # At most a few thousand rows, since logarithms of amounts span a fixed range.
    levels = merchants.groupBy(F.round("mean", 2).alias("mean")).agg(F.sum("payments").alias("n")).orderBy("mean").collect()
    if not levels:
        return []
    centres = [max(levels, key=lambda r: r["n"])["mean"]]
    while len(centres) < min(categories, len(levels)):
        centres.append(max(levels, key=lambda r: r["n"] * min((r["mean"] - c) ** 2 for c in centres))["mean"])
    found = [Category(mean, 0.3) for mean in sorted(centres)]
    for _ in range(rounds):
        sums = merchants.groupBy(category_of(found).alias("category")).agg(*(F.sum(c).alias(c) for c in ("payments", "total", "squares")))
        refined = sorted(Category(r["mean"], max(r["variance"] ** 0.5, LEAST_SPREAD)) for r in sums.select(*_moments()).collect())
        if refined == found:
            break
        found = refined
    return found


def merchant_categories(merchants: DataFrame, categories: int = 8) -> DataFrame:
    """Each merchant's ``category``, number of ``payments`` and ``typical_amount``, from a stored table of their sizes."""
    found = learn_categories(merchants, categories)
    category = category_of(found) if found else F.lit(None).cast("int")
    return merchants.select("merchant", category.alias("category"), "payments", F.pow(F.lit(10.0), "mean").alias("typical_amount"))


def spending_by_category(tx: DataFrame, members: DataFrame, categories: int = 8) -> DataFrame:
    """One row per customer: money spent in each category (``spent_1`` ...), and without a known merchant (``spent_other``).

    ``members`` has the ``category`` of each ``merchant``.  All columns together are what the
    customer spent.  Payments are added up per customer and merchant before they meet the
    merchants, so a merchant that everyone pays brings one row per customer.
    """
    exact = exact_amount(F.col("amount"))
    pairs = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", clean_text(F.col("description")).alias("merchant"))
        .agg(F.sum(F.when(exact < 0, -exact)).alias("spent"))
    )
    placed = pairs.join(members.select("merchant", "category"), "merchant", "left")
    sums = [money_total(F.sum(F.when(F.col("category") == i, F.col("spent")))).alias(f"spent_{i}") for i in range(1, categories + 1)]
    other = money_total(F.sum(F.when(F.col("category").isNull(), F.col("spent")))).alias("spent_other")
    return placed.groupBy("customer_id").agg(*sums, other)
