"""Array-building and binning helpers that stay inside whole-stage codegen.

Spark evaluates lambda-based array functions (``filter``, ``array_compact``)
outside generated code, so these helpers use plain ``concat``, comparisons
and sums instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def labels_where(pairs: list[tuple[Column, Column]], element_type: str = "string") -> Column:
    """The array of the values whose condition holds, in the given order."""
    empty = F.array().cast(f"array<{element_type}>")
    parts = [F.when(cond, F.array(value)).otherwise(empty) for cond, value in pairs]
    return F.concat(*parts) if parts else empty


def count_at_or_below(edges: list[Column], v: Column) -> Column:
    """How many of ``edges`` are <= v (0 for a null v)."""
    terms = [F.coalesce((e <= v).cast("int"), F.lit(0)) for e in edges]
    return reduce(lambda a, b: a + b, terms, F.lit(0))


def count_below(edges: list[Column], v: Column) -> Column:
    """How many of ``edges`` are < v (0 for a null v)."""
    terms = [F.coalesce((e < v).cast("int"), F.lit(0)) for e in edges]
    return reduce(lambda a, b: a + b, terms, F.lit(0))
