"""Column functions for signed money amounts and elapsed times.

Amounts arrive as doubles.  Each one counts as the decimal number it was written
as, and sums are taken over decimals with 28 digits before and 10 after the point.
That is exact, so totals do not depend on how rows are split across partitions or
in which order they are added, and a tiny amount next to a huge one is not lost.
The exact total is turned into the nearest double once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,10)"
# Ten amounts of this size would outgrow the sums; no ledger holds one.
LIMIT = 1e26


def amount_value(c: Column) -> Column:
    """The amount, with NaN, infinity and anything from 1e26 up treated as missing."""
    return F.when(F.isnan(c) | (F.abs(c) >= LIMIT), F.lit(None).cast("double")).otherwise(c)


def exact_amount(amount: Column) -> Column:
    """An amount as a decimal number, which adds up exactly (missing gives null)."""
    return amount_value(amount).cast(EXACT)


def debits(exact: Column) -> Column:
    """Aggregate: the sum of negative exact amounts, null without any."""
    return F.sum(F.when(exact < 0, exact))


def credits(exact: Column) -> Column:
    """Aggregate: the sum of positive exact amounts, null without any."""
    return F.sum(F.when(exact > 0, exact))


def _whole(exact_sum: Column) -> Column:
    # With a digit to spare, adding two sums keeps all decimals.
    return F.coalesce(exact_sum, F.lit(0)).cast("decimal(37,10)")


def net(debit_sum: Column, credit_sum: Column) -> Column:
    """The exact sum of all amounts."""
    return _whole(credit_sum) + _whole(debit_sum)


def turnover(debit_sum: Column, credit_sum: Column) -> Column:
    """The exact sum of all amounts without their signs."""
    return _whole(credit_sum) - _whole(debit_sum)


def money_total(exact_sum: Column) -> Column:
    """A possibly-null exact sum as a double total, 0 when there was nothing."""
    return F.coalesce(exact_sum.cast("double"), F.lit(0.0))


def money_mean(exact_sum: Column, n: Column) -> Column:
    """Mean amount from an exact sum and a count; null when n is 0."""
    return F.when(n > 0, exact_sum.cast("double") / n.cast("double"))


def seconds_between(earlier: Column, later: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / 1e6

