"""Money is added up exactly, however small and large amounts meet."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.money import exact_amount, money_total
from ledgerlens.operators.features import features_without_text
from ledgerlens.sources.tables import LEDGER_SCHEMA


def test_three_decimals_add_up_exactly(spark):
    df = spark.createDataFrame([(0.001,)] * 7 + [(-0.1,), (1234567.891,), (float("nan"),), (None,)], "a double")
    assert df.agg(money_total(F.sum(exact_amount(F.col("a"))))).first()[0] == 1234567.798


def test_tiny_and_huge_amounts_in_one_table(spark):
    df = spark.createDataFrame([(0.00001,), (1e15,), (1e20,), (-1e20,), (float("inf"),), (1e300,)], "a double")
    assert df.agg(F.sum(exact_amount(F.col("a")))).first()[0] == Decimal("1000000000000000.00001")


def test_features_of_tiny_and_huge_amounts(spark):
    # Made-up transactions: the large ones cancel out.
    amounts = [0.00001, 1e15, -1e15, 1e25, -1e25]
    rows = [(i, f"T{i}", "C1", None, a, None, None, None) for i, a in enumerate(amounts)]
    got = features_without_text(spark.createDataFrame(rows, LEDGER_SCHEMA)).first()
    assert got["avg_amount"] == 0.00001 / 5
    assert (got["total_debit"], got["total_credit"]) == (-1.0000000001e25, 1.0000000001e25)
