"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

import re
from ledgerlens.operators import features as fe
from ledgerlens.operators import quality as q
from ledgerlens.sources.tables import read_ledger


def _plan(df, executed: bool = False) -> str:
    if executed:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_features_one_exchange_pruned_scan(spark, small_dir):
    plan = _plan(fe.features_without_text(read_ledger(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in plan
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan)
    assert scan and "ingested_at" not in scan.group(1) and "txn_type" not in scan.group(1)


def test_near_duplicates_shuffles_ledger_once_without_global_window(spark, small_dir):
    df = q.near_duplicates(read_ledger(spark, small_dir))
    plan = _plan(df, executed=True)
    assert "SinglePartition" not in plan
    assert "ReusedExchange" in plan
    assert "EvalPython" not in plan


def test_outlier_fences_reach_the_scan(spark, small_dir):
    df = q.amount_outliers(read_ledger(spark, small_dir))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*amount", plan)


def test_rolling_window_range_reaches_the_scan(spark, small_dir, capsys):
    df = fe.rolling_features(read_ledger(spark, small_dir), "2024-11-30")
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(txn_timestamp", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(txn_timestamp", plan)
