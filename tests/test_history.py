"""Features as of past days, and served scores against outcomes, on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime

from ledgerlens.operators import features as fe
from ledgerlens.operators import history as hi
from ledgerlens.operators.monitoring import served_score_performance
from ledgerlens.sources.tables import DATED_LABELS_SCHEMA, LEDGER_SCHEMA, SCORING_LOG_SCHEMA, read_dated_labels, read_ledger

from .conftest import as_multiset


def transactions(spark, rows):
    full = [(i, f"T{i}", who, day, amount, None, text, None) for i, (who, day, amount, text) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_only_earlier_transactions_count(spark):
    known = [
        ("C1", datetime(2024, 3, 1, 23), -5.0, "RENT"),
        ("C1", datetime(2024, 3, 2), 100.0, "x"),
        ("C2", datetime(2024, 3, 9), 1.0, "x"),
        ("C1", None, 7.0, "BONUS"),
    ]
    outcomes = [
        (1, "C1", date(2024, 3, 2), 1), (2, "C1", date(2024, 3, 2), 0), (3, "C1", date(2024, 3, 3), None),
        (4, "C1", date(2024, 3, 1), 1), (5, "C2", None, 1), (6, None, date(2024, 5, 1), 1), (7, "C3", date(2024, 5, 1), 1),
    ]
    labels = spark.createDataFrame(outcomes, DATED_LABELS_SCHEMA)
    got = {r["label_id"]: r for r in hi.training_set_as_of(transactions(spark, known), labels).collect()}
    assert sorted(got) == [1, 2, 3]
    assert [(got[i]["txn_count"], got[i]["total_debit"], got[i]["total_credit"]) for i in (1, 2, 3)] == [
        (1, -5.0, 0.0), (1, -5.0, 0.0), (2, -5.0, 100.0),
    ]
    assert (got[1]["kw_rent"], got[3]["kw_bonus"], got[1]["defaulted_within_90d"], got[3]["defaulted_within_90d"]) == (1, 0, 1, None)


def test_later_transactions_change_nothing(spark, small_dir):
    ledger, labels = read_ledger(spark, small_dir), read_dated_labels(spark, small_dir)
    day = date(2024, 6, 1)
    early = labels.where(labels.as_of <= day)
    cut = ledger.where(ledger.txn_timestamp < day)
    got = as_multiset(hi.training_set_as_of(ledger, early).collect())
    assert got and got == as_multiset(hi.training_set_as_of(cut, early).collect())


def test_series_equals_the_features_of_each_day(spark, small_dir):
    ledger = read_ledger(spark, small_dir)
    series = hi.rolling_series(ledger)
    for day in ("2024-02-15", "2024-11-30"):
        of_day = series.where(series.txn_date == day).drop("txn_date").collect()
        active = {r["customer_id"] for r in of_day}
        whole = [r for r in fe.rolling_features(ledger, day).collect() if r["customer_id"] in active]
        assert of_day and as_multiset(of_day) == as_multiset(whole)


def test_ledger_reaches_the_windows_once_a_day(spark, small_dir):
    """A busy customer's rows are added up before any of them share a task."""
    plan = hi.rolling_series(read_ledger(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2 and "partial_sum" in plan
    assert "SinglePartition" not in plan


def test_auc_of_many_groups(spark):
    # Week of Monday 2 December: ties, a repeated label and a label of each kind. Next week: one kind only.
    served = [("A", 0.9), ("B", 0.5), ("C", 0.5), ("D", 0.1), ("E", 0.2), (None, 0.3), ("A", None)]
    lines = [(i, datetime(2024, 12, 8, 23), who, p, 200) for i, (who, p) in enumerate(served)]
    lines += [lines[0], (90, datetime(2024, 12, 9), "A", 0.4, 200), (91, datetime(2024, 12, 9), "B", 0.4, 500)]
    rows = [(i, None, at, None, who, status, None, "m", *[None] * 6, p, None, None) for i, at, who, p, status in lines]
    labels = [("A", 1), ("A", 1), ("B", 1), ("C", 0), ("D", 0), ("D", 1), ("E", None), (None, 1)]
    got = served_score_performance(
        spark.createDataFrame(rows, SCORING_LOG_SCHEMA), spark.createDataFrame(labels, "customer_id string, defaulted_within_90d int")
    ).orderBy("week").collect()
    # Labels 1: 0.9, 0.9, 0.5, 0.1; labels 0: 0.5, 0.1. Of 8 pairs 5 are in order and 2 are tied.
    assert [(r["week"], r["pairs"], r["defaults"], r["auc"]) for r in got] == [
        (date(2024, 12, 2), 6, 4, 6 / 8), (date(2024, 12, 9), 2, 2, None),
    ]
    assert got[0]["accuracy"] == 4 / 6 and abs(got[0]["mean_probability"] - 0.5) < 1e-12
