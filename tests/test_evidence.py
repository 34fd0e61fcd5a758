"""Bands of inputs, words, recurring payments, like IDs, audited scores and the backtest, on small made-up tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from ledgerlens.operators import evidence as ev
from ledgerlens.operators.labels import customer_id_crosswalk
from ledgerlens.operators.monitoring import audit_scores
from ledgerlens.operators.recurring import recurring_payments
from ledgerlens.plans import training_jobs
from ledgerlens.sources.store import table_location
from ledgerlens.sources.tables import DATED_LABELS_SCHEMA, LEDGER_SCHEMA, SCORING_LOG_SCHEMA, WEIGHTS_SCHEMA


def transactions(spark, rows):
    full = [(i, f"T{i}", who, day, amount, None, text, None) for i, (who, day, amount, text) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def test_bands_hold_equal_values_and_missing_ones(spark):
    # Twenty values: 0.1 fifteen times, twice with rounding noise, then 1 to 5; two are missing.
    values = [0.1] * 13 + [0.30000000000000004 / 3, 0.1 + 1e-17] + [1.0, 2.0, 3.0, 4.0, 5.0, None, None]
    reviews = spark.createDataFrame([(v, int(i % 4 == 0)) for i, v in enumerate(values)], "x double, y int")
    got = {r["bin"]: r for r in ev.information_value(reviews, ["x"], "y").collect()}
    assert {b: (r["min_value"], r["max_value"], r["reviews"]) for b, r in got.items()} == {
        -1: (None, None, 2), 0: (0.1, 0.1, 15), 7: (1.0, 1.0, 1), 8: (2.0, 3.0, 2), 9: (4.0, 5.0, 2),
    }
    assert got[7]["defaults"] == 0 and got[7]["woe"] == pytest.approx(math.log((1 / 16) / 0.0001))
    total = sum((((r["reviews"] - r["defaults"]) / 16 or 0.0001) - (r["defaults"] / 6 or 0.0001)) * r["woe"] for r in got.values())
    assert [r["information_value"] for r in got.values()] == pytest.approx([total] * 5)
    one_outcome = ev.information_value(reviews.where("y = 0"), ["x"], "y").collect()
    assert {(r["woe"], r["information_value"]) for r in one_outcome} == {(None, None)}


def test_words_count_once_and_from_the_day_after(spark):
    ledger = transactions(spark, [
        ("A", datetime(2024, 1, 1), 1.0, "Loan loan!"), ("A", datetime(2024, 1, 5), 1.0, "casino"), ("B", datetime(2024, 1, 1), 1.0, None),
    ])
    outcomes = [(1, "A", date(2024, 1, 2), 0), (2, "A", date(2024, 1, 5), 1), (3, "A", date(2024, 1, 6), 1), (4, "B", date(2024, 2, 1), 0), (5, "B", date(2024, 1, 1), 1)]
    got = {r["word"]: r for r in ev.predictive_words(ledger, spark.createDataFrame(outcomes, DATED_LABELS_SCHEMA)).collect()}
    assert {w: (r["reviews"], r["defaults"], r["other_default_rate"]) for w, r in got.items()} == {
        "loan": (3, 2, 0.0), "casino": (1, 1, pytest.approx(1 / 3)),
    }
    assert got["loan"]["log_odds"] == pytest.approx(math.log(2.5 * 1.5 / (1.5 * 0.5)))


def test_runs_of_months(spark):
    rows = [("A", datetime(2023, m, 3), -9.99, f"RENT {m}") for m in (11, 12)] + [("A", datetime(2024, 1, 31), -10.01, "rent"), ("A", datetime(2024, 1, 1), -10.0, "Rent.")]
    rows += [("A", datetime(2024, 2, 1), 10.0, "rent"), ("A", datetime(2024, 3, 1), -10.0, "rent"), ("A", datetime(2024, 4, 1), 0.0, "rent"), ("A", None, -1.0, "rent")]
    rows += [("B", datetime(2024, m, 1), 5.0, "---") for m in (1, 2, 3)]
    got = recurring_payments(transactions(spark, rows)).collect()
    assert [tuple(r) for r in got] == [
        ("A", "out", "rent", date(2023, 11, 1), date(2024, 1, 1), 3, 4, pytest.approx(-9.9975), -10.01, -9.99)
    ]
    assert recurring_payments(transactions(spark, rows), min_months=1).count() == 3


def test_like_ids(spark):
    ledger = transactions(spark, [(who, None, 1.0, None) for who in ("C_1", "c_1 ", "C_2", "C_2", "É", None)])
    asked = spark.createDataFrame([("\u00a0c_1\u2003",), ("c_2",), ("c_2",), ("C_2",), ("é",), ("c_9",), (None,)], "customer_id string")
    got = customer_id_crosswalk(ledger, {"asked": asked}).collect()
    spelled = "\u00a0c_1\u2003"
    assert sorted(map(tuple, got)) == [("asked", "c_2", "C_2", 2, 1), ("asked", spelled, "C_1", 1, 2), ("asked", spelled, "c_1 ", 1, 2)]


def test_audit(spark):
    names = ["intercept", "txn_count", "total_debit", "total_credit", "avg_amount", "kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus"]
    weights = [("m", n, i, 1.0 if n == "txn_count" else 0.0, None) for i, n in enumerate(names)]
    weights += [("short", *w[1:]) for w in weights[:-1]]
    served = [("m", 0.0, 0.5, 1), ("m", 0.0, 0.5, 0), ("m", 1.0, 0.5, 1), ("short", 0.0, 0.5, 1), (None, 0.0, 0.5, 1), ("m", math.inf, 1.0, 1), ("m", 0.0, math.nan, 1)]
    rows = [(i, None, None, "/predict", "C", 200, 1.0, v, x, 0.0, 0.0, 0.0, 0, 0, p, d, None) for i, (v, x, p, d) in enumerate(served)]
    rows += [rows[0], (90, None, None, "/predict/features", *rows[0][4:]), (91, None, None, "/predict", "C", 422, *rows[0][6:])]
    got = audit_scores(spark.createDataFrame(rows, SCORING_LOG_SCHEMA), spark.createDataFrame(weights, WEIGHTS_SCHEMA))
    results = [r["result"] for r in got.orderBy("log_id").collect()]
    assert results == ["same", "different", "different", "unchecked", "unchecked", "unchecked", "unchecked"]


def test_backtest_knows_no_later_outcome(spark, tmp_path):
    """Customers who spend much default; outcomes that come late change nothing."""
    start = date(2024, 1, 10)
    people = [(f"C{i}", -1000.0 if i % 2 else -10.0) for i in range(40)]
    transactions(spark, [(who, datetime(2023, 12, 1), amount, "x") for who, amount in people]).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    labels = [(100 * m + i, who, start + timedelta(30 * m), i % 2) for m in range(5) for i, (who, _) in enumerate(people)]

    def backtest(rows):
        spark.createDataFrame(rows, DATED_LABELS_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/dated_labels.parquet")
        return training_jobs.walk_forward_backtest(spark, str(tmp_path)).orderBy("label_id").collect()

    got = backtest(labels)
    trained = {r["month"]: (r["train_rows"], r["probability"] is not None) for r in got}
    assert trained == {
        date(2024, 1, 1): (0, False), date(2024, 2, 1): (0, False), date(2024, 3, 1): (0, False),
        date(2024, 4, 1): (0, False), date(2024, 5, 1): (40, True),
    }
    assert all((r["probability"] > 0.5) == (r["defaulted_within_90d"] == 1) for r in got if r["probability"] is not None)
    summary = spark.read.parquet(table_location(spark, "backtest_summary", f"{tmp_path}/dated_labels.parquet"))
    assert [r["auc"] for r in summary.orderBy("month").collect()] == [None] * 4 + [1.0]
    turned = backtest([(i, who, day, 1 - y if day > start else y) for i, who, day, y in labels])
    assert [r["probability"] for r in turned] == pytest.approx([r["probability"] for r in got])
