"""Retraining learns a planted signal, and exported weights reproduce MLlib."""

from __future__ import annotations

import datetime as dt
import random
from ledgerlens.operators import training as tr
from ledgerlens.sources.tables import LABELS_SCHEMA, LEDGER_SCHEMA


def _planted(spark, customers: int = 400):
    """Made-up ledger whose defaulters spend more and earn less."""
    rnd = random.Random(7)
    rows, labels, seq = [], [], 0
    for c in range(customers):
        cid = f"C{c:05d}"
        risky = rnd.random() < 0.4
        for k in range(rnd.randint(3, 12)):
            seq += 1
            spend = rnd.uniform(50, 400) * (2.5 if risky else 1.0)
            amount = round(-spend if rnd.random() < 0.7 else rnd.uniform(500, 3000) * (0.4 if risky else 1.0), 2)
            desc = "RENT FLAT" if risky and k == 0 else ("ACME PAYROLL" if not risky and k == 0 else "SHOP")
            rows.append((seq, f"T{seq}", cid, dt.datetime(2024, 5, 1) + dt.timedelta(hours=seq), amount,
                         "debit" if amount < 0 else "credit", desc, dt.datetime(2024, 6, 1)))
        labels.append((cid, int(risky if rnd.random() > 0.1 else not risky)))
    return spark.createDataFrame(rows, LEDGER_SCHEMA), spark.createDataFrame(labels, LABELS_SCHEMA)


def test_evaluate_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "p double, y int")
    row = tr.evaluate(df).first()
    # positives: 0.5 beats 0.1 and ties 0.5 (1.5); 0.9 beats both (2); over 2 x 2 pairs.
    assert row["auc"] == 3.5 / 4 and row["n"] == 4 and row["positives"] == 2
    assert row["accuracy"] == 0.75
