"""Spending categories: planted ones are found again, and spending adds up, on small made-up ledgers."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from ledgerlens.operators import spending as sp
from ledgerlens.plans import customer_jobs
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_ledger

# Typical payment and spread (of its logarithm, base 10) of merchants of three kinds.
KINDS = {"club": (12, 0.05), "grocer": (30, 0.3), "landlord": (900, 0.1)}
ODD = [
    ("a", None, "Club 1"), ("a", 0.0, "club two"), ("a", float("nan"), "club two"), ("a", -5.0, None),
    ("a", -7.0, " 12 "), (None, -9.0, "club a"), ("b", 40.0, "grocer a"), ("c", 3.0, "refund"), ("a", -1e-9, "dust"),
]


def ledger(spark, rows):
    day = datetime(2024, 3, 1)
    return spark.createDataFrame([(i, f"T{i}", who, day, amount, None, text, day) for i, (who, amount, text) in enumerate(rows)], LEDGER_SCHEMA)


def planted():
    draw = random.Random(5)
    merchants = [(kind, f"{kind.upper()} {name} {i}") for kind in KINDS for i, name in enumerate(["a", "b", "c", "d"])]
    return [
        (draw.choice("abcde"), -round(KINDS[kind][0] * 10 ** draw.gauss(0, KINDS[kind][1]), 2), text)
        for kind, text in merchants for _ in range(60)
    ]


def test_planted_categories_are_found_whatever_the_partitions(spark):
    tx = ledger(spark, planted())
    merchants = sp.merchant_sizes(tx)
    found = sp.learn_categories(merchants, categories=3)
    members = merchants.select("merchant", sp.category_of(found).alias("category")).collect()
    assert {(r["merchant"].split()[0], r["category"]) for r in members} == {("club", 1), ("grocer", 2), ("landlord", 3)}
    assert sp.learn_categories(sp.merchant_sizes(tx.repartition(7)), categories=3) == found


def test_spending_adds_up_per_customer_and_category(spark):
    rows = planted() + ODD
    number = {"club": 1, "grocer": 2, "landlord": 3}
    members = spark.createDataFrame([(f"{kind} {x}", n) for kind, n in number.items() for x in "abcd"], "merchant string, category int")
    want = {who: defaultdict(float) for who, _, _ in rows if who}
    for who, amount, text in rows:
        if who and amount and amount < 0:
            kind = (text or "").split()[0].lower() if (text or "").strip() else ""
            want[who][number.get(kind, "other")] -= amount
    got = sp.spending_by_category(ledger(spark, rows), members, categories=3).collect()
    assert sorted(r["customer_id"] for r in got) == sorted(want)
    for r in got:
        for c in (1, 2, 3, "other"):
            assert r[f"spent_{c}"] == pytest.approx(want[r["customer_id"]][c])


def test_few_merchants_and_none(spark):
    assert sp.learn_categories(sp.merchant_sizes(ledger(spark, [("a", 5.0, "wages")]))) == []
    assert sp.merchant_categories(sp.merchant_sizes(ledger(spark, []))).count() == 0
    same = sp.merchant_sizes(ledger(spark, [("a", -5.0, "x"), ("a", -5.0, "y")]))
    assert len(sp.learn_categories(same)) == 1


def test_job_accounts_for_all_spending(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = customer_jobs.spending_categories(spark, folder)
        spent = sum(v for r in got.collect() for c, v in r.asDict().items() if c.startswith("spent_"))
        rows = read_ledger(spark, folder).where("customer_id is not null and amount < 0 and amount > -1e26").selectExpr("-sum(amount)").first()
        assert got.count() > 0 and spent == pytest.approx(rows[0])
        members = customer_jobs.merchant_categories(spark, folder).collect()
        assert len({r["merchant"] for r in members}) == len(members) and all(1 <= r["category"] <= 8 for r in members)
