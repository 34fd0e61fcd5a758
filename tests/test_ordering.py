"""Previous values and what is built on them, for busy customers and the many others."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.operators import quality as q
from ledgerlens.operators.ordering import busy_keys, previous_values

START = dt.datetime(2024, 1, 1)


def _ledger(spark):
    """One busy customer, 1200 with one to three rows, and rows without customer or time."""
    rnd = random.Random(3)
    customers = ["busy"] * 400 + [None] * 30 + [f"c{i}" for i in range(1200) for _ in range(rnd.randint(1, 3))]
    rnd.shuffle(customers)
    rows = []
    for seq, customer in enumerate(customers):
        ts = None if rnd.random() < 0.1 else START + dt.timedelta(seconds=rnd.randint(0, 86400))
        rows.append((seq, customer, ts, rnd.choice([None, 1.0, 2.0])))
    return rows, spark.createDataFrame(rows, "ingest_seq long, customer_id string, txn_timestamp timestamp_ntz, amount double")


def test_previous_values_of_busy_and_other_customers(spark):
    rows, df = _ledger(spark)
    want, last = {}, {}
    for seq, customer, ts, amount in sorted(rows, key=lambda r: (r[2] is None, r[2] or START, r[0])):
        want[seq] = last.get(customer)
        last[customer] = amount
    got = previous_values(df, ["amount"]).collect()
    assert len(got) == len(rows)
    assert {r["ingest_seq"]: r["prev_amount"] for r in got} == want


def test_only_busy_customers_are_cut_into_buckets(spark):
    _, df = _ledger(spark)
    assert "busy" in busy_keys(df, "customer_id")
    assert len(busy_keys(df, "customer_id")) < 500
    plan = previous_values(df, ["amount"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(customer_id") == 1


def test_no_keys_are_busy_without_rows(spark):
    _, df = _ledger(spark)
    assert busy_keys(df.where("customer_id is null"), "customer_id") == []
    assert previous_values(df.limit(0), ["amount"]).collect() == []


def test_quarantine_of_repeated_and_missing_ids(spark):
    rows = [
        (1, "t1", "a", START, 5.0, "x"),
        (2, "t1", "a", START + dt.timedelta(seconds=30), 5.0, "X!"),
        (3, "t1", None, None, 5.0, None),
        (4, None, "a", START + dt.timedelta(seconds=61), 5.0, "x"),
        (5, None, "b", START, float("inf"), "x"),
        (6, "t2", "b", None, float("nan"), "x"),
    ]
    tx = spark.createDataFrame(
        rows, "ingest_seq long, transaction_id string, customer_id string, txn_timestamp timestamp_ntz, amount double, description string"
    )
    got = {r["ingest_seq"]: r["reasons"] for r in q.quarantine_suspect_rows(tx).collect()}
    assert got == {
        2: ["near_duplicate", "repeated_id"],
        3: ["null_key", "repeated_id"],
        4: ["null_key"],
        5: ["null_amount", "null_key", "outlier"],
        6: ["null_amount"],
    }
