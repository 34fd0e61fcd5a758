"""The sample ledger and its recorded training set, plus an edge-case ledger.

The sample (ten transactions of five customers and their labels) and its
recorded fifteen-column output pin the feature definitions; the edge ledger
separates implementations that the sample cannot: nulls, repeated IDs,
zero amounts, out-of-order times, keyword look-alikes and doubled labels.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as fe
from ledgerlens.operators import profile as pr
from ledgerlens.operators import quality as q
from ledgerlens.sources.tables import LABELS_SCHEMA, LEDGER_SCHEMA

T = dt.datetime


def ledger(spark, rows):
    full = [(seq, tid, cid, ts, amt, typ, desc, T(2025, 3, 10)) for seq, tid, cid, ts, amt, typ, desc in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


SAMPLE = [
    (1, "T00001", "CUST_0001", T(2025, 2, 1, 10, 5), 2500.00, "credit", "ACME LTD PAYROLL FEB"),
    (2, "T00002", "CUST_0001", T(2025, 2, 2, 12, 15), -45.99, "debit", "TESCO 1234 LONDON"),
    (3, "T00003", "CUST_0001", T(2025, 2, 4, 8, 5), -19.99, "debit", "NETFLIX.COM"),
    (4, "T00004", "CUST_0002", T(2025, 2, 1, 9, 0), 1800.00, "credit", "ACME LTD PAYROLL FEB"),
    (5, "T00005", "CUST_0002", T(2025, 2, 3, 18, 5), -650.00, "debit", "RENT FEB"),
    (6, "T00006", "CUST_0003", T(2025, 2, 2, 13, 0), 1200.00, "credit", "UPWORK PAYOUT"),
    (7, "T00007", "CUST_0003", T(2025, 2, 3, 8, 30), -300.00, "debit", "AIRBNB HOST FEE"),
    (8, "T00008", "CUST_0004", T(2025, 2, 1, 11, 45), 900.00, "credit", "ACME LTD PAYROLL FEB"),
    (9, "T00009", "CUST_0004", T(2025, 2, 2, 20, 30), -400.00, "debit", "RENT FEB"),
    (10, "T00010", "CUST_0005", T(2025, 2, 1, 6, 30), 6500.00, "credit", "BONUS PAYMENT"),
]
SAMPLE_LABELS = [("CUST_0001", 0), ("CUST_0002", 1), ("CUST_0003", 0), ("CUST_0004", 1), ("CUST_0005", 0)]

# customer, count, debit, credit, mean, text, flags (rent netflix tesco payroll bonus),
# mean absolute, salary_stability, net_cashflow, label
SAMPLE_EXPECTED = [
    ("CUST_0001", 3, -65.98, 2500.0, 811.34, "acme ltd payroll feb tesco london netflix com",
     (0, 1, 1, 1, 0), 855.326667, 1, 2565.98, 0),
    ("CUST_0002", 2, -650.0, 1800.0, 575.0, "acme ltd payroll feb rent feb", (1, 0, 0, 1, 0), 1225.0, 1, 2450.0, 1),
    ("CUST_0003", 2, -300.0, 1200.0, 450.0, "upwork payout airbnb host fee", (0, 0, 0, 0, 0), 750.0, 0, 1500.0, 0),
    ("CUST_0004", 2, -400.0, 900.0, 250.0, "acme ltd payroll feb rent feb", (1, 0, 0, 1, 0), 650.0, 1, 1300.0, 1),
    ("CUST_0005", 1, 0.0, 6500.0, 6500.0, "bonus payment", (0, 0, 0, 0, 1), 6500.0, 0, 6500.0, 0),
]

# Made-up rows chosen to exercise every edge the features and checks handle.
EDGE = [
    (1, "X01", "A", T(2025, 3, 1, 9, 0, 0), -10.00, "debit", "TESCO 001"),
    (2, "X02", "A", T(2025, 3, 1, 9, 0, 30), -10.00, "debit", "tesco #002"),
    (3, "X03", "A", T(2025, 3, 1, 9, 1, 0), -10.00, "debit", "TESCO 003"),
    (4, "X04", "A", T(2025, 3, 1, 9, 1, 30, 1), -10.00, "debit", "TESCO 004"),
    (5, "X05", "B", T(2025, 3, 1, 9, 1, 40), -10.00, "debit", "TESCO 005"),
    (6, "X06", "B", T(2025, 3, 1, 9, 1, 45), 0.00, "debit", "CURRENT PARENT RENTAL"),
    (7, "X07", "B", T(2025, 3, 1, 9, 1, 50), -10.00, "debit", "TESCO 005"),
    (8, "X08", "C", T(2025, 3, 5), 3000.00, "debit", "PAYROLL_MAR2025"),
    (9, "X08", "C", T(2025, 3, 2), -700.00, "debit", "RENT4U"),
    (10, "X08", "C", T(2025, 3, 3), None, "debit", None),
    (11, None, "C", T(2025, 3, 4), -4.50, "debit", "Café Nero"),
    (12, "X12", None, T(2025, 3, 4), 50.00, "credit", "BONUS"),
    (13, "X13", None, T(2025, 3, 4, 0, 0, 10), 50.00, "credit", "BONUS"),
    (14, "X14", "D", None, None, "credit", "12345"),
]
EDGE_LABELS = [("A", 0), ("B", 1), ("B", 0), ("D", 1), ("Z", 1)]

EDGE_EXPECTED = [
    ("A", 4, -40.0, 0.0, -10.0, "tesco tesco tesco tesco", (0, 0, 1, 0, 0), 10.0, 0, 40.0, 0),
    ("B", 3, -20.0, 0.0, -6.666667, "tesco current parent rental tesco", (0, 0, 1, 0, 0), 6.666667, 0, 20.0, 0),
    ("B", 3, -20.0, 0.0, -6.666667, "tesco current parent rental tesco", (0, 0, 1, 0, 0), 6.666667, 0, 20.0, 1),
    ("C", 3, -704.5, 3000.0, 765.166667, "payroll mar rent u  caf nero", (1, 0, 0, 1, 0), 1234.833333, 1, 3704.5, None),
    ("D", 1, 0.0, 0.0, None, "", (0, 0, 0, 0, 0), None, 0, 0.0, 1),
]


def _flatten(rows):
    out = []
    for r in rows:
        cid, n, d, c, m, text, flags, atv, sal, net, y = r
        out.append((cid, n, d, c, m, text, *flags, atv, sal, net, y))
    return out


def _rounded(rows):
    return sorted(
        tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows
    )


@pytest.mark.parametrize(
    "rows,labels,expected",
    [(SAMPLE, SAMPLE_LABELS, SAMPLE_EXPECTED), (EDGE, EDGE_LABELS, EDGE_EXPECTED)],
    ids=["sample", "edge"],
)
def test_training_set(spark, rows, labels, expected):
    ts = fe.training_set(ledger(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA))
    assert ts.columns == fe.EXTENDED_COLUMNS + ["defaulted_within_90d"]
    assert _rounded(ts.collect()) == _rounded(_flatten(expected))


def test_edge_quality_checks(spark):
    tx = ledger(spark, EDGE)
    nulls = {r["column_name"]: r["null_count"] for r in q.null_counts(tx).collect()}
    assert nulls == {
        "ingest_seq": 0, "transaction_id": 1, "customer_id": 2, "txn_timestamp": 1, "amount": 2,
        "txn_type": 0, "description": 1, "ingested_at": 0, "clean_desc": 0,
    }
    assert q.duplicate_id_count(tx).first()["duplicate_rows"] == 2
    b = q.iqr_bounds(tx).first()
    assert (b["q1"], b["q3"], b["lower"], b["upper"]) == (-10.0, 12.5, -43.75, 46.25)
    assert sorted(r["ingest_seq"] for r in q.amount_outliers(tx).collect()) == [8, 9, 12, 13]
    near = q.near_duplicates(tx).collect()
    assert sorted((r["ingest_seq"], r["time_diff"]) for r in near) == [(2, 30.0), (3, 30.0)]


def test_sample_time_since_previous(spark):
    got = {r["ingest_seq"]: r["time_diff"] for r in q.time_since_previous(ledger(spark, SAMPLE)).collect()}
    assert [got[i] for i in range(1, 11)] == [None, 94200.0, 157800.0, None, 205500.0, None, 70200.0, None, 117900.0, None]


def test_sample_histogram_counts_and_top_words(spark):
    tx = ledger(spark, SAMPLE)
    hist = pr.amount_histogram(tx).orderBy("bin").collect()
    assert len(hist) == 20 and hist[0]["lower"] == -650.0
    assert hist[1]["lower"] - hist[0]["lower"] == pytest.approx(357.5)
    counts = {r["bin"]: r["n"] for r in hist}
    assert {b: n for b, n in counts.items() if n} == {0: 3, 1: 2, 4: 1, 5: 1, 6: 1, 8: 1, 19: 1}
    top = [(r["word"], r["n"]) for r in pr.top_words(tx).orderBy("rank").collect()]
    assert top == [("feb", 5), ("acme", 3), ("ltd", 3), ("payroll", 3), ("rent", 2),
                   ("tesco", 1), ("london", 1), ("netflix", 1), ("com", 1), ("upwork", 1)]
    per_customer = sorted(r["n"] for r in fe.transactions_per_customer(tx).collect())
    assert per_customer == [1, 2, 2, 2, 3]


def test_edge_timeline_positions(spark):
    tx = ledger(spark, EDGE)
    rows = {r["ingest_seq"]: (r["sort_pos"], r["customer_pos"]) for r in q.customer_timeline(tx).collect()}
    # A 1-4, B 5-7, C by time: 9 (Mar 2), 10 (Mar 3), 11 (Mar 4), 8 (Mar 5); D 14; null group 12, 13 last.
    assert rows == {
        1: (1, 1), 2: (2, 2), 3: (3, 3), 4: (4, 4), 5: (5, 1), 6: (6, 2), 7: (7, 3),
        9: (8, 1), 10: (9, 2), 11: (10, 3), 8: (11, 4), 14: (12, 1), 12: (13, 1), 13: (14, 2),
    }


def test_empty_ledger(spark):
    tx = spark.createDataFrame([], LEDGER_SCHEMA)
    assert fe.features_without_text(tx).count() == 0
    b = q.iqr_bounds(tx).first()
    assert b["q1"] is None and b["upper"] is None
    hist = pr.amount_histogram(tx).collect()
    assert len(hist) == 20 and sum(r["n"] for r in hist) == 0
    assert q.near_duplicates(tx).count() == 0
    assert q.customer_timeline(tx).count() == 0


def test_keyword_lookalikes(spark):
    rows = [
        (1, "K1", "P", T(2025, 1, 1), -1.0, "debit", "RENTAL CAR"),
        (2, "K2", "P", T(2025, 1, 2), -1.0, "debit", "PARENT TEACHER"),
        (3, "K3", "Q", T(2025, 1, 3), -1.0, "debit", "RENT4U LETTINGS"),
        (4, "K4", "Q", T(2025, 1, 4), -1.0, "debit", "PAYROLL_DEC"),
        (5, "K5", "R", T(2025, 1, 5), -1.0, "debit", "NETFLIX*SUBSCRIPTION"),
        (6, "K6", "R", T(2025, 1, 6), -1.0, "debit", "TESCO-EXTRA BONUSPAY"),
    ]
    feats = {r["customer_id"]: r for r in fe.features_without_text(ledger(spark, rows)).collect()}
    assert (feats["P"]["kw_rent"], feats["Q"]["kw_rent"], feats["Q"]["kw_payroll"]) == (0, 1, 1)
    assert (feats["R"]["kw_netflix"], feats["R"]["kw_tesco"], feats["R"]["kw_bonus"]) == (1, 1, 0)


def test_clean_text_rules(spark):
    df = spark.createDataFrame(
        [("İSTANBUL CAFÉ",), ("  N/A  ",), (None,), ("a\tb\n12c",), ("Łódź ŚWIAT",), ("ΑΘΗΝΑ shop",)], "d string"
    )
    from ledgerlens.functions.text import clean_text

    got = [r[0] for r in df.select(clean_text(F.col("d"))).collect()]
    assert got == ["i stanbul caf", "n a", "", "a b c", "d wiat", "shop"]
    twice = df.select(clean_text(clean_text(F.col("d")))).collect()
    assert [r[0] for r in twice] == got


def test_top_words_ties_resolved_by_position(spark, monkeypatch):
    from ledgerlens.operators import profile as profile_module

    rows = [
        (1, "W1", "P", T(2025, 1, 1), -1.0, "debit", "zeta yak xray wolf vole"),
        (2, "W2", "P", T(2025, 1, 2), -1.0, "debit", "vole wolf xray yak zeta"),
        (3, "W3", "P", T(2025, 1, 3), -1.0, "debit", "alpha"),
    ]
    tx = ledger(spark, rows)
    expected = [("zeta", 2), ("yak", 2), ("xray", 2)]
    got = [(r["word"], r["n"]) for r in pr.top_words(tx, k=3).orderBy("rank").collect()]
    assert got == expected
    monkeypatch.setattr(profile_module, "TIE_SLACK", 1)
    got = [(r["word"], r["n"]) for r in pr.top_words(tx, k=3).orderBy("rank").collect()]
    assert got == expected
