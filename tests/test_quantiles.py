"""Exact quantiles, running totals and timelines: against brute force."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators import quantiles as qt
from ledgerlens.operators.ordering import timeline_positions


def _brute_force(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo = int(h // 1)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def _values(n, seed):
    rnd = random.Random(seed)
    # Many ties (two-decimal money) plus a few far outliers.
    vals = [round(rnd.gauss(0, 50), 2) for _ in range(n)] + [round(rnd.uniform(1e4, 1e6), 2) for _ in range(n // 50)]
    return vals


def test_exact_quantiles(spark):
    vals = _values(3000, 1)
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.75, "e": 0.999, "f": 1.0}
    row = qt.exact_quantiles(df, probs).first()
    for name, p in probs.items():
        assert row[name] == pytest.approx(_brute_force(vals, p), abs=1e-9)


def test_grouped_quantiles(spark):
    rnd = random.Random(3)
    rows = [(g, round(rnd.expovariate(0.1), 3)) for g in ("x", "y", None) for _ in range(800)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {f"q{k}": k / 10 for k in range(1, 10)}
    got = {r["g"]: r for r in qt.grouped_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("x", "y", None):
        vals = [v for gg, v in rows if gg == g]
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(_brute_force(vals, p), abs=1e-9)
        assert got[g]["n"] == len(vals)


def test_quantiles_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert qt.exact_quantiles(df, {"a": 0.5}).collect() == [(None,)]
    assert qt.grouped_quantiles(df.selectExpr("1 AS g", "v"), ["g"], "v", {"a": 0.5}).collect() == []


def test_running_totals(spark):
    rows = [(0.1, 1, 0), (0.1, 0, 1), (0.5, 1, 0), (0.9, 0, 1), (0.9, 0, 1), (0.3, 1, 0)]
    df = spark.createDataFrame(rows, "p double, pos int, neg int")
    got = {r["p"]: (r["pos"], r["neg"], r["pos_below"], r["neg_below"]) for r in qt.running_totals(df, "p", ["pos", "neg"]).collect()}
    assert got == {0.1: (1, 1, 0, 0), 0.3: (1, 0, 1, 1), 0.5: (1, 0, 2, 1), 0.9: (0, 2, 3, 1)}


def test_timeline_positions_brute_force(spark):
    import datetime as dt

    rnd = random.Random(5)
    rows = []
    for seq in range(1, 400):
        cust = rnd.choice(["A", "A", "A", "B", "C", None, "a"])
        ts = None if rnd.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((seq, cust, ts))
    df = spark.createDataFrame(rows, "ingest_seq long, customer_id string, txn_timestamp timestamp_ntz")
    got = {r["ingest_seq"]: (r["sort_pos"], r["customer_pos"]) for r in timeline_positions(df).collect()}

    def key(r):
        seq, cust, ts = r
        return (cust is None, cust or "", ts is None, ts or dt.datetime.min, seq)

    ordered = sorted(rows, key=key)
    per = {}
    for pos, r in enumerate(ordered, start=1):
        per[r[1]] = per.get(r[1], 0) + 1
        assert got[r[0]] == (pos, per[r[1]])


@pytest.mark.parametrize("width", [1, 3600, 86400 * 7])
def test_timeline_results_do_not_depend_on_bucket_width(spark, width):
    import datetime as dt

    from ledgerlens.operators.ordering import previous_values

    rnd = random.Random(9)
    rows = []
    for seq in range(1, 300):
        cust = rnd.choice(["A", "A", "B", None])
        ts = None if rnd.random() < 0.1 else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 86400 * 9))
        rows.append((seq, cust, ts, float(seq % 7)))
    df = spark.createDataFrame(rows, "ingest_seq long, customer_id string, txn_timestamp timestamp_ntz, amount double")
    base = sorted(tuple(r) for r in timeline_positions(df).collect())
    assert sorted(tuple(r) for r in timeline_positions(df, bucket_seconds=width).collect()) == base
    prev_base = sorted(tuple(r) for r in previous_values(df, ["amount"]).collect())
    prev = sorted(tuple(r) for r in previous_values(df, ["amount"], bucket_seconds=width).collect())
    assert prev == prev_base
