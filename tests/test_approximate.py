"""Approximate jobs stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.plans import monitoring_jobs as mj
from ledgerlens.plans import profile_jobs as pj
from ledgerlens.plans import quality_jobs as qj

from .conftest import duck_for


def _rank_ok(sorted_vals, value, p, slack):
    n = len(sorted_vals)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(sorted_vals) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_approx_iqr_bounds(spark, mid_dir):
    vals = sorted(
        r[0] for r in duck_for(mid_dir).execute(
            "SELECT amount FROM bank_transactions WHERE amount IS NOT NULL AND NOT isnan(amount)"
        ).fetchall()
    )
    row = qj.approx_iqr_bounds(spark, mid_dir).first()
    slack = math.ceil(0.001 * len(vals))
    assert _rank_ok(vals, row["q1"], 0.25, slack) and _rank_ok(vals, row["q3"], 0.75, slack)
    assert row["iqr"] == row["q3"] - row["q1"]
    assert row["lower"] == row["q1"] - 1.5 * row["iqr"] and row["upper"] == row["q3"] + 1.5 * row["iqr"]


def test_approx_top_words(spark, mid_dir):
    exact = {r["word"]: r["n"] for r in pj.word_counts(spark, mid_dir).collect()}
    total = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = pj.approx_top_words(spark, mid_dir).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["n"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= tenth - 0.002 * total


def test_approx_top_words_small_capacity_bound(spark, mid_dir):
    """With a tiny counter set the error stays below T / (capacity + 1)."""
    from ledgerlens.operators import profile as pr
    from ledgerlens.sources.tables import read_ledger

    tx = read_ledger(spark, mid_dir)
    exact = {r["word"]: r["n"] for r in pr.word_counts(tx).collect()}
    total = sum(exact.values())
    for r in pr.approx_top_words(tx, k=10, capacity=20).collect():
        assert 0 <= exact[r["word"]] - r["n"] <= total / 21


def test_latency_percentiles_approx(spark, mid_dir):
    con = duck_for(mid_dir)
    rows = con.execute(
        "SELECT time_bucket(INTERVAL 1 HOUR, requested_at) AS h, list(latency_ms ORDER BY latency_ms) "
        "FROM (SELECT DISTINCT ON (log_id) * FROM scoring_log) GROUP BY h"
    ).fetchall()
    by_hour = {h: v for h, v in rows}
    got = mj.latency_percentiles_approx(spark, mid_dir).collect()
    assert len(got) == len(by_hour)
    for r in got:
        vals = by_hour[r["window_start"]]
        assert r["requests"] == len(vals)
        slack = math.ceil(0.01 * len(vals))
        for p, c in ((0.5, "p50_latency_ms"), (0.95, "p95_latency_ms"), (0.99, "p99_latency_ms")):
            assert _rank_ok(vals, r[c], p, slack)


def test_approx_unique_customers(spark, mid_dir):
    exact = dict(
        duck_for(mid_dir).execute(
            "SELECT CAST(requested_at AS DATE), count(DISTINCT customer_id) FROM scoring_log "
            "WHERE status_code = 200 AND customer_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = mj.approx_unique_customers_scored(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["approx_customers"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_histogram_counts_add_up(spark, mid_dir):
    n = duck_for(mid_dir).execute(
        "SELECT count(*) FROM bank_transactions WHERE amount IS NOT NULL AND NOT isnan(amount)"
    ).fetchall()[0][0]
    hist = pj.amount_histogram(spark, mid_dir)
    assert hist.agg(F.sum("n")).first()[0] == n
