"""Store updates are idempotent: running a job twice gives the same table."""

from __future__ import annotations

from ledgerlens.plans import store_jobs as tj

from .conftest import assert_same_rows, duck_for


def test_apply_late_transactions_twice(spark, small_dir):
    tj.apply_late_transactions(spark, small_dir).collect()
    assert_same_rows(tj.apply_late_transactions(spark, small_dir), duck_for(small_dir), tj.APPLY_LATE_TRANSACTIONS_SQL)


def test_upsert_twice(spark, small_dir):
    tj.upsert_feed_into_ledger(spark, small_dir).collect()
    assert_same_rows(tj.upsert_feed_into_ledger(spark, small_dir), duck_for(small_dir), tj.UPSERT_FEED_INTO_LEDGER_SQL)


def test_nightly_refresh_scores_affected_customers(spark, small_dir):
    first = sorted(tuple(r) for r in tj.nightly_refresh(spark, small_dir).collect())
    again = sorted(tuple(r) for r in tj.nightly_refresh(spark, small_dir).collect())
    assert first and first == again
    assert all(0.0 <= r[2] <= 1.0 for r in first if r[2] is not None)
