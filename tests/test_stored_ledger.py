"""The stored ledger over several runs, in which files arrive late, again and in any order.

All transactions are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlens.plans import store_jobs as tj
from ledgerlens.sources.feed import FEED_HEADER

LEDGER = (
    "ingest_seq long, transaction_id string, customer_id string, txn_timestamp timestamp_ntz, amount double, "
    "txn_type string, description string, ingested_at timestamp_ntz"
)
ROWS = [(1, "T1", "C1", 1, -10.0), (2, "T2", "C2", 2, 20.0), (3, None, "C1", 2, 5.0)]


@pytest.fixture
def tables(spark, tmp_path):
    """Functions that replace the ledger and the feed of a fresh folder."""

    def ledger(rows):
        full = [(seq, tid, who, datetime(2024, 1, day), amount, "card", "x", None) for seq, tid, who, day, amount in rows]
        spark.createDataFrame(full, LEDGER).write.mode("overwrite").parquet(str(tmp_path / "bank_transactions.parquet"))

    def feed(**files):
        lines = [
            (f"feed_{name[1:]}.csv", i, line)
            for name, rows in files.items()
            for i, line in enumerate([FEED_HEADER, *rows], start=1)
        ]
        spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("overwrite").parquet(
            str(tmp_path / "txn_feed_lines.parquet")
        )

    ledger(ROWS)
    return str(tmp_path), ledger, feed


def line(tid, who, day, amount):
    return f"{tid},{who},2024-01-{day:02d} 00:00:00,{amount},card,x"


def stored(df):
    return sorted(
        (r["source"], r["transaction_id"] or "", r["customer_id"], r["txn_timestamp"].day, r["amount"]) for r in df.collect()
    )


UNTOUCHED = [("ledger", "", "C1", 2, 5.0), ("ledger", "T2", "C2", 2, 20.0)]


def test_a_corrected_date_moves_the_transaction(spark, tables):
    folder, _, feed = tables
    feed(f20240105=[])
    assert stored(tj.upsert_feed_into_ledger(spark, folder)) == [UNTOUCHED[0], ("ledger", "T1", "C1", 1, -10.0), UNTOUCHED[1]]
    feed(f20240110=[line("T1", "C1", 9, -10)])
    for _ in range(2):
        assert stored(tj.upsert_feed_into_ledger(spark, folder)) == [("feed", "T1", "C1", 9, -10.0), *UNTOUCHED]
    # The file comes again without the transaction, so the ledger's own row counts again.
    feed(f20240110=[])
    assert stored(tj.upsert_feed_into_ledger(spark, folder)) == [UNTOUCHED[0], ("ledger", "T1", "C1", 1, -10.0), UNTOUCHED[1]]


def test_an_older_file_does_not_replace_newer_rows(spark, tables):
    folder, _, feed = tables
    feed(f20240110=[line("T1", "C1", 9, -12), line("", "C3", 9, 1)])
    tj.upsert_feed_into_ledger(spark, folder)
    feed(f20240105=[line("T1", "C1", 3, -11), line("", "C3", 9, 1)])
    for _ in range(2):
        assert stored(tj.upsert_feed_into_ledger(spark, folder)) == [
            ("feed", "", "C3", 9, 1.0), ("feed", "", "C3", 9, 1.0), ("feed", "T1", "C1", 9, -12.0), *UNTOUCHED,
        ]


def test_the_ledger_may_grow_between_runs(spark, tables):
    folder, ledger, feed = tables
    feed(f20240110=[line("T1", "C1", 9, -12)])
    tj.upsert_feed_into_ledger(spark, folder)
    ledger([*ROWS, (4, "T4", "C4", 2, 7.0), (5, "T1", "C1", 1, -10.0)])
    assert stored(tj.upsert_feed_into_ledger(spark, folder)) == [
        ("feed", "T1", "C1", 9, -12.0), *UNTOUCHED, ("ledger", "T4", "C4", 2, 7.0),
    ]


def test_nightly_refresh_takes_every_new_file(spark, tables, small_dir, tmp_path):
    folder, _, feed = tables
    spark.read.parquet(f"{small_dir}/model_weights.parquet").write.parquet(str(tmp_path / "model_weights.parquet"))

    def scored():
        return sorted(r["customer_id"] for r in tj.nightly_refresh(spark, folder).collect())

    old = {"f20240103": [line("T3", "C3", 3, 1)]}
    feed(**old)
    assert scored() == ["C3"]
    # Two files in one night; one of them gives a transaction of C2 to C5.
    feed(**old, f20240104=[line("T4", "C4", 3, 1)], f20240105=[line("T2", "C5", 3, 1), line("T6", "C2", 3, 1)])
    assert scored() == ["C2", "C4", "C5"]
    assert scored() == ["C2", "C4", "C5"]
    # A corrected file keeps its name and no longer names C4.
    feed(**old, f20240104=[line("T7", "C7", 3, 1)], f20240105=[line("T2", "C5", 3, 1), line("T6", "C2", 3, 1)])
    assert scored() == ["C7"]  # C4 has no transactions left
    feed(**old, f20240104=[line("T7", "C2", 3, 1)], f20240105=[line("T2", "C5", 3, 1), line("T6", "C2", 3, 1)])
    assert scored() == ["C2"]


def test_a_corrected_file_replaces_its_late_rows(spark, tables):
    folder, _, feed = tables

    def totals():
        return {r["customer_id"]: r["total_credit"] for r in tj.apply_late_transactions(spark, folder).collect()}

    feed(f20240110=[line("T8", "C1", 4, 1), line("T9", "C1", 5, 10)], f20240111=[line("T10", "C2", 5, 3)])
    assert totals() == {"C1": 16.0, "C2": 23.0}
    feed(f20240110=[line("T8", "C1", 4, 1)], f20240111=[line("T10", "C2", 5, 3)])
    assert totals() == {"C1": 6.0, "C2": 23.0}
    # The corrected file has no late rows left; those of another file for the same customer count on.
    feed(f20240110=[line("T8", "C1", 9, 1)], f20240111=[line("T10", "C1", 5, 3)])
    assert totals() == {"C1": 8.0}
