"""The streaming feature store stays right through compactions, replays and stops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from ledgerlens.operators import partials as pt
from ledgerlens.sources.store import replace_table, replaced_table
from ledgerlens.sources.tables import LEDGER_SCHEMA, read_ledger
from ledgerlens.streaming import feature_store as fs
from ledgerlens.streaming import jobs as st

from .conftest import as_multiset


def ledger_rows(spark, days, who="C1"):
    """Made-up transactions, one per given day (None: without a time)."""
    rows = [
        (i, f"T{i}", who, day and datetime(2024, 1, day), -1.25 * (i + 1), None, "RENT" if i else None, None)
        for i, day in enumerate(days)
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def as_rows(parts):
    return as_multiset(pt.partials_view(parts).collect())


def test_compaction_replay_and_stops_change_nothing(spark, tmp_path):
    store = str(tmp_path)
    batches = [ledger_rows(spark, [1, 1, 2]), ledger_rows(spark, [2, None]), ledger_rows(spark, [2, 3], "C2")]
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    for number, rows in enumerate(batches[:2]):
        fs.add_batch(rows, store, number)
    assert fs.waiting_batches(spark, store) == 2
    first = as_rows(pt.daily_partials(batches[0].unionByName(batches[1])))
    # A compaction stopped while it wrote its table: rows are there, but do not count yet.
    pt.daily_partials(batches[2]).write.parquet(f"{store}/days/0")
    assert as_rows(pt.merge_partials(fs.stored_partials(spark, store), fs.DAY)) == first
    assert as_rows(fs.compact(spark, store)) == first
    # A compaction stopped before it cleared its batches, and a replayed batch, look alike.
    fs.add_batch(batches[1], store, 1)
    assert as_rows(fs.stored_partials(spark, store)) == first
    assert as_rows(fs.compact(spark, store)) == first
    fs.add_batch(batches[2], store, 2)
    assert as_rows(fs.compact(spark, store)) == as_rows(fs.compact(spark, store)) == as_rows(pt.daily_partials(whole))
    assert fs.waiting_batches(spark, store) == 0


def test_runs_go_on_from_the_compacted_store(spark, small_dir, tmp_path):
    ledger = read_ledger(spark, small_dir)
    for turn in range(4):
        ledger.where(F.col("ingest_seq") % 4 == turn).write.parquet(f"{tmp_path}/bank_transactions-{turn}.parquet")
        features = st.incremental_features(spark, str(tmp_path), compact_after=2)
    want = pt.features_from_partials(pt.daily_partials(ledger))
    assert as_multiset(features.collect()) == as_multiset(want.collect())
    days = st.compact_feature_store(spark, str(tmp_path))
    assert as_multiset(days.collect()) == as_rows(pt.daily_partials(ledger))


def test_batches_are_counted_without_reading_them(spark, tmp_path):
    assert fs.waiting_batches(spark, str(tmp_path)) == 0
    for number in (2, 10):
        folder = tmp_path / "batches" / f"batch_id={number}"
        folder.mkdir(parents=True)
        # Made up for this test: no Parquet reader could open it.
        (folder / "part-0.parquet").write_text("not a table")
    assert fs.waiting_batches(spark, str(tmp_path)) == 11


def test_a_batch_without_rows_does_not_wait(spark, tmp_path):
    store = str(tmp_path)
    fs.add_batch(ledger_rows(spark, [1]), store, 0)
    fs.add_batch(ledger_rows(spark, [1], None), store, 1)
    assert fs.waiting_batches(spark, store) == 1
    assert fs.compact(spark, store).count() == 1
    assert fs.waiting_batches(spark, store) == 0


def test_an_empty_store_compacts_to_nothing(spark, tmp_path):
    assert fs.compact(spark, str(tmp_path)).count() == 0


def test_a_table_is_replaced_from_itself(spark, tmp_path):
    path = str(tmp_path / "kept")
    replace_table(spark.range(3), path, "a")
    for _ in range(3):
        old = replaced_table(spark, path)
        replace_table(old.select((F.col("id") + 1).alias("id")), path, "b")
    assert sorted(r.id for r in replaced_table(spark, path).collect()) == [3, 4, 5]
