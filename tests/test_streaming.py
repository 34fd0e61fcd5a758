"""Streaming jobs equal their batch counterparts across batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from ledgerlens.plans import customer_jobs as cj
from ledgerlens.plans import monitoring_jobs as mj
from ledgerlens.streaming import jobs as st

from .conftest import assert_same_rows, duck_for


def _split_table(src_dir: str, name: str, parts: int, order: str) -> tuple[str, list[str]]:
    """Copy a table into a fresh folder as ``parts`` files; return the pending ones."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    pending = []
    for i in range(parts):
        path = os.path.join(folder, f".{name}-{i}.pending")
        pq.write_table(table.slice(i * size, size), path)
        pending.append(path)
    for other in ("model_weights",):
        shutil.copy(os.path.join(src_dir, f"{other}.parquet"), folder)
    return folder, pending


def _arrive(path: str, name: str, i: int) -> None:
    os.rename(path, os.path.join(os.path.dirname(path), f"{name}-{i}.parquet"))


def test_incremental_features_equal_batch_after_restarts(spark, small_dir):
    folder, pending = _split_table(small_dir, "bank_transactions", 3, "ingest_seq")
    _arrive(pending[0], "bank_transactions", 0)
    first = st.incremental_features(spark, folder).count()
    for i in (1, 2):
        _arrive(pending[i], "bank_transactions", i)
    st.incremental_features(spark, folder).collect()
    again = st.incremental_features(spark, folder)
    assert first > 0
    assert_same_rows(again, duck_for(small_dir), cj.CUSTOMER_FEATURES_NO_TEXT_SQL)


def test_metrics_stream_emits_each_hour_once(spark, small_dir):
    folder, pending = _split_table(small_dir, "scoring_log", 3, "log_id")
    for i, p in enumerate(pending):
        _arrive(p, "scoring_log", i)
        result = st.scoring_metrics_stream(spark, folder)
    starts = [r["window_start"] for r in result.collect()]
    assert len(starts) == len(set(starts))
    assert_same_rows(result, duck_for(small_dir), mj.SCORING_METRICS_STREAM_SQL)


def test_streams_on_a_folder_with_no_arrivals_yet(spark, small_dir):
    folder, pending = _split_table(small_dir, "scoring_requests", 1, "request_id")
    assert st.score_request_stream(spark, folder).count() == 0
    assert st.incremental_features(spark, folder).count() == 0
    assert st.scoring_metrics_stream(spark, folder).count() == 0


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    from ledgerlens.sources.tables import read_ledger
    from ledgerlens.streaming.jobs import incremental_features

    from ledgerlens.plans.customer_jobs import build_customer_features

    read_ledger(spark, small_dir).repartition(4).write.parquet(str(tmp_path / "bank_transactions.parquet"))
    streamed = incremental_features(spark, str(tmp_path))
    batch = build_customer_features(spark, small_dir).select(*streamed.columns)
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0
