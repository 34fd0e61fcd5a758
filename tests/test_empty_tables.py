"""Every job runs on tables that exist but hold no rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from ledgerlens.plans import profile_jobs as pj
from ledgerlens.plans import quality_jobs as qj
from ledgerlens.plans import store_jobs as tj
from ledgerlens.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    """Empty copies of every table (model weights kept, so scoring can load a model)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        if name == "model_weights":
            shutil.copy(os.path.join(small_dir, "model_weights.parquet"), folder)
            continue
        spark.createDataFrame([], schema).toPandas().to_parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_jobs_without_sql_on_empty_tables(spark, empty_dir):
    assert pj.approx_top_words(spark, empty_dir).count() == 0
    assert qj.approx_iqr_bounds(spark, empty_dir).count() == 1
    assert tj.nightly_refresh(spark, empty_dir).count() == 0
