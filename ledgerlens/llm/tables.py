"""Small helpers shared by the corpus operators: scratch tables, row keys, checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that may be sent whole to every executor.
BROADCAST_ROWS = 1_000_000
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialise(df: DataFrame, free_shuffles: bool = False, **options: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then survive the loss of executors without recomputing it. The
    folder is ``spark.checkpoint.dir``. Without one the job fails, since a local
    folder would hide each executor's rows from the others. With ``free_shuffles``
    the files that executors exchanged for it go as soon as it is stored. ``options``
    are those of the Parquet writer.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true" if free_shuffles else before)
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a document; rows equal in ID and text share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcasting when its counted rows allow it."""
    return F.broadcast(df) if df.count() <= max_rows else df
