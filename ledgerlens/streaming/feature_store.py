"""The streaming feature store: partial sums per customer and day that merge into features.

Every micro-batch adds the partials of the rows it read, under its number.
Compaction merges all of them into one table with one row per customer and day,
which records the last batch it holds.  Batches up to that one no longer count,
so a batch that is replayed after compaction, or that a stopped compaction left
behind, adds nothing.  The store and the checkpoint of its stream belong together.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import partials as pt
from ledgerlens.sources.store import latest_generation, overwrite_partitions, replace_table, replaced_table
from ledgerlens.sources.tables import LEDGER_SCHEMA
from ledgerlens.streaming.sources import read_if_exists

DAY = ["customer_id", "txn_date"]


def add_batch(rows: DataFrame, store: str, batch_id: int) -> None:
    """Store the partials of a micro-batch of ledger rows; a replay replaces them."""
    parts = pt.daily_partials(rows).withColumn("batch_id", F.lit(batch_id).cast("long"))
    overwrite_partitions(parts, f"{store}/batches", ["batch_id"])


def _no_batches(spark: SparkSession) -> DataFrame:
    nothing = spark.createDataFrame([], LEDGER_SCHEMA)
    return pt.daily_partials(nothing).withColumn("batch_id", F.lit(0).cast("long"))


def _last_merged(spark: SparkSession, store: str) -> int:
    latest = latest_generation(spark, f"{store}/days")
    return int(latest["note"]) if latest else -1


def _new_batches(spark: SparkSession, store: str) -> DataFrame:
    stored = read_if_exists(spark, f"{store}/batches", _no_batches(spark).schema)
    return stored.where(F.col("batch_id") > _last_merged(spark, store))


def stored_partials(spark: SparkSession, store: str) -> DataFrame:
    """Partials of every row read so far; a customer's day may have several rows."""
    new = _new_batches(spark, store).drop("batch_id")
    if _last_merged(spark, store) < 0:
        return new
    return replaced_table(spark, f"{store}/days").unionByName(new)


def _last_batch(spark: SparkSession, store: str) -> int:
    """The last stored batch, or -1; the names of its folders tell, so no rows are read."""
    try:
        files = spark.read.format("binaryFile").load(f"{store}/batches")
    except AnalysisException:
        return -1
    number = F.regexp_extract("path", "/batch_id=([0-9]+)/[^/]+$", 1).try_cast("long")
    last = files.agg(F.max(number)).first()[0]
    return -1 if last is None else last


def waiting_batches(spark: SparkSession, store: str) -> int:
    """How many batches the next compaction would merge."""
    return max(0, _last_batch(spark, store) - _last_merged(spark, store))


def compact(spark: SparkSession, store: str) -> DataFrame:
    """Merge all batches into the daily table; return it, one row per customer and day.

    The new table counts once it is complete.  Only then are the merged batches cleared
    away, so do not let a stream write to the store meanwhile.  Without new batches,
    nothing is written.
    """
    last = _last_batch(spark, store)
    if last > _last_merged(spark, store):
        days = pt.merge_partials(stored_partials(spark, store), DAY)
        replace_table(days, f"{store}/days", str(last))
        emptied = _no_batches(spark).write.mode("overwrite").option("partitionOverwriteMode", "static")
        emptied.partitionBy("batch_id").parquet(f"{store}/batches")
    if _last_merged(spark, store) < 0:
        return _no_batches(spark).drop("batch_id")
    return replaced_table(spark, f"{store}/days")
