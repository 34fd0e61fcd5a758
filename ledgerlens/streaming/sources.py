"""Streaming readers and time helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SCHEMAS



def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` arriving in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` are picked up as
    they appear; each micro-batch takes at most ``files_per_batch`` new
    files when given.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table_glob(name)}")


def table_glob(name: str) -> str:
    """Name pattern of the files, or folders of part files, that make up table ``name``."""
    return f"{name}{{,-*}}.parquet"


def read_table_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of every file of table ``name`` in ``folder`` (as streamed)."""
    return read_if_exists(spark, f"{folder}/{table_glob(name)}", SCHEMAS[name])


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_to_instant(c: Column) -> Column:
    """A wall-clock timestamp as an instant read in UTC, whatever the session zone.

    Watermarks need zoned timestamps; converting through microseconds keeps
    window boundaries on the wall-clock hours of the data.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_to_ntz(c: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame when nothing was written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)
