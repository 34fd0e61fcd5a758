"""Headed CSV input and an export that round-trips exactly.

Options chosen so that a read-back gives the same rows: double quotes
around values holding a comma, quote or line break, quotes doubled inside,
null written as an empty field and the empty string as ``""`` (so the two
stay distinct), leading and trailing spaces kept, and doubles written in a
form that parses back to the same value.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.feed import NULL_TOKENS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_sorted_csv(df: DataFrame, path: str, order_by: list[str]) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV in ``order_by`` order; read back.

    The sort is a range-partitioned ``orderBy``: part files hold consecutive
    key ranges in file-name order, so concatenating them gives sorted rows
    without funnelling the export through one task.
    """
    writer = df.orderBy(*order_by).write.mode("overwrite").options(**CSV_OPTIONS)
    writer.csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a CSV folder written by :func:`write_sorted_csv`."""
    # Spark turns every text equal to nullValue into null, quoted or not. Empty fields therefore
    # stand for a token that no file written before can hold, so that ``""`` stays an empty text.
    missing = f"null-{uuid.uuid4().hex}"
    return spark.read.options(**READ_OPTIONS, nullValue=missing).schema(schema).csv(path)


_TEXT_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    # Files whose header differs from the first one's fail instead of mixing up columns.
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _read_text_columns(spark, path: str, columns: list[str], line_breaks: bool, *extra: Column):
    """Headed CSV as text columns selected by name, missing-value tokens as null, plus ``extra``.

    Without ``line_breaks`` inside fields, large files are split over many tasks;
    otherwise each file is one task.
    """
    raw = spark.read.options(**_TEXT_READ_OPTIONS, multiLine=line_breaks).csv(path)
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    text = [F.when(F.col(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in columns]
    return raw.select(*text, *extra)


# Rows that one task reads keep their order in the low bits of monotonically_increasing_id.
_ROWS_OF_TASK = 1 << 33


def _block_bytes(spark) -> int:
    """A size that no two starts of file splits are closer than."""
    sizes = (spark.conf.get(f"spark.sql.files.{name}").lower() for name in ("maxPartitionBytes", "openCostInBytes"))
    return max(1, min(int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(s)) for s in sizes))


def _first_blocks(spark, path: str, block: int) -> DataFrame:
    """For each file, in the order of names, how many blocks lie in the files before it."""
    # The driver lists these files to plan the scan anyway.
    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path", "length").collect()
    names, before, blocks = [], [], 0
    for name, length in sorted(files):
        names.append(name)
        before.append(blocks)
        blocks += length // block + 1
    # As an Arrow table its size is known, so that Spark can choose to broadcast it.
    columns = {"file_path": pa.array(names, pa.string()), "first_block": pa.array(before, pa.int64())}
    return spark.createDataFrame(pa.table(columns))


def read_transactions_csv(spark, path: str, lenient: bool = False, line_breaks: bool = True):
    """Transactions from headed CSV files, typed like the ledger table.

    Columns are taken by name; missing-value tokens become null; NaN amounts
    become null.  ``ingest_seq`` follows the file names, then the place in the file, so
    a file may be cut into several with names in order.  A value that does not parse
    fails the read, or, with ``lenient``, becomes null.  Set ``line_breaks`` to False when
    no field holds one, so that large files are split.
    """
    cols = ["transaction_id", "customer_id", "txn_timestamp", "amount", "txn_type", "description"]
    block = _block_bytes(spark)
    place = [
        F.col("_metadata.file_path").alias("file_path"),
        F.floor(F.col("_metadata.file_block_start") / block).alias("block"),
        (F.monotonically_increasing_id() % _ROWS_OF_TASK).alias("row"),
    ]
    text = _read_text_columns(spark, path, cols, line_breaks, *place).join(_first_blocks(spark, path, block), "file_path")
    cast = (lambda c, t: c.try_cast(t)) if lenient else (lambda c, t: c.cast(t))
    amount = cast(F.col("amount"), "double")
    return text.select(
        ((F.col("first_block") + F.col("block")) * _ROWS_OF_TASK + F.col("row")).alias("ingest_seq"),
        "transaction_id",
        "customer_id",
        cast(F.col("txn_timestamp"), "timestamp_ntz").alias("txn_timestamp"),
        F.when(F.isnan(amount), F.lit(None).cast("double")).otherwise(amount).alias("amount"),
        "txn_type",
        "description",
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )


def read_labels_csv(spark, path: str, line_breaks: bool = True):
    """Default labels from headed CSV files."""
    text = _read_text_columns(spark, path, ["customer_id", "defaulted_within_90d"], line_breaks)
    return text.select("customer_id", F.col("defaulted_within_90d").cast("int").alias("defaulted_within_90d"))


def read_request_lines(spark, path: str):
    """Scoring requests from text files holding one JSON body per line.

    ``request_id`` follows the input order and ``received_at`` is the
    modification time of the file the line came from.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_modification_time")
    return lines.select(
        F.monotonically_increasing_id().alias("request_id"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"),
    )
