"""Where jobs keep the tables they write, and how they write them.

Output tables live under one root folder taken from the session:
``ledgerlens.output.dir`` when set, otherwise a ``ledgerlens`` folder inside
the cluster's shared ``spark.checkpoint.dir``.  Each table sits in a
sub-folder keyed by a digest of its inputs, so jobs over different source
folders never overwrite each other and a rerun over the same inputs replaces
its own earlier output (or resumes its own stream checkpoint).
"""

from __future__ import annotations

import hashlib

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables, read from the session settings."""
    root = spark.conf.get("ledgerlens.output.dir", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder shared by the cluster) or "
            "ledgerlens.output.dir before running jobs that write tables"
        )
    return ckpt.rstrip("/") + "/ledgerlens"


def table_location(spark: SparkSession, name: str, *scope: str) -> str:
    """Stable folder for table ``name`` written from the inputs ``scope``."""
    digest = hashlib.sha1("\x1f".join(scope).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{digest}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back.

    With ``dynamic`` only the partitions present in ``df`` are replaced and
    all other partitions of the table stay as they were.
    """
    out = df
    if partition_by:
        # Group rows of a partition value into few tasks (few files per
        # value); adaptive execution splits large values and merges small.
        out = df.hint("rebalance", *partition_by)
    writer = out.write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


GENERATION = "generation long, note string"


def latest_generation(spark: SparkSession, path: str) -> Row | None:
    """``generation`` and ``note`` of the table that :func:`replace_table` keeps at ``path``, if there is one."""
    try:
        made = spark.read.schema(GENERATION).parquet(f"{path}/generations")
        return made.orderBy(F.desc("generation")).first()
    except AnalysisException:
        return None


def replaced_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`replace_table` keeps at ``path``, as it is now."""
    return spark.read.parquet(f"{path}/{latest_generation(spark, path)['generation'] % 2}")


def replace_table(df: DataFrame, path: str, note: str) -> DataFrame:
    """Make ``df`` the table kept at ``path`` in one step; return it as stored.

    The rows go to that one of two folders which is not in use.  One line in the list
    of generations, written last, then makes them the table, so a stop at any point
    leaves either the old table or the new one.  ``df`` may read the old table, and
    jobs that do may go on until the table is replaced once more.  ``note`` says what
    the table was made from.
    """
    spark = df.sparkSession
    latest = latest_generation(spark, path)
    number = latest["generation"] + 1 if latest else 0
    df.write.mode("overwrite").parquet(f"{path}/{number % 2}")
    spark.createDataFrame([(number, note)], GENERATION).write.mode("append").parquet(f"{path}/generations")
    return replaced_table(spark, path)


def files_digest(spark: SparkSession, path: str) -> str:
    """A digest of names, sizes and times of the files at ``path``, which are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    of_file = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(of_file)).first()))


def kept_table(spark: SparkSession, path: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes from the files at ``source``, kept at ``path``.

    It is made again only when those files have changed since.
    """
    state = files_digest(spark, source)
    latest = latest_generation(spark, path)
    if latest and latest["note"] == state:
        return replaced_table(spark, path)
    return replace_table(build(), path, state)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder.

    Used where later stages must see one fixed copy of a result whose
    recomputation is not bit-for-bit repeatable (for example row placement
    after a sampled range partitioning).
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/_checkpoints")
    return df.checkpoint(eager=True)
