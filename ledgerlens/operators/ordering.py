"""Order-dependent operators over each customer's timeline, safe under skew.

A customer's timeline is its rows ordered by ``txn_timestamp`` (nulls last)
then ``ingest_seq``.  A plain ``Window.partitionBy("customer_id")`` would put
every row of one very busy customer into a single task.  Instead a busy
timeline is cut into contiguous buckets -- one per ten minutes, plus chunks
of ``ingest_seq`` for rows without a time -- and windows run per
(customer, bucket).  Only the first row of a bucket needs information from
outside it: the first and last rows of every bucket (at most two per
customer and active ten minutes) are windowed per customer, and positions add up
per-bucket counts.  The ledger itself is shuffled once.

Customers with few rows rarely have two in one bucket, so that nearly all their rows
would be windowed twice.  Where previous values are looked up, only busy customers
are therefore cut into buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.store import cut_lineage

# Rows without a timestamp are chunked by ingest_seq into buckets this wide.
UNTIMED_CHUNK = 1 << 20

# Width of a timeline bucket.  Any width gives the same results.  Ten minutes
# spread a very busy customer over 144 buckets a day, and leave at most about
# 105,000 bucket edges per customer and year to the windows per customer.
BUCKET_SECONDS = 600

# A key with more than this share of the rows is busy, so there are at most a thousand.
# All rows of any other key fit easily into one of the usual 200 partitions.
BUSY_SHARE = 0.001

_KN, _KV, _BK, _BV = "_key_null", "_key_val", "_bucket_kind", "_bucket_val"
BUCKET_KEYS = [_KN, _KV, _BK, _BV]


def _with_buckets(df: DataFrame, key: str, ts: str, seq: str, width: int = BUCKET_SECONDS) -> DataFrame:
    """Add a non-null group key and a bucket key monotone in timeline order.

    Buckets are (kind, value): timed rows by ``width`` seconds, then untimed
    rows by chunks of ``ingest_seq``.
    """
    untimed = F.col(ts).isNull()
    seconds = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(ts))
    return df.select(
        "*",
        F.col(key).isNull().alias(_KN),
        F.coalesce(F.col(key), F.lit("")).alias(_KV),
        untimed.cast("int").alias(_BK),
        F.when(untimed, F.floor(F.col(seq) / UNTIMED_CHUNK))
        .otherwise(F.floor(seconds / F.lit(width)))
        .alias(_BV),
    )


def _bucket_window(ts: str, seq: str):
    return Window.partitionBy(*BUCKET_KEYS).orderBy(F.col(ts).asc_nulls_last(), F.col(seq))


def _numbered(b: DataFrame, ts: str, seq: str, lagged: list[str]) -> DataFrame:
    """Bucketed rows with row number, bucket size and in-bucket lags.

    All three window functions share one partitioning and sort.
    """
    w = _bucket_window(ts, seq)
    whole = Window.partitionBy(*BUCKET_KEYS)
    return b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("_cnt"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in lagged],
    )


def busy_keys(df: DataFrame, key: str) -> list:
    """Every non-null key with more than ``BUSY_SHARE`` of the rows, perhaps with some just below.

    They come from frequency sketches of bounded size, so no rows are shuffled for them.
    """
    most = round(1 / BUSY_SHARE)
    top = F.expr(f"approx_top_k({key}, {most}, {10 * most})")
    found = df.where(F.col(key).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top")).first()
    return [t["item"] for t in found["top"] or [] if t["count"] > BUSY_SHARE * found["n"]]


def previous_values(
    df: DataFrame,
    columns: list[str],
    key: str = "customer_id",
    ts: str = "txn_timestamp",
    seq: str = "ingest_seq",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` on the previous row of the timeline.

    The previous row is taken within the same ``key`` (null keys form one
    group of their own); the first row of each group gets nulls.
    """
    busy = F.col(key).isNull() | F.col(key).isin(busy_keys(df, key))
    timeline = Window.partitionBy(key).orderBy(F.col(ts).asc_nulls_last(), F.col(seq))
    others = df.where(~busy).select("*", *[F.lag(c).over(timeline).alias(f"prev_{c}") for c in columns])
    return others.unionByName(_previous_in_buckets(df.where(busy), columns, key, ts, seq, bucket_seconds))


def _previous_in_buckets(
    df: DataFrame, columns: list[str], key: str, ts: str, seq: str, bucket_seconds: int
) -> DataFrame:
    """:func:`previous_values` for keys with any number of rows."""
    b = _numbered(_with_buckets(df, key, ts, seq, bucket_seconds), ts, seq, columns)
    inner = b.where(F.col("_rn") > 1).select(
        *df.columns, *[F.col(f"_lag_{c}").alias(f"prev_{c}") for c in columns]
    )
    # First and last rows of every bucket (at most two rows per bucket and
    # key): ordered per key, each bucket's first row follows the previous
    # bucket's last row.
    ends = b.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_cnt")))
    per_key = Window.partitionBy(_KN, _KV).orderBy(_BK, _BV, "_rn")
    firsts = (
        ends.select("*", *[F.lag(c).over(per_key).alias(f"prev_{c}") for c in columns])
        .where(F.col("_rn") == 1)
        .select(*df.columns, *[f"prev_{c}" for c in columns])
    )
    return inner.unionByName(firsts)


def timeline_positions(
    df: DataFrame,
    key: str = "customer_id",
    ts: str = "txn_timestamp",
    seq: str = "ingest_seq",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add 1-based ``sort_pos`` (global order) and ``customer_pos`` (within key).

    Global order is ``key`` ascending (binary, nulls last), then the timeline
    order.  Positions are sums of counts: per-bucket row numbers, plus the
    rows of earlier buckets of the same key, plus the rows of all smaller
    keys.  The per-key totals are range-partitioned into blocks; block
    totals (one row per block) give each block's offset and a window per
    block gives offsets inside it, so no step sees all keys in one task.
    """
    bucketed = _with_buckets(df, key, ts, seq, bucket_seconds)
    b = _numbered(bucketed, ts, seq, [])
    # Row counts per bucket come from a map-side combined aggregate of the
    # input, not from the window output, so the big sort runs only once.
    counts = bucketed.groupBy(*BUCKET_KEYS).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(_KN, _KV).orderBy(_BK, _BV).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_boff", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))

    keys = counts.groupBy(_KN, _KV).agg(F.sum("_cnt").alias("_kcnt"))
    n_blocks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = keys.repartitionByRange(n_blocks, _KN, _KV).withColumn("_blk", F.spark_partition_id())
    keys = cut_lineage(keys)
    block_totals = keys.groupBy("_blk").agg(F.sum("_kcnt").alias("_btot"))
    block_offsets = block_totals.select(
        "_blk",
        F.coalesce(
            F.sum("_btot").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_blkoff"),
    )
    in_block = Window.partitionBy("_blk").orderBy(_KN, _KV).rowsBetween(Window.unboundedPreceding, -1)
    keys = keys.withColumn("_inoff", F.coalesce(F.sum("_kcnt").over(in_block), F.lit(0)))
    # One row per block: the number of blocks is fixed above, so this is small.
    keys = keys.join(F.broadcast(block_offsets), "_blk").select(
        _KN, _KV, (F.col("_blkoff") + F.col("_inoff")).alias("_koff")
    )
    offsets = counts.join(keys, [_KN, _KV]).select(
        *BUCKET_KEYS, "_boff", (F.col("_koff") + F.col("_boff")).alias("_off")
    )
    joined = b.join(offsets, BUCKET_KEYS)
    return joined.select(
        *df.columns,
        (F.col("_off") + F.col("_rn")).cast("long").alias("sort_pos"),
        (F.col("_boff") + F.col("_rn")).cast("long").alias("customer_pos"),
    )

