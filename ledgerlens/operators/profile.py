"""Exploratory profiles of the ledger: the tables behind its charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.arrays import count_at_or_below
from ledgerlens.functions.money import amount_value
from ledgerlens.functions.text import clean_text, tokens


def equal_width_histogram(values: DataFrame, bins: int = 20, lo=None, hi=None) -> DataFrame:
    """Counts of column ``v`` in ``bins`` equal-width bins.

    The range is [min, max] of the values unless ``lo``/``hi`` fix it; a
    constant column is widened by 0.5 on each side.  Bin i spans
    [lo + i*w, lo + (i+1)*w); inner edges belong to the higher bin and the
    top bin also holds ``hi``.  Every bin appears, empty ones with 0.  The
    range is one aggregate (two numbers); the bin of each value is counted
    with a partial aggregate, then joined to the ``bins`` bin numbers.
    """
    spark = values.sparkSession
    v = values.where(F.col("v").isNotNull())
    if lo is None or hi is None:
        row = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        lo, hi = row["lo"], row["hi"]
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        empty = frame.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
        return empty.withColumn("n", F.lit(0).cast("long"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    w = (hi_c - lo_c) / F.lit(float(bins))
    edges = [lo_c + F.lit(float(i)) * w for i in range(1, bins)]
    binned = v.select(count_at_or_below(edges, F.col("v")).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    last = F.col("bin") == bins - 1
    frame = frame.select(
        "bin",
        (lo_c + F.col("bin").cast("double") * w).alias("lower"),
        F.when(last, hi_c).otherwise(lo_c + (F.col("bin") + 1).cast("double") * w).alias("upper"),
    )
    out = frame.join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def amount_histogram(tx: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of non-null, non-NaN amounts over their full range."""
    return equal_width_histogram(tx.select(amount_value(F.col("amount")).alias("v")), bins)


def ledger_tokens(tx: DataFrame) -> DataFrame:
    """Words of every cleaned description with the row's ingest_seq and position."""
    rows = tx.select("ingest_seq", clean_text(F.col("description")).alias("clean_desc"))
    return tokens(rows, "clean_desc", keep=("ingest_seq",))


def word_counts(tx: DataFrame) -> DataFrame:
    """Occurrences of every word across all cleaned descriptions."""
    return ledger_tokens(tx).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# Rows fetched beyond the top k to find words tied with the k-th.
TIE_SLACK = 1000


def top_words(tx: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words; ties go to the word seen first.

    "Seen first" orders occurrences by ingest_seq, then position within the
    description.  Counting keeps only the count and the first ingest_seq per
    word (a hash aggregate over all words); positions are looked up only for
    the few candidate words -- the top k plus any words tied with the k-th on
    both count and first row, which all come from one description -- by
    re-reading just those rows (the ingest_seq filter reaches the scan).
    """
    spark = tx.sparkSession
    counts = ledger_tokens(tx).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_seq").alias("first_seq")
    )
    order = [F.desc("n"), F.asc("first_seq"), F.asc("word")]
    head = counts.orderBy(*order).limit(k + TIE_SLACK).collect()
    schema = "rank int, word string, n bigint"
    if not head:
        return spark.createDataFrame([], schema)
    best = head[:k]
    last = best[-1]

    def tied(r) -> bool:
        return r["n"] == last["n"] and r["first_seq"] == last["first_seq"]

    # Words tied with the k-th on count and first row share one description.
    ties = [r for r in head[k:] if tied(r)]
    if len(head) == k + TIE_SLACK and tied(head[-1]):
        ties = counts.where((F.col("n") == last["n"]) & (F.col("first_seq") == last["first_seq"])).collect()
    candidates = {r["word"]: (r["n"], r["first_seq"]) for r in list(best) + ties}
    seqs = sorted({seq for _, seq in candidates.values()})
    firsts = (
        ledger_tokens(tx.where(F.col("ingest_seq").isin(seqs)))
        .where(F.col("word").isin(list(candidates)))
        .groupBy("word", "ingest_seq")
        .agg(F.min("pos").alias("pos"))
        .collect()
    )
    first_pos = {(r["word"], r["ingest_seq"]): r["pos"] for r in firsts}
    ranked = sorted(candidates.items(), key=lambda kv: (-kv[1][0], kv[1][1], first_pos[(kv[0], kv[1][1])]))
    rows = [(i + 1, word, n) for i, (word, (n, _)) in enumerate(ranked[:k])]
    return spark.createDataFrame(rows, schema)


def approx_top_words(tx: DataFrame, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """Approximate top-k words from frequency sketches of bounded size.

    Tasks keep at most ``capacity`` counters each and their sketches are merged.
    An estimate is off by a few parts in ``capacity`` of all words at most.
    """
    top = ledger_tokens(tx).agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top"))
    return top.select(F.posexplode("top").alias("pos", "found")).select(
        (F.col("pos") + 1).alias("rank"), F.col("found.item").alias("word"), F.col("found.count").alias("n")
    )


def profile_tables(tx: DataFrame, bins: int = 20, k: int = 10) -> dict[str, DataFrame]:
    """The three chart tables as (chart, label, value) frames."""
    hist = amount_histogram(tx, bins).select(
        F.lit("amount_histogram").alias("chart"),
        F.col("bin").cast("string").alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    per_customer = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("transaction_id").alias("n"))
        .select(
            F.lit("transactions_per_customer").alias("chart"),
            F.col("customer_id").alias("label"),
            F.col("n").cast("double").alias("value"),
        )
    )
    words = top_words(tx, k).select(
        F.lit("common_words").alias("chart"), F.col("word").alias("label"), F.col("n").cast("double").alias("value")
    )
    return {"amount_histogram": hist, "transactions_per_customer": per_customer, "common_words": words}
