"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words (an
item of fewer words is one window). A window occurs in a document when all its
words follow each other there. Windows and documents are compared as sets of
positioned word shingles:

1. shingles of all documents are joined with the benchmark's shingles, which
   leaves few rows;
2. shingles are ordered by rarity in the documents. A window can only occur
   where its rarest shingle does, so that shingle alone is its prefix;
3. the shingle's position gives the window's place, which must lie within the
   document's length;
4. the window is confirmed when every one of its shingles stands at its place.

Words are runs of a-z, digits and non-ASCII characters after lower-casing A-Z.
Null texts have no words. Repeated rows each get the same result, a repeated
item counts once, and a null item ID is never listed. Either table may be empty.
Shingles are compared by 64-bit hashes; a false match would need every shingle
of a window to collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import broadcast_if_small, materialise, row_key

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text as an array, A-Z lower-cased and other letters unchanged."""
    # lower() is the faster way, and right where no other character has a lower case.
    others = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]")
    lowered = F.when(others, F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0))


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    last = F.size(words) - size
    return F.when(
        last >= 0,
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(size))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per shingle of each distinct window: ``window``, ``length``, ``size``, ``offset``, ``shingle``."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window_words))
    windows = items.select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(0), F.size("w") - length), lambda i: F.slice("w", i + 1, length))).alias("w"),
    )
    sized = windows.withColumn("length", F.size("w")).withColumn("size", F.least("length", F.lit(SHINGLE_WORDS)))
    shingles = F.coalesce(
        *(F.when(F.col("size") == n, _shingles(F.col("w"), n)) for n in range(1, SHINGLE_WORDS + 1))
    )
    return sized.select(
        "item_id", F.xxhash64("w").alias("window"), "length", "size", F.posexplode(shingles).alias("offset", "shingle")
    )


def occurrences(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Where windows occur: ``key`` (of the document row), ``start``, ``length``, ``item_id``."""
    items = materialise(benchmark_windows(benchmark, window_words))
    windows = items.drop("item_id").distinct()
    known = broadcast_if_small(items.select("size", "shingle").distinct())
    # Shingles shorter than usual are needed only if the benchmark has items as short.
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    split = docs.select(row_key().alias("key"), words(F.col("text")).alias("w"))
    listed = F.array(*(F.struct(F.lit(n).alias("size"), _shingles(F.col("w"), n).alias("h")) for n in sizes or [1]))
    hits = materialise(
        split.select("key", F.size("w").alias("n_words"), F.explode(listed).alias("s"))
        .select("key", "n_words", "s.size", F.posexplode("s.h").alias("pos", "shingle"))
        .join(known, ["size", "shingle"])
        .distinct()
    )
    seen = hits.groupBy("size", "shingle").agg(F.count("*").alias("seen"))
    prefixes = (
        windows.join(seen, ["size", "shingle"])
        .groupBy("window", "length", "size")
        .agg(F.count("*").alias("found"), F.min(F.struct("seen", "shingle", "offset")).alias("p"))
        .where(F.col("found") == F.col("length") - F.col("size") + 1)
        .select("window", "length", "size", "p.shingle", "p.offset")
    )
    placed = (
        hits.join(prefixes, ["size", "shingle"])
        .withColumn("start", F.col("pos") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .select("key", "window", "start")
    )
    expected = placed.join(windows, "window").withColumn("pos", F.col("start") + F.col("offset"))
    confirmed = (
        expected.join(hits.select("key", "size", "pos", "shingle"), ["key", "size", "pos", "shingle"])
        .groupBy("key", "window", "start", "length", "size")
        .count()
        .where(F.col("count") == F.col("length") - F.col("size") + 1)
    )
    return confirmed.select("key", "window", "start", "length").join(
        items.select("window", "item_id").distinct(), "window"
    ).drop("window")


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted IDs of items found)."""
    found = materialise(occurrences(docs, benchmark, window_words))
    hit = (
        found.select("key", "start", "length").distinct()
        .select("key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos"))
        .groupBy("key").agg(F.countDistinct("pos").alias("n_hit"))
    )
    items = found.groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = docs.select("doc_id", row_key().alias("key"), _count_words(F.col("text")).cast("long").alias("n_words"))
    return rows.join(hit.join(items, "key"), "key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents in which no benchmark window occurs; columns unchanged."""
    found = materialise(occurrences(docs, benchmark, window_words).select("key").distinct())
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    return rows.join(broadcast_if_small(found), "key", "left_anti").select("doc.*")
