"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where more than half of the hashes of a document's
word shingles have it. Documents are linked when their fingerprints differ in
at most ``MAX_BITS`` bits, and grouped by connected links.

Links are found in an inverted index over the fingerprint's eight byte
positions. Two differing bits touch at most two bytes, so linked fingerprints
share at least six positional bytes, and, cut into four byte pairs, at least
two whole pairs. An index entry therefore stands for two byte pairs at their
positions: every link meets in an entry, and an entry stays short in corpora of
billions of documents. For each pair that meets, the shared positional bytes are
tallied, pairs below six are dropped, and the others are verified bit by bit.

Entries that hold very many fingerprints (large families of near copies) are
not paired up. There, each fingerprint is listed under itself and under every
value one bit away; two are within two bits exactly when they share such a
value, so linking all of a value's fingerprints to its smallest one gives the
same components in linear size.

Null and empty texts, and texts of white space only, have fingerprint zero and
are linked like any other. Copies count once in the index. An empty table gives
an empty result.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import materialise, row_key

SHINGLE_WORDS = 3
MAX_BITS = 2
SHARED_BYTES = 8 - MAX_BITS
# Entries with more fingerprints than this are linked through shared neighbours, not in pairs.
PAIRED_ENTRY = 64
HASH_SEED = 42
_BYTE_PAIRS = [0xFFFF << shift for shift in (0, 16, 32, 48)]


def fingerprint(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text, A-Z lower-cased, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, starts[size:])], dtype="<u8"
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[i : i + 8192].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint((t.as_py() or "").encode(), words_per_shingle) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return simhash(text)


def _links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the same fingerprints as all pairs within two bits."""
    entries = prints.select(
        "fp",
        F.explode(
            F.array(*(
                F.struct(F.lit(k).alias("slot"), F.col("fp").bitwiseAND(F.lit(_signed(x | y))).alias("value"))
                for k, (x, y) in enumerate(combinations(_BYTE_PAIRS, 2))
            ))
        ).alias("entry"),
    ).select("fp", "entry.slot", "entry.value")
    shared = entries.groupBy("slot", "value").count().where("count > 1")
    index = materialise(entries.join(shared, ["slot", "value"]))

    short = index.where(F.col("count") <= PAIRED_ENTRY).drop("count")
    met = short.withColumnRenamed("fp", "a").join(short.withColumnRenamed("fp", "b"), ["slot", "value"])
    differ = F.col("a").bitwiseXOR(F.col("b"))
    tally = sum(
        (differ.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0).cast("int") for i in range(8)
    )
    pairs = met.where("a < b").where(tally >= SHARED_BYTES).where(F.bit_count(differ) <= MAX_BITS)

    crowded = index.where(F.col("count") > PAIRED_ENTRY)
    masks = F.array(F.lit(0).cast("long"), *(F.lit(_signed(1 << i)) for i in range(64)))
    near = crowded.select("fp", F.explode(masks).alias("flip")).distinct().select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")
    )
    centres = near.groupBy("point").agg(F.min("fp").alias("centre"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(centres, "point").where("fp != centre")
    return pairs.select("a", "b").union(stars.select("centre", "fp")).distinct()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(prints: DataFrame) -> DataFrame:
    """Group documents by linked fingerprints.

    ``prints`` has ``doc_id`` and ``fp``. Returns one row per distinct ``fp``
    with its group's ``root`` fingerprint and ``component_id``, the smallest
    document ID reachable over links.
    """
    distinct = materialise(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(_links(distinct), "a", "b")
    linked = distinct.join(roots, F.col("fp") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return linked.join(lowest, "root").select("fp", "root", "component_id")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document."""
    prints = materialise(docs.select("doc_id", fingerprints(F.col("text")).alias("fp")))
    return prints.join(near_duplicate_groups(prints), "fp").drop("root")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """Of each group of near duplicates, one document with the smallest ID; columns unchanged."""
    prints = materialise(docs.select("doc_id", row_key().alias("key"), fingerprints(F.col("text")).alias("fp")))
    members = prints.join(near_duplicate_groups(prints), "fp")
    kept = members.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(
        F.min("key").alias("kept_key")
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    return rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"]).select("doc.*")
