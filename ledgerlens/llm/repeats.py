"""Remove byte passages that repeat anywhere in a corpus, found with suffix arrays.

A passage counts as repeated when a string of ``WINDOW`` bytes starts in two
places, in two documents or in one. The corpus is cut into runs of windows that
are filed together when equal (see ``windows``). Runs that are equal as a whole
are settled by comparing neighbours after a sort. Runs that share a file but
differ overlap in part; their texts are fetched and sorted into an enhanced
suffix array per file. A stack scan over its common-prefix lengths walks the
interval tree, and each interval whose occurrences are preceded by different
bytes is a maximal repeat, reported with all its occurrences.

A stock passage in countless settings fills a file with more different runs than one
task should sort. What most of them share no longer tells them apart, so their windows
are filed again, under the smallest of the grams that few of them have, as often as it
takes. Only windows that are made of common grams throughout and still differ in
countless ways are compared one by one.

Null texts count as empty. Texts shorter than a window are kept whole. A row
that occurs twice repeats itself wherever it is long enough. Documents are
judged on the input, not on what is left. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise, row_key
from ledgerlens.llm.windows import (
    BYTE_VALUES,
    RUN_SCHEMA,
    Hasher,
    compare_neighbours,
    cut_runs,
    fetch_runs,
    merge_spans,
    mix,
    run_batch,
    runs,
)

WINDOW = 200
GRAM = 32
# Files with more different runs than this are filed again, this many times at most.
CROWDED_FILE = 2000
REFILINGS = 6
# Grams are common in a file if so many of about so many of its runs have them.
_COMMON, _LOOKED_AT = 8, 64
# Bytes of text sorted at a time, unless one file has more.
_CHUNK = 1 << 17


def _bytes(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def maximal_repeats(texts: list[bytes], lefts: list[int], window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Maximal repeats of at least ``window`` bytes among short texts.

    ``lefts`` has the byte before each text, or -1 where it counts as different
    from any other. Yields a length and its occurrences as rows (text, offset).
    """
    lengths = np.array([len(t) for t in texts])
    width = int(lengths.max())
    counts = np.maximum(lengths - window + 1, 0)
    which = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    joined = np.frombuffer(b"".join(texts) + bytes(width), np.uint8)
    at = (np.cumsum(lengths) - lengths)[which] + offset
    # Only windows that another one equals can begin a repeat; the others need no sorting.
    _, same, seen = np.unique(Hasher(BYTE_VALUES[joined]).spans(at, at + window), return_inverse=True, return_counts=True)
    shared = seen[same] > 1
    which, offset, at = which[shared], offset[shared], at[shared]
    if not len(at):
        return
    rest = lengths[which] - offset
    # Zero ends a suffix; UTF-8 has no byte 255, so that adding one is safe.
    suffixes = np.lib.stride_tricks.sliding_window_view(joined, width)[at] + np.uint8(1)
    suffixes[np.arange(width) >= rest[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, rest = suffixes[order], rest[order]
    same = suffixes[1:] == suffixes[:-1]
    common = np.where(same.all(axis=1), width, same.argmin(axis=1))
    common = np.minimum(common, np.minimum(rest[1:], rest[:-1]))

    before = np.where(offset > 0, joined[at - 1].astype(np.int64), np.array(lefts)[which])[order]
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0) | (before[:-1] < 0))])
    places = np.stack([which, offset], axis=1)[order]
    stack: list[tuple[int, int]] = []
    last = -2
    for i in [*np.flatnonzero(common >= window).tolist(), len(common) + 1]:
        # Suffixes i and i + 1 share common[i] bytes; a gap closes all intervals.
        if i != last + 1:
            while stack:
                length, low = stack.pop()
                if changes[last + 1] > changes[low]:
                    yield length, places[low : last + 2]
        if i > len(common):
            break
        low, now = i, int(common[i])
        while stack and stack[-1][0] > now:
            length, low = stack.pop()
            if changes[i] > changes[low]:
                yield length, places[low : i + 1]
        if not stack or stack[-1][0] < now:
            stack.append((now, low))
        last = i


def _compare(runs: DataFrame) -> DataFrame:
    """Keep runs ``repeated`` as a whole, and those that may be in part: next to a different run of their file, or within themselves."""

    def mark(table: pa.Table, before: pa.Table, after: pa.Table) -> pa.Table:
        flags = []
        for content_too in (True, False):
            flag = False
            for other in (before, after):
                file = pc.fill_null(pc.equal(table["key"], other["key"]), False)
                same = pc.fill_null(pc.equal(table["content"], other["content"]), False)
                flag = pc.or_(pc.and_(file, same if content_too else pc.invert(same)), flag)
            flags.append(flag)
        flags[1] = pc.or_(flags[1], pc.and_(table["again"], pc.invert(flags[0])))
        marked = table.append_column("repeated", flags[0]).append_column("partial", flags[1])
        return marked.filter(pc.or_(*flags))

    ordered = runs.repartition("key").sortWithinPartitions("key", "content")
    return ordered.mapInArrow(lambda batches: compare_neighbours(batches, mark), f"{RUN_SCHEMA}, repeated boolean, partial boolean")


def _sort_files(fragments: DataFrame, window: int) -> DataFrame:
    """Spans of maximal repeats among the fragments of each file."""

    def spans(batch: pa.Table) -> pa.RecordBatch:
        doc, start = (batch.column(c).to_numpy() for c in ("doc", "start"))
        texts = batch.column("text").to_pylist()
        # All texts on one line, one byte apart, so that spans merge within each text only.
        first = np.cumsum([0, *(len(t) + 1 for t in texts)])
        reach = np.zeros(first[-1], dtype=np.int64)
        for length, places in maximal_repeats(texts, [-1] * len(texts), window):
            at = first[places[:, 0]] + places[:, 1]
            reach[at] = np.maximum(reach[at], length)
        at = np.flatnonzero(reach)
        merged = merge_spans(np.stack([at, at + reach[at]], axis=1))
        which = np.searchsorted(first, merged[:, 0], side="right") - 1
        begin, end = ((merged[:, i] - first[which] + start[which]).astype(np.int32) for i in (0, 1))
        return pa.record_batch([pa.array(doc[which]), pa.array(begin), pa.array(end)], names=["doc", "start", "end"])

    def scan(batches):
        # Rows come sorted by file. Whole files are sorted together, about a chunk at a time.
        held = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch])
            keys = table["key"].to_numpy()
            ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            chunk = np.cumsum(pc.binary_length(table["text"]).to_numpy())[ends - 1] // _CHUNK
            cuts = ends[np.append(chunk[1:] != chunk[:-1], True)] if len(ends) else []
            for low, high in zip([0, *cuts], cuts):
                yield spans(table.slice(low, high - low))
            held = table.slice(cuts[-1] if len(cuts) else 0).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    return fragments.repartition("key").sortWithinPartitions("key").mapInArrow(scan, "doc long, start int, end int")


def _file_again(fragments: DataFrame, window: int, gram: int) -> DataFrame:
    """Runs of the windows in crowded files, now filed under grams that few of a file's fragments have."""
    every = F.greatest(F.floor(F.col("size") / _LOOKED_AT), F.lit(1))
    looked_at = fragments.where(F.pmod(F.xxhash64("doc", "start"), every) == 0)

    def count(batches):
        table = pa.Table.from_batches(batches, looked_at_schema)
        file, column = table["key"].to_numpy(), table["text"]
        for key in np.unique(file):
            texts = [column[int(i)].as_py() for i in np.flatnonzero(file == key)]
            grams = np.concatenate([np.unique(Hasher(_bytes(t)).grams(gram)) for t in texts])
            found, times = np.unique(grams, return_counts=True)
            common = found[times >= min(_COMMON, len(texts))].view(np.int64)
            yield pa.record_batch([pa.array([key]), pa.array([common], pa.list_(pa.int64()))], names=["key", "common"])

    looked_at_schema = pa.schema([("key", pa.int64()), ("text", pa.binary())])
    common = looked_at.select("key", "text").repartition("key").mapInArrow(count, "key long, common array<long>")

    def cut(batches):
        for batch in batches:
            for key, doc, start, text, grams in zip(*(batch.column(c) for c in ("key", "doc", "start", "text", "common"))):
                values = _bytes(text.as_py())
                grams = grams.values.to_numpy().view(np.uint64) if grams.is_valid else None
                which, keys, starts, *rest = runs(values, np.array([len(values)]), window, gram, grams)
                under = mix(keys ^ np.uint64(key.as_py() & (1 << 64) - 1))
                yield run_batch(np.array([doc.as_py()]), which, under, starts + start.as_py(), *rest)

    return fragments.join(common, "key", "left").select("key", "doc", "start", "text", "common").mapInArrow(cut, RUN_SCHEMA)


def _single_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Every window of the fragments as a run of its own, filed under its hash."""

    def cut(batches):
        for batch in batches:
            for doc, start, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "text"))):
                at = np.arange(len(text) - window + 1)
                hashes, ones = Hasher(_bytes(text)).spans(at, at + window), np.ones(len(at), np.int64)
                yield run_batch(np.array([doc]), at * 0, hashes, at + start, ones, hashes, at < 0)

    return fragments.mapInArrow(cut, RUN_SCHEMA)


def repeated_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans ``(doc, start, end)`` in bytes that cover all repeated windows; they may overlap.

    ``texts`` has ``doc``, a number naming the document, and ``text``.
    """
    gram = min(GRAM, window)
    filed, found = cut_runs(texts, _bytes, window, gram), []
    for turn in range(REFILINGS + 1):
        compared = materialise(_compare(filed))
        found.append(compared.where("repeated").select("doc", "start", (F.col("start") + F.col("windows") + window - 1).alias("end")))
        fragments = materialise(fetch_runs(compared.where("partial"), texts, window))
        found.append(_sort_files(fragments.where(F.col("size") <= CROWDED_FILE), window))
        crowded = fragments.where(F.col("size") > CROWDED_FILE)
        if crowded.isEmpty():
            break
        filed = _file_again(crowded, window, gram)
    else:
        single = _compare(_single_windows(crowded, window)).where("repeated")
        found.append(single.select("doc", "start", F.col("start") + window))
    return reduce(DataFrame.union, found)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with what is left of its text once repeats are gone.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the remaining bytes) and ``kept`` (the remaining text,
    without characters of which only a part remains; null for null).
    """

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept_sha256:string,kept:string>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for t, s, e in zip(texts, starts, ends):
            text = (t.as_py() or "").encode()
            kept, spans = text, []
            if s.is_valid and len(s):
                spans = merge_spans(np.stack([s.values.to_numpy(), e.values.to_numpy()], axis=1)).tolist()
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({
                "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans),
                "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept.decode(errors="ignore") if t.is_valid else None,
            })
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.string())]))

    texts = docs.select(row_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, window).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    joined = rows.join(spans.withColumnRenamed("doc", "key"), "key", "left")
    return joined.select("doc", cut("doc.text", "spans.start", "spans.end").alias("left")).select("doc", "left.*")
