"""Route equal text windows to the same place without listing every window.

A text is a row of symbols (bytes or words). Each window of consecutive symbols
is filed under the smallest hash of the short grams inside it. Neighbouring
windows mostly share that hash, so a text splits into few runs of windows, and
equal windows anywhere in a corpus always have the same hash. Passages that
repeat can thus be found run by run instead of window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
# Symbols hashed in one go.
_TOGETHER = 1 << 14
RUN_SCHEMA = "key long, doc long, start int, windows int, content long, again boolean"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.full(1 << bits, base, dtype=np.uint64)
        powers[0] = 1
        both.append(np.cumprod(powers, dtype=np.uint64))
    return both[0], both[1]


class Hasher:
    """Hashes of any spans of one row of symbols, each in constant time."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _powers(max(18, len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all spans of ``size`` symbols, mixed just enough to rank them."""
        n = len(self.sums) - size
        x = self.sums[size:] - self.sums[:n]
        x *= self.inverse[:n]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return x


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive numbers, from minima of doubling spans."""
    n, span = len(x) - width + 1, 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:n], x[width - span : width - span + n])


def _occurs_again(grams: np.ndarray, keys: np.ndarray, starts: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether ``grams`` holds each key more than once in the ``spans`` places from its start."""
    names, named = np.unique(keys, return_inverse=True)
    # Only places that hold some key matter.
    nearest = np.minimum(np.searchsorted(names, grams), len(names) - 1)
    place = np.flatnonzero(names[nearest] == grams)
    at = np.sort(nearest[place] * len(grams) + place)
    low = named * len(grams) + starts
    high = named * len(grams) + np.minimum(starts + spans, len(grams))
    return np.searchsorted(at, high) - np.searchsorted(at, low) > 1


def runs(
    values: np.ndarray, lengths: np.ndarray, window: int, gram: int, common: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Runs of windows filed under one hash, for texts of ``lengths`` symbols laid end to end.

    Returns ``text`` (which one), ``key``, ``start``, ``windows`` (how many), ``content``, a
    hash of all symbols covered, and ``again``, which is true where windows of the run may
    equal each other. A run has at most ``window`` windows. Grams among ``common`` name a
    window only if it has no others.
    """
    if len(values) < window:
        none = np.zeros(0, dtype=np.int64)
        return none, none.view(np.uint64), none, none, none.view(np.uint64), none.astype(bool)
    hasher = Hasher(values)
    grams = hasher.grams(gram)
    keys = sliding_min(grams, window - gram + 1)
    if common is not None:
        last = np.iinfo(np.uint64).max
        rare = sliding_min(np.where(np.isin(grams, common), last, grams), window - gram + 1)
        keys = np.where(rare == last, keys, rare)
    ends = np.cumsum(lengths)
    inside = np.arange(window, window + len(keys)) <= np.repeat(ends, lengths)[: len(keys)]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(keys))[inside[starts]]
    starts = starts[inside[starts]]
    if len(counts) and counts.max() > window:  # text that repeats itself without end
        pieces = -(-counts // window)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        left = np.repeat(counts, pieces) - nth * window
        starts, counts = np.repeat(starts, pieces) + nth * window, np.minimum(left, window)
    text = np.searchsorted(ends, starts, side="right")
    contents = hasher.spans(starts, starts + counts + window - 1)
    again = _occurs_again(grams, keys[starts], starts, counts + window - gram) if len(starts) else starts > 0
    return text, keys[starts], starts - (ends - lengths)[text], counts, contents, again


def run_batch(docs, text, keys, starts, counts, contents, again) -> pa.RecordBatch:
    """Runs as rows of ``RUN_SCHEMA``."""
    columns = keys.view(np.int64), docs[text], starts.astype(np.int32), counts.astype(np.int32), contents.view(np.int64), again
    return pa.record_batch(list(map(pa.array, columns)), names=["key", "doc", "start", "windows", "content", "again"])


def cut_runs(texts: DataFrame, symbols: Callable[[bytes], np.ndarray], window: int, gram: int) -> DataFrame:
    """Runs of every text; ``texts`` has ``doc`` (a number naming the document) and ``text``."""

    def cut(batches):
        for batch in batches:
            docs, column, at = batch.column("doc").to_numpy(zero_copy_only=False), batch.column("text"), 0
            while at < len(docs):
                values, size, first = [], 0, at
                while at < len(docs) and size < _TOGETHER:
                    values.append(symbols((column[at].as_py() or "").encode()))
                    size, at = size + len(values[-1]), at + 1
                found = runs(np.concatenate(values), np.array([len(v) for v in values]), window, gram)
                yield run_batch(docs[first:at], *found)

    return texts.select("doc", "text").mapInArrow(cut, RUN_SCHEMA)


def compare_neighbours(batches: Iterator[pa.RecordBatch], mark: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``mark(table, before, after)`` to sorted runs, where the other two are shifted by one row.

    ``before`` and ``after`` hold ``key`` and ``content`` of the neighbouring rows, across batches.
    """
    nothing = pa.table({"key": pa.array([None], pa.int64()), "content": pa.array([None], pa.int64())})
    before, held = nothing, None
    for batch in chain(batches, [None]):
        table = None if batch is None else pa.Table.from_batches([batch])
        if table is not None and not len(table):
            continue
        if held is not None:
            own = held.select(["key", "content"])
            following = nothing if table is None else table.select(["key", "content"]).slice(0, 1)
            yield from mark(held, pa.concat_tables([before, own.slice(0, len(own) - 1)]), pa.concat_tables([own.slice(1), following])).to_batches()
            before = own.slice(len(own) - 1)
        held = table


def fetch_runs(runs: DataFrame, texts: DataFrame, window: int, split: Callable = bytes, join: Callable = bytes) -> DataFrame:
    """File, place and text of each run that shares its file with a different one, or may repeat itself.

    ``size`` is the number of runs in the file. ``split`` turns a text into its symbols
    and ``join`` turns a part of them back into bytes.
    """

    def cut(batches):
        for batch in batches:
            lists = batch.column("runs")
            flat, sizes = lists.flatten(), lists.value_lengths().to_numpy()
            start, count = flat.field("start").to_numpy(), flat.field("windows").to_numpy()
            pieces, at = [], 0
            for text, size in zip(batch.column("text"), sizes.tolist()):
                data = split(text.as_py().encode())
                spans = zip(start[at : at + size].tolist(), count[at : at + size].tolist())
                pieces += [join(data[s : s + n + window - 1]) for s, n in spans]
                at += size
            docs = np.repeat(batch.column("doc").to_numpy(), sizes)
            columns = [flat.field("key"), pa.array(docs), flat.field("start"), flat.field("size"), pa.array(pieces, pa.binary())]
            yield pa.record_batch(columns, names=["key", "doc", "start", "size", "text"])

    files = runs.groupBy("key").agg(F.count("*").alias("size"), ((F.min("content") != F.max("content")) | F.max("again")).alias("wanted"))
    wanted = runs.join(files.where("wanted"), "key").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "windows", "size")).alias("runs"))
    return texts.join(wanted, "doc").mapInArrow(cut, "key long, doc long, start int, size long, text binary")


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Union of ``[start, end)`` rows as maximal spans in order."""
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.ones(len(spans), dtype=bool)
    first[1:] = spans[1:, 0] > reach[:-1]
    at = np.flatnonzero(first)
    return np.stack([spans[at, 0], reach[np.append(at[1:], len(spans)) - 1]], axis=1)
