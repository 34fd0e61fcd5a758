"""Remove word passages that an earlier document already has, found with suffix automata.

A passage of ``WINDOW`` words is removed from a document if it also starts in a
document with a smaller ID. The corpus is its own reference, so it is sharded:
runs of windows that are filed together when equal (see ``windows``) meet in one
shard. Runs equal as a whole are settled by their order after a sort. Where
different runs share a file, their words are streamed, by ascending ID, through
the suffix automaton of all earlier ones. It gives the matching statistics: the
longest passage ending at each word that the reference contains. Maximal spans
of at least a window are removed, and the run then joins the automaton. Shards
stay where they are built, since all of them together are as large as the
corpus and can't be sent to every executor.

A file with very many different runs is compared window by window in a
distributed sort instead.

Words are separated by ASCII white space and compared unchanged. Null texts have
no words. Documents without an ID come after all others, in the order of a hash.
Repeated rows have one ID and do not remove each other; different texts need
different IDs. Documents are judged on the input, not on what is left. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise, row_key
from ledgerlens.llm.windows import BYTE_VALUES, RUN_SCHEMA, Hasher, compare_neighbours, cut_runs, fetch_runs, merge_spans

WINDOW = 13
GRAM = 4
# Files with more different runs than this are compared window by window.
CROWDED_FILE = 2000
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends."""
    edges = np.flatnonzero(np.diff(_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, spans: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """A hash of each word of a text, whose ``spans`` may be known already."""
    return Hasher(BYTE_VALUES[np.frombuffer(text, np.uint8)]).spans(*(spans or word_spans(text)))


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        target = self.next[state][word]
        if self.length[target] != self.length[state] + 1:
            copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1)
            while state >= 0 and self.next[state].get(word) == target:
                self.next[state][word] = copy
                state = self.link[state]
            self.link[target] = copy
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def spans(self, words: list[bytes], window: int) -> list[tuple[int, int]]:
        """Spans of at least ``window`` words that the automaton contains, by where they end."""
        state = matched = 0
        found = []
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= window:
                if found and found[-1][0] == i - matched:
                    found.pop()
                found.append((i - matched, i))
        return found


def _later(runs: DataFrame) -> DataFrame:
    """Mark runs ``covered`` by an equal one of an earlier document, and ``partial`` if others share their file."""

    def compare(batches):
        first_doc = 0

        def mark(table: pa.Table, before: pa.Table, after: pa.Table) -> pa.Table:
            nonlocal first_doc
            key, content, doc = (table[c].to_numpy() for c in ("key", "content", "doc"))
            near = [{c: (t[c].fill_null(0).to_numpy(), t[c].is_valid().to_numpy()) for c in ("key", "content")} for t in (before, after)]
            file = [(n["key"][0] == key) & n["key"][1] for n in near]
            opens = np.where(file[0] & (near[0]["content"][0] == content), -1, np.arange(len(key)))
            opens = np.maximum.accumulate(opens)
            first = np.where(opens >= 0, doc[opens], first_doc)
            first_doc = first[-1]
            covered, partial = first < doc, (file[0] | file[1]) & (first == doc)
            marked = table.append_column("covered", pa.array(covered)).append_column("partial", pa.array(partial))
            return marked.filter(pa.array(covered | partial))

        return compare_neighbours(batches, mark)

    ordered = runs.repartition("key").sortWithinPartitions("key", "content", "doc")
    return ordered.mapInArrow(compare, f"{RUN_SCHEMA}, covered boolean, partial boolean")


def _stream_shards(fragments: DataFrame, window: int) -> DataFrame:
    """Spans that each fragment shares with fragments of earlier documents in its file."""

    def stream(batches):
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("key", "doc", "start", "text"))))
        found = []
        for _, shard in groupby(rows, key=lambda r: r[0]):
            automaton = Automaton()
            for doc, parts in groupby(shard, key=lambda r: r[1]):
                parts = [(start, text.split(b" ")) for _, _, start, text in parts]
                found += [(doc, start + a, start + b) for start, words in parts for a, b in automaton.spans(words, window)]
                for _, words in parts:
                    automaton.add(words)
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found):
        doc, start, end = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return pa.record_batch([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["doc", "start", "end"])

    ordered = fragments.repartition("key").sortWithinPartitions("key", "doc", "start")
    return ordered.mapInArrow(stream, "doc long, start int, end int")


def _single_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Every window of the fragments as a run of its own, filed under its hash."""

    def cut(batches):
        for batch in batches:
            for doc, start, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "text"))):
                words = word_hashes(text)
                at = np.arange(len(words) - window + 1)
                hashes = pa.array(Hasher(words).spans(at, at + window).view(np.int64))
                columns = [hashes, pa.array(np.full(len(at), doc)), pa.array((at + start).astype(np.int32)), pa.array(np.ones(len(at), np.int32)), hashes, pa.array(np.zeros(len(at), bool))]
                yield pa.record_batch(columns, names=["key", "doc", "start", "windows", "content", "again"])

    return fragments.mapInArrow(cut, RUN_SCHEMA)


def copied_spans(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans ``(doc, start, end)`` in words covering windows that start in an earlier document; they may overlap."""
    runs = materialise(_later(cut_runs(texts, word_hashes, window, min(GRAM, window))))
    whole = runs.where("covered").select("doc", "start", (F.col("start") + F.col("windows") + window - 1).alias("end"))
    partial = runs.where("partial")
    fragments = materialise(fetch_runs(partial, texts, window, bytes.split, b" ".join))
    crowded = F.col("size") > CROWDED_FILE
    shared = _stream_shards(fragments.where(~crowded), window)
    single = _later(_single_windows(fragments.where(crowded), window)).where("covered")
    return whole.union(shared).union(single.select("doc", "start", F.col("start") + window))


def _order(doc_id: str = "doc_id") -> Column:
    """The document's ID; those without one get numbers after all others."""
    return F.coalesce(F.col(doc_id), F.lit(1 << 62) + F.pmod(row_key(doc_id), F.lit(1 << 62)))


def without_copied_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``n_words``, ``n_removed`` and ``kept`` (remaining words)."""

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string,kept_sha256:string>")
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = []
        for t, s, e in zip(texts, starts, ends):
            words = kept = (t.as_py() or "").encode().split()
            if s.is_valid and len(s):
                spans = merge_spans(np.stack([s.values.to_numpy(), e.values.to_numpy()], axis=1))
                edges = [0, *spans.ravel().tolist(), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            left = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), left.decode(), hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        types = pa.int64(), pa.int64(), pa.string(), pa.string()
        return pa.StructArray.from_arrays(list(map(pa.array, columns, types)), ["n_words", "n_removed", "kept", "kept_sha256"])

    texts = docs.select(_order().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    spans = copied_spans(texts, window).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(_order().alias("key"), F.struct("*").alias("doc"))
    joined = rows.join(spans.withColumnRenamed("doc", "key"), "key", "left")
    return joined.select("doc", cut("doc.text", "spans.start", "spans.end").alias("left")).select("doc", "left.*")
