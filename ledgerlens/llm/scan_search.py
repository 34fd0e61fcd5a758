"""Rank documents for search items by one automaton that reads the texts, without an index.

All terms of the items go into an Aho-Corasick automaton, each between two guards that
stand for the ends of a term, so that only whole terms match.  It is sent to every task,
reads each text once and counts the terms it meets; a table of terms and items then turns
a document's counts into its score for every item.  A first scan gathers the corpus
statistics, a second one the scores.  Each task keeps the best documents per item only.

Items are taken in blocks whose texts fit one automaton of known size, and each block
meets all documents.  Rows that share an item ID are one item with the terms of all, also
those without one.
Null texts have no terms; items without terms and documents without any of them have no
rank.  Documents of equal score rank by ID, those without one last; a repeated document
ranks as often as it occurs.  Empty tables give an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 10
# Characters of the items that share an automaton; every second one may start a term.
BLOCK_CHARS = 1_000_000
# Documents scored at a time, which bounds a task's memory.
_TOGETHER = 16
_NO_ID = np.iinfo(np.int64).max

# Everything but ASCII digits, ASCII letters and characters beyond ASCII separates terms.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_PLAIN = bytes(b if _TERM.match(bytes([b])) else 32 for b in range(256)).lower()


def plain(text: str | None) -> bytes:
    """The text as bytes, A-Z in lower case and spaces for all separators."""
    return (text or "").encode().translate(_PLAIN)


def _guarded(data: bytes) -> str:
    return " " + data.decode("latin-1") + " "


class Scanner:
    """Counts the terms of some items in texts, and knows which items hold each term."""

    def __init__(self, items: dict[str | None, set[bytes]]):
        self.items = np.array(sorted(items, key=str), dtype=object)
        holders: dict[bytes, list[int]] = {}
        for j, item in enumerate(self.items):
            for term in items[item]:
                holders.setdefault(term, []).append(j)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(holders):
            self.automaton.add_word(_guarded(term), i)
        self.automaton.make_automaton()
        self.held_by = np.concatenate([np.array(h) for h in holders.values()])
        self.first = np.cumsum([0, *map(len, holders.values())])
        self.n_terms = len(holders)

    def count(self, texts: pa.Array) -> Iterator[tuple[int, Counter]]:
        """Number of all terms, and a counter of the known ones, for each text."""
        for text in texts:
            data = plain(text.as_py())
            inside = np.frombuffer(b" " + data, np.uint8) != 32
            yield int(np.count_nonzero(inside[1:] & ~inside[:-1])), Counter(i for _, i in self.automaton.iter(_guarded(data)))

    def add_up(self, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_docs: int) -> np.ndarray:
        """Sum of gains per document and item, from gains per document and term."""
        holders = self.first[terms + 1] - self.first[terms]
        nth = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
        item = self.held_by[np.repeat(self.first[terms], holders) + nth]
        cell = np.repeat(docs, holders) * len(self.items) + item
        # Sums of whole numbers below 2**53 are exact in doubles.
        sums = np.bincount(cell, np.repeat(gains, holders), minlength=n_docs * len(self.items))
        return sums.astype(np.int64).reshape(n_docs, -1)


def _statistics(docs: DataFrame, scanner: Scanner) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms in all of them, and documents per known term."""

    def task(batches):
        documents = terms = 0
        holding = np.zeros(scanner.n_terms, np.int64)
        for batch in batches:
            for n, counts in scanner.count(batch.column("text")):
                documents, terms = documents + (n > 0), terms + n
                holding[list(counts)] += 1
        numbers = np.array([documents, terms, *holding])
        known = np.flatnonzero(numbers)
        yield pa.record_batch([pa.array(known), pa.array(numbers[known])], names=["i", "n"])

    sums = docs.select("text").mapInArrow(task, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
    numbers = np.zeros(scanner.n_terms + 2, np.int64)
    for row in sums.collect():  # one row per known term
        numbers[row["i"]] = row["n"]
    return int(numbers[0]), int(numbers[1]), numbers[2:]


def _rank_block(docs: DataFrame, scanner: Scanner, best: int) -> DataFrame:
    """The best documents of each task for each item: more than are asked for, to be ranked together."""
    documents, length, holding = _statistics(docs, scanner)
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)
    items = scanner.items

    def task(batches):
        # Best scores so far and their documents: a column per item.
        top = [np.zeros((best, len(items)), np.int64), np.full((best, len(items)), _NO_ID)]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for at in range(0, len(ids), _TOGETHER):
                own = ids[at : at + _TOGETHER]
                rows = []
                for row, (n, counts) in enumerate(scanner.count(batch.column("text").slice(at, _TOGETHER))):
                    damping = 10 + 90 * n * documents // length if n else 0
                    rows += [(row, term, tf, damping) for term, tf in counts.items()]
                row, term, tf, damping = np.array(rows, dtype=np.int64).reshape(-1, 4).T
                scores = scanner.add_up(row, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damping)), len(own))
                better = np.flatnonzero((scores.max(axis=0) >= top[0][-1]) & scores.any(axis=0))
                both = np.concatenate([top[0][:, better], scores[:, better]])
                docs_of = np.concatenate([top[1][:, better], np.repeat(own[:, None], len(better), axis=1)])
                order = np.lexsort((docs_of, -both), axis=0)[:best]
                top[0][:, better], top[1][:, better] = (np.take_along_axis(x, order, axis=0) for x in (both, docs_of))
        place, item = np.nonzero(top[0])
        doc = top[1][place, item]
        columns = [pa.array(items[item], pa.string()), pa.array(doc, mask=doc == _NO_ID), pa.array(top[0][place, item])]
        yield pa.record_batch(columns, names=["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(task, "item_id string, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank, doc_id, score.

    ``items`` has item_id and text.  A term of an item weighs more the fewer documents
    hold it, and counts for less the longer a document is.
    """
    queries = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    blocks = -(-(queries.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS)
    found = docs.sparkSession.createDataFrame([], "item_id string, doc_id long, score long")
    for block in range(blocks):
        terms: dict[str | None, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own = set(plain(row["text"]).split())
            if own:
                terms.setdefault(row["item_id"], set()).update(own)
        if terms:
            found = found.unionByName(_rank_block(docs, Scanner(terms), best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")
