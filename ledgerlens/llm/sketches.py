"""Document fingerprints from which the differing paragraphs of two versions can be recovered.

A text is cut into paragraphs, and long ones further at words chosen by their
hash, so that an edit changes only the pieces it touches. The pieces' digests go
into an invertible Bloom lookup table: each digest is added to three cells that
keep a count, the XOR of digests and the XOR of check values. Subtracting two
tables cancels what both texts share. Cells that hold one digest are peeled off
until nothing is left, which yields exactly the pieces in which the texts
differ. Tables grow with their texts, in steps of four, and a larger one folds onto a
smaller one. Stored fingerprints give back the pieces changed by an edit to about a third of a
text (:func:`recover`). If a table can't be emptied, both texts get one four times larger.

The likeness of two texts is the share of their pieces that both have. Null
texts count as empty; two empty texts are alike.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ledgerlens.llm.windows import BYTE_VALUES, Hasher, mix

CELLS = 24
GROWTH = 4
# One word in so many ends a piece, besides the ends of paragraphs.
PIECE_WORDS = 16
_TOGETHER = 256
_SALTS = np.arange(1, 4, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_CELL = np.dtype([("count", "<i4"), ("key", "<u8"), ("check", "<u4")])


def pieces(text: bytes) -> np.ndarray:
    """Digests of a text's distinct pieces."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    hasher = Hasher(BYTE_VALUES[data])
    spaces = np.flatnonzero(data == 32)
    words = hasher.spans(np.concatenate([[0], spaces[:-1] + 1])[: len(spaces)], spaces)
    cuts = np.union1d(np.flatnonzero(data == 10), spaces[words % np.uint64(PIECE_WORDS) == 0])
    edges = np.unique(np.concatenate([[0], cuts + 1, [len(data)]]))
    return np.unique(hasher.spans(edges[:-1], edges[1:]))


class Tables:
    """Lookup tables of many texts, ``cells`` long each, one after another.

    All sizes are ``CELLS`` times a power of ``GROWTH``, so a table folds onto a smaller one.
    """

    def __init__(self, cells: np.ndarray):
        self.cells, self.starts = cells, np.cumsum(cells) - cells
        self.count = np.zeros(cells.sum(), dtype=np.int64)
        self.keys = np.zeros(cells.sum(), dtype=np.uint64)
        self.checks = np.zeros(cells.sum(), dtype=np.uint64)

    @classmethod
    def of(cls, sets: list[np.ndarray], cells: np.ndarray | None = None) -> Tables:
        """Tables of sets of digests; without ``cells``, each has at least one cell for every digest."""
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        tables = cls(enough_cells(sizes) if cells is None else cells)
        owner = np.repeat(np.arange(len(sets)), sizes)
        tables.add(owner, np.concatenate(sets), np.ones(len(owner), dtype=np.int64))
        return tables

    def add(self, owner: np.ndarray, keys: np.ndarray, times: np.ndarray) -> None:
        third, start = self.cells[owner] // 3, self.starts[owner]
        for j in range(3):
            place = mix(keys + _SALTS[j]) % third.astype(np.uint64)
            self._put(start + j * third + place.astype(np.int64), times, keys, check(keys))

    def _put(self, at: np.ndarray, count: np.ndarray, keys: np.ndarray, checks: np.ndarray) -> None:
        np.add.at(self.count, at, count)
        np.bitwise_xor.at(self.keys, at, keys)
        np.bitwise_xor.at(self.checks, at, checks)

    def less(self, other: Tables) -> Tables:
        """What is left when ``other`` is subtracted, in tables of the smaller size of each pair."""
        left = Tables(np.minimum(self.cells, other.cells))
        for tables, sign in ((self, 1), (other, -1)):
            owner = np.repeat(np.arange(len(tables.cells)), tables.cells)
            part, place = np.divmod(np.arange(len(owner)) - tables.starts[owner], tables.cells[owner] // 3)
            third = left.cells[owner] // 3
            left._put(left.starts[owner] + part * third + place % third, sign * tables.count, tables.keys, tables.checks)
        return left

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests: their table, themselves, and 1 or -1 for added or subtracted; then, which tables were emptied."""
        owner_of = np.repeat(np.arange(len(self.cells)), self.cells)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero((np.abs(self.count) == 1) & (self.checks == check(self.keys)))
            if not len(at):
                break
            rows = np.unique(np.rec.fromarrays([owner_of[at], self.keys[at], self.count[at]]))
            found.append((rows["f0"], rows["f1"], rows["f2"]))
            self.add(rows["f0"], rows["f1"], -rows["f2"])
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        return *map(np.concatenate, zip(*found)), np.bincount(owner_of[left], minlength=len(self.cells)) == 0

    def encode(self) -> list[str]:
        """Each table as text: counts, digests and check values of its cells."""
        cells = np.rec.fromarrays([self.count, self.keys, self.checks]).astype(_CELL)
        return [base64.b64encode(cells[i : i + n].tobytes()).decode() for i, n in zip(self.starts, self.cells)]

    @classmethod
    def decode(cls, fingerprints: list[str]) -> Tables:
        parts = [np.frombuffer(base64.b64decode(f), _CELL) for f in fingerprints]
        tables, cells = cls(np.array([len(p) for p in parts], dtype=np.int64)), np.concatenate(parts)
        tables._put(np.arange(len(cells)), cells["count"].astype(np.int64), cells["key"], cells["check"].astype(np.uint64))
        return tables


def check(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell a cell with one digest from one with several."""
    return mix(~keys) >> np.uint64(32)


def enough_cells(digests: np.ndarray) -> np.ndarray:
    """The smallest size of a table with a cell for each digest."""
    cells = np.full(len(digests), CELLS)
    while (small := cells < digests).any():
        cells[small] *= GROWTH
    return cells


def _lists(owner: np.ndarray, digests: np.ndarray, n: int) -> pa.Array:
    """The digests of each of ``n`` owners, ascending."""
    digests = digests.view(np.int64)
    order = np.lexsort((digests, owner))
    edges = np.searchsorted(owner[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(digests[order]))


def differences(a: list[np.ndarray], b: list[np.ndarray], left: Tables) -> tuple[pa.Array, pa.Array]:
    """Digests that only ``a`` and only ``b`` have, for paired sets, peeled from what is ``left`` of their tables.

    Pairs whose table can't be emptied get larger ones, until all are.
    """
    found, open_ = [], np.arange(len(a))
    while len(open_):
        owner, digests, sides, emptied = left.peel()
        done = emptied[owner]
        found.append((open_[owner[done]], digests[done], sides[done]))
        open_, cells = open_[~emptied], left.cells[~emptied] * GROWTH
        if len(open_):
            left = Tables.of([a[i] for i in open_], cells).less(Tables.of([b[i] for i in open_], cells))
    owner, digests, sides = map(np.concatenate, zip(*found))
    return tuple(_lists(owner[sides == s], digests[sides == s], len(a)) for s in (1, -1))


def likeness(a: list[np.ndarray], b: list[np.ndarray], only_a: pa.Array, only_b: pa.Array) -> np.ndarray:
    """Share of common pieces of paired texts, given the pieces that only one of them has."""
    differing = sum(np.diff(x.offsets.to_numpy()) for x in (only_a, only_b))
    shared = (np.array([len(x) + len(y) for x, y in zip(a, b)]) - differing) / 2
    return np.where(shared + differing > 0, shared / np.maximum(shared + differing, 1), 1.0)


@F.arrow_udf(StructType().add("removed", ArrayType(LongType())).add("added", ArrayType(LongType())))
def recover(fingerprint: pa.Array, other: pa.Array) -> pa.Array:
    """Column: digests of the pieces that only the first and only the second of two fingerprinted texts have.

    Null if a fingerprint is, or if the texts differ in more pieces than the smaller fingerprint can give back.
    """
    known = np.flatnonzero(pc.and_(fingerprint.is_valid(), other.is_valid()).to_numpy(zero_copy_only=False))
    lists, complete = [pa.array([[]] * len(fingerprint), pa.list_(pa.int64()))] * 2, np.zeros(len(fingerprint), dtype=bool)
    if len(known):
        first, second = (Tables.decode(f.take(known).to_pylist()) for f in (fingerprint, other))
        owner, digests, sides, emptied = first.less(second).peel()
        lists = [_lists(known[owner[sides == s]], digests[sides == s], len(fingerprint)) for s in (1, -1)]
        complete[known] = emptied
    return pa.StructArray.from_arrays(lists, ["removed", "added"], mask=pa.array(~complete))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def with_following(docs: DataFrame) -> DataFrame:
    """Rows ``doc_id, text, bucket, tail`` such that each document's successor is in its bucket.

    Documents are ordered by descending ID, without ID last, and cut into
    buckets. The first document of a bucket is repeated as the ``tail`` of the
    one before it, and the very first as that of the last.
    """
    rank = F.coalesce("doc_id", F.lit(-(1 << 63)))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(rank.cast("double").alias("rank"))
    bounds = sorted(set(ids.approxQuantile("rank", [i / parts for i in range(1, parts)], 0.2 / parts)))

    @F.arrow_udf("long")
    def bucket(ranks: pa.Array) -> pa.Array:
        return pa.array(len(bounds) - np.searchsorted(bounds, ranks.to_numpy(zero_copy_only=False).astype(float)))

    rows = docs.select("doc_id", "text", rank.alias("rank"))
    placed = rows.withColumn("bucket", bucket("rank")).withColumn("tail", F.lit(False))
    first = sorted((r["bucket"], r["rank"]) for r in placed.groupBy("bucket").agg(F.max("rank").alias("rank")).collect())
    if not first:
        return placed
    tails = [(rank, before) for (_, rank), (before, _) in zip(first, first[-1:] + first[:-1])]
    tails = docs.sparkSession.createDataFrame(tails, "rank long, bucket long")
    repeated = rows.join(F.broadcast(tails), "rank").select("doc_id", "text", "rank", "bucket", F.lit(True))
    return placed.union(repeated)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and its edited version, how alike they and neighbours are, and the pieces that the edit changed."""
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, removed array<long>, added array<long>"
    )

    def results(pairs):
        ids, texts, following = zip(*pairs)
        versions = [edited(t, n) for t, n in zip(texts, following)]
        own, other, after = ([pieces(t.encode()) for t in x] for x in (texts, versions, following))
        first, second, third = map(Tables.of, (own, other, after))
        changed, apart = differences(own, other, first.less(second)), differences(own, after, first.less(third))
        columns = [
            pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array(hashlib.sha256(v.encode()).hexdigest() for v in versions),
            pa.array(first.encode()), pa.array(second.encode()),
            pa.array(likeness(own, other, *changed)), pa.array(likeness(own, after, *apart)), *changed,
        ]
        return pa.record_batch(columns, names=[c.split()[0] for c in schema.split(", ")])

    def walk(batches):
        last, pairs = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("bucket", "tail", "doc_id", "text"))):
                bucket, tail, doc_id, text = (v.as_py() for v in row)
                if last and last[0] == bucket:
                    pairs.append((last[1], last[2], text or ""))
                last = None if tail else (bucket, doc_id, text or "")
                if len(pairs) == _TOGETHER:
                    yield results(pairs)
                    pairs = []
        if pairs:
            yield results(pairs)

    rows = with_following(docs)
    ordered = rows.repartition("bucket").sortWithinPartitions("bucket", "tail", F.desc("rank"), F.xxhash64("text"))
    return ordered.select("bucket", "tail", "doc_id", "text").mapInArrow(walk, schema)
