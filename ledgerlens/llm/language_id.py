"""Language identification by prediction by partial matching (PPM).

For each language, byte contexts of up to ``ORDER`` bytes form a tree with the
counts of the bytes that followed them. A byte is coded in the longest context
that is known; if it never followed there, an escape is paid and the next
shorter context is tried, down to a uniform code over all bytes. The language
whose frozen statistics give a text the shortest code wins.

The trees are learned from a bounded sample of labelled documents
(``DOCS_PER_LANGUAGE`` expected per language, picked by a hash of the ID), then
compiled into one table of exact code lengths per context and byte, so that a
whole text is scored by two table lookups per byte.

Null texts and texts without a letter are undetermined (``und``, score 0). So
is every text if no document with text is labelled. Ties go to the first language by name.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
DOCS_PER_LANGUAGE = 1500
UNDETERMINED = "und"
_CHUNK = 1 << 18


@dataclass(frozen=True)
class Model:
    """Frozen statistics of all languages, ready for lookup."""

    languages: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 stands for every byte never seen in learning
    contexts: np.ndarray  # three symbols -> context number
    bits: np.ndarray  # [context, symbol, language] -> code length


def count_grams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Counts of byte runs of ``ORDER + 1`` per language, each text padded with leading spaces."""

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            texts = np.array([(t or "").encode() for t in batch.column("text").to_pylist()], dtype=object)
            for lang in sorted(set(langs)):
                padded = [b" " * ORDER + t for t in texts[langs == lang]]
                data = np.frombuffer(b"".join(padded), np.uint8).astype(np.uint32)
                grams = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
                # Runs that end in the next text's padding cross a border.
                starts = np.cumsum([len(t) for t in padded])[:-1, None]
                grams = np.delete(grams, (starts - ORDER + np.arange(ORDER)).ravel())
                grams, n = np.unique(grams, return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n.astype(np.int64))],
                    names=["lang", "gram", "n"],
                )

    rows = labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    table = rows.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs, grams, n = (table.column(c).to_numpy(zero_copy_only=False) for c in ("lang", "gram", "n"))
    return {
        lang: np.stack([grams[langs == lang], n[langs == lang]]).astype(np.int64)
        for lang in sorted(set(langs))
    }


def compile_model(grams: dict[str, np.ndarray]) -> Model:
    """Turn gram counts into code lengths, escaping with probability distinct / (total + distinct)."""
    seen = np.unique(np.concatenate([(g[0][:, None] >> np.array([24, 16, 8, 0])).ravel() & 255 for g in grams.values()]))
    symbols = np.zeros(256, dtype=np.int32)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    power = size ** np.arange(ORDER, -1, -1)
    coded = {
        lang: ((symbols[(g[0][:, None] >> np.array([24, 16, 8, 0])) & 255] * power).sum(axis=1), g[1])
        for lang, g in grams.items()
    }
    # Contexts of every length get a number; an unknown one takes that of its longest known suffix.
    numbers, rows = np.zeros(1, dtype=np.int32), [np.full((1, size, len(grams)), 8.0, np.float32)]
    for k, (code, n) in enumerate(coded.values()):
        rows[0][0, :, k] = _refine(np.full(size, 8.0)[None], np.bincount(code % size, n, size)[None])[0]
    total = 1
    for order in range(1, ORDER + 1):
        span = size**order
        known = np.unique(np.concatenate([code // size % span for code, _ in coded.values()]))
        shorter = numbers[np.arange(span) % (span // size)]
        # Half the width of the sums: the driver holds a table of this size once only.
        level = np.concatenate(rows)[shorter[known]]
        for k, (code, n) in enumerate(coded.values()):
            at = np.searchsorted(known, code // size % span) * size + code % size
            follow = np.bincount(at, n, len(known) * size).reshape(len(known), size)
            level[:, :, k] = _refine(level[:, :, k], follow)
        rows.append(level)
        numbers = shorter.copy()
        numbers[known] = np.arange(total, total + len(known))
        total += len(known)
    return Model(list(grams), symbols, numbers, np.concatenate(rows))


def _refine(shorter: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Code lengths in contexts with counts ``follow``, given those of the next shorter contexts."""
    total, distinct = follow.sum(axis=1, keepdims=True), (follow > 0).sum(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        coded = np.where(
            follow > 0, -np.log2(follow / (total + distinct)), shorter - np.log2(distinct / (total + distinct))
        )
    return np.where(total > 0, coded, shorter)


def code_lengths(model: Model, text: bytes) -> np.ndarray:
    """Bits that each language's model needs for the whole text."""
    data = model.symbols[np.frombuffer(b" " * ORDER + text, np.uint8)]
    size, bits = model.bits.shape[1], np.zeros(len(model.languages))
    table = model.bits.reshape(-1, len(model.languages))
    for i in range(0, len(data) - ORDER, _CHUNK):
        part = data[i : i + _CHUNK + ORDER]
        context = model.contexts[(part[:-3] * size + part[1:-2]) * size + part[2:-1]]
        bits += table[context * size + part[3:]].sum(axis=0, dtype=np.float64)
    return bits


def learn(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model | None:
    """Learn from documents with ``doc_id``, a ``text`` that is not empty and a non-null ``lang``; None if there are none."""
    labelled = docs.where("lang is not null and text <> ''")
    rates = {r["lang"]: docs_per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return None
    rate = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return compile_model(count_grams(labelled.where(draw < rate)) or count_grams(labelled))


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> Column:
    """Column of structs ``lang`` and ``score``, the winner's share of the languages' likelihoods."""
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return undetermined
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def winner(texts: pa.Array) -> pa.Array:
        model = shared.value
        langs, scores = [], []
        for t in texts:
            bits = code_lengths(model, (t.as_py() or "").encode())
            best = int(bits.argmin())
            langs.append(model.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.when(F.col(text).rlike(r"\p{L}"), winner(F.col(text))).otherwise(undetermined)
