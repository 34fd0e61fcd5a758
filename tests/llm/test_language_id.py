"""Language identification: held-out accuracy, and code lengths against a direct PPM coder."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_id
from tests.llm.corpus import SCHEMA

SYLLABLES = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["ção", "lh", "est", "ou"]}


def made_up(lang, seed, n):
    parts = SYLLABLES[lang]
    return " ".join(parts[(seed * 7 + i * i) % 4] + parts[(seed + i * 3) % 4] for i in range(n))


def direct_bits(texts, text):
    """Bits for ``text`` when each byte walks from its longest known context to shorter ones."""
    follow = {}
    for t in texts:
        data = b"   " + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                follow.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, bits = b"   " + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            counts = follow.get(data[i - k : i])
            if counts is None:
                continue
            total = sum(counts.values()) + len(counts)
            if data[i] in counts:
                bits -= math.log2(counts[data[i]] / total)
                break
            bits -= math.log2(len(counts) / total)
        else:
            bits += 8
    return bits


def test_code_lengths(spark):
    rows = [(i, made_up(lang, i, 20), lang, None, None) for i in range(6) for lang in SYLLABLES]
    model = language_id.learn(spark.createDataFrame(rows, SCHEMA))
    for text in ("kalo miren", "verung schei estou", "zzz 123", "", "ção"):
        want = [direct_bits([r[1] for r in rows if r[2] == lang], text) for lang in model.languages]
        assert language_id.code_lengths(model, text.encode()) == pytest.approx(np.array(want), rel=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, made_up(lang, i, 30), lang, None, None) for i in range(40) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1").select("lang", language_id.identify(docs, model).alias("f")).collect()
    assert sum(r["lang"] == r["f"]["lang"] for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "12 34 !", "aa", None, None), (3, "", None, None, None)], SCHEMA)
    assert {tuple(r["f"]) for r in odd.select(language_id.identify(odd, model).alias("f")).collect()} == {("und", 0.0)}
    assert language_id.learn(odd.where("lang is null")) is None
    assert language_id.learn(odd.where("doc_id <> 2").withColumn("lang", F.lit("aa"))) is None
    some = language_id.learn(odd.withColumn("lang", F.concat(F.lit("l"), "doc_id")))
    assert some.languages == ["l2"]
