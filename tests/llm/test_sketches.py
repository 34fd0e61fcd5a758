"""Fingerprints and likeness against sets of pieces compared directly."""

import hashlib

import pytest

from ledgerlens.llm.sketches import compare_versions, edited, pieces, recover
from tests.llm.corpus import SCHEMA, prose


def direct(a, b):
    a, b = (set(pieces(t.encode()).tolist()) for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_against_direct_comparison(spark):
    texts = [prose(i, 5 + i * 17 % 400).replace(" w1", "\nw1") for i in range(60)]
    texts += [texts[3], texts[3], None, "", None, "é" * 10, "a", prose(77, 9000), texts[5] + "\nnew"]
    docs = spark.createDataFrame([(i * 3, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"] // 3: r for r in compare_versions(docs.repartition(5)).collect()}
    assert len(found) == len(texts)
    prints = {}
    for i, text in enumerate(t or "" for t in texts):
        after = texts[i - 1] or ""
        version = edited(text, after)
        r = found[i]
        assert r["n_chars"] == len(text) == len(version) or len(after) < len(text) // 3
        assert r["edited_sha256"] == hashlib.sha256(version.encode()).hexdigest()
        assert r["near_edited"] == pytest.approx(direct(text, version))
        assert r["near_next"] == pytest.approx(direct(text, after))
        before, now = (set(pieces(t.encode()).view("int64").tolist()) for t in (text, version))
        assert (r["removed"], r["added"]) == (sorted(before - now), sorted(now - before))
        prints.setdefault(text, set()).add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())
    assert len({p for s in prints.values() for p in s}) == len(prints)


def test_single_row_missing_ids_and_empty_table(spark):
    one = spark.createDataFrame([(None, "a b", None, None, None)], SCHEMA)
    assert [(r["doc_id"], r["near_next"]) for r in compare_versions(one).collect()] == [(None, 1.0)]
    assert compare_versions(one.limit(0)).count() == 0


def test_stored_fingerprints_give_back_what_changed(spark):
    texts = [prose(i, n) for i, n in enumerate([0, 3, 200, 900, 4000, 20_000])]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = compare_versions(docs).select("*", recover("fingerprint", "edited_fingerprint").alias("r")).collect()
    assert len({len(r["fingerprint"]) for r in found}) > 2
    given = [r for r in found if r["r"] is not None]
    assert len(given) >= 5
    assert all((r["r"]["removed"], r["r"]["added"]) == (r["removed"], r["added"]) for r in given)


def test_texts_too_different_and_missing_fingerprints(spark):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate([prose(1, 22_000), prose(2, 22_000), "a b"])], SCHEMA)
    prints = {r["doc_id"]: r["fingerprint"] for r in compare_versions(docs).collect()}
    pairs = [(prints[0], prints[1]), (prints[0], prints[2]), (None, prints[2]), (prints[0], None), (prints[2], prints[2])]
    got = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").coalesce(1).select(recover("a", "b")).collect()]
    assert got[:4] == [None] * 4 and tuple(got[4]) == ([], [])
