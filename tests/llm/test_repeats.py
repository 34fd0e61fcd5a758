"""Removal of repeated byte passages against a dictionary of all windows."""

import hashlib
from collections import Counter

import pytest

from ledgerlens.llm import repeats
from tests.llm.corpus import SCHEMA, prose


def naive(texts, window):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = bytes(gone).replace(b"\0", b" ").split()
        out.append((len(d), sum(gone), len(spans), hashlib.sha256(kept).hexdigest()))
    return out


def texts():
    a, b, c = prose(1, 80), prose(2, 60), prose(3, 12)
    out = [a, a, a[:300] + b + a[300:], b[40:320] + c + a[100:330], b, None, "", "short", "é" * 500, "x" + "é" * 150, "ab" * 400, "Sich " * 60, prose(77, 9) + " Ja nein" * 40]
    out += [prose(i, 5) + a[i * 3 : i * 3 + 205] + prose(i + 50, 5) for i in range(20)]  # one passage in many settings
    out += [a[:150] + str(i) + a[150:] for i in range(10)]
    return out + [prose(i, 30) for i in range(100, 110)]


@pytest.mark.parametrize(("window", "crowded", "refilings"), [(200, 2000, 6), (200, 3, 2), (200, 3, 0), (41, 2000, 6)])
def test_against_all_windows(spark, monkeypatch, window, crowded, refilings):
    monkeypatch.setattr(repeats, "CROWDED_FILE", crowded)
    monkeypatch.setattr(repeats, "REFILINGS", refilings)
    monkeypatch.setattr(repeats, "_CHUNK", 3000)
    rows = [(i, t, None, None, None) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "kept")
    found = {
        r["doc"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
        for r in repeats.without_repeats(docs, window).collect()
    }
    assert found == dict(enumerate(naive(texts(), window)))


def test_repeated_rows_and_empty_table(spark):
    rows = [(None, prose(1, 60), None, None, None)] * 2 + [(None, prose(2, 60), None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["n_removed"] == r["n_bytes"] for r in repeats.without_repeats(docs).collect()) == [False, True, True]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_maximal_repeats_list_all_occurrences():
    texts = [b"1abcdefgh2", b"3abcdefgh4", b"5abcdef6", b"7cdefgh8"]
    found = {
        (length, tuple(sorted(map(tuple, places.tolist()))))
        for length, places in repeats.maximal_repeats(texts, [-1] * 4, 4)
    }
    assert found == {
        (8, ((0, 1), (1, 1))),
        (6, ((0, 1), (1, 1), (2, 1))),
        (6, ((0, 3), (1, 3), (3, 1))),
        (4, ((0, 3), (1, 3), (2, 3), (3, 1))),
    }
