"""Removal of copied word passages against a dictionary of all windows."""

import hashlib

import pytest

from ledgerlens.llm import automata
from tests.llm.corpus import SCHEMA, WORD, prose


def naive(texts, window):
    first, out = {}, []
    split = [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j : j + window]), i)
    for i, words in enumerate(split):
        gone = set()
        for j in range(len(words) - window + 1):
            if first[tuple(words[j : j + window])] < i:
                gone |= set(range(j, j + window))
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def texts():
    a, b = prose(1, 60).split(), prose(2, 50).split()
    lists = [a, a, a[:20] + b + a[20:], b[5:40] + prose(3, 4).split() + a[10:40], b + b, ["k"] * 90, ["k"] * 12, ["k"] * 30]
    lists += [prose(i, 6).split() + a[i : i + 15] + prose(i + 40, 6).split() for i in range(4, 30)]
    return [" ".join(w) for w in lists] + [None, "", "\t" + "\n".join(a[:14]) + " É\x1cx", prose(1, 60).upper()]


@pytest.mark.parametrize(("window", "crowded"), [(13, 2000), (13, 2), (3, 2000)])
def test_against_all_windows(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(automata, "CROWDED_FILE", crowded)
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts())], SCHEMA)
    found = {
        r["doc"]["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"])
        for r in automata.without_copied_passages(docs.withColumnRenamed("extra", "key"), window).collect()
    }
    assert found == dict(enumerate(naive(texts(), window)))


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = prose(1, 30)
    rows = [(2, text, None, None, None)] * 2 + [(None, text, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = automata.without_copied_passages(docs).collect()
    assert sorted((r["n_removed"], r["doc"]["doc_id"]) for r in found) == [(0, 2), (0, 2), (30, None)]
    assert automata.without_copied_passages(docs.limit(0)).count() == 0
