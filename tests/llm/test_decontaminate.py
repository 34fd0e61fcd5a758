"""Benchmark contamination against a search for every window at every place."""

import re

from ledgerlens.llm.decontaminate import contamination, without_benchmark
from tests.llm.corpus import SCHEMA, ascii_lower, prose

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall(ascii_lower(text or ""))


def naive(text, items):
    words, hit, found = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_contamination(spark):
    a, b = prose(1, 25), prose(2, 10)
    items = [(1, a), (12, b), (2, "Été, HELLO w0rld"), (3, "zq"), (4, "pair zz"), (5, None), (6, "..."), (None, prose(3, 12)), (7, a), (7, a), (8, "k " * 12)]
    texts = [
        a, a.upper() + "!", "x " + " ".join(a.split()[3:14]) + " y", " ".join(a.split()[:9]), b + " " + b,
        "it été hello W0RLD", "Été hello w0rld", "ÉTÉ hello w0rld", "one zq", "pair, zz", None, "", prose(3, 40), "k " * 30, prose(9, 200), "İ Ⓐ zq",
    ]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, bench).collect()}
    want = {i: naive(t, items) for i, t in enumerate(texts)}
    assert found == want
    clean = {r["doc_id"] for r in without_benchmark(docs, bench).collect()}
    assert clean == {i for i, w in want.items() if w[1] == 0}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, None)], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, bench).collect()] == [(1, 2, 0, [])]
    assert contamination(docs.limit(0), bench).count() == 0
