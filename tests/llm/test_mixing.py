"""Source mixing against a plain water-filling loop."""

import pytest

from ledgerlens.llm.mixing import mix, plan_mix
from tests.llm.corpus import SCHEMA, WORD, prose


def naive_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] >= 3 * sizes[s]}
        if not full:
            return target | {s: share * weight[s] for s in open_}
        for s in full:
            target[s] = 3 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def corpus():
    docs = []
    for s, n in (("a", 3), ("b", 60), ("c", 200), ("d", 5), (None, 40), ("é", 1)):
        docs += [(len(docs) + i, prose(len(docs) + i, 1 + i % 9), "en", s, None) for i in range(n)]
    return docs + [(900, None, None, "b", "x"), (901, "", None, "empty", None), (902, " \n ", None, "c", None)]


def test_targets_and_copies(spark):
    rows = corpus()
    found = plan_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    want = naive_targets(sizes)
    assert len(found) == len(rows)
    taken = {}
    for r in found:
        source = r["doc"]["source"]
        assert r["target"] == pytest.approx(want[source])
        assert 0 <= r["copies"] <= 3
        taken[source] = taken.get(source, 0) + r["copies"] * r["size"]
    assert sum(want.values()) == pytest.approx(sum(sizes.values()))
    assert taken["c"] == pytest.approx(want["c"], rel=0.25)
    assert taken["a"] == 3 * sizes["a"]


def test_mix_repeats_rows_and_agrees_on_reruns(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA).withColumnRenamed("extra", "copies")
    first, second = mix(docs), mix(docs.repartition(5))
    assert first.columns == docs.columns
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0
