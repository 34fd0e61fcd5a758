"""Clustering with pivots against comparing every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerlens.llm import pivot_clusters as pv

SCHEMA = "vec_id long, embedding array<float>, far string"


def naive(rows, k, rounds):
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    by_hash = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in by_hash[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        own = [j for _, j in assign()]
        for j in range(len(centres)):
            of = [v for (_, v), o in zip(kept, own) if o == j]
            if of:
                centres[j] = [sum(c) // len(of) for c in zip(*of)]
    return sorted((i is None, i or 0, j, d) for (i, _), (d, j) in zip(kept, assign())), centres


def made_up_vectors(n):
    draw = random.Random(5)
    middles = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    return [[float(np.float32(m + draw.gauss(0, 0.2))) for m in draw.choice(middles)] for _ in range(n)]


@pytest.mark.parametrize(("n", "k"), [(150, 12), (5, 12)])
def test_against_all_distances(spark, n, k):
    vectors = made_up_vectors(n)
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    rows += [(i + n, vectors[0], None) for i in range(40)] + [rows[1], (None, vectors[2], None)]
    rows += [(900, None, None), (901, [], None), (902, vectors[0][:63], None), (903, [None, *vectors[0][1:]], None)]
    rows += [(904, [math.nan, *vectors[0][1:]], None), (905, [math.inf, *vectors[0][1:]], None), (906, [0.0] * 64, None)]
    found = pv.cluster(spark.createDataFrame(rows, SCHEMA).repartition(3), seed="2", centroids=k)
    want, centres = naive(rows, k, pv.ROUNDS)
    got = sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in found.vectors.collect())
    assert got == want
    stored = {r.cluster: (r.centroid, r.inertia) for r in found.centroids.collect()}
    assert stored == {j: (c, sum(d for _, _, own, d in want if own == j)) for j, c in enumerate(centres)}


def test_pivots_rule_out_most_comparisons(monkeypatch):
    vectors = np.floor(256 * np.array(made_up_vectors(400))).astype(np.int64)
    centres, pivots = vectors[:40], pv.spread_out(vectors[:40], 8)
    far = np.sqrt(pv.squared_distances(vectors[:, None], pivots[None]))
    measured = []
    exact = pv.squared_distances
    monkeypatch.setattr(pv, "squared_distances", lambda a, b: (measured.append(exact(a, b).size), exact(a, b))[1])
    own, distance = pv.nearest(vectors, far, centres, pivots)
    every = exact(vectors[:, None], centres[None])
    assert (distance == every.min(axis=1)).all() and (own == every.argmin(axis=1)).all()
    assert sum(measured) < every.size / 1.5


def test_empty_table_and_huge_components(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert pv.cluster(nothing, "2").vectors.count() == pv.cluster(nothing, "2").centroids.count() == 0
    with pytest.raises(Exception, match="64-bit"):
        pv.cluster(spark.createDataFrame([(1, [1e9] * 64, None)], SCHEMA), "2")
