"""The quality classifier on held-out labels, against a plain formula, and on odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import discriminant
from ledgerlens.llm.jobs import document_quality
from tests.llm.corpus import prose


def labelled(spark, texts):
    docs = spark.createDataFrame([(t, k) for t, k in texts], "text string, label int")
    return docs.select("*", discriminant.measure().alias("stats"))


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scores = document_quality(spark, folder)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    poor = [r for r in rows if r.quality == 0]
    assert len(poor) > 10 and len(rows) - len(poor) > 50
    assert sum(r.predicted != r.quality for r in rows) <= 0.03 * len(rows)
    assert sum(r.predicted == 0 for r in poor) >= 0.9 * len(poor)


def test_scores_are_density_differences(spark):
    texts = [(prose(i, 30 + 5 * i), 1) for i in range(30)] + [(prose(i, 3) * (i + 2) + "!!", 0) for i in range(20)]
    rows = labelled(spark, texts)
    model = discriminant.learn(rows)
    stats = np.array([discriminant.statistics(t) for t, _ in texts])
    label = np.array([k for _, k in texts])
    within = sum((label == k).mean() * stats[label == k].var(axis=0) for k in (0, 1))
    logs = []
    for k in (0, 1):
        own = stats[label == k]
        cov = 0.7 * np.cov(own.T, bias=True) + np.diag(0.3 * within + 1e-9)
        gap = stats - own.mean(axis=0)
        distance = (gap @ np.linalg.inv(cov) * gap).sum(axis=1)
        logs.append(np.log((label == k).mean()) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * distance)
    want = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
    got = dict(rows.select("text", discriminant.quality(model)).collect())
    assert np.allclose([got[t] for t, _ in texts], want, atol=1e-6)


def test_missing_labels_and_odd_texts(spark):
    odd = labelled(spark, [(None, 1), ("", None), ("é" * 100_000, 1), ("\n\n", 7), ("x", 1), ("x", 1)])
    assert discriminant.learn(odd) is None and discriminant.learn(odd.limit(0)) is None
    assert {r[0] for r in odd.select(discriminant.quality(None)).collect()} == {0.5}
    model = discriminant.learn(odd.unionByName(labelled(spark, [("!!!", 0)])))
    scores = odd.select(discriminant.quality(model).alias("s"))
    assert scores.where(F.col("s").between(0, 1)).count() == 6
