"""Language-model scores: exact counts, proper distributions, and held-out texts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import pitman_yor
from ledgerlens.llm.tables import materialise
from tests.llm.corpus import SCHEMA, WORD, ascii_lower

PARTS = ["ka", "lo", "mi", "ren", "tu", "sa"]


def made_up(seed, n):
    """Words of few syllables, of which new ones keep turning up."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(PARTS, 1 + rng.geometric(0.45))) for _ in range(n))


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "SHARD_WORDS", 700)
    texts = [made_up(i, 60) for i in range(60)] + [None, "", "KA ka É\x1c", "zzz " * 400]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc"]["doc_id"]: r for r in pitman_yor.score_texts(docs, F.col("doc_id") % 3 != 1).collect()}
    tokens = [WORD.findall(ascii_lower(t or "")) + [None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 != 1 for w in t)
    total = sum(seen.values())
    assert len(found) == len(texts)
    for i, words in enumerate(tokens):
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert r["score"] < 0
    # Held-out texts are likelier than to a model that has seen other texts.
    other = docs.withColumn("text", F.when(F.col("doc_id") % 3 != 1, F.translate("text", "klmrts", "bcdfgh")).otherwise(F.col("text")))
    stranger = {r["doc"]["doc_id"]: r["score"] for r in pitman_yor.score_texts(other, F.col("doc_id") % 3 != 1).collect()}
    assert all(found[i]["score"] > stranger[i] for i in range(1, 60, 3))


def test_spelling_is_a_distribution():
    data = np.frombuffer(b"   kalo   ka   mika ", np.uint8).astype(np.int64)
    grams, n = np.unique(sum(data[k : len(data) - 3 + k] << 8 * (3 - k) for k in range(4)), return_counts=True)
    model = pitman_yor.Spelling(grams, n)
    every = np.append(256 - np.count_nonzero(model.symbols), np.ones(model.size - 1))
    assert (model.next * every).sum(axis=1) == pytest.approx(np.ones(len(model.next)))
    one = model.log10([bytes([b]) for b in range(256) if b != 32])
    assert model.log10([b"ka", b"zz", b""])[0] > -2 > model.log10([b"zz"])[0]
    assert (10**one).sum() < 1


def test_a_text_s_restaurant_is_a_distribution():
    parent = np.array([0.6, 0.3, 0.1])
    for strength in pitman_yor.TEXT_STRENGTHS:
        total = 0
        for text in itertools.product(range(3), repeat=5):
            words, n = np.unique(text, return_counts=True)
            total += 10 ** (pitman_yor.log_rising(strength * parent[words], n).sum() - pitman_yor.log_rising(strength, 5))
        assert total == pytest.approx(1)
    for x, n in [(1e-9, 1), (1e-9, 9), (0.3, 8), (2.5, 40), (1e4, 100_000)]:
        assert pitman_yor.log_rising(x, n) == pytest.approx(sum(math.log10(x + i) for i in range(n)))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None, None, None)] * 2, SCHEMA)
    rows = pitman_yor.score_texts(docs, F.lit(True)).collect()
    assert [r["n_tokens"] for r in rows] == [3, 3]
    assert pitman_yor.score_texts(docs, F.lit(False)).first()["train_tokens"] == 0
    assert pitman_yor.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_the_order_of_words_counts(spark):
    texts = ["a b c d e f g h"] * 9 + ["a b c d", "d c b a"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc"]["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, F.col("doc_id") < 9).collect()}
    assert found[9] > found[10] + 1


def test_short_texts_share_a_probability_of_one(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "SHARD_WORDS", 20)
    # Different texts share a probability of one, of which short texts of known words have a good part.
    train = ["ka lo ka mi", "lo lo ka", "mi", "ka lo"] * 3
    words = ["ka", "lo", "mi", ""] + [bytes([b]).decode() for b in range(33, 127) if not 65 <= b <= 90]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(train + words)], SCHEMA)
    found = {r["doc"]["doc_id"]: 10 ** r["score"] for r in pitman_yor.score_texts(docs, F.col("doc_id") < len(train)).collect()}
    assert 0.05 < sum(found[i] for i in range(len(train), len(train + words))) < 1


def test_draws_are_binomial_and_follow_their_keys():
    keys = np.arange(200_000)
    for n, p in [(1, 0.3), (6, 0.02), (9, 0.97), (40, 0.5), (5000, 0.001), (100_000, 0.4)]:
        got = pitman_yor.Draws(keys, 0)(keys, np.full(len(keys), n), np.full(len(keys), p))
        assert 0 <= got.min() and got.max() <= n
        assert got.mean() == pytest.approx(n * p, abs=5 * (n * p * (1 - p) / len(keys)) ** 0.5)
        assert got.var() == pytest.approx(n * p * (1 - p), rel=0.05)
        if n < 10:
            want = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
            assert np.bincount(got, minlength=n + 1) / len(keys) == pytest.approx(np.array(want), abs=0.006)
        some = keys[5::7]
        assert (pitman_yor.Draws(some, 0)(np.arange(len(some)), np.full(len(some), n), np.full(len(some), p)) == got[some]).all()


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(i, made_up(i, 80), None, None, None) for i in range(80)], SCHEMA)
    one, many = (
        {r["doc"]["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs.repartition(n), F.col("doc_id") % 3 != 1).collect()}
        for n in (1, 9)
    )
    assert one == pytest.approx(many, rel=1e-6)


def test_each_pair_is_stored_once(spark, monkeypatch):
    rng = np.random.default_rng(3)
    # Made-up texts in which nearly every pair of neighbours is new.
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 3000, 400)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    stored = []

    def keep(df, **options):
        stored.append(materialise(df, **options))
        return stored[-1]

    monkeypatch.setattr(pitman_yor, "materialise", keep)
    assert pitman_yor.score_texts(docs, F.lit(True)).count() == len(texts)
    pairs = len({p for t in texts for p in itertools.pairwise(t.split())})
    assert pairs < sum(t.count() for t in stored if "before" in t.columns) < 1.1 * pairs


def test_held_out_texts_beat_counts_of_single_words(spark):
    rng = np.random.default_rng(8)

    def walk():
        # Each of 60 words is followed by one of three.
        at, words = int(rng.integers(60)), []
        for _ in range(100):
            at = (at * 7 + int(rng.integers(3)) * 11 + 1) % 60
            words.append(f"w{at}")
        return " ".join(words)

    docs = spark.createDataFrame([(i, walk(), None, None, None) for i in range(60)], SCHEMA)
    found = pitman_yor.score_texts(docs, F.col("doc_id") % 3 != 1).where("doc.doc_id % 3 = 1").collect()
    # Knowing the word before saves most of the difference between 60 choices and three.
    assert all((r["score"] - r["base_score"]) / r["n_tokens"] > 0.6 * math.log10(60 / 3) for r in found)


def test_packs_hold_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "PACK_WORDS", 500)
    texts = [made_up(i, 90) for i in range(30)] + [None, "", " \t ", "É\x1cx\x00 KA\x0bka"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    packs = pitman_yor.pack_texts(docs, F.lit(True)).toArrow()
    assert packs.num_rows > 3
    found = []
    for words, tokens in zip(packs["words"].to_pylist(), pitman_yor._expand(packs["tokens"])):
        words = words.split(b" ")
        assert len(set(words)) == len(words)
        found += [words[t] for t in tokens]
    assert found == [w for t in texts for w in (t or "").encode().lower().split() + [b"\n"]]
