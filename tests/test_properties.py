"""Properties that must hold whatever the data or its partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.operators import features as fe
from ledgerlens.operators import partials as pt
from ledgerlens.sources.tables import read_ledger

ALPHABET = "abcXYZ ÉéİıŁłΣσ\t\n0129_-*./'\"KÅ"


def _python_clean(s):
    if s is None:
        s = ""
    return re.sub("[^a-z]+", " ", s.lower()).strip()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=30)), min_size=1, max_size=20))
def test_clean_text_matches_python_rule_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, d string")
    got = {r["i"]: (r["c"], r["cc"]) for r in df.select("i", clean_text(F.col("d")).alias("c"),
                                                        clean_text(clean_text(F.col("d"))).alias("cc")).collect()}
    for i, t in enumerate(texts):
        assert got[i][0] == _python_clean(t)
        assert got[i][1] == got[i][0]


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    tx = read_ledger(spark, small_dir)
    a = sorted(tuple(r) for r in fe.features_without_text(tx.repartition(1)).collect())
    b = sorted(tuple(r) for r in fe.features_without_text(tx.repartition(7, F.rand(11))).collect())
    assert a == b


def test_debits_plus_credits_equal_total(spark, small_dir):
    tx = read_ledger(spark, small_dir)
    feats = fe.features_without_text(tx).select(
        "customer_id", (F.col("total_debit") + F.col("total_credit")).alias("both")
    )
    totals = tx.where(F.col("customer_id").isNotNull() & ~F.isnan("amount")).groupBy("customer_id").agg(
        (F.sum(F.round(F.col("amount") * 100).cast("long")) / 100.0).alias("total")
    )
    for r in feats.join(totals, "customer_id", "left").collect():
        assert abs(r["both"] - (r["total"] or 0.0)) < 1e-6


def test_partials_from_any_split_recombine_exactly(spark, small_dir):
    tx = read_ledger(spark, small_dir)
    direct = sorted(tuple(r) for r in fe.features_without_text(tx).collect())
    parts = pt.partials(tx, [F.pmod(F.hash("ingest_seq", F.lit(17)), F.lit(5)).alias("split")])
    merged = sorted(tuple(r) for r in pt.features_from_partials(parts).collect())
    assert merged == direct
