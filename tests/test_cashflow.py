"""Signed cash flow and the dated ledger copy on a few made-up transactions."""

from ledgerlens.operators.features import signed_net_cashflow
from ledgerlens.plans.store_jobs import to_parquet_by_date
from ledgerlens.sources.tables import SCHEMAS


def test_signed_net_cashflow(spark):
    rows = [("a", 2500.0), ("a", -45.99), ("a", -19.99), ("b", 0.1), ("b", 0.2), ("b", -0.3), ("c", float("nan")), ("c", None), (None, 5.0), ("d", 0.125)]
    found = signed_net_cashflow(spark.createDataFrame(rows, "customer_id string, amount double")).collect()
    assert {tuple(r) for r in found} == {
        ("a", -65.98, 2500.0, 2434.02), ("b", -0.3, 0.3, 0.0), ("c", 0.0, 0.0, 0.0), ("d", 0.0, 0.125, 0.125),
    }


def test_ledger_copy_forgets_days_that_the_ledger_lost(spark, tmp_path):
    names = SCHEMAS["bank_transactions"].fieldNames()
    path = str(tmp_path / "bank_transactions.parquet")
    for times in (["2024-01-01 10:00:00", None], ["2024-01-02 10:00:00", "2024-01-05 09:00:00"]):
        values = [{"ingest_seq": i, "txn_timestamp": t} for i, t in enumerate(times)]
        frame = spark.createDataFrame([tuple(v.get(n) for n in ("ingest_seq", "txn_timestamp")) for v in values], "ingest_seq long, txn_timestamp string")
        types = {f.name: f.dataType for f in SCHEMAS["bank_transactions"]}
        frame.selectExpr(*(f"cast({n if n in frame.columns else 'null'} as {types[n].simpleString()}) as {n}" for n in names)).write.mode("overwrite").parquet(path)
        found = to_parquet_by_date(spark, str(tmp_path)).collect()
        assert sorted(str(r["txn_date"]) for r in found) == sorted(t[:10] if t else "None" for t in times)
