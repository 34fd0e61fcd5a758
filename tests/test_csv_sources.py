"""Reading the sample extracts as CSV, and JSON-lines request files."""

from __future__ import annotations

import os
import tempfile

import pytest
from ledgerlens.operators import features as fe
from ledgerlens.plans import customer_jobs
from ledgerlens.sources import csv_io

from .test_golden import SAMPLE, SAMPLE_EXPECTED, SAMPLE_LABELS, _flatten, _rounded

HEADER = "transaction_id,customer_id,txn_timestamp,amount,txn_type,description"
# The sample rows as delivered: descriptions quoted, CRLF line ends, no final newline.
TRANSACTIONS_CSV = "\r\n".join(
    [HEADER] + [f'{tid},{who},{at.isoformat()},{amount:.2f},{kind},"{text}"' for _, tid, who, at, amount, kind, text in SAMPLE]
)
LABELS_CSV = "\r\n".join(["customer_id,defaulted_within_90d"] + [f"{who},{label}" for who, label in SAMPLE_LABELS])


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_sample_csv_gives_recorded_training_set(spark):
    tx = csv_io.read_transactions_csv(spark, _write(TRANSACTIONS_CSV, "transactions.csv"))
    labels = csv_io.read_labels_csv(spark, _write(LABELS_CSV, "labels.csv"))
    got = fe.training_set(tx, labels).collect()
    assert _rounded(got) == _rounded(_flatten(SAMPLE_EXPECTED))


def test_missing_tokens_and_quotes(spark):
    # Made-up rows: missing-value tokens, a quoted comma, a doubled quote, a NaN amount.
    text = "\n".join(
        [
            "transaction_id,customer_id,txn_timestamp,amount,txn_type,description",
            'A1,C1,2025-01-01T00:00:00,NaN,debit,"RENT, FLAT ""7"""',
            "NA,C2,N/A,1.5,None,null",
            "A3,,2025-01-02 10:00:00,-2,credit,n/a",
        ]
    )
    rows = csv_io.read_transactions_csv(spark, _write(text, "t.csv")).orderBy("ingest_seq").collect()
    assert rows[0]["amount"] is None and rows[0]["description"] == 'RENT, FLAT "7"'
    assert rows[1]["transaction_id"] is None and rows[1]["txn_timestamp"] is None and rows[1]["description"] is None
    assert rows[2]["customer_id"] is None and rows[2]["amount"] == -2.0
    assert [r["ingest_seq"] for r in rows] == sorted(r["ingest_seq"] for r in rows)


def test_training_set_from_files_in_any_sizes(spark, tmp_path):
    # Made-up rows. The longest file comes last, and Spark reads long files first.
    lines = [
        'A1,C1,2025-01-09T00:00:00,-1.5,debit,"One, ""two"""', "A2,C1,2025-01-01T00:00:00,2,credit,N/A", "A3,C1,,,,three #N/A",
        *[f"B{i},C1,2025-01-05T00:00:00,1,credit,{'long ' * i}{i}" for i in range(300)], "NA,C1,,4,credit,<NA> end",
    ]
    labels = _write("customer_id,defaulted_within_90d\nC1,1\nC1,\nC2,0\n", "labels.csv")
    got = []
    for cuts in ([len(lines)], [1, 2, len(lines)], [3, 150, len(lines)]):
        folder = tmp_path / f"in-{len(cuts)}-{cuts[0]}"
        folder.mkdir()
        for part, (start, end) in enumerate(zip([0, *cuts], cuts)):
            (folder / f"part-{part}.csv").write_text("\n".join([HEADER, *lines[start:end]]) + "\n")
        for line_breaks in (True, False):
            got.append(sorted(customer_jobs.training_set_from_csv(spark, str(folder), labels, line_breaks).collect(), key=str))
    text = "one two  three n a " + " ".join(" ".join(["long"] * i) for i in range(300)) + " na end"
    for rows in got:
        assert [r["defaulted_within_90d"] for r in rows] in ([1, None], [None, 1])
        assert {(r["txn_count"], r["total_debit"], r["total_credit"], r["all_desc"]) for r in rows} == {(303, -1.5, 306.0, text)}
        assert len(rows[0]) == 15


def test_rows_of_split_files_keep_their_order(spark, tmp_path):
    # Made-up rows; each file is read in many splits.
    size = 20_000
    for part in range(2):
        rows = [f"T{i:06d},C1,,1,credit,x" for i in range(part * size, (part + 1) * size)]
        (tmp_path / f"{part}.csv").write_text("\n".join([HEADER, *rows]))
    settings = {"spark.sql.files.maxPartitionBytes": "40000", "spark.sql.files.openCostInBytes": "30k"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        read = csv_io.read_transactions_csv(spark, str(tmp_path), line_breaks=False)
        assert read.rdd.getNumPartitions() > 10
        ids = [r[0] for r in read.orderBy("ingest_seq").select("transaction_id").collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert ids == [f"T{i:06d}" for i in range(2 * size)]


def test_files_with_another_header_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,defaulted_within_90d\nC1,1\n")
    (tmp_path / "b.csv").write_text("defaulted_within_90d,customer_id\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_io.read_labels_csv(spark, str(tmp_path)).collect()


def test_files_without_line_breaks_are_split(spark):
    text = "customer_id,defaulted_within_90d\n" + "".join(f"C{i},{i % 2}\n" for i in range(20_000))
    path = _write(text, "labels.csv")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = (csv_io.read_labels_csv(spark, path, line_breaks=b) for b in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 1
        assert sorted(whole.collect()) == sorted(split.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_export_keeps_empty_texts_and_nulls_apart(spark, tmp_path):
    # Made-up rows: C1 has no letter in its only description, C2's ID needs quotes, C3 has no label.
    tx = [(1, "A1", "C1", None, -2.0, "debit", "77 !", None), (2, "A2", 'C2, "b"\n', None, None, "credit", "Rent", None), (3, "A3", "C3", None, 1.5, "credit", None, None)]
    schema = "ingest_seq long, transaction_id string, customer_id string, txn_timestamp timestamp_ntz, amount double, txn_type string, description string, ingested_at timestamp_ntz"
    spark.createDataFrame(tx, schema).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    labels = [("C1", 1), ('C2, "b"\n', 0)]
    spark.createDataFrame(labels, "customer_id string, defaulted_within_90d int").write.parquet(f"{tmp_path}/default_labels.parquet")
    rows = customer_jobs.export_training_csv(spark, str(tmp_path)).orderBy("customer_id").collect()
    assert [(r["customer_id"], r["all_desc"], r["defaulted_within_90d"]) for r in rows] == [("C1", "", 1), ('C2, "b"\n', "rent", 0), ("C3", "", None)]
    odd = spark.createDataFrame([("", None), (None, ""), (" a ", "null"), ("b", "\\")], "x string, y string")
    assert sorted(csv_io.write_sorted_csv(odd, f"{tmp_path}/odd", ["x"]).collect(), key=str) == sorted(odd.collect(), key=str)
