"""Feed line parsing on made-up lines covering every rule."""

from __future__ import annotations

import datetime as dt

from ledgerlens.sources import feed as fd
from ledgerlens.sources.tables import FEED_LINES_SCHEMA

H = fd.FEED_HEADER
# Made-up feed lines, one per parsing rule.
LINES = [
    (1, H, "header"),
    (2, "T1,CUST_1,2024-11-30T21:23:45,-103.08,debit,HOMEWARD STORES", "accepted"),
    (3, 'T2,CUST_2,2024-11-30 15:01:41,130.49,credit,"NETFLIX, CALDER BAY"', "accepted"),
    (4, 'T3,CUST_3,2024-11-30T08:10:35.123456,-5.00,debit,"PAYMENT ""TESCO-EXTRA"""', "accepted"),
    (5, "T4,CUST_4,2024-11-30T08:10:35,-65.36,debit,None\r", "accepted"),
    (6, "", "blank"),
    (7, "\r", "blank"),
    (8, H, "header"),
    (9, "T5,CUST_5,2024-11-30T21:48:45,-86.10", "rejected"),
    (10, "T6,CUST_6,2024-11-30T21:48:45,-86.10,debit,X,EXTRA", "rejected"),
    (11, "T7,CUST_7,2024-13-45T10:00:00,-1.00,debit,X", "rejected"),
    (12, "T8,CUST_8,yesterday,-1.00,debit,X", "rejected"),
    (13, "T9,CUST_9,2024-11-30T10:00:00,12,50,debit,X", "rejected"),
    (14, "T10,CUST_10,2024-11-30T10:00:00,£12.00,debit,X", "rejected"),
    (15, "T11,CUST_11,2024-11-30T10:00:00,abc,debit,X", "rejected"),
    (16, "NA,N/A,,NaN,null,nan", "accepted"),
    (17, "T12,CUST_12,12/03/2024 10:00,-3.00,debit,X", "rejected"),
    (18, 'T13,CUST_13,2024-11-30T10:00:00,-1.00,debit,"unclosed', "rejected"),
    (19, "T14,CUST_14,2024-02-30T10:00:00,-1.00,debit,X", "rejected"),
    (20, 'T15,"",2024-11-30T10:00:00,+7,  credit ,""', "accepted"),
    (21, ",CUST_16,2024-11-30T10:00:00,-1.00,debit,", "accepted"),
]


def test_line_kinds_and_values(spark):
    df = spark.createDataFrame([("txn_20241201_src00.csv", n, line) for n, line, _ in LINES], FEED_LINES_SCHEMA)
    got = {r["line_no"]: r for r in fd.parse_feed_lines(df).collect()}
    assert {n: got[n]["kind"] for n, *_ in LINES} == {n: kind for n, _, kind in LINES}
    assert got[3]["description"] == "NETFLIX, CALDER BAY"
    assert [got[21][c] for c in ("transaction_id", "customer_id", "description")] == [None, "CUST_16", None]
    assert got[4]["description"] == 'PAYMENT "TESCO-EXTRA"'
    assert got[4]["txn_timestamp"] == dt.datetime(2024, 11, 30, 8, 10, 35, 123456)
    assert got[5]["description"] is None and got[5]["amount"] == -65.36
    assert all(got[16][c] is None for c in fd.FEED_FIELDS)
    assert got[20]["customer_id"] is None and got[20]["description"] is None
    assert got[20]["amount"] == 7.0 and got[20]["txn_type"] == "  credit "
    assert got[9]["reason"] == "not six CSV fields" and got[11]["reason"] == "bad txn_timestamp"
    assert got[15]["reason"] == "bad amount"
    audit = fd.load_audit(fd.parse_feed_lines(df)).first()
    assert (audit["lines"], audit["header_lines"], audit["blank_lines"], audit["accepted"], audit["rejected"]) == (
        21, 2, 2, 7, 10
    )


def test_long_quoted_fields_and_carriage_returns(spark):
    """Made-up lines: one very long quoted text, many doubled quotes, and two carriage returns at the end."""
    from ledgerlens.sources.feed import parse_feed_lines

    long_text, quotes = "x," * 50_000, '""' * 20_000
    lines = [
        ("f", 2, f'T1,C1,2024-12-01 10:00:00,1.5,debit,"{long_text}"'),
        ("f", 3, f'T2,C1,2024-12-01 10:00:00,1.5,debit,"{quotes}"\r'),
        ("f", 4, "T3,C1,2024-12-01 10:00:00,1.5,debit,shop\r\r"),
    ]
    rows = parse_feed_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).collect()
    assert {r["line_no"]: (r["kind"], r["description"]) for r in rows} == {
        2: ("accepted", long_text), 3: ("accepted", '"' * 20_000), 4: ("accepted", "shop\r"),
    }
