"""Parsing of the daily CSV transaction feed, one raw text line per row.

The feed arrives as text lines (``file_name``, ``line_no``, ``line``).  Each
line is classified and parsed with built-in regular-expression functions, so
parsing runs in the JVM and scales with the number of lines:

* one trailing carriage return is removed;
* line 1 of a file and any later copy of the header are header lines;
* empty lines are blank lines;
* every other line is a record that must hold exactly six CSV fields
  (a field starting with a double quote runs to the closing quote and
  doubled quotes inside stand for one), a timestamp that is null-like or
  ``YYYY-MM-DD[T| ]HH:MM:SS[.ffffff]`` and a real calendar time, and an
  amount that is null-like or a signed decimal number.

Null-like values (empty, NA, N/A, n/a, NULL, null, None, NaN, nan) become
null in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_HEADER = "transaction_id,customer_id,txn_timestamp,amount,txn_type,description"
FEED_FIELDS = ["transaction_id", "customer_id", "txn_timestamp", "amount", "txn_type", "description"]

# Field values that stand for a missing value in the feed, matched exactly.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"]

# Possessive repeats keep long quoted fields from exhausting the stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^,"][^,]*|)'
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD}){{5}}$"
# Finds the fields of a record that a comma was put before.
FIELD_PATTERN = rf',({_QUOTED}|[^,"][^,]*|)'
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

HEADER, BLANK, ACCEPTED, REJECTED = "header", "blank", "accepted", "rejected"


def _nullify(value: Column) -> Column:
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every feed line.

    Output columns: file_name, line_no, kind (header/blank/accepted/
    rejected), reason (for rejected lines), and the six typed transaction
    fields (null unless accepted).
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    base = lines.select("file_name", "line_no", text.alias("text"))
    is_header = (F.col("line_no") == 1) | (F.col("text") == FEED_HEADER)
    is_blank = F.col("text") == ""
    shaped = F.col("text").rlike(RECORD_PATTERN)
    fields = F.when(shaped, F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), 1))
    staged = base.select("file_name", "line_no", "text", is_header.alias("is_header"), is_blank.alias("is_blank"),
                         shaped.alias("shaped"), fields.alias("_fields"))
    values = []
    for i, name in enumerate(FEED_FIELDS):
        raw = F.col("_fields")[i]
        values.append(_nullify(_unquote_expr(raw)).alias(name))
    typed = staged.select("file_name", "line_no", "is_header", "is_blank", "shaped", *values)
    ts_text = F.col("txn_timestamp")
    ts = F.when(ts_text.rlike(TIMESTAMP_PATTERN), ts_text.try_cast("timestamp_ntz"))
    amt_text = F.col("amount")
    amt = F.when(amt_text.rlike(AMOUNT_PATTERN), amt_text.try_cast("double"))
    ts_ok = ts_text.isNull() | ts.isNotNull()
    amt_ok = amt_text.isNull() | amt.isNotNull()
    kind = (
        F.when(F.col("is_header"), F.lit(HEADER))
        .when(F.col("is_blank"), F.lit(BLANK))
        .when(F.col("shaped") & ts_ok & amt_ok, F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    reason = (
        F.when(~F.col("shaped"), F.lit("not six CSV fields"))
        .when(~ts_ok, F.lit("bad txn_timestamp"))
        .when(~amt_ok, F.lit("bad amount"))
    )
    parsed = typed.select(
        "file_name",
        "line_no",
        kind.alias("kind"),
        reason.alias("reason"),
        "transaction_id",
        "customer_id",
        ts.alias("txn_timestamp"),
        amt.alias("amount"),
        "txn_type",
        "description",
    )
    ok = F.col("kind") == ACCEPTED
    return parsed.select(
        "file_name",
        "line_no",
        "kind",
        F.when(F.col("kind") == REJECTED, F.col("reason")).alias("reason"),
        *[F.when(ok, F.col(c)).alias(c) for c in FEED_FIELDS],
    )


def _unquote_expr(raw: Column) -> Column:
    quoted = raw.startswith('"')
    inner = F.regexp_replace(F.substring(raw, 2, 1 << 30), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(raw)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed transactions from accepted feed lines."""
    return parsed.where(F.col("kind") == ACCEPTED).select("file_name", "line_no", *FEED_FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected record lines with file, line number and reason."""
    return parsed.where(F.col("kind") == REJECTED).select("file_name", "line_no", "reason")


def load_audit(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, header and blank lines, accepted and rejected."""
    k = F.col("kind")
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(k == HEADER).alias("header_lines"),
        F.count_if(k == BLANK).alias("blank_lines"),
        F.count_if(k == ACCEPTED).alias("accepted"),
        F.count_if(k == REJECTED).alias("rejected"),
    )


def load_date(file_name: Column) -> Column:
    """The YYYYMMDD load date embedded in a feed file name."""
    return F.to_date(F.regexp_extract(file_name, r"([0-9]{8})", 1), "yyyyMMdd")
