"""Column functions for free-text transaction descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Merchant keywords whose presence becomes a 0/1 customer feature, in the
# model's input order: rent, netflix, tesco, payroll, bonus.
DEFAULT_KEYWORDS = ("rent", "netflix", "tesco", "payroll", "bonus")


def fill_text(c: Column) -> Column:
    """Missing text becomes the empty string."""
    return F.coalesce(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Lower-case, keep letters a-z only, single spaces, trimmed, never null.

    Lower-casing follows Unicode rules (``İ`` becomes ``i`` plus a combining
    dot), then every run of characters outside a-z -- digits, punctuation,
    accented letters, white space -- becomes one space.  Idempotent.
    """
    return F.trim(F.regexp_replace(F.lower(fill_text(c)), "[^a-z]+", " "))


def plain_id(c: Column) -> Column:
    """An ID without white space at its ends, no-break spaces included, and with A-Z in lower case."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), letters, letters.lower())


def contains_word(cleaned: Column, word: str) -> Column:
    """True when ``word`` is one of the space-separated words of cleaned text.

    ``cleaned`` must be the output of :func:`clean_text`; padding both sides
    with a space makes a plain substring test equal to a whole-word match.
    """
    return F.concat(F.lit(" "), cleaned, F.lit(" ")).contains(f" {word} ")


def tokens(df: DataFrame, cleaned: str = "clean_desc", keep: tuple = ()) -> DataFrame:
    """One row per word of the cleaned text, with its 0-based position.

    Empty cleaned text yields no rows.  ``keep`` lists columns carried along.
    """
    exploded = df.select(
        *keep, F.posexplode(F.split(F.col(cleaned), " ")).alias("pos", "word")
    )
    return exploded.where(F.col("word") != "")
