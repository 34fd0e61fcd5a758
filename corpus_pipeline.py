"""Clean and mix a document corpus for language-model training.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns the mixed corpus, in which a document may
occur several times:

1. drop documents whose language cannot be determined; where no document has a
   language label to learn from, only those with null text or without a letter;
2. of near-duplicate documents keep one;
3. remove passages that repeat anywhere in the corpus;
4. drop documents that contain benchmark passages;
5. mix the sources to their target weights.

Stages accept null texts, repeated rows and empty tables. A text of which
nothing is left stays as an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontaminate, language_id, mixing, repeats, simhash
from ledgerlens.llm.tables import materialise, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = language_id.learn(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return docs.where(found["lang"] != language_id.UNDETERMINED)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    left = repeats.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept").cast("long")).otherwise(F.col("doc.n_chars"))}
    return left.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate documents", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_passages),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
