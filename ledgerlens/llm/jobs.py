"""Jobs over a folder of tables, one per corpus operator: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import (
    automata,
    decontaminate,
    discriminant,
    html_content,
    language_id,
    mixing,
    pitman_yor,
    pivot_clusters,
    repeats,
    scan_search,
    simhash,
    sketches,
    wordpiece,
)
from ledgerlens.llm.tables import materialise, read_table


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontaminate.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 200 repeated bytes leaves of each document."""
    left = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 13 words that earlier documents have leaves of each document."""
    left = automata.without_copied_passages(read_table(spark, data_dir, "documents"))
    return left.select("doc.doc_id", "n_words", "n_removed", "kept_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_content.main_text(read_table(spark, data_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    return wordpiece.count_tokens(read_table(spark, data_dir, "documents")).select("doc.doc_id", "n_words", "n_tokens")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness."""
    return sketches.compare_versions(read_table(spark, data_dir, "documents")).drop("removed", "added")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = pitman_yor.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    flag = F.crc32(F.col("doc.doc_id").cast("string")) % 7 == 2
    return scores.select(
        "doc.doc_id", flag.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of 40 centroids for every vector after five rounds."""
    found = pivot_clusters.cluster(read_table(spark, data_dir, "embeddings"), seed="2")
    centroids = found.centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    # One row per centroid.
    return found.vectors.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return scan_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the two thirds that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, discriminant.measure("text").alias("stats"))
    docs = materialise(docs)
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = discriminant.learn(docs.where("not held_out").join(labels, "doc_id"))
    scores = docs.select("doc_id", "held_out", discriminant.quality(model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
