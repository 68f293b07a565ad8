"""Corpus jobs: each applies one operator to a whole landed table.

Every job takes a session and the folder that holds ``documents.parquet`` and the other
tables, and returns a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.bpe import BytePairColumns
from repopulse.llm.decontamination import benchmark_passages
from repopulse.llm.embedding_links import embedding_links
from repopulse.llm.hard_negatives import hard_negatives
from repopulse.llm.html_text import visible_text
from repopulse.llm.language import fit_language_model
from repopulse.llm.language_model import LanguageModel
from repopulse.llm.licenses import licence_scan
from repopulse.llm.mixing import mix_sources
from repopulse.llm.near_duplicates import near_duplicates
from repopulse.llm.quality import fit_quality_model
from repopulse.llm.search import ranked_documents
from repopulse.llm.sharding import shard

# Probability from which a text counts as good.
GOOD = 0.7


def held_out(parts: int, part: int) -> Column:
    """Marks the documents that a model isn't fitted on, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document, for shards of at most 64 MB of text."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return shard(docs, "doc_id", F.octet_length("text")).select("doc_id", F.octet_length("text").alias("n_bytes"), "shard_depth", "shard_prefix")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's probability of being good, learned from three quarters of the labels."""
    docs = _table(spark, base_dir, "documents")
    model = fit_quality_model(docs, _table(spark, base_dir, "labels").where(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_log_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model of six sevenths of the documents."""
    docs = _table(spark, base_dir, "documents")
    model = LanguageModel(docs.where(~held_out(7, 2)))
    return model.score(docs, "doc_id").select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents."""
    docs = _table(spark, base_dir, "documents")
    model = fit_language_model(docs.where(~held_out(3, 1)))
    found = docs.select("doc_id", held_out(3, 1).alias("held_out"), model.predict(spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of each web page."""
    pages = _table(spark, base_dir, "pages")
    return pages.select("page_id", visible_text(F.col("html")).alias("text"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licence_scan(_table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and the one document to keep of it."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's links to vectors of its label and its group."""
    return embedding_links(_table(spark, base_dir, "embeddings"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text they decode to."""
    codec = BytePairColumns(spark)
    encoded = _table(spark, base_dir, "documents").select("doc_id", codec.encode_and_decode(F.col("text")).alias("both"))
    return encoded.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("both.text", 256).alias("decoded_sha256"),
    )


def vector_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels are moved on by one."""
    vectors = _table(spark, base_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(_table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
