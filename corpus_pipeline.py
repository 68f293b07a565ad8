"""Prepares a corpus for training: five stages from raw documents to token ids.

Each stage takes the documents that the one before has kept and is written as a table, so a
stage that fails can be run again from its input.

Null and empty texts go in the language stage, if the quality stage hasn't dropped them. Rows that
share an id are kept or dropped together by the stages that compare documents. Of repeated texts
with different ids, the one with the lowest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.bpe import BytePairColumns
from repopulse.llm.decontamination import benchmark_passages
from repopulse.llm.jobs import GOOD
from repopulse.llm.language import UNDETERMINED, fit_language_model
from repopulse.llm.near_duplicates import near_duplicates
from repopulse.llm.quality import fit_quality_model
from repopulse.session import stored

# Probability that a document's language must reach.
SURE = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that look like the ones labelled as bad."""
    model = fit_quality_model(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a clear language."""
    found = fit_language_model(docs).predict(spark, F.col("text"))
    return docs.where((found["language"] != UNDETERMINED) & (found["score"] >= SURE))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(stored(dropped, "pipeline-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item; shorter items don't count."""
    found = benchmark_passages(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), shortest=10)
    dropped = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(stored(dropped, "pipeline-passages"), "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids."""
    return docs.select("doc_id", BytePairColumns(spark).encode(F.col("text")).alias("token_ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
