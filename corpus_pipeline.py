"""From raw documents to token records of a clean, mixed training corpus.

Each stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. ``run`` writes every stage's result as Parquet below the
shared checkpoint folder and goes on from the stored copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from oohreach.llm import decontaminate, mixing, quality, similar
from oohreach.llm.queries import table, write_and_read_tokens
from oohreach.session import job_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like no other."""
    return quality.keep_good_documents(docs, quality.fit_quality_rules(docs, table(spark, data_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return similar.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a window of words with the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token records in doc_id order and report what they hold."""
    return write_and_read_tokens(spark, docs, data_dir)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_by_weight),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; the last one's result is returned."""
    docs, folder = table(spark, data_dir, "documents"), job_dir(spark, data_dir, f"pipeline-{uuid.uuid4().hex[:12]}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
