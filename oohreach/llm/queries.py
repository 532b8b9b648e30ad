"""Corpus jobs over the stored tables: one function (spark, data_dir) for each operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oohreach.llm import decontaminate, language, licenses, mixing, packing, passages, quality, records, similar, strings
from oohreach.session import job_dir

END_ID = 2
SEQUENCE_LENGTH = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of each document."""
    return licenses.license_labels(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of each document once passages of smaller documents are removed."""
    return passages.remove_repeated_passages(table(spark, data_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows found in each document."""
    found = decontaminate.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them; the rest is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify_languages(docs, language.fit_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies of each document."""
    return similar.similar_documents(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    found = quality.judge_documents(docs, quality.fit_quality_rules(docs, table(spark, data_dir, "labels")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes left of each document once strings of smaller documents are removed."""
    return strings.remove_repeated_strings(table(spark, data_dir, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written as token records and read back."""
    return write_and_read_tokens(spark, table(spark, data_dir, "documents"), data_dir)


def write_and_read_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = records.write_records(docs, tokenizer_file(), END_ID, job_dir(spark, data_dir, "token-records"), partitions)
    return records.read_records(spark, written.folder)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents and the training sequence that each is packed into."""
    folder = job_dir(spark, data_dir, f"packing-{uuid.uuid4().hex[:12]}")
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), END_ID, SEQUENCE_LENGTH, folder)
