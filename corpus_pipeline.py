"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.llm.batches import stored
from pomill.llm.language import with_known_language
from pomill.llm.leaks import benchmark_leaks
from pomill.llm.minhash import near_duplicates
from pomill.llm.packing import pack_documents
from pomill.llm.secret_scan import redact_secrets
from pomill.llm.tokens import tokenizer_file
from pomill.session import table_path


def with_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing."""
    return with_known_language(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, every row judged by its own text, whatever its id."""
    # Stored, so that every row keeps its number.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("row")), "numbered-documents")
    kept = near_duplicates(rows.select("doc_id", "row.text")).where("kept")
    return rows.join(kept, "doc_id", "left_semi").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, every row judged by its own text, whatever its id.

    A hash of the text takes the place of the id. Null and empty texts contain
    none and stay. An empty benchmark drops nothing.
    """
    by_text = F.xxhash64("text")
    leaks = benchmark_leaks(docs.select(by_text.alias("doc_id"), "text"), spark.read.parquet(table_path(base_dir, "benchmark")))
    return docs.join(leaks.select(F.col("doc_id").alias("_leaked")), by_text == F.col("_leaked"), "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays, with its new length where it had one."""
    length = F.when(F.col("text").isNull() | F.col("n_chars").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return redact_secrets(docs).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what remains into training sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048, end_id=0)


STAGES = [
    ("language identification", with_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
