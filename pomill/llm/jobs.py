"""One function for each corpus job, ``(spark, base_dir) -> DataFrame``, over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.llm.batches import stored
from pomill.llm.hilbert import shard_by_metadata
from pomill.llm.language import identify_languages
from pomill.llm.leaks import benchmark_leaks
from pomill.llm.main_text import extract_main_text
from pomill.llm.merkle import digest, lower_ascii, proof_root, proof_text, row_hash, with_proofs
from pomill.llm.minhash import near_duplicates
from pomill.llm.packing import pack_documents
from pomill.llm.quality import judge_quality
from pomill.llm.secret_scan import find_secrets
from pomill.llm.spelling import spelling_variants, word_counts
from pomill.llm.token_files import read_token_files, write_token_files
from pomill.llm.tokens import tokenizer_file
from pomill.llm.url_filter import judge_urls
from pomill.llm.vectors import nearest_vectors
from pomill.session import fresh_dir, table_path

#: Which pages a crawl keeps, by host and the beginning of the path.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in every document: counts by kind, a checksum of those with a known shape, and all spans."""
    found = find_secrets(_table(spark, base_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "novel")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(written(known).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every page's url by the crawl's rules."""
    return judge_urls(spark, _table(spark, base_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(_table(spark, base_dir, "pages"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of equally many rows, close in source, language and length."""
    placed = shard_by_metadata(_table(spark, base_dir, "documents"), ("source", "lang", "n_chars"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return benchmark_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-duplicate documents and tell which one of each group stays."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def token_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report each document as read back from them."""
    path = fresh_dir(spark, "token-files")
    write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_file(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(), capacity=2048, end_id=0)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash all documents into one root, and check every document against it by its proof.

    To show that a change is noticed, about every fifth document is presented
    with its text in lower case.
    """
    docs = _table(spark, base_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = docs.select("doc_id", "source", row_hash(*fields, F.col("text")).alias("leaf"), F.when(altered, row_hash(*fields, lower_ascii(F.col("text")))).alias("presented"))
    proved = with_proofs(stored(rows, "document-hashes"), "source", ["doc_id"], "leaf")
    folded = proof_root(F.coalesce("presented", "leaf"), F.col("path"))
    checked = proved.select("doc_id", "leaf", "subroot", "root", digest(proof_text(F.col("path"))).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by base rules and by a decision list learned from the labelled ones."""
    judged = judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def word_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the spelling variants among the words of all documents.

    So that there are misspellings to find, about every 200th different word of
    a document loses a letter.
    """
    return spelling_variants(word_counts(_table(spark, base_dir, "documents"), misspelt=199))
