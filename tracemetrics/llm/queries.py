"""Training-data queries over a folder of tables, each as (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemetrics.llm.decontamination import benchmark_overlap, overlap_report
from tracemetrics.llm.hidden_markov import scored_texts
from tracemetrics.llm.html_extraction import extracted_pages
from tracemetrics.llm.line_spread import without_boilerplate
from tracemetrics.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest, row_digest
from tracemetrics.llm.near_duplicates import near_duplicates
from tracemetrics.llm.packing import packed_sequences, piece_digests
from tracemetrics.llm.quality_rules import judged_quality
from tracemetrics.llm.sharding import balanced_shards
from tracemetrics.llm.tables import table
from tracemetrics.llm.token_files import read_token_files, write_token_files
from tracemetrics.llm.url_filter import judged_urls
from tracemetrics.llm.whitening import whitened_vectors
from tracemetrics.session import checkpoint_root

#: Hosts and paths whose pages are let in or kept out; the longest that fits decides.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a hidden Markov model of the corpus, beside an add-one unigram model."""
    return scored_texts(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules, and by link trust where none applies."""
    return judged_urls(table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether weakly supervised rules keep it."""
    return judged_quality(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 1,024 tokens."""
    return piece_digests(packed_sequences(table(spark, tables_dir, "documents")))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return overlap_report(benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return without_boilerplate(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted_pages(table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their five-word shingles."""
    return near_duplicates(table(spark, tables_dir, "documents"), threshold=0.85)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and report each one as read back."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all, each scaled to variance 1: a row per component."""
    rows = whitened_vectors(table(spark, tables_dir, "embeddings"))
    values = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", values).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle proof for every document, tried on copies of which half lost their line feeds."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    claimed = F.when(changed & F.contains("text", F.lit("\n")), row_digest(*columns[:-1], F.replace("text", F.lit("\n"), F.lit(""))))
    rows = merkle_manifest(table(spark, tables_dir, "documents"), row_digest(*columns), keep={"claimed": claimed})
    return rows.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                       folded_root(F.coalesce("claimed", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards of equal bytes."""
    rows = balanced_shards(table(spark, tables_dir, "documents"), 40, keep={"text_crc32": F.crc32(F.coalesce("text", F.lit("")))})
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
