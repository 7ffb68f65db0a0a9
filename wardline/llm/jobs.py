"""The corpus operators applied to whole tables.

Every function takes ``(spark, tables_dir)``, a folder with ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``, and returns a DataFrame.  Tokenizer files
are found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, credentials, language, licenses, quality, sharding, simhash, warc, whitening
from wardline.llm.contamination import find_items
from wardline.llm.language_model import score_texts
from wardline.llm.line_dedup import remove_repeated_lines

RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ranks_file(folder: str | None = None) -> str:
    """Path of the multilingual byte-level rank file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def held_out(parts: int) -> Column:
    """A fixed part of the documents, kept from training: one in ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 1


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = language.fit_filters(docs.where(~held_out(3)))
    return (language.predict_language(docs.select("doc_id", "text", held_out(3).alias("held_out")), filters)
            .select("doc_id", "held_out", "lang_pred", "score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, ~held_out(5)).withColumn("held_out", held_out(5)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their edit distance."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, by family."""
    docs = read_table(spark, tables_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit_license_model(docs))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of the current quality policy."""
    entries = quality.ledger(quality.measure(read_table(spark, tables_dir, "documents")))
    return entries.select("doc_id", *quality.MEASURES[:5], (~quality.passes("base-1")).alias("base_failed"),
                          quality.passes("prose-1").alias("kept"), "failures")


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and its decoding."""
    return bpe.encode_documents(spark, read_table(spark, tables_dir, "documents"), ranks_file(), with_ids=False)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report what reading them back gives."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages")).drop("url")


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credential parts in every document."""
    return credentials.find_credentials(read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards that follow length, source and language."""
    body = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"), "n_chars", "source", "lang")
    return sharding.assign_shards(rows, ["n_chars", "source", "lang"], shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest whitened components, one row per component."""
    white = whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return white.select(
        "vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("k", "whitened"),
    ).select("vec_id", (F.col("k") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
             "whitened", F.get("explained", F.col("k")).alias("explained"), "identity_error")
