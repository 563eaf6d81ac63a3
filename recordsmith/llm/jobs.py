"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    host_quality,
    kd_sharding,
    mixing,
    secret_scan,
    simhash,
    vector_codes,
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))


def tokenizer_file() -> str:
    """The tokenizer that documents are encoded with, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the documents with the same text stays."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, split by language, source, length and crawl order."""
    placed = kd_sharding.shard_documents(documents(spark, tables_dir), ["lang", "source", "n_chars", "doc_id"], shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most two bits apart."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle=3, radius=2)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: how many of each known form, and where all of them stand."""
    found = secret_scan.scan_secrets(documents(spark, tables_dir))
    known = F.filter("found", lambda s: s["kind"] < secret_scan.KINDS.index("entropy"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("found")).alias("spans"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Encoded documents, their ids and decoded texts as digests."""
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again."""
    return token_digests(bpe.encode_documents(documents(spark, tables_dir), tokenizer_file()))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict on each document, its source being the host."""
    return host_quality.judge_documents(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document."""
    return mixing.mixed_copies(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as four bytes, with codebooks learned from all of them."""
    return vector_codes.code_table(embeddings(spark, tables_dir), parts=4, size=256, rounds=4)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, whatever their labels."""
    return embedding_dedup.near_duplicate_vectors(embeddings(spark, tables_dir), similarity=0.95)
