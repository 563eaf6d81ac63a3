"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Between stages the rows
are written and read again, so a lost executor costs one stage at most.

A missing text counts as empty everywhere, and missing sources are one source. No documents
give no tokens. Of rows that are the same in every column one stays, like of any copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import bpe, exact_dedup, host_quality, jobs, mixing, simhash
from recordsmith.llm.common import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, missing texts among them, and those of
    rejected hosts."""
    return host_quality.keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps each text once, in the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=2)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("copy"))
    return docs.join(written(dropped, "near-copies"), F.col("doc_id") == F.col("copy"), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their weights."""
    return mixing.mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes every document: `ids` for training, and digests to check the round trip."""
    encoded = bpe.encode_documents(docs, jobs.tokenizer_file())
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(joined, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("mix sources", mixed_sources),
    ("encode", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the `documents` table of the folder."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
