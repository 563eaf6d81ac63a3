"""Course names that are probably misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import text
from recordsmith.functions.rules import NOT_INFORMED
from recordsmith.operators.spelling import close_text_pairs
from recordsmith.plans import applications, education
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sources.documents import read_collection


def suggested_spellings(names: DataFrame) -> DataFrame:
    """For each name (`name`, `occurrences`) that is nearly the same as a more frequent one: the
    most frequent such name as `suggestion`, and its `distance` in characters. Of equally frequent
    ones the closest counts, then the first in text order."""
    pairs = close_text_pairs(names, "name")
    both = pairs.select("text_1", "text_2", "distance").union(pairs.select("text_2", "text_1", "distance")).toDF("name", "suggestion", "distance")
    frequency = names.select(F.col("name").alias("suggestion"), F.col("occurrences").alias("more"))
    better = both.join(names, "name").join(frequency, "suggestion").where("more > occurrences")
    best = better.groupBy("name", "occurrences").agg(F.min(F.struct((-F.col("more")).alias("rank"), "distance", "suggestion")).alias("best"))
    return best.select("name", "occurrences", "best.suggestion", "best.distance")


def suggest_course_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for new spelling rules: rare course names of applicants and education records,
    after all present rules, each with the frequent name that it nearly equals."""
    ensure_checkpoint_dir(spark)
    applied = applications.clean_course_names(spark, tables_dir).select(F.col("cursoFormacao").alias("name"))
    studied = education.warehouse_rows(read_collection(spark, tables_dir, education.COLLECTION)).select(F.col("curso").alias("name"))
    names = applied.unionByName(studied).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    trimmed = names.groupBy(text.strip_space("name").alias("name")).agg(F.sum("n").alias("occurrences"))
    return suggested_spellings(trimmed.where(F.lower("name") != NOT_INFORMED.lower()).checkpoint())
