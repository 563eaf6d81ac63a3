"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.session import ensure_checkpoint_dir, storage_root

#: Runs of ASCII white space, which separate words everywhere in this package.
SPACES = r"[\x20\x09-\x0D]+"


def whole_text(text: Column | str) -> Column:
    """The text as given; a missing text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Number of words, which are runs of anything but ASCII white space."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A location on shared storage that no other run uses."""
    return os.path.join(storage_root(spark), "corpus", f"{purpose}-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows as a table of known size on shared storage.

    Spark plans a later join from that size: a small table is sent to every executor, a
    large one is shuffled.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
