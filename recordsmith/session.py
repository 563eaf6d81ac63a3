"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

STORAGE_SETTING = "recordsmith.storage.dir"


def use_utc(spark: SparkSession) -> None:
    """Read and show timestamps in UTC, the zone of every stored time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def storage_root(spark: SparkSession) -> str:
    """Folder for tables, exports, quarantines and stream state written by the jobs.

    `recordsmith.storage.dir` wins when set; otherwise a `recordsmith` folder inside the
    cluster's shared checkpoint folder. A local session that has neither gets a fresh
    folder, which becomes its checkpoint folder; on a cluster, where executors don't share
    such a folder, that is an error.
    """
    configured = spark.conf.get(STORAGE_SETTING, None)
    if configured:
        return configured
    shared = checkpoint_dir(spark)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {STORAGE_SETTING} or spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="recordsmith-")
        spark.sparkContext.setCheckpointDir(shared)
    root = os.path.join(shared, "recordsmith")
    spark.conf.set(STORAGE_SETTING, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable: keep the cluster's folder, or register the
    storage root when the session has none."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        spark.sparkContext.setCheckpointDir(os.path.join(storage_root(spark), "checkpoints"))


def default_location(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    """`<storage root>/<kind>/<name>`, e.g. the warehouse table `warehouse/bootcamps`.

    With `source`, the folder name also carries a digest of the source location, so
    jobs run over different inputs never write into (or merge into) one another's
    tables, while reruns over the same input find their previous output.
    """
    if source is not None:
        place = source if "://" in source else os.path.abspath(source)
        digest = hashlib.sha1(place.encode()).hexdigest()[:12]
        name = f"{name}-{digest}"
    return os.path.join(storage_root(spark), kind, name)
