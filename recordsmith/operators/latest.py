"""Latest version of each entity in an insert-ordered collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "_id",
                  drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest `order` value.

    Expressed as `max_by` inside an aggregate that is computed partially on the map
    side, so a key that holds a large share of all rows is reduced to one row per
    input partition before the shuffle (no window over the key, no single hot task).
    The buffer holds text, so Spark plans it as a sort-based aggregate, which spills
    to disk when a partition does not fit in memory.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.col(order)
    if drop_null_keys:
        # Rows with a null key get a null ordering value, so their group's winner is
        # null and is dropped after the aggregate. Filtering the keys before the
        # aggregate instead would be pushed below the projection that computes them
        # and evaluate that projection twice per row.
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        ordering = F.when(present, ordering)
    winner = F.max_by(F.struct(*others), ordering).alias("__latest")
    latest = df.groupBy(*keys).agg(winner)
    if drop_null_keys:
        latest = latest.where(F.col("__latest").isNotNull())
    return latest.select(*keys, "__latest.*").select(*df.columns)
