"""How far the distribution of a value has moved from what it was."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import ensure_checkpoint_dir


def distribution_changes(counts: DataFrame, group: Sequence[str], period: str, value: str, n: str = "n") -> DataFrame:
    """Compares the values of each period with those of the base, the rows without a period.

    `counts` has one row for each group, period and value, with the number `n` of its
    occurrences. Values are never null. Returns for each group and period:

    - `total`: occurrences in the period
    - `distance`: half the summed differences of the shares, from 0 (same) to 1 (nothing shared)
    - `new_share`: share of the occurrences whose value the base lacks
    - `score`: two-sample chi-square in standard deviations above what chance alone gives; it
      stays near zero in small periods, where shares differ by chance. Null if there is one value only
    - `grown_value`: the value whose share has grown most (the smallest one of several)

    Groups without a base are left out. Values that only the base has need no row of their
    own: their part follows from the totals, so no outer join is made.
    """
    group = list(group)
    # Kept once, since base, totals and comparison all read the counts.
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    base = counts.where(F.col(period).isNull()).select(*group, value, F.col(n).alias("was"))
    bases = base.groupBy(*group).agg(F.sum("was").alias("base_total"), F.count(F.lit(1)).alias("base_values"))
    later = counts.where(F.col(period).isNotNull())
    totals = later.groupBy(*group, period).agg(F.sum(n).alias("total"))
    rows = (later.join(base, [*group, value], "left").join(totals, [*group, period]).join(bases, group)
            .withColumn("was", F.coalesce("was", F.lit(0))))
    share, before = F.col(n) / F.col("total"), F.col("was") / F.col("base_total")
    ratio = F.col("total") / F.col("base_total")
    excess = F.pow(F.col(n) / F.sqrt(ratio) - F.col("was") * F.sqrt(ratio), F.lit(2)) / (F.col(n) + F.col("was"))
    found = rows.groupBy(*group, period, "total", "base_total", "base_values").agg(
        F.sum(F.least(share, before)).alias("common"), F.sum("was").alias("shared"), F.sum(excess).alias("excess"),
        F.sum(F.when(F.col("was") == 0, F.col(n)).otherwise(0)).alias("new"), F.count_if(F.col("was") == 0).alias("new_values"),
        F.min(F.struct((before - share).alias("lost"), F.col(value).alias("value"))).alias("grown"))
    chi_square = F.col("excess") + ratio * (F.col("base_total") - F.col("shared"))
    freedom = F.col("base_values") + F.col("new_values") - 1
    return found.select(*group, period, "total", (1 - F.col("common")).alias("distance"), (F.col("new") / F.col("total")).alias("new_share"),
                        F.when(freedom > 0, (chi_square - freedom) / F.sqrt(2 * freedom)).alias("score"), F.col("grown.value").alias("grown_value"))
