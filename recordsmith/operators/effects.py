"""What two groupings each add to a value, such as teacher and discipline to a grade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import ensure_checkpoint_dir

#: The search ends when the error left is this small a part of the first one.
PRECISION = 1e-12


def group_levels(rows: DataFrame, group: str, other: str, value: str, penalty: float) -> DataFrame:
    """Per `group`: `n` rows, their `mean`, and the `level` to expect with an average `other`.

    Each value is explained as m + g + o with one g per group and one o per other. They minimise
    the squared errors plus `penalty` times all g² and o², which draws groups with few rows to
    the middle. `rows` has no nulls in the three columns.

    Given all m + o, each g follows at once, so only those are searched for, by conjugate
    gradients. They stay in a table; a step joins it with one row per combination that occurs,
    and only sums reach the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    cells = rows.groupBy(F.col(group).alias("g"), F.col(other).alias("o")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("s")).checkpoint()

    def per_group(of: DataFrame, amount: str) -> DataFrame:
        """What the groups take up of an amount per row, as their sum for each other."""
        share = of.groupBy("g").agg((F.sum(amount) / (F.sum("n") + penalty)).alias("taken"))
        return cells.join(share, "g").groupBy("o").agg(F.sum(F.col("n") * F.col("taken")).alias("back"))

    start = cells.groupBy("o").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).join(per_group(cells, "s"), "o")
    # x: m + o so far; r: what the equations still miss; p: the direction of the next step.
    state = start.select("o", "n", F.lit(0.0).alias("x"), (F.col("s") - F.col("back")).alias("r"))
    scale = F.col("n") + penalty
    state = state.withColumn("p", F.col("r") / scale).checkpoint()
    first = None
    while True:
        moved = per_group(cells.join(state.select("o", "p"), "o").withColumn("np", F.col("n") * F.col("p")), "np")
        mean = F.broadcast(state.agg(F.avg("p").alias("mean")))
        q = scale * F.col("p") - F.col("back") - penalty * F.col("mean")
        step = state.join(moved, "o").crossJoin(mean).select("o", "n", "x", "r", "p", q.alias("q")).checkpoint()
        error, along, rq, qq = step.agg(*[F.sum(c) for c in (F.col("r") ** 2 / scale, F.col("p") * F.col("q"),
                                                            F.col("r") * F.col("q") / scale, F.col("q") ** 2 / scale)]).first()
        first = error if first is None else first
        if not error or error <= PRECISION ** 2 * first:
            break
        size = error / along
        turn = max(error - 2 * size * rq + size ** 2 * qq, 0.0) / error
        r = F.col("r") - size * F.col("q")
        state = step.select("o", "n", (F.col("x") + size * F.col("p")).alias("x"), r.alias("r"), (r / scale + turn * F.col("p")).alias("p"))

    middle = F.broadcast(state.agg(F.avg("x").alias("middle")))
    known = cells.join(state.select("o", "x"), "o").groupBy("g").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum(F.col("n") * F.col("x")).alias("explained"))
    return known.crossJoin(middle).select(F.col("g").alias(group), "n", (F.col("s") / F.col("n")).alias("mean"),
                                          (F.col("middle") + (F.col("s") - F.col("explained")) / (F.col("n") + penalty)).alias("level"))
