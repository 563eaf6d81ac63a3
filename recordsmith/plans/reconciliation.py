"""What differs between the two applicant exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.operators.tables import row_digest
from recordsmith.plans.identity import tax_id
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sources.documents import table_path
from recordsmith.sources.exports import EXPORTS, ROW_NUMBER


def best_pairs(pairs: DataFrame, one: str, other: str, cost: str) -> DataFrame:
    """The pairs that remain when always the cheapest next one is taken and all others of its
    two ends are dropped; of equally cheap ones the smallest `one`, then `other`, goes first.

    A pair that is the best of both its ends would be taken before any pair that could
    prevent it. So all such pairs are taken at once, round by round, until none is left.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    left, taken = pairs.select(one, other, F.struct(cost, one, other).alias("rank")).checkpoint(), None
    while left.limit(1).count():
        best = [left.groupBy(end).agg(F.min("rank").alias("rank")).select("rank") for end in (one, other)]
        now = best[0].join(best[1], "rank").select(F.col(f"rank.{one}").alias(one), F.col(f"rank.{other}").alias(other)).checkpoint()
        taken = now if taken is None else taken.unionByName(now)
        left = left.join(now.select(one), one, "left_anti").join(now.select(other), other, "left_anti").select(left.columns).checkpoint()
    return taken if taken is not None else left.select(one, other)


def reconcile_applicant_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of both exports once: paired with its counterpart, or alone.

    Lines that are equal in all columns both exports have are paired first, as many as
    possible. Of the others, lines with the same tax id are paired, those with the fewest
    differences first. `changed_columns` names the differing columns: none for equal lines,
    null for a line without counterpart. Only the lines of one tax id are compared with each
    other; their comparisons grow with the square of their number.
    """
    a, b = (spark.read.parquet(table_path(tables_dir, name)) for _, name in EXPORTS)
    headers = [h for h in APPLICANT_HEADERS if h in a.columns and h in b.columns]
    same = Window.partitionBy("digest").orderBy("line")

    def keyed(export: DataFrame) -> DataFrame:
        rows = export.select(F.col(ROW_NUMBER).alias("line"), *headers)
        return rows.withColumn("digest", row_digest(headers)).select("line", "digest", F.row_number().over(same).alias("copy"))

    equal = (keyed(a).withColumnRenamed("line", "line_a").join(keyed(b).withColumnRenamed("line", "line_b"), ["digest", "copy"])
             .select("line_a", "line_b"))
    ensure_checkpoint_dir(spark)
    equal = equal.checkpoint()

    def rest(export: DataFrame, line: str) -> DataFrame:
        rows = export.withColumnRenamed(ROW_NUMBER, line).join(equal.select(line), line, "left_anti")
        return rows.select(line, tax_id(F.col("cpf2")).alias("cpf"), F.struct(*headers).alias(f"cells_{line[-1]}"))

    rest_a, rest_b = rest(a, "line_a"), rest(b, "line_b")
    changes = F.filter(F.array(*[F.when(~F.col("cells_a")[h].eqNullSafe(F.col("cells_b")[h]), F.lit(h)) for h in headers]), lambda h: h.isNotNull())
    compared = (rest_a.where("cpf IS NOT NULL").join(rest_b, "cpf").select("line_a", "line_b", changes.alias("changed_columns"))
                .withColumn("changes", F.size("changed_columns")).checkpoint())
    paired = best_pairs(compared, "line_a", "line_b", "changes").join(compared, ["line_a", "line_b"]).select("line_a", "line_b", "changed_columns")
    none = F.lit(None).cast("string")
    alone = (rest_a.join(paired.select("line_a"), "line_a", "left_anti").select("line_a", none.alias("line_b"))
             .unionByName(rest_b.join(paired.select("line_b"), "line_b", "left_anti").select(none.alias("line_a"), "line_b")))
    return (equal.withColumn("changed_columns", F.array().cast("array<string>")).unionByName(paired)
            .unionByName(alone.withColumn("changed_columns", F.lit(None).cast("array<string>"))))
