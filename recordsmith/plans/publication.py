"""Student data for outside research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions import dates, text
from recordsmith.plans.education import latest_fields
from recordsmith.sources.documents import read_collection

#: Traits by which somebody could be singled out, the most telling one last.
TRAITS = ["etnia", "genero", "escolaridade", "uf", "birth_decade"]
OUTCOMES = ["statusNoBootcamp", "statusEmpregabilidade"]


def generalized(rows: DataFrame, traits: list[str], least: int) -> DataFrame:
    """Rows whose combination of traits occurs at least `least` times (k-anonymity).

    Rows of rarer combinations lose their last trait and are looked at again among each
    other, until no trait is left; then fewer than `least` are left out. Combinations are
    counted first, so the steps work on one row for each.
    """
    counted = rows.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).withColumn("known", F.lit(None).cast("int"))
    for known in range(len(traits), -1, -1):
        alike = Window.partitionBy(*traits[:known]) if known else Window.partitionBy(F.lit(0))
        size = F.sum(F.when(F.col("known").isNull(), F.col("n"))).over(alike)
        counted = counted.withColumn("known", F.coalesce("known", F.when(size >= least, known)))
    kept = counted.where("known IS NOT NULL").select(F.struct(*traits).alias("combination"), "known")
    same = F.struct(*[F.col(t) for t in traits]).eqNullSafe(F.col("combination"))
    return rows.join(kept, same).select(*[F.when(F.col("known") > k, F.col(t)).alias(t) for k, t in enumerate(traits)],
                                        *[c for c in rows.columns if c not in traits])


def publish_anonymous_students(spark: SparkSession, tables_dir: str, least: int = 5) -> DataFrame:
    """What became of the students, with as much of their origin, gender, schooling, state and
    decade of birth as at least `least` published students share."""
    def label(name: str) -> Column:
        key = text.normalize_key(F.col(name))
        return F.when(key != "", key).alias(name)

    students = latest_fields(read_collection(spark, tables_dir, "student_docs"), "IdEstudante", [*TRAITS[:4], "dataNascimento", *OUTCOMES])
    born = F.year(dates.utc_date(dates.parse_lenient_timestamp("dataNascimento")))
    decade = (F.floor(born / 10) * 10).cast("int").alias(TRAITS[4])
    return generalized(students.select(*map(label, TRAITS[:4]), decade, *OUTCOMES), TRAITS, least)
