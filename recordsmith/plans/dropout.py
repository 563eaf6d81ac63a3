"""Risk that a student drops out, learned from students who completed or left.

A logistic regression over what is known of a student's situation and grades. Origin,
gender and disability are left out on purpose: tutors should step in for reasons that they
can act on.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import values
from recordsmith.plans.education import latest_fields
from recordsmith.plans.grades import latest_grade_sheets
from recordsmith.plans.reports import status_key
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sources.documents import read_collection

CURRENT, COMPLETED, DROPPED_OUT = "cursando", "concluido", "desistente"
LABELS = ["IdBootcamp", "escolaridade", "nivelIngles", "statusEmpregabilidade", "disponibilidadedeMudanca"]
NUMBERS = ["children", "grade", "graded"]

#: Columns of the hashed feature space.
FEATURES = 1 << 12
#: Students are put into folds, and each fold is scored by a model that didn't see it.
FOLDS = 3
#: Expected size of an effect, as the standard deviation of the weights' normal prior.
EFFECT = 0.2


def student_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`IdEstudante`, `status` and the model's inputs of students who are current, completed
    or dropped out, from their latest documents."""
    students = latest_fields(read_collection(spark, tables_dir, "student_docs"), "IdEstudante",
                             ["statusNoBootcamp", "IdNotas", "filhos", *LABELS])
    sheets = latest_grade_sheets(spark, tables_dir).select("IdNotas", "nota").where("nota IS NOT NULL")
    return (students.withColumn("status", status_key(F.col("statusNoBootcamp")))
            .where(F.col("status").isin(CURRENT, COMPLETED, DROPPED_OUT))
            .join(sheets, "IdNotas", "left")
            .select("IdEstudante", "status",
                    *[F.when(F.col(c).isNotNull(), F.when(F.col(c) != "", status_key(F.col(c)))).alias(c) for c in LABELS],
                    F.least(F.greatest(F.coalesce(values.whole_number("filhos"), F.lit(0)), F.lit(0)), F.lit(5))
                    .cast("double").alias("children"),
                    F.coalesce((F.col("nota") - 5) / 5, F.lit(0.0)).alias("grade"),
                    F.col("nota").isNotNull().cast("double").alias("graded")))


def dropout_risk(students: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Rows of `student_features` -> (`IdEstudante`, `status`, `risk`).

    Weights have a normal prior, so few students or fields that say nothing give the
    overall share of dropouts. Each probability is then smoothed by one student of either
    outcome, which keeps it from 0 and 1; with nobody to learn from it is one half.
    """
    hasher = FeatureHasher(inputCols=LABELS + NUMBERS, outputCol="features", numFeatures=FEATURES)
    ensure_checkpoint_dir(students.sparkSession)
    rows = hasher.transform(students).select(
        "IdEstudante", "status", "features", (F.col("status") == DROPPED_OUT).cast("double").alias("label"),
        F.pmod(F.xxhash64("IdEstudante"), F.lit(folds)).alias("fold")).checkpoint()
    past = rows.where(F.col("status") != CURRENT)
    sizes = {r["fold"]: r["count"] for r in past.groupBy("fold").count().collect()}
    scored = None
    for fold in range(folds):
        known = sum(sizes.values()) - sizes.get(fold, 0)
        part = rows.where(F.col("fold") == fold)
        if known:
            model = LogisticRegression(regParam=1 / (known * EFFECT ** 2), standardization=False).fit(
                past.where(F.col("fold") != fold))
            chance = vector_to_array("probability")
            part = model.transform(part).withColumn("p", F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(0.0))
        else:
            part = part.withColumn("p", F.lit(0.5))
        part = part.select("IdEstudante", "status", ((F.col("p") * known + 1) / (known + 2)).alias("risk"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def student_dropout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of dropping out, from 0 to 1, of every current student, and for comparison of
    those who completed or left, each from a model that wasn't trained on them."""
    return dropout_risk(student_features(spark, tables_dir))
