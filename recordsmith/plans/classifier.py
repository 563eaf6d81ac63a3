"""Study area from free-text course names.

Applicants name their course in free text and often leave the study area blank. A
multinomial naive Bayes model over the words of the cleaned course name learns which
area goes with which words from the lines that give both, and fills the blanks. Course names
repeat heavily, so the model is trained on distinct pairs of course and area, weighted by
their lines, and judges each distinct course once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import text, values
from recordsmith.functions.rules import NOT_INFORMED
from recordsmith.plans.applications import with_clean_course
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sources.exports import read_applicant_lines

COURSE = "cursoFormacao"
AREA = "areaFormacao"
PREDICTED = "predictedArea"

# Largest feature space of hashed course words and word pairs. The model, which the driver
# holds, has one weight per area and feature.
FEATURES = 1 << 18
# Lines that a pair of course and area stands for.
LINES = "lines"


def feature_space(courses: int) -> int:
    """A power of two with room for the words and word pairs of that many course names."""
    return min(FEATURES, 1 << max(10, (16 * courses).bit_length()))


def course_area_pipeline(features: int, smoothing: float = 1.0) -> Pipeline:
    """Words and word pairs of the course name -> hashed counts -> naive Bayes -> area."""
    tokens = RegexTokenizer(inputCol=COURSE, outputCol="__words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    pairs = NGram(n=2, inputCol="__words", outputCol="__pairs")
    merged = SQLTransformer(statement="SELECT *, concat(__words, __pairs) AS __terms FROM __THIS__")
    counts = HashingTF(inputCol="__terms", outputCol="__features", numFeatures=features)
    labels = StringIndexer(inputCol=AREA, outputCol="__label", handleInvalid="skip")
    model = NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__prediction",
                       probabilityCol="__probability", rawPredictionCol="__raw",
                       weightCol=LINES, smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[tokens, pairs, merged, counts, labels, model])


def fit_course_area_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on rows with both a course name and an area."""
    ensure_checkpoint_dir(labelled.sparkSession)
    pairs = labelled.groupBy(COURSE, AREA).agg(F.count(F.lit(1)).cast("double").alias(LINES)).checkpoint()
    return course_area_pipeline(feature_space(pairs.count()), smoothing).fit(pairs)


def predict_area(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add `predictedArea` to rows that carry a course name."""
    indexer = next(stage for stage in model.stages if isinstance(stage, StringIndexerModel))
    scored = rows
    for stage in model.stages:
        # The label indexer is needed for training only; at prediction time it would
        # drop the rows without an area, which are the ones to fill.
        if stage is not indexer:
            scored = stage.transform(scored)
    to_area = IndexToString(inputCol="__prediction", outputCol=PREDICTED, labels=indexer.labels)
    scored = to_area.transform(scored)
    return scored.drop("__words", "__pairs", "__terms", "__features", "__raw", "__probability", "__prediction")


def applicant_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant line with its cleaned course name and its area (trimmed, title
    case; null when missing)."""
    lines = read_applicant_lines(spark, tables_dir)
    area = text.title_case(text.strip_space(values.nullify(F.col("area_de_formacao"))))
    base = lines.select("export", "linha", values.nullify(F.col("curso_de_formacao")).alias("__course"),
                        F.when(area != "", area).alias(AREA))
    return with_clean_course(base, "__course", COURSE).drop("__course")


def course_area_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every applicant line with its course, its given area, the area the model
    predicts from the course name, and the area to use: the given one, else the
    predicted one. Lines without a course name get no prediction, nor do any when no line
    gives both a course and an area."""
    ensure_checkpoint_dir(spark)
    # Read for training, for the distinct names and for the result; cleaned once.
    courses = applicant_courses(spark, tables_dir).checkpoint()
    named = courses.where(F.col(COURSE) != NOT_INFORMED)
    known = named.where(F.col(AREA).isNotNull())
    if known.isEmpty():
        return courses.withColumn(PREDICTED, F.lit(None).cast("string")).withColumn("area", F.col(AREA))
    guesses = predict_area(fit_course_area_model(known), named.select(COURSE).distinct())
    out = courses.join(guesses, COURSE, "left").select("export", "linha", COURSE, AREA, PREDICTED)
    return out.withColumn("area", F.coalesce(F.col(AREA), F.col(PREDICTED)))
