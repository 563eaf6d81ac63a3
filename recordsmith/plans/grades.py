"""Grade-sheet jobs over the `grade_docs` collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.functions.rules import GRADE_SCHEMA, field_names
from recordsmith.operators.effects import group_levels
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.education import latest_fields
from recordsmith.session import default_location, use_utc
from recordsmith.sinks.tables import refresh_from_source, replace_table
from recordsmith.sources.documents import document_fields, json_type_column, read_collection

COLLECTION = "grade_docs"
FIELDS = field_names(GRADE_SCHEMA)

# Grades are given on a 0-10 scale; values outside it are kept in the table but are
# not valid grades for summaries.
GRADE_MIN, GRADE_MAX = 0.0, 10.0


def grade_value(value: Column, kind: Column) -> Column:
    """`nota` as DOUBLE: the value of a JSON number, or of a text that is a plain
    decimal number with `.` (optional sign, no grouping); anything else is null."""
    return (F.when(kind == "number", value.try_cast("double"))
            .when(kind == "string", values.plain_decimal(value)))


def warehouse_rows(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw documents -> rows of the typed grade table. Averages stay text."""
    f = document_fields(docs, FIELDS, typed=["nota"], keep=keep)
    cols = [F.col(k) for k in keep]
    for name in FIELDS:
        c = F.col(name)
        if name == "nota":
            c = grade_value(c, F.col(json_type_column("nota")))
        elif name == "dataInscricao":
            c = dates.parse_lenient_timestamp(c)
        cols.append(c.alias(name))
    return f.select(*cols)


def load_grades(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily full reload of the warehouse grade table; an empty collection loads
    nothing and keeps the previous table."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, COLLECTION)
    location = target or default_location(spark, "warehouse", "grades", tables_dir)
    return refresh_from_source(docs, warehouse_rows(docs), location)


def conform_grade_types(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Per document, the typed fields (`nota`, `dataInscricao`) holding a present,
    non-empty value that cannot take the declared type; documents with at least one
    are written to a quarantine table."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    f = document_fields(docs, ["nota", "dataInscricao"], typed=["nota"], keep=("_id", "doc"))

    def present(name: str) -> Column:
        return F.col(name).isNotNull() & (F.col(name) != "")

    nota = grade_value(F.col("nota"), F.col(json_type_column("nota")))
    stamp = dates.parse_lenient_timestamp(F.col("dataInscricao"))
    checks = F.array(F.when(present("nota") & nota.isNull(), F.lit("nota")),
                     F.when(present("dataInscricao") & stamp.isNull(), F.lit("dataInscricao")))
    checked = f.select("_id", "doc", F.filter(checks, lambda x: x.isNotNull()).alias("bad_fields"))
    replace_table(checked.where(F.size("bad_fields") > 0),
                  quarantine or default_location(spark, "quarantine", "grades", tables_dir), skip_empty=False)
    return checked.select("_id", "bad_fields")


def latest_grade_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest document of each grade sheet: repaired `disciplina` and `nota`
    (null unless a valid 0-10 grade)."""
    docs = read_collection(spark, tables_dir, COLLECTION)
    f = latest_fields(docs, "IdNotas", ["disciplina", "nota"], typed=["nota"])
    nota = grade_value(F.col("nota"), F.col(json_type_column("nota")))
    return f.select("IdNotas", text.repair_mojibake(F.col("disciplina")).alias("disciplina"),
                    F.when(nota.between(GRADE_MIN, GRADE_MAX), nota).alias("nota"))


def grade_summary_by_discipline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discipline: grade sheets, sheets with a valid grade, and the mean grade."""
    sheets = latest_grade_sheets(spark, tables_dir)
    return sheets.groupBy("disciplina").agg(F.count(F.lit(1)).alias("grades"),
                                            F.count("nota").alias("valid_grades"),
                                            F.avg("nota").alias("mean_nota"))


def approx_median_grade_by_discipline(spark: SparkSession, tables_dir: str,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median valid grade per discipline (a grade of the group whose rank
    is within about 1/accuracy of the middle), from a mergeable quantile sketch."""
    sheets = latest_grade_sheets(spark, tables_dir).where(F.col("nota").isNotNull())
    return sheets.groupBy("disciplina").agg(
        F.percentile_approx("nota", 0.5, accuracy).alias("median_nota"))


#: Size of a grade sketch: ranks are off by less than 0.5 %.
SKETCH_SIZE = 800


def grade_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quantile sketch of bounded size per discipline and enrolment day, from the latest
    grade sheets with a valid grade and a date: `disciplina`, `day`, `grades`, `sketch`."""
    use_utc(spark)
    f = latest_fields(read_collection(spark, tables_dir, COLLECTION), "IdNotas", ["disciplina", "nota", "dataInscricao"], typed=["nota"])
    graded = f.select(text.repair_mojibake(F.col("disciplina")).alias("disciplina"), dates.utc_date(dates.parse_lenient_timestamp("dataInscricao")).alias("day"),
                      grade_value(F.col("nota"), F.col(json_type_column("nota"))).alias("nota"))
    return (graded.where(F.col("day").isNotNull() & F.col("nota").between(GRADE_MIN, GRADE_MAX)).groupBy("disciplina", "day")
            .agg(F.count(F.lit(1)).alias("grades"), F.kll_sketch_agg_double("nota", F.lit(SKETCH_SIZE)).alias("sketch")))


def period_percentiles(summaries: DataFrame, periods: dict[str, tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Grade percentiles of any periods from stored daily summaries.

    `periods` gives each period's first and last day; they may overlap. Without it, every
    calendar year (`2023`) and month (`2023-05`) is a period.
    """
    if periods is None:
        names = F.array(F.date_format("day", "yyyy"), F.date_format("day", "yyyy-MM"))
    else:
        names = F.filter(F.array(*[F.when(F.col("day").between(F.lit(first), F.lit(last)), F.lit(name)) for name, (first, last) in periods.items()]),
                         lambda name: name.isNotNull())
    merged = summaries.withColumn("period", F.explode(names)).groupBy("disciplina", "period").agg(
        F.sum("grades").alias("grades"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("disciplina", "period", "grades", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))])


def grade_percentiles_by_period(spark: SparkSession, tables_dir: str, periods: dict[str, tuple[dt.date, dt.date]] | None = None,
                                target: str | None = None) -> DataFrame:
    """Store the daily summaries in their table, then answer the percentiles of each
    discipline and period from that table alone."""
    location = target or default_location(spark, "warehouse", "grade_summaries", tables_dir)
    stored = replace_table(grade_summaries(spark, tables_dir), location, skip_empty=False)
    return period_percentiles(spark.read.parquet(stored), periods)


def teacher_grading_levels(spark: SparkSession, tables_dir: str, penalty: float = 5.0) -> DataFrame:
    """How strictly each teacher grades: `level` is the grade to expect from them in an average
    discipline. Teachers and disciplines with few grades are drawn to the middle, the more the
    greater the `penalty`. Spellings of a teacher's name that differ in case count as one."""
    f = latest_fields(read_collection(spark, tables_dir, COLLECTION), "IdNotas", ["disciplina", "nota", "professorNome"], typed=["nota"])
    sheets = f.select(text.normalize_key("professorNome").alias("professorNome"), text.repair_mojibake(F.col("disciplina")).alias("disciplina"),
                      grade_value(F.col("nota"), F.col(json_type_column("nota"))).alias("nota"))
    graded = sheets.where((F.col("professorNome") != "") & F.col("disciplina").isNotNull() & F.col("nota").between(GRADE_MIN, GRADE_MAX))
    return group_levels(graded, "professorNome", "disciplina", "nota", penalty).toDF("professorNome", "grades", "mean_nota", "level")


# DuckDB cross-check SQL for the jobs above, over the collections registered as views.

def _field(name: str) -> str:
    return sql.json_text("doc", name)


_GRADE = sql.grade(_field("nota"), sql.json_kind("doc", "nota"))


def _grade_columns() -> str:
    cols = []
    for n in FIELDS:
        c = _field(n)
        if n == "nota":
            c = _GRADE
        elif n == "dataInscricao":
            c = sql.lenient_timestamp(c)
        cols.append(f"{c} AS {n}")
    return ", ".join(cols)


LOADED_GRADES_SQL = f"SELECT {_grade_columns()} FROM grade_docs"


def _bad(n: str, converted: str) -> str:
    return f"CASE WHEN {_field(n)} IS NOT NULL AND {_field(n)} <> '' AND {converted} IS NULL THEN '{n}' END"


GRADE_TYPE_PROBLEMS_SQL = (
    f"SELECT _id, list_filter([{_bad('nota', _GRADE)}, "
    f"{_bad('dataInscricao', sql.lenient_timestamp(_field('dataInscricao')))}], lambda x: x IS NOT NULL) "
    "AS bad_fields FROM grade_docs")

DISCIPLINE_GRADE_SUMMARY_SQL = (
    f"SELECT disciplina, count(*) AS grades, count(nota) AS valid_grades, avg(nota) AS mean_nota FROM "
    f"(SELECT {sql.mojibake(_field('disciplina'))} AS disciplina, "
    f"CASE WHEN {_GRADE} BETWEEN {GRADE_MIN} AND {GRADE_MAX} THEN {_GRADE} END AS nota "
    f"FROM {sql.latest('grade_docs', 'IdNotas')}) GROUP BY disciplina")

# DuckDB cross-check SQL: all grades of each period, in order.
GRADES_BY_PERIOD_SQL = (
    f"WITH g AS (SELECT {sql.mojibake(_field('disciplina'))} AS disciplina, {sql.lenient_timestamp(_field('dataInscricao'))} AS day, "
    f"{_GRADE} AS nota FROM {sql.latest('grade_docs', 'IdNotas')}) "
    "SELECT disciplina, period, list(nota ORDER BY nota) AS grades "
    "FROM (SELECT *, unnest([strftime(day, '%Y'), strftime(day, '%Y-%m')]) AS period FROM g "
    f"WHERE day IS NOT NULL AND nota BETWEEN {GRADE_MIN} AND {GRADE_MAX}) GROUP BY ALL")
