"""Operational reports over the cleaned records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import text, values
from recordsmith.functions.rules import APPLICANT_HEADERS, NOT_INFORMED
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.applications import dedupe_applicant_lines
from recordsmith.plans.education import latest_fields
from recordsmith.plans.grades import GRADE_MAX, GRADE_MIN, grade_value, latest_grade_sheets
from recordsmith.sources.documents import json_type_column, read_collection

# Accented Latin letters and their plain forms, for folding spelling variants of
# status labels (`Concluído` and `Concluido`).
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def fold_label(c: Column) -> Column:
    """Status label without accents, trimmed, in title case; null when missing."""
    return text.title_case(F.translate(text.strip_space(values.nullify(c)), ACCENTED, PLAIN))


def status_key(c: Column) -> Column:
    """Status label trimmed, in lower case and without accents, for comparison."""
    return F.regexp_replace(F.translate(text.normalize_key(c), ACCENTED, PLAIN), r"\p{M}", "")


def bootcamp_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per bootcamp and enrolment status (latest document of each student),
    with the bootcamp's name, to follow completion and drop-out per cohort.

    Counts are aggregated per bootcamp id first (partially on every partition, so the
    largest cohort costs one row per partition); only then is the small aggregate
    joined with the catalogue's latest names.
    """
    students = latest_fields(read_collection(spark, tables_dir, "student_docs"), "IdEstudante",
                             ["IdBootcamp", "statusNoBootcamp"])
    counts = (students.select("IdBootcamp", fold_label(F.col("statusNoBootcamp")).alias("statusNoBootcamp"))
              .groupBy("IdBootcamp", "statusNoBootcamp").agg(F.count(F.lit(1)).alias("students")))
    names = latest_fields(read_collection(spark, tables_dir, "bootcamp_docs"), "IdBootcamp",
                          ["bootcampNome"]).withColumnRenamed("IdBootcamp", "__b")
    joined = counts.join(names, counts["IdBootcamp"] == names["__b"], "left")
    return joined.select("IdBootcamp", "bootcampNome", "statusNoBootcamp", "students")


def applicant_funnel_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applications per state, selection stage and title-cased application
    status, to compare how far applicants get in each state."""
    lines = dedupe_applicant_lines(spark, tables_dir)
    return (lines.select(F.upper(text.strip_space(values.nullify(F.col("uf")))).alias("uf"),
                         values.nullify(F.col("etapa")).alias("etapa"),
                         text.title_case(values.nullify(F.col("status_da_inscricao"))).alias("statusInscricao"))
            .groupBy("uf", "etapa", "statusInscricao").agg(F.count(F.lit(1)).alias("applications")))


TESTS = ["resultado_teste_logico", "resultado_teste_tecnico", "resultado_do_video"]
GROUPS = ["genero", "etnia", "pcd"]


def test_pass_rates_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct applications took and passed each selection test, by gender,
    ethnicity and disability, and by every combination of two, one and none of them.

    Columns that a row doesn't tell apart are null; a missing answer is a group of its own.
    Applications are counted per finest group before the combinations are formed.
    """
    def answer(name: str) -> Column:
        label = text.title_case(text.strip_space(values.nullify(F.col(name))))
        return F.coalesce(F.when(label != "", label), F.lit(NOT_INFORMED))

    taken = F.array(*[F.struct(F.lit(t).alias("test"), text.normalize_key(values.nullify(F.col(t))).alias("result")) for t in TESTS])
    finest = (dedupe_applicant_lines(spark, tables_dir).select(*[answer(g).alias(g) for g in GROUPS], F.inline(taken))
              .where(F.col("result").isin("aprovado", "reprovado")).groupBy("test", *GROUPS)
              .agg(F.count(F.lit(1)).alias("taken"), F.count(F.when(F.col("result") == "aprovado", 1)).alias("passed")))
    sets = [["test", *some] for n in range(len(GROUPS) + 1) for some in combinations(GROUPS, n)]
    columns = [[F.col(c) for c in some] for some in sets]
    totals = finest.groupingSets(columns, "test", *GROUPS).agg(F.sum("taken").alias("taken"), F.sum("passed").alias("passed"))
    return totals.withColumn("pass_rate", F.col("passed") / F.col("taken"))


def bootcamp_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each bootcamp's students: how many completed it, how many of those are
    employed, and the mean of all students' valid grades.

    Everything counts once, with its latest document. Bootcamps that only students name are
    listed without a name. A grade sheet that several students name counts for each.
    """
    students = latest_fields(read_collection(spark, tables_dir, "student_docs"), "IdEstudante",
                             ["IdBootcamp", "IdNotas", "statusNoBootcamp", "statusEmpregabilidade"])
    sheets = latest_grade_sheets(spark, tables_dir).select("IdNotas", "nota").where("nota IS NOT NULL")
    completed = F.coalesce(status_key(F.col("statusNoBootcamp")) == "concluido", F.lit(False))
    employed = completed & F.coalesce(status_key(F.col("statusEmpregabilidade")) == "empregado", F.lit(False))
    outcomes = (students.where(F.col("IdBootcamp").isNotNull())
                .select("IdBootcamp", "IdNotas", completed.alias("completed"), employed.alias("employed"))
                .join(sheets, "IdNotas", "left").groupBy("IdBootcamp")
                .agg(F.count(F.lit(1)).alias("students"), F.count_if("completed").alias("completed"),
                     F.count_if("employed").alias("employed"), F.avg("nota").alias("mean_nota")))
    names = latest_fields(read_collection(spark, tables_dir, "bootcamp_docs"), "IdBootcamp", ["bootcampNome"])
    return outcomes.join(names, "IdBootcamp", "left").select(
        "IdBootcamp", "bootcampNome", "students", "completed", "employed", "mean_nota")


# DuckDB cross-check SQL for the reports above.

def _fold_sql(x: str) -> str:
    return sql.title(f"translate({sql.strip(sql.present(x))}, '{ACCENTED}', '{PLAIN}')")


BOOTCAMP_STATUS_COUNTS_SQL = (
    f"WITH s AS (SELECT {sql.json_text('doc', 'IdBootcamp')} AS IdBootcamp, "
    f"{_fold_sql(sql.json_text('doc', 'statusNoBootcamp'))} AS statusNoBootcamp "
    f"FROM {sql.latest('student_docs', 'IdEstudante')}), "
    f"b AS (SELECT {sql.json_text('doc', 'IdBootcamp')} AS b_id, {sql.json_text('doc', 'bootcampNome')} "
    f"AS bootcampNome FROM {sql.latest('bootcamp_docs', 'IdBootcamp')}) "
    "SELECT s.IdBootcamp, b.bootcampNome, s.statusNoBootcamp, count(*) AS students FROM s "
    "LEFT JOIN b ON s.IdBootcamp = b.b_id GROUP BY ALL")

APPLICANT_FUNNEL_BY_STATE_SQL = (
    f"WITH {sql.applicant_lines_cte()} SELECT upper({sql.strip(sql.present('uf'))}) AS uf, "
    f"{sql.present('etapa')} AS etapa, {sql.title(sql.present('status_da_inscricao'))} AS statusInscricao, "
    "count(*) AS applications FROM (SELECT DISTINCT * EXCLUDE (export, linha) FROM lines) GROUP BY ALL")


# Grades this many standard deviations from the teacher's mean are flagged.
OUTLIER_DEVIATIONS = 3.0


def grade_outliers_by_teacher(spark: SparkSession, tables_dir: str,
                              deviations: float = OUTLIER_DEVIATIONS) -> DataFrame:
    """Grade sheets whose valid grade lies more than `deviations` sample standard
    deviations from the mean of the same teacher's valid grades (latest version of
    each sheet), to spot typing errors. Teachers with fewer than three valid grades
    or no spread are not judged.

    The per-teacher mean and deviation are partial aggregates (one row per teacher
    and partition in the shuffle); the sheets then join that small per-teacher table,
    which adaptive execution broadcasts once its measured size allows.
    """
    sheets = latest_fields(read_collection(spark, tables_dir, "grade_docs"), "IdNotas",
                           ["professorNome", "nota"], typed=["nota"])
    nota = grade_value(F.col("nota"), F.col(json_type_column("nota")))
    valid = (sheets.select("IdNotas", "professorNome", nota.alias("nota"))
             .where(F.col("nota").between(GRADE_MIN, GRADE_MAX) & F.col("professorNome").isNotNull()))
    stats = (valid.groupBy("professorNome")
             .agg(F.count(F.lit(1)).alias("grades"), F.avg("nota").alias("mean_nota"),
                  F.stddev_samp("nota").alias("stddev_nota"))
             .where((F.col("grades") >= 3) & (F.col("stddev_nota") > 0)))
    scored = valid.join(stats, "professorNome").withColumn(
        "z_score", (F.col("nota") - F.col("mean_nota")) / F.col("stddev_nota"))
    return (scored.where(F.abs("z_score") > deviations)
            .select("IdNotas", "professorNome", "nota", "mean_nota", "stddev_nota", "z_score"))

_GRADE = sql.grade(sql.json_text("doc", "nota"), sql.json_kind("doc", "nota"))
GRADE_OUTLIERS_SQL = (
    f"WITH valid AS (SELECT {sql.json_text('doc', 'IdNotas')} AS IdNotas, "
    f"{sql.json_text('doc', 'professorNome')} AS professorNome, {_GRADE} AS nota "
    f"FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"v AS (SELECT * FROM valid WHERE nota BETWEEN {GRADE_MIN} AND {GRADE_MAX} AND professorNome IS NOT NULL), "
    "s AS (SELECT professorNome, count(*) AS grades, avg(nota) AS mean_nota, stddev_samp(nota) AS stddev_nota "
    "FROM v GROUP BY professorNome HAVING count(*) >= 3 AND stddev_samp(nota) > 0) "
    "SELECT IdNotas, professorNome, nota, mean_nota, stddev_nota, (nota - mean_nota) / stddev_nota AS z_score "
    f"FROM v JOIN s USING (professorNome) WHERE abs((nota - mean_nota) / stddev_nota) > {OUTLIER_DEVIATIONS}")


def _status_sql(field: str) -> str:
    return f"lower(strip_accents({sql.strip(sql.json_text('doc', field))}))"


BOOTCAMP_OUTCOMES_SQL = (
    f"WITH s AS (SELECT {sql.json_text('doc', 'IdBootcamp')} AS b, {sql.json_text('doc', 'IdNotas')} AS g, "
    f"coalesce({_status_sql('statusNoBootcamp')} = 'concluido', false) AS done, "
    f"coalesce({_status_sql('statusEmpregabilidade')} = 'empregado', false) AS works "
    f"FROM {sql.latest('student_docs', 'IdEstudante')}), "
    f"n AS (SELECT {sql.json_text('doc', 'IdNotas')} AS g, {_GRADE} AS nota FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"c AS (SELECT {sql.json_text('doc', 'IdBootcamp')} AS b, {sql.json_text('doc', 'bootcampNome')} AS name "
    f"FROM {sql.latest('bootcamp_docs', 'IdBootcamp')}) "
    "SELECT s.b AS IdBootcamp, any_value(c.name) AS bootcampNome, count(*) AS students, "
    "count(*) FILTER (WHERE done) AS completed, count(*) FILTER (WHERE done AND works) AS employed, "
    f"avg(nota) FILTER (WHERE nota BETWEEN {GRADE_MIN} AND {GRADE_MAX}) AS mean_nota "
    "FROM s LEFT JOIN n USING (g) LEFT JOIN c USING (b) WHERE s.b IS NOT NULL GROUP BY s.b")

# DuckDB cross-check SQL: every combination of groups counted over the distinct lines.
def _answer(name: str) -> str:
    return f"coalesce(nullif({sql.title(sql.strip(sql.present(name)))}, ''), {sql.quote(NOT_INFORMED)}) AS {name}"


TEST_PASS_RATES_SQL = (
    f"WITH {sql.applicant_lines_cte()}, t AS (SELECT {', '.join(map(_answer, GROUPS))}, unnest(["
    + ", ".join(f"{{'test': '{t}', 'r': lower({sql.strip(sql.present(t))})}}" for t in TESTS)
    + f"]) AS t FROM (SELECT DISTINCT {', '.join(APPLICANT_HEADERS)} FROM lines)) "
    "SELECT t.test AS test, genero, etnia, pcd, count(*) AS taken, count(*) FILTER (WHERE t.r = 'aprovado') AS passed, "
    "count(*) FILTER (WHERE t.r = 'aprovado') / count(*) AS pass_rate FROM t WHERE t.r IN ('aprovado', 'reprovado') "
    "GROUP BY GROUPING SETS (" + ", ".join("(" + ", ".join(["t.test", *some]) + ")" for n in range(4) for some in combinations(GROUPS, n)) + ")")
