"""Students over time: their status when they were graded, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions import dates
from recordsmith.operators.history import as_of_join
from recordsmith.operators.latest import latest_by_key
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.dropout import COMPLETED, DROPPED_OUT
from recordsmith.plans.education import latest_fields
from recordsmith.plans.grades import grade_value
from recordsmith.plans.reports import ACCENTED, PLAIN, status_key
from recordsmith.session import use_utc
from recordsmith.sources.documents import document_fields, json_type_column, read_collection


def grades_with_student_status_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grade sheet with the status of its students on the enrolment day
    (`status_enrolled`) and when the grade was recorded (`status_graded`).

    A student belongs to the sheet that their latest document names. A status is that of the
    student's newest document up to then, so what was inserted later changes nothing. Sheets
    that no student names come with a null student.
    """
    use_utc(spark)
    sheets = latest_by_key(document_fields(read_collection(spark, tables_dir, "grade_docs"),
                                           ["IdNotas", "disciplina", "nota", "dataInscricao"], typed=["nota"]), ["IdNotas"])
    sheets = sheets.select("IdNotas", "disciplina", grade_value(F.col("nota"), F.col(json_type_column("nota"))).alias("nota"),
                           dates.parse_lenient_timestamp("dataInscricao").alias("dataInscricao"), dates.insert_seconds("_id").alias("graded"))
    docs = read_collection(spark, tables_dir, "student_docs")
    graded = sheets.join(latest_fields(docs, "IdEstudante", ["IdNotas"]), "IdNotas", "left")
    day_end = (F.unix_date(dates.utc_date("dataInscricao")).cast("long") + 1) * 86400 - 1
    moments = F.array(F.struct(F.lit(True).alias("enrolment"), day_end.alias("moment")), F.struct(F.lit(False).alias("enrolment"), F.col("graded").alias("moment")))
    history = document_fields(docs, ["IdEstudante", "statusNoBootcamp"]).withColumn("at", dates.insert_seconds("_id"))
    known = as_of_join(graded.select("IdNotas", "IdEstudante", "disciplina", "nota", "dataInscricao", F.inline(moments)),
                       history, key="IdEstudante", moment="moment", at="at", order="_id")
    status = F.col("found.statusNoBootcamp")
    return known.groupBy("IdNotas", "IdEstudante").agg(
        *[F.first(c).alias(c) for c in ("disciplina", "nota", "dataInscricao")],
        F.max(F.when(F.col("enrolment"), status)).alias("status_enrolled"),
        F.max(F.when(~F.col("enrolment"), status)).alias("status_graded"))


def _stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students with a bootcamp and an enrolment day: `IdBootcamp`, `start`, `until` (the day
    of the first document that says how they ended, else the last day known), `days` between
    the two, and `status`, null for those who are still enrolled."""
    use_utc(spark)
    docs = read_collection(spark, tables_dir, "student_docs")
    rows = document_fields(docs, ["IdEstudante", "IdBootcamp", "IdNotas", "statusNoBootcamp"]).withColumn("status", status_key(F.col("statusNoBootcamp")))
    ended = F.col("status").isin(COMPLETED, DROPPED_OUT)
    students = rows.where(F.col("IdEstudante").isNotNull()).groupBy("IdEstudante").agg(
        F.max(F.struct("_id", "IdBootcamp", "IdNotas")).alias("now"), F.min(F.when(ended, F.struct("_id", "status"))).alias("end"))
    sheets = latest_fields(read_collection(spark, tables_dir, "grade_docs"), "IdNotas", ["dataInscricao"]).select(
        "IdNotas", dates.utc_date(dates.parse_lenient_timestamp("dataInscricao")).alias("start"))
    last = docs.agg(F.max(dates.insert_day("_id")).alias("last_day"))
    return (students.select("now.IdBootcamp", "now.IdNotas", "end").join(sheets, "IdNotas").crossJoin(F.broadcast(last))
            .select("IdBootcamp", "start", F.coalesce(dates.insert_day("end._id"), "last_day").alias("until"), F.col("end.status").alias("status"), "last_day")
            .withColumn("days", F.datediff("until", "start").cast("long")).where("IdBootcamp IS NOT NULL AND days >= 0"))


def bootcamp_completion_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bootcamp, how long students take to complete it or drop out.

    A student starts on the enrolment day of their grade sheet and ends with their first
    document that says so. Those who are still enrolled count as long as they were observed
    (Aalen-Johansen estimate), so a young bootcamp isn't taken for one that nobody completes.
    One row per bootcamp and number of days after which students ended, with the shares that
    are still enrolled, have completed and have dropped out by then.
    """
    stays = _stays(spark, tables_dir)
    counts = stays.groupBy("IdBootcamp", "days").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == COMPLETED, 1)).alias("completed"),
        F.count(F.when(F.col("status") == DROPPED_OUT, 1)).alias("dropped"))

    # One row per day and bootcamp from here on.
    by_day = Window.partitionBy("IdBootcamp").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("completed + dropped > 0")
    until = by_day.rowsBetween(Window.unboundedPreceding, 0)
    left = at_risk.withColumn("enrolled_share", F.product(1 - (F.col("completed") + F.col("dropped")) / F.col("at_risk")).over(until))
    before = F.coalesce(F.lag("enrolled_share").over(by_day), F.lit(1.0)) / F.col("at_risk")
    return left.withColumn("before", before).select(
        "IdBootcamp", "days", "at_risk", "completed", "dropped", "enrolled_share",
        F.sum(F.col("before") * F.col("completed")).over(until).alias("completed_share"),
        F.sum(F.col("before") * F.col("dropped")).over(until).alias("dropped_share"))


def enrolment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bootcamp and month, how many students joined, completed and dropped out, and how
    many were `enrolled` when the month ended, to plan classes and teachers.

    `month` is its first day. Months without a change are listed too, from the first
    enrolment to the last month known. Students count for the bootcamp that their latest
    document names; those without an enrolment day can't be placed and are left out.
    """
    stays = _stays(spark, tables_dir)
    joined = F.struct(F.trunc("start", "month").alias("month"), F.lit("joined").alias("change"))
    ended = F.struct(F.trunc("until", "month").alias("month"), F.col("status").alias("change"))
    changes = stays.select("IdBootcamp", "last_day", F.inline(F.array_compact(F.array(joined, F.when(F.col("status").isNotNull(), ended)))))
    counts = changes.groupBy("IdBootcamp", "month").agg(F.max("last_day").alias("last_day"), *[
        F.count_if(F.col("change") == change).alias(name) for name, change in (("joined", "joined"), ("completed", COMPLETED), ("dropped_out", DROPPED_OUT))])

    # One row per month and bootcamp from here on: each stands for the months up to the next.
    by_month = Window.partitionBy("IdBootcamp").orderBy("month")
    enrolled = F.sum(F.col("joined") - F.col("completed") - F.col("dropped_out")).over(by_month)
    following = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.trunc("last_day", "month"))
    months = F.sequence("month", F.greatest("month", "next"), F.expr("INTERVAL 1 MONTH"))
    listed = counts.withColumns({"enrolled": enrolled, "next": following}).select("*", F.posexplode(months).alias("quiet", "listed"))
    return listed.select("IdBootcamp", F.col("listed").alias("month"),
                         *[F.when(F.col("quiet") == 0, F.col(c)).otherwise(0).alias(c) for c in ("joined", "completed", "dropped_out")], "enrolled")


# DuckDB cross-check SQL for the jobs above, over the collections registered as views.

def _field(name: str) -> str:
    return sql.json_text("doc", name)


_INSERTED = "('0x' || substr(_id, 1, 8))::BIGINT"
_ENROLLED = sql.lenient_timestamp(_field("dataInscricao"))

STATUS_AT_GRADE_SQL = (
    f"WITH g AS (SELECT {_field('IdNotas')} AS IdNotas, {_field('disciplina')} AS disciplina, "
    f"{sql.grade(_field('nota'), sql.json_kind('doc', 'nota'))} AS nota, {_ENROLLED} AS dataInscricao, {_INSERTED} AS graded "
    f"FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"s AS (SELECT {_field('IdEstudante')} AS IdEstudante, {_field('IdNotas')} AS IdNotas FROM {sql.latest('student_docs', 'IdEstudante')}), "
    f"h AS (SELECT {_field('IdEstudante')} AS id, _id, {_INSERTED} AS inserted, {_field('statusNoBootcamp')} AS status FROM student_docs), "
    "k AS (SELECT g.IdNotas, IdEstudante, disciplina, nota, dataInscricao, "
    "max({'i': _id, 's': status}) FILTER (WHERE inserted < epoch(date_trunc('day', dataInscricao)) + 86400) AS enrolled, "
    "max({'i': _id, 's': status}) FILTER (WHERE inserted <= graded) AS graded "
    "FROM g LEFT JOIN s USING (IdNotas) LEFT JOIN h ON h.id = IdEstudante GROUP BY ALL) "
    "SELECT IdNotas, IdEstudante, disciplina, nota, dataInscricao, enrolled.s AS status_enrolled, k.graded.s AS status_graded FROM k")

_STATUS = (f"regexp_replace(translate(lower({sql.strip(_field('statusNoBootcamp'))}), '{ACCENTED}', '{PLAIN}'), '\\p{{M}}', '', 'g')")

_ENDED = "coalesce(epoch_ms(1000 * ('0x' || substr(e.i, 1, 8))::BIGINT), (SELECT max(epoch_ms(1000 * ('0x' || substr(_id, 1, 8))::BIGINT)) FROM student_docs))::DATE"
ENROLMENT_BY_MONTH_SQL = (
    f"WITH e AS (SELECT {_field('IdEstudante')} AS id, min({{'i': _id, 's': {_STATUS}}}) AS e FROM student_docs "
    f"WHERE {_STATUS} IN ('{COMPLETED}', '{DROPPED_OUT}') GROUP BY 1), "
    f"g AS (SELECT {_field('IdNotas')} AS n, CAST({_ENROLLED} AS DATE) AS start FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"s AS (SELECT {_field('IdBootcamp')} AS b, date_trunc('month', start) AS joined, date_trunc('month', {_ENDED}) AS ended, e.s AS status "
    f"FROM {sql.latest('student_docs', 'IdEstudante')} JOIN g ON n = {_field('IdNotas')} LEFT JOIN e ON id = {_field('IdEstudante')} "
    f"WHERE {_field('IdBootcamp')} IS NOT NULL AND {_ENDED} >= start), "
    "m AS (SELECT b, unnest(generate_series(min(joined), (SELECT max(date_trunc('month', epoch_ms(1000 * ('0x' || substr(_id, 1, 8))::BIGINT))) "
    "FROM student_docs), INTERVAL 1 MONTH)) AS month FROM s GROUP BY b) "
    "SELECT m.b AS IdBootcamp, CAST(month AS DATE) AS month, count(*) FILTER (WHERE joined = month) AS joined, "
    f"count(*) FILTER (WHERE ended = month AND status = '{COMPLETED}') AS completed, "
    f"count(*) FILTER (WHERE ended = month AND status = '{DROPPED_OUT}') AS dropped_out, "
    "count(*) FILTER (WHERE joined <= month AND (status IS NULL OR ended > month)) AS enrolled FROM m JOIN s ON m.b = s.b GROUP BY ALL")

COMPLETION_CURVES_SQL = (
    f"WITH e AS (SELECT {_field('IdEstudante')} AS id, min({{'i': _id, 's': {_STATUS}}}) AS e FROM student_docs "
    f"WHERE {_STATUS} IN ('{COMPLETED}', '{DROPPED_OUT}') GROUP BY 1), "
    f"g AS (SELECT {_field('IdNotas')} AS n, CAST({_ENROLLED} AS DATE) AS start FROM {sql.latest('grade_docs', 'IdNotas')}), "
    f"s AS (SELECT {_field('IdBootcamp')} AS b, coalesce(epoch_ms(1000 * ('0x' || substr(e.i, 1, 8))::BIGINT), "
    "(SELECT max(epoch_ms(1000 * ('0x' || substr(_id, 1, 8))::BIGINT)) FROM student_docs))::DATE - start AS days, e.s AS status "
    f"FROM {sql.latest('student_docs', 'IdEstudante')} JOIN g ON n = {_field('IdNotas')} LEFT JOIN e ON id = {_field('IdEstudante')} "
    f"WHERE {_field('IdBootcamp')} IS NOT NULL), "
    "t AS (SELECT b, days, (SELECT count(*) FROM s AS x WHERE x.b = s.b AND x.days >= s.days) AS n, "
    f"count(*) FILTER (WHERE status = '{COMPLETED}') AS c, count(*) FILTER (WHERE status = '{DROPPED_OUT}') AS d "
    "FROM s WHERE days >= 0 GROUP BY b, days HAVING c + d > 0), "
    "p AS (SELECT *, product(1 - (c + d) / n) OVER (PARTITION BY b ORDER BY days) AS left_over FROM t), "
    "q AS (SELECT *, coalesce(lag(left_over) OVER (PARTITION BY b ORDER BY days), 1) AS before FROM p) "
    "SELECT b AS IdBootcamp, days, n AS at_risk, c AS completed, d AS dropped, left_over AS enrolled_share, "
    "sum(before * c / n) OVER (PARTITION BY b ORDER BY days) AS completed_share, "
    "sum(before * d / n) OVER (PARTITION BY b ORDER BY days) AS dropped_share FROM q")
