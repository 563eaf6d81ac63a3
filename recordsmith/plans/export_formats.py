"""Changes in how the applicant exports write their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import values
from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.operators.drift import distribution_changes
from recordsmith.plans import sql_fragments as sql
from recordsmith.sources.documents import table_path
from recordsmith.sources.exports import EXPORT, EXPORT_DAYS, ROW_NUMBER, read_applicant_lines

#: Longer values are running text, whose punctuation says nothing about a format.
LONGEST = 60
MISSING, RUNNING_TEXT = "missing", "text"


def value_format(c: Column) -> Column:
    """What a value looks like: `9` for each digit and `a` for words, so `05/11/2024` is
    `99/99/9999` and `Rua Azul, 7` is `a, 9`."""
    c = values.nullify(c)
    words = F.regexp_replace(c, r"\p{L}+( +\p{L}+)*", "a")
    return (F.when(c.isNull(), MISSING).when(F.length(c) > LONGEST, RUNNING_TEXT)
            .otherwise(F.regexp_replace(words, "[0-9]", "9")))


def export_format_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export, column and week, how far the formats of the values have moved from those of
    the export's first day, to notice a changed date layout, decimal comma or emptied column
    before the load turns such values into nulls.

    `distance`, `new_share`, `score` and `grown_format` are explained at
    `distribution_changes`; a `score` above 10 hardly ever comes by chance. `week` is its Monday. Columns
    that an export lacks are missing throughout. Cells are counted on each partition first,
    so only formats and their counts are shuffled.
    """
    lines = read_applicant_lines(spark, tables_dir).withColumn("line", F.concat_ws(":", EXPORT, ROW_NUMBER))
    days = spark.read.parquet(table_path(tables_dir, EXPORT_DAYS))
    first = days.groupBy(F.substring_index("line", ":", 1).alias(EXPORT)).agg(F.min("exported_on").alias("first_day"))
    week = F.when(F.col("exported_on") > F.col("first_day"), F.trunc("exported_on", "week"))
    cells = F.inline(F.array(*[F.struct(F.lit(h).alias("column_name"), F.col(h).alias("cell")) for h in APPLICANT_HEADERS]))
    dated = lines.join(days, "line").join(first, EXPORT).select(EXPORT, week.alias("week"), cells)
    counts = dated.groupBy(EXPORT, "column_name", "week", value_format(F.col("cell")).alias("format")).agg(F.count(F.lit(1)).alias("n"))
    return (distribution_changes(counts, [EXPORT, "column_name"], "week", "format")
            .withColumnsRenamed({"total": "lines", "grown_value": "grown_format"}))


# DuckDB cross-check SQL, with all formats of base and week side by side.

_CELLS = ", ".join(f"{{'c': '{h}', 'v': {sql.present(h)}}}" for h in APPLICANT_HEADERS)
FORMAT_CHANGES_SQL = (
    f"WITH {sql.applicant_lines_cte()}, d AS (SELECT export, exported_on, min(exported_on) OVER (PARTITION BY export) AS first_day, "
    f"unnest([{_CELLS}]) AS x FROM lines JOIN applicant_export_days ON line = export || ':' || linha), "
    "f AS (SELECT export, x.c AS c, CASE WHEN exported_on > first_day THEN CAST(date_trunc('week', exported_on) AS DATE) END AS week, "
    f"CASE WHEN x.v IS NULL THEN '{MISSING}' WHEN length(x.v) > {LONGEST} THEN '{RUNNING_TEXT}' "
    "ELSE regexp_replace(regexp_replace(x.v, '\\p{L}+( +\\p{L}+)*', 'a', 'g'), '[0-9]', '9', 'g') END AS format FROM d), "
    "n AS (SELECT export, c, week, format, count(*) AS n FROM f GROUP BY ALL), "
    "w AS (SELECT DISTINCT export, c, week FROM n WHERE week IS NOT NULL), "
    "s AS (SELECT w.export, w.c, w.week, v.format, coalesce(o.n, 0) AS o, coalesce(b.n, 0) AS b "
    "FROM w JOIN (SELECT DISTINCT export, c, format FROM n) AS v USING (export, c) "
    "LEFT JOIN n AS o ON o.export = w.export AND o.c = w.c AND o.week = w.week AND o.format = v.format "
    "LEFT JOIN n AS b ON b.export = w.export AND b.c = w.c AND b.week IS NULL AND b.format = v.format), "
    "t AS (SELECT *, sum(o) OVER p AS os, sum(b) OVER p AS bs FROM s WHERE o + b > 0 WINDOW p AS (PARTITION BY export, c, week)) "
    "SELECT export, c AS column_name, week, CAST(any_value(os) AS BIGINT) AS lines, sum(abs(o / os - b / bs)) / 2 AS distance, "
    "sum(CASE WHEN b = 0 THEN o ELSE 0 END) / any_value(os) AS new_share, "
    "CASE WHEN count(*) > 1 THEN (sum((o * sqrt(bs / os) - b * sqrt(os / bs)) ** 2 / (o + b)) - count(*) + 1) / sqrt(2 * (count(*) - 1)) END AS score, "
    "min({'lost': b / bs - o / os, 'format': format}).format AS grown_format FROM t GROUP BY ALL")
