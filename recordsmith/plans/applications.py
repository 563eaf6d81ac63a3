"""Applicant jobs: the two exports of a selection process merged, cleaned and loaded.

Every job takes the Spark session and the folder holding the exports as Parquet tables
(`applicant_export_a`, `applicant_export_b`). Lines keep their export label and
`linha` where a job reports per line. A cell is missing when null, the literal
`undefined` or a CSV null token (see `recordsmith.functions.values.is_missing`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.functions.rules import (
    APPLICANT_BOOLEAN_COLUMNS,
    APPLICANT_DATE_COLUMNS,
    APPLICANT_DOUBLE_COLUMNS,
    APPLICANT_HEADERS,
    APPLICANT_RENAMES,
    APPLICANT_TITLE_CASE_COLUMNS,
    EMPLOYMENT_ANSWERS,
    NOT_INFORMED_COUNTRY,
    UNDEFINED_MARKER,
)
from recordsmith.operators.tables import drop_exact_duplicates, map_columns, rename_columns, row_digest
from recordsmith.plans import sql_fragments as sql
from recordsmith.session import default_location, use_utc
from recordsmith.sinks.tables import read_table, refresh_from_source, replace_table
from recordsmith.sources.documents import table_path
from recordsmith.sources.exports import (
    EXPORT,
    EXPORT_DAYS,
    EXPORTS,
    ROW_NUMBER,
    align_exports,
    read_applicant_lines,
    read_export_csv,
)

LINE_KEY = [EXPORT, ROW_NUMBER]


def _renamed(header: str) -> str:
    return APPLICANT_RENAMES[header]


def _per_line(spark: SparkSession, tables_dir: str, **columns: Column) -> DataFrame:
    lines = read_applicant_lines(spark, tables_dir)
    return lines.select(*LINE_KEY, *[c.alias(n) for n, c in columns.items()])


def _present(header: str) -> Column:
    return values.nullify(F.col(header))


# Column cleaners of the application load, one per cleaned field.

def employment_flag(c: Column) -> Column:
    """`Sim`, `Nao` or null from a free yes/no answer (trimmed, any case); the accented
    `não` is rejected, as the load has always done."""
    return text.sentence_case(values.keep_allowed(text.normalize_key(c), EMPLOYMENT_ANSWERS))


def clean_course(c: Column) -> Column:
    """Course name: missing becomes the not-informed label; then trim, lower case,
    spelling fixes, abbreviation expansion and title case."""
    key = text.normalize_key(values.fill_missing(c, NOT_INFORMED_COUNTRY))
    return text.title_case(text.expand_course_abbreviations(text.replace_course_terms(key)))


def with_clean_course(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add `target`, the cleaned course name of column `source` (see `clean_course`).

    Course names repeat heavily, so the 114-rule chain runs once per distinct
    normalised name: the distinct names are found with a partial aggregate (a few rows
    per partition in the shuffle), cleaned, and joined back on the normalised name.
    Adaptive execution broadcasts that dictionary once its measured size is below the
    broadcast threshold, so the lines are not shuffled; a large dictionary is joined
    with a shuffle instead.
    """
    key = "__course_key"
    keyed = df.withColumn(key, text.normalize_key(values.fill_missing(F.col(source), NOT_INFORMED_COUNTRY)))
    fixed = "__course_terms"
    dictionary = (keyed.select(key).dropDuplicates()
                  .withColumn(fixed, text.replace_course_terms(F.col(key)))
                  .select(key, text.title_case(text.expand_course_abbreviations(F.col(fixed))).alias(target)))
    order = df.columns if target in df.columns else [*df.columns, target]
    return keyed.drop(target).join(dictionary, key, "left").select(*order)


# Jobs over the raw stacked lines.

def align_applicant_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both exports stacked by header name in the 46-column order, without `linha`;
    the second export's lines have a null mother's name. Values stay raw."""
    return read_applicant_lines(spark, tables_dir, keep_row_number=False)


def dedupe_applicant_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stacked lines over all 46 columns, before any cleaning: null equals
    null, and lines differing only in case or white space stay apart."""
    return drop_exact_duplicates(align_applicant_exports(spark, tables_dir))


def rename_applicant_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines with the warehouse's camel-case column names, bound by name. Headers
    without such a name follow as they are."""
    return rename_columns(read_applicant_lines(spark, tables_dir, keep_unknown=True), APPLICANT_RENAMES)


def nullify_undefined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked lines with every missing cell (null token or `undefined`) set to null."""
    return map_columns(read_applicant_lines(spark, tables_dir), APPLICANT_HEADERS, values.nullify)


def normalize_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity-document issuer of each line, fully upper-cased."""
    return _per_line(spark, tables_dir, orgaoExpedidor=text.upper_case(_present("orgao_expedidor")))


def clean_employment_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employment answer of each line as `Sim`, `Nao` or null."""
    return _per_line(spark, tables_dir, estaEmpregado=employment_flag(_present("esta_empregado")))


def recode_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country of each line: Brazil variants as `Brasil`, e-mail addresses as the
    not-informed label, sentence case."""
    return _per_line(spark, tables_dir, pais=text.clean_country(_present("pais")))


def title_case_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address, status, partner and name columns of each line in title case."""
    cols = {_renamed(h): text.title_case(_present(h)) for h in APPLICANT_TITLE_CASE_COLUMNS}
    return _per_line(spark, tables_dir, **cols)


def zero_pad_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postcode of each line as eight-digit text, leading zeros restored."""
    return _per_line(spark, tables_dir, cep=text.zero_pad(_present("cep"), 8))


def clean_course_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The course name of each line after the ordered spelling and abbreviation rules."""
    lines = read_applicant_lines(spark, tables_dir).select(
        *LINE_KEY, _present("curso_de_formacao").alias("curso"))
    return with_clean_course(lines, "curso", "cursoFormacao").select(*LINE_KEY, "cursoFormacao")


def validate_application_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three day-first date columns checked and rewritten as `dd/mm/yyyy` text."""
    cols = {_renamed(h): dates.validate_date(_present(h)) for h in APPLICANT_DATE_COLUMNS}
    return _per_line(spark, tables_dir, **cols)


def clean_application_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three day-first date columns as DATE; invalid, future or malformed is null."""
    cols = {_renamed(h): dates.clean_date(_present(h)) for h in APPLICANT_DATE_COLUMNS}
    return _per_line(spark, tables_dir, **cols)


def parse_termination_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract-termination signature time (`d/M/yyyy, H:m:s`) as TIMESTAMP_NTZ."""
    return _per_line(spark, tables_dir, dataAssinaturaDistrato=dates.parse_day_first_datetime(
        _present("data_assinatura_distrato")))


# Quality and quarantine.

def _bad_number(c: Column) -> Column:
    return ~values.is_missing(c) & values.plain_decimal(c, exponent=True).isNull()


def _bad_boolean(c: Column) -> Column:
    return ~values.is_missing(c) & values.boolean_text(c).isNull()


def bad_columns(df: DataFrame) -> Column:
    """Names, in export column order, of the numeric and boolean columns whose value
    the typed application table cannot accept."""
    checks = []
    for h in APPLICANT_HEADERS:
        if h in APPLICANT_DOUBLE_COLUMNS:
            checks.append(F.when(_bad_number(F.col(h)), F.lit(h)))
        elif h in APPLICANT_BOOLEAN_COLUMNS:
            checks.append(F.when(_bad_boolean(F.col(h)), F.lit(h)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine_application_rows(spark: SparkSession, tables_dir: str,
                                quarantine: str | None = None) -> DataFrame:
    """Lines whose numeric or boolean cells cannot take their declared type, with the
    offending column names; the lines are written whole to a quarantine table."""
    lines = read_applicant_lines(spark, tables_dir)
    flagged = lines.withColumn("bad_columns", bad_columns(lines)).where(F.size("bad_columns") > 0)
    location = quarantine or default_location(spark, "quarantine", "applications", tables_dir)
    stored = spark.read.parquet(replace_table(flagged, location, skip_empty=False))
    return stored.select(*LINE_KEY, "bad_columns")


def application_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export and header column: lines, missing cells and `undefined` cells.

    The cells of each line are unpivoted into (column, value) rows with a generator
    and counted by one aggregate for both exports. The aggregate is partial on every
    partition, so the shuffle carries one row per column and partition; and the
    generated code stays small however many columns the exports have.
    """
    cells = None
    for label, name in EXPORTS:
        export = spark.read.parquet(table_path(tables_dir, name))
        headers = [c for c in export.columns if c != ROW_NUMBER]
        pairs = F.array(*[F.struct(F.lit(h).alias("column_name"), F.col(h).alias("v")) for h in headers])
        part = export.select(F.lit(label).alias("export"), F.inline(pairs))
        cells = part if cells is None else cells.unionByName(part)
    return (cells.groupBy("export", "column_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(values.is_missing(F.col("v")).cast("long")).alias("missing"),
                 F.sum((F.col("v") == UNDEFINED_MARKER).cast("long")).alias("undefined_cells")))


def applicant_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applications per selection stage and title-cased application status."""
    distinct_lines = dedupe_applicant_lines(spark, tables_dir)
    return (distinct_lines
            .select(values.nullify(F.col("etapa")).alias("etapa"),
                    text.title_case(values.nullify(F.col("status_da_inscricao"))).alias("statusInscricao"))
            .groupBy("etapa", "statusInscricao")
            .agg(F.count(F.lit(1)).alias("applications")))


# The full application load.

def clean_applications(lines: DataFrame, max_year: int = dates.LAST_VALID_YEAR,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicated raw lines -> the columns `keep`, then the typed 46 columns of the
    application table.

    Order of the load: null out missing cells, then clean text, postcode and dates,
    then cast numbers and booleans (values that do not convert become null; the
    quarantine job lists them).
    """
    df = map_columns(lines, APPLICANT_HEADERS, values.nullify)
    df = with_clean_course(df, "curso_de_formacao", "curso_de_formacao")
    cleaned = {}
    for h in APPLICANT_HEADERS:
        c = F.col(h)
        if h in APPLICANT_TITLE_CASE_COLUMNS:
            c = text.title_case(c)
        elif h == "orgao_expedidor":
            c = text.upper_case(c)
        elif h == "esta_empregado":
            c = employment_flag(c)
        elif h == "pais":
            c = text.clean_country(c)
        elif h == "cep":
            c = text.zero_pad(c, 8)
        elif h in APPLICANT_DATE_COLUMNS:
            c = dates.clean_date(c, max_year)
        elif h == "data_assinatura_distrato":
            c = dates.parse_day_first_datetime(c)
        elif h in APPLICANT_DOUBLE_COLUMNS:
            c = values.plain_decimal(c, exponent=True)
        elif h in APPLICANT_BOOLEAN_COLUMNS:
            c = values.boolean_text(c)
        cleaned[_renamed(h)] = c
    return df.select(*keep, *[c.alias(n) for n, c in cleaned.items()])


def _load_lines(lines: DataFrame, location: str, max_year: int) -> DataFrame:
    """Replace the table at `location` with the cleaned distinct lines."""
    return refresh_from_source(lines, clean_applications(drop_exact_duplicates(lines), max_year), location)


def load_applications(spark: SparkSession, tables_dir: str, target: str | None = None,
                      max_year: int = dates.LAST_VALID_YEAR) -> DataFrame:
    """Daily load: stack both exports, drop exact duplicate lines before cleaning,
    clean and type the 46 columns, and replace the warehouse application table.

    Birth, issue and enrolment dates after `max_year` are typing errors and become null.
    Returns the table as committed (or the cleaned rows when there was nothing to load).
    """
    use_utc(spark)
    raw = read_applicant_lines(spark, tables_dir, keep_row_number=False)
    return _load_lines(raw, target or default_location(spark, "warehouse", "applications", tables_dir), max_year)


def load_applications_from_csv(spark: SparkSession, tables_dir: str, target: str | None = None,
                               renames: dict[str, str] | None = None, multi_line: bool = True,
                               max_year: int = dates.LAST_VALID_YEAR) -> DataFrame:
    """The same load from the raw CSV exports, `applicant_export_a.csv` and
    `applicant_export_b.csv` (files, or folders of part files) in `tables_dir`.

    Headers bind by name after conversion to snake case; `renames` maps those that an
    export spells differently. In CSV an empty field and a missing one are the same. One
    task reads a whole file, as fields may hold line breaks; pass `multi_line=False` when
    none do, and large files are split.
    """
    use_utc(spark)
    frames = [(label, read_export_csv(spark, os.path.join(tables_dir, f"{name}.csv"), renames, multi_line))
              for label, name in EXPORTS]
    raw = align_exports(frames, keep_row_number=False)
    return _load_lines(raw, target or default_location(spark, "warehouse", "applications", tables_dir), max_year)


def new_lines(spark: SparkSession, tables_dir: str, after: dt.date, until: dt.date | None = None) -> DataFrame:
    """Distinct raw lines first exported after the day `after`, and not after `until`, with
    that day (`exported_on`) and the label of the line (`line`, such as `a:17`).

    A line that was exported before and comes again isn't new. Of lines that are equal and
    came on the same day, the smallest label in text order counts. Lines are compared by
    their digests, so only new ones are shuffled with their columns.
    """
    lines = read_applicant_lines(spark, tables_dir).select(F.concat_ws(":", EXPORT, ROW_NUMBER).alias("line"), *APPLICANT_HEADERS)
    days = spark.read.parquet(table_path(tables_dir, EXPORT_DAYS))
    first = (lines.select("line", row_digest(APPLICANT_HEADERS).alias("digest")).join(days, "line")
             .groupBy("digest").agg(F.min(F.struct("exported_on", "line")).alias("first"))
             .select("first.*").where(F.col("exported_on") > F.lit(after)))
    if until is not None:
        first = first.where(F.col("exported_on") <= F.lit(until))
    return lines.join(first, "line").select("line", "exported_on", *APPLICANT_HEADERS)


def load_new_applications(spark: SparkSession, tables_dir: str, last_run: dt.date | None = dt.date(2025, 9, 15),
                          until: dt.date | None = None, target: str | None = None,
                          max_year: int = dates.LAST_VALID_YEAR) -> DataFrame:
    """Incremental load: add the lines exported after the day `last_run` to the application
    table, cleaned and typed like the full load, and return them.

    The table is a folder with one partition for each export day, and a run replaces exactly
    the days that it loads: other days aren't touched, and a run that is repeated, or that
    failed before, adds nothing twice. The newest export day is kept in a table of its own
    (`<target>_day`); with `last_run=None` a run continues from there, or from the beginning
    if there was no run. `until` ends the period, to catch up in steps.
    """
    use_utc(spark)
    location = target or default_location(spark, "warehouse", "applications_by_day", tables_dir)
    progress = f"{location}_day"
    if last_run is None:
        known = read_table(spark, progress)
        last_run = known.first()["exported_on"] if known is not None else dt.date.min
    added = clean_applications(new_lines(spark, tables_dir, last_run, until), max_year, keep=["line", "exported_on"])
    # Few files a day, however many tasks cleaned its lines, and several for a very large day.
    added.hint("rebalance", "exported_on").write.partitionBy("exported_on").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(location)
    days = spark.read.parquet(table_path(tables_dir, EXPORT_DAYS))
    loaded = days if until is None else days.where(F.col("exported_on") <= F.lit(until))
    newest = loaded.agg(F.greatest(F.max("exported_on"), F.lit(last_run)).alias("exported_on"))
    newest = newest.first()["exported_on"]
    replace_table(spark.createDataFrame([(newest,)], "exported_on date"), progress)
    table = spark.read.schema(added.schema).parquet(location).select(added.columns)
    return table.where((F.col("exported_on") > F.lit(last_run)) & (F.col("exported_on") <= F.lit(newest)))


# DuckDB cross-check SQL for the jobs above, over the exports registered as views.

def _lines_sql(select: str) -> str:
    return f"WITH {sql.applicant_lines_cte()} {select}"


def day_first_sql(x: str, as_text: bool = False) -> str:
    pattern = "'^([0-9]{2})/([0-9]{2})/([0-9]{2,4})'"
    day = f"TRY_CAST(regexp_extract({x}, {pattern}, 1) AS INTEGER)"
    month = f"TRY_CAST(regexp_extract({x}, {pattern}, 2) AS INTEGER)"
    year_text = f"regexp_extract({x}, {pattern}, 3)"
    year_num = f"TRY_CAST({year_text} AS INTEGER)"
    year = (f"(CASE WHEN length({year_text}) = 2 THEN (CASE WHEN {year_num} < 25 THEN 2000 + {year_num} "
            f"ELSE 1900 + {year_num} END) ELSE {year_num} END)")
    value = sql.real_date(year, month, day)
    ok = f"(regexp_matches({x}, {pattern}) AND {year} <= {dates.LAST_VALID_YEAR} AND {value} IS NOT NULL)"
    if as_text:
        return f"(CASE WHEN {ok} THEN printf('%02d/%02d/%d', {day}, {month}, {year}) END)"
    return f"(CASE WHEN {ok} AND {value} >= DATE '{dates.EARLIEST_DATE}' THEN {value} END)"


def _zero_pad_sql(x: str, width: int = 8) -> str:
    t = sql.strip(x)
    digits = f"coalesce(nullif(ltrim(regexp_extract({t}, '^[+-]?([0-9]+)', 1), '0'), ''), '0')"

    def pad(d: str, n: int) -> str:
        return f"(CASE WHEN length({d}) < {n} THEN lpad({d}, {n}, '0') ELSE {d} END)"

    negative = f"(starts_with({t}, '-') AND {digits} <> '0')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.0*)?$') THEN (CASE WHEN {negative} "
            f"THEN '-' || {pad(digits, width - 1)} ELSE {pad(digits, width)} END) END)")


_HEADERS = ", ".join(APPLICANT_HEADERS)

ALIGNED_APPLICANT_LINES_SQL = _lines_sql(f"SELECT {_HEADERS} FROM lines")

DISTINCT_APPLICANT_LINES_SQL = _lines_sql(f"SELECT DISTINCT {_HEADERS} FROM lines")

RENAMED_APPLICANT_LINES_SQL = _lines_sql(
    "SELECT export, linha, " + ", ".join(f"{h} AS {_renamed(h)}" for h in APPLICANT_HEADERS) + " FROM lines")

NULLIFIED_APPLICANT_LINES_SQL = _lines_sql(
    "SELECT export, linha, " + ", ".join(f"{sql.present(h)} AS {h}" for h in APPLICANT_HEADERS) + " FROM lines")

UPPER_CASE_ISSUERS_SQL = _lines_sql(
    f"SELECT export, linha, upper({sql.present('orgao_expedidor')}) AS orgaoExpedidor FROM lines")

_EMPLOYMENT_KEY = f"lower({sql.strip(sql.present('esta_empregado'))})"
EMPLOYMENT_FLAGS_SQL = _lines_sql(
    f"SELECT export, linha, CASE WHEN {_EMPLOYMENT_KEY} = 'sim' THEN 'Sim' "
    f"WHEN {_EMPLOYMENT_KEY} = 'nao' THEN 'Nao' END AS estaEmpregado FROM lines")

_COUNTRY_KEY = f"lower({sql.strip(sql.present('pais'))})"
_COUNTRY = (f"(CASE WHEN regexp_matches({_COUNTRY_KEY}, '^[^{sql.WHITE[1:-1]}]+@[^{sql.WHITE[1:-1]}]+$') "
            f"THEN {sql.quote(NOT_INFORMED_COUNTRY)} WHEN {_COUNTRY_KEY} IN ('brazil', 'brasilien') THEN 'brasil' "
            f"ELSE {_COUNTRY_KEY} END)")
COUNTRIES_SQL = _lines_sql(f"SELECT export, linha, {sql.sentence(_COUNTRY)} AS pais FROM lines")

TITLE_CASED_ADDRESSES_SQL = _lines_sql(
    "SELECT export, linha, "
    + ", ".join(f"{sql.title(sql.present(h))} AS {_renamed(h)}" for h in APPLICANT_TITLE_CASE_COLUMNS)
    + " FROM lines")

PADDED_POSTCODES_SQL = _lines_sql(f"SELECT export, linha, {_zero_pad_sql(sql.present('cep'))} AS cep FROM lines")

VALIDATED_DATE_TEXTS_SQL = _lines_sql(
    "SELECT export, linha, "
    + ", ".join(f"{day_first_sql(sql.present(h), True)} AS {_renamed(h)}" for h in APPLICANT_DATE_COLUMNS)
    + " FROM lines")

CLEAN_DATES_SQL = _lines_sql(
    "SELECT export, linha, "
    + ", ".join(f"{day_first_sql(sql.present(h), False)} AS {_renamed(h)}" for h in APPLICANT_DATE_COLUMNS)
    + " FROM lines")

_SIGNED = f"replace({sql.present('data_assinatura_distrato')}, ',', '')"
TERMINATION_TIMES_SQL = _lines_sql(
    f"SELECT export, linha, CASE WHEN regexp_matches({_SIGNED}, "
    "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') "
    f"THEN try_strptime({_SIGNED}, '%d/%m/%Y %H:%M:%S') END AS dataAssinaturaDistrato FROM lines")


def _quality_sql(label: str, table: str) -> str:
    return (f"SELECT '{label}' AS export, column_name, count(*) AS lines, "
            f"count(*) FILTER (WHERE {sql.missing('v')}) AS missing, "
            f"count(*) FILTER (WHERE v = '{UNDEFINED_MARKER}') AS undefined_cells "
            f"FROM {table} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (linha)))) "
            "GROUP BY column_name")


EXPORT_QUALITY_SQL = " UNION ALL ".join(_quality_sql(label, name) for label, name in EXPORTS)

STAGE_FUNNEL_SQL = _lines_sql(
    f"SELECT {sql.present('etapa')} AS etapa, {sql.title(sql.present('status_da_inscricao'))} AS statusInscricao, "
    f"count(*) AS applications FROM (SELECT DISTINCT {_HEADERS} FROM lines) GROUP BY ALL")

_NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_BOOLEAN = "('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')"


def _bad_sql(h: str) -> str:
    if h in APPLICANT_DOUBLE_COLUMNS:
        test = f"NOT regexp_matches({h}, {_NUMBER})"
    else:
        test = f"lower(trim({h})) NOT IN {_BOOLEAN}"
    return f"CASE WHEN NOT {sql.missing(h)} AND {test} THEN '{h}' END"


_BAD = "list_filter([" + ", ".join(
    _bad_sql(h) for h in APPLICANT_HEADERS if h in APPLICANT_DOUBLE_COLUMNS + APPLICANT_BOOLEAN_COLUMNS
) + "], lambda x: x IS NOT NULL)"
QUARANTINED_LINES_SQL = _lines_sql(
    f"SELECT export, linha, bad_columns FROM (SELECT export, linha, {_BAD} AS bad_columns FROM lines) "
    "WHERE len(bad_columns) > 0")
