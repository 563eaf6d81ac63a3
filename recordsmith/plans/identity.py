"""Who is who among applicant lines: shared identifiers, similar names, distinct people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.operators.components import connected_components
from recordsmith.operators.similarity import similar_item_pairs
from recordsmith.operators.tables import map_columns
from recordsmith.plans import sql_fragments as sql
from recordsmith.plans.applications import day_first_sql
from recordsmith.plans.students import STUDENT_TAX_IDS_SQL, student_tax_ids
from recordsmith.session import default_location, ensure_checkpoint_dir
from recordsmith.sinks.tables import merge_table, read_table, replace_table
from recordsmith.sources.documents import table_path
from recordsmith.sources.exports import EXPORT_DAYS, read_applicant_lines

# Near-duplicate names: Jaccard index of character 3-gram sets at or above 0.8.
NAME_SIMILARITY = 0.8
NAME_NGRAM = 3


def tax_id(c: Column) -> Column:
    """An 11-digit tax id from any punctuation, else null (missing cells included)."""
    digits = text.digits_only(values.nullify(c))
    return F.when(digits.rlike(r"^[0-9]{11}$"), digits)


def email_key(c: Column) -> Column:
    """A trimmed, lower-cased e-mail address, null when missing or empty."""
    key = text.normalize_key(values.nullify(c))
    return F.when(key != "", key)


def _labelled_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_applicant_lines(spark, tables_dir)
    return lines.select("export", "linha", F.concat_ws(":", "export", "linha").alias("line"),
                        "cpf2", "email2", "nome2", "uf")


def person_clusters(lines: DataFrame) -> DataFrame:
    """Lines (`line`, `cpf2`, `email2`) -> (`node`, `component`, `cluster_size`): lines that
    share an 11-digit tax id or an e-mail address are one person, transitively."""
    keys = F.array(F.concat(F.lit("cpf:"), tax_id(F.col("cpf2"))),
                   F.concat(F.lit("email:"), email_key(F.col("email2"))))
    edges = lines.select(F.col("line").alias("node"), F.explode(keys).alias("key"))
    components = connected_components(lines.select(F.col("line").alias("node")), edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component")


def applicant_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each applicant line with its person cluster: lines sharing an 11-digit tax id or
    an e-mail address are linked, transitively. `cluster` is the smallest line label
    (`export:linha`) of the component and `cluster_size` its number of lines."""
    lines = _labelled_lines(spark, tables_dir)
    labelled = person_clusters(lines)
    return (lines.select("export", "linha", "line")
            .join(labelled, lines["line"] == labelled["node"])
            .select("export", "linha", F.col("component").alias("cluster"), "cluster_size"))


def _identity_keys(lines: DataFrame) -> DataFrame:
    """Lines -> (`line`, `key`), the tax id and the e-mail address of each."""
    keys = F.array(F.concat(F.lit("cpf:"), tax_id(F.col("cpf2"))), F.concat(F.lit("email:"), email_key(F.col("email2"))))
    return lines.select("line", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def update_applicant_identities(spark: SparkSession, tables_dir: str, last_run: dt.date | None = dt.date(2025, 9, 15),
                                until: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Add the lines exported after the day `last_run`, and not after `until`, to the stored
    person clusters (see `applicant_identity_clusters`), and say which clusters they touched.

    Only clusters that share a tax id or e-mail address with a new line are worked on: each
    is one node, however many lines it has. Returns one row per cluster with a new line: its
    label `cluster`, its `lines`, `new_lines`, and `merged`, the labels that its older lines
    had before.

    Clusters are merged into their table (`line`, `cluster`) line by line, and the newest
    processed day is kept in a table of its own (`<target>_day`). With `last_run=None` a run
    continues from there. A day for which nothing is stored has the clusters up to it built
    first. A run that is repeated, or failed before, ends with the same clusters.
    """
    location = target or default_location(spark, "warehouse", "applicant_clusters", tables_dir)
    progress = read_table(spark, f"{location}_day")
    stored_day = progress.first()["exported_on"] if progress is not None else None
    days = spark.read.parquet(table_path(tables_dir, EXPORT_DAYS))
    lines = _labelled_lines(spark, tables_dir).join(days, "line")
    if last_run is None:
        last_run = stored_day or dt.date.min
    old = lines.where(F.col("exported_on") <= F.lit(last_run))
    if stored_day != last_run:
        replace_table(person_clusters(old).select(F.col("node").alias("line"), F.col("component").alias("cluster")), location, skip_empty=False)
    stored = read_table(spark, location)
    new = lines.where(F.col("exported_on") > F.lit(last_run))
    if until is not None:
        new = new.where(F.col("exported_on") <= F.lit(until))

    ensure_checkpoint_dir(spark)
    new_keys = _identity_keys(new).checkpoint()
    known = _identity_keys(old).join(new_keys.select("key").distinct(), "key", "left_semi").join(stored, "line")
    edges = new_keys.select(F.col("line").alias("node"), "key").unionByName(known.select(F.col("cluster").alias("node"), "key").distinct())
    nodes = new.select(F.col("line").alias("node")).unionByName(edges.select("node")).distinct()
    # The smallest label of old clusters and new lines is that of all their lines.
    found = connected_components(nodes, edges).join(new.select("line"), F.col("node") == F.col("line"), "left").select(
        "node", "component", F.col("line").isNotNull().alias("is_new")).checkpoint()
    touched = found.where("NOT is_new").select(F.col("node").alias("cluster"), "component")
    moved = stored.join(touched, "cluster").select("line", "cluster", "component").checkpoint()
    sizes = moved.groupBy("component", "cluster").agg(F.count(F.lit(1)).alias("lines")).unionByName(
        found.where("is_new").groupBy("component").agg(F.count(F.lit(1)).alias("new_lines")), allowMissingColumns=True)
    report = sizes.groupBy(F.col("component").alias("cluster")).agg(
        (F.coalesce(F.sum("lines"), F.lit(0)) + F.sum("new_lines")).alias("lines"), F.sum("new_lines").alias("new_lines"),
        F.array_sort(F.collect_list("cluster")).alias("merged")).checkpoint()

    changed = moved.where("cluster <> component").select("line", F.col("component").alias("cluster")).unionByName(
        found.where("is_new").select(F.col("node").alias("line"), F.col("component").alias("cluster")))
    newest = new.agg(F.max("exported_on")).first()[0] or last_run
    merge_table(changed, location, ["line"])
    replace_table(spark.createDataFrame([(newest,)], "exported_on date"), f"{location}_day")
    return report


def applicant_master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best record per applicant (see `applicant_identity_clusters`): in each column the
    value that most of the applicant's lines carry, the smallest if several are as frequent.

    Missing cells don't count, so a column is null only if no line fills it. `conflicts`
    names the columns with more than one value. An applicant with one line is that line;
    for the others, cells are counted per value before and after the shuffle, so an
    applicant with very many lines costs no more memory than any other.
    """
    lines = map_columns(read_applicant_lines(spark, tables_dir), APPLICANT_HEADERS, values.nullify).withColumn(
        "line", F.concat_ws(":", "export", "linha"))
    people = person_clusters(_labelled_lines(spark, tables_dir))
    known = lines.join(people, lines["line"] == people["node"]).withColumnRenamed("component", "cluster")
    single = known.where("cluster_size = 1").select(
        "cluster", F.col("cluster_size").alias("lines"), *APPLICANT_HEADERS,
        F.array().cast("array<string>").alias("conflicts"))

    cells = F.array(*[F.struct(F.lit(i).alias("at"), F.col(h).alias("value")) for i, h in enumerate(APPLICANT_HEADERS)])
    counted = (known.where("cluster_size > 1").select("cluster", "cluster_size", F.inline(cells))
               .groupBy("cluster", "cluster_size", "at", "value").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("rank"), "value")))
    columns = (counted.groupBy("cluster", "cluster_size", "at")
               .agg(best["value"].alias("value"), F.count("value").alias("found"))
               .groupBy("cluster", "cluster_size").agg(
                   F.array_sort(F.collect_list(F.struct("at", "value", "found"))).alias("columns")))
    conflicts = F.transform(F.filter("columns", lambda c: c["found"] > 1),
                            lambda c: F.get(F.array(*map(F.lit, APPLICANT_HEADERS)), c["at"]))
    merged = columns.select("cluster", F.col("cluster_size").alias("lines"),
                            *[F.col("columns")[i]["value"].alias(h) for i, h in enumerate(APPLICANT_HEADERS)],
                            conflicts.alias("conflicts"))
    return single.unionByName(merged)


def applicant_enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which applicants became students: one row per tax id among the applicant lines, with
    the day of the first application and the ids of the students who have that tax id."""
    lines = read_applicant_lines(spark, tables_dir)
    applicants = (lines.select(tax_id(F.col("cpf2")).alias("cpf"),
                               dates.clean_date(values.nullify("data_da_inscricao")).alias("applied"))
                  .where(F.col("cpf").isNotNull()).groupBy("cpf").agg(F.min("applied").alias("first_applied")))
    enrolled = student_tax_ids(spark, tables_dir).join(applicants.select("cpf"), "cpf", "left_semi")
    ids = enrolled.groupBy("cpf").agg(F.array_sort(F.collect_list("IdEstudante")).alias("student_ids"))
    return applicants.join(ids, "cpf", "left").select(
        "cpf", "first_applied", F.coalesce("student_ids", F.array().cast("array<string>")).alias("student_ids"))


def normalized_name(c: Column) -> Column:
    """Lower-cased, trimmed name with inner white-space runs as one space; null when
    missing."""
    key = text.normalize_key(values.nullify(c))
    return F.regexp_replace(key, r"(?U)\s+", " ")


def near_duplicate_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different applicant lines whose normalised names have a 3-gram Jaccard
    index of at least 0.8, with the exact index."""
    lines = _labelled_lines(spark, tables_dir)
    items = (lines.select(F.col("line").alias("item"), normalized_name(F.col("nome2")).alias("text"))
             .where(F.length("text") >= NAME_NGRAM))
    pairs = similar_item_pairs(items, threshold=NAME_SIMILARITY, n=NAME_NGRAM)
    return pairs.select(F.col("item_1").alias("line_1"), F.col("item_2").alias("line_2"), "similarity")


def approx_distinct_applicants_by_uf(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct applicants (11-digit tax ids) per state, from a HyperLogLog++
    sketch merged across partitions; `rsd` is the target relative standard deviation."""
    lines = _labelled_lines(spark, tables_dir)
    state = F.upper(text.strip_space(values.nullify(F.col("uf"))))
    people = lines.select(state.alias("uf"), tax_id(F.col("cpf2")).alias("cpf")).where(F.col("cpf").isNotNull())
    return people.groupBy("uf").agg(F.approx_count_distinct("cpf", rsd).cast("double").alias("approx_applicants"))


# DuckDB cross-check SQL: the exact distinct count the estimate approximates.
_CPF = f"regexp_replace({sql.present('cpf2')}, '[^0-9]', '', 'g')"
DISTINCT_APPLICANTS_BY_UF_SQL = (
    f"WITH {sql.applicant_lines_cte()} SELECT upper({sql.strip(sql.present('uf'))}) AS uf, "
    f"CAST(count(DISTINCT {_CPF}) AS DOUBLE) AS approx_applicants FROM lines "
    f"WHERE regexp_matches({_CPF}, '^[0-9]{{11}}$') GROUP BY 1")

# DuckDB cross-check SQL: every pair of named lines compared directly (brute force).
_NAME = f"regexp_replace(lower({sql.strip(sql.present('nome2'))}), '{sql.WHITE}+', ' ', 'g')"
NEAR_DUPLICATE_PAIRS_SQL = (
    f"WITH {sql.applicant_lines_cte()}, named AS (SELECT export || ':' || linha AS line, "
    f"list_distinct(list_transform(range(1, length(name) - 1), lambda i: substr(name, i, 3))) AS g "
    f"FROM (SELECT export, linha, {_NAME} AS name FROM lines) WHERE length(name) >= 3) "
    "SELECT a.line AS line_1, b.line AS line_2, "
    "len(list_intersect(a.g, b.g)) / (len(a.g) + len(b.g) - len(list_intersect(a.g, b.g))) AS similarity "
    "FROM named a JOIN named b ON a.line < b.line "
    "WHERE len(list_intersect(a.g, b.g)) / (len(a.g) + len(b.g) - len(list_intersect(a.g, b.g))) >= 0.8")

# DuckDB cross-check SQL: lines reachable through shared keys, by recursive closure.
_EMAIL = f"lower({sql.strip(sql.present('email2'))})"
APPLICANT_CLUSTERS_SQL = (
    f"WITH RECURSIVE {sql.applicant_lines_cte()}, "
    "labelled AS (SELECT export, linha, export || ':' || linha AS line, cpf2, email2 FROM lines), "
    f"keyed AS (SELECT line, 'cpf:' || {_CPF} AS k FROM labelled WHERE regexp_matches({_CPF}, '^[0-9]{{11}}$') "
    f"UNION ALL SELECT line, 'email:' || {_EMAIL} FROM labelled WHERE {_EMAIL} <> ''), "
    "links AS (SELECT DISTINCT a.line AS x, b.line AS y FROM keyed a JOIN keyed b ON a.k = b.k), "
    "reach(x, y) AS (SELECT x, y FROM links UNION SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x) "
    "SELECT l.export, l.linha, coalesce(min(r.y), l.line) AS cluster, "
    "CAST(greatest(count(DISTINCT r.y), 1) AS BIGINT) AS cluster_size "
    "FROM labelled l LEFT JOIN reach r ON r.x = l.line GROUP BY l.export, l.linha, l.line")

# DuckDB cross-check SQL: the value of every column that most lines of a cluster carry.
_CELLS = f"cells AS (SELECT cluster, h, v, count(*) AS n FROM k UNPIVOT (v FOR h IN ({', '.join(APPLICANT_HEADERS)})) GROUP BY ALL)"
MASTER_RECORDS_SQL = (
    f"WITH {sql.applicant_lines_cte()}, c AS ({APPLICANT_CLUSTERS_SQL}), "
    f"k AS (SELECT cluster, {', '.join(f'{sql.present(h)} AS {h}' for h in APPLICANT_HEADERS)} "
    f"FROM lines JOIN c USING (export, linha)), {_CELLS}, "
    "best AS (SELECT cluster, h, arg_min(v, (-n, v)) AS v, count(*) AS found FROM cells GROUP BY ALL), "
    "m AS (SELECT cluster, map_from_entries(list((h, v))) AS v, list(h) FILTER (WHERE found > 1) AS more FROM best GROUP BY ALL) "
    "SELECT cluster, (SELECT count(*) FROM k WHERE k.cluster = m.cluster) AS lines, "
    + ", ".join(f"v['{h}'] AS {h}" for h in APPLICANT_HEADERS)
    + f", list_filter({APPLICANT_HEADERS}, lambda h: list_contains(coalesce(more, []), h)) AS conflicts FROM m")

# DuckDB cross-check SQL: every tax id of an applicant, with the students who have it.
ENROLMENTS_SQL = (
    f"WITH {sql.applicant_lines_cte()}, a AS (SELECT regexp_replace(cpf2, '[^0-9]', '', 'g') AS cpf, min(d) AS first_applied "
    f"FROM (SELECT cpf2, {day_first_sql(sql.present('data_da_inscricao'))} AS d FROM lines) GROUP BY 1 HAVING length(cpf) = 11), "
    f"s AS ({STUDENT_TAX_IDS_SQL}) "
    "SELECT cpf, any_value(first_applied) AS first_applied, coalesce(list(DISTINCT id ORDER BY id) FILTER (WHERE id IS NOT NULL), []) "
    "AS student_ids FROM a LEFT JOIN s USING (cpf) GROUP BY cpf")
