"""Find the person behind a record that carries no id, by what else is known of them.

Records that share part of two fields are compared field by field: equal, one character off,
or different. How much each outcome says is learned from the comparisons themselves by
expectation maximisation (Fellegi-Sunter model), so no known links are needed.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.functions import dates, text, values
from recordsmith.operators.tables import row_digest
from recordsmith.plans.education import latest_fields
from recordsmith.plans.reports import status_key
from recordsmith.session import ensure_checkpoint_dir
from recordsmith.sources.documents import read_collection
from recordsmith.sources.exports import read_applicant_lines

FIELDS = ["name", "birth", "town", "email"]
#: Outcomes of comparing a field.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)
#: Rounds of learning; the weights settle long before.
ROUNDS = 200


def _label(c: Column) -> Column:
    """Lower case without accents and outer or repeated white space; null when missing."""
    key = F.regexp_replace(status_key(values.nullify(c)), r"(?U)\s+", " ")
    return F.when(key != "", key)


def identity_fields(rows: DataFrame, ident: Column, name: str, birth: Column, town: str, email: str) -> DataFrame:
    """`id` and the four fields by which people are compared, in one spelling each."""
    return rows.select(ident.alias("id"), _label(F.col(name)).alias("name"), F.date_format(birth, "yyyy-MM-dd").alias("birth"),
                       _label(F.col(town)).alias("town"), _label(F.col(email)).alias("email"))


def student_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student with their latest name, birth date, town and e-mail address."""
    latest = latest_fields(read_collection(spark, tables_dir, "student_docs"), "IdEstudante", ["nome", "dataNascimento", "cidade", "email"])
    return identity_fields(latest, F.col("IdEstudante"), "nome", dates.utc_date(dates.parse_lenient_timestamp("dataNascimento")), "cidade", "email")


def applicant_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same of every line of the applicant exports, by its label such as `a:17`."""
    lines = read_applicant_lines(spark, tables_dir)
    return identity_fields(lines, F.concat_ws(":", "export", "linha"), "nome2", dates.clean_date(values.nullify("data_de_nascimento")), "cidade", "email2")


def _meeting_keys() -> Column:
    """What two records of one person share even if every field has one wrong character.

    A wrong character leaves one half of a text intact. Half an e-mail address is rare enough
    by itself; halves of names, dates and towns count in pairs."""
    def halves(c: Column) -> list[Column]:
        middle, size = F.floor(F.length(c) / 2).cast("int"), F.length(c)
        return [F.concat(F.lit("<"), F.substring(c, F.lit(1), middle)), F.concat(F.lit(">"), F.substring(c, middle + 1, size))]

    name, town, birth = (halves(F.col(c)) for c in ("name", "town", "birth"))
    alone = [[half] for half in halves(F.substring_index("email", "@", 1))]
    together = [*product(name, birth), *product(name, town), *product([F.col("birth")], town)]
    keys = [F.concat(F.lit(f"{k}:"), *parts) for k, parts in enumerate([*alone, *together])]
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def _outcome(a: Column, b: Column) -> Column:
    return (F.when(a.isNull() | b.isNull(), MISSING).when(a == b, EQUAL)
            .when(F.levenshtein(a, b, 1) == 1, CLOSE).otherwise(DIFFERENT))


def learn_weights(patterns: np.ndarray, counts: np.ndarray, both: np.ndarray, equal: np.ndarray, pairs: float) -> tuple[float, np.ndarray]:
    """Log odds of two random records being one person, and what each outcome of each field
    adds to them.

    `patterns` has one row of outcomes per kind of compared pair, `counts` how many pairs were
    like that. `both` says in how many of all `pairs` the two records have each field, and
    `equal` in how many they agree on it. Pairs that were never compared are taken as
    different people without any field that is one character off.
    """
    fields = np.arange(patterns.shape[1])
    said = patterns[:, :, None] == np.array([DIFFERENT, CLOSE, EQUAL])
    same = np.tile([0.1, 0.3, 0.6], (len(fields), 1))
    other = np.tile([1.0, 1e-4, 1e-4], (len(fields), 1))
    share = 1 / np.sqrt(pairs)
    for _ in range(ROUNDS):
        gain = np.where(said, np.log(same / other), 0).sum(axis=(1, 2))
        chance = 1 / (1 + np.exp(-np.clip(np.log(share / (1 - share)) + gain, -500, 500)))
        linked, apart = counts * chance, counts * (1 - chance)
        # One invented pair per outcome keeps chances from zero.
        seen = (linked[:, None, None] * said).sum(axis=0) + 1
        same = seen / seen.sum(axis=1, keepdims=True)
        close = (apart[:, None] * said[:, :, 1]).sum(axis=0)
        agreed = np.maximum(equal - (linked[:, None] * said[:, :, 2]).sum(axis=0), 0)
        other[:, 1:] = (np.stack([close, agreed], axis=1) + 1) / (both[:, None] + 3)
        other[:, 0] = 1 - other[:, 1:].sum(axis=1)
        other = np.maximum(other, 1e-12)
        share = min(max(linked.sum(), 1) / pairs, 0.5)
    weights = np.zeros((len(fields), 4))
    weights[:, 1:] = np.log(same / other)
    return float(np.log(share / (1 - share))), weights


def link_people(applications: DataFrame, people: DataFrame, least: float = 0.5) -> DataFrame:
    """For each application the person behind it: `application`, `person` and `probability`.

    Both inputs have an `id` and the columns `FIELDS`, which may be null. The probability
    takes into account how many others fit as well; below `least` there is no link. People
    who are alike in all four fields count as one, by the smallest id. Records that are equal
    are compared once, however many there are.
    """
    ensure_checkpoint_dir(people.sparkSession)

    def distinct(rows: DataFrame, name: str) -> DataFrame:
        known = rows.groupBy(*FIELDS).agg(F.min("id").alias(name)).where(F.coalesce(*FIELDS).isNotNull())
        return known.select(name, F.struct(*FIELDS).alias(f"{name}_fields"), _meeting_keys().alias("keys")).checkpoint()

    mine, theirs = distinct(applications, "record"), distinct(people, "person")
    met = (mine.withColumn("key", F.explode("keys")).drop("keys").join(theirs.withColumn("key", F.explode("keys")).drop("keys"), "key")
           .dropDuplicates(["record", "person"]))
    outcomes = [_outcome(F.col("record_fields")[f], F.col("person_fields")[f]).alias(f) for f in FIELDS]
    compared = met.select("record", "person", *outcomes).checkpoint()

    # At most 4^4 kinds of pairs reach the driver, and the number of filled cells.
    patterns = compared.groupBy(*FIELDS).count().collect()
    filled = [np.array(rows.agg(F.count(F.lit(1)), *[F.count(F.col(c)[f]) for f in FIELDS]).first(), float)
              for rows, c in ((mine, "record_fields"), (theirs, "person_fields"))]
    both, equal = filled[0] * filled[1], np.zeros(len(FIELDS))

    def cells(rows: DataFrame, c: str, n: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(k).alias("field"), F.col(c)[f].alias("value")) for k, f in enumerate(FIELDS)])
        return rows.select(F.inline(each)).where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias(n))

    agreeing = cells(mine, "record_fields", "a").join(cells(theirs, "person_fields", "b"), ["field", "value"])
    for row in agreeing.groupBy("field").agg(F.sum(F.col("a") * F.col("b")).alias("pairs")).collect():
        equal[row["field"]] = row["pairs"]
    start, weights = learn_weights(np.array([p[:4] for p in patterns] or np.zeros((0, 4)), int), np.array([p[4] for p in patterns], float),
                                   both[1:], equal, max(both[0], 4.0))
    gain = F.lit(start)
    for f, row in zip(FIELDS, weights.tolist()):
        gain = gain + F.get(F.array(*map(F.lit, row)), F.col(f))
    odds = compared.select("record", "person", F.exp(F.least(gain, F.lit(300.0))).alias("odds"))
    best = odds.groupBy("record").agg(F.min(F.struct((-F.col("odds")).alias("o"), "person")).alias("best"), F.sum("odds").alias("all"))
    links = best.select("record", F.col("best.person").alias("person"), (-F.col("best.o") / (1 + F.col("all"))).alias("probability")).where(F.col("probability") >= least)

    alike = row_digest(FIELDS).alias("alike")
    named = links.join(mine.select("record", "record_fields.*"), "record").select(alike, "person", "probability")
    return applications.select(F.col("id").alias("application"), alike).join(named, "alike", "left").select("application", "person", "probability")
