"""Secrets in texts: known forms, and strings too random to be words.

Everything is a Spark SQL expression. Known forms are regular expressions. Further
candidates are long strings of one character class; a window slides over each, keeping the
counts of its characters up to date, and a string counts as secret when the Shannon entropy
of some window reaches its class's threshold and no allow-list entry fits in that window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.common import whole_text

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

#: Characters whose counts the window keeps; others share the first place.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Characters in a window.
WINDOW = 20
# A candidate may follow `=`, as values do, and ends with its padding.
_PADDING = r"(?:=+(?![A-Za-z0-9+/_=-]))?"
#: Class of characters: pattern of a candidate, and the entropy in bits from which it is a
#: secret. All patterns ask for digits among the letters, which words don't have. Where
#: secrets of two classes overlap, the earlier class counts; the last one is for names and
#: short values that are random only together.
CLASSES = {
    "base64": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
               r"[A-Za-z0-9+/_-]{20,}" + _PADDING, 3.7),
    "hexadecimal": (r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{20,}(?![A-Za-z0-9])" + _PADDING, 3.0),
    "lower": (r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}(?![A-Za-z0-9])" + _PADDING, 3.2),
    "upper": (r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}(?![A-Za-z0-9])" + _PADDING, 3.2),
    "assignment": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                   r"[A-Za-z0-9+/_=-]{20,}", 3.7),
}
#: What looks random but is known to be harmless: number and letter series, repeats, and
#: placeholders with as many characters around them as a window has.
ALLOWED = (r"(?i)[a-z0-9+/_-]{0,20}(?:example|sample|dummy|placeholder|changeme)[a-z0-9+/_-]{0,20}"
           r"|01234567(?:89)?|12345678(?:90?)?|abcdefgh(?:ijklmnopqrstuvwxyz)?|(.)\1{5,}")

_SPAN = "array<struct<start: bigint, kind: int, stop: bigint, value: string>>"
KINDS = ["assign", "access", "hex", "entropy"]


def spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost matches that don't overlap, as (start, kind, stop, value) in code points.

    The pieces between matches and the matches themselves alternate, so their lengths add up
    to the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda m, gap: F.struct(
        m.alias("m"), F.length(gap).cast("long").alias("gap")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("out"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["m"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("stop"), pair["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.when(F.size(found) == 0, F.array().cast(_SPAN)).otherwise(F.aggregate(pairs, start, add, lambda s: s["out"]))


def top_entropy(value: Column) -> Column:
    """Highest Shannon entropy, in bits, of any window of `WINDOW` characters.

    With c the count of each character, a window's entropy is log2(w) - sum(c log2 c) / w.
    Moving it by one character changes two counts."""
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    start = F.struct(F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    # Characters are looked up once each, before the window moves over them.
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    steps = F.arrays_zip(places.alias("entering"), F.concat(F.array_repeat(F.lit(-1), WINDOW), places).alias("leaving"),
                         F.sequence(F.lit(1), F.length(value)).alias("at"))

    def count(state: Column, step: Column) -> Column:
        entering, leaving = step["entering"], step["leaving"]
        moved = F.transform(state["counts"], lambda c, k: c + (k == entering).cast("int") - (k == leaving).cast("int"))
        came, went = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        change = F.when(entering == leaving, 0.0).otherwise(
            F.get(terms, came + 1) - F.get(terms, came)
            + F.when(leaving >= 0, F.get(terms, went - 1) - F.get(terms, went)).otherwise(0.0))
        total = state["sum"] + change
        entropy = F.when(step["at"] >= WINDOW, F.lit(math.log2(WINDOW)) - total / WINDOW).otherwise(0.0)
        return F.struct(moved.alias("counts"), total.alias("sum"), F.greatest(state["best"], entropy).alias("best"))

    # The longer array of leaving characters adds steps without a place at the end.
    return F.when(F.length(value) < WINDOW, 0.0).otherwise(
        F.aggregate(F.slice(steps, F.lit(1), F.length(value)), start, count, lambda s: s["best"]))


def _random(candidates: str, least: float, allowed: str) -> Column:
    """Candidates that overlap nothing in `found` and have a window of enough entropy
    without any allowed part."""

    def is_new(span: Column) -> Column:
        covered = F.exists("found", lambda k: (k["start"] < span["stop"]) & (span["start"] < k["stop"]))
        return ~covered & F.exists(F.split(span["value"], allowed, -1), lambda part: top_entropy(part) >= least)

    return F.filter(candidates, is_new)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """One row per document: the id and `found`, its secrets in order of position.

    Each is (start, kind, stop, value); positions count code points, `stop` is exclusive,
    and `kind` is a place in `KINDS`: 0 a value of 8 or more characters assigned to a name
    such as password, 1 an access key, 2 a long hexadecimal string, 3 a string of high
    entropy that none of those covers. A missing text counts as empty. `allowed` is a
    pattern for what isn't secret, in kind 3 only: the rest of such a string still counts.
    Repeated rows are scanned like any other, and no rows give none. The time for a random
    string grows with its length.
    """
    body = whole_text("body")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).select(
        "id", spans(body, ASSIGN, 0).alias("assigned"), spans(body, ACCESS, 1).alias("access"), spans(body, HEX, 2).alias("hex"),
        *[spans(body, pattern, 3).alias(name) for name, (pattern, _) in CLASSES.items()])
    long_enough = F.filter("assigned", lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    rows = rows.select("id", F.concat(long_enough, "access", "hex").alias("found"), *CLASSES)
    for name, (_, least) in CLASSES.items():
        rows = rows.withColumn("found", F.when(F.size(name) > 0, F.concat("found", _random(name, least, allowed))).otherwise(F.col("found")))
    return rows.select(F.col("id").alias(doc_id), F.array_sort(F.array_distinct("found")).alias("found"))


def listed(found: Column) -> Column:
    """Secrets as text, `kind:start:stop` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
