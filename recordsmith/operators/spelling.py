"""Pairs of texts that differ by one or two characters.

Exact search without comparing every pair. Cut the shorter text into parts of equal length: two
wrong, missing or additional characters spoil at most two parts, and everything else stands in
the other text too, shifted by what was added or lost before it. Both texts therefore share a key
made of all but two parts. Three quarters of a text must agree before a pair is compared, so a
beginning that many texts share makes no candidates, and a text has as many keys whatever its
length.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.session import ensure_checkpoint_dir

PARTS = 8
#: The greatest distance that the keys allow for.
FARTHEST = 2


def _keys(text: Column, shorter: Column, longer_by: int, shifts: list[int]) -> Column:
    """Hashes of `text` without any two parts, where the parts are those of a text of length
    `shorter`. What lies between the two is looked for at each of the `shifts`, and what follows
    them `longer_by` characters later."""
    choices = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(a).alias("a"))
                        for i, j in combinations(range(PARTS), 2) for a in shifts])

    def start(part: Column) -> Column:
        return F.floor(shorter * part / PARTS).cast("int")

    def key(c: Column) -> Column:
        between, after = start(c.i + 1), start(c.j + 1)
        return F.xxhash64(shorter, c.i, c.j, F.substring(text, F.lit(1), start(c.i)),
                          F.substring(text, between + c.a + 1, start(c.j) - between),
                          F.substring(text, after + longer_by + 1, shorter - after))

    return F.transform(choices, key)


def close_text_pairs(texts: DataFrame, text: str = "text", share: float = 0.2) -> DataFrame:
    """Distinct texts -> (`text_1`, `text_2`, `distance`) with text_1 < text_2 for every pair at
    most two insertions, deletions or replacements of a character apart, and at most `share`
    of the shorter one's length. Nulls and texts too short for any difference have no pair."""
    ensure_checkpoint_dir(texts.sparkSession)
    least = F.floor(F.length("t") * share + 1e-9) >= 1
    distinct = texts.select(F.col(text).alias("t")).where(least).dropDuplicates()
    # The ids stay the same because the rows are stored.
    known = distinct.select(F.monotonically_increasing_id().alias("id"), "t").checkpoint()

    size = F.length("t")
    shorter = known.select(F.col("id").alias("a"), F.explode(_keys(F.col("t"), size, 0, [0])).alias("key"))
    # The shifts that leave no more than two differences in all.
    shifts = {by: [a for a in range(-FARTHEST, FARTHEST + 1) if abs(a) + abs(by - a) <= FARTHEST] for by in range(FARTHEST + 1)}
    longer = known.select(F.col("id").alias("b"), F.explode(F.array_distinct(F.concat(
        *[_keys(F.col("t"), size - by, by, shifts[by]) for by in shifts]))).alias("key"))
    met = (shorter.join(longer, "key").where("a <> b")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).dropDuplicates())

    named = (met.join(known.select(F.col("id").alias("a"), F.col("t").alias("one")), "a")
             .join(known.select(F.col("id").alias("b"), F.col("t").alias("other")), "b"))
    allowed = F.floor(F.least(F.length("one"), F.length("other")) * share + 1e-9)
    return (named.withColumn("distance", F.levenshtein("one", "other", FARTHEST))
            .where((F.col("distance") > 0) & (F.col("distance") <= allowed))
            .select(F.least("one", "other").alias("text_1"), F.greatest("one", "other").alias("text_2"), "distance"))
