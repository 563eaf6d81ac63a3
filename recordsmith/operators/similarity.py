"""Pairs of texts with a high Jaccard similarity of their character n-gram sets.

Exact all-pairs search without comparing every pair (prefix filtering): order every
n-gram by how many distinct texts contain it, rarest first. If two sets have a Jaccard
index of at least t, each set's first |S| - ceil(t|S|) + k n-grams in that order share
at least k n-grams with the other set's. Candidate pairs are therefore found by a join
on k prefix n-grams at once, and then verified exactly. With k = 3 even common n-grams
make few candidates. Identical texts are collapsed first, so a text repeated many times is
one candidate, not many.

Joins of whole texts are merge joins (`hint("merge")`): Spark would judge the texts by the size
of their compressed files and gather all of them on the driver, to send them to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Guards the ceiling against floating-point error in t * |S|.
_EPSILON = 1e-9
# Only n-grams that make up at least this share of all are ordered by frequency, so at most
# 100,000 are sent to every task. The rarer ones come first, in the order of their text.
_COMMON = 1e-5


def ngram_set(text: Column, n: int = 3) -> Column:
    """Distinct character n-grams of a text (empty for texts shorter than n)."""
    count = F.length(text) - n + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, n)))


def _min_overlap(size: Column, threshold: float) -> Column:
    return F.ceil(size * threshold - _EPSILON)


def _prefix_keys(threshold: float) -> Column:
    """Hashes of what two similar sets must share: three n-grams of their prefixes.

    Above a threshold of 2/3, a set of one or two n-grams is similar only to an equal set,
    which is then its key. Below it, single n-grams are the keys."""
    slack = F.col("s") - _min_overlap(F.col("s"), threshold)
    if threshold <= 2 / 3:
        return F.transform(F.slice("g", F.lit(1), (slack + 1).cast("int")), lambda x: F.xxhash64(x))
    last = (slack + 2).cast("int")

    def places(start: Column, stop: Column) -> Column:
        return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))

    triples = F.flatten(F.flatten(F.transform(places(F.lit(0), last - 2), lambda i: F.transform(
        places(i + 1, last - 1), lambda j: F.transform(places(j + 1, last), lambda k: F.xxhash64(
            F.get("g", i), F.get("g", j), F.get("g", k)))))))
    return F.when(F.col("s") < 3, F.array(F.xxhash64("g"))).otherwise(triples)


def similar_text_pairs(texts: DataFrame, text: str = "text", threshold: float = 0.8,
                       n: int = 3) -> DataFrame:
    """Distinct texts -> (`text_1`, `text_2`, `similarity`) with text_1 < text_2 and a
    Jaccard index of n-gram sets of at least `threshold`."""
    distinct = texts.select(F.col(text).alias("t")).where(F.col("t").isNotNull()).dropDuplicates()
    grams = distinct.select("t", F.explode(ngram_set(F.col("t"), n)).alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    common = (frequency.crossJoin(F.broadcast(frequency.agg(F.sum("df").alias("total"))))
              .where(F.col("df") >= F.col("total") * _COMMON).select("gram", "df"))
    # One row per text: its n-grams from rarest to most common.
    ordered = (grams.join(F.broadcast(common), "gram", "left")
               .groupBy("t").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "gram"))).alias("o"))
               .select("t", F.transform("o", lambda x: x["gram"]).alias("g"))
               .withColumn("s", F.size("g")))
    keyed = ordered.select("t", "s", F.explode(_prefix_keys(threshold)).alias("key"))
    left = keyed.select(F.col("t").alias("t1"), F.col("s").alias("s1"), "key")
    right = keyed.select(F.col("t").alias("t2"), F.col("s").alias("s2"), "key").hint("merge")
    candidates = (left.join(right, "key")
                  .where((F.col("t1") < F.col("t2"))
                         & (F.col("s2") >= _min_overlap(F.col("s1"), threshold))
                         & (F.col("s1") >= _min_overlap(F.col("s2"), threshold)))
                  .select("t1", "t2", "s1", "s2").dropDuplicates(["t1", "t2"]))
    inter = F.size(F.array_intersect(ngram_set(F.col("t1"), n), ngram_set(F.col("t2"), n)))
    scored = candidates.select("t1", "t2", (inter / (F.col("s1") + F.col("s2") - inter)).alias("similarity"))
    return (scored.where(F.col("similarity") >= threshold)
            .select(F.col("t1").alias("text_1"), F.col("t2").alias("text_2"), "similarity"))


def similar_item_pairs(items: DataFrame, item: str = "item", text: str = "text", threshold: float = 0.8,
                       n: int = 3) -> DataFrame:
    """Items -> (`item_1`, `item_2`, `similarity`) with item_1 < item_2 for every pair of
    different items whose texts' n-gram Jaccard index is at least `threshold`.

    Items sharing the same text pair with similarity 1.0; those pairs are part of the
    answer, so their number grows with the square of a text's repetitions.
    """
    keyed = items.select(F.col(item).alias("i"), F.col(text).alias("t")).where(F.col("t").isNotNull())
    keyed = keyed.where(F.size(ngram_set(F.col("t"), n)) > 0)
    text_pairs = similar_text_pairs(keyed.select("t"), "t", threshold, n)
    first = keyed.select(F.col("i").alias("a"), F.col("t").alias("text_1")).hint("merge")
    second = keyed.select(F.col("i").alias("b"), F.col("t").alias("text_2")).hint("merge")
    across = (text_pairs.join(first, "text_1").join(second, "text_2")
              .select("a", "b", "similarity"))
    same = (first.join(second, F.col("text_1") == F.col("text_2"))
            .where(F.col("a") < F.col("b")).select("a", "b", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(same)
    return pairs.select(F.least("a", "b").alias("item_1"), F.greatest("a", "b").alias("item_2"), "similarity")
