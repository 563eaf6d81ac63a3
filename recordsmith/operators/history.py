"""As-of joins: what was known of something at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a bucket of time: 30 days.
BUCKET = 30 * 86400


def as_of_join(questions: DataFrame, events: DataFrame, key: str, moment: str, at: str, order: str,
               found: str = "found", bucket: int = BUCKET) -> DataFrame:
    """Adds to each question the newest event of the same `key` up to its `moment`.

    `moment` and the events' `at` are seconds; an event at the very moment counts. Of events
    at the same second, the one with the greatest `order` is the newest. `found` is that event
    with all its columns, null when there is none or when key or moment is missing.

    Events and questions of one key are sorted within buckets of time only, and each bucket
    hands its newest event on to the later ones. So a key with very many events is worked on
    by many tasks, and only one row per bucket meets in one.
    """
    asked = F.col(key).isNotNull() & F.col(moment).isNotNull()
    event = F.struct(F.col(at).alias("__at"), F.col(order).alias("__order"), F.struct(*events.columns).alias("event"))
    known = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("k"), F.col(at).cast("long").alias("t"), event.alias("e"))
    question = F.struct(*questions.columns)
    both = questions.where(asked).select(F.col(key).alias("k"), F.col(moment).cast("long").alias("t"), question.alias("q")).unionByName(
        known, allowMissingColumns=True).withColumn("bucket", F.floor(F.col("t") / bucket))

    # A range, not rows, so that events of the same second are all included.
    so_far = Window.partitionBy("k", "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("k", "bucket").agg(F.max("e").alias("e")).select("k", "bucket", F.max("e").over(earlier).alias("before"))
    answered = (both.withColumn("e", F.max("e").over(so_far)).where(F.col("q").isNotNull()).join(carried, ["k", "bucket"])
                .select("q.*", F.coalesce("e", "before")["event"].alias(found)))
    kind = answered.schema[found].dataType
    return answered.unionByName(questions.where(~asked).withColumn(found, F.lit(None).cast(kind)))
