"""Published students can't be singled out. The rows are made up."""

import os
import random
from collections import Counter

from recordsmith.plans import publication


def _step_by_step(rows, least):
    left, out = list(rows), []
    for known in range(3, -1, -1):
        cut = [(*r[:known], *[None] * (3 - known), r[3]) for r in left]
        sizes = Counter(r[:3] for r in cut)
        out += [r for r in cut if sizes[r[:3]] >= least]
        left = [r for r, c in zip(left, cut) if sizes[c[:3]] < least]
    return out


def test_rare_combinations_lose_traits(spark):
    rng = random.Random(3)
    for size, least in ((300, 5), (40, 4), (3, 5), (0, 5)):
        rows = [(rng.choice(["a", "a", "b", None]), rng.choice("cdefg"), rng.choice([1960, 1970, 1980, None]), i) for i in range(size)]
        df = spark.createDataFrame(rows, "a string, b string, c int, id int")
        got = [tuple(r) for r in publication.generalized(df, ["a", "b", "c"], least).collect()]
        assert sorted(map(repr, got)) == sorted(map(repr, _step_by_step(rows, least)))


def test_every_published_combination_is_shared(spark, data_root):
    rows = publication.publish_anonymous_students(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) > 1000 and min(Counter(tuple(r)[:5] for r in rows).values()) >= 5
