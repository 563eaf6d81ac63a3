"""Close texts and suggested course names against comparing every pair. The texts are made up."""

import os
import random

from recordsmith.functions.rules import NOT_INFORMED
from recordsmith.operators.spelling import close_text_pairs
from recordsmith.plans import applications, education, spellings
from recordsmith.sources.documents import read_collection


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _close(names):
    for a in names:
        for b in names:
            most = min(2, min(len(a), len(b)) // 5)
            if a < b and abs(len(a) - len(b)) <= most and _distance(a, b) <= most:
                yield a, b, _distance(a, b)


def _edited(rng, word):
    at = rng.randrange(len(word) + 1)
    return word[:at] + rng.choice(["", "a", "ç", "😀"]) + word[at + rng.randint(0, 1):]


def test_every_close_pair_is_found(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abç") for _ in range(rng.randint(0, 24))) for _ in range(60)}
    for _ in range(2):
        words |= {_edited(rng, w) for w in sorted(words) for _ in range(2)}
    words |= {"x" * 30_000, "x" * 15_000 + "y" + "x" * 15_000, "", "abcd", "abce"}
    short = [w for w in words if len(w) < 1000]
    expected = {*_close(short), ("x" * 30_000, "x" * 15_000 + "y" + "x" * 15_000, 1)}
    rows = [(w,) for w in [*words, *short, None]]
    got = [tuple(r) for r in close_text_pairs(spark.createDataFrame(rows, "text string")).collect()]
    assert len(expected) > 200 and sorted(got) == sorted(expected)


def test_most_frequent_close_name_is_suggested(spark):
    names = [("Direito", 9), ("Direito Civil", 9), ("Direita", 2), ("Direitoo", 9), ("Direits", 1), ("Diretto", 2)]
    got = spellings.suggested_spellings(spark.createDataFrame(names, "name string, occurrences long")).collect()
    assert {tuple(r) for r in got} == {("Direita", 2, "Direito", 1), ("Direits", 1, "Direito", 1), ("Diretto", 2, "Direito", 1)}
    assert spellings.suggested_spellings(spark.createDataFrame([], "name string, occurrences long")).count() == 0


def test_suggestions_of_all_courses(spark, data_root):
    folder = os.path.join(data_root, "odd")
    counts = {}
    labels = [r[0] for r in applications.clean_course_names(spark, folder).select("cursoFormacao").collect()]
    labels += [r[0] for r in education.warehouse_rows(read_collection(spark, folder, "education_docs")).select("curso").collect()]
    for label in labels:
        if label.strip().lower() != NOT_INFORMED.lower():
            counts[label.strip()] = counts.get(label.strip(), 0) + 1
    expected = {}
    for a, b, distance in _close(list(counts)):
        for name, other in ((a, b), (b, a)):
            if counts[other] > counts[name]:
                expected[name] = min(expected.get(name, (0,)), (-counts[other], distance, other))
    got = {r.name: (r.occurrences, r.suggestion, r.distance) for r in spellings.suggest_course_spellings(spark, folder).collect()}
    assert got == {name: (counts[name], other, distance) for name, (_, distance, other) in expected.items()}
