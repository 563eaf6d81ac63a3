"""Linking people without ids, and keeping identity clusters current. All people are made up."""

import datetime as dt
import os
import random

from crosscheck import normalized

from recordsmith.plans import identity, linkage
from recordsmith.sinks.tables import read_table

SCHEMA = "id string, name string, birth string, town string, email string"


def _people(rng, count):
    word = lambda n: "".join(rng.choice(["ba", "re", "mi", "lo", "tu", "sa", "ne"]) for _ in range(n))
    return [(f"p{i}", f"{word(2)} {word(3)}", f"{rng.randint(1960, 2005)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
             rng.choice(["sao luis", "recife", "natal", "belem"]), f"{word(3)}{rng.randint(1, 99)}@example.org") for i in range(count)]


def _damaged(rng, value):
    draw = rng.random()
    if draw < 0.2:
        return None
    at = rng.randrange(len(value))
    return value[:at] + "x" + value[at + 1:] if draw < 0.5 else value


def test_links_of_damaged_records(spark):
    """Few towns and names that repeat: what a match says differs between the fields."""
    rng = random.Random(9)
    people = _people(rng, 900)
    strangers = [(f"s{i[1:]}", *rest) for i, *rest in _people(rng, 400)]
    applications = [(f"a{i}", *[_damaged(rng, v) for v in rest]) for i, *rest in people[:700]] + strangers + [("empty", None, None, None, None)]
    got = linkage.link_people(spark.createDataFrame(applications, SCHEMA), spark.createDataFrame(people, SCHEMA)).collect()
    assert len(got) == len(applications)
    links = [r for r in got if r.person]
    right = sum(r.application == f"a{r.person}" for r in links)
    assert right >= 0.95 * len(links) and right >= 0.8 * 700
    assert all(0.5 <= r.probability <= 1 for r in links) and all(r.probability is None for r in got if not r.person)


def test_links_without_anybody(spark):
    people = spark.createDataFrame([("p", "ana", None, None, "ana@example.org")], SCHEMA)
    assert linkage.link_people(people.limit(0), people).count() == 0
    assert [r.person for r in linkage.link_people(people, people.limit(0)).collect()] == [None]


def test_clusters_stay_current(spark, data_root, scratch_dir):
    """Two periods one after the other, a repeated run, and all lines at once."""
    folder = os.path.join(data_root, "sf0.01")
    steps, once = os.path.join(scratch_dir, "steps"), os.path.join(scratch_dir, "once")
    middle, first = dt.date(2025, 9, 10), dt.date(2025, 8, 20)
    update = lambda **how: identity.update_applicant_identities(spark, folder, **how)
    update(last_run=first, until=middle, target=steps)
    before = {r.line: r.cluster for r in read_table(spark, steps).collect()}
    report = update(last_run=None, target=steps).collect()
    after = {r.line: r.cluster for r in read_table(spark, steps).collect()}
    assert {(r["export"], r["linha"], r["cluster"]) for r in identity.applicant_identity_clusters(spark, folder).collect()} == {
        (*line.split(":"), cluster) for line, cluster in after.items()}
    assert len(report) == len({after[line] for line in after.keys() - before.keys()})
    for r in report:
        lines = {line for line, cluster in after.items() if cluster == r.cluster}
        assert (r.lines, r.new_lines) == (len(lines), len(lines - before.keys()))
        assert r.merged == sorted({before[line] for line in lines & before.keys()})
    assert update(last_run=None, target=steps).count() == 0
    assert normalized(map(tuple, update(last_run=middle, target=once).collect())) == normalized(map(tuple, report))
    assert {r.line: r.cluster for r in read_table(spark, once).collect()} == after
