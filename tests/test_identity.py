"""Identity jobs against brute-force versions computed in plain Python."""

import itertools
import os
import re

import duckdb
import pytest

from recordsmith.functions.rules import CSV_NULL_TOKENS
from recordsmith.operators.components import connected_components
from recordsmith.operators.similarity import similar_item_pairs
from recordsmith.plans import identity

MISSING = set(CSV_NULL_TOKENS) | {"undefined"}


def _lines(folder):
    con = duckdb.connect()
    rows = []
    for label, name in (("a", "applicant_export_a"), ("b", "applicant_export_b")):
        path = os.path.join(folder, f"{name}.parquet")
        for linha, cpf, email, nome in con.execute(
                f"SELECT linha, cpf2, email2, nome2 FROM read_parquet('{path}')").fetchall():
            rows.append((f"{label}:{linha}", cpf, email, nome))
    return rows


def _present(v):
    return None if v is None or v in MISSING else v


def _brute_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for line, cpf, email, _ in rows:
        keys = []
        cpf = _present(cpf)
        if cpf is not None:
            digits = re.sub(r"[^0-9]", "", cpf)
            if len(digits) == 11:
                keys.append("c" + digits)
        email = _present(email)
        if email is not None:
            key = email.strip().lower()
            if key:
                keys.append("e" + key)
        for k in keys:
            if k in owners:
                a, b = find(line), find(owners[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = line
    comp = {line: find(line) for line, *_ in rows}
    smallest = {}
    for line, root in comp.items():
        smallest[root] = min(smallest.get(root, line), line)
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {line: (smallest[root], sizes[root]) for line, root in comp.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = _brute_clusters(_lines(tables))
    got = {f"{r['export']}:{r['linha']}": (r["cluster"], r["cluster_size"])
           for r in identity.applicant_identity_clusters(spark, tables).collect()}
    assert got == want


def test_components_chain_and_hot_key(spark):
    # A chain a-b-c-d through distinct keys, plus one key shared by many nodes.
    edges = [("n1", "k1"), ("n2", "k1"), ("n2", "k2"), ("n3", "k2"), ("n3", "k3"), ("n4", "k3")]
    edges += [(f"h{i:03d}", "hot") for i in range(200)] + [("n4", "hot")]
    nodes = sorted({n for n, _ in edges} | {"lonely"})
    got = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, key string")).collect()}
    assert got["lonely"] == "lonely"
    assert {got[n] for n in nodes if n != "lonely"} == {"h000"}


def _name(v):
    v = _present(v)
    if v is None:
        return None
    v = re.sub(r"\s+", " ", v.strip().lower())
    return v if len(v) >= 3 else None


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_match_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    named = [(line, _name(nome)) for line, _, _, nome in _lines(tables)]
    named = [(line, n, _grams(n)) for line, n in named if n is not None]
    want = {}
    for (l1, _, g1), (l2, _, g2) in itertools.combinations(named, 2):
        sim = len(g1 & g2) / len(g1 | g2)
        if sim >= 0.8:
            want[tuple(sorted((l1, l2)))] = sim
    got = {(r["line_1"], r["line_2"]): r["similarity"]
           for r in identity.near_duplicate_applicants(spark, tables).collect()}
    assert set(got) == set(want)
    for pair, sim in want.items():
        assert got[pair] == pytest.approx(sim, abs=1e-12)


def test_similar_pairs_on_built_rows(spark):
    # Names made up for the test; includes repeats, near misses and short names.
    items = [("1", "maria da silva"), ("2", "maria da silva"), ("3", "maria da sliva"),
             ("4", "joão pereira"), ("5", "joao pereira"), ("6", "ab"), ("7", "xyz"), ("8", "xyz")]
    got = {(r["item_1"], r["item_2"]): r["similarity"] for r in similar_item_pairs(
        spark.createDataFrame(items, "item string, text string"), threshold=0.8).collect()}
    want = {}
    for (i1, t1), (i2, t2) in itertools.combinations(items, 2):
        g1, g2 = _grams(t1), _grams(t2)
        if g1 and g2 and len(g1 & g2) / len(g1 | g2) >= 0.8:
            want[tuple(sorted((i1, i2)))] = len(g1 & g2) / len(g1 | g2)
    assert got == pytest.approx(want)


def test_similar_pairs_do_not_gather_all_texts_on_the_driver(spark):
    # Each made-up text stands twice; all texts together are larger than what may be broadcast.
    n = 200_000
    items = spark.range(n).selectExpr("id AS item", "lpad(hex((id div 2) * 2654435761 % 4294967296), 8, '0') AS text")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        pairs = similar_item_pairs(items).where("item_1 % 2 = 0 AND item_2 = item_1 + 1 AND similarity = 1")
        assert pairs.count() == n // 2
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_components_follow_a_long_chain(spark):
    # A chain of 300 nodes linked pairwise through distinct keys, labels in reverse order.
    n = 300
    edges = [(f"v{i:04d}", f"k{i}") for i in range(n - 1)] + [(f"v{i + 1:04d}", f"k{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(f"v{i:04d}",) for i in range(n)], "node string")
    got = connected_components(nodes, spark.createDataFrame(edges, "node string, key string"))
    assert {r["component"] for r in got.collect()} == {"v0000"}
