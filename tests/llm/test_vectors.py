"""Vector codes and near-duplicate vectors against brute force."""

import hashlib
import random

import numpy as np
from row_bags import same

from recordsmith.llm import embedding_dedup, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _plain_codes(rows, parts, size, rounds):
    """Distances computed one by one in Python's integers."""
    kept = sorted((i, v, label) for i, v, label, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    length = len(kept[0][1]) // parts
    cut = lambda v: [[int(np.floor(1024 * float(np.float32(x)))) for x in v[p * length:(p + 1) * length]] for p in range(parts)]
    cells = [cut(v) for _, v, _ in kept]
    books = [[c[p] for c in cells[:size]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(c[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cells]
    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, f in zip(cells, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    errors = [sum(d for d, _ in f) for f in assign()]
    labels = {}
    for (_, _, label), e in zip(kept, errors):
        labels[label] = labels.get(label, 0) + e
    return [(i, "".join(f"{k:02x}" for _, k in f), e, labels[label], digest) for (i, _, label), f, e in zip(kept, assign(), errors)]


def test_vector_codes(spark):
    """Ties, repeated vectors, missing labels, and vectors that can't be used."""
    rng = random.Random(5)
    values = [[rng.choice([-0.5, -0.001, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(12)] for _ in range(70)]
    rows = [(3 * i, v, rng.choice([1, 2, None]), "x") for i, v in enumerate(values + values[:20])]
    rows += [(-1, None, 1, "x"), (-2, [None] + values[0][1:], 1, "x"), (-3, [float("nan")] * 12, 1, "x"), (-4, [float("inf")] * 12, None, "x")]
    rng.shuffle(rows)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for parts, size in ((4, 16), (2, 5), (1, 200)):
        same(vector_codes.code_table(vectors, parts=parts, size=size, rounds=3).collect(), _plain_codes(rows, parts, size, 3))
    assert vector_codes.code_table(vectors.where("vec_id < 0")).count() == 0


def test_short_and_uneven_vectors_are_filled_up(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1, ""), (2, [1.0], 1, ""), (3, [], 1, ""), (4, [1.0, 0.0, 0.0], 1, "")]
    got = {r.vec_id: r for r in vector_codes.code_table(spark.createDataFrame(rows, SCHEMA), parts=2, size=2).collect()}
    assert len(got) == 4 and got[2].code == got[4].code and got[3].error == got[3].label_error - sum(r.error for i, r in got.items() if i != 3)


def test_elimination_never_changes_the_nearest_entry():
    rng = np.random.default_rng(1)
    for length in (1, 3, 16, 20):
        parts, entries = rng.integers(-9, 9, (300, length)), rng.integers(-9, 9, (40, length))
        index, distance = vector_codes.nearest(vector_codes.walsh(parts), vector_codes.walsh(entries))
        plain = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (index == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def _linked(rows, similarity):
    """Every pair compared; links and groups found by following them."""
    ok = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, *_ in rows]
    units = np.array([np.array(v, float) / np.linalg.norm(np.array(v, float)) if u else np.zeros(8) for (_, v, *_), u in zip(rows, ok)])
    close = units @ units.T >= similarity
    np.fill_diagonal(close, False)
    ids, label = np.array([r[0] for r in rows]), np.array([r[0] for r in rows])
    while True:
        lower = np.array([min([label[i], *label[close[i]]]) for i in range(len(rows))])
        if (lower == label).all():
            return [(int(i), int(n), int(c), bool(i == c)) for i, n, c in zip(ids, close.sum(axis=1), label)]
        label = lower


def _near_copies(rng, size):
    """Groups and chains of near copies, equal vectors, and vectors that can't be used."""
    values = [rng.normal(size=8) for _ in range(size)]
    for _ in range(size):
        start = values[rng.integers(len(values))]
        values.append(start + rng.normal(size=8) * rng.choice([0.0, 0.02, 0.08]) * np.linalg.norm(start))
    rows = [(7 * i, [float(np.float32(x)) for x in v], 1, "x") for i, v in enumerate(values)]
    rows += [(-i, v, 1, "x") for i, v in enumerate([None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [-0.0] * 7 + [1.0], [0.0] * 7 + [1.0]], 1)]
    return rows


def test_near_duplicate_vectors(spark):
    rows = _near_copies(np.random.default_rng(3), 150)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    same(embedding_dedup.near_duplicate_vectors(vectors).collect(), _linked(rows, 0.95))
    assert embedding_dedup.near_duplicate_vectors(vectors.where("vec_id < -6")).collect() == [(-7, 0, -7, True)]
    assert embedding_dedup.near_duplicate_vectors(vectors.where("vec_id = 1")).count() == 0


def test_tables_and_tiles_lose_few_links(spark, monkeypatch):
    """Small cells and tiles, so that keys have several bits and every cell many tiles."""
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rows = _near_copies(np.random.default_rng(4), 300)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = _linked(rows, 0.95)
    assert len(got) == len(expected) and all(got[i].n_links <= n and got[i].component_id >= c for i, n, c, _ in expected)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(n for _, n, _, _ in expected)
