"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from row_bags import same

from recordsmith.llm import exact_dedup, graph, simhash


def _groups(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    return groups


def test_golomb_codes_round_trip():
    random.seed(2)
    for top in (1, 5, 1 << 20, 1 << 47):
        values = np.sort(np.array([random.randrange(top) for _ in range(500)]))
        assert (exact_dedup.golomb_decode(500, *exact_dedup.golomb_encode(values)) == values).all()


def test_exact_duplicates(documents, rows):
    expected = [(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in _groups(rows).items() for i in ids]
    same(exact_dedup.exact_duplicates(documents).collect(), expected)
    # A bitmap of one page sends more texts to be compared, with the same result.
    same(exact_dedup.exact_duplicates(documents, filter_bits=15).collect(), expected)


def test_dropping_duplicates_keeps_one_row_of_each_text(documents, rows, no_documents):
    left = exact_dedup.drop_exact_duplicates(documents)
    assert left.columns == documents.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(min(ids) for ids in _groups(rows).values())
    assert exact_dedup.drop_exact_duplicates(no_documents).count() == exact_dedup.exact_duplicates(no_documents).count() == 0


def test_bitmap_grows_with_the_documents(spark, monkeypatch):
    """A bitmap that every repeated text fills gives the same result as one that is large enough."""
    docs = spark.createDataFrame([(i, f"text {i // 2}", "x") for i in range(3000)], "doc_id long, text string, body string")
    assert exact_dedup.drop_exact_duplicates(docs).count() == 1500
    monkeypatch.setattr(exact_dedup, "MOST_BITS", exact_dedup.PAGE_BITS)
    assert {r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()} == set(range(0, 3000, 2))


def _fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(count, pairs):
    label = list(range(count))
    for a, b in pairs:
        a, b = label[a], label[b]
        label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def test_near_duplicates(documents, rows, no_documents):
    prints = [_fingerprint(r.text) for r in rows]
    label = _components(len(rows), [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    first = {x: min(r.doc_id for r, y in zip(rows, label) if x == y) for x in label}
    got = simhash.near_duplicates(documents).collect()
    same(got, [(r.doc_id, f"{p:016x}", first[x]) for r, p, x in zip(rows, prints, label)])
    assert simhash.near_duplicates(no_documents).count() == 0


def test_links_connect_what_all_pairs_connect(spark):
    """Fingerprints in chains of one to three flipped bits, in tiles of a few rows."""
    random.seed(4)
    prints = [random.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        flipped = random.choice(prints)
        for _ in range(random.randint(1, 3)):
            flipped ^= 1 << random.randrange(64)
        prints.append(flipped)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), radius=2, tile=3).collect()
    place = {p: i for i, p in enumerate(prints)}
    near = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2]
    assert near and _components(len(prints), near) == _components(len(prints), [(place[a], place[b]) for a, b in links])


def test_component_roots(spark):
    random.seed(5)
    chain = [(i, i + 1) for i in range(40)]
    others = [(random.randrange(50, 120), random.randrange(50, 120)) for _ in range(45)] + [(200, x) for x in range(201, 230)]
    links = chain + others + [(7, 7), (None, 3), (300, None)]
    got = dict(map(tuple, graph.component_roots(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()))
    label = _components(301, chain + others)
    assert got == {i: x for i, x in enumerate(label) if i != x}
