"""Quality verdicts, mixing, sharding and URL rules against brute force."""

import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urljoin

import numpy as np
import pytest
from row_bags import same

from recordsmith.llm import host_quality, kd_sharding, mixing, url_filters


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {k for i, w in enumerate(windows) if often[w] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_and_verdicts(documents, rows, no_documents):
    got = host_quality.judge_documents(documents, max_rate=1.0).collect()
    expected = []
    for r in rows:
        counts = _counts(r.text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((r.doc_id, *counts, failed, not failed))
    same(got, expected)
    kept = host_quality.keep_good_documents(documents, max_rate=1.0)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)
    assert host_quality.keep_good_documents(no_documents).count() == host_quality.judge_documents(no_documents).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_are_not(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [("good", good)] * 200 + [("bad", bad)] * 190 + [("bad", good)] * 5 + [("new", bad)] + [(None, good)]
    rows += [(f"host{i}", good if k % 10 else bad) for i in range(20) for k in range(10)]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    counts = host_quality.document_counts(docs, "doc_id", "text", "source")
    rates = {r.host: r.base for r in host_quality.host_rates(counts).collect()}
    assert rates["bad"] > 0.9 and rates["good"] < 0.02 and rates["host3"] == pytest.approx(0.1, abs=0.1)
    assert rates["new"] < 0.8  # one document says little
    kept = Counter(docs.join(host_quality.judge_documents(docs).where("kept"), "doc_id").toPandas()["source"].fillna("none"))
    assert kept["good"] == 200 and kept["none"] == 1 and kept["host3"] == 9 and "bad" not in kept


def test_shrunken_rates_against_the_formula(spark):
    """Beta prior by the method of moments, written with plain sums over single documents."""
    rng = np.random.default_rng(6)
    chances = {f"h{i}": c for i, c in enumerate(rng.beta(6, 14, 40))}
    failed = {h: [int(x) for x in rng.random(rng.integers(1, 60)) < c] for h, c in chances.items()}
    rows = [(h, 10 if x else 80, 0, 0, 0) for h, own in failed.items() for x in own] + [(None, 10, 0, 0, 0)]
    counts = spark.createDataFrame(rows, "host string, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long")
    every = [x for own in failed.values() for x in own]
    total, mean = len(every), np.mean(every)
    between = sum(len(own) * (np.mean(own) - mean) ** 2 for own in failed.values())
    noise = (len(failed) - 1) * mean * (1 - mean)
    spread = (between - noise) / (total - sum(len(own) ** 2 for own in failed.values()) / total)
    strength = max(mean * (1 - mean) / spread - 1, host_quality.LEAST_PRIOR)
    assert host_quality.LEAST_PRIOR < strength < total
    got = {r.host: (r.documents, r.base, r.symbols) for r in host_quality.host_rates(counts).collect()}
    assert got.keys() == failed.keys()
    for host, own in failed.items():
        assert got[host] == pytest.approx((len(own), (sum(own) + strength * mean) / (len(own) + strength), 0.0))


def test_pivotal_rounding_keeps_the_mass_and_the_chances():
    rng = np.random.default_rng(1)
    sizes, parts, hits = rng.integers(1, 50, 30).astype(float), rng.random(30), np.zeros(30)
    for _ in range(3000):
        out = mixing.pivotal(sizes, parts, rng.random(30))
        assert ((out > 1e-9) & (out < 1 - 1e-9)).sum() <= 1
        assert (out * sizes).sum() == pytest.approx((parts * sizes).sum(), abs=1e-3)
        hits += out
    assert np.abs(hits / 3000 - parts).max() < 0.05


def test_large_documents_are_settled_by_short_ones():
    """One document as large as half of all others: what is left open is a short one."""
    rng = np.random.default_rng(2)
    sizes = np.sort(np.append(rng.integers(20, 90, 60), 1500))[::-1].astype(float)
    for part in (0.1, 0.37, 0.8):
        hits = np.zeros(len(sizes))
        for _ in range(4000):
            out = mixing.settle(sizes, part, rng.random(len(sizes)))
            left = (out > 1e-9) & (out < 1 - 1e-9)
            assert left.sum() <= 1 and (out * sizes).sum() == pytest.approx(part * sizes.sum(), abs=1e-3)
            hits += np.where(left, rng.random() < out, out)
        assert np.abs(hits / 4000 - part).max() < 0.04
    assert sizes[left].max(initial=0) < 90


def test_mix_meets_its_targets(documents, rows, no_documents):
    got = mixing.mixed_copies(documents, block_rows=10).collect()
    size = lambda r: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r.doc_id, size(r)) for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r.taken == r.copies * r.size and r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2)))
    capped, rest = set(), 1.5 * sum(sizes.values())
    while new := {s for s in weights if s not in capped and rest * weights[s] / sum(w for x, w in weights.items() if x not in capped) > 2 * sizes[s]}:
        capped |= new
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
    for s in weights:
        free = sum(w for x, w in weights.items() if x not in capped)
        assert target[s] == pytest.approx(2 * sizes[s] if s in capped else rest * weights[s] / free)
        assert abs(taken[s] - target[s]) <= max(r.size for r in got if r.source == s)
    same(mixing.mixed_copies(documents.repartition(3), block_rows=10).collect(), got)
    assert mixing.mix_documents(no_documents).count() == 0


def test_mixed_documents_keep_their_columns(documents):
    documents = documents.dropDuplicates(["doc_id"])
    copies = {r.doc_id: r.copies for r in mixing.mixed_copies(documents).collect() if r.copies}
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == copies


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_hold_equal_bytes(spark, shards):
    texts = ["ä" * (i * 37 % 90) for i in range(900)] + [None]
    docs = spark.createDataFrame([(i, t, "x" if i % 3 else f"s{i % 7}", None if i % 50 == 0 else i % 11) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard string, size int")
    got = kd_sharding.shard_documents(docs, ["shard", "size", "doc_id"], shards=shards).collect()
    data = [(t or "").encode() for t in texts]
    same([r[:3] for r in got], [(i, len(d) + 1, zlib.crc32(d)) for i, d in enumerate(data)])
    slots, total = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        total[r.shard] += r.size
    assert sorted(slots) == list(range(shards)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(total.values()) - min(total.values()) < 3 * 182


def _check_tree(points, node, leaves, slack):
    """Every cut is across the widest dimension, between keys, and near the weighted median."""
    if leaves == 1 or not points:
        assert {p[2] for p in points} <= {node}
        return
    half = leaves // 2
    low, high = [p for p in points if p[2] < node + half], [p for p in points if p[2] >= node + half]
    spans = [max(p[0][d] for p in points) - min(p[0][d] for p in points) for d in range(len(points[0][0]))]
    widest = spans.index(max(spans))
    if low and high:
        assert max(p[0][widest] for p in low) < min(p[0][widest] for p in high)
    assert abs(sum(p[1] for p in low) - sum(p[1] for p in points) * half / leaves) <= slack
    _check_tree(low, node, half, slack)
    _check_tree(high, node + half, leaves - half, slack)


@pytest.mark.parametrize("leaves", [2, 5, 8])
def test_every_cut_is_a_median_across_the_widest_dimension(spark, leaves):
    rng = np.random.default_rng(leaves)
    keys = np.stack([rng.permutation(4000) * 3, rng.permutation(4000) * 5 + 7, rng.permutation(4000)], axis=1)
    rows = [([int(k) for k in key], int(size)) for key, size in zip(keys, rng.integers(1, 60, 4000))]
    placed = kd_sharding.kd_leaves(spark.createDataFrame(rows, "keys array<long>, size long").repartition(3), 3, leaves).collect()
    same([(r["keys"], r["size"]) for r in placed], rows)
    _check_tree([(r["keys"], r["size"], r["node"]) for r in placed], 0, leaves, 60 + 0.001 * sum(s for _, s in rows) / leaves)


def test_repeated_documents_have_places_of_their_own(documents, rows):
    got = kd_sharding.shard_documents(documents.union(documents), ["source", "row"], shards=4).collect()
    assert len(got) == 2 * len(rows) == len({(r.shard, r.slot) for r in got})


def test_shards_of_no_documents(no_documents):
    assert kd_sharding.shard_documents(no_documents, ["source", "n_chars"], target_bytes=1000).count() == 0


def test_url_rules_and_aliases(spark):
    rules = [("allow", "org", "/"), ("block", "bad.org", "/"), ("block", "com", "/ads/"), ("allow", "com", "/ads/ok")]
    urls = ["https://a.org/x", "http://Www.Bad.ORG/x?y#z", "http://notbad.org/", "https://a.com/ads/1#top", "https://a.com/ads/ok/2",
            "https://a.com", "http://alias.net/1", "http://alias.net/2", "http://alias.net/both", "no address", None, "http://lone.net/p"]
    links = [("http://alias.net/1", "https://a.com/ads/1"), ("http://alias.net/2#x", "http://alias.net/1"), (None, "http://lone.net/p"),
             ("http://alias.net/both", "https://b.com/ads/9"), ("http://alias.net/both", "https://b.org/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filters.judge_urls(pages, rules, spark.createDataFrame(links, "from_url string, to_url string")).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in got[:2]] == [("a.org", "/x"), ("www.bad.org", "/x")]
    assert [r.rule for r in got] == ["org/", "bad.org/", "org/", "com/ads/", "com/ads/ok"] + [None] * 7
    assert [r.verdict for r in got] == ["allow", "block", "allow", "block", "allow", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert (got[9].host, got[9].path, got[10].host) == ("", "", "")


def test_aliases_against_walks_over_all_links(spark):
    """Random links; repeated pages, and columns named like the operator's own."""
    rng = np.random.default_rng(9)
    hosts = ["a.org", "b.com", "sub.b.com", "c.net", "d.net", "e.net"]
    urls = [f"http://{hosts[rng.choice(6, p=[.02, .02, .06, .3, .3, .3])]}/{k}" for k in range(300)]
    links = [(urls[a] + "#top" * int(a % 2), urls[b]) for a, b in rng.integers(0, 300, (190, 2))]
    near = defaultdict(set)
    for one, other in links:
        near[one.partition("#")[0]].add(other)
        near[other].add(one.partition("#")[0])

    def ruling(url):
        host = url.split("/")[2]
        return "allow" if host == "a.org" else "block" if host.endswith("b.com") else None

    def verdict(url):
        seen, waiting = {url}, [url]
        while waiting:
            new = near[waiting.pop()] - seen
            seen |= new
            waiting += new
        return ruling(url) or min((r for r in map(ruling, seen) if r), default="allow")

    rows = [(i, u, "x", "y", "z") for i, u in enumerate(urls + urls[:20])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string, alias string")
    table = spark.createDataFrame(links + links[:30], "from_url string, to_url string")
    rules = [("allow", "a.org", "/"), ("block", "b.com", "/")]
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, rules, table).collect()}
    assert got == {i: verdict(u) for i, u, *_ in rows}
    assert {"allow", "block"} == {got[i] for i, u, *_ in rows if not ruling(u)}
    assert url_filters.judge_urls(pages.limit(0), rules, table.limit(0)).count() == 0
    alone = {r.page_id: r.verdict for r in url_filters.judge_urls(pages, rules, table.limit(0)).collect()}
    assert alone == {i: ruling(u) or "allow" for i, u, *_ in rows}


def test_canonical_links(spark):
    html = ["<link href='https://x.org/1' rel=canonical>", '<LINK rel="canonical" href="https://x.org/2">', "<link rel=icon href=https://x.org/3>", None]
    pages = spark.createDataFrame([(f"u{i}", h) for i, h in enumerate(html)], "url string, html string")
    same(url_filters.canonical_links(pages).collect(), [("u0", "https://x.org/1"), ("u1", "https://x.org/2")])


def test_relative_canonical_links(spark):
    page = "http://a.org/b/c?d=e"
    targets = ["/en/1", "//h.org/x", "f", "../g?h=http://i", "./", "..", "?q=1", "https://j.org/k", "/l/../m/./n", "../../../o"]
    pages = spark.createDataFrame([(base, f'<link rel="canonical" href="{t}">') for t in targets for base in (page, "http://a.org")], "url string, html string")
    expected = [(base, urljoin(base, t)) for t in targets for base in (page, "http://a.org")]
    got = {(r.from_url, r.to_url) for r in url_filters.canonical_links(pages).collect()}
    assert {(a, b.replace("http://a.org?", "http://a.org/?")) for a, b in got} == {(a, b.replace("http://a.org?", "http://a.org/?")) for a, b in expected}
