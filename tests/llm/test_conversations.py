"""The trie of conversations against sets of prefixes. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest
from row_bags import same
from pyspark.sql import functions as F

from recordsmith.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, first long"


def plain_trie(conversations):
    """Each distinct prefix as a key of a dictionary."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows, below = [], defaultdict(lambda: [0, 0, 0])
    for prefix in sorted(members, key=len, reverse=True):
        convs, (children, leaves, saved) = members[prefix], below[prefix]
        leaves = leaves or 1
        if prefix:
            saved += (len(convs) - 1) * len(prefix[-1][1].encode())
            above = below[prefix[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + leaves, above[2] + saved
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(prefix)))
        rows.append((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), children, leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_of_random_conversations(spark, seed):
    """Branches everywhere, copies, conversations that begin others, missing cells and turns."""
    rng = random.Random(seed)
    made = {}
    for conv in range(0, 360, 3):
        start = made[rng.choice(list(made))] if made and rng.random() < 0.8 else ()
        start = start[:rng.randint(0, len(start))]
        more = [(rng.choice(["user", None]), rng.choice(["a", "é", None, "long text"])) for _ in range(rng.choice([0, 1, 1, 2, 9]))]
        made[conv] = start + tuple(more)
    made[-7] = made[3] + (("user", "x"),) * 70
    rows = [(c, None if k == 0 else k, r, t, "p", 1) for c, turns in made.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    plain = {c: tuple((r or "", t or "") for r, t in turns) for c, turns in made.items()}
    same(conversation_trie.conversation_trie(turns, ids).collect(), plain_trie(plain))


def test_trie_of_few_conversations(spark):
    turns = spark.createDataFrame([(5, 1, "user", "hi", "", 0), (5, 1, "user", "hi", "", 0)], SCHEMA)
    pair = (("user", "hi"),) * 2
    same(conversation_trie.conversation_trie(turns).collect(), plain_trie({5: pair}))
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0
    same(conversation_trie.conversation_trie(turns.limit(0), turns.select("conv_id")).collect(), plain_trie({5: ()}))


def test_depth_with_most_trailing_zeros(spark):
    pairs = [(a, b) for a in range(20) for b in range(a + 1, 40)]
    got = spark.createDataFrame(pairs, "a int, b int").select("a", "b", conversation_trie.fattest(F.col("a"), F.col("b"))).collect()
    assert all(x == max(range(a + 1, b + 1), key=lambda n: n & -n) for a, b, x in got)
