"""Prefix trie over conversations: which turns they share, and what storing those once saves.

The trie is compacted: a node stands for a whole stretch of turns without a branch. Nodes are
found by hash, not by walking: the handle of a node is the prefix at the depth within its
stretch that has the most trailing zero bits. A binary search over such depths leads a
conversation to the place where it leaves the trie in a number of joins that grows with the
logarithm of its length. Conversations are inserted in batches: of those that would go on
with the same turn from the same place, one is inserted and the others follow it in the next
batch. At the end the stretches are expanded to one row per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.common import settled, whole_text, written

#: Ids that are joined to one text before they go to the task that hashes them all.
CHUNK = 4096
#: A prefix is known by 128 bits; `bytes` adds up the texts of its turns.
PREFIX = "struct<one: bigint, two: bigint>"
PATH = f"array<struct<print: {PREFIX}, bytes: bigint>>"


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns -> (`conv`, `path`), the hashes of all prefixes of a conversation, from the empty
    one to the whole.

    A prefix's hash is the exclusive or of the hashes of its turns with their places, so it is
    a running total. Turns go in order of `turn`, missing first, then of role and text.
    """
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), whole_text(turns[role]).alias("role"), whole_text(turns[text]).alias("text"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = rows.select(
        "conv", "depth", F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("one"),
        F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("two"),
        F.sum(F.octet_length("text").cast("long")).over(so_far).alias("bytes"))
    steps = F.collect_list(F.struct("depth", F.struct("one", "two").alias("print"), "bytes"))
    return prefixes.groupBy("conv").agg(F.transform(F.array_sort(steps), lambda s: F.struct(s["print"], s["bytes"])).alias("path")).select(
        "conv", F.concat(_root(), "path").alias("path"))


def _root() -> Column:
    return F.array(F.struct(F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two")).alias("print"),
                            F.lit(0).cast("long").alias("bytes"))).cast(PATH)


def fattest(above: Column, last: Column) -> Column:
    """The number with the most trailing zero bits among those over `above` and up to `last`."""
    bits = F.length(F.bin(above.bitwiseXOR(last))).cast("int") - 1
    return F.call_function("shiftleft", F.call_function("shiftright", last, bits), bits)


def _print(path: str, depth: Column) -> Column:
    return F.get(path, depth)["print"]


def _stretch(top: Column, path: Column) -> list[Column]:
    """Columns of a node: `path` holds the prefixes from its parent's depth `top` to its own."""
    last = top + F.size(path) - 1
    return [top.alias("top"), path.alias("stretch"), F.get(path, F.lit(1))["print"].alias("name"),
            F.get(path, fattest(top, last) - top)["print"].alias("handle"), F.element_at(path, -1)["print"].alias("end")]


def _exits(waiting: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Adds to `print` and `path` where each conversation leaves the trie: after `shared`
    turns, in the stretch of the node called `name` if it is inside one."""
    found = waiting.select("print", "path", F.lit(0).alias("low"), (F.size("path") - 1).alias("high"))
    handles = nodes.select("handle", F.col("top").alias("node_top"), (F.col("top") + F.size("stretch") - 1).alias("node_last"), "end")
    for _ in range(longest.bit_length()):
        middle = F.when(F.col("low") < F.col("high"), fattest(F.col("low"), F.col("high")))
        hit = F.col("node_last").isNotNull()
        whole = hit & _print("path", F.col("node_last")).eqNullSafe(F.col("end"))
        # A node whose stretch the conversation leaves ends the search at that node's parent.
        found = (found.withColumn("middle", middle).withColumn("at", _print("path", F.col("middle")))
                 .join(handles, F.col("at") == F.col("handle"), "left")
                 .select("print", "path", F.when(whole, F.col("node_last")).when(hit, F.col("node_top")).otherwise(F.col("low")).alias("low"),
                         F.when(whole | F.col("middle").isNull(), F.col("high")).when(hit, F.col("node_top")).otherwise(F.col("middle") - 1).alias("high")))
    below = nodes.select("name", "stretch")
    same = F.size(F.filter(F.zip_with(F.slice("path", F.col("low") + 1, F.size("path")), F.col("stretch"), lambda a, b: a["print"] == b["print"]), lambda x: x))
    return (found.withColumn("next", _print("path", F.col("low") + 1)).join(below, F.col("next") == F.col("name"), "left")
            .select("print", "path", "name", F.when(F.col("name").isNull(), F.col("low")).otherwise(F.col("low") + same - 1).alias("shared")))


def compacted_trie(paths: DataFrame) -> DataFrame:
    """Distinct conversations (`print`, `path`) -> the nodes below the root, each with its
    `stretch` of prefixes from its parent's depth `top` on, and the prefix `end` at its own.

    A node stands wherever a conversation ends or two go different ways. The number of
    batches grows with how often a conversation leaves one that was inserted before it, for
    a random choice of those about the logarithm of their number at most.
    """
    waiting = paths.where(F.size("path") > 1)
    longest = waiting.agg(F.max(F.size("path"))).first()[0]
    nodes = paths.limit(0).select(*_stretch(F.lit(0), F.col("path")))
    while longest:
        left = written(_exits(waiting, nodes, longest), "trie-exits")
        # Where conversations leave or end inside a stretch, it is cut.
        cuts = left.where("name IS NOT NULL").groupBy("name").agg(F.collect_set("shared").alias("cuts"))
        last = F.col("top") + F.size("stretch") - 1
        inner = F.array_sort(F.filter(F.coalesce("cuts", F.array().cast("array<int>")), lambda c: (c > F.col("top")) & (c < F.col("last"))))
        bounds = F.concat(F.array("top"), inner, F.array("last"))
        pieces = nodes.join(cuts, "name", "left").withColumn("last", last).select("top", "stretch", bounds.alias("bounds")).select(
            "top", "stretch", F.explode(F.zip_with(F.slice("bounds", F.lit(1), F.size("bounds") - 1), F.slice("bounds", F.lit(2), F.size("bounds")),
                                                   lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("cut"))
        kept = pieces.select(*_stretch(F.col("cut.a"), F.slice("stretch", F.col("cut.a") - F.col("top") + 1, F.col("cut.b") - F.col("cut.a") + 1)))
        going = left.where(F.size("path") > F.col("shared") + 1).withColumn("next", _print("path", F.col("shared") + 1))
        chosen = going.groupBy("next").agg(F.min("print").alias("chosen"))
        added = going.join(chosen.select("chosen"), F.col("print") == F.col("chosen")).select(
            *_stretch(F.col("shared"), F.slice("path", F.col("shared") + 1, F.size("path"))))
        nodes = written(kept.unionByName(added), "trie-nodes")
        waiting = written(going.join(chosen.select("chosen"), F.col("print") == F.col("chosen"), "left_anti").select("print", "path"), "trie-waiting")
        longest = waiting.agg(F.max(F.size("path"))).first()[0]
    return nodes


def with_subtrees(nodes: DataFrame, node: str, parent: str, totals: list[str], smallest: str) -> DataFrame:
    """Adds up the columns `totals` over each node and all below it, and takes the minimum of
    `smallest`. Each round doubles the depth that is covered."""
    while True:
        nodes = settled(nodes)
        if not nodes.where(F.col(parent).isNotNull()).limit(1).count():
            return nodes.drop(parent)
        below = nodes.where(F.col(parent).isNotNull()).groupBy(F.col(parent).alias("over")).agg(
            *[F.sum(c).alias(f"{c}_below") for c in totals], F.min(smallest).alias("smallest_below"))
        higher = nodes.select(F.col(node).alias("middle"), F.col(parent).alias("higher"))
        rest = [c for c in nodes.columns if c not in (parent, smallest, *totals)]
        nodes = (nodes.join(below, F.col(node) == F.col("over"), "left").join(higher, F.col(parent) == F.col("middle"), "left")
                 .select(*rest, F.col("higher").alias(parent), F.least(smallest, "smallest_below").alias(smallest),
                         *[(F.col(c) + F.coalesce(f"{c}_below", F.lit(0))).alias(c) for c in totals]))


def _id_digests(members: DataFrame) -> DataFrame:
    """(`print`, `conv`) -> `print` and the SHA-256 of its ids in order, joined by commas.

    Ids are joined in chunks first; the chunks of one conversation then stream through a task
    in order, so one with very many copies takes no more memory than any other."""
    chunk = F.floor(F.col("conv") / CHUNK)
    texts = members.groupBy("print", chunk.alias("chunk")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        for batch in batches:
            done = []
            for one, two, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (one, two) != current:
                    if sha:
                        done.append((*current, sha.hexdigest()))
                    current, sha = (one, two), hashlib.sha256()
                    sha.update(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield _rows(done)
        if sha:
            yield _rows([(*current, sha.hexdigest())])

    ordered = texts.repartition("print").sortWithinPartitions("print", "chunk").select("print.one", "print.two", "ids")
    return ordered.mapInArrow(digest, "one long, two long, ends string").select(F.struct("one", "two").alias("print"), "ends")


def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["one", "two", "ends"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    `conversations` names further conversations by id, which may have no turns. Two beginnings
    are the same when role and text of all their turns are; a missing role or text counts as
    empty. The members of a row are the conversations that begin so. Columns:

    - `conv_id`: its smallest member; `depth`: its number of turns; `parent_conv_id`: the
      smallest member of the beginning that is one turn shorter (null for the empty one)
    - `n_convs`: members; `n_children`: different next turns
    - `n_leaves`: beginnings at or below this one that no conversation goes on from
    - `saved_tokens`: bytes of text saved at and below this one by storing shared turns once
    - `ends_sha256`: SHA-256 of the ids of the members that end here, in order, with commas

    Without any conversation there are no rows. Ids are numbers and never null. Repeated turns
    count as often as they occur. The hashes of one conversation (40 bytes a turn) must fit in
    a task, its texts needn't.
    """
    paths = conversation_paths(turns, conv_id, turn, role, text)
    if conversations is not None:
        silent = conversations.select(F.col(conv_id).alias("conv")).distinct().join(paths.select("conv"), "conv", "left_anti")
        paths = paths.unionByName(silent.select("conv", _root().alias("path")))
    paths = written(paths.withColumn("print", F.element_at("path", -1)["print"]), "conversation-paths")
    ends = paths.groupBy("print").agg(F.min("conv").alias("first"), F.count(F.lit(1)).alias("convs"), F.first("path").alias("path"))
    ends = written(ends, "conversation-ends")
    nodes = compacted_trie(ends.select("print", "path"))
    root = F.lit(None).cast(PREFIX)
    below = nodes.select("end", "top", "stretch", F.when(F.col("top") > 0, F.get("stretch", F.lit(0))["print"]).alias("parent"))
    children = below.groupBy("parent").agg(F.count(F.lit(1)).alias("children")).withColumnRenamed("parent", "over")
    spent = F.element_at("stretch", -1)["bytes"]
    ended = ends.select(F.col("print").alias("own"), "first", "convs")
    # A conversation's texts count whole at its end: subtrees then need sums only.
    start = (below.join(ended, F.col("end") == F.col("own"), "left").join(children, F.col("end") == F.col("over"), "left")
             .select("end", "parent", "first", F.coalesce("convs", F.lit(0)).alias("convs"),
                     F.col("children").isNull().cast("long").alias("leaves"), (F.coalesce("convs", F.lit(0)) * spent).alias("all_bytes"),
                     (spent - F.get("stretch", F.lit(0))["bytes"]).alias("own_bytes")))
    sums = with_subtrees(start, "end", "parent", ["convs", "leaves", "all_bytes", "own_bytes"], "first")
    full = written(below.join(sums, "end").join(children, F.col("end") == F.col("over"), "left").drop("over"), "trie-sums")

    upper = full.select(F.col("end").alias("over"), F.col("first").alias("upper"))
    everything = ends.agg(F.min("first").alias("first"), F.sum("convs").alias("convs"))
    top = full.where("top = 0").agg(F.count(F.lit(1)).alias("children"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("leaves", "all_bytes", "own_bytes")])
    digests = _id_digests(paths.select("print", "conv"))
    none = F.lit(hashlib.sha256(b"").hexdigest())
    expanded = (full.join(upper, F.col("parent") == F.col("over"), "left").crossJoin(F.broadcast(everything.select(F.col("first").alias("lowest"))))
                .select("*", F.posexplode(F.slice("stretch", F.lit(2), F.size("stretch"))).alias("place", "step")))
    before = F.get("stretch", F.col("place"))["bytes"]
    last = F.col("place") == F.size("stretch") - 2
    rows = expanded.select(
        F.col("first").alias("conv_id"), (F.col("top") + F.col("place") + 1).cast("long").alias("depth"),
        F.when(F.col("place") > 0, F.col("first")).when(F.col("top") == 0, F.col("lowest")).otherwise(F.col("upper")).alias("parent_conv_id"),
        F.col("convs").alias("n_convs"), F.when(last, F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("all_bytes") - F.col("convs") * before - F.col("own_bytes") + before - F.get("stretch", F.lit(0))["bytes"]).alias("saved_tokens"),
        F.when(last, F.col("end")).alias("print"))
    empty = everything.crossJoin(top).where("convs > 0").select(
        F.col("first").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.col("convs").alias("n_convs"), F.col("children").alias("n_children"), F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        (F.col("all_bytes") - F.col("own_bytes")).alias("saved_tokens"), F.get(_root(), F.lit(0))["print"].alias("print"))
    digests = digests.withColumnRenamed("print", "own")
    return rows.unionByName(empty).join(digests, F.col("print") == F.col("own"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", none).alias("ends_sha256"))
