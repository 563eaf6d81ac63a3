"""Mix sources to target weights by repeating or leaving out documents.

A source's target, divided by its size, is the number of copies each of its documents
should get: a whole part, and a fraction that must become 0 or 1. Pivotal rounding pairs
documents and moves mass between their fractions at random until one is whole, keeping the
source's expected words exactly. Blocks of documents are rounded in parallel, each large
document against all smaller ones together; a block leaves at most one fraction, usually that
of a short document, and those meet in a reduction tree until a source has one left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordsmith.llm.common import settled, word_count, written

#: Fractions this close to 0 or 1 are whole.
EPSILON = 1e-9


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: float) -> DataFrame:
    """Sizes by source (`source`, `source_size`) -> the same with `target`.

    Sources in order of code points, null last, get `weights` in turn, and together `share`
    times the size of all. A target stops at `limit` times its source's size; the excess
    goes to the others by weight until none is above. That is the level at which the
    capped targets add up, found here from running sums over the sources in the order in
    which they reach their caps. There is one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights)))))
    ranked = ranked.withColumn("cap", limit * F.col("source_size"))
    everything = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left = F.sum("weight").over(everything.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("full_at", F.col("cap") / F.col("weight")).withColumn("level", wanted / left)
    turn = F.row_number().over(everything)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(whole)["level"]
    return levels.withColumn("turn", turn).withColumn("at", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("at") * F.col("weight"), "cap")).alias("target"))


def pivotal(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Rounds the fractions in `parts` to 0 or 1, except at most one, keeping the sum of
    sizes * parts. `draws` are uniform numbers, one per entry."""
    parts, open_at = parts.copy(), -1
    for at in np.flatnonzero((parts > EPSILON) & (parts < 1 - EPSILON)).tolist():
        if open_at < 0:
            open_at = at
            continue
        a, b, p, q = sizes[open_at], sizes[at], parts[open_at], parts[at]
        up = min((1 - p) * a, q * b)      # mass that can move to the open document
        down = min(p * a, (1 - q) * b)    # and from it
        moved = up if draws[at] * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        parts[open_at], parts[at] = p, q
        if p <= EPSILON or p >= 1 - EPSILON:
            parts[open_at] = round(p)
            open_at = at if EPSILON < q < 1 - EPSILON else -1
        if q <= EPSILON or q >= 1 - EPSILON:
            parts[at] = round(q)
    return parts


def settle(sizes: np.ndarray, part: float, draws: np.ndarray) -> np.ndarray:
    """Rounds documents that all have the fraction `part`, large ones first.

    Each is paired with all documents after it, taken as one: mass moves between the two until
    one side is whole. The rest keeps a common fraction, so chances stay what they were, and
    the document that is left open is the last one unless the rest can't make up for a larger."""
    out = np.zeros(len(sizes))
    rest = sizes[::-1].cumsum()[::-1] - sizes
    for at, (size, others) in enumerate(zip(sizes.tolist(), rest.tolist())):
        if part <= EPSILON or part >= 1 - EPSILON:
            out[at:] = round(part)
            break
        if not others:
            out[at] = part
            break
        up, down = min((1 - part) * size, part * others), min(part * size, (1 - part) * others)
        moved = up if draws[at] * (up + down) < down else -down
        own, part = part + moved / size, part - moved / others
        out[at] = own if EPSILON < own < 1 - EPSILON else round(own)
        if EPSILON < own < 1 - EPSILON:
            out[at + 1:] = round(part)
            break
    return out


def _round_block(block: pa.Table) -> pa.Table:
    sizes, parts, draws = (block[c].to_numpy().astype(float) for c in ("size", "part", "draw"))
    order = np.lexsort((draws, -sizes))
    order = order[(parts[order] > EPSILON) & (parts[order] < 1 - EPSILON)]
    if len(order) and np.ptp(parts[order]) < EPSILON:
        parts[order] = settle(sizes[order], parts[order[0]], draws[order])
    else:
        parts[order] = pivotal(sizes[order], parts[order], draws[order])
    return block.set_column(block.column_names.index("part"), "part", pa.array(parts))


def mixed_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0,
                 block_rows: int = 4096, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per document: the id, its `source`, `size` in words, `source_size`,
    the source's `target`, `copies`, and `taken`, the words the mix takes from it. Each
    source's taken words differ from its target by less than one document. Draws come from a hash of the seed,
    id and size, so reruns agree. A missing text has size 0; documents of size 0 are left
    out. Documents without a source form a source of their own. `docs` may hold repeated
    ids; each row is rounded by itself.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), word_count(docs[text]).alias("size"))
    rows = settled(rows)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes.drop("n"), list(weights), share, limit)
    plan = written(targets.join(sizes.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
                   .select("s", "source_size", "target", F.ceil(F.col("n") / block_rows).alias("blocks")), "mix-targets")
    each = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    hashed = F.xxhash64(F.lit(seed), "id", "size")
    held = (rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn("each", each)
            .select("id", "source", "size", "source_size", "target", F.floor("each").alias("whole"),
                    (F.col("each") - F.floor("each")).alias("part"),
                    (F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))).alias("draw"),
                    F.pmod(F.xxhash64(F.lit(seed + 1), "id", "size"), "blocks").alias("block"), "blocks"))
    schema, done, fan = held.schema, None, 256
    most = plan.agg(F.max("blocks")).first()[0] or 0
    while True:
        rounded = settled(held.groupBy("source", "block").applyInArrow(_round_block, schema))
        is_open = (F.col("part") > EPSILON) & (F.col("part") < 1 - EPSILON)
        if most <= 1:
            # One fraction is left in a source: it is drawn by itself.
            last = rounded.withColumn("part", F.when(is_open, (F.col("draw") < F.col("part")).cast("double")).otherwise(F.col("part")))
            done = last if done is None else done.unionByName(last)
            break
        closed = rounded.where(~is_open)
        done = closed if done is None else done.unionByName(closed)
        held = rounded.where(is_open).withColumn("block", F.floor(F.col("block") / fan))
        most = -(-most // fan)
    copies = (F.col("whole") + F.round("part")).cast("long")
    return done.select(F.col("id").alias(doc_id), "source", "size", "source_size", "target", copies.alias("copies"),
                       (copies * F.col("size")).alias("taken"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The mix itself: each document as often as `mixed_copies` says, with all its columns.
    Rows that share an id are all taken as often as the one taken most."""
    copies = mixed_copies(docs, doc_id, text, source, **how).where("copies > 0").groupBy(
        F.col(doc_id).alias("id")).agg(F.max("copies").cast("int").alias("copies"))
    return (docs.select(F.struct("*").alias("row")).join(copies, F.col("row")[doc_id].eqNullSafe(F.col("id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*"))
