"""Connected components of records linked through shared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    `nodes` holds one row per node (column `node`); `edges` links nodes to shared keys
    (columns `node`, `key`), so two nodes are connected when they share a key, and
    connections chain. Each round is two aggregations over the node-key edges: every
    key takes the smallest label of its nodes, then every node the smallest label of
    its keys, and then the label of the node its label names (pointer jumping), so a
    label crosses a long chain in far fewer rounds than the chain has links. Each round's
    labels are checkpointed to the shared checkpoint folder, which keeps the lineage
    short and lets a lost executor recompute from the last round only.

    The min-aggregations are computed partially on each partition, so a key shared by
    a large share of all nodes costs one row per partition in the shuffle. Returns
    (`node`, `component`).
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(F.col("k").isNotNull()) \
        .dropDuplicates()
    # A key of one node links nothing, and a node without a shared key is its own component.
    shared = links.groupBy("k").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1").select("k")
    links = links.join(shared, "k").checkpoint()
    everyone = nodes.select(F.col(node).alias("n")).dropDuplicates()
    labels = links.select("n").dropDuplicates().select("n", F.col("n").alias("c")).checkpoint()
    while True:
        key_label = links.join(labels, "n").groupBy("k").agg(F.min("c").alias("kc"))
        node_label = links.join(key_label, "k").groupBy("n").agg(F.min("kc").alias("nc"))
        spread = labels.join(node_label, "n", "left").select(
            "n", "c", F.least("c", F.coalesce("nc", "c")).alias("s"))
        # Pointer jumping: a node also takes the label of the node it now points to, so
        # on long chains a label travels much further than one hop per round.
        target = spread.select(F.col("n").alias("t"), F.col("s").alias("ts"))
        updated = (spread.join(target, spread["s"] == target["t"], "left")
                   .select("n", F.least("s", F.coalesce("ts", "s")).alias("next"), "c")
                   .select("n", F.col("next").alias("c"), (F.col("next") < F.col("c")).alias("moved"))
                   .checkpoint())
        moved = updated.where("moved").limit(1).count()
        labels = updated.select("n", "c")
        if moved == 0:
            return everyone.join(labels, "n", "left").select(F.col("n").alias(node), F.coalesce("c", "n").alias("component"))
