"""Connected components of a bipartite provider/account graph.

Providers are linked through shared accounts (owner or worker). Every provider carries a
label, initially its own id, and each round

1. gives every account the least label of its providers and every provider the least
   label of its accounts (label propagation over the shared accounts), then
2. replaces each label by the label of the provider it names (pointer jumping), which
   halves the length of label chains, so long chains of linked providers collapse in a
   logarithmic number of rounds.

Labels only decrease and are always ids of providers in the same component, so the loop
ends with every provider labelled by the least id of its component. Each round is a few
equi-joins and aggregations; lineage is cut each round with a reliable checkpoint in the
cluster's shared checkpoint folder, so a lost executor never forces a replay of earlier
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.sinks import ensure_checkpoint_dir


def components(nodes: DataFrame, edges: DataFrame, node: str = "node",
               account: str = "account") -> DataFrame:
    """``nodes``: one column ``node``; ``edges``: (``node``, ``account``) pairs.

    Returns (node, component) where component is the least node id reachable through
    shared accounts (binary string order). Labels only fall, so the loop ends by itself."""
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.select(node, account).distinct().checkpoint()
    labels = nodes.select(F.col(node), F.col(node).alias("label")).distinct().checkpoint()
    while True:
        account_label = (links.join(labels, node)
                         .groupBy(account).agg(F.min("label").alias("alabel")))
        offered = (links.join(account_label, account)
                   .groupBy(node).agg(F.min("alabel").alias("offer")))
        propagated = labels.join(offered, node, "left").select(
            node, F.least("label", F.coalesce("offer", "label")).alias("label"))
        jumps = propagated.select(F.col(node).alias("_target"), F.col("label").alias("_jump"))
        updated = (propagated.join(jumps, propagated["label"] == jumps["_target"], "left")
                   .select(node, F.least("label", F.coalesce("_jump", "label")).alias("label"))
                   .checkpoint())
        changed = (updated.join(labels.withColumnRenamed("label", "old"), node)
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
