"""Connected components of an undirected graph held as an edge DataFrame.

Labels start at each node's own id and move to the smallest label among neighbours
(one join and aggregate over the edges), followed by a pointer jump (a node takes its
label's label), until no label changes. Each round is written to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one round only.
Grouping edges are built as stars around each group's smallest member, never as all
pairs within a group, so a group holding a third of all nodes adds one edge per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.workspace import stored


def star_edges(nodes: DataFrame, node: str, group: list) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest node."""
    keyed = nodes.select(F.col(node).alias("src"), *[c.alias(f"_g{i}") for i, c in enumerate(group)])
    gcols = [f"_g{i}" for i in range(len(group))]
    keyed = keyed.filter(" AND ".join(f"{g} IS NOT NULL" for g in gcols))
    reps = keyed.groupBy(*gcols).agg(F.min("src").alias("dst"))
    return keyed.join(reps, gcols).select("src", "dst").filter(F.col("src") != F.col("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node id (column ``id``): ``component`` = the smallest node id in its component."""
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = stored(und.distinct(), "edges")
    labels = stored(nodes.select(F.col("id"), F.col("id").alias("component")), "components")
    while True:
        # Smallest label among a node's neighbours (partial aggregate before the shuffle).
        offered = und.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("component").alias("_offer")
        )
        step = labels.join(offered, "id", "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("_offer"), F.col("component"))).alias("component")
        )
        # Pointer jump: take the label of one's label.
        jumped = step.alias("a").join(
            step.select(F.col("id").alias("_l"), F.col("component").alias("_ll")), F.col("a.component") == F.col("_l"), "left"
        ).select("id", F.least(F.col("component"), F.coalesce(F.col("_ll"), F.col("component"))).alias("component"))
        jumped = stored(jumped, "components")
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "id")
            .filter(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels
