"""Connected components by minimum-label propagation with pointer jumping.

Every label is the id of a node in the same component. Each round (1) sends
each node's label across its edges and keeps, per node, the smallest label
seen, then (2) replaces each label by its own label's label, which halves the
remaining path to the component minimum. Rounds continue until no label
changes, so the result is exact whatever the graph's shape, and the number of
rounds grows with the logarithm of the diameter rather than the diameter.
Labels are checkpointed to reliable storage each round so the plan stays
small. A hub node (a busy line) only feeds a partial aggregation of minima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Label every node with the smallest node id of its component.

    `nodes` has columns (id, label) with label == id; `edges` has (src, dst)
    and is treated as undirected. Returns (id, component)."""
    e = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    e = e.where(F.col("src") != F.col("dst")).distinct()
    if checkpoint:
        e = e.checkpoint()
    labels = nodes.select("id", F.col("label").alias("component"))
    while True:
        sent = e.join(labels, e["src"] == labels["id"]).select(F.col("dst").alias("id"), "component")
        hop = labels.unionByName(sent).groupBy("id").agg(F.min("component").alias("component"))
        parent = hop.select(F.col("id").alias("_p"), F.col("component").alias("_pc"))
        jumped = (hop.join(parent, hop["component"] == parent["_p"], "left")
                  .select("id", F.least(F.col("component"), F.coalesce(F.col("_pc"), F.col("component")))
                          .alias("component")))
        new = jumped.checkpoint() if checkpoint else jumped.cache()
        changed = (new.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.component") != F.col("o.component")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def line_vehicle_components(positions: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Lines linked, directly or through other lines, by sharing a vehicle on
    the same service date: (line_code, component, size), component being the
    smallest line code of the group.

    Each vehicle-day links every line it served to the smallest of those
    lines: a star per vehicle-day rather than all pairs, with the same
    components. Label propagation then runs on the line graph alone."""
    triples = (positions.where(F.col("line_code").isNotNull())
               .select("line_code", "vehicle_id", "service_date").distinct())
    if checkpoint:
        triples = triples.checkpoint()
    lines = triples.select("line_code").distinct()
    uses = triples.where(F.col("vehicle_id").isNotNull() & F.col("service_date").isNotNull())
    hub = uses.groupBy("vehicle_id", "service_date").agg(F.min("line_code").alias("hub"))
    edges = (uses.join(hub, ["vehicle_id", "service_date"])
             .select(F.col("line_code").alias("src"), F.col("hub").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    nodes = lines.select(F.col("line_code").alias("id"), F.col("line_code").alias("label"))
    comp = connected_components(nodes, edges, checkpoint)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes, "component")
            .select(F.col("id").alias("line_code"), "component", "size"))
