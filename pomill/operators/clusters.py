"""Grouping supplier records that are likely the same supplier.

Two records are linked when their normalised names, their emails (ignoring
case) or their first contact numbers are equal; clusters are the connected
groups of that relation. Each record is linked to the smallest one that shares
a key with it, which connects the same records as all pairs would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators.components import component_roots


def normalised_name(c: str = "supplier_name"):
    """Outer spaces trimmed, inner runs of spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(F.col(c)), " +", " "))


def link_keys(suppliers: DataFrame, id_col: str = "supplier_id") -> DataFrame:
    """``(id, kind, key)`` for each way a record can be linked to another."""
    kinds = [
        ("name", normalised_name()),
        ("email", F.lower(F.col("supp_email"))),
        ("contact", F.col("supp_contact_1")),
    ]
    frames = [
        suppliers.select(F.col(id_col).alias("node"), F.lit(kind).alias("kind"), key.alias("key")).where(F.col("key").isNotNull())
        for kind, key in kinds
    ]
    edges = frames[0]
    for f in frames[1:]:
        edges = edges.unionByName(f)
    return edges.distinct()


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node id reachable through shared keys."""
    keys = ["kind", "key"]
    first = edges.groupBy(*keys).agg(F.min("node").alias("first"))
    roots = component_roots(edges.join(first, keys), "node", "first")
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("label"))


def supplier_clusters(suppliers: DataFrame) -> DataFrame:
    """One row per supplier record: its cluster id (smallest id in the cluster) and cluster size."""
    labels = connected_labels(suppliers.select(F.col("supplier_id").alias("node")), link_keys(suppliers))
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("supplier_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
