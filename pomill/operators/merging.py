"""Merging supplier records that are the same supplier, and moving their orders to the record that stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators.clusters import supplier_clusters
from pomill.operators.migrate import SUPPLIER_COLUMNS

ORDER_SUM = "decimal(20,2)"


def kept_ids(suppliers: DataFrame) -> DataFrame:
    """``supplier_id, kept_id``: the smallest id among the records that are the same supplier."""
    return supplier_clusters(suppliers).select("supplier_id", F.col("cluster_id").alias("kept_id"))


def merged_suppliers(suppliers: DataFrame, kept: DataFrame) -> DataFrame:
    """One record per supplier, with ``n_records``.

    Each column comes, on its own, from the record with the smallest id that
    has a value there. Aggregates of that kind are combined before the shuffle,
    so a supplier with very many records needs no task of its own.
    """
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("supplier_id", c)))[c].alias(c) for c in SUPPLIER_COLUMNS]
    merged = suppliers.join(kept, "supplier_id").groupBy("kept_id").agg(*first, F.count("*").alias("n_records"))
    return merged.withColumnRenamed("kept_id", "supplier_id")


def repointed_orders(orders: DataFrame, kept: DataFrame) -> DataFrame:
    """The orders with each merged supplier's id replaced by the one that stays; absent suppliers keep theirs."""
    moved = orders.join(kept, "supplier_id", "left").withColumn("supplier_id", F.coalesce("kept_id", "supplier_id"))
    return moved.select(*orders.columns)


def with_order_totals(merged: DataFrame, orders: DataFrame) -> DataFrame:
    """Merged suppliers with the number and total of their orders."""
    totals = orders.groupBy("supplier_id").agg(F.count("*").alias("n_orders"), F.sum("order_total_amount").alias("_pm_total"))
    return merged.join(totals, "supplier_id", "left").select(
        "supplier_id",
        *SUPPLIER_COLUMNS,
        "n_records",
        F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce("_pm_total", F.lit(0)).cast(ORDER_SUM).alias("order_total_amount"),
    )
