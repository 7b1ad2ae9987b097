"""Keeping the order report up to date after a later extract, without building it anew.

The report is stored by order month. An update computes the report of the
affected orders only and writes a new version of the months they fall in; the
other months are neither read nor written. A list of versions, entered last,
says which version of a month counts, so readers never see half an update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.operators.reports import Model, keyed_order_details, order_invoices, restrict_to_references
from pomill.schema import INVOICE_PREFIX

MONTH, VERSION = "month", "version"
_NO_DATE = "undated"


def _with_month(report: DataFrame) -> DataFrame:
    return report.withColumn(MONTH, F.coalesce(F.date_format("order_date_date", "yyyy-MM"), F.lit(_NO_DATE)))


def _enter(rows: DataFrame, months: DataFrame, path: str, number: int) -> None:
    """Write the rows as version ``number`` of their months, then enter it; ``months`` may hold months left empty."""
    version = f"{number:08d}-{uuid.uuid4().hex}"
    rows.repartition(MONTH).write.partitionBy(MONTH).parquet(f"{path}/rows/{VERSION}={version}")
    months.select(MONTH, F.lit(version).alias(VERSION)).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def write_report(report: DataFrame, path: str) -> None:
    """Store a report (rows of :func:`keyed_order_details`) under ``path``, a new folder."""
    rows = _with_month(report)
    _enter(rows, rows.select(MONTH).distinct(), path, 0)


def read_report(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The stored report as it stands, or only some of its months."""
    rows = spark.read.option("basePath", f"{path}/rows").parquet(f"{path}/rows/{VERSION}=*")
    versions = spark.read.parquet(f"{path}/versions").groupBy(MONTH).agg(F.max(VERSION).alias(VERSION))
    if months is not None:
        rows, versions = rows.where(F.col(MONTH).isin(months)), versions.where(F.col(MONTH).isin(months))
    # One row for each calendar month.
    return rows.join(F.broadcast(versions), [MONTH, VERSION]).drop(VERSION, MONTH)


def affected_orders(before: Model, after: Model) -> DataFrame:
    """``order_id, order_ref`` of orders that are new or whose own invoices are; ids of the later load continue the earlier ones."""
    top = lambda table, key: before[table].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new_invoices = after["invoices"].where(F.col("invoice_id") > top("invoices", "invoice_id"))
    billed = order_invoices({**after, "invoices": new_invoices}).select("order_id").distinct()
    orders = after["purchase_orders"].select("order_id", "order_ref")
    return orders.where(F.col("order_id") > top("purchase_orders", "order_id")).union(orders.join(billed, "order_id", "left_semi")).distinct()


def changed_rows(report_before: DataFrame, before: Model, after: Model, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    """Later report rows that are new or differ from ``report_before``, with ``was``: the earlier row, NULL for new orders.

    Orders share their invoice totals by reference, so every order with an
    affected reference is reported again and compared in all columns.
    """
    later = keyed_order_details(restrict_to_references(after, affected_orders(before, after)), prefix_len)
    columns = later.columns
    earlier = report_before.select(F.col("order_id").alias("_pm_id"), F.struct(*columns).alias("was"))
    joined = later.join(earlier, F.col("order_id") == F.col("_pm_id"), "left").drop("_pm_id")
    return joined.where(~F.struct(*columns).eqNullSafe(F.col("was")))


def update_report(spark: SparkSession, path: str, changed: DataFrame) -> None:
    """Replace or add the ``changed`` rows in the stored report, touching only the months they are in."""
    rows = _with_month(changed.drop("was"))
    months = [r[0] for r in rows.select(MONTH).distinct().collect()]  # one for each calendar month
    if not months:
        return
    stay = _with_month(read_report(spark, path, months)).join(rows.select("order_id"), "order_id", "left_anti")
    number = int(spark.read.parquet(f"{path}/versions").agg(F.max(VERSION)).first()[0].split("-")[0]) + 1
    _enter(stay.unionByName(rows), rows.select(MONTH).distinct(), path, number)


def change_list(changed: DataFrame) -> DataFrame:
    """One row per changed or new order: what its invoice total and follow-up action were and are."""
    return changed.select(
        "order_id",
        "order_ref",
        F.when(F.col("was").isNull(), "new").otherwise("changed").alias("change"),
        F.col("was.invoice_total").alias("invoice_amount_before"),
        F.col("invoice_total").alias("invoice_amount_after"),
        F.col("was.action").alias("action_before"),
        F.col("action").alias("action_after"),
    )
