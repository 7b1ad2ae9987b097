"""Streaming jobs over a folder of stored tables, each a function of ``(spark, base_dir)``.

The stored Parquet files are read as a file stream; checkpoints, running
aggregates and outputs go to a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomill.schema import REF_WIDTH
from pomill.session import fresh_dir, table_path
from pomill.sources.model import read_snapshot
from pomill.streaming import jobs as J


def stream_staging_validation(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine rows of both extracts, read as one stream of files, that break a row-level rule."""
    run = fresh_dir(spark, "stream_staging_validation")
    source = f"{base.rstrip('/')}/order_mgt{{,_late}}.parquet"
    return J.quarantine_stream(spark, source, f"{run}/quarantine", f"{run}/checkpoint")


def stream_invoice_actions(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_dir(spark, "stream_invoice_actions")
    m = read_snapshot(spark, base)
    return J.invoice_actions_stream(
        spark, table_path(base, "invoices"), m["order_lines"], m["purchase_orders"], f"{run}/counts", f"{run}/checkpoint"
    )


def stream_supplier_order_totals(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_dir(spark, "stream_supplier_order_totals")
    return J.supplier_totals_stream(spark, table_path(base, "purchase_orders"), f"{run}/totals", f"{run}/checkpoint")


def stream_migrate(spark: SparkSession, base: str) -> DataFrame:
    run = fresh_dir(spark, "stream_migrate")
    return J.migrate_stream(spark, table_path(base, "order_mgt"), f"{run}/landing", f"{run}/model", f"{run}/checkpoint")


def stream_migrate_partial(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Load the later extract file by file, although some of its lines never get their header."""
    run = fresh_dir(spark, "stream_migrate_partial")
    return J.partial_migrate_stream(spark, table_path(base, "order_mgt_late"), f"{run}/landing", f"{run}/tables", f"{run}/checkpoint", ref_width)
