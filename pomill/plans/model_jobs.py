"""Jobs over a stored model snapshot, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``po_suppliers``, ``purchase_orders``, ``order_lines`` and
``invoices`` as Parquet; the two status code lists are fixed. Reports,
analytics and audits all read the snapshot through :func:`snapshot`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomill.operators import analytics as X
from pomill.operators import audit as A
from pomill.operators import clusters as K
from pomill.operators import merging as G
from pomill.operators import relink as L
from pomill.operators import reports as R
from pomill.session import fresh_dir
from pomill.sources.model import SNAPSHOT_NAMES, read_model, read_snapshot, roundtrip, write_model
from pomill.sources.views import view_counts


def snapshot(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_snapshot(spark, base)


# ---------------------------------------------------------------- reports


def invoice_details(spark: SparkSession, base: str) -> DataFrame:
    return R.invoice_details(snapshot(spark, base))


def order_invoice_rollup(spark: SparkSession, base: str) -> DataFrame:
    return R.order_invoice_rollup(snapshot(spark, base))


def invoice_actions(spark: SparkSession, base: str) -> DataFrame:
    return R.invoice_actions(snapshot(spark, base))


def order_details(spark: SparkSession, base: str, invoice_prefix: int = R.INVOICE_PREFIX) -> DataFrame:
    return R.order_details(snapshot(spark, base), invoice_prefix)


def order_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.order_summary(snapshot(spark, base))


def second_highest_order(spark: SparkSession, base: str) -> DataFrame:
    return R.nth_highest_order(snapshot(spark, base), 2, "amount")


def second_highest_order_text(spark: SparkSession, base: str) -> DataFrame:
    return R.nth_highest_order(snapshot(spark, base), 2, "text")


def supplier_order_summary(spark: SparkSession, base: str, start: str = R.PERIOD_START, end: str = R.PERIOD_END) -> DataFrame:
    return R.supplier_order_summary(snapshot(spark, base), start, end)


def sql_views(spark: SparkSession, base: str) -> DataFrame:
    return view_counts(snapshot(spark, base))


# ---------------------------------------------------------------- analytics


def action_counts(spark: SparkSession, base: str) -> DataFrame:
    return X.action_counts(snapshot(spark, base))


def supplier_action_counts(spark: SparkSession, base: str) -> DataFrame:
    return X.supplier_action_counts(snapshot(spark, base))


def monthly_order_totals(spark: SparkSession, base: str) -> DataFrame:
    return X.monthly_order_totals(snapshot(spark, base))


def supplier_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return X.supplier_monthly_totals(snapshot(spark, base))


def top_suppliers_by_total(spark: SparkSession, base: str) -> DataFrame:
    return X.top_suppliers_by_total(snapshot(spark, base))


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return X.order_reconciliation(snapshot(spark, base))


def nth_highest_order_per_supplier(spark: SparkSession, base: str) -> DataFrame:
    return X.nth_highest_order_per_supplier(snapshot(spark, base))


def rank_orders_by_total(spark: SparkSession, base: str) -> DataFrame:
    return X.rank_orders_by_total(snapshot(spark, base))


def follow_up_worklist(spark: SparkSession, base: str) -> DataFrame:
    return X.follow_up_worklist(snapshot(spark, base))


def invoices_before_order_date(spark: SparkSession, base: str) -> DataFrame:
    return X.invoices_before_order_date(snapshot(spark, base))


def repeated_line_refs(spark: SparkSession, base: str) -> DataFrame:
    return X.repeated_line_refs(snapshot(spark, base))


def order_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return X.order_total_quantiles(snapshot(spark, base))


def money_text(spark: SparkSession, base: str) -> DataFrame:
    return X.money_text_values(snapshot(spark, base))


def month_labels(spark: SparkSession, base: str) -> DataFrame:
    return X.month_labels(snapshot(spark, base))


def order_numbers(spark: SparkSession, base: str) -> DataFrame:
    return X.order_numbers(snapshot(spark, base))


def title_case_names(spark: SparkSession, base: str) -> DataFrame:
    return X.title_case_names(snapshot(spark, base))


def format_phones(spark: SparkSession, base: str) -> DataFrame:
    return X.format_phones(snapshot(spark, base))


def supplier_directory(spark: SparkSession, base: str) -> DataFrame:
    return X.supplier_directory(snapshot(spark, base))


def supplier_clusters(spark: SparkSession, base: str) -> DataFrame:
    return K.supplier_clusters(snapshot(spark, base)["suppliers"])


# ---------------------------------------------------------------- integrity


def audit_unique(spark: SparkSession, base: str) -> DataFrame:
    return A.model_unique(snapshot(spark, base), SNAPSHOT_NAMES)


def audit_not_null(spark: SparkSession, base: str) -> DataFrame:
    return A.model_not_null(snapshot(spark, base), SNAPSHOT_NAMES)


def audit_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return A.model_foreign_keys(snapshot(spark, base), SNAPSHOT_NAMES)


def audit_bounds(spark: SparkSession, base: str) -> DataFrame:
    return A.model_bounds(snapshot(spark, base), SNAPSHOT_NAMES)


def audit_model(spark: SparkSession, base: str) -> DataFrame:
    return A.audit_model(snapshot(spark, base), SNAPSHOT_NAMES)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the four snapshot tables with declared types to a fresh folder and compare what reads back."""
    return roundtrip(snapshot(spark, base), fresh_dir(spark, "model_roundtrip"), SNAPSHOT_NAMES)


def line_invoice_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return X.line_invoice_mismatches(snapshot(spark, base))


def supplier_invoice_status(spark: SparkSession, base: str) -> DataFrame:
    return X.supplier_invoice_status(snapshot(spark, base))


def invoice_lead_times(spark: SparkSession, base: str) -> DataFrame:
    return X.invoice_lead_times(snapshot(spark, base))


def double_billed_invoices(spark: SparkSession, base: str) -> DataFrame:
    return X.double_billed_invoices(snapshot(spark, base))


def payables_aging(spark: SparkSession, base: str) -> DataFrame:
    return X.payables_aging(snapshot(spark, base))


def uninvoiced_by_month(spark: SparkSession, base: str) -> DataFrame:
    return X.uninvoiced_by_month(snapshot(spark, base))


# ---------------------------------------------------------------- corrected tables


def merge_duplicate_suppliers(spark: SparkSession, base: str) -> DataFrame:
    """Merge supplier records that are the same supplier; write the merged table and the orders moved to it."""
    path = fresh_dir(spark, "merge_duplicate_suppliers")
    m = snapshot(spark, base)
    G.kept_ids(m["suppliers"]).write.parquet(f"{path}/kept_ids")
    kept = spark.read.parquet(f"{path}/kept_ids")
    G.merged_suppliers(m["suppliers"], kept).write.parquet(f"{path}/merged")
    merged = spark.read.parquet(f"{path}/merged")
    write_model({"suppliers": merged, "purchase_orders": G.repointed_orders(m["purchase_orders"], kept)}, f"{path}/model")
    return G.with_order_totals(merged, read_model(spark, f"{path}/model")["purchase_orders"])


def relink_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Give order lines that share a reference an invoice each; write the invoices table with its new lines."""
    path = fresh_dir(spark, "relink_invoices")
    m = snapshot(spark, base)
    L.relink_invoices(m["order_lines"], m["invoices"]).write.parquet(f"{path}/moves")
    moves = spark.read.parquet(f"{path}/moves")
    write_model({"invoices": L.relinked(m["invoices"], moves)}, f"{path}/model")
    return moves
