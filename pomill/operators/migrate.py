"""Loading the flat staging extract into the six typed, keyed model tables.

Four stages run in order: suppliers, orders, order lines, invoices. Each stage
builds its table as one logical plan (cleansing expressions, lookups written
as joins to pre-aggregated parents, and dense ids), then checks every rule of
that stage. The first stage that breaks a rule raises :class:`MigrationError`
naming it, before anything is written. Lookups that would match two parent
rows are found by counting parents per key rather than by letting a join fan
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.operators import audit as A
from pomill.operators.keys import assign_ids
from pomill.schema import (
    INVOICE_STATUS_CODES,
    MONEY,
    MONEY_COLUMNS,
    ORDER_STATUS_CODES,
    REF_WIDTH,
    STAGING_COLUMNS,
    TEXT_WIDTHS,
)
from pomill.sources.model import conform, invoice_status, order_status, read_model, write_model
from pomill.sources.staging import read_staging
from pomill.session import fresh_dir, settled

SUPPLIER_COLUMNS = ("supplier_name", "supp_contact_name", "supp_address", "supp_contact_1", "supp_contact_2", "supp_email")
STAGES = ("suppliers", "orders", "lines", "invoices")


class MigrationError(RuntimeError):
    """A stage of the load broke a rule; nothing was written. ``extract`` names the one concerned, where there are several."""

    def __init__(self, stage: str, findings: list, extract: str | None = None):
        self.stage = stage
        self.findings = findings
        self.extract = extract
        detail = "; ".join(f"{r['rule']} on {r['table_name']}.{r['column_name']}: {r['n_rows']} rows (e.g. {r['example']!r})" for r in findings)
        super().__init__(f"migration{f' of {extract}' if extract else ''} failed at stage {stage}: {detail}")


def clean_staging(stg: DataFrame) -> DataFrame:
    """The extract with empty strings as NULL, as every load reads it."""
    return C.blank_to_null_df(stg, STAGING_COLUMNS)


def fail_if_any(stage: str, findings: DataFrame, extract: str | None = None) -> None:
    summary = A.summarize(findings)
    if summary:
        raise MigrationError(stage, summary, extract)


def _finding(df: DataFrame, table: str, rule: str, column: str, value) -> DataFrame:
    return (
        df.groupBy(value.cast("string").alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "value", "n_rows")
    )


# ---------------------------------------------------------------- suppliers


def supplier_records(stg: DataFrame) -> DataFrame:
    """Per extract row: ``order_ref`` and the six supplier columns with repaired, split contacts."""
    clean = clean_staging(stg)
    return C.split_contacts_df(clean).select("order_ref", *SUPPLIER_COLUMNS)


def distinct_suppliers(stg: DataFrame) -> DataFrame:
    """One row per distinct supplier record; NULLs compare equal."""
    return supplier_records(stg).select(*SUPPLIER_COLUMNS).distinct()


def build_suppliers(stg: DataFrame) -> DataFrame:
    """Supplier table: distinct records numbered 1..n by their six columns, NULLs last."""
    return assign_ids(distinct_suppliers(stg), "supplier_id", SUPPLIER_COLUMNS)


def supplier_findings(records: DataFrame) -> DataFrame:
    """NULL names, emails shared by two records, and over-wide values among distinct supplier records."""
    return A.union_all(
        [
            A.audit_not_null(records, "suppliers", ["supplier_name"]),
            A.audit_unique(records, "suppliers", ["supp_email"]),
            A.audit_bounds(records, "suppliers", TEXT_WIDTHS["suppliers"]),
        ]
    )


# ---------------------------------------------------------------- orders


def kept_headers(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Header rows with a known status, cleaned; ``status_id`` added."""
    headers = clean_staging(stg).where(F.char_length("order_ref") == ref_width)
    return headers.withColumn("status_id", C.code_lookup("order_status", ORDER_STATUS_CODES)).where(F.col("status_id").isNotNull())


def supplier_names(suppliers: DataFrame) -> DataFrame:
    """Per supplier name: how many supplier rows hold it and the id when it is unique."""
    return suppliers.groupBy("supplier_name").agg(
        F.count("*").alias("_pm_n_suppliers"), F.min("supplier_id").alias("_pm_supplier_id")
    )


def staged_orders(stg: DataFrame, suppliers: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Kept headers with parsed values and supplier counts, before rule checks and ids."""
    h = kept_headers(stg, ref_width).join(supplier_names(suppliers), "supplier_name", "left")
    return h.select(
        "order_ref",
        "order_description",
        C.parse_amount("order_total_amount").alias("order_total_amount"),
        F.when(F.col("_pm_n_suppliers") == 1, F.col("_pm_supplier_id")).alias("supplier_id"),
        C.parse_date("order_date").alias("order_date"),
        "status_id",
        "supplier_name",
        F.coalesce(F.col("_pm_n_suppliers"), F.lit(0)).alias("_pm_n_suppliers"),
    )


def order_findings(staged: DataFrame) -> DataFrame:
    return A.union_all(
        [
            A.audit_not_null(staged, "purchase_orders", ["order_total_amount", "order_date", "supplier_id"]),
            A.audit_bounds(staged, "purchase_orders", TEXT_WIDTHS["purchase_orders"], ["order_total_amount"]),
            _finding(staged.where(F.col("_pm_n_suppliers") > 1), "suppliers", "ambiguous_lookup", "supplier_name", F.col("supplier_name")),
        ]
    )


def _narrow(col: str) -> F.Column:
    return F.col(col).cast(MONEY).alias(col)


def number_orders(staged: DataFrame) -> DataFrame:
    cols = ["order_ref", "order_description", "order_total_amount", "supplier_id", "order_date", "status_id"]
    typed = staged.select("order_ref", "order_description", _narrow("order_total_amount"), "supplier_id", "order_date", "status_id")
    return conform(assign_ids(typed, "order_id", cols), "purchase_orders")


def build_orders(stg: DataFrame, suppliers: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    return number_orders(staged_orders(stg, suppliers, ref_width))


# ---------------------------------------------------------------- order lines


def order_refs(orders: DataFrame) -> DataFrame:
    """Per order reference: how many orders hold it and the id when it is unique."""
    return orders.groupBy(F.col("order_ref").alias("_pm_parent_ref")).agg(
        F.count("*").alias("_pm_n_parents"), F.min("order_id").alias("_pm_order_id")
    )


def staged_lines(stg: DataFrame, orders: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    # Read before the join, as numbers and codes move in less space than their texts.
    lines = clean_staging(stg).where(F.char_length("order_ref") > ref_width).select(
        "order_description",
        C.parse_amount("order_line_amount").alias("order_line_amount"),
        C.code_lookup("order_status", ORDER_STATUS_CODES).alias("status_id"),
        F.col("order_ref").alias("order_line_ref"),
    )
    joined = lines.join(order_refs(orders), F.substring("order_line_ref", 1, ref_width) == F.col("_pm_parent_ref"), "left")
    return joined.select(
        F.when(F.col("_pm_n_parents") == 1, F.col("_pm_order_id")).alias("order_id"),
        "order_description",
        "order_line_amount",
        "status_id",
        "order_line_ref",
        F.coalesce(F.col("_pm_n_parents"), F.lit(0)).alias("_pm_n_parents"),
    )


def line_findings(staged: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    ambiguous = staged.where(F.col("_pm_n_parents") > 1)
    return A.union_all(
        [
            A.audit_not_null(staged.where(F.col("_pm_n_parents") <= 1), "order_lines", ["order_id"]),
            A.audit_not_null(staged, "order_lines", ["status_id", "order_line_amount"]),
            A.audit_bounds(staged, "order_lines", TEXT_WIDTHS["order_lines"], ["order_line_amount"]),
            _finding(ambiguous, "purchase_orders", "ambiguous_lookup", "order_ref", F.substring("order_line_ref", 1, ref_width)),
        ]
    )


def number_lines(staged: DataFrame) -> DataFrame:
    cols = ["order_line_ref", "order_id", "order_description", "order_line_amount", "status_id"]
    typed = staged.select("order_id", "order_description", _narrow("order_line_amount"), "status_id", "order_line_ref")
    return conform(assign_ids(typed, "order_line_id", cols), "order_lines")


def build_order_lines(stg: DataFrame, orders: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    return number_lines(staged_lines(stg, orders, ref_width))


# ---------------------------------------------------------------- invoices


def last_line_ids(lines: DataFrame) -> DataFrame:
    """Per line reference, the highest line id: where that reference's invoices attach."""
    return lines.groupBy(F.col("order_line_ref").alias("_pm_line_ref")).agg(F.max("order_line_id").alias("order_line_id"))


def staged_invoices(stg: DataFrame, lines: DataFrame) -> DataFrame:
    """One invoice per extract row with its line id (NULL when it finds no line), before the purge."""
    rows = clean_staging(stg).select(
        "order_ref",
        "invoice_reference",
        C.parse_date("invoice_date").alias("invoice_date"),
        C.code_lookup("invoice_status", INVOICE_STATUS_CODES).alias("status_id"),
        "invoice_hold_reason",
        C.parse_amount("invoice_amount").alias("invoice_amount"),
        "invoice_description",
        C.date_invalid("invoice_date").alias("_pm_bad_date"),
        F.when(C.date_invalid("invoice_date"), F.col("invoice_date")).alias("_pm_date_text"),
    )
    return rows.join(last_line_ids(lines), F.col("order_ref") == F.col("_pm_line_ref"), "left").drop("_pm_line_ref")


def invoice_findings(staged: DataFrame) -> DataFrame:
    """Rules checked on every invoice row, kept or purged."""
    return A.union_all(
        [
            _finding(staged.where("_pm_bad_date"), "invoices", "bad_date", "invoice_date", F.col("_pm_date_text")),
            A.audit_bounds(staged, "invoices", TEXT_WIDTHS["invoices"], ["invoice_amount"]),
        ]
    )


def purge_orphans(df: DataFrame, key: str = "order_line_id") -> DataFrame:
    """Drop invoices that found no order line."""
    return df.where(F.col(key).isNotNull())


def number_invoices(staged: DataFrame) -> DataFrame:
    cols = ["order_line_id", "invoice_reference", "invoice_date", "status_id", "invoice_hold_reason", "invoice_amount", "invoice_description"]
    kept = purge_orphans(staged).select(
        "invoice_reference", "invoice_date", "status_id", "invoice_hold_reason", _narrow("invoice_amount"), "invoice_description", "order_line_id"
    )
    return conform(assign_ids(kept, "invoice_id", cols), "invoices")


def build_invoices(stg: DataFrame, lines: DataFrame) -> DataFrame:
    return number_invoices(staged_invoices(stg, lines))


# ---------------------------------------------------------------- whole load


def migrate(stg: DataFrame, ref_width: int = REF_WIDTH, check: bool = True) -> dict[str, DataFrame]:
    """Run the four stages in order and return the six model tables.

    With ``check`` (the default) each stage's rules are verified before the
    next stage starts, and the first failing stage raises
    :class:`MigrationError`.
    """
    spark = stg.sparkSession
    # Each stage's cleansed, joined rows are stored once, then checked and numbered from there.
    records = settled(distinct_suppliers(stg))
    if check:
        fail_if_any("suppliers", supplier_findings(records))
    suppliers = assign_ids(records, "supplier_id", SUPPLIER_COLUMNS)

    so = settled(staged_orders(stg, suppliers, ref_width))
    if check:
        fail_if_any("orders", order_findings(so))
    orders = number_orders(so)

    sl = settled(staged_lines(stg, orders, ref_width))
    if check:
        fail_if_any("lines", line_findings(sl, ref_width))
    lines = number_lines(sl)

    si = settled(staged_invoices(stg, lines))
    if check:
        fail_if_any("invoices", invoice_findings(si))
    invoices = number_invoices(si)

    return {
        "order_status": order_status(spark),
        "invoice_status": invoice_status(spark),
        "suppliers": conform(suppliers, "suppliers"),
        "purchase_orders": orders,
        "order_lines": lines,
        "invoices": invoices,
    }


def load_report(model: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count and the sum of its money column (NULL for tables without one)."""
    frames = []
    for t in ("order_status", "invoice_status", "suppliers", "purchase_orders", "order_lines", "invoices"):
        money = MONEY_COLUMNS.get(t)
        total = F.sum(money).cast("decimal(38,2)") if money else F.lit(None).cast("decimal(38,2)")
        frames.append(model[t].agg(F.count("*").alias("n_rows"), total.alias("amount_total")).select(F.lit(t).alias("table_name"), "n_rows", "amount_total"))
    return A.union_all(frames)


def migrate_all(spark: SparkSession, source: str, out_dir: str | None = None, ref_width: int = REF_WIDTH) -> DataFrame:
    """Load the extract at ``source`` into a fresh folder, all or nothing, and report what was written.

    Every stage is checked before any write; the six tables are then written
    to a new folder whose completion marker comes last. A rerun writes a new
    folder with identical tables, never appending to an earlier one.
    """
    model = migrate(read_staging(spark, source), ref_width)
    path = out_dir or fresh_dir(spark, "migrate_all")
    write_model(model, path)
    return load_report(read_model(spark, path))
