"""Jobs over the staging extracts stored under a folder, each a function of ``(spark, base_dir)``.

``base_dir`` holds ``order_mgt.parquet`` (the extract),
``order_mgt_late.parquet`` (a later extract) and ``order_mgt_short.parquet``
(from a site with short order references). Every job returns a DataFrame;
jobs that load or quarantine rows write their tables to a fresh folder under
the shared work folder first and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.functions.sql import CLEANSING_QUERY, register_functions
from pomill.operators import changes as U
from pomill.operators import dependencies as P
from pomill.operators import disputes as O
from pomill.operators import history as H
from pomill.operators import incremental as I
from pomill.operators import migrate as M
from pomill.operators import names as N
from pomill.operators import reports as R
from pomill.operators import sites as J
from pomill.operators import staging as S
from pomill.operators.keys import assign_ids as number_rows
from pomill.schema import INVOICE_PREFIX, PERIOD_END, PERIOD_START, REF_WIDTH, SHORT_INVOICE_PREFIX, SHORT_REF_WIDTH, STAGING_COLUMNS
from pomill.session import fresh_dir, shared_dir, table_path
from pomill.sources.model import read_model, read_snapshot, write_model
from pomill.sources.staging import read_staging

EXTRACT = "order_mgt"
LATE_EXTRACT = "order_mgt_late"
SHORT_EXTRACT = "order_mgt_short"


def extract(spark: SparkSession, base: str) -> DataFrame:
    return read_staging(spark, table_path(base, EXTRACT))


def both_extracts(spark: SparkSession, base: str) -> DataFrame:
    return extract(spark, base).unionByName(read_staging(spark, table_path(base, LATE_EXTRACT)))


# ---------------------------------------------------------------- reading and cleansing


def staging_scan(spark: SparkSession, base: str) -> DataFrame:
    """The extract as stored: seventeen text columns, values untouched."""
    return extract(spark, base)


def blank_to_null(spark: SparkSession, base: str) -> DataFrame:
    """The extract with empty strings as NULL; whitespace stays."""
    return C.blank_to_null_df(extract(spark, base), STAGING_COLUMNS)


def _distinct_texts(df: DataFrame, cols: list[str], name: str, keep_empty: bool) -> DataFrame:
    frames = [df.select(F.col(c).alias(name)) for c in cols]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.where(F.col(name).isNotNull())
    if not keep_empty:
        out = out.where(F.col(name) != "")
    return out.distinct()


def repair_contacts(spark: SparkSession, base: str) -> DataFrame:
    texts = _distinct_texts(extract(spark, base), ["supp_contact_number"], "supp_contact_number", False)
    return texts.select("supp_contact_number", C.repair_contact("supp_contact_number").alias("repaired"))


def split_contacts(spark: SparkSession, base: str) -> DataFrame:
    texts = _distinct_texts(extract(spark, base), ["supp_contact_number"], "supp_contact_number", False)
    repaired = C.repair_contact("supp_contact_number")
    return texts.select(
        "supp_contact_number", C.contact_piece(repaired, 1).alias("supp_contact_1"), C.contact_piece(repaired, 2).alias("supp_contact_2")
    )


def parse_amounts(spark: SparkSession, base: str) -> DataFrame:
    cols = ["order_total_amount", "order_line_amount", "invoice_amount"]
    texts = _distinct_texts(extract(spark, base), cols, "amount_text", False)
    return texts.select("amount_text", C.parse_amount("amount_text").alias("amount"))


def parse_dates(spark: SparkSession, base: str) -> DataFrame:
    texts = _distinct_texts(extract(spark, base), ["order_date", "invoice_date"], "date_text", True)
    return texts.select("date_text", C.parse_date("date_text").alias("parsed"), C.date_invalid("date_text").alias("invalid"))


def validate_emails(spark: SparkSession, base: str) -> DataFrame:
    texts = _distinct_texts(extract(spark, base), ["supp_email"], "supp_email", True)
    return texts.select("supp_email", C.is_email("supp_email").alias("is_valid"))


def sql_cleansing(spark: SparkSession, base: str) -> DataFrame:
    """Register the cleansing SQL functions and apply them to the extract in one SQL query."""
    register_functions(spark)
    extract(spark, base).createOrReplaceTempView(EXTRACT)
    return spark.sql(CLEANSING_QUERY.format(view=EXTRACT))


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every extract row with a dense row number in ascending order of all seventeen columns."""
    return number_rows(extract(spark, base), "row_id", STAGING_COLUMNS)


# ---------------------------------------------------------------- profiles and checks


def staging_profile(spark: SparkSession, base: str) -> DataFrame:
    return S.staging_profile(extract(spark, base))


def approx_distinct_staging_values(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_values(extract(spark, base))


def duplicate_staging_rows(spark: SparkSession, base: str) -> DataFrame:
    return S.duplicate_rows(extract(spark, base))


def staging_row_kinds(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.staging_row_kinds(extract(spark, base), ref_width)


def load_control_totals(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.load_control_totals(extract(spark, base), ref_width)


def unknown_status_values(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.unknown_status_values(extract(spark, base), ref_width)


def dropped_headers(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.dropped_headers(extract(spark, base), ref_width)


def purge_orphan_invoices(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.purged_invoice_rows(extract(spark, base), ref_width)


def audit_lookups(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.audit_lookups(both_extracts(spark, base), ref_width)


def late_line_parents(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    return S.late_line_parents(extract(spark, base), read_staging(spark, table_path(base, LATE_EXTRACT)), ref_width)


def validate_staging(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Rows of both extracts that would make the strict load fail, written as a quarantine table."""
    path = fresh_dir(spark, "validate_staging")
    S.validate_rows(both_extracts(spark, base), ref_width).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- loads


def _stage(rows: DataFrame) -> DataFrame:
    """The rows of a load stage computed once, so that its checks do not repeat it and a lost task cannot reorder what gets ids."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def migrate_suppliers(spark: SparkSession, base: str) -> DataFrame:
    stg = extract(spark, base)
    records = _stage(M.distinct_suppliers(stg))
    M.fail_if_any("suppliers", M.supplier_findings(records))
    return M.assign_ids(records, "supplier_id", M.SUPPLIER_COLUMNS)


def migrate_orders(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    stg = extract(spark, base)
    suppliers = migrate_suppliers(spark, base)
    staged = _stage(M.staged_orders(stg, suppliers, ref_width))
    M.fail_if_any("orders", M.order_findings(staged))
    return M.number_orders(staged)


def migrate_order_lines(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    stg = extract(spark, base)
    staged = _stage(M.staged_lines(stg, migrate_orders(spark, base, ref_width), ref_width))
    M.fail_if_any("lines", M.line_findings(staged, ref_width))
    return M.number_lines(staged)


def migrate_invoices(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    stg = extract(spark, base)
    staged = _stage(M.staged_invoices(stg, migrate_order_lines(spark, base, ref_width)))
    M.fail_if_any("invoices", M.invoice_findings(staged))
    return M.number_invoices(staged)


def migrate_all(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """The whole load of the extract into a fresh folder; one row per written table."""
    return M.migrate_all(spark, table_path(base, EXTRACT), ref_width=ref_width)


def append_new_suppliers(spark: SparkSession, base: str) -> DataFrame:
    """Merge the extract's supplier records into the stored supplier table and write the merged table.

    Only names the table does not hold are added, numbered after its largest
    id; merging the same extract again into the written table adds nothing.
    """
    existing = read_snapshot(spark, base)["suppliers"]
    merged = I.append_suppliers(existing, extract(spark, base))
    path = fresh_dir(spark, "append_new_suppliers")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def migrate_with_quarantine(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Load the extract after setting bad rows and their dependents aside.

    Writes the six model tables and a ``quarantine`` table to a fresh folder
    and reports each table, the quarantine last (its row count, no amount).
    """
    path = fresh_dir(spark, "migrate_with_quarantine")
    model, quarantine = I.migrate_with_quarantine(extract(spark, base), ref_width)
    quarantine.write.parquet(f"{path}/quarantine")
    write_model(model, f"{path}/model")
    report = M.load_report(read_model(spark, f"{path}/model"))
    held = spark.read.parquet(f"{path}/quarantine").agg(F.count("*").alias("n_rows")).select(
        F.lit("quarantine").alias("table_name"), "n_rows", F.lit(None).cast("decimal(38,2)").alias("amount_total")
    )
    return report.unionByName(held)


def _load_both(spark: SparkSession, base: str, ref_width: int, path: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write the model of the extract, then that with the later extract on top, and both quarantines; return the two models."""
    late = read_staging(spark, table_path(base, LATE_EXTRACT))
    loaded, first_model, first_held = I.quarantine_load(extract(spark, base), ref_width)
    first_held.write.parquet(f"{path}/quarantine_first")
    write_model(first_model, f"{path}/first")
    first = read_model(spark, f"{path}/first")
    combined, later_held = I.migrate_increment(first, loaded, late, ref_width)
    later_held.write.parquet(f"{path}/quarantine_later")
    write_model(combined, f"{path}/combined")
    return first, read_model(spark, f"{path}/combined")


def incremental_migrate(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Load the extract, then the later extract on top of it, continuing ids.

    Both loads set bad rows and their dependents aside instead of failing;
    the later rows are judged against the rows the first load accepted. Writes
    the first model, the combined model and both quarantines to a fresh
    folder; reports per table the rows before, added and after and the money
    total after, and last a 'quarantine' row (rows set aside from the first
    extract as before, from the later one as added).
    """
    path = fresh_dir(spark, "incremental_migrate")
    first, combined = _load_both(spark, base, ref_width, path)
    report = I.increment_report(first, combined)
    first_rows = spark.read.parquet(f"{path}/quarantine_first").select(F.lit(1).alias("side"))
    later_rows = spark.read.parquet(f"{path}/quarantine_later").select(F.lit(2).alias("side"))
    held = first_rows.unionByName(later_rows).agg(
        F.count_if(F.col("side") == 1).alias("n_before"), F.count_if(F.col("side") == 2).alias("n_added")
    )
    return report.unionByName(
        held.select(
            F.lit("quarantine").alias("table_name"),
            "n_before",
            "n_added",
            (F.col("n_before") + F.col("n_added")).alias("n_rows"),
            F.lit(None).cast("decimal(38,2)").alias("amount_total"),
        )
    )


def order_report_changes(spark: SparkSession, base: str, ref_width: int = REF_WIDTH, invoice_prefix: int = INVOICE_PREFIX) -> DataFrame:
    """Bring the stored order report up to date after the later extract; list the orders that are new or changed."""
    path = fresh_dir(spark, "order_report_changes")
    before, after = _load_both(spark, base, ref_width, path)
    U.write_report(R.keyed_order_details(before, invoice_prefix), f"{path}/report")
    U.changed_rows(U.read_report(spark, f"{path}/report"), before, after, invoice_prefix).write.parquet(f"{path}/changed")
    changed = spark.read.parquet(f"{path}/changed")
    U.update_report(spark, f"{path}/report", changed)
    return U.change_list(changed)


def report_from_extract(
    spark: SparkSession,
    base: str,
    ref_width: int = SHORT_REF_WIDTH,
    invoice_prefix: int = SHORT_INVOICE_PREFIX,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Load the extract with short references and report its orders of the period, both ends included, newest first."""
    path = fresh_dir(spark, "report_from_extract")
    write_model(M.migrate(read_staging(spark, table_path(base, SHORT_EXTRACT)), ref_width), path)
    report = R.order_details(read_model(spark, path), invoice_prefix)
    return report.where(F.col("order_date_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def consolidate_sites(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Load the extracts of both sites into one model with a common supplier list; sum up per supplier what both order.

    ``ref_width`` is that of the first site; the other has short references.
    The sites of the orders are written beside the model.
    """
    path = fresh_dir(spark, "consolidate_sites")
    short = read_staging(spark, table_path(base, SHORT_EXTRACT))
    model, sites = J.migrate_sites({EXTRACT: (extract(spark, base), ref_width), SHORT_EXTRACT: (short, SHORT_REF_WIDTH)})
    write_model(model, f"{path}/model")
    sites.write.parquet(f"{path}/order_sites")
    return J.supplier_totals(read_model(spark, f"{path}/model"), spark.read.parquet(f"{path}/order_sites"))


# ---------------------------------------------------------------- beyond the load


def explain_overbilling(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """For each loaded order billed above its total, the fewest invoices that make up the excess."""
    path = fresh_dir(spark, "explain_overbilling")
    write_model(I.migrate_with_quarantine(extract(spark, base), ref_width)[0], path)
    return O.explain_overbilling(read_model(spark, path))


def match_supplier_names(spark: SparkSession, base: str) -> DataFrame:
    """For each supplier name of the extract that no known supplier has, the known one closest to it."""
    return N.match_supplier_names(extract(spark, base), read_snapshot(spark, base)["suppliers"])


def supplier_history(spark: SparkSession, base: str, ref_width: int = REF_WIDTH) -> DataFrame:
    """Every version of each supplier's record with the dates it was valid.

    Writes the versions, and the order headers with the record valid on their
    date, to a fresh folder.
    """
    path = fresh_dir(spark, "supplier_history")
    headers = H.dated_headers(both_extracts(spark, base), ref_width)
    H.dated_versions(headers).write.parquet(f"{path}/days")
    days = spark.read.parquet(f"{path}/days")
    H.supplier_versions(days).write.parquet(f"{path}/versions")
    H.headers_with_version(headers, days).write.parquet(f"{path}/headers")
    return spark.read.parquet(f"{path}/versions")


def column_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """Which columns of the extract determine which others; the values that break these rules are written to a fresh folder."""
    rules, broken = P.column_dependencies(extract(spark, base), list(STAGING_COLUMNS))
    broken.write.parquet(f"{fresh_dir(spark, 'column_dependencies')}/violations")
    return rules
