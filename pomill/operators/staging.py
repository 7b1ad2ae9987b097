"""Checks and profiles of the raw staging extract, before or instead of a load.

These jobs explain what the load will do with each row: which rows are
headers, lines or neither, which values no code matches, which rows repeat,
and which rows would make the strict load fail. Each is a scan plus grouped
aggregates and joins against small per-key summaries, so hot keys are
combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.operators import audit as A
from pomill.operators.migrate import SUPPLIER_COLUMNS, clean_staging, supplier_records
from pomill.schema import (
    INVOICE_COLUMNS,
    INVOICE_STATUS_CODES,
    MONEY_LIMIT,
    ORDER_STATUS_CODES,
    REF_WIDTH,
    STAGING_COLUMNS,
    TEXT_WIDTHS,
)

ORDER_STATUS_NAMES = [name for _, name in ORDER_STATUS_CODES]
INVOICE_STATUS_NAMES = [name for _, name in INVOICE_STATUS_CODES]

# Columns of judged rows: is it a kept header, and which rules does it break by itself.
_KEPT, _ALONE = "_pm_kept", "_pm_alone"

HEADER = "header"
DROPPED_HEADER = "dropped_header"
LINE = "line"
OTHER = "other"

# Rules a single row can break on its own, without looking at other rows.
ROW_RULES = ("null_supplier_name", "bad_order_date", "bad_order_total", "bad_line_status", "bad_line_amount", "bad_invoice_date")
# Every rule of the strict load that a validation reports by default.
VALIDATION_RULES = (
    "null_supplier_name",
    "repeated_email",
    "bad_order_date",
    "bad_order_total",
    "ambiguous_supplier",
    "no_parent",
    "two_parents",
    "bad_line_status",
    "bad_line_amount",
    "bad_invoice_date",
)
# Further row rules the load enforces through column types: invoice amounts that overflow, texts over their width.
TYPE_RULES = ("bad_invoice_amount", "too_wide")


def row_kind(ref_width: int = REF_WIDTH):
    """Role the load gives a row: kept header, dropped header, line, or other."""
    n = F.char_length("order_ref")
    known = F.col("order_status").isin(*ORDER_STATUS_NAMES)
    return (
        F.when((n == ref_width) & F.coalesce(known, F.lit(False)), F.lit(HEADER))
        .when(n == ref_width, F.lit(DROPPED_HEADER))
        .when(n > ref_width, F.lit(LINE))
        .otherwise(F.lit(OTHER))
    )


def is_kept_header(ref_width: int = REF_WIDTH):
    return (F.char_length("order_ref") == ref_width) & F.coalesce(F.col("order_status").isin(*ORDER_STATUS_NAMES), F.lit(False))


def staging_row_kinds(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    has_invoice = F.col("invoice_reference").isNotNull() & (F.col("invoice_reference") != "")
    return stg.groupBy(row_kind(ref_width).alias("kind")).agg(
        F.count("*").alias("n_rows"), F.count_if(has_invoice).alias("n_with_invoice")
    )


def staging_profile(stg: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, exact distinct non-NULL values, longest value in bytes."""
    cols = list(STAGING_COLUMNS)
    counts = stg.agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in cols],
        *[F.count_if(F.col(c) == "").alias(f"blank__{c}") for c in cols],
        *[F.max(F.octet_length(c)).alias(f"bytes__{c}") for c in cols],
    )
    per_col = counts.select(
        "n_rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"null__{c}").alias("n_null"),
                        F.col(f"blank__{c}").alias("n_blank"),
                        F.col(f"bytes__{c}").cast("int").alias("max_bytes"),
                    )
                    for c in cols
                ]
            )
        ).alias("p"),
    ).select("p.column_name", "n_rows", "p.n_null", "p.n_blank", "p.max_bytes")
    pairs = stg.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count("*").alias("n_distinct"))
    return (
        per_col.join(distinct, "column_name", "left")
        .fillna(0, ["n_distinct"])
        .select("column_name", "n_rows", "n_null", "n_blank", "n_distinct", "max_bytes")
    )


def approx_distinct_values(stg: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column, a HyperLogLog++ estimate of distinct non-NULL values (relative error about ``rsd``).

    Values are unpivoted to ``(column_name, value)`` and sketched per column
    name, so each task builds one small sketch per column and only sketches
    are shuffled. Every column appears, with 0 when it holds no value.
    """
    cols = list(STAGING_COLUMNS)
    pairs = stg.unpivot([], cols, "column_name", "value")
    est = pairs.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("n_distinct_approx"))
    names = stg.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct_approx"), F.lit(0)).cast("bigint").alias("n_distinct_approx")
    )


def duplicate_rows(stg: DataFrame) -> DataFrame:
    """Rows occurring two or more times with every column equal (NULL equal to NULL)."""
    return stg.groupBy(*STAGING_COLUMNS).agg(F.count("*").alias("n_copies")).where(F.col("n_copies") > 1)


def unknown_status_values(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Raw status texts matching no code, with their row counts (exact comparison)."""
    order = (
        stg.where((F.char_length("order_ref") >= ref_width) & ~F.coalesce(F.col("order_status").isin(*ORDER_STATUS_NAMES), F.lit(False)))
        .groupBy(F.nullif(F.col("order_status"), F.lit("")).alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit("order_status").alias("column_name"), "value", "n_rows")
    )
    invoice = (
        stg.where((F.col("invoice_status") != "") & ~F.col("invoice_status").isin(*INVOICE_STATUS_NAMES))
        .groupBy(F.col("invoice_status").alias("value"))
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit("invoice_status").alias("column_name"), "value", "n_rows")
    )
    return order.unionByName(invoice)


def line_prefixes(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Distinct first ``ref_width`` characters of line references."""
    return stg.where(F.char_length("order_ref") > ref_width).select(F.substring("order_ref", 1, ref_width).alias("_pm_prefix")).distinct()


def dropped_headers(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Headers the load drops because no code matches their status, and whether lines depend on them."""
    dropped = stg.where(F.char_length("order_ref") == ref_width).where(~F.coalesce(F.col("order_status").isin(*ORDER_STATUS_NAMES), F.lit(False)))
    grouped = dropped.groupBy("order_ref", F.nullif(F.col("order_status"), F.lit("")).alias("order_status")).agg(F.count("*").alias("n_rows"))
    prefixes = line_prefixes(stg, ref_width).withColumn("has_lines", F.lit(True))
    return (
        grouped.join(prefixes, F.col("order_ref") == F.col("_pm_prefix"), "left")
        .select("order_ref", "order_status", "n_rows", F.coalesce(F.col("has_lines"), F.lit(False)).alias("has_lines"))
    )


def purged_invoice_rows(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Extract rows whose invoice finds no order line, with their invoice columns (empty as NULL).

    A row with a line's reference is that line, so the others are those without one.
    """
    no_line = F.coalesce(F.char_length("order_ref"), F.lit(0)) <= ref_width
    return clean_staging(stg).where(no_line).select("order_ref", *INVOICE_COLUMNS)


def kept_header_counts(stg: DataFrame, ref_width: int = REF_WIDTH, name: str = "_pm_n_heads") -> DataFrame:
    """Per header reference: how many kept header rows hold it."""
    return stg.where(is_kept_header(ref_width)).groupBy(F.col("order_ref").alias("_pm_head_ref")).agg(F.count("*").alias(name))


def audit_lookups(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Looked-up keys of the load that match two or more parent rows (suppliers by name, orders by prefix)."""
    records = supplier_records(stg).select(*SUPPLIER_COLUMNS).distinct()
    kept = stg.where(is_kept_header(ref_width))
    lines = stg.where(F.char_length("order_ref") > ref_width)
    return A.union_all(
        [
            A.audit_lookup(kept, F.col("supplier_name"), records, "supplier_name", "suppliers", "supplier_name"),
            A.audit_lookup(lines, F.substring("order_ref", 1, ref_width), kept, "order_ref", "purchase_orders", "order_ref"),
        ]
    )


def _too_wide(kept, line):
    """True when a value the load would store exceeds its column width in bytes."""
    w = TEXT_WIDTHS
    checks = [F.octet_length(F.col(c)) > n for c, n in w["suppliers"].items()]
    checks += [kept & (F.octet_length(F.col(c)) > w["purchase_orders"][m]) for c, m in (("order_ref", "order_ref"), ("order_description", "order_description"))]
    checks += [line & (F.octet_length(F.col(c)) > w["order_lines"][m]) for c, m in (("order_ref", "order_line_ref"), ("order_description", "order_description"))]
    checks += [F.octet_length(F.col(c)) > n for c, n in w["invoices"].items()]
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


def judged_rows(stg: DataFrame, ref_width: int = REF_WIDTH, rules: tuple[str, ...] = VALIDATION_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row with the rules that it breaks by itself, and only what rules that look at other rows need."""
    rows = C.split_contacts_df(clean_staging(stg))
    kept = is_kept_header(ref_width)
    line = F.char_length("order_ref") > ref_width
    total, amount, invoice_amount = C.parse_amount("order_total_amount"), C.parse_amount("order_line_amount"), C.parse_amount("invoice_amount")
    flags = {
        "null_supplier_name": F.col("supplier_name").isNull(),
        "bad_order_date": kept & C.parse_date("order_date").isNull(),
        "bad_order_total": kept & (total.isNull() | (F.abs(total) >= MONEY_LIMIT)),
        "bad_line_status": line & C.code_lookup("order_status", ORDER_STATUS_CODES).isNull(),
        "bad_line_amount": line & (amount.isNull() | (F.abs(amount) >= MONEY_LIMIT)),
        "bad_invoice_date": C.date_invalid("invoice_date"),
        "bad_invoice_amount": F.abs(invoice_amount) >= MONEY_LIMIT,
        "too_wide": _too_wide(kept, line),
    }
    return rows.select(
        "order_ref", *SUPPLIER_COLUMNS, F.coalesce(kept, F.lit(False)).alias(_KEPT), _broken({r: f for r, f in flags.items() if r in rules}).alias(_ALONE), *keep
    )


def _broken(flags: dict[str, Column]) -> Column:
    """The names of the flags that are true."""
    names = [F.when(F.coalesce(f, F.lit(False)), F.lit(r)) for r, f in flags.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull()) if names else F.array().cast("array<string>")


def broken_rules(judged: DataFrame, ref_width: int = REF_WIDTH, rules: tuple[str, ...] = VALIDATION_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of :func:`judged_rows` and rule it breaks, by itself or among these rows."""
    wanted = set(rules)
    rows, flags = judged, {}
    line = F.char_length("order_ref") > ref_width
    if wanted & {"repeated_email", "ambiguous_supplier"}:
        records = judged.select(*SUPPLIER_COLUMNS).distinct()
    if "repeated_email" in wanted:
        shared = records.where(F.col("supp_email").isNotNull()).groupBy(F.col("supp_email").alias("_pm_email")).agg(
            F.count("*").alias("_pm_n_email")
        ).where(F.col("_pm_n_email") > 1)
        rows = rows.join(shared, F.col("supp_email") == F.col("_pm_email"), "left")
        flags["repeated_email"] = F.col("_pm_n_email").isNotNull()
    if "ambiguous_supplier" in wanted:
        names = records.groupBy(F.col("supplier_name").alias("_pm_name")).agg(F.count("*").alias("_pm_n_names")).where(F.col("_pm_n_names") > 1)
        rows = rows.join(names, F.col("supplier_name") == F.col("_pm_name"), "left")
        flags["ambiguous_supplier"] = F.col(_KEPT) & F.col("_pm_n_names").isNotNull()
    if wanted & {"no_parent", "two_parents"}:
        heads = judged.where(_KEPT).groupBy(F.col("order_ref").alias("_pm_head_ref")).agg(F.count("*").alias("_pm_n_heads"))
        # Every row joins on its prefix (only lines are judged), so rows that are not lines spread by key.
        rows = rows.join(heads, F.substring("order_ref", 1, ref_width) == F.col("_pm_head_ref"), "left")
        n_heads = F.coalesce(F.col("_pm_n_heads"), F.lit(0))
        flags |= {r: f for r, f in (("no_parent", line & (n_heads == 0)), ("two_parents", line & (n_heads > 1))) if r in wanted}
    return rows.select("order_ref", "supplier_name", F.explode(F.concat(_ALONE, _broken(flags))).alias("rule"), *keep)


def lines_of_headers(judged: DataFrame, others: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Those of the judged rows that are lines of kept headers among ``others``."""
    refs = others.where(_KEPT).select(F.col("order_ref").alias("_pm_head_ref")).distinct()
    lines = judged.where(F.char_length("order_ref") > ref_width)
    return lines.join(refs, F.substring("order_ref", 1, ref_width) == F.col("_pm_head_ref"), "left_semi")


def validate_rows(
    stg: DataFrame, ref_width: int = REF_WIDTH, rules: tuple[str, ...] = VALIDATION_RULES, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per extract row and load rule it breaks: ``order_ref, supplier_name, rule`` (plus ``keep`` columns).

    ``rules`` chooses the rules; only rules needing other rows (repeated
    emails, ambiguous suppliers, missing or repeated parents) add joins, each
    against a per-key count rather than the rows themselves.
    """
    return broken_rules(judged_rows(stg, ref_width, rules, keep), ref_width, rules, keep)


def late_line_parents(early: DataFrame, late: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """For each line of the later extract: is its header in the later extract, the earlier one, both, or neither."""
    lines = late.where(F.char_length("order_ref") > ref_width).select(F.substring("order_ref", 1, ref_width).alias("_pm_prefix"))
    n_late = kept_header_counts(late, ref_width, "n_late").withColumnRenamed("_pm_head_ref", "_pm_late_ref")
    n_early = kept_header_counts(early, ref_width, "n_early").withColumnRenamed("_pm_head_ref", "_pm_early_ref")
    joined = (
        lines.join(n_late, F.col("_pm_prefix") == F.col("_pm_late_ref"), "left")
        .join(n_early, F.col("_pm_prefix") == F.col("_pm_early_ref"), "left")
        .fillna(0, ["n_late", "n_early"])
    )
    parent = (
        F.when((F.col("n_late") == 0) & (F.col("n_early") == 0), F.lit("none"))
        .when(F.col("n_early") == 0, F.lit("late"))
        .when(F.col("n_late") == 0, F.lit("early"))
        .otherwise(F.lit("both"))
    )
    return joined.groupBy(parent.alias("parent")).agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("n_late") + F.col("n_early") > 1).alias("n_ambiguous")
    )


def load_control_totals(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Every amount of the extract by what becomes of it: 'loaded', 'unreadable', or 'left_out' with its row.

    Order totals are loaded from headers, line and invoice amounts from lines.
    """
    columns = {"order_total_amount": HEADER, "order_line_amount": LINE, "invoice_amount": LINE}
    values = stg.select(row_kind(ref_width).alias("kind"), *columns).unpivot("kind", list(columns), "column_name", "value").where("value != ''")
    wanted = F.when(F.col("column_name") == "order_total_amount", HEADER).otherwise(LINE)
    read = values.withColumn("amount", C.parse_amount("value"))
    outcome = F.when(F.col("amount").isNull(), "unreadable").when(F.col("kind") == wanted, "loaded").otherwise("left_out")
    return read.groupBy("column_name", outcome.alias("outcome")).agg(
        F.count("*").alias("n_values"), F.sum("amount").cast("decimal(38,2)").alias("amount_total")
    )
