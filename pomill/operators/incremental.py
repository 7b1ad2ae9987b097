"""Loads that go beyond one strict all-or-nothing pass.

* :func:`append_suppliers` merges the supplier records of a new extract into
  an existing supplier table, adding only names it does not hold yet.
* :func:`set_aside` / :func:`migrate_with_quarantine` load an extract after
  setting aside the rows that break a load rule and, in a second pass, the rows
  that depended on them (lines of a set-aside header, their invoices).
* :func:`partial_load` does the same while headers may still arrive: lines
  without one wait.
* :func:`migrate_increment` loads a later extract on top of a model loaded
  from an earlier one: existing rows keep their ids, new rows continue them,
  and late lines link to earlier orders by reference.

Every pass is a scan, joins against per-key counts and an anti-join on a
stable row id; intermediate results are stored in the shared folder so
each pass starts from a short plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators import migrate as M
from pomill.operators import staging as S
from pomill.operators.keys import assign_ids
from pomill.schema import REF_WIDTH, STAGING_COLUMNS
from pomill.session import settled

ROW_ID = "_pm_row"
LATE = "_pm_late"
QUARANTINE_RULES = S.VALIDATION_RULES + S.TYPE_RULES


class MergeError(RuntimeError):
    """New supplier records clash with existing ones or with each other; nothing was merged."""


# ---------------------------------------------------------------- suppliers


def append_suppliers(existing: DataFrame, stg: DataFrame) -> DataFrame:
    """Existing supplier rows unchanged, plus candidates whose name the table does not hold, numbered after its largest id.

    Candidates are the supplier records of ``stg`` as the supplier load builds
    them (its rules apply). Fails if a new candidate's email equals an
    existing or another new one, or two new candidates share a name.
    """
    records = M.distinct_suppliers(stg)
    M.fail_if_any("suppliers", M.supplier_findings(records))
    names = existing.select(F.col("supplier_name").alias("_pm_name")).distinct()
    new = records.join(names, F.col("supplier_name") == F.col("_pm_name"), "left_anti")

    emails = existing.select(F.col("supp_email").alias("e"), F.lit(1).alias("old")).unionByName(
        new.select(F.col("supp_email").alias("e"), F.lit(0).alias("old"))
    ).where(F.col("e").isNotNull())
    clashes = emails.groupBy("e").agg(F.count("*").alias("n"), F.min("old").alias("has_new")).where((F.col("n") > 1) & (F.col("has_new") == 0))
    twins = new.groupBy("supplier_name").count().where(F.col("count") > 1)
    problems = clashes.select(F.lit("email").alias("what"), F.col("e").alias("value")).unionByName(
        twins.select(F.lit("name").alias("what"), F.col("supplier_name").alias("value"))
    ).limit(20).collect()
    if problems:
        raise MergeError("new suppliers clash, among them: " + "; ".join(f"{r['what']} {r['value']!r}" for r in problems))

    top = existing.agg(F.max("supplier_id")).first()[0] or 0
    numbered = assign_ids(new, "supplier_id", M.SUPPLIER_COLUMNS).withColumn("supplier_id", F.col("supplier_id") + F.lit(top))
    return existing.select(*numbered.columns).unionByName(numbered)


# ---------------------------------------------------------------- quarantine


def _with_row_ids(stg: DataFrame) -> DataFrame:
    """The extract with a stable row id (stored, so every pass sees the same ids)."""
    return settled(stg.withColumn(ROW_ID, F.monotonically_increasing_id()))


def rule_findings(rows: DataFrame, ref_width: int = REF_WIDTH, movable=None, lines_wait: bool = False) -> DataFrame:
    """``_pm_row, rule, pass`` for each rule that keeps a row (carrying ``_pm_row``) out of a strict load.

    Pass 1 holds rows bad in themselves or among the others. Setting them aside
    can only settle their clashes, so pass 2 holds all that follow: the lines
    that lost their only header. Only rows that fulfil ``movable`` (a column
    condition; default all) are found. With ``lines_wait``, lines without a
    header are not found at all, whatever else they break.
    """
    keep = (ROW_ID,) + ((LATE,) if LATE in rows.columns else ())
    # Both passes go over what the rules need of each row.
    judged = settled(S.judged_rows(rows, ref_width, QUARANTINE_RULES, keep))
    movable = F.lit(True) if movable is None else movable
    found = S.broken_rules(judged, ref_width, QUARANTINE_RULES, keep).where(movable)
    if lines_wait:
        found = settled(found)
        found = found.join(found.where(F.col("rule") == "no_parent").select(ROW_ID), ROW_ID, "left_anti")
    found = settled(found.select(ROW_ID, "rule", F.lit(1).cast("int").alias("pass")))
    if lines_wait or found.isEmpty():
        return found
    bad = found.select(ROW_ID).distinct()
    followers = S.lines_of_headers(judged.where(movable), judged.join(bad, ROW_ID, "left_semi"), ref_width).join(bad, ROW_ID, "left_anti")
    return found.unionByName(settled(followers.select(ROW_ID, F.lit("no_parent").alias("rule"), F.lit(2).cast("int").alias("pass"))))


def set_aside(rows: DataFrame, ref_width: int = REF_WIDTH, lines_wait: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split rows (carrying ``_pm_row``) into those a strict load accepts and the findings about the rest."""
    findings = rule_findings(rows, ref_width, lines_wait=lines_wait)
    if findings.isEmpty():
        return rows, findings
    return settled(rows.join(findings.select(ROW_ID).distinct(), ROW_ID, "left_anti")), findings


def quarantined(rows: DataFrame, findings: DataFrame) -> DataFrame:
    """Each row with findings once, all its extract columns as they came, with ``rules`` (sorted) and ``pass``.

    Corrected rows can so be loaded again. ``pass`` is 1 for rows bad in
    themselves and larger for those that followed; 0 marks resent headers.
    """
    rules = findings.groupBy(ROW_ID).agg(F.array_sort(F.collect_set("rule")).alias("rules"), F.min("pass").alias("pass"))
    return rows.join(rules, ROW_ID).select(*STAGING_COLUMNS, "rules", "pass")


def quarantine_load(stg: DataFrame, ref_width: int = REF_WIDTH) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Set bad rows and their dependents aside, load the rest; return ``(loaded rows, model, quarantine)``."""
    rows = _with_row_ids(stg)
    kept, findings = set_aside(rows, ref_width)
    loaded = kept.drop(ROW_ID)
    return loaded, M.migrate(loaded, ref_width), quarantined(rows, findings)


def partial_load(stg: DataFrame, ref_width: int = REF_WIDTH) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Load what can be loaded while headers are still missing; return ``(model, waiting lines, quarantine)``.

    Bad rows are set aside, but a line without a header waits as it came, and
    takes no part in the load until its header does.
    """
    rows = _with_row_ids(stg)
    kept, findings = set_aside(rows, ref_width, lines_wait=True)
    waiting = settled(S.validate_rows(kept, ref_width, ("no_parent",), keep=(ROW_ID,)).select(ROW_ID))
    loaded = kept.join(waiting, ROW_ID, "left_anti").drop(ROW_ID)
    return M.migrate(loaded, ref_width), rows.join(waiting, ROW_ID, "left_semi").drop(ROW_ID), quarantined(rows, findings)


def migrate_with_quarantine(stg: DataFrame, ref_width: int = REF_WIDTH) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load what a strict load accepts after setting aside bad rows and their dependents."""
    _, model, quarantine = quarantine_load(stg, ref_width)
    return model, quarantine


# ---------------------------------------------------------------- increment


def after_id(df: DataFrame, id_col: str, top: int) -> DataFrame:
    return df.withColumn(id_col, F.col(id_col) + F.lit(top))


def highest_id(df: DataFrame, id_col: str) -> int:
    return df.agg(F.max(id_col)).first()[0] or 0


def migrate_increment(
    model: dict[str, DataFrame], early: DataFrame, late: DataFrame, ref_width: int = REF_WIDTH
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load ``late`` on top of ``model`` (loaded from ``early``), continuing ids; return the new model and the quarantine.

    The later rows are judged together with the earlier ones, so a late line
    finds a header from either extract and a late supplier record clashes
    with an earlier one. Only later rows are ever set aside: a later header
    repeating a loaded order reference is a resend ('repeated_header'), and
    rows breaking any other rule go with their dependents.
    """
    rows = _with_row_ids(late)

    loaded_refs = model["purchase_orders"].select(F.col("order_ref").alias("_pm_loaded")).distinct()
    resend = settled(
        rows.where(S.is_kept_header(ref_width))
        .join(loaded_refs, F.col("order_ref") == F.col("_pm_loaded"), "left_semi")
        .select(ROW_ID, F.lit("repeated_header").alias("rule"), F.lit(0).cast("int").alias("pass"))
    )
    fresh = rows.join(resend.select(ROW_ID), ROW_ID, "left_anti")
    # Earlier rows are only there to judge the later ones by, so they are neither numbered nor stored again.
    known = early.withColumns({ROW_ID: F.lit(None).cast("bigint"), LATE: F.lit(False)})
    findings = rule_findings(known.unionByName(fresh.withColumn(LATE, F.lit(True))), ref_width, movable=F.col(LATE))
    quarantine = quarantined(rows, resend.unionByName(findings))
    todo = settled(fresh.join(findings.select(ROW_ID).distinct(), ROW_ID, "left_anti").drop(ROW_ID))

    old = model
    records = M.distinct_suppliers(todo)
    existing = old["suppliers"].select(*M.SUPPLIER_COLUMNS)
    same = F.lit(True)
    for c in M.SUPPLIER_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_pm_{c}"))
    new_records = records.join(existing.select(*[F.col(c).alias(f"_pm_{c}") for c in M.SUPPLIER_COLUMNS]), same, "left_anti")
    # Both parts of each table are stored already: the loaded one, and the new one when it got its ids.
    suppliers = old["suppliers"].unionByName(
        after_id(assign_ids(new_records, "supplier_id", M.SUPPLIER_COLUMNS), "supplier_id", highest_id(old["suppliers"], "supplier_id"))
    )

    so = settled(M.staged_orders(todo, suppliers, ref_width))
    M.fail_if_any("orders", M.order_findings(so))
    orders = old["purchase_orders"].unionByName(
        after_id(M.number_orders(so), "order_id", highest_id(old["purchase_orders"], "order_id"))
    )

    sl = settled(M.staged_lines(todo, orders, ref_width))
    M.fail_if_any("lines", M.line_findings(sl, ref_width))
    lines = old["order_lines"].unionByName(
        after_id(M.number_lines(sl), "order_line_id", highest_id(old["order_lines"], "order_line_id"))
    )

    si = settled(M.staged_invoices(todo, lines))
    M.fail_if_any("invoices", M.invoice_findings(si))
    invoices = old["invoices"].unionByName(
        after_id(M.number_invoices(si), "invoice_id", highest_id(old["invoices"], "invoice_id"))
    )
    new_model = {
        "order_status": old["order_status"],
        "invoice_status": old["invoice_status"],
        "suppliers": suppliers,
        "purchase_orders": orders,
        "order_lines": lines,
        "invoices": invoices,
    }
    return new_model, quarantine


def increment_report(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before, rows added, rows after, and the money total after."""
    report = M.load_report(after)
    counts = M.load_report(before).select("table_name", F.col("n_rows").alias("n_before"))
    return report.join(counts, "table_name").select(
        "table_name", "n_before", (F.col("n_rows") - F.col("n_before")).alias("n_added"), "n_rows", "amount_total"
    )
