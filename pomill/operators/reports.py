"""Business reports over the model: invoice details, per-order rollups and actions, order reports.

A model is a ``dict`` of DataFrames with the keys ``suppliers``,
``purchase_orders``, ``order_lines`` and ``invoices``. Every report is one
logical plan. Lookups are left joins on unique ids, so no row fans out; code
names come from fixed in-expression maps rather than joins; the per-order
action is one grouped aggregate instead of a query per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.functions import display as D
from pomill.schema import INVOICE_PREFIX, INVOICE_STATUS_CODES, ORDER_STATUS_CODES, PAID, PENDING, PERIOD_END, PERIOD_START
from pomill.session import shared_dir

Model = dict[str, DataFrame]

TO_FOLLOW_UP = "To follow up"
TO_VERIFY = "To verify"
OK = "OK"
UNKNOWN = "Unknown Status"


def code_name(c, codes: tuple[tuple[int, str], ...]):
    """Name of a code id in a fixed code list; NULL when the id is not in it."""
    mapping = F.create_map(*[x for code, name in codes for x in (F.lit(code).cast("bigint"), F.lit(name))])
    return F.try_element_at(mapping, F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------- invoice details and rollup


def invoice_details(m: Model) -> DataFrame:
    """One row per invoice with its status name, line reference, and order reference and id."""
    lines = m["order_lines"].select("order_line_id", "order_line_ref", F.col("order_id").alias("_pm_line_order"))
    orders = m["purchase_orders"].select("order_id", "order_ref")
    joined = (
        m["invoices"]
        .join(lines, "order_line_id", "left")
        .join(orders, F.col("_pm_line_order") == F.col("order_id"), "left")
    )
    return joined.select(
        "invoice_id",
        "invoice_reference",
        "invoice_date",
        code_name("status_id", INVOICE_STATUS_CODES).alias("invoice_status"),
        "invoice_hold_reason",
        "invoice_amount",
        "invoice_description",
        "order_line_id",
        "order_line_ref",
        "order_ref",
        "order_id",
    )


def rollup_invoices(details: DataFrame, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    """Per order reference: invoice total (NULL as 0), smallest reference, references joined in date order.

    Two aggregation levels keep any one group from being collected by a
    single task: references are first joined per (order reference, date),
    sorted by reference, and those pieces are then joined per order
    reference in date order, NULL dates last.
    """
    per_day = details.groupBy("order_ref", "invoice_date").agg(
        F.sum(F.coalesce(F.col("invoice_amount"), F.lit(0))).alias("_pm_amount"),
        F.min("invoice_reference").alias("_pm_min_ref"),
        F.expr("listagg(invoice_reference, '|') WITHIN GROUP (ORDER BY invoice_reference)").alias("_pm_refs"),
    )
    smallest = F.min("_pm_min_ref")
    return per_day.groupBy("order_ref").agg(
        F.sum("_pm_amount").cast("decimal(22,2)").alias("invoice_amount"),
        (F.substring(smallest, 1, prefix_len) if prefix_len else smallest).alias("invoice_reference"),
        F.expr("listagg(_pm_refs, '|') WITHIN GROUP (ORDER BY invoice_date ASC NULLS LAST)").alias("invoice_references_concat"),
    )


def order_invoice_rollup(m: Model, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    return rollup_invoices(invoice_details(m), prefix_len)


# ---------------------------------------------------------------- actions


def status_counts() -> list[Column]:
    """How many invoices there are, and how many of each status that decides the action."""
    return [
        F.count("*").alias("n_invoices"),
        F.count_if(F.col("status_id") == PENDING).alias("n_pending"),
        F.count_if(F.col("status_id").isNull()).alias("n_unset"),
        F.count_if(F.col("status_id") != PAID).alias("n_not_paid"),
    ]


def order_invoices(m: Model) -> DataFrame:
    """Every invoice that has an order line, with its ``order_id``."""
    return m["invoices"].join(m["order_lines"].select("order_line_id", "order_id"), "order_line_id")


def invoice_status_counts(m: Model) -> DataFrame:
    """Per order id: invoice counts by status over the invoices of its lines."""
    return order_invoices(m).groupBy("order_id").agg(*status_counts())


def action_from_counts(n_invoices="n_invoices", n_pending="n_pending", n_unset="n_unset", n_not_paid="n_not_paid"):
    """First rule that holds: any Pending, any unset status, all Paid, else unknown."""
    return (
        F.when(F.col(n_pending) > 0, F.lit(TO_FOLLOW_UP))
        .when(F.col(n_unset) > 0, F.lit(TO_VERIFY))
        .when((F.col(n_invoices) > 0) & (F.col(n_not_paid) == 0), F.lit(OK))
        .otherwise(F.lit(UNKNOWN))
    )


def invoice_actions(m: Model) -> DataFrame:
    """One row per order: the follow-up action implied by the statuses of its lines' invoices."""
    counts = invoice_status_counts(m)
    joined = m["purchase_orders"].select("order_id").join(counts, "order_id", "left").fillna(
        0, ["n_invoices", "n_pending", "n_unset", "n_not_paid"]
    )
    return joined.select("order_id", action_from_counts().alias("action"))


# ---------------------------------------------------------------- order reports


def _order_frame(m: Model, prefix_len: int | None) -> DataFrame:
    """Orders with their supplier, invoice rollup and action; one row per order.

    What orders share by reference is summed up once per reference, combined
    before any shuffle, and joined to them, so Spark can split the join where
    one reference holds many orders.
    """
    suppliers = m["suppliers"].select(F.col("supplier_id").alias("_pm_sid"), "supplier_name", D.title_case("supplier_name").alias("_pm_title"))
    billed = order_invoices(m).join(m["purchase_orders"].select("order_id", "order_ref"), "order_id")
    rollup = rollup_invoices(billed.where(F.col("order_ref").isNotNull()), prefix_len).withColumnRenamed("invoice_amount", "_pm_inv_amount")
    return (
        m["purchase_orders"]
        .join(invoice_status_counts(m), "order_id", "left")
        .fillna(0, ["n_invoices", "n_pending", "n_unset", "n_not_paid"])
        .withColumn("action", action_from_counts())
        .join(rollup, "order_ref", "left")
        .join(suppliers, F.col("supplier_id") == F.col("_pm_sid"), "left")
    )


def detail_columns() -> list[Column]:
    """Columns of the full report, over the rows of :func:`_order_frame`."""
    return [
        D.order_number("order_ref").alias("order_reference"),
        D.month_label("order_date").alias("order_date"),
        F.col("order_date").alias("order_date_date"),
        F.col("order_description"),
        D.money_text("order_total_amount").alias("order_total_amount"),
        F.col("order_total_amount").alias("order_total_amount_nbr"),
        code_name("status_id", ORDER_STATUS_CODES).alias("order_status"),
        F.col("_pm_title").alias("supplier_name"),
        F.col("invoice_reference"),
        D.money_text("_pm_inv_amount").alias("invoice_amount"),
        F.col("action"),
        F.col("_pm_sid").alias("supplier_id"),
        F.col("invoice_references_concat"),
    ]


def order_details_unsorted(m: Model, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    return _order_frame(m, prefix_len).select(*detail_columns())


def keyed_order_details(m: Model, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    """The full report with ``order_id``, ``order_ref`` and the invoice total as a number in front."""
    return _order_frame(m, prefix_len).select("order_id", "order_ref", F.col("_pm_inv_amount").alias("invoice_total"), *detail_columns())


def order_details(m: Model, prefix_len: int | None = INVOICE_PREFIX) -> DataFrame:
    """Full per-order report, newest order first, those of a day by reference (so a busy day can fill several tasks)."""
    return order_details_unsorted(m, prefix_len).orderBy(F.col("order_date_date").desc(), "order_reference")


def order_summary(m: Model) -> DataFrame:
    """Main order report: raw supplier name, full smallest invoice reference; newest order first."""
    f = _order_frame(m, None)
    return f.orderBy(F.col("order_date").desc(), "order_id").select(
        D.order_number("order_ref").alias("order_reference"),
        D.month_label("order_date").alias("order_period"),
        "supplier_name",
        D.money_text("order_total_amount").alias("order_total_amount"),
        F.col("order_total_amount").alias("order_total_amount_nbr"),
        code_name("status_id", ORDER_STATUS_CODES).alias("order_status"),
        "invoice_reference",
        D.money_text("_pm_inv_amount").alias("invoice_amount"),
        "action",
    )


def restrict_to_references(m: Model, orders: DataFrame) -> Model:
    """The model cut down to the orders sharing a reference with ``orders``, and their lines."""
    refs = orders.select(F.col("order_ref").alias("_pm_ref")).distinct()
    po = m["purchase_orders"].join(refs, F.col("order_ref").eqNullSafe(F.col("_pm_ref")), "left_semi")
    return {**m, "purchase_orders": po, "order_lines": m["order_lines"].join(po.select("order_id"), "order_id", "left_semi")}


def orders_of_rank(orders: DataFrame, n: int, rank_by: str = "amount") -> DataFrame:
    """``order_id, order_ref`` of the orders whose rank by total, highest first with gaps after ties, is ``n``.

    ``rank_by='text'`` ranks the money text in binary order instead of the
    number. The filter sits directly on the rank, so Spark keeps only each
    partition's top rows before the single-partition exchange.
    """
    key = F.col("order_total_amount") if rank_by == "amount" else D.money_text("order_total_amount")
    ranked = orders.withColumn("_pm_key", key).withColumn("_pm_rnk", F.rank().over(Window.orderBy(F.col("_pm_key").desc())))
    return ranked.where(F.col("_pm_rnk") == n).select("order_id", "order_ref")


def nth_highest_order(m: Model, n: int = 2, rank_by: str = "amount") -> DataFrame:
    """Report of the orders of rank ``n``; they are stored once, and the detail joins run over these only."""
    shared_dir(m["purchase_orders"].sparkSession)
    chosen = orders_of_rank(m["purchase_orders"], n, rank_by).checkpoint()
    f = _order_frame(restrict_to_references(m, chosen), INVOICE_PREFIX).join(chosen.select("order_id"), "order_id", "left_semi")
    return f.select(
        D.order_number("order_ref").alias("order_reference"),
        D.month_label("order_date").alias("order_date"),
        F.col("_pm_title").alias("supplier_name"),
        D.money_text("order_total_amount").alias("order_total_amount"),
        code_name("status_id", ORDER_STATUS_CODES).alias("order_status"),
        F.col("invoice_references_concat").alias("invoice_references"),
    )


def supplier_order_summary(m: Model, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Per supplier with orders in the inclusive period: contact, formatted phones, order count and total.

    The count skips orders whose reference has no digit; the total does not.
    A contact number that cannot be formatted makes the job fail, naming it.
    """
    period = m["purchase_orders"].where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    totals = period.groupBy("supplier_id").agg(
        F.count_if(D.has_digit("order_ref")).alias("total_orders"),
        F.sum("order_total_amount").cast("decimal(20,2)").alias("order_total_amount"),
    )
    joined = m["suppliers"].join(totals, "supplier_id", "inner")

    def phone(c: str):
        return F.when(
            C.phone_invalid(c), F.raise_error(F.concat(F.lit("contact number cannot be formatted: "), F.col(c)))
        ).otherwise(C.format_phone(c)).cast("string")

    return joined.select(
        "supplier_name",
        "supp_contact_name",
        phone("supp_contact_1").alias("supp_contact_1"),
        phone("supp_contact_2").alias("supp_contact_2"),
        "total_orders",
        "order_total_amount",
    )
