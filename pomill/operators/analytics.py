"""Analytics over the typed model: action counts, period totals, rankings, reconciliation, worklists.

All aggregates are plain grouped aggregates with map-side partial
aggregation, so a supplier holding a large share of orders is combined
before the shuffle. Top-k filters sit directly on a rank so Spark keeps only
each partition's top rows before moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.functions import display as D
from pomill.operators.keys import rank_descending
from pomill.operators.reports import Model, invoice_actions
from pomill.schema import CANCELLED, PAID, PENDING

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def action_counts(m: Model) -> DataFrame:
    """Orders per follow-up action."""
    return invoice_actions(m).groupBy("action").agg(F.count("*").alias("n_orders"))


def supplier_action_counts(m: Model) -> DataFrame:
    """Orders per supplier id and follow-up action."""
    orders = m["purchase_orders"].select("order_id", "supplier_id")
    return orders.join(invoice_actions(m), "order_id").groupBy("supplier_id", "action").agg(F.count("*").alias("n_orders"))


def monthly_order_totals(m: Model) -> DataFrame:
    """Per calendar month: orders, their total amount, and distinct suppliers ordered from."""
    month = F.trunc("order_date", "month").alias("month")
    return m["purchase_orders"].groupBy(month).agg(
        F.count("*").alias("n_orders"),
        F.sum("order_total_amount").cast("decimal(20,2)").alias("order_total_amount"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
    )


def supplier_monthly_totals(m: Model) -> DataFrame:
    """Per supplier id and calendar month: orders, numbered orders and total amount."""
    return m["purchase_orders"].groupBy("supplier_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count("*").alias("n_orders"),
        F.count_if(D.has_digit("order_ref")).alias("n_numbered"),
        F.sum("order_total_amount").cast("decimal(20,2)").alias("order_total_amount"),
    )


def top_suppliers_by_total(m: Model, k: int = 10) -> DataFrame:
    """Supplier ids ranked by total order amount, highest first, every id with rank ``k`` or better."""
    sums = m["purchase_orders"].groupBy("supplier_id").agg(
        F.sum("order_total_amount").cast("decimal(20,2)").alias("order_total_amount")
    )
    ranked = sums.withColumn("rnk", F.rank().over(Window.orderBy(F.col("order_total_amount").desc()))).where(F.col("rnk") <= k)
    names = m["suppliers"].select(F.col("supplier_id").alias("_pm_sid"), "supplier_name")
    return ranked.join(names, F.col("supplier_id") == F.col("_pm_sid"), "left").select(
        "supplier_id", "supplier_name", "order_total_amount", F.col("rnk").cast("int")
    )


def order_reconciliation(m: Model) -> DataFrame:
    """Per order: stated total beside the count and sum of its lines and of its lines' invoices."""
    lines = m["order_lines"]
    line_sums = lines.groupBy("order_id").agg(
        F.count("*").alias("n_lines"), F.sum("order_line_amount").cast("decimal(20,2)").alias("line_total")
    )
    inv = m["invoices"].select("order_line_id", "invoice_amount").join(lines.select("order_line_id", "order_id"), "order_line_id")
    inv_sums = inv.groupBy("order_id").agg(
        F.count("*").alias("n_invoices"), F.sum("invoice_amount").cast("decimal(20,2)").alias("invoice_total")
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return (
        m["purchase_orders"]
        .select("order_id", "order_ref", "order_total_amount")
        .join(line_sums, "order_id", "left")
        .join(inv_sums, "order_id", "left")
        .select(
            "order_id",
            "order_ref",
            "order_total_amount",
            F.coalesce("n_lines", F.lit(0).cast("bigint")).alias("n_lines"),
            F.coalesce("line_total", zero).alias("line_total"),
            F.coalesce("n_invoices", F.lit(0).cast("bigint")).alias("n_invoices"),
            F.coalesce("invoice_total", zero).alias("invoice_total"),
        )
    )


def nth_highest_order_per_supplier(m: Model, n: int = 2) -> DataFrame:
    """Per supplier id, the orders whose rank by total (gaps after ties) is ``n``."""
    w = Window.partitionBy("supplier_id").orderBy(F.col("order_total_amount").desc())
    ranked = m["purchase_orders"].withColumn("_pm_rnk", F.rank().over(w)).where(F.col("_pm_rnk") == n)
    return ranked.select("supplier_id", "order_id", "order_ref", "order_total_amount")


def rank_orders_by_total(m: Model) -> DataFrame:
    """Every order with its rank by total across all orders, highest first, gaps after ties."""
    orders = m["purchase_orders"].select("order_id", "order_total_amount")
    return rank_descending(orders, "order_total_amount", "rnk")


def follow_up_worklist(m: Model) -> DataFrame:
    """Pending invoices with their order, supplier and hold reason."""
    pending = m["invoices"].where(F.col("status_id") == PENDING)
    lines = m["order_lines"].select("order_line_id", F.col("order_id").alias("_pm_line_order"))
    orders = m["purchase_orders"].select("order_id", "order_ref", "supplier_id")
    suppliers = m["suppliers"].select(F.col("supplier_id").alias("_pm_sid"), "supplier_name")
    joined = (
        pending.join(lines, "order_line_id", "left")
        .join(orders, F.col("_pm_line_order") == F.col("order_id"), "left")
        .join(suppliers, F.col("supplier_id") == F.col("_pm_sid"), "left")
    )
    return joined.select(
        "invoice_id",
        "invoice_reference",
        "invoice_date",
        "invoice_amount",
        "invoice_hold_reason",
        "order_id",
        "order_ref",
        "supplier_id",
        "supplier_name",
    )


def invoices_before_order_date(m: Model) -> DataFrame:
    """Invoices dated before the order they bill, with how many days before."""
    lines = m["order_lines"].select("order_line_id", "order_id")
    orders = m["purchase_orders"].select("order_id", "order_date")
    joined = (
        m["invoices"]
        .where(F.col("invoice_date").isNotNull())
        .select("invoice_id", "invoice_date", "order_line_id")
        .join(lines, "order_line_id")
        .join(orders, "order_id")
        .where(F.col("invoice_date") < F.col("order_date"))
    )
    return joined.select(
        "invoice_id", "order_id", "invoice_date", "order_date", F.datediff("order_date", "invoice_date").alias("days_before")
    )


def repeated_line_refs(m: Model) -> DataFrame:
    """Line references held by several lines, and how their invoices spread over those lines."""
    lines = m["order_lines"].select("order_line_id", "order_line_ref")
    repeated = lines.groupBy("order_line_ref").agg(
        F.count("*").alias("n_lines"), F.max("order_line_id").alias("last_line_id")
    ).where(F.col("n_lines") > 1)
    members = lines.join(repeated.select("order_line_ref", "last_line_id"), "order_line_ref")
    inv = m["invoices"].select("order_line_id").join(members, "order_line_id")
    counts = inv.groupBy("order_line_ref").agg(
        F.count("*").alias("n_invoices"),
        F.count_if(F.col("order_line_id") == F.col("last_line_id")).alias("n_invoices_on_last"),
    )
    return (
        repeated.join(counts, "order_line_ref", "left")
        .fillna(0, ["n_invoices", "n_invoices_on_last"])
        .select("order_line_ref", "n_lines", "last_line_id", "n_invoices", "n_invoices_on_last")
    )


def order_total_quantiles(m: Model, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of order totals; each returned value is a stored total (rank error ~1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = m["purchase_orders"].agg(F.percentile_approx("order_total_amount", qs, accuracy).alias("v"))
    return approx.select(F.posexplode("v").alias("i", "order_total_amount")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("order_total_amount").cast("decimal(10,2)")
    )


def money_text_values(m: Model) -> DataFrame:
    """Distinct order totals and invoice amounts printed as the reports print money."""
    amounts = (
        m["purchase_orders"].select(F.col("order_total_amount").alias("amount"))
        .unionByName(m["invoices"].select(F.col("invoice_amount").alias("amount")))
        .where(F.col("amount").isNotNull())
        .distinct()
    )
    return amounts.select(F.col("amount").cast("decimal(10,2)"), D.money_text("amount").alias("text"))


def month_labels(m: Model) -> DataFrame:
    dates = m["purchase_orders"].select("order_date").distinct()
    return dates.select("order_date", D.month_label("order_date").alias("label"))


def order_numbers(m: Model) -> DataFrame:
    refs = m["purchase_orders"].select("order_ref").distinct()
    return refs.select("order_ref", D.order_number("order_ref").alias("order_number"))


def title_case_names(m: Model) -> DataFrame:
    names = m["suppliers"].select("supplier_name").distinct()
    return names.select("supplier_name", D.title_case("supplier_name").alias("title_name"))


def format_phones(m: Model) -> DataFrame:
    """Distinct stored contact numbers with their display form and a flag for lengths that cannot be formatted."""
    s = m["suppliers"]
    contacts = (
        s.select(F.col("supp_contact_1").alias("contact"))
        .unionByName(s.select(F.col("supp_contact_2").alias("contact")))
        .where(F.col("contact").isNotNull())
        .distinct()
    )
    return contacts.select("contact", C.format_phone("contact").alias("formatted"), C.phone_invalid("contact").alias("invalid"))


def supplier_directory(m: Model) -> DataFrame:
    """Display directory: title-cased name, formatted phones, a phone problem flag and email validity."""
    s = m["suppliers"]
    return s.select(
        "supplier_id",
        D.title_case("supplier_name").alias("display_name"),
        C.format_phone("supp_contact_1").alias("phone_1"),
        C.format_phone("supp_contact_2").alias("phone_2"),
        (C.phone_invalid("supp_contact_1") | C.phone_invalid("supp_contact_2")).alias("phone_invalid"),
        C.is_email("supp_email").alias("email_valid"),
    )


def line_invoice_mismatches(m: Model) -> DataFrame:
    """Invoices whose amount differs from the amount of the order line they sit on (both known)."""
    lines = m["order_lines"].select("order_line_id", "order_id", "order_line_ref", "order_line_amount")
    inv = m["invoices"].where(F.col("invoice_amount").isNotNull()).select("invoice_id", "order_line_id", "invoice_amount")
    joined = inv.join(lines, "order_line_id").where(F.col("invoice_amount") != F.col("order_line_amount"))
    return joined.select(
        "invoice_id",
        "order_line_id",
        "order_id",
        "order_line_ref",
        "order_line_amount",
        "invoice_amount",
        (F.col("invoice_amount") - F.col("order_line_amount")).cast("decimal(11,2)").alias("difference"),
    )


def supplier_invoice_status(m: Model) -> DataFrame:
    """Per supplier id of the orders billed: invoices and amounts that are paid, pending, or without a status."""
    lines = m["order_lines"].select("order_line_id", F.col("order_id").alias("_pm_line_order"))
    orders = m["purchase_orders"].select("order_id", "supplier_id")
    inv = (
        m["invoices"]
        .select("order_line_id", "status_id", "invoice_amount")
        .join(lines, "order_line_id")
        .join(orders, F.col("_pm_line_order") == F.col("order_id"))
    )
    amount = F.coalesce(F.col("invoice_amount"), F.lit(0))
    return inv.groupBy("supplier_id").agg(
        F.count_if(F.col("status_id") == 1).alias("n_paid"),
        F.sum(F.when(F.col("status_id") == 1, amount).otherwise(0)).cast("decimal(20,2)").alias("paid_amount"),
        F.count_if(F.col("status_id") == PENDING).alias("n_pending"),
        F.sum(F.when(F.col("status_id") == PENDING, amount).otherwise(0)).cast("decimal(20,2)").alias("pending_amount"),
        F.count_if(F.col("status_id").isNull()).alias("n_unset"),
    )


def invoice_lead_times(m: Model) -> DataFrame:
    """Per supplier id: orders with a dated invoice and the days from order date to each order's first invoice.

    ``n_orders`` counts those orders; ``min_days``, ``max_days`` and
    ``avg_days`` (rounded to two places) describe the lead times, which are
    negative for an invoice dated before its order.
    """
    lines = m["order_lines"].select("order_line_id", "order_id")
    first = (
        m["invoices"]
        .where(F.col("invoice_date").isNotNull())
        .select("order_line_id", "invoice_date")
        .join(lines, "order_line_id")
        .groupBy("order_id")
        .agg(F.min("invoice_date").alias("first_invoice"))
    )
    orders = m["purchase_orders"].select("order_id", "supplier_id", "order_date")
    lead = orders.join(first, "order_id").select("supplier_id", F.datediff("first_invoice", "order_date").alias("days"))
    return lead.groupBy("supplier_id").agg(
        F.count("*").alias("n_orders"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.round(F.sum("days") / F.count("*"), 2).alias("avg_days"),
    )


def _ordered_invoices(m: Model, how: str) -> DataFrame:
    """Invoices with ``order_id`` and ``supplier_id`` of the order that their line belongs to."""
    lines = m["order_lines"].select("order_line_id", "order_id")
    orders = m["purchase_orders"].select("order_id", "supplier_id")
    return m["invoices"].join(lines, "order_line_id", how).join(orders, "order_id", how)


def _total(amount, condition=None):
    """Sum of an amount over the rows where ``condition`` holds, 0.00 over none."""
    amount = F.coalesce(amount, F.lit(0))
    return F.sum(amount if condition is None else F.when(condition, amount).otherwise(0)).cast("decimal(20,2)")


def double_billed_invoices(m: Model) -> DataFrame:
    """Invoice references that one supplier billed more than once, and how much of that is paid.

    References are compared without outer spaces and in lower case. Invoices
    without a reference or an order are left out.
    """
    reference = F.lower(F.trim("invoice_reference"))
    paid = F.col("status_id") == PAID
    named = _ordered_invoices({**m, "invoices": m["invoices"].where(reference != "")}, "inner")
    return named.groupBy("supplier_id", reference.alias("invoice_reference")).agg(
        F.count("*").alias("n_invoices"),
        F.count_distinct("order_id").alias("n_orders"),
        _total(F.col("invoice_amount")).alias("invoice_total"),
        F.count_if(paid).alias("n_paid"),
        _total(F.col("invoice_amount"), paid).alias("paid_total"),
    ).where("n_invoices > 1")


def payables_aging(m: Model, as_of: str = "2023-12-31") -> DataFrame:
    """Per supplier, pending invoice money by its age in days on ``as_of``; later invoices are not yet due.

    Invoices that belong to no order share one row without a supplier.
    """
    day = F.lit(as_of).cast("date")
    pending = m["invoices"].where((F.col("status_id") == PENDING) & (F.col("invoice_date").isNull() | (F.col("invoice_date") <= day)))
    age, amount = F.datediff(day, "invoice_date"), F.col("invoice_amount")
    sums = _ordered_invoices({**m, "invoices": pending}, "left").groupBy("supplier_id").agg(
        F.count("*").alias("n_invoices"),
        _total(amount).alias("pending_total"),
        _total(amount, age <= 30).alias("days_0_30"),
        _total(amount, age.between(31, 60)).alias("days_31_60"),
        _total(amount, age.between(61, 90)).alias("days_61_90"),
        _total(amount, age > 90).alias("days_over_90"),
        _total(amount, age.isNull()).alias("undated"),
    )
    names = m["suppliers"].select("supplier_id", "supplier_name")
    return sums.join(names, "supplier_id", "left").select("supplier_id", "supplier_name", *sums.columns[1:])


def uninvoiced_by_month(m: Model) -> DataFrame:
    """Per supplier and month end: what was ordered so far, what of it was invoiced, and what is open.

    Amounts are summed up per supplier and month before they are added up over
    time, so a supplier's window holds one row for each month only.
    """
    sum_type = "decimal(20,2)"
    last = m["purchase_orders"].agg(F.trunc(F.max("order_date"), "month")).first()[0]
    orders = m["purchase_orders"].select("order_id", "supplier_id", "order_date")
    lines = m["order_lines"].where(~F.col("status_id").eqNullSafe(CANCELLED)).join(orders, "order_id")
    lines = lines.select("order_line_id", "supplier_id", "order_date", "order_line_amount")
    billed = m["invoices"].select("order_line_id", "invoice_date", "invoice_amount").join(lines, "order_line_id")
    none = F.lit(None).cast("decimal(10,2)")
    entries = lines.select("supplier_id", "order_date", F.col("order_date").alias("day"), F.col("order_line_amount").alias("ordered"), none.alias("invoiced")).unionByName(
        billed.select("supplier_id", "order_date", F.coalesce("invoice_date", "order_date").alias("day"), none.alias("ordered"), F.col("invoice_amount").alias("invoiced"))
    )
    monthly = entries.groupBy("supplier_id", F.trunc("day", "month").alias("month")).agg(
        F.min("order_date").alias("first"), F.sum("ordered").alias("ordered"), F.sum("invoiced").alias("invoiced")
    )
    # A supplier's months begin with its first order; what was invoiced before counts from there.
    begin = F.trunc(F.min("first").over(Window.partitionBy("supplier_id")), "month")
    placed = monthly.withColumn("begin", begin).withColumn("month", F.greatest("month", "begin"))
    months = placed.groupBy("supplier_id").agg(F.min("begin").alias("begin")).select(
        "supplier_id", F.explode(F.sequence("begin", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    sums = placed.groupBy("supplier_id", "month").agg(F.sum("ordered").alias("ordered"), F.sum("invoiced").alias("invoiced"))
    so_far = Window.partitionBy("supplier_id").orderBy("month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(sum_type)
    return (
        months.join(sums, ["supplier_id", "month"], "left")
        .select("supplier_id", "month", total("ordered").alias("ordered_total"), total("invoiced").alias("invoiced_total"))
        .withColumn("open_total", (F.col("ordered_total") - F.col("invoiced_total")).cast(sum_type))
    )
