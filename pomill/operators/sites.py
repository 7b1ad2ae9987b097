"""Loading the extracts of several sites into one model with a common supplier list.

Sites may use order references of different length, and the same reference may
mean different orders, so lines and invoices look for their parents among
their own site's only. Ids continue from site to site.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators import migrate as M
from pomill.operators.incremental import after_id, highest_id
from pomill.operators.keys import assign_ids
from pomill.operators.reports import Model, order_invoices
from pomill.session import shared_dir
from pomill.sources.model import conform, invoice_status, order_status


def migrate_sites(extracts: dict[str, tuple[DataFrame, int]]) -> tuple[Model, DataFrame]:
    """Load ``{name: (rows, width of a header's reference)}`` into one model; also return ``order_id, site``.

    The rules of the strict load hold for each extract, those on suppliers for
    all together. The first broken one raises :class:`MigrationError` with the
    extract and the stage, before anything is written.
    """
    every = reduce(DataFrame.unionByName, (rows for rows, _ in extracts.values()))
    spark = every.sparkSession
    shared_dir(spark)
    records = M.distinct_suppliers(every).checkpoint()
    M.fail_if_any("suppliers", M.supplier_findings(records), " and ".join(extracts))
    suppliers = assign_ids(records, "supplier_id", M.SUPPLIER_COLUMNS)

    tops = {"order_id": 0, "order_line_id": 0, "invoice_id": 0}

    def continued(table: DataFrame, id_col: str) -> DataFrame:
        numbered = after_id(table, id_col, tops[id_col])
        tops[id_col] = max(tops[id_col], highest_id(numbered, id_col))
        return numbered

    loaded = []
    for site, (rows, width) in extracts.items():
        staged = M.staged_orders(rows, suppliers, width).checkpoint()
        M.fail_if_any("orders", M.order_findings(staged), site)
        orders = continued(M.number_orders(staged), "order_id")
        staged = M.staged_lines(rows, orders, width).checkpoint()
        M.fail_if_any("lines", M.line_findings(staged, width), site)
        lines = continued(M.number_lines(staged), "order_line_id")
        staged = M.staged_invoices(rows, lines).checkpoint()
        M.fail_if_any("invoices", M.invoice_findings(staged), site)
        invoices = continued(M.number_invoices(staged), "invoice_id")
        loaded.append((orders, lines, invoices, orders.select("order_id", F.lit(site).alias("site"))))

    orders, lines, invoices, sites = (reduce(DataFrame.unionByName, tables) for tables in zip(*loaded))
    model = {
        "order_status": order_status(spark),
        "invoice_status": invoice_status(spark),
        "suppliers": conform(suppliers, "suppliers"),
        "purchase_orders": orders,
        "order_lines": lines,
        "invoices": invoices,
    }
    return model, sites


def supplier_totals(m: Model, order_sites: DataFrame) -> DataFrame:
    """Per supplier: from how many sites it is ordered, its orders with their total, and what was invoiced on them."""
    money = "decimal(38,2)"
    ordered = m["purchase_orders"].join(order_sites, "order_id").groupBy("supplier_id").agg(
        F.count_distinct("site").alias("n_sites"), F.count("*").alias("n_orders"), F.sum("order_total_amount").alias("ordered")
    )
    invoiced = order_invoices(m).join(m["purchase_orders"].select("order_id", "supplier_id"), "order_id").groupBy("supplier_id").agg(F.sum("invoice_amount").alias("invoiced"))
    number = lambda c: F.coalesce(c, F.lit(0))
    return m["suppliers"].select("supplier_id", "supplier_name").join(ordered, "supplier_id", "left").join(invoiced, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        number("n_sites").alias("n_sites"),
        number("n_orders").alias("n_orders"),
        number("ordered").cast(money).alias("order_total_amount"),
        number("invoiced").cast(money).alias("invoice_total"),
    )
