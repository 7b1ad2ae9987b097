"""Audits over a small built model with one injected fault of each kind. All rows are made up for the test."""

import datetime as dt
from decimal import Decimal

from pomill.operators import audit as A
from pomill.schema import INVOICES_SCHEMA, LINES_SCHEMA, ORDERS_SCHEMA, SUPPLIERS_SCHEMA
from pomill.sources.model import invoice_status, order_status

D = dt.date(2022, 1, 3)


def model(spark):
    suppliers = spark.createDataFrame(
        [
            (1, "Acme", "Ann", "1 Main St", "1234567", None, "a@x.org"),
            (2, "Bolt", "B" * 51, "2 Side Rd", None, None, "a@x.org"),
            (2, "Cask", "Cy", "3 Dock Ln", None, None, None),
            (3, None, "Dee", None, None, None, None),
        ],
        SUPPLIERS_SCHEMA,
    )
    orders = spark.createDataFrame(
        [
            (10, "PO00000010", None, Decimal("100.00"), 1, D, 1),
            (11, "PO00000011", "é" * 501, Decimal("99999999.99"), 9, D, 5),
            (12, None, None, Decimal("1.00"), 1, None, 2),
        ],
        ORDERS_SCHEMA,
    )
    lines = spark.createDataFrame(
        [(100, 10, None, Decimal("50.00"), 1, "PO00000010-1"), (101, 77, None, Decimal("5.00"), 7, "PO00000077-1")],
        LINES_SCHEMA,
    )
    invoices = spark.createDataFrame(
        [(1000, "INV_1", D, 1, None, Decimal("50.00"), None, 100), (1001, None, None, 3, None, None, None, 555), (1001, None, None, None, None, None, None, 100)],
        INVOICES_SCHEMA,
    )
    return {
        "suppliers": suppliers,
        "purchase_orders": orders,
        "order_lines": lines,
        "invoices": invoices,
        "order_status": order_status(spark),
        "invoice_status": invoice_status(spark),
    }


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_unique(spark):
    assert rows(A.model_unique(model(spark))) == [
        ("invoices", "unique", "invoice_id", "1001", 2),
        ("suppliers", "unique", "supp_email", "a@x.org", 2),
        ("suppliers", "unique", "supplier_id", "2", 2),
    ]


def test_not_null(spark):
    assert rows(A.model_not_null(model(spark))) == [
        ("purchase_orders", "not_null", "order_date", None, 1),
        ("purchase_orders", "not_null", "order_ref", None, 1),
        ("suppliers", "not_null", "supplier_name", None, 1),
    ]


def test_foreign_keys(spark):
    assert rows(A.model_foreign_keys(model(spark))) == [
        ("invoices", "foreign_key", "order_line_id", "555", 1),
        ("invoices", "foreign_key", "status_id", "3", 1),
        ("order_lines", "foreign_key", "order_id", "77", 1),
        ("order_lines", "foreign_key", "status_id", "7", 1),
        ("purchase_orders", "foreign_key", "status_id", "5", 1),
        ("purchase_orders", "foreign_key", "supplier_id", "9", 1),
    ]


def test_bounds_count_bytes(spark):
    found = rows(A.model_bounds(model(spark)))
    assert ("suppliers", "width", "supp_contact_name", "B" * 51, 1) in found
    assert ("purchase_orders", "width", "order_description", "é" * 501, 1) in found
    assert len(found) == 2


def test_audit_model_is_the_union(spark):
    m = model(spark)
    parts = rows(A.model_unique(m)) + rows(A.model_not_null(m)) + rows(A.model_foreign_keys(m)) + rows(A.model_bounds(m))
    assert rows(A.audit_model(m)) == sorted(parts)


def test_money_limit(spark):
    m = model(spark)
    big = m["purchase_orders"].withColumn("order_total_amount", m["purchase_orders"]["order_total_amount"] * 2)
    found = rows(A.model_bounds({**m, "purchase_orders": big}))
    assert ("purchase_orders", "money", "order_total_amount", "199999999.98", 1) in found


def test_references_are_checked_without_sorting_both_tables(spark):
    plan = A.audit_foreign_key(model(spark)["invoices"], "invoices", "order_line_id", model(spark)["order_lines"], "order_line_id")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Join" not in plan and "Sort" not in plan
