"""Schemas, code lists and column rules of the purchase-order model.

The staging extract is seventeen nullable text columns. The model is six tables:
two fixed code lists (order and invoice status) and four keyed tables
(suppliers, purchase orders, order lines, invoices). Every model field is
declared nullable so that a write never rejects a row; the NOT NULL, unique,
width and foreign-key rules are checked by the audit jobs instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAGING_COLUMNS: tuple[str, ...] = (
    "order_ref",
    "order_date",
    "supplier_name",
    "supp_contact_name",
    "supp_address",
    "supp_contact_number",
    "supp_email",
    "order_total_amount",
    "order_description",
    "order_status",
    "order_line_amount",
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

INVOICE_COLUMNS: tuple[str, ...] = (
    "invoice_reference",
    "invoice_date",
    "invoice_status",
    "invoice_hold_reason",
    "invoice_amount",
    "invoice_description",
)

MONEY = T.DecimalType(10, 2)
PARSED_MONEY = T.DecimalType(38, 2)

# Order status codes: id and exact name.
ORDER_STATUS_CODES: tuple[tuple[int, str], ...] = ((1, "Open"), (2, "Closed"), (3, "Cancelled"), (4, "Received"))
# Invoice status codes: id and exact name.
INVOICE_STATUS_CODES: tuple[tuple[int, str], ...] = ((1, "Paid"), (2, "Pending"))

CANCELLED = 3
PAID = 1
PENDING = 2

# Length of a header reference in the extracts; longer references are lines.
REF_WIDTH = 10
# Characters of the smallest invoice reference kept by the detailed report.
INVOICE_PREFIX = 14
# The same two for sites with short order references.
SHORT_REF_WIDTH = 5
SHORT_INVOICE_PREFIX = 9
# Default report period of the supplier summary, both ends included.
PERIOD_START = "2022-01-01"
PERIOD_END = "2022-08-31"


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType(), True)


def _l(name: str) -> T.StructField:
    return T.StructField(name, T.LongType(), True)


CODE_SCHEMA = T.StructType([_l("status_id"), _s("status_name")])

SUPPLIERS_SCHEMA = T.StructType(
    [
        _l("supplier_id"),
        _s("supplier_name"),
        _s("supp_contact_name"),
        _s("supp_address"),
        _s("supp_contact_1"),
        _s("supp_contact_2"),
        _s("supp_email"),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        _l("order_id"),
        _s("order_ref"),
        _s("order_description"),
        T.StructField("order_total_amount", MONEY, True),
        _l("supplier_id"),
        T.StructField("order_date", T.DateType(), True),
        _l("status_id"),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        _l("order_line_id"),
        _l("order_id"),
        _s("order_description"),
        T.StructField("order_line_amount", MONEY, True),
        _l("status_id"),
        _s("order_line_ref"),
    ]
)

INVOICES_SCHEMA = T.StructType(
    [
        _l("invoice_id"),
        _s("invoice_reference"),
        T.StructField("invoice_date", T.DateType(), True),
        _l("status_id"),
        _s("invoice_hold_reason"),
        T.StructField("invoice_amount", MONEY, True),
        _s("invoice_description"),
        _l("order_line_id"),
    ]
)

MODEL_SCHEMAS: dict[str, T.StructType] = {
    "order_status": CODE_SCHEMA,
    "invoice_status": CODE_SCHEMA,
    "suppliers": SUPPLIERS_SCHEMA,
    "purchase_orders": ORDERS_SCHEMA,
    "order_lines": LINES_SCHEMA,
    "invoices": INVOICES_SCHEMA,
}

# Money column of each keyed table, summed by the load report.
MONEY_COLUMNS: dict[str, str] = {
    "purchase_orders": "order_total_amount",
    "order_lines": "order_line_amount",
    "invoices": "invoice_amount",
}

# Maximum widths in UTF-8 bytes of the model's text columns.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    "suppliers": {
        "supplier_name": 150,
        "supp_contact_name": 50,
        "supp_address": 200,
        "supp_contact_1": 15,
        "supp_contact_2": 15,
        "supp_email": 100,
    },
    "purchase_orders": {"order_ref": 20, "order_description": 1000},
    "order_lines": {"order_description": 1000, "order_line_ref": 50},
    "invoices": {"invoice_reference": 30, "invoice_hold_reason": 2000, "invoice_description": 1000},
}

# Money values must stay below this magnitude to fit decimal(10,2).
MONEY_LIMIT = 10**8

# Columns that must always hold a value.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "suppliers": ("supplier_id", "supplier_name"),
    "purchase_orders": ("order_id", "order_ref", "order_total_amount", "supplier_id", "order_date", "status_id"),
    "order_lines": ("order_line_id", "order_id", "order_line_amount", "status_id", "order_line_ref"),
    "invoices": ("invoice_id",),
}

# Key and unique columns.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "suppliers": ("supplier_id", "supp_email"),
    "purchase_orders": ("order_id",),
    "order_lines": ("order_line_id",),
    "invoices": ("invoice_id",),
}

# Foreign keys: (child table, child column, parent table or code list, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "status_id", "order_status", "status_id"),
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("order_lines", "status_id", "order_status", "status_id"),
    ("invoices", "status_id", "invoice_status", "status_id"),
    ("invoices", "order_line_id", "order_lines", "order_line_id"),
)

FINDING_SCHEMA = T.StructType(
    [_s("table_name"), _s("rule"), _s("column_name"), _s("value"), _l("n_rows")]
)
