"""Small hand-built extracts for tests. Every supplier, order and contact here is made up for the tests."""

from __future__ import annotations

from pomill.schema import STAGING_COLUMNS

SUPPLIERS = {
    "A": ("ACME TRADE-CO LTD", "Ann Lee", "1 Main St", "5o12 3I45, 2S1.l000", "ann@example.com"),
    "B": ("bolt & nut", "Bo Chan", "2 Side Rd", "466 7788", None),
    "C": ("CASK LTD", "Cy Roy", "3 Dock Ln", None, "cy_at_example.com"),
}

# (supplier, order_ref, order_date, order_total_amount, order_status, order_line_amount,
#  invoice_reference, invoice_date, invoice_status, invoice_amount)
GOLDEN = [
    ("A", "PO001", "03-JAN-2022", "10,000", "Closed", None, None, None, None, None),
    ("A", "PO001-1", None, None, "Received", "6,0o0", "INV_PO001.2", "15-02-2022", "Paid", "6,000"),
    ("A", "PO001-2", None, None, "Received", "4,000", "INV_PO001.1", "28/02/2022", "Paid", "4,OOO"),
    ("A", "PO002", "31-08-2022", "9,S00", "Open", None, None, None, None, None),
    ("A", "PO002-1", None, None, "Received", "9,000", "INV_PO002.1", "1-9-2022", "Pending", "5,000"),
    ("A", "PO002-1", None, None, "Received", "500", "INV_PO002.1", "2-9-2022", "Paid", "n/a"),
    ("B", "PO003", "01/01/2022", "82o.5", "Open", None, None, None, None, None),
    ("B", "PO003-1", None, None, "Open", "820.50", None, None, None, None),
    ("C", "PO004", "01-SEP-2022", "I2,000", "Cancelled", None, "INV_PO004.1", "02-SEP-2022", "Paid", "1"),
    ("B", "PO005", "05-05-2022", "700", "Draft", None, None, None, None, None),
    ("C", "PO6", "05-05-2022", "50", "Open", None, None, None, None, None),
]


def staging_row(supplier, ref, odate, total, status, line_amount, inv_ref, inv_date, inv_status, inv_amount, **over):
    name, contact, address, phone, email = SUPPLIERS[supplier]
    row = {c: None for c in STAGING_COLUMNS}
    row.update(
        order_ref=ref,
        order_date=odate,
        supplier_name=name,
        supp_contact_name=contact,
        supp_address=address,
        supp_contact_number=phone,
        supp_email=email,
        order_total_amount=total,
        order_description=f"Goods for {ref}",
        order_status=status,
        order_line_amount=line_amount,
        invoice_reference=inv_ref,
        invoice_date=inv_date,
        invoice_status=inv_status,
        invoice_amount=inv_amount,
    )
    row.update(over)
    return tuple(row[c] for c in STAGING_COLUMNS)


def golden_rows(changes: dict[int, dict] | None = None, extra: list[int] | None = None):
    """The golden extract; ``changes`` overrides columns of 1-based rows, ``extra`` repeats rows."""
    rows = []
    for i, spec in enumerate(GOLDEN, start=1):
        rows.append(staging_row(*spec, **(changes or {}).get(i, {})))
    for i in extra or []:
        rows.append(rows[i - 1])
    return rows


def golden(spark, changes=None, extra=None):
    from pomill.schema import STAGING_SCHEMA

    return spark.createDataFrame(golden_rows(changes, extra), STAGING_SCHEMA)
