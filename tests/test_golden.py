"""The golden extract: a hand-made load with hand-derived model and report outputs (reference widths 5 and 9)."""

from decimal import Decimal

import pytest

from fixtures import golden
from pomill.operators import migrate as M
from pomill.operators import reports as R

W = 5


@pytest.fixture(scope="module")
def model(spark):
    return M.migrate(golden(spark), ref_width=W)


def test_model_sizes(model):
    counts = {t: df.count() for t, df in model.items()}
    assert counts == {"order_status": 4, "invoice_status": 2, "suppliers": 3, "purchase_orders": 4, "order_lines": 5, "invoices": 5}


def test_suppliers(model):
    rows = [tuple(r) for r in model["suppliers"].orderBy("supplier_id").collect()]
    assert rows == [
        (1, "ACME TRADE-CO LTD", "Ann Lee", "1 Main St", "50123145", "2511000", "ann@example.com"),
        (2, "CASK LTD", "Cy Roy", "3 Dock Ln", None, None, "cy_at_example.com"),
        (3, "bolt & nut", "Bo Chan", "2 Side Rd", "4667788", None, None),
    ]


def test_shared_reference_invoices_sit_on_last_line(model):
    lines = {r.order_line_ref: r.order_line_id for r in model["order_lines"].where("order_line_ref = 'PO002-1'").collect()}
    on = [r.order_line_id for r in model["invoices"].where("invoice_reference = 'INV_PO002.1'").collect()]
    assert len(on) == 2 and set(on) == {max(r.order_line_id for r in model["order_lines"].where("order_line_ref = 'PO002-1'").collect())}
    assert lines


def test_rollup(model):
    rows = {r.order_ref: tuple(r) for r in R.order_invoice_rollup(model, 9).collect()}
    assert rows["PO001"] == ("PO001", Decimal("10000.00"), "INV_PO001", "INV_PO001.2|INV_PO001.1")
    assert rows["PO002"] == ("PO002", Decimal("5000.00"), "INV_PO002", "INV_PO002.1|INV_PO002.1")
    assert rows["PO003"] == ("PO003", Decimal("0.00"), None, None)


def test_order_summary_in_order(model):
    rows = [tuple(r) for r in R.order_summary(model).collect()]
    assert rows == [
        (4, "SEP-2022", "CASK LTD", "12,000.00", Decimal("12000.00"), "Cancelled", None, None, "Unknown Status"),
        (2, "AUG-2022", "ACME TRADE-CO LTD", "9,500.00", Decimal("9500.00"), "Open", "INV_PO002.1", "5,000.00", "To follow up"),
        (1, "JAN-2022", "ACME TRADE-CO LTD", "10,000.00", Decimal("10000.00"), "Closed", "INV_PO001.1", "10,000.00", "OK"),
        (3, "JAN-2022", "bolt & nut", "820.50", Decimal("820.50"), "Open", None, ".00", "To verify"),
    ]


def test_second_highest_both_rankings(model):
    by_amount = [tuple(r) for r in R.nth_highest_order(model, 2, "amount").collect()]
    assert by_amount == [(1, "JAN-2022", "Acme Trade-Co Ltd", "10,000.00", "Closed", "INV_PO001.2|INV_PO001.1")]
    by_text = [tuple(r) for r in R.nth_highest_order(model, 2, "text").collect()]
    assert by_text == [(3, "JAN-2022", "Bolt & Nut", "820.50", "Open", None)]


def test_supplier_order_summary(model):
    rows = sorted(tuple(r) for r in R.supplier_order_summary(model).collect())
    assert rows == [
        ("ACME TRADE-CO LTD", "Ann Lee", "5012-3145", "251-1000", 2, Decimal("19500.00")),
        ("bolt & nut", "Bo Chan", "466-7788", None, 1, Decimal("820.50")),
    ]


def test_tie_for_first_leaves_no_second(spark):
    m = M.migrate(golden(spark, extra=[9]), ref_width=W)
    assert m["purchase_orders"].count() == 5
    assert R.nth_highest_order(m, 2, "amount").count() == 0


FAILURES = [
    ({11: {"supplier_name": None}}, None, "suppliers"),
    ({2: {"supp_address": "9 Other St"}}, None, "suppliers"),
    ({8: {"supp_contact_name": "x" * 51}, 7: {"supp_contact_name": "x" * 51}, 10: {"supp_contact_name": "x" * 51}}, None, "suppliers"),
    ({8: {"supp_address": "9 Other St"}}, None, "orders"),
    ({1: {"order_date": "2022-01-03"}}, None, "orders"),
    ({1: {"order_total_amount": "n/a"}}, None, "orders"),
    ({1: {"order_status": "Draft"}}, None, "lines"),
    ({}, [1], "lines"),
    ({2: {"order_status": "Draft"}}, None, "lines"),
    ({2: {"order_line_amount": "n/a"}}, None, "lines"),
    ({9: {"invoice_date": "junk"}}, None, "invoices"),
    ({2: {"invoice_amount": "100,000,000"}}, None, "invoices"),
]


@pytest.mark.parametrize("changes, extra, stage", FAILURES)
def test_failing_stage_is_named(spark, changes, extra, stage):
    with pytest.raises(M.MigrationError) as err:
        M.migrate(golden(spark, changes, extra), ref_width=W)
    assert err.value.stage == stage


def test_passing_variations(spark):
    m = M.migrate(golden(spark, {10: {"order_date": "junk"}}), ref_width=W)
    assert m["purchase_orders"].count() == 4
    m = M.migrate(golden(spark, {2: {"invoice_status": "paid"}}), ref_width=W)
    actions = {r.order_id: r.action for r in R.invoice_actions(m).collect()}
    order_1 = m["purchase_orders"].where("order_ref = 'PO001'").first().order_id
    assert actions[order_1] == "To verify"


def test_unformattable_phone_fails_the_period_report(spark):
    m = M.migrate(golden(spark, {7: {"supp_contact_number": "123"}, 8: {"supp_contact_number": "123"}, 10: {"supp_contact_number": "123"}}), ref_width=W)
    with pytest.raises(Exception, match="123"):
        R.supplier_order_summary(m).collect()
