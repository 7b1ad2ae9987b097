"""Invoices that explain an excess, and invoices given back to their lines. All amounts are made up for the tests."""

import random
from decimal import Decimal
from itertools import combinations

import pytest
from fixtures import golden
from pomill.operators import migrate as M
from pomill.operators.disputes import explain_overbilling, fewest_adding_up
from pomill.operators.relink import relink_invoices, relinked
from pomill.schema import INVOICES_SCHEMA, LINES_SCHEMA


def by_brute_force(amounts, target):
    for size in range(1, len(amounts) + 1):
        for chosen in combinations(range(len(amounts)), size):
            if sum(amounts[i] for i in chosen) == target:
                return list(chosen)
    return None


def test_fewest_and_earliest_amounts_equal_all_sets_tried():
    rng = random.Random(7)
    for _ in range(600):
        top = rng.choice([4, 12, 60])
        amounts = [rng.randrange(1, top) for _ in range(rng.randrange(0, 11))]
        target = rng.randrange(1, 4 * top)
        assert fewest_adding_up(amounts, target) == by_brute_force(amounts, target), (amounts, target)


def test_a_set_among_very_many_invoices_is_found():
    rng = random.Random(1)
    amounts = [2 * rng.randrange(1, 10**6) for _ in range(150)] + [33, 41, 27]
    assert fewest_adding_up(amounts, 101) == [150, 151, 152]


def test_overbilled_orders_of_an_extract(spark):
    # Order PO001 is stated at 10,000.00 and billed 6,000.00 + 4,000.00 + 4,000.00.
    model = M.migrate(golden(spark, extra=[3]), 5)
    found = {r.order_ref: r for r in explain_overbilling(model).collect()}
    assert set(found) == {"PO001"}
    row = found["PO001"]
    assert (row.invoice_total, row.excess, row.invoice_references) == (Decimal("14000.00"), Decimal("4000.00"), ["INV_PO001.1"])
    first = model["invoices"].where("invoice_reference = 'INV_PO001.1'").agg({"invoice_id": "min"}).first()[0]
    assert row.invoice_ids == [first]


LINES = [(1, "A-1", "5.00"), (2, "A-1", "7.00"), (3, "A-1", "7.00"), (4, "B-1", "1.00"), (5, "C-1", "2.00"), (6, "C-1", "3.00")]
INVOICES = [(1, "7.00", 3), (2, None, 3), (3, "7.00", 3), (4, "9.00", 3), (5, "1.00", 4), (6, "3.00", 6), (7, "1.00", 99)]


@pytest.fixture
def shared(spark):
    lines = spark.createDataFrame([(i, 1, None, Decimal(a), 1, ref) for i, ref, a in LINES], LINES_SCHEMA)
    invoices = spark.createDataFrame([(i, None, None, 1, None, a and Decimal(a), None, line) for i, a, line in INVOICES], INVOICES_SCHEMA)
    return lines, invoices


def test_invoices_pair_with_lines_by_amount_and_then_in_order(shared):
    moves = {r.invoice_id: (r.order_line_id, r.matched_by) for r in relink_invoices(*shared).collect()}
    assert moves == {1: (2, "amount"), 3: (3, "amount"), 2: (1, "order"), 4: (3, "kept"), 5: (4, "kept"), 6: (6, "amount"), 7: (99, "kept")}


def test_pairing_again_moves_nothing(shared):
    lines, invoices = shared
    again = relink_invoices(lines, relinked(invoices, relink_invoices(lines, invoices)))
    assert again.where("old_line_id != order_line_id").isEmpty()
