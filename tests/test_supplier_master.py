"""Merged suppliers, closest known names and supplier history. All suppliers here are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pomill.operators.history import dated_headers, dated_versions, headers_with_version, supplier_versions
from pomill.operators.merging import kept_ids, merged_suppliers, repointed_orders, with_order_totals
from pomill.operators import names
from pomill.operators.names import match_supplier_names
from pomill.schema import ORDERS_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA, SUPPLIERS_SCHEMA

ONE = [
    (4, "Acme  Ltd", None, None, "5550001", None, "b@acme.example"),
    (2, "ACME LTD ", "Bo", None, None, None, "A@acme.example"),
    (9, "Other name", "Cy", "3 Dock Ln", "5550001", "5550002", None),
    (3, "Borel", None, None, None, None, None),
]


def orders(spark, rows):
    return spark.createDataFrame([(i, f"PO{i}", None, Decimal(total), supplier, dt.date(2022, 1, 1), 1) for i, supplier, total in rows], ORDERS_SCHEMA)


def test_merged_record_takes_each_value_from_the_smallest_id_that_has_it(spark):
    suppliers = spark.createDataFrame(ONE, SUPPLIERS_SCHEMA)
    kept = kept_ids(suppliers)
    merged = merged_suppliers(suppliers, kept)
    moved = repointed_orders(orders(spark, [(1, 9, "10.50"), (2, 4, "1.00"), (3, 77, "5.00")]), kept)
    assert {r.order_id: r.supplier_id for r in moved.collect()} == {1: 2, 2: 2, 3: 77}
    assert sorted(map(tuple, with_order_totals(merged, moved).collect())) == [
        (2, "ACME LTD ", "Bo", "3 Dock Ln", "5550001", "5550002", "A@acme.example", 3, 2, Decimal("11.50")),
        (3, "Borel", None, None, None, None, None, 1, 0, Decimal("0.00")),
    ]


def test_merging_again_changes_no_supplier(spark, small_dir):
    suppliers = spark.read.schema(SUPPLIERS_SCHEMA).parquet(f"{small_dir}/po_suppliers.parquet").unionByName(spark.createDataFrame([(i + 10**6, *r) for i, *r in ONE], SUPPLIERS_SCHEMA))
    once = merged_suppliers(suppliers, kept_ids(suppliers))
    assert sum(r.n_records for r in once.collect()) == suppliers.count()
    once = once.drop("n_records")
    twice = merged_suppliers(once, kept_ids(once)).drop("n_records")
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_names_equal_all_pairs_compared(spark):
    rng = random.Random(3)
    known = ["Ab", "a", "Castel & Co", "castel & co", "Sånmél Dånbår", "aaaaaaaa", " ", "Kerdol Bermol SARL"] + ["".join(rng.choices("abcé ", k=rng.randrange(1, 12))) for _ in range(60)]
    suppliers = [(k + 1, n, *[None] * 5) for k, n in enumerate(known)]
    asked = ["A", "ab ", "CASTEL  & CO", "Kastel & Co", "Sanmel Danbar", "aaaaaa", "aaaaaaaaaab", "", "  ", None, "Ab", "zzz"]
    asked += ["".join(rng.choices("abcé ", k=rng.randrange(1, 12))) for _ in range(80)]
    stg = spark.createDataFrame([tuple(n if c == "supplier_name" else None for c in STAGING_COLUMNS) for n in asked], STAGING_SCHEMA)
    form = lambda n: " ".join(p for p in n.split(" ") if p).lower()
    expected = {}
    for name in {n for n in asked if n and form(n) and n not in known}:
        reach = [(edits(form(name), form(k)), i, k) for i, k, *_ in suppliers if form(k)]
        reach = [r for r in reach if 4 * r[0] <= max(len(form(name)), len(form(r[2])))]
        best = min(reach, default=(None, None, None))
        expected[name] = (asked.count(name), best[1], best[2], best[0])
    got = match_supplier_names(stg, spark.createDataFrame(suppliers, SUPPLIERS_SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def header(day, phone, email="x@acme.example", status="Open", ref="PO00000001"):
    row = dict(order_ref=ref, order_date=day, supplier_name="Acme", supp_contact_number=phone, supp_email=email, order_status=status)
    return tuple(row.get(c) for c in STAGING_COLUMNS)


def test_history_follows_the_record_of_most_headers_of_a_day(spark):
    rows = [
        header("01-01-2022", "5550001"),
        header("02-01-2022", "5550002"), header("02-01-2022", "5550001"), header("02-01-2022", "5550002"),
        header("05-01-2022", "555 0002"),  # the same number written otherwise
        header("09-01-2022", "5550001"), header("09-01-2022", None),  # a tie, which the NULL loses
        header("junk", "5550009"), header("10-01-2022", "5550009", status="Draft"), header("10-01-2022", "5550009", ref="PO00000001-1"),
    ]
    headers = dated_headers(spark.createDataFrame(rows, STAGING_SCHEMA))
    days = dated_versions(headers)
    found = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.supp_contact_1, r.n_orders) for r in supplier_versions(days).orderBy("valid_from").collect()]
    assert found == [(1, 1, "5550001", 1), (2, 8, "5550002", 4), (9, None, "5550001", 2)]
    shown = headers_with_version(headers, days).collect()
    assert sorted((r.order_date.day, r.supp_contact_1) for r in shown) == [(1, "5550001"), *[(2, "5550002")] * 3, (5, "5550002"), (9, "5550001"), (9, "5550001")]


def test_days_of_suppliers_are_not_broadcast(spark):
    headers = dated_headers(spark.createDataFrame([header("01-01-2022", "5550001")], STAGING_SCHEMA))
    plan = headers_with_version(headers, dated_versions(headers))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_with_a_close_match_are_not_compared_further(spark, monkeypatch):
    asked, known = ["Kastel Bermol & Co", "Sanmel Danbar Ltd"], ["Castel Bermol & Co", "Castor Bermal & Co", "Sonmal Danber Ltd"]
    compared = []
    within = names._within
    monkeypatch.setattr(names, "_within", lambda left, right, edits, percent: compared.append({r.form for r in left.collect()}) or within(left, right, edits, percent))
    stg = spark.createDataFrame([tuple(n if c == "supplier_name" else None for c in STAGING_COLUMNS) for n in asked], STAGING_SCHEMA)
    got = match_supplier_names(stg, spark.createDataFrame([(k, n, *[None] * 5) for k, n in enumerate(known)], SUPPLIERS_SCHEMA))
    assert {r.supplier_name: (r.known_name, r.edits) for r in got.collect()} == {asked[0]: (known[0], 1), asked[1]: (known[2], 3)}
    assert [len(forms) for forms in compared] == [2, 1, 1, 0]
