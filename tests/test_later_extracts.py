"""Reports and models that go on after the first load: report updates, several sites, lines that wait for their header."""

import os
import re

import pytest
from fixtures import golden, golden_rows
from pomill.operators import changes as U
from pomill.operators import incremental as I
from pomill.operators import migrate as M
from pomill.operators import reports as R
from pomill.operators.sites import migrate_sites, supplier_totals
from pomill.plans import extract_jobs
from pomill.schema import STAGING_SCHEMA
from pomill.streaming import jobs as J


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_updated_report_equals_a_new_one(spark, tmp_path):
    # A second invoice for PO001-1 arrives, and an order PO009 of another month.
    later = golden_rows({2: dict(invoice_reference="INV_PO001.9", invoice_status="Pending"), 1: dict(order_ref="PO009", order_date="01-05-2022")})
    late = spark.createDataFrame([later[1], later[0]], STAGING_SCHEMA)
    loaded, before, _ = I.quarantine_load(golden(spark), 5)
    before = {t: df.checkpoint() for t, df in before.items()}
    after, held = I.migrate_increment(before, loaded, late, 5)
    assert held.isEmpty()
    path = str(tmp_path / "report")
    U.write_report(R.keyed_order_details(before, 9), path)
    changed = U.changed_rows(U.read_report(spark, path), before, after, 9).checkpoint()
    assert {(r.order_ref, r.change, r.action_before, r.action_after) for r in U.change_list(changed).collect()} == {
        ("PO001", "changed", "OK", "To follow up"),
        ("PO009", "new", None, "Unknown Status"),
    }
    U.update_report(spark, path, changed)
    assert rows_of(U.read_report(spark, path)) == rows_of(R.keyed_order_details(after, 9))
    # Orders of 2022-01 and 2022-08 stand; only the first month, and the new one, have a second version.
    assert len(os.listdir(f"{path}/rows")) == 2
    second = max(os.listdir(f"{path}/rows"))
    assert {d for d in os.listdir(f"{path}/rows/{second}") if d.startswith("month")} == {"month=2022-01", "month=2022-05"}
    plan = U.read_report(spark, path, ["2022-05"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(month#\d+ = 2022-05\)", plan)


def test_report_of_short_references(spark, tmp_path):
    golden(spark).write.parquet(f"{tmp_path}/order_mgt_short.parquet")
    report = extract_jobs.report_from_extract(spark, str(tmp_path)).collect()
    assert [(r.order_reference, r.order_total_amount, r.invoice_reference, r.action) for r in report] == [
        (2, "9,500.00", "INV_PO002", "To follow up"),
        (1, "10,000.00", "INV_PO001", "OK"),
        (3, "820.50", None, "To verify"),
    ]
    assert [r.order_reference for r in extract_jobs.report_from_extract(spark, str(tmp_path), start="2022-01-02", end="2022-08-30").collect()] == [1]


def test_sites_share_suppliers_but_not_references(spark):
    extract = golden(spark)
    model, sites = migrate_sites({"north": (extract, 5), "south": (extract, 5)})
    alone = M.migrate(extract, 5)
    assert model["suppliers"].count() == alone["suppliers"].count()
    for table, key in (("purchase_orders", "order_id"), ("order_lines", "order_line_id"), ("invoices", "invoice_id")):
        ids = [r[0] for r in model[table].select(key).collect()]
        assert sorted(ids) == list(range(1, 2 * alone[table].count() + 1))
    orders = {r.order_id: r.site for r in sites.collect()}
    for r in model["order_lines"].join(model["purchase_orders"].select("order_id", "order_ref"), "order_id").collect():
        assert r.order_line_ref.startswith(r.order_ref) and orders[r.order_id] == ("north" if r.order_line_id <= 5 else "south")
    totals = {r.supplier_name: (r.n_sites, r.n_orders, str(r.order_total_amount), str(r.invoice_total)) for r in supplier_totals(model, sites).collect()}
    assert totals == {"ACME TRADE-CO LTD": (2, 4, "39000.00", "30000.00"), "bolt & nut": (2, 2, "1641.00", "0.00"), "CASK LTD": (2, 2, "24000.00", "0.00")}


def test_a_broken_rule_names_extract_and_stage(spark):
    with pytest.raises(M.MigrationError, match="migration of south failed at stage orders"):
        migrate_sites({"north": (golden(spark), 5), "south": (golden(spark, {1: dict(order_date="junk")}), 5)})


def test_lines_wait_for_their_header_whatever_the_order_of_files(spark, tmp_path):
    # PO002 has an unreadable line amount; the header of PO001 comes last, that of PO007 never.
    rows = golden_rows({6: dict(order_line_amount="n/a")})
    rows.append(golden_rows({2: dict(order_ref="PO007-1")})[1])
    header, others = rows[:1], rows[1:]
    reports = []
    for name, files in (("late", [others, header]), ("early", [header, others[:4], others[4:]])):
        for k, part in enumerate(files):
            spark.createDataFrame(part, STAGING_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/in")
            # Each run stops when it has taken in what is there, and the next one goes on from it.
            out = J.partial_migrate_stream(spark, f"{tmp_path}/{name}/in", f"{tmp_path}/{name}/landed", f"{tmp_path}/{name}/tables", f"{tmp_path}/{name}/ck", 5)
            report = {r.table_name: r.n_rows for r in out.collect()}
            if name == "late" and k == 0:
                assert (report["purchase_orders"], report["order_lines"], report["waiting"], report["quarantine"]) == (3, 2, 3, 1)
        reports.append(report)
    assert reports[0] == reports[1]
    assert reports[0] == {"order_status": 4, "invoice_status": 2, "suppliers": 3, "purchase_orders": 4, "order_lines": 4, "invoices": 4, "waiting": 1, "quarantine": 1}
    waiting = spark.read.parquet(f"{J.latest_tables(spark, f'{tmp_path}/late/tables')}/waiting")
    assert [r.order_ref for r in waiting.collect()] == ["PO007-1"]


def test_a_stream_without_files_gives_empty_tables(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    out = J.partial_migrate_stream(spark, f"{tmp_path}/in", f"{tmp_path}/l", f"{tmp_path}/t", f"{tmp_path}/c", 5)
    assert {r.table_name: r.n_rows for r in out.collect()}["waiting"] == 0


def test_passes_over_bad_rows_store_only_what_the_rules_need(spark, monkeypatch):
    # The header of PO001 has no readable date, so its two lines follow in a second pass.
    stored = []
    settled = I.settled
    monkeypatch.setattr(I, "settled", lambda df: stored.append(df.columns) or settled(df))
    kept, findings = I.set_aside(I._with_row_ids(golden(spark, {1: dict(order_date="junk")})), 5)
    assert sorted((r.rule, r["pass"]) for r in findings.collect()) == [("bad_order_date", 1), ("no_parent", 2), ("no_parent", 2)]
    assert kept.count() == len(golden_rows()) - 3
    # Whole rows are stored when they get their numbers and when they are parted, whatever the number of passes.
    assert sum("invoice_description" in columns for columns in stored) == 2 and len(stored) > 4


def test_a_later_extract_does_not_store_the_earlier_rows_again(spark, monkeypatch):
    loaded, model, _ = I.quarantine_load(golden(spark), 5)
    late = spark.createDataFrame([golden_rows({2: dict(order_ref="PO001-9")})[1]], STAGING_SCHEMA)
    sizes = []
    settled = I.settled
    monkeypatch.setattr(I, "settled", lambda df: sizes.append(df.count() if "supp_contact_number" in df.columns else 0) or settled(df))
    combined, held = I.migrate_increment(model, loaded, late, 5)
    assert combined["order_lines"].count() == model["order_lines"].count() + 1 and held.isEmpty()
    assert max(sizes) == 1
