"""Jobs without an exact SQL statement: approximate answers within their bounds, clusters against brute force,
reports in their promised order, laws between jobs, and plans without Python or cartesian steps."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pomill.operators import clusters as K
from pomill.operators import reports
from pomill.plans import extract_jobs, model_jobs
from pomill.schema import STAGING_COLUMNS
from pomill.sources.model import read_snapshot


@pytest.fixture(scope="module")
def snap(spark, small_dir):
    return read_snapshot(spark, small_dir)


def test_quantiles_within_rank_error(spark, small_dir, snap):
    totals = sorted(r[0] for r in snap["purchase_orders"].select("order_total_amount").collect())
    n = len(totals)
    for r in model_jobs.order_total_quantiles(spark, small_dir).collect():
        positions = [i + 1 for i, v in enumerate(totals) if v == r.order_total_amount]
        target = -(-int(round(r.q * 10**6)) * n // 10**6)
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n + 1


def test_approx_distinct_within_five_percent(spark, small_dir):
    got = {r.column_name: r.n_distinct_approx for r in extract_jobs.approx_distinct_staging_values(spark, small_dir).collect()}
    stg = extract_jobs.extract(spark, small_dir)
    exact = {c: stg.where(F.col(c).isNotNull()).select(c).distinct().count() for c in STAGING_COLUMNS}
    assert set(got) == set(STAGING_COLUMNS)
    for c in STAGING_COLUMNS:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c]


def union_find_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for sid, name, email, contact in rows:
        keys = []
        if name is not None:
            keys.append(("n", " ".join(name.strip(" ").split(" ")).lower() if name.strip(" ") else ""))
        if email is not None:
            keys.append(("e", email.lower()))
        if contact is not None:
            keys.append(("c", contact))
        for k in keys:
            if k in seen:
                a, b = find(seen[k]), find(sid)
                parent[max(a, b)] = min(a, b)
            else:
                seen[k] = sid
    comp = {sid: find(sid) for sid in parent}
    size = Counter(comp.values())
    return sorted((sid, root, size[root]) for sid, root in comp.items())


def test_supplier_clusters_match_union_find(spark):
    # Names, emails and numbers below are made up for the test.
    rng = random.Random(3)
    names = ["Acme Ltd", " acme  ltd", "ACME LTD", "Bolt", "Cask", "Dune", None]
    rows = [
        (i, rng.choice(names[:-1]), rng.choice([None, f"m{rng.randint(0, 8)}@x.org", f"M{rng.randint(0, 8)}@X.org"]), rng.choice([None, str(rng.randint(0, 9))]))
        for i in range(1, 60)
    ]
    df = spark.createDataFrame(rows, "supplier_id long, supplier_name string, supp_email string, supp_contact_1 string")
    got = sorted(tuple(r) for r in K.supplier_clusters(df).collect())
    assert got == union_find_clusters(rows)


def test_chain_of_links_joins_one_cluster(spark):
    # 1-2 share a name, 2-3 an email, 3-4 a contact: one cluster through a chain.
    rows = [(1, "A", None, None), (2, "a ", "e@x.org", None), (3, "B", "E@X.org", "555"), (4, "C", None, "555"), (5, "D", None, None)]
    df = spark.createDataFrame(rows, "supplier_id long, supplier_name string, supp_email string, supp_contact_1 string")
    got = {r.supplier_id: (r.cluster_id, r.cluster_size) for r in K.supplier_clusters(df).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1)}


def test_reports_newest_first(spark, small_dir):
    dates = [r.order_date_date for r in model_jobs.order_details(spark, small_dir).collect()]
    assert dates == sorted(dates, reverse=True)


def test_action_count_laws(spark, small_dir, snap):
    counts = {r.action: r.n_orders for r in model_jobs.action_counts(spark, small_dir).collect()}
    assert sum(counts.values()) == snap["purchase_orders"].count()
    per_supplier = model_jobs.supplier_action_counts(spark, small_dir).groupBy("action").agg(F.sum("n_orders").alias("n")).collect()
    assert {r.action: r.n for r in per_supplier} == counts


def test_purge_plus_invoices_equals_extract(spark, small_dir):
    removed = extract_jobs.purge_orphan_invoices(spark, small_dir).count()
    kept = extract_jobs.migrate_invoices(spark, small_dir).count()
    assert removed + kept == extract_jobs.extract(spark, small_dir).count()


def test_blank_to_null_is_idempotent(spark, small_dir):
    from pomill.functions.cleanse import blank_to_null_df

    once = extract_jobs.blank_to_null(spark, small_dir)
    twice = blank_to_null_df(once, STAGING_COLUMNS)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.where(" OR ".join(f"{c} = ''" for c in STAGING_COLUMNS)).count() == 0


def test_model_roundtrip_keeps_rows(spark, small_dir):
    rows = model_jobs.model_roundtrip(spark, small_dir).collect()
    assert {r.table_name for r in rows} == {"po_suppliers", "purchase_orders", "order_lines", "invoices"}
    assert all(r.same_rows for r in rows)


def test_views_count_like_jobs(spark, small_dir):
    counts = {r.view_name: r.n_rows for r in model_jobs.sql_views(spark, small_dir).collect()}
    assert counts["order_summary"] == model_jobs.order_summary(spark, small_dir).count()
    assert counts["invoice_details"] == model_jobs.invoice_details(spark, small_dir).count()
    assert spark.sql("SELECT count(*) FROM order_invoice_rollup").first()[0] == counts["order_invoice_rollup"]


def test_supplier_merge_rerun_adds_nothing(spark, small_dir, tmp_path):
    from pomill.operators.incremental import append_suppliers

    merged = extract_jobs.append_new_suppliers(spark, small_dir)
    merged.write.parquet(str(tmp_path / "merged"))
    again = append_suppliers(spark.read.parquet(str(tmp_path / "merged")), extract_jobs.extract(spark, small_dir))
    assert again.count() == merged.count()
    assert merged.select("supplier_id").distinct().count() == merged.count()


def test_quarantine_load_passes_audits(spark, small_dir):
    from pomill.operators.audit import audit_model
    from pomill.operators.incremental import migrate_with_quarantine

    stg = extract_jobs.both_extracts(spark, small_dir)
    model, quarantine = migrate_with_quarantine(stg)
    assert quarantine.count() > 0
    assert audit_model(model).count() == 0


def test_quarantine_and_loaded_rows_make_up_the_extract(spark):
    from pomill.operators.incremental import quarantine_load
    from pomill.schema import STAGING_COLUMNS, STAGING_SCHEMA

    def row(**values):
        return tuple(values.get(c) for c in STAGING_COLUMNS)

    good = dict(order_status="Open", supplier_name="Acme", order_date="01-02-2022")
    rows = [  # made-up rows: one good order, one with an unreadable total, whose line must follow it
        row(order_ref="PO00000001", order_total_amount="10.00", **good),
        row(order_ref="PO00000001-1", order_line_amount="10.00", order_status="Open", supplier_name="Acme"),
        row(order_ref="PO00000002", order_total_amount="n/a", **good | {"order_date": "99-99-2022"}),
        row(order_ref="PO00000002-1", order_line_amount="5.00", order_status="Open", supplier_name="Acme", order_description="kept"),
    ]
    loaded, model, quarantine = quarantine_load(spark.createDataFrame(rows, STAGING_SCHEMA))
    held = {r["order_ref"]: r for r in quarantine.collect()}
    assert quarantine.count() == len(held) == 2
    assert len(held["PO00000002"]["rules"]) == 2 and held["PO00000002"]["pass"] == 1
    assert held["PO00000002-1"]["pass"] == 2 and held["PO00000002-1"]["order_description"] == "kept"
    everything = loaded.unionByName(quarantine.select(*STAGING_COLUMNS))
    assert sorted(map(str, everything.collect())) == sorted(map(str, spark.createDataFrame(rows, STAGING_SCHEMA).collect()))
    assert model["purchase_orders"].count() == 1


def test_incremental_load_continues_ids(spark, small_dir):
    from pomill.operators import migrate as M
    from pomill.operators.incremental import migrate_increment

    early = extract_jobs.extract(spark, small_dir)
    late = spark.read.parquet(os.path.join(small_dir, "order_mgt_late.parquet"))
    first = M.migrate(early)
    first = {t: df.checkpoint() for t, df in first.items()}
    after, _ = migrate_increment(first, early, late)
    for t, key in (("purchase_orders", "order_id"), ("order_lines", "order_line_id"), ("invoices", "invoice_id")):
        before = {tuple(r) for r in first[t].collect()}
        now = {tuple(r) for r in after[t].collect()}
        assert before <= now
        ids = [r[0] for r in after[t].select(key).collect()]
        assert sorted(ids) == list(range(1, len(ids) + 1))


PLAN_JOBS = ["order_summary", "second_highest_order", "supplier_order_summary", "invoice_actions", "order_details"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = getattr(model_jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_second_highest_limits_rows_before_the_exchange(spark, small_dir):
    chosen = reports.orders_of_rank(model_jobs.snapshot(spark, small_dir)["purchase_orders"], 2)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert plan.index("WindowGroupLimit", plan.index("Exchange")) > 0


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = model_jobs.supplier_order_summary(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_description" not in plan
