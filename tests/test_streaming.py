"""Streaming jobs over files that arrive in parts: a stopped job resumes and ends with the batch result."""

import os

import pytest

from fixtures import golden
from pomill.operators import migrate as M
from pomill.operators import reports as R
from pomill.operators import staging as S
from pomill.sources.model import read_model, write_model
from pomill.streaming import jobs as J


def stored_model(spark, folder):
    """The golden model written as stored tables and read back, as streaming jobs read fixed tables."""
    write_model(M.migrate(golden(spark), ref_width=5), folder)
    return read_model(spark, folder)


def land(df, folder, name, parts):
    """Write ``df`` as ``parts`` separate Parquet files under ``folder`` (arriving input)."""
    rows = df.collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}-{i}"))


def arrive(df, folder, name, parts, start):
    """Move the next parts into the watched folder as files (each part one Parquet file)."""
    staging = os.path.join(folder, "_incoming")
    land(df, staging, name, parts)
    for i in range(parts):
        src = os.path.join(staging, f"{name}-{i}")
        if os.path.isdir(src):
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.link(os.path.join(src, f), os.path.join(folder, "in", f"{start + i:03d}-{f}"))


def test_quarantine_stream_restarts_without_double_counting(spark, tmp_path):
    stg = golden(spark, {1: {"order_date": "2022-01-03"}, 3: {"order_line_amount": "n/a"}, 9: {"invoice_date": "junk"}})
    os.makedirs(tmp_path / "in")
    first, second = stg.limit(5), stg.exceptAll(stg.limit(5))
    arrive(first, str(tmp_path), "a", 2, 0)
    J.quarantine_stream(spark, str(tmp_path / "in"), str(tmp_path / "q"), str(tmp_path / "ck"), ref_width=5, max_files_per_trigger=1)
    arrive(second, str(tmp_path), "b", 3, 10)
    out = J.quarantine_stream(spark, str(tmp_path / "in"), str(tmp_path / "q"), str(tmp_path / "ck"), ref_width=5, max_files_per_trigger=1)
    expected = S.validate_rows(stg, 5, S.ROW_RULES)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
    assert out.count() == 3


def test_invoice_actions_stream_matches_batch(spark, tmp_path):
    m = stored_model(spark, str(tmp_path / "model"))
    os.makedirs(tmp_path / "in")
    inv = m["invoices"]
    arrive(inv.where("invoice_id <= 2"), str(tmp_path), "a", 2, 0)
    J.invoice_actions_stream(spark, str(tmp_path / "in"), m["order_lines"], m["purchase_orders"], str(tmp_path / "o"), str(tmp_path / "ck"), 1)
    arrive(inv.where("invoice_id > 2"), str(tmp_path), "b", 3, 10)
    out = J.invoice_actions_stream(spark, str(tmp_path / "in"), m["order_lines"], m["purchase_orders"], str(tmp_path / "o"), str(tmp_path / "ck"), 1)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, R.invoice_actions(m).collect()))


def test_supplier_totals_stream_counts_late_orders(spark, tmp_path):
    m = stored_model(spark, str(tmp_path / "model"))
    os.makedirs(tmp_path / "in")
    orders = m["purchase_orders"]
    arrive(orders.where("order_id > 2"), str(tmp_path), "a", 1, 0)
    J.supplier_totals_stream(spark, str(tmp_path / "in"), str(tmp_path / "o"), str(tmp_path / "ck"))
    arrive(orders.where("order_id <= 2"), str(tmp_path), "b", 2, 10)
    out = J.supplier_totals_stream(spark, str(tmp_path / "in"), str(tmp_path / "o"), str(tmp_path / "ck"))
    got = {r.supplier_id: (r.total_orders, str(r.order_total_amount)) for r in out.collect()}
    assert got == {1: (2, "19500.00"), 3: (1, "820.50")}


def test_migrate_stream_links_lines_that_arrive_before_headers(spark, tmp_path):
    stg = golden(spark)
    os.makedirs(tmp_path / "in")
    lines_first = stg.where("length(order_ref) > 5")
    arrive(lines_first, str(tmp_path), "a", 2, 0)
    J.migrate_stream(spark, str(tmp_path / "in"), str(tmp_path / "land"), str(tmp_path / "m0"), str(tmp_path / "ck"), 5, 1, load=False)
    with pytest.raises(M.MigrationError) as err:
        J.migrate_stream(spark, str(tmp_path / "in"), str(tmp_path / "land"), str(tmp_path / "m1"), str(tmp_path / "ck"), 5, 1)
    assert err.value.stage == "lines"
    assert not os.path.exists(tmp_path / "m1")
    arrive(stg.exceptAll(lines_first), str(tmp_path), "b", 2, 10)
    out = J.migrate_stream(spark, str(tmp_path / "in"), str(tmp_path / "land"), str(tmp_path / "m2"), str(tmp_path / "ck"), 5, 1)
    batch = M.load_report(M.migrate(stg, 5))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_replayed_batch_is_written_once(spark, tmp_path):
    from pomill.streaming.common import batch_writer

    write = batch_writer(str(tmp_path / "out"))
    batch = spark.createDataFrame([(1, 2), (3, 4)], "a long, b long")
    write(batch, 0)
    write(batch, 0)
    write(batch, 1)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_a_broken_attempt_is_written_again_and_never_read(spark, tmp_path):
    from pomill.streaming.common import batch_writer, committed_rows

    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(k, k) for k in range(100)], "a long, b long")
    # A write that stopped with one part in place, as if the process had died.
    rows.where("a < 25").write.parquet(f"{out}/batch_id=0/attempt=broken")
    write = batch_writer(out)
    write(rows, 0)
    write(rows, 0)
    assert sorted(r["a"] for r in committed_rows(spark, out, rows.schema).collect()) == list(range(100))


def test_only_a_missing_table_is_empty(spark, tmp_path):
    from pomill.streaming.common import committed_rows, read_or_empty

    schema = spark.createDataFrame([(1,)], "a long").schema
    assert committed_rows(spark, str(tmp_path / "none"), schema).count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_or_empty(spark, str(tmp_path / "bad"), schema).collect()
