"""Running jobs from the command line with other settings than the defaults."""

import pytest

from pomill.__main__ import main
from pomill.schema import STAGING_COLUMNS, STAGING_SCHEMA


def test_extract_with_short_references_loads(spark, tmp_path):
    rows = [  # made-up order with a five-character reference
        dict(order_ref="PO001", order_status="Open", supplier_name="Acme", order_date="01-02-2022", order_total_amount="10.00"),
        dict(order_ref="PO001-1", order_status="Open", supplier_name="Acme", order_line_amount="10.00"),
    ]
    spark.createDataFrame([tuple(r.get(c) for c in STAGING_COLUMNS) for r in rows], STAGING_SCHEMA).write.parquet(f"{tmp_path}/order_mgt.parquet")
    main(["migrate_all", str(tmp_path), "--ref-width", "5", "--out", f"{tmp_path}/report"])
    counts = {r["table_name"]: r["n_rows"] for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    assert (counts["purchase_orders"], counts["order_lines"]) == (1, 1)


def test_settings_a_job_does_not_take_are_refused(tmp_path):
    with pytest.raises(SystemExit):
        main(["staging_scan", str(tmp_path), "--ref-width", "5"])
