"""Every job with DuckDB SQL beside it returns the same rows as that SQL on the smallest sample tables."""

import pytest

from compare import diff, duckdb_rows
from pomill.plans import extract_jobs, model_jobs, stream_jobs
from pomill.plans.sql import reference_sql

SQL = reference_sql()


def job(name):
    for module in (extract_jobs, model_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    got = job(name)(spark, small_dir).collect()
    expected = duckdb_rows(small_dir, SQL[name])
    assert diff(got, expected) == ""


# On the tables with NULL supplier names and shared emails, the strict loads must refuse.
STRICT_LOADS = {"migrate_suppliers", "migrate_orders", "migrate_order_lines", "migrate_invoices", "migrate_all", "stream_migrate"}


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_on_odd_rows(spark, data_root, name):
    import os

    from pomill.operators.migrate import MigrationError

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows beside the samples")
    if name in STRICT_LOADS:
        with pytest.raises(MigrationError) as err:
            job(name)(spark, odd).collect()
        assert err.value.stage == "suppliers"
        return
    assert diff(job(name)(spark, odd).collect(), duckdb_rows(odd, SQL[name])) == ""
