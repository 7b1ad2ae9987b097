"""Named SQL views of the model and its reports, so users can query them from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators import reports as R

REPORT_VIEWS = (
    "invoice_details",
    "order_invoice_rollup",
    "order_details",
    "order_summary",
    "second_highest_order",
    "supplier_order_summary",
)


def report_frames(m: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "invoice_details": R.invoice_details(m),
        "order_invoice_rollup": R.order_invoice_rollup(m),
        "order_details": R.order_details(m),
        "order_summary": R.order_summary(m),
        "second_highest_order": R.nth_highest_order(m, 2, "amount"),
        "supplier_order_summary": R.supplier_order_summary(m),
    }


def register_views(m: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register the model tables and the six report views as temporary views; return the view names."""
    for t, df in m.items():
        df.createOrReplaceTempView(f"{prefix}{t}")
    names = []
    for name, df in report_frames(m).items():
        df.createOrReplaceTempView(f"{prefix}{name}")
        names.append(f"{prefix}{name}")
    return names


def view_counts(m: dict[str, DataFrame]) -> DataFrame:
    """Register the views, then count each with a plain SQL select: ``view_name, n_rows``."""
    spark = next(iter(m.values())).sparkSession
    register_views(m)
    frames = [spark.sql(f"SELECT '{v}' AS view_name, count(*) AS n_rows FROM {v}") for v in REPORT_VIEWS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("view_name", F.col("n_rows").cast("bigint"))
