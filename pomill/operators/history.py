"""The history of supplier records: which contact details were valid when.

An order header carries its supplier's record as of the order date. Headers
are first summed up per supplier and day, so the windows over a supplier's
days never hold more rows than there are days, however many orders it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomill.functions import cleanse as C
from pomill.operators.migrate import SUPPLIER_COLUMNS, kept_headers
from pomill.schema import REF_WIDTH

RECORD_COLUMNS = SUPPLIER_COLUMNS[1:]


def dated_headers(stg: DataFrame, ref_width: int = REF_WIDTH) -> DataFrame:
    """Headers with a known status, a supplier and a readable date: ``order_ref``, the date and the supplier record."""
    headers = C.split_contacts_df(kept_headers(stg, ref_width)).withColumn("order_date", C.parse_date("order_date"))
    return headers.where("supplier_name IS NOT NULL AND order_date IS NOT NULL").select("order_ref", "order_date", *SUPPLIER_COLUMNS)


def daily_records(headers: DataFrame) -> DataFrame:
    """Per supplier and order day: the record on most headers, ties in column order with NULLs last, and ``n_orders``."""
    record = F.struct(*[c for name in RECORD_COLUMNS for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    counted = headers.groupBy("supplier_name", "order_date", record.alias("record")).agg(F.count("*").alias("n"))
    return counted.groupBy("supplier_name", "order_date").agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "record"))["record"].alias("record"), F.sum("n").alias("n_orders")
    )


def dated_versions(headers: DataFrame) -> DataFrame:
    """Per supplier and order day, the record valid on it and the first day of its version."""
    days = Window.partitionBy("supplier_name").orderBy("order_date")
    begins = F.when(~F.lag("record").over(days).eqNullSafe(F.col("record")), F.col("order_date"))
    return daily_records(headers).withColumn("begins", begins).withColumn("valid_from", F.last("begins", True).over(days)).drop("begins")


def supplier_versions(days: DataFrame) -> DataFrame:
    """One row per version of a supplier's record: when it was valid (the last has no end) and the orders in that time."""
    versions = days.groupBy("supplier_name", "valid_from").agg(F.min("record").alias("record"), F.sum("n_orders").alias("n_orders"))
    after = F.lead("valid_from").over(Window.partitionBy("supplier_name").orderBy("valid_from"))
    return versions.select(
        "supplier_name", "valid_from", F.date_sub(after, 1).alias("valid_to"), *[F.col(f"record.{c}").alias(c) for c in RECORD_COLUMNS], "n_orders"
    )


def headers_with_version(headers: DataFrame, days: DataFrame) -> DataFrame:
    """Each header with the supplier record valid on its date, in place of the one it carries."""
    valid = days.select("supplier_name", "order_date", "valid_from", *[F.col(f"record.{c}").alias(c) for c in RECORD_COLUMNS])
    # Days are stored small but are many times larger in memory, where a broadcast would hold all of them in every executor.
    return headers.select("order_ref", "supplier_name", "order_date").join(valid.hint("merge"), ["supplier_name", "order_date"])
