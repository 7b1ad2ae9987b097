"""The typed model tables: code-list seeds, reading a stored model and writing one.

A model is a ``dict`` from table name to DataFrame. Writes go table by table
to a fresh folder; a ``_COMPLETE`` marker, written last, says all tables of
that folder succeeded, so readers never take a half-written model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomill.schema import CODE_SCHEMA, INVOICE_STATUS_CODES, MODEL_SCHEMAS, ORDER_STATUS_CODES
from pomill.session import table_path

COMPLETE_MARKER = "_COMPLETE"

# Names of the stored snapshot tables, by model table.
SNAPSHOT_NAMES: dict[str, str] = {
    "suppliers": "po_suppliers",
    "purchase_orders": "purchase_orders",
    "order_lines": "order_lines",
    "invoices": "invoices",
}


def order_status(spark: SparkSession) -> DataFrame:
    """The four order status codes."""
    return spark.createDataFrame(list(ORDER_STATUS_CODES), CODE_SCHEMA)


def invoice_status(spark: SparkSession) -> DataFrame:
    """The two invoice status codes."""
    return spark.createDataFrame(list(INVOICE_STATUS_CODES), CODE_SCHEMA)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order ``df`` to the declared schema of model table ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MODEL_SCHEMAS[table].fields])


def read_snapshot(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four keyed tables of a stored snapshot plus the two code lists."""
    m = {t: conform(spark.read.parquet(table_path(base, name)), t) for t, name in SNAPSHOT_NAMES.items()}
    m["order_status"] = order_status(spark)
    m["invoice_status"] = invoice_status(spark)
    return m


def write_model(model: dict[str, DataFrame], path: str, tables: list[str] | None = None) -> str:
    """Write the model tables with their declared schemas under ``path``, a folder that must not exist yet."""
    names = tables or [t for t in MODEL_SCHEMAS if t in model]
    spark = next(iter(model.values())).sparkSession
    for t in names:
        conform(model[t], t).write.parquet(f"{path}/{t}")
    spark.createDataFrame([(n,) for n in names], "table_name string").coalesce(1).write.parquet(
        f"{path}/{COMPLETE_MARKER}"
    )
    return path


def read_model(spark: SparkSession, path: str, require_complete: bool = True) -> dict[str, DataFrame]:
    """Read a model written by :func:`write_model`, refusing an incomplete folder."""
    if require_complete:
        try:
            names = [r.table_name for r in spark.read.parquet(f"{path}/{COMPLETE_MARKER}").collect()]
        except Exception as exc:
            raise FileNotFoundError(f"model at {path} is not complete") from exc
    else:
        names = list(MODEL_SCHEMAS)
    return {t: spark.read.schema(MODEL_SCHEMAS[t]).parquet(f"{path}/{t}") for t in names}


def roundtrip(m: dict[str, DataFrame], path: str, names: dict[str, str] | None = None) -> DataFrame:
    """Write the keyed tables with declared schemas to ``path``, read them back, compare as multisets.

    One row per table: ``table_name, n_rows`` (rows read back) and ``same_rows``.
    The comparison is one grouped aggregate over both copies tagged +1/-1, so
    every distinct row must cancel out exactly.
    """
    tables = [t for t in SNAPSHOT_NAMES if t in m]
    write_model(m, path, tables)
    spark = m[tables[0]].sparkSession
    frames = []
    for t in tables:
        schema = MODEL_SCHEMAS[t]
        written = conform(m[t], t).withColumn("_pm_side", F.lit(1))
        back = spark.read.schema(schema).parquet(f"{path}/{t}").withColumn("_pm_side", F.lit(-1))
        groups = written.unionByName(back).groupBy(*schema.names).agg(
            F.count_if(F.col("_pm_side") < 0).alias("_pm_read"), F.sum("_pm_side").alias("_pm_diff")
        )
        frames.append(
            groups.agg(
                F.sum("_pm_read").cast("bigint").alias("n_rows"), (F.count_if(F.col("_pm_diff") != 0) == 0).alias("same_rows")
            ).select(F.lit((names or {}).get(t, t)).alias("table_name"), F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"), "same_rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
