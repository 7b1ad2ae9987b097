"""Reading the flat staging extract with its fixed seventeen-column text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pomill.schema import STAGING_COLUMNS, STAGING_SCHEMA


class SchemaMismatch(ValueError):
    """The source's columns are not the seventeen text columns of the extract."""


def check_staging_columns(schema: T.StructType) -> None:
    """Raise unless ``schema`` has exactly the staging columns, in order, all text."""
    names = tuple(f.name for f in schema.fields)
    if names != STAGING_COLUMNS:
        missing = [c for c in STAGING_COLUMNS if c not in names]
        extra = [c for c in names if c not in STAGING_COLUMNS]
        raise SchemaMismatch(f"staging columns differ: missing {missing}, extra {extra}, order {list(names)}")
    wrong = [f.name for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    if wrong:
        raise SchemaMismatch(f"staging columns must be text: {wrong}")


def read_staging(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read an extract at ``source`` with the declared schema, values untouched.

    The file's own schema is checked first (a metadata read, no data scan), so
    a source with an extra, missing or non-text column is rejected instead of
    being coerced. Reading then uses the declared schema, never an inferred one.
    """
    if fmt in ("parquet", "orc"):
        check_staging_columns(spark.read.format(fmt).load(source).schema)
        return spark.read.format(fmt).schema(STAGING_SCHEMA).load(source)
    if fmt == "csv":
        df = spark.read.schema(STAGING_SCHEMA).option("header", "true").option("enforceSchema", "false").csv(source)
        return df
    return spark.read.format(fmt).schema(STAGING_SCHEMA).load(source)


def read_extracts(spark: SparkSession, sources: list[str], fmt: str = "parquet") -> DataFrame:
    """Several extracts taken as one, all rows of each."""
    frames = [read_staging(spark, s, fmt) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
