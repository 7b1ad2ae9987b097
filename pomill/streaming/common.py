"""Building blocks shared by the streaming jobs.

Streams read arriving Parquet files with a declared schema and run with a
checkpoint folder, so a stopped query resumes from the first unfinished
micro-batch. What a micro-batch yields is written under a folder named by its
batch id and counts once that write is entered as committed, so a batch
replayed after a failure is not written twice. Readers either add up all
batches or, for running aggregates from Spark's state store, take the latest
row per key; either way every input row counts exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
COMMIT_SCHEMA = T.StructType([T.StructField(BATCH_COLUMN, T.LongType(), True), T.StructField(ATTEMPT_COLUMN, T.StringType(), True)])


def read_file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder, file or glob) as a stream with the declared schema.

    A plain path is read through a one-element glob of its last component,
    so a single stored file streams the same way as a folder of arriving files.
    """
    if not any(ch in source for ch in "*?[{"):
        head, slash, last = source.rstrip("/").rpartition("/")
        source = f"{head}{slash}{{{last}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was written there yet. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether the batch is entered; only its own folder is looked at, however many batches came before."""
    return not read_or_empty(spark, f"{path}/_commits/{BATCH_COLUMN}={batch_id}", COMMIT_SCHEMA).isEmpty()


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch once.

    Every attempt writes to a folder of its own, ``batch_id=<id>/attempt=<name>``,
    and is then entered in ``_commits/batch_id=<id>`` as one file of one row,
    which appears whole or not at all. A batch that is entered is skipped when replayed; what
    a broken attempt left behind is never read. Nothing is ever deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_committed(spark, path, batch_id):
            return
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
        entry = spark.createDataFrame([(attempt,)], f"{ATTEMPT_COLUMN} string").coalesce(1)
        entry.write.mode("append").parquet(f"{path}/_commits/{BATCH_COLUMN}={batch_id}")

    return write


def committed_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all committed micro-batches, one attempt of each, with their batch id."""
    one = read_or_empty(spark, f"{path}/_commits", COMMIT_SCHEMA).groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    rows = read_or_empty(spark, path, T.StructType([*schema.fields, *COMMIT_SCHEMA.fields]))
    return rows.join(one, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").select(*schema.names, BATCH_COLUMN)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to consume its input, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the row written by the latest micro-batch (the current value of a running aggregate)."""
    updates = committed_rows(spark, path, schema)
    values = [c for c in schema.names if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_pm_latest"))
    return newest.select(*keys, *[F.col(f"_pm_latest.{c}").alias(c) for c in values]).select(*schema.names)
