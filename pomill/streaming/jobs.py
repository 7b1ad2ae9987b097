"""Streaming jobs: row quarantine, running invoice actions, running supplier totals, and file-by-file loading.

Each function takes the input location, an output folder and a checkpoint
folder. Run again with the same folders, a job resumes where it stopped and
picks up files that arrived since, counting no row twice. Each run uses an
available-now trigger: it consumes what has arrived and then stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomill.functions import display as D
from pomill.operators import incremental as I
from pomill.operators import migrate as M
from pomill.operators import reports as R
from pomill.operators import staging as S
from pomill.schema import INVOICES_SCHEMA, ORDERS_SCHEMA, PERIOD_END, PERIOD_START, REF_WIDTH, STAGING_SCHEMA
from pomill.sources.model import read_model, write_model
from pomill.sources.staging import check_staging_columns
from pomill.streaming.common import batch_writer, committed_rows, latest_rows, read_file_stream, read_or_empty, run_to_end

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("order_ref", T.StringType()), T.StructField("supplier_name", T.StringType()), T.StructField("rule", T.StringType())]
)

VERSION_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("path", T.StringType())])

LINE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("order_line_id", T.LongType()),
        T.StructField("n_invoices", T.LongType()),
        T.StructField("n_pending", T.LongType()),
        T.StructField("n_unset", T.LongType()),
        T.StructField("n_not_paid", T.LongType()),
    ]
)

SUPPLIER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("order_total_amount", T.DecimalType(20, 2)),
    ]
)


def quarantine_stream(
    spark: SparkSession,
    source: str,
    quarantine: str,
    checkpoint: str,
    ref_width: int = REF_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append extract rows breaking a row-level load rule to the ``quarantine`` table, exactly once.

    Only rules decidable from the row alone apply, so each micro-batch is
    judged without any state. The Parquet file sink records committed files
    in its own log, so a replayed batch never adds a second copy.
    """
    rows = read_file_stream(spark, source, STAGING_SCHEMA, max_files_per_trigger)
    findings = S.validate_rows(rows, ref_width, S.ROW_RULES)
    query = (
        findings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(quarantine)
    )
    run_to_end(query)
    return read_or_empty(spark, quarantine, QUARANTINE_SCHEMA)


def invoice_actions_stream(
    spark: SparkSession,
    invoices_source: str,
    order_lines: DataFrame,
    purchase_orders: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-line invoice status counts current as invoice files arrive; return each order's action.

    Counts add up, so no state is kept: each micro-batch writes the counts of
    its own invoices per order line and never reads the fixed tables. Reading
    the result sums them per order and applies the action rules. Orders that never receive an invoice are
    'Unknown Status'; invoices whose line is absent belong to no order.
    """
    invoices = read_file_stream(spark, invoices_source, INVOICES_SCHEMA, max_files_per_trigger)
    write = batch_writer(out)
    query = (
        invoices.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write(batch.groupBy("order_line_id").agg(*R.status_counts()), batch_id))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return actions_from_line_counts(committed_rows(spark, out, LINE_COUNTS_SCHEMA), order_lines, purchase_orders)


def actions_from_line_counts(line_counts: DataFrame, order_lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Each order's action from invoice status counts per line; a line may come several times."""
    names = ["n_invoices", "n_pending", "n_unset", "n_not_paid"]
    per_order = (
        line_counts.join(order_lines.select("order_line_id", "order_id"), "order_line_id")
        .groupBy("order_id")
        .agg(*[F.sum(c).alias(c) for c in names])
    )
    joined = purchase_orders.select("order_id").join(per_order, "order_id", "left").fillna(0, names)
    return joined.select("order_id", R.action_from_counts().alias("action"))


def supplier_totals_stream(
    spark: SparkSession,
    orders_source: str,
    out: str,
    checkpoint: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-supplier order counts and totals for the period current as order files arrive.

    An order counts whenever it arrives, however old its date, so there is no
    watermark: the state holds one row per supplier.
    """
    orders = read_file_stream(spark, orders_source, ORDERS_SCHEMA, max_files_per_trigger)
    period = orders.where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    totals = period.groupBy("supplier_id").agg(
        F.count_if(D.has_digit("order_ref")).alias("total_orders"),
        F.sum("order_total_amount").cast("decimal(20,2)").alias("order_total_amount"),
    )
    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(out))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return latest_rows(spark, out, ["supplier_id"], SUPPLIER_TOTALS_SCHEMA)


def _arriving_extracts(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """Extract files as a stream, refused if those already there have other columns."""
    try:
        check_staging_columns(spark.read.parquet(source).schema)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Unable to infer schema" not in str(exc):
            raise
    return read_file_stream(spark, source, STAGING_SCHEMA, max_files_per_trigger)


def migrate_stream(
    spark: SparkSession,
    source: str,
    landing: str,
    model_out: str,
    checkpoint: str,
    ref_width: int = REF_WIDTH,
    max_files_per_trigger: int | None = None,
    load: bool = True,
) -> DataFrame | None:
    """Land extract files as they arrive, then load everything landed into the six model tables.

    Ids are dense over the whole extract in a fixed order, so the model can
    only be numbered once the input is complete: each micro-batch is landed
    under its batch id (a replay adds nothing), and when the stream has been
    consumed the landed rows go through the same checked load as the batch
    job. A line or invoice that arrived before its header still links to it.
    If the load breaks a rule, it fails naming the stage and no model is
    marked complete. With ``load=False`` the run only lands what arrived.
    """
    rows = _arriving_extracts(spark, source, max_files_per_trigger)
    query = (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(landing))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not load:
        return None
    landed = committed_rows(spark, landing, STAGING_SCHEMA).select(*STAGING_SCHEMA.names)
    model = M.migrate(landed, ref_width)
    write_model(model, model_out)
    return M.load_report(read_model(spark, model_out))


def partial_migrate_stream(
    spark: SparkSession,
    source: str,
    landing: str,
    tables: str,
    checkpoint: str,
    ref_width: int = REF_WIDTH,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep usable model tables while an extract arrives file by file and headers are still missing.

    Each micro-batch is landed once, and then a new version of the tables is
    built from all rows landed so far, in a folder of its own under ``tables``:
    the six model tables in ``model``, lines whose header has not come in
    ``waiting``, and bad rows with the rules they break in ``quarantine``. A
    version counts once it is entered as complete, so readers always find the
    latest whole one (:func:`latest_tables`), and a batch broken off is built
    again. As versions are built from the rows alone, neither the order of the
    files nor their split into batches matters.
    """
    land = batch_writer(landing)

    def publish(session: SparkSession, number: int) -> None:
        rows = committed_rows(session, landing, STAGING_SCHEMA).select(*STAGING_SCHEMA.names)
        model, waiting, quarantine = I.partial_load(rows, ref_width)
        path = f"{tables}/{uuid.uuid4().hex}"
        write_model(model, f"{path}/model")
        waiting.write.parquet(f"{path}/waiting")
        quarantine.write.parquet(f"{path}/quarantine")
        session.createDataFrame([(number, path)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/versions")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id)
        publish(batch.sparkSession, batch_id)

    query = (
        _arriving_extracts(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(take_in)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if latest_tables(spark, tables) is None:
        publish(spark, -1)
    return partial_report(spark, latest_tables(spark, tables))


def latest_tables(spark: SparkSession, tables: str) -> str | None:
    """Folder of the latest complete version that :func:`partial_migrate_stream` wrote; None before the first."""
    newest = read_or_empty(spark, f"{tables}/versions", VERSION_SCHEMA).agg(F.max(F.struct("number", "path"))["path"])
    return newest.first()[0]


def partial_report(spark: SparkSession, path: str) -> DataFrame:
    """The load report of one version, with the extract rows that wait and those set aside."""
    report = M.load_report(read_model(spark, f"{path}/model"))
    for name in ("waiting", "quarantine"):
        held = spark.read.parquet(f"{path}/{name}").agg(F.count("*").alias("n_rows"))
        report = report.unionByName(held.select(F.lit(name).alias("table_name"), "n_rows", F.lit(None).cast("decimal(38,2)").alias("amount_total")))
    return report
