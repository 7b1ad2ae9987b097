"""Dense, deterministic row numbers and ranks computed without a single-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key plus a unique
tie-break (so even a large group of identical rows spreads over partitions),
sorted within each partition, and written once as Parquet to the shared folder
so the partition contents are fixed. A row's number is then the number of rows
in earlier partitions (a table with one row per partition, broadcast) plus its
position inside its own partition (its row index in the partition's file).
Identical rows receive consecutive numbers; which copy gets which does not
matter, so the result does not depend on how the input was split.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pomill.session import shared_dir

_TIE = "_pm_tie"
_PART = "_pm_part"
_POS = "_pm_pos"
_OFFSET = "_pm_offset"


def ascending(cols: Sequence[str]) -> list[Column]:
    """Ascending order on ``cols``, binary text order, NULLs after all values."""
    return [F.col(c).asc_nulls_last() for c in cols]


def with_positions(df: DataFrame, order: Sequence[Column], col: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Add ``col``: the 1-based position of each row in ``order`` over the whole table.

    The sorted rows are written once as Parquet under the shared folder, one
    file per range partition, each row carrying its partition index. Partition
    sizes then need only that one column, and a row's place inside its
    partition is its row index in the file, which does not depend on how a
    later read splits the files.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/pomill/positions/{uuid.uuid4().hex}"
    keys = list(order) + [F.col(_TIE).asc()]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    # Without an explicit count, Spark picks the range partitions (shuffle setting, coalesced adaptively).
    ranged = tied.repartitionByRange(partitions, *keys) if partitions else tied.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).withColumn(_PART, F.spark_partition_id()).write.option("maxRecordsPerFile", 0).option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy(_PART).count()
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum("count").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias(_OFFSET),
    )
    placed = stored.withColumn(_POS, F.col("_metadata.row_index"))
    # offsets holds one row per partition of this sort, so its size is bounded by the partition count.
    numbered = placed.join(F.broadcast(offsets), _PART).withColumn(col, F.col(_OFFSET) + F.col(_POS) + F.lit(1))
    return numbered.drop(_TIE, _PART, _POS, _OFFSET)


def assign_ids(df: DataFrame, id_col: str, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending ``order_by`` (NULLs last), overwriting any supplied ``id_col``.

    The id becomes the first column; the other columns keep their order.
    """
    rest = [c for c in df.columns if c != id_col]
    numbered = with_positions(df.select(*rest), ascending(order_by), id_col, partitions)
    return numbered.select(id_col, *rest)


def rank_descending(df: DataFrame, value: str, rank_col: str = "rnk", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a strictly greater ``value``, across the whole table.

    Ties share a rank and the next rank skips. The rank of a value is the
    smallest position among the rows holding it.
    """
    positioned = with_positions(df, [F.col(value).desc_nulls_last()], "_pm_position", partitions)
    first = positioned.groupBy(F.col(value).alias("_pm_value")).agg(F.min("_pm_position").alias(rank_col))
    return positioned.join(first, F.col(value).eqNullSafe(F.col("_pm_value"))).select(*df.columns, rank_col)


def positions_within(df: DataFrame, group: Sequence[str], order: Sequence[str], col: str) -> DataFrame:
    """Add ``col``: the 1-based place of each row within its group, in ascending ``order``.

    Places are taken from positions over the whole table, so a group of any
    size spreads over partitions. Rows with a NULL in a ``group`` column are
    left out.
    """
    placed = with_positions(df, ascending([*group, *order]), col)
    before = placed.groupBy(*group).agg((F.min(col) - 1).alias(_OFFSET))
    return placed.join(before, list(group)).withColumn(col, F.col(col) - F.col(_OFFSET)).select(*df.columns, col)
