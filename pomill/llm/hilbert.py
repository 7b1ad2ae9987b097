"""Sharding documents along a Hilbert curve over their metadata.

Each metadata column is quantised into buckets holding about equally many
rows, and the buckets' place on a Hilbert curve orders the rows. Neighbours on
the curve are close in every dimension, so each shard covers a small box of
the metadata space and readers that filter on any of the columns skip most
shards by their minima and maxima.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomill.llm.batches import stored
from pomill.operators.keys import with_positions

#: Each dimension is cut into 2**BITS buckets.
BITS = 6


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of bucket numbers below ``2**bits``) on the Hilbert curve.

    Walks the curve's cells from the largest to the smallest, reflecting or
    exchanging axes so that consecutive cells touch, then reads the bits of all
    axes in turn.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flip
    index = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis >> level) & 1
    return index


def number_buckets(docs: DataFrame, column: str) -> Callable[[pd.Series], np.ndarray]:
    """What gives the bucket of each number. A frequent number fills several, so that buckets spread over the whole range."""
    steps = [k / 2**BITS for k in range(1, 2**BITS)]
    cuts = docs.agg(F.percentile_approx(F.coalesce(F.col(column).cast("double"), F.lit(float("-inf"))), F.array(*map(F.lit, steps)), 1000)).first()[0]
    return lambda values: np.searchsorted(np.array(cuts or [], float), values.astype(float).fillna(-np.inf), "left")


def text_buckets(docs: DataFrame, column: str) -> Callable[[pd.Series], np.ndarray]:
    """The same for texts: the share of rows with a smaller text decides, counted over all whole texts."""
    counts = docs.groupBy(F.col(column).alias("value")).count().repartitionByRange("value")
    counts = stored(counts.withColumn("part", F.spark_partition_id()), "text-counts")
    earlier, rows = {}, 0
    for part, n in sorted(tuple(r) for r in counts.groupBy("part").agg(F.sum("count")).collect()):
        earlier[part], rows = rows, rows + n
    if not rows:
        return lambda values: np.zeros(len(values), np.int64)
    before = F.sum("count").over(Window.partitionBy("part").orderBy("value")) - F.col("count")
    offset = F.create_map(*(F.lit(x) for pair in earlier.items() for x in pair))[F.col("part")]
    bucket = F.floor((before + offset) * 2**BITS / rows).alias("bucket")
    first = sorted((r["value"], r["bucket"]) for r in counts.select("value", bucket).where("value is not null").groupBy("bucket").agg(F.min("value").alias("value")).collect())

    def place(values: pd.Series) -> np.ndarray:
        codes, texts = pd.factorize(values)  # nulls get the code -1 and the smallest bucket
        known = [first[bisect_right(first, t, key=lambda x: x[0]) - 1][1] for t in texts]
        return np.array([*known, 0], np.int64)[codes]

    return place


def shard_by_metadata(docs: DataFrame, dimensions: Sequence[str], shards: int) -> DataFrame:
    """Deal all documents into ``shards`` runs of the curve whose row counts differ by at most one.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 16), ``text_crc32,
    curve, shard, slot``; slots count from 0 in each shard. Null texts count as
    empty and null metadata as smallest. Rows at one place of the curve follow
    each other by text checksum, so that copies stay together, then by doc_id.
    """
    types = dict(docs.dtypes)
    buckets = [(text_buckets if types[d] == "string" else number_buckets)(docs, d) for d in dimensions]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([bucket(x) for bucket, x in zip(buckets, columns)], axis=1)))

    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    placed = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(body) + F.lit(16)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        curve(*dimensions).alias("curve"),
    ), "curve")
    rows = placed.count()
    ordered = with_positions(placed, [F.col(c).asc() for c in ("curve", "text_crc32", "doc_id")], "position")
    shard = F.expr(f"cast((position - 1) * {shards} div {max(rows, 1)} as int)")
    first = F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("doc_id", "size", "text_crc32", "curve", "shard", (F.col("position") - 1 - first).alias("slot"))
