"""Finding the invoices that explain why an order was billed above its stated total."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomill.operators.reports import Model, order_invoices


def _one_or_two(amounts: list[int], target: int) -> list[int] | None:
    """Earliest position, or else earliest pair of positions, whose amounts add up to ``target``."""
    places: dict[int, list[int]] = {}
    for i, amount in enumerate(amounts):
        places.setdefault(amount, []).append(i)
    if target in places:
        return places[target][:1]
    for i, amount in enumerate(amounts):
        partners = places.get(target - amount, [])
        after = bisect_right(partners, i)
        if after < len(partners):
            return [i, partners[after]]
    return None


def fewest_adding_up(amounts: list[int], target: int) -> list[int] | None:
    """Positions of the fewest positive ``amounts`` that add up to ``target``, the earliest of several such sets; None without one.

    Beyond pairs, amounts are taken in from the last to the first, keeping for
    every reachable sum the fewest amounts that give it. On a tie the amount
    taken in last is used, as it comes first in the list. Sets of more than
    4, 8, 16... amounts are only tried when no smaller one fits, and sums that
    the amounts still to come cannot complete are dropped.
    """
    found = _one_or_two(amounts, target)
    most = 2
    while found is None and most < len(amounts):
        most *= 2
        found = _within(np.array(amounts, np.int64), target, most)
    return found


def _within(amounts: np.ndarray, target: int, most: int) -> list[int] | None:
    still_to_come = np.cumsum(amounts) - amounts
    sums, sizes, used = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    for amount, rest in zip(amounts[::-1], still_to_come[::-1]):
        more = np.concatenate([sums + amount, sums])
        larger = np.concatenate([sizes + 1, sizes])
        new = np.arange(len(more)) < len(sums)
        useful = (more <= target) & (more + rest >= target) & (larger <= most)
        more, larger, new = more[useful], larger[useful], new[useful]
        order = np.lexsort((~new, larger, more))
        order = order[np.flatnonzero(np.diff(more[order], prepend=-1))]
        sums, sizes = more[order], larger[order]
        used.append(sums[new[order]])
    if target not in sums:
        return None
    positions = []
    for i, taken in enumerate(reversed(used)):
        at = np.searchsorted(taken, target)
        if at < len(taken) and taken[at] == target:
            positions.append(i)
            target -= int(amounts[i])
    return positions


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _explaining(amounts: pd.Series, target: pd.Series) -> pd.Series:
    return pd.Series([fewest_adding_up(a.tolist(), int(t)) for a, t in zip(amounts, target)], dtype=object)


def explain_overbilling(m: Model) -> DataFrame:
    """Orders billed above their total, each with the smallest set of its invoices that adds up to exactly the excess.

    Only invoices that can be part of such a set are gathered: those of at
    most the excess, and of equal amounts no more than fit into it. What one
    order brings together is so bounded by its excess in cents.
    """
    money = "decimal(20,2)"
    billed = order_invoices(m)
    totals = billed.groupBy("order_id").agg(F.sum(F.coalesce("invoice_amount", F.lit(0))).cast(money).alias("invoice_total"))
    over = (
        m["purchase_orders"]
        .select("order_id", "order_ref", "order_total_amount")
        .join(totals, "order_id")
        .where("invoice_total > order_total_amount")
        .withColumn("excess", (F.col("invoice_total") - F.col("order_total_amount")).cast(money))
    )
    equal = Window.partitionBy("order_id", "invoice_amount").orderBy("invoice_id")
    usable = (
        billed.where("invoice_amount > 0")
        .join(over.select("order_id", "excess"), "order_id")
        .where("invoice_amount <= excess")
        .withColumn("copy", F.row_number().over(equal))
        .where(F.col("copy") * F.col("invoice_amount") <= F.col("excess"))
    )
    cents = lambda c: (F.col(c) * 100).cast("bigint")
    gathered = usable.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("invoice_id", cents("invoice_amount").alias("cents"), "invoice_reference"))).alias("usable")
    )
    chosen = over.join(gathered, "order_id", "left").withColumn("usable", F.coalesce("usable", F.expr("CAST(array() AS array<struct<invoice_id: bigint, cents: bigint, invoice_reference: string>>)")))
    chosen = chosen.withColumn("positions", _explaining(F.col("usable.cents"), cents("excess")))
    pick = lambda field: F.transform("positions", lambda i: F.get("usable", i)[field])
    return chosen.select(
        "order_id",
        "order_ref",
        "order_total_amount",
        "invoice_total",
        "excess",
        pick("invoice_id").alias("invoice_ids"),
        pick("invoice_reference").alias("invoice_references"),
    )
