"""Giving order lines that share a reference an invoice each.

The load attaches all invoices of a line reference to its last line. Lines and
invoices of such a reference are numbered here and paired by number, first
among equal amounts and then among what is left. The numbers come from
positions over the whole table, so a reference with very many lines spreads
over tasks, and the pairing is a join on equal keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.operators.keys import positions_within
from pomill.session import shared_dir


def _paired(lines: DataFrame, invoices: DataFrame, within: list[str], how: str) -> DataFrame:
    """Pairs of a line and an invoice that have the same place within equal ``within`` columns, stored once."""
    numbered = positions_within(lines.select(*within, "order_line_id"), within, ["order_line_id"], "place")
    waiting = positions_within(invoices.select(*within, "invoice_id"), within, ["invoice_id"], "place")
    pairs = waiting.join(numbered, [*within, "place"]).select("invoice_id", F.col("order_line_id").alias("new_line_id"), F.lit(how).alias("matched_by"))
    return pairs.checkpoint()


def relink_invoices(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every invoice with the line it had and the line it gets: ``invoice_id, old_line_id, order_line_id, matched_by``.

    ``matched_by`` is 'amount', 'order' (paired whatever the amounts), or
    'kept' for invoices left over or on a line whose reference is its own.
    """
    shared_dir(lines.sparkSession)
    repeated = lines.groupBy("order_line_ref").agg(F.count("*").alias("n")).where("n > 1 AND order_line_ref IS NOT NULL")
    shared = lines.join(repeated, "order_line_ref", "left_semi").select("order_line_ref", "order_line_id", F.col("order_line_amount").alias("amount"))
    billed = invoices.select("invoice_id", "order_line_id", F.col("invoice_amount").alias("amount")).join(
        shared.select("order_line_ref", "order_line_id"), "order_line_id"
    )
    by_amount = _paired(shared.where("amount IS NOT NULL"), billed.where("amount IS NOT NULL"), ["order_line_ref", "amount"], "amount")
    taken = by_amount.select(F.col("new_line_id").alias("order_line_id"))
    by_order = _paired(
        shared.join(taken, "order_line_id", "left_anti"), billed.join(by_amount, "invoice_id", "left_anti"), ["order_line_ref"], "order"
    )
    return invoices.join(by_amount.unionByName(by_order), "invoice_id", "left").select(
        "invoice_id",
        F.col("order_line_id").alias("old_line_id"),
        F.coalesce("new_line_id", "order_line_id").alias("order_line_id"),
        F.coalesce("matched_by", F.lit("kept")).alias("matched_by"),
    )


def relinked(invoices: DataFrame, moves: DataFrame) -> DataFrame:
    """The invoices table with the lines that ``moves`` gives them."""
    return invoices.drop("order_line_id").join(moves.select("invoice_id", "order_line_id"), "invoice_id").select(*invoices.columns)
