"""A Merkle tree over a dataset, with a proof for every row.

Each part of the data (a source, say) has a tree of its own over its rows in
key order, and a last tree joins the parts. Sixteen neighbours at a time make
a parent, so a row proves that it belongs to the dataset by the few hashes
beside its way up to the root.

The tree is built as a butterfly. Aligned blocks of rows first hash their own
subtrees. Then blocks exchange subtree roots, round by round: in each round a
block gets the roots of the up to 16 subtrees under its next ancestor, each from
the block at its own place in that subtree, and hashes the ancestor itself. All
blocks below an ancestor repeat that hash, and in return every block ends with
its part of all proofs, without a way back down from the root. A round moves 16
short rows for each block of 256, and the rounds grow with the logarithm of the
blocks.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomill.llm.batches import stored
from pomill.operators.keys import positions_within, with_positions

FANOUT = 16
#: Rows of a block: two levels of the tree.
BLOCK = FANOUT * FANOUT

_STEP = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: each as its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parents(nodes: Column) -> Column:
    """One level up: the hash of each run of neighbours."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), "")))


def _beside(nodes: Column, i: Column) -> Column:
    """The neighbours of node ``i`` (from 0) under its parent, joined on either side."""
    place = i % FANOUT
    return F.struct(
        F.array_join(F.slice(nodes, i - place + 1, place), "").alias("left"), F.array_join(F.slice(nodes, i + 2, F.lit(FANOUT - 1) - place), "").alias("right")
    )


def proof_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_text(path: Column) -> Column:
    """All hashes of a path, level by level from the leaf up."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _butterfly(blocks: DataFrame) -> DataFrame:
    """Take ``tree, block, n_blocks, node`` (a block's own root) to the root of each tree, adding ``path``: what lies beside the way."""
    blocks = stored(blocks.withColumn("path", F.array().cast(_STEP)), "merkle-blocks")
    most, stride = blocks.agg(F.max("n_blocks")).first()[0] or 0, 1
    while stride < most:
        subtree = F.floor(F.col("block") / stride)
        first = subtree - subtree % FANOUT
        last = F.least(first + FANOUT - 1, F.floor((F.col("n_blocks") - 1) / stride))
        # A subtree that ends early has fewer blocks; its places are asked again from the first.
        width = lambda s: F.least(F.lit(stride), F.col("n_blocks") - s * stride)
        partner = lambda s: (s * stride + F.col("block") % stride % width(s)).cast("bigint")
        asked = blocks.where(F.col("n_blocks") > stride).select(
            "tree", F.col("block").alias("asker"), F.explode(F.transform(F.sequence(first, last), partner)).alias("block")
        )
        received = asked.join(blocks.select("tree", "block", "node"), ["tree", "block"]).groupBy("tree", F.col("asker").alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("block", "node")))["node"].alias("nodes")
        )
        step = _beside(F.col("nodes"), (subtree % FANOUT).cast("int"))
        done = F.col("nodes").isNull()
        joined = blocks.join(received, ["tree", "block"], "left").select(
            "tree",
            "block",
            "n_blocks",
            F.when(done, F.col("node")).otherwise(digest(F.array_join("nodes", ""))).alias("node"),
            F.when(done, F.col("path")).otherwise(F.concat("path", F.array(step))).alias("path"),
        )
        blocks, stride = stored(joined, "merkle-blocks"), stride * FANOUT
    return blocks


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From leaves ``tree, place, hash, row`` (places from 1), each ``tree`` with its ``root``, and the leaves with their ``path`` to it.

    Paths are long and neighbours share most of them, so they are put together
    from stored blocks when read, and never stored for each leaf.
    """
    sizes = leaves.groupBy("tree").agg(F.max("place").alias("n"))
    entry = F.struct("place", "hash", "row")
    blocks = leaves.join(sizes, "tree").groupBy("tree", "n", F.floor((F.col("place") - 1) / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(entry)).alias("rows"))
    blocks = stored(blocks.withColumn("parents", F.when(F.col("n") > 1, _parents(F.col("rows.hash")))), "merkle-rows")
    own = F.when(F.col("n") == 1, F.col("rows")[0]["hash"]).when(F.col("n") <= FANOUT, F.col("parents")[0]).otherwise(_parents(F.col("parents"))[0])
    tops = _butterfly(blocks.select("tree", "block", F.ceil(F.col("n") / BLOCK).alias("n_blocks"), own.alias("node")))
    each = blocks.join(tops.select("tree", "block", "path"), ["tree", "block"]).select(
        "tree", "n", "path", "parents", F.col("rows.hash").alias("nodes"), F.posexplode("rows").alias("i", "leaf")
    )
    first = _beside(F.col("nodes"), F.col("i"))
    second = _beside(F.col("parents"), F.floor(F.col("i") / FANOUT).cast("int"))
    inner = F.when(F.col("n") == 1, F.array().cast(_STEP)).when(F.col("n") <= FANOUT, F.array(first)).otherwise(F.array(first, second))
    roots = tops.groupBy("tree").agg(F.min("node").alias("root"))
    return roots, each.select("tree", "leaf.hash", "leaf.row", F.concat(inner, "path").alias("path"))


def with_proofs(rows: DataFrame, part: str, keys: Sequence[str], leaf: str) -> DataFrame:
    """Add ``subroot`` (of the row's part), ``root`` (of the dataset) and ``path`` (from the row to the root) to rows with a ``leaf`` hash.

    Rows of a part stand in ascending order of ``keys``, equal ones by their
    hash; a null key comes last. Parts stand in binary order, the null one
    first. A lone row's hash is its part's root, and a lone part's root that of
    the dataset. An empty table gives no rows. Other columns are kept.
    """
    parts = stored(with_positions(rows.select(F.col(part).alias("part")).distinct(), [F.col("part").asc_nulls_first()], "tree"), "merkle-parts")
    numbered = rows.select(F.struct(*rows.columns).alias("row"), F.col(leaf).alias("hash"), F.col(part).alias("_part"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    placed = positions_within(
        numbered.join(parts, F.col("_part").eqNullSafe(F.col("part"))).drop("_part", "part"), ["tree"], [*(f"_key{i}" for i in range(len(keys))), "hash"], "place"
    )
    subroots, leaves = _trees(placed.select("tree", "place", "hash", "row"))
    roots, above = _trees(subroots.select(F.lit(1).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("hash"), F.struct("tree").alias("row")))
    above = above.join(roots, "tree").select("row.tree", F.col("hash").alias("subroot"), "root", F.col("path").alias("above"))
    return leaves.join(above, "tree").select("row.*", "subroot", "root", F.concat("path", "above").alias("path"))
