"""Roots and proofs against a tree built row by row. All rows are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from pomill.llm.merkle import lower_ascii, proof_root, proof_text, row_hash, with_proofs


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root, and for each leaf what stands beside its way up."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            s = i - i % 16
            beside[leaf] += nodes[s:i] + nodes[i + 1 : s + 16]
        nodes, at = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return (nodes or [None])[0], beside


def expected(rows):
    """doc_id to (leaf, subroot, root, proof text)."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for doc, source, text in sorted(rows):
        parts.setdefault(source, []).append((doc, h(field(doc) + field(text))))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, leaf in parts[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return {
        doc: (leaf, trees[s][0], root, "".join(trees[s][1][i] + above[k])) for k, s in enumerate(order) for i, (doc, leaf) in enumerate(parts[s])
    }


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return with_proofs(docs.select("doc_id", "source", row_hash(F.col("doc_id"), F.col("text")).alias("leaf"), F.lit("clash").alias("tree")), "source", ["doc_id"], "leaf")


def test_trees_of_many_shapes(spark):
    rng, rows = random.Random(2), []
    # 4700 rows fill one aligned group of blocks and begin the next; the others end at and beside the edges of runs.
    for source, n in {"big": 4700, "b": 256, "é": 257, "B": 17, None: 16, "": 1, "z": 2, **{f"s{i}": 1 for i in range(12)}}.items():
        rows += [(len(rows) + i, source, rng.choice([None, "", "Ünï", "x" * i])) for i in range(n)]
    found = proofs(spark, rows).select("doc_id", "leaf", "subroot", "root", proof_text(F.col("path")), proof_root(F.col("leaf"), F.col("path")).alias("led_to"), "tree").collect()
    assert {r[0]: tuple(r)[1:5] for r in found} == expected(rows) and len(found) == len(rows)
    assert all(r.led_to == r.root and r.tree == "clash" for r in found)


def test_a_lone_row_and_no_row(spark):
    only = proofs(spark, [(5, None, "a")]).first()
    assert only.leaf == only.subroot == only.root and only.path == []
    assert proofs(spark, []).isEmpty()


def test_a_changed_row_leads_elsewhere(spark):
    rows = proofs(spark, [(i, "s", "Text") for i in range(40)])
    changed = row_hash(F.col("doc_id"), lower_ascii(F.lit("TextÄ")))
    assert rows.where(proof_root(changed, F.col("path")) == F.col("root")).isEmpty()
