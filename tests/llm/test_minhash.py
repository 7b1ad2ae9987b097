"""Near-duplicate groups against all pairs compared by brute force."""

import os
import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from pomill.llm.minhash import minima, near_duplicates, packed_bits, shingles, similarity_estimate


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Component of each doc_id, by comparing all pairs that share a shingle."""
    sets = {d: shingle_set(t) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    for a, b in {p for h in holders.values() for p in combinations(sorted(h), 2)}:
        common = len(sets[a] & sets[b])
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {d: (len(sets[d]), find(d), find(d) == d) for d in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_invented_groups(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(25):  # made-up texts, each with copies, edited copies and chains of edits
        text = rng.choices(words, k=rng.choice([3, 5, 12, 80, 200]))
        for _ in range(rng.randrange(1, 9)):
            if len(text) > 20 and rng.random() < 0.7:
                at = rng.randrange(len(text))
                text = text[:at] + rng.choices(words, k=rng.randrange(3)) + text[at + rng.randrange(4) :]
            rows.append(rng.choice([" ", "\n", " \t"]).join(text).upper() if rng.random() < 0.2 else " ".join(text))
    rows += ["", None, " \n ", "É a b c d e", "é a b c d e", "one word", "one", "ONE"]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(k * 3, t, "clash", 1) for k, t in enumerate(rows)], "doc_id bigint, text string, bits string, n_shingles int")
    assert found(near_duplicates(docs)) == expected([(k * 3, t) for k, t in enumerate(rows)])


def test_many_edited_copies_around_the_threshold(spark):
    rng = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(160):  # made-up copies of one text, some alike enough and some just not
        text = list(base)
        for _ in range(rng.randrange(1, 7)):
            text[rng.randrange(len(text))] = f"x{rng.randrange(40)}"
        rows.append((k, " ".join(text)))
    want = expected(rows)
    assert 1 < sum(kept for _, _, kept in want.values()) < 120
    assert found(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))) == want


def test_sample_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    assert found(near_duplicates(docs)) == expected([(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (9, "A b c d e f")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == [(5, 2, 5, True), (5, 2, 5, True), (9, 2, 5, False)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_estimates_are_close(spark):
    pairs = []
    for similarity in (0.0, 0.3, 0.6, 0.9):
        common = [f"c{k}" for k in range(int(2000 * similarity))]
        sides = [common + [f"{side}{k}" for k in range(int(1000 * (1 - similarity)))] for side in "xy"]
        sets = [np.unique(np.concatenate([shingles(w) for w in side])) for side in sides]
        share = len(common) / (len(sides[0]) + len(sides[1]) - len(common))
        pairs.append((share, *(packed_bits(minima(s)).tolist() for s in sets)))
    rows = spark.createDataFrame(pairs, "share double, a array<bigint>, b array<bigint>").withColumn("estimate", similarity_estimate(F.col("a"), F.col("b"))).collect()
    assert all(abs(r["share"] - r["estimate"]) < 0.17 for r in rows)
