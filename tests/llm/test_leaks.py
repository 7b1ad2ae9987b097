"""Benchmark leaks: planted passages against a plain dynamic program and a search for whole items."""

import os
import random
import re

import numpy as np
import pytest

from pomill.llm import leaks
from pomill.llm.leaks import benchmark_leaks, common_subsequence
from pomill.llm.jobs import leaked_benchmark_items


def words(text):
    return " ".join(re.findall(r"\w+", (text or "").lower()))


@pytest.mark.parametrize("seed", range(10))
def test_common_subsequence(seed):
    rng = random.Random(seed)
    a, b = ([rng.randrange(6) for _ in range(rng.randrange(90))] for _ in range(2))
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert common_subsequence(np.array(a, int), np.array(b, int)) == table[-1][-1]


def test_whole_items_in_the_sample_are_found_and_nothing_else(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = {r["doc_id"]: words(r["text"]) for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    items = {r["item_id"]: words(r["text"]) for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()}
    planted = {(d, i) for i, item in items.items() for d, text in docs.items() if item and item in text}
    assert planted
    assert {(r["doc_id"], r["item_id"]) for r in leaked_benchmark_items(spark, base).collect()} == planted


def tables(spark, docs, items):
    return spark.createDataFrame(docs, "doc_id bigint, text string, item_id string, words string"), spark.createDataFrame(items, "item_id bigint, text string")


def test_edited_copies_and_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"term{k}" for k in range(2000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=30)) + ". " + " ".join(rng.choices(vocabulary, k=5))) for k in range(20)]
    docs = []
    for k in range(200):  # made-up documents; every tenth holds an item with some words replaced
        text = rng.choices(vocabulary, k=rng.randrange(200))
        if k % 10 == 0:
            copy = items[k // 10][1].upper().split()
            for at in rng.sample(range(28), 5):
                copy[at] = "other"
            text[len(text) // 2 : len(text) // 2] = copy
        docs.append((k, " ".join(text), None, "clash"))
    docs += [(300, None, None, None), (301, "", None, None), (302, items[3][1], None, None), (302, items[3][1], None, None)]
    found = benchmark_leaks(*tables(spark, docs, [*items, (50, None), (51, " ")]))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k * 10, k) for k in range(20)} | {(302, 3)}


def reworded(rng, text):
    """The item with its two halves exchanged, a fifth of the words before its answer replaced, and the answer last."""
    first, answer = text.split(". ")
    first = first.split()
    first = first[12:] + first[:12]
    for at in rng.sample(range(len(first)), len(first) // 5):
        first[at] = f"instead{at}"
    return " ".join(first) + ". " + answer


@pytest.mark.parametrize("size", [200, 4000])
def test_reworded_items_are_found_in_corpora_of_any_size(spark, size):
    """Made-up documents of made-up words, some much commoner than others; forty hold a reworded item."""
    rng = random.Random(size)
    vocabulary = [f"term{k}" for k in range(3000)]
    weights = [1 / (k + 5) for k in range(3000)]
    draw = lambda n: rng.choices(vocabulary, weights, k=n)
    items = [(k, " ".join(draw(30)) + ". " + " ".join(draw(5))) for k in range(40)]
    docs = []
    for k in range(size):
        text = draw(rng.randrange(40, 160))
        if k < 40:
            at = rng.randrange(len(text))
            text[at:at] = reworded(rng, items[k][1]).split()
        docs.append((k, " ".join(text), None, None))
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(*tables(spark, docs, items)).collect()}
    assert found <= {(k, k) for k in range(40)}
    assert len(found) >= 36


def test_a_large_benchmark_is_searched_for_in_parts(spark, monkeypatch):
    rng = random.Random(8)
    items = [(k, " ".join(f"w{rng.randrange(500)}" for _ in range(20))) for k in range(12)] + [(3, "w1 w2 w3 w4 w5 w6 w7")]
    docs = [(k, f"before {text} after", None, None) for k, (_, text) in enumerate(items)]
    whole = {tuple(r)[:2] for r in benchmark_leaks(*tables(spark, docs, items)).collect()}
    monkeypatch.setattr(leaks, "PART_WORDS", 90)
    assert len(list(leaks.parts(items))) == 3
    assert {tuple(r)[:2] for r in benchmark_leaks(*tables(spark, docs, items)).collect()} == whole == {(k, items[k][0]) for k in range(13)}


COMMON = "the of and to in is that it was for on are as with his they at be this from have or by one had not but what all were".split()


def test_edited_copies_of_common_words(spark):
    """Made-up documents that all hold the benchmark's words; in some, an item with every sixth word replaced."""
    rng = random.Random(3)
    items = [(k, " ".join(rng.sample(COMMON, 30))) for k in range(5)]
    everywhere = " ".join(f"{w} x{k} y{k} z{k}" for k, w in enumerate(COMMON))
    copies = [" ".join(f"new{k}" if k % 6 == 3 else w for k, w in enumerate(text.split())) for _, text in items]
    docs = [(k, f"{everywhere} {copies[k] if k < 5 else ''} {everywhere}", None, None) for k in range(200)]
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(*tables(spark, docs, items)).collect()} == {(k, k) for k in range(5)}


def test_short_items_at_every_place(spark):
    """Exact copies of 5 to 16 common words amid made-up words, after 30 to 35 of them."""
    items = [(n, " ".join(COMMON[n : n + n])) for n in range(5, 15)] + [(n, " ".join(COMMON[:n])) for n in (15, 16)]
    other = lambda n, start: " ".join(f"other{start + k}" for k in range(n))
    docs = [(n * 10 + shift, f"{other(30 + shift, n)} {text} {other(40, n + 100)}", None, None) for n, text in items for shift in range(6)]
    docs += [(1000 + k, " ".join(COMMON[k:] + COMMON[:k]).replace(" ", " amid these other "), None, None) for k in range(30)]
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(*tables(spark, docs, items)).where("overlap = 1").collect()}
    assert {(n * 10 + shift, n) for n, _ in items for shift in range(6)} <= found
    assert all(doc < 1000 for doc, _ in found)


def test_empty_tables(spark):
    docs, items = tables(spark, [(1, "some text", None, None)], [(1, "some text")])
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
