"""Hilbert order and sharding."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pytest

from pomill.llm.hilbert import BITS, hilbert_index, shard_by_metadata, text_buckets


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_touch(dimensions, bits):
    points = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, shard string, position int")


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(k, None if k % 10 == 0 else f"é{k % 7}", "hot" if k % 3 else f"s{k}", [None, "de", "en"][k % 3], None if k == 5 else k % 50, "clash", 1) for k in range(101)]
    got = shard_by_metadata(documents(spark, rows).repartition(4), ("source", "lang", "n_chars"), 7).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(101))
    shards = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in shards)
    assert sum(map(len, shards)) == 101 and max(map(len, shards)) - min(map(len, shards)) <= 1
    for r in got:
        body = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 16, zlib.crc32(body))
    ordered = sorted(got, key=lambda r: (r["shard"], r["slot"]))
    assert [r["curve"] for r in ordered] == sorted(r["curve"] for r in got)


def test_a_filter_on_any_dimension_skips_most_shards(spark):
    rng = np.random.default_rng(3)
    rows = [(k, "x", f"s{rng.integers(10)}", f"l{rng.integers(10)}", int(rng.integers(1000)), None, None) for k in range(4000)]
    got = {r["doc_id"]: r["shard"] for r in shard_by_metadata(documents(spark, rows), ("source", "lang", "n_chars"), 64).collect()}
    for column in (2, 3, 4):
        values = {}
        for row in rows:
            values.setdefault(got[row[0]], []).append(row[column])
        wanted = sorted({row[column] for row in rows})
        read = np.mean([sum(min(v) <= w <= max(v) for v in values.values()) for w in wanted])
        assert read < 64 / 2, column  # in any other column's order, nearly all 64


def test_buckets_of_texts_follow_the_share_of_smaller_ones(spark):
    """Texts with a long common beginning, one of them a third of all rows, and nulls."""
    rng = np.random.default_rng(4)
    values = [None] * 50 + ["https://common/crawl/é"] * 300 + [f"https://common/crawl/{rng.integers(40)}" for _ in range(550)] + [""]
    docs = documents(spark, [(k, None, v, None, None, None, None) for k, v in enumerate(values)]).repartition(5)
    wanted = [sum((w or "") < v or w is None for w in values) * 2**BITS // len(values) if v is not None else 0 for v in values]
    assert text_buckets(docs, "source")(pd.Series(values, dtype=object)).tolist() == pytest.approx(wanted, abs=0)
    assert len(set(wanted)) > 20


def test_empty_table_and_fewer_rows_than_shards(spark):
    assert shard_by_metadata(documents(spark, []), ("source",), 4).count() == 0
    got = shard_by_metadata(documents(spark, [(1, "a", None, None, None, None, None), (1, "a", None, None, None, None, None)]), ("source", "n_chars"), 4).collect()
    assert len({r["shard"] for r in got}) == 2 and {r["slot"] for r in got} == {0}
