"""Nearest vectors against brute force."""

import os

import numpy as np

from pomill.llm.jobs import nearest_embeddings
from pomill.llm.vectors import build_graph, nearest_vectors, search_graph


def brute(rows, queries, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in queries:
        score = x @ x[ids == q][0]
        order = [k for k in np.lexsort((ids, -np.round(score, 12))) if ids[k] != q]
        out[q] = ids[order[:k]].tolist()
    return out


def answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_on_the_sample(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    queries = [i for i, v in rows if i % 50 == 0 and v]
    wanted, got = brute(rows, queries), answers(nearest_embeddings(spark, base))
    assert set(got) == set(queries)
    assert np.mean([len(set(got[q]) & set(wanted[q])) / 5 for q in queries]) >= 0.9


def test_graph_recall():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 32)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = search_graph(x, build_graph(x), x[:200], 6)
    nearest = np.argsort(-(x[:200] @ x.T), axis=1)[:, :6]
    assert np.mean([len(set(a) & set(b)) / 6 for a, b in zip(found, nearest)]) > 0.9


def test_every_cluster_is_found():
    for seed, clusters in enumerate([1, 2, 3, 5, 8, 8, 8, 12, 20, 35, 60, 100, 150, 200]):
        rng = np.random.default_rng(seed)
        of = rng.integers(0, clusters, 4000)
        x = (rng.normal(size=(clusters, 32))[of] + 0.15 * rng.normal(size=(4000, 32))).astype(np.float32)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        asked = rng.choice(4000, 400, replace=False)
        found = search_graph(x, build_graph(x), x[asked], 6)
        nearest = np.argsort(-(x[asked] @ x.T), axis=1)[:, :6]
        recall = np.array([len(set(a) & set(b)) / 6 for a, b in zip(found, nearest)])
        assert min(recall[of[asked] == c].mean() for c in set(of[asked])) >= 0.9, (seed, clusters)


def test_copies_ties_and_odd_vectors(spark):
    rows = [(k, [1.0, 2.0]) for k in range(1, 30)] + [(40, [2.0, 1.0]), (41, [-1.0, -2.0])]
    odd = [(50, None), (51, [0.0, 0.0]), (52, [float("nan"), 1.0]), (53, [None, 1.0]), (54, [float("inf"), 1.0]), (55, [1.0]), (56, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id bigint, embedding array<float>, score string")
    got = answers(nearest_vectors(table, table))
    assert got[1] == [2, 3, 4, 5, 6] and got[3] == [1, 2, 4, 5, 6] and got[40] == [1, 2, 3, 4, 5]
    assert set(got) == {i for i, _ in rows}
    few = table.where("vec_id in (1, 40, 41)")
    assert answers(nearest_vectors(few, few))[1] == [40, 41]
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0
