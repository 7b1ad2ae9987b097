"""Approximate nearest neighbours by one small-world graph for each shard.

Equal vectors are one node that remembers its smallest ids, so copies neither
crowd the graph nor hide its other nodes. Distinct vectors are dealt over
shards of bounded size. Each shard is a hierarchical navigable small-world
graph, stored as flat arrays: every node's neighbours in the ground layer, and
those of the few nodes in each layer above. A search walks down the layers and
keeps a list of the best nodes seen; queries walk side by side as array
operations. The best of all shards are merged and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomill.llm.batches import stored

SHARD_NODES = 8192
QUERY_BLOCK = 4096
NEIGHBOURS = 16  #: kept for each node in upper layers; twice as many in the ground layer
BEAM = 96  #: nodes that a search keeps in view
STARTS = 8  #: nodes of a layer from which a search goes on in the next one


def _chosen(vectors: np.ndarray, node: int, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` candidates, nearest first, each nearer to the node than to one chosen before; then the nearest others."""
    near = vectors[candidates] @ vectors[node]
    order = np.argsort(-near, kind="stable")
    candidates, near = candidates[order], near[order]
    between = vectors[candidates] @ vectors[candidates].T
    taken = np.zeros(len(candidates), bool)
    closest = np.full(len(candidates), -np.inf, np.float32)
    for k in range(len(candidates)):
        if near[k] > closest[k]:
            taken[k] = True
            np.maximum(closest, between[k], out=closest)
            if taken.sum() == most:
                break
    return candidates[np.concatenate([np.flatnonzero(taken), np.flatnonzero(~taken)])[:most]]


def build_layer(vectors: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of each of ``nodes`` as rows of a flat array, -1 where there are fewer.

    A shard is small enough to look up each node's candidates directly.
    """
    out = np.full((len(nodes), most), -1, np.int32)
    back: list[list[int]] = [[] for _ in nodes]
    own = vectors[nodes]
    width = min(2 * most, len(nodes) - 1)
    for at in range(0, len(nodes) if width > 0 else 0, 1024):
        near = own[at : at + 1024] @ own.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        for k, candidates in enumerate(np.argpartition(-near, width - 1, axis=1)[:, :width], at):
            found = _chosen(own, k, candidates, most // 2)
            out[k, : len(found)] = found
            for other in found.tolist():
                back[other].append(k)
    for k, others in enumerate(back):  # links lead both ways, so that every node can be reached
        kept = out[k][out[k] >= 0]
        others = np.setdiff1d(others, kept).astype(np.int32)
        room = most - len(kept)
        others = others if len(others) <= room else _chosen(own, k, others, room)
        out[k, len(kept) : len(kept) + len(others)] = others
    return np.where(out >= 0, nodes[out], -1).astype(np.int32)


def part_leaders(vectors: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Of each part of a layer that no link joins to the rest, the node nearest to its middle."""
    place = np.full(len(vectors), -1, np.int64)
    place[nodes] = np.arange(len(nodes))
    start, slot = np.nonzero(neighbours >= 0)
    end = place[neighbours[start, slot]]
    part = np.arange(len(nodes))
    while True:  # every node takes the smallest number around it, and then that node's
        before = part.copy()
        np.minimum.at(part, start, part[end])
        np.minimum.at(part, end, part[start])
        part = part[part]
        if (part == before).all():
            break
    members = [np.flatnonzero(part == p) for p in np.unique(part)]
    return np.array([nodes[m[np.argmax(vectors[nodes[m]] @ vectors[nodes[m]].mean(axis=0))]] for m in members], np.int32)


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(nodes, neighbours)`` of each layer, the top one first; each holds a sixteenth of the one below.

    A tight cluster links to itself only. So that a search can get into every
    one, each separate part of a layer has a node in the layer above.
    """
    order = np.random.default_rng(len(vectors)).permutation(len(vectors)).astype(np.int32)
    nodes, most = np.arange(len(vectors), dtype=np.int32), 2 * NEIGHBOURS
    layers = [(nodes, build_layer(vectors, nodes, most))]
    while len(nodes) > NEIGHBOURS:
        above = np.union1d(order[: len(order) // NEIGHBOURS ** len(layers)], part_leaders(vectors, *layers[-1])).astype(np.int32)
        if len(above) > len(nodes) // 2:  # little but separate parts is left: a search looks at all of them
            break
        nodes = above
        layers.append((nodes, build_layer(vectors, nodes, NEIGHBOURS)))
    return layers[::-1]


def search_layer(vectors: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` nodes seen from ``start`` (-1: none) for every query, best first, and their cosines."""
    place = np.full(len(vectors) + 1, -1, np.int32)
    place[nodes] = np.arange(len(nodes))
    every = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # -1 stands for no neighbour
    seen[every[:, None], start] = True
    found = start
    near = np.where(found >= 0, np.einsum("qbd,qd->qb", vectors[found], queries), -np.inf)
    opened = found < 0
    active = every
    while len(active):
        best = np.where(opened[active], -np.inf, near[active])
        pick = best.argmax(axis=1)
        going = best[np.arange(len(active)), pick] > -np.inf
        active, pick = active[going], pick[going]
        opened[active, pick] = True
        around = neighbours[place[found[active, pick]]]
        fresh = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        score = np.where(fresh, np.einsum("qbd,qd->qb", vectors[around], queries[active]), -np.inf)
        merged = np.hstack([near[active], score])
        top = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
        rows = np.arange(len(active))[:, None]
        size = top.shape[1]
        if size > found.shape[1]:
            grow = ((0, 0), (0, size - found.shape[1]))
            found, near, opened = np.pad(found, grow, constant_values=-1), np.pad(near, grow, constant_values=-np.inf), np.pad(opened, grow, constant_values=True)
        states = np.hstack([opened[active][:, : merged.shape[1] - around.shape[1]], ~fresh])
        names = np.hstack([found[active][:, : merged.shape[1] - around.shape[1]], around])
        found[active], near[active], opened[active] = names[rows, top], merged[rows, top], states[rows, top]
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def search_graph(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, k: int) -> np.ndarray:
    """About the ``k`` nearest nodes of each query, -1 where there are fewer."""
    top = layers[0][0]
    start = top[np.argsort(-(queries @ vectors[top].T), axis=1, kind="stable")[:, :STARTS]]
    for nodes, neighbours in layers[:-1]:
        start = search_layer(vectors, nodes, neighbours, queries, start, NEIGHBOURS)[0][:, :STARTS]
    found, near = search_layer(vectors, *layers[-1], queries, start, max(BEAM, k))
    return np.where(near > -np.inf, found, -1)[:, :k]


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return (vectors / np.abs(vectors).max(axis=1, keepdims=True) / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True)).astype(np.float32)


def _graphs(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in groups:
        vectors = _unit(group["vector"])
        layers = build_graph(vectors)
        yield pd.DataFrame({
            "shard": [group["shard"].iloc[0]], "nodes": [group["node"].to_numpy()], "vectors": [vectors.tobytes()], "sizes": [[len(n) for n, _ in layers]],
            "members": [np.concatenate([n for n, _ in layers]).tobytes()], "neighbours": [np.concatenate([a.reshape(-1) for _, a in layers]).tobytes()],
        })


def _layers(row) -> list[tuple[np.ndarray, np.ndarray]]:
    members, flat = np.frombuffer(row.members, np.int32), np.frombuffer(row.neighbours, np.int32)
    layers, at, used = [], 0, 0
    for k, n in enumerate(row.sizes):
        most = NEIGHBOURS * (1 + (k == len(row.sizes) - 1))
        layers.append((members[at : at + n], flat[used : used + n * most].reshape(n, most)))
        at, used = at + n, used + n * most
    return layers


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors found nearest to each query, never the query's own row.

    Both tables have ``vec_id`` and ``embedding``. Nearness is the cosine, in
    double precision on the original vectors; ties go to the smaller id. Null
    and zero vectors, and those with a null or non-finite component or another
    number of components than most, take no part. Empty tables give no rows.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(finite)

    # Each distinct vector keeps as many of its smallest ids as an answer can need.
    first = Window.partitionBy("vector").orderBy("vec_id")
    kept = usable(vectors).withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    nodes = stored(kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("node", F.col("ids")[0]), "distinct-vectors")
    widths = nodes.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, count = (widths["width"], widths["count"]) if widths else (0, 0)
    shards = max(1, math.ceil(count / SHARD_NODES))
    # Vectors are numbered by a hash, so shards are even and alike.
    dealt = nodes.where(F.size("vector") == width).withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    graph = "shard int, nodes array<bigint>, vectors binary, sizes array<int>, members binary, neighbours binary"
    index = stored(dealt.select("shard", "node", "vector").groupBy("shard").applyInPandas(lambda g: next(_graphs(iter([g]))), graph), "vector-graphs")

    asked = stored(usable(queries).where(F.size("vector") == width).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "queries")
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    every_shard = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    every_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": pd.Series(dtype="int64"), "node": pd.Series(dtype="int64")})]
        for row in graphs.itertuples() if len(asked) else ():
            own = np.frombuffer(row.vectors, np.float32).reshape(len(row.nodes), -1)
            for at in range(0, len(asked), 512):
                part = asked.iloc[at : at + 512]
                found = search_graph(own, _layers(row), _unit(part["query"]), k + 1)
                hit = found >= 0
                out.append(pd.DataFrame({"query_id": np.repeat(part["query_id"].to_numpy(), hit.sum(axis=1)), "node": np.asarray(row.nodes)[found[hit]]}))
        return pd.concat(out)

    found = every_shard.groupBy("shard", "block").cogroup(every_block.groupBy("shard", "block")).applyInPandas(search, "query_id bigint, node bigint")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("query", "vector") / (F.sqrt(dot("query", "query")) * F.sqrt(dot("vector", "vector")))
    pairs = found.join(nodes, "node").join(asked, "query_id").select("query_id", F.explode("ids").alias("vec_id"), score.alias("score")).where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
