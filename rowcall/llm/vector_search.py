"""Approximate nearest neighbours by one navigable small-world graph per shard.

Vectors are dealt to shards of bounded size.  Each shard's graph has several
levels, every one a flat array of neighbour numbers; a search starts among the
few nodes of the top level and descends.  Every query asks every shard, in
blocks, and the shards' results are merged.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcall.llm.text import prepare_workers

NEIGHBOURS = 5
#: Vectors in a shard at most, on average, and shards at least.
SHARD_ROWS, MIN_SHARDS = 8192, 8
#: Queries that a task searches for in one shard, on average.
QUERY_BLOCK = 8192
#: Links of a node, nodes of one level for each of the next, and nodes a search keeps in view.
LINKS, LEVEL_RATIO, BEAM = 24, 16, 64


class Level(NamedTuple):
    """``nodes`` are rows of the vectors; ``links`` has places in ``nodes``, a row for each node."""

    nodes: np.ndarray
    links: np.ndarray


def _diverse_links(unit: np.ndarray, links: int, pool: int = 64, block: int = 1024) -> np.ndarray:
    """Links of each node to near ones in different directions, topped up with the nearest, and links back.

    A near node is passed over at first if one already linked is nearer to it
    than this node; that keeps links between clusters.  Missing links point to
    the node itself.
    """
    n = len(unit)
    pool = min(pool, n - 1)
    out = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * links, axis=1)
    if pool < 1:
        return out
    for a in range(0, n, block):
        near = unit[a : a + block] @ unit.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool]
        score = np.take_along_axis(near, best, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        best, score = np.take_along_axis(best, order, 1), np.take_along_axis(score, order, 1)
        among = np.einsum("bid,bjd->bij", unit[best], unit[best])
        chosen = np.zeros(best.shape, bool)
        for c in range(pool):
            hidden = ((among[:, c, :] > score[:, c, None]) & chosen).any(axis=1)
            chosen[:, c] = ~hidden & (chosen.sum(axis=1) < links)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
        out[a : a + block, : first.shape[1]] = np.take_along_axis(best, first, 1)
    source = np.repeat(np.arange(n, dtype=np.int32), links)
    target = out[:, :links].ravel()
    order = np.argsort(target, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(target[order], target[order])
    back = place < links
    out[target[order][back], links + place[back]] = source[order][back]
    return out


def build_graph(unit: np.ndarray, links: int = LINKS, ratio: int = LEVEL_RATIO) -> list[Level]:
    """Levels from the full one up; each next level has every ``ratio``-th node, until few are left."""
    levels, nodes = [], np.arange(len(unit))
    while True:
        levels.append(Level(nodes, _diverse_links(unit[nodes], links)))
        if len(nodes) <= 2 * BEAM:
            return levels
        nodes = nodes[::ratio]


def search_graph(levels: list[Level], unit: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """Rows of the ``beam`` nearest found for each query, nearest first; -1 where there are fewer."""
    top = levels[-1].nodes
    view = np.tile(np.arange(len(top)), (len(queries), 1))
    for depth, level in reversed(list(enumerate(levels))):
        view = _descend(level, unit, queries, view, beam)
        if depth:
            below = np.searchsorted(levels[depth - 1].nodes, level.nodes)
            view = np.where(view >= 0, below[view], -1)
    return np.where(view >= 0, levels[0].nodes[view], -1)


def _descend(level: Level, unit: np.ndarray, queries: np.ndarray, view: np.ndarray, beam: int) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    vectors = unit[level.nodes]
    seen = np.zeros((len(queries), len(level.nodes) + 1), bool)
    seen[rows, view] = True
    seen[:, -1] = True
    score = np.where(view >= 0, np.einsum("bjd,bd->bj", vectors[view], queries), -np.inf)
    fresh = view >= 0
    while True:
        order = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        view, score, fresh = (np.take_along_axis(x, order, 1) for x in (view, score, fresh))
        active = np.flatnonzero(fresh.any(axis=1))
        if not len(active):
            return view
        at = fresh[active].argmax(axis=1)
        fresh[active, at] = False
        near = np.full((len(queries), level.links.shape[1]), -1, np.int64)
        near[active] = np.sort(level.links[view[active, at]], axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = ~seen[rows, near]
        seen[rows, near] = True
        near = np.where(new, near, -1)
        gained = np.full(near.shape, -np.inf)
        who, where = np.nonzero(new)
        gained[who, where] = np.einsum("ij,ij->i", vectors[near[who, where]], queries[who])
        view, score = np.hstack((view, near)), np.hstack((score, gained))
        fresh = np.hstack((fresh, new))


def usable_vector(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)


def nearest(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` nearest other rows by cosine.

    Equal vectors are indexed once, with the ``k + 1`` smallest ids that hold
    them: no other copy can be among the nearest.  Ties go to the smaller id.
    Unusable vectors (see ``usable_vector``) take no part; vectors of another
    length than the query's are never its neighbours.  With fewer candidates
    than ``k``, all found are returned.
    """
    prepare_workers(vectors.sparkSession)
    rows = vectors.where(usable_vector(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")
    )
    asked = queries.where(usable_vector(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")
    )
    total = rows.count()
    shards = max(MIN_SHARDS, -(-total // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    first = F.row_number().over(Window.partitionBy("v").orderBy("id")) <= k + 1
    held = rows.withColumn("first", first).where("first").groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    indexed = held.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))
    indexed = indexed.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "v", "ids")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"), "id", "v")

    def search(index: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, part in index.groupby(index["v"].map(len)):
            mine = wanted[wanted["v"].map(len) == length]
            if len(mine):
                found.append(_search_shard(part, mine, k))
        columns = ["query_id", "vec_id", "score"]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns}).astype({"query_id": "int64", "vec_id": "int64"})

    groups = indexed.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
    hits = groups.applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shard(index: pd.DataFrame, wanted: pd.DataFrame, k: int, block: int = 512) -> pd.DataFrame:
    vectors, asked = np.stack(index["v"].to_numpy()), np.stack(wanted["v"].to_numpy())
    unit, aim = _unit(vectors).astype(np.float32), _unit(asked).astype(np.float32)
    graph = build_graph(unit)
    lengths, ids, asker = np.linalg.norm(vectors, axis=1), index["ids"].to_numpy(), wanted["id"].to_numpy()
    smallest = np.array([copies[0] for copies in ids])

    def cosines(rows: np.ndarray, q: int) -> np.ndarray:
        return (vectors[rows] * asked[q]).sum(axis=1) / (lengths[rows] * np.linalg.norm(asked[q]))

    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    for a in range(0, len(asked), block):
        for q, near in enumerate(search_graph(graph, unit, aim[a : a + block]), a):
            near = near[near >= 0]
            score = cosines(near, q)
            if k < len(near) < len(vectors) and score.min() == np.partition(score, -k)[-k]:
                near = np.arange(len(vectors))  # the last in view ties with the k-th: others out of view may too
                score = cosines(near, q)
            kept = np.lexsort((smallest[near], -score))[: k + 1]
            for s, copies in zip(score[kept].tolist(), ids[near[kept]], strict=True):
                others = [i for i in copies if i != asker[q]]
                out["query_id"] += [int(asker[q])] * len(others)
                out["vec_id"] += others
                out["score"] += [s] * len(others)
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every embedding whose id is divisible by 50."""
    rows = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    return nearest(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding")
