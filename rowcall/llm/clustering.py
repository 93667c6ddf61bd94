"""Centroid clustering of whole-number vectors, with most distances ruled out by a rotated outline.

All vectors' covariance gives the directions in which they differ most.  Each
vector is stored with its coordinates along the leading ones and the length of
the rest.  For a vector and a centroid, the distance between the leading
coordinates plus the squared difference of the rests' lengths is never more
than their true squared distance; so a centroid whose bound is beyond the best
distance found is out, and only the others are measured, in whole numbers.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import prepare_workers
from rowcall.sources.sinks import materialize

CLUSTERS, ROUNDS, DIMENSIONS, LEADING = 8, 10, 64, 8
#: Components are kept as whole multiples of 1 / SCALE.
SCALE = 1024
#: Greatest length of a vector in those units: squared distances then fit 64-bit numbers.
LONGEST = 1 << 30


class Outline(NamedTuple):
    """Turns vectors: leading coordinates along ``axes``, measured from ``middle``, and the length of the rest."""

    middle: np.ndarray
    axes: np.ndarray

    def of(self, vectors: np.ndarray) -> np.ndarray:
        apart = vectors - self.middle
        leading = apart @ self.axes
        rest = np.einsum("ij,ij->i", apart, apart) - np.einsum("ij,ij->i", leading, leading)
        return np.column_stack((leading, np.sqrt(np.maximum(rest, 0))))


def whole_vectors(rows: DataFrame, key: str, vector: str, dimensions: int = DIMENSIONS) -> DataFrame:
    """``id`` and ``v``, the components as whole numbers ``floor(SCALE * x)``, of every usable vector.

    Vectors that are null, of another length, hold null or non-finite
    components, or are longer than ``LONGEST / SCALE``, take no part.
    """
    raw = F.col(vector).cast("array<double>")
    usable = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    short = F.aggregate(raw, F.lit(0.0), lambda a, x: a + x * x) < float((LONGEST // SCALE) ** 2)
    kept = rows.where(F.size(raw) == dimensions).where(F.coalesce(usable, F.lit(False))).where(short)
    return kept.select(F.col(key).alias("id"), F.transform(raw, lambda x: F.floor(x * SCALE).cast("int")).alias("v"))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def fit_outline(vectors: DataFrame, dimensions: int = DIMENSIONS, leading: int = LEADING) -> Outline:
    """The leading directions of all vectors, from sums of products that each task adds up for its own."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            v = _matrix(batch.column("v"), dimensions).astype(np.float64)
            v = np.column_stack((v, np.ones(len(v))))
            total += v.T @ v
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["place", "value"])

    sums = vectors.select("v").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros((dimensions + 1) ** 2)
    for row in sums.collect():  # (dimensions + 1) squared rows
        total[row["place"]] = row["value"]
    total = total.reshape(dimensions + 1, -1)
    count = max(total[-1, -1], 1)
    middle = total[-1, :-1] / count
    axes = np.linalg.eigh(total[:-1, :-1] / count - np.outer(middle, middle))[1][:, ::-1]
    return Outline(middle, np.ascontiguousarray(axes[:, :leading]))


def nearest_centroids(vectors: np.ndarray, outlines: np.ndarray, centroids: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of and squared distance to each vector's nearest centroid, and how many distances were measured.

    Of centroids equally near, the smaller number wins.
    """

    def measured(rows: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
        apart = vectors[rows].astype(np.int64) - centroids[numbers]
        return np.einsum("ij,ij->i", apart, apart)

    bounds = np.stack([((outlines - t) ** 2).sum(axis=1) for t in turned], axis=1)
    slack = 1e-9 * ((outlines**2).sum(axis=1) + (turned**2).sum(axis=1).max()) + 1  # for rounding
    nearest = bounds.argmin(axis=1)
    first = nearest.copy()
    best = measured(np.arange(len(vectors)), nearest)
    work = len(vectors)
    for number in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, number] - slack <= best) & (first != number))
        distance = measured(open_, number)
        work += len(open_)
        wins = (distance < best[open_]) | (distance == best[open_]) & (number < nearest[open_])
        nearest[open_[wins]], best[open_[wins]] = number, distance[wins]
    return nearest, best, work


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose keys have the smallest SHA-256 after ``<seed>:``, in that order; null keys come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()
    return np.array([r["v"] for r in rows], np.int64)


def cluster_vectors(
    rows: DataFrame, key: str, vector: str, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and squared ``distance`` of every usable vector, and the final centroids.

    Each round assigns all vectors to their nearest centroid and moves every
    centroid to the floor of its vectors' mean; one without vectors stays.  The
    result is exact, whatever the outline rules out.  Repeated rows count as
    often as they occur; with fewer vectors than ``clusters`` each starts one;
    without any the result is empty.
    """
    spark = rows.sparkSession
    prepare_workers(spark)
    vectors = materialize(whole_vectors(rows, key, vector, dimensions), "whole-vectors")
    centroids = starting_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    outline = fit_outline(vectors, dimensions)

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = outline.of(_matrix(batch.column("v"), dimensions).astype(np.float64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(made.ravel()), made.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("id"), batch.column("v"), lists], ["id", "v", "outline"])

    kind = dict(vectors.dtypes)["id"]
    stored = materialize(vectors.mapInArrow(outlined, f"id {kind}, v array<int>, outline array<double>"), "outlined-vectors")
    for _ in range(rounds):
        moved = _moved(stored, outline, centroids, dimensions)
        if np.array_equal(moved, centroids):
            break  # further rounds change nothing
        centroids = moved
    turned = outline.of(centroids.astype(np.float64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, o = _matrix(batch.column("v"), dimensions), _matrix(batch.column("outline"), turned.shape[1])
            nearest, distance, _ = nearest_centroids(v, o, centroids, turned)
            yield pa.record_batch([batch.column("id"), pa.array(nearest, pa.int32()), distance], ["id", "cluster", "distance"])

    return stored.mapInArrow(assign, f"id {kind}, cluster int, distance long"), centroids


def _moved(stored: DataFrame, outline: Outline, centroids: np.ndarray, dimensions: int) -> np.ndarray:
    """The centroids after one round.  Each task adds up its own vectors by cluster; few sums are shuffled."""
    turned = outline.of(centroids.astype(np.float64))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        for batch in batches:
            v, o = _matrix(batch.column("v"), dimensions), _matrix(batch.column("outline"), turned.shape[1])
            nearest, _, _ = nearest_centroids(v, o, centroids, turned)
            for number in np.unique(nearest):
                mine = v[nearest == number]
                total[number, :-1] += mine.sum(axis=0, dtype=np.int64)
                total[number, -1] += len(mine)
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["place", "value"])

    added = stored.select("v", "outline").mapInArrow(sums, "place long, value long")
    exact = added.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    total = {row["place"]: int(row["value"]) for row in exact.collect()}  # a few numbers for each cluster
    moved = centroids.copy()
    for number in range(len(centroids)):
        first = number * (dimensions + 1)
        if count := total.get(first + dimensions, 0):
            moved[number] = [total[first + d] // count for d in range(dimensions)]
    return moved


def _picked(values: list, kind: str) -> Column:
    """The value of the row's cluster."""
    return F.element_at(F.array(*[F.lit(v).cast(kind) for v in values]), F.col("cluster") + 1)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings: each vector's cluster and squared distance, and the clusters' inertia."""
    rows = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    found, centroids = cluster_vectors(rows, "vec_id", "embedding")
    found = materialize(found, "vector-clusters")
    spread = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()] or [None]
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        _picked([spread.get(n, 0) for n in range(len(names))], "long").alias("cluster_inertia"),
        F.lit(sum(spread.values())).cast("long").alias("inertia"),
        _picked(names, "string").alias("centroid_sha256"),
    )
