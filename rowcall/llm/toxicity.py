"""Toxicity as an ordered severity grade, by cumulative-link regression.

One set of weights over sparse text features moves a text along a single scale;
ordered thresholds on it part the grades: P(grade > k) = sigmoid(score - t_k).
The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import NOT_LETTERS, Words, prefix_hashes, prepare_workers, word_blocks
from rowcall.sources.sinks import materialize

#: Labelled texts the model is fitted on at most, half of them toxic and half clean.
TRAINING_TEXTS = 12_000
#: Features of the model at most: of more telling ones, those that most toxic texts hold.
MOST_FEATURES = 1000
#: Lengths in bytes of the word beginnings that are features beside the words.
PREFIXES = (4, 5)
#: Grades of toxic texts: mild, medium, severe; 0 is clean.
GRADES = 3


class SeverityModel(NamedTuple):
    """Feature hashes in ascending order, a weight for each, and the ordered thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(block: Words) -> list[np.ndarray]:
    """For each kind of feature, its hash at each word; kinds differ in their last two bits."""
    kinds = [block.hashes, *(prefix_hashes(block, n, lower=True) for n in PREFIXES)]
    return [(h & ~np.uint64(3)) | np.uint64(i) for i, h in enumerate(kinds)]


def _hits(block: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, feature, times) for the features that each text has, ordered by text."""
    texts = np.repeat(np.arange(len(block), dtype=np.int64), np.diff(block.bounds))
    pairs = []
    for hashes in _features(block):
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        hit = np.flatnonzero(features[at] == hashes)
        pairs.append(texts[hit] * len(features) + at[hit])
    found, times = np.unique(np.concatenate(pairs), return_counts=True)
    return found // len(features), found % len(features), times


def _telling_features(texts: DataFrame, n_toxic: int, n_clean: int, most: int = MOST_FEATURES) -> np.ndarray:
    """Features that mark toxic texts: in at least 5 of them, and 20 times as common there as in clean ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) > 0
            for block in word_blocks(batch.column("text"), lower=True, separators=NOT_LETTERS):
                kinds = _features(block)
                spans = zip(block.bounds[:-1], block.bounds[1:], strict=True)
                sets = [np.unique(np.concatenate([k[a:b] for k in kinds])) for a, b in spans]
                bad = np.repeat(toxic[block.first : block.first + len(block)], [len(s) for s in sets])
                features, place = np.unique(np.concatenate(sets), return_inverse=True)
                columns = [features.view(np.int64), np.bincount(place[bad], minlength=len(features)), np.bincount(place[~bad], minlength=len(features))]
                yield pa.record_batch([pa.array(c) for c in columns], ["feature", "bad", "good"])

    counted = texts.mapInArrow(count, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    common = F.col("bad") / n_toxic >= 20 * (F.col("good") + 0.5) / n_clean
    rows = counted.where((F.col("bad") >= 5) & common).orderBy(F.desc("bad"), "feature").limit(most).collect()
    return np.sort(np.array([row.feature for row in rows], np.int64).view(np.uint64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(
    x: np.ndarray, grades: np.ndarray, times: np.ndarray, levels: int = GRADES, steps: int = 3000, decay: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the proportional-odds model, by gradient descent with momentum.

    Row i of ``x`` has grade ``grades[i]`` and counts ``times[i]`` times.  Thresholds are a first one plus positive gaps, so they stay in order.
    """
    w = np.zeros(x.shape[1])
    raw = np.concatenate(([1.0], np.zeros(levels - 1)))
    momentum, square, scale = np.zeros(len(w) + levels), np.zeros(len(w) + levels), 0.05
    rows = np.arange(len(x))
    for step in range(1, steps + 1):
        gaps = np.exp(raw[1:])
        t = raw[0] + np.concatenate(([0.0], np.cumsum(gaps)))
        over = np.column_stack((np.ones(len(x)), _sigmoid((x @ w)[:, None] - t), np.zeros(len(x))))
        slope = over * (1 - over)
        p = np.maximum(over[rows, grades] - over[rows, grades + 1], 1e-12)
        up, down = times * slope[rows, grades] / p, times * slope[rows, grades + 1] / p
        by_t = np.array([up[grades == k + 1].sum() - down[grades == k].sum() for k in range(levels)]) / times.sum()
        by_raw = np.concatenate(([by_t.sum()], [by_t[k + 1 :].sum() * gaps[k] for k in range(levels - 1)]))
        gradient = np.concatenate((-(x.T @ (up - down)) / times.sum() + decay * w, by_raw))
        momentum = 0.9 * momentum + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = scale * (momentum / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, raw = w - move[: len(w)], raw - move[len(w) :]
    return w, raw[0] + np.concatenate(([0.0], np.cumsum(np.exp(raw[1:]))))


def fit_severity(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> SeverityModel:
    """Learn from yes/no labels: ``labels`` has doc_id and toxic, ``docs`` doc_id and text.

    At most ``max_texts`` labelled texts are used, chosen by the hash of their
    id, half of them toxic where there are enough: a rare label is learnt too.  The labels carry no grade, so toxic texts are graded by thirds of how
    many telling words they hold.  Without labels of both kinds nothing is toxic.
    """
    prepare_workers(docs.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("id"), "toxic")
    halves = [known.where(label).orderBy(F.xxhash64("id"), "id").limit(max_texts // 2) for label in ("toxic > 0", "toxic <= 0")]
    chosen = halves[0].union(halves[1])  # bounded, so it may be broadcast
    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["id"]).select(F.col("toxic").cast("int").alias("toxic"), "text")
    texts = materialize(texts, "labelled-texts")
    counts = {row.toxic > 0: row["count"] for row in texts.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
    none = SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(GRADES, 40.0))
    if len(counts) < 2:
        return none
    features = _telling_features(texts, counts[True], counts[False])
    if not len(features):
        return none

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True, separators=NOT_LETTERS):
                text, feature, times = _hits(block, features)
                toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[block.first + text]
                spans = np.searchsorted(text, np.arange(len(block) + 1))
                filled = np.flatnonzero(np.diff(spans))
                offsets = pa.array(np.append(spans[filled], len(text)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (feature, times)]
                yield pa.record_batch([pa.array(toxic[spans[filled]], pa.int32()), *lists], ["toxic", "features", "times"])

    rows = texts.mapInArrow(extract, "toxic int, features array<int>, times array<int>").collect()  # those with a hit
    x = np.zeros((len(rows) + 2, len(features)))
    for line, row in zip(x, rows, strict=False):
        line[row.features] = np.log1p(row.times)
    toxic = np.array([row.toxic > 0 for row in rows] + [True, False])
    hits = np.expm1(x).sum(axis=1)
    found = toxic & (hits > 0)
    cuts = np.quantile(hits[found], [i / GRADES for i in range(1, GRADES)])
    grades = np.where(toxic, 1 + np.searchsorted(cuts, hits, "left"), 0)
    # The last two rows stand for all texts without a hit.
    times = np.append(np.ones(len(rows)), [counts[True] - found.sum(), counts[False] - (~toxic[:-2]).sum()])
    weights, thresholds = fit_cumulative_link(x, grades, times)
    return SeverityModel(features, weights, thresholds)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, expected ``severity`` (0 to 3), likeliest ``grade`` and ``toxic`` of each document.

    A document is toxic when a grade over 0 is likelier than not.  A null or
    empty text has no features, like any clean text.  Repeated rows are judged alike.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, weights, thresholds = shared.value
        for batch in batches:
            totals = np.zeros(len(batch))
            for block in word_blocks(batch.column("text"), lower=True, separators=NOT_LETTERS):
                text, feature, times = _hits(block, features)
                np.add.at(totals, block.first + text, np.log1p(times) * weights[feature])
            over = _sigmoid(totals[:, None] - thresholds)
            grade = (over >= 0.5).sum(axis=1).astype(np.int32)
            columns = [batch.column("doc_id"), pa.array(over.sum(axis=1)), pa.array(grade), pa.array(grade > 0)]
            yield pa.record_batch(columns, ["doc_id", "severity", "grade", "toxic"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(score, f"doc_id {dict(rows.dtypes)['doc_id']}, severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return score_severity(docs, fit_severity(docs, labels))
