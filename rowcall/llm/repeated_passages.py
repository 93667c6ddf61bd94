"""Passages that occur more than once in a corpus, found by seed and extension.

Seeds are winnowed anchors: in every run of ``min_words`` words, the short word
sequence with the smallest hash.  Equal passages have equal anchors, so only
anchors met at two places can lie in a repeat.  Around each of them, the match is
extended word by word in both directions as long as the run of ``min_words``
words that it completes is met elsewhere too.  What remains are the maximal
repeats of at least ``min_words`` words.

What occurs once has a single place, which an aggregate can name; so each step
counts hashes and reports back the unique ones.  A passage in a third of all
documents is counted before the shuffle and never gathered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import Words, prepare_workers, span_hashes, word_blocks

MIN_WORDS = 35
ANCHOR_WORDS = 8


def _runs(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every run of ``size`` words inside a text, and each text's bounds among them."""
    counts = np.maximum(np.diff(block.bounds) - size + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(bounds[-1]) + np.repeat(block.bounds[:-1] - bounds[:-1], counts), bounds


def _anchors(block: Words, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs and their bounds as in ``_runs``, each run's anchor as a word number, and hashes by word number."""
    runs, bounds = _runs(block, min_words)
    n = len(block.hashes)
    hashes = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    at = np.arange(max(0, n - anchor_words + 1))
    hashes[: len(at)] = span_hashes(block.hashes, at, at + anchor_words)
    width = min_words - anchor_words + 1
    if not len(runs):
        return runs, bounds, runs, hashes
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    anchors = np.concatenate([part + windows[part].argmin(axis=1) for part in np.array_split(runs, 1 + len(runs) // 65536)])
    return runs, bounds, anchors, hashes


def _numbers(lists: pa.Array, row: int) -> np.ndarray:
    found = lists[row].values
    return np.zeros(0, np.int64) if found is None else found.to_numpy(zero_copy_only=False).astype(np.int64)


def _listed(lists: pa.Array, block: Words) -> np.ndarray:
    """Whether each word of the block is listed, by its number in its text, in that text's list."""
    found = np.zeros(len(block.hashes) + 1, bool)
    for i in range(len(block)):
        found[block.bounds[i] + _numbers(lists, block.first + i)] = True
    return found[:-1]


def _places(keys: np.ndarray, block: Words, words: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(block.bounds, words, "right") - 1
    columns = [hashes.view(np.int64), keys[block.first + text], (words - block.bounds[text]).astype(np.int32)]
    return pa.record_batch([pa.array(c) for c in columns], ["hash", "key", "word"])


def _unique_places(places: DataFrame, name: str) -> DataFrame:
    """For each text, the words at which a hash lies that occurs nowhere else."""
    counted = places.groupBy("hash").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("word").alias("word"))
    return counted.where("n = 1").groupBy("key").agg(F.collect_list("word").alias(name)).withColumnRenamed("key", f"{name}_key")


def remove_repeats(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``min_words`` words met elsewhere, in any text.

    Returns, for each input row, the row itself as the struct ``row``, with
    ``n_words``, ``n_removed``, ``removed`` (spans of word numbers, end
    excluded: the maximal repeats, merged where they meet) and ``kept_text``,
    the kept words joined by single spaces.  All occurrences are removed, judged
    on the input.  Null or short texts keep all their words.  Repeated rows are
    repeats of each other.  Hashes have 64 bits; a false match is that unlikely.
    """
    prepare_workers(docs.sparkSession)
    shown = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    plain = [f"row.`{name}`" for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    texts = shown.withColumn("key", F.xxhash64(*plain))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column("text")):
                _, _, anchors, hashes = _anchors(block, min_words, anchor_words)
                anchors = np.unique(anchors)
                yield _places(keys, block, anchors, hashes[anchors])

    def extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column("text")):
                runs, _, anchors, _ = _anchors(block, min_words, anchor_words)
                runs = runs[~_listed(batch.column("lone_seeds"), block)[anchors]]
                yield _places(keys, block, runs, span_hashes(block.hashes, runs, runs + min_words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in word_blocks(batch.column("row").field(text), hashed=True):
                runs, _, anchors, _ = _anchors(block, min_words, anchor_words)
                lone = _listed(batch.column("lone_seeds"), block)[anchors] | _listed(batch.column("lone_runs"), block)[runs]
                edges = np.zeros(len(block.hashes) + 1, np.int64)
                np.add.at(edges, runs[~lone], 1)
                np.add.at(edges, runs[~lone] + min_words, -1)
                covered = np.cumsum(edges)[:-1] > 0
                data = block.data.tobytes()
                for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                    gone = covered[a:b]
                    turns = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
                    kept = np.flatnonzero(~gone) + a
                    words = [data[s:e] for s, e in zip(block.starts[kept].tolist(), block.ends[kept].tolist(), strict=True)]
                    spans = [{"start": s, "end": e} for s, e in turns.reshape(-1, 2).tolist()]
                    rows.append((b - a, int(gone.sum()), spans, b" ".join(words).decode()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            kinds = (pa.int64(), pa.int64(), span, pa.large_string())
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch([batch.column("row"), *made], ["row", "n_words", "n_removed", "removed", "kept_text"])

    place = "hash long, key long, word int"
    bodies = texts.select("key", F.col(f"row.`{text}`").alias("text"))
    lone_seeds = _unique_places(bodies.mapInArrow(seeds, place), "lone_seeds")
    seeded = texts.join(lone_seeds, F.col("key") == F.col("lone_seeds_key"), "left").select("row", "key", "lone_seeds")
    repeated = seeded.select("key", F.col(f"row.`{text}`").alias("text"), "lone_seeds")
    lone_runs = _unique_places(repeated.mapInArrow(extensions, place), "lone_runs")
    judged = seeded.join(lone_runs, F.col("key") == F.col("lone_runs_key"), "left").select("row", "lone_seeds", "lone_runs")
    kind = judged.schema["row"].dataType.simpleString()
    fields = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"
    return judged.mapInArrow(cut, f"row {kind}, {fields}")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removal of the passages it shares."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
