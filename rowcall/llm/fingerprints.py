"""Document fingerprints: the k smallest shingle hashes of a text.

Such a bottom-k sketch of a whole follows from those of its parts, and two
sketches estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import distinct, prepare_workers, shingles, word_blocks

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketches(texts: pa.Array, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The ``size`` smallest distinct shingle hashes of each text, ascending; empty without words."""
    found = []
    for block in word_blocks(texts):
        hashes, bounds = distinct(*shingles(block, words))
        found += [hashes[a : min(a + size, b)].copy() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return found


def merged(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of everything that either sketch covers."""
    return np.union1d(a, b)[:size]


def distinct_count(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated distinct shingles: exact below ``size``."""
    if len(sketch) < size:
        return float(len(sketch))
    return (size - 1) * 2.0**64 / max(float(sketch[-1]), 1.0)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all of both, 0 to 1; two empty sketches are alike."""
    both = merged(a, b, size)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b holds, 0 to 1; an empty a is held by anything."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_count(merged(a, b, size), size)
    return min(1.0, common / distinct_count(a, size))


def to_text(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def with_following(docs: DataFrame, key: str, partitions: int) -> DataFrame:
    """Deal rows, in descending order of ``key``, to partitions that each end with the next one's first row.

    That borrowed row has ``borrowed`` true, so each row meets its successor
    without a global window; the last row's successor is the first.  Only one
    key for each partition goes through the driver.  Null keys come last.
    """
    lowest = -(2**63)
    keyed = docs.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(lowest)))
    steps = [i / partitions for i in range(1, partitions)]
    cuts = []
    if steps:
        cuts = keyed.agg(F.percentile_approx("__key", steps, 10 * partitions)).first()[0] or []
    uppers = np.unique(np.array(cuts, np.int64))  # part i from below holds keys over uppers[i - 1], up to uppers[i]

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(len(uppers) - np.searchsorted(uppers, keys.to_numpy(np.int64)), dtype="int32")

    tops = keyed.groupBy(part_of("__key").alias("part")).agg(F.max("__key").alias("top")).orderBy("part").collect()
    borrower = {row.top: tops[i - 1].part for i, row in enumerate(tops)}
    heads = np.array(sorted(borrower), np.int64)
    borrowers = np.array([borrower[k] for k in heads.tolist()], np.int32)

    @F.pandas_udf("array<int>")
    def parts_of(keys: pd.Series) -> pd.Series:
        k = keys.to_numpy(np.int64)
        own = len(uppers) - np.searchsorted(uppers, k)
        at = np.minimum(np.searchsorted(heads, k), len(heads) - 1)
        return pd.Series([[o, b] if h == x else [o] for o, b, h, x in zip(own, borrowers[at], heads[at], k, strict=True)])

    dealt = keyed.select("*", F.posexplode(parts_of("__key")).alias("__copy", "__part"))
    placed = dealt.repartitionById(len(uppers) + 1, F.col("__part"))
    borrowed = F.col("__copy") > 0
    return placed.withColumn("borrowed", borrowed).sortWithinPartitions("borrowed", F.desc("__key"), "text")


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by the beginning of ``following``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, distinct_shingles double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        texts = batch.column("text").fill_null("")
        rows = held + list(
            zip(batch.column("doc_id").to_pylist(), texts.to_pylist(), sketches(texts), batch.column("borrowed").to_pylist(), strict=True)
        )
        held = rows[-1:]
        pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:], strict=True) if not a[3]]
        edited = [edited_text(a[1], b[1]) for a, b in pairs]
        after = sketches(pa.array(edited, pa.large_string()))
        out = [
            (
                a[0],
                len(a[1]),
                hashlib.sha256(e.encode()).hexdigest(),
                to_text(a[2]),
                to_text(s),
                resemblance(a[2], s),
                resemblance(a[2], b[2]),
                distinct_count(a[2]),
            )
            for (a, b), e, s in zip(pairs, edited, after, strict=True)
        ]
        names = [c.split()[0] for c in RESULT.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.float64()]
        columns = list(zip(*out, strict=True)) or [[]] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def fingerprint_documents(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprint every text and a version with its last third replaced by the next document's beginning.

    ``near_edited`` and ``near_next`` are the estimated resemblance to that
    version and to the next document, in descending order of ``doc_id``.  A
    null text counts as empty; an empty table gives an empty result.
    """
    prepare_workers(docs.sparkSession)
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_following(docs.select("doc_id", "text"), "doc_id", n)
    return rows.select("doc_id", "text", "borrowed").mapInArrow(_compare, RESULT)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and a neighbour."""
    return fingerprint_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
