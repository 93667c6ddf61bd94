"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

Each of a sketch's registers holds the smallest exponentially distributed hash
of the set's elements, on a logarithmic scale and cut to 16 bits.  Registers of
a union are the greater ones of both parts; two sets' registers agree the more
often, the more alike they are.

Documents that share a band of registers are candidates.  Rather than pairing
them all, each is compared with the first of its band, by the likelihood of both
sketches; that gives families of loosely similar texts.  Within a family, full
sets are compared in blocks, and only a spanning tree of the links is returned.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rowcall.llm.components import components
from rowcall.llm.text import distinct, mix, prepare_workers, shingles, span_hashes, word_blocks
from rowcall.sources.sinks import materialize

#: Registers: bands times rows.  Sets that share 0.8 agree in no band with chance 3e-6.
BANDS, BAND_ROWS = 32, 5
REGISTERS = BANDS * BAND_ROWS
#: Base of the logarithmic scale, rate of the exponential hashes, greatest register.
BASE, RATE, LIMIT = 1.001, 20.0, 65535
#: Estimated similarity that joins a family; links are confirmed at the true threshold.
FAMILY_SIMILARITY = 0.5
#: Times that a band's documents may be compared with a first one of their own.
LEADER_ROUNDS = 3
#: Documents in one block of a family, on average.
BLOCK_DOCUMENTS = 1000


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of SetSketch registers for each set of 64-bit hashes; zero for an empty set."""
    out = np.zeros((len(bounds) - 1, REGISTERS), np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return out
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((REGISTERS, len(filled)), np.uint64)
    scratch = np.empty_like(hashes)
    for i, factor in enumerate(factors):
        np.multiply(hashes, factor, out=scratch)
        np.bitwise_xor(scratch, factor, out=scratch)
        np.minimum.reduceat(scratch, bounds[:-1][filled], out=least[i])
    smallest = -np.log1p(-np.minimum(least.astype(np.float64) / 2.0**64 + 2.0**-65, 1 - 1e-16)) / RATE
    out[filled] = np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LIMIT).T
    return out


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of set pairs at which their registers are likeliest, given the set sizes.

    ``a`` and ``b`` have a row of registers for each pair.  How often either is
    greater depends on the elements that only that set has.
    """
    over, under = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    tried = np.linspace(0, 1, 101)[None, :] * most

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = chance(share - (1 - share) * tried), chance(1 - share - share * tried)
    p, q, equal = (np.log(np.maximum(x, 1e-12)) for x in (p, q, 1 - p - q))
    likelihood = over * p + under * q + (a.shape[1] - over - under) * equal
    return np.take_along_axis(tried, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and registers of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True):
                hashes, bounds = distinct(*shingles(block, words))
                keys = span_hashes(hashes, bounds[:-1], bounds[1:]).view(np.int64)
                packed = [r.tobytes() for r in registers(hashes, bounds)]
                columns = [batch.column("doc_id").slice(block.first, len(block)), pa.array(np.diff(bounds)), pa.array(keys), pa.array(packed, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key long, registers binary")


def _bands(sets: DataFrame) -> DataFrame:
    """A row (band, id) for each set and band of its registers."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            packed = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BAND_ROWS).astype(np.uint64)
            starts = np.arange(0, packed.size, BAND_ROWS)
            hashes = span_hashes(packed.ravel(), starts, starts + BAND_ROWS)
            bands = mix(hashes + np.tile(np.arange(BANDS, dtype=np.uint64), len(batch)))
            ids = np.repeat(batch.column("id").to_numpy(), BANDS)
            yield pa.record_batch([pa.array(bands.view(np.int64)), pa.array(ids)], ["band", "id"])

    return sets.select("id", "registers").mapInArrow(split, "band long, id long")


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b))
    return pd.Series(estimate(left, right, size_a.to_numpy(float), size_b.to_numpy(float)))


def _families(sets: DataFrame) -> DataFrame | None:
    """node and component: sets joined through estimated likeness to the first of a band.

    Those unlike the first are led by the first of themselves in the next round.
    What a band has left after the last round joins one family as it is, so no
    two sets that share a band are parted without a comparison.
    """
    left, accepted = _bands(sets), None
    for least in [FAMILY_SIMILARITY] * (LEADER_ROUNDS - 1) + [0.0]:
        leaders = left.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
        led = materialize(left.join(leaders, "band").where("id <> leader"), "bands")
        pairs = led.select("id", "leader").distinct()
        mine = sets.select("id", F.col("registers").alias("a"), F.col("n_shingles").alias("size_a"))
        its = sets.select(F.col("id").alias("leader"), F.col("registers").alias("b"), F.col("n_shingles").alias("size_b"))
        likeness = pairs.join(mine, "id").join(its, "leader").withColumn("likeness", _similarity("a", "b", "size_a", "size_b"))
        judged = materialize(likeness.select("id", "leader", "likeness"), "candidates")
        if judged.isEmpty():
            break
        joined = judged.where(F.col("likeness") >= least).select(F.col("id").alias("a"), F.col("leader").alias("b"))
        accepted = joined if accepted is None else accepted.union(joined)
        unlike = judged.where(F.col("likeness") < least).select("id", "leader")
        left = led.join(unlike, ["id", "leader"]).select("band", "id")
    return None if accepted is None else components(accepted)


def _links(members: pd.DataFrame, words: int, percent: int) -> pd.DataFrame:
    """A spanning forest of the links among these texts; between two blocks, of those across.

    Registers rule out pairs that are five deviations short of the threshold;
    the others are compared on their full sets, unless links join them already.
    """
    ids, own = members["id"].to_numpy(), members["own"].to_numpy()
    hashes, bounds = [], [0]
    for block in word_blocks(pa.array(members["text"], pa.large_string()), lower=True):
        found, ends = distinct(*shingles(block, words))
        hashes.append(found)
        bounds += (ends[1:] + bounds[-1]).tolist()
    kinds, shingle = np.unique(np.concatenate(hashes), return_inverse=True)
    starts, sizes = np.array(bounds[:-1]), np.diff(bounds)
    sketch = np.frombuffer(b"".join(members["registers"]), np.uint16).reshape(-1, REGISTERS)
    share = percent / 100
    agreeing = REGISTERS * share - 5 * np.sqrt(REGISTERS * share * (1 - share))
    group, marked, edges = np.arange(len(ids)), np.zeros(len(kinds), bool), []
    across = bool((own != own[0]).any())
    for i in range(1, len(ids)):
        near = np.flatnonzero((group[:i] != group[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])))
        if across:
            near = near[own[near] != own[i]]
        near = near[(sketch[near] == sketch[i]).sum(axis=1) >= agreeing]
        if not len(near):
            continue
        mine = shingle[starts[i] : starts[i] + sizes[i]]
        marked[mine] = True
        for j in near:
            if group[j] != group[i]:
                common = np.count_nonzero(marked[shingle[starts[j] : starts[j] + sizes[j]]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    edges.append((ids[i], ids[j]))
                    group[group == group[i]] = group[j]
        marked[mine] = False
    return pd.DataFrame(edges, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` of the union; A-Z count as a-z.  ``component_id`` is the
    smallest doc_id that links reach; the document with that id is kept.  A
    shorter text is one shingle; a text without words, or null, is linked with
    nothing.  Equal sets are compared once, so exact copies cost nothing.
    Repeated rows get equal results, and a row without doc_id counts as a copy
    or as nothing.
    """
    prepare_workers(docs.sparkSession)
    sketched = materialize(sketch_documents(docs, words), "sketches")
    keyed = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = keyed.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("id"), F.min("registers").alias("registers"))
    sets = materialize(sets, "distinct-sets")
    families = _families(sets)
    classes = sets.select("set_key", "n_shingles", "id")
    if families is not None:
        sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        members = families.join(sizes, "component").select(F.col("node").alias("id"), "component", "blocks").withColumn("own", own)
        texts = members.join(sets.select("id", "registers"), "id").join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        met = texts.withColumn("other", other).select(
            "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "text", "registers"
        )
        edges = met.groupBy("component", "low", "high").applyInPandas(lambda rows: _links(rows, words, percent), "a long, b long")
        linked = components(materialize(edges, "links"))
        classes = classes.join(linked, F.col("id") == F.col("node"), "left").select(
            "set_key", "n_shingles", F.coalesce("component", "id").alias("component_id")
        )
    else:
        classes = classes.withColumnRenamed("id", "component_id")
    rows = sketched.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")), words=2)
