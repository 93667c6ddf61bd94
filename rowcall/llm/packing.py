"""Best-fit packing of tokenised documents into sequences of fixed length.

The work goes in rounds.  Waiting pieces and the sequences' gaps are sorted by
size; a sweep gives each gap the largest waiting piece that fits and has no
tighter gap; then gaps shrink and the next round begins.  When nothing fits,
new sequences open.

Sizes are whole numbers up to the sequence length, so the sorted lists are kept
as runs of equal sizes: however many documents there are, a sweep looks at a few
thousand runs.  Every piece finds its run, and so its place, by its rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from rowcall.llm.text import prepare_workers
from rowcall.llm.tokens import text_encoder
from rowcall.plans._common import global_rank
from rowcall.sources.sinks import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


class Placement(NamedTuple):
    """Pieces ``rank`` to ``rank + count - 1``, of one length, go to sequences from ``sequence`` on.

    Each sequence takes ``each`` of them, one after another from ``offset``.
    """

    rank: int
    count: int
    length: int
    sequence: int
    offset: int
    each: int


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Placement]:
    """Place pieces, given as ascending ``lengths`` and how many have each, ranked in that order."""
    first = np.cumsum(counts) - counts
    waiting = {int(n): [int(r), int(c)] for n, r, c in zip(lengths, first, counts, strict=True) if c}
    gaps: dict[int, list[list[int]]] = {}  # by size: [first sequence, how many]
    placed: list[Placement] = []
    sequences = 0
    while waiting:
        moved = _sweep(waiting, gaps, capacity, placed)
        if not moved:
            tokens = sum(n * c for n, (_, c) in waiting.items())
            opened = -(-tokens // capacity)
            gaps.setdefault(capacity, []).append([sequences, opened])
            sequences += opened
    return placed


def _sweep(waiting: dict[int, list[int]], gaps: dict[int, list[list[int]]], capacity: int, placed: list[Placement]) -> bool:
    """One round from small to large sizes: a gap takes the last, so largest, piece passed that is still free."""
    shrunk: list[tuple[int, list[int]]] = []
    passed: list[int] = []
    sizes = sorted(waiting.keys() | gaps.keys())
    for size in sizes:
        if size in waiting:
            passed.append(size)
        for run in gaps.get(size, ()):
            while run[1] and passed:
                length = passed[-1]
                rank, count = waiting[length]
                each = max(1, size // (2 * length))  # of small pieces, as many as fill half the gap
                takers = min(run[1], count // each)
                if not takers:
                    each, takers = count, 1
                placed.append(Placement(rank, takers * each, length, run[0], capacity - size, each))
                shrunk.append((size - each * length, [run[0], takers]))
                run[0], run[1] = run[0] + takers, run[1] - takers
                waiting[length] = [rank + takers * each, count - takers * each]
                if not waiting[length][1]:
                    passed.pop()
                    del waiting[length]
        if size in gaps:
            gaps[size] = [run for run in gaps[size] if run[1]]
    for size, run in shrunk:
        if size:
            gaps.setdefault(size, []).append(run)
    for size in [s for s, runs in gaps.items() if not runs]:
        del gaps[size]
    return bool(shrunk)


def cut_documents(docs: DataFrame, specification: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document: its ids and an end mark, cut only where longer than ``capacity``.

    ``ids`` holds them one after another in two bytes each, or four for a
    vocabulary of over 65,536, low byte first; ``ids_crc32`` is that of four.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared.value)
        width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            texts = list(encoder.encode(batch.column("text")))
            sizes = np.array([len(t) + 1 for t in texts], np.int64)
            ids, inside = np.full(sizes.sum(), END_OF_DOCUMENT, "<u4"), np.ones(sizes.sum(), bool)
            inside[np.cumsum(sizes) - 1] = False
            ids[inside] = np.concatenate(texts) if texts else []
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            edges = np.append((np.cumsum(sizes) - sizes)[row] + piece * capacity, len(ids))
            view = memoryview(ids).cast("B") if len(ids) else b""
            sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            columns = [piece.astype(np.int32), piece * capacity, np.diff(edges), pa.array(sums, pa.int64())]
            if keep_ids:
                packed = ids.astype(width)
                places = (edges * packed.itemsize).astype(np.int32)
                columns.append(pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(places), pa.py_buffer(packed)]))
            else:
                columns.append(pa.nulls(len(row), pa.binary()))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select("doc_id", "text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Give every piece of every document a place: ``sequence_id`` and ``offset``.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset and,
    with ``keep_ids``, the token ids as ``cut_documents`` packs them, which
    ``token_ids`` turns into arrays.  A null or empty text is a lone end mark.
    Repeated rows are packed as often as they occur; an empty table packs into
    nothing.  Texts are encoded once and the pieces written; only their sizes
    are sorted.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = file.read()
    cut = cut_documents(docs, specification, capacity, keep_ids).withColumn("row", F.monotonically_increasing_id())
    pieces = materialize(cut if keep_ids else cut.drop("ids"), "token-pieces", compression="zstd")
    ranked = global_rank(pieces.drop("ids"), ["length", "row"], "rank")
    sizes = ranked.groupBy("length").count().orderBy("length").collect()  # at most ``capacity`` rows
    placed = best_fit(np.array([r["length"] for r in sizes]), np.array([r["count"] for r in sizes]), capacity)
    runs = np.array(sorted(placed), np.int64).reshape(-1, 6)
    shared = docs.sparkSession.sparkContext.broadcast(runs)  # grows with rounds and sizes, not with documents

    @F.pandas_udf("sequence_id long, offset long")
    def place(ranks: pd.Series) -> pd.DataFrame:
        rank = ranks.to_numpy(np.int64) - 1
        first, _, length, sequence, offset, each = shared.value[np.searchsorted(shared.value[:, 0], rank, "right") - 1].T
        nth = rank - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    result = ranked.withColumn("place", place("rank")).select("row", *columns, "place.sequence_id", "place.offset")
    if keep_ids:
        result = result.join(pieces.select("row", "ids"), "row")
    return result.drop("row")


@F.arrow_udf(ArrayType(IntegerType()))
def token_ids(packed: pa.Array, lengths: pa.Array) -> pa.Array:
    """The ids packed in a column, given how many each row has."""
    ends = np.concatenate(([0], np.cumsum(lengths.to_numpy(zero_copy_only=False)))).astype(np.int32)
    data = b"".join(packed.to_pylist())
    ids = np.frombuffer(data, f"<u{len(data) // max(int(ends[-1]), 1) or 4}").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, which are written with their ids."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)
    return materialize(packed, "packed-tokens").drop("ids")
