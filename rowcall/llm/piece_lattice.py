"""SentencePiece encoding as a relational lattice, and decoding.

The words of a block of texts are made distinct; their substrings of bounded
length are joined with the piece table; the pieces found are the edges of each
word's lattice, grouped by word and end.  A fold from left to right keeps, for
all words at once, the path with the greatest total score to each position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowcall.llm.text import byte_values, hashes_between, prefix_sums, prepare_workers, process_cache, span_hashes
from rowcall.llm.tokens import WordTable

SPACE = "▁".encode()
#: Score of a byte that no piece covers: worse than any path of pieces.
BYTE_SCORE = -1e8
#: Places for the low bits of the pieces' hashes, a power of two.
MARKS = 1 << 20
#: In a model of merges, pieces have ranks instead of probabilities: the fewest pieces win, then the lower ranks.
RANK_SCORE = 1e-9


class Pieces(NamedTuple):
    """The piece table, in ascending order of the pieces' hashes, and the ids' contents."""

    hashes: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray  # that occur, in bytes
    byte_ids: np.ndarray
    contents: list[bytes]
    marks: np.ndarray  # set at the low bits of each hash: most other substrings are ruled out by them


def read_pieces(model_file: str) -> Pieces:
    """The piece table of a SentencePiece model file with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    contents, byte_ids, normal = [], np.zeros(256, np.uint32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            contents.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            contents.append(b"")
        else:
            contents.append(piece.encode())
            normal.append(i)
    flat = np.frombuffer(b"".join(contents[i] for i in normal), np.uint8)
    sizes = np.array([len(contents[i]) for i in normal])
    ends = np.cumsum(sizes)
    hashes = span_hashes(byte_values(False)[flat], ends - sizes, ends)
    order = np.argsort(hashes)
    scores = np.array([model.get_score(i) for i in normal])
    if np.array_equal(scores, np.round(scores)):  # merge ranks, not log-probabilities
        scores = -1 - np.minimum(-scores, len(scores)) * RANK_SCORE
    marks = np.zeros(MARKS, bool)
    marks[hashes & np.uint64(MARKS - 1)] = True
    return Pieces(hashes[order], np.array(normal, np.uint32)[order], scores[order], np.unique(sizes), byte_ids, contents, marks)


def _lattice(data: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces):
    """Edges (word, from, to, id, score) of the words ``data[start:end]``: their pieces and single bytes."""
    sizes = ends - starts
    word = np.repeat(np.arange(len(starts)), sizes)
    offset = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = starts[word] + offset
    edges = [(word, offset, offset + 1, pieces.byte_ids[data[at]], np.full(len(at), BYTE_SCORE))]
    heads = (data[at] & 0xC0) != 0x80  # a piece starts where a character does
    word, offset, at = word[heads], offset[heads], at[heads]
    sums = prefix_sums(values)
    for length in pieces.lengths.tolist():
        fits = offset + length <= sizes[word]
        word, offset, at = word[fits], offset[fits], at[fits]
        if not len(word):
            break
        hashes = hashes_between(sums, at, at + length)
        hit = np.flatnonzero(pieces.marks[hashes & np.uint64(MARKS - 1)])
        row = np.minimum(np.searchsorted(pieces.hashes, hashes[hit]), len(pieces.hashes) - 1)
        found = pieces.hashes[row] == hashes[hit]
        hit, row = hit[found], row[found]
        edges.append((word[hit], offset[hit], offset[hit] + length, pieces.ids[row], pieces.scores[row]))
    return [np.concatenate(column) for column in zip(*edges, strict=True)]


def best_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best path through each word, one after another, and how many each has."""
    word, start, stop, ids, scores = _lattice(data, byte_values(False)[data], starts, ends, pieces)
    order = np.lexsort((start, word, stop))
    word, start, stop, ids, scores = (x[order] for x in (word, start, stop, ids, scores))
    sizes = ends - starts
    first = np.cumsum(sizes + 1) - sizes - 1  # a state for each position of each word
    best, came, taken = np.zeros(int((sizes + 1).sum())), np.zeros(int((sizes + 1).sum()), np.int64), np.zeros(int((sizes + 1).sum()), np.uint32)
    steps = np.searchsorted(stop, np.arange(1, int(sizes.max(initial=0)) + 2))
    for a, b in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
        total = best[first[word[a:b]] + start[a:b]] + scores[a:b]
        opens = np.flatnonzero(np.diff(word[a:b], prepend=-1))
        top = np.maximum.reduceat(total, opens)
        winners = np.flatnonzero(total == np.repeat(top, np.diff(opens, append=b - a)))
        winners = winners[np.diff(word[a:b][winners], prepend=-1) != 0]  # of equal paths, the longest last piece
        state = first[word[a:b][winners]] + stop[a:b][winners]
        best[state], came[state], taken[state] = top, start[a:b][winners], ids[a:b][winners]
    found, active, place = [], np.arange(len(starts)), sizes.copy()
    while len(active):
        state = first[active] + place[active]
        found.append((active, taken[state]))
        place[active] = came[state]
        active = active[place[active] > 0]
    words = np.concatenate([f[0] for f in found]) if found else np.zeros(0, np.int64)
    depth = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    order = np.lexsort((-depth, words))
    path = np.concatenate([f[1] for f in found])[order] if found else np.zeros(0, np.uint32)
    return path, np.bincount(words, minlength=len(starts))


def encode_texts(texts: list[str], pieces: Pieces, known: WordTable) -> list[np.ndarray]:
    """Piece ids of each text.  Words met before are taken from ``known``."""
    marked = [SPACE + t.encode().replace(b" ", SPACE) if t else b"" for t in texts]
    bounds = np.concatenate(([0], np.cumsum([len(m) for m in marked])))
    data = np.frombuffer(b"".join(marked), np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint32) for _ in texts]
    space = np.zeros(len(data), bool)
    heads = np.flatnonzero((data[:-2] == SPACE[0]) & (data[1:-1] == SPACE[1]) & (data[2:] == SPACE[2]))
    space[heads] = True
    after_space = np.zeros(len(data) + 3, bool)
    after_space[heads + 3] = True
    opens = space & ~after_space[: len(data)]  # a word begins with all spaces before it
    opens[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], len(data))
    hashes = span_hashes(byte_values(False)[data], starts, ends)
    slots = known.find(hashes)
    missing = np.flatnonzero(slots < 0)
    new = missing[np.unique(hashes[missing], return_index=True)[1]]
    own_ids, own_counts = best_pieces(data, starts[new], ends[new], pieces)
    known.add(hashes[new], own_ids, own_counts)
    slots[missing] = known.find(hashes[missing])
    lost = np.flatnonzero(slots < 0)  # the table had no slot for them
    lengths = known.lengths[slots]
    source, pool = known.starts[slots].astype(np.int64), known.ids[: known.used]
    if len(lost):
        more, counts = best_pieces(data, starts[lost], ends[lost], pieces)
        source[lost], lengths[lost] = len(pool) + np.cumsum(counts) - counts, counts
        pool = np.concatenate((pool, more))
    last = np.cumsum(lengths)
    ids = pool[np.arange(last[-1]) + np.repeat(source - (last - lengths), lengths)]
    cuts = np.concatenate(([0], last))[np.searchsorted(starts, bounds)]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def decode(ids: np.ndarray, pieces: Pieces) -> str:
    """The text that these ids stand for."""
    return b"".join([pieces.contents[i] for i in ids.tolist()]).replace(SPACE, b" ").decode(errors="replace")[1:]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ``pieces`` (ids), their number, and whether decoding restores the text, for every document.

    Null and empty texts have no pieces.  The sign U+2581 stands for a space
    and is read back as one; every other text is restored exactly.  Repeated
    rows are encoded alike.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))  # of the vocabulary's size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, pieces = process_cache("pieces"), shared.value
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            a = 0
            while a < len(texts):
                b, size = a, 0
                while b < len(texts) and (b == a or size + len(texts[b]) < 1 << 18):
                    size, b = size + len(texts[b]), b + 1
                if model_file not in cache or cache[model_file].words > len(cache[model_file].keys) // 3:
                    cache[model_file] = WordTable()
                found = encode_texts(texts[a:b], pieces, cache[model_file])
                lists = pa.array([f.astype(np.int32) for f in found], pa.list_(pa.int32()))
                same = [decode(f, pieces) == t for f, t in zip(found, texts[a:b], strict=True)]
                columns = [batch.column("doc_id").slice(a, b - a), lists, pa.array([len(f) for f in found]), pa.array(same)]
                yield pa.record_batch(columns, ["doc_id", "pieces", "n_pieces", "restored"])
                a = b

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {dict(rows.dtypes)['doc_id']}, pieces array<int>, n_pieces long, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, checked by decoding."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
