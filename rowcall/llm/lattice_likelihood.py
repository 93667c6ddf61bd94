"""Probability of texts, summed over all ways to build their words from subword pieces.

A word's lattice has an edge for every piece of an existing vocabulary that it
holds, and one that spans the whole word, weighted by how often the corpus has
it.  The recursion over the lattice adds up, in logarithms, all paths to each
place, so its last value is the word's probability under every segmentation.

The vocabulary stays as it is; its scores are only the start: expected counts
over the corpus's distinct words refine them.  Words and pieces are counted
apart for each class of documents, such as their languages, and a text's
probability is the sum over the classes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.piece_lattice import SPACE, Pieces, read_pieces
from rowcall.llm.text import byte_values, hashes_between, prefix_sums, prepare_workers, word_blocks
from rowcall.sources.sinks import materialize

#: Classes of documents that are learnt apart; the rest share one more.
CLASSES = 7
#: Rounds of expected piece counts, and what every piece is credited with beside them.
ROUNDS, CREDIT = 4, 0.01
#: Taken off each word's count, for words that the corpus lacks.
DISCOUNT = 0.75
#: Words whose counts every task holds; those of all others are joined.
COMMON_WORDS = 1 << 18
#: Bytes of words in one set of lattices; a longer word is scored in parts of ``PART_BYTES``.
LATTICE_BYTES, PART_BYTES = 1 << 18, 1024
UNLIKELY = -1e300


class Lattice(NamedTuple):
    """Edges from state ``source`` to ``target`` in order of ``stop``, their end within the word."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    word: np.ndarray
    first: np.ndarray  # state before each word
    last: np.ndarray  # state after it


def _order(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Edges by place, then by word: two passes over short numbers, which sort in linear time."""
    short = np.uint16 if max(places.max(initial=0), words.max(initial=0)) < 1 << 16 else np.int64
    by_word = np.argsort(words.astype(short), kind="stable")
    return by_word[np.argsort(places[by_word].astype(short), kind="stable")]


def word_lattice(data: np.ndarray, bounds: np.ndarray, pieces: Pieces) -> Lattice:
    """The lattices of the words ``data[bounds[i]:bounds[i + 1]]``: every piece they hold, and every single byte."""
    sizes = np.diff(bounds)
    word = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(data))
    left = bounds[1:][word] - at
    found = [(at, np.ones(len(at), np.int64), pieces.byte_ids[data].astype(np.int64))]
    sums = prefix_sums(byte_values(False)[data])
    heads = np.flatnonzero((data & 0xC0) != 0x80)  # a piece starts where a character does
    for length in pieces.lengths.tolist():
        heads = heads[left[heads] >= length]
        hashes = hashes_between(sums, heads, heads + length)
        hit = np.flatnonzero(pieces.marks[hashes & np.uint64(len(pieces.marks) - 1)])
        row = np.minimum(np.searchsorted(pieces.hashes, hashes[hit]), len(pieces.hashes) - 1)
        same = pieces.hashes[row] == hashes[hit]
        found.append((heads[hit[same]], np.full(int(same.sum()), length), pieces.ids[row[same]].astype(np.int64)))
    at, length, piece = (np.concatenate(c) for c in zip(*found, strict=True))
    start = at - bounds[:-1][word[at]]
    order = _order(start + length, word[at])
    at, length, piece, start = at[order], length[order], piece[order], start[order]
    source = at + word[at]  # a word has one state more than bytes
    return Lattice(source, source + length, piece, start, start + length, word[at], bounds[:-1] + np.arange(len(sizes)), bounds[1:] + np.arange(len(sizes)))


def _summed(values: np.ndarray, opens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of each run of exponentials."""
    top = np.maximum.reduceat(values, opens, axis=0)
    return top + np.log(np.add.reduceat(np.exp(values - np.repeat(top, sizes, axis=0)), opens, axis=0))


def _paths(lattice: Lattice, weights: np.ndarray, back: bool = False) -> np.ndarray:
    """Log of the summed paths from each word's start to every state, or from every state to its end."""
    reached, other, place = (lattice.source, lattice.target, lattice.start) if back else (lattice.target, lattice.source, lattice.stop)
    total = np.full((int(lattice.last[-1]) + 1, *weights.shape[1:]), UNLIKELY)
    total[lattice.last if back else lattice.first] = 0
    order = _order(place, lattice.word) if back else None
    places = place[order] if back else place
    steps = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
    runs = list(zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True))
    for a, b in reversed(runs) if back else runs:
        edges = order[a:b] if back else slice(a, b)
        to = reached[edges]
        opens = np.flatnonzero(np.diff(to, prepend=-1))
        total[to[opens]] = _summed(total[other[edges]] + weights[edges], opens, np.diff(opens, append=b - a))
    return total


def expected_pieces(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """How often each edge is taken, over all segmentations of its word."""
    ahead, behind = _paths(lattice, weights), _paths(lattice, weights, back=True)
    return np.exp(ahead[lattice.source] + weights + behind[lattice.target] - ahead[lattice.last][lattice.word])


class Parts(NamedTuple):
    """Words as lattices read them: a space sign, then the word; long ones in several parts."""

    data: np.ndarray
    bounds: np.ndarray
    word: np.ndarray  # of each part


def _parts(words: pa.Array) -> Iterator[Parts]:
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    ends = offsets[1:] - offsets[0] + len(SPACE) * np.arange(1, len(words) + 1)  # with the signs
    a = 0
    while a < len(words):
        begin = ends[a - 1] if a else 0
        b = max(a + 1, int(np.searchsorted(ends, begin + LATTICE_BYTES, "right")))
        starts = np.concatenate(([0], ends[a : b - 1] - begin))
        data, letter = np.empty(ends[b - 1] - begin, np.uint8), np.ones(ends[b - 1] - begin, bool)
        for i, byte in enumerate(SPACE):
            data[starts + i], letter[starts + i] = byte, False
        data[letter] = letters[offsets[a] : offsets[b]]
        cuts = -(-np.diff(starts, append=len(data)) // PART_BYTES)
        word = np.repeat(np.arange(b - a), cuts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        yield Parts(data, np.append(starts[word] + nth * PART_BYTES, len(data)), a + word)
        a = b


def _merged(batches: Iterator[pa.RecordBatch], rows: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """Larger batches of short rows: lattices are built faster for many words at once."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def existing_scores(model_file: str) -> np.ndarray:
    """Natural logarithms of the pieces' shares, from the scores in the file.

    Merge ranks, which are whole numbers, are taken for the order of a Zipf law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log(len(scores) + np.where(scores < 0, np.minimum(-scores, len(scores)), len(scores)))
    scores[[i for i in range(len(scores)) if model.is_byte(i)]] = scores.min()
    return scores - np.log(np.exp(scores).sum())


def document_classes(docs: DataFrame, group: str, learns: Column) -> list:
    """The ``CLASSES`` values of ``group`` that most documents to learn from have."""
    counts = docs.where(learns & F.col(group).isNotNull()).groupBy(group).count()
    return [r[0] for r in counts.orderBy(F.desc("count"), group).limit(CLASSES).collect()]


def count_words(docs: DataFrame, classes: int) -> DataFrame:
    """``hash``, ``word`` and counts ``n0``, ``n1``, ... by class of every distinct word.

    Reads text and ``class``, which is null for texts to hold out: these only
    add their words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = np.arange(256, dtype=np.uint8)
        lower[ord("A") : ord("Z") + 1] += 32
        for batch in batches:
            kinds = batch.column("class").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in word_blocks(batch.column("text"), lower=True, block_bytes=1 << 20):
                kind = np.repeat(kinds[block.first : block.first + len(block)], np.diff(block.bounds))
                _, at, n = np.unique(block.hashes + (kind + 1).astype(np.uint64), return_index=True, return_counts=True)
                starts, sizes = block.starts[at], block.ends[at] - block.starts[at]
                edges = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                letters = lower[block.data[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)]]
                words = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
                yield pa.record_batch([block.hashes[at].view(np.int64), words, kind[at], n], ["hash", "word", "class", "n"])

    found = docs.select("text", "class").mapInArrow(count, "hash long, word binary, class long, n long")
    sums = [F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(classes)]
    return found.groupBy("hash", "word").agg(*sums)


def fit_pieces(words: DataFrame, classes: int, model_file: str) -> np.ndarray:
    """Log share of each piece in each class, from the expected pieces of all its distinct words.

    Every distinct word counts once: the pieces' work is to build words that
    the corpus lacks.
    """
    spark = words.sparkSession
    shares = np.repeat(existing_scores(model_file)[:, None], classes, axis=1)
    pieces = spark.sparkContext.broadcast(read_pieces(model_file))  # of the vocabulary's size
    for _ in range(ROUNDS):
        held = spark.sparkContext.broadcast(shares)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(held.value.size)
            for batch in _merged(batches):
                counted = np.stack([batch.column(f"n{k}").to_numpy() for k in range(classes)], axis=1)
                word, kind = np.nonzero(counted)
                for parts in _parts(batch.column("word").take(pa.array(word))):
                    lattice = word_lattice(parts.data, parts.bounds, pieces.value)
                    places = lattice.piece * classes + kind[parts.word][lattice.word]
                    total += np.bincount(places, expected_pieces(lattice, held.value.ravel()[places]), minlength=len(total))
            used = np.flatnonzero(total)
            yield pa.record_batch([used, total[used]], ["place", "value"])

        sums = words.mapInArrow(expect, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.full(shares.size, CREDIT)
        total[sums["place"].to_numpy()] += sums["value"].to_numpy()
        total = total.reshape(shares.shape)
        shares = np.log(total / total.sum(axis=0))
    return shares


class Corpus(NamedTuple):
    """What the texts to learn from hold, in numbers by class."""

    texts: np.ndarray
    tokens: np.ndarray  # words, and an end for each text
    types: np.ndarray  # distinct words
    distinct: int  # words and ends in all classes


def score_words(words: DataFrame, shares: np.ndarray, corpus: Corpus, model_file: str) -> DataFrame:
    """``hash``, count ``n``, and log10 probability ``p0``, ``p1``, ... in each class, of every distinct word."""
    spark, classes = words.sparkSession, shares.shape[1]
    pieces, held = spark.sparkContext.broadcast(read_pieces(model_file)), spark.sparkContext.broadcast(shares)
    tokens = np.maximum(corpus.tokens, 1)
    with np.errstate(divide="ignore"):
        spare = np.log(np.where(corpus.types > 0, DISCOUNT * corpus.types / tokens, 1.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches):
            counts = np.stack([batch.column(f"n{k}").to_numpy() for k in range(classes)], axis=1)
            built = np.zeros(counts.shape)
            for parts in _parts(batch.column("word")):
                lattice = word_lattice(parts.data, parts.bounds, pieces.value)
                np.add.at(built, parts.word, _paths(lattice, held.value[lattice.piece])[lattice.last])
            known = np.where(counts > 0, np.log(np.maximum(counts - DISCOUNT, 1e-9) / tokens), -np.inf)
            total = np.logaddexp(known, spare + built) / np.log(10)
            yield pa.record_batch([batch.column("hash"), counts.sum(axis=1), *total.T], ["hash", "n", *[f"p{k}" for k in range(classes)]])

    return words.mapInArrow(score, "hash long, n long, " + ", ".join(f"p{k} double" for k in range(classes)))


def common_words(scored: DataFrame, limit: int = COMMON_WORDS) -> int:
    """The least count from which on there are no more than ``limit`` words."""
    level = F.floor(F.log2(F.col("n")) * 16).cast("int")  # a few hundred levels, however large the corpus
    levels = scored.where("n > 0").groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect()
    words, least = 0, 1 << 62
    for row in sorted(levels, key=lambda r: -r["level"]):
        words += row["words"]
        if words > limit:
            break
        least = row["least"]
    return least


def text_likelihoods(docs: DataFrame, model_file: str, held_out: Column, group: str = "lang") -> DataFrame:
    """Log10 probability of every text, learnt from those that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    ``score``.  Tokens are the words, with A-Z in lower case, and one end for
    each text; a null text is an empty one.  ``base_score`` comes from the
    counts of whole words alone, each plus one; ``score`` is the lattices'.
    ``group`` names the column by which documents are learnt apart; its rarer
    values and nulls share a class.  Repeated rows count and are scored as often
    as they occur.  Words are told apart by 64-bit hashes; words of over a
    kilobyte are scored in parts.  With nothing to learn from, the vocabulary's
    own scores are used.
    """
    prepare_workers(docs.sparkSession)
    held = F.coalesce(held_out, F.lit(False))
    named = document_classes(docs, group, ~held)
    kind = reduce(lambda c, k: c.when(F.col(group) == named[k], k), range(len(named)), F.when(F.lit(False), -1)).otherwise(len(named))
    classes = len(named) + 1
    rows = docs.select("doc_id", "text", held.alias("held_out"), F.when(~held, kind).alias("class"))
    words = materialize(count_words(rows, classes), "distinct-words")
    corpus = _corpus(rows, words, classes)
    scored = materialize(score_words(words, fit_pieces(words, classes, model_file), corpus, model_file), "word-scores")
    return _scored_texts(rows, scored, corpus)


def _corpus(rows: DataFrame, words: DataFrame, classes: int) -> Corpus:
    texts = {r["class"]: r["count"] for r in rows.where("class IS NOT NULL").groupBy("class").count().collect()}
    texts = np.array([texts.get(k, 0) for k in range(classes)], np.int64)
    sums = [F.sum(f"n{k}") for k in range(classes)] + [F.count_if(F.col(f"n{k}") > 0) for k in range(classes)]
    found = words.agg(*sums, F.count_if(reduce(lambda a, b: a | b, [F.col(f"n{k}") > 0 for k in range(classes)]))).first()
    numbers = np.array([x or 0 for x in found], np.int64)
    return Corpus(texts, numbers[:classes] + texts, numbers[classes:-1], int(numbers[-1] + (texts.sum() > 0)))


def _scored_texts(rows: DataFrame, scored: DataFrame, corpus: Corpus) -> DataFrame:
    classes, total = len(corpus.texts), int(corpus.tokens.sum())
    sums = [f"p{k}" for k in range(classes)]
    base = np.log10(total + corpus.distinct + 1)
    least = common_words(scored)
    table = scored.where(F.col("n") >= least).orderBy("hash").toArrow()  # COMMON_WORDS rows at most
    common = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("hash", "n", *sums)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, *shares = common.value
        values = [np.log10(counts + 1) - base, *shares]
        for batch in batches:
            for block in word_blocks(batch.column("text"), lower=True):
                word = block.hashes.view(np.int64)
                text = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                at = np.minimum(np.searchsorted(hashes, word), max(len(hashes) - 1, 0))
                known = hashes[at] == word if len(hashes) else np.zeros(len(word), bool)
                added = [np.bincount(text[known], v[at[known]], minlength=len(block)).astype(float) for v in values]
                order = np.lexsort((word[~known], text[~known]))
                other, of = word[~known][order], text[~known][order]
                first = np.flatnonzero((np.diff(other, prepend=0) != 0) | (np.diff(of, prepend=-1) != 0))
                pairs = [pa.array(other[first]), pa.array(np.diff(first, append=len(other)))]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(of[first], np.arange(len(block) + 1)), pa.int32()), pa.StructArray.from_arrays(pairs, ["hash", "times"])
                )
                kept = batch.slice(block.first, len(block))
                columns = [kept.column(c) for c in ("row", "doc_id", "held_out")]
                numbers = [np.diff(block.bounds), np.bincount(text[known], minlength=len(block)), *added]
                yield pa.record_batch([*columns, *numbers, lists], ["row", "doc_id", "held_out", "words", "known", "base", *sums, "rare"])

    kind = dict(rows.dtypes)["doc_id"]
    doubles = ", ".join(f"{c} double" for c in ("base", *sums))
    shape = f"row long, doc_id {kind}, held_out boolean, words long, known long, {doubles}, rare array<struct<hash: long, times: long>>"
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "text")
    texts = materialize(numbered.mapInArrow(look_up, shape), "common-words")
    rare = texts.select("row", F.inline("rare")).join(scored.where(F.col("n") < least), "hash")
    times = F.col("times")
    more = rare.groupBy(F.col("row").alias("of")).agg(
        F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more_known"),
        F.sum(times * (F.log10(F.col("n") + 1) - F.lit(float(base)))).alias("more_base"),
        *[F.sum(times * F.col(p)).alias(f"more_{p}") for p in sums],
    )
    joined = texts.drop("rare").join(more, F.col("row") == F.col("of"), "left")
    ends = int(corpus.texts.sum())

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(f"more_{name}", F.lit(0))

    learnt = [k for k in range(classes) if corpus.texts[k]]
    by_class = [whole(f"p{k}") + F.lit(float(np.log10(corpus.texts[k] / corpus.tokens[k] * corpus.texts[k] / ends))) for k in learnt]
    by_class = by_class or [whole("p0")]
    top = F.greatest(*by_class) if len(by_class) > 1 else by_class[0]
    score = top + F.log10(reduce(lambda a, b: a + b, [F.pow(F.lit(10.0), c - top) for c in by_class]))
    return joined.select(
        "doc_id",
        "held_out",
        (F.col("words") + 1).alias("n_tokens"),
        (whole("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (whole("base") + F.lit(float(np.log10(ends + 1) - base))).alias("base_score"),
        score.alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of all documents, learnt from six sevenths of them, drawn by checksum of their ids."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    drawn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return text_likelihoods(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), drawn)
