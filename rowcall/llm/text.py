"""Words and word sequences of whole Arrow text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are read straight from the Arrow buffers
in blocks of a quarter of a megabyte, so memory follows the longest text, not the
batch.  Hashes depend on the bytes alone: they agree between tasks, runs and
machines.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from rowcall._shipping import ship_package

BLOCK_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"
#: Every ASCII character but letters: words are then runs of letters of any alphabet.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


#: Rows and bytes of a batch that Spark hands to Python at most, where the session has its defaults.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", "1000"),
    "spark.sql.execution.arrow.maxBytesPerBatch": (None, str(8 << 20)),
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package's code to the Python workers and keep batches of whole texts small.

    The limits hold for the session; a number of rows that the user has set stays.
    """
    ship_package()
    for name, (default, limit) in BATCH_LIMITS.items():
        if default is None or spark.conf.get(name, default) == default:
            spark.conf.set(name, limit)


class Words(NamedTuple):
    """The words of some consecutive texts.

    ``first`` is the row of the first text; text i of the block has the words
    ``bounds[i]:bounds[i + 1]``.  ``starts`` and ``ends`` are byte positions in
    ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _is_among(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


def process_cache(name: str) -> dict:
    """A dictionary that lives as long as this process.

    Python workers run many tasks, but functions shipped by value get fresh
    module globals in each; what is dear to build is kept here instead.
    """
    return vars(sys).setdefault("_rowcall_cache", {}).setdefault(name, {})


def _powers_of(base: int, n: int) -> np.ndarray:
    powers = process_cache("powers")
    if len(powers.get(base, ())) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        powers[base] = np.cumprod(steps, dtype=np.uint64)
    return powers[base][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes_between`` takes the hash of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    shifted = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts]
    return mix(shifted + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``values[start:end]``, the same wherever the span lies."""
    return hashes_between(prefix_sums(values), starts, ends)


def word_blocks(
    texts: pa.Array, lower: bool = False, separators: bytes = SPACES, hashed: bool = True, block_bytes: int = BLOCK_BYTES
) -> Iterator[Words]:
    """The words of every text, block by block; a null text has none.

    ``lower`` makes A-Z equal to a-z; ``separators`` are the bytes between words.
    Without ``hashed`` all hashes are left at zero.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield _words(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]], lower, separators, hashed)
        first = last
    pa.default_memory_pool().release_unused()


def _words(first: int, offsets: np.ndarray, data: np.ndarray, lower: bool, separators: bytes, hashed: bool) -> Words:
    inside = ~_is_among(separators)[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(byte_values(lower)[data], starts, ends) if hashed else np.zeros(len(starts), np.uint64)
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def prefix_hashes(words: Words, size: int, lower: bool = False) -> np.ndarray:
    """Hash of the first ``size`` bytes of each word."""
    return span_hashes(byte_values(lower)[words.data], words.starts, np.minimum(words.starts + size, words.ends))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and each text's bounds among them.

    A text with fewer words gives its whole sequence as one run; without words, none.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(words.bounds[1:], runs))
    return span_hashes(words.hashes, starts, ends), bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text in ascending order, and their bounds."""
    ordered = np.empty_like(hashes)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        ordered[a:b] = np.sort(hashes[a:b])
    fresh = np.ones(len(ordered), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(ordered)]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return ordered[fresh], kept[bounds]
