"""Fill-in-the-middle training texts, cut at unit boundaries found in a wavelet matrix.

Every byte of a text belongs to one of eight classes.  A wavelet matrix over the
classes counts any class before any place in a few steps.  Units, such as lines,
end at certain classes, so the counts of these add up to the boundaries before a
place; bisection on that sum finds where a given unit ends.  The count of bytes
that continue a character turns places into numbers of characters.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import prepare_workers

OTHER, LINE_FEED, BLANK, STOP, CONTINUES = 0, 1, 2, 3, 4
CLASS_BITS = 3
#: Classes at which each kind of unit ends; what follows the last end is a unit too.
UNIT_ENDS = {"lines": (LINE_FEED,), "words": (LINE_FEED, BLANK), "sentences": (LINE_FEED, STOP)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text for which one matrix is built, where no single text is longer.
BLOCK_BYTES = 1 << 20


def byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.uint8)
    classes[ord("\n")] = LINE_FEED
    classes[list(b" \t\v\f\r")] = BLANK
    classes[list(b".!?")] = STOP
    classes[0x80:0xC0] = CONTINUES
    return classes


class Bits:
    """A row of bits that counts those set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of each symbol before any place: a plane of bits for each bit of the symbols, high bits first."""

    def __init__(self, symbols: np.ndarray, bits: int = CLASS_BITS):
        self.planes: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.planes.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))  # the next plane has the zeros first

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols equal ``symbol``."""
        low, high = np.zeros_like(at), at
        for bit, plane, zeros in self.planes:
            if symbol >> bit & 1:
                low, high = zeros + plane.rank(low), zeros + plane.rank(high)
            else:
                low, high = low - plane.rank(low), high - plane.rank(high)
        return high - low


def unit_cuts(data: np.ndarray, bounds: np.ndarray, one: np.ndarray, other: np.ndarray, unit: str = "lines") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text ``data[bounds[i]:bounds[i + 1]]`` and the characters before two cuts.

    The cuts follow the smaller and the larger of ``one`` and ``other``, each
    taken modulo the number of units plus one.
    """
    classes = byte_classes()[data]
    matrix, ends = WaveletMatrix(classes), UNIT_ENDS[unit]
    first, last = bounds[:-1], bounds[1:]

    def boundaries(at: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(symbol, at) for symbol in ends)

    before = boundaries(first)
    closed = boundaries(last) - before
    open_end = last > first
    open_end[open_end] = ~np.isin(classes[last[open_end] - 1], ends)
    units = closed + open_end

    def characters(after: np.ndarray) -> np.ndarray:
        low, high = first.copy(), last.copy()  # the first place with so many boundaries before it lies in low..high
        while (searching := low < high).any():
            middle = (low + high) // 2
            enough = boundaries(middle) - before >= after
            high = np.where(searching & enough, middle, high)
            low = np.where(searching & ~enough, middle + 1, low)
        return high - first - matrix.rank(CONTINUES, high) + matrix.rank(CONTINUES, first)

    one, other = one % (units + 1), other % (units + 1)
    return units, characters(np.minimum(one, other)), characters(np.maximum(one, other))


def _cut_texts(unit: str):
    @F.arrow_udf("units long, prefix long, until_suffix long")
    def cut(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        binary = texts.cast(pa.large_binary())
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
        one, other = one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)
        found, a = [], 0
        while a < len(binary):
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + BLOCK_BYTES, "right")) - 1)
            found.append(unit_cuts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], one[a:b], other[a:b], unit))
            a = b
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["units", "prefix", "until_suffix"])

    return cut


def fill_in_middle(docs: DataFrame, seed: int = 7, unit: str = "lines", share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Move the middle of each text to its end, between marks, so that a model learns to fill gaps.

    Returns doc_id, units, form, prefix_chars, middle_chars and ``output``.  The
    cuts and the form depend on ``seed`` and doc_id alone.  ``share`` percent of
    the texts are turned round, of these ``suffix_first`` percent with the suffix
    in front (``spm``, the others ``psm``).  Texts that are null (taken as
    empty), empty, or hold one of the marks stay ``plain``.  Rows that repeat an
    id are cut alike; a null id counts as an empty one.  Other columns are not
    read.
    """
    prepare_workers(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *[d.alias(f"draw{i}") for i, d in enumerate(draws)])
    text = F.col("text")
    held = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        held = held | text.contains(mark)
    plain = (text == "") | held | (F.col("draw2") % 100 >= share)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    cut = rows.withColumn("cut", _cut_texts(unit)("text", "draw0", "draw1")).withColumn("form", form)
    first, second = F.col("cut.prefix").cast("int"), F.col("cut.until_suffix").cast("int")
    prefix, middle = text.substr(F.lit(1), first), text.substr(first + 1, second - first)
    suffix = text.substr(second + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    turned = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        F.col("cut.units").alias("units"),
        "form",
        F.when(turned, F.col("cut.prefix")).alias("prefix_chars"),
        F.when(turned, F.col("cut.until_suffix") - F.col("cut.prefix")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``: what the marks part, in its first order."""
    parts = F.split(output, "<[PSM]>", -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)


def document_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents turned into fill-in-the-middle texts of lines, with digests of these and of the texts restored."""
    made = fill_in_middle(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
    return made.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
