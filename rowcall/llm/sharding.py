"""Shards cut from a Hilbert curve over several metadata columns.

Rows near each other in all dimensions lie near each other on the curve, so a
run of it has a narrow range in every dimension: file statistics then prune on
any of them.  All steps are DataFrame operations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcall.plans._common import global_rank
from rowcall.sources.sinks import materialize

SHARDS = 24
#: Bits kept of each dimension.
BITS = 5


def _trailing_ones(i: int) -> int:
    return ((i + 1) & ~i).bit_length() - 1


def _curve_tables(dims: int) -> tuple[list[int], list[int], list[int]]:
    """For each corner of a cell: its place on the curve; for each place: its entry corner and direction."""
    cells = 1 << dims
    place = [0] * cells
    for w in range(cells):
        place[w ^ (w >> 1)] = w
    even = [max(0, 2 * ((w - 1) // 2)) for w in range(cells)]
    entry = [e ^ (e >> 1) for e in even]
    direction = [0 if w == 0 else _trailing_ones(w if w % 2 else w - 1) % dims for w in range(cells)]
    return place, entry, direction


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of integer coordinates with ``bits`` bits each.

    The curve is followed from the coarsest bit down; the state is the entry
    corner and direction of the current cell.
    """
    n = len(cells)
    mask = (1 << n) - 1
    place, entry, direction = (F.array(*[F.lit(v) for v in t]) for t in _curve_tables(n))

    def turned(x: Column, by: Column, left: bool) -> Column:
        a, b = (by, F.lit(n) - by) if left else (F.lit(n) - by, by)
        up, down = F.call_function("shiftleft", x, a), F.call_function("shiftright", x, b)
        return up.bitwiseOR(down).bitwiseAND(F.lit(mask))

    def step(state: Column, bit: Column) -> Column:
        corner = F.lit(0)
        for j, cell in enumerate(cells):
            corner = corner + F.call_function("shiftright", cell, bit).bitwiseAND(F.lit(1)) * (1 << j)
        turn = state["direction"] + 1
        at = F.get(place, turned(corner.bitwiseXOR(state["entry"]), turn, left=False))
        return F.struct(
            (state["index"] * (1 << n) + at).alias("index"),
            state["entry"].bitwiseXOR(turned(F.get(entry, at), turn, left=True)).alias("entry"),
            ((turn + F.get(direction, at)) % n).alias("direction"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("direction"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, step)["index"]


def text_cuts(df: DataFrame, column: str, parts: int) -> list[str]:
    """Values that cut the rows into ``parts`` equal runs in the order of whole texts; nulls are left out.

    Each distinct value is counted once, and the counts are summed up in order.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    values = global_rank(counts, ["value"], "at").withColumn("block", F.expr("at div 10000"))
    blocks = values.groupBy("block").agg(F.sum("count").alias("rows"))
    # One row for each 10,000 distinct values: small enough for one window and a broadcast.
    starts = blocks.select(
        "block",
        (F.sum("rows").over(Window.orderBy("block")) - F.col("rows")).alias("start"),
        F.sum("rows").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    summed = values.withColumn("within", F.sum("count").over(Window.partitionBy("block").orderBy("at"))).join(F.broadcast(starts), "block")
    reached = summed.groupBy(F.expr(f"(start + within) * {parts} div total").alias("part")).agg(F.min("value").alias("value")).orderBy("part").collect()
    return [next(r["value"] for r in reached if r["part"] >= i) for i in range(1, parts)] if reached else []


def quantised(df: DataFrame, dims: list[str], bits: int = BITS) -> DataFrame:
    """Add for each dimension, as ``__`` and its name, the number of its quantile, 0 to 2**bits - 1; null is lowest."""
    parts = 1 << bits
    texts = [d for d, kind in df.dtypes if d in dims and kind == "string"]
    numbers = [d for d in dims if d not in texts]
    cuts = {d: text_cuts(df, d, parts) for d in texts}
    if numbers:
        steps = [i / parts for i in range(1, parts)]
        cuts |= df.agg(*[F.percentile_approx(F.col(d).cast("long"), steps, 1000).alias(d) for d in numbers]).first().asDict()
    for d in dims:
        value = F.col(d) if d in texts else F.col(d).cast("long")
        below = F.lit(0)
        for cut in cuts[d] or []:
            below = below + F.coalesce(value > F.lit(cut), F.lit(False)).cast("int")
        df = df.withColumn(f"__{d}", below)
    return df


def curve_shards(rows: DataFrame, dims: list[str], ties: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the rows in the order of the Hilbert curve over ``dims``.

    Rows at the same point are ordered by ``ties``.  The order is written once,
    so that places stay fixed; a count of each partition gives every row its
    place, and shard sizes differ by one row at most.  Null values come first in
    their dimension.  Columns named ``__*`` are reserved.
    """
    columns = rows.columns
    placed = quantised(rows, dims).withColumn("__curve", hilbert_index([F.col(f"__{d}") for d in dims]))
    order = ["__curve", *ties]
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = placed.select(*columns, "__curve").repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = materialize(sorted_rows.withColumn("__at", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("__at", 33)
    counts = fixed.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    # One row for each partition: small enough for one window and a broadcast.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
        F.sum("__n").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__total"),
    )
    ranked = fixed.withColumn("__part", part).join(F.broadcast(starts), "__part")
    rank = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"((__rank + 1) * {shards} - 1) div __total")
    first = F.expr(f"(shard * __total) div {shards}")
    dealt = ranked.withColumn("__rank", rank).withColumn("shard", shard.cast("int"))
    return dealt.withColumn("slot", F.col("__rank") - first).select(*columns, "shard", "slot")


def _bytes(text: str) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def _size(text: str) -> Column:
    return (F.octet_length(_bytes(text)) + 8).cast("long")


def write_shards(docs: DataFrame, shards: int = SHARDS, path: str | None = None) -> DataFrame:
    """Write whole documents, one folder for each shard and in curve order, and return the written table.

    It has the documents' columns, then ``size``, ``shard`` and ``slot``.  A column of
    the input with one of these names is kept as ``input_`` and its name.

    Shards, and the files in them, are narrow in source, language and length at
    once: filters on ``source``, ``lang`` and ``size`` skip most of them.  Copies
    of a text lie next to each other.  ``path`` must be new; without it, the
    table goes to the session's folder for durable results.
    """
    taken = {c.lower() for c in docs.columns}
    for c in docs.columns:
        if c.lower() in ("size", "shard", "slot"):
            kept = f"input_{c}"
            while kept.lower() in taken:
                kept = f"input_{kept}"
            taken.add(kept.lower())
            docs = docs.withColumnRenamed(c, kept)
    rows = docs.withColumns({"size": _size("text"), "__crc32": F.crc32(_bytes("text"))})
    dealt = curve_shards(rows, ["source", "lang", "size"], ["__crc32", "doc_id"], shards).drop("__crc32")
    return materialize(dealt.sortWithinPartitions("shard", "slot"), "shards", path, partition_by=["shard"])


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put documents into shards and tell the place, size and checksum of each as written.  A null text has no bytes."""
    return write_shards(docs, shards).select(
        "doc_id",
        _size("text").alias("size"),
        F.crc32(_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
        "lang",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts along the curve."""
    return shard_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))
