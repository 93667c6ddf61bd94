"""Helpers shared by the jobs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcall import schema as S
from rowcall.operators.responses import parse_json
from rowcall.sources.sinks import materialize

# Reply schema of the profile route: {"data": {age, country, full_name, salary}}.
PROFILE_DDL = "data STRUCT<age: BIGINT, country: STRING, full_name: STRING, salary: BIGINT>"

# Reply schema of the echo route.
ECHO_DDL = "echo STRUCT<body: STRING, headers: MAP<STRING,STRING>, method: STRING, params: MAP<STRING,STRING>>"


# Calls one task sends at most when the step's size is decided by rows: a
# lost executor then costs at most this many calls to redo per task.
CALLS_PER_TASK = 50_000


def call_tasks(df: DataFrame, rows_per_task: int = CALLS_PER_TASK) -> int:
    """Tasks for a call step over ``df``: one per core at least, and enough
    that no task sends more than ``rows_per_task`` calls.

    Counting the request rows is one cheap pass (a count of a projection
    reads no column data from Parquet), against calls that each cost a
    network round trip.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(cores, -(-df.count() // rows_per_task))


def spread(df: DataFrame, partitions: int | None = None, rows_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """Deal out a call step's requests evenly over enough tasks.

    Calls cost latency, not bytes: a scan split of a narrow table can hold
    millions of rows, and a table stored as one large row group would send
    every request from a single task.  Without ``partitions`` the step gets
    ``call_tasks`` tasks, which counts ``df``; where ``df`` is more than a
    plain scan, count its source and pass the number instead.
    """
    return df.repartition(partitions or call_tasks(df, rows_per_task))


def profile_columns(responses: DataFrame) -> list[Column]:
    """full_name, country, age, salary and status_code of parsed profile replies."""
    return [
        F.col("data.full_name").alias("full_name"),
        F.col("data.country").alias("country"),
        F.col("data.age").cast("bigint").alias("age"),
        F.col("data.salary").cast("double").alias("salary"),
        F.col(S.STATUS_CODE).alias("status_code"),
    ]


def parse_profile(responses: DataFrame) -> DataFrame:
    return parse_json(responses, PROFILE_DDL)


def parse_echo(responses: DataFrame) -> DataFrame:
    """Parse echo replies into one struct column ``echo``."""
    return responses.withColumn(
        "echo",
        F.from_json(
            F.col(S.BODY),
            "body STRING, headers MAP<STRING,STRING>, method STRING, params MAP<STRING,STRING>",
        ),
    )


def global_rank(df: DataFrame, order: list[str], name: str = "rn", partitions: int | None = None) -> DataFrame:
    """Add the 1-based rank of each row in the total order of ``order``.

    No task sees more than its share: rows are range-partitioned and sorted
    by the order columns, tagged with their partition and position, and
    written once so that positions are fixed.  A count per partition (one
    small row each) then gives each partition its offset.  This replaces a
    window without PARTITION BY, which would pull every row into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(
        ordered.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__mono")),
        "rank",
    )
    counts = dict(tagged.groupBy("__part").count().collect())
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), F.col("__part") + 1)
    position = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33)
    return tagged.withColumn(name, offset + position + 1).drop("__part", "__mono")


def ranked_batches(df: DataFrame, order: list[str], size: int, name: str = "batch_no") -> DataFrame:
    """Number rows by ``order`` and lay them out for ``http_batch(batch_key=name)``.

    Batch b holds ranks (b * size, (b + 1) * size]; each batch lands whole in
    one partition, in rank order, and partitions hold many batches, so the
    calls spread over all tasks.
    """
    ranked = global_rank(df, order, "__rank")
    numbered = ranked.withColumn(name, F.floor((F.col("__rank") - 1) / size).cast("long"))
    return numbered.repartition(name).sortWithinPartitions(name, "__rank").drop("__rank")


def is_small(df: DataFrame, max_rows: int = 100_000) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads no more than it must to tell."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a configuration table only after checking its size.

    Counting a small table is cheap and proves the bound; above ``max_rows``
    the table is joined like any other and the optimizer picks the strategy.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def hot_keys(
    df: DataFrame, key: str, share: float = 0.001, sample: float = 0.01, min_hits: int = 30, seed: int = 7
) -> dict:
    """Values of ``key`` that hold more than ``share`` of the rows, with their share, found on a sample.

    A value counts as hot only with at least ``min_hits`` sampled rows, so a
    small table has no hot keys by chance.  The sample only finds candidates
    to split; it never decides a result.  At most ``1 / share`` values can
    qualify, so the list is bounded.
    """
    seen = df.select(F.col(key).alias("k")).sample(fraction=sample, seed=seed)
    counts = seen.rollup("k").agg(F.count(F.lit(1)).alias("n"), F.grouping("k").alias("whole"))
    rows = counts.orderBy(F.desc("whole"), F.desc("n")).limit(int(1 / share) + 1).collect()
    if not rows:
        return {}
    total, least = rows[0]["n"], max(rows[0]["n"] * share, min_hits)
    return {r["k"]: r["n"] / total for r in rows[1:] if r["k"] is not None and r["n"] > least}


def salted_join(
    big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "inner", scan: DataFrame | None = None
) -> DataFrame:
    """Join ``big.big_key == small.small_key``, splitting the big side's hot keys.

    A key holding a large share of ``big`` would send all its rows to one
    task.  Such a key is cut into as many parts as its share is worth of
    shuffle partitions, by a hash of the whole row (stable across task
    retries), and the small side's rows for it are repeated once per part.
    The result equals the plain join for inner and left joins.  ``scan`` is
    the table to look for hot keys in, where ``big`` is costly to compute.
    """
    hot = hot_keys(big if scan is None else scan, big_key)
    if not hot:
        return big.join(small, big[big_key] == small[small_key], how)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = F.create_map(*[F.lit(x) for k, share in hot.items() for x in (k, max(2, math.ceil(share * partitions)))])

    def parts_of(key: str) -> Column:
        return F.coalesce(F.try_element_at(parts, F.col(key)), F.lit(1))

    hashable = [f.name for f in big.schema.fields if not isinstance(f.dataType, T.MapType)]
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*hashable), parts_of(big_key)))
    salted_small = small.withColumn("__salt_small", F.explode(F.sequence(F.lit(0), parts_of(small_key) - 1)))
    condition = (salted_big[big_key] == salted_small[small_key]) & (salted_big["__salt"] == salted_small["__salt_small"])
    return salted_big.join(salted_small, condition, how).drop("__salt", "__salt_small")
