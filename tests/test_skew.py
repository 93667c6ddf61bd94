"""Hot-key handling: salted joins equal plain joins; hot keys are found and bounded."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from rowcall.plans._common import global_rank, hot_keys, salted_join, spread


def skewed(spark):
    # Half of the rows share one key, as a monitoring id or a big tenant would.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        F.col("id").alias("v"),
        F.create_map(F.lit("m"), F.col("id").cast("string")).alias("tags"),
    )
    small = spark.createDataFrame([("hot", "H"), ("1", "one"), ("2", "two"), ("nomatch", "x")], "k2 STRING, label STRING")
    return big, small


def test_hot_keys_finds_the_heavy_key(spark):
    big, _ = skewed(spark)
    found = hot_keys(big, "k", share=0.1, sample=0.5)
    assert list(found) == ["hot"] and 0.4 < found["hot"] < 0.6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big, small = skewed(spark)
    plain = big.join(small, big["k"] == small["k2"], how).select("k", "v", "label")
    salted = salted_join(big, small, "k", "k2", how).select("k", "v", "label")
    assert Counter(normalize(tuple(r)) for r in salted.collect()) == Counter(normalize(tuple(r)) for r in plain.collect())


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(1000).select((F.lit(999) - F.col("id")).alias("k")).repartition(7)
    ranked = global_rank(df, ["k"], "rn").collect()
    assert sorted((r["rn"], r["k"]) for r in ranked) == [(i + 1, i) for i in range(1000)]


def test_call_steps_cap_calls_per_task(spark):
    one_task = spark.range(1000).coalesce(1)
    laid_out = spread(one_task, rows_per_task=64)
    sizes = laid_out.rdd.glom().map(len).collect()
    assert len(sizes) == max(spark.sparkContext.defaultParallelism, 16)
    assert sum(sizes) == 1000 and max(sizes) <= 64
