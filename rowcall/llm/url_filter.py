"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys, the second those keys of the corpus
that the first wrongly accepts, the third the listed keys that the second
wrongly accepts, and so on until none is wrong.  Over the corpus that it was
built for, the cascade is exact, and asking it needs no join.
"""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import mix, prepare_workers

#: (verdict, host and path): a rule holds for its host and all subdomains, for paths that begin with its own.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"
#: Filters are sent to every worker; a longer list is refused.
MAX_FILTER_BYTES = 256 << 20


class BloomFilter(NamedTuple):
    bits: np.ndarray
    probes: int
    seed: int

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for at in _positions(keys, self.probes, self.seed, len(self.bits) * 8):
            found &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found


def _positions(keys: np.ndarray, probes: int, seed: int, size: int):
    for i in range(probes):
        step = (1 + seed * 64 + i) * 0xD6E8FEB86659FD93 % 2**64
        yield mix(keys + np.uint64(step)) % np.uint64(size)


def bloom_filter(keys: np.ndarray, error: float, seed: int) -> BloomFilter:
    """A filter that holds all ``keys`` and accepts another with chance ``error``."""
    probes = max(1, round(-math.log2(error)))
    size = max(8, math.ceil(len(keys) * probes / math.log(2) / 8))
    if size > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {len(keys)} keys takes {size} bytes; the limit is {MAX_FILTER_BYTES}")
    bits = np.zeros(size, np.uint8)
    for at in _positions(keys, probes, seed, size * 8):
        np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return BloomFilter(bits, probes, seed)


def accepts(cascade: Sequence[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first filter that refuses it decides."""
    listed = np.full(len(keys), len(cascade) % 2 == 1)
    open_ = np.arange(len(keys))
    for level, bloom in enumerate(cascade):
        passed = bloom.accepts(keys[open_])
        listed[open_[~passed]] = level % 2 == 1
        open_ = open_[passed]
    return listed


def build_cascade(listed: np.ndarray, universe: DataFrame, column: str) -> list[BloomFilter]:
    """A cascade that is exact for all 64-bit keys in ``column`` of ``universe``.

    The first filter's error is chosen so that about as many keys pass it
    wrongly as are listed; only those reach the driver.
    """
    prepare_workers(universe.sparkSession)
    listed = np.unique(listed)
    if not len(listed):
        return []
    total = universe.agg(F.approx_count_distinct(column)).first()[0]
    first = bloom_filter(listed, min(0.5, len(listed) / max(1, total)), 0)

    @F.pandas_udf("boolean")
    def wrongly(keys: pd.Series) -> pd.Series:
        k = keys.to_numpy(np.int64)
        passed = first.accepts(k.view(np.uint64))
        passed[passed] = ~np.isin(k.view(np.uint64)[passed], listed)
        return pd.Series(passed)

    others = universe.where(wrongly(column)).select(column).distinct().toPandas()[column].to_numpy(np.int64).view(np.uint64)
    cascade, inside, outside = [first], listed, others
    while len(outside):
        cascade.append(bloom_filter(outside, 0.5, len(cascade)))
        inside, outside = outside, inside[cascade[-1].accepts(inside)]
    return cascade


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_rules(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule that would fit a URL, longest first: host suffixes with path beginnings."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    pairs = F.flatten(F.transform(suffixes, lambda s: F.transform(lengths, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))
    ordered = F.array_sort(F.transform(pairs, lambda k: F.struct((-F.length(k)).alias("order"), k.alias("rule"))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(ordered, lambda x: x["rule"]))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """page_id, host, path, the longest rule that fits (or null) and its verdict for each page.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule.  Repeated pages are judged alike.
    """
    prepare_workers(pages.sparkSession)
    if not rules:
        host, path = url_parts(F.col("url"))
        none = F.lit(None).cast("string")
        return pages.select("page_id", host.alias("host"), path.alias("path"), none.alias("rule"), F.lit(default).alias("verdict"))
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    asked = split.withColumn("candidates", candidate_rules(F.col("host"), F.col("path"), lengths))
    asked = asked.withColumn("keys", F.transform("candidates", lambda k: F.xxhash64(k)))

    keyed = spark.createDataFrame(list(rules), "verdict string, rule string").withColumn("key", F.xxhash64("rule")).toPandas()
    keys = keyed["key"].to_numpy(np.int64).view(np.uint64)
    cascade = build_cascade(keys, asked.select(F.explode("keys").alias("key")), "key")
    blocking = build_cascade(keys[(keyed["verdict"] == "block").to_numpy()], spark.createDataFrame(keyed[["key"]]), "key")
    shared = spark.sparkContext.broadcast((cascade, blocking))

    @F.pandas_udf("at int, blocked boolean")
    def lookup(lists: pd.Series) -> pd.DataFrame:
        rule_cascade, block_cascade = shared.value
        sizes = lists.map(len).to_numpy(np.int64)
        flat = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64).view(np.uint64)
        ends = np.cumsum(sizes)
        hits = np.append(np.flatnonzero(accepts(rule_cascade, flat)), len(flat))
        first = hits[np.searchsorted(hits, ends - sizes)]
        found = first < ends
        blocked = np.zeros(len(lists), bool)
        blocked[found] = accepts(block_cascade, flat[first[found]])
        return pd.DataFrame({"at": np.where(found, first - (ends - sizes), -1).astype(np.int32), "blocked": blocked})

    judged = asked.withColumn("found", lookup("keys"))
    rule = F.when(F.col("found.at") >= 0, F.get("candidates", F.col("found.at")))
    verdict = F.when(rule.isNull(), default).when(F.col("found.blocked"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every web page's address."""
    return judge_urls(spark.read.parquet(os.path.join(tables_dir, "pages.parquet")))
