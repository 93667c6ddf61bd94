"""Calls that wait: shared rate limits, earliest starts, pauses between attempts, and writes sent once."""

from __future__ import annotations

import json
import os
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowcall import http_batch, http_request, schema as S
from rowcall.operators import per_row
from rowcall.operators.pacing import RateLimit, rate_limited

BASE = "http://api.test"


@given(st.integers(1, 700), st.integers(1, 900), st.integers(1_700_000_000, 2_000_000_000))
def test_shares_add_up_to_the_limit_in_every_second(per_second, shares, second):
    limit = RateLimit(per_second, "key", shares)
    allowed = [limit.allowed(second, share) for share in range(shares)]
    assert sum(allowed) == per_second and max(allowed) - min(allowed) <= 1


@pytest.mark.parametrize("threads", [1, 3])
def test_no_key_exceeds_its_limit_over_all_tasks(spark, threads):
    rows = spark.range(150).select(
        F.col("id").alias(S.ID), F.lit(f"{BASE}/echo").alias(S.URL), F.when(F.col("id") < 6, "few").otherwise("many").alias("key")
    )
    laid, limit = rate_limited(rows.union(rows), S.ID, "key", 40, 3, distinct=True)
    got = http_request(laid, "GET", rate_limit=limit, timed=True, thread_pool_size=threads, carry=["key"]).collect()
    assert sorted(int(r[S.ID]) for r in got) == list(range(150))
    starts = Counter((r.key, r[S.STARTED_AT].replace(microsecond=0)) for r in got)
    assert max(starts.values()) <= 40 and len(starts) >= 4
    # Those of the key with few requests don't wait for the others.
    assert max(r[S.STARTED_AT] for r in got if r.key == "few") < sorted(r[S.STARTED_AT] for r in got)[90]


def test_more_tasks_than_shares_are_refused(spark):
    rows = spark.range(20, numPartitions=4).select(F.col("id").alias(S.ID), F.lit(f"{BASE}/echo").alias(S.URL))
    with pytest.raises(Exception, match="dealt over 2 tasks"):
        http_request(rows, "GET", rate_limit=RateLimit(5, S.ID, 2)).collect()


def test_calls_wait_for_their_earliest_start(spark):
    rows = spark.range(4).select(
        F.col("id").alias(S.ID), F.lit(f"{BASE}/echo").alias(S.URL), F.when(F.col("id") > 0, F.timestamp_seconds(F.unix_timestamp() + F.col("id"))).alias("at")
    )
    got = http_request(rows, "GET", not_before=F.col("at"), timed=True, carry=["at"]).collect()
    assert len(got) == 4 and all(r.at is None or r[S.STARTED_AT] >= r.at for r in got)


def test_a_start_that_has_passed_costs_no_pause(monkeypatch):
    slept = []
    monkeypatch.setattr(per_row.time, "sleep", slept.append)
    settings = per_row._Settings(gate=None, timed=False)
    settings._await_start({per_row._NOT_BEFORE: 1})
    assert not slept
    settings._await_start({per_row._NOT_BEFORE: int((time.time() + 50) * 1e6)})
    assert len(slept) == 1 and 40 < slept[0] <= 50


@pytest.mark.parametrize("limit", [40, 100])
def test_batches_stay_under_a_size(spark, limit):
    texts = ['"é"', "1", None, '"' + "x" * 60 + '"', '"' + "中" * 40 + '"', "[]", "true"] * 5
    rows = spark.createDataFrame(list(enumerate(texts)), f"{S.ID} long, {S.DATA} string").coalesce(1)
    from rowcall import json_array_payload

    got = http_batch(rows, f"{BASE}/bulk", "POST", batch_delimiter=json_array_payload, max_payload_bytes=limit).collect()
    assert [int(i) for r in got for i in r[S.ID]] == list(range(len(texts)))
    for r, after in zip(got, [*got[1:], None], strict=True):
        size = len(r[S.DATA].encode())
        assert (size <= limit) == (r[S.STATUS_CODE] == 200)
        if size > limit:
            assert len(r[S.ID]) == 1 and "nothing sent" in r[S.ERROR]
        elif after is not None:
            following = texts[int(after[S.ID][0])]
            assert size + 1 + len((following or "null").encode()) > limit  # one more wouldn't have fitted
