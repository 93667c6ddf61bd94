"""The batch operator: boundaries, payloads, verbs, outcomes and sessions."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from rowcall import client, csv_payload, http_batch, json_array_payload, schema as S
from rowcall.plans import bulk

BASE = "http://api.test"


def rows_df(spark, n, partitions=1, body=lambda i: f"row-{i}"):
    data = [(i, body(i)) for i in range(n)]
    return spark.createDataFrame(data, "__ID__ BIGINT, __DATA__ STRING").repartition(partitions).sortWithinPartitions("__ID__")


@pytest.mark.parametrize("n,sizes", [(0, []), (1, [1]), (3, [3]), (4, [3, 1])])
def test_batch_boundaries_in_one_partition(spark, n, sizes):
    out = http_batch(rows_df(spark, n), f"{BASE}/echo", "POST", batch_size=3).collect()
    assert sorted((len(r[S.ID]) for r in out), reverse=True) == sizes
    ids = sorted(int(i) for r in out for i in r[S.ID])
    assert ids == list(range(n))


def test_batches_span_arrow_chunks_in_a_large_partition(spark):
    df = spark.range(25000).select(F.col("id").alias("__ID__"), F.col("id").cast("string").alias("__DATA__"))
    out = http_batch(df.coalesce(1), f"{BASE}/echo", "POST", batch_size=3000).select(F.size(S.ID).alias("n")).collect()
    assert sorted(r["n"] for r in out) == [1000] + [3000] * 8


def test_newline_payload_is_echoed_and_sent(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "__ID__ BIGINT, __DATA__ STRING").coalesce(1)
    row = http_batch(df.sortWithinPartitions("__ID__"), f"{BASE}/echo", "PUT", batch_size=10).collect()[0]
    assert row[S.DATA] == "a\nnull\nc"
    assert json.loads(row[S.BODY])["body"] == "a\nnull\nc"
    assert row[S.ID] == ["1", "2", "3"] and row[S.URL] == f"{BASE}/echo"


@pytest.mark.parametrize("verb", ["GET", "HEAD", "OPTIONS"])
def test_read_verbs_record_but_do_not_send_the_payload(spark, verb):
    row = http_batch(rows_df(spark, 2), f"{BASE}/echo", verb, batch_size=5).collect()[0]
    assert row[S.DATA] == "row-0\nrow-1"
    assert row[S.HEADER]["x-received-length"] == ["0"]


def test_json_array_batches_round_trip(spark):
    df = rows_df(spark, 7, body=lambda i: json.dumps({"k": i}))
    out = http_batch(df, f"{BASE}/bulk", "POST", batch_size=3, batch_delimiter=json_array_payload).collect()
    for row in out:
        items = json.loads(row[S.BODY])["data"]
        assert [str(item["k"]) for item in items] == row[S.ID]


def test_csv_payload_quotes_and_nulls(spark):
    # Made-up product rows with a comma, a quote and a line break in names.
    df = spark.createDataFrame(
        [(1, 'a,b', 5), (2, 'say "hi"', None), (3, "two\nlines", 7), (4, None, 1)],
        "__ID__ BIGINT, name STRING, size INT",
    ).coalesce(1).sortWithinPartitions("__ID__")
    row = http_batch(
        df, f"{BASE}/echo", "PUT", batch_size=10, batch_delimiter=csv_payload(["__ID__", "name", "size"])
    ).collect()[0]
    assert row[S.DATA] == '__ID__,name,size\n1,"a,b",5\n2,"say ""hi""",\n3,"two\nlines",7\n4,,1'


def test_failures_keep_every_id_and_the_payload(spark):
    out = http_batch(rows_df(spark, 5), f"{BASE}/fail", "POST", batch_size=2, hidden_params={"k": "made-up-key"}).collect()
    assert sorted(int(i) for r in out for i in r[S.ID]) == list(range(5))
    assert all(r[S.STATUS_CODE] is None and r[S.HEADER] == {} and r[S.DATA] for r in out)
    assert all("made-up-key" not in r[S.ERROR] and "***" in r[S.ERROR] for r in out)


def test_static_maps_and_hidden_params(spark):
    row = http_batch(
        rows_df(spark, 1), f"{BASE}/echo", "POST", headers={"x-s": "1"}, params={"u": "v", "p": "q"},
        hidden_params={"u": "hidden"},
    ).collect()[0]
    received = json.loads(row[S.BODY])
    assert received["params"] == {"u": "hidden", "p": "q"} and received["headers"]["x-s"] == "1"
    assert row[S.URL] == f"{BASE}/echo"


def test_every_batch_gets_a_fresh_session(spark):
    out = http_batch(
        rows_df(spark, 9), f"{BASE}/private", "GET", batch_size=2, session=client.login_session(f"{BASE}/login")
    ).collect()
    assert {json.loads(r[S.BODY])["calls"] for r in out} == {1}


def test_batch_key_cuts_batches_and_is_returned(spark):
    df = spark.createDataFrame(
        [(i, str(i), i // 4) for i in range(10)], "__ID__ BIGINT, __DATA__ STRING, grp INT"
    ).coalesce(1).sortWithinPartitions("grp", "__ID__")
    out = http_batch(df, f"{BASE}/echo", "POST", batch_size=3, batch_key="grp").collect()
    assert sorted((r["grp"], r[S.ID]) for r in out) == [
        (0, ["0", "1", "2"]), (0, ["3"]), (1, ["4", "5", "6"]), (1, ["7"]), (2, ["8", "9"])
    ]


def test_custom_batch_handler_gets_the_payload(spark):
    def upper(payload, session, url, headers, params, method, connect_ms, read_ms):
        return client.send(session, "POST", url, headers, params, payload.upper(), connect_ms, read_ms)

    row = http_batch(rows_df(spark, 2), f"{BASE}/echo", "POST", request_handler=upper).collect()[0]
    assert json.loads(row[S.BODY])["body"] == "ROW-0\nROW-1" and row[S.DATA] == "row-0\nrow-1"


def test_driver_side_checks(spark):
    with pytest.raises(ValueError):
        http_batch(rows_df(spark, 1), f"{BASE}/echo", "POST", batch_size=0)
    no_data = spark.createDataFrame([(1,)], "__ID__ BIGINT")
    with pytest.raises(ValueError, match="__DATA__"):
        http_batch(no_data, f"{BASE}/echo", "POST")
    with pytest.raises(TypeError):
        http_batch(spark.createDataFrame([(1, 2)], "__ID__ BIGINT, __DATA__ INT"), f"{BASE}/echo", "POST")


@settings(max_examples=8, deadline=None)
@given(n=st.integers(0, 60), size=st.integers(1, 17), partitions=st.integers(1, 4))
def test_batches_partition_the_input(spark, n, size, partitions):
    out = http_batch(rows_df(spark, n, partitions), f"{BASE}/echo", "POST", batch_size=size).collect()
    ids = [int(i) for r in out for i in r[S.ID]]
    assert sorted(ids) == list(range(n))
    assert all(1 <= len(r[S.ID]) <= size for r in out)
    assert all(r[S.DATA] == "\n".join(f"row-{i}" for i in r[S.ID]) for r in out)


def test_texts_of_several_lines_are_found_in_their_payload(spark, tmp_path):
    # Made-up names: with line breaks, equal to a part of another, empty and missing.
    names = ["a", "a\nb", "b\n", "\n", "", None, "null", "ab"]
    rows = spark.createDataFrame(list(enumerate(names)), "s_suppkey long, s_name string")
    rows.write.parquet(str(tmp_path / "supplier.parquet"))
    got = bulk.batch_timeout_rows(spark, str(tmp_path), batch_size=3).collect()
    assert len(got) == 2 * len(names) and all(r.in_payload for r in got)
    assert {(r.status_code, r.timed_out) for r in got} == {(200, False), (None, True)}
