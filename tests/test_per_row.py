"""The per-row operator: verbs, maps, secrets, failures, sessions and concurrency."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
import requests
from pyspark.sql import functions as F

from rowcall import client, http_request, schema as S
from rowcall.operators._rows import iter_rows
from rowcall.testing import service_session

BASE = "http://api.test"
REQUEST_DDL = (
    "__ID__ BIGINT, __URL__ STRING, __DATA__ STRING, __HEADERS__ MAP<STRING,STRING>, "
    "__PARAMS__ MAP<STRING,STRING>, __HIDDEN_PARAMS__ MAP<STRING,STRING>"
)


def requests_df(spark, rows, ddl=REQUEST_DDL, partitions=1):
    return spark.createDataFrame(rows, ddl).repartition(partitions)


def echo(row) -> dict:
    return json.loads(row[S.BODY])


def by_id(rows) -> dict:
    return {r[S.ID]: r for r in rows}


def test_post_sends_body_and_echoes_it(spark):
    # Made-up people bodies, one with non-ASCII text, one with a NULL body.
    rows = [
        (1, f"{BASE}/echo", '{"name":"Ан #1"}', None, None, None),
        (2, f"{BASE}/echo", None, None, None, None),
    ]
    out = by_id(http_request(requests_df(spark, rows), "post").collect())
    assert echo(out["1"])["body"] == '{"name":"Ан #1"}'
    assert out["1"][S.DATA] == '{"name":"Ан #1"}'
    assert echo(out["2"])["body"] is None
    assert out["2"][S.DATA] is None
    assert out["1"][S.STATUS_CODE] == 200 and out["1"][S.STATUS_MSG] == "OK"
    assert out["1"][S.HEADER]["x-tag"] == ["a", "b"]


@pytest.mark.parametrize("verb", ["GET", "HEAD", "OPTIONS"])
def test_read_verbs_send_no_body_and_echo_empty_data(spark, verb):
    rows = [(1, f"{BASE}/echo", "ignored", None, None, None)]
    row = http_request(requests_df(spark, rows), verb).collect()[0]
    assert row[S.DATA] == ""
    assert row[S.HEADER]["x-received-length"] == ["0"]
    if verb == "HEAD":
        assert row[S.BODY] == ""


@pytest.mark.parametrize("verb", ["put", "Delete"])
def test_write_verbs_are_case_insensitive_and_send_the_body(spark, verb):
    rows = [(1, f"{BASE}/echo", "payload", None, None, None)]
    row = http_request(requests_df(spark, rows), verb).collect()[0]
    assert echo(row)["method"] == verb.upper()
    assert echo(row)["body"] == "payload"


def test_invalid_verb_gives_error_rows_and_sends_nothing(spark):
    rows = [(i, f"{BASE}/echo", "x", None, None, None) for i in range(3)]
    out = http_request(requests_df(spark, rows), "patch").collect()
    assert {r[S.ERROR] for r in out} == {"Invalid Method: PATCH"}
    assert all(r[S.STATUS_CODE] is None and r[S.HEADER] == {} and r[S.DATA] == "" for r in out)


def test_maps_merge_with_row_winning_and_hidden_params_on_top(spark):
    rows = [
        (
            1,
            f"{BASE}/echo",
            None,
            {"accept": "text/csv", "x-row": "r"},
            {"lang": "pt", "page": "2"},
            {"api_key": "row-secret"},
        ),
        (2, f"{BASE}/echo", None, None, None, None),
    ]
    out = by_id(
        http_request(
            requests_df(spark, rows),
            "GET",
            headers={"accept": "application/json", "x-static": "s"},
            params={"lang": "en", "username": "visible"},
            hidden_params={"username": "hidden", "api_key": "static-secret"},
        ).collect()
    )
    first, second = echo(out["1"]), echo(out["2"])
    assert first["headers"]["accept"] == "text/csv" and first["headers"]["x-static"] == "s"
    assert first["params"] == {"lang": "pt", "page": "2", "username": "hidden", "api_key": "row-secret"}
    assert second["params"] == {"lang": "en", "username": "hidden", "api_key": "static-secret"}
    assert out["1"][S.URL] == f"{BASE}/echo"


def test_secrets_are_masked_in_errors_and_absent_from_the_plan(spark):
    # A made-up secret with a space and a slash, sent to a failing route.
    secret = "tk made/up"
    rows = [(1, f"{BASE}/fail", None, None, None, {"api_key": secret})]
    df = http_request(requests_df(spark, rows), "GET", hidden_params={"token": "static-made-up-token"})
    row = df.collect()[0]
    assert row[S.ERROR].startswith("refused: ")
    for spelled in (secret, "tk%20made%2Fup", "tk+made%2Fup", "static-made-up-token"):
        assert spelled not in row[S.ERROR]
    assert "***" in row[S.ERROR]
    plan = df._jdf.queryExecution().toString()
    assert "static-made-up-token" not in plan


def test_exception_text_and_failure_rows(spark):
    def failing(row, session, url, headers, params, method, connect_ms, read_ms):
        if row["__ID__"] == 1:
            raise RuntimeError()
        raise requests.exceptions.ConnectTimeout("connect timed out")

    rows = [(1, f"{BASE}/echo", None, None, None, None), (2, f"{BASE}/echo", None, None, None, None)]
    out = by_id(http_request(requests_df(spark, rows), "GET", request_handler=failing).collect())
    assert out["1"][S.ERROR] == "RuntimeError"
    assert out["2"][S.ERROR] == "connect timed out"
    assert all(r[S.STATUS_CODE] is None and r[S.BODY] is None and r[S.ELAPSED_TIME] >= 0 for r in out.values())


def test_error_status_is_an_ordinary_row(spark):
    rows = [(1, f"{BASE}/status/503", None, None, None, None), (2, f"{BASE}/status/404", None, None, None, None)]
    out = by_id(http_request(requests_df(spark, rows), "GET").collect())
    assert out["1"][S.STATUS_CODE] == 503 and out["1"][S.ERROR] is None and out["1"][S.BODY] == '{"code":503}'
    assert out["2"][S.STATUS_MSG] == "Not Found"


def test_null_id_or_url_is_an_error_row_and_nothing_is_sent(spark):
    rows = [(None, f"{BASE}/echo", "x", None, None, None), (2, None, "x", None, None, None)]
    out = http_request(requests_df(spark, rows), "POST").collect()
    assert sorted(r[S.ERROR] for r in out) == ["missing __ID__: nothing sent", "missing __URL__: nothing sent"]
    assert all(r[S.STATUS_CODE] is None for r in out)


def test_driver_side_checks_fail_before_any_call(spark):
    no_url = spark.createDataFrame([(1, "x")], "__ID__ BIGINT, __DATA__ STRING")
    with pytest.raises(ValueError, match="__URL__"):
        http_request(no_url, "GET")
    no_body = spark.createDataFrame([(1, "u")], "__ID__ BIGINT, __URL__ STRING")
    with pytest.raises(ValueError, match="__DATA__"):
        http_request(no_body, "POST")
    http_request(no_body, "DELETE")
    int_body = spark.createDataFrame([(1, "u", 5)], "__ID__ BIGINT, __URL__ STRING, __DATA__ INT")
    with pytest.raises(TypeError):
        http_request(int_body, "POST")
    good = spark.createDataFrame([(1, "u", "x")], "__ID__ BIGINT, __URL__ STRING, __DATA__ STRING")
    for option in ({"thread_pool_size": 0}, {"batch_size": -1}, {"read_timeout_ms": 0}):
        with pytest.raises(ValueError):
            http_request(good, "GET", **option)
    with pytest.raises(ValueError, match="clash"):
        http_request(good, "GET", carry=[S.DATA])


def test_failed_session_factory_fails_the_job(spark):
    def broken_login():
        raise PermissionError("made-up login refused")

    rows = [(1, f"{BASE}/echo", None, None, None, None)]
    with pytest.raises(Exception, match="made-up login refused"):
        http_request(requests_df(spark, rows), "GET", session=broken_login).collect()


def test_sessions_are_shared_by_chunks_of_batch_size_calls(spark):
    rows = [(i, f"{BASE}/private", None, None, None, None) for i in range(10)]
    df = requests_df(spark, rows).sortWithinPartitions("__ID__")
    out = http_request(df, "GET", session=client.login_session(f"{BASE}/login"), batch_size=4).collect()
    calls = [json.loads(r[S.BODY])["calls"] for r in sorted(out, key=lambda r: int(r[S.ID]))]
    assert calls == [1, 2, 3, 4, 1, 2, 3, 4, 1, 2]


def test_thread_pool_keeps_order_bounds_calls_in_flight_and_matches_serial(spark):
    def concurrency_probe():
        import threading
        import time as clock

        state = {"now": 0, "max": 0}

        def handler(row, session, url, headers, params, method, connect_ms, read_ms):
            lock = state.setdefault("lock", threading.Lock())
            with lock:
                state["now"] += 1
                state["max"] = max(state["max"], state["now"])
            clock.sleep(0.01)
            with lock:
                state["now"] -= 1
            reply = requests.Response()
            reply.status_code = 200
            reply._content = json.dumps({"id": row["__ID__"], "max": state["max"]}).encode()
            reply.headers["content-type"] = "application/json"
            return reply

        return handler

    rows = [(i, f"{BASE}/echo", None, None, None, None) for i in range(40)]
    df = requests_df(spark, rows, partitions=1).sortWithinPartitions("__ID__")
    threaded = http_request(df, "GET", request_handler=concurrency_probe(), thread_pool_size=8).collect()
    ids = [json.loads(r[S.BODY])["id"] for r in threaded]
    assert ids == sorted(ids)
    assert 1 < max(json.loads(r[S.BODY])["max"] for r in threaded) <= 8
    serial = http_request(df, "GET", thread_pool_size=1).select(S.ID, S.STATUS_CODE, S.BODY).collect()
    pooled = http_request(df, "GET", thread_pool_size=8).select(S.ID, S.STATUS_CODE, S.BODY).collect()
    assert [(r[0], r[1]) for r in serial] == [(r[0], r[1]) for r in pooled]


def test_custom_handler_sees_whole_row_and_built_responses_keep_headers(spark):
    def handler(row, session, url, headers, params, method, connect_ms, read_ms):
        reply = requests.Response()
        reply.status_code = 201
        reply.reason = None
        reply._content = row["extra"].encode()
        reply.headers["X-Thing"] = "v"
        return reply

    df = spark.createDataFrame([(1, "u", "hello")], "__ID__ BIGINT, __URL__ STRING, extra STRING")
    row = http_request(df, "ANY", request_handler=handler).collect()[0]
    assert row[S.BODY] == "hello" and row[S.STATUS_CODE] == 201 and row[S.STATUS_MSG] is None
    assert row[S.HEADER] == {"x-thing": ["v"]}


def test_per_row_method_and_timeouts_from_columns(spark):
    df = spark.createDataFrame(
        [(1, f"{BASE}/slow/500", "GET", 1000), (2, f"{BASE}/slow/500", "GET", 100), (3, f"{BASE}/echo", "put", 1000)],
        "__ID__ BIGINT, __URL__ STRING, verb STRING, read_ms INT",
    ).withColumn(S.DATA, F.lit("b"))
    out = by_id(http_request(df, F.col("verb"), read_timeout_ms=F.col("read_ms")).collect())
    assert out["1"][S.STATUS_CODE] == 200
    assert out["2"][S.STATUS_CODE] is None and "timed out" in out["2"][S.ERROR]
    assert echo(out["3"])["method"] == "PUT" and out["3"][S.DATA] == "b"


def test_carried_columns_ride_along(spark):
    df = spark.createDataFrame(
        [(1, f"{BASE}/echo", "k1", 3.5), (2, f"{BASE}/echo", None, None)],
        "__ID__ BIGINT, __URL__ STRING, key STRING, amount DOUBLE",
    )
    out = http_request(df, "GET", carry=["key", "amount"])
    assert out.columns == S.RESPONSE_COLUMNS + ["key", "amount"]
    assert sorted((r["key"] or "", r["amount"] or 0) for r in out.collect()) == [("", 0), ("k1", 3.5)]


def test_header_values_are_normalized_before_sending(spark):
    # Made-up header values with padding, a line break and non-Latin text.
    rows = [(1, f"{BASE}/echo", None, {"x-a": "  padded\n", "x-b": "Ренрен", "x-c": None}, None, None)]
    row = http_request(requests_df(spark, rows), "GET").collect()[0]
    headers = echo(row)["headers"]
    assert headers["x-a"] == "padded" and headers["x-b"] == "Ренрен" and "x-c" not in headers


def test_empty_input_and_empty_partitions(spark):
    empty = spark.createDataFrame([], REQUEST_DDL)
    assert http_request(empty, "GET").collect() == []
    rows = [(1, f"{BASE}/echo", None, None, None, None)]
    sparse = requests_df(spark, rows, partitions=6)
    assert len(http_request(sparse, "GET", thread_pool_size=3).collect()) == 1


def test_service_session_answers_any_host(spark):
    rows = [(1, "https://anything.invalid.example.com/echo", None, None, None, None)]
    row = http_request(requests_df(spark, rows), "GET", session=service_session).collect()[0]
    assert row[S.STATUS_CODE] == 200


def test_written_results_are_not_sent_again(spark):
    from rowcall import build_requests
    from rowcall.sources.sinks import materialize

    sent = spark.sparkContext.accumulator(0)

    def counted(row, session, url, headers, params, method, connect_ms, read_ms):
        sent.add(1)
        return client.send(session, method, url, headers, params, row.get("__DATA__"), connect_ms, read_ms)

    source = spark.range(50).withColumn("name", F.concat(F.lit("n"), F.col("id").cast("string")))
    requests_table = build_requests(source, id="id", url=F.lit(f"{BASE}/echo"), data="name", keep=["name"])
    written = materialize(http_request(requests_table, "POST", request_handler=counted, carry=["name"]), "sent-once")
    assert written.count() == 50 and written.orderBy("name").count() == 50
    assert written.join(source, written["name"] == source["name"]).count() == 50
    assert sent.value == 50


def test_missing_timeouts_are_the_default(spark):
    rows = spark.createDataFrame([(1, f"{BASE}/slow/900", None), (2, f"{BASE}/slow/1100", None), (3, f"{BASE}/slow/1100", 2000)], f"{S.ID} long, {S.URL} string, ms int")
    got = http_request(rows, "GET", connect_timeout_ms=F.col("ms"), read_timeout_ms=F.col("ms")).collect()
    assert {r[S.ID]: r[S.STATUS_CODE] for r in got} == {"1": 200, "2": None, "3": 200}
    assert "timed out after 1 s" in next(r[S.ERROR] for r in got if r[S.ID] == "2")


def test_maps_of_cut_batches_stay_with_their_rows():
    maps = [[("a", "1"), ("b", None)], None, [], [("c", "3")], [("d", "4"), ("e", "5")]]
    batch = pa.RecordBatch.from_arrays([pa.array(maps, pa.map_(pa.string(), pa.string()))], ["m"])
    for start, length in ((0, 5), (1, 4), (1, 1), (2, 2), (3, 2)):
        got = [row["m"] for row in iter_rows([batch.slice(start, length)])]
        assert got == [None if m is None else dict(m) for m in maps[start : start + length]]
