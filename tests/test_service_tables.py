"""A service by format name, from SQL text, and as a stored copy that is kept current."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rowcall import register_http_call, register_http_format, schema as S
from rowcall.client import login_session
from rowcall.operators.stored_replies import refresh_replies
from rowcall.sources.sinks import newest_version

BASE = "http://api.test"


@pytest.fixture()
def stored_requests(spark, tmp_path):
    path = str(tmp_path / "requests")
    url = F.when(F.col("id") == 3, f"{BASE}/fail").otherwise(f"{BASE}/echo")
    rows = spark.range(25).select(F.col("id").alias(S.ID), url.alias(S.URL), F.col("id").cast("string").alias(S.DATA))
    rows.coalesce(1).write.parquet(path)
    return path


def test_a_read_sends_each_stored_request_once(spark, stored_requests):
    register_http_format(spark, hidden_params={"key": "made-up secret"})  # not a real one
    read = spark.read.format("http").option("method", "POST").option("rows_per_task", 4).load(stored_requests)
    assert read.rdd.getNumPartitions() == 7 and read.schema == S.RESPONSE_SCHEMA
    got = {int(r[S.ID]): r for r in read.collect()}
    assert sorted(got) == list(range(25))
    assert all(json.loads(r[S.BODY])["body"] == str(i) for i, r in got.items() if i != 3)
    assert got[3][S.STATUS_CODE] is None and got[3][S.ERROR].startswith("refused") and "made-up" not in got[3][S.ERROR]


def test_a_read_for_certain_ids_calls_only_for_those(spark, stored_requests, tmp_path):
    calls = tmp_path / "calls"

    def counting():
        session = login_session(f"{BASE}/login")()
        send = session.request

        def request(verb, url, **kw):
            with open(calls, "a") as log:
                log.write(kw["data"].decode() + "\n")
            return send(verb, url, **kw)

        session.request = request
        return session

    register_http_format(spark, "counted_http", session=counting)
    read = spark.read.format("counted_http").option("method", "POST").load(stored_requests)
    assert [r[S.ID] for r in read.where(F.col(S.ID).isin("7", "21", "99")).collect()] == ["7", "21"]
    assert [r[S.ID] for r in read.where(F.col(S.ID) == "5").collect()] == ["5"]
    assert calls.read_text().split() == ["7", "21", "5"]


def test_a_write_keeps_a_record_of_each_array(spark, tmp_path):
    register_http_format(spark)
    rows = spark.createDataFrame([(i, None if i == 2 else f"näme {i}", float("nan") if i == 1 else i / 2) for i in range(11)], "id INT, name STRING, x DOUBLE")
    sent = str(tmp_path / "sent")
    for _ in range(2):
        rows.coalesce(1).write.format("http").mode("append").option("batch_size", 4).option("deliveries", sent).save(f"{BASE}/bulk")
    records = spark.read.parquet(sent).collect()
    assert sorted(len(r[S.ID]) for r in records) == [3, 3, 4, 4, 4, 4]
    items = {x["id"]: x for r in records for x in json.loads(r[S.BODY])["data"]}
    assert items[1] == {"id": 1, "name": "näme 1", "x": None} and items[2] == {"id": 2, "name": None, "x": 1.0} and len(items) == 11


def test_a_refused_write_fails_unless_records_are_kept(spark):
    register_http_format(spark)
    rows = spark.range(3)
    with pytest.raises(Exception, match="of 1 requests .* failed"):
        rows.coalesce(1).write.format("http").mode("append").save(f"{BASE}/status/503")
    with pytest.raises(Exception, match="only append"):
        rows.write.format("http").mode("overwrite").save(f"{BASE}/bulk")
    with pytest.raises(Exception, match="unknown option"):
        rows.write.format("http").mode("append").option("batchsize", 3).save(f"{BASE}/bulk")


def test_sql_sends_any_query_with_the_request_columns(spark):
    register_http_call(spark, hidden_params={"key": "made-up secret"}, session=login_session(f"{BASE}/login"))  # not a real one
    spark.range(6).createOrReplaceTempView("six")
    calls = """http_call(TABLE(
        SELECT id AS __ID__, '{url}' AS __URL__, string(id) AS __DATA__, map('x-row', string(id)) AS __HEADERS__ FROM six),
        method => '{method}', headers => map('x-row', 'none', 'x-all', 'a'), params => map('p', '1'))"""
    statement = spark.sql(f"SELECT * FROM {calls.format(url=f'{BASE}/echo', method='put')}")
    assert "made-up" not in statement._jdf.queryExecution().toString()
    for r in statement.collect():
        echo = json.loads(r[S.BODY])
        assert (echo["method"], echo["body"], echo["params"]) == ("PUT", r[S.ID], {"p": "1", "key": "made-up secret"})
        assert (echo["headers"]["x-row"], echo["headers"]["x-all"]) == (r[S.ID], "a")
    private = spark.sql(f"SELECT get_json_object(__BODY__, '$.calls') AS n FROM {calls.format(url=f'{BASE}/private', method='GET')}")
    assert max(int(r.n) for r in private.collect()) > 1  # rows share a session
    with pytest.raises(Exception, match="missing required column"):
        spark.sql("SELECT * FROM http_call(TABLE(SELECT 1 AS id), 'GET')").collect()


def test_stored_replies_change_only_where_the_service_says_so(spark, tmp_path):
    store = str(tmp_path / "store")

    def requests(*keys):
        rows = [(k, f"{BASE}/fail" if k == 99 else f"{BASE}/parts/{k}") for k in keys]
        return spark.createDataFrame(rows, f"{S.ID} BIGINT, {S.URL} STRING")

    def stored():
        return {int(r[S.ID]): json.loads(r[S.BODY])["version"] for r in newest_version(spark, store)[1].collect()}

    refresh_replies(requests(10, 11, 12, 13, 13), store, headers={"x-run": "1"}).collect()
    assert stored() == {10: 1, 11: 1, 12: 1, 13: 1}
    second = refresh_replies(requests(10, 11, 12, 22, 99), store, headers={"x-run": "2"}).collect()
    assert {int(r[S.ID]): r[S.STATUS_CODE] for r in second} == {10: 200, 11: 404, 12: 304, 22: 200, 99: None}
    assert {int(r[S.ID]) for r in second if r[S.BODY] is None} == {11, 99}
    assert stored() == {10: 2, 12: 1, 13: 1, 22: 1}  # 13 wasn't asked for

    # A failed call leaves the stored reply as it was.
    broken = requests(12).withColumn(S.URL, F.lit(f"{BASE}/parts/12"))
    refresh_replies(broken, store, request_handler=lambda *a: None).collect()
    assert stored()[12] == 1
