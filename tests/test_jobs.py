"""Laws and brute-force checks for the jobs whose output SQL cannot state exactly."""

from __future__ import annotations

import functools
import json
import math
import os
import subprocess
import sys
import tempfile
import textwrap
import time
from collections import Counter, defaultdict
from urllib.parse import quote, quote_plus

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR, assert_same_rows, duckdb_rows
from rowcall import client, http_request, schema as S
from rowcall.functions import first_header
from rowcall.plans import bulk, dispatch, log_analytics
from rowcall.streaming import dispatch_stream, error_windows
from rowcall.testing import in_flight_session, service_session

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def test_batch_static_maps(spark, sf01):
    rows = bulk.batch_static_maps(spark, sf01).collect()
    batches = Counter(r["first_id"] for r in rows)
    assert set(batches.values()) == {4}
    assert len(batches) >= math.ceil(len(table(sf01, "supplier")) / 50)
    expected = {("header", "x-static"): "s1", ("param", "username"): "svc_hidden",
                ("param", "lang"): "en", ("param", "api_key"): "tk_static"}
    assert all(expected[(r["kind"], r["name"])] == r["value"] and r["url"] == "http://api.test/echo" for r in rows)


def test_batch_session_per_request(spark, sf01):
    rows = bulk.batch_session_per_request(spark, sf01).collect()
    assert {(r["status_code"], r["call_number"]) for r in rows} == {(200, 1)}
    assert all(r["n_ids"] <= 20 for r in rows)
    assert sum(r["n_ids"] for r in rows) == len(table(sf01, "supplier"))
    assert len({r["first_id"] for r in rows}) == len(rows)


def _distinct_log(tables_dir: str) -> pd.DataFrame:
    return table(tables_dir, "responses").drop_duplicates(subset=["__ID__", "attempt", "fetched_at"])


def test_latency_percentiles_are_observed_values_within_rank_error(spark, sf01):
    log = _distinct_log(sf01)
    for row in log_analytics.latency_percentiles_approx(spark, sf01).collect():
        values = sorted(log.loc[log.endpoint_id == row["endpoint_id"], "__ELAPSED_TIME__"].tolist())
        n = len(values)
        assert row["n"] == n and row["p50"] <= row["p95"] <= row["p99"]
        for q, got in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_request_estimates_within_five_percent(spark, sf01):
    log = table(sf01, "responses")
    exact = log.groupby("endpoint_id")["__ID__"].nunique().to_dict()
    for row in log_analytics.distinct_requests_approx(spark, sf01).collect():
        assert abs(row["approx_requests"] - exact[row["endpoint_id"]]) <= 0.05 * exact[row["endpoint_id"]]
        if set(log.loc[log.endpoint_id == row["endpoint_id"], "__ID__"]) == {"health-probe"}:
            assert row["approx_requests"] == 1


def _spellings(secret: str) -> set[str]:
    return {secret, quote(secret, safe=""), quote_plus(secret), quote(secret), quote(secret, safe="-._~")}


def test_secret_leak_audit_matches_brute_force(spark, odd):
    log = _distinct_log(odd)
    endpoints = table(odd, "endpoints")
    queue = table(odd, "request_queue")
    endpoint_secrets = {
        e: [v for v in dict(h or {}).values() if v and len(v) >= 8]
        for e, h in zip(endpoints.endpoint_id, endpoints.hidden_params)
    }
    row_secrets = defaultdict(set)
    for rid, hidden in zip(queue["__ID__"], queue["__HIDDEN_PARAMS__"]):
        for value in dict(hidden or {}).values():
            if value and len(value) >= 8:
                row_secrets[str(rid)].add(value)

    def found(text, secrets):
        return any(s in text for v in secrets for s in _spellings(v))

    expected = set()
    for rec in log.to_dict("records"):
        for column in ("__URL__", "__ERROR__", "__BODY__"):
            text = rec[column]
            if not isinstance(text, str):
                continue
            by_endpoint = found(text, endpoint_secrets.get(rec["endpoint_id"], []))
            by_row = found(text, row_secrets.get(rec["__ID__"], set()))
            if by_endpoint or by_row:
                source = "endpoint" if by_endpoint else "row"
                expected.add((rec["__ID__"], rec["attempt"], column, source))
    got = {(r[S.ID], r["attempt"], r["leaked_in"], r["secret_source"]) for r in log_analytics.secret_leak_audit(spark, odd).collect()}
    assert got == expected and got


def _infer(value):
    if isinstance(value, bool):
        return "BOOLEAN"
    if isinstance(value, int):
        return "BIGINT"
    if isinstance(value, float):
        return "DOUBLE"
    if isinstance(value, str):
        return "STRING"
    if isinstance(value, dict):
        return {k: _infer(v) for k, v in value.items()}
    if isinstance(value, list):
        kinds = [_infer(v) for v in value if v is not None]
        return ("ARRAY", _merge_all(kinds))
    return None


def _merge(a, b):
    if a is None:
        return b
    if b is None or a == b:
        return a
    if isinstance(a, dict) and isinstance(b, dict):
        return {k: _merge(a.get(k), b.get(k)) for k in set(a) | set(b)}
    if isinstance(a, tuple) and isinstance(b, tuple):
        return ("ARRAY", _merge(a[1], b[1]))
    if {a, b} == {"BIGINT", "DOUBLE"}:
        return "DOUBLE"
    return "STRING"


def _merge_all(kinds):
    merged = None
    for kind in kinds:
        merged = _merge(merged, kind)
    return merged


def _ddl(kind, nested=False):
    if isinstance(kind, dict):
        fields = [f"`{k}`{':' if nested else ''} {_ddl(kind[k], True)}" for k in sorted(kind)]
        return f"STRUCT<{', '.join(fields)}>" if nested else ", ".join(fields)
    if isinstance(kind, tuple):
        return f"ARRAY<{_ddl(kind[1], True)}>"
    return kind or "STRING"


def test_inferred_body_schema_matches_brute_force(spark, sf01):
    log = table(sf01, "responses")
    bodies = log.loc[log.endpoint_id.isin([1, 2]) & log["__STATUS_CODE__"].isin([200, 201]), "__BODY__"]
    kinds = []
    for body in bodies:
        try:
            value = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            kinds.append(_infer(value))
    expected = _ddl(_merge_all(kinds))
    assert log_analytics.infer_reply_schema(spark, sf01).collect()[0]["ddl"] == expected


def _sendable_ids(tables_dir: str) -> set[str]:
    _, rows = duckdb_rows(
        tables_dir,
        "SELECT DISTINCT CAST(q.__ID__ AS VARCHAR) FROM request_queue q JOIN endpoints e "
        "ON q.endpoint_id = e.endpoint_id WHERE e.enabled AND q.__URL__ IS NOT NULL",
    )
    return {r[0] for r in rows}


def test_dispatch_sends_each_sendable_id_once(spark, odd):
    out = dispatch.dispatch_request_queue(spark, odd)
    rows = out.collect()
    ids = [r[S.ID] for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == _sendable_ids(odd)
    assert out.columns == S.RESPONSE_COLUMNS + ["endpoint_id"]
    by_endpoint = defaultdict(set)
    for r in rows:
        by_endpoint[r["endpoint_id"]].add(r[S.STATUS_CODE])
        assert (r[S.STATUS_CODE] is None) != (r[S.ERROR] is None)
        assert "tk_live" not in (r[S.URL] or "") and "tk_live" not in (r[S.ERROR] or "")
    assert by_endpoint[9] == {401} and by_endpoint[15] == {None}


def test_per_endpoint_pools_send_like_dispatch(spark, odd):
    out = dispatch.dispatch_per_endpoint_pools(spark, odd)
    assert out.columns == S.RESPONSE_COLUMNS + ["endpoint_id"]
    rows = out.collect()
    ids = [r[S.ID] for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == _sendable_ids(odd)
    plain = {r[S.ID]: r for r in dispatch.dispatch_request_queue(spark, odd).collect()}
    for r in rows:
        assert r["endpoint_id"] == plain[r[S.ID]]["endpoint_id"]
        assert r[S.STATUS_CODE] == plain[r[S.ID]][S.STATUS_CODE]
        assert (r[S.ERROR] is None) == (plain[r[S.ID]][S.ERROR] is None)
        assert "tk_live" not in (r[S.URL] or "") and "tk_live" not in (r[S.ERROR] or "")


def test_per_endpoint_pools_bound_calls_in_flight(spark, sf01):
    out = dispatch.dispatch_per_endpoint_pools(spark, sf01, session=functools.partial(in_flight_session, hold_ms=3))
    peaks = {
        r["endpoint_id"]: r["peak"]
        for r in out.groupBy("endpoint_id")
        .agg(F.max(first_header(S.HEADER, "x-in-flight").cast("int")).alias("peak"))
        .collect()
    }
    pools = {e: max(p or 1, 1) for e, p in zip(table(sf01, "endpoints").endpoint_id, table(sf01, "endpoints").thread_pool_size)}
    answered = {e: n for e, n in peaks.items() if n is not None}
    assert answered and all(n <= pools[e] for e, n in answered.items())
    assert any(n > 1 for e, n in answered.items() if pools[e] > 1)


def test_forty_pool_settings_are_all_kept(spark):
    # Made-up endpoints 1 to 40, each allowing as many calls a session as its number.
    rows = spark.range(4000).select(
        F.col("id").alias(S.ID), F.lit("http://api.test/private").alias(S.URL), (F.col("id") % 40 + 1).cast("int").alias("e")
    )
    calls = rows.repartition(2, "e").sortWithinPartitions("e")
    out = http_request(
        calls, "GET", session=client.login_session("http://api.test/login"), batch_size=F.col("e"),
        thread_pool_size=F.lit(1), carry=["e"],
    )
    most = out.groupBy("e").agg(F.max(F.get_json_object(S.BODY, "$.calls").cast("int")).alias("n")).collect()
    assert {r["e"]: r["n"] for r in most} == {e: e for e in range(1, 41)}


def test_dispatch_records_what_it_leaves_out(spark, odd):
    log_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    sent = {r[S.ID] for r in dispatch.dispatch_request_queue(spark, odd, log_path=log_path).collect()}
    unsent = spark.read.parquet(dispatch.unsent_path(log_path)).collect()
    assert sent | {r[S.ID] for r in unsent} == set(table(odd, "request_queue")["__ID__"].astype(str))
    assert not sent & {r[S.ID] for r in unsent} and all(r["reasons"] for r in unsent)


def test_stopped_dispatch_keeps_finished_tasks_and_resumes(spark, sf001):
    log_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")

    def stops(session=None):
        from pyspark import TaskContext

        if TaskContext.get().partitionId() == 7:
            time.sleep(5)
            raise RuntimeError("made-up stop")
        return service_session()

    with pytest.raises(Exception, match="made-up stop"):
        dispatch.dispatch_request_queue(spark, sf001, session=stops, log_path=log_path)
    landed = {r[S.ID] for r in spark.read.parquet(log_path).collect()}
    logged = set(table(sf001, "responses")["__ID__"])
    assert landed and landed < _sendable_ids(sf001)
    resumed = {r[S.ID] for r in dispatch.resume_dispatch_after_stop(spark, sf001, log_path=log_path).collect()}
    assert resumed == _sendable_ids(sf001) - logged - landed


def test_upsert_twice_gives_the_same_table(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "current")
    first = log_analytics.upsert_response_log(spark, sf001, path=path)
    second = log_analytics.upsert_response_log(spark, sf001, path=path)
    columns = [c for c, t in first.dtypes if not t.startswith("map")]
    assert first.count() == second.count() > 0
    assert first.select(columns).exceptAll(second.select(columns)).isEmpty()


def test_resume_sends_only_unlogged_ids_and_then_nothing(spark, sf001):
    log_path = os.path.join(tempfile.mkdtemp(prefix="run-"), "log")
    first = {r[S.ID] for r in dispatch.resume_dispatch_after_stop(spark, sf001, log_path=log_path).collect()}
    logged = set(table(sf001, "responses")["__ID__"])
    assert first == _sendable_ids(sf001) - logged
    assert dispatch.resume_dispatch_after_stop(spark, sf001, log_path=log_path).count() == 0


def test_retry_rounds_follow_first_outcomes(spark, sf001):
    first = {r[S.ID]: r for r in dispatch.dispatch_request_queue(spark, sf001).collect()}
    final = {r[S.ID]: r for r in dispatch.retry_failed_requests(spark, sf001).collect()}
    assert set(final) == set(first)
    for rid, row in final.items():
        status, error = first[rid][S.STATUS_CODE], first[rid][S.ERROR]
        retryable = error is not None or status == 429 or (status is not None and 500 <= status <= 599)
        assert row["attempts"] == (3 if retryable else 1)
        assert row[S.STATUS_CODE] == status


def test_retry_rounds_write_no_secrets(spark, sf001):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    dispatch.retry_failed_requests(spark, sf001).collect()
    folders = [os.path.join(root, f) for f in set(os.listdir(root)) - before if f.startswith("retry-round-")]
    assert len(folders) == 3
    for folder in folders:
        assert not [c for c in spark.read.parquet(folder).columns if "hidden" in c.lower()]


def _outbox_expectation(tables_dir: str):
    outbox = table(tables_dir, "outbox").drop_duplicates(subset=["record_id"])
    outbox = outbox[outbox.endpoint_id.isin([13, 14])]
    breaks = outbox.payload.fillna("").str.contains("\n|\r", regex=True)
    sent = outbox[~((outbox.endpoint_id == 13) & breaks)]
    return {str(r): (p, e, a) for r, p, e, a in zip(sent.record_id, sent.payload, sent.endpoint_id, sent.account_id)}


def _check_delivery_laws(rows, sent, sizes):
    seen = Counter(i for r in rows for i in r[S.ID])
    assert set(seen) == set(sent) and set(seen.values()) == {1}
    for r in rows:
        assert {sent[i][1] for i in r[S.ID]} == {r["endpoint_id"]}
        assert len(r[S.ID]) <= sizes[r["endpoint_id"]]
        payloads = ["null" if sent[i][0] is None else sent[i][0] for i in r[S.ID]]
        joined = "\n".join(payloads) if r["endpoint_id"] == 13 else "[" + ",".join(payloads) + "]"
        assert r[S.DATA] == joined and r[S.STATUS_CODE] == 200


def test_stream_dispatch_equals_batch_dispatch_and_survives_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    # The queue split into three files, then a fourth repeating some ids.
    queue = spark.read.parquet(os.path.join(sf001, "request_queue.parquet"))
    source = os.path.join(base, "queue")
    for i in range(3):
        queue.where(F.col("__ID__") % 3 == i).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    queue.where(F.col("__ID__") < 30).coalesce(1).write.parquet(os.path.join(source, "f3"))
    stream = spark.readStream.schema(queue.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(source)
    endpoints = spark.read.parquet(os.path.join(sf001, "endpoints.parquet"))
    log_path, checkpoint = os.path.join(base, "log"), os.path.join(base, "checkpoint")
    dispatch_stream.start_dispatch_stream(stream, endpoints, log_path, checkpoint).awaitTermination()
    streamed = spark.read.parquet(log_path)
    columns = [S.ID, S.STATUS_CODE, S.ERROR, S.URL, S.DATA, "endpoint_id"]
    batch = dispatch.dispatch_request_queue(spark, sf001).select(columns)
    assert streamed.count() == batch.count()
    assert streamed.select(columns).exceptAll(batch).count() == 0
    dispatch_stream.start_dispatch_stream(stream, endpoints, log_path, checkpoint).awaitTermination()
    assert spark.read.parquet(log_path).count() == batch.count()


def test_streams_with_own_checkpoints_share_a_log(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    queue = spark.read.parquet(os.path.join(sf001, "request_queue.parquet"))
    endpoints = spark.read.parquet(os.path.join(sf001, "endpoints.parquet"))
    log_path = os.path.join(base, "log")
    for part in range(2):
        source = os.path.join(base, f"queue{part}")
        queue.where(F.col("__ID__") % 2 == part).coalesce(1).write.parquet(source)
        stream = spark.readStream.schema(queue.schema).parquet(source)
        dispatch_stream.start_dispatch_stream(stream, endpoints, log_path, os.path.join(base, f"c{part}")).awaitTermination()
    sent = Counter(r[0] for r in spark.read.parquet(log_path).select(S.ID).collect())
    assert sent.keys() == _sendable_ids(sf001) and set(sent.values()) == {1}


def test_error_windows_count_a_row_landing_64_minutes_late(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-")
    schema = spark.read.parquet(os.path.join(sf001, "responses.parquet")).schema
    source = os.path.join(base, "responses")
    # Made up: (id, minute fetched, minute landed) in three micro-batches.
    for i, (name, fetched, landed) in enumerate([("a", 0, 0), ("b", 64, 64), ("c", 0, 64)]):
        row = spark.range(1).select(
            *[
                F.lit({S.ID: name, "endpoint_id": 1, "attempt": 1, S.STATUS_CODE: 200}.get(f.name)).cast(f.dataType).alias(f.name)
                if f.name not in ("fetched_at", "landed_at")
                else F.expr(f"TIMESTAMP '2026-10-01 00:00:00' + INTERVAL {fetched if f.name == 'fetched_at' else landed} MINUTES").alias(f.name)
                for f in schema.fields
            ]
        )
        row.coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    out_path = os.path.join(base, "windows")
    error_windows.start_error_windows(stream, out_path, os.path.join(base, "checkpoint")).awaitTermination()
    assert [r.calls for r in error_windows.final_windows(spark, out_path).orderBy("window_start").collect()] == [2, 1]


def test_error_windows_over_many_micro_batches(spark, sf01):
    base = tempfile.mkdtemp(prefix="run-")
    responses = spark.read.parquet(os.path.join(sf01, "responses.parquet"))
    ordered = responses.orderBy("landed_at").collect()
    source = os.path.join(base, "responses")
    step = len(ordered) // 5 + 1
    for i in range(5):
        chunk = ordered[i * step : (i + 1) * step]
        spark.createDataFrame(chunk, responses.schema).coalesce(1).write.parquet(os.path.join(source, f"f{i}"))
    stream = spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(source)
    out_path = os.path.join(base, "windows")
    error_windows.start_error_windows(stream, out_path, os.path.join(base, "checkpoint")).awaitTermination()
    columns, rows = duckdb_rows(sf01, error_windows.ERROR_WINDOWS_SQL)
    assert_same_rows(error_windows.final_windows(spark, out_path), columns, rows)


def test_data_dir_is_set():
    assert os.path.isdir(DATA_DIR)
