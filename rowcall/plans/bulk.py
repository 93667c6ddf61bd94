"""Batched call jobs: bulk uploads, batch boundaries, batch outcomes.

Jobs that need reproducible batch membership number their rows across the
cluster (``ranked_batches``) instead of funnelling the table through one
task; batches then cut exactly at rank multiples of the batch size while
every task sends its own share.  Jobs whose batch membership is free keep the
input partitioning and add no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions import first_header, json_object
from rowcall.operators.batch import csv_payload, http_batch, json_array_payload
from rowcall.operators.responses import join_back, parse_json, unbatch
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import parse_echo, ranked_batches, spread
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import read_table

# Made-up settings of the test service for the static-maps job.
STATIC_HEADERS = {"x-static": "s1"}
STATIC_PARAMS = {"username": "svc_visible", "lang": "en"}
STATIC_HIDDEN = {"username": "svc_hidden", "api_key": "tk_static"}


def _first_id() -> F.Column:
    return F.col(S.ID).getItem(0).alias("first_id")


def _n_ids() -> F.Column:
    return F.size(S.ID).alias("n_ids")


def batch_newline_payload(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 1000,
) -> DataFrame:
    """POST orders in batches of ``batch_size`` by key order, bodies joined by newlines.

    Batch b holds the orders ranked (b * size, (b + 1) * size] by o_orderkey.
    Output: batch_no, first_id, n_ids, payload, body_received, status_code.
    """
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderstatus")
    requests = orders.select(
        F.col("o_orderkey").alias(S.ID), json_object("o_orderkey", "o_orderstatus").alias(S.DATA), "o_orderkey"
    )
    laid_out = ranked_batches(requests, ["o_orderkey"], batch_size)
    batches = parse_echo(
        http_batch(laid_out, f"{base_url}/echo", "POST", session=session, batch_size=batch_size, batch_key="batch_no")
    )
    out = batches.select(
        "batch_no",
        _first_id(),
        _n_ids(),
        F.col(S.DATA).alias("payload"),
        F.col("echo.body").alias("body_received"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "batch-newline-payload")


def batch_json_array_unbatch(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 500,
) -> DataFrame:
    """POST events as JSON arrays and unbatch the echoed arrays: one row per event."""
    events = read_table(spark, tables_dir, "events").select("event_id", "event_type")
    requests = events.select(F.col("event_id").alias(S.ID), json_object("event_id", "event_type").alias(S.DATA))
    batches = http_batch(
        spread(requests), f"{base_url}/bulk", "POST", session=session, batch_size=batch_size,
        batch_delimiter=json_array_payload,
    )
    parsed = parse_json(batches, "data ARRAY<STRUCT<event_id: BIGINT, event_type: STRING>>")
    rows = unbatch(parsed, "data", id_name="id", item_name="item")
    out = rows.select("id", F.col("item.event_type").alias("event_type"), F.col(S.STATUS_CODE).alias("status_code"))
    return materialize(out, "batch-json-array-unbatch")


def batch_csv_payload(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 100,
) -> DataFrame:
    """PUT parts as CSV uploads: a header line, then one line per part, by key order."""
    parts = read_table(spark, tables_dir, "part").select("p_partkey", "p_name", "p_size")
    requests = parts.select(F.col("p_partkey").alias(S.ID), "p_partkey", "p_name", "p_size")
    laid_out = ranked_batches(requests, ["p_partkey"], batch_size)
    batches = parse_echo(
        http_batch(
            laid_out, f"{base_url}/echo", "PUT", session=session, batch_size=batch_size,
            batch_delimiter=csv_payload(["p_partkey", "p_name", "p_size"]), batch_key="batch_no",
        )
    )
    out = batches.select(
        "batch_no",
        _n_ids(),
        F.col(S.DATA).alias("payload"),
        F.col("echo.body").alias("body_received"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "batch-csv-payload")


def _nation_batches(spark: SparkSession, tables_dir: str, batch_size: int) -> DataFrame:
    nations = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    requests = nations.select(F.col("n_nationkey").alias(S.ID), F.col("n_name").alias(S.DATA), "n_nationkey")
    return materialize(ranked_batches(requests, ["n_nationkey"], batch_size), "nation-batches")


def _per_method(laid_out: DataFrame, methods, session, url: str, batch_size: int) -> DataFrame:
    runs = [
        parse_echo(
            http_batch(laid_out, url, method, session=session, batch_size=batch_size, batch_key="batch_no")
        ).withColumn("method", F.lit(method))
        for method in methods
    ]
    return reduce(DataFrame.unionByName, runs)


def batch_write_methods(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 10,
) -> DataFrame:
    """Deliver nation names in batches with POST, PUT and DELETE; each sends its payload."""
    laid_out = _nation_batches(spark, tables_dir, batch_size)
    batches = _per_method(laid_out, ("POST", "PUT", "DELETE"), session, f"{base_url}/echo", batch_size)
    out = batches.select(
        "method",
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col("echo.method").alias("method_received"),
        F.col("echo.body").alias("body_received"),
        F.col(S.DATA).alias("data"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "batch-write-methods")


def batch_read_methods(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 10,
) -> DataFrame:
    """One GET, HEAD or OPTIONS per batch: the payload is recorded but not sent."""
    laid_out = _nation_batches(spark, tables_dir, batch_size)
    batches = _per_method(laid_out, ("GET", "HEAD", "OPTIONS"), session, f"{base_url}/echo", batch_size)
    out = batches.select(
        "method",
        F.col("batch_no").cast("int").alias("batch_no"),
        first_header(S.HEADER, "x-received-length").cast("int").alias("received_length"),
        F.col(S.DATA).alias("data"),
        _n_ids(),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "batch-read-methods")


def batch_static_maps(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 50,
) -> DataFrame:
    """Send every batch with the same static headers, params and hidden params.

    One row per batch and per name of those maps: the value the service
    received (hidden values win), and the response URL, which carries no
    params.
    """
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = suppliers.select(F.col("s_suppkey").alias(S.ID), F.col("s_name").alias(S.DATA))
    batches = parse_echo(
        http_batch(
            spread(requests), f"{base_url}/echo", "POST", session=session, batch_size=batch_size,
            headers=STATIC_HEADERS, params=STATIC_PARAMS, hidden_params=STATIC_HIDDEN,
        )
    )
    kinds = [("header", k) for k in STATIC_HEADERS] + [
        ("param", k) for k in dict.fromkeys(list(STATIC_PARAMS) + list(STATIC_HIDDEN))
    ]
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name")) for kind, name in kinds])
    exploded = batches.select(_first_id(), "echo", S.URL, F.explode(pairs).alias("key"))
    value = F.when(
        F.col("key.kind") == "header", F.try_element_at("echo.headers", F.col("key.name"))
    ).otherwise(F.try_element_at("echo.params", F.col("key.name")))
    out = exploded.select(
        "first_id", F.col("key.kind").alias("kind"), F.col("key.name").alias("name"), value.alias("value"),
        F.col(S.URL).alias("url"),
    )
    return materialize(out, "batch-static-maps")


def batch_session_per_request(
    spark: SparkSession, tables_dir: str, *, base_url: str = SERVICE_URL, batch_size: int = 20
) -> DataFrame:
    """GET /private once per batch, each batch through a freshly logged-in session."""
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = suppliers.select(F.col("s_suppkey").alias(S.ID), F.col("s_name").alias(S.DATA))
    batches = http_batch(
        spread(requests), f"{base_url}/private", "GET", session=client.login_session(f"{base_url}/login"),
        batch_size=batch_size,
    )
    out = batches.select(
        _first_id(), _n_ids(), F.col(S.STATUS_CODE).alias("status_code"),
        F.get_json_object(S.BODY, "$.calls").cast("int").alias("call_number"),
    )
    return materialize(out, "batch-session-per-request")


def _unbatched_outcomes(batches: DataFrame, source: DataFrame, key: str, text: str) -> DataFrame:
    """One row per id of each batch, joined back to its source row.

    The texts sent are gathered by batch (its URL and first id) and looked for
    in the payload between line ends, so that texts of several lines are found
    too and no id carries its batch's whole payload.
    """
    first = F.get(S.ID, F.lit(0))
    ids = batches.select(F.col(S.URL).alias("url"), first.alias("first_id"), F.explode(S.ID).alias("id"))
    sent = F.struct(F.col(key), F.coalesce(text, F.lit("null")).alias("text"))
    members = join_back(source, ids, key, "id").groupBy("url", "first_id").agg(F.collect_list(sent).alias("members"))  # a batch's rows
    payload = F.concat(F.lit("\n"), F.col(S.DATA), F.lit("\n"))
    joined = batches.join(members, (F.col(S.URL) == F.col("url")) & (first == F.col("first_id")))
    found = F.transform(
        "members",
        lambda m: F.struct(m[key].alias(key), F.contains(payload, F.concat(F.lit("\n"), m["text"], F.lit("\n"))).alias("in_payload")),
    )
    rows = joined.select("url", F.col(S.STATUS_CODE).alias("status_code"), S.ERROR, F.inline(found))
    return rows.select("url", key, "status_code", "in_payload", S.ERROR)


def batch_timeout_rows(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 25,
) -> DataFrame:
    """Batches to a fast and a slow route with a 1 s read timeout: slow ones are error rows.

    Output per run and supplier: url, s_suppkey, status_code, timed_out and
    in_payload (the supplier's name is a line of its batch's payload).
    """
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = spread(suppliers.select(F.col("s_suppkey").alias(S.ID), F.col("s_name").alias(S.DATA)))
    runs = [
        http_batch(
            requests, f"{base_url}/slow/{ms}", "POST", session=session, batch_size=batch_size,
            connect_timeout_ms=60000, read_timeout_ms=1000,
        )
        for ms in (500, 5000)
    ]
    batches = materialize(reduce(DataFrame.unionByName, runs), "batch-timeout-calls")
    rows = _unbatched_outcomes(batches, suppliers, "s_suppkey", "s_name")
    out = rows.select(
        "url", "s_suppkey", "status_code", F.col(S.ERROR).isNotNull().alias("timed_out"), "in_payload"
    )
    return materialize(out, "batch-timeout-rows")


def batch_failure_rows(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 100,
) -> DataFrame:
    """Batches to an error-status route and a failing route keep all their ids.

    Output per run and customer: url, c_custkey, status_code, error_present
    and in_payload.
    """
    customers = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name")
    requests = spread(customers.select(F.col("c_custkey").alias(S.ID), F.col("c_name").alias(S.DATA)))
    runs = [
        http_batch(requests, f"{base_url}/{route}", "POST", session=session, batch_size=batch_size)
        for route in ("status/503", "fail")
    ]
    batches = materialize(reduce(DataFrame.unionByName, runs), "batch-failure-calls")
    rows = _unbatched_outcomes(batches, customers, "c_custkey", "c_name")
    out = rows.select(
        "url", "c_custkey", "status_code", F.col(S.ERROR).isNotNull().alias("error_present"), "in_payload"
    )
    return materialize(out, "batch-failure-rows")


def wrap_payload(before: str, after: str):
    """A batch handler POSTing ``before + payload + after`` instead of the payload."""

    def handler(payload, session, url, headers, params, method, connect_ms, read_ms):
        body = f"{before}{payload}{after}"
        return session.request(
            "POST",
            url,
            headers=client.prepare_headers(headers),
            params=params or None,
            data=body.encode("utf-8"),
            timeout=(connect_ms / 1000.0, read_ms / 1000.0),
        )

    return handler


def batch_custom_handler(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 40,
) -> DataFrame:
    """A user batch handler wraps each payload in BEGIN/END lines before sending."""
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = suppliers.select(F.col("s_suppkey").alias(S.ID), F.col("s_name").alias(S.DATA), "s_suppkey")
    laid_out = ranked_batches(requests, ["s_suppkey"], batch_size)
    batches = parse_echo(
        http_batch(
            laid_out, f"{base_url}/echo", "POST", session=session, batch_size=batch_size,
            request_handler=wrap_payload("BEGIN\n", "\nEND"), batch_key="batch_no",
        )
    )
    out = batches.select(
        "batch_no",
        F.col("echo.body").alias("body_received"),
        F.col(S.DATA).alias("data"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "batch-custom-handler")


def partition_controlled_batches(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL,
    batch_size: int = 3000,
) -> DataFrame:
    """Control batch boundaries by numbering events (event_id, event_type, ts).

    Batches cut at rank multiples of ``batch_size`` and may span the
    engine's Arrow chunks inside a task.  Output: batch_no, n_ids, status_code.
    """
    events = read_table(spark, tables_dir, "events").select("event_id", "event_type", "ts")
    requests = events.select(F.col("event_id").alias(S.ID), F.col("event_type").alias(S.DATA), "event_id", "event_type", "ts")
    laid_out = ranked_batches(requests, ["event_id", "event_type", "ts"], batch_size)
    batches = http_batch(
        laid_out, f"{base_url}/echo", "POST", session=session, batch_size=batch_size, batch_key="batch_no"
    )
    out = batches.select("batch_no", _n_ids(), F.col(S.STATUS_CODE).alias("status_code"))
    return materialize(out, "partition-controlled-batches")



def bulk_index_documents(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL, max_bytes: int = 20_000
) -> DataFrame:
    """Push every document to a bulk route in JSON arrays of at most ``max_bytes`` bytes.

    Documents too large even for an array of their own are set aside in a table
    before any call.  One delivery record is written for each request.  Returned
    for each document: outcome (``indexed``, ``too_large`` or, where the service
    refused the request, ``failed``), chars_received as the service echoed them,
    and the request's number (its first document's id) and size.  Documents are
    batched where they are read, without a shuffle of their texts.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    element = F.to_json(F.struct("doc_id", "text"), {"ignoreNullFields": "false"})
    requests = docs.select(F.col("doc_id").alias(S.ID), element.alias(S.DATA))
    fits = F.octet_length(S.DATA) + 2 <= max_bytes
    too_large = materialize(requests.where(~fits).select(F.col(S.ID).alias("doc_id")), "documents-too-large")
    replies = http_batch(
        requests.where(fits), f"{base_url}/bulk", "POST", session=session, batch_delimiter=json_array_payload, max_payload_bytes=max_bytes
    )
    landed = materialize(replies, "indexed-documents").select(
        S.ID,
        F.from_json(S.BODY, "data ARRAY<STRUCT<text: STRING>>")["data"].alias("items"),
        (F.col(S.STATUS_CODE) == 200).alias("accepted"),
        F.get(S.ID, F.lit(0)).alias("request_no"),
        F.octet_length(S.DATA).cast("long").alias("request_bytes"),
    )
    indexed = unbatch(landed, "items").select(
        F.col("id").cast("bigint").alias("doc_id"),
        F.when(F.col("accepted"), "indexed").otherwise("failed").alias("outcome"),
        F.length("item.text").cast("long").alias("chars_received"),
        "request_no",
        "request_bytes",
    )
    return indexed.unionByName(too_large.select("doc_id", F.lit("too_large").alias("outcome")), allowMissingColumns=True)


# Expected rows of the newline batches: ordered orders cut every 1000 ranks.
ORDER_NEWLINE_BATCHES_SQL = """
WITH r AS (
  SELECT o_orderkey,
         '{' || concat_ws(',', '"o_orderkey":' || o_orderkey,
                          CASE WHEN o_orderstatus IS NOT NULL THEN '"o_orderstatus":' || to_json(o_orderstatus)::VARCHAR END)
             || '}' AS body,
         row_number() OVER (ORDER BY o_orderkey) AS rn
  FROM orders)
SELECT CAST((rn - 1) // 1000 AS BIGINT) AS batch_no,
       CAST(arg_min(o_orderkey, rn) AS VARCHAR) AS first_id,
       CAST(count(*) AS INTEGER) AS n_ids,
       string_agg(body, chr(10) ORDER BY rn) AS payload,
       string_agg(body, chr(10) ORDER BY rn) AS body_received,
       200 AS status_code
FROM r GROUP BY 1
"""

# Expected rows of the JSON-array batches: one echoed item per event.
EVENTS_UNBATCHED_SQL = """
SELECT CAST(event_id AS VARCHAR) AS id, event_type, 200 AS status_code FROM events
"""

# Expected rows of the CSV uploads: a header line, then RFC 4180 lines by key.
PART_CSV_BATCHES_SQL = """
WITH r AS (
  SELECT p_partkey,
         concat_ws(',', CAST(p_partkey AS VARCHAR),
           CASE WHEN p_name IS NULL THEN ''
                WHEN regexp_matches(p_name, '[,"\\r\\n]') THEN '"' || replace(p_name, '"', '""') || '"'
                ELSE p_name END,
           coalesce(CAST(p_size AS VARCHAR), '')) AS line,
         row_number() OVER (ORDER BY p_partkey) AS rn
  FROM part)
SELECT CAST((rn - 1) // 100 AS BIGINT) AS batch_no,
       CAST(count(*) AS INTEGER) AS n_ids,
       'p_partkey,p_name,p_size' || chr(10) || string_agg(line, chr(10) ORDER BY rn) AS payload,
       'p_partkey,p_name,p_size' || chr(10) || string_agg(line, chr(10) ORDER BY rn) AS body_received,
       200 AS status_code
FROM r GROUP BY 1
"""

# Nation names cut into batches of ten by key, shared by the method checks.
_NATION_BATCHES = """(
  SELECT CAST((rn - 1) // 10 AS INTEGER) AS batch_no,
         string_agg(coalesce(n_name, 'null'), chr(10) ORDER BY rn) AS names,
         CAST(count(*) AS INTEGER) AS n_ids
  FROM (SELECT n_name, row_number() OVER (ORDER BY n_nationkey) AS rn FROM nation)
  GROUP BY 1)"""

# Expected rows of the write-verb batches: the payload is sent and echoed.
NATION_WRITE_BATCHES_SQL = f"""
SELECT m.method, b.batch_no, m.method AS method_received, b.names AS body_received,
       b.names AS data, 200 AS status_code
FROM {_NATION_BATCHES} b, (VALUES ('POST'), ('PUT'), ('DELETE')) m(method)
"""

# Expected rows of the read-verb batches: the payload is recorded, not sent.
NATION_READ_BATCHES_SQL = f"""
SELECT m.method, b.batch_no, 0 AS received_length, b.names AS data, b.n_ids, 200 AS status_code
FROM {_NATION_BATCHES} b, (VALUES ('GET'), ('HEAD'), ('OPTIONS')) m(method)
"""

# Expected rows of the batch timeouts: the slow route times out for everyone.
SUPPLIER_BATCH_TIMEOUTS_SQL = """
SELECT 'http://api.test/slow/' || ms AS url, s_suppkey,
       CASE WHEN ms = 500 THEN 200 END AS status_code, ms = 5000 AS timed_out, true AS in_payload
FROM supplier, (VALUES (500), (5000)) t(ms)
"""

# Expected rows of the batch failures: every customer kept once per run.
CUSTOMER_BATCH_FAILURES_SQL = """
SELECT 'http://api.test/' || route AS url, c_custkey,
       CASE WHEN route = 'status/503' THEN 503 END AS status_code, route = 'fail' AS error_present,
       true AS in_payload
FROM customer, (VALUES ('status/503'), ('fail')) t(route)
"""

# Expected rows of the wrapping batch handler: batches of 40 suppliers by key.
SUPPLIER_WRAPPED_BATCHES_SQL = """
WITH b AS (
  SELECT CAST((rn - 1) // 40 AS BIGINT) AS batch_no,
         string_agg(coalesce(s_name, 'null'), chr(10) ORDER BY rn) AS payload
  FROM (SELECT s_name, row_number() OVER (ORDER BY s_suppkey) AS rn FROM supplier)
  GROUP BY 1)
SELECT batch_no, 'BEGIN' || chr(10) || payload || chr(10) || 'END' AS body_received,
       payload AS data, 200 AS status_code
FROM b
"""

# Expected rows of the partition-controlled batches: cuts every 3000 ranks.
EVENT_BATCH_SIZES_SQL = """
SELECT CAST((rn - 1) // 3000 AS BIGINT) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids, 200 AS status_code
FROM (SELECT row_number() OVER (ORDER BY event_id, event_type, ts) AS rn FROM events)
GROUP BY 1
"""
