"""Per-row call jobs: lookups, deliveries, link checks and what a service received.

Each job builds its request columns with Spark expressions, calls once per
row, keeps the business key with ``carry`` and writes its result once.  The
echo route reports what it received (verb, headers, params, body), which lets
these jobs confirm exactly what went over the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions import encode_path_segment, json_object
from rowcall.operators.per_row import http_request
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import global_rank, parse_echo, parse_profile, spread
from rowcall.plans.dispatch import call_partitions, distinct_requests
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import read_table

# Made-up settings of the test service used by the header and param jobs.
MERGE_HEADERS = {"accept": "application/json", "x-static": "s1"}
MERGE_PARAMS = {"lang": "en", "format": "json"}
SECRET_PARAMS = {"username": "svc_visible", "lang": "en"}
SECRET_HIDDEN = {"username": "svc_hidden", "api_key": "tk_static"}


def _echoed(responses: DataFrame) -> list[Column]:
    return [
        F.col("echo.method").alias("method_received"),
        F.col("echo.body").alias("body_received"),
    ]


def http_get_lookup(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """GET /person/{c_name}/{n_name} per customer, each segment percent-encoded.

    Output: c_custkey, full_name and country from the reply, status_code and
    data (the echoed ``__DATA__``, empty text for GET).
    """
    customers = spread(read_table(spark, tables_dir, "customer").select("c_custkey", "c_name", "c_nationkey"))
    nations = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    named = customers.join(nations, customers.c_nationkey == nations.n_nationkey, "inner")
    url = F.concat(
        F.lit(f"{base_url}/person/"), encode_path_segment("c_name"), F.lit("/"), encode_path_segment("n_name")
    )
    requests = named.select(F.col("c_custkey").alias(S.ID), url.alias(S.URL), "c_custkey")
    responses = http_request(requests, "GET", session=session, carry=["c_custkey"])
    out = parse_profile(responses).select(
        "c_custkey",
        F.col("data.full_name").alias("full_name"),
        F.col("data.country").alias("country"),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.DATA).alias("data"),
    )
    return materialize(out, "http-get-lookup")


def http_post_body(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """POST each person's JSON body to the echo route and report what arrived."""
    people = read_table(spark, tables_dir, "people")
    requests = people.select(
        F.col("person_id").alias(S.ID),
        F.lit(f"{base_url}/echo").alias(S.URL),
        json_object("first_name", "last_name", "country").alias(S.DATA),
        "person_id",
    )
    responses = parse_echo(http_request(spread(requests), "POST", session=session, carry=["person_id"]))
    out = responses.select(
        "person_id", *_echoed(responses), F.col(S.DATA).alias("data"), F.col(S.STATUS_CODE).alias("status_code")
    )
    return materialize(out, "http-post-body")


def http_put_document(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """PUT every document's text and compare digests of what was sent and received.

    Output: doc_id, method_received, body_md5 (of the body the service got),
    data_md5 (of the echoed ``__DATA__``) and status_code.  A NULL text
    sends no body and both digests are NULL.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    requests = documents.select(
        F.col("doc_id").alias(S.ID), F.lit(f"{base_url}/echo").alias(S.URL), F.col("text").alias(S.DATA), "doc_id"
    )
    responses = parse_echo(http_request(spread(requests), "PUT", session=session, carry=["doc_id"]))
    out = responses.select(
        "doc_id",
        F.col("echo.method").alias("method_received"),
        F.md5(F.col("echo.body")).alias("body_md5"),
        F.md5(F.col(S.DATA)).alias("data_md5"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "http-put-document")


def http_delete_with_body(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """DELETE with a JSON body per supplier; the verb and the body both arrive."""
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = suppliers.select(
        F.col("s_suppkey").alias(S.ID),
        F.lit(f"{base_url}/echo").alias(S.URL),
        json_object("s_suppkey", "s_name").alias(S.DATA),
        "s_suppkey",
    )
    responses = parse_echo(http_request(spread(requests), "DELETE", session=session, carry=["s_suppkey"]))
    out = responses.select(
        "s_suppkey", *_echoed(responses), F.col(S.DATA).alias("data"), F.col(S.STATUS_CODE).alias("status_code")
    )
    return materialize(out, "http-delete-with-body")


def _page_probe(spark: SparkSession, tables_dir: str, method: str, session, name: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    requests = pages.select(F.col("page_id").alias(S.ID), F.col("url").alias(S.URL), "page_id")
    responses = http_request(spread(requests), method, session=session, carry=["page_id"])
    out = responses.select(
        "page_id",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.array_join(F.try_element_at(S.HEADER, F.lit("allow")), ", ").alias("allow"),
        F.col(S.BODY).alias("body"),
        F.col(S.DATA).alias("data"),
        F.col(S.URL).alias("url"),
    )
    return materialize(out, name)


def http_head_check(spark: SparkSession, tables_dir: str, *, session=None) -> DataFrame:
    """HEAD every page URL as stored: status and allowed verbs, no body."""
    return _page_probe(spark, tables_dir, "HEAD", session, "http-head-check")


def http_options_probe(spark: SparkSession, tables_dir: str, *, session=None) -> DataFrame:
    """OPTIONS every page URL (verb given in lower case) to learn what it allows."""
    return _page_probe(spark, tables_dir, "options", session, "http-options-probe")


def http_invalid_method(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """Request with the unsupported verb PATCH: one error row per nation, nothing sent."""
    nations = read_table(spark, tables_dir, "nation").select("n_nationkey")
    requests = nations.select(
        F.col("n_nationkey").alias(S.ID), F.lit(f"{base_url}/echo").alias(S.URL), "n_nationkey"
    )
    responses = http_request(requests, "patch", session=session, carry=["n_nationkey"])
    out = responses.select(
        "n_nationkey",
        F.col(S.ERROR).alias("error"),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.BODY).alias("body"),
        F.size(S.HEADER).alias("header_count"),
        F.col(S.DATA).alias("data"),
    )
    return materialize(out, "http-invalid-method")


def http_response_capture(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """POST each supplier's name to /echo?src=<key> and keep every part of the reply."""
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey", "s_name")
    requests = suppliers.select(
        F.col("s_suppkey").alias(S.ID),
        F.concat(F.lit(f"{base_url}/echo?src="), F.col("s_suppkey").cast("string")).alias(S.URL),
        F.col("s_name").alias(S.DATA),
        "s_suppkey",
    )
    responses = http_request(spread(requests), "POST", session=session, carry=["s_suppkey"])
    out = responses.select(
        "s_suppkey",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.STATUS_MSG).alias("status_msg"),
        F.try_element_at(S.HEADER, F.lit("x-tag")).alias("x_tag"),
        F.col(S.URL).alias("url"),
        F.col(S.DATA).alias("data"),
        (F.col(S.ELAPSED_TIME) >= 0).alias("elapsed_ok"),
        F.col(S.ERROR).alias("error"),
    )
    return materialize(out, "http-response-capture")


def http_error_status_rows(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """GET /status/<code> per customer; 4xx and 5xx replies stay ordinary rows."""
    customers = read_table(spark, tables_dir, "customer").select("c_custkey")
    code = F.element_at(F.array(*[F.lit(c) for c in (200, 404, 500, 503)]), (F.col("c_custkey") % 4 + 1).cast("int"))
    requests = customers.select(
        F.col("c_custkey").alias(S.ID),
        F.concat(F.lit(f"{base_url}/status/"), code.cast("string")).alias(S.URL),
        "c_custkey",
    )
    responses = http_request(spread(requests), "GET", session=session, carry=["c_custkey"])
    out = responses.select(
        "c_custkey",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.BODY).alias("body"),
        F.col(S.ERROR).alias("error"),
    )
    return materialize(out, "http-error-status-rows")


def http_failure_rows(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """Customers whose key ends in 0 hit a failing route; their exceptions become rows."""
    customers = read_table(spark, tables_dir, "customer").select("c_custkey", "c_name")
    parts = F.split(F.col("c_name"), "#", 2)
    failing = F.col("c_custkey") % 10 == 0
    url = F.when(failing, F.concat(F.lit(f"{base_url}/fail?key="), F.col("c_custkey").cast("string"))).otherwise(
        F.lit(f"{base_url}/person")
    )
    body = json_object(parts.getItem(0).alias("first_name"), F.try_element_at(parts, F.lit(2)).alias("last_name"))
    requests = customers.select(F.col("c_custkey").alias(S.ID), url.alias(S.URL), body.alias(S.DATA), "c_custkey")
    responses = http_request(spread(requests), "POST", session=session, carry=["c_custkey"])
    out = responses.select(
        "c_custkey",
        F.col(S.ERROR).isNotNull().alias("failed"),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.size(S.HEADER).alias("header_count"),
        F.col(S.ERROR).alias("error"),
    )
    return materialize(out, "http-failure-rows")


def patch_with_column(column: str):
    """A row handler sending PATCH with one ordinary column of the row as its body."""

    def handler(row, session, url, headers, params, method, connect_ms, read_ms):
        body = row.get(column)
        return session.request(
            "PATCH",
            url,
            headers=client.prepare_headers(headers),
            params=params or None,
            data=None if body is None else str(body).encode("utf-8"),
            timeout=(connect_ms / 1000.0, read_ms / 1000.0),
        )

    return handler


def http_custom_row_handler(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """A user handler replaces the call: PATCH each part's name to the echo route."""
    parts = read_table(spark, tables_dir, "part").select("p_partkey", "p_name")
    requests = parts.select(
        F.col("p_partkey").alias(S.ID), F.lit(f"{base_url}/echo").alias(S.URL), "p_partkey", "p_name"
    )
    responses = parse_echo(
        http_request(spread(requests), "PATCH", session=session, request_handler=patch_with_column("p_name"),
                     carry=["p_partkey"])
    )
    out = responses.select(
        "p_partkey",
        *_echoed(responses),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.DATA).alias("data"),
    )
    return materialize(out, "http-custom-row-handler")


def distinct_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued requests once per ``__ID__`` (rows equal in ``__ID__`` are copies)."""
    return read_table(spark, tables_dir, "request_queue").dropDuplicates([S.ID])


def http_timeout_rows(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """GET the queue's slow-route URLs with a 1 s read timeout; slow ones become error rows."""
    pattern = "^" + base_url.replace(".", r"\.") + r"/slow/([0-9]+)$"
    queue = read_table(spark, tables_dir, "request_queue")
    slow = distinct_requests(queue.where(F.col(S.URL).rlike(pattern)), call_partitions(spark, queue))
    requests = slow.select(
        S.ID, S.URL, F.regexp_extract(S.URL, pattern, 1).cast("int").alias("ms")
    )
    responses = http_request(
        requests, "GET", session=session, connect_timeout_ms=60000, read_timeout_ms=1000, carry=["ms"]
    )
    out = responses.select(
        S.ID,
        "ms",
        F.col(S.ERROR).isNotNull().alias("timed_out"),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.ERROR).isNull().alias("error_is_null"),
    )
    return materialize(out, "http-timeout-rows")


def http_session_per_chunk(
    spark: SparkSession,
    tables_dir: str,
    *,
    base_url: str = SERVICE_URL,
    rows_per_session: int = 7,
) -> DataFrame:
    """GET /private per supplier through logged-in sessions of ``rows_per_session`` calls.

    Suppliers are numbered by key across the cluster; each chunk of
    consecutive numbers is kept whole and in order inside one task, so the
    calls of a chunk share one session and its counter.
    """
    suppliers = read_table(spark, tables_dir, "supplier").select("s_suppkey")
    ranked = global_rank(suppliers, ["s_suppkey"], "rn")
    chunked = ranked.withColumn("chunk", F.floor((F.col("rn") - 1) / rows_per_session))
    ordered = chunked.repartition("chunk").sortWithinPartitions("chunk", "rn")
    requests = ordered.select(F.col("s_suppkey").alias(S.ID), F.lit(f"{base_url}/private").alias(S.URL), "s_suppkey")
    responses = http_request(
        requests,
        "GET",
        session=client.login_session(f"{base_url}/login"),
        thread_pool_size=1,
        batch_size=rows_per_session,
        carry=["s_suppkey"],
    )
    out = responses.select(
        "s_suppkey",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.get_json_object(S.BODY, "$.calls").cast("int").alias("call_number"),
    )
    return materialize(out, "http-session-per-chunk")


def _echo_queue(spark: SparkSession, tables_dir: str, base_url: str, keep: list[str]) -> DataFrame:
    """The distinct queued requests, aimed at the echo route and spread over the call tasks."""
    queue = read_table(spark, tables_dir, "request_queue")
    unique = distinct_requests(queue.where(F.col(S.URL).isNotNull()), call_partitions(spark, queue))
    return unique.select(
        S.ID, F.lit(f"{base_url}/echo").alias(S.URL), S.DATA, *keep
    )


def http_header_merge(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """POST queued requests to the echo route with static and row headers merged.

    One row per request and header name set by either map: the value the
    service received (the row's when it sets the name, else the static one).
    """
    requests = _echo_queue(spark, tables_dir, base_url, [S.HEADERS]).withColumn(
        "names", F.map_keys(F.coalesce(S.HEADERS, F.create_map().cast("map<string,string>")))
    )
    responses = parse_echo(
        http_request(requests, "POST", session=session, headers=MERGE_HEADERS, carry=["names"])
    )
    names = F.array_distinct(F.concat(F.array(*[F.lit(k) for k in MERGE_HEADERS]), F.col("names")))
    out = responses.select(S.ID, F.explode(names).alias("header_name"), "echo").select(
        S.ID,
        "header_name",
        F.try_element_at("echo.headers", F.lower("header_name")).alias("header_value"),
    )
    return materialize(out, "http-header-merge")


def http_param_merge(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """POST queued requests to the echo route with static and row params merged."""
    requests = _echo_queue(spark, tables_dir, base_url, [S.PARAMS]).withColumn(
        "names", F.map_keys(F.coalesce(S.PARAMS, F.create_map().cast("map<string,string>")))
    )
    responses = parse_echo(
        http_request(requests, "POST", session=session, params=MERGE_PARAMS, carry=["names"])
    )
    names = F.array_distinct(F.concat(F.array(*[F.lit(k) for k in MERGE_PARAMS]), F.col("names")))
    out = responses.select(S.ID, F.explode(names).alias("param_name"), "echo", S.URL).select(
        S.ID,
        "param_name",
        F.try_element_at("echo.params", F.col("param_name")).alias("param_value"),
        F.col(S.URL).alias("url"),
    )
    return materialize(out, "http-param-merge")


def _contains_any(text: Column, values: Column) -> Column:
    return F.coalesce(
        F.exists(
            values,
            lambda v: F.contains(text, v) | F.contains(text, F.url_encode(v)) | F.contains(
                text, F.replace(F.url_encode(v), F.lit("+"), F.lit("%20"))
            ),
        ),
        F.lit(False),
    )


def http_hidden_params(
    spark: SparkSession, tables_dir: str, *, session=None, base_url: str = SERVICE_URL
) -> DataFrame:
    """Send hidden params over visible ones and confirm none leaks into the URL or error.

    Precedence, lowest first: static params, the row's ``__PARAMS__``, static
    hidden params, the row's ``__HIDDEN_PARAMS__``.  Static hidden values live
    only in the task closure; the leak check reads the values the service
    received for hidden names, so no secret is written into the plan.
    """
    empty = F.create_map().cast("map<string,string>")
    requests = _echo_queue(spark, tables_dir, base_url, [S.PARAMS, S.HIDDEN_PARAMS]).select(
        "*",
        F.map_keys(F.coalesce(S.PARAMS, empty)).alias("row_names"),
        F.map_keys(F.coalesce(S.HIDDEN_PARAMS, empty)).alias("row_hidden_names"),
    )
    responses = parse_echo(
        http_request(
            requests,
            "POST",
            session=session,
            params=SECRET_PARAMS,
            hidden_params=SECRET_HIDDEN,
            carry=["row_names", "row_hidden_names"],
        )
    )
    hidden_names = F.array_distinct(F.concat(F.array(*[F.lit(k) for k in SECRET_HIDDEN]), F.col("row_hidden_names")))
    all_names = F.array_distinct(
        F.concat(F.array(*[F.lit(k) for k in SECRET_PARAMS]), F.col("row_names"), hidden_names)
    )
    secrets = F.filter(F.transform(hidden_names, lambda k: F.try_element_at("echo.params", k)), lambda v: v.isNotNull())
    leaked = _contains_any(F.coalesce(F.col(S.URL), F.lit("")), secrets) | _contains_any(
        F.coalesce(F.col(S.ERROR), F.lit("")), secrets
    )
    out = responses.select(S.ID, F.explode(all_names).alias("param_name"), "echo", leaked.alias("secret_in_url")).select(
        S.ID,
        "param_name",
        F.try_element_at("echo.params", F.col("param_name")).alias("param_value"),
        "secret_in_url",
    )
    return materialize(out, "http-hidden-params")


# JSON object of a person's names and country with NULL fields left out, as
# DuckDB SQL; shared by the expected-row queries below.
_PERSON_JSON = """'{' || concat_ws(',',
    CASE WHEN first_name IS NOT NULL THEN '"first_name":' || to_json(first_name)::VARCHAR END,
    CASE WHEN last_name IS NOT NULL THEN '"last_name":' || to_json(last_name)::VARCHAR END,
    CASE WHEN country IS NOT NULL THEN '"country":' || to_json(country)::VARCHAR END) || '}'"""

# Expected rows of the GET lookup: the decoded path is the stored text; a NULL
# name or nation leaves the URL NULL and nothing is sent.
CUSTOMER_PATH_LOOKUP_SQL = """
SELECT c_custkey,
       CASE WHEN sent THEN c_name END AS full_name,
       CASE WHEN sent THEN n_name END AS country,
       CASE WHEN sent THEN 200 END AS status_code,
       '' AS data
FROM (SELECT *, c_name IS NOT NULL AND n_name IS NOT NULL AS sent
      FROM customer JOIN nation ON c_nationkey = n_nationkey)
"""

# Expected rows of the POST body check: the body arrives byte for byte.
PEOPLE_BODY_ECHO_SQL = f"""
SELECT person_id, 'POST' AS method_received, {_PERSON_JSON} AS body_received,
       {_PERSON_JSON} AS data, 200 AS status_code
FROM people
"""

# Expected rows of the PUT document check: digests of the text itself.
DOCUMENT_DIGESTS_SQL = """
SELECT doc_id, 'PUT' AS method_received, md5(text) AS body_md5, md5(text) AS data_md5, 200 AS status_code
FROM documents
"""

# Expected rows of the DELETE check: the JSON body arrives and is echoed.
SUPPLIER_DELETE_ECHO_SQL = """
SELECT s_suppkey, 'DELETE' AS method_received, body AS body_received, body AS data, 200 AS status_code
FROM (SELECT s_suppkey,
             '{' || concat_ws(',', '"s_suppkey":' || s_suppkey,
                              CASE WHEN s_name IS NOT NULL THEN '"s_name":' || to_json(s_name)::VARCHAR END) || '}' AS body
      FROM supplier)
"""

# Expected rows of the HEAD and OPTIONS page probes; a page without a URL is
# an error row and nothing is sent.
PAGE_PROBE_SQL = """
SELECT page_id,
       CASE WHEN url IS NOT NULL THEN 200 END AS status_code,
       CASE WHEN url IS NOT NULL THEN 'GET, POST, PUT, DELETE, HEAD, OPTIONS' END AS allow,
       CASE WHEN url IS NOT NULL THEN '' END AS body, '' AS data, url
FROM pages
"""

# Expected rows of the invalid-verb request: one error row per nation.
INVALID_METHOD_SQL = """
SELECT n_nationkey, 'Invalid Method: PATCH' AS error, CAST(NULL AS INTEGER) AS status_code,
       CAST(NULL AS VARCHAR) AS body, 0 AS header_count, '' AS data
FROM nation
"""

# Expected rows of the response capture.
SUPPLIER_RESPONSE_CAPTURE_SQL = """
SELECT s_suppkey, 200 AS status_code, 'OK' AS status_msg, ['a', 'b'] AS x_tag,
       'http://api.test/echo?src=' || s_suppkey AS url, s_name AS data, true AS elapsed_ok,
       CAST(NULL AS VARCHAR) AS error
FROM supplier
"""

# Expected rows of the error-status check: the code chosen by key, body kept.
CUSTOMER_STATUS_ROWS_SQL = """
SELECT c_custkey, code AS status_code, '{"code":' || code || '}' AS body, CAST(NULL AS VARCHAR) AS error
FROM (SELECT c_custkey, [200, 404, 500, 503][c_custkey % 4 + 1] AS code FROM customer)
"""

# Expected rows of the failure check: every tenth customer fails.
CUSTOMER_FAILURE_ROWS_SQL = """
SELECT c_custkey, failed,
       CASE WHEN failed THEN NULL ELSE 200 END AS status_code,
       CASE WHEN failed THEN 0 ELSE 2 END AS header_count,
       CASE WHEN failed THEN 'refused: http://api.test/fail?key=' || c_custkey END AS error
FROM (SELECT c_custkey, c_custkey % 10 = 0 AS failed FROM customer)
"""

# Expected rows of the custom PATCH handler.
PART_PATCH_ECHO_SQL = """
SELECT p_partkey, 'PATCH' AS method_received, p_name AS body_received, 200 AS status_code, '' AS data
FROM part
"""

# Expected rows of the timeout check: slower than the 1 s read timeout fails.
SLOW_REQUEST_OUTCOMES_SQL = """
SELECT CAST(id AS VARCHAR) AS __ID__, ms, ms > 1000 AS timed_out,
       CASE WHEN ms > 1000 THEN NULL ELSE 200 END AS status_code, ms <= 1000 AS error_is_null
FROM (SELECT DISTINCT __ID__ AS id,
             CAST(regexp_extract(__URL__, '^http://api\\.test/slow/([0-9]+)$', 1) AS INTEGER) AS ms
      FROM request_queue
      WHERE regexp_full_match(__URL__, 'http://api\\.test/slow/[0-9]+'))
"""

# Expected rows of the session chunks: calls numbered within chunks of 7 by key.
SUPPLIER_SESSION_CALLS_SQL = """
SELECT s_suppkey, 200 AS status_code, CAST((row_number() OVER (ORDER BY s_suppkey) - 1) % 7 + 1 AS INTEGER) AS call_number
FROM supplier
"""

# Requests of the header, param and secret checks: distinct ids with a URL.
_ECHO_QUEUE = """(SELECT DISTINCT ON (__ID__) * FROM request_queue WHERE __URL__ IS NOT NULL)"""

# Expected rows of the header merge: the row's value when it sets the name.
HEADER_MERGE_SQL = f"""
WITH q AS (SELECT __ID__, coalesce(__HEADERS__, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS h FROM {_ECHO_QUEUE}),
names AS (
  SELECT __ID__, h, unnest(['accept', 'x-static']) AS k FROM q
  UNION
  SELECT __ID__, h, unnest(map_keys(h)) AS k FROM q
)
SELECT CAST(__ID__ AS VARCHAR) AS __ID__, k AS header_name,
       CASE WHEN list_contains(map_keys(h), k) THEN h[k]
            WHEN k = 'accept' THEN 'application/json' ELSE 's1' END AS header_value
FROM names
"""

# Expected rows of the param merge.
PARAM_MERGE_SQL = f"""
WITH q AS (SELECT __ID__, coalesce(__PARAMS__, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS p FROM {_ECHO_QUEUE}),
names AS (
  SELECT __ID__, p, unnest(['lang', 'format']) AS k FROM q
  UNION
  SELECT __ID__, p, unnest(map_keys(p)) AS k FROM q
)
SELECT CAST(__ID__ AS VARCHAR) AS __ID__, k AS param_name,
       CASE WHEN list_contains(map_keys(p), k) THEN p[k]
            WHEN k = 'lang' THEN 'en' ELSE 'json' END AS param_value,
       'http://api.test/echo' AS url
FROM names
"""

# Expected rows of the hidden-param check, by four-level precedence.
HIDDEN_PARAMS_SQL = f"""
WITH q AS (
  SELECT __ID__, coalesce(__PARAMS__, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS p,
         coalesce(__HIDDEN_PARAMS__, MAP {{}}::MAP(VARCHAR, VARCHAR)) AS hp
  FROM {_ECHO_QUEUE}),
names AS (
  SELECT __ID__, p, hp, unnest(['username', 'lang', 'api_key']) AS k FROM q
  UNION SELECT __ID__, p, hp, unnest(map_keys(p)) AS k FROM q
  UNION SELECT __ID__, p, hp, unnest(map_keys(hp)) AS k FROM q
)
SELECT CAST(__ID__ AS VARCHAR) AS __ID__, k AS param_name,
       CASE WHEN list_contains(map_keys(hp), k) THEN hp[k]
            WHEN k = 'username' THEN 'svc_hidden'
            WHEN k = 'api_key' THEN 'tk_static'
            WHEN list_contains(map_keys(p), k) THEN p[k]
            WHEN k = 'lang' THEN 'en' END AS param_value,
       false AS secret_in_url
FROM names
"""
