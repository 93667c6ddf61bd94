"""The request queue: clean it, check it, resolve it and send it.

Dispatch joins each queued request to its endpoint's settings (a small
configuration table, broadcast after a size check), merges the endpoint's
static maps under the row's with Spark map functions, and sends each request
id once with the endpoint's verb and timeouts through the per-row operator.
The request id decides the task: the queue is hash-partitioned by ``__ID__``
once, which both drops re-enqueued copies and spreads the calls evenly.
Every response or failure is written to the response log before anything
reads it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions import encode_path_segment, json_object, merge_maps, render_map
from rowcall.operators.pacing import RateLimit
from rowcall.operators.per_row import http_request
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import broadcast_if_small, call_tasks
from rowcall.sources.sinks import append, materialize, table_exists
from rowcall.sources.requests import build_requests
from rowcall.sources.tables import read_table

DEFAULT_BATCH_SIZE = 5000
RETRYABLE_STATUS = (429,)
IDEMPOTENCY_KEY = "Idempotency-Key"
DISPATCH_COLUMNS = S.RESPONSE_COLUMNS + ["endpoint_id"]


def call_partitions(spark: SparkSession, requests: DataFrame | None = None) -> int:
    """Tasks for a call step: at least one per core and one per shuffle partition,
    and, when the ``requests`` are given, enough that no task sends more than
    ``CALLS_PER_TASK`` calls."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = max(spark.sparkContext.defaultParallelism, shuffle)
    return floor if requests is None else max(floor, call_tasks(requests))


def distinct_requests(queue: DataFrame, partitions: int) -> DataFrame:
    """One row per ``__ID__``, hash-partitioned by it into ``partitions`` tasks.

    Rows equal in ``__ID__`` are copies, so any one may stay.  Partitioning
    by the id before deduplicating lets the same shuffle both drop copies and
    spread the calls; a fixed partition count keeps adaptive execution from
    merging call tasks that look small in bytes.
    """
    return queue.repartition(partitions, S.ID).dropDuplicates([S.ID])


def dedupe_request_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request queue with re-enqueued copies dropped, all columns unchanged."""
    queue = read_table(spark, tables_dir, "request_queue")
    return queue.dropDuplicates([S.ID])


def _endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, tables_dir, "endpoints"))


def quarantine_reasons(url: Column, data: Column, known: Column, enabled: Column, method: Column) -> Column:
    """Sorted reasons a request cannot be sent correctly; empty when it can."""
    verb = F.upper(method)
    reasons = F.array(
        F.when(url.isNull(), F.lit("null_url")),
        F.when(url.isNotNull() & ~F.lower(url).rlike("^https?://"), F.lit("bad_scheme")),
        F.when(~known, F.lit("unknown_endpoint")),
        F.when(known & ~F.coalesce(enabled, F.lit(False)), F.lit("disabled_endpoint")),
        F.when(known & ~F.coalesce(verb.isin(*S.KNOWN_METHODS), F.lit(False)), F.lit("invalid_method")),
        F.when(known & verb.isin("POST", "PUT") & data.isNull(), F.lit("missing_body")),
    )
    return F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))


def quarantine_invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued requests that cannot be sent correctly, with the sorted reasons.

    Written to the quarantine table before any call is made.
    """
    queue = read_table(spark, tables_dir, "request_queue").select("endpoint_id", S.ID, S.URL, S.DATA)
    endpoints = _endpoints(spark, tables_dir).select(
        "endpoint_id", "enabled", "method", F.lit(True).alias("known")
    )
    joined = queue.dropDuplicates([S.ID]).join(endpoints, "endpoint_id", "left")
    reasons = quarantine_reasons(
        F.col(S.URL), F.col(S.DATA), F.coalesce(F.col("known"), F.lit(False)), F.col("enabled"), F.col("method")
    )
    out = joined.select(F.col(S.ID).cast("string").alias(S.ID), reasons.alias("reasons")).where(F.size("reasons") > 0)
    return materialize(out, "quarantine")


def resolve_request_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each queued request would send: verb, merged maps, timeouts, batch size.

    Headers: the endpoint's static headers overridden by the row's.  Params:
    static params, then the row's, then the endpoint's hidden params, then the
    row's hidden params, each later map winning.  Nothing is sent.
    """
    queue = read_table(spark, tables_dir, "request_queue").dropDuplicates([S.ID])
    joined = queue.join(_endpoints(spark, tables_dir), "endpoint_id", "inner")
    return joined.select(
        F.col(S.ID).cast("string").alias(S.ID),
        F.upper("method").alias("method"),
        merge_maps("static_headers", S.HEADERS).alias("headers"),
        merge_maps("static_params", S.PARAMS, "hidden_params", S.HIDDEN_PARAMS).alias("params"),
        F.col("connect_timeout_ms").alias("connect_ms"),
        F.col("read_timeout_ms").alias("read_ms"),
        F.col("thread_pool_size").alias("pool_size"),
        F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)).alias("batch_size"),
    )


def build_request_table(spark: SparkSession, tables_dir: str, base_url: str = SERVICE_URL) -> DataFrame:
    """Request columns derived from people: id, encoded profile URL, JSON body, header map."""
    people = read_table(spark, tables_dir, "people")
    rid = F.col("person_id").cast("string")
    url = F.concat(
        F.lit(f"{base_url}/person/"),
        encode_path_segment(F.concat("first_name", "last_name")),
        F.lit("/"),
        encode_path_segment("country"),
    )
    return build_requests(
        people,
        id=rid,
        url=url,
        data=json_object("first_name", "last_name", "country"),
        headers=F.create_map(F.lit("x-person-id"), rid),
    )


def raw_url_building(spark: SparkSession, tables_dir: str, base_url: str = SERVICE_URL) -> DataFrame:
    """Lookup URLs by plain concatenation, with no escaping (NULL if a part is NULL)."""
    people = read_table(spark, tables_dir, "people")
    url = F.concat(F.lit(f"{base_url}/person/"), "first_name", "last_name", F.lit("/"), "country")
    return people.select("person_id", url.alias("url"))


def json_body_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat and nested JSON request bodies built from people's columns."""
    people = read_table(spark, tables_dir, "people")
    name = F.concat_ws(" ", "first_name", "last_name")
    nested = F.to_json(F.struct(F.struct(name.alias("name")).alias("data")))
    return people.select(
        "person_id", json_object("first_name", "last_name", "country").alias("flat_json"), nested.alias("nested_json")
    )


def render_maps_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The queue's header and param maps rendered as ``{k -> v}`` text, copies included."""
    queue = read_table(spark, tables_dir, "request_queue")
    return queue.select(
        F.col(S.ID).cast("string").alias(S.ID),
        render_map(S.HEADERS).alias("headers_text"),
        render_map(S.PARAMS).alias("params_text"),
        render_map(S.HIDDEN_PARAMS).alias("hidden_text"),
    )


def sendable(queue: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Queued rows joined to an enabled endpoint, with a URL: what dispatch sends."""
    live = endpoints.where(F.col("enabled"))
    return queue.where(F.col(S.URL).isNotNull()).join(live, "endpoint_id", "inner")


def unsent_requests(queue: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Queued rows that dispatch leaves out, with the reasons: the complement of ``sendable``."""
    known = endpoints.select("endpoint_id", "enabled", F.lit(True).alias("known"))
    rows = queue.select(S.ID, "endpoint_id", S.URL).join(known, "endpoint_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col(S.URL).isNull(), F.lit("null_url")),
            F.when(F.col("known").isNull(), F.lit("unknown_endpoint")),
            F.when(F.col("known") & ~F.coalesce("enabled", F.lit(False)), F.lit("disabled_endpoint")),
        )
    )
    left_out = rows.select(F.col(S.ID).cast("string").alias(S.ID), "endpoint_id", reasons.alias("reasons"))
    return left_out.where(F.size("reasons") > 0).distinct()


def unsent_path(log_path: str) -> str:
    """Where the requests that a dispatch into ``log_path`` left out are kept."""
    return f"{log_path.rstrip('/')}-unsent"


def land_unsent(queue: DataFrame, endpoints: DataFrame, log_path: str | None) -> None:
    """Write the requests that cannot be sent, with reasons, beside the response log."""
    unsent = unsent_requests(queue, endpoints)
    if log_path:
        append(unsent, unsent_path(log_path))
    else:
        materialize(unsent, "unsent-requests")


def sendable_queue(queue: DataFrame, endpoints: DataFrame, partitions: int) -> DataFrame:
    """The distinct sendable requests with their endpoint settings.

    Rows without a URL or of a disabled endpoint are dropped before the
    shuffle that removes copies (copies are identical, so filtering first
    is exact), and the endpoint settings join after it, so the shuffle
    carries only the request columns.
    """
    live_ids = endpoints.where(F.col("enabled")).select("endpoint_id")
    candidates = queue.where(F.col(S.URL).isNotNull()).join(live_ids, "endpoint_id", "left_semi")
    return sendable(distinct_requests(candidates, partitions), endpoints)


def dispatch_requests(
    requests: DataFrame,
    *,
    session: client.SessionFactory | None = None,
    thread_pool_size: int | Column = 4,
    batch_size: int | Column = DEFAULT_BATCH_SIZE,
    carry: list[str] | None = None,
    not_before: Column | None = None,
    rate_limit: RateLimit | None = None,
    timed: bool = False,
) -> DataFrame:
    """Send queue rows already joined to their endpoint settings.

    The endpoint's static maps are merged under the row's; hidden params
    travel as data in ``__HIDDEN_PARAMS__`` and never appear in the output.
    ``batch_size`` is the number of calls a session serves before a new one
    is opened.  Each request names its id in the header ``Idempotency-Key``,
    unless a map sets that header, so that a service can tell a resend from a
    new request.  ``not_before``, ``rate_limit`` and ``timed`` are those of
    ``http_request``.  Output: the response columns and ``endpoint_id`` (plus
    ``carry``).
    """
    prepared = requests.select(
        S.ID,
        S.URL,
        S.DATA,
        merge_maps(
            F.create_map(F.lit(IDEMPOTENCY_KEY), F.col(S.ID).cast("string")), "static_headers", S.HEADERS
        ).alias(S.HEADERS),
        merge_maps("static_params", S.PARAMS).alias(S.PARAMS),
        merge_maps("hidden_params", S.HIDDEN_PARAMS).alias(S.HIDDEN_PARAMS),
        "method",
        "connect_timeout_ms",
        "read_timeout_ms",
        "endpoint_id",
        *([not_before.alias("not_before")] if not_before is not None else []),
        *[c for c in ("thread_pool_size", "batch_size") if c in requests.columns and c not in (carry or [])],
        *(carry or []),
    )
    return http_request(
        prepared,
        F.col("method"),
        session=session,
        connect_timeout_ms=F.col("connect_timeout_ms"),
        read_timeout_ms=F.col("read_timeout_ms"),
        thread_pool_size=thread_pool_size,
        batch_size=batch_size,
        carry=["endpoint_id", *(carry or [])],
        not_before=None if not_before is None else F.col("not_before"),
        rate_limit=rate_limit,
        timed=timed,
    )


def dispatch_request_queue(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    thread_pool_size: int = 4,
    log_path: str | None = None,
) -> DataFrame:
    """Send every queued request once to its endpoint; land every outcome in the log.

    Copies of an ``__ID__`` are sent once; rows without a URL or of a
    disabled (or unknown) endpoint are not sent but written with the reasons
    (``land_unsent``).  The responses are appended to ``log_path`` when given,
    else written to a new run folder, and returned.
    """
    queue, endpoints = read_table(spark, tables_dir, "request_queue"), _endpoints(spark, tables_dir)
    land_unsent(queue, endpoints, log_path)
    requests = sendable_queue(queue, endpoints, call_partitions(spark, queue))
    responses = dispatch_requests(requests, session=session, thread_pool_size=thread_pool_size)
    if log_path:
        return append(responses, log_path)
    return materialize(responses, "dispatch-responses")


def dispatch_per_endpoint_pools(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    log_path: str | None = None,
) -> DataFrame:
    """Send every queued request once, with its endpoint's own pool size and calls per session.

    The settings travel with the requests, which each task sorts by them: one
    endpoint follows another, each with its own threads and sessions, so no
    task has more calls of an endpoint in flight than its ``thread_pool_size``.

    Output and log as ``dispatch_request_queue``.
    """
    queue, endpoints = read_table(spark, tables_dir, "request_queue"), _endpoints(spark, tables_dir)
    land_unsent(queue, endpoints, log_path)
    requests = sendable_queue(queue, endpoints, call_partitions(spark, queue))
    requests = requests.sortWithinPartitions("thread_pool_size", "batch_size", "endpoint_id")
    responses = dispatch_requests(
        requests,
        session=session,
        thread_pool_size=F.coalesce("thread_pool_size", F.lit(1)),
        batch_size=F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)),
    )
    return append(responses, log_path) if log_path else materialize(responses, "dispatch-responses")


def resume_dispatch_after_stop(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    thread_pool_size: int = 4,
    log_path: str | None = None,
) -> DataFrame:
    """Send only queued requests with no row in the response log yet, then append them.

    The log is the landed ``responses`` table plus, when given, the table at
    ``log_path``, which receives the new rows as each task ends; a run that is
    stopped in turn can be resumed, and running again afterwards sends nothing.
    """
    log_ids = read_table(spark, tables_dir, "responses").select(F.col(S.ID).alias("logged_id"))
    if log_path and table_exists(spark, log_path):
        log_ids = log_ids.unionByName(spark.read.parquet(log_path).select(F.col(S.ID).alias("logged_id")))
    queue = read_table(spark, tables_dir, "request_queue")
    done = log_ids.distinct()
    pending = queue.join(done, F.col(S.ID).cast("string") == done["logged_id"], "left_anti")
    # The queue bounds the pending rows and counts from file metadata alone.
    endpoints = _endpoints(spark, tables_dir)
    land_unsent(pending, endpoints, log_path)
    requests = sendable_queue(pending, endpoints, call_partitions(spark, queue))
    responses = dispatch_requests(requests, session=session, thread_pool_size=thread_pool_size)
    if log_path:
        return append(responses, log_path)
    return materialize(responses, "resumed-responses")


def retryable(status: Column, error: Column) -> Column:
    """Whether an outcome is worth sending again: an exception, 429 or 5xx."""
    return error.isNotNull() | status.isin(*RETRYABLE_STATUS) | status.between(500, 599)


def retry_failed_requests(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    max_attempts: int = 3,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Send in rounds, resending requests whose latest outcome is retryable.

    Each round's responses are written before the next round reads them.
    Only ids pass from round to round: the requests and their settings, which
    hold secrets, are read from the queue and the endpoints again and never
    written.  Output per request: attempts made and the last attempt's status,
    error and URL.
    """
    S.require_positive(max_attempts, "max_attempts")
    queue = read_table(spark, tables_dir, "request_queue")
    endpoints = _endpoints(spark, tables_dir)
    requests = sendable_queue(queue, endpoints, call_partitions(spark, queue))
    pending = requests
    rounds = []
    for attempt in range(1, max_attempts + 1):
        outcome = dispatch_requests(pending, session=session, thread_pool_size=thread_pool_size)
        outcome = materialize(outcome.withColumn("attempts", F.lit(attempt)), f"retry-round-{attempt}")
        again = F.lit(False) if attempt == max_attempts else retryable(F.col(S.STATUS_CODE), F.col(S.ERROR))
        rounds.append(outcome.where(~again).select(S.ID, "attempts", S.STATUS_CODE, S.ERROR, S.URL))
        failed = outcome.where(again).select(F.col(S.ID).alias("failed_id"))
        resent = requests.join(failed, F.col(S.ID).cast("string") == F.col("failed_id").cast("string"), "left_semi")
        pending = resent.repartition(call_partitions(spark, failed), S.ID)
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result.select(S.ID, F.col("attempts").cast("int").alias("attempts"), S.STATUS_CODE, S.ERROR, S.URL)


# Expected rows of the deduplicated queue (DuckDB SQL; copies are identical).
DEDUPED_QUEUE_SQL = """
SELECT DISTINCT ON (__ID__) * FROM request_queue
"""

# Expected rows of the quarantine table.
QUARANTINE_SQL = """
WITH q AS (
  SELECT DISTINCT ON (r.__ID__) r.__ID__, r.__URL__, r.__DATA__, e.endpoint_id IS NOT NULL AS known,
         e.enabled, upper(e.method) AS verb
  FROM request_queue r LEFT JOIN endpoints e ON r.endpoint_id = e.endpoint_id)
SELECT CAST(__ID__ AS VARCHAR) AS __ID__, reasons FROM (
  SELECT __ID__, list_sort(list_filter([
      CASE WHEN __URL__ IS NULL THEN 'null_url' END,
      CASE WHEN __URL__ IS NOT NULL AND NOT regexp_matches(lower(__URL__), '^https?://') THEN 'bad_scheme' END,
      CASE WHEN NOT known THEN 'unknown_endpoint' END,
      CASE WHEN known AND NOT coalesce(enabled, false) THEN 'disabled_endpoint' END,
      CASE WHEN known AND NOT coalesce(verb IN ('GET', 'POST', 'PUT', 'DELETE', 'HEAD', 'OPTIONS'), false) THEN 'invalid_method' END,
      CASE WHEN known AND verb IN ('POST', 'PUT') AND __DATA__ IS NULL THEN 'missing_body' END],
    lambda x: x IS NOT NULL)) AS reasons
  FROM q)
WHERE len(reasons) > 0
"""

# Expected rows of the resolved settings: later maps win a clash.
RESOLVED_SETTINGS_SQL = """
WITH e0 AS (SELECT * FROM endpoints),
q AS (SELECT DISTINCT ON (__ID__) * FROM request_queue)
SELECT CAST(q.__ID__ AS VARCHAR) AS __ID__, upper(e.method) AS method,
       map_concat(e.static_headers, coalesce(q.__HEADERS__, MAP {}::MAP(VARCHAR, VARCHAR))) AS headers,
       map_concat(e.static_params, coalesce(q.__PARAMS__, MAP {}::MAP(VARCHAR, VARCHAR)),
                  coalesce(e.hidden_params, MAP {}::MAP(VARCHAR, VARCHAR)),
                  coalesce(q.__HIDDEN_PARAMS__, MAP {}::MAP(VARCHAR, VARCHAR))) AS params,
       e.connect_timeout_ms AS connect_ms, e.read_timeout_ms AS read_ms, e.thread_pool_size AS pool_size,
       coalesce(e.batch_size, 5000) AS batch_size
FROM q JOIN e0 e ON q.endpoint_id = e.endpoint_id
"""

# Expected rows of the request-table builder: RFC 3986 path segments.
PEOPLE_REQUEST_TABLE_SQL = """
SELECT CAST(person_id AS VARCHAR) AS __ID__,
       'http://api.test/person/' || url_encode(first_name || last_name) || '/' || url_encode(country) AS __URL__,
       '{' || concat_ws(',',
         CASE WHEN first_name IS NOT NULL THEN '"first_name":' || to_json(first_name)::VARCHAR END,
         CASE WHEN last_name IS NOT NULL THEN '"last_name":' || to_json(last_name)::VARCHAR END,
         CASE WHEN country IS NOT NULL THEN '"country":' || to_json(country)::VARCHAR END) || '}' AS __DATA__,
       MAP {'x-person-id': CAST(person_id AS VARCHAR)} AS __HEADERS__
FROM people
"""

# Expected rows of the unescaped URL builder.
RAW_PEOPLE_URLS_SQL = """
SELECT person_id, 'http://api.test/person/' || first_name || last_name || '/' || country AS url FROM people
"""

# Expected rows of the body encoder.
PEOPLE_JSON_BODIES_SQL = """
SELECT person_id,
       '{' || concat_ws(',',
         CASE WHEN first_name IS NOT NULL THEN '"first_name":' || to_json(first_name)::VARCHAR END,
         CASE WHEN last_name IS NOT NULL THEN '"last_name":' || to_json(last_name)::VARCHAR END,
         CASE WHEN country IS NOT NULL THEN '"country":' || to_json(country)::VARCHAR END) || '}' AS flat_json,
       '{"data":{"name":' || to_json(concat_ws(' ', first_name, last_name))::VARCHAR || '}}' AS nested_json
FROM people
"""

# Expected rows of the map rendering: {k -> v} in stored order, NULL values as null.
RENDERED_QUEUE_MAPS_SQL = """
SELECT CAST(__ID__ AS VARCHAR) AS __ID__,
       '{' || array_to_string(list_transform(map_entries(__HEADERS__), lambda e: e.key || ' -> ' || coalesce(e.value, 'null')), ', ') || '}' AS headers_text,
       '{' || array_to_string(list_transform(map_entries(__PARAMS__), lambda e: e.key || ' -> ' || coalesce(e.value, 'null')), ', ') || '}' AS params_text,
       '{' || array_to_string(list_transform(map_entries(__HIDDEN_PARAMS__), lambda e: e.key || ' -> ' || coalesce(e.value, 'null')), ', ') || '}' AS hidden_text
FROM request_queue
"""
