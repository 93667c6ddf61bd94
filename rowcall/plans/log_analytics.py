"""Analytics over the landed response logs.

These jobs read the response log (and the queue it answers) and never call a
service.  Landed rows can be exact copies (a re-executed task lands its rows
again); copies are dropped by their copy key before counting.  Heavy groups,
such as the monitoring probe id that owns a tenth of all rows, only ever meet
aggregates that combine map-side (counts, sketches, ``max_by``), so no task
receives a hot group whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcall import schema as S
from rowcall.functions import encode_path_segment, first_header, header_values
from rowcall.operators.responses import flatten, infer_body_schema, missing_rows, parse_json, schema_to_ddl
from rowcall.plans._common import PROFILE_DDL, broadcast_if_small, salted_join
from rowcall.sources.sinks import materialize, newest_version, write_version
from rowcall.sources.tables import distinct_copies, read_table

HEALTH_PROBE = "health-probe"

# Whole-log copy key: rows equal in these columns are the same landed call.
COPY_KEY = [S.ID, "attempt", "fetched_at"]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def _is_failure(status: Column) -> Column:
    return status.isNull() | status.between(500, 599)


def status_class_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and distinct requests per endpoint and outcome class (1xx-5xx or failed)."""
    log = distinct_copies(_responses(spark, tables_dir).select("endpoint_id", S.ID, "attempt", "fetched_at", S.STATUS_CODE), "responses")
    outcome = F.when(F.col(S.STATUS_CODE).isNull(), F.lit("failed")).otherwise(
        F.concat(F.substring(F.col(S.STATUS_CODE).cast("string"), 1, 1), F.lit("xx"))
    )
    return log.groupBy("endpoint_id", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct(S.ID).alias("requests")
    )


def latency_percentiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact call counts and approximate p50, p95 and p99 latency per endpoint.

    ``percentile_approx`` keeps a mergeable sketch per task, so the work does
    not depend on how the rows spread over endpoints; each returned value is
    an observed latency whose rank is within n / ``accuracy`` of the target.
    """
    log = distinct_copies(_responses(spark, tables_dir).select("endpoint_id", S.ID, "attempt", "fetched_at", S.ELAPSED_TIME), "responses")
    q = F.percentile_approx(S.ELAPSED_TIME, [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "endpoint_id",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def distinct_requests_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct request ids per endpoint (copies cannot change it)."""
    log = _responses(spark, tables_dir).select("endpoint_id", S.ID)
    return log.groupBy("endpoint_id").agg(F.approx_count_distinct(S.ID, rsd).alias("approx_requests"))


def error_class(error: Column) -> Column:
    """The text before the first ':' of an error, trimmed; the whole text without one."""
    return F.trim(F.when(F.instr(error, ":") > 0, F.substring_index(error, ":", 1)).otherwise(error))


def top_error_classes(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent failure kinds per endpoint, ranked by count then name."""
    log = _responses(spark, tables_dir).where(F.col(S.ERROR).isNotNull())
    log = distinct_copies(log.select("endpoint_id", S.ID, "attempt", "fetched_at", S.ERROR), "responses")
    counts = log.groupBy("endpoint_id", error_class(F.col(S.ERROR)).alias("error_class")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    order = Window.partitionBy("endpoint_id").orderBy(F.desc("failures"), F.asc("error_class"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("endpoint_id", "rank", "error_class", "failures")


def retry_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: requests with more than one landed call, how many ended 2xx, max attempt."""
    log = _responses(spark, tables_dir).where(F.col(S.ID) != HEALTH_PROBE)
    log = distinct_copies(log.select("endpoint_id", S.ID, "attempt", "fetched_at", S.STATUS_CODE), "responses")
    final = F.max_by(F.col(S.STATUS_CODE), F.struct("attempt", "fetched_at"))
    per_request = log.groupBy("endpoint_id", S.ID).agg(
        F.count(F.lit(1)).alias("rows"), final.alias("final_status"), F.max("attempt").alias("max_attempt")
    )
    retried = per_request.where(F.col("rows") > 1)
    return retried.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("retried"),
        F.count(F.when(F.col("final_status").between(200, 299), True)).alias("recovered"),
        F.max("max_attempt").cast("int").alias("max_attempts"),
    )


def response_header_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content type, remaining rate limit, tags and header count of every landed row."""
    log = _responses(spark, tables_dir)
    return log.select(
        S.ID,
        "attempt",
        "fetched_at",
        first_header(S.HEADER, "content-type").alias("content_type"),
        first_header(S.HEADER, "x-ratelimit-remaining").try_cast("int").alias("ratelimit_remaining"),
        header_values(S.HEADER, "x-tag").alias("x_tag"),
        F.size(S.HEADER).alias("header_count"),
    )


def _spellings(secret: Column) -> list[Column]:
    form = F.url_encode(secret)
    return [secret, form, encode_path_segment(secret), F.replace(F.replace(form, F.lit("+"), F.lit("%20")), F.lit("%2F"), F.lit("/"))]


def _leaks(text: Column, secrets: Column) -> Column:
    return F.coalesce(
        F.exists(secrets, lambda s: F.greatest(*[F.contains(text, v) for v in _spellings(s)])), F.lit(False)
    )


def secret_leak_audit(spark: SparkSession, tables_dir: str, min_length: int = 8) -> DataFrame:
    """Landed responses whose URL, error or body holds a secret param value.

    Secrets are the endpoint's hidden params and the request's own hidden
    params, at least ``min_length`` characters, matched raw or
    percent-encoded.  The endpoint table is small configuration and is
    broadcast; the per-request secrets are combined per id before the join.
    """
    log = distinct_copies(
        _responses(spark, tables_dir).select(S.ID, "attempt", "fetched_at", "endpoint_id", S.URL, S.ERROR, S.BODY),
        "responses",
    )

    def long_enough(value: Column) -> Column:
        return F.length(value) >= min_length

    endpoints = read_table(spark, tables_dir, "endpoints").select(
        "endpoint_id", F.filter(F.map_values("hidden_params"), long_enough).alias("endpoint_secrets")
    )
    queue = read_table(spark, tables_dir, "request_queue").select(
        F.col(S.ID).cast("string").alias("qid"), F.explode(F.map_values(S.HIDDEN_PARAMS)).alias("secret")
    )
    row_secrets = queue.where(long_enough(F.col("secret"))).groupBy("qid").agg(
        F.collect_set("secret").alias("row_secrets")
    )
    with_endpoint = log.join(broadcast_if_small(endpoints), "endpoint_id", "left")
    joined = salted_join(with_endpoint, row_secrets, S.ID, "qid", "left", scan=read_table(spark, tables_dir, "responses"))
    empty = F.array().cast("array<string>")
    ep = F.coalesce(F.col("endpoint_secrets"), empty)
    rw = F.coalesce(F.col("row_secrets"), empty)
    places = F.array(
        *[
            F.struct(
                F.lit(name).alias("leaked_in"),
                _leaks(F.col(name), ep).alias("by_endpoint"),
                _leaks(F.col(name), rw).alias("by_row"),
            )
            for name in (S.URL, S.ERROR, S.BODY)
        ]
    )
    hits = joined.select(S.ID, "attempt", "fetched_at", F.explode(places).alias("p")).where(
        F.col("p.by_endpoint") | F.col("p.by_row")
    )
    return hits.select(
        S.ID,
        "attempt",
        "fetched_at",
        F.col("p.leaked_in").alias("leaked_in"),
        F.when(F.col("p.by_endpoint"), F.lit("endpoint")).otherwise(F.lit("row")).alias("secret_source"),
    )


def duplicate_landing_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed calls that occur more than once, with their number of copies."""
    log = _responses(spark, tables_dir).select(*COPY_KEY)
    return log.groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def late_landed_responses(spark: SparkSession, tables_dir: str, max_delay_s: int = 3600) -> DataFrame:
    """Responses that reached the log more than ``max_delay_s`` after the call ended.

    The delay filter runs before copies are dropped (copies are identical),
    so only late rows are shuffled.
    """
    log = _responses(spark, tables_dir).select(*COPY_KEY, "landed_at")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = log.where(delay_us > max_delay_s * 1_000_000).dropDuplicates(COPY_KEY)
    return late.select(*COPY_KEY, "landed_at", F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


def hour_of(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def hourly_call_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly calls, failures (no status or 5xx) and mean latency per endpoint."""
    log = distinct_copies(
        _responses(spark, tables_dir).select("endpoint_id", *COPY_KEY, S.STATUS_CODE, S.ELAPSED_TIME), "responses"
    )
    return log.groupBy("endpoint_id", hour_of(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(_is_failure(F.col(S.STATUS_CODE)), True)).alias("failures"),
        F.avg(F.col(S.ELAPSED_TIME).cast("double")).alias("mean_elapsed_ms"),
    )


RESPONSE_LOG_COLUMNS = [
    S.ID, S.BODY, S.HEADER, S.STATUS_CODE, S.STATUS_MSG, S.ERROR, S.ELAPSED_TIME, S.URL, S.DATA,
    "endpoint_id", "method", "attempt", "fetched_at", "landed_at",
]


def latest_per_id(log: DataFrame) -> DataFrame:
    """The latest row per ``__ID__``: greatest fetched_at, then greatest attempt.

    ``max_by`` combines map-side, so an id with millions of rows (the
    monitoring probe) reaches the final aggregate as one row per task.  The
    result is the same for any order or repetition of the input, which makes
    it an idempotent upsert.
    """
    row = F.struct(*[F.col(c) for c in RESPONSE_LOG_COLUMNS if c != S.ID])
    latest = log.groupBy(S.ID).agg(F.max_by(row, F.struct("fetched_at", "attempt")).alias("r"))
    return latest.select(S.ID, *[F.col(f"r.{c}").alias(c) for c in RESPONSE_LOG_COLUMNS if c != S.ID])


def upsert_response_log(
    spark: SparkSession, tables_dir: str, current: DataFrame | None = None, path: str | None = None
) -> DataFrame:
    """Merge the landed log into the current-response table keyed by ``__ID__``.

    ``path`` holds the table as numbered versions: the log is merged into the
    newest whole one and written as the next, so the job can run again and
    again.  ``current`` takes the place of that version.  Without ``path`` the
    merged table goes to a new run folder.
    """
    if path and current is None:
        _, current = newest_version(spark, path)
    incoming = _responses(spark, tables_dir).select(*RESPONSE_LOG_COLUMNS)
    merged = incoming if current is None else current.select(*RESPONSE_LOG_COLUMNS).unionByName(incoming)
    latest = latest_per_id(merged)
    return write_version(latest, path) if path else materialize(latest, "current-responses")


def parse_response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse profile replies (endpoints 1 and 2) with the declared profile schema."""
    log = _responses(spark, tables_dir).where(F.col("endpoint_id").isin(1, 2))
    parsed = parse_json(log.select(S.ID, "attempt", "fetched_at", S.STATUS_CODE, S.BODY), PROFILE_DDL)
    return parsed.select(
        S.ID,
        "attempt",
        "fetched_at",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col("data.age").alias("age"),
        F.col("data.country").alias("country"),
        F.col("data.full_name").alias("full_name"),
        F.col("data.salary").alias("salary"),
    )


def _profile_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _responses(spark, tables_dir)
    return log.where(F.col("endpoint_id").isin(1, 2) & F.col(S.STATUS_CODE).isin(200, 201))


def infer_reply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One DDL schema covering every JSON object reply of the profile routes."""
    schema = infer_body_schema(_profile_replies(spark, tables_dir).select(S.BODY))
    return spark.createDataFrame([(schema_to_ddl(schema),)], "ddl STRING")


# Fields of a profile reply to flatten, as (path, name, type) triples.
PROFILE_FIELDS = [
    (S.ID, "id", "STRING"),
    ("data.full_name", "full_name", "STRING"),
    ("data.country", "country", "STRING"),
    ("data.age", "age", "BIGINT"),
    ("data.salary", "salary", "DOUBLE"),
    (S.STATUS_CODE, "status_code", "INT"),
    (S.ELAPSED_TIME, "elapsed_time", "BIGINT"),
]


def flatten_typed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten parsed profile replies into typed columns by (path, name, type)."""
    replies = _profile_replies(spark, tables_dir).select(S.ID, S.BODY, S.STATUS_CODE, S.ELAPSED_TIME)
    return flatten(parse_json(replies, PROFILE_DDL), PROFILE_FIELDS)


def join_responses_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join landed responses to the queued requests they answer, ids compared as text.

    The monitoring probe id owns a large share of the log; ``salted_join``
    spreads such keys over many tasks instead of one.
    """
    log = _responses(spark, tables_dir).select(S.ID, "attempt", S.STATUS_CODE, "fetched_at")
    queue = read_table(spark, tables_dir, "request_queue").select(
        F.col(S.ID).cast("string").alias("qid"), "person_id", "endpoint_id", "enqueued_at"
    )
    joined = salted_join(log, queue, S.ID, "qid", "inner", scan=read_table(spark, tables_dir, "responses"))
    return joined.select(
        S.ID, "person_id", "endpoint_id", "enqueued_at", "attempt",
        F.col(S.STATUS_CODE).alias("status_code"), "fetched_at",
    )


def reconcile_null_safe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued requests with no response echoing the same id, URL and body (NULL equals NULL)."""
    endpoints = read_table(spark, tables_dir, "endpoints").select("endpoint_id", F.upper("method").alias("verb"))
    queue = read_table(spark, tables_dir, "request_queue").select("endpoint_id", S.ID, S.URL, S.DATA)
    expected = queue.join(broadcast_if_small(endpoints), "endpoint_id", "left").select(
        F.col(S.ID).cast("string").alias(S.ID),
        S.URL,
        F.when(F.col("verb").isin(*S.METHODS_WITH_BODY), F.col(S.DATA)).otherwise(F.lit("")).alias(S.DATA),
    )
    landed = _responses(spark, tables_dir).select(S.ID, S.URL, S.DATA).distinct()
    return missing_rows(expected, landed, [S.ID, S.URL, S.DATA])


def count_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint: distinct queued requests, answered ones, missing ones, succeeded ones."""
    queue = read_table(spark, tables_dir, "request_queue").select(
        "endpoint_id", F.col(S.ID).cast("string").alias("qid")
    ).distinct()
    answered = _responses(spark, tables_dir).groupBy(S.ID).agg(
        F.max(F.col(S.STATUS_CODE).between(200, 299)).alias("ok")
    )
    joined = queue.join(answered, queue["qid"] == answered[S.ID], "left")
    return joined.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count(F.col(S.ID)).alias("answered"),
        (F.count(F.lit(1)) - F.count(F.col(S.ID))).alias("missing"),
        F.count(F.when(F.col("ok"), True)).alias("succeeded"),
    )


def request_turnaround(spark: SparkSession, tables_dir: str, within_s: int = 3600) -> DataFrame:
    """Per endpoint: how long queued requests waited for their first landed outcome.

    A request is a distinct id of the queue, enqueued at its earliest
    enqueue; its wait runs to the earliest ``fetched_at`` of any landed row
    with its id.  Both sides are reduced to one row per id before the join,
    so the monitoring probe id, a large share of the log, is combined
    map-side into a single row and never meets the join as a hot key; the
    two reductions share their partitioning by id, so the join adds no
    shuffle of its own.  Output per endpoint: queued, answered, mean and
    greatest wait in seconds (NULL when nothing was answered), answers within ``within_s`` seconds, and
    answers stamped before their enqueue (clock or replay anomalies).
    """
    queue = (
        read_table(spark, tables_dir, "request_queue")
        .select(F.col(S.ID).cast("string").alias("qid"), "endpoint_id", "enqueued_at")
        .groupBy("qid")
        .agg(F.min("endpoint_id").alias("endpoint_id"), F.min("enqueued_at").alias("enqueued_at"))
    )
    first = _responses(spark, tables_dir).groupBy(S.ID).agg(F.min("fetched_at").alias("first_fetched_at"))
    joined = queue.join(first, queue["qid"] == first[S.ID], "left")
    wait_us = F.unix_micros("first_fetched_at") - F.unix_micros("enqueued_at")
    waits = joined.select("endpoint_id", F.col(S.ID).isNotNull().alias("answered"), wait_us.alias("wait_us"))
    # Waits are summed exactly (38 digits hold any count of microsecond
    # waits) and divided once, so the mean does not depend on summation order.
    total_us = F.sum(F.col("wait_us").cast("decimal(38,0)")).cast("double")
    return waits.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("queued"),
        F.count(F.when(F.col("answered"), True)).alias("answered"),
        (F.try_divide(total_us, F.count("wait_us")) / F.lit(1e6)).alias("mean_wait_s"),
        (F.max("wait_us") / F.lit(1e6)).alias("max_wait_s"),
        F.count(F.when(F.col("wait_us").between(0, within_s * 1_000_000), True)).alias("answered_within"),
        F.count(F.when(F.col("wait_us") < 0, True)).alias("answered_before_enqueue"),
    )


# Landed calls once each (DuckDB SQL); shared by the expected-row queries below.
_DISTINCT_LOG = "(SELECT DISTINCT ON (__ID__, attempt, fetched_at) * FROM responses)"

# Expected rows of the outcome summary.
STATUS_CLASS_SUMMARY_SQL = f"""
SELECT endpoint_id,
       CASE WHEN __STATUS_CODE__ IS NULL THEN 'failed' ELSE substr(CAST(__STATUS_CODE__ AS VARCHAR), 1, 1) || 'xx' END AS outcome,
       count(*) AS calls, count(DISTINCT __ID__) AS requests
FROM {_DISTINCT_LOG} GROUP BY 1, 2
"""

# Expected rows of the error ranking.
TOP_ERROR_CLASSES_SQL = f"""
WITH c AS (
  SELECT endpoint_id,
         trim(CASE WHEN strpos(__ERROR__, ':') > 0 THEN split_part(__ERROR__, ':', 1) ELSE __ERROR__ END) AS error_class,
         count(*) AS failures
  FROM {_DISTINCT_LOG} WHERE __ERROR__ IS NOT NULL GROUP BY 1, 2)
SELECT endpoint_id, CAST(rank AS INTEGER) AS rank, error_class, failures FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint_id ORDER BY failures DESC, CAST(error_class AS BLOB)) AS rank FROM c)
WHERE rank <= 5
"""

# Expected rows of the retry measure.
RETRY_RECOVERY_SQL = f"""
WITH r AS (
  SELECT endpoint_id, __ID__, count(*) AS n_rows,
         arg_max(__STATUS_CODE__, (attempt, fetched_at)) AS final_status, max(attempt) AS max_attempt
  FROM {_DISTINCT_LOG} WHERE __ID__ <> 'health-probe' GROUP BY 1, 2)
SELECT endpoint_id, count(*) AS retried,
       count(*) FILTER (WHERE final_status BETWEEN 200 AND 299) AS recovered,
       CAST(max(max_attempt) AS INTEGER) AS max_attempts
FROM r WHERE n_rows > 1 GROUP BY 1
"""

# Expected rows of the header extraction.
RESPONSE_HEADER_VALUES_SQL = """
SELECT __ID__, attempt, fetched_at,
       __HEADER__['content-type'][1] AS content_type,
       TRY_CAST(__HEADER__['x-ratelimit-remaining'][1] AS INTEGER) AS ratelimit_remaining,
       __HEADER__['x-tag'] AS x_tag,
       CAST(cardinality(__HEADER__) AS INTEGER) AS header_count
FROM responses
"""

# Expected rows of the duplicate check.
DUPLICATE_LANDINGS_SQL = """
SELECT __ID__, attempt, fetched_at, count(*) AS copies
FROM responses GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

# Expected rows of the late-landing report.
LATE_LANDINGS_SQL = f"""
SELECT __ID__, attempt, fetched_at, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM {_DISTINCT_LOG}
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000
"""

# Expected rows of the hourly series.
HOURLY_CALL_VOLUME_SQL = f"""
SELECT endpoint_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour,
       count(*) AS calls,
       count(*) FILTER (WHERE __STATUS_CODE__ IS NULL OR __STATUS_CODE__ BETWEEN 500 AND 599) AS failures,
       avg(CAST(__ELAPSED_TIME__ AS DOUBLE)) AS mean_elapsed_ms
FROM {_DISTINCT_LOG} GROUP BY 1, 2
"""

# Expected rows of the current-response table.
LATEST_RESPONSES_SQL = """
SELECT __ID__, __BODY__, __HEADER__, __STATUS_CODE__, __STATUS_MSG__, __ERROR__, __ELAPSED_TIME__,
       __URL__, __DATA__, endpoint_id, method, attempt, fetched_at, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY __ID__ ORDER BY fetched_at DESC, attempt DESC) AS rn FROM responses)
WHERE rn = 1
"""

# Expected rows of the join back to the queue.
RESPONSES_JOINED_BACK_SQL = """
SELECT r.__ID__, q.person_id, q.endpoint_id, q.enqueued_at, r.attempt, r.__STATUS_CODE__ AS status_code, r.fetched_at
FROM responses r JOIN request_queue q ON r.__ID__ = CAST(q.__ID__ AS VARCHAR)
"""

# Expected rows of the null-safe reconciliation.
UNANSWERED_REQUESTS_SQL = """
WITH a AS (
  SELECT CAST(q.__ID__ AS VARCHAR) AS __ID__, q.__URL__,
         CASE WHEN upper(e.method) IN ('POST', 'PUT', 'DELETE') THEN q.__DATA__ ELSE '' END AS __DATA__
  FROM request_queue q LEFT JOIN endpoints e ON q.endpoint_id = e.endpoint_id)
SELECT * FROM a
WHERE NOT EXISTS (
  SELECT 1 FROM responses b
  WHERE b.__ID__ IS NOT DISTINCT FROM a.__ID__ AND b.__URL__ IS NOT DISTINCT FROM a.__URL__
    AND b.__DATA__ IS NOT DISTINCT FROM a.__DATA__)
"""

# Expected rows of the count reconciliation.
COUNT_RECONCILE_SQL = """
WITH q AS (SELECT DISTINCT endpoint_id, CAST(__ID__ AS VARCHAR) AS id FROM request_queue),
r AS (SELECT __ID__, bool_or(__STATUS_CODE__ BETWEEN 200 AND 299) AS ok FROM responses GROUP BY 1)
SELECT q.endpoint_id, count(*) AS queued, count(r.__ID__) AS answered,
       count(*) - count(r.__ID__) AS missing, count(*) FILTER (WHERE r.ok) AS succeeded
FROM q LEFT JOIN r ON q.id = r.__ID__ GROUP BY 1
"""

# Expected rows of the flattened profile replies.
FLAT_PROFILE_REPLIES_SQL = """
SELECT __ID__ AS id,
       CASE WHEN json_type(b, '$.data.full_name') = 'VARCHAR' THEN json_extract_string(b, '$.data.full_name') END AS full_name,
       CASE WHEN json_type(b, '$.data.country') = 'VARCHAR' THEN json_extract_string(b, '$.data.country') END AS country,
       CASE WHEN json_type(b, '$.data.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.data.age') AS BIGINT) END AS age,
       CASE WHEN json_type(b, '$.data.salary') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.data.salary') AS DOUBLE) END AS salary,
       __STATUS_CODE__ AS status_code, __ELAPSED_TIME__ AS elapsed_time
FROM (SELECT *, CASE WHEN json_valid(__BODY__) AND json_type(__BODY__) = 'OBJECT' THEN __BODY__ END AS b FROM responses)
WHERE endpoint_id IN (1, 2) AND __STATUS_CODE__ IN (200, 201)
"""

# Expected rows of the parsed profile replies: a field of the wrong JSON kind is NULL.
PARSED_PROFILE_REPLIES_SQL = """
SELECT __ID__, attempt, fetched_at, __STATUS_CODE__ AS status_code,
       CASE WHEN json_type(b, '$.data.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.data.age') AS BIGINT) END AS age,
       CASE WHEN json_type(b, '$.data.country') = 'VARCHAR' THEN json_extract_string(b, '$.data.country') END AS country,
       CASE WHEN json_type(b, '$.data.full_name') = 'VARCHAR' THEN json_extract_string(b, '$.data.full_name') END AS full_name,
       CASE WHEN json_type(b, '$.data.salary') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(b, '$.data.salary') AS BIGINT) END AS salary
FROM (SELECT *, CASE WHEN json_valid(__BODY__) AND json_type(__BODY__) = 'OBJECT' THEN __BODY__ END AS b FROM responses)
WHERE endpoint_id IN (1, 2)
"""

# Expected rows of the queue-to-answer turnaround (one-hour bound).
REQUEST_TURNAROUND_SQL = """
WITH q AS (SELECT CAST(__ID__ AS VARCHAR) AS qid, min(endpoint_id) AS endpoint_id, min(enqueued_at) AS enqueued_at
           FROM request_queue GROUP BY 1),
r AS (SELECT __ID__, min(fetched_at) AS first_fetched_at FROM responses GROUP BY 1),
w AS (SELECT q.endpoint_id, r.__ID__ IS NOT NULL AS answered,
             epoch_us(r.first_fetched_at) - epoch_us(q.enqueued_at) AS wait_us
      FROM q LEFT JOIN r ON q.qid = r.__ID__)
SELECT endpoint_id, count(*) AS queued, count(*) FILTER (WHERE answered) AS answered,
       CAST(sum(CAST(wait_us AS DECIMAL(38, 0))) AS DOUBLE) / count(wait_us) / 1e6 AS mean_wait_s,
       max(wait_us) / 1e6 AS max_wait_s,
       count(*) FILTER (WHERE wait_us BETWEEN 0 AND 3600000000) AS answered_within,
       count(*) FILTER (WHERE wait_us < 0) AS answered_before_enqueue
FROM w GROUP BY 1
"""
