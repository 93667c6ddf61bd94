"""Profile enrichment: look people up in the profile service and keep the replies.

Every job reads its input with a declared schema, builds the request columns
with Spark expressions, calls the service once per row (or per batch), and
writes the enriched table once, so that later actions read the written rows
instead of calling again.  Business columns ride through the call with
``carry`` instead of being joined back, which saves a shuffle of both sides;
the jobs that demonstrate joining back on generated ids do join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions import encode_path_segment, json_object, render_map
from rowcall.operators.batch import http_batch, json_array_payload
from rowcall.operators.per_row import http_request
from rowcall.operators.responses import join_back, parse_json, unbatch
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import parse_profile, profile_columns, spread
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import read_table

# Made-up service credentials of the bundled test service: a visible user name
# and the hidden values that override it.
VISIBLE_PARAMS = {"username": "svc_visible"}
HIDDEN_PARAMS = {"username": "svc_hidden", "password": "pw_hidden"}

PROFILE_OUTPUT = ["person_id", "full_name", "country", "age", "salary", "status_code"]


def person_body(keep_nulls: bool = False):
    """JSON object of first_name, last_name and country, as stored."""
    return json_object("first_name", "last_name", "country", keep_nulls=keep_nulls)


def person_requests(people: DataFrame, base_url: str) -> DataFrame:
    """POST requests to the profile route, one per person, id person_id."""
    return people.select(
        F.col("person_id").alias(S.ID),
        F.lit(f"{base_url}/person").alias(S.URL),
        person_body().alias(S.DATA),
        "person_id",
    )


def _post_people(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory,
    base_url: str,
    thread_pool_size: int,
    batch_size: int,
    partitions: int | None,
    name: str,
) -> DataFrame:
    people = read_table(spark, tables_dir, "people")
    requests = spread(person_requests(people, base_url), partitions)
    responses = http_request(
        requests,
        "POST",
        session=session,
        thread_pool_size=thread_pool_size,
        batch_size=batch_size,
        carry=["person_id"],
    )
    enriched = parse_profile(responses).select("person_id", *profile_columns(responses))
    return materialize(enriched, name)


def enrich_people_post(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    thread_pool_size: int = 1,
    batch_size: int = 5000,
    partitions: int | None = None,
) -> DataFrame:
    """POST every person's names and country to the profile route; one row per person.

    Output: person_id, full_name, country, age, salary, status_code, parsed
    from the reply (NULL when the reply is not a profile).
    """
    return _post_people(
        spark,
        tables_dir,
        session=session,
        base_url=base_url,
        thread_pool_size=thread_pool_size,
        batch_size=batch_size,
        partitions=partitions,
        name="enrich-people-post",
    )


def enrich_people_concurrent(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    thread_pool_size: int = 8,
    batch_size: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """The POST enrichment with several calls in flight per task.

    Results equal the serial run: each task keeps input order and at most
    ``thread_pool_size`` calls in flight, and closes its threads and sessions
    when it ends.
    """
    return _post_people(
        spark,
        tables_dir,
        session=session,
        base_url=base_url,
        thread_pool_size=thread_pool_size,
        batch_size=batch_size,
        partitions=partitions,
        name="enrich-people-concurrent",
    )


def enrich_people_get(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    partitions: int | None = None,
) -> DataFrame:
    """GET /person/{name}/{country} per person, path segments percent-encoded.

    The name is first_name || last_name.  A person with a NULL part gets a
    NULL URL: nothing is sent and the row has NULL status and fields.
    """
    people = read_table(spark, tables_dir, "people")
    url = F.concat(
        F.lit(f"{base_url}/person/"),
        encode_path_segment(F.concat("first_name", "last_name")),
        F.lit("/"),
        encode_path_segment("country"),
    )
    requests = spread(people.select(F.col("person_id").alias(S.ID), url.alias(S.URL), "person_id"), partitions)
    responses = http_request(requests, "GET", session=session, carry=["person_id"])
    enriched = parse_profile(responses).select("person_id", *profile_columns(responses))
    return materialize(enriched, "enrich-people-get")


def enrich_people_session(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    params: dict[str, str] | None = None,
    hidden_params: dict[str, str] | None = None,
    batch_size: int = 5000,
    partitions: int | None = None,
) -> DataFrame:
    """The POST enrichment through a logged-in session with visible and hidden params.

    Each chunk of ``batch_size`` rows shares one session that logged in with
    POST /login; hidden params override the visible ones and never appear in
    the output, the logs or the plan.  Output: the profile columns plus url,
    the request URL as given.
    """
    people = read_table(spark, tables_dir, "people")
    requests = spread(person_requests(people, base_url), partitions)
    responses = http_request(
        requests,
        "POST",
        session=session or client.login_session(f"{base_url}/login"),
        params=VISIBLE_PARAMS if params is None else params,
        hidden_params=HIDDEN_PARAMS if hidden_params is None else hidden_params,
        batch_size=batch_size,
        carry=["person_id"],
    )
    enriched = parse_profile(responses).select(
        "person_id", *profile_columns(responses), F.col(S.URL).alias("url")
    )
    return materialize(enriched, "enrich-people-session")


def enrich_row_maps(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    partitions: int | None = None,
) -> DataFrame:
    """POST each person with per-row header, param and hidden-param maps.

    Header ``data`` is the first name, param ``params`` the last name and
    hidden param ``hidden_params`` the country; the body is the person as
    JSON with nulls kept, followed by one space.  Output: the profile columns
    with the request's URL, exact body and the three maps rendered as text.
    """
    people = read_table(spark, tables_dir, "people")
    headers = F.create_map(F.lit("data"), F.col("first_name"))
    params = F.create_map(F.lit("params"), F.col("last_name"))
    hidden = F.create_map(F.lit("hidden_params"), F.col("country"))
    requests = people.select(
        F.col("person_id").alias(S.ID),
        F.lit(f"{base_url}/person").alias(S.URL),
        F.concat(person_body(keep_nulls=True), F.lit(" ")).alias(S.DATA),
        headers.alias(S.HEADERS),
        params.alias(S.PARAMS),
        hidden.alias(S.HIDDEN_PARAMS),
        "person_id",
        render_map(headers).alias("http_request_headers"),
        render_map(params).alias("http_request_params"),
        render_map(hidden).alias("http_request__hidden_params"),
    )
    responses = http_request(
        spread(requests, partitions),
        "POST",
        session=session,
        params={"username": VISIBLE_PARAMS["username"]},
        hidden_params={"password": HIDDEN_PARAMS["password"]},
        carry=["person_id", "http_request_headers", "http_request_params", "http_request__hidden_params"],
    )
    enriched = parse_profile(responses).select(
        "person_id",
        *profile_columns(responses),
        F.col(S.URL).alias("http_request_url"),
        F.col(S.DATA).alias("http_payload"),
        "http_request_headers",
        "http_request_params",
        "http_request__hidden_params",
    )
    return materialize(enriched, "enrich-row-maps")


def enrich_customers(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    partitions: int | None = None,
) -> DataFrame:
    """Enrich customers as people: names split at the first '#', country from the nation.

    Output: c_custkey, full_name, country, age, salary, status_code and the
    customer's c_mktsegment.  Customers without a nation are absent.
    """
    customers = read_table(spark, tables_dir, "customer").select(
        "c_custkey", "c_name", "c_nationkey", "c_mktsegment"
    )
    customers = spread(customers, partitions)
    nations = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    named = customers.join(nations, customers.c_nationkey == nations.n_nationkey, "inner")
    parts = F.split(F.col("c_name"), "#", 2)
    requests = named.select(
        F.col("c_custkey").alias(S.ID),
        F.lit(f"{base_url}/person").alias(S.URL),
        json_object(
            parts.getItem(0).alias("first_name"),
            F.try_element_at(parts, F.lit(2)).alias("last_name"),
            F.col("n_name").alias("country"),
        ).alias(S.DATA),
        "c_custkey",
        "c_mktsegment",
    )
    responses = http_request(requests, "POST", session=session, carry=["c_custkey", "c_mktsegment"])
    enriched = parse_profile(responses).select("c_custkey", *profile_columns(responses), "c_mktsegment")
    return materialize(enriched, "enrich-customers")


def _join_back_on_generated_ids(people: DataFrame, ids, session, base_url: str, name: str) -> DataFrame:
    # The generated ids are written once, so the request side and the join
    # side read the same ids however often the plan runs.
    with_ids = materialize(people.select(ids.alias("request_id"), "person_id", person_body().alias("body")), f"{name}-ids")
    requests = with_ids.select(
        F.col("request_id").alias(S.ID),
        F.lit(f"{base_url}/person").alias(S.URL),
        F.col("body").alias(S.DATA),
    )
    responses = materialize(http_request(spread(requests), "POST", session=session), f"{name}-responses")
    parsed = parse_profile(responses)
    joined = join_back(with_ids, parsed, "request_id")
    return materialize(joined.select("person_id", *profile_columns(parsed)), name)


def enrich_with_generated_ids(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """The POST enrichment keyed by generated 64-bit ids, joined back on them."""
    people = read_table(spark, tables_dir, "people")
    return _join_back_on_generated_ids(
        people, F.monotonically_increasing_id(), session, base_url, "enrich-generated-ids"
    )


def enrich_with_random_ids(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """The POST enrichment keyed by random UUID text ids, joined back on them."""
    people = read_table(spark, tables_dir, "people")
    return _join_back_on_generated_ids(people, F.expr("uuid()"), session, base_url, "enrich-random-ids")


# SQL of the source query: people with a country, as id, URL and JSON body.
SOURCE_SQL = """
WITH cte AS (
  SELECT person_id, first_name, last_name, country FROM {people} WHERE country IS NOT NULL
)
SELECT person_id AS id,
       :url AS url,
       to_json(named_struct('first_name', first_name, 'last_name', last_name, 'country', country)) AS body
FROM cte
"""

# SQL of the final step: the named request table joined with the parsed replies.
JOIN_SQL = """
SELECT r.id AS person_id, p.data.full_name AS full_name, p.data.country AS country,
       CAST(p.data.age AS BIGINT) AS age, CAST(p.data.salary AS DOUBLE) AS salary,
       p.__STATUS_CODE__ AS status_code
FROM {requests} r JOIN {replies} p ON CAST(r.id AS STRING) = p.__ID__
"""


def sql_source_requests(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """Start from SQL with a CTE, call the service, finish with a SQL join.

    Intermediate results are named by passing DataFrames into ``spark.sql``,
    which keeps the names local to the statement instead of the session.
    """
    people = read_table(spark, tables_dir, "people")
    requests = spark.sql(SOURCE_SQL, args={"url": f"{base_url}/person"}, people=people)
    requests = materialize(requests, "sql-source-requests")
    calls = requests.select(F.col("id").alias(S.ID), F.col("url").alias(S.URL), F.col("body").alias(S.DATA))
    replies = materialize(parse_profile(http_request(spread(calls), "POST", session=session)), "sql-source-replies")
    return spark.sql(JOIN_SQL, requests=requests, replies=replies)


def bulk_people_unbatch(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    batch_size: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """POST people as JSON arrays to the bulk route and unbatch the echoed arrays.

    Reply items pair with ids by position, so each person gets exactly the
    item built from its own body.  Output: id, first_name, last_name,
    country from the reply item, and the batch's status_code.
    """
    people = read_table(spark, tables_dir, "people")
    requests = people.select(F.col("person_id").alias(S.ID), person_body().alias(S.DATA))
    batches = http_batch(
        spread(requests, partitions),
        f"{base_url}/bulk",
        "POST",
        session=session,
        batch_size=batch_size,
        batch_delimiter=json_array_payload,
    )
    parsed = parse_json(batches, "data ARRAY<STRUCT<first_name: STRING, last_name: STRING, country: STRING>>")
    rows = unbatch(parsed, "data", id_name="id", item_name="item")
    out = rows.select(
        "id",
        F.col("item.first_name").alias("first_name"),
        F.col("item.last_name").alias("last_name"),
        F.col("item.country").alias("country"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    return materialize(out, "bulk-people-unbatch")


# Expected rows of the POST enrichment (DuckDB SQL over the same tables): the
# profile service answers every person, joining the names as sent.
PEOPLE_PROFILES_SQL = """
SELECT person_id,
       coalesce(first_name, '') || coalesce(last_name, '') AS full_name,
       country,
       CAST(25 AS BIGINT) AS age,
       CAST(25000 AS DOUBLE) AS salary,
       200 AS status_code
FROM people
"""

# Expected rows of the session enrichment: the POST rows plus the request URL.
PEOPLE_PROFILES_WITH_URL_SQL = """
SELECT person_id,
       coalesce(first_name, '') || coalesce(last_name, '') AS full_name,
       country,
       CAST(25 AS BIGINT) AS age,
       CAST(25000 AS DOUBLE) AS salary,
       200 AS status_code,
       'http://api.test/person' AS url
FROM people
"""

# Expected rows of the GET enrichment: nothing is sent for a NULL name part.
PEOPLE_PROFILES_BY_PATH_SQL = """
SELECT person_id,
       CASE WHEN sent THEN first_name || last_name END AS full_name,
       CASE WHEN sent THEN country END AS country,
       CASE WHEN sent THEN CAST(25 AS BIGINT) END AS age,
       CASE WHEN sent THEN CAST(25000 AS DOUBLE) END AS salary,
       CASE WHEN sent THEN 200 END AS status_code
FROM (SELECT *, first_name IS NOT NULL AND last_name IS NOT NULL AND country IS NOT NULL AS sent FROM people)
"""

# Expected rows of the per-row-maps enrichment: replies beside the request's
# URL, exact body and the three maps rendered as {key -> value}.
PEOPLE_PROFILES_WITH_MAPS_SQL = """
SELECT person_id,
       coalesce(first_name, '') || coalesce(last_name, '') AS full_name,
       country,
       CAST(25 AS BIGINT) AS age,
       CAST(25000 AS DOUBLE) AS salary,
       200 AS status_code,
       'http://api.test/person' AS http_request_url,
       '{"first_name":' || coalesce(to_json(first_name)::VARCHAR, 'null')
         || ',"last_name":' || coalesce(to_json(last_name)::VARCHAR, 'null')
         || ',"country":' || coalesce(to_json(country)::VARCHAR, 'null') || '} ' AS http_payload,
       '{data -> ' || coalesce(first_name, 'null') || '}' AS http_request_headers,
       '{params -> ' || coalesce(last_name, 'null') || '}' AS http_request_params,
       '{hidden_params -> ' || coalesce(country, 'null') || '}' AS http_request__hidden_params
FROM people
"""

# Expected rows of the customer enrichment: customers with a nation, names
# joined without the '#' (empty when the customer has no name), the nation as
# country.
CUSTOMER_PROFILES_SQL = """
SELECT c_custkey,
       replace(coalesce(c_name, ''), '#', '') AS full_name,
       n_name AS country,
       CAST(25 AS BIGINT) AS age,
       CAST(25000 AS DOUBLE) AS salary,
       200 AS status_code,
       c_mktsegment
FROM customer JOIN nation ON c_nationkey = n_nationkey
"""

# Expected rows of the SQL-sourced enrichment: people with a country.
PEOPLE_WITH_COUNTRY_PROFILES_SQL = """
SELECT person_id,
       coalesce(first_name, '') || coalesce(last_name, '') AS full_name,
       country,
       CAST(25 AS BIGINT) AS age,
       CAST(25000 AS DOUBLE) AS salary,
       200 AS status_code
FROM people
WHERE country IS NOT NULL
"""

# Expected rows of the bulk unbatching: each person's stored fields, echoed.
PEOPLE_ECHOED_SQL = """
SELECT CAST(person_id AS VARCHAR) AS id, first_name, last_name, country, 200 AS status_code
FROM people
"""
