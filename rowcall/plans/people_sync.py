"""Keep people and the services that know them in step, with as few calls as possible.

What earlier runs sent and received is in the response log, so these jobs
compare the people table with the log first and call only where they differ.
The log is reduced to one row per request id before it meets the queue: an id
that holds a large share of the log then weighs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions import json_object
from rowcall.operators.batch import http_batch, json_array_payload
from rowcall.operators.per_row import http_request
from rowcall.operators.responses import parse_json, unbatch
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import call_tasks, parse_echo, parse_profile, profile_columns, salted_join, spread
from rowcall.plans.enrich import person_requests
from rowcall.plans.log_analytics import PARSED_PROFILE_REPLIES_SQL
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import read_table

PERSON_FIELDS = ["first_name", "last_name", "country"]
PROFILE_FIELDS = ["full_name", "country", "age", "salary"]
RECORDS_PER_ARRAY = 500


def latest_per_person(log: DataFrame, queue: DataFrame, value: Column) -> DataFrame:
    """person_id, fetched_at and ``value`` of the latest log row about each person.

    The queue tells whom a request id is about.  Later means a greater
    fetched_at, then attempt, then id; copies in either table change nothing.
    """
    newest = F.max(F.struct("fetched_at", "attempt", F.col(S.ID).alias("id"), value.alias("value"))).alias("newest")
    per_id = log.groupBy(S.ID).agg(newest)
    about = queue.where("person_id IS NOT NULL").select(F.col(S.ID).cast("string").alias("queued_id"), "person_id")
    per_person = per_id.join(about, per_id[S.ID] == about["queued_id"]).groupBy("person_id").agg(F.max("newest").alias("newest"))
    return per_person.select("person_id", "newest.fetched_at", "newest.value")


def _successes(spark: SparkSession, tables_dir: str, *endpoints: int) -> DataFrame:
    log = read_table(spark, tables_dir, "responses")
    return log.where(F.col("endpoint_id").isin(*endpoints) & F.col(S.STATUS_CODE).between(200, 299))


def sync_people_changes(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """Create, update or delete the persons whose last accepted state differs from the table.

    The accepted state is the JSON body of the latest successful write.  Persons
    in line get no call and no row.  Every call's response is written; output:
    person_id, action and status_code.
    """
    sent = _successes(spark, tables_dir, 1).withColumn("sent", F.try_parse_json(S.DATA))
    sent = sent.where(F.schema_of_variant("sent").startswith("OBJECT"))
    state = F.struct(*[F.try_variant_get("sent", f"$.{name}", "string").alias(name) for name in PERSON_FIELDS])
    accepted = latest_per_person(sent, read_table(spark, tables_dir, "request_queue"), state)
    accepted = accepted.select(F.col("person_id").alias("accepted_id"), F.col("value").alias("accepted"))
    people = read_table(spark, tables_dir, "people").select("person_id", F.struct(*PERSON_FIELDS).alias("person"))
    both = people.join(accepted, people["person_id"] == accepted["accepted_id"], "full")
    action = (
        F.when(F.col("accepted_id").isNull(), "create")
        .when(F.col("person_id").isNull(), "delete")
        .when(~F.col("person").eqNullSafe(F.col("accepted")), "update")
    )
    changes = both.select(F.coalesce("person_id", "accepted_id").alias("person_id"), action.alias("action"), "person.*")
    changes = materialize(changes.where("action IS NOT NULL"), "people-changes")
    body = F.when(F.col("action") == "delete", json_object("person_id")).otherwise(
        json_object("person_id", *PERSON_FIELDS, keep_nulls=True)
    )
    requests = changes.select(
        F.col("person_id").alias(S.ID), F.lit(f"{base_url}/echo").alias(S.URL), body.alias(S.DATA), "person_id", "action"
    )
    verb = F.when(F.col("action") == "create", "POST").when(F.col("action") == "update", "PUT").otherwise("DELETE")
    responses = http_request(spread(requests), verb, session=session, carry=["person_id", "action"])
    delivered = materialize(responses, "people-changes-delivered")
    return delivered.select("person_id", "action", F.col(S.STATUS_CODE).alias("status_code"))


def refresh_stale_profiles(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """Profiles of all people, from the log where the person has not changed since, else from the service.

    Output: person_id, source ('log' or 'service') and the profile fields,
    written as one table.
    """
    replies = parse_profile(_successes(spark, tables_dir, 1, 2)).where("data.full_name IS NOT NULL")
    logged = latest_per_person(replies, read_table(spark, tables_dir, "request_queue"), F.col("data"))
    logged = logged.select(F.col("person_id").alias("logged_id"), "fetched_at", F.col("value").alias("data"))
    people = read_table(spark, tables_dir, "people").select("person_id", *PERSON_FIELDS, "updated_at")
    current = (people["person_id"] == logged["logged_id"]) & (logged["fetched_at"] >= people["updated_at"])
    known = materialize(people.join(logged, current, "left"), "logged-profiles")
    reused = known.where("logged_id IS NOT NULL").select(
        "person_id", F.lit("log").alias("source"), "data.full_name", "data.country", "data.age", F.col("data.salary").cast("double").alias("salary")
    )
    stale = person_requests(known.where("logged_id IS NULL"), base_url)
    responses = http_request(spread(stale), "POST", session=session, carry=["person_id"])
    called = parse_profile(responses).select("person_id", F.lit("service").alias("source"), *profile_columns(responses))
    return materialize(reused.union(called.drop("status_code")), "refreshed-profiles")


def enrich_and_forward(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """Enrich every person through one service and push the profiles in bulk to a second one.

    The first service's responses are written before the second is called, so
    no person is looked up twice.  One row per person: the fields as the second
    service returned them, and the status of each call; a person without a
    profile is not forwarded.
    """
    people = read_table(spark, tables_dir, "people")
    responses = http_request(spread(person_requests(people, base_url)), "POST", session=session, carry=["person_id"])
    enriched = parse_profile(materialize(responses, "forward-profiles"))
    records = enriched.where("data IS NOT NULL").select(
        F.col("person_id").alias(S.ID), json_object("person_id", *[f"data.{name}" for name in PROFILE_FIELDS]).alias(S.DATA)
    )
    batches = http_batch(
        spread(records), f"{base_url}/bulk", "POST", session=session, batch_size=RECORDS_PER_ARRAY, batch_delimiter=json_array_payload
    )
    delivered = parse_json(
        materialize(batches, "forward-deliveries"),
        "data ARRAY<STRUCT<full_name: STRING, country: STRING, age: BIGINT, salary: DOUBLE>>",
    )
    items = unbatch(delivered, "data").select(
        F.col("id").cast("long").alias("sent_id"), "item.*", F.col(S.STATUS_CODE).alias("deliver_status")
    )
    looked_up = enriched.select("person_id", F.col(S.STATUS_CODE).alias("enrich_status"))
    joined = looked_up.join(items, looked_up["person_id"] == items["sent_id"], "left")
    return joined.select("person_id", *PROFILE_FIELDS, "enrich_status", "deliver_status")


def lookup_once_per_value(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
) -> DataFrame:
    """Look up each distinct country once and give every person the answer.

    Persons without a country take no part in the join, and a country that
    many share is split over tasks.  Output: person_id, country, resolved and
    status_code.
    """
    people = read_table(spark, tables_dir, "people").select("person_id", "country")
    named = people.where("country <> ''")
    requests = named.select("country").distinct().select(
        F.col("country").alias(S.ID),
        F.lit(f"{base_url}/echo").alias(S.URL),
        F.create_map(F.lit("country"), F.col("country")).alias(S.PARAMS),
    )
    responses = materialize(http_request(spread(requests, call_tasks(people)), "GET", session=session), "country-lookups")
    answers = parse_echo(responses).select(
        F.col(S.ID).alias("asked"),
        F.try_element_at("echo.params", F.lit("country")).alias("resolved"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    answered = salted_join(named, answers, "country", "asked", "left").drop("asked")
    unnamed = people.where("country IS NULL OR country = ''")
    return answered.unionByName(unnamed, allowMissingColumns=True)


# Changes between people and the state last accepted from each, by the latest
# successful write whose body is a JSON object.
PEOPLE_CHANGES_SQL = """
WITH sent AS (
  SELECT q.person_id, r.__DATA__ AS body
  FROM responses r JOIN request_queue q ON r.__ID__ = CAST(q.__ID__ AS VARCHAR)
  WHERE r.endpoint_id = 1 AND r.__STATUS_CODE__ BETWEEN 200 AND 299 AND q.person_id IS NOT NULL
    AND CASE WHEN json_valid(r.__DATA__) THEN json_type(r.__DATA__) END = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY q.person_id ORDER BY r.fetched_at DESC, r.attempt DESC, r.__ID__ DESC) = 1
), compared AS (
  SELECT coalesce(p.person_id, s.person_id) AS person_id,
         CASE WHEN s.person_id IS NULL THEN 'create'
              WHEN p.person_id IS NULL THEN 'delete'
              WHEN p.first_name IS DISTINCT FROM s.body ->> '$.first_name'
                OR p.last_name IS DISTINCT FROM s.body ->> '$.last_name'
                OR p.country IS DISTINCT FROM s.body ->> '$.country' THEN 'update' END AS action
  FROM people p FULL JOIN sent s ON p.person_id = s.person_id
)
SELECT person_id, action, 200 AS status_code FROM compared WHERE action IS NOT NULL
"""

# Profiles from the log where fetched since the person's last update; the
# service answers for the others.
REFRESHED_PROFILES_SQL = f"""
WITH logged AS (
  SELECT q.person_id, r.*
  FROM ({PARSED_PROFILE_REPLIES_SQL}) r JOIN request_queue q ON r.__ID__ = CAST(q.__ID__ AS VARCHAR)
  WHERE r.status_code BETWEEN 200 AND 299 AND r.full_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY q.person_id ORDER BY r.fetched_at DESC, r.attempt DESC, r.__ID__ DESC) = 1
)
SELECT p.person_id,
       CASE WHEN l.person_id IS NULL THEN 'service' ELSE 'log' END AS source,
       CASE WHEN l.person_id IS NULL THEN coalesce(first_name, '') || coalesce(last_name, '') ELSE l.full_name END AS full_name,
       CASE WHEN l.person_id IS NULL THEN p.country ELSE l.country END AS country,
       CASE WHEN l.person_id IS NULL THEN 25 ELSE l.age END AS age,
       CAST(CASE WHEN l.person_id IS NULL THEN 25000 ELSE l.salary END AS DOUBLE) AS salary
FROM people p LEFT JOIN logged l ON p.person_id = l.person_id AND l.fetched_at >= p.updated_at
"""

# Every person's profile as both services return it.
FORWARDED_PROFILES_SQL = """
SELECT person_id, coalesce(first_name, '') || coalesce(last_name, '') AS full_name, country,
       25 AS age, CAST(25000 AS DOUBLE) AS salary, 200 AS enrich_status, 200 AS deliver_status
FROM people
"""

# Each person's country as the service received it; none is asked for without one.
COUNTRY_LOOKUPS_SQL = """
SELECT person_id, country, nullif(country, '') AS resolved, CASE WHEN country <> '' THEN 200 END AS status_code
FROM people
"""
