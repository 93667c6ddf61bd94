"""Handing whole tables over to services that are particular: about order, bad records, ids and sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.operators.batch import http_batch, json_array_payload
from rowcall.operators.dialogue import Call, http_dialogue
from rowcall.operators.per_row import http_request
from rowcall.operators.responses import parse_json, unbatch
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import PROFILE_DDL, call_tasks, ranked_batches, salted_join, spread
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import distinct_copies, read_table

ROWS_PER_REQUEST = 500
#: Statuses that find fault with what was sent, so that smaller requests may pass.
REFUSED = (400, 413, 422)
#: A translation piece: as many characters as the service takes, cut beside white space.
PIECE_PATTERN = r"(?s).{1,%d}(?:(?<=[ \t\r\n])|(?=[ \t\r\n])|\z)"


def _json(*columns: str | Column) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def deliver_changes_in_order(
    spark: SparkSession, tables_dir: str, *, session: client.SessionFactory | None = None, url: str = f"{SERVICE_URL}/bulk"
) -> DataFrame:
    """Deliver every account's outbox changes in the order they were made, accounts side by side.

    An account's next request starts after its last one has ended, and only if
    that was accepted; its later changes then have NULL times and status.  So one
    account's requests are the work of one task, however large it is.  One
    delivery record is written for each request.
    """
    outbox = read_table(spark, tables_dir, "outbox").select("record_id", "account_id", "op", "payload", "created_at")
    by_account = distinct_copies(outbox, "outbox").repartition(call_tasks(outbox), "account_id")
    position = F.row_number().over(Window.partitionBy("account_id").orderBy("created_at", "record_id"))
    changes = by_account.select(
        F.col("record_id").alias(S.ID),
        "account_id",
        _json("record_id", "op", "payload").alias(S.DATA),
        position.cast("long").alias("position"),
    )
    numbered = changes.withColumn("request_no", F.ceil(F.col("position") / ROWS_PER_REQUEST).cast("long"))
    calls = http_batch(
        numbered.sortWithinPartitions("account_id", "position"),
        url,
        "POST",
        session=session,
        batch_size=ROWS_PER_REQUEST,
        batch_delimiter=json_array_payload,
        batch_key=["account_id", "request_no"],
        in_order="account_id",
    )
    ended = F.timestamp_micros(F.unix_micros(S.STARTED_AT) + F.col(S.ELAPSED_TIME) * 1000)
    return (
        materialize(calls, "ordered-deliveries")
        .select("account_id", "request_no", F.col(S.STARTED_AT).alias("started_at"), ended.alias("ended_at"), S.STATUS_CODE, F.posexplode(S.ID))
        .select(
            F.col("col").cast("bigint").alias("record_id"),
            "account_id",
            ((F.col("request_no") - 1) * ROWS_PER_REQUEST + F.col("pos") + 1).alias("position"),
            "request_no",
            "started_at",
            "ended_at",
            F.col(S.STATUS_CODE).alias("status_code"),
        )
    )


def halve_refused(url: str):
    """A dialogue that sends its rows at once and, while they are refused, sends each half by itself."""

    def send(rows: list[dict]):
        waiting = [rows]
        while waiting:
            part = waiting.pop()
            reply = yield Call("POST", url, json_array_payload(part))
            if reply.status in REFUSED and len(part) > 1:
                half = len(part) // 2
                waiting += [part[half:], part[:half]]

    return send


def isolate_rejected_records(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    url: str = f"{SERVICE_URL}/strict",
    thread_pool_size: int = 4,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Deliver all good outbox records to a route that refuses a whole request for one bad record.

    What makes a record bad is learnt from the replies alone.  Accepted records
    are never sent again, and a record is rejected only when refused by itself.
    One delivery record is written for each request, and the rejected records go
    to a quarantine table.  Returned for each record: outcome (``accepted``,
    ``rejected`` or, where the service had another fault, ``failed``) and status.
    """
    outbox = distinct_copies(read_table(spark, tables_dir, "outbox").select("record_id", "payload"), "outbox")
    requests = outbox.select(F.col("record_id").alias(S.ID), _json(F.col("record_id").alias("id"), "payload").alias(S.DATA))
    batches = ranked_batches(requests, [S.ID], ROWS_PER_REQUEST)
    talks = http_dialogue(batches, halve_refused(url), batch_size=ROWS_PER_REQUEST, session=session, thread_pool_size=thread_pool_size)
    sent = materialize(talks, "strict-deliveries").select(
        F.from_json(S.DATA, "ARRAY<STRUCT<id: BIGINT, payload: STRING>>").alias("records"), F.coalesce(S.STATUS_CODE, F.lit(0)).alias("status")
    )
    refused = F.col("status").isin(*REFUSED)
    last = sent.where(~refused | (F.size("records") == 1))
    materialize(last.where(refused).select(F.inline("records"), "status"), "rejected-records", quarantine_path)
    outcome = F.when(refused, "rejected").when(F.col("status").between(200, 299), "accepted").otherwise("failed")
    return last.select(F.explode("records.id").alias("record_id"), outcome.alias("outcome"), F.nullif("status", F.lit(0)).alias("status_code"))


def migrate_customers_orders(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Create all customers in a service that gives them new ids, then move their orders under those ids.

    The table of old and new ids is written before any order is sent, and so is
    one delivery record for each array of orders.  Returned for each order:
    outcome (``moved``, ``customer_refused``, ``no_customer`` or, where its array
    was refused, ``failed``), the customer that the service put it under, and the
    status; the last two are NULL for orders that weren't sent.
    """
    customers = spread(read_table(spark, tables_dir, "customer").select("c_custkey", "c_name"))
    creations = customers.select(
        F.col("c_custkey").alias(S.ID),
        F.lit(f"{base_url}/customers").alias(S.URL),
        _json(F.col("c_custkey").alias("ref"), F.col("c_name").alias("name")).alias(S.DATA),
        "c_custkey",
    )
    created = http_request(creations, "POST", session=session, thread_pool_size=thread_pool_size, carry=["c_custkey"])
    new_id = F.when(F.col(S.STATUS_CODE) == 201, F.get_json_object(S.BODY, "$.id"))
    ids = materialize(created.select("c_custkey", new_id.alias("remote_id"), F.col(S.STATUS_CODE).alias("creation_status")), "customer-ids")

    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    placed = salted_join(orders.where("o_custkey IS NOT NULL"), ids, "o_custkey", "c_custkey", "left", scan=orders)
    requests = placed.where("remote_id IS NOT NULL").select(
        F.col("o_orderkey").alias(S.ID), _json(F.col("o_orderkey").alias("order"), F.col("remote_id").alias("customer")).alias(S.DATA)
    )
    arrays = http_batch(
        requests, f"{base_url}/bulk", "POST", session=session, batch_size=ROWS_PER_REQUEST, batch_delimiter=json_array_payload
    )
    landed = parse_json(materialize(arrays, "moved-orders"), "data ARRAY<STRUCT<customer: STRING>>")
    moved = unbatch(landed.select(S.ID, S.STATUS_CODE, "data"), "data").select(
        F.col("id").cast("bigint").alias("o_orderkey"),
        F.when(F.col(S.STATUS_CODE) == 200, "moved").otherwise("failed").alias("outcome"),
        F.col("item.customer").alias("remote_customer"),
        F.col(S.STATUS_CODE).alias("status_code"),
    )
    unplaced = placed.where("remote_id IS NULL").select(
        "o_orderkey", F.when(F.col("c_custkey").isNull(), "no_customer").otherwise("customer_refused").alias("outcome")
    )
    without = orders.where("o_custkey IS NULL").select("o_orderkey", F.lit("no_customer").alias("outcome"))
    return moved.unionByName(unplaced.unionByName(without), allowMissingColumns=True)


def translate_long_documents(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    url: str = f"{SERVICE_URL}/translate",
    max_chars: int = 1000,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Translate every document through a service that takes at most ``max_chars`` characters at a time.

    Texts are cut beside white space into as few pieces as fit; all pieces of all
    documents are dealt out over the tasks, so a long text doesn't hold one up.
    The translated documents are written.  Returned for each: translated, the
    pieces it took and the status (200, or that of a piece that failed, with a
    NULL translation).  Empty texts, missing ones and texts with a word too long
    to send have no pieces; only the first of these have a translation.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sendable = F.coalesce((F.col("text") != "") & ~F.col("text").rlike(r"[^ \t\r\n]{%d}" % (max_chars + 1)), F.lit(False))
    cut = F.regexp_extract_all("text", F.lit(PIECE_PATTERN % max_chars), F.lit(0))
    pieces = docs.where(sendable).select("doc_id", F.posexplode(cut).alias("place", "piece")).repartition(call_tasks(docs, 5000))
    requests = pieces.select(
        F.col("doc_id").alias(S.ID), F.lit(url).alias(S.URL), _json(F.col("piece").alias("text")).alias(S.DATA), "doc_id", "place"
    )
    replies = http_request(requests, "POST", session=session, thread_pool_size=thread_pool_size, carry=["doc_id", "place"])
    text = F.from_json(S.BODY, "text STRING")["text"]
    landed = materialize(replies.select("doc_id", "place", F.col(S.STATUS_CODE).alias("status"), text.alias("text")), "translated-pieces")

    translated = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), "")
    whole = F.every(F.coalesce(F.col("status") == 200, F.lit(False)))
    joined = landed.groupBy("doc_id").agg(
        F.when(whole, translated).alias("translated"),
        F.count("*").cast("int").alias("pieces"),
        F.when(whole, 200).otherwise(F.max(F.when(F.col("status") != 200, F.col("status")))).alias("status_code"),
    )
    unsent = docs.where(~sendable).select(
        "doc_id", F.when(F.col("text") == "", "").alias("translated"), F.lit(0).alias("pieces"), F.lit(None).cast("int").alias("status_code")
    )
    return materialize(joined.unionByName(unsent), "translated-documents")


def replay_and_compare(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    url: str = f"{SERVICE_URL}/person",
    thread_pool_size: int = 4,
) -> DataFrame:
    """Replay logged profile requests against a service's new version and list the fields that differ.

    The latest successful request of each id is sent again as it was.  The new
    responses are written apart from the log.  One row for each request and field
    whose value changed, numbers as text; a failed call counts as missing values.
    """
    log = read_table(spark, tables_dir, "responses").where(
        (F.col("endpoint_id") == 1) & F.col(S.STATUS_CODE).between(200, 299) & F.json_object_keys(S.DATA).isNotNull()
    )
    latest = F.max_by(F.struct(S.DATA, F.col(S.BODY).alias("old_body")), F.struct("fetched_at", "attempt"))
    requests = log.groupBy(S.ID).agg(latest.alias("logged")).select(S.ID, F.lit(url).alias(S.URL), "logged.*")
    replies = http_request(spread(requests, call_tasks(log)), "POST", session=session, thread_pool_size=thread_pool_size, carry=["old_body"])
    new_body = F.when(F.col(S.STATUS_CODE).between(200, 299), F.col(S.BODY))
    landed = materialize(replies, "replayed-responses").select(
        S.ID, F.from_json("old_body", PROFILE_DDL)["data"].alias("old"), F.from_json(new_body, PROFILE_DDL)["data"].alias("new")
    )
    pairs = [
        F.struct(F.lit(f).alias("field"), F.col("old")[f].cast("string").alias("old_value"), F.col("new")[f].cast("string").alias("new_value"))
        for f in ("age", "country", "full_name", "salary")
    ]
    return landed.select(S.ID, F.inline(F.filter(F.array(*pairs), lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))))


# Expected outcome of every outbox record.
ISOLATED_RECORDS_SQL = """
SELECT record_id, CASE WHEN good THEN 'accepted' ELSE 'rejected' END AS outcome, CASE WHEN good THEN 200 ELSE 422 END AS status_code
FROM (SELECT DISTINCT record_id, coalesce(starts_with(payload, '{'), false) AS good FROM outbox)
"""

# Expected outcome of every order.
MIGRATED_ORDERS_SQL = """
SELECT o_orderkey, outcome, CASE WHEN outcome = 'moved' THEN 'c-' || o_custkey END AS remote_customer,
       CASE WHEN outcome = 'moved' THEN 200 END AS status_code
FROM (SELECT *, CASE WHEN c_custkey IS NULL THEN 'no_customer' WHEN c_name IS NULL THEN 'customer_refused' ELSE 'moved' END AS outcome
      FROM orders LEFT JOIN customer ON o_custkey = c_custkey)
"""

# Expected differences: the service answers with the name and country it was sent.
PROFILE_CHANGES_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (__ID__) __ID__, __DATA__ AS d, CASE WHEN json_valid(__BODY__) THEN __BODY__ END AS b
  FROM responses
  WHERE endpoint_id = 1 AND __STATUS_CODE__ BETWEEN 200 AND 299 AND json_valid(__DATA__) AND json_type(CASE WHEN json_valid(__DATA__) THEN __DATA__ END) = 'OBJECT'
  ORDER BY __ID__, fetched_at DESC, attempt DESC
), fields AS (
  SELECT __ID__, unnest([
    {field: 'age', old_value: CASE WHEN json_type(b, '$.data.age') IN ('BIGINT', 'UBIGINT') THEN b ->> '$.data.age' END, new_value: '25'},
    {field: 'country', old_value: CASE WHEN json_type(b, '$.data.country') = 'VARCHAR' THEN b ->> '$.data.country' END, new_value: d ->> '$.country'},
    {field: 'full_name', old_value: CASE WHEN json_type(b, '$.data.full_name') = 'VARCHAR' THEN b ->> '$.data.full_name' END,
     new_value: coalesce(d ->> '$.first_name', '') || coalesce(d ->> '$.last_name', '')},
    {field: 'salary', old_value: CASE WHEN json_type(b, '$.data.salary') IN ('BIGINT', 'UBIGINT') THEN b ->> '$.data.salary' END, new_value: '25000'}
  ], recursive := true) FROM latest)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
"""
