"""Jobs whose next call depends on the last reply: paged searches and asynchronous imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.operators.dialogue import Call, http_dialogue
from rowcall.operators.responses import parse_json, unbatch
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import spread
from rowcall.sources.sinks import materialize
from rowcall.sources.tables import read_table

ORDERS_PER_JOB = 1000


def search_pages(url: str):
    """A dialogue that fetches every page of a search for ``query``, until all hits are seen.

    The service says how many hits there are; the first reply that fails ends
    the search, which leaves its error in the result.
    """

    def pages(row: dict):
        page, seen, total = 1, 0, 1
        while seen < total:
            reply = yield Call("GET", url, params={"q": row["query"], "page": str(page)})
            if reply.status != 200:
                return
            found = reply.json()
            page, seen, total = page + 1, seen + len(found["results"]), found["total"]
            if not found["results"]:
                return  # the service announced more than it has

    return pages


def harvest_search_pages(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Search for every person's last name and collect the hits of all pages.

    Names are sent as stored; people without one aren't searched for.  One row
    for each hit: person_id, page, hit_id and title.
    """
    people = read_table(spark, tables_dir, "people").select("person_id", "last_name")
    asked = spread(people).where("last_name <> ''").select(F.col("person_id").alias(S.ID), "person_id", F.col("last_name").alias("query"))
    replies = http_dialogue(asked, search_pages(f"{base_url}/search"), session=session, thread_pool_size=thread_pool_size, carry=["person_id"])
    landed = materialize(replies, "search-pages")
    hits = parse_json(landed, "results ARRAY<STRUCT<id: INT, title: STRING>>").select("person_id", F.col(S.STEP).alias("page"), F.inline("results"))
    return hits.select("person_id", "page", F.col("id").alias("hit_id"), "title")


def import_job(url: str, pause_ms: int):
    """A dialogue that submits its rows' ``__DATA__`` as one job and polls it while it runs."""

    def submit_and_poll(rows: list[dict]):
        reply = yield Call("POST", url, "[" + ",".join(r[S.DATA] for r in rows) + "]")
        if reply.status != 202:
            return
        job = f"{url}/{reply.json()['job']}"
        running = True
        while running:
            reply = yield Call("GET", job, pause_ms=pause_ms)
            running = reply.status == 200 and reply.json()["state"] == "running"

    return submit_and_poll


def import_orders_async(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    pause_ms: int = 10,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Import all orders through a service that works on submitted jobs in its own time.

    Orders go in jobs of up to 1,000; each is polled on its session until done.
    One record for each job is written, with its orders' ids, every status and
    the final reply.  Returned for each order: the status of the submission, the
    polls that its job needed and its own result (NULL where the job ended
    otherwise than done).
    """
    orders = spread(read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderstatus"), rows_per_task=100 * ORDERS_PER_JOB)
    element = F.to_json(F.struct(F.col("o_orderkey").alias("id"), F.col("o_orderstatus").alias("status")))
    requests = orders.select(F.col("o_orderkey").alias(S.ID), element.alias(S.DATA))
    talks = http_dialogue(
        requests,
        import_job(f"{base_url}/jobs", pause_ms),
        batch_size=ORDERS_PER_JOB,
        session=session,
        thread_pool_size=thread_pool_size,
        last_only=True,
    )
    jobs = parse_json(materialize(talks, "import-jobs"), "state STRING, data ARRAY<STRING>")
    return unbatch(jobs.select(S.ID, S.STATUSES, "data"), "data").select(
        F.col("id").cast("bigint").alias("o_orderkey"),
        F.get(S.STATUSES, F.lit(0)).alias("submit_status"),
        (F.size(S.STATUSES) - 1).alias("polls"),
        F.col("item").alias("result"),
    )


def private_record(url: str, login_url: str):
    """A dialogue that fetches ``url`` and, where the session's login has run out, logs in and asks once more."""

    def ask(row: dict):
        reply = yield Call("GET", url)
        if reply.status == 401:
            login = yield Call("POST", login_url)
            if login.status == 200:
                yield Call("GET", url, session_headers={"Authorization": f"Bearer {login.json()['token']}"})

    return ask


def renew_expired_logins(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    thread_pool_size: int = 4,
) -> DataFrame:
    """Fetch a private record for every person from a service whose logins run out during the job.

    Every session logs in when it starts and again when it is refused; the refused
    call is then repeated.  Returned for each person: the status and the number
    in the reply, and how often the record was asked for.
    """
    login_url = f"{base_url}/login?lease=short"
    people = spread(read_table(spark, tables_dir, "people").select("person_id"))
    replies = http_dialogue(
        people.select(F.col("person_id").alias(S.ID), "person_id"),
        private_record(f"{base_url}/private", login_url),
        session=client.login_session(login_url, base=session),
        thread_pool_size=thread_pool_size,
        last_only=True,
        carry=["person_id"],
    )
    return materialize(replies, "private-records").select(
        "person_id",
        F.col(S.STATUS_CODE).alias("status_code"),
        F.get_json_object(S.BODY, "$.calls").cast("int").alias("call_number"),
        F.when(F.col(S.STEP) == 3, 2).otherwise(1).alias("tries"),
    )


# Expected hits: one for each character of a last name.
SEARCH_HITS_SQL = """
SELECT person_id, CAST((i - 1) // 5 + 1 AS INTEGER) AS page, CAST(i AS INTEGER) AS hit_id, chars[i] AS title
FROM (SELECT person_id, list_transform(range(1, length(last_name) + 1), lambda n: substring(last_name, n, 1)) AS chars FROM people),
     unnest(range(1, len(chars) + 1)) AS t(i)
"""

# Expected outcome of every order.
IMPORTED_ORDERS_SQL = """
SELECT o_orderkey, 202 AS submit_status, 3 AS polls,
       CASE WHEN o_orderstatus IS NULL THEN 'rejected' ELSE 'accepted' END AS result
FROM orders
"""
