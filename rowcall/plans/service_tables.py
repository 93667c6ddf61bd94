"""A service used as a table: by format name, from SQL text, and as a stored copy that is kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall import client, schema as S
from rowcall.functions.sql_call import register_http_call
from rowcall.operators.responses import unbatch
from rowcall.operators.stored_replies import refresh_replies
from rowcall.plans import SERVICE_URL
from rowcall.plans._common import spread
from rowcall.sources.http_format import register_http_format
from rowcall.sources.sinks import materialize, run_folder
from rowcall.sources.tables import read_table


def service_as_table_format(
    spark: SparkSession, tables_dir: str, *, session: client.SessionFactory | None = None, base_url: str = SERVICE_URL
) -> DataFrame:
    """Read every customer from one route and write it to another, both by format name.

    The request table and one delivery record for each array sent are stored.
    Returned for each customer: c_custkey, c_name as the second route gave it
    back, and the status of the read and of the write.
    """
    register_http_format(spark, session=session)
    customers = read_table(spark, tables_dir, "customer").select(F.col("c_custkey").cast("bigint").alias("c_custkey"), "c_name")
    requests = run_folder(spark, "customer-requests")
    body = F.to_json(F.struct("c_custkey", "c_name"), {"ignoreNullFields": "false"})
    materialize(customers.select(F.col("c_custkey").alias(S.ID), F.lit(f"{base_url}/echo").alias(S.URL), body.alias(S.DATA)), "", requests)

    read = materialize(spark.read.format("http").option("method", "POST").load(requests), "customers-read")
    received = read.select(F.from_json(F.get_json_object(S.BODY, "$.body"), "c_custkey BIGINT, c_name STRING").alias("c")).select("c.*")
    deliveries = run_folder(spark, "customer-deliveries")
    target = received.where("c_custkey IS NOT NULL").write.format("http").mode("append")
    target.option("deliveries", deliveries).option("batch_size", 500).save(f"{base_url}/bulk")

    sent = spark.read.schema(S.BATCH_RESPONSE_SCHEMA).parquet(deliveries)
    items = F.from_json(S.BODY, "data ARRAY<STRUCT<c_name: STRING>>")["data"]
    written = unbatch(sent.select(S.ID, S.STATUS_CODE, items.alias("items")), "items").select(F.col("id").alias("written_id"), F.col("item.c_name").alias("c_name"), F.col(S.STATUS_CODE).alias("write_status"))
    return read.join(written, F.col(S.ID) == F.col("written_id"), "left").select(
        F.col(S.ID).cast("bigint").alias("c_custkey"), "c_name", F.col(S.STATUS_CODE).alias("read_status"), "write_status"
    )


#: One statement groups the orders, sends each group and reads the replies.
PUSH_TOTALS_SQL = """
WITH totals AS (
  SELECT o_custkey AS customer, count(*) AS orders, sum(CAST(o_totalprice AS DOUBLE)) AS total
  FROM {orders} WHERE o_custkey IS NOT NULL GROUP BY o_custkey
), replies AS (
  SELECT __STATUS_CODE__, from_json(get_json_object(__BODY__, '$.body'), 'customer BIGINT, orders BIGINT, total DOUBLE') AS sent
  FROM http_call(TABLE(
    SELECT customer AS __ID__, :url AS __URL__,
           to_json(named_struct('customer', customer, 'orders', orders, 'total', CASE WHEN abs(total) < double('Infinity') THEN total END),
                   map('ignoreNullFields', 'false')) AS __DATA__
    FROM totals), 'POST')
)
SELECT sent.customer AS o_custkey, sent.orders, sent.total, __STATUS_CODE__ AS status_code FROM replies
"""


def sql_push_customer_totals(
    spark: SparkSession, tables_dir: str, *, session: client.SessionFactory | None = None, base_url: str = SERVICE_URL
) -> DataFrame:
    """Sum up each customer's orders and push the totals to a service, in one SQL statement.

    A total is NULL where no price is known or the sum isn't finite.  Returned
    for each customer with orders: what the service received, and its status.
    """
    register_http_call(spark, session=session, thread_pool_size=4)
    totals = spark.sql(PUSH_TOTALS_SQL, args={"url": f"{base_url}/echo"}, orders=read_table(spark, tables_dir, "orders"))
    return materialize(totals, "customer-totals")


def revalidate_stored_replies(
    spark: SparkSession,
    tables_dir: str,
    *,
    session: client.SessionFactory | None = None,
    base_url: str = SERVICE_URL,
    store_path: str | None = None,
) -> DataFrame:
    """Store every part's record, then bring the store up to date by downloading only what changed.

    Returned for each part: the status of the second run and the record and etag
    as stored after it (NULL for parts that are gone).
    """
    store_path = store_path or run_folder(spark, "part-records")
    parts = read_table(spark, tables_dir, "part").select(F.col("p_partkey").alias(S.ID))
    requests = spread(parts).withColumn(S.URL, F.concat(F.lit(f"{base_url}/parts/"), F.col(S.ID).cast("string")))
    for run in ("1", "2"):
        records = refresh_replies(requests, store_path, headers={"x-run": run}, session=session, thread_pool_size=4)
    return records.select(
        F.col(S.ID).cast("bigint").alias("p_partkey"),
        F.col(S.STATUS_CODE).alias("status_code"),
        F.col(S.BODY).alias("body"),
        F.col("validators")["If-None-Match"].alias("etag"),
    )


# Expected rows of the round trip by format name.
CUSTOMER_ROUND_TRIP_SQL = """
SELECT CAST(c_custkey AS BIGINT) AS c_custkey, c_name, 200 AS read_status, 200 AS write_status FROM customer
"""

# Expected rows of the pushed totals: the same grouping without the call.
CUSTOMER_TOTALS_SQL = """
SELECT CAST(o_custkey AS BIGINT) AS o_custkey, count(*) AS orders,
       CASE WHEN isfinite(sum(CAST(o_totalprice AS DOUBLE))) THEN sum(CAST(o_totalprice AS DOUBLE)) END AS total, 200 AS status_code
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""

# Expected records after the second run.
PART_RECORDS_SQL = """
SELECT CAST(p_partkey AS BIGINT) AS p_partkey, CASE p_partkey % 10 WHEN 0 THEN 200 WHEN 1 THEN 404 ELSE 304 END AS status_code,
       CASE WHEN p_partkey % 10 <> 1 THEN '{"part":' || p_partkey || ',"version":' || version || '}' END AS body,
       CASE WHEN p_partkey % 10 <> 1 THEN '"' || p_partkey || '-' || version || '"' END AS etag
FROM (SELECT p_partkey, CASE WHEN p_partkey % 10 = 0 THEN 2 ELSE 1 END AS version FROM part)
"""
