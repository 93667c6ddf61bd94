"""Declared schemas of the enrichment workload's tables, and readers for them.

Reading with a declared schema, rather than whatever the files say, makes a
job fail fast on a drifted landing zone and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the workload's own tables.
SCHEMAS: dict[str, str] = {
    "endpoints": (
        "endpoint_id BIGINT, name STRING, method STRING, url_template STRING, batch_size INT, "
        "connect_timeout_ms INT, read_timeout_ms INT, thread_pool_size INT, "
        "static_headers MAP<STRING,STRING>, static_params MAP<STRING,STRING>, "
        "hidden_params MAP<STRING,STRING>, enabled BOOLEAN"
    ),
    "people": (
        "person_id BIGINT, first_name STRING, last_name STRING, country STRING, age INT, "
        "code BIGINT, email STRING, updated_at TIMESTAMP"
    ),
    "request_queue": (
        "__ID__ BIGINT, endpoint_id BIGINT, person_id BIGINT, __URL__ STRING, __DATA__ STRING, "
        "__HEADERS__ MAP<STRING,STRING>, __PARAMS__ MAP<STRING,STRING>, "
        "__HIDDEN_PARAMS__ MAP<STRING,STRING>, enqueued_at TIMESTAMP"
    ),
    "responses": (
        "__ID__ STRING, endpoint_id BIGINT, method STRING, attempt INT, __BODY__ STRING, "
        "__HEADER__ MAP<STRING,ARRAY<STRING>>, __STATUS_CODE__ INT, __STATUS_MSG__ STRING, "
        "__ERROR__ STRING, __ELAPSED_TIME__ BIGINT, __URL__ STRING, __DATA__ STRING, "
        "fetched_at TIMESTAMP, landed_at TIMESTAMP"
    ),
    "batch_responses": (
        "__ID__ ARRAY<STRING>, endpoint_id BIGINT, __BODY__ STRING, "
        "__HEADER__ MAP<STRING,ARRAY<STRING>>, __STATUS_CODE__ INT, __STATUS_MSG__ STRING, "
        "__ERROR__ STRING, __ELAPSED_TIME__ BIGINT, __URL__ STRING, __DATA__ STRING, "
        "fetched_at TIMESTAMP"
    ),
    "outbox": (
        "record_id BIGINT, account_id BIGINT, entity STRING, op STRING, version INT, "
        "payload STRING, endpoint_id BIGINT, created_at TIMESTAMP"
    ),
}

# Columns whose equal values mark exact copies of a row in a landed table.
COPY_KEYS: dict[str, list[str]] = {
    "request_queue": ["__ID__"],
    "responses": ["__ID__", "attempt", "fetched_at"],
    "outbox": ["record_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``<tables_dir>/<name>.parquet``.

    Tables with a declared schema are read with it; others as stored.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def distinct_copies(df: DataFrame, table: str) -> DataFrame:
    """Collapse exact copies of a landed table by its copy key.

    Rows equal in the copy key are equal in every column, so keeping any one
    of them is exact.  The shuffle hashes the key, and Spark combines copies
    map-side before it.
    """
    return df.dropDuplicates(COPY_KEYS[table])
