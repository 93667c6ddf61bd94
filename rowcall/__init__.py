"""rowcall: call web APIs from Spark tables.

Turn a DataFrame into HTTP requests, one per row (``http_request``) or one per
chunk of rows (``http_batch``), send them from the executors, and get every
reply or failure back as a typed row that ordinary DataFrame code can parse,
unbatch and join back to its source.
"""

from rowcall.client import login_session, new_session, use_sessions
from rowcall.functions.sql_call import register_http_call
from rowcall.operators.batch import csv_payload, http_batch, json_array_payload, newline_payload
from rowcall.operators.per_row import http_request
from rowcall.operators.stored_replies import refresh_replies
from rowcall.sources.http_format import register_http_format
from rowcall.sources.requests import build_requests
from rowcall.operators.responses import (
    flatten,
    infer_body_schema,
    join_back,
    missing_rows,
    parse_json,
    schema_to_ddl,
    unbatch,
)

__all__ = [
    "http_request",
    "http_batch",
    "register_http_format",
    "register_http_call",
    "refresh_replies",
    "build_requests",
    "newline_payload",
    "json_array_payload",
    "csv_payload",
    "new_session",
    "login_session",
    "use_sessions",
    "parse_json",
    "infer_body_schema",
    "schema_to_ddl",
    "unbatch",
    "flatten",
    "join_back",
    "missing_rows",
]
