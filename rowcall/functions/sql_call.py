"""The per-row HTTP call as a table function, for pipelines written in SQL alone.

    SELECT __ID__, __STATUS_CODE__, __BODY__
    FROM http_call(TABLE(SELECT id AS __ID__, url AS __URL__, body AS __DATA__ FROM requests), 'POST')

Any query's result with the request columns can be passed in, and the response
columns come out.  As with ``http_request``, each evaluation of the statement
calls the service: write its result (``CREATE TABLE .. AS``) before using it twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udtf

from rowcall import client, schema as S
from rowcall._shipping import ship_package
from rowcall.operators.per_row import CONNECT_TIMEOUT_MS, READ_TIMEOUT_MS, call_batches


def _argument(given, name: str):
    """The value of a constant argument, which arrives as an array that repeats it."""
    values = given.to_pylist() if isinstance(given, (pa.Array, pa.ChunkedArray)) else [given]
    if any(v != values[0] for v in values[1:]):
        raise ValueError(f"http_call: {name} must be the same for all rows; put what differs into the request columns")
    value = values[0] if values else None
    return dict(value) if isinstance(value, list) else value


def register_http_call(
    spark: SparkSession,
    name: str = "http_call",
    *,
    hidden_params: dict[str, str] | None = None,
    session: client.SessionFactory | None = None,
    connect_timeout_ms: int = CONNECT_TIMEOUT_MS,
    read_timeout_ms: int = READ_TIMEOUT_MS,
    thread_pool_size: int = 1,
) -> None:
    """Make ``name(TABLE(..), method [, headers [, params]])`` usable in this session's SQL.

    ``headers`` and ``params`` are maps sent with every request, under the rows'
    own maps.  Secrets are given here, not in SQL, whose text ends up in query
    plans and logs.  Register the function under several names for several
    services.  A session is made for each Arrow batch of rows.
    """
    for value, what in ((connect_timeout_ms, "connect_timeout_ms"), (read_timeout_ms, "read_timeout_ms"), (thread_pool_size, "thread_pool_size")):
        S.require_positive(value, what)
    settings = dict(
        hidden_params=hidden_params,
        session=client.session_factory(session),
        connect_timeout_ms=connect_timeout_ms,
        read_timeout_ms=read_timeout_ms,
        thread_pool_size=thread_pool_size,
    )
    ship_package()

    class HttpCall:
        def eval(self, requests: pa.RecordBatch, method, headers=None, params=None) -> Iterator[pa.RecordBatch]:
            if missing := [c for c in (S.ID, S.URL) if c not in requests.schema.names]:
                raise ValueError(f"http_call: missing required column(s) {missing}; got {requests.schema.names}")
            verb, sent = _argument(method, "method"), [_argument(m, n) for m, n in ((headers, "headers"), (params, "params"))]
            yield from call_batches([requests], verb, headers=sent[0], params=sent[1], **settings)

    spark.udtf.register(name, arrow_udtf(HttpCall, returnType=S.RESPONSE_SCHEMA))
