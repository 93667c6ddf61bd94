"""Per-row HTTP calls: one request per input row, one response row back.

``http_request`` is a narrow ``mapInArrow`` step: it neither shuffles nor
reorders, so the caller decides the parallelism with ``repartition(n)`` and
each task calls the service for its own rows.  Within a task up to
``thread_pool_size`` calls are in flight, results are yielded in input order,
and memory stays bounded because only a small window of pending calls is kept.

The step is lazy.  Spark may evaluate a plan more than once (a second action,
a sort over it, a task retry), and every evaluation calls the service again,
so write the result (``rowcall.sources.sinks.materialize``) before using it
twice.
"""

from __future__ import annotations

import itertools
import logging
import threading
import time
from typing import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcall import client, schema as S
from rowcall._shipping import ship_package
from rowcall.operators._rows import BatchWriter, iter_rows
from rowcall.operators._threads import side_by_side
from rowcall.operators.pacing import Gate, RateLimit

log = logging.getLogger("rowcall.http")

# Helper columns carrying per-row settings into the task.
_ID_TEXT = "__rowcall_id__"
_URL_TEXT = "__rowcall_url__"
_METHOD = "__rowcall_method__"
_CONNECT = "__rowcall_connect_ms__"
_READ = "__rowcall_read_ms__"
_POOL = "__rowcall_pool__"
_PER_SESSION = "__rowcall_per_session__"
_NOT_BEFORE = "__rowcall_not_before__"
_PACED_BY = "__rowcall_paced_by__"
_HELPERS = (_ID_TEXT, _URL_TEXT, _METHOD, _CONNECT, _READ, _POOL, _PER_SESSION, _NOT_BEFORE, _PACED_BY)

# Timeouts of calls that name none.
CONNECT_TIMEOUT_MS = 60000
READ_TIMEOUT_MS = 1000

RowHandler = Callable[..., object]


def _setting(value, name: str, helper: str, cols: list) -> object:
    """A static value stays in the closure; a Column becomes a helper column."""
    if isinstance(value, Column):
        cols.append(value.alias(helper))
        return None
    if isinstance(value, str) and name == "method":
        return value
    S.require_positive(value, name)
    return value


def http_request(
    df: DataFrame,
    method: str | Column,
    *,
    headers: dict[str, str] | None = None,
    params: dict[str, str] | None = None,
    hidden_params: dict[str, str] | None = None,
    request_handler: RowHandler | None = None,
    session: client.SessionFactory | None = None,
    connect_timeout_ms: int | Column = CONNECT_TIMEOUT_MS,
    read_timeout_ms: int | Column = READ_TIMEOUT_MS,
    thread_pool_size: int | Column = 1,
    batch_size: int | Column = 5000,
    carry: Sequence[str] = (),
    not_before: Column | None = None,
    rate_limit: RateLimit | None = None,
    timed: bool = False,
) -> DataFrame:
    """Send one request per row and return one response row per input row.

    Reserved input columns: ``__ID__`` and ``__URL__`` (any type, sent as
    text), ``__DATA__`` (the body for POST, PUT and DELETE) and the optional
    ``MAP<STRING,STRING>`` columns ``__HEADERS__``, ``__PARAMS__`` and
    ``__HIDDEN_PARAMS__``.  Static maps are merged under the row's maps (the
    row wins a clash); params are sent with precedence static, row, static
    hidden, row hidden.  Hidden values never reach the output, the logs or the
    query plan: static ones live only in the task closure, and error texts
    are masked.

    ``method``, ``connect_timeout_ms`` and ``read_timeout_ms`` may be Columns
    for per-row settings; a NULL timeout means the default.  ``session`` is a factory called once per
    ``batch_size`` calls of a worker thread; those calls share its state
    (a login, cookies).  ``thread_pool_size`` and ``batch_size`` may be Columns
    too: each run of consecutive rows with equal settings gets its own threads
    and sessions, so sort the rows of a partition by them.  ``request_handler(row, session, url, headers,
    params, method, connect_ms, read_ms)`` replaces the call and receives the
    whole row as a dict.

    ``carry`` names input columns copied unchanged onto each response row,
    after the response columns.  Carrying the business columns through the
    call saves joining the responses back to their source, a shuffle of both
    sides at scale.

    ``not_before`` is the earliest time at which a row's call may start (NULL:
    at once); sort a partition's rows by it, since each thread waits for its
    own.  ``rate_limit`` bounds the calls that start in a second over all tasks,
    for rows laid out as by ``rowcall.operators.pacing.rate_limited``.  ``timed``
    adds ``__STARTED_AT__``, when the call began (NULL if nothing was sent).

    Output: ``rowcall.schema.RESPONSE_SCHEMA``.  A reply of any status is an
    ordinary row with a NULL ``__ERROR__``; an exception becomes a row with a
    NULL status, an empty header map and the error text.
    """
    what = "http_request"
    S.require_columns(df, [S.ID, S.URL], what)
    custom = request_handler is not None
    static_method = method if isinstance(method, str) else None
    if not custom and S.DATA in df.columns:
        S.require_string(df, S.DATA, what)
    if not custom and S.DATA not in df.columns:
        if static_method is None or static_method.upper() in ("POST", "PUT"):
            S.require_columns(df, [S.DATA], what)
    for name in (S.HEADERS, S.PARAMS, S.HIDDEN_PARAMS):
        if name in df.columns:
            S.require_string_map(df, name, what)
    carry = list(carry)
    S.require_columns(df, carry, what)
    clash = sorted(set(carry) & set(S.RESPONSE_COLUMNS))
    if clash:
        raise ValueError(f"{what}: carried column(s) {clash} clash with response columns")

    helper_cols: list[Column] = [
        F.col(S.ID).cast("string").alias(_ID_TEXT),
        F.col(S.URL).cast("string").alias(_URL_TEXT),
    ]
    _setting(method, "method", _METHOD, helper_cols)
    connect = _setting(connect_timeout_ms, "connect_timeout_ms", _CONNECT, helper_cols)
    read = _setting(read_timeout_ms, "read_timeout_ms", _READ, helper_cols)
    pool = _setting(thread_pool_size, "thread_pool_size", _POOL, helper_cols)
    per_session = _setting(batch_size, "batch_size", _PER_SESSION, helper_cols)
    if not_before is not None:
        helper_cols.append(F.unix_micros(not_before).alias(_NOT_BEFORE))
    if rate_limit is not None:
        S.require_positive(rate_limit.per_second, "per_second")
        S.require_columns(df, [rate_limit.key], what)
        if df.sparkSession.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
            raise ValueError(f"{what}: a rate limit can't hold with spark.speculation, which runs copies of a task")
        helper_cols.append(F.col(rate_limit.key).alias(_PACED_BY))

    if custom:
        source = df.select(F.col("*"), *helper_cols)
    else:
        keep = [c for c in (S.DATA, S.HEADERS, S.PARAMS, S.HIDDEN_PARAMS) if c in df.columns]
        keep += [c for c in carry if c not in keep]
        source = df.select(*keep, *helper_cols)

    settings = _Settings(
        method=static_method,
        headers=dict(headers or {}),
        params=dict(params or {}),
        hidden=dict(hidden_params or {}),
        handler=request_handler or client.default_row_handler,
        custom=custom,
        session=client.session_factory(session),
        connect_ms=connect,
        read_ms=read,
        pool=pool,
        per_session=per_session,
        carry=carry,
        rate_limit=rate_limit,
        timed=timed,
    )
    log.info(
        "http_request method=%s header_names=%s param_names=%s hidden_param_names=%s pool=%s per_session=%s",
        static_method or "<column>",
        sorted(settings.headers),
        sorted(settings.params),
        sorted(settings.hidden),
        pool or "<column>",
        per_session or "<column>",
    )
    ship_package()
    stamp = [T.StructField(S.STARTED_AT, T.TimestampType())] if timed else []
    out_schema = T.StructType(S.RESPONSE_SCHEMA.fields + stamp + [df.schema[c] for c in carry])
    return source.mapInArrow(settings.run, out_schema)


def call_batches(
    batches: Iterable[pa.RecordBatch],
    method: str,
    *,
    session: client.SessionFactory,
    headers: dict[str, str] | None = None,
    params: dict[str, str] | None = None,
    hidden_params: dict[str, str] | None = None,
    connect_timeout_ms: int = CONNECT_TIMEOUT_MS,
    read_timeout_ms: int = READ_TIMEOUT_MS,
    thread_pool_size: int = 1,
    batch_size: int = 5000,
) -> Iterator[pa.RecordBatch]:
    """``http_request`` for code that already runs in a task: request batches in, response batches out."""
    settings = _Settings(
        method=method,
        headers=dict(headers or {}),
        params=dict(params or {}),
        hidden=dict(hidden_params or {}),
        handler=client.default_row_handler,
        custom=False,
        session=session,
        connect_ms=connect_timeout_ms,
        read_ms=read_timeout_ms,
        pool=thread_pool_size,
        per_session=batch_size,
        carry=[],
        rate_limit=None,
        timed=False,
    )

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [c for c in (S.DATA, S.HEADERS, S.PARAMS, S.HIDDEN_PARAMS) if c in batch.schema.names]
        texts = [batch.column(c).cast(pa.string()) for c in (S.ID, S.URL)]
        return pa.RecordBatch.from_arrays([*map(batch.column, kept), *texts], [*kept, _ID_TEXT, _URL_TEXT])

    return settings.run(map(with_text, batches))


class _Settings:
    """Everything a task needs; pickled into the closure, never into the plan."""

    def __init__(self, **kw) -> None:
        self.__dict__.update(kw)

    def __repr__(self) -> str:
        return "<rowcall http_request settings>"

    def call(self, row: dict, session) -> tuple:
        result = self._call(row, session)
        stamp = (row.get(S.STARTED_AT),) if self.timed else ()
        return (*result, *stamp, *[row[c] for c in self.carry])

    def _call(self, row: dict, session) -> tuple:
        rid = row[_ID_TEXT]
        url = row[_URL_TEXT]
        method = self.method if self.method is not None else row.get(_METHOD)
        verb = (method or "").upper()
        connect = self.connect_ms or row.get(_CONNECT) or CONNECT_TIMEOUT_MS
        read = self.read_ms or row.get(_READ) or READ_TIMEOUT_MS
        echoed = row.get(S.DATA) if verb in S.METHODS_WITH_BODY else ""
        if rid is None or url is None:
            missing = S.ID if rid is None else S.URL
            return (rid, None, [], None, None, f"missing {missing}: nothing sent", 0, url, echoed)
        headers = {**self.headers, **(row.get(S.HEADERS) or {})}
        params = {**self.params, **(row.get(S.PARAMS) or {})}
        hidden = {**self.hidden, **(row.get(S.HIDDEN_PARAMS) or {})}
        sent_params = {**params, **hidden}
        if self.custom:
            handed = {k: v for k, v in row.items() if k not in _HELPERS}
        else:
            handed = row
        self._await_start(row)
        response, failure, elapsed = client.timed_call(
            lambda: self.handler(handed, session, url, headers, sent_params, method, connect, read)
        )
        if failure is None and response is None:
            failure = ValueError("request handler returned no response")
        if failure is not None:
            secrets = client.secret_variants(hidden.values())
            text = client.redact(client.error_text(failure), secrets)
            return (rid, None, [], None, None, text, elapsed, url, echoed)
        body, header_list, status, reason = client.response_fields(response)
        return (rid, body, header_list, status, reason, None, elapsed, url, echoed)

    def _await_start(self, row: dict) -> None:
        """Wait until the row's call may start, and note when it does."""
        if row.get(_NOT_BEFORE) is not None and (early := row[_NOT_BEFORE] / 1e6 - time.time()) > 0:
            time.sleep(early)
        began = time.time() if self.gate is None else self.gate.pass_through(row[_PACED_BY])
        if self.timed:
            row[S.STARTED_AT] = int(began * 1e6)

    def _open_gate(self) -> Gate | None:
        if self.rate_limit is None:
            return None
        from pyspark import TaskContext

        return Gate(self.rate_limit, TaskContext.get().partitionId())

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        stamp = [pa.field(S.STARTED_AT, pa.timestamp("us", "UTC"))] if self.timed else []
        fields = list(S.ARROW_RESPONSE_SCHEMA) + stamp + [first.schema.field(c) for c in self.carry]
        writer = BatchWriter(pa.schema(fields))
        rows = iter_rows(itertools.chain([first], batches))
        self.gate = self._open_gate()
        for (pool, per_session), run in itertools.groupby(rows, key=self._pool_settings):
            for result in self._serial(run, per_session) if pool == 1 else self._threaded(run, pool, per_session):
                out = writer.add(result)
                if out is not None:
                    yield out
        out = writer.flush()
        if out is not None:
            yield out

    def _pool_settings(self, row: dict) -> tuple[int, int]:
        """Calls in flight and calls per session for ``row``; a Column's NULL or non-positive value counts as 1."""
        return self.pool or max(row[_POOL] or 1, 1), self.per_session or max(row[_PER_SESSION] or 1, 1)

    def _serial(self, rows: Iterator[dict], per_session: int) -> Iterator[tuple]:
        session, used = None, 0
        try:
            for row in rows:
                if session is None or used >= per_session:
                    if session is not None:
                        session.close()
                    session, used = self.session(), 0
                used += 1
                yield self.call(row, session)
        finally:
            if session is not None:
                session.close()

    def _threaded(self, rows: Iterator[dict], pool: int, per_session: int) -> Iterator[tuple]:
        local = threading.local()
        opened: list = []
        lock = threading.Lock()

        def work(row: dict) -> tuple:
            state = local.__dict__
            if state.get("session") is None or state["used"] >= per_session:
                if state.get("session") is not None:
                    state["session"].close()
                    with lock:
                        opened.remove(state["session"])
                state["session"], state["used"] = self.session(), 0
                with lock:
                    opened.append(state["session"])
            state["used"] += 1
            return self.call(row, state["session"])

        try:
            # Calls held back by a rate limit wait one by one, or a key's turn would wait for another's.
            yield from side_by_side(work, rows, pool, ahead=4 * pool, grouped=self.gate is None)
        finally:
            with lock:
                for session in opened:
                    session.close()
