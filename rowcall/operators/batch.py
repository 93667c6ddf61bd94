"""Batched HTTP calls: one request per chunk of rows, one response row per chunk.

``http_batch`` cuts each partition into consecutive chunks of ``batch_size``
rows (the last may be short; no chunk spans partitions), builds one payload
per chunk, sends it and returns one row holding every id of the chunk in
payload order.  Chunks carry over Arrow batch boundaries, so the cut depends
only on the partition's row order.  With ``batch_key`` a chunk also ends where
the key changes, which keeps groups (an endpoint, a tenant) in separate
requests when the input is sorted by that key within partitions.

Like ``http_request`` it is a lazy, narrow step; materialize its result
before using it twice.
"""

from __future__ import annotations

import csv
import io
import itertools
import logging
import time
from typing import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcall import client, schema as S
from rowcall._shipping import ship_package
from rowcall.operators._rows import BatchWriter, iter_rows

log = logging.getLogger("rowcall.http")

_ID_TEXT = "__rowcall_id__"
_KEY = "__rowcall_key__"

PayloadBuilder = Callable[[list[dict]], str]
BatchHandler = Callable[..., object]


def newline_payload(rows: list[dict]) -> str:
    """Bodies joined by newlines, no trailing newline; a NULL body is written null."""
    return "\n".join("null" if r.get(S.DATA) is None else r[S.DATA] for r in rows)


def json_array_payload(rows: list[dict]) -> str:
    """Bodies (each a JSON value) as one JSON array; a NULL body is written null."""
    return "[" + ",".join("null" if r.get(S.DATA) is None else r[S.DATA] for r in rows) + "]"


def csv_payload(columns: Sequence[str]) -> PayloadBuilder:
    """A builder writing a CSV header line, then one line per row.

    Fields holding a comma, a double quote or a line break are quoted with
    inner quotes doubled; NULL is written as an empty field; lines are joined
    by newlines without a trailing one.
    """
    names = list(columns)

    def build(rows: list[dict]) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
        writer.writerow(names)
        for row in rows:
            writer.writerow(["" if row.get(c) is None else row.get(c) for c in names])
        return buffer.getvalue()[:-1]

    build.columns = names
    return build


def http_batch(
    df: DataFrame,
    url: str,
    method: str,
    *,
    headers: dict[str, str] | None = None,
    params: dict[str, str] | None = None,
    hidden_params: dict[str, str] | None = None,
    request_handler: BatchHandler | None = None,
    session: client.SessionFactory | None = None,
    connect_timeout_ms: int = 60000,
    read_timeout_ms: int = 1000,
    batch_size: int = 5000,
    batch_delimiter: PayloadBuilder = newline_payload,
    batch_key: str | Sequence[str] | None = None,
    max_payload_bytes: int | None = None,
    in_order: str | None = None,
) -> DataFrame:
    """Send each chunk of ``batch_size`` rows as one request.

    Reserved input columns: ``__ID__`` (any type, listed as text) and
    ``__DATA__`` for the built-in payload builders.  The same ``url``, headers
    and params go with every request; hidden params win over visible ones and
    stay out of the output, the logs and the plan.  A new session is made for
    every request.  GET, HEAD and OPTIONS build and record the payload but do
    not send it.  ``batch_delimiter(rows)`` builds the payload from the
    chunk's rows as dicts; ``request_handler(payload, session, url, headers,
    params, method, connect_ms, read_ms)`` replaces the call.

    ``max_payload_bytes`` also ends a chunk where the next row would make the
    payload, in UTF-8, larger than a service accepts.  A row too large even
    alone isn't sent and comes back as an error row.  It needs a built-in
    payload of lines or a JSON array, whose size follows from its rows.

    ``in_order`` names a batch key whose requests depend on one another, such as
    an account.  They are sent one by one; once one fails or is answered outside
    200-299, those after it aren't sent and come back as error rows.  Keep the
    rows of a value in one partition.  Adds ``__STARTED_AT__``, when the call
    began (NULL if nothing was sent).

    Output: ``rowcall.schema.BATCH_RESPONSE_SCHEMA``, one row per chunk,
    followed by the ``batch_key`` columns (constant within a chunk).  A
    failed call keeps all of its ids and its payload, with the error text.
    """
    what = "http_batch"
    S.require_positive(batch_size, "batch_size")
    S.require_positive(connect_timeout_ms, "connect_timeout_ms")
    S.require_positive(read_timeout_ms, "read_timeout_ms")
    S.require_columns(df, [S.ID], what)
    builtin = batch_delimiter in (newline_payload, json_array_payload)
    if builtin:
        S.require_columns(df, [S.DATA], what)
        S.require_string(df, S.DATA, what)
    if max_payload_bytes is not None:
        S.require_positive(max_payload_bytes, "max_payload_bytes")
        if not builtin:
            raise ValueError(f"{what}: max_payload_bytes needs newline_payload or json_array_payload")
    keys = [batch_key] if isinstance(batch_key, str) else list(batch_key or [])
    S.require_columns(df, keys, what)
    if in_order is not None and in_order not in keys:
        raise ValueError(f"{what}: in_order must be one of the batch keys {keys}, got {in_order!r}")
    clash = sorted(set(keys) & {f.name for f in S.BATCH_RESPONSE_SCHEMA.fields})
    if clash:
        raise ValueError(f"{what}: batch key column(s) {clash} clash with response columns")

    helpers = [F.col(S.ID).cast("string").alias(_ID_TEXT)]
    if keys:
        helpers.append(F.struct(*[F.col(k) for k in keys]).alias(_KEY))
    if builtin:
        source = df.select(S.DATA, *helpers)
    elif hasattr(batch_delimiter, "columns"):
        source = df.select(*batch_delimiter.columns, *helpers)
    else:
        source = df.select(F.col("*"), *helpers)

    settings = _BatchSettings(
        url=url,
        method=method,
        headers=dict(headers or {}),
        params={**(params or {}), **(hidden_params or {})},
        hidden=list((hidden_params or {}).values()),
        handler=request_handler or client.default_batch_handler,
        build=batch_delimiter,
        session=client.session_factory(session),
        connect_ms=connect_timeout_ms,
        read_ms=read_timeout_ms,
        size=batch_size,
        keys=keys,
        max_bytes=max_payload_bytes,
        frame=2 if batch_delimiter is json_array_payload else 0,
        in_order=in_order,
    )
    log.info(
        "http_batch url=%s method=%s header_names=%s param_names=%s batch_size=%d",
        url,
        method,
        sorted(settings.headers),
        sorted(params or {}),
        batch_size,
    )
    ship_package()
    stamp = [T.StructField(S.STARTED_AT, T.TimestampType())] if in_order else []
    out_schema = T.StructType(S.BATCH_RESPONSE_SCHEMA.fields + stamp + [df.schema[k] for k in keys])
    return source.mapInArrow(settings.run, out_schema)


def send_arrays(
    rows: Iterable[tuple[object, str]],
    url: str,
    *,
    method: str,
    batch_size: int,
    session: client.SessionFactory,
    hidden_params: dict[str, str],
    connect_timeout_ms: int,
    read_timeout_ms: int,
) -> Iterator[pa.RecordBatch]:
    """``http_batch`` with JSON arrays for code that already runs in a task: ids and JSON texts in, delivery records out."""
    settings = _BatchSettings(
        url=url,
        method=method,
        headers={},
        params=dict(hidden_params),
        hidden=list(hidden_params.values()),
        handler=client.default_batch_handler,
        build=json_array_payload,
        session=session,
        connect_ms=connect_timeout_ms,
        read_ms=read_timeout_ms,
        size=batch_size,
        keys=[],
        max_bytes=None,
        frame=2,
        in_order=None,
    )
    return settings.records({_ID_TEXT: None if i is None else str(i), S.DATA: text} for i, text in rows)


class _BatchSettings:
    def __init__(self, **kw) -> None:
        self.__dict__.update(kw)

    def __repr__(self) -> str:
        return "<rowcall http_batch settings>"

    def chunks(self, rows: Iterator[dict]) -> Iterator[list[dict]]:
        chunk: list[dict] = []
        key, filled = None, 0
        for row in rows:
            added = self._bytes(row) if self.max_bytes else 0
            too_large = bool(self.max_bytes) and self.frame + filled + added + len(chunk) > self.max_bytes
            if chunk and (len(chunk) >= self.size or too_large or (self.keys and row[_KEY] != key)):
                yield chunk
                chunk, filled = [], 0
            if self.keys:
                key = row[_KEY]
            chunk.append(row)
            filled += added
        if chunk:
            yield chunk

    @staticmethod
    def _bytes(row: dict) -> int:
        return len(b"null" if row.get(S.DATA) is None else row[S.DATA].encode())

    def _refused(self, chunk: list[dict]) -> str | None:
        """Why a chunk isn't sent: only a lone row can be over the limit."""
        if not self.max_bytes or len(chunk) > 1:
            return None
        size = self.frame + self._bytes(chunk[0])
        return f"payload of {size} bytes is over the limit of {self.max_bytes}: nothing sent" if size > self.max_bytes else None

    def call_in_order(self, chunks: Iterable[list[dict]]) -> Iterator[tuple]:
        """Call chunk by chunk; after a failure, the rest of that value's chunks only say so."""
        stopped = value = None
        for chunk in chunks:
            if stopped is None or chunk[0][_KEY][self.in_order] != value:
                stopped, value = None, chunk[0][_KEY][self.in_order]
            began = None if stopped else int(time.time() * 1e6)
            result = self.call(chunk, stopped, (began,))
            if result[3] is None or not 200 <= result[3] < 300:
                stopped = f"an earlier request of the same {self.in_order} failed: nothing sent"
            yield result

    def call(self, chunk: list[dict], stopped: str | None = None, stamp: tuple = ()) -> tuple:
        ids = [r[_ID_TEXT] for r in chunk]
        key = chunk[0][_KEY] if self.keys else {}
        tail = stamp + tuple(key[k] for k in self.keys)
        handed = [{k: v for k, v in r.items() if k not in (_ID_TEXT, _KEY)} for r in chunk]
        if refused := stopped or self._refused(chunk):
            return (ids, None, [], None, None, refused, 0, self.url, self.build(handed)) + tail
        session = self.session()
        try:
            payload = self.build(handed)
            response, failure, elapsed = client.timed_call(
                lambda: self.handler(
                    payload, session, self.url, self.headers, self.params, self.method, self.connect_ms, self.read_ms
                )
            )
        finally:
            session.close()
        if failure is None and response is None:
            failure = ValueError("request handler returned no response")
        if failure is not None:
            text = client.redact(client.error_text(failure), client.secret_variants(self.hidden))
            return (ids, None, [], None, None, text, elapsed, self.url, payload) + tail
        body, header_list, status, reason = client.response_fields(response)
        return (ids, body, header_list, status, reason, None, elapsed, self.url, payload) + tail

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        key_fields = []
        if self.keys:
            key_type = first.schema.field(_KEY).type
            key_fields = [key_type.field(k) for k in self.keys]
        if self.in_order:
            key_fields = [pa.field(S.STARTED_AT, pa.timestamp("us", "UTC")), *key_fields]
        yield from self.records(iter_rows(itertools.chain([first], batches)), key_fields)

    def records(self, rows: Iterator[dict], key_fields: Sequence[pa.Field] = ()) -> Iterator[pa.RecordBatch]:
        writer = BatchWriter(pa.schema([*S.ARROW_BATCH_RESPONSE_SCHEMA, *key_fields]))
        chunks = self.chunks(rows)
        for result in self.call_in_order(chunks) if self.in_order else map(self.call, chunks):
            out = writer.add(result)
            if out is not None:
                yield out
        out = writer.flush()
        if out is not None:
            yield out
