"""Several calls for one row or chunk, each decided by the replies before it.

Paged searches, jobs that are submitted and then polled, refused calls that need
a new login: what to ask next depends on what came back.  A dialogue is a Python
generator that yields a ``Call`` and is handed the ``Reply``:

    def pages(row):
        page, last = 1, 1
        while page <= last:
            reply = yield Call("GET", row["__URL__"], params={"page": str(page)})
            page, last = page + 1, reply.json()["pages"]

Calls of a dialogue share a session.  Like the other call steps this one is lazy
and narrow; write its result before using it twice.
"""

from __future__ import annotations

import itertools
import json
import threading
import time
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcall import client, schema as S
from rowcall._shipping import ship_package
from rowcall.operators._rows import BatchWriter, iter_rows
from rowcall.operators._threads import side_by_side

_ID_TEXT = "__rowcall_id__"


class Call(NamedTuple):
    """One request of a dialogue, sent after a pause.

    ``session_headers`` stay with the session, so later calls and dialogues on it
    send them too: a renewed login goes there.
    """

    method: str
    url: str
    body: str | None = None
    headers: Mapping[str, str] = {}
    params: Mapping[str, str] = {}
    pause_ms: int = 0
    session_headers: Mapping[str, str] = {}


class Reply(NamedTuple):
    """What came back: a status, headers and body, or the error text of a failed call."""

    status: int | None
    headers: dict[str, list[str]]
    body: str | None
    error: str | None

    def json(self):
        return json.loads(self.body or "null")


Dialogue = Callable[..., Generator[Call, Reply, None]]


def http_dialogue(
    df: DataFrame,
    dialogue: Dialogue,
    *,
    batch_size: int | None = None,
    headers: dict[str, str] | None = None,
    hidden_params: dict[str, str] | None = None,
    session: client.SessionFactory | None = None,
    connect_timeout_ms: int = 60000,
    read_timeout_ms: int = 1000,
    thread_pool_size: int = 1,
    last_only: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Hold one dialogue for each row, or for each chunk of ``batch_size`` consecutive rows.

    ``dialogue(row)`` gets the row as a dict, or with ``batch_size`` a list of
    dicts, and yields its calls.  Each reply, or with ``last_only`` the last one
    of each dialogue, becomes a row of the response
    columns (``__ID__`` is an array of ids for chunks), then ``__STEP__``, the
    number of the call within its dialogue, ``__STATUSES__``, the status of
    every call so far, and for single rows the ``carry`` columns.

    A failed call is handed to the dialogue as a ``Reply`` with an ``error``.
    What the dialogue itself raises ends it and gives a row with that error;
    other rows go on.  A dialogue without calls has no rows.  ``headers`` and
    ``hidden_params`` go with every call; hidden values are masked in errors and
    never in the query plan.  Up to ``thread_pool_size`` dialogues of a task run
    side by side, each thread with its own session; results keep their order.
    """
    what = "http_dialogue"
    S.require_columns(df, [S.ID, *carry], what)
    for value, name in ((connect_timeout_ms, "connect_timeout_ms"), (read_timeout_ms, "read_timeout_ms"), (thread_pool_size, "thread_pool_size")):
        S.require_positive(value, name)
    if batch_size is not None:
        S.require_positive(batch_size, "batch_size")
        if carry:
            raise ValueError(f"{what}: a chunk has no single row to carry columns from")
    settings = _Dialogues(
        dialogue=dialogue,
        size=batch_size,
        headers=dict(headers or {}),
        hidden=dict(hidden_params or {}),
        session=client.session_factory(session),
        timeouts=(connect_timeout_ms, read_timeout_ms),
        pool=thread_pool_size,
        last_only=last_only,
        carry=list(carry),
    )
    ship_package()
    kept = S.RESPONSE_SCHEMA if batch_size is None else S.BATCH_RESPONSE_SCHEMA
    steps = [T.StructField(S.STEP, T.IntegerType()), T.StructField(S.STATUSES, T.ArrayType(T.IntegerType()))]
    out = T.StructType(kept.fields + steps + [df.schema[c] for c in carry])
    return df.select("*", F.col(S.ID).cast("string").alias(_ID_TEXT)).mapInArrow(settings.run, out)


class _Dialogues:
    """What a task needs; pickled into the closure, never into the plan."""

    def __init__(self, **kw) -> None:
        self.__dict__.update(kw)

    def __repr__(self) -> str:
        return "<rowcall http_dialogue settings>"

    def hold(self, rows: list[dict], session) -> Iterator[tuple]:
        ids = [r.pop(_ID_TEXT) for r in rows]
        rid, handed = (ids[0], rows[0]) if self.size is None else (ids, rows)
        carried = tuple(rows[0][c] for c in self.carry)
        statuses: list[int | None] = []
        url = body = result = None
        try:
            talk = self.dialogue(handed)
            call = next(talk, None)
            while call is not None:
                url, body = call.url, call.body
                if call.pause_ms:
                    time.sleep(call.pause_ms / 1000)
                fields, reply = self._send(call, session)
                statuses.append(reply.status)
                echoed = body if call.method.upper() in S.METHODS_WITH_BODY else ""
                result = (rid, *fields, url, echoed, len(statuses), list(statuses), *carried)
                if not self.last_only:
                    yield result
                try:
                    call = talk.send(reply)
                except StopIteration:
                    call = None
            if self.last_only and result:
                yield result
        except Exception as failure:  # the dialogue's own: its row fails, not the job
            text = client.redact(client.error_text(failure), client.secret_variants(self.hidden.values()))
            yield (rid, None, [], None, None, text, 0, url, body, len(statuses), list(statuses), *carried)

    def _send(self, call: Call, session) -> tuple[tuple, Reply]:
        session.headers.update(call.session_headers)
        sent = {**self.headers, **call.headers}, {**call.params, **self.hidden}
        response, failure, elapsed = client.timed_call(
            lambda: client.send(session, call.method, call.url, *sent, call.body, *self.timeouts)
        )
        if failure is not None:
            text = client.redact(client.error_text(failure), client.secret_variants(self.hidden.values()))
            return (None, [], None, None, text, elapsed), Reply(None, {}, None, text)
        body, headers, status, reason = client.response_fields(response)
        return (body, headers, status, reason, None, elapsed), Reply(status, dict(headers), body, None)

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        kept = S.ARROW_RESPONSE_SCHEMA if self.size is None else S.ARROW_BATCH_RESPONSE_SCHEMA
        steps = [pa.field(S.STEP, pa.int32()), pa.field(S.STATUSES, pa.list_(pa.int32()))]
        writer = BatchWriter(pa.schema([*kept, *steps, *[first.schema.field(c) for c in self.carry]]))
        rows = iter_rows(itertools.chain([first], batches))
        chunks = iter(lambda: list(itertools.islice(rows, self.size or 1)), [])
        for result in self._serial(chunks) if self.pool == 1 else self._threaded(chunks):
            if (out := writer.add(result)) is not None:
                yield out
        if (out := writer.flush()) is not None:
            yield out

    def _serial(self, chunks: Iterator[list[dict]]) -> Iterator[tuple]:
        session = self.session()
        try:
            for chunk in chunks:
                yield from self.hold(chunk, session)
        finally:
            session.close()

    def _threaded(self, chunks: Iterator[list[dict]]) -> Iterator[tuple]:
        local, opened = threading.local(), []

        def work(chunk: list[dict]) -> list[tuple]:
            if not hasattr(local, "session"):
                local.session = self.session()
                opened.append(local.session)
            return list(self.hold(chunk, local.session))

        try:
            for results in side_by_side(work, chunks, self.pool, ahead=2 * self.pool):
                yield from results
        finally:
            for session in opened:
                session.close()
