"""A web service as a named table format, read and written like files.

    register_http_format(spark)
    spark.read.format("http").option("requests", "/tables/requests").option("method", "POST").load()
    df.write.format("http").mode("append").option("url", "https://..").option("deliveries", "/tables/sent").save()

Reading sends one request for each row of a stored request table (Parquet with
the request columns) and gives the response columns.  Writing sends rows as JSON
objects in arrays.  A DataFrame read this way calls the service whenever it is
evaluated: write it before using it twice.
"""

from __future__ import annotations

import base64
import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from rowcall import client, schema as S
from rowcall._shipping import ship_package
from rowcall.operators.batch import send_arrays
from rowcall.operators.per_row import CONNECT_TIMEOUT_MS, READ_TIMEOUT_MS, call_batches

ROWS_PER_TASK = 10_000
ROWS_PER_ARRAY = 500


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it: plain, ``file:/..`` or a URI of a shared store."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class _Options:
    """Options of one read or write, checked on the driver."""

    def __init__(self, given, names: set[str]) -> None:
        unknown = sorted(k for k in given if k.lower() not in names)
        if unknown:
            raise ValueError(f"unknown option(s) {unknown} for the http format; known: {sorted(names)}")
        self.given = given

    def needed(self, name: str) -> str:
        if name not in self.given:
            raise ValueError(f"the http format needs the option {name!r}")
        return self.given[name]

    def number(self, name: str, default: int) -> int:
        value = int(self.given.get(name, default))
        S.require_positive(value, name)
        return value

    def timeouts(self) -> dict[str, int]:
        defaults = {"connect_timeout_ms": CONNECT_TIMEOUT_MS, "read_timeout_ms": READ_TIMEOUT_MS}
        return {name: self.number(name, default) for name, default in defaults.items()}


@dataclass
class _Slice(InputPartition):
    """Some rows of one row group of the request table."""

    file: str
    group: int
    first: int
    rows: int


class _RequestReader(DataSourceReader):
    """Sends the rows of a stored request table."""

    def __init__(self, given, session: client.SessionFactory, hidden_params: dict[str, str]) -> None:
        options = _Options(given, {"requests", "path", "method", "thread_pool_size", "rows_per_task", "connect_timeout_ms", "read_timeout_ms"})
        self.table = given["requests"] if "requests" in given else options.needed("path")
        self.method = options.needed("method")
        self.rows_per_task = options.number("rows_per_task", ROWS_PER_TASK)
        self.settings = dict(
            session=session,
            hidden_params=hidden_params,
            thread_pool_size=options.number("thread_pool_size", 1),
            **options.timeouts(),
        )
        self.ids: set[str] | None = None

    def pushFilters(self, filters):
        """Take over conditions on ``__ID__``, so that other rows' requests aren't sent."""
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute == (S.ID,):
                wanted = set(condition.value) if isinstance(condition, In) else {condition.value}
                self.ids = wanted if self.ids is None else self.ids & wanted
            else:
                yield condition

    def partitions(self) -> list[_Slice]:
        """Slices of at most ``rows_per_task`` requests, from the files' footers alone."""
        filesystem, path = _located(self.table)
        slices = []
        for fragment in ds.dataset(path, filesystem=filesystem, format="parquet").get_fragments():
            for group in fragment.row_groups:
                starts = range(0, group.num_rows, self.rows_per_task)
                slices += [_Slice(fragment.path, group.id, first, min(self.rows_per_task, group.num_rows - first)) for first in starts]
        return slices or [_Slice("", 0, 0, 0)]

    def read(self, part: _Slice) -> Iterator[pa.RecordBatch]:
        if part.rows:
            yield from call_batches(self._requests(part), self.method, **self.settings)

    def _requests(self, part: _Slice) -> Iterator[pa.RecordBatch]:
        with pq.ParquetFile(_located(self.table)[0].open_input_file(part.file)) as file:
            known = [c for c in (S.ID, S.URL, S.DATA, S.HEADERS, S.PARAMS, S.HIDDEN_PARAMS) if c in file.schema_arrow.names]
            if S.ID not in known or S.URL not in known:
                raise ValueError(f"the request table needs the columns {S.ID} and {S.URL}; it has {file.schema_arrow.names}")
            at, end = 0, part.first + part.rows
            for batch in file.iter_batches(batch_size=1000, row_groups=[part.group], columns=known):
                mine = batch.slice(max(part.first - at, 0), max(0, min(end - at, batch.num_rows) - max(part.first - at, 0)))
                at += batch.num_rows
                if self.ids is not None:
                    mine = mine.filter(pc.is_in(mine.column(S.ID).cast(pa.string()), pa.array(sorted(self.ids), pa.string())))
                if mine.num_rows:
                    yield mine
                if at >= end:
                    return


def _json_value(value):
    """Values that JSON lacks: bytes as base64, dates, times and decimals as text."""
    return base64.b64encode(value).decode() if isinstance(value, bytes) else str(value)


def _json_object(row: dict) -> str:
    finite = {k: None if isinstance(v, float) and not math.isfinite(v) else v for k, v in row.items()}
    return json.dumps(finite, ensure_ascii=False, separators=(",", ":"), default=_json_value)


@dataclass
class _Sent(WriterCommitMessage):
    arrays: int
    refused: int


class _ArrayWriter(DataSourceArrowWriter):
    """Sends rows as JSON arrays and keeps a delivery record for each."""

    def __init__(self, given, session: client.SessionFactory, hidden_params: dict[str, str], columns: list[str]) -> None:
        options = _Options(given, {"url", "path", "method", "id", "batch_size", "deliveries", "connect_timeout_ms", "read_timeout_ms"})
        self.url = given["url"] if "url" in given else options.needed("path")
        self.id = given.get("id", columns[0])
        if self.id not in columns:
            raise ValueError(f"no column {self.id!r} to take ids from; got {columns}")
        self.deliveries = given.get("deliveries")
        self.settings = dict(
            method=given.get("method", "POST"),
            batch_size=options.number("batch_size", ROWS_PER_ARRAY),
            session=session,
            hidden_params=hidden_params,
            **options.timeouts(),
        )

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Sent:
        rows = ((row[self.id], _json_object(row)) for batch in batches for row in batch.to_pylist(maps_as_pydicts="strict"))
        arrays = refused = 0
        file = None
        for sent in send_arrays(rows, self.url, **self.settings):
            arrays += sent.num_rows
            refused += sum(status is None or status >= 300 for status in sent.column(S.STATUS_CODE).to_pylist())
            if self.deliveries:
                file = file or _DeliveryFile(self.deliveries)
                file.add(sent)
        if file:
            file.close()
        return _Sent(arrays, refused)

    def commit(self, messages: list[_Sent | None]) -> None:
        done = [m for m in messages if m]
        refused = sum(m.refused for m in done)
        if refused and not self.deliveries:
            raise RuntimeError(f"{refused} of {sum(m.arrays for m in done)} requests to {self.url} failed; name a folder in 'deliveries' to keep their rows")

    def abort(self, messages: list[_Sent | None]) -> None:
        """Nothing to undo: what was sent stays sent, and its delivery records stay with it."""


class _DeliveryFile:
    """A task's delivery records, which readers see only once the file is whole."""

    def __init__(self, folder: str) -> None:
        self.filesystem, self.folder = _located(folder)
        self.filesystem.create_dir(self.folder, recursive=True)
        self.name = f"{uuid.uuid4().hex}.parquet"
        self.out = pq.ParquetWriter(f"{self.folder}/_{self.name}", S.ARROW_BATCH_RESPONSE_SCHEMA, filesystem=self.filesystem)

    def add(self, records: pa.RecordBatch) -> None:
        self.out.write_batch(records)

    def close(self) -> None:
        self.out.close()
        self.filesystem.move(f"{self.folder}/_{self.name}", f"{self.folder}/{self.name}")


def register_http_format(
    spark: SparkSession,
    name: str = "http",
    *,
    hidden_params: dict[str, str] | None = None,
    session: client.SessionFactory | None = None,
) -> None:
    """Make ``name`` a format of this session for ``spark.read`` and ``df.write``.

    Reading takes the options ``requests`` (or ``load(path)``), the stored request
    table; ``method``; ``thread_pool_size``; and ``rows_per_task``, at most that
    many requests in a task.  A filter on ``__ID__`` for certain values calls the
    service only for those; this turns on Spark's filter pushdown for Python
    sources.  Failures are rows, as in ``http_request``.

    Writing in mode ``append`` takes ``url`` (or ``save(url)``); ``method``, POST
    unless given; ``batch_size``, the most rows of a request; ``id``, the column
    whose values name the rows, the first unless given; and ``deliveries``, a
    folder that gets one record for each request, in the columns of
    ``http_batch``'s result.  Without it a refused request fails the write, after
    all rows were sent.  A task that runs again sends its rows again.

    Both take ``connect_timeout_ms`` and ``read_timeout_ms``.  Secrets are given
    here, as options appear in query plans.
    """
    factory, hidden, format_name = client.session_factory(session), dict(hidden_params or {}), name
    ship_package()

    class HttpFormat(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self):
            return S.RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _RequestReader(self.options, factory, hidden)

        def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
            if overwrite:
                raise ValueError("the http format can only append: a service's rows can't be replaced by a write")
            return _ArrayWriter(self.options, factory, hidden, schema.fieldNames())

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(HttpFormat)
