"""Shared task-side helpers: Arrow batches in, rows as dicts, Arrow batches out."""

from __future__ import annotations

from typing import Iterable, Iterator

import pyarrow as pa

# Flush an output batch after this many rows or this many bytes of text.
FLUSH_ROWS = 1000
FLUSH_BYTES = 8 << 20


def _to_python(column: pa.Array, type_: pa.DataType) -> list:
    if not pa.types.is_map(type_):
        return column.to_pylist()
    # Keys and items of all rows at once: one by one, a map costs as much as a small call.
    ends, absent = column.offsets.to_pylist(), column.is_null().to_pylist()
    first = ends[0]
    keys = column.keys.slice(first, ends[-1] - first).to_pylist()
    items = column.items.slice(first, ends[-1] - first).to_pylist()
    return [
        None if null else dict(zip(keys[a - first : b - first], items[a - first : b - first]))
        for null, a, b in zip(absent, ends, ends[1:])
    ]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of an Arrow batch stream as dicts, maps decoded to dicts."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        names = batch.schema.names
        columns = [_to_python(batch.column(i), batch.schema.field(i).type) for i in range(len(names))]
        for values in zip(*columns):
            yield dict(zip(names, values))


class BatchWriter:
    """Collects result tuples and emits typed Arrow batches of bounded size."""

    def __init__(self, schema: pa.Schema) -> None:
        self.schema = schema
        self._columns: list[list] = [[] for _ in schema.names]
        self._rows = 0
        self._bytes = 0

    def add(self, values: tuple) -> pa.RecordBatch | None:
        for column, value in zip(self._columns, values):
            column.append(value)
            if isinstance(value, str):
                self._bytes += len(value)
        self._rows += 1
        if self._rows >= FLUSH_ROWS or self._bytes >= FLUSH_BYTES:
            return self.flush()
        return None

    def flush(self) -> pa.RecordBatch | None:
        if not self._rows:
            return None
        arrays = [pa.array(col, type=field.type) for col, field in zip(self._columns, self.schema)]
        batch = pa.RecordBatch.from_arrays(arrays, schema=self.schema)
        self._columns = [[] for _ in self.schema.names]
        self._rows = 0
        self._bytes = 0
        return batch
