"""Reserved column names, the two response schemas and request-table checks.

A request table is an ordinary DataFrame whose reserved columns tell the
operators what to send.  Every response comes back as a row of a fixed schema,
whatever happened to the call, so results can be filtered, parsed and joined
with plain DataFrame code.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Reserved request columns.
ID = "__ID__"
URL = "__URL__"
DATA = "__DATA__"
HEADERS = "__HEADERS__"
PARAMS = "__PARAMS__"
HIDDEN_PARAMS = "__HIDDEN_PARAMS__"

# Reserved response columns (the request's __ID__, __URL__ and __DATA__ are echoed).
BODY = "__BODY__"
HEADER = "__HEADER__"
STATUS_CODE = "__STATUS_CODE__"
STATUS_MSG = "__STATUS_MSG__"
ERROR = "__ERROR__"
ELAPSED_TIME = "__ELAPSED_TIME__"
STARTED_AT = "__STARTED_AT__"  # only where asked for

# Columns of calls that follow one another.
STEP = "__STEP__"
STATUSES = "__STATUSES__"

# Verbs the default handlers know; anything else becomes an error row.
METHODS_WITH_BODY = ("POST", "PUT", "DELETE")
KNOWN_METHODS = ("GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS")

STRING_MAP = T.MapType(T.StringType(), T.StringType(), True)
HEADER_MAP = T.MapType(T.StringType(), T.ArrayType(T.StringType(), True), False)


def _response_fields(id_type: T.DataType) -> list[T.StructField]:
    return [
        T.StructField(ID, id_type, True),
        T.StructField(BODY, T.StringType(), True),
        T.StructField(HEADER, HEADER_MAP, False),
        T.StructField(STATUS_CODE, T.IntegerType(), True),
        T.StructField(STATUS_MSG, T.StringType(), True),
        T.StructField(ERROR, T.StringType(), True),
        T.StructField(ELAPSED_TIME, T.LongType(), False),
        T.StructField(URL, T.StringType(), True),
        T.StructField(DATA, T.StringType(), True),
    ]


RESPONSE_SCHEMA = T.StructType(_response_fields(T.StringType()))
BATCH_RESPONSE_SCHEMA = T.StructType(_response_fields(T.ArrayType(T.StringType(), True)))
RESPONSE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields]

_ARROW_HEADER = pa.map_(pa.string(), pa.list_(pa.string()))


def _arrow_fields(id_type: pa.DataType) -> list[pa.Field]:
    return [
        pa.field(ID, id_type),
        pa.field(BODY, pa.string()),
        pa.field(HEADER, _ARROW_HEADER, nullable=False),
        pa.field(STATUS_CODE, pa.int32()),
        pa.field(STATUS_MSG, pa.string()),
        pa.field(ERROR, pa.string()),
        pa.field(ELAPSED_TIME, pa.int64(), nullable=False),
        pa.field(URL, pa.string()),
        pa.field(DATA, pa.string()),
    ]


ARROW_RESPONSE_SCHEMA = pa.schema(_arrow_fields(pa.string()))
ARROW_BATCH_RESPONSE_SCHEMA = pa.schema(_arrow_fields(pa.list_(pa.string())))


def require_columns(df: DataFrame, names: list[str], what: str) -> None:
    """Raise on the driver, before any call, when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing required column(s) {missing}; got {df.columns}")


def require_string(df: DataFrame, name: str, what: str) -> None:
    """Raise when a column the default code reads as text is not a string."""
    dtype = df.schema[name].dataType
    if not isinstance(dtype, T.StringType):
        raise TypeError(f"{what}: column {name} must be STRING, got {dtype.simpleString()}")


def require_string_map(df: DataFrame, name: str, what: str) -> None:
    dtype = df.schema[name].dataType
    ok = (
        isinstance(dtype, T.MapType)
        and isinstance(dtype.keyType, T.StringType)
        and isinstance(dtype.valueType, T.StringType)
    )
    if not ok:
        raise TypeError(f"{what}: column {name} must be MAP<STRING,STRING>, got {dtype.simpleString()}")


def require_positive(value: int, name: str) -> None:
    if not isinstance(value, int) or isinstance(value, bool) or value <= 0:
        raise ValueError(f"{name} must be a positive integer, got {value!r}")
