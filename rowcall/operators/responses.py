"""Reading replies: parse bodies, infer their schema, unbatch, flatten, join back.

All of these are plain Spark expressions and joins; no Python runs per row.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowcall import schema as S

_PARSED = "__rowcall_parsed__"


def parse_json(df: DataFrame, ddl: str | T.StructType, column: str = S.BODY) -> DataFrame:
    """Parse a JSON text column with a declared schema; top-level fields become columns.

    The text column and every other column stay.  A NULL, empty or
    malformed body gives NULL fields; a field whose JSON type does not fit the
    declared type is NULL while the other fields of that body are kept.  A
    parsed field named like an existing column raises.
    """
    struct = T._parse_datatype_string(ddl) if isinstance(ddl, str) else ddl
    if not isinstance(struct, T.StructType):
        raise TypeError("parse_json needs a STRUCT schema")
    clash = sorted(set(struct.fieldNames()) & set(df.columns))
    if clash:
        raise ValueError(f"parsed field(s) {clash} would shadow existing columns")
    parsed = F.from_json(F.col(column), struct, {"mode": "PERMISSIVE"})
    return df.withColumn(_PARSED, parsed).select(
        *[F.col(c) for c in df.columns],
        *[F.col(f"{_PARSED}.`{name}`").alias(name) for name in struct.fieldNames()],
    )


def _ddl_type(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        inner = ", ".join(f"`{f.name}`: {_ddl_type(f.dataType)}" for f in dtype.fields)
        return f"STRUCT<{inner}>"
    if isinstance(dtype, T.ArrayType):
        return f"ARRAY<{_ddl_type(dtype.elementType)}>"
    if isinstance(dtype, T.MapType):
        return f"MAP<{_ddl_type(dtype.keyType)}, {_ddl_type(dtype.valueType)}>"
    return dtype.simpleString().upper()


def schema_to_ddl(schema: T.StructType) -> str:
    """``name`` TYPE pairs joined by ', ', struct fields as ``name``: TYPE."""
    return ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)


def _json_type(dtype: T.DataType) -> T.DataType | None:
    """The declared type for values of an inferred one; None for objects that never have a field."""
    if isinstance(dtype, T.StructType):
        fields = [(f.name, _json_type(f.dataType)) for f in sorted(dtype.fields, key=lambda f: f.name)]
        return T.StructType([T.StructField(n, t) for n, t in fields if t is not None]) if any(t for _, t in fields) else None
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_json_type(dtype.elementType) or T.StringType())
    if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
        return T.DoubleType()
    return dtype if isinstance(dtype, (T.LongType, T.BooleanType)) else T.StringType()


def infer_body_schema(df: DataFrame, column: str = S.BODY) -> T.StructType:
    """Infer one schema covering every JSON object in a text column.

    Each task infers the types of its own bodies and the few results are
    merged: integral numbers are BIGINT, other numbers DOUBLE, objects merge
    their fields, conflicting kinds widen (BIGINT with DOUBLE to DOUBLE,
    anything else to STRING), fields only ever null are STRING, and fields are
    sorted by name.  Values that are not a JSON object, or that name a field
    twice, are skipped.  The bodies are read once and never written.
    """
    objects = df.where(F.col(column).rlike(r"^\s*\{")).select(F.try_parse_json(column).alias("value"))
    found = objects.agg(F.schema_of_variant_agg("value")).first()[0] or "VOID"
    # Names that need it stand in backticks; everything between them is types.
    parts = re.split(r"(`(?:[^`]|``)*`)", found)
    ddl = "".join(p if p.startswith("`") else p.replace("OBJECT<", "STRUCT<") for p in parts)
    inferred = T._parse_datatype_string(f"value {ddl}")["value"].dataType
    return (_json_type(inferred) if isinstance(inferred, T.StructType) else None) or T.StructType([])


def unbatch(
    df: DataFrame,
    items: Column | str,
    *,
    ids: str = S.ID,
    id_name: str = "id",
    item_name: str = "item",
    pos_name: str | None = None,
) -> DataFrame:
    """One row per position of a batch, pairing the i-th id with the i-th reply item.

    Positions run over 1..max(#ids, #items): a short or missing reply keeps
    every id with a NULL item, and surplus items come out with a NULL id.  The
    other columns of the batch row are repeated on each of its rows.
    """
    items_col = F.col(items) if isinstance(items, str) else items
    zipped = F.arrays_zip(
        F.coalesce(F.col(ids), F.array().cast("array<string>")).alias("i"),
        F.coalesce(items_col, F.array()).alias("t"),
    )
    others = [c for c in df.columns if c != ids]
    exploded = df.select(*others, F.posexplode(zipped).alias("__pos", "__pair"))
    cols = [F.col("__pair.i").alias(id_name), F.col("__pair.t").alias(item_name)]
    if pos_name:
        cols.insert(0, (F.col("__pos") + 1).cast("int").alias(pos_name))
    return exploded.select(*cols, *[F.col(c) for c in others])


def _resolves(schema: T.StructType, path: str) -> bool:
    dtype: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dtype, T.StructType) or part not in dtype.fieldNames():
            return False
        dtype = dtype[part].dataType
    return True


def flatten(df: DataFrame, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Pick nested paths, rename and cast them: ``(path, name, type)`` triples.

    A path that does not exist, or a value that does not cast, gives NULL.
    """
    cols = []
    for path, name, type_ in fields:
        if _resolves(df.schema, path):
            source = F.col(".".join(f"`{p}`" for p in path.split(".")))
            cols.append(source.try_cast(type_).alias(name))
        else:
            cols.append(F.lit(None).cast(type_).alias(name))
    return df.select(*cols)


def join_back(
    source: DataFrame,
    responses: DataFrame,
    source_id: str,
    response_id: str = S.ID,
    how: str = "inner",
) -> DataFrame:
    """Join responses to the rows they answer, comparing ids as text.

    Ids compare as strings on both sides, so a non-numeric response id never
    breaks the join under ANSI casts.  Repeated ids on either side multiply.
    """
    condition = source[source_id].cast("string") == responses[response_id]
    return source.join(responses, condition, how)


def _comparable(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def missing_rows(left: DataFrame, right: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal in every column, NULL equal to NULL.

    ``left``'s multiplicity is kept.  Maps compare by their sorted entries.
    The anti-join hashes both sides on the compared columns.
    """
    names = list(columns or left.columns)
    l = left.alias("l")
    r = right.select(*[_comparable(F.col(n), right.schema[n].dataType).alias(f"r{i}") for i, n in enumerate(names)])
    cond = [
        _comparable(F.col(f"l.`{n}`"), left.schema[n].dataType).eqNullSafe(r[f"r{i}"]) for i, n in enumerate(names)
    ]
    return l.join(r, cond, "left_anti")
