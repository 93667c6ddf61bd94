"""Column expressions for building requests and reading replies, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_string_map() -> Column:
    """An empty ``MAP<STRING,STRING>``."""
    return F.create_map().cast("map<string,string>")


def encode_path_segment(text: Column | str) -> Column:
    """Percent-encode text as one URL path segment (RFC 3986).

    Every UTF-8 byte is encoded except A-Z, a-z, 0-9 and ``-._~``; a space
    becomes ``%20``, hex digits are upper case, and NULL stays NULL.
    """
    encoded = F.url_encode(F.col(text) if isinstance(text, str) else text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def raw_url(*parts: Column | str) -> Column:
    """Plain concatenation of columns (names or Columns) with no escaping.

    NULL when any part is NULL, so text such as ``#`` or ``?`` in a value
    changes what the URL means; ``encode_path_segment`` is the safe form.
    """
    return F.concat(*[_col(p) for p in parts])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(*columns: Column | str, keep_nulls: bool = False) -> Column:
    """Compact JSON object of the columns, in order.

    NULL fields are left out unless ``keep_nulls``; strings are escaped
    (quote, backslash, control characters) and other Unicode is kept.
    """
    options = {} if not keep_nulls else {"ignoreNullFields": "false"}
    return F.to_json(F.struct(*[_col(c) for c in columns]), options)


def merge_maps(*maps: Column | str) -> Column:
    """Merge string maps left to right, a later map winning a clash.

    A NULL map counts as empty; keys compare as exact text.  Keys that a
    later map sets move to that map's position.
    """
    merged = F.coalesce(_col(maps[0]), empty_string_map())
    for m in maps[1:]:
        later = F.coalesce(_col(m), empty_string_map())
        kept = F.map_filter(merged, lambda k, v: ~F.array_contains(F.map_keys(later), k))
        merged = F.map_concat(kept, later)
    return merged


def render_map(m: Column | str) -> Column:
    """A map as ``{k1 -> v1, k2 -> v2}`` in stored order; NULL values as null."""
    return _col(m).cast("string")


def header_values(header: Column | str, name: str) -> Column:
    """All values of one response header (names are stored lower-case)."""
    return F.try_element_at(_col(header), F.lit(name.lower()))


def first_header(header: Column | str, name: str) -> Column:
    """The first value of one response header, NULL when it is absent."""
    return F.try_element_at(header_values(header, name), F.lit(1))


__all__ = [
    "empty_string_map",
    "encode_path_segment",
    "raw_url",
    "json_object",
    "merge_maps",
    "render_map",
    "header_values",
    "first_header",
]
