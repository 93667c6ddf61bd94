"""Build request tables from business columns, with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcall import schema as S


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def build_requests(
    df: DataFrame,
    *,
    id: Column | str,
    url: Column | str,
    data: Column | str | None = None,
    headers: Column | str | None = None,
    params: Column | str | None = None,
    hidden_params: Column | str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Select the reserved request columns from business columns.

    Each argument is a column name or a Column expression (for example
    ``F.concat(...)`` for a URL, ``json_object(...)`` for a body,
    ``F.create_map(...)`` for a header map).  ``keep`` lists business
    columns to keep beside the request columns, for ``carry`` through the
    call.  The work stays in Spark expressions on the executors.
    """
    columns = [_col(id).alias(S.ID), _col(url).alias(S.URL)]
    for value, name in ((data, S.DATA), (headers, S.HEADERS), (params, S.PARAMS), (hidden_params, S.HIDDEN_PARAMS)):
        if value is not None:
            columns.append(_col(value).alias(name))
    return df.select(*columns, *(keep or []))
