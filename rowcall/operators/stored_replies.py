"""Stored replies that are kept current by asking the service what changed.

A reply may come with a validator: an ``ETag`` or a ``Last-Modified`` time.  Sent
back with the next request, it lets the service answer 304 and no body where
nothing has changed (RFC 9110, section 13).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcall import schema as S
from rowcall.operators.per_row import http_request
from rowcall.sources.sinks import materialize, newest_version, write_version

#: Response header that holds a validator, and the request header that sends it back.
VALIDATORS = {"etag": "If-None-Match", "last-modified": "If-Modified-Since"}
GONE = (404, 410)

_STORED = {S.ID: "stored_id", S.URL: "stored_url", S.BODY: "stored_body", "validators": "stored_validators"}


def _validators() -> Column:
    """Request headers that ask for a reply only if it differs from this one."""
    found = [F.struct(F.lit(asks), F.get(F.col(S.HEADER)[gives], F.lit(0))) for gives, asks in VALIDATORS.items()]
    return F.map_from_entries(F.filter(F.array(*found), lambda pair: pair["col2"].isNotNull()))


def refresh_replies(requests: DataFrame, store_path: str, **settings) -> DataFrame:
    """GET each distinct request's reply, unless the stored one is still current.

    ``requests`` hold ``__ID__``, ``__URL__`` and maybe ``__HEADERS__``; ``settings``
    are those of ``http_request``.  The store at ``store_path`` is made where it is
    missing, and each call writes its next version: new replies replace old ones,
    what is gone (404, 410) is removed, and all else stays, replies that weren't
    asked for or whose call failed included.  A stored reply belongs to an id and
    its URL together.

    Returns for each request: ``__ID__``, ``__URL__``, the ``__STATUS_CODE__`` and
    ``__ERROR__`` of this call, and ``__BODY__`` and ``validators`` as now stored.
    """
    spark = requests.sparkSession
    asked = requests.withColumn(S.ID, F.col(S.ID).cast("string")).dropDuplicates([S.ID, S.URL])
    own = F.col(S.HEADERS) if S.HEADERS in requests.columns else F.lit(None).cast("map<string,string>")
    _, stored = newest_version(spark, store_path)
    if stored is None:
        empty = "__ID__ STRING, __URL__ STRING, __BODY__ STRING, validators MAP<STRING,STRING>"
        stored = spark.createDataFrame([], empty)
    stored = stored.select(*[F.col(c).alias(name) for c, name in _STORED.items()])

    # Bodies stay out of this join; only validators go along with the requests.
    known = stored.select("stored_id", "stored_url", "stored_validators")
    same = (F.col(S.ID) == F.col("stored_id")) & (F.col(S.URL) == F.col("stored_url"))
    none = F.create_map().cast("map<string,string>")
    theirs = F.map_filter(F.coalesce(own, none), lambda k, v: ~F.lower(k).isin(*[h.lower() for h in VALIDATORS.values()]))
    conditional = asked.join(known, same, "left").withColumn(S.HEADERS, F.map_concat(theirs, F.coalesce("stored_validators", none)))
    replies = http_request(conditional.select(S.ID, S.URL, S.HEADERS), "GET", **settings)
    landed = materialize(replies.select(S.ID, S.URL, S.STATUS_CODE, S.ERROR, S.BODY, _validators().alias("validators")), "refreshed-replies")

    status = F.coalesce(S.STATUS_CODE, F.lit(0))
    fresh, gone = status.between(200, 299), status.isin(*GONE)

    def current(column: str) -> Column:
        return F.when(fresh, F.col(column)).when(~gone, F.col(_STORED[column])).alias(column)

    merged = landed.join(stored, same, "full")
    kept = merged.where(~gone & (fresh | F.col("stored_id").isNotNull()))
    write_version(
        kept.select(F.coalesce(S.ID, "stored_id").alias(S.ID), F.coalesce(S.URL, "stored_url").alias(S.URL), current(S.BODY), current("validators")),
        store_path,
    )
    return landed.join(stored, same, "left").select(S.ID, S.URL, S.STATUS_CODE, S.ERROR, current(S.BODY), current("validators"))
