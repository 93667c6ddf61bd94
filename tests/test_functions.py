"""Column functions for building requests and reading replies."""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import functions as F

from rowcall.functions import encode_path_segment, first_header, header_values, json_object, merge_maps, render_map

# Odd texts: spaces, URL delimiters, percent signs, tildes and non-Latin scripts.
ODD_TEXTS = ["Ana María", "a#b/c?d&e=f", "100%", "x~y*z+w", "Ренрен Καμι", " \ttab\n", "", None]


def test_encode_path_segment_matches_rfc_3986(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "t STRING")
    for row in df.select("t", encode_path_segment("t").alias("e")).collect():
        expected = None if row["t"] is None else quote(row["t"], safe="-._~")
        assert row["e"] == expected


def test_json_object_escapes_and_drops_nulls(spark):
    df = spark.createDataFrame([(t, None) for t in ODD_TEXTS], "a STRING, b STRING")
    for row in df.select("a", json_object("a", "b").alias("j"), json_object("a", "b", keep_nulls=True).alias("k")).collect():
        assert json.loads(row["j"]) == ({} if row["a"] is None else {"a": row["a"]})
        assert json.loads(row["k"]) == {"a": row["a"], "b": None}
        compact = json.dumps({} if row["a"] is None else {"a": row["a"]}, ensure_ascii=False, separators=(",", ":"))
        assert row["j"] == compact


def test_merge_maps_later_wins_and_nulls_count_as_empty(spark):
    df = spark.createDataFrame(
        [({"a": "1", "b": "2"}, {"b": "3", "c": None}, None)],
        "x MAP<STRING,STRING>, y MAP<STRING,STRING>, z MAP<STRING,STRING>",
    )
    row = df.select(merge_maps("x", "y", "z").alias("m"), merge_maps("z", "z").alias("e")).collect()[0]
    assert row["m"] == {"a": "1", "b": "3", "c": None}
    assert row["e"] == {}


def test_render_map_and_headers(spark):
    df = spark.createDataFrame([({"content-type": ["a", "b"]},)], "h MAP<STRING,ARRAY<STRING>>").select(
        F.create_map(F.lit("k"), F.lit("v"), F.lit("n"), F.lit(None).cast("string")).alias("m"), "h"
    )
    row = df.select(
        render_map("m").alias("r"),
        render_map(F.lit(None).cast("map<string,string>")).alias("n"),
        first_header("h", "Content-Type").alias("f"),
        header_values("h", "x-missing").alias("x"),
    ).collect()[0]
    assert (row["r"], row["n"], row["f"], row["x"]) == ("{k -> v, n -> null}", None, "a", None)
