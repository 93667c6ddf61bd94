"""Reading replies: parsing, schema inference, unbatching, flattening, joins."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rowcall import flatten, infer_body_schema, join_back, missing_rows, parse_json, schema_to_ddl, unbatch

PROFILE = "data STRUCT<age: BIGINT, country: STRING, full_name: STRING, salary: BIGINT>"


def test_parse_json_tolerates_bad_and_drifting_bodies(spark):
    # Made-up reply bodies: good, HTML, truncated, empty, null data, text number, extra field.
    bodies = [
        '{"data":{"age":25,"country":"Peru","full_name":"Ana","salary":1}}',
        "<html>oops</html>",
        '{"data":{"age":25,"country":"Pe',
        "",
        None,
        '{"data":null}',
        '{"data":{"age":"25","country":"Chile","full_name":"Bo","salary":2,"tags":["x"]}}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id INT, __BODY__ STRING")
    parsed = parse_json(df, PROFILE)
    assert parsed.columns == ["id", "__BODY__", "data"]
    rows = {r["id"]: r["data"] for r in parsed.collect()}
    assert rows[0]["age"] == 25 and rows[0]["full_name"] == "Ana"
    for i in (1, 2, 3, 4, 5):
        assert rows[i] is None or all(v is None for v in rows[i])
    assert rows[6]["age"] is None and rows[6]["country"] == "Chile"


def test_parse_json_refuses_to_shadow_a_column(spark):
    df = spark.createDataFrame([(1, "{}")], "data INT, __BODY__ STRING")
    with pytest.raises(ValueError, match="shadow"):
        parse_json(df, PROFILE)


def test_infer_body_schema_widens_and_skips_non_objects(spark):
    bodies = ['{"a":1,"b":"x"}', '{"a":1.5,"c":{"d":true}}', '{"b":2,"e":null}', "[1,2]", "not json", None]
    df = spark.createDataFrame([(b,) for b in bodies], "__BODY__ STRING")
    ddl = schema_to_ddl(infer_body_schema(df))
    assert ddl == "`a` DOUBLE, `b` STRING, `c` STRUCT<`d`: BOOLEAN>, `e` STRING"


def test_unbatch_keeps_every_id_of_short_long_and_failed_replies(spark):
    df = spark.createDataFrame(
        [
            (["1", "2", "3"], '{"data":[{"s":"a"},{"s":"b"}]}'),
            (["4"], '{"data":[{"s":"c"},{"s":"d"}]}'),
            (["5", None], None),
        ],
        "__ID__ ARRAY<STRING>, __BODY__ STRING",
    )
    parsed = parse_json(df, "data ARRAY<STRUCT<s: STRING>>")
    rows = unbatch(parsed, "data", pos_name="pos").select("id", "pos", F.col("item.s").alias("s")).collect()
    assert sorted((r["id"] or "-", r["pos"], r["s"] or "-") for r in rows) == [
        ("-", 2, "-"), ("-", 2, "d"), ("1", 1, "a"), ("2", 2, "b"), ("3", 3, "-"), ("4", 1, "c"), ("5", 1, "-"),
    ]


def test_flatten_casts_and_tolerates_missing_paths(spark):
    df = spark.createDataFrame([('{"data":{"age":"x","n":{"m":"7"}}}',)], "__BODY__ STRING")
    parsed = parse_json(df, "data STRUCT<age: STRING, n: STRUCT<m: STRING>>")
    row = flatten(parsed, [("data.age", "age", "INT"), ("data.n.m", "m", "BIGINT"), ("data.zz", "zz", "STRING")]).collect()[0]
    assert (row["age"], row["m"], row["zz"]) == (None, 7, None)


def test_join_back_compares_ids_as_text(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING")
    replies = spark.createDataFrame([("1",), ("health-probe",), ("1",)], "__ID__ STRING")
    rows = join_back(source, replies, "k").collect()
    assert sorted(r["v"] for r in rows) == ["a", "a"]


def test_missing_rows_is_null_safe_keeps_multiplicity_and_compares_maps(spark):
    left = spark.createDataFrame(
        [("1", None, {"a": "1", "b": "2"}), ("1", None, {"a": "1", "b": "2"}), ("2", "x", None), ("3", "y", {"k": "v"})],
        "id STRING, u STRING, m MAP<STRING,STRING>",
    )
    right = spark.createDataFrame(
        [("1", None, {"b": "2", "a": "1"}), ("2", "x", None)], "id STRING, u STRING, m MAP<STRING,STRING>"
    )
    assert [r["id"] for r in missing_rows(left, right).collect()] == ["3"]
    assert sorted(r["id"] for r in missing_rows(left, right, ["u"]).collect()) == ["3"]
    assert json.dumps(sorted(r["id"] for r in missing_rows(right, left).collect())) == "[]"
