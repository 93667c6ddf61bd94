"""Dialogues of several calls, and the jobs built on them."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowcall import schema as S
from rowcall.operators.dialogue import Call, http_dialogue
from rowcall.plans import bulk, conversations

BASE = "http://api.test"


@pytest.mark.parametrize("threads", [1, 4])
def test_each_reply_decides_the_next_call(spark, threads):
    def talk(row):
        for step in range(row["n"]):
            reply = yield Call("POST", f"{BASE}/status/{200 + step}", body=str(step))
            assert reply.status == 200 + step and reply.json() == {"code": 200 + step}

    rows = spark.range(12).select(F.col("id").alias(S.ID), (F.col("id") % 4).cast("int").alias("n"))
    got = http_dialogue(rows, talk, thread_pool_size=threads, carry=["n"]).collect()
    steps = defaultdict(list)
    for r in got:
        steps[int(r[S.ID])].append(r[S.STEP])
        assert r[S.STATUSES] == [200 + i for i in range(r[S.STEP])] and r[S.DATA] == str(r[S.STEP] - 1) and r.n == int(r[S.ID]) % 4
    assert steps == {i: list(range(1, i % 4 + 1)) for i in range(12) if i % 4}


def test_calls_of_a_dialogue_share_a_session_and_may_log_in_again(spark):
    def private(row):
        reply = yield Call("GET", f"{BASE}/private")
        if reply.status == 401:
            login = yield Call("POST", f"{BASE}/login")
            yield Call("GET", f"{BASE}/private", headers={"Authorization": f"Bearer {login.json()['token']}"})

    rows = spark.range(3).select(F.col("id").alias(S.ID))
    got = http_dialogue(rows, private, last_only=True).collect()
    assert [(r[S.STEP], r[S.STATUSES]) for r in got] == [(3, [401, 200, 200])] * 3


def test_failures_stay_with_their_row(spark):
    secret = "made-up secret"  # not a real one

    def talk(row):
        if row["n"] == 1:
            raise KeyError("no such thing")
        reply = yield Call("GET", f"{BASE}/fail" if row["n"] else f"{BASE}/echo")
        assert (reply.error is None) == (row["n"] == 0)

    rows = spark.range(4).select(F.col("id").alias(S.ID), (F.col("id") % 3).alias("n"))
    got = {int(r[S.ID]): r for r in http_dialogue(rows, talk, hidden_params={"key": secret}).collect()}
    assert got[0][S.STATUS_CODE] == got[3][S.STATUS_CODE] == 200
    assert got[1][S.STATUS_CODE] is None and "no such thing" in got[1][S.ERROR] and got[1][S.STEP] == 0
    assert got[2][S.ERROR].startswith("refused") and "made-up" not in got[2][S.ERROR]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_page_is_fetched_once(spark, request, tables, monkeypatch):
    tables_dir = request.getfixturevalue(tables)
    landed = []
    keep = conversations.materialize
    monkeypatch.setattr(conversations, "materialize", lambda df, name: landed.append(keep(df, name)) or landed[-1])
    hits = defaultdict(list)
    for r in conversations.harvest_search_pages(spark, tables_dir).collect():
        assert r.page == (r.hit_id - 1) // 5 + 1
        hits[r.person_id].append((r.hit_id, r.title))
    names = pd.read_parquet(os.path.join(tables_dir, "people.parquet")).set_index("person_id").last_name.dropna()
    names = names[names != ""]
    assert {i: "".join(t for _, t in sorted(h)) for i, h in hits.items()} == names.to_dict()
    pages = Counter(r.person_id for r in landed[0].select("person_id").collect())
    assert pages == {i: -(-len(n) // 5) for i, n in names.items()}


def test_documents_are_indexed_in_requests_of_bounded_size(spark, odd):
    docs = pd.read_parquet(os.path.join(odd, "documents.parquet")).set_index("doc_id").text
    got = bulk.bulk_index_documents(spark, odd).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs.index)
    requests = defaultdict(list)
    for r in got:
        if r.outcome == "indexed":
            assert r.chars_received == (None if docs[r.doc_id] is None else len(docs[r.doc_id])) and r.request_bytes <= 20_000
            requests[r.request_no, r.request_bytes].append(r.doc_id)
        else:
            assert r.outcome == "too_large" and len(docs[r.doc_id].encode()) > 19_000
            assert (r.chars_received, r.request_no, r.request_bytes) == (None, None, None)
    assert 1 < len(requests) < len(docs) / 3
