"""Jobs that hand tables over in order, past bad records and in small pieces, by brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowcall import schema as S
from rowcall.operators.batch import http_batch, json_array_payload
from rowcall.plans import conversations, handovers

BASE = "http://api.test"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_changes_of_an_account_go_out_in_order(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    outbox = pd.read_parquet(os.path.join(tables_dir, "outbox.parquet")).drop_duplicates("record_id")
    outbox = outbox.sort_values(["account_id", "created_at", "record_id"])
    expected = dict(zip(outbox.record_id, zip(outbox.account_id, outbox.groupby("account_id").cumcount() + 1)))
    rows = handovers.deliver_changes_in_order(spark, tables_dir).collect()
    assert {r.record_id: (r.account_id, r.position) for r in rows} == expected and len(rows) == len(expected)
    calls = defaultdict(set)
    for r in rows:
        assert r.status_code == 200 and r.request_no == (r.position - 1) // 500 + 1
        calls[r.account_id].add((r.request_no, r.started_at, r.ended_at))
    for made in calls.values():
        made = sorted(made)
        assert [n for n, _, _ in made] == list(range(1, len(made) + 1))
        assert all(start <= end for _, start, end in made)
        assert all(before[2] <= after[1] for before, after in zip(made, made[1:]))


def test_a_failed_request_stops_its_account_only(spark):
    def refuse_third_of_account_one(payload, session, url, *_):
        return session.post(f"{BASE}/status/503" if payload == "[12]" else url, data=payload)

    rows = spark.range(20).select(F.col("id").alias(S.ID), F.col("id").cast("string").alias(S.DATA), F.floor(F.col("id") / 10).alias("account"))
    calls = http_batch(
        rows.coalesce(1),
        f"{BASE}/bulk",
        "POST",
        batch_size=1,
        batch_delimiter=json_array_payload,
        batch_key="account",
        in_order="account",
        request_handler=refuse_third_of_account_one,
    ).collect()
    statuses = {int(r[S.ID][0]): r[S.STATUS_CODE] for r in calls}
    assert statuses == {i: 503 if i == 12 else None if i > 12 else 200 for i in range(20)}
    assert all((r[S.STARTED_AT] is None) == (int(r[S.ID][0]) > 12) for r in calls)
    assert {r[S.ERROR] for r in calls if int(r[S.ID][0]) > 12} == {"an earlier request of the same account failed: nothing sent"}


def test_records_are_rejected_alone_and_accepted_once(spark, odd, monkeypatch):
    written = {}
    keep = handovers.materialize
    monkeypatch.setattr(handovers, "materialize", lambda df, name, path=None: written.setdefault(name, keep(df, name, path)))
    outcomes = {r.record_id: r.outcome for r in handovers.isolate_rejected_records(spark, odd).collect()}
    requests = written["strict-deliveries"].select(S.STATUS_CODE, F.from_json(S.DATA, "ARRAY<STRUCT<id: BIGINT>>")["id"].alias("ids")).collect()
    accepted = [i for r in requests if r[S.STATUS_CODE] == 200 for i in r.ids]
    alone = {r.ids[0] for r in requests if r[S.STATUS_CODE] == 422 and len(r.ids) == 1}
    assert len(accepted) == len(set(accepted)) and {i for i, o in outcomes.items() if o == "accepted"} == set(accepted)
    assert {i for i, o in outcomes.items() if o == "rejected"} == alone == {r.id for r in written["rejected-records"].collect()}


def pieces_of(text: str, size: int) -> int:
    """Fewest pieces, found by always taking the longest one that may end there."""
    count = at = 0
    while at < len(text):
        ends = range(min(at + size, len(text)), at, -1)
        at = next(e for e in ends if e == len(text) or text[e - 1] in " \t\r\n" or text[e] in " \t\r\n")
        count += 1
    return count


def test_documents_are_translated_whole(spark, sf001, tmp_path):
    given = pd.read_parquet(os.path.join(sf001, "documents.parquet"))[["doc_id", "text"]]
    # Made-up texts at the limits of what can be cut.
    extra = ["", None, "x" * 1000, "x" * 1001, "a " * 1500, " \n" * 900, "😀é " * 700, "w" * 600 + " " + "v" * 399 + " " + "u" * 500, "a b\x0bc " * 300]
    given = pd.concat([given, pd.DataFrame({"doc_id": range(10**6, 10**6 + len(extra)), "text": extra})])
    given.to_parquet(tmp_path / "documents.parquet")
    got = {r.doc_id: r for r in handovers.translate_long_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(given)
    for doc_id, text in zip(given.doc_id, given.text):
        r = got[doc_id]
        if not text or re.search(r"[^ \t\r\n]{1001}", text):
            assert (r.translated, r.pieces, r.status_code) == ("" if text == "" else None, 0, None)
        else:
            assert r.translated == re.sub(r"[^ \t\r\n]+", lambda w: w[0][::-1], text)
            assert (r.pieces, r.status_code) == (pieces_of(text, 1000), 200)


def test_a_login_that_runs_out_is_renewed(spark, odd):
    rows = conversations.renew_expired_logins(spark, odd).collect()
    people = pd.read_parquet(os.path.join(odd, "people.parquet")).person_id
    assert sorted(r.person_id for r in rows) == sorted(people)
    assert {r.status_code for r in rows} == {200} and {r.tries for r in rows} == {1, 2}
    assert all(1 <= r.call_number <= 50 and (r.tries == 1 or r.call_number == 1) for r in rows)
