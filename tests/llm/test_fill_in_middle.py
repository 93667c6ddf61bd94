"""Fill-in-the-middle texts against cuts made with regular expressions, and their way back."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowcall.llm.fill_in_middle import WaveletMatrix, document_gaps, fill_in_middle, restored_text

UNITS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[^\x20\x09-\x0D]*[\x20\x09-\x0D]|[^\x20\x09-\x0D]+", "sentences": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def turned(doc_id, text, unit="lines", share=100):
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def lines(spark):
    texts = [None, "", "\n", "\n\n", "a", "a\n", "é\n中文 line\n🎉🎉\nend", "has <P> mark\nin it", "<<S\n>M>\n<", "x. y! z? \r\n w", "no break " * 40000, "line é\n" * 5000]
    rows = [(i + 100 * j, t, "u", "f", "o") for j in range(6) for i, t in enumerate(texts)] + [(3, "a\nb", "u", "f", "o"), (None, "a\nb\nc", "u", "f", "o")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, units string, form string, output string").repartition(3)


@pytest.mark.parametrize(("unit", "share"), [("lines", 100), ("words", 100), ("sentences", 60)])
def test_texts_equal_plain_cuts(lines, unit, share):
    rows, docs = lines
    made = fill_in_middle(docs, unit=unit, share=share)
    got = made.select("*", restored_text(made["output"], made["form"]).alias("back")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((turned(r[0], r[1], unit, share) for r in rows), key=str)
    assert sorted((r.doc_id or 0, r.back) for r in got) == sorted((r[0] or 0, r[1] or "") for r in rows)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@given(st.lists(st.integers(0, 7), max_size=300))
@settings(deadline=None, max_examples=50)
def test_ranks_equal_counts(symbols):
    matrix, at = WaveletMatrix(np.array(symbols, np.uint8)), np.arange(len(symbols) + 1)
    for symbol in range(8):
        assert matrix.rank(symbol, at).tolist() == [symbols[:i].count(symbol) for i in at]


def test_all_documents_are_restored(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_gaps(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        want = turned(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == want[1:5]
        assert r.output_sha256 == hashlib.sha256(want[5].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
