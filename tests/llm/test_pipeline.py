"""Stages of the document pipeline on odd rows, and the whole of it on none.  All texts are made up."""

import os
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as pipeline

from .conftest import words_of

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Tables with twenty clean and twenty toxic labelled texts beside the odd ones."""
    path = str(tmp_path_factory.mktemp("tables"))
    labelled = [(100 + i, f"number {i} " + ("vile scum " * 3 if i % 2 else "kind people ") + f"met in town {i}") for i in range(40)]
    more = spark.createDataFrame([(i, t, "en", "host1.example.com", len(t)) for i, t in labelled], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i, _ in labelled] + [(None, 1, 1), (3, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def all_docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return Counter(r.doc_id for r in df.collect())


def test_texts_without_a_language_go(spark, all_docs, folder):
    kept = pipeline.known_language(spark, all_docs, folder)
    assert kept.columns == pipeline.COLUMNS
    got = ids(kept)
    assert not {0, 1, 2} & got.keys()  # null, empty and blank texts
    assert all(got[i] == 1 for i in range(100, 140))
    assert {r.lang for r in kept.collect()} == {"en"}


def test_only_toxic_documents_go(spark, all_docs, folder):
    kept = pipeline.not_toxic(spark, all_docs, folder)
    before = ids(all_docs)
    assert kept.columns == pipeline.COLUMNS
    assert ids(kept) == Counter({i: n for i, n in before.items() if i < 100 or i % 2 == 0})  # null texts and repeated rows stay


def test_one_document_of_each_group_stays(spark, docs, folder):
    kept = pipeline.one_of_each_group(spark, docs, folder)
    assert kept.columns == pipeline.COLUMNS
    got = ids(kept)
    assert set(got.values()) == {1} and {0, 1, 2, 6, 9} <= got.keys()  # texts without words have no copies
    assert not {7, 8} & got.keys()  # a copy, and a near copy


def test_shared_passages_are_cut_and_other_texts_left_alone(spark, docs, rows, folder):
    kept = pipeline.without_shared_passages(spark, docs, folder)
    assert kept.columns == pipeline.COLUMNS
    texts = defaultdict(set)
    for r in kept.collect():
        texts[r.doc_id].add(r.text)
        assert r.n_chars == len(r.text or "")
    given = {r[0]: r[1] for r in rows}
    assert texts.keys() == given.keys()
    assert all(texts[i] == {given[i]} for i in (0, 1, 2, 3, 4, 5, 12, 13))
    assert texts[10] == {" ".join(words_of(given[10])[50:])} and texts[14] == {""}
    assert texts[9] == {""}  # its row is there twice


@needs_tokenizers
def test_the_pipeline_runs_on_odd_and_on_empty_tables(spark, folder, tmp_path):
    packed = {r.doc_id for r in pipeline.run(spark, folder).collect()}
    assert {i for i in packed if i >= 100} == set(range(100, 140, 2))
    assert not packed & {0, 1, 2} and len(packed & {6, 7, 8}) <= 1
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).collect() == []
