"""Lattice likelihoods against all segmentations written out, and against plain counts."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcall.llm import lattice_likelihood
from rowcall.llm.lattice_likelihood import DISCOUNT, count_words, document_likelihoods, expected_pieces, fit_pieces, text_likelihoods, word_lattice
from rowcall.llm.piece_lattice import read_pieces

from .conftest import words_of

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")
SPACE = "▁".encode()


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmentations(text, ids, known=None):
    """Every way to write the bytes ``text`` as pieces."""
    if not text:
        yield ()
    for i in range(1, len(text) + 1):
        options = [ids[text[:i]]] if text[:i] in ids else []
        if i == 1:
            options.append(-1 - text[0])  # a byte piece
        for option in options:
            for rest in segmentations(text[i:], ids):
                yield (option, *rest)


def test_lattice_equals_all_segmentations(model_file):
    pieces = read_pieces(model_file)
    byte_ids = set(pieces.byte_ids.tolist())
    ids = {c: i for i, c in enumerate(pieces.contents) if c and i not in byte_ids}
    shares = np.log(np.random.default_rng(1).dirichlet(np.ones(len(pieces.contents))))
    words = [SPACE + w.encode() for w in ("the", "a", "é1", "there", "ox", "中")]
    lattice = word_lattice(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]), pieces)
    total = lattice_likelihood._paths(lattice, shares[lattice.piece])[lattice.last]
    taken = np.bincount(lattice.piece, expected_pieces(lattice, shares[lattice.piece]), minlength=len(shares))
    want = np.zeros(len(shares))
    for word, found in zip(words, total, strict=True):
        paths = [[pieces.byte_ids[-1 - p] if p < 0 else p for p in path] for path in segmentations(word, ids)]
        chances = np.array([math.exp(shares[path].sum()) for path in paths])
        assert found == pytest.approx(math.log(chances.sum()))
        for path, chance in zip(paths, chances / chances.sum(), strict=True):
            np.add.at(want, path, chance)
    assert taken == pytest.approx(want)


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("common", [1 << 18, 5, 0])
def test_scores_equal_plain_counts(spark, docs, rows, model_file, common, monkeypatch):
    monkeypatch.setattr(lattice_likelihood.common_words, "__defaults__", (common,))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").when(F.col("doc_id") % 3 == 0, "fr"))
    got = text_likelihoods(docs, model_file, F.col("doc_id") % 4 == 3).collect()
    classes = defaultdict(Counter)
    texts = Counter()
    for r in rows:
        if r[0] % 4 != 3:
            k = 0 if r[0] % 2 == 0 else 1 if r[0] % 3 == 0 else 2
            classes[k].update(words_of(lowered(r[1])))
            texts[k] += 1
    # The pieces' shares come from the operator; everything around them is done anew.
    table = count_words(docs.withColumn("class", F.expr("CASE WHEN doc_id % 4 = 3 THEN NULL WHEN lang = 'en' THEN 0 WHEN lang = 'fr' THEN 1 ELSE 2 END")), 3)
    shares, pieces = fit_pieces(table, 3, model_file), read_pieces(model_file)
    counts = sum(classes.values(), Counter())
    total, distinct = sum(counts.values()) + sum(texts.values()), len(counts) + 1
    every = sorted({w for r in rows for w in words_of(lowered(r[1])) if len(w) < 1000})
    coded = [SPACE + w.encode() for w in every]
    lattice = word_lattice(np.frombuffer(b"".join(coded), np.uint8), np.cumsum([0, *map(len, coded)]), pieces)
    built = {k: dict(zip(every, lattice_likelihood._paths(lattice, shares[lattice.piece, k])[lattice.last], strict=True)) for k in range(3)}
    by_id = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        words = words_of(lowered(by_id[r.doc_id]))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 4 == 3, len(words) + 1, total)
        assert r.n_known == sum(counts[w] > 0 for w in words) + 1
        end = math.log10((sum(texts.values()) + 1) / (total + distinct + 1))
        assert r.base_score == pytest.approx(end + sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        if any(len(w) >= 1000 for w in words):
            continue
        by_class = []
        for k, n in texts.items():
            tokens = sum(classes[k].values()) + n
            score = math.log(n / tokens * n / sum(texts.values()))
            for w in words:
                seen = math.log((classes[k][w] - DISCOUNT) / tokens) if classes[k][w] else -math.inf
                score += np.logaddexp(seen, math.log(DISCOUNT * len(classes[k]) / tokens) + built[k][w])
            by_class.append(score)
        assert r.score == pytest.approx(np.logaddexp.reduce(by_class) / math.log(10), rel=1e-6)


def test_nothing_to_learn_from(docs, no_docs, model_file):
    assert text_likelihoods(no_docs, model_file, F.lit(False)).count() == 0
    for r in text_likelihoods(docs, model_file, F.lit(True)).collect():
        assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) and math.isfinite(r.score) and r.score <= 0


def test_held_out_documents(spark, sf01):
    """Texts that the model hasn't seen are likelier than by counts of whole words, where these know the words."""
    got = document_likelihoods(spark, sf01).collect()
    assert {r.doc_id for r in got if r.held_out} == {r.doc_id for r in got if zlib.crc32(str(r.doc_id).encode()) % 7 == 2}
    familiar = [r for r in got if r.held_out and r.n_known > 0.9 * r.n_tokens]
    assert len(familiar) > 20 and sum(r.score for r in familiar) > sum(r.base_score for r in familiar)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
