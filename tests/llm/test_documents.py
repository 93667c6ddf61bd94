"""Operators on whole texts against brute force, with odd rows and empty tables."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowcall.llm.fingerprints import containment, distinct_count, fingerprint_documents, merged, resemblance, sketches
from rowcall.llm.language import fit_trigrams, identify, identify_documents
from rowcall.llm.near_duplicates import near_duplicates
from rowcall.llm.packing import best_fit, pack_documents, packed_documents, token_ids
from rowcall.llm.piece_lattice import encode_pieces
from rowcall.llm.repeated_passages import remove_repeats
from rowcall.llm.sharding import hilbert_index, quantised, shard_documents, write_shards
from rowcall.llm.toxicity import fit_severity, score_severity

from .conftest import words_of

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def test_repeated_passages_equal_brute_force(docs, rows):
    texts = [words_of(r[1]) for r in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in texts for i in range(len(w) - 34))
    want = Counter()
    for row, words in zip(rows, texts, strict=True):
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    got = remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(docs, rows, size):
    sets = {}
    for row in rows:
        words = words_of(row[1] and "".join(c.lower() if c.isascii() else c for c in row[1]))
        sets[row[0]] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, words=size).distinct().collect()
    assert {tuple(r) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_fingerprints(docs, rows):
    by_id = {r[0]: r[1] or "" for r in rows}
    got = {r.doc_id: r for r in fingerprint_documents(docs.dropDuplicates(["doc_id"]), 4).collect()}
    assert got.keys() == by_id.keys()
    order = sorted(by_id, reverse=True)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text = by_id[i]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + by_id[following][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[6].fingerprint == got[7].fingerprint and got[7].near_next == 1.0


def test_sketches_merge_and_estimate():
    words = [f"t{i}" for i in range(6000)]
    a, b, both = sketches(pa.array([" ".join(words[:4000]), " ".join(words[2000:]), " ".join(words)]), size=512)
    assert np.isin(merged(a, b, 512), both).mean() == 1
    assert abs(resemblance(a, b, 512) - 1 / 3) < 0.08
    assert abs(containment(a, both, 512) - 1) < 0.15 and abs(distinct_count(both, 512) / 5996 - 1) < 0.15


def test_shards_are_even_and_gapless(docs, rows):
    got = shard_documents(docs, 5).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [3, 3, 3, 3, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = {r[0]: (len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == sizes


def test_shard_folders_hold_whole_documents_in_order(docs, rows, tmp_path):
    path = str(tmp_path / "shards")
    written = write_shards(docs, 5, path)
    assert Counter(map(tuple, written.select(*docs.columns).collect())) == Counter(rows)
    assert sorted(p.name for p in (tmp_path / "shards").glob("shard=*")) == [f"shard={i}" for i in range(5)]
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_shards_keep_columns_named_like_their_own(docs, rows):
    clashing = docs.withColumns({"shard": F.lit("mine"), "Slot": F.lit(1.5), "size": F.col("doc_id"), "input_size": F.lit(7)})
    got = write_shards(clashing, 5).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.input_shard, r.input_Slot, r.input_input_size, r.input_size) == ("mine", 1.5, r.doc_id, 7)
        assert r["size"] == len((r.text or "").encode()) + 8 and r.shard in range(5)
    assert {r.doc_id for r in shard_documents(clashing, 5).collect()} == {r[0] for r in rows}


def test_texts_that_begin_alike_are_told_apart(spark):
    rows = spark.range(640).select(F.format_string("https://example.com/%03d", F.col("id") % 64).alias("source"))
    cells = quantised(rows.union(spark.sql("SELECT CAST(NULL AS STRING)")), ["source"], 3).groupBy("source").agg(F.collect_set("__source").alias("cells"))
    got = {r["source"]: r["cells"] for r in cells.collect()}
    assert got.pop(None) == [0]
    assert [got[k] for k in sorted(got)] == [[i // 8] for i in range(64)]


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbouring_cells(spark, dims):
    n = 8**dims
    cells = [F.expr(f"cast(id div {8**d} % 8 as int)") for d in range(dims)]
    got = spark.range(n).select(hilbert_index(cells, 3).alias("at"), F.array(*cells).alias("cell")).orderBy("at").collect()
    assert [r["at"] for r in got] == list(range(n))
    assert all(sum(abs(x - y) for x, y in zip(a["cell"], b["cell"], strict=True)) == 1 for a, b in zip(got, got[1:], strict=False))


@needs_tokenizers
def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs.dropDuplicates(["doc_id"]), file, capacity=256, keep_ids=True).withColumn("ids", token_ids("ids", "length")).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in {r[0]: r[1] for r in rows}.items():
        found = sorted(pieces[doc_id])
        assert [i for p in found for i in p[2]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p[1] for p in found] == [256 * i for i in range(len(found))]
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 256


@needs_tokenizers
def test_characters_with_a_longer_lower_case_keep_their_tokens(spark):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = ["İ", "xİy wİ", "İstanbul and aİ,b", "ȺȾ ẞ straße ĳ Ĳ ŉ ǰ", "plain text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.ids for r in pack_documents(docs, file, keep_ids=True).withColumn("ids", token_ids("ids", "length")).collect()}
    tokenizer = Tokenizer.from_file(file)
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


@needs_tokenizers
def test_packed_tokens_are_written(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(root.glob("packed-tokens-*"))
    got = packed_documents(spark, str(tmp_path))
    (folder,) = set(root.glob("packed-tokens-*")) - before
    written = spark.read.parquet(str(folder)).withColumn("ids", token_ids("ids", "length")).collect()
    want = Counter((r.doc_id, r.piece, r.sequence_id, r.offset, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in written)
    assert Counter(map(tuple, got.select("doc_id", "piece", "sequence_id", "offset", "ids_crc32").collect())) == want
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in written)


def test_best_fit_is_near_the_least_possible():
    lengths = np.arange(1, 4097)
    counts = np.random.default_rng(5).integers(0, 40, 4096)
    placed = best_fit(lengths, counts, 4096)
    assert sum(p.count for p in placed) == counts.sum()
    used = max(p.sequence + -(-p.count // p.each) for p in placed)
    assert used <= 1.01 * -(-(lengths * counts).sum() // 4096) + 1


@needs_tokenizers
def test_pieces_restore_every_text(docs):
    got = encode_pieces(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    assert got.where("NOT restored").isEmpty() and got.count() == docs.count()


def test_toxicity_and_language_on_held_out_texts(spark):
    # Invented training texts; the mild insults only mark the toxic ones.
    english, german = "the and of with that this from have", "der und die mit das von haben nicht"
    rows = []
    for i in range(400):
        words = (english if i % 2 else german).split()
        text = " ".join(words[(i * k + k) % 8] for k in range(1, 30))
        rows.append((i, text + (" silly fool" * (1 + i % 3) if i % 5 == 0 else ""), "en" if i % 2 else "de", "a.example.com", 1))
    docs = spark.createDataFrame([*rows, (400, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in score_severity(docs, fit_severity(docs, labels)).collect()}
    assert all(scored[i].toxic == (i % 5 == 0 and i < 400) for i in range(401))
    assert scored[5].severity > scored[0].severity - 3 and scored[1].severity < 0.5
    languages = {r.doc_id: (r.language, r.kept) for r in identify_documents(docs).collect()}
    assert all(languages[i] == ("en" if i % 2 else "de", True) for i in range(400)) and languages[400] == (None, False)


def _made_up_texts(words, n):
    return [" ".join(words.split()[(i * k + k) % 8] for k in range(1, 30)) for i in range(n)]


def test_rare_languages_are_learnt_and_unlabelled_ones_rejected(spark):
    # Texts of a few words in made-up order.
    english = _made_up_texts("the and of with that this from have", 9000)
    german = _made_up_texts("der und die mit das von haben nicht", 2)
    polish = _made_up_texts("jest który przez tylko może wszystko gdzie także", 50)
    texts = [(t, k) for k, group in (("en", english), ("de", german), (None, polish)) for t in group]
    docs = spark.createDataFrame([(i, t, k, "a.example.com") for i, (t, k) in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in identify_documents(docs).collect()}
    assert all((got[i].language, got[i].kept) == (k, True) for i, (_, k) in enumerate(texts) if k)
    assert not any(got[i].kept for i, (_, k) in enumerate(texts) if not k)


def test_declared_languages_are_compared_whole(spark):
    # Made-up texts: those to judge hold words of both languages alike.
    english, german = _made_up_texts("the and of with that this from have", 40), _made_up_texts("der und die mit das von haben nicht", 40)
    rows = [(i, t, k, "a.example.com") for i, (t, k) in enumerate([*((t, "eng") for t in english), *((t, "deu") for t in german)])]
    model = fit_trigrams(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "text", "lang")
    both = "zz"  # says as much for either
    claims = ["eng", "deu", " DEU ", "deu-AT", "eng_GB", "de", None]
    asked = spark.createDataFrame([(i, both, c, "a.example.com") for i, c in enumerate(claims)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in identify(asked, "doc_id", "text", F.col("lang"), F.col("source"), model).collect()}
    assert [got[i].language for i in range(5)] == ["eng", "deu", "deu", "deu", "eng"]
    assert got[5].confidence == got[6].confidence and all(got[i].confidence > got[6].confidence for i in range(5))


def test_rare_toxic_labels_are_learnt(spark):
    # One made-up toxic text in 5,000.
    docs = spark.range(50_000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("some plain words number "), F.chr(97 + F.col("id") % 26), F.when(F.col("id") % 5000 == 7, " silly fool").otherwise("")).alias("text"),
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 5000 == 7).cast("int").alias("toxic"))
    scored = score_severity(docs, fit_severity(docs, labels))
    assert {r.doc_id for r in scored.where("toxic").collect()} == set(range(7, 50_000, 5000))


def test_empty_tables(spark, no_docs):
    for result in (
        remove_repeats(no_docs),
        near_duplicates(no_docs),
        fingerprint_documents(no_docs, 2),
        shard_documents(no_docs),
        identify_documents(no_docs),
        score_severity(no_docs, fit_severity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert result.count() == 0
