"""Language identification by Bayesian fusion of several kinds of evidence.

For each language, the posterior multiplies
- the likelihood of the text under letter trigrams learnt from labelled texts,
- the likelihood of the language that the markup or crawler declares, and
- the prior of the host, smoothed towards that of its address suffix, which is
  smoothed towards the whole corpus.
A language that no label names competes too: there, letters are as common as
anywhere but follow each other by chance.  It wins where a text has none of the
known languages' trigrams, and the confidence in each of these is then low.
Priors are counted over all rows by grouped aggregation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcall.llm.text import prepare_workers, word_blocks
from rowcall.sources.sinks import materialize

#: Labelled texts of each language that the trigram model is fitted on at most, on average.
TRAINING_TEXTS = 1000
#: Trigrams made of independent letters that each language's own are mixed with.
CHANCE_TRIGRAMS = 1000
#: Trigrams in a row repeat what the last one said; each counts as this much of an independent one.
TRIGRAM_WEIGHT = 0.2
#: Rows that the prior of the wider group counts for within a narrower one.
PRIOR_ROWS = 20.0
#: Chance that a declared language is wrong.
DECLARED_ERROR = 0.05
#: Chance that a text is in a language that no label names.
OTHER_LANGUAGE = 0.05
MIN_CONFIDENCE = 0.5

_CODES = 64


class TrigramModel(NamedTuple):
    languages: list[str]
    log_ratios: np.ndarray  # how much likelier than by chance: one row for each trigram, one column for each language


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Trigram numbers at each byte: letters without case, bytes of other alphabets, all else as a gap.

    Trigrams with a digit are 0: letters in keys and codes belong to no language.
    """
    codes = np.zeros(256, np.int32)
    for c in range(26):
        codes[ord("a") + c] = codes[ord("A") + c] = c + 1
    codes[128:] = 32 + (np.arange(128) & 31)
    codes[ord("0") : ord("9") + 1] = -(_CODES**3)  # makes the whole number negative
    c = np.concatenate((codes[data], np.zeros(2, np.int32)))
    grams = (c[:-2] * _CODES + c[1:-1]) * _CODES + c[2:]
    return np.where(c[:-2] + c[1:-1] > 0, np.maximum(grams, 0), 0)


def _chance(counts: np.ndarray) -> np.ndarray:
    """Probability of each trigram if letters, as common as in all languages together, were independent."""
    shares = (counts / counts.sum(axis=0)).mean(axis=1).reshape(_CODES, _CODES, _CODES)
    letters = (shares.sum(axis=(1, 2)) + shares.sum(axis=(0, 2)) + shares.sum(axis=(0, 1))) / 3 + 1e-4
    chance = np.einsum("i,j,k->ijk", letters, letters, letters).ravel()
    return chance / chance[_CODES:].sum()  # the first ones are gaps


def fit_trigrams(labelled: DataFrame, text: str, language: str, max_texts: int = TRAINING_TEXTS) -> TrigramModel:
    """Learn trigram frequencies from a sample of about ``max_texts`` texts at most of each language.

    Every labelled language is learnt, however rare it is in the table.
    """
    prepare_workers(labelled.sparkSession)
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("t"), F.col(language).cast("string").alias("l"))
    held = {row.l: row["count"] for row in usable.groupBy("l").count().collect()}
    sample = usable.sampleBy("l", {k: min(1.0, max_texts / n) for k, n in held.items()}, seed=11) if held else usable

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("l").dictionary_encode()
            label = labels.indices.to_numpy().astype(np.int64)
            for block in word_blocks(batch.column("t"), hashed=False):
                of_word = label[block.first + np.searchsorted(block.bounds, np.arange(len(block.starts)), "right") - 1]
                at = np.repeat(of_word, np.diff(block.starts, append=len(block.data)))
                grams = _trigrams(block.data)[len(block.data) - len(at) :]
                found, times = np.unique((at * _CODES**3 + grams)[grams > 0], return_counts=True)
                names = labels.dictionary.take(pa.array(found // _CODES**3))
                yield pa.record_batch([names, pa.array(found % _CODES**3), pa.array(times)], ["l", "gram", "times"])

    counted = sample.mapInArrow(count, "l string, gram long, times long").groupBy("l", "gram").agg(F.sum("times").alias("times")).toArrow()
    languages = sorted(counted["l"].unique().to_pylist())
    if not languages:
        return TrigramModel([], np.zeros((_CODES**3, 0), np.float32))
    counts = np.zeros((_CODES**3, len(languages)))
    counts[counted["gram"].to_numpy(), np.searchsorted(languages, counted["l"].to_pylist())] = counted["times"].to_numpy()
    chance = _chance(counts)[:, None]
    ratios = np.log((counts / chance + CHANCE_TRIGRAMS) / (counts.sum(axis=0) + CHANCE_TRIGRAMS))
    ratios[0] = 0
    return TrigramModel(languages, ratios.astype(np.float32))


def text_evidence(texts: pa.Array, model: TrigramModel) -> np.ndarray:
    """Log of how much likelier each text is in each language than by chance; all zero without letters."""
    out = np.zeros((len(texts), len(model.languages)))
    for block in word_blocks(texts):
        if not len(block.hashes):
            continue
        scores = model.log_ratios[_trigrams(block.data)]
        sums = np.add.reduceat(scores, block.starts, axis=0, dtype=np.float64)  # of each word and the gap after it
        totals = np.concatenate((np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)))
        out[block.first : block.first + len(block)] = totals[block.bounds[1:]] - totals[block.bounds[:-1]]
    return out


def _log_share(counts: Column, index: int) -> Column:
    return F.log(F.get(counts, F.lit(index)))


def identify(
    rows: DataFrame, key: str, text: str, declared: Column, host: Column, model: TrigramModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """One row for each input row: key, language, confidence and whether to keep it.

    ``declared`` is the language that markup or metadata claims, as the model
    names it in any case, or with a region after it, like ``en-GB``; null or
    unknown claims say nothing.  ``host`` is the source's address; what follows its
    last dot is the suffix.  A text without letters, or null, has no language
    and is not kept; nor is one whose best posterior is under
    ``min_confidence``, as where the text is in none of the model's languages.
    Repeated rows are judged alike.
    """
    prepare_workers(rows.sparkSession)
    n = len(model.languages)
    spark = rows.sparkSession
    if not n:
        return rows.select(key, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    # The table is read-only and of fixed size: it goes to the workers once.
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_evidence(batch.column("text"), shared.value) * TRIGRAM_WEIGHT
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, n, dtype=np.int32), found.ravel())
            names = ["key", "declared", "host", "scores"]
            yield pa.record_batch([batch.column("key"), batch.column("declared"), batch.column("host"), lists], names)

    read = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), declared.cast("string").alias("declared"), host.cast("string").alias("host"))
    kind = dict(read.dtypes)["key"]
    scored = read.mapInArrow(score, f"key {kind}, declared string, host string, scores array<double>")
    scored = materialize(scored, "language-scores")

    suffix = F.element_at(F.split("host", r"\."), -1)
    counted = scored.withColumn("suffix", F.when(F.col("host").contains("."), suffix))
    top = F.array_max("scores")
    has_text = F.exists("scores", lambda s: s != 0)
    votes = [F.sum(F.when((top > 0) & (F.get("scores", F.lit(i)) == top), 1.0).otherwise(0.0)).alias(f"n{i}") for i in range(n)]
    hosts = counted.groupBy("host", "suffix").agg(*votes)
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(n)])
    whole = hosts.agg(*[F.sum(f"n{i}") for i in range(n)]).first()
    total = sum(v or 0.0 for v in whole)
    corpus = [((v or 0.0) + 1.0) / (total + n) for v in whole]

    def smoothed(prefix: str, wider: list[Column]) -> list[Column]:
        rows_in = sum((F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)) for i in range(n)), F.lit(PRIOR_ROWS))
        return [(F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)) + wider[i] * PRIOR_ROWS) / rows_in for i in range(n)]

    by_suffix = suffixes.select("suffix", F.array(*smoothed("s", [F.lit(p) for p in corpus])).alias("suffix_prior"))
    by_host = (
        hosts.join(by_suffix, hosts["suffix"].eqNullSafe(by_suffix["suffix"]), "left")
        .select(hosts["host"], *[f"n{i}" for i in range(n)], "suffix_prior")
        .select(F.col("host").alias("of_host"), F.array(*smoothed("n", [F.get("suffix_prior", F.lit(i)) for i in range(n)])).alias("prior"))
    )
    joined = scored.join(by_host, F.col("host").eqNullSafe(F.col("of_host")), "left")
    labels = [k.lower() for k in model.languages]
    stated = F.lower(F.trim("declared"))
    claim = F.when(stated.isin(*labels), stated).otherwise(F.regexp_extract(stated, "^[^-_]*", 0))
    known = claim.isin(*labels)

    def log_posterior(i: int) -> Column:
        right = F.when(claim == labels[i], 1 - DECLARED_ERROR).otherwise(DECLARED_ERROR / n)
        return F.get("scores", F.lit(i)) + _log_share(F.col("prior"), i) + F.when(known, F.log(right)).otherwise(0.0)

    other = F.log(F.when(known, DECLARED_ERROR / n).otherwise(1.0) * (OTHER_LANGUAGE / (1 - OTHER_LANGUAGE)))
    fused = joined.select("key", has_text.alias("has_text"), F.array(*[log_posterior(i) for i in range(n)]).alias("logs"), other.alias("other"))
    best = F.array_max("logs")
    confidence = 1 / F.aggregate("logs", F.exp(F.col("other") - best), lambda a, x: a + F.exp(x - best))
    language = F.get(F.array(*[F.lit(k) for k in model.languages]), F.array_position("logs", best).cast("int") - 1)
    result = fused.select("key", F.when(F.col("has_text"), language).alias("language"), F.when(F.col("has_text"), confidence).otherwise(0.0).alias("confidence"))
    return result.select(F.col("key").alias(key), "language", "confidence", (F.col("confidence") >= min_confidence).alias("kept"))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Language of each document from its text, its declared language and its source's prior."""
    model = fit_trigrams(docs, "text", "lang")
    return identify(docs, "doc_id", "text", F.col("lang"), F.col("source"), model)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, confidence and verdict of every document."""
    return identify_documents(spark.read.parquet(os.path.join(tables_dir, "documents.parquet")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page from its visible text, its markup's claim and its address."""
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"(?s)<[^>]*>", " ")
    claimed = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    host = F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#:]*)", 1))
    rows = pages.select("page_id", visible.alias("text"), claimed.alias("claimed"), host.alias("host"))
    return identify(rows, "page_id", "text", F.col("claimed"), F.col("host"), fit_trigrams(documents, "text", "lang"))
