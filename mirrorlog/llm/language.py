"""Language of a text by its nearest n-gram centroid.

Each text is a normalised TF-IDF vector of letter trigrams. A language is a few
centroids, found by clustering the vectors of its sample texts, since one
language holds several styles. A text gets the language of the centroid with
the largest cosine, and is rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.llm.texts import pieces

DIMENSIONS = 4096
#: Labelled texts that a classifier is fitted on, shared evenly by the languages.
SAMPLE_TEXTS = 2000
CENTROIDS = 4
#: A text is too far away below this share of the least similarity that the sample's own texts have.
REJECT_SHARE = 0.5
#: Texts with fewer letters hold too few trigrams to be told from a foreign language.
REJECT_LETTERS = 60
#: The least similarity is learned from sample texts with as many letters, as long as there are any: one odd short text would let every language pass.
LEARN_LETTERS = 200
#: How sharply a lead in cosine turns into a score.
SHARPNESS = 12.0
UNKNOWN = "und"

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_FOLD = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)
_FOLD[65:91] += 32


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages, trigram weights and the least cosine to accept."""

    languages: tuple[str, ...]
    weights: np.ndarray
    centroids: np.ndarray
    least: float


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed trigrams around each letter byte; everything but letters reads as a space."""
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLD[data]
    before, after = folded[:-2].copy(), folded[2:].copy()
    inside = offsets[(offsets > 0) & (offsets < len(data))]
    before[inside], after[inside - 1] = 32, 32
    at = np.flatnonzero(_LETTER[data])
    gram = (before[at] << 16 | folded[1:-1][at] << 8 | after[at]) * np.uint32(0x9E3779B1) >> np.uint32(20)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(at, offsets)))
    return np.bincount(owner * DIMENSIONS + gram, minlength=(len(offsets) - 1) * DIMENSIONS).reshape(-1, DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from a farthest-first start."""
    centres = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(rows)):
        centres.append(rows[(rows @ np.array(centres).T).max(axis=1).argmin()])
    found = np.array(centres)
    for _ in range(10):
        own = (rows @ found.T).argmax(axis=1)
        found = np.array([_unit(rows[own == c].mean(axis=0, keepdims=True))[0] if (own == c).any() else found[c] for c in range(len(found))])
    return found


def fit_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn centroids from rows with ``doc_id``, ``text`` and a non-null ``lang``.

    Takes at most ``sample_texts`` texts, about as many of each language as of
    any other (all of a rare one), chosen by a hash of the id. Rows that share an id are one
    text of the sample. Only trigram counts reach the
    driver. Without labelled rows the model knows no language.
    """
    labelled = docs.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("rows"))
    share = sample_texts / max(sizes.count(), 1)
    # Each language gives its share by a threshold on a hash, so no task ranks the texts of a language.
    drawn = labelled.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < F.lit(share * (1 << 31)) / F.col("rows"))
    chosen = drawn.orderBy(F.xxhash64("doc_id", F.lit("order")), "doc_id").limit(sample_texts).select("doc_id").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(2), rows=256):
                counts = np.minimum(trigram_counts(data, offsets), 65535).astype(np.uint16)
                named = [c.slice(row, len(counts)) for c in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*named, pa.array([c.tobytes() for c in counts], pa.binary())], ["doc_id", "lang", "counts"])

    texts = docs.where("lang is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    counted = texts.select("doc_id", "lang", "text").mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, counts binary")
    one_per_id = counted.groupBy("doc_id").agg(F.min(F.struct("lang", "counts")).alias("one")).select("doc_id", "one.*")
    rows = one_per_id.toArrow().sort_by("doc_id")
    names = np.array(rows["lang"].to_pylist(), object)
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint16).reshape(-1, DIMENSIONS).astype(np.float32)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, languages, found = _vectors(counts, weights), [], []
    for name in sorted(set(names)):
        own = _cluster(vectors[names == name], centroids)
        languages += [str(name)] * len(own)
        found.append(own)
    if not found:
        return LanguageModel((), weights, np.zeros((0, DIMENSIONS), np.float32), 0.0)
    centres = np.concatenate(found).astype(np.float32)
    letters = counts.sum(axis=1)
    long = letters >= (LEARN_LETTERS if letters.max() >= LEARN_LETTERS else REJECT_LETTERS)
    nearest = (vectors @ centres.T).max(axis=1)[long]
    return LanguageModel(tuple(languages), weights, centres, REJECT_SHARE * float(nearest.min()) if len(nearest) else 0.0)


def predict_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Language of every whole text: the columns in ``keep``, then ``lang_pred, score, rejected``.

    Predicts from the column ``text`` only. ``lang_pred`` is a learned language, or
    ``und`` when the text is null or has no letter (or nothing was learned);
    ``score`` (0 to 1) is the language's share against the others. ``rejected``
    marks ``und`` and texts that are far from every centroid, as in a language
    that was not learned. Repeated rows and ids are predicted row by row.
    """
    names = sorted(set(model.languages))
    sent = docs.select(*keep, *(() if text in keep else (text,)))
    at = sent.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast((model, names, np.array([names.index(x) for x in model.languages], int)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, languages, group = shared.value
        for batch in batches:
            for row, data, offsets in pieces(batch.column(at), rows=256):
                n = len(offsets) - 1
                counts = trigram_counts(data, offsets)
                letters = counts.sum(axis=1)
                known = letters > 0
                plain = np.concatenate(([0], np.cumsum((data < 128) & _LETTER[data])))
                for i in np.flatnonzero(known & (plain[offsets[1:]] == plain[offsets[:-1]])):  # no ASCII letter: ask Unicode
                    known[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")))
                if not languages:
                    best, score, rejected = [UNKNOWN] * n, np.zeros(n), np.ones(n, bool)
                else:
                    cosines = _vectors(counts, learned.weights) @ learned.centroids.T
                    by_language = np.stack([cosines[:, group == g].max(axis=1) for g in range(len(languages))], axis=1)
                    nearest = by_language.max(axis=1)
                    share = 1 / np.exp(SHARPNESS * (by_language - nearest[:, None])).sum(axis=1)
                    best = [languages[g] if k else UNKNOWN for g, k in zip(by_language.argmax(axis=1), known, strict=True)]
                    score = np.where(known, share, 0.0).astype(float)
                    rejected = ~known | (letters >= REJECT_LETTERS) & (nearest < learned.least)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, n) for c in batch.columns[: len(keep)]), pa.array(best, pa.string()), pa.array(score), pa.array(rejected)],
                    [*keep, "lang_pred", "score", "rejected"],
                )
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in sent.schema.fields[: len(keep)]), "lang_pred string, score double, rejected boolean"])
    return sent.mapInArrow(predict, schema)


def held_out(column: str = "doc_id", folds: int = 4, fold: int = 2) -> F.Column:
    """True for the rows that evaluation keeps away from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
