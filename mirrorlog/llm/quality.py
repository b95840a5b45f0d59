"""Text quality as a sparse ensemble of readable rules.

Each text is reduced to a few statistics. Shallow trees are grown on labelled
texts, every path in them becomes a rule (a conjunction of comparisons), and
an L1-penalised logistic regression keeps few of those rules. The result is a
plain Spark expression over the statistics.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlog.llm.texts import pieces, shingle_hashes, word_hashes
from mirrorlog.operators.sinks import run_folder, write_table

#: Labelled texts that the rules are learned from.
SAMPLE_TEXTS = 20_000
TREES = 16
DEPTH = 3
PENALTY = 0.002
#: Scores from here on count as good.
GOOD_FROM = 0.3

#: Shares are of the text's bytes, word lengths in bytes.
STATISTICS = ("characters", "word_length", "letters", "capitals", "digits", "signs", "marks", "lines", "distinct_words", "distinct_pairs")

_BYTE = np.arange(256)
_CLASSES = np.stack(
    [
        np.array([b >= 128 or chr(b).isalpha() for b in _BYTE]),
        np.array([b < 128 and chr(b).isupper() for b in _BYTE]),
        np.array([b < 128 and chr(b).isdigit() for b in _BYTE]),
        np.isin(_BYTE, list(b"#$%&*+/<=>@\\^_`{|}~[]")),
        np.isin(_BYTE, list(b"!?\"'():;-")),
        _BYTE == 10,
        _BYTE & 0xC0 != 0x80,
    ],
    axis=1,
).astype(np.float64)


def _distinct_share(hashes: np.ndarray, bounds: np.ndarray) -> list[float]:
    return [len(np.unique(hashes[a:b])) / (b - a) if b > a else 1.0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text; null and empty texts have zeros and no repetition."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column(1)):
                n, size = len(offsets) - 1, np.diff(offsets)
                owner = np.repeat(np.arange(n) * 256, size)
                by_class = np.bincount(owner + data, minlength=n * 256).reshape(n, 256) @ _CLASSES
                words, bounds = word_hashes(data, offsets)
                pairs, pair_bounds, _ = shingle_hashes(words, bounds, size=2)
                spaces = size - np.bincount(owner // 256, weights=data > 32, minlength=n)
                share = by_class[:, :6] / np.maximum(size, 1)[:, None]
                columns = [by_class[:, 6], (size - spaces) / np.maximum(np.diff(bounds), 1), *share.T, _distinct_share(words, bounds), _distinct_share(pairs, pair_bounds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), *(pa.array(np.asarray(c, float)) for c in columns)], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, at most, bound) that must all hold; ``weight`` is added to the log odds."""

    conditions: frozenset[tuple[str, bool, float]]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(Column.__and__, [F.col(s) <= b if at_most else F.col(s) > b for s, at_most, b in sorted(self.conditions)])


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Chance of a good text as an expression over the statistics."""
        odds = reduce(Column.__add__, [F.when(r.holds(), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _paths(node, above: frozenset) -> Iterator[frozenset]:
    """The conditions on the way to each node of a fitted tree."""
    if above:
        yield above
    if node.subtreeDepth() > 0:
        name, bound = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
        yield from _paths(node.leftChild(), above | {(name, True, bound)})
        yield from _paths(node.rightChild(), above | {(name, False, bound)})


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn rules from ``labels`` (``doc_id, quality`` 0 or 1) and the texts' statistics.

    Uses at most ``sample_texts`` labelled rows, chosen by a hash of the id.
    Null labels are ignored. With labels of one kind, or none, the model has no
    rules and scores every text alike: 1 or 0, or 0.5 without labels.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    features = array_to_vector(F.array(*STATISTICS)).alias("features")
    sample = statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "label").limit(sample_texts).select("label", features, *STATISTICS).persist()
    try:
        count, share = sample.agg(F.count("*"), F.avg("label")).first()
        if not count or share in (0.0, 1.0):
            return QualityModel(math.copysign(50.0, share - 0.5) if count else 0.0, ())
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.6", seed=3).fit(sample)
        found = {path for tree in forest.trees for path in _paths(tree._call_java("rootNode"), frozenset())}
        rules = [Rule(path) for path in sorted(found, key=sorted)]
        if not rules:
            return QualityModel(math.log(share / (1 - share)), ())
        held = array_to_vector(F.array(*[F.when(r.holds(), 1.0).otherwise(0.0) for r in rules])).alias("features")
        fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(sample.select("label", held))
        weighted = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w)
        return QualityModel(float(fitted.intercept), weighted)
    finally:
        sample.unpersist()


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every row of statistics."""
    return statistics.select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def held_out(column: str = "doc_id", folds: int = 5) -> Column:
    """True for the rows whose labels evaluation keeps away from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    statistics = write_table(text_statistics(docs), run_folder(spark, "text_statistics"))
    scores = score_quality(statistics, fit_quality(statistics, labels.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
