"""Ordinal quality grades by cumulative-link regression on hashed text features.

A text has one score, the sum of its features' weights.  Ordered thresholds cut
the score into grades: P(grade > j) = sigmoid(score - threshold j).  All grades
share the weights, so a rare grade profits from the others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.llm.batches import map_rows
from lakeshape.sources.tables import read_table

#: Grades of the labelled documents, worst first.
TOXIC, POOR, GOOD = range(3)
BUCKETS = 1 << 18
#: Most labelled documents that a model is fitted on.
MAX_LABELLED = 10_000
#: A feature needs this many labelled documents to get a weight.
MIN_DOCUMENTS = 5
CACHED = 400_000
#: Letters of the word beginnings that count where different words share them.
BEGINNINGS = range(4, 8)
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
RUNS = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1\1"))


def _bucket(feature: str) -> int:
    return xxhash.xxh32_intdigest(feature) % BUCKETS


class FeatureReader:
    """Turns texts into sets of feature buckets; remembers the words it has seen."""

    def __init__(self):
        self.words: dict[str, tuple[int, str, tuple[int, ...]]] = {}
        self.beginnings: dict[str, tuple[int, ...]] = {}

    def _beginnings(self, start: str) -> tuple[int, ...]:
        known = self.beginnings[start] = tuple(_bucket(f"{start[:n]} begins") for n in BEGINNINGS if n <= len(start))
        return known

    def _word(self, word: str) -> tuple[int, str, tuple[int, ...]]:
        if word.isalpha():  # most words; the patterns would find the same
            shape, bare = "A" if word.isupper() and len(word) > 1 else "a", word.lower()
        else:
            shape, bare = word, EDGES.sub("", word).lower()
            for pattern, to in RUNS:
                shape = pattern.sub(to, shape)
        if len(self.words) >= CACHED:
            self.words.clear()
            self.beginnings.clear()
        start = bare[: BEGINNINGS[-1]]
        beginnings = self.beginnings.get(start)
        known = self.words[word] = _bucket(bare), shape[:8], self._beginnings(start) if beginnings is None else beginnings
        return known

    def read(self, text: str | None) -> set[int]:
        """Distinct words, beginnings shared by several, and how large a share each word shape and repeated words have.

        Shared beginnings show a theme by compounds and inflections that no labelled text has.
        """
        words = (text or "").split()
        shapes: Counter[str] = Counter()
        features = set()
        beginnings: list[int] = []
        counts = Counter(words)
        known = self.words
        for word, n in counts.items():
            bucket, shape, begins = known.get(word) or self._word(word)
            if bucket not in features:
                features.add(bucket)
                beginnings += begins
            shapes[shape] += n
        features.update(b for b, n in Counter(beginnings).items() if n > 1)
        total = len(words)
        for shape, n in shapes.items():
            for part in (2, 5, 10, 20):
                if n * part >= total:
                    features.add(_bucket(f"shape {shape} {part}"))
        if total:
            features.add(_bucket(f"distinct {10 * len(counts) // total} {min(total.bit_length(), 8)}"))
        else:
            features.add(_bucket("no words"))
        return features


@dataclass(frozen=True)
class GradeModel:
    """Weights by feature bucket, and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: set[int]) -> np.ndarray:
        """P(grade > j) for each threshold j."""
        score = self.weights[np.fromiter(features, np.int64, len(features))].sum(dtype=float)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def fit_grades(buckets: np.ndarray, lengths: np.ndarray, grades: np.ndarray, steps: int = 200, shrink: float = 3e-4) -> GradeModel:
    """Maximum likelihood by full-batch Adam steps.

    ``buckets`` holds the features of all documents one after the other,
    ``lengths`` their number by document.
    """
    levels, n = int(grades.max(initial=0)) + 1, len(grades)
    kept = np.bincount(buckets, minlength=BUCKETS) >= MIN_DOCUMENTS
    column = np.cumsum(kept) - 1
    row = np.repeat(np.arange(n), lengths)[kept[buckets]]
    feature = column[buckets[kept[buckets]]]
    size = int(kept.sum())
    # the first threshold, then the logarithms of the gaps, so thresholds stay in order
    theta = np.concatenate([np.zeros(size), [-1.0], np.zeros(max(levels - 2, 0))])[: size + max(levels - 1, 0)]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    above = grades[:, None] > np.arange(levels - 1)
    for step in range(1, steps + 1) if levels > 1 else ():
        score = np.bincount(row, theta[feature], n)
        gaps = np.exp(theta[size + 1 :])
        cuts = np.concatenate([[-np.inf], theta[size] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        tail = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -500, 500)))
        slope = tail * (1 - tail)
        at = np.arange(n)
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-12)
        by_score = -(slope[at, grades] - slope[at, grades + 1]) / chance / n
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades, slope[at, grades] / chance / n)
        np.add.at(by_cut, grades + 1, -slope[at, grades + 1] / chance / n)
        by_cut = by_cut[1:levels]
        by_gap = np.array([by_cut[j + 1 :].sum() for j in range(levels - 2)]) * gaps
        gradient = np.concatenate([np.bincount(feature, by_score[row], size) + shrink * theta[:size], [by_cut.sum()], by_gap])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = theta[:size]
    cuts = theta[size] + np.concatenate([[0.0], np.cumsum(np.exp(theta[size + 1 :]))]) if levels > 1 else np.zeros(0)
    return GradeModel(weights, cuts)


def train_grades(docs: DataFrame, graded: DataFrame, max_labelled: int = MAX_LABELLED) -> GradeModel:
    """Fit on at most ``max_labelled`` documents of ``graded`` (``doc_id, grade``).

    The documents are those with the smallest hashes of their ids.  Rows with a
    null id or grade are left out.  Without any labelled document all
    texts get the top grade.
    """
    picked = graded.dropna(subset=["doc_id", "grade"]).dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).select("doc_id", "grade")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def work(batch: Iterator[tuple]) -> Iterator[tuple]:
        reader = FeatureReader()
        return ((grade, sorted(reader.read(text))) for _, text, grade in batch)

    table = map_rows(rows, work, "grade int, features array<int>").toArrow()
    if not table.num_rows:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(GOOD, -np.inf))
    features = table["features"].combine_chunks()
    lengths = np.diff(features.offsets.to_numpy())
    return fit_grades(features.flatten().to_numpy(), lengths, table["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``doc_id, expected_grade, top_probability`` of every document.

    ``top_probability`` is the chance of the best grade.  Null and empty
    texts are graded as texts without words.
    """
    top = len(model.thresholds)

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        reader = FeatureReader()
        for key, text in rows:
            tails = model.tails(reader.read(text))
            yield key, float(tails.sum()), float(tails[-1]) if top else 1.0

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), work, f"doc_id {key}, expected_grade double, top_probability double")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from the labels ``quality`` and ``toxic``: toxic texts are the worst, whatever their quality."""
    return labels.select("doc_id", F.expr(f"int(if(toxic = 1, {TOXIC}, if(quality = 1, {GOOD}, {POOR})))").alias("grade"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose chance of the top grade is at least ``least``."""
    model = train_grades(docs, label_grades(labels))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    at = docs.columns.index("text")

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        reader = FeatureReader()
        return (row for row in rows if not len(model.thresholds) or model.tails(reader.read(row[at]))[-1] >= least)

    return map_rows(docs, work, types)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade, chance of the top grade and the decision for all documents."""
    docs = read_table(spark, root, "documents")
    graded = grade_documents(docs, train_grades(docs, label_grades(read_table(spark, root, "labels"))))
    return graded.withColumn("selected", F.col("top_probability") >= 0.5)
