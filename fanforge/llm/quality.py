"""A quality model on graded ratings: ordinal regression with cumulative links.

One set of weights gives every text a value, and ordered thresholds cut the
values into grades: the chance that a text reaches grade k is the logistic
function of its value less threshold k. So a text gets an expected grade, and the
chance of the top grade to select by.

Features are hashed: the distinct words of a text, and how often each character
occurs in it, which tells lists, shouting and symbol noise from prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanforge.llm.hashing import WordHashes
from fanforge.llm.texts import alphanumeric_words, table, utf8

WORD_BITS = 20
# A third block of weights is for how much of a text repeats its own words.
FEATURES = (1 << WORD_BITS) + 256 + 1
# The model learns from at most this many rated documents.
SAMPLE_DOCS = 10_000
STEPS = 200
RATE = 0.1
SHRINK = 3e-5


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, value: np.ndarray) -> np.ndarray:
        """The chance of reaching each grade above the lowest, by text and grade."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - value[:, None], -50, 50)))


def features(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; a text without words has only characters."""
    words = hashes(alphanumeric_words(text)) >> np.uint64(64 - WORD_BITS)
    words.sort()
    distinct = words[np.append(True, words[1:] != words[:-1])[:words.size]].astype(np.int64)
    letters = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    used = np.flatnonzero(letters)
    again = 1 - distinct.size / words.size if words.size else 0
    return (np.concatenate((distinct, used + (1 << WORD_BITS), [FEATURES - 1])),
            np.concatenate((np.ones(distinct.size), 10 * np.sqrt(letters[used] / max(1, len(text))), [10 * again])))


def fit(texts: list[bytes], grades: np.ndarray, steps: int = STEPS, rate: float = RATE,
        shrink: float = SHRINK) -> GradeModel:
    """Maximum likelihood by Adam steps over all given texts.

    Without ratings, or with one grade only, every text gets an even chance.
    """
    levels = int(grades.max(initial=0))
    found = [features(t, hashes) for hashes in [WordHashes()] for t in texts]
    weights, thresholds = np.zeros(FEATURES), np.arange(levels) - (levels - 1) / 2.0
    if len(set(grades.tolist())) < 2:
        return GradeModel(weights, np.zeros(max(1, levels)))
    index, value = (np.concatenate(x) for x in zip(*found))
    row = np.repeat(np.arange(len(found)), [i.size for i, _ in found])
    above = grades[:, None] > np.arange(levels)[None, :]
    first, second = np.zeros(FEATURES + levels), np.zeros(FEATURES + levels)
    for step in range(1, steps + 1):
        reach = GradeModel(weights, thresholds).reach(np.bincount(row, weights[index] * value, len(found)))
        # P(grade) = reach(grade) - reach(grade + 1); the edges are 1 and 0.
        edges = np.column_stack((np.ones(len(found)), reach, np.zeros(len(found))))
        slope = edges * (1 - edges)
        own = np.arange(len(found))
        chance = np.maximum(edges[own, grades] - edges[own, grades + 1], 1e-9)
        by_value = (slope[own, grades] - slope[own, grades + 1]) / chance
        by_threshold = np.zeros((len(found), levels + 2))
        by_threshold[own, grades] -= slope[own, grades] / chance
        by_threshold[own, grades + 1] += slope[own, grades + 1] / chance
        gradient = np.concatenate((np.bincount(index, by_value[row] * value, FEATURES) / len(found) - shrink * weights,
                                   by_threshold[:, 1:-1].mean(axis=0)))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        move = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, thresholds = weights + move[:FEATURES], np.sort(thresholds + move[FEATURES:])
    return GradeModel(weights, thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text",
                 grade: str = "grade", sample: int = SAMPLE_DOCS) -> GradeModel:
    """Fit on rated documents with a text, at most ``sample``, chosen by a hash of their key.

    Grades are whole numbers from 0; rows without a grade are left out.
    """
    rated = (ratings.where(F.col(grade).isNotNull()).select(F.col(key).alias("_rated"), F.col(grade).alias("_grade"))
             .orderBy(F.xxhash64("_rated"), "_rated", "_grade").limit(sample))
    rows = (docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(rated), F.col("_key") == F.col("_rated")))
    found = rows.select(F.col("_text").cast("binary").alias("text"), "_grade", "_key").toArrow().sort_by("_key")
    return fit(found["text"].to_pylist(), found["_grade"].to_numpy().astype(np.int64))


def grades(text: Column, model: GradeModel) -> Column:
    """expected_grade and top_chance of a text; both null for a null text."""

    @F.arrow_udf("expected_grade double, top_chance double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            values = [model.weights[i] @ v for i, v in (features(t, hashes) for t in utf8(batch))]
            reach = model.reach(np.array(values, np.float64))
            nulls = batch.is_null().to_numpy(zero_copy_only=False)
            yield pa.StructArray.from_arrays([pa.array(reach.sum(axis=1), pa.float64(), mask=nulls),
                                              pa.array(reach[:, -1], pa.float64(), mask=nulls)],
                                             ["expected_grade", "top_chance"])

    return score(text)


def rated_grades(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for harmless ones of low quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, and whether the top grade is more likely than not."""
    docs = table(spark, data_dir, "documents")
    model = learn_grades(docs, rated_grades(table(spark, data_dir, "labels")))
    return (docs.select("doc_id", grades(F.col("text"), model).alias("found")).select("doc_id", "found.*")
            .withColumn("keep", F.coalesce(F.col("top_chance") >= 0.5, F.lit(False))))
