"""Grade how toxic a text is with a cumulative-link ordinal regression.

One weight per word is shared by all severity grades; only the thresholds between grades
differ: P(grade >= k) = sigmoid(weights . words - threshold_k).  A text is the set of its
words, so long clean documents do not add up to a toxic one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcast.llm.words import NOT_ALPHANUMERIC, lower, map_texts, slices, split, text_bytes

# Bound of the fit: labelled documents read.  Their words bound the number of features.
SAMPLE_DOCUMENTS = 20_000
# A word is a feature if toxic texts use it more often than chance by this many deviations.
LEAST_DEVIATIONS = 6.0
RIDGE = 0.001
REJECT_CHANCE = 0.3


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text without punctuation, and their text."""
    data, offsets = text_bytes(column)
    terms = split(lower(data), offsets, NOT_ALPHANUMERIC)
    return terms.hashes().astype(np.int64), terms.owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    features: np.ndarray  # sorted word hashes
    weights: np.ndarray
    thresholds: np.ndarray  # one between each pair of neighbouring grades, rising

    def at_least(self, column: pa.Array) -> np.ndarray:
        """Per text, the chance of each grade from 1 up being reached."""
        score = np.zeros(len(column))
        if len(self.features):
            terms, owner = term_hashes(column)
            at = np.minimum(np.searchsorted(self.features, terms), len(self.features) - 1)
            hit = self.features[at] == terms
            pairs = np.unique(owner[hit] * len(self.features) + at[hit])
            np.add.at(score, pairs // len(self.features), self.weights[pairs % len(self.features)])
        return _sigmoid(score[:, None] - self.thresholds)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative logit model of binary features.

    Feature columns[i] is set in document rows[i].  Minimises the mean negative log
    likelihood plus a ridge on the weights, by gradient steps with momentum scaled per
    parameter.
    """
    n, k = len(grades), int(grades.max(initial=0))
    reached = np.array([(grades >= g).mean() for g in range(1, k + 1)])
    chance = np.clip(reached, 1 / (n + 2), 1 - 1 / (n + 2))
    thresholds = np.maximum.accumulate(np.log((1 - chance) / chance) + 1e-3 * np.arange(k))
    # Free parameters: the first threshold and the logarithms of the gaps to the next ones.
    theta = np.concatenate([np.zeros(n_features), thresholds[:1], np.log(np.maximum(np.diff(thresholds), 1e-3))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, gaps = theta[:n_features], np.exp(theta[n_features + 1:])
        thresholds = theta[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(rows, weights[columns], n)
        edges = np.column_stack([np.ones(n), _sigmoid(score[:, None] - thresholds), np.zeros(n)])
        slope = edges * (1 - edges)
        here = np.arange(n)
        chance = np.maximum(edges[here, grades] - edges[here, grades + 1], 1e-12)
        by_score = -(slope[here, grades] - slope[here, grades + 1]) / chance / n
        by_threshold = np.zeros(k + 2)
        np.add.at(by_threshold, grades, slope[here, grades] / chance / n)
        np.add.at(by_threshold, grades + 1, -slope[here, grades + 1] / chance / n)
        by_threshold = by_threshold[1:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(columns, by_score[rows], n_features) + RIDGE / n_features * weights, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta = theta - 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return theta[:n_features], theta[n_features] + np.concatenate([[0.0], np.cumsum(np.exp(theta[n_features + 1:]))])


def graded_by_features(grades: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Grades for labels that only tell toxic from clean texts.

    A toxic text has grade 1 with up to one of the words that mark toxic texts, grade 2 with
    up to three and grade 3 with more.
    """
    marks = np.bincount(rows, minlength=len(grades))
    return np.where(grades > 0, 1 + (marks > 1) + (marks > 3), 0)


def fit_severity(documents: DataFrame, grades: DataFrame, graded: bool = True) -> SeverityModel:
    """Fit on a bounded sample of the graded documents.

    grades: doc_id and grade, an integer from 0 (clean) up; with graded=False it is 0 or 1
    only, and graded_by_features tells how bad a toxic text is.  Null grades are ignored.
    Texts with one doc_id share its grade; repeated rows count once.  Without documents both
    at and above grade 0 there is nothing to tell apart, and the model rejects nothing.
    """
    labelled = grades.filter(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("grade").cast("long").alias("grade"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, labelled.count()))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("severity")), F.lit(1 << 20)) / float(1 << 20)
    sample = documents.select("doc_id", "text").join(F.broadcast(labelled.filter(chance < share)), "doc_id")
    sample = sample.select(F.xxhash64("doc_id", "text").alias("row"), "grade", "text").dropDuplicates(["row"])

    def distinct_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms, owner = term_hashes(batch.column("text"))
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        first = np.ones(len(terms), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
        bounds = np.searchsorted(owner[first], np.arange(batch.num_rows + 1))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms[first]))
        return pa.RecordBatch.from_arrays([batch.column("row"), batch.column("grade"), lists], ["row", "grade", "terms"])

    # The sample has a bounded size, so its terms are kept for the two passes below.
    texts = map_texts(sample, distinct_terms, "row long, grade long, terms array<long>").persist()
    try:
        totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("grade") > 0).cast("long")), F.lit(0)).alias("toxic"), F.max("grade").alias("top")).first()
        n, toxic = totals["n"], totals["toxic"]
        if not toxic or toxic == n:
            return SeverityModel(np.empty(0, np.int64), np.empty(0), np.full(max(1, totals["top"] or 0), 35.0))
        rate = toxic / n
        used = F.explode("terms").alias("term")
        words = texts.select((F.col("grade") > 0).cast("long").alias("toxic"), used).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
        deviations = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
        marking = words.filter(deviations >= LEAST_DEVIATIONS).select("term")
        features = np.sort(marking.toArrow().column("term").to_numpy())
        if not len(features):
            return SeverityModel(features, np.empty(0), np.full(totals["top"], 35.0))
        grade = texts.select("row", "grade").toArrow().sort_by("row")
        pairs = texts.select("row", used).join(F.broadcast(marking), "term").toArrow()
    finally:
        texts.unpersist()
    rows, columns = np.searchsorted(grade.column("row").to_numpy(), pairs.column("row").to_numpy()), np.searchsorted(features, pairs.column("term").to_numpy())
    target = grade.column("grade").to_numpy()
    weights, thresholds = fit_ordinal(rows, columns, target if graded else graded_by_features(target, rows), len(features))
    return SeverityModel(features, weights, thresholds)


def grade_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, expected severity, chance of any toxicity and the verdict of every document.

    A null or empty text has the severity of a text without any feature.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        reached = shared.value.at_least(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(reached.sum(axis=1)), pa.array(reached[:, 0]), pa.array(reached[:, 0] >= REJECT_CHANCE)],
            ["doc_id", "expected_severity", "toxic_chance", "toxic"])

    return map_texts(documents.select("doc_id", "text"), grade, "doc_id long, expected_severity double, toxic_chance double, toxic boolean")


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows, with all their columns, that the model does not reject."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                yield piece.filter(pa.array(shared.value.at_least(piece.column("text"))[:, 0] < REJECT_CHANCE))

    return documents.mapInArrow(keep, documents.schema)
