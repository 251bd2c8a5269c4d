"""Grade documents with an ordinal cumulative-link model on hashed text features.

One weight vector is shared by all grades; ordered thresholds cut its score into grades, so
P(grade <= k) = sigmoid(threshold_k - score). The expected grade ranks documents and the tail
probability P(grade >= wanted) selects them.
"""



import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capsight.llm.tables import corpus_table

BUCKETS = 1 << 18
SAMPLE = 8_000  # labelled documents that a fit reads at most
MIN_DOCS = 5  # a feature seen in fewer of them has no weight
GOOD = 2
LEAST = 0.4  # probability of the highest grade that a kept document has
CACHED_WORDS = 300_000
LETTERS = re.compile(r"[^\W\d_]+")


def grade(quality: Column, toxic: Column) -> Column:
    """Rating from the labels: 0 toxic, 1 poor, 2 good; null where a needed label is missing."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when((quality == 1) & (toxic == 0), GOOD)


def word_features(word: str) -> tuple[int, ...]:
    """Buckets of a word: itself without marks, its beginning, and the shape of its letters and marks."""
    plain = "".join(LETTERS.findall(word)).lower()
    shape = LETTERS.sub(lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a", word)[:12]
    return tuple(zlib.crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in (f"w{plain}", f"b{plain[:5]}", f"s{shape}"))


def distinct_words(text: str | None) -> set[str]:
    """A text's words, each once, with one mark more if a word follows itself twice."""
    words = (text or "").split()
    found = set(words)
    if len(found) < 0.9 * len(words) and any(a == b == c for a, b, c in zip(words, words[1:], words[2:])):
        found.add("=")
    return found


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def below(self, score: np.ndarray) -> np.ndarray:
        """P(grade <= k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 300, rate: float = 0.2, ridge: float = 1e-3) -> OrdinalModel:
    """Fit weights and thresholds by adaptive gradient steps on the likelihood of the grades."""
    top = max(int(grades.max(initial=0)), 1)
    seen = np.bincount(np.concatenate(rows) if rows else np.empty(0, np.int64), minlength=BUCKETS)
    rows = [r[seen[r] >= MIN_DOCS] for r in rows]
    column = np.concatenate(rows) if rows else np.empty(0, np.int64)
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    share = np.array([np.mean(grades <= k) if len(grades) else 0.5 for k in range(top)])
    share = np.clip(share, 1e-3, 1 - 1e-3)
    model = OrdinalModel(np.zeros(BUCKETS), np.log(share / (1 - share)))
    past, past_t = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    for _ in range(rounds if len(rows) else 0):
        below = np.hstack([np.zeros((len(rows), 1)), model.below(np.bincount(of, model.weights[column], len(rows))), np.ones((len(rows), 1))])
        at = np.arange(len(rows))
        high, low = below[at, grades + 1], below[at, grades]
        slope = 1 - high - low  # of the log likelihood against the thresholds' common shift
        step = np.bincount(column, -slope[of], BUCKETS) / len(rows) - ridge * model.weights
        past += step**2
        model.weights += rate * step / np.sqrt(past)
        width = np.maximum(high - low, 1e-12)
        step = np.array([np.sum(np.where(grades == k, high * (1 - high) / width, 0) - np.where(grades == k + 1, low * (1 - low) / width, 0)) for k in range(top)]) / len(rows)
        past_t += step**2
        model.thresholds = np.sort(model.thresholds + rate * step / np.sqrt(past_t))
    return model


class TextFeatures(dict):
    """Buckets of texts; remembers those of the words met, and forgets them all when they are too many."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = word_features(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        found = set().union(*map(self.__getitem__, distinct_words(text)))
        return np.fromiter(found, np.int64, len(found))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features = TextFeatures()
    for batch in batches:
        rows = [np.sort(features.of(t.as_py())) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(rows, pa.list_(pa.int32()))], names=["grade", "features"])


def fit_grades(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents, chosen by the hash of their id; their whole texts count."""
    rated = labels.select("doc_id", grade(F.col("quality"), F.col("toxic")).alias("grade")).where("grade is not null")
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(_features, "grade int, features array<int>").toArrow()
    return fit_ordinal([np.array(r.as_py(), np.int64) for r in rows.column("features")], rows.column("grade").to_numpy().astype(np.int64))


def graded(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``good_probability`` (of the highest grade) for every row; null is the empty text."""
    weights, thresholds = model.weights.astype(np.float32), model.thresholds

    @F.pandas_udf("expected_grade double, good_probability double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        features = TextFeatures()
        for texts in batches:
            total = np.array([weights[features.of(t)].sum(dtype=np.float64) for t in texts])
            below = OrdinalModel(weights, thresholds).below(total)
            yield pd.DataFrame({"expected_grade": (1 - below).sum(1), "good_probability": 1 - below[:, -1]})

    return docs.withColumn("rated", rate("text"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST) -> DataFrame:
    """``doc_id, expected_grade, good_probability, kept`` for every row of ``docs`` (doc_id, text).

    A document is kept when its probability of the highest grade is ``least`` or more. Without labelled
    documents every probability is the same even chance, and all are kept.
    """
    rated = graded(docs.select("doc_id", "text"), fit_grades(docs, labels)).select("doc_id", "rated.*")
    return rated.withColumn("kept", F.col("good_probability") >= least)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    return good_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
