"""A quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins, and the model holds one table of scores per
feature and one per chosen pair of features. The tables are learned by boosting in
cycles: every round visits each feature in turn, fits a shallow tree to what
the model still gets wrong, and adds its leaves to the feature's table. A score is
the sum of the looked-up entries, so each table shows what its feature contributes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.common import table

ACCEPTED_SCORE = 0.7
# The model is fitted on at most this many labelled documents, picked by a hash of their id.
MAX_TRAINING_ROWS = 20_000
HELD_OUT_FOLD = 2

FEATURES = (
    "log_bytes",
    "upper_of_letters",
    "symbols",
    "punctuation",
    "digits",
    "non_ascii",
    "mean_word_length",
    "longest_word",
    "words_like_previous",
    "distinct_words",
    "words_without_lower_case",
    "words_without_letters",
    "repeated_lines",
    "words_per_line",
)
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_UPPER = np.array([65 <= i <= 90 for i in range(256)])
_DIGIT = np.array([48 <= i <= 57 for i in range(256)])
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:'\"()-?"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = ~(_LETTER | _DIGIT | _PUNCTUATION | _SPACE) & (np.arange(256) < 128)


def text_features(texts: Sequence[str | None]) -> np.ndarray:
    """One row of :data:`FEATURES` per text, from the whole text; all zero for an empty or null one."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, text in zip(out, texts, strict=True):
        words = (text or "").split()
        if not words:
            continue
        data = text.encode("utf-8", "surrogatepass")
        bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        letters, n, n_words = max(bytes_[_LETTER].sum(), 1), len(data), len(words)
        lengths = list(map(len, words))
        lines = [x for x in text.split("\n") if x.strip()]
        row[:] = (
            np.log1p(n),
            bytes_[_UPPER].sum() / letters,
            bytes_[_SYMBOL].sum() / n,
            bytes_[_PUNCTUATION].sum() / n,
            bytes_[_DIGIT].sum() / n,
            bytes_[128:].sum() / n,
            sum(lengths) / n_words,
            np.log(max(lengths)),
            sum(map(eq, words, words[1:])) / n_words,
            len(set(words)) / np.sqrt(n_words),
            sum(map(str.isupper, words)) / n_words,
            sum(w.lower() == w.upper() for w in words) / n_words,
            1 - len(set(lines)) / max(len(lines), 1),
            np.log(n_words / max(len(lines), 1)),
        )
    return out


@dataclass
class AdditiveModel:
    """Bin edges and score tables; :meth:`score` adds up table entries."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        total = np.full(len(features), self.intercept)
        if self.edges:
            bins = self.bins(features)
            for own, entries in zip(bins, self.tables, strict=True):
                total += entries[own]
            for a, b, entries in self.pairs:
                total += entries[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: float, hessian: float) -> float:
    return gradient / (hessian + 1.0)


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over ordered bins, as one value per bin."""
    out = np.full(len(gradient), _leaf(gradient.sum(), hessian.sum()))
    if depth and len(gradient) > 1:
        left_g, left_h = gradient.cumsum()[:-1], hessian.cumsum()[:-1]
        right_g, right_h = gradient.sum() - left_g, hessian.sum() - left_h
        gain = np.where((left_h > 0.5) & (right_h > 0.5), left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1), 0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > gradient.sum() ** 2 / (hessian.sum() + 1) + 1e-6:
            out[:cut] = _tree(gradient[:cut], hessian[:cut], depth - 1)
            out[cut:] = _tree(gradient[cut:], hessian[cut:], depth - 1)
    return out


def _pair_tree(gradient: np.ndarray, hessian: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of two features into four quadrants: its gain and one value per pair of bins."""
    parts = []
    for x in (gradient, hessian):
        low = x.cumsum(0).cumsum(1)
        a, b = low[:-1, -1:], low[-1:, :-1]
        both = low[:-1, :-1]
        parts.append(np.stack([both, a - both, b - both, x.sum() - a - b + both]))
    gains = (parts[0] ** 2 / (parts[1] + 1)).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    low_low, low_high, high_low, high_high = (_leaf(g, h) for g, h in zip(parts[0][:, i, j], parts[1][:, i, j], strict=True))
    out = np.empty_like(gradient)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = low_low, low_high, high_low, high_high
    return float(gains[i, j] - gradient.sum() ** 2 / (hessian.sum() + 1)), out


def fit(features: np.ndarray, good: np.ndarray, rounds: int = 200, rate: float = 0.1, max_bins: int = 32, n_pairs: int = 6) -> AdditiveModel:
    """Fit the tables to labelled rows (``good`` is 0 or 1).

    The prior counts as nine good documents and one bad, so that a corpus
    without labels is accepted rather than rejected.
    """
    model = AdditiveModel(float(np.log((good.sum() + 9) / (len(good) - good.sum() + 1))))
    if len(np.unique(good)) < 2:
        return model
    cuts = np.linspace(0, 1, max_bins + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, total = model.bins(features), np.full(len(good), model.intercept)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for own, entries in zip(bins, model.tables, strict=True):
            step = rate * _tree(*(np.bincount(own, x, len(entries)) for x in unexplained()), depth=2)
            entries += step
            total += step[own]

    def pair_sums(a: int, b: int) -> list[np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        return [np.bincount(bins[a] * shape[1] + bins[b], x, shape[0] * shape[1]).reshape(shape) for x in unexplained()]

    several = [i for i, t in enumerate(model.tables) if len(t) > 1]
    ranked = sorted(combinations(several, 2), key=lambda p: -_pair_tree(*pair_sums(*p))[0])
    model.pairs = [(a, b, np.zeros((len(model.tables[a]), len(model.tables[b])))) for a, b in ranked[:n_pairs]]
    for _ in range(rounds // 4):
        for a, b, entries in model.pairs:
            step = rate * _pair_tree(*pair_sums(a, b))[1]
            entries += step
            total += step[bins[a], bins[b]]
    return model


def held_out() -> Column:
    """Whether a document belongs to the fold that no model learns from; so does one without an id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit a model to ``docs`` by ``labels`` (``doc_id``, ``quality`` 0 or 1) outside the held-out fold.

    At most ``max_rows`` labels are used, those with the smallest hash of their ``doc_id``; only
    they are broadcast, and only their documents' features reach the Spark driver.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("double").alias("good"))
    sample = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(max_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(rows), pa.list_(pa.float64()))], names=["good", "features"])

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", "good").mapInArrow(describe, "good double, features array<double>")
    found = rows.toArrow()
    features = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(features.T)
    return fit(features[order], found["good"].to_numpy()[order])


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for each row.

    Only the text counts. A null or empty text gets the score of a text whose features are all
    zero. Repeated rows get equal scores; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(scores)], names=["doc_id", "held_out", "score"])

    schema = docs.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score")).schema
    scored = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model trained on ``labels`` accepts, all columns kept, without a shuffle."""
    model = train(docs, labels)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position).to_pylist()
            yield batch.filter(pa.array(model.score(text_features(texts)) >= ACCEPTED_SCORE))

    position = docs.columns.index("text")
    return docs.mapInArrow(accepted, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of the ``documents``, learned from ``labels``."""
    docs = table(spark, source_dir, "documents")
    return score_documents(docs, train(docs, table(spark, source_dir, "labels")))
