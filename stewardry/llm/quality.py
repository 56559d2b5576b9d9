"""A quality classifier for documents: logistic regression over hashed word n-grams.

The model learns by follow-the-regularised-leader updates, one document at a time, from a bounded
sample of labelled rows. A document's score is the sparse dot product of its n-gram counts with the
weights, so scoring needs one pass and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.llm import spans
from stewardry.llm.rows import column, pack, unpack

BITS = 18
_AGAIN = np.uint64(0x5851F42D4C957F2D)
_WORD_CLASS = np.where(spans.SPACE, 0, 2).astype(np.int8)
_WORD_CLASS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, feature, value) of the hashed words and word pairs of each document.

    Words and runs of punctuation count as words of their own, and a word that repeats the one
    before becomes a common mark. The values of a document have length 1.
    """
    kind = _WORD_CLASS[texts.data]
    new, cut = np.zeros(len(kind) + 1, bool), np.zeros(len(kind) + 1, bool)
    cut[texts.offsets] = True
    new[1:-1] = kind[1:] != kind[:-1]
    new |= cut
    edges = np.flatnonzero(new)
    solid = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][solid], edges[1:][solid]
    document = np.searchsorted(texts.offsets, starts, "right") - 1
    words = spans.hash_spans(texts.data, starts, ends)
    follows = np.zeros(len(words), bool)
    follows[1:] = document[1:] == document[:-1]
    again = follows.copy()
    again[1:] &= words[1:] == words[:-1]
    words[again] = _AGAIN
    pairs = spans.mix(words[1:] + words[:-1] * np.uint64(0x9E3779B97F4A7C15))[follows[1:]]
    shift = np.uint64(64 - BITS)
    both = np.concatenate([spans.mix(words) >> shift, pairs >> shift]).astype(np.int64)
    key, count = np.unique(np.concatenate([document, document[follows]]) << BITS | both, return_counts=True)
    document, value = key >> BITS, np.sqrt(count)
    length = np.sqrt(np.bincount(document, value**2, minlength=len(texts.offsets) - 1))
    return document, key & ((1 << BITS) - 1), value / length[document]


class Ftrl:
    """Logistic regression with per-coordinate rates and L1 sparsity; the last weight is the bias."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 0.1, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / rate, 0.0)

    def learn(self, at: np.ndarray, value: np.ndarray, label: int) -> None:
        at, value = np.append(at, 1 << BITS), np.append(value, 1.0)
        weight = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label) * value
        before = self.n[at]
        self.n[at] = before + gradient**2
        self.z[at] += gradient - (np.sqrt(self.n[at]) - np.sqrt(before)) / self.alpha * weight


def train_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "label", order_col: str = "order", epochs: int = 3) -> bytes | None:
    """Weights learnt from rows with a text and a label of 0 or 1, taken in ``order_col``.

    The rows go through one task, so the caller bounds their number. Without rows of both labels
    there is nothing to tell apart, and the result is None.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = [], []
            for texts in spans.text_slices(batch.column(0)):
                document, feature, value = features(texts)
                cuts = np.searchsorted(document, np.arange(1, len(texts.offsets) - 1))
                at += [x.astype(np.int32).tobytes() for x in np.split(feature, cuts)]
                values += [x.astype(np.float32).tobytes() for x in np.split(value, cuts)]
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.binary()), pa.array(values, pa.binary()), batch.column(1), batch.column(2)], names=["at", "value", "label", "order"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        if len({label for _, _, label, _ in rows}) < 2:
            return
        model = Ftrl()
        for _ in range(epochs):
            for at, value, label, _ in rows:
                model.learn(np.frombuffer(at, np.int32), np.frombuffer(value, np.float32), label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())], names=["weights"])

    chosen = labelled.select(column(text_col).alias("text"), column(label_col).cast("int").alias("label"), column(order_col).cast("long").alias("order"))
    found = chosen.mapInArrow(extract, "at binary, value binary, label int, order long")
    row = found.repartition(1).sortWithinPartitions("order", "label", "at").mapInArrow(fit, "weights binary").first()
    return bytes(row["weights"]) if row else None


def quality_score(spark, weights: bytes, text: Column) -> Column:
    """The chance, from 0 to 1, that a text would be labelled as good."""
    shared = spark.sparkContext.broadcast(np.frombuffer(weights, np.float32))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = shared.value.astype(np.float64)
        for texts in columns:
            sums = [np.zeros(0)]
            for part in spans.text_slices(texts):
                document, feature, value = features(part)
                sums.append(np.bincount(document, weight[feature] * value, minlength=len(part.offsets) - 1))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + weight[-1], -30, 30))), pa.float64())

    return score(text)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    learn_from: Column | None = None,
    threshold: float = 0.7,
    sample_rows: int = 8192,
) -> DataFrame:
    """Score every whole text for quality, as ``labels`` marks some of them.

    Adds ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up); input columns of those names
    are replaced. The model learns from at most ``sample_rows`` labelled rows, chosen by a hash of
    their id; ``learn_from`` is a condition on ``id_col`` that keeps other rows out of training. Only
    the text is an input of a score. Null labels don't count; a null text is scored as an empty one.
    If the labelled rows are not of both kinds, nothing can be learnt: ``score`` and ``predicted`` are null.
    """
    ids = column(id_col)
    known = labels.where(column(label_col).isNotNull() & ids.isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    order = F.xxhash64(ids)
    sample = known.groupBy(ids.alias("known_id"), order.alias("order")).agg(F.max(column(label_col)).alias("label")).orderBy("order", "known_id").limit(sample_rows)
    labelled = docs.select(ids.alias("id"), column(text_col).alias("text")).join(F.broadcast(sample), F.col("id") == F.col("known_id"))
    weights = train_quality(labelled)
    score = quality_score(docs.sparkSession, weights, F.col("text")) if weights else F.lit(None).cast("double")
    scored = pack(docs, text=text_col).withColumn("score", score)
    return unpack(scored, docs.columns, {text_col: F.col("text")}, score=F.col("score"), predicted=(F.col("score") >= threshold).cast("int"))
