"""A quality classifier: histogram gradient-boosted trees over statistics of a document.

The trees are grown in numpy on a bounded sample of labelled documents: features are cut into at most 64
bins once, and each level of a tree needs one histogram per feature. Every tree is complete, so a model is
three flat arrays, and scoring walks all trees of a whole batch at once by index arithmetic.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import bounded_sample, learnable, pieces, read_table

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?.,;:"


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` hold the inner nodes of each tree level by level, ``leaf`` its leaves."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float


def statistics_of(text: str | None) -> list[float]:
    """Statistics of one whole text that don't depend on its language. A null or blank text has zeros."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return [0.0] * 20
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / len(raw)
    distinct = set(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    same_next = sum(a == b for a, b in zip(words, words[1:]))
    plain = sum(map(bytes.isalpha, words))
    return [
        len(words), len(raw) / len(words), len(distinct) / len(words), same_next / len(words), plain / len(words),
        share(UPPER), share(DIGITS), share(SYMBOLS), share(b"|"), share(b"!"), share(MARKS), share(b"\n"), share(b"."),
        len(lines), len(set(lines)) / len(lines), max(map(len, words)), len(words) / len(lines),
        len(zlib.compress(raw, 1)) / len(raw), sum(map(len, distinct)) / len(raw), share(b"-_/=+~^"),
    ]


def grow(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, bins: int = 64, ridge: float = 5.0) -> BoostedTrees:
    """Boost ``trees`` complete trees on the log loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    score = np.full(len(y), base)
    feature, cut, leaf = (np.zeros((trees, 2**depth - 1), np.int32), np.zeros((trees, 2**depth - 1)), np.zeros((trees, 2**depth)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 0.0)
            chosen, at = np.zeros(width, np.int64), np.full(width, bins)
            for f, column in enumerate(binned):
                cell = node * bins + column
                gs = np.bincount(cell, g, width * bins).reshape(width, bins).cumsum(1)
                hs = np.bincount(cell, h, width * bins).reshape(width, bins).cumsum(1)
                g_all, h_all = gs[:, -1:], hs[:, -1:]
                gain = gs**2 / (hs + ridge) + (g_all - gs) ** 2 / (h_all - hs + ridge) - g_all**2 / (h_all + ridge)
                top = gain.argmax(1)
                better = gain[np.arange(width), top] > best + 1e-9
                best[better], chosen[better], at[better] = gain[np.arange(width), top][better], f, top[better]
            feature[t, first : first + width] = chosen
            cut[t, first : first + width] = [edges[f][a] if a < len(edges[f]) else np.inf for f, a in zip(chosen, at)]
            node = 2 * node + (binned[chosen[node], np.arange(len(y))] > at[node])
        leaf[t] = rate * np.bincount(node, g, 2**depth) / (np.bincount(node, h, 2**depth) + ridge)
        score += leaf[t][node]
    return BoostedTrees(feature, cut, leaf, base)


def probabilities(model: BoostedTrees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 per row: all trees are walked together, one level at a time."""
    trees, inner = model.feature.shape
    feature, cut, leaf = model.feature.ravel(), model.cut.ravel(), model.leaf.ravel()
    root = np.arange(trees) * inner
    node = np.zeros((len(x), trees), np.int64)
    rows = np.arange(len(x))[:, None]
    while inner:
        here = root + node
        node = 2 * node + 1 + (x[rows, feature[here]] > cut[here])
        inner //= 2
    place = node - model.feature.shape[1] + np.arange(trees) * model.leaf.shape[1]
    return 1 / (1 + np.exp(-(model.base + leaf[place].sum(1))))


def fit_quality_model(labelled: DataFrame, rows: int = 12_000, trees: int = 120, depth: int = 4, rate: float = 0.1) -> BoostedTrees | None:
    """Learn from at most ``rows`` labelled documents (``doc_id``, ``text``, ``quality`` 0 or 1), a sample
    spread over the table. Executors compute the statistics; one task grows the trees. Null labels are left
    out; without any label there is no model."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x = [statistics_of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("quality")], ["x", "quality"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            x = np.concatenate([np.array(b.column("x").to_pylist()) for b in parts])
            y = np.concatenate([b.column("quality").to_numpy() for b in parts]).astype(float)
            m = grow(x, y, trees, depth, rate)
            yield pa.RecordBatch.from_pylist([{"feature": m.feature.tobytes(), "cut": m.cut.tobytes(), "leaf": m.leaf.tobytes(), "base": m.base}])

    known = labelled.where("quality is not null").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    sample = bounded_sample(known, "doc_id", rows).select("text", "quality")
    measured = sample.mapInArrow(measure, "x array<double>, quality int").repartition(1).sortWithinPartitions("x", "quality")
    got = measured.mapInArrow(fit, "feature binary, cut binary, leaf binary, base double").collect()
    if not got:
        return None
    inner = 2**depth - 1
    return BoostedTrees(
        np.frombuffer(got[0]["feature"], np.int32).reshape(-1, inner),
        np.frombuffer(got[0]["cut"]).reshape(-1, inner),
        np.frombuffer(got[0]["leaf"]).reshape(-1, inner + 1),
        got[0]["base"],
    )


def score_quality(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability (0 to 1) that the whole text is of good quality, per row.
    Null and empty texts are scored like texts without words; without a model every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            if shared.value is None:
                p = np.full(batch.num_rows, 0.5)
            else:
                p = probabilities(shared.value, np.array([statistics_of(text) for text in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and the class it gives at 0.7; a quarter of the documents is held
    out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(learnable(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality_model(docs.select("doc_id", "text").join(labels, "doc_id")))
    return scored.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
