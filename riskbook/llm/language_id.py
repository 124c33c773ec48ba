"""Language identification from averaged subword embeddings.

A document is the mean of the embeddings of its hashed letter groups (three and four bytes long,
within words), followed by one linear softmax layer. Both are trained by stochastic gradient descent
in numpy on a bounded sample of documents with a known language. Since everything before the softmax
is linear, scoring folds the two layers into one table of letter-group scores per language, so a whole
text costs a few additions per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import bounded_sample, learnable, pieces, read_table, sums, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 15
WIDTHS = (3, 4)
#: Texts of fewer bytes are less certain, so they have a rejection limit of their own.
SHORT = 200
#: Bytes of ASCII letters in lower case, bytes of other scripts as they are, all else a space.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """Languages, their scores per letter group (one row each, the bias last) and the scores under
    which a document, and one of fewer than ``SHORT`` bytes, is rejected."""

    languages: list[str]
    scores: np.ndarray
    least: float
    least_short: float


def letter_groups(data: np.ndarray, width: int) -> np.ndarray:
    """Bucket of the letter group that starts at each byte; groups without letters get bucket 0."""
    folded = np.r_[FOLDED[data], np.full(width, 32, np.uint32)]
    packed = np.zeros(len(data), np.uint32)
    blank = np.ones(len(data), bool)
    for k in range(width):
        part = folded[k : k + len(data)]
        packed |= part << np.uint32(8 * k)
        blank &= part == 32
    hashed = (packed * np.uint32(2654435761 + 2 * width)) >> np.uint32(17)
    hashed[blank] = 0
    return hashed


def _features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and their shares."""
    count = np.bincount(np.concatenate([letter_groups(data, w) for w in WIDTHS]), minlength=BUCKETS)
    count[0] = 0
    ids = np.flatnonzero(count)
    return ids, (count[ids] / max(1, count.sum())).astype(np.float32)


def train(texts: list[bytes], languages: list[str], dims: int, epochs: int, rate: float, keep: float, seed: int) -> LanguageModel:
    """Fit embeddings and softmax; the rejection scores are set on a tenth of the texts that the descent
    doesn't see, so that a share ``keep`` of those answered rightly is accepted, among long and short ones each."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    which = {name: k for k, name in enumerate(names)}
    rows, lengths, owners = [], [], []
    for k, (text, language) in enumerate(zip(texts, languages)):
        whole = np.frombuffer(text, np.uint8)
        start = int(rng.integers(0, max(1, len(whole) - 40)))
        for part in (whole, whole[start : start + int(rng.integers(20, SHORT))]):
            ids, share = _features(part)
            if len(ids):
                rows.append((ids, share, which[language]))
                lengths.append(len(part))
                owners.append(k)
    unseen = np.isin(owners, rng.permutation(len(texts))[: len(texts) // 10])
    checked, fitted = np.flatnonzero(unseen), np.flatnonzero(~unseen)
    embedding = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    output = np.zeros((dims, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    steps, done = max(1, epochs * len(fitted)), 0
    for _ in range(epochs):
        for k in rng.permutation(fitted):
            ids, share, true = rows[k]
            step = rate * (1 - done / steps)
            mean = share @ embedding[ids]
            z = mean @ output + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[true] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= step * error * 0.1
            embedding[ids] -= (step * 20) * share[:, None] * back
            done += 1
    model = LanguageModel(names, np.vstack([embedding @ output, bias]).T.astype(np.float32).copy(), 0.0, 0.0)
    right, right_short = [], []
    for k in checked:
        ids, share, true = rows[k]
        z = model.scores[:, ids] @ share + model.scores[:, -1]
        p = np.exp(z - z.max())
        if p.argmax() == true:
            (right_short if lengths[k] < SHORT else right).append(p.max() / p.sum())
    if right_short:
        model.least = model.least_short = float(np.quantile(right_short, 1 - keep))
    if right:
        model.least = float(np.quantile(right, 1 - keep))
    return model


def fit_language_model(
    labelled: DataFrame, rows: int = 3000, dims: int = 16, epochs: int = 6, rate: float = 0.5, keep: float = 0.9999, seed: int = 7
) -> LanguageModel:
    """Learn from the texts and languages of at most ``rows`` documents (a sample spread over the
    table; columns ``doc_id``, ``text``, ``lang``). One task trains on the sample and returns the table
    of scores, whose size doesn't depend on the data. Rows with a null text or language are left out;
    without any, the model knows no language."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_ = pa.Table.from_batches(list(batches), schema=pa.schema([("text", pa.string()), ("lang", pa.string())])).to_pylist()
        if rows_:
            m = train([r["text"].encode() for r in rows_], [r["lang"] for r in rows_], dims, epochs, rate, keep, seed)
            yield pa.RecordBatch.from_pylist([{"languages": m.languages, "scores": m.scores.tobytes(), "least": m.least, "least_short": m.least_short}])

    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    # In an order of their own, so that the model doesn't depend on how the table is stored.
    sample = bounded_sample(known, "doc_id", rows).select("text", "lang").repartition(1).sortWithinPartitions(F.xxhash64("text"), "text", "lang")
    got = sample.mapInArrow(fit, "languages array<string>, scores binary, least double, least_short double").collect()
    if not got:
        return LanguageModel([], np.zeros((0, BUCKETS + 1), np.float32), 0.0, 0.0)
    names = list(got[0]["languages"])
    return LanguageModel(names, np.frombuffer(got[0]["scores"], np.float32).reshape(len(names), -1), got[0]["least"], got[0]["least_short"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (its probability, 0 to 1) and ``rejected`` per document.

    The whole text counts. A null text, one without a letter, or an untrained model gives ``und`` with
    score 0 and is rejected; so is a document whose score lies under the model's calibrated limit for its length
    (it keeps its best language). Repeated rows are answered each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for batch in pieces(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            z = np.zeros((len(m.languages), batch.num_rows), np.float32)
            groups = np.zeros(batch.num_rows, np.float32)
            for width in WIDTHS:
                bucket = letter_groups(data, width)
                for k in range(1, width):  # groups that would reach into the next text
                    late = at[1:][at[1:] - at[:-1] >= k] - k
                    bucket[late] = 0
                groups += sums((bucket > 0).astype(np.float32), at)
                for k, table in enumerate(m.scores):
                    weights = table[:-1].copy()
                    weights[0] = 0
                    z[k] += sums(weights[bucket], at)
            answered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(m.languages)
            best, sure = np.full(batch.num_rows, len(m.languages)), np.zeros(batch.num_rows)
            if m.languages:
                z = z / np.maximum(groups, 1) + m.scores[:, -1:]
                p = np.exp(z - z.max(0))
                best = np.where(answered, p.argmax(0), best)
                sure = np.where(answered, p.max(0) / p.sum(0), 0.0)
            limit = np.where(np.diff(at) < SHORT, m.least_short, m.least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure, pa.float64()), pa.array(~answered | (sure < limit))],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", lettered).mapInArrow(score, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; three quarters of the documents may be learnt from, the rest shows
    how well the model does on texts it hasn't seen."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(learnable(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", (~learnable(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "rejected")
