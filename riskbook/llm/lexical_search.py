"""Ranked lexical search over hashed max-sketches.

Every document is folded into a sketch: each of its terms falls on one of ``SLOTS`` coordinates, and a
coordinate keeps the largest term frequency that fell on it. A document's impact of a term grows with the term's
frequency, so a batch of queries looks up upper bounds of all its scores in the sketches, without the texts.
The documents with the highest bounds are scored exactly first. Their scores set a threshold for each query, and
only documents whose bound reaches it are scored at all; the rest can't be among the best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table
from riskbook.session import materialize

#: Coordinates of a sketch; each takes two bytes to name, and only those in use are kept.
SLOTS = 1 << 16
#: Queries that go through the sketches together. Their terms are sent to every task.
QUERY_BATCH = 1024
#: Documents whose bounds are worked out in one step.
STEP = 512
#: Frequencies from here on are one value in a sketch. Its bound is the limit of an ever more frequent term.
MANY = 255
MOST_IMPACT = 1_000_000

_KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z lowered."""
    return text.encode().translate(_KEPT).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    return int(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(length: int | np.ndarray, documents: int, total: int) -> int | np.ndarray:
    """Damping of a document with ``length`` terms: 100 at the mean length, 50 at least."""
    return 50 + (50 * length * documents) // total


def max_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` (number of terms) and the sketch: ``slots`` in use and the largest term
    frequency on each (``tops``, at most ``MANY``), as packed numbers. Texts without terms are left out."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ids, lengths, slots, tops = [], [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = terms(text)
                if not words:
                    continue
                counts = Counter(words)
                slot = np.fromiter(map(crc32, counts), np.uint32, len(counts)) % SLOTS
                top = np.minimum(np.fromiter(counts.values(), np.int64, len(counts)), MANY)
                order = np.lexsort((-top, slot))
                slot, top = slot[order], top[order]
                first = np.r_[True, slot[1:] != slot[:-1]]
                ids.append(doc_id)
                lengths.append(len(words))
                slots.append(slot[first].astype("<u2").tobytes())
                tops.append(top[first].astype(np.uint8).tobytes())
            columns = [pa.array(ids, batch.column("doc_id").type), pa.array(lengths, pa.int64()), pa.array(slots, pa.binary()), pa.array(tops, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "slots", "tops"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(fold, f"doc_id {kind}, length long, slots binary, tops binary")


def document_frequencies(docs: DataFrame, asked: frozenset[bytes]) -> dict[bytes, int]:
    """Number of documents that hold each of the ``asked`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.update(asked.intersection(terms(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["term", "docs"])

    counted = docs.select("text").mapInArrow(count, "term binary, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    return {bytes(row["term"]): row["docs"] for row in counted.collect()}


class _Batch:
    """A batch of queries with the weights of their terms, ready to be sent to the tasks."""

    def __init__(self, queries: list[list[bytes]], held: dict[bytes, int], documents: int, total: int):
        self.documents, self.total = documents, total
        self.weights = [{t: term_weight(documents, held.get(t, 0)) for t in query} for query in queries]
        slots = sorted({crc32(t) % SLOTS for query in queries for t in query})
        self.column = np.full(SLOTS, -1, np.int32)
        self.column[slots] = np.arange(len(slots))
        self.matrix = np.zeros((len(slots), len(queries)))
        for k, weights in enumerate(self.weights):
            for term, weight in weights.items():
                self.matrix[self.column[crc32(term) % SLOTS], k] += weight

    def bounds(self, lengths: np.ndarray, slots: list[bytes], tops: list[bytes]) -> np.ndarray:
        """Upper bound of every document's score for every query. All values are whole and exact in doubles."""
        row = np.repeat(np.arange(len(slots)), [len(t) for t in tops])
        column = self.column[np.frombuffer(b"".join(slots), "<u2")]
        top = np.frombuffer(b"".join(tops), np.uint8).astype(np.int64)
        asked = column >= 0
        row, column, top = row[asked], column[asked], top[asked]
        factor = length_factor(lengths, self.documents, self.total)[row]
        impact = np.where(top == MANY, MOST_IMPACT, (1_000_000_000 * top) // (1000 * top + 20 * factor))
        impacts = np.zeros((len(slots), len(self.matrix)))
        impacts[row, column] = impact
        return impacts @ self.matrix

    def score(self, counts: Counter, factor: int, query: int) -> int:
        return sum(w * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 20 * factor)) for t, w in self.weights[query].items() if t in counts)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            yield batch.slice(start, STEP)


def _pairs(query: np.ndarray, doc_id: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(bound, pa.int64())], ["query", "doc_id", "bound"])


PAIRS = "query int, doc_id long, bound long"


def highest_bounds(sketches: DataFrame, batch: _Batch, k: int) -> DataFrame:
    """The ``k`` documents with the highest bounds for each query. Each task hands on its own ``k`` best."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = batch.matrix.shape[1]
        docs, bounds = np.zeros((0, n), np.int64), np.zeros((0, n))
        for step in _steps(batches):
            new = batch.bounds(step.column("length").to_numpy(), step.column("slots").to_pylist(), step.column("tops").to_pylist())
            bounds = np.r_[bounds, new]
            docs = np.r_[docs, np.repeat(step.column("doc_id").to_numpy()[:, None], n, 1)]
            order = np.lexsort((docs, -bounds), axis=0)[:k]
            docs, bounds = np.take_along_axis(docs, order, 0), np.take_along_axis(bounds, order, 0)
        place, query = np.nonzero(bounds > 0)
        yield _pairs(query, docs[place, query], bounds[place, query].astype(np.int64))

    found = sketches.mapInArrow(best, PAIRS)
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("bound"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def reaching(sketches: DataFrame, batch: _Batch, least: np.ndarray, last: np.ndarray) -> DataFrame:
    """All documents whose bound is above a query's score ``least``, or equal to it with an id up to ``last``."""

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in _steps(batches):
            bounds = batch.bounds(step.column("length").to_numpy(), step.column("slots").to_pylist(), step.column("tops").to_pylist())
            ids = step.column("doc_id").to_numpy()
            row, query = np.nonzero((bounds > least) | ((bounds == least) & (bounds > 0) & (ids[:, None] <= last)))
            yield _pairs(query, ids[row], bounds[row, query].astype(np.int64))

    return sketches.mapInArrow(reach, PAIRS)


def exact_scores(docs: DataFrame, pairs: DataFrame, batch: _Batch, k: int) -> DataFrame:
    """The ``k`` best ``query``, ``doc_id``, ``score`` and ``rank`` among ``pairs``, scored on whole texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            out = []
            for doc_id, text, queries in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "queries"))):
                words = terms(text)
                factor = length_factor(len(words), batch.documents, batch.total)
                counts = Counter(words)
                out += [(q, doc_id, batch.score(counts, factor, q)) for q in queries]
            yield _pairs(*np.array(out, np.int64).reshape(-1, 3).T)

    asked = materialize(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search-candidates")
    scored = docs.join(asked, "doc_id").select("doc_id", "text", "queries").mapInArrow(score, PAIRS)
    found = scored.groupBy("query", "doc_id").agg(F.max("bound").alias("score")).where("score > 0")
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; ``items`` has ``item_id`` and ``text``. A score sums, over
    an item's distinct terms, the term's rarity times its damped frequency in the document. Equal scores are
    ranked by ``doc_id``. Documents that share no term of weight with an item aren't listed.

    Null texts and texts without terms match nothing. An item in several rows has the terms of all of them. Rows
    that repeat a ``doc_id`` count each in the corpus figures, and are ranked once, by the best of them.
    Documents without an id count in the figures and aren't ranked. Empty tables give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(max_sketches(docs), "sketches")
    documents, total = sketches.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    sketches = sketches.where("doc_id is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    whole = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")).orderBy("item_id")
    results = items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for rows in batched(whole.toLocalIterator() if documents else [], QUERY_BATCH):
        queries = [sorted(set(terms(row["text"]))) for row in rows]
        held = document_frequencies(docs, frozenset(t for query in queries for t in query))
        batch = _Batch(queries, held, documents, total)
        first = exact_scores(docs, highest_bounds(sketches, batch, k), batch, k)
        least, last = np.zeros(len(rows)), np.full(len(rows), np.iinfo(np.int64).max)
        for row in first.where(F.col("rank") == k).collect():
            least[row["query"]], last[row["query"]] = row["score"], row["doc_id"]
        found = exact_scores(docs, reaching(sketches, batch, least, last), batch, k)
        names = items.sparkSession.createDataFrame([(k, row["item_id"]) for k, row in enumerate(rows)], f"query int, item_id {kind}")
        results = results.unionByName(materialize(found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"), "search-results"))
    return results


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
