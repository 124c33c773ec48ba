"""Finds benchmark items inside documents, also when they were reworded.

Passages and items become TF-IDF vectors over the items' words and are mapped to a latent space by a
randomised singular value decomposition. Passages whose direction is close to an item's are candidates, and
so are those that hold as many of the item's rarest words as any match must, whatever stands around them;
the longest common subsequence of words and the item's answer then decide. Items are searched in blocks, so
memory doesn't grow with the benchmark, and every passage of every document is compared with all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import pieces, read_table
from riskbook.session import materialize

#: Items that share one latent space and one pass over the documents.
BLOCK_ITEMS = 256
#: Words of a passage, and words from one passage's start to the next.
PASSAGE, STEP = 48, 12
#: Words in more than this share of the documents say little about an item; they count only for items of whose
#: words the others are less than the share ``TELLING``. It must exceed the share that may be reworded.
COMMON, TELLING = 0.02, 0.5
#: Products of two words that a task holds before it hands them on.
MOST_PRODUCTS = 4_000_000
MARKS = bytes(32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(MARKS).split()


def answer_of(text: str) -> list[bytes]:
    """Words of the last sentence, where an item states its answer."""
    sentences = [s for s in re.split(r"[.!?\n]+", text) if words_of(s)]
    return words_of(sentences[-1]) if sentences else []


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence; one step of whole-number arithmetic per word of ``b``."""
    places: dict[bytes, int] = {}
    for k, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    free = full
    for word in b:
        if at := places.get(word):
            met = free & at
            free = (free + met | free - met) & full
    return len(a) - free.bit_count()


@dataclass
class LatentItems:
    """A block of items and what each word adds to a passage's likeness to each item.

    The likeness is the dot product of two latent vectors, so it is a sum over the passage's words:
    ``likeness`` has a row per word of ``vocabulary`` and a column per item. ``weight`` is the word's TF-IDF
    weight and ``unknown`` that of a word no item has. ``own`` counts each item's telling words, and a passage
    with ``enough`` of them is a candidate."""

    ids: list
    words: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: dict[bytes, int]
    weight: np.ndarray
    unknown: float
    likeness: np.ndarray
    own: np.ndarray
    enough: np.ndarray


@dataclass
class Hits:
    """Words of a batch of texts that tell items apart. Texts lie two passages apart in ``place``, so no
    passage reaches into the next text; ``strange`` holds the places of words that no item has."""

    words: list[list[bytes]]
    begin: np.ndarray
    place: np.ndarray
    term: np.ndarray
    strange: np.ndarray


def find_hits(texts: list[str | None], vocabulary: dict[bytes, int], weight: np.ndarray) -> Hits:
    each = [words_of(text) for text in texts]
    sizes = np.array([len(ws) for ws in each])
    begin = np.cumsum(np.r_[0, sizes + 2 * PASSAGE])
    found = np.fromiter((vocabulary.get(w, -1) for ws in each for w in ws), np.int64, sizes.sum())
    place = np.arange(len(found)) + 2 * PASSAGE * np.repeat(np.arange(len(each)), sizes)
    telling = (found >= 0) & (weight[found] > 0)
    return Hits(each, begin, place[telling], found[telling], place[found < 0])


def passages(place: np.ndarray, begin: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each passage with at least ``least`` telling words, and the bounds of these words."""
    start = np.arange(0, begin[-1], STEP)
    lo, hi = np.searchsorted(place, start), np.searchsorted(place, start + PASSAGE)
    full = hi - lo >= least
    return start[full], lo[full], hi[full]


def running_sum(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:1], np.float64), np.cumsum(values, axis=0, dtype=np.float64)])


def document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in pieces(batches, "text"):
            total += batch.num_rows
            for text in batch.column("text").to_pylist():
                found = {shared.value.get(word, -1) for word in set(words_of(text))}
                found.discard(-1)
                seen[list(found)] += 1
        seen[-1] = total
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], ["term", "n"])

    out = np.zeros(len(vocabulary) + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["term"]] = row["n"]
    return out[:-1], int(out[-1])


def merged(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of each one's values."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, values, len(keys))


def word_products(docs: DataFrame, vocabulary: dict[bytes, int], idf: np.ndarray) -> DataFrame:
    """``a``, ``b`` and ``product`` for terms that share a passage: the product of their columns in the TF-IDF matrix
    whose rows are the passages of all documents, each divided by its length. Of ``(a, b)`` and ``(b, a)``, whose
    products are equal, the parts may stand under either. The row ``(-1, -1)`` counts the passages."""
    shared, width = docs.sparkSession.sparkContext.broadcast((vocabulary, idf)), len(vocabulary)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys // width), pa.array(keys % width), pa.array(values, pa.float64())], ["a", "b", "product"])

        words, weight = shared.value
        keys, values, count = np.zeros(0, np.int64), np.zeros(0), 0
        for batch in pieces(batches, "text"):
            hits = find_hits(batch.column("text").to_pylist(), words, weight)
            _, lo, hi = passages(hits.place, hits.begin, 1)
            if not len(lo):
                continue
            count += len(lo)
            term, w, at = hits.term, weight[hits.term].astype(np.float64), np.arange(len(hits.term))
            squares = running_sum(w * w)
            share = running_sum(1 / (squares[hi] - squares[lo]))
            # The passages that hold a word are those from ``first`` to before ``end``.
            first, end = np.searchsorted(hi, at, side="right"), np.searchsorted(lo, at, side="right")
            for apart in range(len(term)):
                left = np.flatnonzero(end[: len(term) - apart] > first[apart:])
                if not len(left):
                    break
                right = left + apart
                product = w[left] * w[right] * (share[end[left]] - share[first[right]])
                more = merged(term[left] * width + term[right], product if apart else product / 2)
                keys, values = np.r_[keys, more[0]], np.r_[values, more[1]]
                if len(keys) > MOST_PRODUCTS:
                    keys, values = merged(keys, values)
                    if len(keys) > MOST_PRODUCTS // 2:
                        yield rows(keys, values)
                        keys, values = keys[:0], values[:0]
        yield rows(*merged(keys, values))
        yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([-1]), pa.array([float(count)])], ["a", "b", "product"])

    found = docs.select("text").mapInArrow(multiply, "a long, b long, product double")
    return found.groupBy("a", "b").agg(F.sum("product").alias("product"))


def latent_basis(products: DataFrame, idf: np.ndarray, items: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix whose rows are all passages and the items (these weigh as
    much as all passages). Each round multiplies a random subspace by the matrix and its transpose, in parallel over
    the ``products`` of its columns."""
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(len(idf), min(rank, len(idf)))))[0].astype(np.float32)
    passages_seen = products.where("a < 0").first()["product"]
    for _ in range(rounds):
        shared = products.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            q = shared.value
            out = np.zeros_like(q)
            for batch in batches:
                a, b, product = (column.to_numpy() for column in batch.columns)
                for to, by in ((a, b), (b, a)):
                    order = np.argsort(to, kind="stable")
                    first = np.flatnonzero(np.diff(to[order], prepend=-1))
                    if len(first):
                        out[to[order][first]] += np.add.reduceat(product[order, None].astype(np.float32) * q[by[order]], first, axis=0)
            yield pa.RecordBatch.from_pylist([{"out": out.tobytes()}])

        product = max(1.0, passages_seen / len(items)) * (items.T @ (items @ basis))
        for part in products.where("a >= 0").coalesce(8).mapInArrow(multiply, "out binary").collect():
            product += np.frombuffer(part["out"], np.float32).reshape(basis.shape)
        basis = np.linalg.qr(product)[0].astype(np.float32)
    return basis


def telling_words(words: list[list[bytes]], vocabulary: dict[bytes, int], seen: np.ndarray, total: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """How often each item (column) has each of its telling words (row), and how many of them some passage holds
    wherever a share ``least`` of the item's words stands within twice the item's length.

    Telling are the item's rarest words. Such a text lacks at most ``1 - least`` of the item's words, and the rest
    lies in a few passages side by side, one of which has its part of them."""
    own, enough = np.zeros((len(vocabulary), len(words)), np.int32), np.zeros(len(words), np.int32)
    for k, ws in enumerate(words):
        terms = np.array(sorted((vocabulary[w] for w in ws), key=lambda term: (seen[term], term)))
        rare = max(int((seen[terms] <= COMMON * total + 1).sum()), int(np.ceil(TELLING * len(ws))))
        np.add.at(own[:, k], terms[:rare], 1)
        side_by_side = -(-(2 * len(ws) + STEP - 1) // PASSAGE)
        enough[k] = max(1, -(-(rare - int((1 - least) * len(ws) + 1e-9)) // side_by_side))
    return own, enough


def latent_items(docs: DataFrame, block: list, rank: int, least: float) -> LatentItems:
    words = [words_of(row["text"]) for row in block]
    vocabulary = {word: k for k, word in enumerate(sorted({w for ws in words for w in ws}))}
    seen, total = document_frequencies(docs, vocabulary)
    own, enough = telling_words(words, vocabulary, seen, total, least)
    idf = np.where(own.any(axis=1), np.log((total + 1) / (seen + 1)) + 0.1, 0).astype(np.float32)
    rows = np.zeros((len(block), len(vocabulary)), np.float32)
    for k, ws in enumerate(words):
        np.add.at(rows[k], [vocabulary[w] for w in ws], 1)
    rows *= idf
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    basis = latent_basis(materialize(word_products(docs, vocabulary, idf), "word-products"), idf, rows, rank)
    directions = rows @ basis
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-9)
    answers = [answer_of(row["text"]) for row in block]
    return LatentItems([row["item_id"] for row in block], words, answers, vocabulary, idf, float(np.log(total + 1)), idf[:, None] * (basis @ directions.T), own, enough)


def search_items(docs: DataFrame, items: LatentItems, cosine: float, least: float, least_answer: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in pieces(batches, "text", 1 << 20):
            hits = find_hits(batch.column("text").to_pylist(), block.vocabulary, block.weight)
            start, lo, hi = passages(hits.place, hits.begin, int(block.enough.min()))
            if not len(start):
                continue
            squares = running_sum(block.weight[hits.term] ** 2)
            strange = np.searchsorted(hits.strange, start + PASSAGE) - np.searchsorted(hits.strange, start)
            norm = np.sqrt(squares[hi] - squares[lo] + strange * block.unknown**2)
            total = running_sum(block.likeness[hits.term])
            held = np.concatenate([np.zeros_like(block.own[:1]), np.cumsum(block.own[hits.term], axis=0, dtype=np.int32)])
            best: dict[tuple[int, int], tuple] = {}
            for a in range(0, len(start), 1 << 13):
                part = slice(a, a + (1 << 13))
                near = (total[hi[part]] - total[lo[part]]) / norm[part, None]
                enough = held[hi[part]] - held[lo[part]] >= block.enough
                for passage, item in zip(*np.nonzero((near >= cosine) | enough)):
                    doc = int(np.searchsorted(hits.begin, start[a + passage], side="right")) - 1
                    sought = block.words[item]
                    at = int(start[a + passage] - hits.begin[doc])
                    around = hits.words[doc][max(0, at - len(sought)) : at + PASSAGE + len(sought)]
                    share = common_subsequence(sought, around) / len(sought)
                    if share >= least and share > best.get((doc, item), (0,))[0]:
                        answer = block.answers[item]
                        answered = common_subsequence(answer, around) / max(1, len(answer))
                        if answered >= least_answer:
                            best[doc, item] = (share, answered, float(near[passage, item]))
            if best:
                ids = batch.column("doc_id")
                columns = [ids.take(pa.array([d for d, _ in best])), pa.array([block.ids[i] for _, i in best], pa.int64())]
                columns += [pa.array([v[k] for v in best.values()], pa.float64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "shared_words", "shared_answer", "cosine"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, item_id long, shared_words double, shared_answer double, cosine double")


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rank: int = BLOCK_ITEMS, cosine: float = 0.15, least: float = 0.75, least_answer: float = 0.6
) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared_words`` (share of the item's words found in the same order),
    ``shared_answer`` (the same for its last sentence) and ``cosine`` of every item found in a document.

    Word statistics and the latent space cover the items and all documents, and every passage is searched. Items
    without words and null texts match nothing; an item listed twice is reported twice; an empty benchmark gives no rows.
    """
    found = docs.select("doc_id").limit(0).selectExpr("doc_id", "0L item_id", "0D shared_words", "0D shared_answer", "0D cosine")
    block = []
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id")
    for row in items.toLocalIterator():
        if words_of(row["text"]):
            block.append(row)
        if len(block) == BLOCK_ITEMS:
            found, block = found.union(search_items(docs, latent_items(docs, block, rank, least), cosine, least, least_answer)), []
    if block:
        found = found.union(search_items(docs, latent_items(docs, block, rank, least), cosine, least, least_answer))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
